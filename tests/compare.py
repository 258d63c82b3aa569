"""Comparing a job's rows with its reference SQL run on DuckDB."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import DataFrame

TABLES = ("room_adverts", "stay_listings", "postcode_centres", "geocoder_replies",
          "geo_documents", "advert_topic", "geocoder_service")


def duckdb_rows(sql: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    """Run reference SQL over the source folder's tables with DuckDB."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def same_rows(df: DataFrame, cols: list[str], rows: list[tuple], digits: int = 6) -> tuple[bool, str]:
    """Order-insensitive comparison of a DataFrame with reference rows."""
    got = [tuple(_norm(r[c], digits) for c in cols) for r in df.select(*cols).collect()]
    want = [tuple(_norm(v, digits) for v in r) for r in rows]
    a, b = Counter(got), Counter(want)
    if a == b:
        return True, f"{len(got)} rows match"
    only_got = list((a - b).elements())[:5]
    only_want = list((b - a).elements())[:5]
    return False, f"{len(got)} vs {len(want)} rows; only in job: {only_got}; only in reference: {only_want}"
