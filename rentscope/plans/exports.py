"""Loading the raw exports, with a report of what arrived in each column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.operators import cleaning
from rentscope.sources.csv_records import read_csv_text
from rentscope.sources.schemas import ROOM_ADVERTS, STAY_LISTING_COLUMNS
from rentscope.sources.stage import write_stage
from rentscope.sources.tables import read_json_records

REPORT_COLUMNS = ("table_name", "column_name", "n_rows", "n_null", "n_distinct", "n_characters")


def column_report(table: DataFrame, name: str) -> DataFrame:
    """Rows, NULLs, distinct values and code points (text only) per column.

    Values are counted by digest and combined where they are read, so neither
    long texts nor a value that fills most of a column travels more than once
    a task."""
    def cell(field: T.StructField) -> F.Column:
        value = F.col(field.name)
        is_text = isinstance(field.dataType, T.StringType)
        if isinstance(field.dataType, T.DoubleType):
            value = value + 0.0  # -0.0 equals 0.0
        return F.struct(
            F.lit(field.name).alias("column_name"), F.sha2(value.cast("string"), 256).alias("digest"),
            (F.coalesce(F.char_length(value), F.lit(0)) if is_text else F.lit(None)).cast("long").alias("size"))

    cells = table.select(F.explode(F.array(*[cell(f) for f in table.schema])).alias("c")).select("c.*")
    values = cells.groupBy("column_name", "digest").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("size"))
    counts = values.groupBy("column_name").agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(F.col("digest").isNull(), F.col("n"))).alias("n_null"),
        F.count("digest").alias("n_distinct"), F.sum("size").alias("n_characters"))
    # An empty table still has its columns.
    columns = table.sparkSession.createDataFrame(
        [(f.name, 0 if isinstance(f.dataType, T.StringType) else None) for f in table.schema],
        "column_name string, no_text long")
    zero = F.lit(0)
    return columns.join(counts, "column_name", "left").select(
        F.lit(name).alias("table_name"), "column_name",
        *[F.coalesce(c, zero).alias(c) for c in ("n_rows", "n_null", "n_distinct")],
        F.coalesce("n_characters", "no_text").alias("n_characters"))


def load_exports(spark: SparkSession, adverts_json: str, listings_csv: str, folder: str) -> DataFrame:
    """Load the adverts (one JSON object per line) and the listings (CSV with a
    header, every column text) into stage tables below ``folder``, replacing
    earlier copies, and report what arrived in each column."""
    adverts = cleaning.flatten_id(read_json_records(spark, adverts_json, ROOM_ADVERTS))
    loaded = {"room_adverts": adverts, "stay_listings": read_csv_text(spark, listings_csv, STAY_LISTING_COLUMNS)}
    reports = [column_report(write_stage(table, f"{folder}/{name}"), name) for name, table in loaded.items()]
    return reports[0].unionByName(reports[1]).select(*REPORT_COLUMNS)
