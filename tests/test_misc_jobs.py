"""Connected components, schema inference, readers and data checks."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.operators import quality
from rentscope.plans import adverts
from rentscope.sources import csv_records, schemas, tables


def test_identity_groups_equal_union_find(spark, odd):
    arrays = pq.read_table(os.path.join(odd, "room_adverts.parquet"), columns=["_id"]).column(0).to_pylist()
    parent = {}

    def find(a):
        while parent[a] != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for arr in arrays:
        ids = [x for x in (arr or []) if x is not None]
        for x in ids:
            parent.setdefault(x, x)
        for x in ids[1:]:
            ra, rb = find(ids[0]), find(x)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), []).append(x)
    want = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r.advert_id: (r.group_id, r.group_size) for r in adverts.advert_identity_groups(spark, odd).collect()}
    assert got == want
    assert any(size > 1 for _, size in want.values())


def test_components_on_a_long_chain(spark):
    from rentscope.operators.components import connected_components

    # A made-up chain 0-1-2-...-199 plus a separate pair.
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(199)] + [("z1", "z2")], "src string, dst string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert set(got.values()) == {"n000", "z1"} and len(got) == 202


def python_type(values):
    kinds = set()
    for v in values:
        if v is None:
            continue
        if isinstance(v, bool):
            kinds.add("boolean")
        elif isinstance(v, int):
            kinds.add("bigint")
        elif isinstance(v, float):
            kinds.add("double")
        elif isinstance(v, str):
            kinds.add("string")
        elif isinstance(v, list) and all(isinstance(x, str) or x is None for x in v):
            kinds.add("array<string>")
        else:
            kinds.add("other")
    if not kinds:
        return "string"
    if kinds <= {"bigint", "double"}:
        return "double" if "double" in kinds else "bigint"
    return kinds.pop() if len(kinds) == 1 and "other" not in kinds else "string"


def test_json_and_csv_round_trips(spark, scratch_dir, small):
    adverts_df = spark.read.parquet(os.path.join(small, "room_adverts.parquet"))
    jpath = os.path.join(scratch_dir, "adverts_json")
    # Keep microseconds: the JSON writer's default timestamp format stops at milliseconds.
    adverts_df.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(jpath)
    back = tables.read_json_records(spark, jpath, schemas.ROOM_ADVERTS)
    assert back.count() == adverts_df.count() and back.exceptAll(adverts_df).count() == 0

    # Made-up listing texts with quotes, commas and a line break.
    rows = [("1", 'Cosy "loft", canal', "7", " 1052 WL ", "52.3", "4.9", "Private room", "2", "1.0", " 95 ", "2",
             "9.0", "2024-01-01"),
            ("2", "Line\nbreak", "8", "", "52,3", "4.9", None, None, None, "$1,200.00", None, None, None)]
    listings = spark.createDataFrame(rows, schemas.STAY_LISTINGS)
    cpath = os.path.join(scratch_dir, "listings_csv")
    (listings.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(cpath))
    back = csv_records.read_csv_text(spark, cpath, schemas.STAY_LISTING_COLUMNS)
    got = {r.id: r.asDict() for r in back.collect()}
    assert got["1"]["name"] == 'Cosy "loft", canal' and got["1"]["zipcode"] == " 1052 WL "
    assert got["2"]["name"] == "Line\nbreak" and got["2"]["room_type"] is None


def test_rules_fail_on_dirty_and_pass_on_clean(spark):
    dirty = spark.createDataFrame([("1052WLX", "Private room", 2.0, None), ("1052WL", "Shared room", 1.0, 5.0)],
                                  "zipcode string, room_type string, bedrooms double, rent double")
    rules = [quality.not_null("rent"), quality.max_length("zipcode", 6),
             quality.forbid("private_one_bedroom", "bedrooms", (F.col("room_type") == "Private room") & (F.col("bedrooms") != 1)),
             quality.non_empty(), quality.has_type(dirty, "zipcode", T.StringType())]
    got = {r.rule: (r.violations, r.passed) for r in quality.run_rules("t", dirty, rules).collect()}
    assert got == {"not_null": (1, False), "max_length_6": (1, False), "private_one_bedroom": (1, False),
                   "non_empty": (0, True), "is_string": (0, True)}
    clean = dirty.where("rent IS NOT NULL")
    assert all(r.passed for r in quality.run_rules("t", clean, rules).collect())
    empty = quality.run_rules("t", dirty.limit(0), [quality.non_empty()]).first()
    assert empty.violations == 1 and not empty.passed


def test_pattern_rule(spark):
    df = spark.createDataFrame([("€ 500",), ("NA",), (None,), ("14 m2",)], "x string")
    row = quality.run_rules("t", df, [quality.matches("x", "[0-9]")]).first()
    assert (row.rule, row.violations, row.passed) == ("matches", 1, False)


def test_checks_while_writing_equal_checks_afterwards(spark, small, odd, scratch_dir):
    for folder in (small, odd):
        listings = spark.read.parquet(os.path.join(folder, "stay_listings.parquet"))
        spread = listings.repartition(7, "host_id")  # a shuffle below the write
        for name, df in {"all": spread, "none": spread.where("id = 'absent'"), "empty": listings.limit(0)}.items():
            rules = [quality.non_empty(), quality.not_null("zipcode"), quality.max_length("zipcode", 4),
                     quality.matches("price", "^[0-9]"), quality.has_type(df, "id", T.LongType()),
                     quality.forbid("shared", "room_type", F.col("room_type") == "Shared room")]
            path = os.path.join(scratch_dir, os.path.basename(folder), name)
            written, report = quality.write_checked("t", df, rules, path)
            assert report.collect() == quality.run_rules("t", df, rules).collect()
            assert written.count() == df.count()
