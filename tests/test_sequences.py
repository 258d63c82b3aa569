"""Neighbours within a key's sequence equal a per-key window, also when one
key holds most rows and spans many partitions."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rentscope.operators.sequences import with_neighbours


def test_neighbours_match_window_with_hot_key(spark):
    rng = random.Random(11)
    rows = [("hot", rng.randint(0, 50), i, f"v{rng.randint(0, 3)}") for i in range(3000)]
    rows += [(f"k{rng.randint(0, 40):02d}", rng.randint(0, 50), 10_000 + i, f"v{rng.randint(0, 3)}") for i in range(600)]
    df = spark.createDataFrame(rows, "k string, t int, o int, v string")
    got = with_neighbours(df, "k", ["t", "o"], ["v", "o"], partitions=13)
    w = Window.partitionBy("k").orderBy("t", "o")
    want = df.select("o", F.lag("o").over(w).alias("po"), F.lead("o").over(w).alias("no"),
                     F.lag("v").over(w).alias("pv"), F.row_number().over(w).alias("pos"))
    a = {r.o: (r["_prev"]["o"] if r["_prev"] else None, r["_next"]["o"] if r["_next"] else None,
               r["_prev"]["v"] if r["_prev"] else None, r["_pos"]) for r in got.collect()}
    b = {r.o: (r.po, r.no, r.pv, r.pos) for r in want.collect()}
    assert a == b
    spread = df.repartitionByRange(13, "k", "t", "o").where("k = 'hot'").select(
        F.spark_partition_id().alias("p")).distinct().count()
    assert spread > 3


def test_competition_rank_matches_sql_rank(spark):
    from rentscope.operators.sequences import competition_rank

    rng = random.Random(5)
    rows = [(i, float(rng.randint(0, 60)) if i % 17 else None) for i in range(2000)]
    df = spark.createDataFrame(rows, "k int, v double")
    got = {r.k: r.r for r in competition_rank(df, "v", "r", partitions=9).collect()}
    values = [v for _, v in rows if v is not None]
    want = {k: (None if v is None else 1 + sum(1 for x in values if x > v)) for k, v in rows}
    assert got == want
