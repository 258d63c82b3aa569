"""Connected components of an undirected graph given as an edge list.

Min-label propagation with pointer jumping: every node starts with the
smallest id among itself and its neighbours; each round takes the smallest
label over neighbours and then the label's own label, which halves path
lengths. Only labels that point further are looked up, and as a large
component's label is on most rows, those rows are spread over ``SPREAD`` keys.
Rounds repeat until no label changes. Every round is a few joins
and hash aggregations (combined map-side, so a high-degree node does not
gather its edges in one task); lineage is cut with a reliable checkpoint
each round so the plan stays small and a lost executor recomputes at most
one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.sources.stage import materialise

SPREAD = 32


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) where component is the smallest node id of its
    component. ``edges`` may contain self-loops for isolated nodes."""
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    both = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    both = materialise(both)
    labels = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("label"))
    labels = materialise(labels.select(F.col("u").alias("node"), "label"))

    changed = 1
    while changed:
        neighbour = both.join(labels.withColumnRenamed("node", "v"), "v").groupBy("u").agg(
            F.min("label").alias("nl")
        )
        step = labels.join(neighbour.withColumnRenamed("u", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("nl", "label")).alias("label")
        )
        used = step.select(F.col("label").alias("node")).distinct()
        further = step.where("label != node").join(used, "node", "left_semi").select(
            F.col("node").alias("label"), F.col("label").alias("next"),
            F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"),
        )
        parted = step.withColumn("part", F.pmod(F.xxhash64("node"), F.lit(SPREAD)).cast("int"))
        jumped = parted.join(further, ["label", "part"], "left").select(
            "node", F.coalesce("next", "label").alias("label"))
        jumped = materialise(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
    return labels.select("node", F.col("label").alias("component"))
