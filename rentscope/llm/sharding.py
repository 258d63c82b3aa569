"""Deal documents into shards of equal length that all hold the sources in the
proportions of the whole (proportional stratified interleaving).

Each source's documents are shuffled and numbered; a document's rank divided by
the number of its source's documents is its place between 0 and 1. Sorted by
this fraction, the sources interleave evenly, so any stretch of the row is a
small copy of the mixture. It is cut into shards whose lengths differ by one at
most.

Scale: both orders are range-partitioned, so neither a large source nor a shard
has to fit in one task. The shuffle follows from the rows and the seed: reruns
give the same shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.places import numbered, ordered_text
from rentscope.sources.stage import materialise


def deal(rows: DataFrame, shards: int, source: str = "source", identity: Sequence[str] = ("doc_id",), seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in the
    shard from 0, in place of columns with these names. The ``identity`` columns
    settle the order. NULL is a source of its own. Repeated rows get slots of their
    own; if there are fewer rows than shards, some shards stay empty."""
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    packed = materialise(rows.select(
        F.struct(*kept).alias("row"), ordered_text(source).alias("source"),
        F.xxhash64(F.lit(seed), *identity).alias("turn"), F.struct(*identity).alias("identity")))
    ranked = numbered(packed, "source", ["turn", "identity"])
    # Half a step in, so that small sources don't all start at the first shard.
    mixed = ranked.select("row", "source", "turn", "identity", F.lit(0).alias("all"),
                          ((2 * F.col("place") + 1) / (2 * F.col("total"))).alias("fraction"))
    dealt = numbered(mixed, "all", ["fraction", "turn", "source", "identity"])
    return dealt.withColumn("shard", F.expr(f"place * {shards} div total").cast("int")).select(
        "row.*", "shard", (F.col("place") - F.expr(f"(shard * total + {shards - 1}) div {shards}")).alias("slot"))


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write each shard as a folder ``shard=N`` of the new folder ``path``, its rows
    in order within and across its files."""
    dealt.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
