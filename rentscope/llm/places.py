"""Numbers rows in order without holding a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from rentscope.sources.stage import materialise


def numbered(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``place``, a row's number from 0 within its ``group`` (a column
    without NULLs) by ``order``, and ``total``, the group's number of rows. Rows
    that ``order`` doesn't tell apart stand in any order.

    Ranges of (group, order) go to one task each, so a large group spreads over
    several. What the tasks counted, one row per task and group, gives the numbers
    at which they start."""
    ranged = rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order)
    # Stored, as another run could cut the ranges elsewhere. The upper bits of the
    # id are the task's number, the lower ones count its rows.
    ranged = materialise(ranged.withColumn("row_id", F.monotonically_increasing_id()))
    ranged = ranged.withColumn("task", F.shiftright("row_id", 33))
    counts = ranged.groupBy(group, "task").agg(F.min("row_id").alias("first_id"), F.count("*").alias("n"))
    before = W.partitionBy(group).orderBy("task").rowsBetween(W.unboundedPreceding, -1)
    starts = counts.select(
        group, "task", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first_id")).alias("shift"),
        F.sum("n").over(W.partitionBy(group)).alias("total"))
    return (
        ranged.join(starts, [group, "task"]).withColumn("place", F.col("row_id") + F.col("shift"))
        .select(*rows.columns, "place", "total")
    )


def ordered_text(column: str) -> F.Column:
    """A column's text with NULL as the empty text, which comes first, and every
    other value after a mark, so that it sorts and groups as the column does."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))
