"""Previous and next rows within each key's ordered sequence, without ever
holding one key's rows in one task.

A window partitioned by key puts every row of a key in one task, which fails
when one key holds a large share of the data. Here rows are range-partitioned
on (key, order): the range bounds come from a sample, so a hot key spreads
over several balanced partitions. Windows then run per (partition, key), and
a summary with one row per partition (its first and last row, broadcast to
every task) stitches the neighbours and positions across partition edges:
because partitions hold ascending ranges, a key continues from the nearest
preceding non-empty partition only if that partition ends with the same key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.sources.stage import materialise


def with_neighbours(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    carry: Sequence[str],
    partitions: int | None = None,
    counted: Column | None = None,
) -> DataFrame:
    """Add ``_prev`` and ``_next`` (structs of the ``carry`` columns of the
    previous and next row with the same key, NULL at the ends) and ``_pos``
    (how many rows of the key's sequence up to and including this one satisfy
    ``counted``; with no predicate, the row's 1-based position)."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rank = F.struct(F.col(key), *[F.col(c) for c in order])
    payload = F.struct(*[F.col(c) for c in carry])

    ranged = df.repartitionByRange(n, F.col(key), *[F.col(c) for c in order]).withColumn(
        "_pid", F.spark_partition_id()
    )
    w = Window.partitionBy("_pid", key).orderBy(*order)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    group = Window.partitionBy("_pid", key)
    hit = F.lit(True) if counted is None else F.coalesce(counted, F.lit(False))
    # Computed exactly once: the partition summary and the final join must see
    # the same range bounds and partition ids. Computing the plan twice could
    # sample different bounds and stitch rows to the wrong neighbours.
    rows = materialise(ranged.withColumns({
        "_payload": payload,
        "_prev": F.lag(payload).over(w),
        "_next": F.lead(payload).over(w),
        "_rn": F.row_number().over(w),
        "_gn": F.count(F.lit(1)).over(group),
        "_cn": F.count_if(hit).over(upto),
        "_gc": F.count_if(hit).over(group),
    }))

    edges = rows.groupBy("_pid").agg(
        F.min_by(F.struct(F.col(key).alias("k"), F.col("_payload").alias("p")), rank).alias("first"),
        F.max_by(F.struct(F.col(key).alias("k"), F.col("_payload").alias("p"), F.col("_gc").alias("n")),
                 rank).alias("last"),
    )
    # One row per non-empty partition: a single small window is fine here.
    by_pid = Window.orderBy("_pid")
    run = Window.partitionBy("last.k").orderBy("_pid").rowsBetween(Window.unboundedPreceding, 0)
    edges = edges.withColumn("_cum", F.sum("last.n").over(run))
    edges = edges.select(
        "_pid",
        F.lag("last").over(by_pid).alias("_before"),
        F.lag("_cum").over(by_pid).alias("_before_cum"),
        F.lead("first").over(by_pid).alias("_after"),
    )

    joined = rows.join(F.broadcast(edges), "_pid", "left")
    continues = F.coalesce(F.col("_before.k") == F.col(key), F.lit(False))
    goes_on = F.coalesce(F.col("_after.k") == F.col(key), F.lit(False))
    return joined.withColumns({
        "_prev": F.when((F.col("_rn") == 1) & continues, F.col("_before.p")).otherwise(F.col("_prev")),
        "_next": F.when((F.col("_rn") == F.col("_gn")) & goes_on, F.col("_after.p")).otherwise(F.col("_next")),
        "_pos": (F.col("_cn") + F.when(continues, F.col("_before_cum")).otherwise(F.lit(0))).cast("long"),
    }).drop("_pid", "_payload", "_rn", "_gn", "_cn", "_gc", "_before", "_before_cum", "_after")


def previous(field: str) -> Column:
    return F.col("_prev")[field]


def following(field: str) -> Column:
    return F.col("_next")[field]


def competition_rank(df: DataFrame, by: str, alias: str, partitions: int | None = None) -> DataFrame:
    """Add ``alias``: 1 plus the number of rows with a strictly higher ``by``
    (equal values share a rank; NULL values get NULL and are not counted).

    Rows are range-partitioned on ``by`` descending, so equal values always
    share a partition; each partition ranks its own rows and adds the row
    count of all partitions before it, taken from a one-row-per-partition
    summary. No task ever sorts more than its range."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    present = df.where(F.col(by).isNotNull())
    ranged = materialise(
        present.repartitionByRange(n, F.col(by).desc()).withColumn("_pid", F.spark_partition_id())
    )
    local = ranged.withColumn("_local", F.rank().over(Window.partitionBy("_pid").orderBy(F.col(by).desc())))
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    ranked = local.join(F.broadcast(offsets), "_pid").select(
        *df.columns, (F.col("_local") + F.col("_before")).cast("int").alias(alias))
    missing = df.where(F.col(by).isNull()).withColumn(alias, F.lit(None).cast("int"))
    return ranked.unionByName(missing)
