"""Stage and result tables.

``write_stage`` replaces a Parquet table and hands back a DataFrame that reads
it, so later steps start from the written files instead of recomputing the
plan that produced them. Results of earlier runs stay readable.

A ``ChangeTable`` keeps one row per key without a table format: every batch
appends its changes as a partition of its own, and reading picks each key's
highest-ranked change. No batch touches what an earlier one wrote, and a batch
that runs again replaces only its own partition, so neither a lost executor nor a
replayed micro-batch can harm stored rows. ``compact`` moves the
table to a folder without outdated changes when many batches have piled up.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.sources.versions import current_folder, new_folder, read_current, run_number, switch
from rentscope.sources.workspace import checkpoint_base

BATCH = "_batch"
DELETED = "_deleted"


def write_stage(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the Parquet table at ``path`` with ``df`` and return a reader. What an
    earlier call returned keeps its rows, and if this one fails the table does."""
    folder = new_folder()
    df.write.partitionBy(*partition_by).parquet(f"{path}/{folder}")
    switch(df.sparkSession, path, folder)
    return df.sparkSession.read.parquet(f"{path}/{folder}")


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """The table that ``write_stage`` last wrote at ``path``."""
    return read_current(spark, path)


def materialise(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a reliable checkpoint (in the session's shared
    checkpoint folder) and return a frame reading it. Persisting first keeps
    the checkpoint write from recomputing the plan; the cached copy is
    dropped afterwards. Use it where a plan would otherwise be recomputed
    several times or its lineage grows with each iteration."""
    checkpoint_base(df.sparkSession)  # names a folder where the session has none
    cached = df.persist()
    saved = cached.checkpoint(eager=True)
    cached.unpersist()
    return saved


def append_stage(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def table_exists(spark: SparkSession, path: str) -> bool:
    """True once a Parquet table has been committed at ``path``: a batch
    write, a dynamic partition overwrite or a streaming file sink. A missing
    folder, or one holding only uncommitted temporary files, has no readable
    data files and reads as absent."""
    from pyspark.errors import AnalysisException

    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def write_batch(df: DataFrame, path: str, batch: int) -> None:
    """Write ``df`` as the partition ``batch`` of the table at ``path``; a batch that
    runs again replaces its own earlier output instead of adding to it."""
    (
        df.withColumn(BATCH, F.lit(batch).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BATCH)
        .parquet(path)
    )


@dataclass(frozen=True)
class ChangeTable:
    """A table at ``path`` with one current row per ``keys``: the change with the
    highest ``rank`` (SQL expressions compared in turn), then of the latest batch.
    A change whose ``_deleted`` is true removes its key."""

    path: str
    keys: tuple[str, ...]
    rank: tuple[str, ...] = ()

    def folder(self, spark: SparkSession) -> str:
        """Where the changes are now."""
        return current_folder(spark, self.path) or f"{self.path}/data/first"

    def add(self, changes: DataFrame, batch: int | None = None) -> None:
        """Append ``changes`` as one batch (a micro-batch's id, or a new run)."""
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        write_batch(changes, self.folder(changes.sparkSession), run_number() if batch is None else batch)

    def exists(self, spark: SparkSession) -> bool:
        return table_exists(spark, self.folder(spark))

    def changes(self, spark: SparkSession) -> DataFrame:
        """Every stored change, with ``_deleted`` and ``_batch``."""
        return spark.read.parquet(self.folder(spark))

    def latest(self, changes: DataFrame) -> DataFrame:
        """The winning change of each key, deletions included."""
        order = [*[F.expr(e) for e in self.rank], F.col(BATCH)]
        others = [c for c in changes.columns if c not in self.keys]
        return latest_per_key(changes, self.keys, order, others).select(*changes.columns)

    def rows(self, spark: SparkSession) -> DataFrame:
        """The current rows."""
        return self.latest(self.changes(spark)).where(~F.col(DELETED)).drop(DELETED, BATCH)

    def compact(self, spark: SparkSession) -> None:
        """Leave out the changes that later ones have replaced. The last batch stays
        whole, with what it met, so a stream that has to repeat it gets the same
        result. Run it while no job writes to the table; readers may go on."""
        changes = self.changes(spark)
        last = changes.agg(F.max(BATCH)).first()[0]
        kept = self.latest(changes.where(F.col(BATCH) < last)).unionByName(changes.where(F.col(BATCH) == last))
        folder = new_folder()
        kept.write.partitionBy(BATCH).parquet(f"{self.path}/{folder}")
        switch(spark, self.path, folder)


def record(rows: DataFrame, path: str) -> DataFrame:
    """Append to the table at ``path`` the ``rows`` it lacks, and return all it
    holds. Repeated rows count: of a row given three times and stored twice, one is
    added. Input that restates earlier input, wholly or in part, adds only the rest."""
    spark = rows.sparkSession
    if table_exists(spark, path):
        rows = rows.exceptAll(spark.read.parquet(path))
    append_stage(rows, path)
    return spark.read.parquet(path)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[F.Column], columns: Sequence[str]
) -> DataFrame:
    """One row per key: the row that sorts last by ``order`` (a list of
    columns compared left to right). Rows combine where they are read, so a key
    holding many rows does not land whole in one task."""
    row = F.struct(*[F.col(c) for c in columns])
    rank = F.struct(*order)
    picked = df.groupBy(*keys).agg(F.max_by(row, rank).alias("_row"))
    return picked.select(*keys, *[F.col("_row")[c].alias(c) for c in columns if c not in keys])
