"""Document collection sink keyed by ``_id``.

With a document-store connector on the classpath (for example the MongoDB
Spark connector, format ``mongodb``), ``write_documents`` upserts through it:
each row replaces the document with the same ``_id`` or is inserted. Without
one, ``store_documents`` keeps the collection as a keyed Parquet table with
the same replace-or-insert semantics. Documents that it holds already are not
written again, so re-running an export leaves the collection unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.sources.stage import BATCH, DELETED, ChangeTable

# Connector options that turn a write into a replace-or-insert keyed by _id.
UPSERT_OPTIONS = {"operationType": "replace", "upsertDocument": "true", "idFieldList": "_id"}


def write_documents(df: DataFrame, fmt: str, options: dict[str, str]) -> None:
    """Upsert rows into a document collection through a Spark connector."""
    df.write.format(fmt).options(**{**UPSERT_OPTIONS, **options}).mode("append").save()


def document_table(path: str) -> ChangeTable:
    """The collection at ``path``: per ``_id`` the document crawled last (no time
    counts as earliest), on a tie the one stored last."""
    return ChangeTable(path, ("_id",), ("crawledAt IS NOT NULL", "crawledAt"))


def store_documents(df: DataFrame, path: str) -> DataFrame:
    """Replace-or-insert rows into the Parquet-backed collection at ``path``."""
    table, spark = document_table(path), df.sparkSession
    if table.exists(spark):
        # Digests stand for the documents, so that only new ones are shuffled whole.
        content = F.xxhash64(*[c for c in df.columns if c != "_id"]).alias("_content")
        held = table.latest(table.changes(spark).select("_id", "crawledAt", BATCH, DELETED, content))
        df = df.withColumn("_content", content).join(
            held.where(~F.col(DELETED)).select("_id", "_content"), ["_id", "_content"], "left_anti").drop("_content")
    table.add(df)
    return table.rows(spark)
