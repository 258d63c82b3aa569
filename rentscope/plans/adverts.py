"""Advert identity jobs: current state per advert, the document export and
groups of ids that belong to one advert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.ids import first_element
from rentscope.operators.components import connected_components
from rentscope.plans import inputs
from rentscope.sources import documents
from rentscope.sources.schemas import ROOM_ADVERTS
from rentscope.sources.stage import materialise, record, write_stage
from rentscope.sources.workspace import table_location
from rentscope.streaming.current import stream_latest_adverts, withdrawn_adverts

RECRAWL_FIELDS = ("postalCode", "rent", "additionalCostsRaw", "registrationCost", "deposit", "areaSqm",
                  "matchCapacity", "availability", "crawledAt")


def _crawl_rank(ts: str = "crawledAt") -> F.Column:
    """Latest crawl first, a missing time counting as the earliest."""
    return F.struct(F.col(ts).isNotNull(), F.col(ts))


def current_adverts(adverts: DataFrame) -> DataFrame:
    """One row per advert id: its latest crawl (of several at one time the one
    whose fields sort last, so that reruns agree), the crawl count and the first
    crawl time."""
    rows = adverts.withColumn("_id", first_element("_id")).where(F.col("_id").isNotNull())
    picked = rows.groupBy("_id").agg(
        F.max_by(F.struct(*RECRAWL_FIELDS), F.struct(_crawl_rank(), *RECRAWL_FIELDS)).alias("r"),
        F.count(F.lit(1)).alias("crawls"),
        F.min("crawledAt").alias("first_crawled_at"),
    )
    return picked.select("_id", *[F.col("r")[c].alias(c) for c in RECRAWL_FIELDS], "crawls", "first_crawled_at")


def merge_crawls(adverts: DataFrame, path: str) -> DataFrame:
    """Add the crawls that the table at ``path`` lacks, and return the current state
    of every advert over all of them."""
    crawls = adverts.select("_id", *RECRAWL_FIELDS)
    return current_adverts(record(crawls, path))


def merge_advert_recrawls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the current adverts: one row per advert id with its latest crawl, over all
    crawls seen so far; input that restates earlier crawls changes nothing."""
    merged = merge_crawls(inputs.adverts(spark, source_dir), table_location(spark, source_dir, "advert_crawls"))
    return write_stage(merged, table_location(spark, source_dir, "current_adverts"))


def export_advert_documents(
    spark: SparkSession, source_dir: str, connector: str | None = None, options: dict[str, str] | None = None
) -> DataFrame:
    """Upsert adverts, keyed by their flattened id, into the document
    collection; rows without an id are counted in a report table. With a
    ``connector`` (such as ``mongodb``) and its ``options``, documents go to that
    store, and the ones sent are returned; else the whole collection is."""
    adverts = inputs.adverts(spark, source_dir).withColumn("_id", first_element("_id"))
    skipped = adverts.where(F.col("_id").isNull()).agg(F.count(F.lit(1)).alias("skipped_null_id"))
    write_stage(skipped, table_location(spark, source_dir, "document_export_report"))
    cols = [f.name for f in ROOM_ADVERTS.fields if f.name != "_id"]
    newest = adverts.where(F.col("_id").isNotNull()).groupBy("_id").agg(
        F.max_by(F.struct(*cols), F.struct(_crawl_rank(), *cols)).alias("r")
    ).select("_id", *[F.col("r")[c].alias(c) for c in cols])
    if connector:
        newest = materialise(newest)
        documents.write_documents(newest, connector, options or {})
        return newest
    return documents.store_documents(newest, table_location(spark, source_dir, "advert_documents"))


def advert_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group advert ids linked by appearing in one id array (own id and
    aliases); each group is named by its smallest id."""
    ids = inputs.adverts(spark, source_dir).select(
        F.array_distinct(F.filter("_id", lambda x: x.isNotNull())).alias("ids")
    ).where(F.size("ids") > 0)
    # Link every id of an array to the array's smallest id; a lone id links to itself.
    edges = ids.select(F.array_min("ids").alias("src"), F.explode("ids").alias("dst")).distinct()
    comps = connected_components(edges)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("advert_id"), F.col("component").alias("group_id"), "group_size"
    )


def reconcile_advert_feeds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which adverts the batch export and the topic share, which only one of them
    has, which the topic has withdrawn, and which fields differ."""
    batch = merge_advert_recrawls(spark, source_dir).withColumnRenamed("_id", "advert_id").alias("b")
    stream = stream_latest_adverts(spark, source_dir).alias("s")
    withdrawn = withdrawn_adverts(spark, source_dir).withColumn("withdrawn", F.lit(True))
    fields = [c for c in RECRAWL_FIELDS if c != "crawledAt"]
    differing = F.array_compact(F.array(*[
        F.when(~F.col(f"b.{c}").eqNullSafe(F.col(f"s.{c}")), F.lit(c)) for c in fields]))
    on_batch, on_stream = F.col("b.crawls").isNotNull(), F.col("s.offset").isNotNull()
    sides = batch.join(stream, "advert_id", "full_outer").select(
        "advert_id", on_batch.alias("on_batch"), on_stream.alias("on_stream"),
        F.when(on_batch & on_stream, differing).alias("changed_fields"))
    status = (
        F.when(~F.col("on_batch"), "stream_only")
        .when(~F.col("on_stream"), F.when(F.col("withdrawn"), "withdrawn").otherwise("batch_only"))
        .when(F.size("changed_fields") == 0, "same")
        .otherwise("changed")
    )
    return sides.join(withdrawn, "advert_id", "left").select("advert_id", status.alias("status"), "changed_fields")
