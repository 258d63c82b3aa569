"""Geocoder reply log and the lookup cache built from it.

A cache entry holds one postcode per coordinate pair (compared as text). A
reply that failed (an outage, a rate limit, a broken body) never hides a
usable one, so failed points can be asked again later, while a genuine miss
('not_found') is remembered.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.functions.postcodes import normalize_postcode
from rentscope.functions.replies import FAILED, FOUND, reply_outcome, reply_postcode
from rentscope.operators.calls import Caller, CallLimits
from rentscope.sources.stage import append_stage, record, table_exists

POINT = ("latitude", "longitude")
REPLY_COLUMNS = ("latitude", "longitude", "postcode", "outcome", "requested_at", "request_id")


def parse_replies(replies: DataFrame) -> DataFrame:
    """Each reply with the postcode it carries and its outcome."""
    with_pc = replies.withColumn("postcode", reply_postcode("body"))
    return with_pc.withColumn("outcome", reply_outcome("http_status", "body", "postcode"))


def cache_from_replies(parsed: DataFrame) -> DataFrame:
    """One entry per point: its latest usable reply, else its latest failure.

    Replies combine where they are read (max_by over a ranking struct), so a
    point asked many times does not gather its replies in one task.
    """
    rank = F.struct(
        (F.col("outcome") != FAILED).alias("usable"), F.col("requested_at"), F.col("request_id")
    )
    chosen = F.struct("postcode", "outcome", "requested_at")
    picked = parsed.groupBy(*POINT).agg(
        F.max_by(chosen, rank).alias("c"), F.count(F.lit(1)).alias("attempts")
    )
    return picked.select(
        *POINT,
        F.when(F.col("c.outcome") == FOUND, normalize_postcode(F.col("c.postcode"))).alias("postcode"),
        F.col("c.outcome").alias("outcome"),
        "attempts",
        F.col("c.requested_at").alias("chosen_at"),
    )


def store_replies(parsed: DataFrame, path: str) -> DataFrame:
    """Add the parsed replies that the table at ``path`` lacks, and return the cache
    entries of all it holds."""
    return cache_from_replies(record(parsed.select(*REPLY_COLUMNS), path))


def points_needing_call(points: DataFrame, cache: DataFrame) -> DataFrame:
    """Points without a usable cache entry (absent or failed), with a flag for
    a cached failure."""
    entries = cache.select(*POINT, (F.col("outcome") == FAILED).alias("_failed"))
    joined = points.join(entries, list(POINT), "left")
    return joined.where(F.col("_failed").isNull() | F.col("_failed")).withColumn(
        "cached_failure", F.coalesce(F.col("_failed"), F.lit(False))
    ).drop("_failed")


RESOLVED = T.StructType([
    T.StructField("latitude", T.StringType()),
    T.StructField("longitude", T.StringType()),
    T.StructField("postcode", T.StringType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("request_id", T.LongType()),
])


def resolve_points(
    points: DataFrame,
    resolver: Callable[[str, str], str | None],
    replies_path: str,
    limits: CallLimits = CallLimits(),
) -> DataFrame:
    """Look up points through ``resolver`` (latitude text, longitude text ->
    postcode or None), add the answers to the replies at ``replies_path`` and return
    the cache entries of all of them.

    Only distinct points without a usable cache entry are sent, as ``limits`` allows.
    An exception counts as a failure, so the point is asked again on a later run, as are
    points left when a task gave up. Task retries may repeat a call, which is harmless
    for a read-only lookup service; keep speculative execution off to hold the rate.
    """
    spark = points.sparkSession
    todo = points.select(*POINT).distinct()
    if table_exists(spark, replies_path):
        todo = points_needing_call(todo, cache_from_replies(spark.read.parquet(replies_path))).select(*POINT)

    def call(batches):
        caller = Caller(resolver, limits, TaskContext.get().partitionId())
        for pdf in batches:
            out = []
            for point, pc, error in caller.call_all(zip(pdf["latitude"], pdf["longitude"])):
                outcome = FAILED if error else FOUND if pc else "not_found"
                out.append((*point, pc, outcome, pd.Timestamp.now(tz="UTC"), None))
            yield pd.DataFrame(out, columns=list(REPLY_COLUMNS)).astype(
                {"request_id": "Int64", "requested_at": "datetime64[us, UTC]"})

    answers = todo.repartition(limits.tasks, *POINT).mapInPandas(call, RESOLVED)
    append_stage(answers, replies_path)
    return cache_from_replies(spark.read.parquet(replies_path))
