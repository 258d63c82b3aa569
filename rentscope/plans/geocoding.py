"""Jobs over the reverse-geocoder reply log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.postcodes import needs_lookup
from rentscope.operators import geocode, replies
from rentscope.plans import inputs
from rentscope.sources.stage import BATCH, table_exists, write_batch, write_stage
from rentscope.sources.versions import run_number
from rentscope.sources.workspace import table_location


def parse_geocoder_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    """The postcode in each reply and whether the call found one, found none
    or failed."""
    return replies.parse_replies(inputs.replies(spark, source_dir)).select(
        "request_id", "latitude", "longitude", "postcode", "outcome"
    )


def geocode_cache(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cache entries the reply log gives (not stored)."""
    return replies.cache_from_replies(replies.parse_replies(inputs.replies(spark, source_dir)))


def build_geocode_cache(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the cache table: one postcode per coordinate pair, from all replies seen
    so far; outages stay apart from genuine misses."""
    parsed = replies.parse_replies(inputs.replies(spark, source_dir))
    cache = replies.store_replies(parsed, table_location(spark, source_dir, "geocoder_replies_seen"))
    return write_stage(cache, table_location(spark, source_dir, "geocode_cache"))


def repair_zipcodes_from_replies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing postcodes repaired with the service's cached replies in place
    of the gazetteer."""
    repaired = geocode.repair_from_cache(inputs.listings(spark, source_dir), geocode_cache(spark, source_dir))
    return repaired.select("id", "zipcode_raw", "zipcode_class", "zipcode")


def points_to_geocode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct points of rows needing a lookup that have no usable cached
    reply, with how many listing rows sit there."""
    return unresolved_points(spark, source_dir, geocode_cache(spark, source_dir)).select(
        "latitude", "longitude", "n_rows", "cached_failure"
    )


def unresolved_points(spark: SparkSession, source_dir: str, cache: DataFrame) -> DataFrame:
    """The points of rows needing a lookup that ``cache`` has no usable entry for."""
    rows = geocode.with_coordinates(geocode.classify(inputs.listings(spark, source_dir)))
    wanted = rows.where(needs_lookup("zipcode_class") & geocode.coordinates_parse())
    points = wanted.groupBy("latitude", "longitude").agg(F.count(F.lit(1)).alias("n_rows"))
    return replies.points_needing_call(points, cache)


def service_answers(points: DataFrame, service: DataFrame) -> DataFrame:
    """What the geocoding service says about each point now, one reply a point.
    ``service`` holds its answers; a point without one is a failed call."""
    first = service.groupBy("latitude", "longitude").agg(
        F.min_by(F.struct("http_status", "body"), "answer_id").alias("a"))
    asked = points.select("latitude", "longitude").join(first, ["latitude", "longitude"], "left")
    return replies.parse_replies(asked.select("latitude", "longitude", "a.*")).select(
        "latitude", "longitude", "postcode", "outcome", F.current_timestamp().alias("requested_at"),
        F.lit(None).cast("long").alias("request_id"))


def geocode_resolver_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ask the geocoding service once for every point that still needs a postcode,
    and write the cache with its answers. Answers are kept, so a later run asks only
    for new points and those that failed."""
    log = replies.parse_replies(inputs.replies(spark, source_dir)).select(*replies.REPLY_COLUMNS)
    path = table_location(spark, source_dir, "geocoder_answers")
    known = log.unionByName(spark.read.parquet(path).drop(BATCH)) if table_exists(spark, path) else log
    todo = unresolved_points(spark, source_dir, replies.cache_from_replies(known))
    this_run = run_number()
    write_batch(service_answers(todo, inputs.geocoder_service(spark, source_dir)), path, this_run)
    answers = spark.read.parquet(path)
    cache = replies.cache_from_replies(log.unionByName(answers.drop(BATCH)))
    asked = answers.where(F.col(BATCH) == this_run).select("latitude", "longitude", F.lit(True).alias("asked"))
    merged = cache.join(asked, ["latitude", "longitude"], "left").select(
        "latitude", "longitude", "postcode", "outcome", "attempts", F.coalesce("asked", F.lit(False)).alias("asked"))
    return write_stage(merged, table_location(spark, source_dir, "geocode_cache_resolved"))


def geocoder_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often the gazetteer lookup and the geocoding service agree on the
    points both have answered."""
    gaz = geocode.reverse_geocode(inputs.listings(spark, source_dir), inputs.centres(spark, source_dir))
    svc = geocode_cache(spark, source_dir).select("latitude", "longitude", F.col("postcode").alias("svc"))
    both = gaz.join(svc, ["latitude", "longitude"], "inner")
    g, s = F.col("postcode"), F.col("svc")
    label = (
        F.when(g.isNotNull() & s.isNotNull() & (g == s), "same")
        .when(g.isNotNull() & s.isNotNull() & (F.length(s) == 4) & (F.substring(g, 1, 4) == s), "same_area")
        .when(g.isNotNull() & s.isNotNull(), "differ")
        .when(g.isNotNull(), "gazetteer_only")
        .when(s.isNotNull(), "service_only")
        .otherwise("neither")
    )
    return both.groupBy(label.alias("agreement")).agg(F.count(F.lit(1)).alias("n_points"))
