"""Imputation models learned with grouped aggregations.

Both models predict, for a cell of feature values, the statistic that is
optimal on the labelled rows of that cell: the most common label for
bedroom counts (best share of exact hits) and the median for rents (least
absolute error). Cells are nested inside the coarser groupings used as
fallbacks, so the in-sample fit is never worse than the fallback's, and
cells without labels fall back to coarser cells. Everything runs as hash
aggregations and equi-joins on small model tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.amounts import first_number, plain_number
from rentscope.functions.ids import first_element
from rentscope.plans import inputs
from rentscope.sources.stage import latest_per_key

MEDIAN_ACCURACY = 100_000


def _mode_table(labelled: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Most common label per cell (ties to the smaller label)."""
    counts = labelled.groupBy(*keys, "label").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy(*keys).agg(
        F.max_by("label", F.struct(F.col("n"), -F.col("label"))).alias(name)
    )


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join on keys where NULL matches NULL (a NULL feature is a value)."""
    renamed = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = [F.col(k).eqNullSafe(F.col(f"_k_{k}")) for k in keys]
    return left.join(renamed, cond, "left").drop(*[f"_k_{k}" for k in keys])


def bedrooms_imputation_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predicted bedroom count (0 to 10) for every listing id, learned from
    room type and guest capacity of the listings that state a count."""
    listings = inputs.listings(spark, source_dir).dropDuplicates(["id"])
    rows = listings.select(
        "id", "room_type", "accommodates",
        F.round(plain_number("bedrooms")).try_cast("int").alias("label"),
    )
    labelled = rows.where(F.col("label").isNotNull())
    fine = _mode_table(labelled, ["room_type", "accommodates"], "_fine")
    coarse = _mode_table(labelled, ["room_type"], "_coarse")
    # The overall most common label, as a scalar subquery.
    overall = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("n")).agg(
        F.max_by("label", F.struct(F.col("n"), -F.col("label")))).scalar()
    scored = _join_null_safe(_join_null_safe(rows, fine, ["room_type", "accommodates"]), coarse, ["room_type"])
    predicted = F.coalesce("_fine", "_coarse", overall, F.lit(1))
    return scored.select(
        "id",
        F.col("label").isNotNull().alias("labelled"),
        F.least(F.greatest(predicted, F.lit(0)), F.lit(10)).cast("int").alias("predicted_bedrooms"),
    )


def _median_table(labelled: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return labelled.groupBy(*keys).agg(F.percentile_approx("label", 0.5, MEDIAN_ACCURACY).alias(name))


def long_term_rent_model(spark: SparkSession, source_dir: str, min_rent: float = 50.0) -> DataFrame:
    """Estimated rent for every advert id, learned from area, capacity,
    property type and four-character postcode prefix of adverts whose rent
    reads as at least ``min_rent``."""
    adverts = inputs.adverts(spark, source_dir).withColumn("_id", first_element("_id")).where(
        F.col("_id").isNotNull()
    )
    cols = ["postalCode", "propertyType", "areaSqm", "matchCapacity", "rent", "crawledAt"]
    latest = latest_per_key(adverts, ["_id"], [F.col("crawledAt").isNotNull(), F.col("crawledAt")], cols)
    rows = latest.select(
        "_id",
        F.substring("postalCode", 1, 4).alias("prefix"),
        "propertyType",
        first_number("areaSqm").alias("area"),
        first_number("matchCapacity").alias("capacity"),
        F.when(first_number("rent") >= min_rent, first_number("rent")).alias("label"),
    )
    labelled = rows.where(F.col("label").isNotNull())
    levels = [
        (["prefix", "propertyType", "area", "capacity"], "_m0"),
        (["prefix", "propertyType", "area"], "_m1"),
        (["prefix", "propertyType"], "_m2"),
        (["prefix"], "_m3"),
    ]
    scored = rows
    for keys, name in levels:
        scored = _join_null_safe(scored, _median_table(labelled, keys, name), keys)
    overall = labelled.agg(F.percentile_approx("label", 0.5, MEDIAN_ACCURACY)).scalar()
    predicted = F.coalesce("_m0", "_m1", "_m2", "_m3", overall, F.lit(min_rent))
    return scored.select("_id", F.col("label").isNotNull().alias("labelled"),
                         predicted.cast("double").alias("predicted_rent"))
