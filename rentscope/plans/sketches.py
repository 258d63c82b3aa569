"""Approximate statistics that stay cheap and bounded in memory at scale:
HyperLogLog distinct counts (Apache DataSketches, a compact binary sketch per
task) and Greenwald-Khanna quantiles, both merged map-side before any
shuffle. HLL sketches can also be stored and merged later with
``hll_union_agg``, so daily sketches add up to any period."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.ids import first_element
from rentscope.plans import inputs

# log2 of the distinct-count sketch size: 2^14 buckets, about 0.8% relative
# standard error.
HLL_LG_K = 14
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def _estimates(table: str, df: DataFrame, columns: dict[str, F.Column]) -> DataFrame:
    # Sketches skip empty text, so each value gets a character before it.
    agg = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), c.cast("string")), HLL_LG_K)).alias(f"_{i}")
                   for i, c in enumerate(columns.values())])
    rows = F.explode(F.array(*[
        F.struct(F.lit(table).alias("table_name"), F.lit(name).alias("column_name"),
                 F.col(f"_{i}").cast("double").alias("approx_distinct"))
        for i, name in enumerate(columns)
    ]))
    return agg.select(rows.alias("r")).select("r.*")


def approx_distinct_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct adverts, postcodes, listings and coordinate points."""
    adverts = inputs.adverts(spark, source_dir)
    listings = inputs.listings(spark, source_dir)
    # The pair as one text value (JSON keeps distinct pairs distinct).
    point = F.when(F.col("latitude").isNotNull() & F.col("longitude").isNotNull(),
                   F.to_json(F.struct("latitude", "longitude")))
    return reduce(DataFrame.unionByName, [
        _estimates("room_adverts", adverts, {"_id": first_element("_id"), "postalCode": F.col("postalCode")}),
        _estimates("stay_listings", listings, {
            "id": F.col("id"), "zipcode": F.col("zipcode"), "latitude,longitude": point,
        }),
    ])


def approx_income_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median and 90th percentile income per market and postcode."""
    incomes = inputs.market_incomes(spark, source_dir).where(F.col("income").isNotNull())
    q = incomes.groupBy("market", "postcode").agg(
        F.count(F.lit(1)).alias("n_income"),
        F.percentile_approx("income", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"),
    )
    return q.select("market", "postcode", "n_income", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))


def approx_heavy_postcodes(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Advert postcodes holding at least ``share`` of all adverts with a
    postcode. Counts are combined map-side per task, so a hot postcode never
    travels as raw rows; the total is a scalar subquery over the counts."""
    adverts = inputs.adverts(spark, source_dir).where(F.col("postalCode").isNotNull())
    counts = adverts.groupBy("postalCode").agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= F.lit(share) * total).select(
        "postalCode", F.col("n").cast("double").alias("est_count")
    )
