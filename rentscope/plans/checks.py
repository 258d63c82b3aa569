"""Data checks and the counts the cleaning reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.functions.amounts import plain_number
from rentscope.operators import cleaning, quality
from rentscope.operators.income import average_income, with_long_term_income, with_short_term_income
from rentscope.operators.markets import KEY, LONG_AVG, SHORT_AVG, join_markets
from rentscope.plans import inputs
from rentscope.sources.workspace import table_location


def check_stage_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the data checks on the raw inputs and on the rows of the ingest,
    cleaning and comparison jobs, one row per rule with its violation count
    and whether it passes.

    Builds the cleaned tables and the comparison anew, each from the one before, and
    checks their rows while they are written."""
    def build(table_name: str, df: DataFrame, rules: list[quality.Rule]) -> tuple[DataFrame, DataFrame]:
        return quality.write_checked(table_name, df, rules, table_location(spark, source_dir, f"checked/{table_name}"))

    raw_adverts = inputs.adverts(spark, source_dir)
    ingested = cleaning.flatten_id(raw_adverts)
    bedrooms = F.col("bedrooms")
    cleaned = [
        ("clean_long_term_adverts", inputs.long_term_clean(spark, source_dir),
         [quality.not_null(c) for c in ("rent", "additionalCostsRaw", "registrationCost")]),
        ("clean_short_term_listings", inputs.short_term_clean(spark, source_dir), [
            quality.max_length("zipcode", 6),
            quality.forbid("private_one_bedroom", "bedrooms",
                           cleaning.room_anomaly(F.col("room_type"), bedrooms, cleaning.PRIVATE_ROOM)),
            quality.forbid("shared_one_bedroom", "bedrooms",
                           cleaning.room_anomaly(F.col("room_type"), bedrooms, cleaning.SHARED_ROOM)),
        ]),
    ]
    with ThreadPoolExecutor(len(cleaned)) as pool:  # independent jobs, side by side
        (long_clean, long_report), (short_clean, short_report) = pool.map(lambda table: build(*table), cleaned)
    compared = join_markets(average_income(with_long_term_income(long_clean), KEY, LONG_AVG),
                            average_income(with_short_term_income(short_clean), "zipcode", SHORT_AVG))
    reports = [
        quality.run_rules("room_adverts", raw_adverts, [quality.non_empty()]),
        quality.run_rules("stay_listings", inputs.listings(spark, source_dir), [quality.non_empty()]),
        quality.run_rules("ingest_room_adverts", ingested,
                          [quality.has_type(ingested, "_id", T.StringType())]),
        long_report,
        short_report,
        build("compare_markets", compared, [quality.not_null(LONG_AVG), quality.not_null(SHORT_AVG)])[1],
    ]
    return reduce(DataFrame.unionByName, reports)


def cleaning_diagnostics(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row of counts: missing postcodes in both inputs, inconsistent
    private and shared rooms, rows left unresolved by the repair and rows
    kept by the room filter. Both inputs are tagged and counted in one
    aggregation."""
    repaired = inputs.repaired_listings(spark, source_dir)
    listing_rows = repaired.select(
        F.lit(False).alias("is_advert"),
        F.lit(None).cast("string").alias("postalCode"),
        "zipcode_raw", "zipcode", "room_type",
        plain_number("bedrooms").alias("beds"),
        plain_number("price").alias("price"),
    )
    advert_rows = inputs.adverts(spark, source_dir).select(
        F.lit(True).alias("is_advert"), "postalCode",
        *[F.lit(None).cast(t).alias(c) for c, t in
          (("zipcode_raw", "string"), ("zipcode", "string"), ("room_type", "string"),
           ("beds", "double"), ("price", "double"))],
    )
    rows = advert_rows.unionByName(listing_rows)
    listing, advert = ~F.col("is_advert"), F.col("is_advert")
    room, beds = F.col("room_type"), F.col("beds")
    dropped = F.coalesce(cleaning.inconsistent_private_room(room, beds), F.lit(False))
    return rows.agg(
        F.count_if(advert & F.col("postalCode").isNull()).alias("long_term_null_postcode"),
        F.count_if(listing & F.col("zipcode_raw").isNull()).alias("short_term_null_zipcode"),
        F.count_if(listing & F.coalesce(cleaning.room_anomaly(room, beds, cleaning.PRIVATE_ROOM), F.lit(False)))
        .alias("private_not_one_bedroom"),
        F.count_if(listing & (room == cleaning.PRIVATE_ROOM) & beds.isNull()).alias("private_null_bedrooms"),
        F.count_if(listing & F.coalesce(cleaning.room_anomaly(room, beds, cleaning.SHARED_ROOM), F.lit(False)))
        .alias("shared_not_one_bedroom"),
        F.count_if(listing & F.col("zipcode").isNull()).alias("unresolved_after_repair"),
        F.count_if(listing & ~dropped).alias("kept_after_room_filter"),
    )
