"""Inputs shared by the jobs: the raw tables and their cleaned forms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.operators import cleaning, geocode, income
from rentscope.sources.tables import read_table


def adverts(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "room_adverts")


def listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "stay_listings")


def centres(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "postcode_centres")


def replies(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "geocoder_replies")


def geocoder_service(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "geocoder_service")


def geo_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "geo_documents")


def topic(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "advert_topic")


def long_term_clean(spark: SparkSession, source_dir: str,
                    fill: Sequence[str] = cleaning.INCOME_AMOUNTS) -> DataFrame:
    return cleaning.clean_long_term(adverts(spark, source_dir), fill)


def repaired_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return geocode.repair_zipcodes(listings(spark, source_dir), centres(spark, source_dir))


def short_term_clean(spark: SparkSession, source_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    return cleaning.clean_short_term(repaired_listings(spark, source_dir), keep)


def long_term_incomes(spark: SparkSession, source_dir: str,
                      fill: Sequence[str] = cleaning.INCOME_AMOUNTS) -> DataFrame:
    """Cleaned adverts with their ``income``."""
    return income.with_long_term_income(long_term_clean(spark, source_dir, fill))


def short_term_incomes(spark: SparkSession, source_dir: str, keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned listings with their ``income``."""
    return income.with_short_term_income(short_term_clean(spark, source_dir, keep))


def market_incomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both markets' incomes in one frame: (market, postcode, income)."""
    lt = long_term_incomes(spark, source_dir).select(
        F.lit("long_term").alias("market"), F.col("postalCode").alias("postcode"), "income"
    )
    st = short_term_incomes(spark, source_dir).select(
        F.lit("short_term").alias("market"), F.col("zipcode").alias("postcode"), "income"
    )
    return lt.unionByName(st)
