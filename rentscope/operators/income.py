"""Income per listing and per postcode."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.operators.cleaning import ENTIRE_HOME


def long_term_income(rent: Column, extra: Column, fee: Column) -> Column:
    """Monthly income of an advert: rent, additional costs and registration
    fee. The deposit is not income; any NULL term gives NULL."""
    return rent + extra + fee


def short_term_income(room_type: Column, price: Column, bedrooms: Column) -> Column:
    """Nightly income of a listing: price times bedrooms, except that a whole
    home with 0 or unknown bedrooms earns its price."""
    whole_home_no_count = (room_type == ENTIRE_HOME) & (bedrooms.isNull() | (bedrooms == 0.0))
    return F.when(F.coalesce(whole_home_no_count, F.lit(False)), price).otherwise(price * bedrooms)


def with_long_term_income(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "income", long_term_income(F.col("rent"), F.col("additionalCostsRaw"), F.col("registrationCost"))
    )


def with_short_term_income(df: DataFrame) -> DataFrame:
    return df.withColumn("income", short_term_income(F.col("room_type"), F.col("price"), F.col("bedrooms")))


def average_income(df: DataFrame, key: str, alias: str, count_alias: str | None = None) -> DataFrame:
    """Mean non-NULL income per key (a NULL key forms one group). One hash
    aggregation with map-side partial sums, so a hot postcode is combined
    inside each task before the shuffle."""
    aggs = [F.avg("income").alias(alias)]
    if count_alias:
        aggs.append(F.count(F.lit(1)).alias(count_alias))
    return df.groupBy(key).agg(*aggs)
