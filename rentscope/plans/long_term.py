"""Long-term advert jobs: ingest, amount parsing, cleaning, availability and
the audits of the parse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.functions import dates
from rentscope.functions.amounts import first_number, grouped_number, has_several_digit_runs
from rentscope.functions.ids import first_element
from rentscope.functions.postcodes import postcode_area
from rentscope.operators import cleaning
from rentscope.plans import inputs
from rentscope.sources.schemas import ROOM_ADVERTS
from rentscope.sources.stage import write_stage
from rentscope.sources.tables import read_json_records
from rentscope.sources.workspace import table_location


def ingest_room_adverts(spark: SparkSession, source_dir: str, export: str | None = None) -> DataFrame:
    """Adverts read with the declared schema, the id array flattened to its
    first element, stored as a stage table. ``export`` names a raw JSON export (one
    object per line) to read in place of the stored table."""
    adverts = read_json_records(spark, export, ROOM_ADVERTS) if export else inputs.adverts(spark, source_dir)
    return write_stage(cleaning.flatten_id(adverts), table_location(spark, source_dir, "room_adverts_ids"))


def clean_long_term_adverts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The seven analysis columns with amounts parsed and missing income
    amounts filled with zero, stored as a stage table."""
    return write_stage(inputs.long_term_clean(spark, source_dir),
                       table_location(spark, source_dir, "long_term_clean"))


def clean_long_term_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cleaning with only rent filled; other missing amounts stay NULL."""
    return write_stage(inputs.long_term_clean(spark, source_dir, fill=("rent",)),
                       table_location(spark, source_dir, "long_term_clean_rent_only"))


def extract_advert_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The six numeric fields of every advert row as read from their text."""
    adverts = inputs.adverts(spark, source_dir)
    return adverts.select(
        first_element("_id").alias("_id"), *[first_number(c).alias(c) for c in cleaning.AMOUNT_COLUMNS]
    )


def amount_parse_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount texts holding several digit runs, where reading the first run
    may misstate the value ('€ 1.250,-' reads as 1)."""
    adverts = inputs.adverts(spark, source_dir)
    cells = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
        for c in cleaning.AMOUNT_COLUMNS
    ]))
    rows = adverts.select(first_element("_id").alias("_id"), cells.alias("c")).select("_id", "c.*")
    return rows.where(has_several_digit_runs("raw_value")).withColumn(
        "parsed_value", first_number("raw_value")
    ).select("_id", "column_name", "raw_value", "parsed_value")


def null_amount_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per advert row and income amount that is still NULL after the
    rent-only cleaning, with the raw text of that amount."""
    adverts = inputs.adverts(spark, source_dir)
    cells = F.explode(F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(c).alias("raw_value"),
            (F.coalesce(first_number(c), F.lit(0.0)) if c == "rent" else first_number(c)).alias("value"),
        )
        for c in cleaning.INCOME_AMOUNTS
    ]))
    rows = adverts.select(first_element("_id").alias("_id"), "postalCode", cells.alias("c"))
    return rows.where(F.col("c.value").isNull()).select("c.column_name", "_id", "postalCode", "c.raw_value")


def parse_availability_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Start date, end date and open-ended flag of every advert's availability."""
    return inputs.adverts(spark, source_dir).select(
        first_element("_id").alias("_id"),
        "availability",
        dates.available_from("availability").alias("available_from"),
        dates.available_until("availability").alias("available_until"),
        dates.open_ended("availability").alias("open_ended"),
    )


def availability_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adverts becoming available per month and four-digit area, and how many
    of them are open-ended."""
    rows = inputs.adverts(spark, source_dir).select(
        postcode_area("postalCode").alias("pc4"),
        dates.available_from("availability").alias("start"),
        dates.open_ended("availability").alias("open"),
    ).where(F.col("start").isNotNull())
    return rows.groupBy("pc4", F.trunc("start", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_adverts"), F.count_if(F.coalesce(F.col("open"), F.lit(False))).alias("n_open_ended")
    )


def rent_growth_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median asking rent per four-digit area and calendar month (UTC), and its
    change on the same month a year earlier. Thousands dots are read as such
    here, so that '€ 1.250,-' is a rent of 1250."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("crawledAt") / 86400).cast("int"))
    rents = inputs.adverts(spark, source_dir).select(
        postcode_area("postalCode").alias("pc4"), F.trunc(day, "month").alias("month"),
        grouped_number("rent").alias("rent"),
    ).dropna()
    medians = rents.groupBy("pc4", "month").agg(
        F.count(F.lit(1)).alias("n_rents"), F.median("rent").alias("median_rent"))
    # An area has one row a month, so its window stays small.
    months = F.year("month") * 12 + F.month("month")
    year_before = F.first("median_rent").over(Window.partitionBy("pc4").orderBy(months).rangeBetween(-12, -12))
    return medians.withColumn("yearly_change", F.try_divide(F.col("median_rent"), year_before) - 1)
