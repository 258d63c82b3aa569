"""Market comparison jobs: per-postcode averages of both markets, their
join, rankings and derived views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.functions.postcodes import canonical_postcode, postcode_area
from rentscope.operators import cleaning, geocode, markets, nearby
from rentscope.operators.income import average_income, with_long_term_income, with_short_term_income
from rentscope.operators.markets import KEY, LONG_AVG, SHORT_AVG
from rentscope.plans import inputs
from rentscope.sources.stage import materialise, write_stage
from rentscope.sources.workspace import table_location


def long_term_averages(spark: SparkSession, source_dir: str,
                       fill: Sequence[str] = cleaning.INCOME_AMOUNTS) -> DataFrame:
    """Mean long-term income and advert count per postcode as written."""
    return average_income(inputs.long_term_incomes(spark, source_dir, fill), KEY, LONG_AVG, "n_adverts")


def short_term_averages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean short-term income and listing count per repaired postcode."""
    return average_income(inputs.short_term_incomes(spark, source_dir), "zipcode", SHORT_AVG, "n_listings")


def long_term_income_by_postcode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean monthly long-term income (rent + additional costs + registration
    fee) per advert postcode, with the number of adverts."""
    return long_term_averages(spark, source_dir).select(KEY, LONG_AVG, "n_adverts")


def short_term_income_by_postcode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean short-term income per repaired postcode, with the listing count."""
    return short_term_averages(spark, source_dir).select("zipcode", SHORT_AVG, "n_listings")


def _compare(spark: SparkSession, source_dir: str, name: str,
             long_avg: DataFrame, short_avg: DataFrame) -> DataFrame:
    """Write both averages, join them, write the comparison, read it back.

    The two averages are independent jobs, so they are submitted together
    from two threads and Spark's scheduler runs their tasks side by side.
    """
    from concurrent.futures import ThreadPoolExecutor

    targets = [(long_avg, table_location(spark, source_dir, f"{name}/long_term_averages")),
               (short_avg, table_location(spark, source_dir, f"{name}/short_term_averages"))]
    with ThreadPoolExecutor(max_workers=2) as pool:
        lt, st = pool.map(lambda t: write_stage(*t), targets)
    joined = markets.join_markets(lt, st)
    result = write_stage(joined, table_location(spark, source_dir, f"{name}/comparison"))
    return markets.order_by_income(result, SHORT_AVG)


def comparison_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The comparison's rows, computed without storing anything: the input
    of the rankings and derived views, which leave the stored comparison
    tables to ``compare_markets``."""
    return markets.join_markets(long_term_averages(spark, source_dir), short_term_averages(spark, source_dir))


def compare_markets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average long-term and short-term income per postcode for the postcodes
    both markets share, highest short-term income first. Writes the two
    per-market averages and the comparison as Parquet tables."""
    return _compare(spark, source_dir, "market_comparison",
                    long_term_averages(spark, source_dir), short_term_averages(spark, source_dir))


def compare_markets_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """The comparison with only rent filled: a missing fee leaves an advert's
    income NULL, and the mean skips it."""
    return _compare(spark, source_dir, "market_comparison_rent_only",
                    long_term_averages(spark, source_dir, fill=("rent",)),
                    short_term_averages(spark, source_dir))


def compare_markets_normalised_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The comparison with both markets' postcodes normalised (non-alphanumeric
    characters removed, letters upper-cased) before grouping, so spaced or
    lower-case adverts join too."""
    lt = inputs.long_term_incomes(spark, source_dir).withColumn(KEY, canonical_postcode(KEY))
    st = inputs.short_term_incomes(spark, source_dir).withColumn("zipcode", canonical_postcode("zipcode"))
    return _compare(spark, source_dir, "market_comparison_normalised",
                    average_income(lt, KEY, LONG_AVG), average_income(st, "zipcode", SHORT_AVG))


def compare_markets_distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """The comparison with exact copies counted once: an advert row repeated
    verbatim and listing rows sharing an id (copies of one listing) each
    contribute a single income, so duplicated exports do not weight the
    averages."""
    adverts = inputs.adverts(spark, source_dir).dropDuplicates()
    lt = with_long_term_income(cleaning.clean_long_term(adverts))
    listings = inputs.listings(spark, source_dir).dropDuplicates(["id"])
    repaired = geocode.repair_zipcodes(listings, inputs.centres(spark, source_dir))
    st = with_short_term_income(cleaning.clean_short_term(repaired))
    return _compare(spark, source_dir, "market_comparison_distinct_rows",
                    average_income(lt, KEY, LONG_AVG), average_income(st, "zipcode", SHORT_AVG))


def top_long_term_postcodes(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k shared postcodes with the highest long-term average."""
    return markets.top_postcodes(comparison_rows(spark, source_dir), LONG_AVG, k)


def top_short_term_postcodes(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The k shared postcodes with the highest short-term average."""
    return markets.top_postcodes(comparison_rows(spark, source_dir), SHORT_AVG, k)


def comparison_chart_series(spark: SparkSession, source_dir: str, k: int = 20) -> DataFrame:
    """The data behind the two ranking charts, in long form."""
    compared = comparison_rows(spark, source_dir)
    return markets.chart_series(
        markets.top_postcodes(compared, LONG_AVG, k), markets.top_postcodes(compared, SHORT_AVG, k)
    )


def market_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every postcode seen in either market with both averages side by side."""
    return markets.coverage(long_term_averages(spark, source_dir), short_term_averages(spark, source_dir))


def rank_gap_by_postcode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each shared postcode's rank in both markets and the difference."""
    return markets.rank_gap(materialise(comparison_rows(spark, source_dir)))


def income_ratio_by_postcode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short-term over long-term average income per shared postcode."""
    return markets.income_ratio(comparison_rows(spark, source_dir))


def income_stats_by_postcode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per market and postcode: row and income counts and the spread of the
    incomes, to judge how far each average can be trusted."""
    return inputs.market_incomes(spark, source_dir).groupBy("market", "postcode").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count("income").alias("n_income"),
        F.min("income").alias("min_income"),
        F.max("income").alias("max_income"),
        F.avg("income").alias("avg_income"),
        F.stddev_samp("income").alias("stddev_income"),
    )


def room_type_income_by_postcode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short-term income per repaired postcode and room type."""
    return inputs.short_term_incomes(spark, source_dir).groupBy("zipcode", "room_type").agg(
        F.count(F.lit(1)).alias("n_listings"), F.avg("income").alias(SHORT_AVG)
    )


def _side_by_side(lt: DataFrame, st: DataFrame, key: str) -> DataFrame:
    lt = lt.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.avg("income").alias(LONG_AVG), F.count(F.lit(1)).alias("n_long_term")
    )
    st = st.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.avg("income").alias(SHORT_AVG), F.count(F.lit(1)).alias("n_short_term")
    )
    return lt.join(st, key, "inner").select(key, LONG_AVG, SHORT_AVG, "n_long_term", "n_short_term")


def pc4_market_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both markets per four-digit postcode area, highest short-term first."""
    lt = inputs.long_term_incomes(spark, source_dir).withColumn("pc4", postcode_area(KEY))
    st = inputs.short_term_incomes(spark, source_dir).withColumn("pc4", postcode_area("zipcode"))
    return markets.order_by_income(_side_by_side(lt, st, "pc4"), SHORT_AVG, "pc4")


def _district_average(rows: DataFrame, key: str, districts: DataFrame, average: str, count: str) -> DataFrame:
    """Mean income and rows per district, from sums per postcode, so that a
    postcode with very many rows meets the gazetteer as one."""
    sums = rows.groupBy(F.col(key).alias("postcode")).agg(
        F.sum("income").alias("total"), F.count("income").alias("known"), F.count(F.lit(1)).alias("n"))
    return sums.join(districts, "postcode").where("district IS NOT NULL").groupBy("district").agg(
        F.try_divide(F.sum("total"), F.sum("known")).alias(average), F.sum("n").alias(count))


def district_market_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both markets per city district, placing listings by the gazetteer
    district of their exact postcode."""
    districts = inputs.centres(spark, source_dir).select("postcode", "district")
    lt = _district_average(inputs.long_term_incomes(spark, source_dir), KEY, districts, LONG_AVG, "n_long_term")
    st = _district_average(inputs.short_term_incomes(spark, source_dir), "zipcode", districts, SHORT_AVG, "n_short_term")
    return lt.join(st, "district").select("district", LONG_AVG, SHORT_AVG, "n_long_term", "n_short_term")


def rent_per_sqm_by_postcode(spark: SparkSession, source_dir: str) -> DataFrame:
    """Average rent per square metre per advert postcode (unfilled amounts;
    rows need both rent and a positive area)."""
    from rentscope.functions.amounts import first_number

    adverts = inputs.adverts(spark, source_dir).select(
        KEY, first_number("rent").alias("rent"), first_number("areaSqm").alias("area")
    )
    counted = adverts.where(F.col("rent").isNotNull() & (F.col("area") > 0))
    return counted.groupBy(KEY).agg(
        F.count(F.lit(1)).alias("n_adverts"), F.avg(F.col("rent") / F.col("area")).alias("avg_rent_per_sqm")
    )


def nearby_rent_for_listings(spark: SparkSession, source_dir: str, radius_m: float = 500.0) -> DataFrame:
    """Each short-stay listing's nightly income beside the number and mean
    long-term income of the adverts within ``radius_m`` metres, to judge one home
    rather than a postcode. Copies of a listing (equal id) count once."""
    wanted = ("latitude", "longitude", "room_type", "price", "bedrooms")
    once = inputs.listings(spark, source_dir).groupBy("id").agg(F.min(F.struct(*wanted)).alias("r")).select("id", "r.*")
    homes = geocode.with_coordinates(with_short_term_income(cleaning.read_listing_numbers(once)))
    # A place off the globe is no place.
    known = nearby.on_globe(F.col("_lat"), F.col("_lon"))
    homes = homes.select("id", F.col("income").alias("short_term_income"),
                         F.when(known, F.col("_lat")).alias("lat"), F.when(known, F.col("_lon")).alias("lon"))
    amounts = cleaning.fill_amounts(cleaning.parse_amounts(inputs.adverts(spark, source_dir), cleaning.INCOME_AMOUNTS))
    adverts = with_long_term_income(amounts).select(
        F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.col("income").alias("value"),
    ).where(nearby.on_globe(F.col("lat"), F.col("lon")))
    near = nearby.sums_within(homes.select("lat", "lon").dropna(), adverts, radius_m)
    return homes.join(near, ["lat", "lon"], "left").select(
        "id", "short_term_income", F.coalesce("n", F.lit(0)).alias("n_adverts"),
        (F.col("total") / F.col("n")).alias(LONG_AVG))
