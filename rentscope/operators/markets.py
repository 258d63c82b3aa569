"""Putting the two markets side by side.

Both markets are first reduced to one row per postcode, so every join here
is one-to-one on a postcode key and its size is bounded by the number of
postcodes, not the number of listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.operators.sequences import competition_rank

LONG_AVG, SHORT_AVG = "avg_long_term_income", "avg_short_term_income"
KEY = "postalCode"


def join_markets(long_avg: DataFrame, short_avg: DataFrame, long_key: str = "postalCode",
                 short_key: str = "zipcode") -> DataFrame:
    """Postcodes both markets share, with both averages. NULL keys drop out."""
    s = short_avg.withColumnRenamed(short_key, "_k")
    return long_avg.join(s, F.col(long_key) == F.col("_k"), "inner").select(
        F.col(long_key).alias(KEY), LONG_AVG, SHORT_AVG
    )


def order_by_income(df: DataFrame, by: str, key: str = KEY) -> DataFrame:
    """Highest ``by`` first, NULLs last, ties broken by the key ascending."""
    return df.orderBy(F.col(by).desc_nulls_last(), F.col(key).asc_nulls_last())


def top_postcodes(df: DataFrame, by: str, k: int = 20) -> DataFrame:
    """The k postcodes with the highest ``by`` and their 1-based rank.

    A top-k (sort plus limit) keeps at most k rows per task before the single
    final merge, so it never gathers the whole input in one place.
    """
    top = order_by_income(df, by).limit(k)
    w = Window.orderBy(F.col(by).desc_nulls_last(), F.col(KEY).asc_nulls_last())
    return top.select(F.row_number().over(w).alias("rank"), KEY, LONG_AVG, SHORT_AVG)


def chart_series(top_long: DataFrame, top_short: DataFrame) -> DataFrame:
    """Long form of the two rankings: (panel, rank, postalCode, market, income)."""
    panels = top_long.withColumn("panel", F.lit("long_term")).unionByName(
        top_short.withColumn("panel", F.lit("short_term"))
    )
    return panels.select(
        "panel",
        "rank",
        KEY,
        F.explode(
            F.array(
                F.struct(F.lit("long_term").alias("market"), F.col(LONG_AVG).alias("income")),
                F.struct(F.lit("short_term").alias("market"), F.col(SHORT_AVG).alias("income")),
            )
        ).alias("m"),
    ).select("panel", "rank", KEY, "m.market", "m.income")


def coverage(long_avg: DataFrame, short_avg: DataFrame) -> DataFrame:
    """Every non-NULL postcode in either market with both averages and
    which markets have rows for it."""
    lt = long_avg.where(F.col(KEY).isNotNull()).withColumn("_l", F.lit(True))
    st = (
        short_avg.where(F.col("zipcode").isNotNull())
        .withColumnRenamed("zipcode", KEY)
        .withColumn("_s", F.lit(True))
    )
    both = lt.join(st, KEY, "full_outer")
    return both.select(
        KEY,
        LONG_AVG,
        SHORT_AVG,
        F.when(F.col("_l") & F.col("_s"), "both")
        .when(F.col("_l"), "long_term_only")
        .otherwise("short_term_only")
        .alias("coverage"),
    )


def rank_gap(compared: DataFrame) -> DataFrame:
    """Each shared postcode's rank in each market and their difference."""
    ranked = competition_rank(compared, LONG_AVG, "long_term_rank")
    ranked = competition_rank(ranked, SHORT_AVG, "short_term_rank")
    return ranked.select(
        KEY,
        "long_term_rank",
        "short_term_rank",
        (F.col("long_term_rank") - F.col("short_term_rank")).alias("rank_gap"),
    )


def income_ratio(compared: DataFrame) -> DataFrame:
    """Short-term over long-term average income (a plain ratio, not a yield)."""
    ratio = F.when(F.col(LONG_AVG) != 0, F.col(SHORT_AVG) / F.col(LONG_AVG))
    return order_by_income(compared.withColumn("ratio", ratio), "ratio")
