"""Cleaning of the two listing tables.

Long-term adverts carry their amounts as text ('€ 1.250,-', '14 m2', 'NA');
each amount is read as its first run of digits. Short-stay listings carry
every column as text; their postcodes are repaired (see ``geocode``) and
price and bedrooms are read as plain numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.functions.amounts import first_number, plain_number
from rentscope.functions.ids import first_element

# Text columns of an advert that hold a number.
AMOUNT_COLUMNS = ("deposit", "areaSqm", "matchCapacity", "registrationCost", "additionalCostsRaw", "rent")
# Amounts that make up the monthly income; a missing one counts as zero.
INCOME_AMOUNTS = ("registrationCost", "additionalCostsRaw", "rent")
# The columns the income analysis keeps from each table.
LONG_TERM_COLUMNS = (
    "postalCode", "areaSqm", "matchCapacity", "availability", "rent",
    "additionalCostsRaw", "registrationCost",
)
SHORT_TERM_COLUMNS = ("zipcode", "room_type", "accommodates", "bedrooms", "price", "review_scores_value")

PRIVATE_ROOM, SHARED_ROOM, ENTIRE_HOME = "Private room", "Shared room", "Entire home/apt"


def flatten_id(df: DataFrame, column: str = "_id") -> DataFrame:
    """Replace the id array by its first element (aliases are dropped)."""
    return df.withColumn(column, first_element(column))


def parse_amounts(df: DataFrame, columns: Sequence[str] = AMOUNT_COLUMNS) -> DataFrame:
    """Read each text column as its first run of digits, in one projection."""
    return df.withColumns({c: first_number(c) for c in columns})


def fill_amounts(df: DataFrame, columns: Sequence[str] = INCOME_AMOUNTS, value: float = 0.0) -> DataFrame:
    """Replace missing amounts with ``value``."""
    return df.fillna(value, subset=list(columns))


def select_long_term(df: DataFrame) -> DataFrame:
    return df.select(*LONG_TERM_COLUMNS)


def clean_long_term(raw: DataFrame, fill: Sequence[str] = INCOME_AMOUNTS) -> DataFrame:
    """Advert rows with numeric amounts, missing income amounts filled.

    ``fill=("rent",)`` fills only rent, so a missing fee leaves the income
    NULL; the default fills all three income amounts.
    """
    parsed = parse_amounts(raw.select(*LONG_TERM_COLUMNS, "deposit"))
    return select_long_term(fill_amounts(parsed, fill))


def select_short_term(df: DataFrame) -> DataFrame:
    return df.select(*SHORT_TERM_COLUMNS)


def read_listing_numbers(df: DataFrame, columns: Sequence[str] = ("price", "bedrooms")) -> DataFrame:
    """Read price and bedrooms as doubles; text that is not a plain number
    ('$1,200.00') becomes NULL."""
    return df.withColumns({c: plain_number(c) for c in columns})


def inconsistent_private_room(room_type: F.Column, bedrooms: F.Column) -> F.Column:
    """A private room without exactly one bedroom (NULL bedrooms included)."""
    return (room_type == PRIVATE_ROOM) & (bedrooms.isNull() | (bedrooms != 1.0))


def drop_inconsistent_rooms(df: DataFrame) -> DataFrame:
    """Drop private rooms whose bedroom count is not 1 or is unknown; every
    other row stays, NULL room types and shared rooms included."""
    bad = F.coalesce(inconsistent_private_room(F.col("room_type"), F.col("bedrooms")), F.lit(False))
    return df.where(~bad)


def clean_short_term(repaired: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Cleaned listings from rows whose ``zipcode`` is already repaired.

    ``keep`` names extra columns (such as the listing id) to carry along.
    """
    numbers = read_listing_numbers(repaired.select(*keep, *SHORT_TERM_COLUMNS))
    return drop_inconsistent_rooms(numbers)


def room_anomaly(room_type: F.Column, bedrooms_value: F.Column, kind: str) -> F.Column:
    """Rows of a room type whose known bedroom count is not 1."""
    return (room_type == kind) & bedrooms_value.isNotNull() & (bedrooms_value != 1.0)
