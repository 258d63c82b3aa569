"""Reading numbers out of free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of ASCII digits; only the first run of a text is read as its amount.
DIGIT_RUN = r"([0-9]+)"

# A plain decimal number with optional sign and surrounding white space,
# such as '1', '1.0', ' 95 ' or '-2.5'. '$1,200.00' and '52,37' are not plain.
PLAIN_NUMBER = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\s*\z"

# A dot between digits that exactly three digits follow.
THOUSANDS_DOT = r"(?<=[0-9])\.(?=[0-9]{3}(?![0-9]))"

# Two digit runs separated by anything else, such as '€ 1.250,-' or '12,50'.
SEVERAL_DIGIT_RUNS = r"[0-9][^0-9]+[0-9]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_number(c: Column | str) -> Column:
    """The first run of ASCII digits as a double, NULL when there is none.

    '€ 1.250,-' gives 1, '12,50' gives 12, '-5' gives 5 and 'NA' gives NULL:
    thousands separators, decimal commas and signs are deliberately ignored,
    as the amount columns are read throughout the pipeline.
    """
    run = F.regexp_extract(_col(c), DIGIT_RUN, 1)
    return F.when(run != "", run.try_cast("double"))


def grouped_number(c: Column | str) -> Column:
    """The first number as a double, its thousands dots read as such: '€ 1.250,-'
    gives 1250 and '€ 650,50' gives 650; NULL when there is no digit."""
    return first_number(F.regexp_replace(_col(c), THOUSANDS_DOT, ""))


def plain_number(c: Column | str) -> Column:
    """The text as a double when it is a plain decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_NUMBER), F.trim(c, F.lit(" \t\n\r\f")).try_cast("double"))


def has_several_digit_runs(c: Column | str) -> Column:
    """True when the text holds two or more separate runs of digits."""
    return F.coalesce(_col(c).rlike(SEVERAL_DIGIT_RUNS), F.lit(False))
