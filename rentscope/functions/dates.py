"""Availability periods of room adverts ('2024-02-20 - 2025-03-24',
'2023-07-26 - Indefinite period', 'Immediately - Indefinite period')."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PERIOD = r"(?s)^(.*?) - (.*)\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
OPEN_END = "Indefinite period"


def _part(c: Column, i: int) -> Column:
    return F.when(c.rlike(PERIOD), F.regexp_extract(c, PERIOD, i))


def iso_date(c: Column) -> Column:
    """The text as a date when it is an ISO date YYYY-MM-DD, else NULL."""
    return F.when(c.rlike(ISO_DATE), c.try_cast("date"))


def available_from(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return iso_date(_part(c, 1))


def available_until(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return iso_date(_part(c, 2))


def open_ended(c: Column | str) -> Column:
    """True for an open end, false for an end date, NULL otherwise."""
    c = F.col(c) if isinstance(c, str) else c
    end = _part(c, 2)
    return F.when(end == OPEN_END, F.lit(True)).when(iso_date(end).isNotNull(), F.lit(False))
