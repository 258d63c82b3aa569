"""Advert id handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_element(c: Column | str) -> Column:
    """First element of an array; NULL for a NULL, empty or NULL-led array.

    ``get`` returns NULL past the end instead of raising under ANSI mode.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.get(c, 0)
