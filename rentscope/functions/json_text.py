"""Telling whether a text is exactly one JSON value."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _values(text: Column, kind: str) -> Column:
    # As the only element of an array, so that text after the value is an error.
    return F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{kind}>")


def is_json(text: Column) -> Column:
    """True for exactly one JSON value of any type, false otherwise and for NULL."""
    return F.coalesce(F.size(_values(text, "string")) == 1, F.lit(False))


def is_json_object(text: Column) -> Column:
    """True for exactly one JSON object, false otherwise and for NULL."""
    objects = _values(text, "struct<_any: string>")
    return F.coalesce((F.size(objects) == 1) & F.get(objects, F.lit(0)).isNotNull(), F.lit(False))
