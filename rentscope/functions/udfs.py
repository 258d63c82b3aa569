"""Extension points for Python logic that has no built-in equivalent.

Both run as Arrow-batched pandas UDFs, never row-at-a-time Python UDFs.
They are the slow path: the library's own jobs use built-in expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def vectorised(fn: Callable[[Any], Any], return_type: T.DataType | str):
    """A column function applying ``fn`` to each value, executed in Arrow
    batches. An exception for one value gives NULL for that value."""

    def safe(v):
        try:
            return fn(v)
        except Exception:
            return None

    @F.pandas_udf(return_type)
    def apply(values: pd.Series) -> pd.Series:
        return values.map(safe)

    return apply


def register_resolver(spark: SparkSession, name: str, resolver: Callable[[str, str], str | None]):
    """Register ``name(latitude, longitude)`` as a SQL function returning the
    postcode ``resolver`` gives for the coordinate texts (NULL when it finds
    none or fails). For bulk lookups prefer
    ``rentscope.operators.replies.resolve_points``, which calls the resolver
    once per distinct uncached point and caches the answers."""

    def safe(lat, lon):
        try:
            return resolver(lat, lon)
        except Exception:
            return None

    @F.pandas_udf(T.StringType())
    def lookup(lat: pd.Series, lon: pd.Series) -> pd.Series:
        return pd.Series([safe(a, b) for a, b in zip(lat, lon)], dtype=object)

    return spark.udf.register(name, lookup)
