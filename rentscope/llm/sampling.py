"""A bounded sample of labelled rows to fit a model on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_RANGE = 1 << 40


def labelled_sample(labels: DataFrame, column: str, size: int) -> DataFrame:
    """At most ``size`` rows (doc_id, ``column``) with both values, chosen by a
    hash of the id, so that reruns agree. A first cut by the hash leaves about
    ``size`` rows to order, whatever the table's size."""
    known = labels.select("doc_id", column).where(F.col("doc_id").isNotNull() & F.col(column).isNotNull())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(_RANGE))
    share = (1.2 * size + 100) / max(1, known.count())
    if share < 1:
        known = known.where(place < int(share * _RANGE))
    return known.orderBy(place, "doc_id", column).limit(size)
