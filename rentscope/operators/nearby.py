"""Counts and sums over everything within a distance of each point.

Positions become metres on the three axes of the globe, so that neither the
poles nor the 180th meridian need care and a distance is plain arithmetic.
Facts are first summed per exact position, and positions that lie close
together form packs of limited size. A pack that lies wholly within reach of a
point counts as one row; only the packs that the circle's edge cuts are opened.
The work per point therefore follows the circle's edge, not the number of facts
inside it. A pack carries its positions along, so points and packs meet in one
join, by coarse areas, and what crosses the network is the points, once for each
area they reach, and the facts' positions, once.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.geo import EARTH_RADIUS_M

AXES = ("x", "y", "z")
CUBES_PER_RADIUS = 8
POSITIONS_PER_PACK = 64


def on_globe(lat: Column, lon: Column) -> Column:
    """True for coordinates that name a place, false for others and NULL."""
    return F.coalesce((F.abs(lat) <= 90) & (F.abs(lon) <= 180), F.lit(False))


def _with_axes(places: DataFrame) -> DataFrame:
    lat, lon, r = F.radians("lat"), F.radians("lon"), F.lit(EARTH_RADIUS_M)
    return places.withColumns({"x": r * F.cos(lat) * F.cos(lon), "y": r * F.cos(lat) * F.sin(lon), "z": r * F.sin(lat)})


def _cube(side: float) -> Column:
    return F.struct(*[F.floor(F.col(a) / side).alias(a) for a in AXES])


def _square_sum(terms: list[Column]) -> Column:
    return sum((t * t for t in terms[1:]), terms[0] * terms[0])


def _packs(facts: DataFrame, side: float) -> DataFrame:
    """The positions of ``facts``, in packs of neighbours within one cube: their
    bounds, their sums and the positions themselves."""
    places = _with_axes(
        facts.groupBy("lat", "lon").agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"))
    ).select(*AXES, "n", "total").withColumn("cube", _cube(side))
    place = F.row_number().over(Window.partitionBy("cube").orderBy(*AXES))
    return places.withColumn("pack", F.floor((place - 1) / POSITIONS_PER_PACK)).groupBy("cube", "pack").agg(
        *[F.min(a).alias(f"{a}0") for a in AXES], *[F.max(a).alias(f"{a}1") for a in AXES],
        F.sum("n").alias("n"), F.sum("total").alias("total"),
        F.collect_list(F.struct(*AXES, "n", "total")).alias("places"),
    )


def _areas_in_reach(points: DataFrame, radius_m: float) -> DataFrame:
    """Each point once for every cube of side ``radius_m`` that it reaches and that
    the globe's surface passes through."""
    around = points.withColumn("own", _cube(radius_m))
    for a in AXES:
        around = around.withColumn(f"_{a}", F.explode(F.array(*[F.col("own")[a] + i for i in (-1, 0, 1)])))
    low, high = ([(F.col(f"_{a}") + i) * radius_m for a in AXES] for i in (0, 1))
    zero, slack = F.lit(0.0), 1.0  # a metre more than needed, for rounding
    apart = _square_sum([F.greatest(lo - F.col(a), F.col(a) - hi, zero) for a, lo, hi in zip(AXES, low, high)])
    inner = _square_sum([F.greatest(lo, -hi, zero) for lo, hi in zip(low, high)])
    outer = _square_sum([F.greatest(-lo, hi) for lo, hi in zip(low, high)])
    return around.where(
        (apart <= (radius_m + slack) ** 2)
        & (inner <= (EARTH_RADIUS_M + slack) ** 2) & (outer >= (EARTH_RADIUS_M - slack) ** 2)
    ).select(*points.columns, F.struct(*[F.col(f"_{a}").alias(a) for a in AXES]).alias("area"))


def sums_within(points: DataFrame, facts: DataFrame, radius_m: float) -> DataFrame:
    """``n`` and ``total`` of the ``facts`` (lat, lon, value) within ``radius_m``
    metres, great-circle, of each distinct point (lat, lon) that has any. Both
    sides hold degrees on the globe (see ``on_globe``)."""
    chord = 2 * EARTH_RADIUS_M * math.sin(radius_m / (2 * EARTH_RADIUS_M))
    packs = _packs(facts, radius_m / CUBES_PER_RADIUS).withColumn(
        "area", F.struct(*[F.floor(F.col("cube")[a] / CUBES_PER_RADIUS).alias(a) for a in AXES]))
    around = _areas_in_reach(_with_axes(points.select("lat", "lon").distinct()), radius_m)

    nearest = _square_sum([F.greatest(F.col(f"{a}0") - F.col(a), F.col(a) - F.col(f"{a}1"), F.lit(0.0)) for a in AXES])
    farthest = _square_sum([F.greatest(F.col(a) - F.col(f"{a}0"), F.col(f"{a}1") - F.col(a)) for a in AXES])
    # Spark's size estimate misses that points multiply here, and a broadcast of
    # them would pass through the driver; a merge join never gathers a side.
    reached = around.hint("merge").join(packs, "area").where(nearest <= chord * chord)
    # A pack wholly within reach counts as one place, at the point itself.
    whole = F.array(F.struct(*AXES, "n", "total"))
    opened = reached.select("lat", "lon", *[F.col(a).alias(f"p{a}") for a in AXES],
                            F.inline(F.when(farthest <= chord * chord, whole).otherwise(F.col("places"))))
    apart = _square_sum([F.col(a) - F.col(f"p{a}") for a in AXES])
    return opened.where(apart <= chord * chord).groupBy("lat", "lon").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"))
