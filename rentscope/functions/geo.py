"""Distances and grid cells on the sphere."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0
METRES_PER_DEGREE = 2 * math.pi * EARTH_RADIUS_M / 360.0


def haversine_m(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in metres on a sphere of radius 6,371 km."""
    dlat = F.radians(lat2 - lat1)
    dlon = F.radians(lon2 - lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * F.pow(
        F.sin(dlon / 2), 2
    )
    return F.lit(2 * EARTH_RADIUS_M) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def cell_steps(max_m: float, max_abs_lat: float) -> tuple[float, float]:
    """Grid cell size in degrees (latitude, longitude) such that any two points
    within ``max_m`` metres lie in the same or adjacent cells, for points up to
    ``max_abs_lat`` degrees from the equator (plus one cell)."""
    lat_step = max_m / METRES_PER_DEGREE * 1.01
    reach = min(abs(max_abs_lat) + 2 * lat_step, 89.0)
    lon_step = lat_step / math.cos(math.radians(reach))
    return lat_step, lon_step


def grid_index(value: Column, step: float) -> Column:
    """Index of the grid band holding a coordinate; NULL for one off the globe."""
    return F.when(F.abs(value) <= 180, F.floor(value / F.lit(step)).cast("long"))


def cell_key(row: Column, col: Column) -> Column:
    """One long per grid cell, from its latitude band and longitude band."""
    return row * F.lit(1 << 32) + (col + F.lit(1 << 31))
