"""Postcode lookup from coordinates and postcode repair.

The nearest-centre lookup is a set-based Spark job instead of one service
call per row. The gazetteer of postcode centres is laid on a grid whose cells
are at least the search radius wide; every centre is listed in its own cell
and the eight around it, and each cell keeps the array of centres listed in
it. A point then needs one equi-join on its own cell, and the nearest centre
is picked from that array with higher-order functions, all inside the JVM.

When the gazetteer passes a row-count check it is broadcast, so points are
matched without any shuffle; otherwise both sides are hash-joined on the cell
and adaptive execution splits hot cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.functions.amounts import plain_number
from rentscope.functions.geo import cell_key, cell_steps, grid_index, haversine_m
from rentscope.functions.postcodes import (
    JUNK_POSTCODES,
    needs_lookup,
    postcode_class,
    repaired_postcode,
)

DEFAULT_RADIUS_M = 250.0
# Largest gazetteer broadcast to every executor. Each centre is listed in
# nine cells at roughly 40 bytes per entry, so this bounds the broadcast near
# 100 MB: sent once per executor, far cheaper than shuffling a large listings
# table by cell. A larger gazetteer is hash-joined instead.
BROADCAST_MAX_CENTRES = 300_000
# Buckets that spread rows without a cell over the join's partitions.
NULL_KEY_SPREAD = 1024


def gazetteer_profile(centres: DataFrame) -> tuple[int, float]:
    """Row count and largest absolute latitude of the gazetteer (one small job)."""
    row = centres.agg(F.count(F.lit(1)).alias("n"), F.max(F.abs("latitude")).alias("m")).first()
    return int(row["n"]), float(row["m"] or 0.0)


def centre_cells(centres: DataFrame, lat_step: float, lon_step: float) -> DataFrame:
    """One row per grid cell: the centres within one cell of it."""
    row = grid_index(F.col("latitude"), lat_step)
    col = grid_index(F.col("longitude"), lon_step)
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    return (
        centres.select(
            F.struct("postcode", "latitude", "longitude").alias("c"),
            row.alias("r"),
            col.alias("q"),
        )
        .withColumn("dr", F.explode(offsets))
        .withColumn("dq", F.explode(offsets))
        .select(cell_key(F.col("r") + F.col("dr"), F.col("q") + F.col("dq")).alias("_cell"), "c")
        .groupBy("_cell")
        .agg(F.collect_list("c").alias("_candidates"))
    )


def nearest_centre(
    points: DataFrame,
    lat: str,
    lon: str,
    centres: DataFrame,
    max_m: float = DEFAULT_RADIUS_M,
    postcode_col: str = "postcode",
    distance_col: str = "distance_m",
    active: F.Column | None = None,
) -> DataFrame:
    """Add the nearest centre's postcode within ``max_m`` metres and its
    distance; both NULL when no centre is in range, the point is NULL or
    ``active`` is false. Ties go to the smaller postcode."""
    n_centres, max_lat = gazetteer_profile(centres)
    lat_step, lon_step = cell_steps(max_m, max_lat)
    cells = centre_cells(centres, lat_step, lon_step)

    key = cell_key(grid_index(F.col(lat), lat_step), grid_index(F.col(lon), lon_step))
    if active is not None:
        key = F.when(active, key)
    pts = points.withColumn("_cell", key)
    if n_centres <= BROADCAST_MAX_CENTRES:
        joined = pts.join(F.broadcast(cells), "_cell", "left")
    else:
        # Rows without a cell would all hash to one partition; give them
        # distinct negative keys that match nothing.
        spread = -1 - F.pmod(F.xxhash64(*[F.col(c) for c in points.columns]), F.lit(NULL_KEY_SPREAD))
        pts = pts.withColumn("_cell", F.coalesce(F.col("_cell"), spread))
        joined = pts.join(cells, "_cell", "left")

    plat, plon = F.col(lat), F.col(lon)
    scored = F.transform(
        F.col("_candidates"),
        lambda c: F.struct(
            haversine_m(plat, plon, c["latitude"], c["longitude"]).alias("d"),
            c["postcode"].alias("p"),
        ),
    )
    best = F.array_min(F.filter(scored, lambda s: s["d"] <= F.lit(max_m)))
    return joined.withColumns({postcode_col: best["p"], distance_col: best["d"]}).drop(
        "_cell", "_candidates"
    )


def with_coordinates(df: DataFrame, lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Add ``_lat`` and ``_lon``: the coordinate texts read as plain numbers."""
    return df.withColumns({"_lat": plain_number(lat), "_lon": plain_number(lon)})


def coordinates_parse() -> F.Column:
    return F.col("_lat").isNotNull() & F.col("_lon").isNotNull()


def distinct_points(listings: DataFrame) -> DataFrame:
    """Distinct (latitude, longitude) text pairs whose coordinates both parse."""
    return (
        with_coordinates(listings.select("latitude", "longitude"))
        .where(coordinates_parse())
        .dropDuplicates(["latitude", "longitude"])
    )


def reverse_geocode(listings: DataFrame, centres: DataFrame, max_m: float = DEFAULT_RADIUS_M) -> DataFrame:
    """Nearest centre within ``max_m`` for each distinct listing point."""
    pts = distinct_points(listings)
    return nearest_centre(pts, "_lat", "_lon", centres, max_m).select(
        "latitude", "longitude", "postcode", "distance_m"
    )


def classify(listings: DataFrame, junk=JUNK_POSTCODES) -> DataFrame:
    return listings.withColumn("zipcode_class", postcode_class("zipcode", junk))


def repair_zipcodes(
    listings: DataFrame,
    centres: DataFrame,
    max_m: float = DEFAULT_RADIUS_M,
    junk=JUNK_POSTCODES,
) -> DataFrame:
    """Repair every listing's postcode; the row count is unchanged.

    Adds ``zipcode_raw`` (the text as given), ``zipcode_class`` and the
    looked-up ``_found`` postcode, and replaces ``zipcode`` with the repaired,
    normalised value. Only rows whose class needs a lookup are matched.
    """
    rows = with_coordinates(classify(listings, junk)).withColumn("zipcode_raw", F.col("zipcode"))
    active = needs_lookup(F.col("zipcode_class")) & coordinates_parse()
    looked = nearest_centre(rows, "_lat", "_lon", centres, max_m, "_found", "_found_m", active)
    return looked.withColumn(
        "zipcode", repaired_postcode("zipcode_raw", "zipcode_class", "_found")
    )


def repair_from_cache(listings: DataFrame, cache: DataFrame, junk=JUNK_POSTCODES) -> DataFrame:
    """Repair postcodes with a geocode cache keyed by the exact coordinate
    texts; points without a usable (found) entry stay NULL. Only rows whose
    class needs a lookup are joined."""
    usable = cache.where(F.col("outcome") == "found").select(
        "latitude", "longitude", F.col("postcode").alias("_found")
    )
    rows = classify(listings, junk).withColumn("zipcode_raw", F.col("zipcode"))
    active = needs_lookup(F.col("zipcode_class")) & F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    joined = rows.where(active).join(usable, ["latitude", "longitude"], "left").unionByName(
        rows.where(~active).withColumn("_found", F.lit(None).cast("string")))
    return joined.withColumn("zipcode", repaired_postcode("zipcode_raw", "zipcode_class", "_found"))
