"""Polygon geometry with Spark's higher-order array functions.

Coordinates are plain longitude (x) and latitude (y) degrees. A polygon is an
array of rings (the first the outer ring, the rest holes); a ring is an
array of [x, y] positions. All computations run as JVM expressions over the
arrays: shoelace sums for areas and centroids, ray casting for containment.
Rings may be given closed (GeoJSON) or open; both give the same results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.sources.stage import materialise

POLYGON = "array<array<array<double>>>"
MULTI_POLYGON = "array<array<array<array<double>>>>"
# Largest shape grid broadcast to every executor, counted in edges (32 bytes each
# as four doubles): about 100 MB.
BROADCAST_MAX_EDGES = 3_000_000
# Degrees by which edges near a cell's side count as in it, far above rounding errors.
MARGIN = 1e-9
# Keys over which points without a place are spread.
NULL_KEY_SPREAD = 1024


def polygons_of(geometry_type: Column, coordinates: Column) -> Column:
    """The geometry as an array of polygons (a Polygon gives one)."""
    return (
        F.when(geometry_type == "Polygon", F.array(F.from_json(coordinates, POLYGON)))
        .when(geometry_type == "MultiPolygon", F.from_json(coordinates, MULTI_POLYGON))
    )


def _edges(ring: Column, fn, ox: Column | None = None, oy: Column | None = None) -> Column:
    """Fold ``fn(acc, xi, yi, xj, yj)`` over the ring's edges, j = i + 1 mod n,
    with coordinates taken relative to (ox, oy) when given."""
    n = F.size(ring)
    idx = F.sequence(F.lit(0), n - 1)
    ox = F.lit(0.0) if ox is None else ox
    oy = F.lit(0.0) if oy is None else oy

    def step(acc, i):
        a = F.element_at(ring, i + 1)
        b = F.element_at(ring, F.pmod(i + 1, n) + 1)
        return fn(acc, a[0] - ox, a[1] - oy, b[0] - ox, b[1] - oy)

    return idx, step


def ring_moments(ring: Column, ox: Column | None = None, oy: Column | None = None) -> Column:
    """struct(a2, mx, my): twice the signed area and the first moments
    (times 6A) of a ring, from the shoelace formula, relative to (ox, oy).
    Summing relative to a nearby vertex keeps the products small, so the
    area of a small shape far from (0, 0) keeps its precision."""
    idx, step = _edges(
        ring,
        lambda acc, xi, yi, xj, yj: F.struct(
            (acc["a2"] + (xi * yj - xj * yi)).alias("a2"),
            (acc["mx"] + (xi + xj) * (xi * yj - xj * yi)).alias("mx"),
            (acc["my"] + (yi + yj) * (xi * yj - xj * yi)).alias("my"),
        ),
        ox,
        oy,
    )
    zero = F.struct(F.lit(0.0).alias("a2"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    return F.aggregate(idx, zero, step)


def polygon_area_and_moments(polygon: Column) -> Column:
    """struct(area, sx, sy) of a polygon: outer area minus hole areas and the
    area-weighted centroid sums (centroid = sx / area, sy / area)."""
    ox, oy = polygon[0][0][0], polygon[0][0][1]

    def ring_term(ring, k):
        m = ring_moments(ring, ox, oy)
        area = F.abs(m["a2"]) / 2
        sign = F.when(k == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        cx = F.when(m["a2"] != 0, ox + m["mx"] / (3 * m["a2"]))
        cy = F.when(m["a2"] != 0, oy + m["my"] / (3 * m["a2"]))
        return F.struct(
            (sign * area).alias("area"),
            F.coalesce(sign * area * cx, F.lit(0.0)).alias("sx"),
            F.coalesce(sign * area * cy, F.lit(0.0)).alias("sy"),
        )

    terms = F.transform(polygon, ring_term)
    zero = F.struct(F.lit(0.0).alias("area"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy"))
    return F.aggregate(
        terms,
        zero,
        lambda acc, t: F.struct(
            (acc["area"] + t["area"]).alias("area"),
            (acc["sx"] + t["sx"]).alias("sx"),
            (acc["sy"] + t["sy"]).alias("sy"),
        ),
    )


def in_ring(ring: Column, x: Column, y: Column) -> Column:
    """Ray casting: true when (x, y) is inside the ring (edges either way)."""
    idx, step = _edges(
        ring,
        lambda acc, xi, yi, xj, yj: acc
        + F.when(
            ((yi > y) != (yj > y)) & (x < (xj - xi) * (y - yi) / (yj - yi) + xi), F.lit(1)
        ).otherwise(F.lit(0)),
    )
    return F.aggregate(idx, F.lit(0), step) % 2 == 1


def in_polygon(polygon: Column, x: Column, y: Column) -> Column:
    """Inside the outer ring and outside every hole."""
    holes = F.slice(polygon, 2, F.greatest(F.size(polygon) - 1, F.lit(0)))
    return in_ring(polygon[0], x, y) & ~F.exists(holes, lambda h: in_ring(h, x, y))


def in_any_polygon(polygons: Column, x: Column, y: Column) -> Column:
    return F.exists(polygons, lambda p: in_polygon(p, x, y))


def _outlines(shapes: DataFrame) -> DataFrame:
    """One row per corner of every ring: the ring (shape, polygon, ring), the edge from
    this corner to the next one (xi, yi, xj, yj), and the x before it (xh)."""
    rings = shapes.select("_shape", F.posexplode("polygons").alias("polygon", "rings"))
    rings = rings.select("_shape", "polygon", F.posexplode("rings").alias("ring", "points")).withColumn("n", F.size("points"))

    def corner(point: Column, i: Column) -> Column:
        after = F.element_at("points", F.pmod(i + 1, F.col("n")) + 1)
        before = F.element_at("points", F.pmod(i - 1, F.col("n")) + 1)
        return F.struct(point[0].alias("xi"), point[1].alias("yi"), after[0].alias("xj"), after[1].alias("yj"),
                        before[0].alias("xh"))

    return rings.select("_shape", "polygon", "ring", F.explode(F.transform("points", corner)).alias("c")).select(
        "_shape", "polygon", "ring", "c.*")


def shape_cells(shapes: DataFrame, cell_deg: float, payload: list[str]) -> DataFrame:
    """One row per grid cell (cx, cy) with what is needed to tell which shapes contain
    a point in it. ``shapes`` needs ``polygons``; ``payload`` names the columns
    carried with each shape.

    A point is inside a ring if a line from it to the right crosses an odd number of
    edges. A cell keeps the ``edges`` whose box meets it. An edge further right is
    crossed if just one of its ends is above the point. Where two such edges join,
    their common end cancels out, so only ends where the outline passes the cell's
    column count: those in the cell's row are kept as ``ends``, and ``inside`` says
    whether the number of those above the row is odd. A cell within a shape thus
    holds no geometry at all."""
    shapes = materialise(shapes.withColumn("_shape", F.monotonically_increasing_id()))
    place = lambda v: F.floor(v / F.lit(cell_deg)).cast("long")
    # An edge lies to the right of the columns before this one.
    column = lambda a, b: place(F.least(a, b) - MARGIN)
    part = ["_shape", "polygon", "ring"]
    corners = _outlines(shapes).withColumns({"own": column(F.col("xi"), F.col("xj")), "last": column(F.col("xh"), F.col("xi"))})
    edge = F.struct("xi", "yi", "xj", "yj")
    edges = corners.where("yi != yj").select(
        *part, edge.alias("edge"), F.explode(F.sequence("own", place(F.greatest("xi", "xj") + MARGIN))).alias("cx"),
        F.sequence(place(F.least("yi", "yj")), place(F.greatest("yi", "yj"))).alias("rows"),
    ).select(*part, "cx", F.explode("rows").alias("cy"), "edge")
    ends = corners.where("own != last").select(
        *part, F.explode(F.sequence(F.least("own", "last"), F.greatest("own", "last") - 1)).alias("cx"),
        place(F.col("yi")).alias("cy"), F.col("yi").alias("end"))
    # An outline passes a column an even number of times: between the first and second,
    # third and fourth ... an odd number of ends is above.
    passes = ends.groupBy(*part, "cx").agg(F.array_sort(F.collect_list("cy")).alias("rows"))
    spans = F.transform(F.sequence(F.lit(0), F.size("rows") - 1, F.lit(2)), lambda k: F.struct(
        F.get("rows", k).alias("low"), F.get("rows", k + 1).alias("high")))
    inner = passes.select(*part, "cx", F.explode(spans).alias("s")).where("s.low < s.high").select(
        *part, "cx", F.explode(F.sequence(F.col("s.low"), F.col("s.high") - 1)).alias("cy"), F.lit(True).alias("inside"))
    parts = (
        edges.unionByName(ends, allowMissingColumns=True).unionByName(inner, allowMissingColumns=True)
        .groupBy(*part, "cx", "cy")
        .agg(F.coalesce(F.max("inside"), F.lit(False)).alias("inside"), F.collect_list("end").alias("ends"),
             F.collect_list("edge").alias("edges"))
    )
    polygons = parts.groupBy("_shape", "polygon", "cx", "cy").agg(
        F.collect_list(F.struct("ring", "inside", "ends", "edges")).alias("rings")
    ).where(F.exists("rings", lambda r: r["ring"] == 0))
    return polygons.join(shapes.select("_shape", *payload), "_shape").groupBy("cx", "cy").agg(
        F.collect_list(F.struct(*payload, "rings")).alias("_shapes"))


def _in_cell_part(ring: Column, x: Column, y: Column) -> Column:
    """Whether a ring contains a point, by what the point's cell keeps of it."""
    above = F.filter(ring["ends"], lambda end: end > y)
    crossed = F.filter(ring["edges"], lambda e: ((e["yi"] > y) != (e["yj"] > y)) & (
        x < (e["xj"] - e["xi"]) * (y - e["yi"]) / (e["yj"] - e["yi"]) + e["xi"]))
    return (ring["inside"].cast("int") + F.size(above) + F.size(crossed)) % 2 == 1


def locate_points(points: DataFrame, x: str, y: str, shapes: DataFrame, payload: list[str],
                  cell_deg: float = 0.01) -> DataFrame:
    """Add the payload of the shape containing each point (NULL if none).

    Shapes should not overlap; if several contain a point (on a shared edge),
    the one with the smallest payload wins, so results are deterministic."""
    # Built once: the size check and the join both read it.
    cells = materialise(shape_cells(shapes, cell_deg, payload))
    step = F.lit(cell_deg)
    # Points without a place match nothing; spread them over the join's partitions.
    placed = F.col(x).isNotNull() & F.col(y).isNotNull()
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in points.columns]), F.lit(NULL_KEY_SPREAD))
    pts = points.withColumns({
        "cx": F.when(placed, F.floor(F.col(x) / step).cast("long")).otherwise(spread),
        "cy": F.when(placed, F.floor(F.col(y) / step).cast("long")),
    })
    right = F.broadcast(cells) if stored_edges(cells) <= BROADCAST_MAX_EDGES else cells
    joined = pts.join(right, ["cx", "cy"], "left")
    contains = lambda r: _in_cell_part(r, F.col(x), F.col(y))
    hits = F.filter("_shapes", lambda s: F.exists(s["rings"], lambda r: (r["ring"] == 0) & contains(r)) & ~F.exists(
        s["rings"], lambda r: (r["ring"] > 0) & contains(r)))
    best = F.array_min(F.transform(hits, lambda s: F.struct(*[s[p].alias(p) for p in payload])))
    return joined.withColumns({p: best[p] for p in payload}).drop("cx", "cy", "_shapes")


def stored_edges(cells: DataFrame) -> int:
    """How many edges the cells hold, each ring of a cell counting as one more."""
    rings = lambda s: F.aggregate(s["rings"], F.lit(0).cast("long"), lambda n, r: n + 1 + F.size(r["edges"]))
    return cells.select(F.sum(F.aggregate("_shapes", F.lit(0).cast("long"), lambda n, s: n + rings(s)))).first()[0] or 0
