"""GeoJSON features, polygon centroids and containment against plain
Python computations over the same documents."""

from __future__ import annotations

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from rentscope.operators import shapes
from rentscope.plans import shapes as shape_jobs


def documents(source):
    return pq.read_table(os.path.join(source, "geo_documents.parquet")).to_pylist()


def parsed_features(source):
    out = {}
    for doc in documents(source):
        try:
            fc = json.loads(doc["body"])
        except ValueError:
            continue
        for i, f in enumerate(fc["features"]):
            out[(doc["doc_id"], i)] = (doc["layer"], f)
    return out


def py_polygons(geom):
    return [geom["coordinates"]] if geom["type"] == "Polygon" else geom["coordinates"]


def py_in_ring(ring, x, y):
    inside = False
    n = len(ring)
    for i in range(n):
        (xi, yi), (xj, yj) = ring[i][:2], ring[(i + 1) % n][:2]
        if (yi > y) != (yj > y) and x < (xj - xi) * (y - yi) / (yj - yi) + xi:
            inside = not inside
    return inside


def py_in_polygons(polys, x, y):
    return any(py_in_ring(p[0], x, y) and not any(py_in_ring(h, x, y) for h in p[1:]) for p in polys)


def test_features_match_documents(spark, small):
    expected = parsed_features(small)
    rows = shape_jobs.read_geojson_features(spark, small).collect()
    assert len(rows) == len(expected)
    for r in rows:
        layer, f = expected[(r.doc_id, r.feature_index)]
        assert r.layer == layer and r.geometry_type == f["geometry"]["type"]
        assert json.loads(r.coordinates) == f["geometry"]["coordinates"]
        assert r.properties == {k: str(v) for k, v in f["properties"].items()}


def test_unreadable_documents_are_reported(spark, small):
    from rentscope.sources.stage import read_stage
    from rentscope.sources.workspace import table_location

    shape_jobs.read_geojson_features(spark, small)
    bad = {r.doc_id for r in read_stage(spark, table_location(spark, small, "geojson_unreadable")).collect()}
    broken = set()
    for doc in documents(small):
        try:
            json.loads(doc["body"])
        except ValueError:
            broken.add(doc["doc_id"])
    assert bad == broken and broken


def test_centroids_match_shoelace(spark, small):
    want = {}
    for layer, f in parsed_features(small).values():
        if layer != "pc6":
            continue
        area = sx = sy = 0.0
        for poly in py_polygons(f["geometry"]):
            # Sums relative to the first vertex, so small shapes keep precision.
            ox, oy = poly[0][0][:2]
            for k, ring in enumerate(poly):
                a2 = mx = my = 0.0
                for i in range(len(ring)):
                    (x0, y0), (x1, y1) = ring[i][:2], ring[(i + 1) % len(ring)][:2]
                    x0, y0, x1, y1 = x0 - ox, y0 - oy, x1 - ox, y1 - oy
                    c = x0 * y1 - x1 * y0
                    a2, mx, my = a2 + c, mx + (x0 + x1) * c, my + (y0 + y1) * c
                sign = 1.0 if k == 0 else -1.0
                area += sign * abs(a2) / 2
                sx += sign * abs(a2) / 2 * (ox + mx / (3 * a2))
                sy += sign * abs(a2) / 2 * (oy + my / (3 * a2))
        want[f["properties"]["postcode"]] = (sy / area, sx / area, area, len(py_polygons(f["geometry"])))
    got = shape_jobs.geojson_postcode_centroids(spark, small).collect()
    assert {r.postcode for r in got} == set(want)
    for r in got:
        lat, lon, area, n = want[r.postcode]
        assert abs(r.latitude - lat) < 1e-9 and abs(r.longitude - lon) < 1e-9
        assert abs(r.area_deg2 - area) <= 1e-9 * area and r.n_polygons == n


def test_polygon_with_hole(spark):
    # A made-up square with a square hole, and points inside, in the hole and outside.
    square = [[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[1, 1], [1, 3], [3, 3], [3, 1], [1, 1]]]
    df = spark.createDataFrame([(0.5, 0.5), (2.0, 2.0), (5.0, 5.0)], "x double, y double").withColumn(
        "p", F.from_json(F.lit(json.dumps(square)), shapes.POLYGON))
    got = [r.i for r in df.select(shapes.in_polygon(F.col("p"), F.col("x"), F.col("y")).alias("i")).collect()]
    assert got == [True, False, False]
    area = df.select(shapes.polygon_area_and_moments(F.col("p")).alias("m")).first().m
    assert area.area == 12.0 and abs(area.sx / area.area - 2.0) < 1e-12


def test_point_assignment_matches_brute_force(spark, small):
    shapes_by_pc = [(f["properties"]["postcode"], py_polygons(f["geometry"]))
                    for layer, f in parsed_features(small).values() if layer == "pc6"]
    rows = shape_jobs.postcode_polygon_assignment(spark, small).collect()
    assert rows
    for r in rows:
        x, y = float(r.longitude), float(r.latitude)
        hits = sorted(pc for pc, polys in shapes_by_pc if py_in_polygons(polys, x, y))
        assert r.postcode == (hits[0] if hits else None)


def test_gazetteer_centres_inside_own_shape(spark, small):
    rows = shape_jobs.gazetteer_shape_check(spark, small).collect()
    assert rows and all(r.has_centre and r.has_shape and r.centre_inside for r in rows)
    assert all(r.containing_postcode == r.postcode for r in rows)


def test_geojson_files_read_like_documents(spark, small, scratch_dir):
    from rentscope.sources import geojson

    docs = documents(small)
    for doc in docs:
        with open(os.path.join(scratch_dir, doc["doc_id"]), "w", encoding="utf-8") as fh:
            fh.write(doc["body"])
    files = geojson.read_geojson_files(spark, scratch_dir, layer="any")
    assert files.count() == len(docs)
    feats = geojson.features_from_documents(files)
    assert feats.count() == len(parsed_features(small))
    bad = geojson.unreadable_documents(files).collect()
    assert len(bad) == 1 and bad[0].doc_id.endswith("pc6_reexport.geojson")


def test_district_placement_matches_brute_force(spark, small):
    import pyarrow.parquet as pq_

    districts = [(f["properties"]["district"], py_polygons(f["geometry"]))
                 for layer, f in parsed_features(small).values() if layer == "district"]
    centres = {r["postcode"]: r["district"] for r in pq_.read_table(
        os.path.join(small, "postcode_centres.parquet")).to_pylist()}
    rows = shape_jobs.district_placement_check(spark, small).collect()
    assert len(rows) == pq_.read_metadata(os.path.join(small, "stay_listings.parquet")).num_rows
    placed = 0
    for r in rows:
        want = None
        try:
            x, y = float(r.longitude.strip()), float(r.latitude.strip())
            hits = sorted(d for d, polys in districts if py_in_polygons(polys, x, y))
            want = hits[0] if hits else None
        except (AttributeError, ValueError):
            pass
        assert r.shape_district == want
        assert r.postcode_district == centres.get(r.zipcode)
        placed += want is not None
    assert placed > 0
    assert any(r.agrees for r in rows)


def test_advert_district_placement_matches_brute_force(spark, small):
    import pyarrow.parquet as pq_

    districts = [(f["properties"]["district"], py_polygons(f["geometry"]))
                 for layer, f in parsed_features(small).values() if layer == "district"]
    centres = {r["postcode"]: r["district"] for r in pq_.read_table(
        os.path.join(small, "postcode_centres.parquet")).to_pylist()}
    rows = shape_jobs.advert_district_placement(spark, small).collect()
    assert len(rows) == pq_.read_metadata(os.path.join(small, "room_adverts.parquet")).num_rows
    for r in rows:
        want = None
        if r.latitude is not None and r.longitude is not None:
            hits = sorted(d for d, polys in districts if py_in_polygons(polys, r.longitude, r.latitude))
            want = hits[0] if hits else None
        assert r.shape_district == want
        assert r.postcode_district == centres.get(r.postalCode)
    assert sum(bool(r.agrees) for r in rows) > len(rows) / 2


def test_shape_lookup_without_broadcast_matches(spark, small, monkeypatch):
    broadcast = {(r.latitude, r.longitude): r.postcode
                 for r in shape_jobs.postcode_polygon_assignment(spark, small).collect()}
    monkeypatch.setattr(shapes, "BROADCAST_MAX_EDGES", 0)
    shuffled = {(r.latitude, r.longitude): r.postcode
                for r in shape_jobs.postcode_polygon_assignment(spark, small).collect()}
    assert shuffled == broadcast and any(v is not None for v in broadcast.values())


def test_cells_agree_with_whole_polygons(spark):
    """Stars with holes, on and off the grid lines, against a test of the whole shape."""
    import math
    import random

    from pyspark.sql import functions as F

    from rentscope.operators import shapes

    draw = random.Random(5)

    def star(x, y, size, n):
        ring = [[x + size * draw.uniform(0.4, 1) * math.cos(2 * math.pi * k / n), y + size * draw.uniform(0.4, 1) * math.sin(2 * math.pi * k / n)]
                for k in range(n)]
        return [[round(a, 2), round(b, 2)] for a, b in ring] if draw.random() < 0.5 else ring

    rows = []
    for k in range(12):
        x, y = 3.0 * (k % 4) - 5, 3.0 * (k // 4) - 4
        outer, hole = star(x, y, 1.3, draw.choice([3, 9, 60])), star(x, y, 0.2, 7)
        rows.append((k, [[outer + outer[:1], hole], [star(x + 1.4, y + 1.4, 0.1, 5)]]))
    layer = spark.createDataFrame(rows, f"name int, polygons {shapes.MULTI_POLYGON}")
    points = [(draw.uniform(-7, 7), draw.uniform(-6, 5)) for _ in range(3000)]
    points += [(round(a, 1), round(b, 1)) for a, b in points] + [tuple(p) for _, ps in rows for p in ps[0][0]]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "i int, x double, y double")
    whole = frame.join(F.broadcast(layer), shapes.in_any_polygon(F.col("polygons"), F.col("x"), F.col("y"))).groupBy("i").agg(
        F.min("name").alias("name"))
    expected = {r.i: r.name for r in whole.collect()}
    assert len(expected) > 500
    for cell in (0.1, 0.37, 5.0):
        got = shapes.locate_points(frame, "x", "y", layer, ["name"], cell).where("name IS NOT NULL").collect()
        assert {r.i: r.name for r in got} == expected


def test_stored_edges_do_not_grow_with_the_cells(spark):
    import math

    from pyspark.sql import functions as F

    from rentscope.operators import shapes

    ring = [[math.cos(2 * math.pi * k / 20_000), math.sin(2 * math.pi * k / 20_000)] for k in range(20_000)]
    layer = spark.createDataFrame([("disc", [[ring]])], f"name string, polygons {shapes.MULTI_POLYGON}")
    stored = {}
    for cell in (0.5, 0.02):
        cells = shapes.shape_cells(layer, cell, ["name"])
        edges = F.flatten(F.transform(F.flatten(F.transform("_shapes", lambda s: s["rings"])), lambda r: r["edges"]))
        stored[cell] = cells.agg(F.count("*").alias("cells"), F.sum(F.size(edges)).alias("edges")).first()
    assert stored[0.02].cells > 300 * stored[0.5].cells / 2
    assert stored[0.02].edges < 1.1 * 20_000
