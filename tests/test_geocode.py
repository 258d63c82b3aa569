"""The grid lookup finds exactly the centre a brute-force search finds."""

from __future__ import annotations

import math
import random


from rentscope.functions.geo import EARTH_RADIUS_M
from tests.plans import plan_text
from rentscope.operators.geocode import nearest_centre


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    a = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, a)))


def brute(points, centres, max_m):
    out = {}
    for pid, lat, lon in points:
        best = None
        if lat is not None and lon is not None:
            for pc, clat, clon in centres:
                d = haversine(lat, lon, clat, clon)
                if d <= max_m and (best is None or (d, pc) < best):
                    best = (d, pc)
        out[pid] = best[1] if best else None
    return out


def test_grid_lookup_equals_brute_force(spark):
    rng = random.Random(7)
    # Made-up centres: a dense cluster, a far-north cluster and duplicates of
    # one location under two postcodes (a tie broken by the smaller code).
    centres = [(f"C{i:04d}", 52.3 + rng.random() * 0.1, 4.8 + rng.random() * 0.2) for i in range(400)]
    centres += [(f"N{i:03d}", 69.5 + rng.random() * 0.05, 18.9 + rng.random() * 0.1) for i in range(50)]
    centres += [("T0002", 52.35, 4.9), ("T0001", 52.35, 4.9)]
    points = [(i, 52.29 + rng.random() * 0.12, 4.79 + rng.random() * 0.22) for i in range(1500)]
    points += [(2000 + i, 69.49 + rng.random() * 0.07, 18.88 + rng.random() * 0.14) for i in range(300)]
    points += [(5000, 52.35, 4.9), (5001, None, 4.9), (5002, 0.0, 0.0)]
    cdf = spark.createDataFrame(centres, "postcode string, latitude double, longitude double")
    pdf = spark.createDataFrame(points, "id long, lat double, lon double")
    got = {r.id: r.postcode for r in nearest_centre(pdf, "lat", "lon", cdf, 250.0).collect()}
    want = brute(points, centres, 250.0)
    assert got == want
    assert got[5000] == "T0001"
    assert sum(v is not None for v in want.values()) > 200


def test_shuffle_join_path_matches(spark, monkeypatch):
    import rentscope.operators.geocode as geocode

    rng = random.Random(3)
    centres = [(f"C{i:03d}", 52.3 + rng.random() * 0.05, 4.8 + rng.random() * 0.05) for i in range(200)]
    points = [(i, 52.3 + rng.random() * 0.05, 4.8 + rng.random() * 0.05) for i in range(500)] + [(999, None, None)]
    cdf = spark.createDataFrame(centres, "postcode string, latitude double, longitude double")
    pdf = spark.createDataFrame(points, "id long, lat double, lon double")
    monkeypatch.setattr(geocode, "BROADCAST_MAX_CENTRES", 10)
    plan_df = geocode.nearest_centre(pdf, "lat", "lon", cdf, 250.0)
    got = {r.id: r.postcode for r in plan_df.collect()}
    assert got == brute(points, centres, 250.0)


def test_broadcast_plan_has_no_shuffle_of_points(spark, small):
    from rentscope.plans.inputs import repaired_listings

    plan = plan_text(repaired_listings(spark, small))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
