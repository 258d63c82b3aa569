"""Python extension points: vectorised functions, a resolver registered for
SQL, and bulk resolution through the geocode cache."""

from __future__ import annotations

import os
import time
import uuid

from pyspark.sql import functions as F

from rentscope.functions.ids import first_element
from rentscope.functions.udfs import register_resolver, vectorised
from rentscope.operators.calls import CallLimits
from rentscope.operators.replies import resolve_points


def grid_resolver(lat: str, lon: str):
    """A made-up deterministic resolver: postcode from the coordinate digits,
    failing off the map and finding nothing at the map's edge."""
    y, x = float(lat), float(lon)
    if not (52.0 < y < 53.0 and 4.0 < x < 5.5):
        raise ValueError("off the map")
    if y > 52.45:
        return None
    return f"{1000 + int((y - 52.0) * 1000) % 100:04d} {chr(65 + int(x * 100) % 26)}A"


def test_vectorised_first_element_matches_builtin(spark):
    df = spark.createDataFrame([(["a", "b"],), ([],), ([None],), (None,)], "x array<string>")
    fn = vectorised(lambda a: a[0] if a is not None and len(a) else None, "string")
    got = df.select(fn("x").alias("u"), first_element("x").alias("b")).collect()
    assert [r.u for r in got] == [r.b for r in got]


def test_registered_resolver_in_sql(spark):
    register_resolver(spark, "postcode_at", grid_resolver)
    rows = spark.sql("SELECT postcode_at('52.35', '4.9') AS a, postcode_at('10.0', '4.9') AS b").first()
    assert rows.a == grid_resolver("52.35", "4.9") and rows.b is None


def test_resolve_points_asks_only_uncached_points(spark, small, scratch_dir):
    listings = spark.read.parquet(os.path.join(small, "stay_listings.parquet"))
    points = listings.select("latitude", "longitude").where("latitude IS NOT NULL AND longitude IS NOT NULL")
    cache = os.path.join(scratch_dir, "cache")
    first = resolve_points(points, grid_resolver, cache, CallLimits(tasks=4))
    n_points = points.distinct().count()
    assert first.count() == n_points
    outcomes = {r.outcome for r in first.collect()}
    assert "found" in outcomes and "failed" in outcomes
    failed_before = first.where("outcome = 'failed'").count()
    found_before = first.where(F.col("outcome") == "found").count()

    calls = spark.sparkContext.accumulator(0)

    def counting(lat, lon):
        calls.add(1)
        return grid_resolver(lat, lon)

    second = resolve_points(points, counting, cache, CallLimits(tasks=4))
    assert calls.value == failed_before
    assert second.count() == n_points
    assert {r.attempts for r in second.where("outcome = 'failed'").collect()} == {2}
    found = second.where("outcome = 'found'").first()
    assert found.postcode == found.postcode.replace(" ", "")
    assert second.where(F.col("outcome") == "found").count() == found_before


def logged(folder, outage):
    """A made-up service that notes the time of each call and fails where ``outage`` holds."""
    def resolver(lat, lon):
        now = time.time()
        with open(os.path.join(folder, f"{uuid.uuid4().hex}.call"), "w") as f:
            f.write(f"{now} {lat}")
        time.sleep(0.1)
        n_before = sum(open(os.path.join(folder, x)).read().endswith(f" {lat}") for x in os.listdir(folder))
        if outage(int(lat), n_before):
            raise ConnectionError("made-up outage")
        return "1011 AB"
    return resolver


def calls(folder):
    return sorted(float(open(os.path.join(folder, x)).read().split()[0]) for x in os.listdir(folder))


def test_resolver_keeps_to_the_rate_through_outages(spark, scratch_dir):
    points = spark.createDataFrame([(str(k), "0") for k in range(60)], "latitude string, longitude string")
    log, cache = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "cache")
    os.makedirs(log)
    limits = CallLimits(per_second=20, tasks=4, at_once=3, retries=2, wait=0.1)
    got = resolve_points(points, logged(log, lambda k, n: k % 3 == 0 and n < 2), cache, limits)
    assert {(r.outcome, r.postcode) for r in got.collect()} == {("found", "1011AB")} and got.count() == 60
    times = calls(log)
    assert len(times) == 80  # a third of the points needed a second call
    assert max(sum(t <= u < t + 1 for u in times) for t in times) <= 22  # 20, and what a late timer may add


def test_resolver_stops_when_the_service_is_down(spark, scratch_dir):
    points = spark.createDataFrame([(str(k), "0") for k in range(200)], "latitude string, longitude string")
    log, cache = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "cache")
    os.makedirs(log)
    down = resolve_points(points, logged(log, lambda k, n: True), cache, CallLimits(tasks=2, give_up_after=5))
    assert len(calls(log)) == 10 and down.where("outcome = 'failed'").count() == down.count() == 10
    up = resolve_points(points, lambda lat, lon: "1011 AB", cache, CallLimits(tasks=2))
    assert up.where("outcome = 'found'").count() == 200
