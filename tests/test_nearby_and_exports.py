"""Sums within a distance, the map layer, loading raw exports, and later runs of the
geocoding service."""

from __future__ import annotations

import glob
import json
import math
import os
import random

from pyspark.sql import functions as F

from rentscope.operators.nearby import sums_within
from rentscope.plans import inputs
from rentscope.plans.exports import load_exports
from rentscope.sources.stage import read_stage


def metres(a, b):
    (p, q), (r, s) = [tuple(map(math.radians, x)) for x in (a, b)]
    h = math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(1.0, h)))


def test_sums_within_equal_brute_force_anywhere_on_the_globe(spark):
    rng = random.Random(5)
    # Places around a city, the 180th meridian and a pole.
    def place():
        lat, lon = rng.choice([(52.37, 4.9), (10.0, 180.0), (89.995, 0.0)])
        lon += rng.uniform(-0.01, 0.01) if lat < 89 else rng.uniform(-180, 180)
        return lat + rng.uniform(-0.005, 0.005), lon - 360 if lon > 180 else lon

    points, facts = [place() for _ in range(60)], [(*place(), float(rng.randint(1, 9))) for _ in range(900)]
    facts += facts[:50]
    near = sums_within(spark.createDataFrame(points, "lat double, lon double"),
                       spark.createDataFrame(facts, "lat double, lon double, value double"), 500.0)
    got = {(r.lat, r.lon): (r.n, r.total) for r in near.collect()}
    want = {}
    for p in points:
        inside = [v for la, lo, v in facts if metres(p, (la, lo)) <= 500]
        if inside:
            want[p] = (len(inside), sum(inside))
    assert got == want and len(want) > 40


def test_sums_within_many_positions_at_the_edge_without_a_broadcast(spark):
    # Hundreds of positions in one small cube, which the circle's edge cuts. Spark knows the
    # size of a range, so it would broadcast the points if the join let it.
    points = spark.range(40).select((52.37 + F.col("id") * 1e-5).alias("lat"), F.lit(4.9).alias("lon"))
    facts = spark.range(500).select(
        (52.3745 + F.col("id") % 25 * 1e-5).alias("lat"), (4.9 + F.floor(F.col("id") / 25) * 1e-5).alias("lon"),
        (F.col("id") % 7).cast("double").alias("value"))
    near = sums_within(points, facts, 500.0)
    assert "Broadcast" not in near._jdf.queryExecution().executedPlan().toString()
    got = {(r.lat, r.lon): (r.n, r.total) for r in near.collect()}
    want = {}
    places = facts.collect()
    for p in points.collect():
        inside = [f.value for f in places if metres((p.lat, p.lon), (f.lat, f.lon)) <= 500]
        if inside:
            want[p.lat, p.lon] = (len(inside), sum(inside))
    assert got == want and len({n for n, _ in want.values()}) > 10


def test_map_layer_is_valid_geojson_with_every_feature(spark, small):
    from rentscope.plans.shapes import market_map_layer, read_geojson_features
    from rentscope.sources.workspace import table_location

    layer = {(r.doc_id, r.feature_index): r for r in market_map_layer(spark, small).collect()}
    source = read_geojson_features(spark, small).where("layer = 'pc6'").collect()
    assert len(layer) == len(source) > 0
    for r in source:
        made = layer[r.doc_id, r.feature_index]
        feature = json.loads(made.feature)
        assert feature["type"] == "Feature" and feature["geometry"]["type"] == r.geometry_type
        assert feature["geometry"]["coordinates"] == json.loads(r.coordinates)
        averages = {c: made[c] for c in ("avg_long_term_income", "avg_short_term_income", "coverage")}
        assert feature["properties"] == {**r.properties, **averages}
    assert {r.coverage for r in layer.values()} > {"none", "both"}
    files = glob.glob(os.path.join(table_location(spark, small, "market_map_layer_geojson"), "part-*"))
    written = [f for path in files for f in json.load(open(path, encoding="utf-8"))["features"]]
    assert sorted(map(json.dumps, written)) == sorted(json.dumps(json.loads(r.feature)) for r in layer.values())


def test_exports_load_whole_and_are_reported(spark, scratch_dir):
    # Exports made up for this test.
    adverts, listings = os.path.join(scratch_dir, "a.json"), os.path.join(scratch_dir, "l.csv")
    with open(adverts, "w", encoding="utf-8") as f:
        f.write('{"_id":["a","b"],"title":"café \U0001f600","latitude":1.5}\n{"_id":["a"],"title":"x"}\n{"rent":"1"}\n')
    header = ("id,name,host_id,zipcode,latitude,longitude,room_type,accommodates,bedrooms,price,minimum_nights,"
              "review_scores_value,last_scraped\n")
    with open(listings, "w", encoding="utf-8", newline="") as f:
        f.write(header + '1,"a ""b"", c\r\nd", 7 ' + "," * 10 + "\n" + "1" + "," * 12 + "\n")
    rows = load_exports(spark, adverts, listings, os.path.join(scratch_dir, "stage")).collect()
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in rows}
    assert len(rows) == len(got) == 29
    assert got["room_adverts", "_id"] == (3, 1, 1, 2)
    assert got["room_adverts", "title"] == (3, 1, 2, 7)
    assert got["room_adverts", "latitude"] == (3, 2, 1, None)
    assert got["room_adverts", "city"] == (3, 3, 0, 0)
    assert got["stay_listings", "name"] == (2, 1, 1, 11)
    assert got["stay_listings", "host_id"] == (2, 1, 1, 3)
    stored = read_stage(spark, os.path.join(scratch_dir, "stage", "stay_listings"))
    assert stored.where("name IS NOT NULL").first().name == 'a "b", c\r\nd'


def test_later_runs_ask_the_service_only_for_failed_points(spark, medium):
    from rentscope.plans.geocoding import geocode_resolver_run

    first = {(r.latitude, r.longitude): r for r in geocode_resolver_run(spark, medium).collect()}
    second = {(r.latitude, r.longitude): r for r in geocode_resolver_run(spark, medium).collect()}
    failed = {p for p, r in first.items() if r.asked and r.outcome == "failed"}
    assert failed and {p for p, r in second.items() if r.asked} == failed
    assert all(second[p].attempts == r.attempts + (p in failed) for p, r in first.items())


def test_reading_the_adverts_again_changes_no_feed_status(spark, small):
    from rentscope.plans.adverts import reconcile_advert_feeds

    counts = [sorted(map(tuple, reconcile_advert_feeds(spark, small).groupBy("status").count().collect()))
              for _ in range(2)]
    assert counts[0] == counts[1]
    ids = inputs.adverts(spark, small).select(F.get("_id", 0).alias("i")).where("i IS NOT NULL").distinct().count()
    assert sum(n for status, n in counts[0] if status != "stream_only") == ids
