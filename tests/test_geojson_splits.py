"""GeoJSON files cut into many splits give the features of the whole documents."""

from __future__ import annotations

import json
import os
import random

import pytest

from rentscope.sources import geojson
from rentscope.sources.geojson_splits import read_collections


@pytest.fixture()
def small_splits(spark):
    """Splits of at most 1500 bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "1500b", "spark.sql.files.openCostInBytes": "0",
                "spark.sql.files.minPartitionNum": "1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def collection(draw: random.Random, n: int) -> dict:
    """Made-up features whose texts hold braces, quotes and backslashes."""
    signs = ["{", "}", "[", "]", '"', "\\", ",", "é", "\n", '"features":[', "plain "]
    features = []
    for k in range(n):
        ring = [[draw.random(), draw.random()] for _ in range(300 if k == n // 2 else draw.randint(1, 9))]
        features.append({"type": "Feature", "properties": {"id": str(k), "text": "".join(draw.choices(signs, k=draw.randint(0, 12)))},
                         "geometry": {"type": "Polygon", "coordinates": [ring]}})
    return {"type": "FeatureCollection", "crs": {"type": "name", "properties": {"name": "{made up}"}}, "bbox": [1, 2, 3, 4],
            "features": features, "links": [{"to": "}"}, {"to": "x" * 2000}], "grid": [[{"a": 1}, {"a": 2}], [3]]}


def rows(features):
    return sorted((r.doc_id.rsplit("/", 1)[1], r.layer, r.feature_index, json.dumps(r.properties, sort_keys=True), r.geometry_type,
                   json.dumps(json.loads(r.coordinates)) if r.coordinates else None) for r in features.collect())


def test_features_over_many_splits(spark, scratch_dir, small_splits):
    draw = random.Random(4)
    whole = json.dumps(collection(draw, 60), ensure_ascii=False)
    texts = {
        "line": whole,
        "pretty": json.dumps(collection(draw, 40), indent=2) + "\n",
        "none": '{"type": "FeatureCollection", "features": []}',
        "bare": '{"features": [{"type": "Feature"}], "type": "FeatureCollection"} \n',
        # Deliberately broken.
        "cut": whole[:-1], "half": whole[: len(whole) // 2], "more": whole + "}", "after": whole + " x",
        "comma": whole.replace('}, {"type": "Feature"', '} {"type": "Feature"', 1),
        "inner": whole.replace('"id": "7"', '"id" "7"', 1),
        "member": '{"type": "FeatureCollection", "crs": {"a": 1}, {"b": 2}, "features": []}',
        "other": '{"type": "Feature", "properties": {"a": {"b": 1}}}',
    }
    for name, text in texts.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as file:
            file.write(text)
    features, unreadable = read_collections(spark, scratch_dir, "any")
    files = geojson.read_geojson_files(spark, scratch_dir, "any")
    assert spark.read.text(scratch_dir, lineSep="}").rdd.getNumPartitions() > 30
    found = rows(features)
    assert len(found) == 101 and found == rows(geojson.features_from_documents(files))
    bad = {r.doc_id.rsplit("/", 1)[1] for r in unreadable.collect()}
    assert bad == {"cut", "half", "more", "after", "comma", "inner", "member", "other"}
    assert bad == {r.doc_id.rsplit("/", 1)[1] for r in geojson.unreadable_documents(files).collect()}
