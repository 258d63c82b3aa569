"""Values that no rule expects leave the other rows' results alone. All rows
here are made up for the tests."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from rentscope.functions.json_text import is_json, is_json_object
from rentscope.functions.replies import reply_outcome, reply_postcode
from rentscope.plans import models
from rentscope.sources.geojson import features_from_documents, unreadable_documents


@pytest.mark.parametrize(("text", "value", "object_"), [
    ('{"rent":"1"}', True, True),
    (' {"rent":"1"} ', True, True),
    ('{"rent":"1","rent":"2"}', True, True),
    ('{"rent":{"deep":[1]}}', True, True),
    ("{}", True, True),
    ('{"rent":"1"} trailing', False, False),
    ('{"rent":"1"} {"rent":"2"}', False, False),
    ('{"rent":"1"', False, False),
    ("[1]", True, False),
    ("5", True, False),
    ("", False, False),
    (None, False, False),
])
def test_one_json_value(spark, text, value, object_):
    row = spark.createDataFrame([(text,)], "t string").select(is_json(F.col("t")), is_json_object(F.col("t"))).first()
    assert tuple(row) == (value, object_)


@pytest.mark.parametrize(("body", "outcome"), [
    ('{"address":{"postcode":"1052 WL"}}', "found"),
    ('{"address":{}}', "not_found"),
    ('{"address":{}} <html>', "failed"),
    ("<html>", "failed"),
    (None, "failed"),
])
def test_reply_outcomes(spark, body, outcome):
    reply = spark.createDataFrame([(200, body)], "status int, body string").withColumn("p", reply_postcode("body"))
    assert reply.select(reply_outcome("status", "body", "p")).first()[0] == outcome


def _with_listing(spark, small, folder, **values):
    """The small tables' listings and one more row with odd ``values``."""
    listings = spark.read.parquet(f"{small}/stay_listings.parquet")
    odd = listings.limit(1).withColumns({k: F.lit(v) for k, v in {"id": "999999999", **values}.items()})
    listings.unionByName(odd).write.parquet(f"{folder}/stay_listings.parquet")
    os.symlink(f"{small}/postcode_centres.parquet", f"{folder}/postcode_centres.parquet")
    return folder


def test_bedroom_count_beyond_integers(spark, small, scratch_dir):
    source = _with_listing(spark, small, scratch_dir, bedrooms="99999999999")
    assert models.bedrooms_imputation_model(spark, source).where("id = '999999999'").count() == 1


def test_geojson_document_beyond_variant_size(spark):
    """A collection of over 128 MiB, built by Spark, gives all its features."""
    feature = '{"type":"Feature","properties":{"postcode":"1011AA"},"geometry":{"type":"Point","coordinates":[4.9,52.3]}}'
    count = (130 << 20) // len(feature)
    body = F.concat(F.lit('{"type":"FeatureCollection","features":['), F.repeat(F.lit(feature + ","), F.col("id").cast("int")),
                    F.lit(feature + "]}"))
    docs = spark.range(count - 1, count).select(F.lit("big").alias("doc_id"), F.lit("pc6").alias("layer"), body.alias("body"))
    assert features_from_documents(docs).count() == count
    assert unreadable_documents(docs).count() == 0
