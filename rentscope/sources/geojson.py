"""GeoJSON FeatureCollections as one row per feature.

Documents arrive either as files or as rows of text (``doc_id``, ``layer``,
``body``). Each feature keeps its properties as a string map and its
geometry's coordinates as JSON text, which ``rentscope.operators.shapes``
parses per geometry type. A document that is not a valid FeatureCollection
gives no features and is reported instead.

A FeatureCollection is one JSON value, so here one document is parsed by one
task. ``rentscope.sources.geojson_splits`` reads large files with many tasks.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.functions.json_text import is_json_object

FEATURE = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    T.StructField("geometry", T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("coordinates", T.StringType()),
    ])),
])
COLLECTION = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(FEATURE)),
])


def is_collection(body: F.Column) -> F.Column:
    """True for exactly one JSON object that calls itself a FeatureCollection."""
    kind = F.from_json(body, "type string")["type"]
    return is_json_object(body) & F.coalesce(kind == "FeatureCollection", F.lit(False))


def features_from_documents(docs: DataFrame) -> DataFrame:
    """One row per feature: doc_id, layer, feature_index, properties,
    geometry_type and coordinates (JSON text)."""
    valid = docs.where(is_collection(F.col("body")))
    parsed = valid.select("doc_id", "layer", F.from_json("body", COLLECTION).alias("fc"))
    exploded = parsed.select("doc_id", "layer", F.posexplode("fc.features").alias("feature_index", "f"))
    return exploded.select(
        "doc_id",
        "layer",
        F.col("feature_index").cast("int").alias("feature_index"),
        F.col("f.properties").alias("properties"),
        F.col("f.geometry.type").alias("geometry_type"),
        F.col("f.geometry.coordinates").alias("coordinates"),
    )


def feature_texts(docs: DataFrame) -> DataFrame:
    """One row per feature with its ``geometry`` and ``properties`` as the JSON
    text they have in the document: doc_id, layer, feature_index."""
    texts = docs.where(is_collection(F.col("body"))).select(
        "doc_id", "layer", F.from_json("body", "features array<struct<geometry: string, properties: string>>").alias("c"))
    return texts.select("doc_id", "layer", F.posexplode("c.features").alias("feature_index", "f")).select(
        "doc_id", "layer", "feature_index", "f.geometry", "f.properties")


def write_features(features: DataFrame, column: str, path: str) -> None:
    """Write a text column of GeoJSON features as one or more GeoJSON files in
    ``path``, replacing it. Each task streams its rows into a FeatureCollection of
    its own, so a layer of any size is written in parallel."""
    def collection(batches):
        start = '{"type": "FeatureCollection", "features": ['
        for batch in batches:
            if batch.num_rows:
                first, *rest = batch[0].to_pylist()
                yield pa.record_batch([[start + first, *["," + text for text in rest]]], ["value"])
                start = ","
        if start == ",":
            yield pa.record_batch([["]}"]], ["value"])

    features.select(column).mapInArrow(collection, "value string").write.mode("overwrite").text(path)


def unreadable_documents(docs: DataFrame) -> DataFrame:
    """Documents that are not a valid FeatureCollection."""
    return docs.where(~is_collection(F.col("body"))).select("doc_id", "layer")


def read_geojson_files(spark: SparkSession, path: str, layer: str | None = None) -> DataFrame:
    """GeoJSON files (pretty-printed or on one line) as document rows."""
    files = spark.read.text(path, wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("doc_id"), F.lit(layer).cast("string").alias("layer"),
                        F.col("value").alias("body"))
