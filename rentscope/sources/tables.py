"""Reading the input tables.

Each input is one Parquet dataset named ``<table>.parquet`` inside a source
folder (any Hadoop-compatible URI). Reads use the declared schemas, so Spark
prunes columns and pushes filters into the scan without an inference pass.
``read_json_records`` reads the adverts export; ``rentscope.sources.csv_records``
the listings export.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.sources import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One input table, read with its declared schema."""
    reader = spark.read
    schema = schemas.TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(source_dir, name))


def read_json_records(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Line-delimited JSON records; pass a schema to skip the inference scan."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
