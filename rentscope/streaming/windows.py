"""Stream jobs built on Spark's stateful operators: hourly counts, late
arrivals per partition and running rent averages per postcode."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentscope.functions.amounts import first_number
from rentscope.sources.stage import BATCH, ChangeTable, materialise, table_exists, write_batch
from rentscope.sources.topic import decode_payload, key_text
from rentscope.sources.workspace import checkpoint_location, table_location
from rentscope.streaming.runner import read_or_empty, run, topic_stream


def follow_totals(totals: DataFrame, path: str, key: str, checkpoint: str) -> ChangeTable:
    """Keep the running totals that an aggregated stream emits, one row per ``key``:
    every total replaces the one of an earlier batch."""
    table = ChangeTable(path, (key,))
    run(totals.writeStream.outputMode("update").foreachBatch(table.add), checkpoint)
    return table


HOURLY = T.StructType([
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("n_valid", T.LongType()),
    T.StructField("n_deletes", T.LongType()),
    T.StructField("n_keys", T.LongType()),
])


def hourly_counts(records: DataFrame, allowed_lateness: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The two running aggregations behind the hourly counts: records, valid
    records and deletions per hour, and distinct keys per hour.

    With ``allowed_lateness`` (for example ``"48 hours"``) a watermark lets
    Spark drop the state of hours that can no longer change, and records
    later than that are ignored. Without it nothing is dropped and the state
    keeps every hour (small) and every (hour, key) pair seen."""
    decoded = decode_payload(records)
    if allowed_lateness:
        decoded = decoded.withWatermark("timestamp", allowed_lateness)
    decoded = decoded.withColumn("w", F.window("timestamp", "1 hour"))
    counts = decoded.groupBy("w").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("_valid")).alias("n_valid"),
        F.count_if(F.col("value").isNull()).alias("n_deletes"),
    ).select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
             "n_records", "n_valid", "n_deletes")
    keys = (
        decoded.where(F.col("key").isNotNull())
        .select("w", F.col("w.start").alias("window_start"), "key", *(["timestamp"] if allowed_lateness else []))
        .dropDuplicates(["window_start", "key", *(["w"] if allowed_lateness else [])])
        .groupBy("w")
        .agg(F.count(F.lit(1)).alias("n_keys"))
        .select(F.col("w.start").alias("window_start"), "n_keys")
    )
    return counts, keys


def stream_hourly_advert_counts(
    spark: SparkSession, source_dir: str, allowed_lateness: str | None = None, records: DataFrame | None = None
) -> DataFrame:
    """Records per UTC hour of their create time, with valid, deleted and
    distinct-key counts. By default late records are counted in their own
    hour however late: no watermark drops them, and the hourly state stays
    small (one entry per hour). Distinct keys come from a second query that
    de-duplicates (hour, key) pairs in its state store."""
    counts_path = table_location(spark, source_dir, "hourly_counts/records")
    keys_path = table_location(spark, source_dir, "hourly_counts/keys")
    counts, keys = hourly_counts(topic_stream(spark, source_dir, records), allowed_lateness)
    hours = follow_totals(counts, counts_path, "window_start",
                          checkpoint_location(spark, source_dir, "hourly_counts_records"))
    distinct = follow_totals(keys, keys_path, "window_start",
                             checkpoint_location(spark, source_dir, "hourly_counts_keys"))
    if not hours.exists(spark):
        return spark.createDataFrame([], HOURLY)
    return hourly_result(hours.rows(spark), distinct.rows(spark) if distinct.exists(spark) else None)


def hourly_result(counts: DataFrame, keys: DataFrame | None) -> DataFrame:
    """Hourly counts with their distinct-key count (0 for hours whose records
    all lack a key)."""
    if keys is None:
        result = counts.withColumn("n_keys", F.lit(None).cast("long"))
    else:
        result = counts.join(keys, "window_start", "left")
    return result.select(*[F.col(c) if c != "n_keys" else F.coalesce("n_keys", F.lit(0)).alias("n_keys")
                           for c in HOURLY.fieldNames()])


LATE = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key_id", T.StringType()),
    T.StructField("ts_us", T.LongType()),
    T.StructField("max_us", T.LongType()),
])
HOUR_US = 3_600_000_000
# Offsets one task walks through.
BLOCK = 100_000


def late_records(records: DataFrame, earlier: DataFrame) -> DataFrame:
    """The ``records`` (partition, offset, key_id, ts_us) more than an hour behind a
    record before them in their partition. ``earlier`` has the greatest ``ts_us`` of each
    partition's records before these. Partitions are cut into blocks of offsets, so
    that a busy one spreads over many tasks; blocks meet in one row each."""
    rows = records.withColumn("block", F.floor(F.col("offset") / BLOCK))
    tops = rows.groupBy("partition", "block").agg(F.max("ts_us").alias("top")).unionByName(
        earlier.select("partition", F.lit(-1).cast("long").alias("block"), F.col("ts_us").alias("top")))
    blocks = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select("partition", "block", F.max("top").over(blocks).alias("before"))
    within = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.join(tops, ["partition", "block"]).withColumn(
        "max_us", F.greatest("before", F.max("ts_us").over(within)))
    return seen.where(F.col("max_us") - F.col("ts_us") > HOUR_US).select(*LATE.fieldNames())


def follow_late_arrivals(records: DataFrame, path: str, checkpoint: str) -> None:
    """Write the late records of a stream of topic records below ``path``, with the
    greatest create time of each partition and batch, which later batches start from."""
    def each_batch(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        rows = materialise(batch.select("partition", "offset", key_text("key").alias("key_id"),
                                        F.unix_micros("timestamp").alias("ts_us")))
        earlier = rows.where(F.lit(False))
        if table_exists(spark, f"{path}/tops"):
            earlier = spark.read.parquet(f"{path}/tops").where(F.col(BATCH) < number)
        write_batch(late_records(rows, earlier.groupBy("partition").agg(F.max("ts_us").alias("ts_us"))),
                    f"{path}/late", number)
        write_batch(rows.groupBy("partition").agg(F.max("ts_us").alias("ts_us")), f"{path}/tops", number)

    run(records.writeStream.foreachBatch(each_batch), checkpoint)


def _late_view(late: DataFrame) -> DataFrame:
    return late.select(
        "partition", "offset", "key_id",
        F.timestamp_micros("ts_us").alias("timestamp"),
        F.timestamp_micros("max_us").alias("max_earlier"),
        ((F.col("max_us") - F.col("ts_us")) / 1e6).alias("lateness_seconds"),
    )


def stream_late_arrivals(spark: SparkSession, source_dir: str, records: DataFrame | None = None) -> DataFrame:
    """Report topic records that arrived more than an hour behind records
    written before them in their partition."""
    path = table_location(spark, source_dir, "late_arrivals")
    follow_late_arrivals(topic_stream(spark, source_dir, records), path, checkpoint_location(spark, source_dir, "late_arrivals"))
    return _late_view(read_or_empty(spark, f"{path}/late", LATE))


RENT_AVERAGES = T.StructType([
    T.StructField("postalCode", T.StringType()),
    T.StructField("n_records", T.LongType()),
    T.StructField("avg_rent", T.DoubleType()),
])


def postcode_rent_averages(records: DataFrame, retry_window: str | None = None) -> DataFrame:
    """Running record count and mean rent per postcode over valid payloads,
    copies (equal key and value bytes) counted once. By default every
    message ever seen stays in the de-duplication state; with
    ``retry_window`` (for example ``"1 hour"``) copies are only recognised
    within that span of each other's create time and older state is dropped."""
    decoded = decode_payload(records).where("_valid")
    if retry_window:
        once = decoded.withWatermark("timestamp", retry_window).dropDuplicatesWithinWatermark(["key", "value"])
    else:
        once = decoded.dropDuplicates(["key", "value"])
    return once.groupBy("postalCode").agg(
        F.count(F.lit(1)).alias("n_records"), F.avg(first_number("rent")).alias("avg_rent"))


def stream_postcode_rent_averages(
    spark: SparkSession, source_dir: str, retry_window: str | None = None, records: DataFrame | None = None
) -> DataFrame:
    """Running record count and average asking rent per postcode; retried
    messages (equal key and value bytes) count once through the stream's
    de-duplication state."""
    averages = postcode_rent_averages(topic_stream(spark, source_dir, records), retry_window)
    path = table_location(spark, source_dir, "postcode_rent_averages")
    table = follow_totals(averages, path, "postalCode",
                          checkpoint_location(spark, source_dir, "postcode_rent_averages"))
    if not table.exists(spark):
        return spark.createDataFrame([], RENT_AVERAGES)
    return table.rows(spark).select(*RENT_AVERAGES.fieldNames())
