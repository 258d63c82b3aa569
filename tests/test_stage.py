"""Stage tables, keyed tables and the document collection."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pytest
from pyspark.sql import functions as F

from rentscope.sources.documents import document_table, store_documents
from rentscope.sources.stage import ChangeTable, read_stage, write_stage
from rentscope.sources.versions import superseded


def test_write_stage_replaces(spark, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    first = write_stage(spark.range(5), path)
    assert write_stage(spark.range(3), path).count() == 3
    assert first.count() == 5, "an earlier result stays readable"
    broken = spark.range(9).select(F.when(F.col("id") == 8, F.raise_error(F.lit("stop"))).otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stop"):
        write_stage(broken, path)
    assert read_stage(spark, path).count() == 3, "a failed write changes nothing"
    assert [spark.read.parquet(p).count() for p in superseded(spark, path)] == [5]


def test_jobs_leave_earlier_results_readable(spark, small):
    from rentscope.plans.long_term import clean_long_term_adverts

    first, second = clean_long_term_adverts(spark, small), clean_long_term_adverts(spark, small)
    assert first.count() == second.count() > 0


def test_changes_insert_replace_delete_and_replay(spark, scratch_dir):
    table = ChangeTable(os.path.join(scratch_dir, "keyed"), ("k",))
    table.add(spark.createDataFrame([(i, f"v{i}") for i in range(100)], "k long, v string"), 1)
    files = set(glob.glob(f"{table.folder(spark)}/_batch=1/*"))
    change = spark.createDataFrame([(1, "new", False), (2, None, True), (500, "added", False)],
                                   "k long, v string, _deleted boolean")
    table.add(change, 2)
    rows = {r.k: r.v for r in table.rows(spark).collect()}
    assert len(rows) == 100 and rows[1] == "new" and 2 not in rows and rows[500] == "added" and rows[3] == "v3"
    table.add(change, 2)
    assert {r.k: r.v for r in table.rows(spark).collect()} == rows
    assert table.changes(spark).count() == 103
    assert set(glob.glob(f"{table.folder(spark)}/_batch=1/*")) == files, "stored batches stay as they are"
    table.add(change.where("k = 1").withColumn("v", F.lit("newest")), 3)
    rows, before = {**rows, 1: "newest"}, table.rows(spark)
    table.compact(spark)
    assert {r.k: r.v for r in table.rows(spark).collect()} == {r.k: r.v for r in before.collect()} == rows
    assert table.changes(spark).count() == 102, "of batches 1 and 2 one change a key, and all of batch 3"
    table.add(change.where("k = 500").withColumn("v", F.lit("later")), 4)
    assert {r.k: r.v for r in table.rows(spark).collect()} == {**rows, 500: "later"}


def test_document_collection_is_keyed_by_id(spark, scratch_dir):
    path = os.path.join(scratch_dir, "docs")
    t0, t1 = dt.datetime(2024, 1, 1), dt.datetime(2024, 2, 1)
    docs = spark.createDataFrame([("a", "x", t0), ("b", "y", t0)], "_id string, title string, crawledAt timestamp")
    store_documents(docs, path)
    store_documents(docs, path)
    assert document_table(path).changes(spark).count() == 2, "known documents are not written again"
    newer = spark.createDataFrame([("a", "x2", t1), ("b", "old", None), ("c", "z", t0)],
                                  "_id string, title string, crawledAt timestamp")
    rows = {r._id: r.title for r in store_documents(newer, path).collect()}
    assert rows == {"a": "x2", "b": "y", "c": "z"}


def test_recrawl_merge_is_idempotent_and_counts_new_crawls(spark, small):
    from rentscope.plans.adverts import merge_advert_recrawls

    first = {r._id: (r.crawls, r.crawledAt) for r in merge_advert_recrawls(spark, small).collect()}
    second = {r._id: (r.crawls, r.crawledAt) for r in merge_advert_recrawls(spark, small).collect()}
    assert first == second
    assert sum(c for c, _ in first.values()) == spark.read.parquet(
        os.path.join(small, "room_adverts.parquet")).where(F.get("_id", 0).isNotNull()).count()


def test_export_counts_skipped_rows(spark, odd):
    from rentscope.plans.adverts import export_advert_documents
    from rentscope.sources.workspace import table_location

    docs = export_advert_documents(spark, odd)
    raw = spark.read.parquet(os.path.join(odd, "room_adverts.parquet"))
    assert docs.count() == raw.select(F.get("_id", 0).alias("i")).where("i IS NOT NULL").distinct().count()
    skipped = read_stage(spark, table_location(spark, odd, "document_export_report")).first()[0]
    assert skipped == raw.where(F.get("_id", 0).isNull()).count()
    assert document_table(table_location(spark, odd, "advert_documents")).rows(spark).count() == docs.count()


def test_partly_repeated_crawls_count_once(spark, scratch_dir):
    from rentscope.plans.adverts import RECRAWL_FIELDS, merge_crawls

    def crawls(*days):
        rows = [(["a"], *[f"{c}{d}" for c in RECRAWL_FIELDS[:-1]], dt.datetime(2024, 1, d)) for d in days]
        return spark.createDataFrame(rows, "_id array<string>, " + ", ".join(
            f"{c} {'timestamp' if c == 'crawledAt' else 'string'}" for c in RECRAWL_FIELDS))

    path = os.path.join(scratch_dir, "crawls")
    merge_crawls(crawls(1, 2, 2), path)
    row = merge_crawls(crawls(2, 2, 4, 3), path).first()
    assert (row.crawls, row.rent, row.first_crawled_at) == (5, "rent4", dt.datetime(2024, 1, 1))
