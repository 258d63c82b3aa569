"""CSV files cut into many splits give the rows that were written to them."""

from __future__ import annotations

import csv
import os
import random

import pytest

from rentscope.sources.csv_records import read_csv_text

COLUMNS = ["id", "a", "b"]


@pytest.fixture()
def small_splits(spark):
    """Splits of at most 2000 bytes."""
    settings = {"spark.sql.files.maxPartitionBytes": "2000b", "spark.sql.files.openCostInBytes": "0",
                "spark.sql.files.minPartitionNum": "1"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.mark.parametrize("ending", ["\n", "\r\n"])
def test_records_over_many_splits(spark, scratch_dir, small_splits, ending):
    draw = random.Random(6)
    pieces = ["x", " ", ",", '"', '""', "\n", "\n\n", "é", "plain text", "\\", "5 inch", "", "a\nb\nc " * 3]
    written = []
    for number in range(3):
        with open(os.path.join(scratch_dir, f"{number}.csv"), "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file, lineterminator=ending)
            writer.writerow(["id", "first, with\na break", "b"])
            for k in range(250):
                long = "one\n" * 900 if k in (40, 41, 249) else ""  # over several splits
                row = [f"{number}-{k}", "".join(draw.choices(pieces, k=draw.randint(0, 6))) + long,
                       "".join(draw.choices(pieces, k=2))]
                writer.writerow(row)
                written.append(tuple(v or None for v in row))  # an empty field is read as NULL
    got = [tuple(r) for r in read_csv_text(spark, scratch_dir, COLUMNS).collect()]
    assert spark.read.text(scratch_dir).rdd.getNumPartitions() > 20
    assert sorted(map(repr, got)) == sorted(map(repr, written))


def test_files_without_records(spark, scratch_dir):
    for name, text in (("empty", ""), ("header", "id,a,b\n"), ("blank", "id,a,b\n\n1,,\"\"\n")):
        with open(os.path.join(scratch_dir, f"{name}.csv"), "w") as file:
            file.write(text)
    assert [tuple(r) for r in read_csv_text(spark, scratch_dir, COLUMNS).collect()] == [("1", None, None)]
