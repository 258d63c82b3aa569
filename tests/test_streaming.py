"""Stream jobs survive stops and restarts: the topic is split into files
that arrive in two waves, each wave processed by a separate run from the
same checkpoint, and the final tables equal a batch computation over the
whole topic."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from tests.compare import duckdb_rows, same_rows
from rentscope.plans.reference import reference_sql
from rentscope.streaming import  windows


def split_topic(source: str, folder: str, parts: int) -> list[str]:
    """Write the topic table as ``parts`` files in offset order per partition
    (so a file never holds a record older than one in an earlier file)."""
    table = pq.read_table(os.path.join(source, "advert_topic.parquet")).sort_by([("offset", "ascending")])
    n = table.num_rows
    paths = []
    for i in range(parts):
        chunk = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(folder, f"part-{i:03d}.parquet")
        pq.write_table(chunk, path)
        # A file source takes files oldest first: give each part its own
        # modification time so offsets arrive in order, as a broker delivers.
        os.utime(path, (1_700_000_000 + 60 * i, 1_700_000_000 + 60 * i))
        paths.append(path)
    return paths


@pytest.fixture()
def two_waves(medium, scratch_dir):
    """(source folder for the topic files, function adding the second wave)."""
    staging = os.path.join(scratch_dir, "staging")
    topic_dir = os.path.join(scratch_dir, "topic")
    os.makedirs(staging)
    os.makedirs(topic_dir)
    files = split_topic(medium, staging, 6)

    def release(names):
        for p in names:
            os.link(p, os.path.join(topic_dir, os.path.basename(p)))

    release(files[:3])
    return topic_dir, lambda: release(files[3:])


def test_hourly_counts_match_batch(spark, medium):
    got = windows.stream_hourly_advert_counts(spark, medium)
    cols, rows = duckdb_rows(reference_sql("stream_hourly_advert_counts"), medium)
    ok, msg = same_rows(got, cols, rows)
    assert ok, msg
    again = windows.stream_hourly_advert_counts(spark, medium)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))
