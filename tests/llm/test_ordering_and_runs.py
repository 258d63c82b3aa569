"""Shards, Merkle manifests and periodic runs against plain Python, on small rows
that are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentscope.llm import merkle, repetition, sharding
from rentscope.llm.places import numbered


def test_places_count_within_groups(spark):
    rows = [("a" if k % 3 else "b", k * 7 % 50) for k in range(400)]
    frame = spark.createDataFrame(rows, "g string, v int")
    got = numbered(frame, "g", ["v"]).collect()
    for group in ("a", "b"):
        values = sorted(v for g, v in rows if g == group)
        mine = sorted((r.place, r.v) for r in got if r.g == group)
        assert mine == list(enumerate(values)) and {r.total for r in got if r.g == group} == {len(values)}


@pytest.mark.parametrize("n", [0, 5, 403])
def test_shards_hold_the_mixture(spark, n):
    sources = [None if k % 11 == 0 else "large" if k % 3 else f"s{k % 4}" for k in range(n)]
    rows = [(None if k % 50 == 0 else k // 2, s, "old") for k, s in enumerate(sources)]  # repeated and missing ids
    frame = spark.createDataFrame(rows, "doc_id long, source string, Slot string")
    first = sharding.deal(frame, 8).collect()
    assert sorted(map(repr, first)) == sorted(map(repr, sharding.deal(frame, 8).collect()))
    assert len(first) == n
    shards = [[r for r in first if r.shard == s] for s in range(8)]
    assert max(map(len, shards)) - min(map(len, shards)) <= 1
    assert all(sorted(r.slot for r in shard) == list(range(len(shard))) for shard in shards)
    for source, size in Counter(sources).items():
        # A source may be off by one document, and by its share of half a document per source.
        assert all(abs(sum(r.source == source for r in shard) - size / 8) <= 4 for shard in shards)


def test_written_shards_keep_their_order(spark, scratch_dir):
    frame = spark.createDataFrame([(k, f"s{k % 3}", f"text {k}") for k in range(300)], "doc_id long, source string, text string")
    dealt = sharding.deal(frame, 4)
    sharding.write_shards(dealt, f"{scratch_dir}/shards")
    for shard in range(4):
        files = sorted(spark.read.parquet(f"{scratch_dir}/shards/shard={shard}").inputFiles())
        assert [r.slot for f in files for r in spark.read.parquet(f).collect()] == list(range(75))


def _tree(nodes: list[str]) -> tuple[str, list[list[str]]]:
    """The top of a tree with 8 branches, and each node's siblings by level."""
    h = lambda run: sha256("".join(run).encode()).hexdigest()
    paths, level, width = [[] for _ in nodes], nodes, 1
    while len(level) > 1:
        for k, path in enumerate(paths):
            own = k // width
            low = own // 8 * 8
            path += ["".join(level[low:own]), "".join(level[own + 1 : low + 8])]
        level, width = [h(level[k : k + 8]) for k in range(0, len(level), 8)], width * 8
    return level[0], paths


def test_manifest_equals_a_plain_tree(spark):
    rows = [(k, "en" if k % 5 else None if k % 10 else "de", f"text {k}") for k in range(5200)]  # over one superblock
    rows += [(9000, "fr", None), (9001, "nl", "")]
    frame = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    leaf = merkle.leaf([F.col("doc_id"), F.col("text")])
    copy = merkle.leaf([F.col("doc_id"), F.when(F.col("doc_id") % 7 == 0, "changed").otherwise(F.col("text"))])
    got = {r.doc_id: r for r in merkle.manifest(frame, leaf, copy).collect()}
    write = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups = {g: [(i, sha256((write(i) + write(t)).encode()).hexdigest()) for i, x, t in rows if x == g]
              for g in (None, "de", "en", "fr", "nl")}
    trees = {g: _tree([leaf for _, leaf in leaves]) for g, leaves in groups.items()}
    root, tops = _tree([top for top, _ in trees.values()])
    assert len(got) == len(rows)
    for (group, leaves), rest in zip(groups.items(), tops, strict=True):
        for (doc_id, digest), path in zip(leaves, trees[group][1], strict=True):
            row = got[doc_id]
            assert (row.leaf, row.subroot, row.root, row.proof) == (digest, trees[group][0], root, path + rest)
            assert (row.folded_root == root) == (doc_id % 7 != 0)


def test_manifest_of_odd_tables(spark):
    frame = spark.createDataFrame([(None, None), (None, None), (1, "en"), (1, "en")], "doc_id long, lang string")
    rows = merkle.manifest(frame, merkle.leaf([F.col("doc_id")])).collect()
    assert len(rows) == 4 and all(r.folded_root == r.root for r in rows)
    assert merkle.manifest(frame.limit(0), merkle.leaf([F.col("doc_id")])).count() == 0
    (lone,) = merkle.manifest(frame.limit(1), merkle.leaf([F.col("doc_id")])).collect()
    assert lone.leaf == lone.subroot == lone.root and lone.proof == []


def _runs(words: list[bytes]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:], strict=False)] + [False]
        start = 0
        for k, equal in enumerate(same):
            if not equal:
                if k - start + period >= max(12, 2 * period) and k > start:
                    found.setdefault((start, k - start + period), period)
                start = k + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_brute_force():
    draw = random.Random(1)
    texts = [b"", b"a", b"a " * 12]
    for _ in range(600):
        words: list[bytes] = []
        while len(words) < draw.randint(1, 150):
            piece = [b"%d" % draw.randint(0, 2) for _ in range(draw.randint(1, 8))]
            words += piece * draw.choice([1, 1, 2, 5])
            at = draw.randrange(len(words))
            words += words[at : at + draw.randint(0, 30)] * draw.randint(0, 3)
        texts.append(b" ".join(words))
    for text, row in zip(texts, repetition.measure(pa.array([t.decode() for t in texts])).to_pylist(), strict=True):
        words = text.split()
        runs = _runs(words)
        assert [tuple(r.values()) for r in row["runs"]] == runs
        repeated = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert row["collapsed"].encode() == b" ".join(w for k, w in enumerate(words) if k not in repeated)


def test_runs_of_long_texts_are_found_quickly():
    words = np.random.default_rng(0).integers(0, 2, 100_000)
    for text in (" ".join(["a"] * 200_000), " ".join(map(str, words))):
        (row,) = repetition.measure(pa.array([text]))
        assert len(row["runs"]) > 0


def test_runs_column(spark):
    frame = spark.createDataFrame([(1, None), (2, "x\x0by " * 8), (3, "é ü\n" * 2)], "doc_id long, text string")
    got = {r.doc_id: r.f for r in frame.select("doc_id", repetition.periodic_runs(F.col("text")).alias("f")).collect()}
    assert (got[1].runs, got[1].collapsed) == ([], "") and got[3].collapsed == "é ü é ü"
    assert [tuple(r) for r in got[2].runs] == [(0, 16, 2)] and got[2].collapsed == "x y"
