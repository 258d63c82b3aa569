"""Operators against brute force on long and odd texts, and the corpus stages on odd
tables. All texts, addresses, numbers and keys here are made up for the tests."""

from __future__ import annotations

import random
import re
import time

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rentscope.llm import decontamination, jobs, language_id, ngram_join, pii, quality_net, stages


def texts_frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """The strict patterns in plain Python: matches from the left, then the checks."""
    digits = lambda s: re.sub("[^0-9]", "", s)
    def luhn(s):
        values = [int(d) for d in reversed(digits(s))]
        return sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])
    checks = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda s: 16 <= len(digits(s)) <= 19 and luhn(s) % 10 == 0),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda s: 8 <= len(digits(s)) <= 15),
    }
    return [(kind, m.start(), m.end()) for kind, (pattern, holds) in checks.items()
            for m in re.finditer(pattern, text) if holds(m[0])]


def test_base_spans_equal_plain_python(spark):
    draw = random.Random(4)
    pieces = ["a", "b@c.de", "@", ".", " ", "-", "+", "+31 20 555 01 23", "4111 1111 1111 1111", "4111", "1.2.3.4", "300", "1", "é", "(", "😀"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 30))) for _ in range(400)]
    rows = pii.candidates(texts_frame(spark, texts), "text", "spans")
    rows = rows.select("doc_id", pii.listing(F.filter("spans", lambda s: s["base"])).alias("x")).collect()
    for r in rows:
        assert r.x == ",".join(f"{k}:{a}:{b}" for k, a, b in base_spans(texts[r.doc_id])), texts[r.doc_id]


def test_texts_full_of_matches_take_seconds(spark):
    texts = ["12-34, " * 150_000, "someone@example.com, " * 20_000, "+31 20 555 01 23; 4111 1111 1111 1112. " * 10_000]
    started = time.monotonic()
    rows = pii.candidates(texts_frame(spark, texts), "text", "spans")
    model = pii.Model((9.0,) * len(pii.KINDS), ((0.0,) * 4,) * len(pii.KINDS))
    clean = rows.select("doc_id", pii.redact(F.col("text"), pii.accepted(F.col("spans"), model)).alias("x"))
    got = {r.doc_id: r.x for r in clean.collect()}
    assert got[0] == texts[0] and got[1] == "[EMAIL], " * 20_000 and got[2] == "[PHONE]; [CARD]. " * 10_000
    assert time.monotonic() - started < 60


def test_secrets_are_proposed(spark):
    key = "0f3a" * 10
    rows = pii.candidates(texts_frame(spark, [f'token = "{key}"', "a-very-long-word-without-any-number"]), "text", "s")
    assert [r.x for r in rows.select(pii.listing(F.col("s")).alias("x")).collect()] == ["secret:9:49", ""]


def test_long_keys_keep_their_classes():
    rows = [(1, 5), (2, 7), (2, 7), (2, 8), *[(3, k) for k in range(5000)], (4, 1), (5, 7), (5, 8)]
    batches = [pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows[k : k + 700], strict=True)], names=["key", "set_id"])
               for k in range(0, len(rows), 700)]
    groups: dict[int, set[int]] = {}
    for batch in ngram_join._shared(iter(batches)):
        for key, member in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            groups.setdefault(key, set()).add(member)
    assert sorted(map(len, groups.values())) == [2, 5000] and {7, 8} in groups.values()


def test_hundreds_of_different_near_copies(spark):
    draw = random.Random(7)
    base = [f"w{draw.randint(0, 5000)}" for _ in range(300)]
    texts = []
    for k in range(600):  # from close ones to ones that no longer link
        words = list(base)
        for at in draw.sample(range(300), draw.randint(1, 9)):
            words[at] = f"new{k}x{at}"
        texts.append(" ".join(words))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = ngram_join.group_similar(texts_frame(spark, texts), width=5, percent=80).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))


def test_short_items_are_found(spark):
    draw = random.Random(2)
    words = [f"w{k}" for k in range(40)]
    items = [" ".join(draw.choices(words, k=draw.randint(1, 7))) for _ in range(60)]
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 50, 2000]))) for _ in range(60)]
    frame = spark.createDataFrame([*enumerate(items), (90, ""), (91, None)], "item_id long, text string")
    (block,) = decontamination.item_blocks(frame)
    got = texts_frame(spark, texts).select("doc_id", decontamination.contained_items(F.col("text"), block).alias("x")).collect()
    for r in got:
        held, expected = texts[r.doc_id].split(), {}
        for k, item in enumerate(map(str.split, items)):
            width = min(5, len(item))
            runs = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)}
            share = len(runs & {tuple(held[i : i + width]) for i in range(len(held) - width + 1)}) / len(runs)
            if share >= 0.8:
                expected[k] = share
        assert {x.item_id: x.containment for x in r.x} == pytest.approx(expected)


def test_pages_of_open_brackets_are_read_quickly(spark):
    profiles = language_id.fit([("en", b"the cat and the dog")])
    started = time.monotonic()
    for page in ("<" * 1_000_000, "<html " * 200_000, "<a <b> text"):
        language_id.read_page(profiles, page)
    assert time.monotonic() - started < 2
    pages = spark.createDataFrame([(1, "http://a.nl/", "<html lang=nl>x")], "page_id long, url string, html string")
    (row,) = language_id.identify(pages, language_id.fit([])).collect()
    assert (row.host, row.declared, row.lang) == ("a.nl", "nl", None)


def test_untrained_network_is_undecided():
    net = quality_net.fit([], np.zeros(0))
    assert quality_net.score_texts(net, pa.array(["some text", None])).tolist() == [0.5, 0.5]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Small tables whose documents have columns named like the stages' own."""
    folder = str(tmp_path_factory.mktemp("tables"))
    draw = random.Random(3)
    prose = lambda: " ".join(f"word{draw.randint(0, 900)}" for _ in range(120))
    copied, leaked = prose(), prose()
    texts = [prose() for _ in range(40)] + [copied, copied + " end", leaked, None, "", "short", prose() + " someone@example.com"]
    rows = [(k if k % 9 else None, t, "en", f"s{k % 3}", len(t or ""), *["kept"] * 6) for k, t in enumerate(texts)]
    rows += [rows[1]] * 2
    extra = "spans string, spans_text string, _text string, key string, Stats string, leaks string"
    columns = f"doc_id long, text string, lang string, source string, n_chars long, {extra}"
    spark.createDataFrame(rows, columns).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, " ".join(leaked.split()[20:60]))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(k, k % 2, 0) for k in range(0)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


@pytest.mark.parametrize("stage", [s for _, s in corpus_pipeline.STAGES])
def test_stages_keep_columns(spark, tables, stage):
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    out = stage(spark, documents, tables)
    assert out.columns[: len(documents.columns)] == documents.columns
    assert 0 < out.count() and out.where("spans_text != 'kept' OR _text != 'kept'").count() == 0
    assert stage(spark, documents.limit(0), tables).count() == 0


def test_corpus_from_small_tables(spark, tables):
    texts = [r.text for r in corpus_pipeline.run(spark, tables).collect()]
    assert not any(t is None or "@" in t for t in texts) and any("[EMAIL]" in t for t in texts)
    whole = spark.read.parquet(f"{tables}/documents.parquet").collect()
    leaked, copies = whole[42].text, (whole[40].text, whole[41].text)
    assert leaked not in texts and len({t for t in texts if t in copies}) == 1


def test_job_columns_follow_their_operators(spark, small):
    verdicts = jobs.quality_verdicts(spark, small).collect()
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) for r in verdicts)
    assert not any(r.kept and r.base_failed for r in verdicts)
    scores = jobs.quality_scores(spark, small).collect()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in scores)
