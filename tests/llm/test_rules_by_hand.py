"""Licence phrases, URL rules and source targets against plain Python that tries every
case. All texts and addresses here are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from rentscope.llm import licenses, mixing, url_filter


def test_phrases_equal_a_search_at_every_word():
    draw = random.Random(5)
    pieces = ["MIT", "mit", "License", "license", "licensed", "Apache", "general", "PUBLIC", "lesser", "é", "ÉCOLE", "x1", "0"]
    gaps = [" ", "\n", ", ", "-", "_", "\x7f", "\x00", "", "\u00a0"]
    for _ in range(2000):
        text = "".join(draw.choice(pieces) + draw.choice(gaps) for _ in range(draw.randint(0, 40)))
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(k, label) for phrase, label in licenses.NAMED.items() for k in range(len(words))
                  if words[k : k + len(phrase.split())] == phrase.split()]
        found = licenses.scan_text(text)
        starts = [k for k, _ in places]
        assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"]) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None)), text
        assert found["base_labels"] == ",".join(sorted({label for _, label in places})), text


def test_url_verdicts_equal_trying_every_rule(spark):
    draw = random.Random(6)
    labels, folders = ["a", "b", "net", "org", "xnet", ""], ["en", "de", "e", "", "EN"]
    host = lambda n: ".".join(draw.choices(labels[:5], k=n))
    rules = {f"{host(draw.randint(1, 3))}/" + "".join(f"{f}/" for f in draw.choices(folders[:3], k=draw.randint(0, 2))):
             draw.choice(["allow", "block"]) for _ in range(40)}
    urls = [draw.choice(["http://", "https://", "", "x://y://"]) + ".".join(draw.choices(labels, k=draw.randint(1, 4)))
            + draw.choice(["", "/", "?q=/en/", "#/de/", "/" + "/".join(draw.choices(folders, k=draw.randint(1, 4)))])
            for _ in range(1500)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = url_filter.judge(pages, url_filter.rule_table(spark, [(v, r) for r, v in rules.items()])).collect()
    assert len(got) == len(urls)
    for row in got:
        rest = urls[row.page_id].partition("://")[2]
        name, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", rest).groups()
        fitting = []
        for rule in rules:
            rule_host, _, rule_path = rule.partition("/")
            if (name == rule_host or name.endswith("." + rule_host)) and path.startswith("/" + rule_path):
                fitting.append(rule)
        assert (row.host, row.path) == (name, path), urls[row.page_id]
        if not fitting:
            assert (row.rule, row.verdict) == (None, "allow"), urls[row.page_id]
        else:
            assert row.rule in fitting and len(row.rule) == max(map(len, fitting)), urls[row.page_id]
            assert row.verdict == rules[row.rule]


def test_targets_equal_sharing_the_excess_step_by_step(spark):
    sizes = {"b": 1000, "a": 10, "é": 400, "d": 30, None: 70, "Z": 2000, "empty": 0}
    rows = [(k, source, size) for k, (source, size) in enumerate(sizes.items())]
    got = mixing.source_targets(spark.createDataFrame(rows, "key long, source string, size long"))
    order = [*sorted(s for s in sizes if s is not None), None]
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    targets, left, open_sources = {}, 1.5 * sum(sizes.values()), set(order)
    while open_sources:
        share = left / sum(weights[s] for s in open_sources)
        above = {s for s in open_sources if share * weights[s] > 2 * sizes[s]}
        if not above:
            targets |= {s: share * weights[s] for s in open_sources}
            break
        targets |= {s: 2.0 * sizes[s] for s in above}
        left -= sum(2 * sizes[s] for s in above)
        open_sources -= above
    found = {r.source: r.target for r in got.select("source", F.col("target").cast("double").alias("target")).collect()}
    assert found == {s: pytest.approx(t) for s, t in targets.items()}
