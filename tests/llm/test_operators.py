"""The training-text operators against brute force, on small rows that are made
up for the tests; names, numbers and notices in them are invented."""

from __future__ import annotations

import hashlib
import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rentscope.llm import (
    decontamination,
    language_id,
    licenses,
    mixing,
    ngram_join,
    pii,
    quality_net,
    quality_rules,
    stages,
    token_counts,
    url_filter,
    words,
)

ODD = [None, "", " \n ", "a", "é ü\x0bß", "a b a b a b a b\na b\na b", "x " * 3000, "mit  License, MIT LICENSE", "😀@x.nl +1 (234) 555-0123"]


def frame(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def invented(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"w{k}" for k in rng.integers(0, 5000, n))


def test_word_hashes_follow_words():
    column = pa.array(ODD)
    hashes, first = words.split(*words.buffers(column))
    expected = [w for t in ODD for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")]
    assert first[-1] == len(expected)
    assert len(set(hashes.tolist())) == len(set(expected))


def test_statistics(spark):
    rows = frame(spark, ODD).select("doc_id", quality_rules.text_statistics(F.col("text")).alias("s")).select("doc_id", "s.*")
    for row in rows.collect():
        text = ODD[row.doc_id] or ""
        found = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = [tuple(found[k : k + 3]) for k in range(len(found) - 2)]
        inside = {k + j for k, r in enumerate(runs) if runs.count(r) > 1 for j in range(3)} if len(found) < 100 else set(range(3000))
        lines = [x for x in text.split("\n") if x.strip(" \t\x0b\x0c\r")]
        assert (row.n_words, row.word_chars, row.n_repeat_words, row.n_dup_lines) == (
            len(found), sum(map(len, found)), len(inside), len(lines) - len(set(lines)))


def test_repeats_do_not_cross_texts():
    column = pa.array(["a b c d a b", "c e", "a b c a b c"])  # "a b | c" spans the first two
    assert quality_rules.measure(column).field("n_repeat_words").to_pylist() == [0, 0, 6]


def test_statistics_of_many_texts_take_little_memory():
    line = "some words of a text, %d of them"
    texts = [None, "", *["\n".join(line % (i * j % 97) for j in range(90)) for i in range(3000)], None]
    column = pa.array(texts)
    tracemalloc.start()
    found = quality_rules.measure(column)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2 * column.nbytes
    for i in (0, 1, 2, 500, 3001, 3002):
        assert found[i] == quality_rules.measure(column.slice(i, 1))[0]
    assert len(found) == len(texts) and len(quality_rules.measure(column.slice(0, 0))) == 0


def test_rules_learn_a_threshold():
    rng = np.random.default_rng(0)
    values = {"symbols": rng.uniform(0, 100, 900), "length": rng.uniform(0, 10, 900)}
    bad = values["symbols"] > 80
    rules = quality_rules.cover(values, bad)
    rejected = np.any([r.holds(values) for r in rules], axis=0)
    assert (rejected == bad).mean() > 0.97
    assert quality_rules.cover(values, np.zeros(900, bool)) == []


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_similar_groups_equal_brute_force(spark, width, percent):
    base = invented(1, 120).split()
    texts = [*ODD, " ".join(base), " ".join(base), " ".join(base).upper()]
    for k in range(1, 12):  # from near copies to loose ones
        texts.append(" ".join(base[:-k] + [f"new{k}x{j}" for j in range(k)]))
        texts.append(" ".join(f"x{k}" if j == 10 * k else w for j, w in enumerate(base)))
    texts += [invented(s, 60) for s in range(2, 20)]
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set())
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = ngram_join.group_similar(frame(spark, texts), width=width, percent=percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        k: (len(sets[k]), group[k]) for k in range(len(texts))}


@pytest.mark.parametrize("percent", [85, 80])
def test_linked_sets_share_a_signature(percent):
    rng = np.random.default_rng(3)
    for size in (4, 5, 6, 7, 12, 13, 40, 200, 999):
        for _ in range(60):
            a = np.unique(words.mix(rng.integers(0, 1 << 62, size).astype(np.uint64)))
            drop = int(rng.integers(0, len(a) * (100 - percent) // 100 + 1))
            b = np.sort(rng.permutation(a)[drop:])
            if drop and ngram_join.similar(len(b), len(a) + len(b), percent):
                keys = [set(np.concatenate(ngram_join.signatures(s, percent)).tolist()) for s in (a, b)]
                assert keys[0] & keys[1]


def test_corpus_keeps_one_of_loose_copies(spark):
    base = invented(1, 120).split()
    loose = [" ".join(base[:-k] + [f"new{k}x{j}" for j in range(k)]) for k in (11, 14)]  # 83% and 78% shared
    kept = stages.keep_one_of_similar(spark, frame(spark, [" ".join(base), *loose]), "")
    assert sorted(r.doc_id for r in kept.collect()) == [0, 2]


def test_corpus_tells_documents_apart_by_id_and_text(spark):
    a, b, c = (invented(s, 80) for s in (31, 32, 33))
    rows = [(1, a), (2, a), (2, b), (None, c), (None, c), (None, b), (3, ""), (3, ""), (None, None), (None, None)]
    kept = stages.keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(map(repr, map(tuple, kept.collect()))) == sorted(
        map(repr, [(1, a), (2, b), (None, c), (3, ""), (None, None), (None, None)]))


def test_contained_items(spark):
    item = invented(5, 30)
    cut = " ".join(item.split()[:20])
    texts = [*ODD, invented(6, 900) + " " + item.upper() + ". " + invented(7, 900), invented(8, 500), item, cut]
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    (block,) = decontamination.item_blocks(items)
    found = frame(spark, texts).select("doc_id", decontamination.contained_items(F.col("text"), block).alias("x"))
    assert {r.doc_id: [(i.item_id, i.containment) for i in r.x] for r in found.where("size(x) > 0").collect()} == {
        len(ODD): [(1, 1.0)], len(ODD) + 2: [(1, 1.0)]}
    assert list(decontamination.item_blocks(items.where("item_id > 2"))) == []


def test_personal_data_places(spark):
    texts = [*ODD, "a@b.c_d@e.f", "1.2.3.4.5.6.7.8 300.1.1.1", "é 4111 1111 1111 1111, 4111111111111112", "+1 234 "]
    rows = pii.candidates(frame(spark, texts), "text", "spans")
    base = F.filter("spans", lambda s: s["base"])
    got = {r.doc_id: r.x for r in rows.select("doc_id", pii.listing(base).alias("x")).where("x != ''").collect()}
    n = len(ODD)
    assert got == {n - 1: "phone:7:24", n: "email:0:5,email:5:11", n + 1: "ip:0:7,ip:8:15", n + 2: "card:2:21"}
    clean = {r.doc_id: r.x for r in rows.select("doc_id", pii.redact(F.col("text"), base).alias("x")).collect()}
    assert clean[n - 1] == "😀@x.nl [PHONE]" and clean[n + 2].startswith("é [CARD],") and clean[0] is None


def test_labelers_that_agree_are_believed():
    patterns = [((1, 1, 1, -1), 90), ((0, 0, 0, -1), 90), ((1, 1, 0, 1), 10), ((0, 0, 1, 0), 10)]
    belief = pii.estimate(patterns)
    assert belief[0] > 0.9 > belief[1] + 0.8 and belief[2] > 0.5 > belief[3]


def test_mix_meets_targets(spark):
    rows = [(k, f"s{k % 4}" if k % 9 else None, (k * 37) % 900) for k in range(600)] + [(5, "s1", 185)] * 2
    documents = spark.createDataFrame(rows, "key long, source string, size long")
    targets = mixing.source_targets(documents)
    total = sum(r[2] for r in rows)
    assert targets.agg(F.sum("target")).first()[0] == pytest.approx(1.5 * total)
    assert targets.where("target > 2 * source_size + 0.001").count() == 0
    taken = mixing.mix(documents, targets).groupBy("key", "size", "source_size", "target", "place").agg(F.sum("words").alias("n"))
    assert taken.count() == len(rows) and taken.where("n > 2 * size").count() == 0
    for r in taken.groupBy("source_size", "target").agg(F.sum("n").alias("n")).collect():
        assert abs(r.n - r.target) <= 2 * mixing.BLOCK
    assert mixing.mix(documents.limit(0), mixing.source_targets(documents.limit(0))).count() == 0


def test_small_sources_meet_targets(spark):
    rows = [(k, "large", 1000) for k in range(300)] + [(1000 + k, f"s{k}", 60 + k) for k in range(300)]
    documents = spark.createDataFrame(rows, "key long, source string, size long")
    pieces = mixing.mix(documents, mixing.source_targets(documents)).where("words > 0").cache()
    taken = pieces.groupBy("source_size", "target").agg(F.sum("words").alias("n")).collect()
    assert len(taken) == 301 and all(-0.001 <= r.n - r.target <= 1 for r in taken)
    # A slot holds one block of one source.
    assert pieces.groupBy("slot").agg(F.countDistinct("source_size").alias("n"), F.sum("words").alias("words")).where(
        f"n > 1 OR words > {mixing.BLOCK}").count() == 0


def test_url_rules(spark):
    rules = url_filter.rule_table(spark, [("block", "net/"), ("allow", "a.net/en/")])
    urls = ["http://A.net/en/x?q", "http://b.a.net/en/", "https://a.net/english", "http://a.net", "a.net/en/", None, "http://xnet/"]
    pages = spark.createDataFrame([(k, u, "old") for k, u in enumerate(urls)], "page_id long, url string, Rule string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_filter.judge(pages, rules).collect()}
    assert got == {0: ("a.net/en/", "allow"), 1: ("a.net/en/", "allow"), 2: ("net/", "block"),
                   3: (None, "allow"), 4: (None, "allow"), 5: (None, "allow"), 6: (None, "allow")}


def test_licence_expressions():
    assert licenses.to_postfix("(MIT OR GPL-2.0) AND Apache-2.0 WITH LLVM-exception") == [
        "MIT", "GPL-2.0", "or", "Apache-2.0", "LLVM-exception", "with", "and"]
    assert licenses.evaluate("MIT OR GPL-3.0-only")[0] == {"mit"}
    assert licenses.evaluate("MIT AND") is None and licenses.evaluate("") is None
    found = licenses.scan_text(ODD[7])
    assert (found["n_words"], found["n_base"], found["first_word"], found["last_word"]) == (4, 2, 0, 2)


def test_token_counts_equal_the_library():
    from tokenizers import Tokenizer, models, pre_tokenizers

    vocabulary = token_counts.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    pieces = [("<unk>", 0.0)] + [(f"<0x{b:02X}>", -1e9) for b in range(256)] + list(vocabulary)
    library = Tokenizer(models.Unigram(pieces, 0, True))
    library.pre_tokenizer = pre_tokenizers.Metaspace(replacement=token_counts.SPACE, prepend_scheme="always", split=True)
    counter = token_counts.Counter(vocabulary)
    for text in [t for t in ODD if t] + ["the quick  brown fox", " lead", "한국어 text ☃☃", invented(9, 50)]:
        assert counter.count(text) == len(library.encode(text).ids), text


def test_network_learns_marks():
    texts = [("#".join(invented(s, 60).split()) if s % 2 else invented(s, 60)).encode() for s in range(200)]
    good = np.array([1.0 - s % 2 for s in range(200)])
    net = quality_net.fit(texts[:150], good[:150], passes=6)
    scores = quality_net.score_texts(net, pa.array([t.decode() for t in texts[150:]]))
    assert ((scores > 0.5) == (good[150:] == 1)).mean() > 0.95
    odd = quality_net.score_texts(net, pa.array(ODD + ["x y " * 40_000]))
    assert np.isfinite(odd).all() and odd[0] == odd[1]


def test_page_languages(spark):
    profiles = language_id.fit([("en", b"the cat and the dog " * 20), ("de", b"der hund und die katze " * 20)])
    html = "<html lang='{}'><script>der der</script><p>{}</p></html>"
    pages = spark.createDataFrame([
        (1, "http://a.de/", html.format("de", "die katze und der hund")), (2, "http://a.com/", html.format("en", "the dog")),
        (3, "http://a.de/x", "<html lang=de></html>"), (4, None, None)], "page_id long, url string, html string")
    got = {r.page_id: r.lang for r in language_id.identify(pages, profiles).collect()}
    assert got[1] == "de" and got[2] == "en" and got[3] == "de" and got[4] in ("de", "en")


def test_pages_without_text_cast_no_vote(spark):
    profiles = language_id.fit([("en", b"the cat and the dog " * 20), ("de", b"der hund und die katze " * 20)])
    texts = {"en": "the cat and the dog", "de": "der hund und die katze"}
    pages = [(f"http://{lang}{k}.com/", f"<html lang={lang}>{text}</html>") for lang, text in texts.items() for k in range(4)]
    pages += [("http://empty.com/", "<html></html>")] * 50 + [("http://empty.com/", "<html lang=en></html>")]
    rows = spark.createDataFrame([(k, *page) for k, page in enumerate(pages)], "page_id long, url string, html string")
    got = {r.page_id: (r.text_lang, r.lang) for r in language_id.identify(rows, profiles).collect()}
    assert got[0] == ("en", "en") and got[4] == ("de", "de") and got[len(pages) - 1] == (None, "en")


def test_empty_text_digest(spark):
    row = pii.candidates(frame(spark, [None]), "text", "s").select(F.sha2(pii.listing(F.col("s")), 256)).first()
    assert row[0] == hashlib.sha256(b"").hexdigest()
