"""Identify the language of web pages by fusing several kinds of evidence.

Bayes' rule combines, per page, how likely each language makes the visible
text (byte trigrams), how often pages of a language declare what this one's
markup declares, and a prior from where it was found: the languages of its
host, smoothed towards those of hosts with the same address suffix, smoothed
towards those of all pages. The last two are learned from the pages
themselves, with grouped aggregations.

Scale: page texts are read once, in Arrow batches; what follows works on one
small row per page. Counts combine before the shuffle, so a host with a third
of all pages sends one row per task; host priors return through an equi-join
that adaptive execution splits. The trigram model is fitted on at most
``sample`` labelled texts.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm import words
from rentscope.llm.sampling import labelled_sample
from rentscope.llm.url_filter import host_of
from rentscope.sources.stage import materialise

BINS = 1 << 15
#: Text evidence of longer texts counts as that of so many trigrams, because
#: neighbouring trigrams are not independent.
TRIGRAMS = 60
#: How many pages the wider group weighs in a host's or suffix's prior.
PRIOR_PAGES = 5.0

_HIDDEN = re.compile(rb"(?is)<(script|style|nav|footer)\b.*?(?:</\1\s*>|\Z)|<!--.*?(?:-->|\Z)|<[^<>]*>|&#?\w+;")
_DECLARED = re.compile(rb"(?is)<html\b[^<>]*?\blang\s*=\s*[\"']?([a-z]+)")


@dataclass(frozen=True)
class Profiles:
    """``languages`` in order, and each one's log-probability per trigram bin."""

    languages: tuple[str, ...]
    table: np.ndarray


def trigram_bins(text: bytes) -> np.ndarray:
    """The hashed byte trigrams of a text, with A-Z in lower case."""
    b = np.frombuffer(text.lower(), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(0, np.uint32)
    return ((b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA6B) + b[2:] * np.uint32(0xC2B2AE35))
            >> np.uint32(17))


def fit(texts: list[tuple[str, bytes]]) -> Profiles:
    """Profiles from (language, text) pairs, each trigram counted once more than
    seen."""
    languages = tuple(sorted({language for language, _ in texts}))
    counts = np.ones((len(languages), BINS))
    for language, text in texts:
        counts[languages.index(language)] += np.bincount(trigram_bins(text), minlength=BINS)
    return Profiles(languages, np.log(counts / counts.sum(1, keepdims=True)).astype(np.float32))


def learn(documents: DataFrame, sample: int = 4000, longest: int = 1 << 16) -> Profiles:
    """Profiles from ``documents`` (doc_id, text, lang). Uses at most ``sample``
    texts, chosen by a hash of the id, and none over ``longest`` bytes, so the driver holds
    their product at most."""
    chosen = labelled_sample(documents, "lang", sample).select("doc_id").distinct()
    rows = (
        documents.where(F.col("lang").isNotNull() & (F.octet_length("text") <= longest))
        .join(F.broadcast(chosen), "doc_id")  # at most ``sample`` rows
        .select("lang", "text")
        .toPandas()
    )
    return fit([(lang, text.encode()) for lang, text in zip(rows["lang"], rows["text"], strict=True)])


def read_page(profiles: Profiles, html: str | None) -> dict:
    """The language a page declares, the log-likelihood of its visible text per
    language (equal ones where there is no text), and whether there is text."""
    raw = (html or "").encode("utf-8", "surrogatepass")
    declared = _DECLARED.search(raw)
    found = trigram_bins(b" ".join(_HIDDEN.sub(b" ", raw).split()))
    scores = profiles.table[:, found].mean(1) * min(len(found), TRIGRAMS) if len(found) else np.zeros(
        len(profiles.languages))
    return {"declared": declared[1].decode().lower() if declared else None, "text": scores.astype(float).tolist(),
            "has_text": len(found) > 0}


def _evidence(html: Column, profiles: Profiles) -> Column:
    from pyspark.sql.functions import arrow_udf

    kind = pa.struct([("declared", pa.string()), ("text", pa.list_(pa.float64())), ("has_text", pa.bool_())])

    @arrow_udf("declared string, text array<double>, has_text boolean")
    def run(column: pa.Array) -> pa.Array:
        return pa.array((read_page(profiles, x.as_py()) for x in column), kind)

    return run(html)


def _counts(languages: tuple[str, ...]) -> Column:
    """How many pages' texts point to each language, as an array."""
    return F.array(*[F.count_if(F.col("text_lang") == x).cast("double") for x in languages])


def _smoothed(counts: Column, wider: Column) -> Column:
    """Shares of ``counts``, as if ``PRIOR_PAGES`` pages had the ``wider`` shares."""
    total = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x) + PRIOR_PAGES
    return F.zip_with(counts, wider, lambda n, p: (n + PRIOR_PAGES * p) / total)


def identify(pages: DataFrame, profiles: Profiles, page_id: str = "page_id") -> DataFrame:
    """One row per row of ``pages`` (page_id, url, html): host, declared (markup
    language or NULL), text_lang (by the text alone, NULL where there is none),
    lang (by all evidence) and confidence (lang's probability). NULL URLs count as
    one host without a name. A page without text gets the language that its markup
    and host suggest, and tells nothing about other pages. Profiles without languages
    leave text_lang, lang and confidence NULL. Ties go to the language
    that sorts first."""
    languages = profiles.languages
    if not languages:
        unknown = [F.lit(None).cast(kind).alias(c) for c, kind in
                   (("text_lang", "string"), ("lang", "string"), ("confidence", "double"))]
        return pages.select(F.col(page_id).alias("page_id"), host_of(F.col("url")).alias("host"),
                            _evidence(F.col("html"), profiles)["declared"].alias("declared"), *unknown)
    names = F.array(*[F.lit(x) for x in languages])
    best = lambda scores: F.element_at(names, F.array_position(scores, F.array_max(scores)).cast("int"))
    read = materialise(
        pages.select(F.col(page_id).alias("page_id"), host_of(F.col("url")).alias("host"),
                     _evidence(F.col("html"), profiles).alias("e"))
        .select("page_id", "host", F.substring_index("host", ".", -1).alias("suffix"), "e.declared", "e.text", "e.has_text")
        .withColumn("text_lang", F.when(F.col("has_text"), best(F.col("text"))))
        .withColumn("markup", F.when(F.col("declared").isin(*languages), F.col("declared"))
                    .otherwise(F.when(F.col("declared").isNull(), "none").otherwise("other")))
    )
    # At most (languages + 2) rows: what pages of each language declare.
    declares = {r.markup: r.n for r in read.groupBy("markup").agg(_counts(languages).alias("n")).collect()}
    totals = [sum(n[k] for n in declares.values()) for k in range(len(languages))]
    pages_in_all = sum(totals)
    everywhere = F.array(*[F.lit((t + 1) / (pages_in_all + len(languages))) for t in totals])
    markup = F.lit(None)
    for value in (*languages, "other", "none"):
        n = declares.get(value, [0.0] * len(languages))
        odds = [float(np.log((n[k] + 1) / (totals[k] + len(languages) + 2))) for k in range(len(languages))]
        markup = F.when(F.col("markup") == value, F.array(*[F.lit(x) for x in odds])).otherwise(markup)

    hosts = read.groupBy("host", "suffix").agg(_counts(languages).alias("n"))
    total = lambda k: F.sum(F.col("n")[k])
    suffixes = hosts.groupBy("suffix").agg(F.array(*[total(k) for k in range(len(languages))]).alias("n"))
    priors = hosts.join(suffixes.select("suffix", _smoothed(F.col("n"), everywhere).alias("wider")), "suffix").select(
        "host", _smoothed(F.col("n"), F.col("wider")).alias("prior")
    )
    scores = F.zip_with(F.zip_with("text", markup, lambda a, b: a + b), F.transform("prior", lambda p: F.ln(p)),
                        lambda a, b: a + b)
    likely = F.aggregate(F.transform("scores", lambda x: F.exp(x - F.array_max("scores"))), F.lit(0.0),
                         lambda a, x: a + x)
    return (
        read.join(priors, "host")
        .withColumn("scores", scores)
        .select("page_id", "host", "declared", "text_lang", best(F.col("scores")).alias("lang"),
                (1 / likely).alias("confidence"))
    )
