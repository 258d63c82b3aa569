"""The operators of this package over the stored tables.

Each job takes a SparkSession and the folder holding the tables
(``documents``, ``labels``, ``pages``, ``benchmark``) and returns one
DataFrame.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm import decontamination, language_id, licenses, mixing, ngram_join, pii, quality_net, quality_rules, sharding, token_counts, url_filter
from rentscope.sources.stage import materialise
from rentscope.sources.tables import read_table

#: URL rules of the crawl.
URL_RULES = (
    ("block", "net/"),
    ("allow", "example.net/en/"),
    ("block", "example.com/de/"),
    ("allow", "org/fr/"),
)


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels of every document, with the places of named licences."""
    documents = read_table(spark, source_dir, "documents")
    return documents.select("doc_id", licenses.scan(F.col("text")).alias("found")).select("doc_id", "found.*")


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which crawled pages the URL rules allow, and by which rule."""
    pages = read_table(spark, source_dir, "pages").select("page_id", "url")
    return url_filter.judge(pages, url_filter.rule_table(spark, URL_RULES)).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def quality_rules_for(spark: SparkSession, source_dir: str) -> list[quality_rules.Rule]:
    """The rejection rules that the labelled documents teach."""
    return quality_rules.learn_rules(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    )


def quality_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statistics of every document and whether the quality rules keep it."""
    rules = quality_rules_for(spark, source_dir)
    stats = F.col("stats")
    return (
        read_table(spark, source_dir, "documents")
        .select("doc_id", quality_rules.text_statistics(F.col("text")).alias("stats"))
        .select(
            "doc_id",
            *[stats[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
            quality_rules.base_failed(stats).alias("base_failed"),
            quality_rules.verdict(stats, rules).alias("rule"),
        )
        .withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely each document is of good quality, by a network that learns from
    the labelled documents; a fifth of all ids is held out from learning."""
    documents = read_table(spark, source_dir, "documents")
    labels = read_table(spark, source_dir, "labels").select("doc_id", "quality")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    net = quality_net.learn(documents, labels.where(~held_out))
    return documents.select(
        "doc_id", held_out.alias("held_out"), quality_net.score(F.col("text"), net).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every crawled page; the documents' languages teach what
    text of each language looks like."""
    profiles = language_id.learn(read_table(spark, source_dir, "documents"))
    return language_id.identify(read_table(spark, source_dir, "pages"), profiles)


def document_tokens(spark: SparkSession, source_dir: str, vocabulary: str | None = None) -> DataFrame:
    """How many tokens each document has under a SentencePiece vocabulary file;
    the default is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR."""
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    pieces = token_counts.read_vocabulary(path)
    return read_table(spark, source_dir, "documents").select(
        "doc_id", token_counts.token_count(F.col("text"), pieces).alias("n_tokens")
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document a stream of 1.5 times the corpus takes,
    with the sources mixed by weight."""
    documents = materialise(
        read_table(spark, source_dir, "documents").select(
            F.col("doc_id").alias("key"), "source", mixing.word_count(F.col("text")).alias("size")
        )
    )
    pieces = mixing.mix(documents, materialise(mixing.source_targets(documents)))
    return (
        pieces.groupBy("key", "size", "source_size", "target", "place")
        .agg(F.sum("words").alias("taken"))
        .select(F.col("key").alias("doc_id"), "size", "source_size", "target", "taken")
    )


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """The places of personal data in every document."""
    found = materialise(
        pii.candidates(read_table(spark, source_dir, "documents").select("doc_id", "text"), "text", "spans").drop("text")
    )
    spans = pii.accepted(F.col("spans"), pii.fit(found, "spans"))
    base = F.filter("spans", lambda s: s["base"])
    count = lambda kind: F.size(F.filter(base, lambda s: s["kind"] == pii.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *[count(k).alias(f"n_{k}") for k in pii.STRICT],
        F.sha2(pii.listing(base), 256).alias("base_sha256"),
        pii.listing(spans).alias("spans"),
        F.size(spans).cast("long").alias("n_spans"),
    )


def similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their 4-word shingles."""
    return ngram_join.group_similar(read_table(spark, source_dir, "documents"), width=4, percent=85)


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    documents = read_table(spark, source_dir, "documents")
    found = spark.createDataFrame([], "doc_id long, item_id long, containment double")
    for items in decontamination.item_blocks(read_table(spark, source_dir, "benchmark")):
        pairs = documents.select("doc_id", F.explode(decontamination.contained_items(F.col("text"), items)).alias("leak"))
        found = found.unionByName(pairs.select("doc_id", "leak.*"))
    return found


def document_shards(spark: SparkSession, source_dir: str, shards: int = 40) -> DataFrame:
    """Where each document stands if all are dealt into shards of equal numbers of
    documents, each with the corpus's mixture of sources. Sizes are bytes of text
    plus 16 for the record; equal texts may stand in different shards."""
    text = F.coalesce("text", F.lit(""))
    slim = read_table(spark, source_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return sharding.deal(slim, shards, identity=("doc_id", "size", "text_crc32")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
