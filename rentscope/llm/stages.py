"""The stages of the corpus pipeline: operators applied as filters and edits.

A stage takes (spark, docs, source_dir), where ``docs`` has the columns of the
``documents`` table and maybe others, and returns the documents it keeps with
the same columns. Repeated rows and NULLs pass as the operators define them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm import decontamination, jobs, mixing, ngram_join, pii, quality_rules
from rentscope.llm.columns import unused
from rentscope.sources.stage import materialise
from rentscope.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    rules = jobs.quality_rules_for(spark, source_dir)
    name = unused(docs, "stats")
    stats = F.col(name)
    return (
        docs.withColumn(name, quality_rules.text_statistics(F.col("text")))
        .where(~quality_rules.base_failed(stats) & quality_rules.verdict(stats, rules).isNull())
        .drop(name)
    )


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with a new text, and its length where ``n_chars`` is a column."""
    out = docs.withColumn("text", text)
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones (80% of their 5-word
    shingles shared): the one with the smallest id, or one without an id if none
    has any. Id and text together tell documents apart, so different texts may
    share an id. A repeated row stays once; documents without words all stay."""
    name = unused(docs, "key")
    key = F.xxhash64("doc_id", "text")
    # Compared field by field: known ids come first, and the key settles ties.
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", key.alias("key"))
    groups = ngram_join.group_similar(docs.select(place.alias("place"), "text"), "place", width=5, percent=80)
    groups = materialise(groups.select(
        F.col("doc_id.key").alias(name), (F.col("doc_id.key") != F.col("component_id.key")).alias("other"),
        (F.col("doc_id.unknown") & (F.col("n_shingles") == 0)).alias("nameless")))
    kept = docs.withColumn(name, key).join(groups.where("other").select(name).distinct(), name, "left_anti")
    repeated = materialise(groups.where("NOT nameless").groupBy(name).count().where("count > 1").select(name))
    if not repeated.isEmpty():
        once = kept.join(repeated, name, "left_semi").dropDuplicates([name])
        kept = kept.join(repeated, name, "left_anti").unionByName(once)
    return kept.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop the documents that contain an item of the ``benchmark`` table."""
    for items in decontamination.item_blocks(read_table(spark, source_dir, "benchmark")):
        name = unused(docs, "leaks")
        docs = docs.withColumn(name, decontamination.contained_items(F.col("text"), items))
        docs = docs.where(F.size(name) == 0).drop(name)
    return docs


def redact_personal_data(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace personal data in the texts with marks such as ``[EMAIL]``. All
    documents stay; NULL texts stay NULL."""
    name = unused(docs, "spans")
    found = materialise(pii.candidates(docs, "text", name))
    model = pii.fit(found, name)
    return with_text(found, pii.redact(F.col("text"), pii.accepted(F.col(name), model))).drop(name)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The training stream: the documents that the mix takes, once for each time
    it reads them, with ``position`` (where in the stream a reading starts, in
    blocks) and ``lap`` (0 for the first reading) added. Where a source's target
    ends within a document, its text is cut there. Repeated rows have one place
    between them. Documents without words have none."""
    key = F.xxhash64("doc_id", "source", "text")
    sizes = docs.select(key.alias("key"), "source", mixing.word_count(F.col("text")).alias("size"))
    sizes = materialise(sizes.dropDuplicates(["key"]))
    pieces = mixing.mix(sizes, materialise(mixing.source_targets(sizes)))
    key_name, size, taken = (unused(docs, x) for x in ("key", "size", "taken"))
    position, lap = (unused(docs, x) for x in ("position", "lap"))
    readings = pieces.where("words > 0").groupBy(F.col("key").alias(key_name), F.col("lap").alias(lap)).agg(
        F.min("slot").alias(position), F.sum("words").alias(taken), F.max("size").alias(size)
    )
    words = F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    start = F.array_join(F.slice(words, 1, F.col(taken).cast("int")), "")
    joined = docs.withColumn(key_name, key).join(readings, key_name)
    cut = with_text(joined, F.when(F.col(taken) < F.col(size), start).otherwise(F.col("text")))
    return cut.select(*docs.columns, position, lap)
