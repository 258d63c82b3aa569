"""Turn raw documents into a training corpus, stage by stage.

Each stage takes (spark, docs, source_dir) and returns a DataFrame; ``run``
applies all of them to the stored documents, writing each result as Parquet
and reading it again, so that a stage starts from files and a lost executor
costs one stage's work at most.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rentscope.llm import stages
from rentscope.sources.tables import read_table
from rentscope.sources.workspace import checkpoint_base

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

STAGES: list[tuple[str, Stage]] = [
    ("quality rules", stages.keep_good_documents),
    ("n-gram Jaccard join", stages.keep_one_of_similar),
    ("benchmark decontamination", stages.drop_benchmark_leaks),
    ("personal data", stages.redact_personal_data),
    ("source mix", stages.mix_sources),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The corpus made from the ``documents`` table in ``source_dir``. Every
    stage's result stays in a folder of this run below spark.checkpoint.dir."""
    folder = f"{checkpoint_base(spark)}/corpus/{uuid.uuid4().hex}"
    docs = read_table(spark, source_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
