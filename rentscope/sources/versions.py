"""Which folder holds a table now.

A table that is written anew gets a new folder, and a pointer to it once it is
complete. So whoever reads the old folder can go on, and a write that fails
changes nothing. Each pointer is a tiny dataset of its own below ``versions``;
the one with the highest number counts. Old folders stay: which of them may go,
and when, is for whoever runs the jobs to say (``superseded`` lists them).
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def run_number() -> int:
    """A number for a job's run: later runs get higher ones."""
    return time.time_ns()


def new_folder() -> str:
    return f"data/{uuid.uuid4().hex}"


def _pointers(spark: SparkSession, path: str) -> list[str]:
    """The folders that pointers have named, oldest first."""
    try:
        rows = spark.read.schema("folder string, version long").json(f"{path}/versions").collect()
    except AnalysisException:  # no pointer yet
        return []
    return [r.folder for r in sorted(rows, key=lambda r: r.version)]


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The folder that holds the table at ``path``, or None if there is none."""
    pointers = _pointers(spark, path)
    return f"{path}/{pointers[-1]}" if pointers else None


def switch(spark: SparkSession, path: str, folder: str) -> None:
    """Make ``folder`` (relative to ``path``) hold the table from now on."""
    pointer = spark.createDataFrame([(folder,)], "folder string").coalesce(1)
    pointer.write.json(f"{path}/versions/version={run_number()}")


def superseded(spark: SparkSession, path: str) -> list[str]:
    """The folders that held the table at ``path`` before its current one."""
    return [f"{path}/{folder}" for folder in _pointers(spark, path)[:-1]]


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` as it is now."""
    folder = current_folder(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no table has been written at {path}")
    return spark.read.parquet(folder)
