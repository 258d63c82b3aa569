"""Where jobs keep their stage tables, result tables and stream checkpoints.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, one sub-folder per source folder, so that runs over
different inputs never mix. When the setting is absent and Spark runs in
local mode (tests, a laptop), a fresh scratch folder is created and used as
the session's checkpoint folder; on a cluster the setting is required.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import threading

from pyspark.sql import SparkSession

# Layout version of the stored tables and checkpoints; a new layout starts
# from empty tables instead of reading ones written in an older layout.
LAYOUT = "v4"

_local_base: dict[int, str] = {}
_lock = threading.Lock()


def _configured_base(spark: SparkSession) -> str | None:
    base = spark.conf.get("spark.checkpoint.dir", None)
    if base:
        return base
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder for this session's checkpoints and written tables."""
    base = _configured_base(spark)
    if base:
        _ensure_context_dir(spark, base)
        return base.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    key = id(spark)
    with _lock:
        if key not in _local_base:
            _local_base[key] = tempfile.mkdtemp(prefix="rentscope-")
            spark.sparkContext.setCheckpointDir(_local_base[key])
        return _local_base[key]


def _ensure_context_dir(spark: SparkSession, base: str) -> None:
    try:
        sc = spark.sparkContext
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(base)
    except Exception:
        pass


def workspace(spark: SparkSession, source_dir: str) -> str:
    """The folder holding every table written from ``source_dir``."""
    digest = hashlib.sha1(os.path.abspath(source_dir).encode() if "://" not in source_dir
                          else source_dir.encode()).hexdigest()[:12]
    return f"{checkpoint_base(spark)}/rentscope/{LAYOUT}/{digest}"


def table_location(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{workspace(spark, source_dir)}/tables/{name}"


def checkpoint_location(spark: SparkSession, source_dir: str, name: str) -> str:
    return f"{workspace(spark, source_dir)}/streams/{name}"
