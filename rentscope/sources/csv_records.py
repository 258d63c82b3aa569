"""Reads large CSV files in parallel, though quoted fields may hold line breaks.

A line break ends a record only where the number of quotes before it is even. A
first pass counts the quotes of every split of a file; their running sum says
whether a split begins inside a quoted field. So each split can then be cut into
records by itself. Only the record that a split's end interrupts has to be put
together from neighbouring splits, and Spark's own CSV parser reads them all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

_SPLIT = ["file", "start"]
_RECORD = "file string, start long, record string, piece string, header boolean"


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the lines (file, start, quoted, line) of each split into records. What
    ``piece`` names are parts of interrupted ones: ``end`` continues the record of the
    split before, and ``begin`` starts one."""
    split, quoted, header = None, False, False
    held: list[str] = []  # the lines of the record that is still open
    part = "begin"

    def rows(texts, piece: str | None, first: bool) -> pa.RecordBatch:
        n = len(texts)
        marks = np.zeros(n, bool)
        marks[:1] = first
        return pa.RecordBatch.from_arrays(
            [pa.array([split[0]] * n, pa.string()), pa.array([split[1]] * n, pa.int64()), pa.array(texts, pa.string()),
             pa.array([piece] * n, pa.string()), pa.array(marks)], names=["file", "start", "record", "piece", "header"])

    for batch in batches:
        files, starts, states, lines = batch.columns
        change = np.zeros(batch.num_rows, bool)
        change[1:] = pc.or_(pc.not_equal(files[1:], files[:-1]), pc.not_equal(starts[1:], starts[:-1])).to_numpy(zero_copy_only=False)
        cuts = [0, *np.flatnonzero(change).tolist(), batch.num_rows]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if low == high:
                continue
            here = (files[low].as_py(), starts[low].as_py())
            if here != split:
                if held:
                    yield rows(["\n".join(held)], part, header)
                split, quoted, header, held = here, states[low].as_py(), here[1] == 0, []
                part = "end" if quoted else "begin"
            some = lines[low:high].cast(pa.string())
            inside = (quoted + np.cumsum(pc.count_substring(some, '"').to_numpy(zero_copy_only=False))) % 2 == 1
            quoted = bool(inside[-1])
            ends = np.flatnonzero(~inside) + 1
            if len(ends) and (held or part == "end"):  # the open record ends here
                text = "\n".join([*held, *some[: ends[0]].to_pylist()])
                yield rows([text], "end" if part == "end" else None, header)
                held, part, header = [], "begin", False
            elif not len(ends):
                held += some.to_pylist()
                continue
            else:
                ends = np.concatenate([[0], ends])
            if len(ends) > 1:
                whole = pa.ListArray.from_arrays(pa.array(ends - ends[0], pa.int32()), some[ends[0] : ends[-1]])
                yield rows(pc.binary_join(whole, "\n"), None, header)
                header = False
            held = some[ends[-1] :].to_pylist()
    if held:
        yield rows(["\n".join(held)], part, header)


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the CSV files at ``path`` as text (``record``), without each
    file's header and without empty lines. Quotes inside a field are doubled."""
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    before = W.partitionBy("file").orderBy("start").rowsBetween(W.unboundedPreceding, -1)
    states = lines.groupBy(*_SPLIT).agg(F.sum(quotes).alias("quotes")).select(
        *_SPLIT, (F.coalesce(F.sum("quotes").over(before), F.lit(0)) % 2 == 1).alias("quoted"))
    # One row for each split of the files, so far fewer than fit a broadcast.
    placed = lines.join(F.broadcast(states), _SPLIT).select(*_SPLIT, "quoted", "line")
    found = placed.mapInArrow(_records, _RECORD)
    # An interrupted record's parts follow the one that begins it.
    order = W.partitionBy("file").orderBy("start", F.col("piece") == "begin")
    pieces = found.where("piece IS NOT NULL").withColumn("number", F.count_if(F.col("piece") == "begin").over(order))
    parts = F.array_sort(F.collect_list(F.struct("start", "record")))
    joined = pieces.groupBy("file", "number").agg(parts.alias("parts"), F.max("header").alias("header")).select(
        F.array_join(F.transform("parts", lambda p: p["record"]), "\n").alias("record"), "header")
    records = found.where("piece IS NULL").select("record", "header").unionByName(joined)
    return records.where(~F.col("header")).select(F.regexp_replace("record", r"\r\z", "").alias("record")).where("record != ''")


def read_csv_text(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """CSV files with a header, every column read as text. Quoted fields may hold
    commas and line breaks; padding inside values is kept."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    options = {"multiLine": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
    return read_records(spark, path).select(F.from_csv("record", schema.toDDL(), options).alias("row")).select("row.*")
