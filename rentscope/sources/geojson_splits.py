"""Reads large GeoJSON files in parallel, though a collection is one JSON value.

Spark cuts each file into splits after some closing brace. Where a split begins in the
nesting of the JSON depends on all text before it, so a first pass measures every split
by itself, once as if it began outside a string and once inside. Running sums over these
measures, one row per split, place each split. Then every split can cut out its own
features, and only those that a split's end interrupts are put together from neighbours.
What lies outside the features, the outline, is checked as a small document of its own.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from rentscope.functions.json_text import is_json
from rentscope.sources.geojson import FEATURE, is_collection

_SPLIT = ["file", "start"]
_MEASURES = "file string, start long, quotes int, outside long, inside long"
_PARTS = "file string, start long, number long, kind string, text string, listed boolean, place long"

_STEP = np.zeros(256, np.int8)
_STEP[list(b"{[")] = 1
_STEP[list(b"}]")] = -1


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bytes]]:
    """The text of each batch, split by split, with the columns before the text."""
    for batch in batches:
        *keys, texts = batch.columns
        starts, files = keys[1].to_numpy(), keys[0].dictionary_encode().indices.to_numpy()
        change = np.flatnonzero((np.diff(starts) != 0) | (np.diff(files) != 0)) + 1
        cuts = [0, *change.tolist(), batch.num_rows]
        for low, high in zip(cuts[:-1], cuts[1:], strict=True):
            if low < high:
                yield tuple(k[low].as_py() for k in keys), b"}".join([*texts[low:high].to_pylist(), b""])


def _steps(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each byte, how it changes the depth outside strings, and whether the number
    of quotes up to it is odd."""
    plain = np.frombuffer(re.sub(rb"\\.", b"__", text, flags=re.DOTALL), np.uint8)
    return _STEP[plain], np.bitwise_xor.accumulate(plain == ord('"'))


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each split, whether its quotes are odd and how far it changes the depth."""
    def row(split, odd, depths):
        return pa.RecordBatch.from_pylist(
            [{"file": split[0], "start": split[1], "quotes": int(odd), "outside": depths[0], "inside": depths[1]}],
            pa.schema([("file", pa.string()), ("start", pa.int64()), ("quotes", pa.int32()), ("outside", pa.int64()),
                       ("inside", pa.int64())]))

    split, odd, depths = None, False, [0, 0]
    for here, text in _chunks(batches):
        if here != split:
            if split:
                yield row(split, odd, depths)
            split, odd, depths = here, False, [0, 0]
        steps, quoted = _steps(text)
        quoted = quoted ^ odd
        depths[0] += int(steps[~quoted].sum(dtype=np.int64))
        depths[1] += int(steps[quoted].sum(dtype=np.int64))
        odd = bool(quoted[-1])
    if split:
        yield row(split, odd, depths)


class _Cutter:
    """Cuts one split into the values at depth two and the outline around them."""

    def __init__(self, file: str, start: int, quoted: bool, depth: int):
        self.key, self.quoted, self.depth = (file, start), quoted, depth
        self.within = depth > 2  # in a value
        self.kind = "part" if self.within else "value"
        self.held: list[bytes] = []
        self.listed: bool | None = None  # in the features; unknown until the outline tells
        self.place = self.number = 0
        self.in_list = False  # the outline already has a value of this list
        self.rows: list[tuple] = []

    def add(self, kind: str, text: bytes) -> None:
        value = kind in ("value", "begin")
        self.rows.append((*self.key, self.number, kind, text.decode("utf-8", "replace"),
                          self.listed if value else None, self.place if value else None))
        self.number += 1
        self.place += value and self.listed is not False

    def outline(self, text: bytes, first: bytes) -> None:
        """The outline before a value. Of a list's values it keeps one in each split."""
        comma = text.strip() == b","
        if not comma:
            self.listed = bool(re.search(rb'"features"\s*:\s*\[\s*\Z', text))
            self.place = 0
        if not (comma and self.in_list and first == b"{"):
            self.add("outline", text + (b"{}" if first == b"{" else b"[]"))
        self.in_list = comma or text.rstrip().endswith(b"[")

    def feed(self, text: bytes) -> list[tuple]:
        steps, odd = _steps(text)
        quoted = odd ^ self.quoted
        depth = self.depth + np.cumsum(np.where(quoted, 0, steps), dtype=np.int64)
        turns = np.flatnonzero(~quoted & (((steps == 1) & (depth == 3)) | ((steps == -1) & (depth == 2))))
        done = 0
        for at in turns.tolist():
            if self.within:
                self.add(self.kind, b"".join([*self.held, text[done : at + 1]]))
                self.kind, done = "value", at + 1
            else:
                self.outline(b"".join([*self.held, text[done:at]]), text[at : at + 1])
                done = at
            self.held, self.within = [], not self.within
        self.held.append(text[done:])
        self.quoted, self.depth = bool(quoted[-1]), int(depth[-1])
        rows, self.rows = self.rows, []
        return rows

    def finish(self) -> list[tuple]:
        rest = b"".join(self.held)
        if rest:
            self.add(("part" if self.kind == "part" else "begin") if self.within else "outline", rest)
        return self.rows


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.bool_(), pa.int64()]
    names = ["file", "start", "number", "kind", "text", "listed", "place"]

    def batch(rows):
        columns = zip(*rows, strict=True) if rows else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

    split, cutter = None, None
    for here, text in _chunks(batches):
        if here != split:
            if cutter:
                yield batch(cutter.finish())
            split, cutter = here, _Cutter(*here)
        yield batch(cutter.feed(text))
    if cutter:
        yield batch(cutter.finish())


def _before(value: F.Column, combine: Callable[[F.Column], F.Column] = F.sum) -> F.Column:
    """``value`` combined over the splits of the same file that come earlier."""
    return combine(value).over(W.partitionBy("file").orderBy("start").rowsBetween(W.unboundedPreceding, -1))


def _parts(spark: SparkSession, path: str) -> DataFrame:
    pieces = spark.read.text(path, lineSep="}").select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.col("value").cast("binary").alias("text"))
    states = (
        pieces.mapInArrow(_measure, _MEASURES)
        .withColumn("quoted", F.coalesce(_before(F.col("quotes")), F.lit(0)) % 2 == 1)
        .withColumn("depth", F.coalesce(_before(F.when(F.col("quoted"), F.col("inside")).otherwise(F.col("outside"))), F.lit(0)))
        .select(*_SPLIT, "quoted", "depth")
    )
    # One row for each split of the files, so far fewer than fit a broadcast.
    placed = pieces.join(F.broadcast(states), _SPLIT).select(*_SPLIT, "quoted", "depth", "text")
    return placed.mapInArrow(_cut, _PARTS)


def _values(parts: DataFrame) -> DataFrame:
    """Every value at depth two as (file, text, feature_index); the index is NULL for
    values outside the features."""
    values = parts.where("kind IN ('value', 'begin')")
    counts = values.groupBy(*_SPLIT).agg(
        F.count_if(F.col("listed")).alias("known"), F.count_if(F.col("listed").isNull()).alias("open"),
        F.max_by("listed", F.when(F.col("listed").isNotNull(), F.col("number"))).alias("last"))
    offsets = (
        counts.withColumn("goes_on", F.coalesce(_before(F.col("last"), lambda c: F.last(c, ignorenulls=True)), F.lit(False)))
        .withColumn("offset", F.coalesce(_before(F.col("known") + F.when(F.col("goes_on"), F.col("open")).otherwise(0)), F.lit(0)))
        .select(*_SPLIT, "goes_on", "offset")
    )
    order = W.partitionBy("file").orderBy("start", "number")
    pieces = parts.where("kind IN ('begin', 'part')").withColumn("value", F.count_if(F.col("kind") == "begin").over(order))
    texts = F.array_sort(F.collect_list(F.struct("start", "number", "text")))
    begun = F.col("kind") == "begin"
    joined = pieces.groupBy("file", "value").agg(
        texts.alias("texts"), F.min("start").alias("start"), F.max(F.when(begun, F.col("listed"))).alias("listed"),
        F.max("place").alias("place"),
    ).select("file", "start", F.array_join(F.transform("texts", lambda t: t["text"]), "").alias("text"), "listed", "place")
    whole = parts.where("kind = 'value'").select(*joined.columns).unionByName(joined)
    in_features = F.coalesce("listed", "goes_on")
    return whole.join(F.broadcast(offsets), _SPLIT).select(
        "file", "text", F.when(in_features, F.col("offset") + F.col("place")).cast("int").alias("feature_index"))


def _readable(spark: SparkSession, path: str, parts: DataFrame) -> DataFrame:
    """Whether each file (file, readable) is a FeatureCollection of JSON objects."""
    sizes = spark.read.text(path, lineSep="}").groupBy(F.col("_metadata.file_path").alias("file")).agg(
        (F.sum(F.octet_length("value") + 1) - F.max("_metadata.file_size")).alias("added"))
    pieces = F.array_sort(F.collect_list(F.struct("start", "number", "text")))
    outlines = parts.where("kind = 'outline'").groupBy("file").agg(
        F.array_join(F.transform(pieces, lambda t: t["text"]), "").alias("outline"))
    broken = _values(parts).where(~is_json(F.col("text"))).select("file").distinct().withColumn("broken", F.lit(True))
    # The last piece of a file counts as closed by a brace even if none is there.
    outline = F.expr("left(outline, length(outline) - cast(added AS int))")
    members = F.from_json("outline", "features array<string>")["features"]
    ok = is_collection(F.col("outline")) & F.coalesce(F.forall(members, lambda m: m == "{}"), F.lit(True)) & F.col("broken").isNull()
    return sizes.join(outlines, "file", "left").withColumn("outline", outline).join(broken, "file", "left").select(
        "file", F.coalesce(ok, F.lit(False)).alias("readable"))


def read_collections(spark: SparkSession, path: str, layer: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The features of the GeoJSON files at ``path``, in the columns of
    ``geojson.features_from_documents``, and the files (doc_id, layer) that can't be read.
    A file counts as unreadable as a whole if any part of it is not valid JSON or its
    features are not all objects. An empty file has no rows and appears in neither."""
    parts = _parts(spark, path)
    named = F.lit(layer).cast("string").alias("layer")
    # One row for each file.
    readable = _readable(spark, path, parts)
    good = F.broadcast(readable.where("readable").select("file"))
    features = _values(parts).where("feature_index IS NOT NULL").join(good, "file").withColumn("f", F.from_json("text", FEATURE))
    return features.select(
        F.col("file").alias("doc_id"), named, "feature_index", F.col("f.properties").alias("properties"),
        F.col("f.geometry.type").alias("geometry_type"), F.col("f.geometry.coordinates").alias("coordinates"),
    ), readable.where("NOT readable").select(F.col("file").alias("doc_id"), named)
