"""Mix documents of several sources into one stream with target weights.

The stream is a row of slots of ``BLOCK`` words. A low-discrepancy sequence
(multiples of the golden ratio) runs through the sources' cumulative targets
and gives each slot its source, so that every stretch of the stream holds the
sources in proportion. Blocks of small sources that it leaves without a slot
follow at the end. Within a source, documents stand in a shuffled order,
cut into blocks of equal length; its n-th slot takes the n-th block. A source
is read at most ``PASSES`` times. Only DataFrame functions are used, and
reruns give the same stream.

Scale: positions within a source are running sums in two steps, over about
sqrt(n) chunks and then inside each chunk, so that no task orders a whole
source. Slots and blocks meet in an equi-join on (source, block), where every
key is one block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

BLOCK = 128
PASSES = 2
#: Multiples of the golden ratio, as a permutation of the integers below 2**31.
PERIOD, GOLDEN = 1 << 31, 1327217885
_RANGE = 1 << 40


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def running_sum(rows: DataFrame, key: str, chunk: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """``rows`` with the sum of ``value`` over the rows before, per ``key``, in the
    order of ``chunk`` and then ``order``."""
    before = W.partitionBy(key).orderBy(chunk).rowsBetween(W.unboundedPreceding, -1)
    inside = W.partitionBy(key, chunk).orderBy(*order).rowsBetween(W.unboundedPreceding, -1)
    zero = F.lit(0).cast("long")
    chunks = rows.groupBy(key, chunk).agg(F.sum(value).alias("_sum"))
    chunks = chunks.select(key, chunk, F.coalesce(F.sum("_sum").over(before), zero).alias("_before"))
    return (
        rows.join(chunks, [key, chunk])
        .withColumn(name, F.col("_before") + F.coalesce(F.sum(value).over(inside), zero))
        .drop("_before")
    )


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = PASSES
) -> DataFrame:
    """One row per source of ``sizes`` (source, size): source_id, source_size,
    target, and where its share of the stream starts and ends (low, high).

    Sources in code-point order, NULL last, take the ``weights`` in turn and
    share ``share`` times the sum of all sizes. A target stops at ``most`` times
    its source's size, and the others share the rest by weight, until none is
    above. Windows here run over one row per source."""
    ranked = W.orderBy(F.col("source").asc_nulls_last())
    by_room = W.orderBy("room", "source_id")
    everything = W.partitionBy(F.lit(1))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.col("source_id") - 1) % len(weights)) + 1)
    sources = (
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("source_id", F.row_number().over(ranked))
        .withColumn("weight", weight)
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("room", F.col("limit") / F.col("weight"))
        .withColumn("words", share * F.sum("source_size").over(everything))
    )
    # Fill sources like vessels of width ``weight``: if all before this one are
    # full, ``level`` is where the others stand; the first that holds it is right.
    earlier = by_room.rowsBetween(W.unboundedPreceding, -1)
    full = F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(by_room.rowsBetween(0, W.unboundedFollowing))
    sources = sources.withColumn("level", (F.col("words") - full) / open_weight)
    found = F.min(F.when(F.col("level") <= F.col("room"), F.struct("room", "source_id", "level"))).over(everything)
    target = F.coalesce(F.least(F.col("limit"), found["level"] * F.col("weight")), F.col("limit"))
    in_order = W.orderBy("source_id")
    return (
        sources.withColumn("target", target)
        .withColumn("high", F.sum("target").over(in_order))
        .withColumn("low", F.coalesce(F.lag("high").over(in_order), F.lit(0.0)))
        .select("source", "source_id", "source_size", "target", "low", "high")
    )


def schedule(sources: DataFrame, block: int = BLOCK) -> DataFrame:
    """The stream's slots: slot (from 0), source_id and block, the slot's number
    among those of its source. A source's slots beyond its target are left out;
    where it got too few, the missing ones come after all others."""
    total, n_sources = sources.agg(F.max("high"), F.count("*")).first()
    # Some slots more than the targets fill, so that each source gets its share.
    n_slots = math.ceil(1.02 * (total or 0) / block) + 4 * n_sources if total else 0
    n_chunks = math.isqrt(n_slots) + 1
    point = (F.col("slot") % PERIOD) * GOLDEN % PERIOD / PERIOD * F.lit(float(total or 0))
    cell = lambda place: F.least(F.floor(place / F.lit(float(total or 1)) * n_sources), F.lit(n_sources - 1))
    slots = (
        sources.sparkSession.range(n_slots).withColumnRenamed("id", "slot")
        .withColumn("point", point).withColumn("cell", cell(F.col("point")))
    )
    # A source lies in the cells that its share of the stream touches.
    shares = sources.where("target > 0").select(
        "source_id", "low", "high", "target", F.explode(F.sequence(cell(F.col("low")), cell(F.col("high")))).alias("cell")
    )
    given = (
        slots.join(shares, "cell").where("point >= low AND point < high")
        .select("slot", "source_id", "target", F.lit(1).alias("one"), F.floor(F.col("slot") * n_chunks / n_slots).alias("chunk"))
    )
    ranked = running_sum(given, "source_id", "chunk", ["slot"], "one", "block").where(
        F.col("block") * block < F.col("target")
    ).select("slot", "source_id", "block")
    # One row per source that is short of slots: it has blocks up to ``got``.
    short = (
        sources.where("target > 0").select("source_id", F.ceil(F.col("target") / block).alias("needed"))
        .join(given.groupBy("source_id").agg(F.count("*").alias("n")), "source_id", "left")
        .withColumn("got", F.coalesce("n", F.lit(0).cast("long"))).where("got < needed")
    )
    up_to_here = W.orderBy("source_id").rowsBetween(W.unboundedPreceding, 0)
    # A source's last block gets the slot just before those of the next source.
    rest = short.withColumn("end", n_slots + F.sum(F.col("needed") - F.col("got")).over(up_to_here)).select(
        "source_id", "needed", "end", F.explode(F.sequence(F.col("got"), F.col("needed") - 1)).alias("block")
    )
    return ranked.unionByName(rest.select((F.col("end") - F.col("needed") + F.col("block")).alias("slot"), "source_id", "block"))


def mix(documents: DataFrame, sources: DataFrame, block: int = BLOCK, seed: int = 0) -> DataFrame:
    """The pieces of ``documents`` (key, source, size) that the stream takes:
    key, size, source_size, target, place (the document's own within its
    source), slot, lap (0 for the first reading of the source), first_word and
    words. A document of which nothing is taken has one row with a NULL slot and
    0 words, so every document is there. ``sources`` is ``source_targets`` of the
    same documents. Repeated rows are documents of their own."""
    n_chunks = math.isqrt(documents.count()) + 1
    shuffled = documents.withColumn("shuffle", F.pmod(F.xxhash64(F.lit(seed), "key", "size"), F.lit(_RANGE))).withColumn(
        "chunk", F.floor(F.col("shuffle") / _RANGE * n_chunks)
    )
    known = sources.select(F.col("source").alias("_source"), "source_id", "source_size", "target")
    shuffled = shuffled.join(known, F.col("source").eqNullSafe(F.col("_source"))).drop("_source", "source")
    # Empty documents take no place; a negative number tells them apart.
    empty = shuffled.where("size = 0").withColumn("place", -1 - F.monotonically_increasing_id())
    placed = running_sum(shuffled.where("size > 0"), "source_id", "chunk", ["shuffle", "key", "size"], "size", "place")

    laps = F.sequence(F.lit(0), F.lit(PASSES - 1))
    start = F.col("lap") * F.col("source_size") + F.col("place")
    end = F.least(start + F.col("size"), F.ceil("target"))
    laps = F.filter(laps, lambda k: k * F.col("source_size") + F.col("place") < F.col("target"))
    low, high = F.greatest("start", F.col("block") * block), F.least("end", (F.col("block") + 1) * block)
    pieces = (
        placed.withColumn("lap", F.explode_outer(laps))
        .withColumn("start", start).withColumn("end", end)
        .withColumn("block", F.explode_outer(F.sequence(F.floor(F.col("start") / block), F.floor((F.col("end") - 1) / block))))
        .withColumn("first_word", low - F.col("start")).withColumn("words", high - low)
    )
    names = ["key", "size", "source_size", "target", "place"]
    taken = pieces.join(schedule(sources, block), ["source_id", "block"], "left").select(
        *names, "slot", "lap", "first_word", F.when(F.col("slot").isNotNull(), F.col("words")).otherwise(0).alias("words")
    )
    nothing = empty.select(*names, *[F.lit(None).cast(taken.schema[c].dataType).alias(c) for c in ("slot", "lap", "first_word")],
                           F.lit(0).cast("long").alias("words"))
    return taken.unionByName(nothing)
