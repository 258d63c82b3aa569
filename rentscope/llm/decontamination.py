"""Find documents that contain benchmark items.

A short item inside a long document shares few of the document's shingles, so
plain similarity can't see it; what counts is how much of the item is there.
Items are put into size classes, and each gives as many of its smallest
shingle hashes as its class needs: at least one more than an item of that size
may lack and still count as contained. A document that holds an item therefore
always holds one of these hashes. Every such pair is then checked exactly, on
the sets of all shingles.

Scale: documents are scanned where they are read, in Arrow batches, without a
shuffle. Items travel with the tasks in blocks of at most ``ITEM_SHINGLES``
shingles, one pass over the documents for each, so neither the driver nor a
task holds more, however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm import words

WIDTH = 5
CONTAINED = 0.8
ITEM_SHINGLES = 4_000_000
_SLOTS = 1 << 20


def sketch_size(size: int, contained: float = CONTAINED) -> int:
    """How many of its smallest hashes an item of ``size`` shingles gives, by the
    upper end of its size class (powers of two)."""
    upper = 1 << max(0, size - 1).bit_length()
    return min(size, int((1 - contained) * upper + 1e-9) + 1)


@dataclass
class Items:
    """Benchmark items: ids, sorted shingle sets, and the sketch hashes in order
    with the position of each one's item."""

    ids: list[int]
    sets: list[np.ndarray]
    hashes: np.ndarray
    owners: np.ndarray
    widths: list[int]  # words in a shingle of each item
    slots: np.ndarray  # which values of the hashes' top bits occur

    @staticmethod
    def of(ids: list[int], sets: list[np.ndarray], widths: list[int], contained: float = CONTAINED) -> Items:
        parts = [np.sort(s)[: sketch_size(len(s), contained)] for s in sets]
        hashes = np.concatenate([*parts, np.zeros(0, np.uint64)])
        owners = np.repeat(np.arange(len(sets)), [len(p) for p in parts])
        order = np.argsort(hashes, kind="stable")
        slots = np.zeros(_SLOTS, bool)
        slots[hashes >> np.uint64(44)] = True
        return Items(ids, sets, hashes[order], owners[order], widths, slots)

    def search(self, column: pa.Array, contained: float = CONTAINED) -> Iterator[list[dict]]:
        """The items in each text and the share of their shingles it holds."""
        hashes, first = words.split(*words.buffers(column), words.not_alphanumeric(), lower=True)
        found: list[dict[int, float]] = [{} for _ in range(len(first) - 1)]
        for width in sorted(set(self.widths)):
            runs = words.windows(hashes, width)
            maybe = np.flatnonzero(self.slots[runs >> np.uint64(44)])
            low, high = (np.searchsorted(self.hashes, runs[maybe], side) for side in ("left", "right"))
            maybe, low, high = maybe[high > low], low[high > low], high[high > low]
            rows = np.searchsorted(first, maybe, "right") - 1
            inside = maybe + width <= first[rows + 1]
            maybe, low, high, rows = maybe[inside], low[inside], high[inside], rows[inside]
            for row in np.unique(rows).tolist():
                a, b = np.searchsorted(rows, [row, row + 1])
                held = np.unique(runs[first[row] : first[row + 1] - width + 1])
                for k in {int(o) for i in range(a, b) for o in self.owners[low[i] : high[i]]}:
                    share = np.isin(self.sets[k], held, assume_unique=True).mean()
                    if share >= contained:
                        found[row][k] = float(share)
        for shares in found:
            yield [{"item_id": self.ids[k], "containment": share} for k, share in sorted(shares.items())]


def item_blocks(items: DataFrame, contained: float = CONTAINED) -> Iterator[Items]:
    """``items`` (item_id, text) in blocks that fit a task. An item with fewer than
    ``WIDTH`` words is one shingle of its own length; one without words, or without
    an id, is nowhere."""
    from pyspark.sql.functions import arrow_udf

    @arrow_udf("width int, shingles array<long>")
    def shingles(column: pa.Array) -> pa.Array:
        hashes, first = words.split(*words.buffers(column), words.not_alphanumeric(), lower=True)
        rows = []
        for low, high in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
            width = min(WIDTH, high - low)
            runs = np.unique(words.windows(hashes[low:high], width)) if width else hashes[:0]
            rows.append({"width": width, "shingles": runs.view(np.int64)})
        return pa.array(rows, pa.struct([("width", pa.int32()), ("shingles", pa.list_(pa.int64()))]))

    sets = items.where("item_id IS NOT NULL").select("item_id", shingles(F.col("text")).alias("s")).select("item_id", "s.*")
    total = sets.agg(F.sum(F.size("shingles"))).first()[0] or 0
    n_blocks = -(-total // ITEM_SHINGLES)
    for block in range(n_blocks):
        rows = sets.where((F.size("shingles") > 0) & (F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block)).collect()
        rows.sort(key=lambda r: (r.item_id, r.shingles))
        yield Items.of([r.item_id for r in rows], [np.array(r.shingles, np.int64).view(np.uint64) for r in rows],
                       [r.width for r in rows], contained)


def contained_items(text: Column, items: Items, contained: float = CONTAINED) -> Column:
    """An array of (item_id, containment) per text: the items of which it holds
    at least the share ``contained`` of all distinct 5-word shingles, or all words in
    a row if they are fewer. Case and
    punctuation don't count. NULL and empty texts contain nothing."""
    from pyspark.sql.functions import arrow_udf

    kind = pa.list_(pa.struct([("item_id", pa.int64()), ("containment", pa.float64())]))

    @arrow_udf("array<struct<item_id: long, containment: double>>")
    def run(column: pa.Array) -> pa.Array:
        return pa.array(items.search(column, contained), kind)

    return run.asNondeterministic()(text)
