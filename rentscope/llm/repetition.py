"""Find passages that repeat with a period, such as a phrase said over and over.

A run is a stretch of words with smallest period q, at least ``LEAST`` and at
least 2q words long, that no neighbouring word extends. If its first q words are
cut off, the rest also stands q words earlier: the two places are a maximal pair,
equal for length - q words and followed and preceded by different ones. So the
runs are the maximal pairs whose distance is at most their length.

Sorting the suffixes of a text puts equal beginnings side by side; the lengths
that neighbours share make a tree of intervals, which is walked from the leaves
up. A node keeps its places in order, each with the word to its left. When two
nodes meet, the smaller one's places are put among the larger one's. Only next
neighbours can be a run of smallest period: a place between them would repeat
at a shorter distance. Those with the same word to their left are not maximal.

Scale: texts are handled where they are read, several in one pass over arrays.
A text of n words takes about n log(n) steps, whatever it repeats.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

LEAST = 12
PASS = 1 << 18  # words handled at a time; a longer text is handled alone

Run = tuple[int, int, int]  # start, length, period


def number_words(words: list[bytes], start: int) -> np.ndarray:
    """For each word the place where it first stands, counted from ``start``."""
    seen: dict[bytes, int] = {}
    return np.fromiter(map(seen.setdefault, words, count(start)), np.int64, len(words))


def sort_suffixes(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places in the order of what follows them, without those whose next
    ``LEAST // 2`` words stand nowhere else, and how many words each shares with
    the place before it.

    Prefixes of doubling length are ranked; a place leaves once its rank is its own."""
    n = len(numbers)
    order = np.argsort(numbers, kind="stable")
    rank, slots, keys = np.zeros(n, np.int64), np.arange(n), numbers[order]
    ranks, width = [], 1
    while True:
        new = np.concatenate([[True], keys[1:] != keys[:-1]])
        rank[order[slots]] = np.maximum.accumulate(np.where(new, slots, 0))
        ranks.append(rank.astype(np.int32))
        shared = ~(new & np.concatenate([new[1:], [True]]))
        slots = slots[shared]
        if not len(slots):
            break
        places = order[slots]
        following = places + width
        after = np.where(following < n, rank[np.minimum(following, n - 1)] + 1, 0)
        keys = rank[places] * (n + 1) + after
        by_key = np.argsort(keys, kind="stable")
        order[slots], keys = places[by_key], keys[by_key]
        width *= 2
    half = LEAST // 2
    level = half.bit_length() - 1  # ranks of the longest prefix within ``half``
    if len(ranks) <= level:
        return order[:0], order[:0]
    near = np.flatnonzero(ranks[level][order[1:]] == ranks[level][order[:-1]])
    left, right = order[near], order[near + 1]
    common = np.zeros(len(near), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        a, b = left + common, right + common
        inside = np.maximum(a, b) < n
        same = inside & (ranks[k][np.where(inside, a, 0)] == ranks[k][np.where(inside, b, 0)])
        common += same.astype(np.int64) << k
    near, common = near[common >= half], common[common >= half]
    kept = np.union1d(near, near + 1)
    lengths = np.zeros(n, np.int64)
    lengths[near + 1] = common
    return order[kept], lengths[kept]


def find_runs(numbers: np.ndarray) -> list[Run]:
    """The runs of a row of numbered words, by start and then period."""
    places, lengths = sort_suffixes(numbers)
    lefts = np.concatenate([[-1], numbers])  # the word to the left of each place
    left = dict(zip(places.tolist(), lefts[places].tolist(), strict=True))
    found: dict[tuple[int, int], int] = {}

    def join(a: list[int], b: list[int], length: int) -> list[int]:
        """Put the places of two nodes, which share ``length`` words, into one list."""
        large, small = (a, b) if len(a) >= len(b) else (b, a)
        last = None  # the place put in before this one; the two share more than ``length``
        for place in small:
            k = bisect(large, place)
            pairs = []
            if k and large[k - 1] != last:
                pairs.append((large[k - 1], place))
            if k < len(large):
                pairs.append((place, large[k]))
            for low, high in pairs:
                period = high - low
                if period <= length and period + length >= LEAST and left[low] != left[high]:
                    found[low, period + length] = min(found.get((low, period + length), period), period)
            large.insert(k, place)
            last = place
        return large

    # Open nodes from the root down: how many words their places share, and the places.
    nodes: list[tuple[int, list[int]]] = []
    held: list[int] = []
    for place, length in zip([*places.tolist(), -1], [*lengths.tolist(), 0], strict=True):
        while nodes and nodes[-1][0] > length:
            shared, others = nodes.pop()
            held = join(others, held, shared)
        if length and nodes and nodes[-1][0] == length:
            nodes[-1] = (length, join(nodes[-1][1], held, length))
        elif length:
            nodes.append((length, held))
        held = [place]
    return sorted((start, length, period) for (start, length), period in found.items())


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """``words`` without those that a run repeats: of each run the first period stays."""
    if not runs:
        return words
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return list(compress(words, (np.cumsum(edges[:-1]) == 0).tolist()))


def _passes(column: pa.Array) -> Iterator[list[list[bytes]]]:
    held, size = [], 0
    for text in column:
        words = text.as_buffer().to_pybytes().split() if text.is_valid else []
        if held and size + len(words) > PASS:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        yield held


_KIND = pa.struct([
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
    ("collapsed", pa.string())])


def measure(column: pa.Array) -> pa.Array:
    """The runs of every text, and its words without the repetitions."""
    out = []
    for texts in _passes(column.cast(pa.large_binary())):
        # Texts are numbered apart, so that no passage matches one of another text.
        starts = np.cumsum([0, *map(len, texts)])
        numbers = [number_words(words, start) for words, start in zip(texts, starts.tolist()[:-1], strict=True)]
        per_text: list[list[Run]] = [[] for _ in texts]
        if starts[-1]:
            runs = find_runs(np.concatenate(numbers))
            owners = np.searchsorted(starts, [r[0] for r in runs], "right") - 1
            for owner, (start, length, period) in zip(owners.tolist(), runs, strict=True):
                per_text[owner].append((start - int(starts[owner]), length, period))
        for words, runs in zip(texts, per_text, strict=True):
            out.append({"runs": [dict(zip(("start", "length", "period"), r, strict=True)) for r in runs],
                        "collapsed": b" ".join(collapse(words, runs)).decode()})
    return pa.array(out, _KIND)


def periodic_runs(text: Column) -> Column:
    """A struct of ``runs`` (start, length and period in words, by start and then
    period) and ``collapsed``, the words without repetitions, joined by one space.
    Words are split at ASCII white space. NULL counts as empty: it has no runs."""
    from pyspark.sql.functions import arrow_udf

    @arrow_udf("runs array<struct<start:long,length:long,period:long>>, collapsed string")
    def run(column: pa.Array) -> pa.Array:
        return measure(column)

    return run(text)
