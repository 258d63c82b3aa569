"""Link texts whose sets of word shingles have a Jaccard similarity of a given
percentage or more, and group what links connect. No link is missed.

1. Equal sets are one class from the start, so copies cost nothing further.
2. A set is cut into groups by the range of its shingles' hashes. Two similar
   sets differ in fewer shingles than there are groups, so at least one group
   is the same in both: classes that share no group digest can't be linked.
3. Among classes that share a digest, an R-tree over count vectors (how many
   shingles fall into each of ``DIMENSIONS`` cells) finds those that could be
   linked. The sum of two vectors' smaller coordinates bounds the sets' overlap;
   a node's largest coordinates bound it for all below.
4. What such possible links connect is compared on the sets themselves, again
   by the tree. A pair that links connect already isn't verified.

Scale: the one large shuffle carries 16 bytes for about a third of all
shingles. Where many classes hang together, they are compared in blocks of
``BLOCK``, so a group of any size spreads over tasks; its cost grows with the
square of the number of different near copies in it, never with exact copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm import words
from rentscope.operators.components import connected_components
from rentscope.sources.stage import materialise

#: Words in a shingle, and the least similarity, as a whole number so that limits
#: are exact, where a caller names no others.
WIDTH, PERCENT = 4, 85
DIMENSIONS, FANOUT, BLOCK = 512, 16, 256
LONGEST = 4096
BROADCAST = 500_000  # rows of four numbers
_U = np.uint64


def similar(overlap, total, percent: int = PERCENT):
    """Whether sets with this overlap and sum of sizes are linked."""
    return 100 * overlap >= percent * (total - overlap)


def set_id(shingles: np.ndarray) -> int | None:
    """A number that equal sets share; None for the empty set."""
    if not len(shingles):
        return None
    return int(words.mix(words.mix(shingles).sum(keepdims=True) + _U(len(shingles))).view(np.int64)[0])


@cache
def size_classes(percent: int) -> np.ndarray:
    """Upper ends of the classes of set sizes; linked sets are in the same class
    or in neighbouring ones. In the first class only equal sets are linked."""
    if not 67 <= percent <= 99:  # a class ends at 1.5 times the one before
        raise ValueError(f"similarity must be 67 to 99 percent, not {percent}")
    ends = [(percent - 1) // (100 - percent)]
    while ends[-1] < 1 << 40:
        ends.append(int(ends[-1] * 1.5) + 1)
    return np.array(ends)


def signatures(shingles: np.ndarray, percent: int = PERCENT) -> list[np.ndarray]:
    """Digests of which two linked, unequal sets share at least one.

    In class c, sets differ in at most ``most`` shingles, so of more groups than
    that, some are equal. These could all be empty; a set with that many empty
    groups also gives its smallest hashes, of which linked sets share one."""
    size, classes = len(shingles), size_classes(percent)
    own = int(np.searchsorted(classes, size))
    found = []
    for c in (own, own - 1):
        # A larger set also meets those of the class below that it can match.
        if c < 0 or (c < own and percent * size > 100 * classes[c]):
            continue
        most = int(classes[c]) * (100 - percent) // percent
        if not most:
            continue  # only equal sets are that similar
        groups = most + 2 + most // 16
        place = ((shingles >> _U(32)) * _U(groups)) >> _U(32)
        starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        mark = place[starts] + _U((c + 1) << 42)
        found.append(words.mix(np.add.reduceat(words.mix(shingles), starts) ^ words.mix(mark)))
        if groups - len(starts) >= groups - most:
            prefix = size - -(-percent * size // 100) + 1
            found.append(words.mix(shingles[:prefix] ^ words.mix(np.array([c + 1], np.uint64))))
    return found


class CountTree:
    """A packed R-tree over count vectors."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, percent: int):
        self.points, self.sizes, self.percent = points, sizes, percent
        self.order = np.lexsort((*self.points.T[:2], self.sizes))
        #: From the leaves up: largest coordinates and smallest set of each node.
        self.levels = [(self.points[self.order], self.sizes[self.order])]
        while len(self.levels[-1][0]) > FANOUT:
            most, least = self.levels[-1]
            cuts = np.arange(0, len(most), FANOUT)
            self.levels.append((np.maximum.reduceat(most, cuts), np.minimum.reduceat(least, cuts)))

    def near(self, k: int) -> np.ndarray:
        """The sets that could be linked with set ``k``, by the overlap's bound."""
        nodes = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            most, least = self.levels[level]
            bound = np.minimum(most[nodes], self.points[k]).sum(1)
            nodes = nodes[similar(bound, self.sizes[k] + least[nodes], self.percent)]
            if level:
                nodes = (nodes[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                nodes = nodes[nodes < len(self.levels[level - 1][0])]
        return self.order[nodes]


def count_vector(shingles: np.ndarray) -> np.ndarray:
    return np.bincount((shingles & _U(DIMENSIONS - 1)).astype(np.int64), minlength=DIMENSIONS)


def packed(counts: np.ndarray) -> bytes:
    """A count vector in as few bytes per cell as its largest count needs."""
    return counts.astype(np.min_scalar_type(int(counts.max()))).tobytes()


def unpacked(vector: bytes) -> np.ndarray:
    return np.frombuffer(vector, f"u{len(vector) // DIMENSIONS}").astype(np.int32)


def possible_links(tree: CountTree) -> list[tuple[int, int]]:
    """Enough pairs that the bound allows to connect all that such pairs connect."""
    root = np.arange(len(tree.sizes))
    found = []
    for k in range(len(root)):
        others = tree.near(k)
        for other in others[root[others] != root[k]].tolist():
            if root[other] != root[k]:
                root[root == root[other]] = root[k]
                found.append((k, other))
    return found


def links(sets: list[np.ndarray], blocks: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Enough linked pairs of ``sets`` to connect all that links connect. With two
    ``blocks``, only pairs across them are compared."""
    tree = CountTree(np.stack([count_vector(s) for s in sets]), np.array([len(s) for s in sets]), percent)
    across = blocks.min() != blocks.max()
    every, dense = np.unique(np.concatenate(sets), return_inverse=True)
    parts = np.split(dense, np.cumsum(tree.sizes)[:-1])
    root = np.arange(len(sets))
    held = np.zeros(len(every), bool)
    found = []
    for k in range(len(sets)):
        others = tree.near(k)
        others = others[(others > k) & (root[others] != root[k]) & (~across | (blocks[others] != blocks[k]))]
        if not len(others):
            continue
        held[parts[k]] = True
        for other in others[np.argsort(np.abs(tree.points[others] - tree.points[k]).sum(1), kind="stable")].tolist():
            if root[other] == root[k]:
                continue
            if similar(int(held[parts[other]].sum()), tree.sizes[k] + tree.sizes[other], percent):
                root[root == root[other]] = root[k]
                found.append((k, other))
        held[parts[k]] = False
    return found


def _first_of_each(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[pa.Array, list[np.ndarray], list[int]]]:
    """Per batch: texts, shingle sets, and the rows whose set is new to this task."""
    seen: set[int] = set()
    for batch in batches:
        column, sets, rows = batch.column(0), [], []
        for row, shingles in enumerate(words.shingle_sets(column, width)):
            if (name := set_id(shingles)) is not None and name not in seen:
                seen.add(name)
                rows.append(row)
                sets.append(shingles)
        yield column, sets, rows


def _emit_signatures(batches: Iterator[pa.RecordBatch], width: int, percent: int) -> Iterator[pa.RecordBatch]:
    for _, sets, _ in _first_of_each(batches, width):
        keys = [signatures(s, percent) for s in sets]
        sizes = [sum(map(len, k)) for k in keys]
        flat = np.concatenate([*(x for k in keys for x in k), np.zeros(0, np.uint64)]).view(np.int64)
        owners = np.repeat(np.array([set_id(s) for s in sets], np.int64), np.array(sizes, np.int64))
        for low in range(0, len(flat), 1 << 17):
            yield pa.RecordBatch.from_arrays(
                [pa.array(flat[low : low + (1 << 17)]), pa.array(owners[low : low + (1 << 17)])], names=["key", "set_id"])


def _emit_texts(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for column, sets, rows in _first_of_each(batches, width):
        yield pa.RecordBatch.from_arrays(
            [pa.array([set_id(s) for s in sets], pa.int64()), column.take(pa.array(rows, pa.int64())).cast(pa.string())],
            names=["set_id", "text"])


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in the order of (key, set_id), those whose key several classes have,
    each once, with a name for those classes in place of the key: near copies share
    many keys, and their names are equal. A key with more than ``LONGEST`` classes
    may keep its own."""
    held = np.zeros((2, 0), np.int64)  # the last key's rows so far
    spilled = None  # the last key, if part of its rows was given out
    for batch in chain(batches, [None]):
        rows = held if batch is None else np.concatenate([held, [c.to_numpy() for c in batch.columns]], 1)
        if not rows.shape[1]:
            continue
        rows = rows[:, np.concatenate([[True], (rows[:, 1:] != rows[:, :-1]).any(0)])]
        starts = np.flatnonzero(np.concatenate([[True], rows[0, 1:] != rows[0, :-1]]))
        whole = batch is None or rows.shape[1] - starts[-1] > LONGEST
        held = rows[:, rows.shape[1] if whole else starts[-1] :]
        starts = starts if whole else starts[:-1]
        if not len(starts):
            continue
        keys, ids = rows[:, : rows.shape[1] - held.shape[1]]
        sizes = np.diff(np.append(starts, len(ids)))
        names = np.add.reduceat(words.mix(ids.view(_U)), starts).view(np.int64)
        own = keys[starts] == spilled
        if whole and batch is not None:
            own[-1], spilled = True, keys[-1]
        names = np.where(own, keys[starts], names)
        kept = np.repeat((sizes > 1) | own, sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(names, sizes)[kept]), pa.array(ids[kept])], names=["key", "set_id"])


class Forest:
    """What edges connect, so that a task returns one edge for each node, to the
    smallest one, instead of every edge that it met."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def root(self, node: int) -> int:
        path = []
        while (up := self.above.get(node, node)) != node:
            path.append(node)
            node = up
        for x in path:
            self.above[x] = node
        return node

    def connect(self, pairs: np.ndarray) -> None:
        for a, b in pairs.tolist():
            a, b = sorted((self.root(a), self.root(b)))
            self.above[b] = a

    def edges(self) -> pa.RecordBatch:
        nodes = [x for x in self.above if self.root(x) != x]
        return pa.RecordBatch.from_arrays(
            [pa.array([self.root(x) for x in nodes], pa.int64()), pa.array(nodes, pa.int64())], names=["src", "dst"])


def _possible(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """From rows in the order of (key, set_id), possible links between classes with
    the same key. Past ``LONGEST`` classes a key links all of its classes to its
    first one: that compares more than needed later on, and misses nothing."""
    held: list[np.ndarray] | None = None  # key, set_id, size and vector of the last key's rows
    leader = None  # (key, set_id) of a key that is too long to hold
    forest = Forest()

    def of_run(ids: np.ndarray, sizes: np.ndarray, points: np.ndarray) -> np.ndarray:
        if len(ids) < 2:
            return np.zeros((0, 2), np.int64)
        return ids[np.array(possible_links(CountTree(points, sizes, percent)), np.int64).reshape(-1, 2)]

    for batch in batches:
        if not batch.num_rows:
            continue
        vectors = np.stack([unpacked(v) for v in batch.column(3).to_pylist()])
        rows = [batch.column(k).to_numpy() for k in range(3)] + [vectors]
        if held is not None:
            rows = [np.concatenate(x) for x in zip(held, rows, strict=True)]
        keys, ids = rows[0], rows[1]
        cuts = np.flatnonzero(keys[1:] != keys[:-1]) + 1
        for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(keys)], strict=True):
            if leader and leader[0] == keys[low]:
                forest.connect(np.stack([np.full(high - low, leader[1]), ids[low:high]], 1))
                held = None
            elif high - low > LONGEST:
                leader = (keys[low], ids[low])
                forest.connect(np.stack([np.full(high - low, ids[low]), ids[low:high]], 1))
                held = None
            elif high == len(keys):
                held = [x[low:] for x in rows]
            else:
                forest.connect(of_run(ids[low:high], rows[2][low:high], rows[3][low:high]))
    if held is not None:
        forest.connect(of_run(*held[1:]))
    yield forest.edges()


def _compare(group: pd.DataFrame, width: int, percent: int) -> pd.DataFrame:
    group = group.sort_values("set_id")
    sets = list(words.shingle_sets(pa.array(group["text"], pa.large_string()), width))
    ids = group["set_id"].to_numpy()
    pairs = np.array(links(sets, group["block"].to_numpy(), percent), np.int64).reshape(-1, 2)
    return pd.DataFrame({"src": ids[pairs[:, 0]], "dst": ids[pairs[:, 1]]})


def link_classes(texts: DataFrame, vectors: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (src, dst) between the set ids of linked, unequal ``texts`` (one
    column), enough of them to connect all that links connect. ``vectors`` has
    set_id, n_shingles and counts of each class."""
    rows = texts.mapInArrow(lambda x: _emit_signatures(x, width, percent), "key long, set_id long")
    shared = rows.repartition("key").sortWithinPartitions("key", "set_id").mapInArrow(_shared, "key long, set_id long")
    shared = shared.dropDuplicates(["key", "set_id"])
    possible = (
        shared.join(vectors, "set_id").select("key", "set_id", "n_shingles", "counts")
        .repartition("key").sortWithinPartitions("key", "set_id")
        .mapInArrow(lambda x: _possible(x, percent), "src long, dst long")
    )
    near = connected_components(materialise(possible.distinct()))
    blocks = near.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    placed = near.join(blocks, "component").select(
        F.col("node").alias("set_id"), "component", "n_blocks",
        F.pmod(F.xxhash64("node"), F.col("n_blocks")).cast("int").alias("block"))
    if near.count() <= BROADCAST:  # then texts needn't be shuffled to meet them
        placed = F.broadcast(placed)
    # Each block meets itself and every other block of its component once.
    meetings = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    return (
        texts.mapInArrow(lambda x: _emit_texts(x, width), "set_id long, text string")
        .join(placed, "set_id").dropDuplicates(["set_id"])
        .withColumn("other", meetings)
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .groupBy("component", "low", "high")
        .applyInPandas(lambda group: _compare(group, width, percent), "src long, dst long")
    )


def group_similar(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", width: int = WIDTH, percent: int = PERCENT
) -> DataFrame:
    """One row per row of ``documents``: doc_id, n_shingles (the set's size) and
    component_id, the smallest doc_id that links reach, its own included. Texts
    that share ``percent`` (67 to 99) of their ``width``-word shingles are linked.
    Case A-Z doesn't count, and words are split at ASCII white space. A text with
    fewer than ``width`` words is one shingle; one without words, or NULL, is linked
    with nothing. NULL ids are never the smallest unless there is no other."""
    from pyspark.sql.functions import arrow_udf

    kind = pa.struct([("n_shingles", pa.int64()), ("set_id", pa.int64()), ("counts", pa.binary())])

    @arrow_udf("n_shingles long, set_id long, counts binary")
    def describe(column: pa.Array) -> pa.Array:
        return pa.array(({"n_shingles": len(s), "set_id": set_id(s), "counts": packed(count_vector(s))}
                         for s in words.shingle_sets(column, width)), kind)

    marked = materialise(
        documents.select(F.col(doc_id).alias("doc_id"), describe(F.col(text)).alias("s")).select("doc_id", "s.*"))
    vectors = marked.where("set_id IS NOT NULL").select("set_id", "n_shingles", "counts").dropDuplicates(["set_id"])
    linked = materialise(link_classes(documents.select(text), vectors, width, percent))
    labels = connected_components(linked).withColumnRenamed("node", "set_id")
    classes = marked.groupBy("set_id").agg(F.min("doc_id").alias("first"))
    classes = classes.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = classes.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = classes.join(smallest, "component").select("set_id", "component_id")
    return marked.join(classes, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
