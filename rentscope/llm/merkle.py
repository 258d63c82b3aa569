"""A Merkle manifest of a dataset: one digest that fixes every row, and for each
row a proof that it belongs to it.

Every row is a leaf: the SHA-256 of its fields. Within each group (a language)
leaves stand in order of their ids, and every ``ARITY`` neighbouring nodes are
digested into one until a single one is left; the groups' last nodes are
digested the same way into the root.

Scale: a superblock of ``ARITY ** HEIGHT`` leaves is reduced in one task. Only
its top node goes up, where the same happens again, so no task sees more than
one superblock whatever the group's size. What comes back down for a superblock
are the few nodes that its leaves need from outside. Leaves and outer nodes are
cogrouped, and one function completes the proofs and folds the copies' digests.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.places import numbered, ordered_text
from rentscope.sources.stage import materialise

ARITY, HEIGHT = 8, 3
SUPERBLOCK = ARITY**HEIGHT


def leaf(fields: Sequence[Column]) -> Column:
    """The digest of a row: of each field's UTF-8 length, a colon and its text, or
    ``-`` for NULL, so that no two rows write the same."""
    texts = [f.cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(total: int) -> int:
    """How often a row of ``total`` nodes is reduced until one is left."""
    count = 0
    while total > 1:
        total, count = -(-total // ARITY), count + 1
    return count


def sides(nodes: list[str], height: int) -> tuple[list[list[tuple[str, str]]], str]:
    """For each of ``height`` levels, what stands before and after every node in its
    run; and the node left at the top."""
    found = []
    for _ in range(height):
        runs = [nodes[k : k + ARITY] for k in range(0, len(nodes), ARITY)]
        found.append([("".join(run[:k]), "".join(run[k + 1 :])) for run in runs for k in range(len(run))])
        nodes = [digest("".join(run)) for run in runs]
    return found, nodes[0]


def _height(group: pd.DataFrame) -> int:
    return min(HEIGHT, levels(int(group["total"].iloc[0])))


def _top(group: pd.DataFrame) -> pd.DataFrame:
    """Reduce a superblock to its top node, a node of the row above."""
    group = group.sort_values("place")
    _, top = sides(group["digest"].tolist(), _height(group))
    first = group.iloc[0]
    return pd.DataFrame({"tree": [first["tree"]], "place": [first["place"] // SUPERBLOCK],
                         "total": [-(-first["total"] // SUPERBLOCK)], "digest": [top]})


def _finish(group: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
    """Complete the proofs of a superblock's nodes by what stands above it, and fold
    the copies' digests up to the root."""
    group = group.sort_values("place")
    inner, _ = sides(group["digest"].tolist(), _height(group))
    above = outer.iloc[0]
    proofs, folded = [], []
    for k, node in enumerate(group["copy"].tolist()):
        proof = [x for level, pairs in enumerate(inner) for x in pairs[k // ARITY**level]]
        proof.extend(above["proof"])
        for before, after in zip(proof[::2], proof[1::2], strict=True):
            node = digest(before + node + after)
        proofs.append(proof)
        folded.append(node)
    return pd.DataFrame({"id": group["id"], "tree": group["tree"], "place": group["place"], "leaf": group["digest"],
                         "subroot": above["subroot"], "root": above["root"], "proof": proofs, "folded_root": folded})


def finish(nodes: DataFrame, outer: DataFrame) -> DataFrame:
    """The proofs of ``nodes`` (id, tree, place, total, digest, copy), given those of
    their superblocks (tree, block, proof, subroot, root)."""
    nodes = nodes.withColumn("block", F.floor(F.col("place") / SUPERBLOCK))
    kind = nodes.schema["id"].dataType.simpleString()
    return nodes.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(
        _finish, f"id {kind}, tree string, place long, leaf string, subroot string, root string, "
                 "proof array<string>, folded_root string")


def above(nodes: DataFrame) -> DataFrame:
    """For each superblock of ``nodes`` (tree, place, total, digest), the proof of its
    top node within the tree, and the tree's root: tree, block, proof, subroot, root."""
    blocks = nodes.groupBy("tree", F.floor(F.col("place") / SUPERBLOCK).alias("block"))
    tops = materialise(blocks.applyInPandas(_top, "tree string, place long, total long, digest string"))
    if (tops.agg(F.max("total")).first()[0] or 1) > 1:
        tops = tops.withColumns({"id": F.col("place"), "copy": F.col("digest")})
        return finish(tops, above(tops)).select("tree", F.col("place").alias("block"), "proof", "subroot", "root")
    return tops.select("tree", F.col("place").alias("block"), F.array().cast("array<string>").alias("proof"),
                       F.col("digest").alias("subroot"), F.col("digest").alias("root"))


def manifest(
    rows: DataFrame, leaf: Column, copy: Column | None = None, doc_id: str = "doc_id", group: str = "lang"
) -> DataFrame:
    """One row per row of ``rows``: doc_id, leaf, subroot (its group's last node),
    root, proof and folded_root.

    ``proof`` has two texts per level: the digests before and after the node in its
    run. ``copy`` is the digest of a copy of the row (by default its own), and
    ``folded_root`` what the proof makes of it: the root, if the copy is true.
    Groups stand in order, NULL first; so do NULL ids. Rows with the same id stand
    in order of their digests. Without rows there is no root."""
    slim = materialise(rows.select(
        F.col(doc_id).alias("id"), ordered_text(group).alias("tree"), leaf.alias("digest"),
        (leaf if copy is None else copy).alias("copy")))
    leaves = numbered(slim, "tree", ["id", "digest", "copy"])
    outer = materialise(above(leaves))
    trees = outer.where("block = 0").select(F.col("tree").alias("id"), F.lit("").alias("tree"), F.col("root").alias("digest"))
    trees = materialise(numbered(trees, "tree", ["id"]).withColumn("copy", F.col("digest")))
    crown = finish(trees, above(trees)).select(F.col("id").alias("tree"), F.col("proof").alias("rest"), F.col("root").alias("all"))
    outer = outer.join(crown, "tree").select(
        "tree", "block", F.concat("proof", "rest").alias("proof"), "subroot", F.col("all").alias("root"))
    return finish(leaves, outer).select(F.col("id").alias("doc_id"), "leaf", "subroot", "root", "proof", "folded_root")
