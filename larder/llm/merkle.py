"""A hash-tree manifest of documents, and what becomes of its root when documents are changed.

Documents are the leaves of one tree per language, whose roots are the leaves of the tree above.
Trees are cut into aligned blocks. Within a block, a changed leaf makes a new version of the tree
that copies the leaf's ancestors and shares all other nodes; above the block the version goes on
through the nodes beside its path, which come from the levels that Spark folded before.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping

import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from larder.llm.ordering import number_rows
from larder.operators.joins import join_bounded
from larder.session import ensure_checkpoint_dir

FANOUT = 2
BLOCK_LEVELS = 10
BLOCK_LEAVES = FANOUT ** BLOCK_LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left: string, right: string>>"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


class VersionedTree:
    """A hash tree over some leaves whose versions share all nodes that a change leaves alone."""

    def __init__(self, leaves: list[str], levels: int):
        self.digests, self.children, self.levels = list(leaves), [()] * len(leaves), levels
        nodes = list(range(len(leaves)))
        for _ in range(levels):
            nodes = [self._join(tuple(nodes[i:i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
        self.root = nodes[0]

    def _join(self, children: tuple[int, ...]) -> int:
        self.digests.append(digest("".join(self.digests[child] for child in children)))
        self.children.append(children)
        return len(self.digests) - 1

    def _ancestors(self, leaf: int) -> list[tuple[int, int]]:
        """(node, number of its child on the way to the leaf), from the leaf's parent to the root."""
        node, found = self.root, []
        for level in reversed(range(self.levels)):
            turn = leaf // FANOUT ** level % FANOUT
            found.append((node, turn))
            node = self.children[node][turn]
        return found[::-1]

    def path(self, leaf: int) -> list[dict[str, str]]:
        """Digests to the left and right of the leaf and of each ancestor below the root, bottom first."""
        return [{"left": "".join(self.digests[x] for x in self.children[node][:turn]),
                 "right": "".join(self.digests[x] for x in self.children[node][turn + 1:])} for node, turn in self._ancestors(leaf)]

    def change(self, leaf: int, content: str) -> int:
        """Root of a new version in which the leaf has this digest; earlier versions stay as they are."""
        self.digests.append(content)
        self.children.append(())
        node = len(self.digests) - 1
        for old, turn in self._ancestors(leaf):
            children = self.children[old]
            node = self._join(children[:turn] + (node,) + children[turn + 1:])
        return node


def fold(content: str, path: list[dict[str, str]]) -> str:
    """The digest at the upper end of a path that begins with this one."""
    for beside in path:
        content = digest(beside["left"] + content + beside["right"])
    return content


def block_levels(size: int) -> int:
    """Levels of a tree of ``size`` nodes that lie within a block."""
    levels = 0
    while levels < BLOCK_LEVELS and FANOUT ** levels < size:
        levels += 1
    return levels


def _block_tree(rows: pd.DataFrame) -> tuple[pd.DataFrame, VersionedTree]:
    rows = rows.sort_values("place", ignore_index=True)
    return rows, VersionedTree(rows["digest"].tolist(), block_levels(int(rows["size"].iloc[0])))


def fold_blocks(nodes: DataFrame) -> DataFrame:
    """The next nodes above ``nodes`` (tree, place, digest, size), where a tree of ``size`` nodes has places from 0."""
    def top(rows: pd.DataFrame) -> pd.DataFrame:
        rows, tree = _block_tree(rows)
        return pd.DataFrame({"tree": rows["tree"][:1], "place": rows["place"][:1] // BLOCK_LEAVES, "digest": tree.digests[tree.root],
                             "size": -(-rows["size"][:1] // BLOCK_LEAVES)})

    return _blocked(nodes.select("tree", "place", "digest", "size")).applyInPandas(top, "tree long, place long, digest string, size long")


def _blocked(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK_LEAVES).alias("block"))


def paths_to_root(nodes: DataFrame) -> DataFrame:
    """(tree, place, root, path): what lies beside each of ``nodes`` on its way to its tree's root."""
    if not (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        return nodes.select("tree", "place", F.col("digest").alias("root"), F.array().cast(PATH).alias("path"))
    above = paths_to_root(fold_blocks(nodes).checkpoint())

    def extend(rows: pd.DataFrame, over: pd.DataFrame) -> pd.DataFrame:
        rows, tree = _block_tree(rows)
        paths = [tree.path(i) + list(over["path"].iloc[0]) for i in range(len(rows))]
        return pd.DataFrame({"tree": rows["tree"], "place": rows["place"], "root": over["root"].iloc[0], "path": paths})

    return _blocked(nodes).cogroup(above.groupBy("tree", "place")).applyInPandas(extend, f"tree long, place long, root string, path {PATH}")


def leaf_digest(values: Mapping[str, Column]) -> Column:
    """Digest of a record: each value as its length in bytes, a colon and itself, or as '-' if null."""
    texts = [value.cast("string") for value in values.values()]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(x), F.lit(":"), x), F.lit("-")) for x in texts]), 256)


def audit_copy(docs: DataFrame, copied: Mapping[str, str]) -> DataFrame:
    """Manifest of ``docs``, and the root that each document alone leads to as another copy holds it.

    ``copied`` maps fields to the columns of ``docs`` that have the copy's values for them. One
    row per row of ``docs`` (doc_id, source, lang, n_chars, text): ``doc_id``, ``leaf``, ``subroot``
    of its language, ``root``, ``proof`` (the digests beside its path, bottom first), ``folded_root``
    and ``verified``, whether that is ``root``. Any value may be null. Languages are ordered
    bytewise, null first, and documents within them by doc_id; rows that repeat one are leaves of their own.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    own = {name: F.col(name) for name in FIELDS}
    found = {name: F.col(column) for name, column in copied.items()}
    changed = F.lit(False)
    for name, value in found.items():
        changed = changed | ~value.eqNullSafe(own[name])
    leaves = docs.select("doc_id", "lang", leaf_digest(own).alias("digest"),
                         F.when(changed, leaf_digest(own | found)).alias("found")).checkpoint()
    ordered = number_rows(leaves, "lang", "doc_id", "digest")
    trees = ordered.groupBy("lang").agg(F.min("row").alias("first"), F.count("*").alias("size"))
    trees = number_rows(trees.withColumnRenamed("lang", "_lang"), "first", name="tree")
    placed = join_bounded(ordered, trees, F.col("lang").eqNullSafe(F.col("_lang"))).select(
        "doc_id", "tree", (F.col("row") - F.col("first")).alias("place"), "size", "digest", "found").checkpoint()

    within = paths_to_root(fold_blocks(placed).checkpoint())
    tops = within.where("place = 0").select("tree", F.col("root").alias("subroot")).checkpoint()
    upper = paths_to_root(tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.col("subroot").alias("digest"),
                                      F.lit(tops.count()).cast("long").alias("size")))
    upper = upper.select(F.col("place").alias("tree"), F.col("path").alias("upper"), F.col("root").alias("whole"))
    above = join_bounded(within, upper, "tree").select(
        "tree", "place", F.col("root").alias("subroot"), F.col("whole").alias("root"), F.concat("path", "upper").alias("path"))

    def check(rows: pd.DataFrame, over: pd.DataFrame) -> pd.DataFrame:
        rows, tree = _block_tree(rows)
        subroot, root, outer = over["subroot"].iloc[0], over["root"].iloc[0], list(over["path"].iloc[0])
        outside = "".join(beside["left"] + beside["right"] for beside in outer)
        proofs, roots, known = [], [], {}
        for i, (leaf, other) in enumerate(zip(rows["digest"], rows["found"])):
            path = tree.path(i)
            proofs.append("".join(beside["left"] + beside["right"] for beside in path) + outside)
            top = tree.digests[tree.change(i, other)] if other is not None else fold(leaf, path)
            if top not in known:
                known[top] = fold(top, outer)
            roots.append(known[top])
        return pd.DataFrame({"doc_id": rows["doc_id"], "leaf": rows["digest"], "subroot": subroot, "root": root, "proof": proofs, "folded_root": roots})

    checked = _blocked(placed).cogroup(above.groupBy("tree", "place")).applyInPandas(
        check, "doc_id long, leaf string, subroot string, root string, proof string, folded_root string")
    return checked.withColumn("verified", F.col("folded_root") == F.col("root"))
