"""Connected components of a graph given by its edges."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame, functions as F

from larder.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a long, b long); root is the smallest node reachable.

    Alternates two steps until nothing changes: every node links its larger neighbours to
    its smallest one, then its smaller neighbours. Both only aggregate minima, so a node
    with very many neighbours is combined before the shuffle, and the number of edges never grows.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    # From the larger to the smaller end.
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = _stored(links)
    while True:
        ends = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = ends.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low")).select(
            "node", F.least("node", "low").alias("low"))
        links = links.join(least, F.col("b") == F.col("node")).select("a", F.col("low").alias("b")).distinct()
        lower = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        rest = links.join(lower, F.col("a") == F.col("node")).where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links, after = _stored(lower.select(F.col("node").alias("a"), F.col("low").alias("b")).union(rest).distinct())
        if after == before:
            roots = links.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
            return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
        before = after


def _stored(links: DataFrame) -> tuple[DataFrame, tuple]:
    links = links.checkpoint()
    return links, tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b"))).first())


def spanning_links(size: int, pairs: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Fewer than ``size`` links that connect the same of the nodes 0 to ``size`` - 1 as all ``pairs`` do."""
    root = np.arange(size)

    def find(at: np.ndarray) -> np.ndarray:
        top = root[at]
        while True:
            above = root[top]
            if np.array_equal(above, top):
                root[at] = top
                return top
            top = above

    for left, right in pairs:
        while len(left):
            a, b = find(left), find(right)
            apart = a != b
            left, right, a, b = left[apart], right[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
    nodes = np.arange(size)
    top = find(nodes)
    linked = np.flatnonzero(top != nodes)
    return linked, top[linked]
