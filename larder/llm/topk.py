"""Exact top-k search by inner product, a block of vectors at a time.

Components are integer term weights. A task holds a shard of the vectors as blocks with
their largest and smallest weight per term. For each query the sum of its terms' best
weights bounds what a block can score; blocks are taken in the order of that bound until it
falls below the query's k-th score, so most blocks are never scored.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from larder.llm.vectors import as_matrix, is_usable
from larder.session import ensure_checkpoint_dir

SHARD_ROWS = 1 << 16
QUERY_ROWS = 1 << 14
BLOCK_ROWS = 128


def quantise(vector: Column, scale: int = 1024) -> Column:
    """Each component x as floor(scale * x), in double precision."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))


def search_blocks(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query row, id, score) of each query's ``k`` best vectors, ties to the smaller id, its own id left out."""
    # Vectors with the same best pivot lie together, which tightens the blocks' bounds.
    pivots = vectors[:: max(1, len(vectors) // 64)]
    largest = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * max(1, vectors.shape[1])
    kind = np.float64 if largest < 2 ** 53 else np.int64  # both exact; floating point is faster
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    order = np.lexsort((ids, (vectors @ pivots.T.astype(kind)).argmax(1)))
    vectors, ids = vectors[order], ids[order]
    starts = np.arange(0, len(vectors), BLOCK_ROWS)
    high, low = np.maximum.reduceat(vectors, starts), np.minimum.reduceat(vectors, starts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    turns = np.argsort(-bounds, axis=1, kind="stable")
    least = np.iinfo(np.int64).min
    scores = np.full((len(queries), k), least)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    active = np.arange(len(queries))
    for turn in range(len(starts)):
        block = turns[active, turn]
        open_ = (scores[active, -1] == least) | (bounds[active, block] >= scores[active, -1])
        active, block = active[open_], block[open_]
        if not len(active):
            break
        by_block = np.argsort(block, kind="stable")
        for rows in np.split(active[by_block], np.flatnonzero(np.diff(block[by_block])) + 1):
            start = starts[turns[rows[0], turn]]
            own = ids[start:start + BLOCK_ROWS]
            fresh = (queries[rows] @ vectors[start:start + BLOCK_ROWS].T).astype(np.int64)
            fresh[query_ids[rows][:, None] == own] = least
            both = np.concatenate([scores[rows], fresh], axis=1)
            names = np.concatenate([found[rows], np.broadcast_to(own, fresh.shape)], axis=1)
            best = np.lexsort((names, np.where(both == least, 1, 0), -both.clip(least + 1)), axis=1)[:, :k]
            scores[rows] = np.take_along_axis(both, best, 1)
            found[rows] = np.take_along_axis(names, best, 1)
    row, place = np.nonzero(scores != least)
    return row, found[row, place], scores[row, place]


def search_top_k(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best of ``vectors`` for each of ``queries`` (both: vec_id, terms array<long>).

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (inner product), ties
    to the smaller vec_id; fewer rows where there are fewer candidates. Rows with the query's
    own id are no candidates. A query id that is repeated is asked once, with its smallest
    vector. Shorter vectors count as filled up with zeros. Null ids take no part.

    Queries and vectors are both cut into parts of bounded size, and a task compares one
    part of each, so neither side is ever held or broadcast whole.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    vectors = vectors.where("vec_id is not null and terms is not null").select("vec_id", "terms").checkpoint()
    asked = queries.where("vec_id is not null and terms is not null").groupBy("vec_id").agg(F.min("terms").alias("terms")).checkpoint()
    shards = max(vectors.sparkSession.sparkContext.defaultParallelism, math.ceil(vectors.count() / SHARD_ROWS))
    chunks = max(1, math.ceil(asked.count() / QUERY_ROWS))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return rows.select("vec_id", "terms", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(own),
                           F.explode(F.sequence(F.lit(0).cast("long"), F.lit(copies - 1).cast("long"))).alias(other))

    def compare(some: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if not len(some) or not len(asking):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(some["terms"].map(len).max(), asking["terms"].map(len).max())
        ids = asking["vec_id"].to_numpy()
        row, found, score = search_blocks(as_matrix(asking["terms"], np.int64, width), ids,
                                          as_matrix(some["terms"], np.int64, width), some["vec_id"].to_numpy(), k)
        return pd.DataFrame({"query_id": ids[row], "vec_id": found, "score": score})

    sides = dealt(vectors, "shard", shards, "chunk", chunks), dealt(asked, "chunk", chunks, "shard", shards)
    left, right = (side.groupBy("shard", "chunk") for side in sides)
    best = left.cogroup(right).applyInPandas(compare, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def usable_terms(embeddings: DataFrame, scale: int = 1024) -> DataFrame:
    """(vec_id, terms) of the rows of ``embeddings`` (vec_id, embedding) that can take part in a search."""
    return embeddings.where(is_usable(F.col("embedding"))).select("vec_id", quantise(F.col("embedding"), scale).alias("terms"))
