"""Toxicity scores by FTRL-proximal logistic regression over hashed word features.

A text's features are its distinct words, word pairs and pairs that skip one word, hashed
into a fixed space. Per-coordinate learning rates suit rare words, and L1 sparsity leaves
weights for few features, so the model is small enough to send to every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from larder.llm.ftrl import FtrlProximal

HASH_BITS = 20
MAX_EXAMPLES = 20_000
# ASCII punctuation separates words.
WORDS_ONLY = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def hashed_features(text: str) -> np.ndarray:
    """Hashes of the words, adjacent pairs and one-skip pairs of a text, repeats included."""
    words = text.lower().encode("utf-8", "replace").translate(WORDS_ONLY).split()
    h = np.fromiter(map(crc32, words), np.uint64, len(words))
    one, two, three = (np.uint64(k) for k in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
    mixed = np.concatenate([h * one, h[:-1] * two + h[1:] * one, h[:-2] * three + h[2:] * one])
    return (mixed >> np.uint64(64 - HASH_BITS)).astype(np.int32)


def sample_labelled(labels: DataFrame, max_examples: int = MAX_EXAMPLES) -> DataFrame:
    """At most ``max_examples`` labelled ids (doc_id, toxic), chosen by a hash of the id.

    Null ids and labels are left out; an id with different labels counts as toxic.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull())
    one_each = known.groupBy("doc_id").agg((F.max("toxic") > 0).cast("int").alias("toxic"))
    return one_each.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)


def train_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES,
                   epochs: int = 3) -> dict[int, float]:
    """Weights by feature hash (the bias at -1), fitted on a bounded sample of ``labels`` (doc_id, toxic).

    Whole texts are turned into features in parallel; one task then learns from them in a
    fixed order, ``epochs`` times. Spark's sort repeats them, so the task holds one batch at a time.
    Without labelled documents the model is empty and every score is 0.
    """
    sample = F.broadcast(sample_labelled(labels, max_examples))  # at most max_examples narrow rows

    @F.pandas_udf("binary")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: np.unique(hashed_features(text or "")).tobytes())

    examples = (docs.select("doc_id", "text").join(sample, "doc_id")
                .select(features("text").alias("features"), "toxic", F.xxhash64("doc_id", "text").alias("place")))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = FtrlProximal(1 << HASH_BITS)
        for batch in batches:
            for found, toxic in zip(batch["features"].to_pylist(), batch["toxic"].to_pylist()):
                model.learn(np.frombuffer(found, np.int32), toxic)
        at, weights = model.nonzero()
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(weights, pa.float64())], ["at", "weight"])

    repeated = examples.repartition(1).withColumn("epoch", F.explode(F.sequence(F.lit(1), F.lit(epochs))))
    ordered = repeated.sortWithinPartitions("epoch", "place", "toxic").select("features", "toxic")
    return {r["at"]: r["weight"] for r in ordered.mapInArrow(fit, "at long, weight double").collect()}


def toxicity_score(text: Column, model: dict[int, float], spark) -> Column:
    """Probability that a text is toxic; null texts score like empty ones."""
    dense = np.zeros(1 << HASH_BITS, np.float32)
    for at, weight in model.items():
        if at >= 0:
            dense[at] = weight
    bias, trained = model.get(-1, 0.0), bool(model)
    used = np.flatnonzero(dense).astype(np.int32)
    shared = spark.sparkContext.broadcast((used, dense[used]))  # the non-zero weights: at most 2^20

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        at, values = shared.value
        weights = np.zeros(1 << HASH_BITS, np.float32)
        weights[at] = values

        def one(text: str | None) -> float:
            found = hashed_features(text or "")
            found = np.unique(found[weights[found] != 0])
            return 1 / (1 + np.exp(-np.clip(bias + weights[found].sum(dtype=np.float64), -500, 500))) if trained else 0.0

        for texts in batches:
            yield texts.map(one).astype(float)

    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double")(text)
