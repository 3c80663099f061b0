"""Drawing documents that resemble a target text collection, by importance resampling.

An untrained pre-tokeniser splits texts into words with their offsets. Runs of words are hashed
into buckets, and the two collections' bucket counts give each bucket a gain: how much likelier
it is in the target. A document's weight is the sum of its gains. Gumbel noise added to the
weights makes the highest scores a random draw without replacement in proportion to them.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import PreTokenizer, Split

from larder.llm.ordering import number_rows
from larder.operators.layout import spread
from larder.session import ensure_checkpoint_dir

# ASCII letters and digits, and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def word_splitter() -> PreTokenizer:
    return Split(Regex(WORD), "removed", invert=True)


def hash_features(text: str | None, splitter: PreTokenizer, longest: int, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of every run of 1 to ``longest`` words; only A-Z are lower-cased."""
    lowered = (text or "").encode().lower().decode()
    spans = [offsets for _, offsets in splitter.pre_tokenize_str(lowered)] if lowered else []
    words = [lowered[start:end].encode() for start, end in spans]
    runs = (b" ".join(words[i:i + n]) if n > 1 else words[i] for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    return len(words), np.fromiter((zlib.crc32(run) % buckets for run in runs), np.min_scalar_type(buckets))


def hashed_texts(docs: DataFrame, longest: int, buckets: int) -> DataFrame:
    """doc_id, n_words and ``features``, the buckets of a text's features as packed unsigned integers."""
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = word_splitter()
        for batch in batches:
            found = [hash_features(text.as_py(), splitter, longest, buckets) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array([n for n, _ in found], pa.int64()),
                                              pa.array([codes.tobytes() for _, codes in found], pa.binary())], ["doc_id", "n_words", "features"])

    return spread(docs.select(F.col("doc_id").cast("long"), "text")).mapInArrow(split, "doc_id long, n_words long, features binary")


def count_buckets(hashed: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; a task sends one row per bucket."""
    width = np.min_scalar_type(buckets)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for codes in batch["features"]:
                total += np.bincount(np.frombuffer(codes.as_buffer(), width), minlength=buckets)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "n"])

    total = np.zeros(buckets, np.int64)
    for row in hashed.select("features").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        total[row["bucket"]] = row["n"]
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier a bucket is in the target, by counts smoothed with 1."""
    all_source, all_target, buckets = float(source.sum()), float(target.sum()), len(source)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_source + buckets) / ((s + 1.0) * (all_target + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def draw_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest: int = 1,
                     buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of ``docs`` (doc_id, text) with at least ``least_words`` words, preferring those like ``target`` (text).

    Returns one row per document: ``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank``,
    which counts from 1 by falling score, then doc_id, and is null for documents not drawn. All
    counts cover all texts. Null and empty texts have no features and weight 0. Rows that repeat a
    document are documents of their own with equal scores; a null doc_id counts as 0 in the noise.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    hashed = hashed_texts(docs, longest, buckets).checkpoint()  # texts are split once
    wanted = hashed_texts(target.select(F.lit(None).cast("long").alias("doc_id"), "text"), longest, buckets)
    gains = docs.sparkSession.sparkContext.broadcast(bucket_gains(count_buckets(hashed, buckets), count_buckets(wanted, buckets)))
    width = np.min_scalar_type(buckets)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [np.frombuffer(x.as_buffer(), width) for x in batch["features"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_words"], pa.array([len(x) for x in codes], pa.int64()),
                 pa.array([int(gains.value[x].sum()) for x in codes], pa.int64())], ["doc_id", "n_words", "n_features", "weight"])

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce("doc_id", F.lit(0))), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296.0)))
    scored = hashed.mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long").select(
        "doc_id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_words") < least_words).alias("short")).checkpoint()
    size = percent * scored.where("not short").count() // 100
    ranked = number_rows(scored, "short", F.desc("score"), "doc_id")
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("row") < size, F.col("row") + 1).alias("rank"))
