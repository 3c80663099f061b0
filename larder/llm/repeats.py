"""Removing passages that documents share, down to the byte.

A string of ``length`` bytes that also starts earlier, in the same or an earlier document, is a
repeat. Equal strings have the same rarest substring (the one with the smallest hash), so texts are
cut where that substring, the anchor, changes, and only pieces with one anchor are compared:
copies of a piece are merged first, and the different texts around an anchor go into a
Burrows-Wheeler index (``larder.llm.burrows_wheeler``), which finds the strings they share.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from larder.llm.burrows_wheeler import repeated_starts
from larder.operators.joins import join_bounded
from larder.operators.layout import spread
from larder.session import ensure_checkpoint_dir

ANCHOR_BYTES = 32
CHUNK_BYTES = 4 << 20   # text hashed at a time
INDEX_BYTES = 2 << 20   # text in one index, on average
SAMPLE_DOCS = 20_000
CROWD_SAMPLED, CROWD = 20, 10_000
PLACE = ["id", "copy", "start"]
PIECES = "anchor long, digest long, id long, copy long, start long, windows long"
SPANS = "id long, copy long, start long, end long"

_SYMBOLS = np.random.default_rng(11).integers(0, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def _power(exponent: int) -> np.uint64:
    return np.uint64(pow(0x9E3779B97F4A7C15, exponent, 1 << 64))


def _mix(codes: np.ndarray, seed: int) -> np.ndarray:
    codes = (codes ^ np.uint64(seed)) * np.uint64(0xBF58476D1CE4E5B9)
    codes = (codes ^ (codes >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return codes ^ (codes >> np.uint64(32))


class WindowHashes:
    """Hashes of all substrings of some lengths of a byte array, by joining those of half the length."""

    def __init__(self, symbols: np.ndarray, longest: int):
        self.by_width = {1: _SYMBOLS[symbols]}
        width = 1
        while 2 * width <= longest:
            half = self.by_width[width]
            self.by_width[2 * width] = half[:-width] * _power(width) + half[width:]
            width *= 2

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Hashes of the substrings of ``length`` bytes at these positions."""
        total, at = np.zeros(len(starts), np.uint64), starts
        for width in sorted(self.by_width, reverse=True):
            while length >= width:
                total = total * _power(width) + self.by_width[width][at]
                at, length = at + width, length - width
        return total


def cut_texts(texts: list[bytes], length: int, crowded: np.ndarray) -> tuple[np.ndarray, ...]:
    """Pieces of texts as arrays: anchor, digest, text number, start, and how many strings of ``length`` bytes start there.

    Together they hold every such string once. Those with a ``crowded`` anchor are pieces of their own.
    """
    sizes = np.array([len(text) for text in texts])
    texts, numbers = [text for text in texts if len(text) >= length], np.flatnonzero(sizes >= length)
    if not texts:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    sizes = sizes[numbers]
    ends = np.cumsum(sizes)
    hashes = WindowHashes(np.frombuffer(b"".join(texts), np.uint8), ANCHOR_BYTES)
    span = length - ANCHOR_BYTES + 1
    own = _mix(hashes.by_width[ANCHOR_BYTES], 0)
    anchors, width = own, 1
    while 2 * width <= span:
        anchors, width = np.minimum(anchors[:-width], anchors[width:]), 2 * width
    if width < span:
        anchors = np.minimum(anchors[:width - span], anchors[span - width:])
    # Past its first bytes' own anchor a string has another one, or another place of the same.
    changes = np.flatnonzero((anchors[1:] != anchors[:-1]) | (anchors[:-1] == own[:len(anchors) - 1])) + 1
    starts = np.union1d(changes, ends - sizes)
    stops = np.append(starts[1:], ends[-1])
    number = np.searchsorted(ends, starts, "right")
    windows = np.minimum(stops, ends[number] - length + 1) - starts
    starts, number, windows = (x[windows > 0] for x in (starts, number, windows))
    most = np.where(np.isin(anchors[starts], crowded), 1, span)
    parts = -(-windows // most)
    turn = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    starts, number, windows, most = (np.repeat(x, parts) for x in (starts, number, windows, most))
    starts = starts + turn * most
    windows = np.minimum(windows - turn * most, most)
    anchor, ahead = anchors[starts], hashes.at(starts, length)
    digest = _mix(ahead * np.uint64(3) + hashes.at(starts + windows - 1, length), 1) + windows.astype(np.uint64)
    anchor, digest = np.where(most == 1, _mix(ahead, 2), anchor), np.where(most == 1, anchor, digest)
    return anchor.view(np.int64), digest.view(np.int64), numbers[number], starts - (ends - sizes)[number], windows


def _chunks(texts: pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """(number of the first text, texts), with about ``CHUNK_BYTES`` at a time."""
    chunk, size = [], 0
    for i, text in enumerate(texts):
        chunk.append((text.as_py() or "").encode())
        size += len(chunk[-1])
        if size >= CHUNK_BYTES or i + 1 == len(texts):
            yield i + 1 - len(chunk), chunk
            chunk, size = [], 0


def crowded_anchors(docs: DataFrame, length: int, sample_docs: int = SAMPLE_DOCS) -> np.ndarray:
    """Anchors that probably stand in more than ``CROWD`` documents, by a sample of about ``sample_docs``.

    They only decide how texts are cut, so that no task gets all places of a very common line.
    """
    share = sample_docs / max(1, docs.count())
    sample = docs.where(F.pmod(F.xxhash64("id", "copy", F.lit(length)), F.lit(1 << 30)) < int(min(1, share) * (1 << 30)))

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in _chunks(batch["text"]):
                anchor, _, number, _, _ = cut_texts(texts, length, np.empty(0, np.uint64))
                once = np.unique(np.stack([anchor, number]), axis=1)[0]
                values, n = np.unique(once, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(n)], ["anchor", "n"])

    least = max(CROWD_SAMPLED, int(CROWD * min(1, share)))
    common = sample.select("text").mapInArrow(anchors, "anchor long, n long").groupBy("anchor").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return np.array([row["anchor"] for row in common.select("anchor").collect()], np.int64).view(np.uint64)


def cut_documents(docs: DataFrame, length: int) -> DataFrame:
    """All pieces of ``docs`` (id, copy, text). Those that repeat a piece of their Arrow batch have a null ``digest``."""
    shared = docs.sparkSession.sparkContext.broadcast(crowded_anchors(docs, length))  # at most one anchor per CROWD_SAMPLED sampled places

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for first, texts in _chunks(batch["text"]):
                anchor, digest, number, start, windows = cut_texts(texts, length, shared.value)
                found.append((anchor, digest, number + first, start, windows))
            anchor, digest, number, start, windows = (np.concatenate(x) for x in zip(*found))
            place = (batch["id"].to_numpy()[number], batch["copy"].to_numpy()[number], start)
            order = np.lexsort((*place[::-1], digest, anchor))
            anchor, digest, windows, *place = (x[order] for x in (anchor, digest, windows, *place))
            known = np.concatenate([[False], (anchor[1:] == anchor[:-1]) & (digest[1:] == digest[:-1])])[:len(anchor)]
            same = np.concatenate([[False], np.all([x[1:] == x[:-1] for x in place], 0)])[:len(anchor)] & known
            # Repeats need no comparing. Any anchor will do, so they are dealt evenly.
            anchor = np.where(known, _mix(anchor.view(np.uint64) + place[2].astype(np.uint64), 3).view(np.int64) ^ place[0], anchor)
            columns = [pa.array(anchor), pa.array(digest, mask=known), *map(pa.array, place), pa.array(windows)]
            yield pa.RecordBatch.from_arrays(columns, ["anchor", "digest", *PLACE, "windows"]).filter(pa.array(~same))

    return docs.select("id", "copy", "text").mapInArrow(cut, PIECES)


def compare_pieces(pieces: DataFrame, length: int) -> DataFrame:
    """(id, copy, found): for each document its pieces that repeat an earlier one and those to be indexed (with their anchor)."""
    near = Window.partitionBy("anchor").orderBy("digest", *PLACE)
    whole = Window.partitionBy("anchor")
    judged = pieces.select(
        "*", (F.lag("digest").over(near) == F.col("digest")).alias("again"),
        F.lag(F.struct(*PLACE)).over(near).eqNullSafe(F.struct(*PLACE)).alias("same"),
        (F.min("digest").over(whole) < F.max("digest").over(whole)).alias("several"))
    repeat = F.col("digest").isNull() | F.coalesce(F.col("again") & ~F.col("same"), F.lit(False))
    indexed = F.col("several") & ~F.coalesce("again", F.lit(False))
    kept = judged.where(repeat | indexed).select("id", "copy", F.struct("start", "windows", F.when(~repeat, F.col("anchor")).alias("anchor")).alias("piece"))
    return kept.groupBy("id", "copy").agg(F.collect_list("piece").alias("found"))


def index_pieces(docs: DataFrame, compared: DataFrame, length: int) -> DataFrame:
    """(id, copy, start, end) of repeats among the different texts around each anchor."""
    wanted = compared.select("id", "copy", F.filter("found", lambda x: x["anchor"].isNotNull()).alias("found")).where(F.size("found") > 0)
    size = wanted.select(F.explode("found").alias("x")).agg(F.sum(F.col("x.windows") + length)).first()[0] or 0
    shelves = max(1, -(-size // INDEX_BYTES))

    def slice_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for id_, copy, text, found in zip(*(batch[name].to_pylist() for name in ("id", "copy", "text", "found"))):
                text = text.encode()
                rows += [(x["anchor"] % shelves, id_, copy, x["start"], text[x["start"]:x["start"] + x["windows"] + length - 1]) for x in found]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(),) * 4 + (pa.binary(),))],
                                             ["shelf", *PLACE, "text"])

    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(PLACE, ignore_index=True)
        at = repeated_starts(rows["text"].tolist(), length)
        ends = np.cumsum(rows["text"].str.len() + 1).to_numpy()
        piece = np.searchsorted(ends, at, "right")
        first = np.flatnonzero(np.concatenate([[True], np.diff(at) != 1])[:len(at)])
        last = np.append(first[1:], len(at))[:len(first)] - 1
        rows = rows.iloc[piece[first]]
        start = rows["start"].to_numpy() + at[first] - (ends[piece[first]] - rows["text"].str.len().to_numpy() - 1)
        return pd.DataFrame({"id": rows["id"].to_numpy(), "copy": rows["copy"].to_numpy(), "start": start, "end": start + at[last] - at[first] + length})

    texts = docs.join(wanted, ["id", "copy"]).select("id", "copy", "text", "found").mapInArrow(
        slice_texts, "shelf long, id long, copy long, start long, text binary")
    return texts.groupBy("shelf").applyInPandas(find, SPANS)


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Drop from each text of ``docs`` (doc_id, text) every byte within a string of ``length`` bytes that also starts earlier.

    Earlier means in a document with a smaller doc_id, or before it in the same one; strings never
    cross documents, and what counts is the input, not what is left of it. One row per row of
    ``docs``: ``doc_id``, ``n_bytes``, ``removed`` (maximal byte ranges, the end exclusive) and
    ``kept``, the other bytes. Null texts are empty; a null doc_id comes first. Rows that repeat
    a document get its result; different texts with one doc_id follow each other by hash.
    """
    if length < 2 * ANCHOR_BYTES:
        raise ValueError(f"strings of {length} bytes are too short: at least {2 * ANCHOR_BYTES}")
    ensure_checkpoint_dir(docs.sparkSession)
    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("id"), "doc_id", "text")
    shared = named.groupBy("id").count().where("count > 1").select("id", F.lit(True).alias("shared")).checkpoint()
    copy = F.when(F.col("shared"), F.xxhash64("text")).otherwise(0)
    named = join_bounded(spread(named), shared, "id", "left").select("id", copy.alias("copy"), "doc_id", "text")

    compared = compare_pieces(cut_documents(named, length), length).checkpoint()
    indexed = index_pieces(named, compared, length).groupBy("id", "copy").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    repeats = F.transform(F.filter("found", lambda x: x["anchor"].isNull()),
                          lambda x: F.struct(x["start"].alias("start"), (x["start"] + x["windows"] + length - 1).alias("end")))
    spans = compared.select("id", "copy", repeats.alias("spans")).unionByName(indexed).groupBy("id", "copy").agg(
        F.flatten(F.collect_list("spans")).alias("spans"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, kept, sizes = [], [], []
            for text, found in zip(batch["text"].to_pylist(), batch["spans"].to_pylist()):
                text, runs, at = (text or "").encode(), [], 0
                for span in sorted((x["start"], x["end"]) for x in found or ()):
                    if runs and span[0] <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], span[1])
                    else:
                        runs.append(list(span))
                parts = []
                for start, end in runs:
                    parts.append(text[at:start])
                    at = end
                removed.append([{"start": start, "end": end} for start, end in runs])
                kept.append(b"".join(parts) + text[at:])
                sizes.append(len(text))
            ranges = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(removed, ranges), pa.array(kept, pa.binary())],
                                             ["doc_id", "n_bytes", "removed", "kept"])

    return named.join(spans, ["id", "copy"], "left").select(F.col("doc_id").cast("long"), "text", "spans").mapInArrow(
        drop, "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary")
