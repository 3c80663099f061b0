"""Packing tokenised documents into fixed-size training sequences.

A document becomes its token ids and an end id. Full windows are cut off as sequences of
their own; what remains of each document is cut into pieces, and Karmarkar-Karp multiway
differencing fills windows of near-equal length with them. A task packs the documents it
reads, group by group, so nothing is shuffled and memory is bounded by one group.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from larder.llm.differencing import balanced_windows
from larder.operators.layout import spread

# How the vocabulary's tokenizer splits text before merging byte pairs.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ids of a rank file; by default the 50k byte-level vocabulary in $TOKENIZER_DIR."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def make_encoder(ranks: dict[bytes, int]):
    """A function from text to its token ids as an array of unsigned 32-bit integers."""
    import tiktoken

    encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks,
                                 special_tokens=SPECIAL_TOKENS)

    def encode(text: str) -> np.ndarray:
        parts = [encoding.encode_to_numpy(part, allowed_special="all") for part in split_long(text)]
        return np.concatenate(parts).astype(np.uint32, copy=False) if len(parts) > 1 else parts[0]

    return encode


def split_long(text: str, size: int = 200_000) -> list[str]:
    """Cut a long text where a word follows one space, where tokens always end, to bound the encoder's memory."""
    parts, start = [], 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while 0 <= cut < len(text) - 1 and (text[cut - 1].isspace() or text[cut + 1].isspace()):
            cut = text.find(" ", cut + 1)
        if not 0 <= cut < len(text) - 1:
            break
        parts.append(text[start:cut])
        start = cut
    return parts + [text[start:]]


def pack_documents(docs: DataFrame, ranks: dict[bytes, int] | None = None, capacity: int = 1024,
                   end_id: int = 0, longest_piece: int = 256, group_size: int = 512) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``capacity`` tokens.

    Returns one row per piece of a document: ``doc_id``, ``start`` (ids of its document
    before it), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens`` (ids of
    the document with its end id), ``sequence_id`` and ``offset`` (place in the sequence).
    Every id lies in exactly one piece and a sequence has no gaps.

    A null or empty text is a document of only the end id. Repeated rows are packed as
    often as they occur, each with its own pieces. Other columns of ``docs`` are ignored.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(ranks or read_ranks())  # the vocabulary, below 1 MB
    schema = StructType([StructField("doc_id", docs.schema["doc_id"].dataType),
                         StructField("start", LongType()), StructField("length", LongType()),
                         StructField("ids", BinaryType()), StructField("doc_tokens", LongType()),
                         StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = make_encoder(shared.value)
        sequence = TaskContext.get().partitionId() << 36  # sequences of different tasks never share an id
        full, rest = [], []

        def rows():
            nonlocal sequence
            window = balanced_windows([len(piece[2]) for piece in rest], capacity)
            order = np.argsort(window, kind="stable")
            placed, last, offset = [], -1, 0
            for k in order.tolist():
                if window[k] != last:
                    last, offset = window[k], 0
                placed.append((*rest[k], sequence + int(last), offset))
                offset += len(rest[k][2])
            sequence += int(window.max(initial=-1)) + 1
            for piece in full:
                placed.append((*piece, sequence, 0))
                sequence += 1
            full.clear()
            rest.clear()
            doc, start, ids, total, seq, off = zip(*placed)
            columns = [pa.array(doc, doc_type), start, [len(x) for x in ids],
                       [x.astype("<u4").tobytes() for x in ids], total, seq, off]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], schema.names)

        for batch in batches:
            doc_type = batch.schema.field("doc_id").type
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist()):
                ids = np.append(encode(text), np.uint32(end_id))
                whole = len(ids) // capacity * capacity
                for start in range(0, whole, capacity):
                    full.append((doc_id, start, ids[start:start + capacity], len(ids)))
                for start in range(whole, len(ids), longest_piece):
                    rest.append((doc_id, start, ids[start:start + longest_piece], len(ids)))
                if len(rest) >= group_size or len(full) >= 8 * group_size:
                    yield rows()
        if rest or full:
            yield rows()

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return spread(texts).mapInArrow(pack, schema)
