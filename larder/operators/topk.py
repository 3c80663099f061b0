"""Scores of search requests, summed in vectorised form over parts of the documents.

The score of a (request, document) pair is a sum over the query terms of
``qtf * w(document, term)``. Materialising every contribution as a row and summing them with
a hash aggregate costs one row per (request, document, term).

* ``score_blocks`` finds each request's k best documents, or counts its matches. Documents and
  requests are both dealt into parts, and a task compares one part of each. Matches are counted
  as unions of sets of documents, without any score. Only k rows per request and part leave a task; ``search.top_k`` ranks them, which gives exactly the k best.
* ``pair_blocks`` returns every scored pair, from the same parts. Contributions are expanded chunk
  by chunk (a chunk ends on a document boundary) and summed in dense blocks of documents where
  (requests x documents) fits a fixed grid, else by an integer segmented sum over the sorted pair
  keys. A task passes its pairs on as they are found and never holds them all.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import LongType, StructType

from larder.session import ensure_checkpoint_dir

# Requests and documents that one task compares, and documents scored at a time.
CHUNK_REQUESTS = 1 << 14
SHARD_DOCS = 1 << 18
TILE_DOCS = 1 << 15
# Documents that one task compares when it returns every pair, and pairs passed on at a time.
PAIR_DOCS = 1 << 14
PAIR_ROWS = 1 << 16
# A term is a dense row of a tile when more than one in this many of its documents have it.
DENSE_SHARE = 16
# A term's set of documents is kept whole when more than one in this many of its words have a bit.
DENSE_WORDS = 4
HIT_BITS = 20
CHUNK_CONTRIBUTIONS = 4_000_000
# Largest (queries x documents) block summed densely; larger blocks are summed sparsely.
DENSE_CELLS = 4_000_000
# Dense blocks must span at least this many documents, else (very many queries) the
# sparse sum is cheaper than clearing a grid per handful of documents.
MIN_DENSE_DOCS = 64


class QueryMatrix:
    """Query terms as compressed arrays: for each term, its queries and counts."""

    def __init__(self, size: int, n_terms: int, terms: np.ndarray, queries: np.ndarray, times: np.ndarray):
        order = np.argsort(terms, kind="stable")
        self.size, self.req, self.qtf = size, queries[order], times[order]
        self.indptr = np.searchsorted(terms[order], np.arange(n_terms + 1))


def _expand(qm: QueryMatrix, ordinal, term, w):
    """Contributions of postings rows: (query index, doc ordinal, qtf * w)."""
    counts = qm.indptr[term + 1] - qm.indptr[term]
    total = int(counts.sum())
    row = np.repeat(np.arange(len(term)), counts)
    offset = np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)
    pos = qm.indptr[term][row] + offset
    return qm.req[pos], ordinal[row], w[row] * qm.qtf[pos]


def _dense_block(qm: QueryMatrix, ordinal, term, w):
    """Scores of a block whose (queries x documents) grid fits DENSE_CELLS.

    Sums by bincount (exact: integer sums far below 2**53); every pair with a contribution.
    """
    req, o, c = _expand(qm, ordinal, term, w)
    base = int(ordinal.min())
    span = int(ordinal.max()) - base + 1
    n_q = qm.size
    key = req * span + (o - base)
    hits = np.bincount(key, minlength=n_q * span).reshape(n_q, span) > 0
    score = np.bincount(key, weights=c.astype(np.float64), minlength=n_q * span).reshape(n_q, span)
    score = np.rint(score).astype(np.int64)
    r, j = np.nonzero(hits)
    return r.astype(np.int64), j.astype(np.int64) + base, score[r, j]


def _chunk_scores(qm: QueryMatrix, ordinal, term, w):
    """(request index, doc ordinal, score) for every pair with a contribution."""
    counts = qm.indptr[term + 1] - qm.indptr[term]
    total = int(counts.sum())
    if total == 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    row = np.repeat(np.arange(len(term)), counts)
    offset = np.arange(total) - np.repeat(np.cumsum(counts) - counts, counts)
    pos = qm.indptr[term][row] + offset
    req = qm.req[pos]
    contrib = w[row] * qm.qtf[pos]
    base = ordinal.min()
    span = int(ordinal.max() - base) + 1
    key = req * span + (ordinal[row] - base)
    order = np.argsort(key, kind="stable")
    key_sorted = key[order]
    starts = np.flatnonzero(np.concatenate([[True], key_sorted[1:] != key_sorted[:-1]]))
    sums = np.add.reduceat(contrib[order], starts)
    uk = key_sorted[starts]
    return uk // span, uk % span + base, sums


def _values(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All elements of a list column, and the row that each is in."""
    lists = column.combine_chunks()
    return (lists.flatten().to_numpy(zero_copy_only=False),
            np.repeat(np.arange(len(lists)), pc.list_value_length(lists).fill_null(0).to_numpy(zero_copy_only=False)))


def _suitable(docs: pa.Table, asked: pa.Table):
    """A function of a request's row and a range of documents: which of these keep to the request's limits."""
    minutes = docs["minutes"].fill_null(np.inf).to_numpy()
    names, rows = _values(docs["diets"])
    diets = {}
    for diet in set(asked["wanted_diet"].to_pylist()) - {None}:
        diets[diet] = np.zeros(len(docs), bool)
        diets[diet][rows[names == diet]] = True
    most, wanted = asked["max_minutes"].to_pylist(), asked["wanted_diet"].to_pylist()

    def suits(request: int, start: int, end: int) -> np.ndarray:
        fits = np.ones(end - start, bool) if most[request] is None else minutes[start:end] <= most[request]
        return fits if wanted[request] is None else fits & diets[wanted[request]][start:end]
    return suits


def _shared_terms(docs: pa.Table, asked: pa.Table):
    """Terms of the documents and of the requests as common numbers: (how many, term and row of each posting, term, request and place of each query term)."""
    terms, rows = _values(docs["terms"])
    names, terms = np.unique(terms, return_inverse=True)
    wanted, asking = _values(asked["terms"])
    known = np.flatnonzero(np.isin(wanted, names))
    return len(names), terms, rows, np.searchsorted(names, wanted[known]), asking[known], known


def count_block(docs: pa.Table, asked: pa.Table) -> np.ndarray:
    """The number of documents that share a term with each request.

    A term is a set of documents with one bit each, and a request's documents are the union of
    its terms' sets. Of rare terms only the words with a bit are kept.
    """
    n_terms, terms, rows, wanted, asking, _ = _shared_terms(docs, asked)
    width, counts = -(-len(docs) // 64), np.zeros(len(asked), np.int64)
    if not len(wanted):
        return counts
    order = np.argsort(terms, kind="stable")
    word, bit = terms[order] * width + (rows[order] >> 6), np.uint64(1) << (rows[order] & 63).astype(np.uint64)
    starts = np.flatnonzero(np.diff(word, prepend=-1))
    word, bits = word[starts], np.bitwise_or.reduceat(bit, starts)
    edges = np.searchsorted(word, np.arange(n_terms + 1) * width)
    sets = {}
    for term in np.unique(wanted).tolist():
        own = slice(edges[term], edges[term + 1])
        places = word[own] - term * width
        sets[term] = places, bits[own]
        if len(places) * DENSE_WORDS > width:
            full = np.zeros(width, np.uint64)
            full[places] = bits[own]
            sets[term] = None, full
    ends, wanted = np.searchsorted(asking, np.arange(len(asked) + 1)).tolist(), wanted.tolist()
    union = np.zeros(width, np.uint64)
    for request in np.unique(asking).tolist():
        union.fill(0)
        for term in wanted[ends[request]:ends[request + 1]]:
            places, own = sets[term]
            if places is None:
                union |= own
            else:
                union[places] |= own
        counts[request] = np.bitwise_count(union).sum(dtype=np.int64)
    return counts


def score_block(docs: pa.Table, asked: pa.Table, k: int | None):
    """(request row, document row, score) of each request's ``k`` best documents, ties to the earlier row.

    With k None: the number of documents that share a term with each request. Documents are
    scored a tile at a time. A term that many of a tile's documents have is a row of weights for
    the whole tile, so a request's scores are a sum of few rows. A tile is left out when its
    best weights cannot exceed the request's k-th score.
    """
    if k is None:
        return count_block(docs, asked)
    n_terms, terms, rows, wanted, asking, known = _shared_terms(docs, asked)
    weights, times = _values(docs["weights"])[0], _values(asked["times"])[0][known]
    most = np.zeros(n_terms, np.int64)
    np.maximum.at(most, terms, weights)
    # A weight can be rounded to 0 and still be a hit: then the lowest bits count the hits.
    wide = len(weights) and (weights.min() == 0 or np.bincount(asking, times * most[wanted], 1).max() >= 2 ** 31)
    kind = np.int64 if wide else np.int32
    weights = ((weights << HIT_BITS) + 1 if wide else weights).astype(kind)
    suits = _suitable(docs, asked) if "minutes" in docs.column_names else None
    n = len(asked)
    scores, found = np.zeros((n, k), np.int64), np.full((n, k), -1)
    first, last = (np.searchsorted(asking, np.arange(n), side).tolist() for side in ("left", "right"))
    pairs = list(zip(wanted.tolist(), times.tolist()))
    for start in range(0, len(docs), TILE_DOCS):
        end = min(start + TILE_DOCS, len(docs))
        part = slice(*np.searchsorted(rows, [start, end]))
        by_term = np.argsort(terms[part], kind="stable")
        places, values = rows[part][by_term] - start, weights[part][by_term]
        edges = np.searchsorted(terms[part][by_term], np.arange(n_terms + 1))
        best, tile = np.zeros(n_terms, np.int64), {}
        for term in np.flatnonzero(np.diff(edges)).tolist():
            own = slice(edges[term], edges[term + 1])
            best[term] = values[own].max()
            tile[term] = places[own], values[own]
            if (own.stop - own.start) * DENSE_SHARE > end - start:
                row = np.zeros(TILE_DOCS, kind)
                row[places[own]] = values[own]
                tile[term] = None, row
        bound = np.bincount(asking, times * best[wanted], n).astype(np.int64)
        bound = (bound >> HIT_BITS) + (bound > 0) if wide else bound
        total = np.zeros(TILE_DOCS, kind)
        for request in np.flatnonzero(bound > scores[:, -1]).tolist():
            total.fill(0)
            for term, often in pairs[first[request]:last[request]]:
                if term in tile:
                    where, value = tile[term]
                    value = value if often == 1 else value * kind(often)
                    if where is None:
                        total += value
                    else:
                        total[where] += value
            if suits:
                total[:end - start] *= suits(request, start, end)
            score = (total >> HIT_BITS) + (total > 0) if wide else total
            least = scores[request, -1]
            if k == 1:
                top = score.argmax()
                if score[top] > least:
                    scores[request], found[request] = score[top], top + start
                continue
            floor = least + 1
            if not least:
                # k of these groups have a document with at least this score.
                peaks = score.reshape(-1, 64).max(1)
                floor = max(floor, np.partition(peaks, -k)[-k] if k <= len(peaks) else 0)
            hits = np.flatnonzero(score >= floor)
            if not len(hits):
                continue
            both, at = np.concatenate([scores[request], score[hits]]), np.concatenate([found[request], hits + start])
            order = np.argsort(-both, kind="stable")[:k]
            scores[request], found[request] = both[order], at[order]
    request, place = np.nonzero(found >= 0)
    return request, found[request, place], scores[request, place] - (1 if wide else 0)


def score_pairs(docs: pa.Table, asked: pa.Table):
    """(query rows, document rows, scores) of all pairs that share a term, a bounded number at a time."""
    n_terms, terms, rows, wanted, asking, known = _shared_terms(docs, asked)
    weights, queries = _values(docs["values"])[0], QueryMatrix(len(asked), n_terms, wanted, asking, _values(asked["values"])[0][known])
    firsts = np.searchsorted(rows, np.arange(len(docs) + 1))
    # Contributions of all documents before each one.
    before = np.concatenate([[0], np.cumsum(np.diff(queries.indptr)[terms])])[firsts]
    grid = DENSE_CELLS // max(1, len(asked))
    score, most = (_dense_block, grid) if grid >= MIN_DENSE_DOCS else (_chunk_scores, len(docs))
    start = 0
    while start < len(docs):
        end = np.searchsorted(before, before[start] + CHUNK_CONTRIBUTIONS, "right") - 1
        end = max(start + 1, min(end, start + most))
        if before[end] > before[start]:
            part = slice(firsts[start], firsts[end])
            yield score(queries, rows[part], terms[part], weights[part])
        start = end


def _dealt(rows: DataFrame, key: str, parts: int, copies: int, cell: Column) -> DataFrame:
    """``rows`` dealt into ``parts`` by ``key``, each part in as many cells as the other side has parts."""
    part, copy = F.pmod(F.xxhash64(key), F.lit(parts)), F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    return rows.withColumn("_part", part).withColumn("_copy", copy).withColumn("cell", cell).drop("_part", "_copy")


def term_lists(rows: DataFrame, keys: list[str], name: str, value: str) -> DataFrame:
    """``rows`` (keys, term_no, value) as one row per key for ``pair_blocks``: ``name`` (a struct of the keys), terms, values."""
    lists = rows.groupBy(*keys).agg(F.collect_list(F.struct("term_no", value)).alias("_all"))
    return lists.select(F.struct(*keys).alias(name), F.col("_all.term_no").alias("terms"), F.col(f"_all.{value}").alias("values"))


def pair_blocks(docs: DataFrame, asked: DataFrame) -> DataFrame:
    """query, doc, score for every query and document that share a term.

    ``docs`` (doc, terms, values) and ``asked`` (query, terms, values) describe their rows by
    structs, which each pair repeats, so that no pair has to be joined with them again. Both are
    cut into parts of bounded size, and a task compares one part of each.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs, asked = docs.checkpoint(), asked.checkpoint()
    chunks = max(1, math.ceil(asked.count() / CHUNK_REQUESTS))
    shards = max(math.ceil(2 * spark.sparkContext.defaultParallelism / chunks), math.ceil(docs.count() / PAIR_DOCS))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        some, asking = rows.filter(pc.is_valid(rows["doc"])), rows.filter(pc.is_valid(rows["query"]))
        names, found = asking["query"].combine_chunks(), some["doc"].combine_chunks()
        for query, doc, score in score_pairs(some, asking):
            for start in range(0, len(score), PAIR_ROWS):
                piece = slice(start, start + PAIR_ROWS)
                yield pa.RecordBatch.from_arrays([names.take(pa.array(query[piece])), found.take(pa.array(doc[piece])), pa.array(score[piece])],
                                                 ["query", "doc", "score"])

    cells = _dealt(docs, "doc", shards, chunks, F.col("_part") * chunks + F.col("_copy")).unionByName(
        _dealt(asked, "query", chunks, shards, F.col("_copy") * chunks + F.col("_part")), allowMissingColumns=True)
    schema = StructType([asked.schema["query"], docs.schema["doc"]]).add("score", LongType())
    return cells.repartition(shards * chunks, "cell").groupBy("cell").applyInArrow(compare, schema)


def score_blocks(weights: DataFrame, qterms: DataFrame, k: int | None, limits: DataFrame | None = None,
                 facts: DataFrame | None = None) -> DataFrame:
    """Candidates for the ``k`` best documents of each request; with k None, parts of its number of matches (``n``).

    ``weights`` (doc_key, term_no, w) and ``qterms`` (request_id, term_no, qtf) are both cut into
    parts of bounded size, and a task compares one part of each: neither side is ever held,
    collected or broadcast whole. With ``limits`` (request_id, max_minutes, wanted_diet) and
    ``facts`` (doc_key, minutes, diets) only documents that suit a request count.
    """
    spark = weights.sparkSession
    ensure_checkpoint_dir(spark)

    def packed(rows: DataFrame, key: str, value: str, name: str, more: DataFrame | None) -> DataFrame:
        lists = rows.groupBy(key).agg(F.collect_list(F.struct("term_no", value)).alias("_all")).select(
            key, F.col("_all.term_no").alias("terms"), F.col(f"_all.{value}").alias(name))
        return (lists if more is None else lists.join(more, key)).checkpoint()

    docs, asked = packed(weights, "doc_key", "w", "weights", facts), packed(qterms, "request_id", "qtf", "times", limits)
    chunks = max(1, math.ceil(asked.count() / CHUNK_REQUESTS))
    shards = max(math.ceil(2 * spark.sparkContext.defaultParallelism / chunks), math.ceil(docs.count() / SHARD_DOCS))

    def dealt(*how):
        return _dealt(*how).repartition(shards * chunks, "cell").groupBy("cell")

    schema = "request_id long, " + ("doc_key string, score_micros long" if k else "n long")

    def compare(some: pa.Table, asking: pa.Table) -> pa.Table:
        if not len(some) or not len(asking):
            empty = {"request_id": pa.array([], pa.int64())}
            return pa.table(empty | ({"doc_key": pa.array([], pa.string()), "score_micros": pa.array([], pa.int64())} if k
                                     else {"n": pa.array([], pa.int64())}))
        some = some.take(pc.sort_indices(some["doc_key"]))
        if not k:
            return pa.table({"request_id": asking["request_id"], "n": score_block(some, asking, k)})
        request, doc, score = score_block(some, asking, k)
        return pa.table({"request_id": asking["request_id"].take(request), "doc_key": some["doc_key"].take(doc), "score_micros": score})

    left = dealt(docs, "doc_key", shards, chunks, F.col("_part") * chunks + F.col("_copy"))
    right = dealt(asked, "request_id", chunks, shards, F.col("_copy") * chunks + F.col("_part"))
    return left.cogroup(right).applyInArrow(compare, schema)
