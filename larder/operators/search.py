"""Ranked full-text search over the index: OR-combined match clauses scored with BM25.

A request has one clause per text it searches: clause 0 is the meal type against
titles, clause i is the i-th grocery against ingredient lists. A clause matches a
document when any of its tokens occurs in the field; each occurrence of a query token
adds that token's BM25 weight in the document, and clause scores add up.

Because a token's weight depends only on the document and the term, the search is
one equi-join of postings with the query terms followed by a sum:

    query terms (small) --broadcast--> postings (large, streamed) -> sum per (request, doc)

Weights are rounded to integer micro-units before summing, so rankings do not depend
on the order in which partial sums are added.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window, functions as F

from larder.functions.text import analyze_text, format_card, format_reply, normalize_items
from larder.operators import index as ix
from larder.operators.layout import target_partitions
from larder.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, DEFAULT_SALTS, fanout_join, has_at_most, salted_join
from larder.operators.topk import pair_blocks, score_blocks, term_lists
from larder.session import ensure_checkpoint_dir

# BM25 parameters.
K1 = 1.2
B = 0.75

# Fields the match clauses search: the meal type matches titles, groceries match
# ingredient lists. Instructions are stored and shown, never searched.
SEARCHED_FIELDS = ("title", "ingredients")


@dataclass
class SearchIndex:
    """An index as DataFrames: stored documents, postings and per-field statistics."""

    docs: DataFrame
    postings: DataFrame
    stats: DataFrame

    @classmethod
    def from_documents(cls, docs: DataFrame, fields=SEARCHED_FIELDS) -> "SearchIndex":
        """Analyse the searched fields of documents into an index (one that is not stored).

        Documents are hash-partitioned by doc_key once; postings and field statistics are
        both derived from that exchange, and each analyses the texts it reads there.
        """
        keep = ["doc_key", *(["batch_id"] if "batch_id" in docs.columns else []), *fields]
        spread_docs = docs.select(*keep).repartition(target_partitions(docs.sparkSession), "doc_key")
        tokens = ix.tokenize_docs(spread_docs, fields)
        return cls(docs, ix.build_postings(docs, tokens), ix.field_stats(tokens))

    @classmethod
    def from_tables(cls, docs: DataFrame, postings: DataFrame, fields=SEARCHED_FIELDS) -> "SearchIndex":
        """An index from documents and postings tables (searched fields only)."""
        searched = postings.where(F.col("field").isin(*fields))
        return cls(docs, searched, ix.field_stats_from_postings(searched))

    def for_terms(self, terms: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """Postings that include all those of ``terms`` (field, term), and the terms' document counts where these are stored."""
        return self.postings, None


def query_clauses(requests: DataFrame) -> DataFrame:
    """request_id, clause_no, field, text: the match clauses of each request."""
    meal = requests.select("request_id", F.lit(0).alias("clause_no"), F.lit("title").alias("field"),
                           F.col("meal_type").alias("text"))
    groceries = requests.select("request_id", F.posexplode("groceries").alias("pos", "text")).select(
        "request_id", (F.col("pos") + 1).cast("int").alias("clause_no"), F.lit("ingredients").alias("field"), "text")
    return meal.unionByName(groceries)


def clause_terms(requests: DataFrame) -> DataFrame:
    """request_id, clause_no, field, term, qtf: query tokens with their count in the clause."""
    toks = query_clauses(requests).select("request_id", "clause_no", "field",
                                          F.explode(analyze_text("text")).alias("term"))
    return toks.groupBy("request_id", "clause_no", "field", "term").agg(F.count(F.lit(1)).cast("long").alias("qtf"))


def _bm25_micros(tf, dl, df, n_docs, avgdl):
    idf = F.log(F.lit(1.0) + (n_docs - df + F.lit(0.5)) / (df + F.lit(0.5)))
    w = F.lit(1e6) * F.lit(K1 + 1) * idf * tf / (tf + F.lit(K1) * (F.lit(1 - B) + F.lit(B) * dl / avgdl))
    return F.round(w).cast("long")


def term_weights(index: SearchIndex, terms: DataFrame,
                 max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """doc_key, field, term, w: the integer BM25 weight of each query term in each document.

    ``terms`` holds distinct (field, term) pairs, and other columns that are kept. Document frequencies are stored with the
    index or counted over all of it; N and avgdl come from the
    per-field statistics (three rows, broadcast). The term statistics have at most one
    row per query term, so the size check of ``terms`` bounds them too.

    The postings that match a query term are hash-partitioned by doc_key, so all the
    weights of one document are in one task: the sum per (request, document) that
    follows needs no further shuffle, and a hot term is spread over all tasks by its
    documents.
    """
    numbers = [c for c in terms.columns if c not in ("field", "term")]
    postings, dfs = index.for_terms(terms)
    postings = postings.select("doc_key", "field", "term", "tf", "dl")
    small = has_at_most(terms, max_broadcast_rows)

    def with_terms(found: DataFrame, by_term: DataFrame) -> DataFrame:
        on = ["field", "term"]
        return found.join(F.broadcast(by_term), on) if small else salted_join(found, by_term, on, "doc_key")

    # A fixed partition count: the matched postings are few bytes but fan out into many
    # contributions, so they must not be coalesced into a few tasks.
    n = target_partitions(postings.sparkSession)
    matched = with_terms(postings, terms).repartition(n, "doc_key")
    if dfs is None:
        dfs = matched.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    else:
        known = terms.select("field", "term")
        dfs = dfs.join(F.broadcast(known) if small else known, ["field", "term"])
    stats = dfs.join(F.broadcast(index.stats), "field")
    weighted = with_terms(matched, stats)
    return weighted.select("doc_key", "field", "term", *numbers,
                           _bm25_micros(F.col("tf"), F.col("dl"), F.col("df"), F.col("n_docs"),
                                        F.col("avgdl")).alias("w"))


def _contributions(index: SearchIndex, qterms: DataFrame, max_broadcast_rows: int, salts: int) -> DataFrame:
    terms = qterms.select("field", "term").distinct()
    weights = term_weights(index, terms, max_broadcast_rows)
    return fanout_join(weights, qterms, ["field", "term"], salt_by="doc_key",
                       max_rows=max_broadcast_rows, salts=salts)


def _numbered_terms(index: SearchIndex, qterms: DataFrame, max_broadcast_rows: int, salts: int) -> tuple[DataFrame, DataFrame]:
    """Weights of the query terms in the documents, and the query terms, both with a number (``term_no``) for each term."""
    ensure_checkpoint_dir(index.docs.sparkSession)
    qterms = qterms.checkpoint()
    terms = qterms.select("field", "term").distinct().withColumn("term_no", F.monotonically_increasing_id()).checkpoint()
    numbered = fanout_join(qterms, terms, ["field", "term"], salt_by="request_id", max_rows=max_broadcast_rows, salts=salts)
    return term_weights(index, terms, max_broadcast_rows), numbered


def _pair_scores(index: SearchIndex, qterms: DataFrame, query: list[str], max_broadcast_rows: int, salts: int) -> DataFrame:
    """Every scored pair of a query, which the columns ``query`` name, and a document."""
    weights, asked = _numbered_terms(index, qterms, max_broadcast_rows, salts)
    pairs = pair_blocks(term_lists(weights, ["doc_key"], "doc", "w"), term_lists(asked, query, "query", "qtf"))
    return pairs.select("query.*", "doc.*", F.col("score").alias("score_micros"))


def best_in_blocks(index: SearchIndex, qterms: DataFrame, k: int | None, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                   salts: int = DEFAULT_SALTS, **limits) -> DataFrame:
    """Candidates for the ``k`` best documents per request, or parts of its number of matches (``topk.score_blocks``)."""
    return score_blocks(*_numbered_terms(index, qterms, max_broadcast_rows, salts), k, **limits)


def match_field(index: SearchIndex, requests: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                salts: int = DEFAULT_SALTS, vectorized: bool = True) -> DataFrame:
    """request_id, clause_no, doc_key, score_micros: each clause's matches and its part of the score."""
    qterms = clause_terms(requests)
    if vectorized:
        return _pair_scores(index, qterms, ["request_id", "clause_no"], max_broadcast_rows, salts)
    contrib = _contributions(index, qterms, max_broadcast_rows, salts)
    return (contrib.groupBy("request_id", "clause_no", "doc_key")
            .agg(F.sum(F.col("qtf") * F.col("w")).alias("score_micros")))


def request_terms(requests: DataFrame) -> DataFrame:
    """request_id, field, term, qtf: query terms summed over the clauses of a request."""
    return clause_terms(requests).groupBy("request_id", "field", "term").agg(F.sum("qtf").alias("qtf"))


def score_requests(index: SearchIndex, requests: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                   salts: int = DEFAULT_SALTS, vectorized: bool = True) -> DataFrame:
    """request_id, doc_key, score_micros for every request and document with a matching clause.

    Query terms are first summed over the clauses of a request (same field, same term),
    which keeps the input as small as the request's vocabulary. Tasks compare one part of
    the documents with one part of the requests in vectorised form; with ``vectorized``
    False, contributions are joined (salted) and summed by the planner.
    """
    qterms = request_terms(requests)
    if vectorized:
        return _pair_scores(index, qterms, ["request_id"], max_broadcast_rows, salts)
    contrib = _contributions(index, qterms, max_broadcast_rows, salts)
    return (contrib.groupBy("request_id", "doc_key")
            .agg(F.sum(F.col("qtf") * F.col("w")).alias("score_micros")))


def top_k(scored: DataFrame, k: int = 10) -> DataFrame:
    """request_id, rank, doc_key, score_micros: the k best documents per request.

    Order is score descending, then doc_key. The planner limits each request's rows to
    k before the shuffle (partial window group limit) and again after it.
    """
    w = Window.partitionBy("request_id").orderBy(F.col("score_micros").desc(), F.col("doc_key"))
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("request_id", F.col("rank").cast("int").alias("rank"), "doc_key", "score_micros"))


def search_top_k(index: SearchIndex, requests: DataFrame, k: int = 10,
                 max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, salts: int = DEFAULT_SALTS) -> DataFrame:
    """The k best-scoring documents for each request.

    Tasks compare one part of the documents with one part of the requests and keep the k best
    per request (``larder.operators.topk``); these candidates are then ranked.
    """
    return top_k(best_in_blocks(index, request_terms(requests), k, max_broadcast_rows, salts), k)


def attach_documents(requests: DataFrame, hits: DataFrame, docs: DataFrame, k: int = 10,
                     max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Hits with their stored documents; a request without hits gets one row of nulls.

    Hits are at most k per request, so a size check of the requests bounds them: within
    the bound they are broadcast and the documents streamed past them, beyond it both
    sides are shuffled on doc_key. Every request is then kept with a left join.
    """
    doc_cols = ["id", "title", "ingredients", "instructions"]
    bounded = has_at_most(requests, max(1, max_broadcast_rows // max(k, 1)))
    with_docs = docs.select("doc_key", *doc_cols).join(F.broadcast(hits) if bounded else hits, "doc_key")
    return (requests.select("request_id").join(with_docs, "request_id", "left")
            .select("request_id", "rank", "doc_key", "score_micros", *doc_cols))


def count_matches(index: SearchIndex, requests: DataFrame, **kw) -> DataFrame:
    """request_id, n_hits: number of matching documents per request, 0 when none. No pair is ever a row."""
    n = best_in_blocks(index, request_terms(requests), None, **kw).groupBy("request_id").agg(F.sum("n").alias("n_hits"))
    return (requests.select("request_id").join(n, "request_id", "left")
            .select("request_id", F.coalesce("n_hits", F.lit(0)).cast("long").alias("n_hits")))


def _known_clauses(index: SearchIndex, requests: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                   salts: int = DEFAULT_SALTS) -> DataFrame:
    """request_id, clause_no of the clauses that match a document: those with a term that any document has."""
    qterms = clause_terms(requests)
    postings, _ = index.for_terms(qterms.select("field", "term").distinct())
    vocabulary = postings.select("field", "term").distinct()
    return fanout_join(qterms, vocabulary, ["field", "term"], salt_by="request_id", max_rows=max_broadcast_rows,
                       salts=salts).select("request_id", "clause_no").distinct()


def zero_result_requests(index: SearchIndex, requests: DataFrame, **kw) -> DataFrame:
    """Requests that match no document at all."""
    return requests.join(_known_clauses(index, requests, **kw).select("request_id"), "request_id", "left_anti")


def best_match(index: SearchIndex, requests: DataFrame, **kw) -> DataFrame:
    """request_id, doc_key, id, title, ingredients, instructions, score_micros of rank 1, or nulls."""
    hits = search_top_k(index, requests, k=1, **kw)
    return attach_documents(requests, hits, index.docs, k=1).drop("rank")


def answer_requests(index: SearchIndex, requests: DataFrame, **kw) -> DataFrame:
    """request_id, doc_key, id, score_micros and the reply text the bot sends."""
    best = best_match(index, requests, **kw)
    reply = format_reply(F.col("doc_key").isNotNull(), "title", "ingredients", "instructions")
    return best.select("request_id", "doc_key", "id", "score_micros", reply.alias("reply"))


def reply_changes(old: SearchIndex, new: SearchIndex, requests: DataFrame, **kw) -> DataFrame:
    """request_id, old_doc_key, new_doc_key, old_reply, new_reply: requests that ``new`` answers with another text than ``old``."""
    before, after = (answer_requests(index, requests, **kw).select("request_id", F.col("doc_key").alias(f"{age}_doc_key"),
                                                                   F.col("reply").alias(f"{age}_reply"))
                     for index, age in ((old, "old"), (new, "new")))
    return before.join(after, "request_id").where(F.col("old_reply") != F.col("new_reply")).select(
        "request_id", "old_doc_key", "new_doc_key", "old_reply", "new_reply")


def best_match_missing(index: SearchIndex, requests: DataFrame, **kw) -> DataFrame:
    """For the best hit: items the user has of it, the missing ones, and a recipe card."""
    best = best_match(index, requests, **kw)
    have = requests.select("request_id", normalize_items("groceries").alias("_have"))
    need = normalize_items("ingredients")
    joined = best.join(have, "request_id", "left")
    hit = F.col("doc_key").isNotNull()
    missing = F.array_sort(F.array_except(need, F.col("_have")))
    return joined.select(
        "request_id", "doc_key",
        F.when(hit, F.size(F.array_intersect(need, F.col("_have")))).cast("int").alias("n_matched"),
        F.when(hit, missing).alias("missing"),
        F.when(hit, format_card("title", "ingredients", "instructions", missing)).alias("card"))


def unmatched_groceries(index: SearchIndex, requests: DataFrame, **kw) -> DataFrame:
    """grocery, n_requests, n_clauses: grocery clauses that match no document at all.

    Groceries are compared stripped and lower-cased; a clause without tokens matches
    nothing and is counted too.
    """
    from larder.functions.text import strip_ws
    clauses = query_clauses(requests).where(F.col("clause_no") > 0)
    matched = _known_clauses(index, requests, **kw)
    missed = clauses.join(matched, ["request_id", "clause_no"], "left_anti")
    return (missed.groupBy(F.lower(strip_ws("text")).alias("grocery"))
            .agg(F.count_distinct("request_id").alias("n_requests"), F.count(F.lit(1)).alias("n_clauses")))
