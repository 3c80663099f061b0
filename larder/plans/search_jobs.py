"""Search jobs over the stored recipe documents and a table of search requests.

Each job reads ``recipe_docs`` (the index as it stands) and ``search_requests`` from a
tables folder, analyses the documents into an index and answers every request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import food_names
from larder.operators import index as ix
from larder.operators import search as sx
from larder.schemas import TEXT_FIELDS
from larder.session import read_table


def _index(spark: SparkSession, data_dir: str) -> sx.SearchIndex:
    return sx.SearchIndex.from_documents(read_table(spark, data_dir, "recipe_docs"))


def _requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_requests")


def tokenize_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search tokens of every document's title, ingredients and instructions."""
    return ix.tokenize_docs(read_table(spark, data_dir, "recipe_docs")).select("doc_key", "field", "tokens")


def build_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings of the stored documents: term frequency and field length per document, field and term."""
    return ix.build_postings(read_table(spark, data_dir, "recipe_docs"))


def corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document frequency per field and term, with each field's document count and mean length."""
    index = sx.SearchIndex.from_documents(read_table(spark, data_dir, "recipe_docs"), fields=TEXT_FIELDS)
    return ix.corpus_stats(index.postings, index.stats)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """BM25 score of every matching (request, document) pair."""
    return sx.score_requests(_index(spark, data_dir), _requests(spark, data_dir))


def match_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clause of each request: the matching documents and the clause's part of the score."""
    return sx.match_field(_index(spark, data_dir), _requests(spark, data_dir))


def search_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best documents for each request."""
    return sx.search_top_k(_index(spark, data_dir), _requests(spark, data_dir), k=10)


def attach_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten hits of each request with their stored documents; requests without hits get a null row."""
    index, requests = _index(spark, data_dir), _requests(spark, data_dir)
    return sx.attach_documents(requests, sx.search_top_k(index, requests, k=10), index.docs)


def count_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of matching documents per request, without a cut-off."""
    return sx.count_matches(_index(spark, data_dir), _requests(spark, data_dir))


def zero_result_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests that get the no-result reply."""
    silent = sx.zero_result_requests(_index(spark, data_dir), _requests(spark, data_dir))
    return silent.select("request_id", "chat_id", "meal_type", "groceries")


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best recipe for every request and the reply text the bot sends."""
    return sx.answer_requests(_index(spark, data_dir), _requests(spark, data_dir))


def best_match_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request's best hit: matched and missing items and a recipe card."""
    return sx.best_match_missing(_index(spark, data_dir), _requests(spark, data_dir))


def count_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of stored documents."""
    return ix.count_index(read_table(spark, data_dir, "recipe_docs"))


def preview_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five documents with the smallest keys."""
    return ix.preview_index(read_table(spark, data_dir, "recipe_docs"), 5)


def duplicate_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipe ids stored as several documents, with their number of distinct versions."""
    return ix.duplicate_recipes(read_table(spark, data_dir, "recipe_docs"))


def dedupe_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """One document per group of identical stored copies."""
    return ix.dedupe_index(read_table(spark, data_dir, "recipe_docs"))


def normalize_ingredients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's normalised ingredient set."""
    return ix.normalize_ingredients(read_table(spark, data_dir, "recipe_docs"))


def ingredient_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many documents use each normalised ingredient."""
    return ix.ingredient_counts(read_table(spark, data_dir, "recipe_docs"))


def match_pantry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (request, document) pair sharing a grocery item: matched count and missing items."""
    from larder.operators import pantry
    return pantry.match_pantry(_requests(spark, data_dir), read_table(spark, data_dir, "recipe_docs"))


def compare_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matched and missing groceries for the ten best hits of each request."""
    from larder.operators import pantry
    index, requests = _index(spark, data_dir), _requests(spark, data_dir)
    return pantry.compare_pairs(sx.search_top_k(index, requests, k=10), requests, index.docs)


def cookable_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose every ingredient is on the request's grocery list."""
    from larder.operators import pantry
    return pantry.cookable_recipes(_requests(spark, data_dir), read_table(spark, data_dir, "recipe_docs"))


def shopping_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """What to buy: per request the single items that make more recipes cookable, and how many more."""
    from larder.operators import pantry
    return pantry.shopping_gains(_requests(spark, data_dir), read_table(spark, data_dir, "recipe_docs"))


def correct_groceries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each request's groceries, with misspelt or plural items replaced by the closest known ingredient."""
    from larder.operators import spelling
    return spelling.correct_groceries(_requests(spark, data_dir), read_table(spark, data_dir, "recipe_docs"))


def ingredient_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The food in each ingredient line, without amounts and preparation."""
    return food_names.ingredient_names(read_table(spark, data_dir, "recipe_docs"))


def cookable_by_food(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose every food is on the request's grocery list, whatever amount or preparation they ask for."""
    from larder.operators import pantry
    return pantry.cookable_recipes(_requests(spark, data_dir), food_names.with_food_names(read_table(spark, data_dir, "recipe_docs")))


def pantry_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request the document that uses most of its groceries, with a recipe card."""
    from larder.operators import pantry
    return pantry.pantry_best_match(_requests(spark, data_dir), read_table(spark, data_dir, "recipe_docs"))


def unmatched_groceries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grocery items of search requests that match no indexed ingredient list."""
    return sx.unmatched_groceries(_index(spark, data_dir), _requests(spark, data_dir))


def index_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per batch id of the stored documents: documents, distinct recipe ids and postings."""
    docs = read_table(spark, data_dir, "recipe_docs")
    return ix.index_batches(docs, ix.build_postings(docs))
