"""Index operators: analyse documents into tokens and postings, corpus statistics and
maintenance reports over the stored documents.

The index is two tables: documents (doc_key, id, title, ingredients, instructions,
batch_id) and postings (doc_key, field, term, tf, dl, batch_id). Postings store term
frequencies and field lengths, never scores, because the corpus statistics that scores
need change with every batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType

from larder.functions.text import analyze_list, analyze_text, normalize_items
from larder.schemas import RECIPE_FIELDS, TEXT_FIELDS


def tokenize_docs(docs: DataFrame, fields=TEXT_FIELDS) -> DataFrame:
    """doc_key, field, tokens: one row per document and non-null text field among ``fields``."""
    lists = {f.name for f in docs.schema if isinstance(f.dataType, ArrayType)}
    fields = F.array(*[
        F.struct(F.lit(f).alias("field"),
                 (analyze_list(f) if f in lists else analyze_text(f)).alias("tokens"))
        for f in fields])
    extra = ["batch_id"] if "batch_id" in docs.columns else []
    return (docs.select("doc_key", *extra, F.explode(fields).alias("f"))
            .select("doc_key", "f.field", "f.tokens", *extra)
            .where(F.col("tokens").isNotNull()))


def build_postings(docs: DataFrame, tokens: DataFrame | None = None, mark_first: bool = False) -> DataFrame:
    """doc_key, field, term, tf, dl, batch_id: one posting per document, field and term.

    All tokens of a document are in one row, so the partial aggregate collapses repeated
    terms before the shuffle; the shuffle carries one row per posting. With ``mark_first`` the
    column ``first`` is true for one posting of each document and field, so that counting it
    counts documents.
    """
    tok = tokens if tokens is not None else tokenize_docs(docs)
    if "batch_id" not in tok.columns:
        tok = tok.withColumn("batch_id", F.lit(None).cast("string"))
    exploded = tok.select("doc_key", "field", "batch_id", F.size("tokens").cast("int").alias("dl"),
                          *([F.get("tokens", F.lit(0)).alias("_first")] if mark_first else []), F.explode("tokens").alias("term"))
    first = [F.any_value(F.col("term") == F.col("_first")).alias("first")] if mark_first else []
    return (exploded.groupBy("doc_key", "field", "term", "dl", "batch_id")
            .agg(F.count(F.lit(1)).cast("int").alias("tf"), *first)
            .select("doc_key", "field", "term", "tf", "dl", "batch_id", *["first"] * mark_first))


def field_stats(tokens: DataFrame) -> DataFrame:
    """field, n_docs, avgdl over documents with at least one token in the field."""
    return (tokens.where(F.size("tokens") > 0)
            .groupBy("field")
            .agg(F.count(F.lit(1)).alias("n_docs"),
                 (F.sum(F.size("tokens").cast("long")) / F.count(F.lit(1))).alias("avgdl")))


def field_stats_from_postings(postings: DataFrame) -> DataFrame:
    """field, n_docs, avgdl computed from stored postings (one dl per document and field)."""
    per_doc = postings.select("doc_key", "field", "dl").dropDuplicates(["doc_key", "field"])
    return per_doc.groupBy("field").agg(F.count(F.lit(1)).alias("n_docs"),
                                        (F.sum(F.col("dl").cast("long")) / F.count(F.lit(1))).alias("avgdl"))


def corpus_stats(postings: DataFrame, stats: DataFrame) -> DataFrame:
    """field, term, df, n_docs, avgdl: document frequency per term with its field's statistics.

    ``stats`` has one row per field (three rows), so broadcasting it is bounded.
    """
    df = postings.groupBy("field", "term").agg(F.count(F.lit(1)).alias("df"))
    return df.join(F.broadcast(stats), "field").select("field", "term", "df", "n_docs", "avgdl")


def count_index(docs: DataFrame) -> DataFrame:
    """n_docs: exact number of stored documents."""
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def preview_index(docs: DataFrame, n: int = 5) -> DataFrame:
    """The n documents with the smallest doc_key (a top-n, merged from per-partition top-n)."""
    return docs.orderBy("doc_key").limit(n)


def duplicate_recipes(docs: DataFrame) -> DataFrame:
    """id, n_docs, n_versions, first_doc_key for every id stored as two or more documents.

    Versions are compared exactly (null equals null, lists element by element). The
    distinct count is planned as a partial aggregate on (id, version) and then on id, so
    a hot id's documents never meet in one task.
    """
    version = F.struct("title", "ingredients", "instructions")
    agg = docs.groupBy("id").agg(F.count(F.lit(1)).alias("n_docs"),
                                 F.count_distinct(version).alias("n_versions"),
                                 F.min("doc_key").alias("first_doc_key"))
    return agg.where(F.col("n_docs") >= 2)


def dedupe_index(docs: DataFrame) -> DataFrame:
    """One document per group of identical (id, title, ingredients, instructions).

    Keeps the copy with the smallest doc_key, all its columns, and n_copies.
    """
    return (docs.groupBy(*RECIPE_FIELDS)
            .agg(F.min("doc_key").alias("doc_key"), F.min_by("batch_id", "doc_key").alias("batch_id"),
                 F.count(F.lit(1)).alias("n_copies"))
            .select("doc_key", *RECIPE_FIELDS, "batch_id", "n_copies"))


def normalize_ingredients(docs: DataFrame) -> DataFrame:
    """doc_key, items: the document's ingredient set as pantry matching compares it."""
    return docs.select("doc_key", normalize_items("ingredients").alias("items"))


def ingredient_counts(docs: DataFrame) -> DataFrame:
    """ingredient, n_docs: documents whose normalised ingredient set holds the item.

    Items are distinct per document, so a partial count per item is exact.
    """
    return (normalize_ingredients(docs).select(F.explode("items").alias("ingredient"))
            .groupBy("ingredient").agg(F.count(F.lit(1)).alias("n_docs")))


def index_batches(docs: DataFrame, postings: DataFrame) -> DataFrame:
    """batch_id, n_docs, n_ids, n_postings: what each ingest batch contributed to the index.

    Both counts are partial aggregates per batch; the join is between two tables of one
    row per batch id.
    """
    d = docs.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_docs"), F.count_distinct("id").alias("n_ids"))
    p = postings.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n_postings"))
    return (d.join(p, "batch_id", "left")
            .select("batch_id", "n_docs", "n_ids", F.coalesce("n_postings", F.lit(0)).alias("n_postings")))
