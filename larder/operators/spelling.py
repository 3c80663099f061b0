"""Repair of misspelt grocery items: the closest ingredient that the index knows.

Two texts within d edits share a piece: of d + 1 pieces that one text is cut into, at least one
stands unchanged in the other, moved by at most d places. Known ingredients are joined with
unknown items on such pieces, so only texts that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from larder.functions.text import strip_ws
from larder.operators.index import ingredient_counts
from larder.operators.joins import DEFAULT_MAX_BROADCAST_ROWS, fanout_join
from larder.session import ensure_checkpoint_dir

MAX_EDITS = 2


def allowed_edits(item: Column) -> Column:
    """Edits that a correction may take: none below 3 characters, 1 below 6, else 2."""
    return F.when(F.length(item) < 3, 0).when(F.length(item) < 6, 1).otherwise(MAX_EDITS)


def _piece_bounds() -> tuple[Column, Column]:
    """Start (from 0) and length of piece ``piece`` of ``edits + 1`` in a text of ``length`` characters."""
    start = F.floor(F.col("piece") * F.col("length") / (F.col("edits") + 1)).cast("int")
    end = F.floor((F.col("piece") + 1) * F.col("length") / (F.col("edits") + 1)).cast("int")
    return start, end - start


def _known_pieces(known: DataFrame) -> DataFrame:
    cut = known.select("ingredient", "n_docs", F.length("ingredient").alias("length"), F.explode(F.sequence(F.lit(1), F.lit(MAX_EDITS))).alias("edits"))
    start, size = _piece_bounds()
    return (cut.where(F.col("length") > F.col("edits")).withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("edits"))))
            .withColumn("part", F.substring("ingredient", start + 1, size)))


def _possible_pieces(unknown: DataFrame) -> DataFrame:
    """The pieces that a known ingredient may share with each item, for every length it may have."""
    edits = F.col("edits")
    places = (unknown.select("item", allowed_edits(F.col("item")).alias("edits")).where(edits > 0)
              .withColumn("length", F.explode(F.sequence(F.length("item") - edits, F.length("item") + edits)))
              .withColumn("piece", F.explode(F.sequence(F.lit(0), edits)))
              .withColumn("shift", F.explode(F.sequence(-edits, edits))))
    start, size = _piece_bounds()
    at = start + F.col("shift")
    inside = places.where((at >= 0) & (at + size <= F.length("item")))
    return inside.select("item", "edits", "length", "piece", F.substring("item", at + 1, size).alias("part")).distinct()


def closest_ingredients(unknown: DataFrame, known: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """item, correction: the ingredient of ``known`` (ingredient, n_docs) that takes the fewest edits.

    Ties go to the ingredient of more documents, then to the smaller text. Items of ``unknown``
    without an ingredient near enough are left out.
    """
    pairs = fanout_join(_known_pieces(known), _possible_pieces(unknown), ["edits", "length", "piece", "part"], salt_by="ingredient",
                        max_rows=max_broadcast_rows)
    near = pairs.withColumn("distance", F.levenshtein("item", "ingredient")).where(F.col("distance") <= F.col("edits"))
    best = F.min(F.struct("distance", -F.col("n_docs"), "ingredient"))
    return near.groupBy("item").agg(best.alias("best")).select("item", F.col("best.ingredient").alias("correction"))


def correct_groceries(requests: DataFrame, docs: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """request_id, groceries, n_corrected, n_unknown: each request's items, with unknown ones replaced where possible.

    Items are stripped and lower-cased; their order, repeats and nulls are kept. A null list stays null.
    """
    cleaned = requests.select("request_id", F.transform("groceries", lambda x: F.lower(strip_ws(x))).alias("items"))
    placed = cleaned.select("request_id", F.posexplode("items").alias("place", "item"))
    known = ingredient_counts(docs)
    unknown = (placed.where(F.col("item") != "").select("item").distinct()
               .join(known, F.col("item") == F.col("ingredient"), "left_anti"))
    ensure_checkpoint_dir(docs.sparkSession)
    fixes = unknown.join(closest_ingredients(unknown, known, max_broadcast_rows), "item", "left").withColumn("unknown", F.lit(True))
    fixed = fanout_join(placed, fixes.checkpoint(), ["item"], salt_by="request_id", how="left", max_rows=max_broadcast_rows)
    lists = fixed.groupBy("request_id").agg(
        F.array_sort(F.collect_list(F.struct("place", F.coalesce("correction", "item").alias("item")))).alias("fixed"),
        F.count("correction").alias("n_corrected"), F.count_if(F.col("unknown") & F.col("correction").isNull()).alias("n_unknown"))
    return cleaned.join(lists, "request_id", "left").select(
        "request_id", F.coalesce("fixed.item", "items").alias("groceries"),
        *[F.coalesce(n, F.lit(0)).cast("int").alias(n) for n in ("n_corrected", "n_unknown")])
