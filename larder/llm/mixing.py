"""Mixing sources to target token counts with hash thresholds.

Every document gets a fixed hash. A source's target is met by taking all its documents a
whole number of times and, once more, those whose hash lies below a threshold. Thresholds
come from histograms of words by source and hash bucket; only the bucket on the boundary is
histogrammed again, more finely. Nothing is sorted, and a larger budget always takes a
superset of what a smaller one takes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from larder.operators.joins import has_at_most
from larder.session import ensure_checkpoint_dir

BUCKET_BITS = 12
LEVELS = 3
HASH_BITS = BUCKET_BITS * LEVELS


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def place_hash(doc_id: Column, text: Column) -> Column:
    """The document's place between 0 and 2^36, the same in every run."""
    return F.shiftrightunsigned(F.xxhash64(doc_id, text), 64 - HASH_BITS)


def size_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size, place) of each document, read from the texts once."""
    ensure_checkpoint_dir(docs.sparkSession)
    return docs.select("doc_id", "source", count_words(F.col("text")).alias("size"),
                       place_hash(F.col("doc_id"), F.col("text")).alias("place")).checkpoint()


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                   most_repeats: int = 2) -> DataFrame:
    """Words wanted from each source: (source, source_size, target).

    Sources in code-point order, null last, weigh ``weights``, repeating. Together they get
    ``share`` of all words; no target exceeds ``most_repeats`` times its source, and what a
    source cannot take goes to the others by weight. There is one row per source, so its
    windows are small.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weighed = (totals.withColumn("rank", rank)
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)),
                                                  (F.pmod(F.col("rank") - 1, F.lit(len(weights))) + 1).cast("int")))
               .withColumn("limit", F.lit(float(most_repeats)) * F.col("source_size")))
    # A source is full when the level that fills it needs no more than the budget.
    fuller = Window.orderBy(F.col("limit") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, -1)
    levels = weighed.select(
        "*", (F.lit(share) * F.sum("source_size").over(everything)).alias("budget"),
        F.coalesce(F.sum("limit").over(fuller), F.lit(0.0)).alias("full_limit"),
        (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fuller), F.lit(0))).alias("open_weight"))
    full = F.col("full_limit") + F.col("limit") / F.col("weight") * F.col("open_weight") <= F.col("budget")
    split = levels.withColumn("full", full)
    spare = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("limit"))).over(everything), F.lit(0.0))
    weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    return split.select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(
        F.least("limit", spare * F.col("weight") / weight)).alias("target"))


def mixing_thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: how often all its documents are taken (``whole``), and below which place once more (``cut``)."""
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0)
    cuts = targets.select("*", F.floor(wanted).alias("whole"), F.lit(0).cast("long").alias("cut"))
    cuts = cuts.withColumn("left", F.col("target") - F.col("whole") * F.col("source_size")).checkpoint()
    join = F.broadcast if has_at_most(cuts, 100_000) else (lambda df: df)  # one row per source
    for level in range(1, LEVELS + 1):
        width = HASH_BITS - level * BUCKET_BITS
        bounds = cuts.select(F.col("source").alias("_source"), F.shiftright("cut", width + BUCKET_BITS).alias("_bucket"))
        inside = sizes.join(join(bounds), F.col("source").eqNullSafe(F.col("_source"))
                            & (F.shiftright("place", width + BUCKET_BITS) == F.col("_bucket")) if level > 1
                            else F.col("source").eqNullSafe(F.col("_source")))
        histogram = inside.groupBy(F.col("source").alias("_source"), F.shiftright("place", width).alias("bucket")).agg(
            F.sum("size").alias("words"))
        # At most 2^12 buckets for each source.
        upto = F.sum("words").over(Window.partitionBy("_source").orderBy("bucket"))
        near = histogram.withColumn("upto", upto).join(join(cuts), F.col("source").eqNullSafe(F.col("_source")))
        # The last level has no finer one: the boundary bucket is taken if that brings the source nearer its target.
        fits = F.col("upto") - (F.col("words") / 2 if level == LEVELS else F.lit(0)) <= F.col("left")
        found = near.groupBy("_source").agg(
            F.coalesce(F.min(F.when(~fits, F.col("bucket"))), F.max("bucket") + 1).alias("_at"),
            F.coalesce(F.max(F.when(fits, F.col("upto"))), F.lit(0)).alias("_taken"))
        cuts = cuts.join(join(found), F.col("source").eqNullSafe(F.col("_source")), "left").select(
            "source", "source_size", "target", "whole",
            F.coalesce(F.shiftleft("_at", width), F.col("cut")).alias("cut"),
            (F.col("left") - F.coalesce("_taken", F.lit(0))).alias("left")).checkpoint()
    return cuts.drop("left")


def times_taken(whole: str = "whole", cut: str = "cut", place: Column | None = None) -> Column:
    return F.col(whole) + F.when((place if place is not None else F.col("place")) < F.col(cut), 1).otherwise(0)


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
                most_repeats: int = 2) -> DataFrame:
    """How many words the mix takes of each of ``docs`` (doc_id, text, source).

    Returns ``doc_id``, ``size`` (words), ``source``, ``source_size``, ``target`` (words wanted
    of the source), ``copies`` (0 to ``most_repeats``) and ``taken`` (words taken, repeats
    counted). Documents of a null source form a source of their own; empty and null texts have
    size 0; equal rows share their place and are taken alike. Other columns are ignored.
    """
    sizes = size_documents(docs)
    cuts = mixing_thresholds(sizes, source_targets(sizes, weights, share, most_repeats))
    joined = _with_cuts(sizes, cuts)
    return joined.select("doc_id", "size", "source", "source_size", "target", times_taken().alias("copies"),
                         (times_taken() * F.col("size")).alias("taken"))


def _with_cuts(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    cuts = cuts.withColumnRenamed("source", "_source")
    small = F.broadcast(cuts) if has_at_most(cuts, 100_000) else cuts
    return rows.join(small, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def take_mix(docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5,
             most_repeats: int = 2) -> DataFrame:
    """The mixed corpus: each of ``docs`` as often as the mix takes it, with the columns of ``docs``."""
    sizes = size_documents(docs)
    cuts = mixing_thresholds(sizes, source_targets(sizes, weights, share, most_repeats))
    cuts = cuts.select(F.col("source").alias("_source"), F.struct("whole", "cut").alias("_cut"))
    small = F.broadcast(cuts) if has_at_most(cuts, 100_000) else cuts
    copies = F.col("_cut.whole") + F.when(place_hash(F.col("doc_id"), F.col("text")) < F.col("_cut.cut"), 1).otherwise(0)
    repeated = docs.join(small, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), copies.cast("int"))))
    return repeated.select(*[F.col(f"`{c}`") for c in docs.columns])
