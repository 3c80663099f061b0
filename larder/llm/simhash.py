"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Equal fingerprints are collapsed first, so large groups of copies cost one row. The distinct
ones are cut into ranges of Gray rank. Ranges are the top level of a hierarchical index: two
of them meet only if the bits that all members of each share leave room for a link. Such a
pair is compared in one task through the levels below (``larder.llm.gray_index``), which drop
whole groups too; a task returns only links that span what it found, never all pairs of a group.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from larder.llm.components import connected_components, spanning_links
from larder.llm.gray_index import GrayIndex, gray_rank
from larder.operators.joins import join_counted
from larder.operators.layout import spread
from larder.session import ensure_checkpoint_dir

RANGE_ROWS = 1 << 20
SEED = 42


def fingerprint_text(text: str | None, shingle_words: int = 4) -> int:
    """Signed 64-bit SimHash of a text's word shingles.

    Words are runs of characters other than ASCII white space, A-Z lower-cased. A bit is set
    if it is set in over half the XXH64 hashes of the shingles, repeats included. A text with
    fewer words is one shingle; one without words has fingerprint 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    width = min(shingle_words, len(words))
    spans = zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist())
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in spans), "<u8", len(words) - width + 1)
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):  # bounds memory for very long texts
        part = hashes[start:start + (1 << 16)]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of a text column as a long; see ``fingerprint_text``."""
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(text, shingle_words) for text in texts], dtype="int64")

    fingerprints.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(fingerprints, "long")(text)


def near_ranges(placed: DataFrame, max_bits: int) -> DataFrame:
    """(here, others): for each range of ``placed`` (code, here) those that may hold a code within ``max_bits`` bits.

    The driver sees one row per range, of which there is about one per million fingerprints.
    """
    shared = placed.groupBy("here").agg(F.bit_and("code").alias("ones"), F.bit_and(F.bitwise_not("code")).alias("zeros")).toPandas()
    here, ones, zeros = (shared[c].to_numpy() for c in shared.columns)
    fixed = ones | zeros
    near = [here[np.bitwise_count(((ones ^ value) & fixed & mask).view(np.uint64)) <= max_bits].tolist() for value, mask in zip(ones, fixed)]
    return placed.sparkSession.createDataFrame(list(zip(here.tolist(), near)), "_here int, others array<int>")


def link_fingerprints(codes: DataFrame, max_bits: int = 4, range_rows: int = RANGE_ROWS) -> DataFrame:
    """Links (a, b) between distinct fingerprints ``codes`` (code long) that connect all within ``max_bits`` bits.

    Two codes are connected by the links exactly if a chain of codes, each at most
    ``max_bits`` bits from the next, leads from one to the other.
    """
    spark = codes.sparkSession
    rank = F.col("code")
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
    ranked = codes.select("code", rank.alias("rank"))
    # Enough pairs of ranges to occupy every core, and ranges that fit a task's memory.
    ranges = max(math.ceil(math.sqrt(2 * spark.sparkContext.defaultParallelism)), math.ceil(codes.count() / range_rows))
    cuts = ranked.agg(F.percentile_approx("rank", [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    here = F.size(F.filter(F.array(*map(F.lit, sorted(set(cuts or [])))), lambda cut: cut < F.col("rank"))) if cuts else F.lit(0)
    placed = ranked.select("code", here.alias("here"))
    near = F.broadcast(near_ranges(placed, max_bits))  # one row per range
    paired = (placed.join(near, F.col("here") == F.col("_here")).select("code", "here", F.explode("others").alias("other"))
              .select("code", "here", F.least("here", "other").alias("low"), F.greatest("here", "other").alias("high")))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        own = rows["here"].to_numpy() == rows["low"].iloc[0]
        sides = [rows["code"].to_numpy()[side].view(np.uint64) for side in (own, ~own)]
        first, second = (side[np.argsort(gray_rank(side), kind="stable")] for side in sides)
        if rows["low"].iloc[0] == rows["high"].iloc[0]:
            found, every = GrayIndex(first).search(first, max_bits), first
        else:
            every = np.concatenate([first, second])
            found = ((a, b + len(first)) for a, b in GrayIndex(second).search(first, max_bits))
        a, b = spanning_links(len(every), found)
        return pd.DataFrame({"a": every[a].view(np.int64), "b": every[b].view(np.int64)})

    return paired.groupBy("low", "high").applyInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and group of each of ``docs`` (doc_id, text).

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``: the smallest doc_id
    reachable over links between fingerprints at most ``max_bits`` bits apart, itself
    included. Null texts count as empty, and texts without words link with each other like
    any equal ones. Null ids give no group its name; a group of only null ids has none.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    marked = spread(docs.select("doc_id", "text")).select("doc_id", simhash(F.col("text"), shingle_words).alias("code")).checkpoint()
    classes = marked.groupBy("code").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("docs")).checkpoint()
    roots = connected_components(link_fingerprints(classes.select("code"), max_bits))
    # Only fingerprints with a neighbour have a name to look up.
    linked = classes.join(roots, F.col("code") == F.col("node")).select("code", "first_id", "root").checkpoint()
    groups = linked.groupBy("root").agg(F.min("first_id").alias("component_id"), F.count("*").alias("codes")).checkpoint()
    renamed = join_counted(linked, groups, "root", "codes").select("code", "component_id")
    named = classes.join(renamed, "code", "left").select(
        "code", F.coalesce("component_id", "first_id").alias("component_id"), "docs").checkpoint()
    return join_counted(marked, named, "code", "docs").select("doc_id", F.col("code").alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: that with the smallest doc_id.

    Rows that repeat a kept doc_id are reduced to one. Rows with a null doc_id have no
    identity to keep or drop them by and stay.
    """
    groups = near_duplicates(docs, shingle_words, max_bits)
    kept = groups.where("doc_id = component_id").groupBy("doc_id").count().checkpoint()
    own = [F.col(f"`{c}`") for c in docs.columns]
    single = docs.join(kept.where("count = 1").select("doc_id"), "doc_id", "left_semi").select(*own)
    unnamed = docs.where(F.col("doc_id").isNull())
    repeated = kept.where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return single.unionByName(unnamed)
    once = docs.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*own)
    return single.unionByName(once).unionByName(unnamed)
