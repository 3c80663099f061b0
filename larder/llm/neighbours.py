"""Near-duplicate vectors by cosine, found with a refined neighbour graph.

The graph starts from vectors that lie close together in the order of a random-projection
code. NN-descent refines it: a neighbour's neighbours are compared with each other, again and
again until the neighbour lists hardly improve. Lists that are full of links double their length.
An audit then compares one vector from each of many components with all others. Unless it finds
nearly all their links inside one component, the search goes on with new projections. In a crowd, a
vector can have more links than any list holds. Whatever is compared therefore also yields the few
pairs that connect all its linked vectors, and links are counted in the end within components, in
blocks and without storing pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import count as count_from

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from larder.llm.components import connected_components, spanning_links
from larder.llm.vectors import as_matrix, is_usable
from larder.session import ensure_checkpoint_dir

CODE_BITS = 48
WINDOW_ROWS = 1024
LIST_LENGTH, LONGEST_LIST = 16, 128
LEAST_GAIN = 0.001  # descent ends when the lists' cosines grow by less than this share
TABLES = 4
BLOCK_ROWS = 1024
# The audit compares so many vectors at a time until enough of them have links, and so many in all.
AUDIT_SAMPLE, AUDIT_LINKED, AUDIT_MOST = 4096, 200, 65_536
STRIP_ROWS = 128
PAIRS = "a long, b long, cosine double, joins boolean"


def _units(vectors: pd.Series) -> np.ndarray:
    matrix = as_matrix(vectors, np.float64)
    matrix /= np.abs(matrix).max(1, keepdims=True)  # keeps very large and very small components apart from overflow
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def compare_all(ids: np.ndarray, units: np.ndarray, least: float, threshold: float, length: int = LIST_LENGTH) -> pd.DataFrame:
    """Pairs (a, b, cosine, joins) among a few vectors.

    Those without ``joins`` are each vector's best others with a cosine of ``least`` or more,
    up to ``length``. Those with it connect the same vectors as all links by ``threshold`` do.
    """
    cosine = units @ units.T
    np.fill_diagonal(cosine, -2)
    if cosine.shape[1] > length:
        best = np.argpartition(-cosine, length - 1, axis=1)[:, :length]
        value = np.take_along_axis(cosine, best, 1)
    else:
        best, value = np.broadcast_to(np.arange(len(ids)), cosine.shape), cosine
    row, place = np.nonzero(value >= least)
    strips = ((start, np.nonzero(cosine[start:start + STRIP_ROWS] >= threshold)) for start in range(0, len(ids), STRIP_ROWS))
    linked, top = spanning_links(len(ids), ((start + left, right) for start, (left, right) in strips))
    a, b = np.concatenate([row, linked]), np.concatenate([best[row, place], top])
    return pd.DataFrame({"a": ids[a], "b": ids[b], "cosine": cosine[a, b], "joins": np.arange(len(a)) >= len(row)})


def projected_links(vectors: DataFrame, seed: int, least: float, threshold: float) -> DataFrame:
    """Close pairs among vectors that are neighbours in the order of a random-projection code.

    Sorted rows are compared in overlapping windows, so a crowded region costs a task no more
    memory than any other.
    """
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = _units(batch["vector"].to_pandas())
            planes = np.random.default_rng(seed).standard_normal((units.shape[1], CODE_BITS))
            codes = (units @ planes > 0) @ (1 << np.arange(CODE_BITS, dtype=np.int64))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(codes), batch["vector"]], ["id", "code", "vector"])

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = None
        for batch in batches:
            rows = batch if kept is None else pd.concat([kept, batch], ignore_index=True)
            ids, units = rows["id"].to_numpy(), _units(rows["vector"])
            for start in range(0, max(1, len(rows) - WINDOW_ROWS), WINDOW_ROWS):
                part = slice(start, start + 2 * WINDOW_ROWS)
                yield compare_all(ids[part], units[part], least, threshold)
            kept = rows.iloc[-WINDOW_ROWS:]

    coded = vectors.select("id", "vector").mapInArrow(code, "id long, code long, vector array<double>")
    return coded.repartitionByRange("code", "id").sortWithinPartitions("code", "id").select("id", "vector").mapInPandas(compare, PAIRS)


def shorten(links: DataFrame, threshold: float, length: int = LIST_LENGTH) -> DataFrame:
    """The best neighbours b of each a: ``LIST_LENGTH`` of any kind, and links by ``threshold`` up to ``length``."""
    best = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("cosine"), "b"))
    place = F.col("place")
    return links.groupBy("a", "b").agg(F.max("cosine").alias("cosine")).withColumn("place", best).where(
        (place <= LIST_LENGTH) | (F.col("cosine") >= threshold) & (place <= length)).drop("place")


def is_saturated(lists: DataFrame, threshold: float, length: int) -> bool:
    """Whether any vector has ``length`` neighbours that are all links, so that there may be more."""
    return not lists.where(F.col("cosine") >= threshold).groupBy("a").count().where(F.col("count") >= length).isEmpty()


def descend(lists: DataFrame, vectors: DataFrame, least: float, threshold: float, length: int = LIST_LENGTH) -> DataFrame:
    """One step of NN-descent: close pairs among the neighbours of each vector."""
    near = lists.join(vectors.select("id", "vector"), F.col("b") == F.col("id")).select("a", "id", "vector")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        return compare_all(rows["id"].to_numpy(), _units(rows["vector"]), least, threshold, length)

    # A vector with one neighbour has no pair to offer.
    several = lists.groupBy("a").count().where("count > 1").select("a")
    return near.join(several, "a").groupBy("a").applyInPandas(compare, PAIRS)


def tables_needed(rows: int, threshold: float, recall: float) -> int:
    """Projections by which a pair with a cosine of ``threshold`` shares a window with a chance of ``recall``, 4 at least.

    The rows of a window agree in about the first log2(rows / WINDOW_ROWS) bits of their codes.
    """
    same_bit = 1 - math.acos(min(max(threshold, 0.0), 1.0)) / math.pi
    meet = min(same_bit ** math.log2(max(rows / WINDOW_ROWS, 1)), 0.999)
    return max(TABLES, math.ceil(math.log(1 - min(recall, 0.999)) / math.log1p(-meet)))


def audit_links(vectors: DataFrame, roots: DataFrame, threshold: float, seed: int) -> tuple[float | None, DataFrame]:
    """Mean share of a vector's links that lie within its component, and the (a, b) of components that links join.

    Takes one vector from a component, so large ones do not outweigh the others, and compares it
    with all: ``AUDIT_SAMPLE`` at a time until ``AUDIT_LINKED`` of them have links or one of every
    component is compared. The share is None if ``AUDIT_MOST`` were compared and too few have links.
    """
    placed = vectors.join(roots, F.col("id") == F.col("node"), "left").select("id", "vector", F.coalesce("root", "id").alias("root")).checkpoint()
    drawn = F.xxhash64(F.lit(seed), "id")
    picks = placed.groupBy("root").agg(F.min(F.struct(drawn.alias("drawn"), "id")).alias("pick")).select("root", "pick.id").checkpoint()
    components = picks.count()
    parts = max(1, -(-components // AUDIT_SAMPLE))
    links = vectors.sparkSession.createDataFrame([], "a long, b long, n long")
    for part in range(parts):
        chosen = picks.where(F.pmod(F.xxhash64(F.lit(seed), "root"), F.lit(parts)) == part)
        sample = placed.select("id", "vector").join(F.broadcast(chosen), "id").toPandas()
        links = links.unionByName(_links_of(sample, placed, threshold).checkpoint())
        inside = F.sum(F.when(F.col("a") == F.col("b"), F.col("n")).otherwise(0)) / F.sum("n")
        linked, reached = links.groupBy("a").agg(inside.alias("inside")).agg(F.count("*"), F.avg("inside")).first()
        enough, whole = linked >= AUDIT_LINKED, part + 1 == parts
        if enough or (part + 1) * AUDIT_SAMPLE >= AUDIT_MOST:
            break
    if whole and reached is None:
        reached = 1.0  # all were compared, and none has a link
    return reached if enough or whole else None, links.where("a <> b").select("a", "b")


def _links_of(sample: pd.DataFrame, placed: DataFrame, threshold: float) -> DataFrame:
    """(a, b, n): the sampled vector of component a links with n vectors of component b."""
    if not len(sample):
        return placed.sparkSession.createDataFrame([], "a long, b long, n long")
    own, own_ids, own_roots = _units(sample["vector"]), sample["id"].to_numpy(), sample["root"].to_numpy()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), STRIP_ROWS):
                rows = batch.iloc[start:start + STRIP_ROWS]
                linked = (_units(rows["vector"]) @ own.T >= threshold) & (rows["id"].to_numpy()[:, None] != own_ids)
                other, mine = np.nonzero(linked)
                found = pd.DataFrame({"a": own_roots[mine], "b": rows["root"].to_numpy()[other]})
                yield found.groupby(["a", "b"]).size().reset_index(name="n")

    return placed.mapInPandas(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def count_links(vectors: DataFrame, roots: DataFrame, threshold: float) -> DataFrame:
    """(id, n_links) of the vectors in ``roots``: how many rows link with each, compared within components in blocks."""
    members = vectors.join(roots, F.col("id") == F.col("node")).select("id", "vector", "weight", "root")
    blocks = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK_ROWS).alias("blocks"))
    here = members.join(blocks, "root").withColumn("here", F.pmod(F.xxhash64("id"), F.col("blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    pairs = here.withColumn("other", other).select("root", "id", "vector", "weight", "here", F.least("here", "other").alias("low"),
                                                   F.greatest("here", "other").alias("high"))

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        units, weight = _units(rows["vector"]), rows["weight"].to_numpy()
        first = rows["here"].to_numpy() == rows["low"].iloc[0]
        if rows["low"].iloc[0] == rows["high"].iloc[0]:
            linked = units @ units.T >= threshold
            np.fill_diagonal(linked, False)
            return pd.DataFrame({"id": rows["id"], "n": linked @ weight})
        linked = units[first] @ units[~first].T >= threshold
        return pd.concat([pd.DataFrame({"id": rows["id"][first], "n": linked @ weight[~first]}),
                          pd.DataFrame({"id": rows["id"][~first], "n": linked.T @ weight[first]})])

    # Without its own shuffle this would inherit the join's, which puts a whole component into one task.
    dealt = pairs.repartition("root", "low", "high")
    return dealt.groupBy("root", "low", "high").applyInPandas(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.9, recall: float = 0.98) -> DataFrame:
    """Links and group of each of ``embeddings`` (vec_id long, embedding) by a cosine of ``threshold`` or more.

    Returns ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (smallest
    vec_id reachable by links, itself included) and ``kept`` (it is that one). Equal vectors
    are compared once. Vectors that are null, zero, empty or hold null or non-finite values
    link with nothing; of vectors of different length the longest count, filled with zeros.
    Rounds end when the audit reaches ``recall``, or after two rounds in which links are so rare
    that it could not measure any.
    """
    spark = embeddings.sparkSession
    ensure_checkpoint_dir(spark)
    usable = is_usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0) & F.col("vec_id").isNotNull()
    marked = embeddings.select("vec_id", F.when(usable, F.transform("embedding", lambda x: x.cast("double") + 0.0)).alias("vector"))
    width = marked.agg(F.max(F.size("vector"))).first()[0] or 0
    marked = marked.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0.0), width - F.size("vector")))).checkpoint()
    vectors = (marked.where("vector is not null").groupBy("vector").agg(F.min("vec_id").alias("id"), F.count("*").alias("weight"))
               .select("id", "vector", "weight").checkpoint())
    slack = threshold - 0.1  # pairs just below the threshold lead to others above it
    lists, joined = spark.createDataFrame([], "a long, b long, cosine double"), spark.createDataFrame([], "a long, b long")
    tables, length = tables_needed(vectors.count(), threshold, recall), LIST_LENGTH
    for turn in count_from():
        total = 0.0
        for step in count_from():
            found = (projected_links(vectors, turn * tables + step, slack, threshold) if step < tables
                     else descend(lists, vectors, slack, threshold, length)).checkpoint()
            lists = shorten(lists.unionByName(found.where("not joins").drop("joins")), threshold, length).checkpoint()
            joined = joined.unionByName(found.where("joins").select("a", "b"))
            if step + 1 < tables:
                continue
            before, total = total, lists.agg(F.sum("cosine")).first()[0] or 0.0
            if length < LONGEST_LIST and is_saturated(lists, threshold, length):
                length *= 2
            elif total - before <= LEAST_GAIN * total:
                break
        roots = connected_components(joined).checkpoint()
        reached, missed = audit_links(vectors, roots, threshold, turn)
        if reached is None or reached < 1:
            joined = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(missed)
            roots = connected_components(joined).checkpoint()
        if turn > 0 if reached is None else reached >= recall:
            break
    counted = count_links(vectors, roots, threshold)
    classes = vectors.join(roots, F.col("id") == F.col("node"), "left").join(counted, "id", "left").select(
        "vector", F.coalesce("root", "id").alias("component_id"), (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"))
    joined = marked.where("vector is not null").join(classes, "vector").select("vec_id", "n_links", "component_id")
    alone = marked.where("vector is null").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return joined.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
