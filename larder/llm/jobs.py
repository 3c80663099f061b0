"""Runnable jobs ``job(spark, data_dir)``: each applies one operator to a whole table and returns one row per item.

Where an operator returns texts, token ids or files, its job reduces them to digests, so that
two runs, or a run and an independent implementation, can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.llm import mixing, neighbours, packing, repeats, resampling, secrets, simhash, topk, toxicity, urls, warc
from larder.session import read_table, work_dir

TOXIC_FROM = 0.3
HOST_RULES = [urls.HostRule("allow", "com", "/"), urls.HostRule("block", "example.com", "/en/"),
              urls.HostRule("allow", "www.example.com", "/en/"), urls.HostRule("block", "net", "/es/"),
              urls.HostRule("block", "net", "/fr/")]


def is_held_out(doc_id) -> F.Column:
    """A fixed quarter of the documents, whose labels no model may see."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by fixed pattern, a digest of those spans, and all spans as text."""
    found = secrets.find_secrets(read_table(spark, data_dir, "documents"))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    fixed = F.filter("spans", lambda s: s["kind"] != "learned")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(fixed), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest doc_id of its near-duplicate group."""
    groups = simhash.near_duplicates(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in the training sequences, with a checksum of its token ids."""
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the labels of the held-out quarter."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.train_toxicity(docs, labels.where(~is_held_out("doc_id")))
    scored = docs.select("doc_id", is_held_out("doc_id").alias("held_out"),
                         toxicity.toxicity_score(F.col("text"), model, spark).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def judge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return urls.judge_urls(read_table(spark, data_dir, "pages"), HOST_RULES)


def search_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best inner products for every vector whose id is divisible by 100, among all others."""
    vectors = topk.usable_terms(read_table(spark, data_dir, "embeddings"))
    return topk.search_top_k(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every page to deduplicated WARC archives and describe the records read back from them."""
    path = work_dir(spark, "warc") + "/archives"
    warc.write_archives(read_table(spark, data_dir, "pages"), path)
    return warc.read_archives(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def group_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of near duplicates of every vector, and the smallest id of its group."""
    return neighbours.near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier text of 100 bytes or more, and a digest of what is left."""
    cut = repeats.remove_repeats(read_table(spark, data_dir, "documents"), length=100)
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, x: total + x["end"] - x["start"])
    return cut.select("doc_id", "n_bytes", n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                      F.sha2("kept", 256).alias("kept_sha256"))


def draw_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark texts, with every document's score."""
    return resampling.draw_like_target(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
