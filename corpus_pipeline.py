"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; ``run`` stores what one
stage keeps as Parquet and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.llm import mixing, packing, secrets, simhash, toxicity
from larder.llm.jobs import TOXIC_FROM, is_held_out
from larder.session import read_table, work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts."""
    labels = read_table(spark, data_dir, "labels").where(~is_held_out("doc_id"))
    model = toxicity.train_toxicity(docs, labels)
    return docs.where(toxicity.toxicity_score(F.col("text"), model, spark) < TOXIC_FROM)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced."""
    return secrets.redact_secrets(docs)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as their source's target asks for."""
    return mixing.take_mix(docs)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of tokenised documents, placed in training sequences."""
    return packing.pack_documents(docs)


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_copies), ("secrets", redact), ("mixing", mix), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``data_dir``; the packed sequences."""
    docs, folder = read_table(spark, data_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
