"""Ingest jobs: read the topic, keep records with an id, write the lake and the index.

``ingest_batch`` is the unit of work shared by the scheduled batch run and every
micro-batch of the continuous stream: parse with the fixed schema, drop records
without an id, count, skip both sinks when nothing is left, then write the JSON lake
and the index (documents, then postings) under one batch id. Both sinks are tried;
if either failed the batch fails afterwards, so the scheduler or the stream retries
it, and because every write replaces its batch id, a retry is a clean replay.
"""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from larder.functions.jsonio import doc_key
from larder.operators import history, ingest as ig, search as sx
from larder.operators.layout import spread, target_partitions
from larder.schemas import RECIPE_SCHEMA, SERVING_SCHEMA
from larder.session import read_table, work_dir
from larder.sources.archive import archive_messages, read_archive
from larder.sources.index_store import IndexStore
from larder.sources.lake import has_lake_batch, read_lake, write_lake, write_lake_batch
from larder.sources.topic import FileTopic, scan_topic

log = logging.getLogger(__name__)

# Batch id under which the scheduled full-topic run stores its documents.
BATCH_ID = "airflow_batch_0"


def ingest_batch(topic: DataFrame, batch_id: str, lake_path: str, index: IndexStore, required=("id",),
                 parse=ig.parse_records) -> int:
    """Ingest one batch of topic rows, replacing what was stored under its id; returns the number of documents.

    Records have the layout of ``index.records``; see ``batch_documents`` for ``required`` and ``parse``.
    """
    spark = topic.sparkSession
    docs = ig.batch_documents(topic, batch_id, target_partitions(spark), index.records, required, parse).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        n = ig.count_batch(docs)
        log.info("batch %s: %d valid records", batch_id, n)
        errors = []
        try:
            if n or has_lake_batch(spark, lake_path, batch_id):
                write_lake_batch(docs, lake_path, batch_id, index.records.fieldNames())
        except Exception as e:
            log.error("batch %s: lake write failed: %s", batch_id, e)
            errors.append(e)
        try:
            if n:
                index.ensure(spark)
            index.write_batch(docs, batch_id, n)
        except Exception as e:
            log.error("batch %s: index write failed: %s", batch_id, e)
            errors.append(e)
        if errors:
            raise RuntimeError(f"batch {batch_id}: {len(errors)} sink(s) failed") from errors[0]
        return n
    finally:
        docs.unpersist()


def _topic_source(data_dir: str) -> FileTopic:
    return FileTopic(data_dir, "recipe_topic.parquet")


def _topic(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(scan_topic(spark, _topic_source(data_dir)))


def scan_topic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the topic once, earliest to latest, bytes unchanged."""
    return ig.unique_positions(_topic(spark, data_dir))


def decode_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message text per position, invalid UTF-8 replaced."""
    return ig.decode_topic(_topic(spark, data_dir))


def parse_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message parsed against the recipe schema, unfiltered."""
    return ig.parse_topic(_topic(spark, data_dir))


def count_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of messages with a valid id."""
    return ig.count_valid(_topic(spark, data_dir))


def audit_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of messages in the topic, read without committing any consumer position."""
    return ig.audit_topic(_topic(spark, data_dir))


def topic_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition, the messages whose producer clock was behind the message before, and by how much at most."""
    return ig.clock_skew(_topic(spark, data_dir))


def approx_distinct_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct recipe ids and exact number of valid messages."""
    return ig.approx_distinct_ids(_topic(spark, data_dir))


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages ingest drops, with the reason, written to a quarantine table and read back."""
    path = f"{work_dir(spark, 'quarantine')}/rejected_messages.parquet"
    ig.rejected_messages(_topic(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _ingest_topic(spark: SparkSession, data_dir: str, records: StructType = RECIPE_SCHEMA, required=("id",),
                  parse=ig.parse_records) -> DataFrame:
    work = work_dir(spark, "batch-ingest")
    index = IndexStore(f"{work}/index", records=records)
    ingest_batch(_topic(spark, data_dir), BATCH_ID, f"{work}/lake", index, required, parse)
    if not index.exists(spark):
        return spark.createDataFrame([], index.docs_schema())
    return index.docs(spark).where(F.col("batch_id") == BATCH_ID)


def batch_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The scheduled batch run over the whole topic; returns the documents it stored."""
    return _ingest_topic(spark, data_dir)


def ingest_mapped(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch run with ingredient objects turned into names, so that these recipes are found by ingredient."""
    return _ingest_topic(spark, data_dir, parse=ig.parse_mapped)


def ingest_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """The batch run for records of another layout: serving facts of recipes that have an id and a title."""
    return _ingest_topic(spark, data_dir, SERVING_SCHEMA, ("id", "title"))


def archive_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic's raw messages in the data lake; the archive read back."""
    path = f"{work_dir(spark, 'archive')}/messages"
    archive_messages(scan_topic(spark, _topic_source(data_dir)), path)
    return read_archive(spark, path)


def topic_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of the topic's messages by type of value, to choose a schema and notice when the source changes."""
    return ig.topic_fields(_topic(spark, data_dir))


def upsert_recipes(spark: SparkSession, data_dir: str) -> DataFrame:
    """An index with one document per recipe: the newest version among the stored documents and the topic."""
    index = IndexStore(f"{work_dir(spark, 'upsert')}/index")
    index.ensure(spark)
    newest = ig.newest_versions(read_table(spark, data_dir, "recipe_docs"), _topic(spark, data_dir), BATCH_ID)
    _write_index(newest, index)
    return index.docs(spark)


def _write_index(docs: DataFrame, index: IndexStore) -> None:
    docs = docs.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        index.write_all(docs)
    finally:
        docs.unpersist()


def rebuild_from_lake(spark: SparkSession, lake_path: str, index: IndexStore) -> None:
    """Make every line of the lake a document of ``index``, in place of all that it held.

    Keys number the lines by the part of the lake that a task reads and the place in it.
    """
    lines = spark.read.schema(StructType(index.docs_schema().fields[1:])).json(lake_path)
    line = F.monotonically_increasing_id()
    keyed = lines.select(doc_key(F.shiftright(line, 33), line.bitwiseAND(F.lit((1 << 33) - 1))).alias("doc_key"), "*")
    index.ensure(spark)
    _write_index(keyed, index)


def rebuild_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored documents to the lake, then a new index from the lake alone."""
    work = work_dir(spark, "rebuild")
    docs = read_table(spark, data_dir, "recipe_docs")
    index = IndexStore(f"{work}/index")
    if docs.isEmpty():
        index.ensure(spark)
    else:
        write_lake(docs, f"{work}/lake")
        rebuild_from_lake(spark, f"{work}/lake", index)
    return index.docs(spark)


def copy_index(spark: SparkSession, docs: DataFrame, index: IndexStore) -> None:
    """Make existing documents the whole index at ``index``."""
    index.ensure(spark)
    _write_index(spread(docs), index)


def _merged_index(spark: SparkSession, data_dir: str) -> IndexStore:
    """A new index: the stored documents with the topic in place of batch 'airflow_batch_0'."""
    work = work_dir(spark, "merge-index")
    index = IndexStore(f"{work}/index")
    copy_index(spark, read_table(spark, data_dir, "recipe_docs"), index)
    ingest_batch(_topic(spark, data_dir), BATCH_ID, f"{work}/lake", index)
    return index


def merge_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic as batch 'airflow_batch_0' into a copy of the stored index; the whole index after."""
    return _merged_index(spark, data_dir).docs(spark)


def reply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search requests that an index refreshed from the topic would answer differently than the index in use."""
    in_use = sx.SearchIndex.from_documents(read_table(spark, data_dir, "recipe_docs"))
    return sx.reply_changes(in_use, _merged_index(spark, data_dir).load(spark), read_table(spark, data_dir, "search_requests"))


def recipe_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each recipe that the topic has carried, with the time in which it was current."""
    return history.recipe_history(ig.timed_documents(_topic(spark, data_dir), BATCH_ID).dropDuplicates(["doc_key"]))


def setup_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the index at ``data_dir`` unless it exists; one row telling whether it was created."""
    created = IndexStore(data_dir).ensure(spark)
    return spark.createDataFrame([(created,)], "created boolean")


def write_lake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored documents to a JSON lake by batch id and read the lake back."""
    path = f"{work_dir(spark, 'lake')}/lake"
    docs = read_table(spark, data_dir, "recipe_docs")
    if not docs.isEmpty():
        write_lake(docs, path)
        return read_lake(spark, path)
    return spark.createDataFrame([], "batch_id string, line string")
