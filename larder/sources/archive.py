"""Archive of raw topic messages in the data lake, as JSON lines that keep every byte.

Topics drop old messages. The archive keeps all it has seen, whether or not ingest can use them, so
that they can be ingested again with other fields or rules. It only grows, by messages it lacks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.schemas import TOPIC_SCHEMA
from larder.sources.snapshots import path_exists

# Offsets in one folder. A run looks only into folders that can hold messages of the topic.
SLICE_OFFSETS = 10_000_000
# Keys and values are written as base64; times as microseconds, which the JSON writer would cut off.
LINES = "partition int, slice long, offset long, ts long, key binary, value binary"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], LINES)
    return spark.read.schema(LINES).json(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archived messages, with the columns of a topic."""
    return _lines(spark, path).withColumn("ts", F.timestamp_micros("ts")).select(*TOPIC_SCHEMA.fieldNames())


def archive_messages(topic: DataFrame, path: str) -> None:
    """Add the messages of ``topic`` that the archive at ``path`` lacks; rows that repeat a position count once."""
    spark = topic.sparkSession
    messages = topic.select("partition", F.floor(F.col("offset") / SLICE_OFFSETS).alias("slice"), "offset",
                            F.unix_micros("ts").alias("ts"), "key", "value")
    oldest = messages.agg(F.min("slice")).first()[0]
    if oldest is None:
        return
    known = _lines(spark, path).where(F.col("slice") >= oldest).select("partition", "slice", "offset")
    missing = messages.join(known, ["partition", "slice", "offset"], "left_anti").dropDuplicates(["partition", "slice", "offset"])
    missing.write.partitionBy("partition", "slice").mode("append").json(path)
