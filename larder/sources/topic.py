"""The recipe message topic: Kafka in deployment, or Parquet files with the same columns.

Both backends give rows (partition int, offset long, ts timestamp, key binary,
value binary). A Kafka read is bounded from the earliest to the latest offset and, like
every Spark Kafka read, never commits consumer offsets. A file-backed topic is a folder
of Parquet files, optionally narrowed to matching file names; an export may hold the
same message twice, which the operators account for.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, functions as F

from larder.schemas import TOPIC_SCHEMA

COLUMNS = [f.name for f in TOPIC_SCHEMA.fields]


def named_path(directory: str, glob: str | None) -> str:
    """The files, or folders of files, named ``glob`` in ``directory``; all of ``directory`` without it.

    It is a pattern even for a plain name, because a stream cannot have a single file as its path.
    """
    return f"{directory.rstrip('/')}/{{{glob}}}" if glob else directory


@dataclass(frozen=True)
class FileTopic:
    """A topic stored as Parquet files below ``directory`` (files, or folders of files, matching ``glob`` if given)."""

    directory: str
    glob: str | None = None

    def _read(self, reader):
        return reader.schema(TOPIC_SCHEMA).parquet(named_path(self.directory, self.glob)).select(*COLUMNS)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic; ``options`` are passed to the Kafka source and sink (kafka.* settings)."""

    bootstrap_servers: str
    topic: str
    options: dict = field(default_factory=dict)

    def _with_options(self, x):
        x = x.format("kafka").option("kafka.bootstrap.servers", self.bootstrap_servers)
        for k, v in self.options.items():
            x = x.option(k, v)
        return x


def scan_topic(spark: SparkSession, *sources) -> DataFrame:
    """Bounded read of one topic, earliest to latest offset; several sources are one topic."""
    frames = []
    for src in sources:
        if isinstance(src, KafkaTopic):
            df = (src._with_options(spark.read).option("subscribe", src.topic)
                  .option("startingOffsets", "earliest").option("endingOffsets", "latest").load()
                  .select("partition", "offset", F.col("timestamp").alias("ts"), "key", "value"))
        else:
            df = src._read(spark.read)
        frames.append(df)
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def stream_topic(spark: SparkSession, source, max_files_per_trigger: int | None = None,
                 max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read from the earliest offset."""
    if isinstance(source, KafkaTopic):
        reader = source._with_options(spark.readStream).option("subscribe", source.topic).option(
            "startingOffsets", "earliest")
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return reader.load().select("partition", "offset", F.col("timestamp").alias("ts"), "key", "value")
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return source._read(reader)


def publish_topic(messages: DataFrame, target, existing: DataFrame | None = None) -> None:
    """Append one keyless UTF-8 message per row of ``messages.value`` to the topic.

    For Kafka the broker assigns positions. For a file-backed topic, offsets are unique and
    follow the largest one in ``existing`` (the topic as read so far), with gaps, in partition 0.
    """
    value = F.col("value").cast("binary")
    if isinstance(target, KafkaTopic):
        target._with_options(messages.select(value.alias("value")).write).option("topic", target.topic).save()
        return
    top = existing.agg(F.max("offset")).first()[0] if existing is not None else None
    first = 0 if top is None else top + 1
    out = messages.select(F.lit(0).alias("partition"), (F.monotonically_increasing_id() + F.lit(first)).alias("offset"),
                          F.current_timestamp().alias("ts"), F.lit(None).cast("binary").alias("key"), value.alias("value"))
    out.write.mode("append").parquet(target.directory)
