"""Partition layout helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame


def target_partitions(spark) -> int:
    """Tasks for CPU-heavy stages: the larger of shuffle partitions and total cores."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)


def spread(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Spread rows over at least ``partitions`` tasks before CPU-heavy per-row work.

    A scan of a few large files can yield fewer partitions than there are cores (a
    Parquet row group is never split); then rows are dealt round-robin. A scan that
    already has enough partitions, as any large input does, is left as it is.
    """
    n = partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n:
        return df
    return df.repartition(n)
