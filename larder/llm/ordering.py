"""Positions of rows in a total order, without sorting them in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from larder.session import ensure_checkpoint_dir

IN_PARTITION = 33  # bits that monotonically_increasing_id gives to a row's place in its partition


def number_rows(rows: DataFrame, *order: Column | str, name: str = "row") -> DataFrame:
    """``rows`` with their position, from 0, in ``order`` as the long column ``name``.

    Range-partitioned and sorted slices are stored; only their sizes, one number a slice, are
    added up. Rows that are equal in ``order`` follow each other in any order.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    place = F.monotonically_increasing_id()
    sliced = rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, place).checkpoint()
    part = F.shiftright(name, IN_PARTITION)
    before, starts = 0, []
    for slice_no, n in sorted(sliced.groupBy(part.alias("part")).count().collect()):
        starts.append((slice_no, before))
        before += n
    offsets = F.broadcast(rows.sparkSession.createDataFrame(starts, "_slice long, _before long"))  # one row a slice
    within = F.col(name).bitwiseAND(F.lit((1 << IN_PARTITION) - 1))
    return sliced.join(offsets, part == F.col("_slice")).withColumn(name, F.col("_before") + within).drop("_slice", "_before")
