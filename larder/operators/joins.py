"""Join strategies for joins whose keys can be very hot.

Search terms ('salt', 'olive oil') and pantry items occur in a large share of all
documents and requests, so an equi-join on them puts the product of two large groups
into one task. Two ways out, chosen by a checked size:

* the small side has at most ``max_rows`` rows: broadcast it, stream the large side,
  no shuffle of the large side and no hot task;
* otherwise: salt. The large side gets a salt from a hash of a unique column, the small
  side is replicated once per salt value, and the join key includes the salt, so each
  hot key is split over ``salts`` tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000
DEFAULT_SALTS = 32


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; reads at most max_rows + 1 of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def salted_join(large: DataFrame, small: DataFrame, on: list[str], salt_by: str, how: str = "inner", salts: int = DEFAULT_SALTS) -> DataFrame:
    """Equi-join that splits each key of ``large`` over ``salts`` tasks by a hash of column ``salt_by``."""
    salted_large = large.withColumn("_salt", F.pmod(F.xxhash64(salt_by), F.lit(salts)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted_large.join(salted_small, on + ["_salt"], how).drop("_salt")


def fanout_join(large: DataFrame, small: DataFrame, on: list[str], salt_by: str,
                how: str = "inner", max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                salts: int = DEFAULT_SALTS) -> DataFrame:
    """Equi-join a large side with a smaller side whose keys may be hot.

    ``salt_by`` names a column of ``large`` with many distinct values (a document key);
    ``how`` is 'inner' or 'left' (left keeps every row of ``large``).
    """
    if has_at_most(small, max_rows):
        return large.join(F.broadcast(small), on, how)
    return salted_join(large, small, on, salt_by, how, salts)


def join_bounded(large: DataFrame, small: DataFrame, on, how: str = "inner",
                 max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """Join, broadcasting ``small`` when its size is checked to be within ``max_rows``.

    Beyond that bound the join is left to the planner (sort-merge, with AQE splitting
    skewed partitions and switching to broadcast when the shuffled side is small).
    """
    if has_at_most(small, max_rows):
        return large.join(F.broadcast(small), on, how)
    return large.join(small, on, how)


def join_counted(large: DataFrame, small: DataFrame, on: str, rows: str, parts: int = 1000) -> DataFrame:
    """Inner join with ``small``, which has one row per key and tells in column ``rows`` how many rows of ``large`` have it.

    Fewer than ``parts`` keys can each hold more than one in ``parts`` of all rows. These are
    broadcast, so a key with a third of all rows is joined where its rows are; only the others
    are shuffled. Both sides are read up to three times: pass stored ones.
    """
    total, most = small.agg(F.sum(rows), F.max(rows)).first()
    if total is None or most * parts <= total:
        return large.join(small.drop(rows), on)
    hot = F.broadcast(small.where(F.col(rows) * parts > total).drop(rows))
    rest = small.where(F.col(rows) * parts <= total).drop(rows)
    return large.join(hot, on).unionByName(large.join(hot, on, "left_anti").join(rest, on))
