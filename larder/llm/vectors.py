"""Checks and conversions shared by operators on vector columns."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, functions as F


def is_usable(vector: Column) -> Column:
    """False for a null vector and for one that holds null, NaN or infinity."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def as_matrix(vectors: pd.Series, dtype, width: int = 0) -> np.ndarray:
    """One row per vector; shorter vectors are filled with zeros up to ``width`` or the longest."""
    lengths = {len(v) for v in vectors} | {width}
    if len(lengths - {0}) <= 1 and len({len(v) for v in vectors}) <= 1 and len(vectors) and len(vectors.iloc[0]) == max(lengths):
        return np.stack(vectors.to_numpy()).astype(dtype, copy=False)
    matrix = np.zeros((len(vectors), max(lengths)), dtype)
    for row, vector in zip(matrix, vectors):
        row[:len(vector)] = vector
    return matrix
