"""Vectors as whole numbers, so that sums and squared distances are exact in any order."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete(vector: Column) -> Column:
    """True for a vector without null or non-finite components; a null vector isn't complete."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & F.coalesce(~bad, F.lit(False))


def whole_vectors(vectors: DataFrame, *keep: str, scale: int = 1024) -> DataFrame:
    """The columns ``keep`` and ``cells``, floor(scale * x) of each component of ``embedding``.

    Rows with an incomplete vector are left out.
    """
    values = F.col("embedding").cast("array<double>")
    return vectors.where(complete(F.col("embedding"))).select(
        *keep, F.transform(values, lambda x: F.floor(x * F.lit(float(scale)))).cast("array<bigint>").alias("cells"))


def matrix(column, width: int) -> np.ndarray:
    """The vectors of an Arrow column of lists, one per row.

    Raises ValueError for components so large that a squared distance could pass 64 bits.
    """
    cells = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(-1, width)
    most = int((2.0 ** 62 / max(width, 1)) ** 0.5 / 2)
    if cells.size and max(-int(cells.min()), int(cells.max())) > most:
        raise ValueError(f"components of {width}-part vectors must stay within {most} after scaling")
    return cells


def squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distance of every point (rows) to every centre (columns)."""
    found = np.empty((len(points), len(centres)), np.int64)
    for k, centre in enumerate(centres):
        apart = points - centre
        found[:, k] = np.einsum("ij,ij->i", apart, apart)
    return found


def floor_mean(total: np.ndarray, count: np.ndarray, before: np.ndarray) -> np.ndarray:
    """floor(total / count) by rows; rows without members stay as they were."""
    return np.where(count[:, None] > 0, total // np.maximum(count, 1)[:, None], before)
