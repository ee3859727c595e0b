"""Vectors of an embeddings table as rows that Spark groups and tasks read as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(vector: Column) -> Column:
    """Neither null nor zero, and all components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.Array | pa.ChunkedArray, dtype: type = np.float64) -> np.ndarray:
    """A column of equally long lists as a matrix with a row per list."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def pivots(vectors: DataFrame, most: int, closest: float | None = None) -> np.ndarray:
    """Reference points: the square root of the number of rows, at most ``most``, as unit vectors.

    Rows of ``vectors`` (``id``, ``vector``) are taken by the hash of their id, so reruns agree.
    With ``closest``, a row whose cosine to a point taken before is larger is passed over, so a
    dense group gets one point and not its share; where that leaves too few, there are fewer.
    """
    wanted = min(most, max(1, int(vectors.count() ** 0.5)))
    drawn = wanted if closest is None else 4 * wanted
    found = vectors.orderBy(F.xxhash64("id"), "id").limit(drawn).select("vector").toArrow()["vector"]
    points = matrix(found) if len(found) else np.zeros((1, 1))
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-300)
    if closest is None:
        return points
    taken: list[int] = []
    free = np.ones(len(points), bool)
    while free.any() and len(taken) < wanted:
        taken.append(int(free.argmax()))
        free &= points @ points[taken[-1]] <= closest
        free[taken[-1]] = False
    return points[taken]


def nearest(points: np.ndarray, unit: np.ndarray, n: int) -> np.ndarray:
    """Numbers of the ``n`` reference points nearest to each row of ``unit``, nearest first."""
    return np.argsort(-(unit @ points.T), axis=1, kind="stable")[:, :n]
