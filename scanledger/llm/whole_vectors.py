"""Vectors of whole numbers of any size, and their exact inner products.

Components are doubles without a fraction.  Products are made by the fastest arithmetic that is
exact for the sizes at hand: doubles, 64-bit integers or Python's integers.  A product beyond 64 bits
becomes the nearest 64-bit number.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Doubles from here on have no fraction.
WHOLE = 2.0**53
MOST = (1 << 63) - 1


def scaled_down(x: Column, scale: int) -> Column:
    """``floor(scale * x)`` as a double; what would be infinite becomes the largest double."""
    scaled = F.greatest(F.least(scale * x.cast("double"), F.lit(sys.float_info.max)), F.lit(-sys.float_info.max))
    return F.when(F.abs(scaled) < WHOLE, F.floor(scaled).cast("double")).otherwise(scaled)


def is_finite(vector: Column) -> Column:
    """Whether a vector is there and no component is null, infinite or not a number."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False))), F.lit(False))


def whole_numbers(vectors: DataFrame, scale: int, *keep: str) -> DataFrame:
    """``vec_id``, ``vector`` (components ``floor(scale * x)``) and the columns to keep, for all finite vectors."""
    return vectors.where(is_finite(F.col("embedding"))).select(
        "vec_id", F.transform("embedding", lambda x: scaled_down(x, scale)).alias("vector"), *keep)


def _exactly(x: list[float], y: list[float]) -> int:
    return max(-MOST, min(MOST, sum(int(a) * int(b) for a, b in zip(x, y))))


def products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The inner product of each of ``rows`` with each of ``others``, as 64-bit integers."""
    out = np.empty((len(rows), len(others)), np.int64)
    own, size = np.abs(rows).max(initial=1), np.abs(others).max(axis=1, initial=1)
    room = max(1, rows.shape[1]) * own
    small, large = size < WHOLE / room, size >= 2.0**62 / room
    out[:, small] = rows @ others[small].T
    middle = np.flatnonzero(~small & ~large)
    if middle.size:
        out[:, middle] = rows.astype(np.int64) @ others[middle].astype(np.int64).T
    for j in np.flatnonzero(large).tolist():
        vector = others[j].tolist()
        out[:, j] = [_exactly(row, vector) for row in rows.tolist()]
    return out


def paired_products(rows: np.ndarray, others: np.ndarray) -> np.ndarray:
    """The inner product of each of ``rows`` with the vector at the same place in ``others``."""
    if np.abs(rows).max(initial=0) * np.abs(others).max(initial=0) * rows.shape[1] < WHOLE:
        return np.einsum("ij,ij->i", rows, others).astype(np.int64)
    return np.array([_exactly(x, y) for x, y in zip(rows.tolist(), others.tolist())], np.int64)


def greatest(scores: np.ndarray, among: np.ndarray, k: int) -> np.ndarray:
    """Those ``k`` of the positions ``among`` with the highest scores, highest first, ties in the given order."""
    if among.size > k:
        own = scores[among]
        among = among[own >= np.partition(own, among.size - k)[among.size - k]]
    return among[np.argsort(-scores[among], kind="stable")][:k]


def matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """The vectors of an Arrow column, all of one length, as rows."""
    return np.concatenate([np.zeros(0), *(x.flatten().to_numpy() for x in vectors.chunks)]).reshape(len(vectors), -1)
