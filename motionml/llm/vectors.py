"""Embedding vectors as whole numbers, and their exact Walsh-Hadamard transform."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Scaled components stay below this, so that no sum of squares leaves 64 bits.
LARGEST = 2**24


def usable(embedding: Column, scale: int) -> Column:
    """Whether a vector exists and all its components are numbers that can be scaled.

    False for a null vector and for null, infinite or undefined components; also for
    those of ``LARGEST / scale`` and more, whose products a long can't hold.
    """
    return F.coalesce(F.forall(embedding, lambda x: F.coalesce(
        F.abs(x.cast("double")) < LARGEST / scale, F.lit(False))), F.lit(False))


def whole(embedding: Column, scale: int) -> Column:
    """Each component as the integer ``floor(scale * x)``."""
    return F.transform(embedding, lambda x: F.floor(x.cast("double") * scale).cast("int"))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column's values as rows of ``size``; shorter lists end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    values = np.zeros((len(column), size), np.int64)
    values[np.arange(size) < lengths[:, None]] = column.flatten().to_numpy()
    return values


def lists(values: np.ndarray) -> pa.Array:
    """The opposite of ``matrix``: each row as a list."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.reshape(-1)))


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Walsh-Hadamard transform of each row, whose length is a power of two.

    Applied twice, it multiplies a row by its length; distances grow by the root of that.
    """
    count, size = rows.shape
    width = 1
    while width < size:
        pairs = rows.reshape(count, -1, 2, width)
        left, right = pairs[:, :, 0], pairs[:, :, 1]
        rows = np.stack([left + right, left - right], axis=2).reshape(count, size)
        width *= 2
    return rows


def coarse_to_fine(size: int) -> np.ndarray:
    """The transform's places by how often their pattern changes its sign."""
    return np.argsort((np.diff(hadamard(np.eye(size, dtype=np.int64)), axis=1) != 0).sum(axis=1))
