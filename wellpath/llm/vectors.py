"""Embedding columns as whole numbers, and Arrow lists as matrices."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: str) -> Column:
    """True for vectors without NULL, NaN or infinite components; false for a NULL vector."""
    most = sys.float_info.max
    return F.coalesce(F.forall(vector, lambda c: F.coalesce(
        c.cast("double").between(-most, most), F.lit(False))), F.lit(False))


def scaled(vector: str, scale: int, offset: int = 0) -> Column:
    """Each component c as the whole number floor(scale * c) + offset."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + offset)


def matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Lists of equal length as a matrix with one row each."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    numbers = np.asarray(vectors.flatten())
    return numbers.reshape(len(vectors), len(numbers) // max(len(vectors), 1))
