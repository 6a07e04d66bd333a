"""Helpers for tables of embeddings: which vectors count, whole-number
components, and vectors as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_usable(vector: Column) -> Column:
    """Whether a vector is there and has finite components only."""
    finite = F.forall(vector, lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def whole_parts(vector: Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down to a whole number."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * F.lit(float(scale))))


def as_matrix(vectors: pa.Array, width: int = 0) -> np.ndarray:
    """One row for each vector; vectors shorter than the longest, or than
    ``width``, are filled up with zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False)
    width = int(lengths.max(initial=width))
    if len(values) == width * len(lengths):
        return values.reshape(len(lengths), width)
    filled = np.zeros((len(lengths), width), values.dtype)
    filled[np.arange(width) < lengths[:, None]] = values
    return filled
