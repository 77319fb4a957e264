"""Embedding vectors as whole numbers, for results that no rounding can change."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256


def usable(vector: Column) -> Column:
    """Whether a vector and all its components are there and finite."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))


def whole_components(vector: Column) -> Column:
    """Each component x as floor(SCALE * x), a bigint."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))


def matrix(lists: pa.ListArray) -> np.ndarray:
    """One row of int64 per list; all lists must have one length."""
    flat = lists.flatten().to_numpy(zero_copy_only=False)
    if len(lists) and (lists.value_lengths().to_numpy(zero_copy_only=False) * len(lists) != len(flat)).any():
        raise ValueError("the vectors differ in length")
    return flat.reshape(len(lists), -1 if len(flat) else 0).astype(np.int64)


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact inner product of every row of ``a`` with every row of ``b``.

    Floating point is faster and exact while no sum can pass 2^53.
    """
    most = int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0)) * a.shape[1]
    if most >= 2**60:
        raise OverflowError("the vectors are too long for exact products")
    if most < 2**53:
        return (a.astype(float) @ b.astype(float).T).astype(np.int64)
    return a @ b.T
