"""Joins that broadcast a small side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows and bytes, written as text, that fit in every executor's memory.
BROADCAST_ROWS, BROADCAST_BYTES = 1_000_000, 64 << 20


def checked(side: DataFrame) -> DataFrame:
    """``side``, marked for broadcasting if it has at most BROADCAST_ROWS rows and
    BROADCAST_BYTES bytes.

    ``side`` should be a table or a staged result, since it is measured first.
    A larger side is left to a shuffled join.
    """
    if side.count() > BROADCAST_ROWS:
        return side
    size = side.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return F.broadcast(side) if size <= BROADCAST_BYTES else side
