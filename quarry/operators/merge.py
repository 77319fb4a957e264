"""Keyed merges: the last record per key and the full outer merge of two sides.

"Last" means the greatest order column (``line_id`` for raw line tables).
``max_by`` is an ordinary aggregate, so it is computed partially on each
partition before the shuffle and a repeated key never gathers its rows in one
place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def last_per_key(df: DataFrame, keys: Sequence[str], values: Sequence[str],
                 order: str = "line_id", keep_order: bool = False) -> DataFrame:
    """One row per key: the ``values`` of the row with the greatest ``order``."""
    packed = list(values) + ([order] if keep_order else [])
    last = F.max_by(F.struct(*packed), F.col(order)).alias("_last")
    return df.groupBy(*keys).agg(last).select(*keys, "_last.*")


def full_outer_merge(left: DataFrame, right: DataFrame, key: str,
                     left_flag: str, right_flag: str) -> DataFrame:
    """Full outer equi-join on ``key`` of two sides that are unique on it.

    Each key present on either side yields one row; the flags tell which sides
    exist. Both inputs are usually aggregates on ``key``, so the sort-merge join
    reuses their hash partitioning and adds no shuffle.
    """
    left = left.withColumn(left_flag, F.lit(True))
    right = right.withColumn(right_flag, F.lit(True))
    joined = left.join(right, key, "full")
    return (joined.withColumn(left_flag, F.coalesce(F.col(left_flag), F.lit(False)))
            .withColumn(right_flag, F.coalesce(F.col(right_flag), F.lit(False))))


def union_inputs(left: DataFrame, right: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Bag union of two differently shaped inputs into one schema.

    Columns missing on one side are added as NULL and then given their
    defaults, so every row carries the merged record shape.
    """
    return fill_missing(left.unionByName(right, allowMissingColumns=True), defaults)


def fill_missing(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULLs of the named columns with their defaults, keeping column types."""
    return df.select(*[F.coalesce(F.col(c), F.lit(defaults[c]).cast(df.schema[c].dataType)).alias(c)
                       if c in defaults else F.col(c) for c in df.columns])


def top_k(df: DataFrame, order: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    Plans as a per-partition top-k followed by a merge of those candidates;
    ranks are numbered over the ``k`` survivors only.
    """
    from pyspark.sql.window import Window
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)
