"""A uniform random shuffle of rows into shards of exact size.

How many rows each input partition sends to each shard is drawn first. These
counts form a matrix whose rows add up to the partitions and whose columns add
up to the shards, and a uniform shuffle gives them a multivariate
hypergeometric law. No machine draws the whole matrix: the partitions form a
binary tree, each node of which splits its counts between its two halves by a
generator seeded with the node's place, so every task walks down to its own row
and all rows fit together.

A task then deals its rows to the shards in random order. After the exchange
each shard is permuted again, in cells of bounded size that different tasks
sort. All draws depend on the seed and on places alone, so a task that is run
again after the loss of an executor deals its rows the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

SHARDS = 40
SEED = 20
#: Rows that a task sorts at a time, on average, after the exchange.
CELL_ROWS = 50_000
#: Bytes that a shard file needs for a row besides its text.
ROW_BYTES = 16


def hypergeometric(good: int, bad: int, draws: int, rng: np.random.Generator) -> int:
    """How many of ``draws`` rows taken from ``good`` + ``bad`` ones are good.

    Inverts the distribution over twelve standard deviations around its mean;
    the rest is less likely than double precision can tell. NumPy's own sampler
    ends at a billion rows.
    """
    if not good or not draws:
        return 0
    total = good + bad
    mean = draws * good / total
    reach = 20 + int(12 * sqrt(mean * (bad / total) * ((total - draws) / max(total - 1, 1))))
    low = max(0, draws - bad, int(mean) - reach)
    high = min(good, draws, int(mean) + reach)
    k = np.arange(low, high, dtype=float)
    steps = np.log((good - k) * (draws - k) / ((k + 1) * (bad - draws + k + 1)))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    sums = np.cumsum(np.exp(weights - weights.max()))
    return low + min(int(np.searchsorted(sums, rng.random() * sums[-1], side="right")), high - low)


def counts_to_shards(partition: int, partition_sizes: np.ndarray, shard_sizes: np.ndarray,
                     seed: int) -> np.ndarray:
    """The matrix row of ``partition``: how many of its rows go to each shard."""
    ends = np.concatenate([[0], np.cumsum(partition_sizes)])
    counts, low, high = shard_sizes, 0, len(partition_sizes)
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        wanted, rest = int(ends[middle] - ends[low]), int(ends[high] - ends[low])
        left = np.zeros_like(counts)
        for shard, size in enumerate(counts.tolist()):
            rest -= size
            left[shard] = hypergeometric(size, rest, wanted, rng)
            wanted -= int(left[shard])
        if partition < middle:
            counts, high = left, middle
        else:
            counts, low = counts - left, middle
    return counts


def _deal(partition_sizes: np.ndarray, shard_sizes: np.ndarray, cells: int, seed: int):
    """A column function from a row's place to its (shard, cell, mix)."""

    @F.arrow_udf("struct<shard: int, cell: int, mix: bigint>")
    def deal(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        partition, dealt = None, 0
        for places in batches:
            where = places.to_numpy(zero_copy_only=False)
            if partition is None:
                partition = int(where[0]) >> 33
                counts = counts_to_shards(partition, partition_sizes, shard_sizes, seed)
                rng = np.random.default_rng([seed, partition])
                shards = rng.permutation(np.repeat(np.arange(len(counts), dtype=np.int32), counts))
                mix = rng.integers(2**63 - 1, size=len(shards))
            rows = where & (2**33 - 1)
            dealt += len(rows)
            if dealt > len(shards):
                break
            yield pa.StructArray.from_arrays(
                [pa.array(shards[rows]), pa.array((mix[rows] % cells).astype(np.int32)), pa.array(mix[rows])],
                ["shard", "cell", "mix"])
        if partition is not None and dealt != len(shards):
            raise RuntimeError("the rows were not read as they were counted; stage them first")

    return deal


def shuffle_into_shards(rows: DataFrame, n_shards: int, seed: int = SEED) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot``, the place in the shard (from 0).

    Every order of all rows is equally likely, and shard sizes differ by one row
    at most. ``rows`` must read alike each time, so pass a table or a staged
    result. Values don't matter: nulls, repeated rows and long texts are dealt
    like any others. Columns that are already named shard or slot are replaced.
    An empty table gives an empty result; with fewer rows than shards, the last
    shards stay empty.
    """
    found = rows.groupBy(F.spark_partition_id().alias("partition")).count().collect()
    partition_sizes = np.zeros(max((r["partition"] for r in found), default=0) + 1, np.int64)
    for r in found:
        partition_sizes[r["partition"]] = r["count"]
    total = int(partition_sizes.sum())
    shard_sizes = total // n_shards + (np.arange(n_shards) < total % n_shards)
    deal = _deal(partition_sizes, shard_sizes, max(1, ceil(total / n_shards / CELL_ROWS)), seed)

    placed = rows.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place"))
    dealt = placed.withColumn("to", deal("place")).select("row", "place", "to.*")
    cells = dealt.groupBy("shard", "cell").agg(F.count("*").alias("size"))
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = cells.select("shard", "cell", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    rank = F.row_number().over(Window.partitionBy("shard", "cell").orderBy("mix", "place"))
    kept = [F.col("row")[name].alias(name) for name in rows.columns if name.lower() not in ("shard", "slot")]
    return (dealt.withColumn("rank", rank).join(starts, ["shard", "cell"])
            .select(*kept, "shard", (F.col("start") + F.col("rank") - 1).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document goes among SHARDS shards, with the size and checksum of
    the text that arrives there. A null text counts as empty.

    ``law`` names what the shards keep: ``rows``, sizes at most one row apart.
    A uniform shuffle moves rows between all shards when their number grows, so
    ``grown_shard`` is null.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    text = F.coalesce("text", F.lit(""))
    return shuffle_into_shards(docs, SHARDS).select(
        "doc_id", (F.octet_length(text) + ROW_BYTES).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
