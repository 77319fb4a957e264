"""Hard negatives: vectors of another class that score nearly as high as a positive.

For every anchor the best vectors of its own class are its positives, and the
best vectors of other classes inside a window below a positive's score are that
positive's hard negatives. Scores are exact inner products.

Vectors are laid out by length and searched in buckets. In a bucket, the score
that an anchor still needs bounds the angle to its partners, and so bounds each
of their coordinates. Every bucket keeps its vectors sorted by each coordinate;
an anchor looks up the feasible range of its largest coordinates, intersects
these candidate sets and scores only what is left. The score it needs rises as
better partners are found. Where the ranges hold most of the bucket, which they
do while the needed score is low, the whole bucket is scored at once instead.

Anchors are searched in blocks of bounded size, each against all rows. A task
returns only its best few rows per anchor, so no class or bucket has to fit
into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.llm.vectors import matrix, products, usable, whole_components
from quarry.session import scratch_path, stage

POSITIVES = 5
NEGATIVES = 5
#: A negative's score in per cent of its positive's.
LOWEST, HIGHEST = 80, 100
#: Anchors that are searched in one pass over all rows.
BLOCK_ANCHORS = 50_000
#: Anchors that a task scores at a time against a whole bucket.
CHUNK_ANCHORS = 256
#: Coordinates whose ranges are intersected.
FOCUS = 5
#: Candidates are worth intersecting if the smallest range holds at most this share of a bucket.
WORTHWHILE = 0.25
#: Slack for rounding in the bounds; scores are checked exactly afterwards.
SLACK = 1e-9


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class Bucket:
    """Vectors with their sorted coordinate lists."""

    def __init__(self, vectors: np.ndarray) -> None:
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(axis=1))
        self.vectors, self.longest = vectors, float(lengths.max(initial=0))
        self.unit = vectors / np.maximum(lengths, 1e-300)[:, None]
        self.order = self.unit.argsort(axis=0)
        self.lists = np.take_along_axis(self.unit, self.order, axis=0)

    def pairs(self, anchors: np.ndarray, needed: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(anchor numbers, row numbers, scores) that include every pair scoring at least
        what its anchor needs."""
        lengths = np.sqrt((anchors.astype(float) ** 2).sum(axis=1))
        with np.errstate(divide="ignore", invalid="ignore"):
            cosine = np.where(needed > 0, needed / (lengths * self.longest), -1.0)
        possible = cosine <= 1 + SLACK
        bounded = np.flatnonzero(possible & (cosine > 0))
        dense = possible & (cosine <= 0)
        if len(bounded):
            unit = anchors[bounded] / lengths[bounded, None]
            focus = np.argsort(-np.abs(unit), axis=1)[:, :FOCUS]
            angle = np.arccos(np.clip(np.take_along_axis(unit, focus, axis=1), -1, 1))
            apart = np.arccos(np.clip(cosine[bounded], 0, 1))[:, None]
            low = np.cos(np.minimum(angle + apart, np.pi)) - SLACK
            high = np.cos(np.maximum(angle - apart, 0)) + SLACK
            starts, ends = np.zeros_like(focus), np.zeros_like(focus)
            for coordinate in np.unique(focus):
                at = focus == coordinate
                starts[at] = np.searchsorted(self.lists[:, coordinate], low[at], side="left")
                ends[at] = np.searchsorted(self.lists[:, coordinate], high[at], side="right")
            sizes = ends - starts
            dense[bounded] = sizes.min(axis=1) > WORTHWHILE * len(self.vectors)
            for k in np.flatnonzero(~dense[bounded]):
                by_size = np.argsort(sizes[k])
                first = by_size[0]
                rows = self.order[starts[k, first]:ends[k, first], focus[k, first]]
                for other in by_size[1:]:
                    values = self.unit[rows, focus[k, other]]
                    rows = rows[(values >= low[k, other]) & (values <= high[k, other])]
                if len(rows):
                    scores = products(anchors[bounded[k]][None], self.vectors[rows])[0]
                    yield np.full(len(rows), bounded[k]), rows, scores
        whole = np.flatnonzero(dense)
        for k in range(0, len(whole), CHUNK_ANCHORS):
            some = whole[k:k + CHUNK_ANCHORS]
            scores = products(anchors[some], self.vectors)
            at, rows = np.nonzero(scores >= needed[some, None])
            yield some[at], rows, scores[at, rows]


def first_of_each(groups: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best of each group: highest scores, then smallest ids."""
    order = np.lexsort((ids, -scores, groups))
    sorted_groups = groups[order]
    starts = np.flatnonzero(np.diff(sorted_groups, prepend=-1))
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(starts, append=len(order)))
    return order[rank < k]


def _search(anchors: Anchors, low: np.ndarray, high: np.ndarray, same_label: bool, k: int):
    """A function over batches (vec_id, label, vector) that finds, for each anchor and
    each of its score windows, the ``k`` best rows of these batches.

    ``low`` and ``high`` are anchor x window.
    """
    windows = low.shape[1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        needed = low.astype(float)
        groups, scores, ids = (np.zeros(0, np.int64) for _ in range(3))
        for batch in batches:
            if not batch.num_rows:
                continue
            row_ids, labels = (batch.column(c).to_numpy(zero_copy_only=False) for c in (0, 1))
            parts = [(groups, scores, ids)]
            for at, rows, found in Bucket(matrix(batch.column(2))).pairs(anchors.vectors, needed.min(axis=1)):
                fits = ((labels[rows] == anchors.labels[at]) == same_label) & (row_ids[rows] != anchors.ids[at])
                at, rows, found = at[fits], rows[fits], found[fits]
                for window in range(windows):
                    inside = (found >= needed[at, window]) & (found <= high[at, window])
                    parts.append((at[inside] * windows + window, found[inside], row_ids[rows[inside]]))
            groups, scores, ids = (np.concatenate(column) for column in zip(*parts))
            best = first_of_each(groups, scores, ids, k)
            groups, scores, ids = groups[best], scores[best], ids[best]
            full, last = np.unique(groups[::-1], return_index=True)
            counts = np.bincount(groups, minlength=needed.size)
            full_at = counts[full] == k
            worst = scores[::-1][last]
            flat = needed.reshape(-1)
            flat[full[full_at]] = np.maximum(flat[full[full_at]], worst[full_at])
        yield pa.record_batch({
            "anchor_id": pa.array(anchors.ids[groups // windows]), "score_window": pa.array((groups % windows)),
            "vec_id": pa.array(ids), "score": pa.array(scores)})

    return search


_FOUND = "anchor_id bigint, score_window bigint, vec_id bigint, score bigint"


def _best(rows: DataFrame, search, k: int) -> DataFrame:
    """The ``k`` best rows of each anchor and window over all tasks, with their rank."""
    order = Window.partitionBy("anchor_id", "score_window").orderBy(F.desc("score"), "vec_id")
    return (rows.mapInArrow(search, _FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def _mine_block(rows: DataFrame, anchors: Anchors) -> DataFrame:
    """The hard negatives of one block of anchors."""
    n = len(anchors.ids)
    every = _search(anchors, np.full((n, 1), -np.inf), np.full((n, 1), np.inf), True, POSITIVES)
    found = _best(rows, every, POSITIVES).select("anchor_id", "rank", "vec_id", "score").toArrow()
    number = np.searchsorted(anchors.ids, found["anchor_id"].to_numpy())
    rank, score = found["rank"].to_numpy() - 1, found["score"].to_numpy()
    low, high = np.full((n, POSITIVES), np.inf), np.full((n, POSITIVES), -np.inf)
    low[number, rank], high[number, rank] = -(-LOWEST * score // 100), HIGHEST * score // 100
    positives = rows.sparkSession.createDataFrame(found).select(
        "anchor_id", (F.col("rank") - 1).cast("bigint").alias("score_window"),
        F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    negatives = _best(rows, _search(anchors, low, high, False, NEGATIVES), NEGATIVES)
    return negatives.join(positives, ["anchor_id", "score_window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"))


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has the columns vec_id, embedding and label; others are ignored.
    ``is_anchor`` is a condition on vec_id and label. An anchor's positives are
    the POSITIVES other rows of its label with the highest scores. For each of
    them, the NEGATIVES best rows of other labels are returned whose scores lie
    between LOWEST and HIGHEST per cent of the positive's, or all if there are
    fewer; a positive with a negative score has none. Equal scores go to the
    smaller vec_id. Scores are inner products of whole components.

    Rows take no part if their vec_id, label or vector is null or a component is
    null or not finite. Of rows that share a vec_id, the one with the least label
    and vector takes part. An empty table gives an empty result.
    """
    whole = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull() & F.col("label").isNotNull()) \
        .groupBy("vec_id").agg(F.min(F.struct("label", whole_components(F.col("embedding")).alias("vector")))
                               .alias("row")).select("vec_id", "row.*")
    length = F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)
    rows = stage(whole.withColumn("length", length).repartitionByRange("length", "vec_id")
                 .sortWithinPartitions("length", "vec_id").drop("length"), "vectors-by-length")
    chosen = stage(rows.where(is_anchor), "anchors")
    blocks = max(1, ceil(chosen.count() / BLOCK_ANCHORS))
    path = scratch_path(vectors.sparkSession, "hard-negatives")
    for block in range(blocks):
        found = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).orderBy("vec_id").toArrow()
        anchors = Anchors(*(found[c].to_numpy() for c in ("vec_id", "label")),
                          matrix(found["vector"].combine_chunks()))
        _mine_block(rows, anchors).write.mode("append").parquet(path)
    return vectors.sparkSession.read.parquet(path)
