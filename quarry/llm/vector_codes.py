"""Compressing vectors to one small code per part, with learned codebooks.

Every vector is cut into equal parts, and a part is stored as the number of the
nearest entry in its position's codebook. Codebooks are improved by Lloyd
rounds: assign every part to its nearest entry, then move each entry to the
mean of its parts.

A round only redoes what it must. If a part's entry did not move, the entries
that did not move either are no nearer than before, so the part is compared
with the moved entries and with its own stored distance alone. Other parts are
compared with all entries. All arithmetic is on whole numbers, so both ways
give the same result, ties included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.joins import checked
from quarry.llm.vectors import matrix, products, usable, whole_components
from quarry.session import stage
from quarry.sources.tables import read_table

PARTS = 16
ENTRIES = 64
ROUNDS = 2


def _closest(part: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(index, squared distance) of the nearest entry to each row; the first of equals."""
    distances = (part ** 2).sum(axis=1)[:, None] - 2 * products(part, entries) + (entries ** 2).sum(axis=1)
    best = distances.argmin(axis=1)
    return best, distances[np.arange(len(part)), best]


def assign(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(codes, squared distances), one column per part; ``books`` is part x entry x component."""
    parts = vectors.reshape(len(vectors), len(books), -1)
    found = [_closest(parts[:, p], book) for p, book in enumerate(books)]
    return np.stack([f[0] for f in found], axis=1), np.stack([f[1] for f in found], axis=1)


def reassign(vectors: np.ndarray, books: np.ndarray, moved: np.ndarray, codes: np.ndarray,
             distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``assign`` from the codes and distances before the entries marked in ``moved``
    (part x entry) moved."""
    parts = vectors.reshape(len(vectors), len(books), -1)
    codes, distances = codes.copy(), distances.copy()
    for p, book in enumerate(books):
        active = np.flatnonzero(moved[p])
        if not len(active):
            continue
        lost = moved[p][codes[:, p]]
        codes[lost, p], distances[lost, p] = _closest(parts[lost, p], book)
        held = np.flatnonzero(~lost)
        near, distance = _closest(parts[held, p], book[active])
        own = distances[held, p]
        better = (distance < own) | ((distance == own) & (active[near] < codes[held, p]))
        codes[held[better], p], distances[held[better], p] = active[near[better]], distance[better]
    return codes, distances


_STATE = "struct<codes: array<int>, distances: array<bigint>>"


def _state(codes: np.ndarray, distances: np.ndarray) -> pa.Array:
    offsets = pa.array(np.arange(len(codes) + 1, dtype=np.int32) * codes.shape[1])
    lists = [pa.ListArray.from_arrays(offsets, pa.array(values.ravel()))
             for values in (codes.astype(np.int32), distances)]
    return pa.StructArray.from_arrays(lists, ["codes", "distances"])


def _first_codes(books: np.ndarray):
    @F.arrow_udf(_STATE)
    def first_codes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            yield _state(*assign(matrix(vectors), books))
    return first_codes("vector")


def _next_codes(books: np.ndarray, moved: np.ndarray):
    @F.arrow_udf(_STATE)
    def next_codes(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for vectors, codes, distances in batches:
            yield _state(*reassign(matrix(vectors), books, moved, matrix(codes), matrix(distances)))
    return next_codes("vector", "state.codes", "state.distances")


def _moved_to_means(state: DataFrame, books: np.ndarray) -> np.ndarray:
    """``books`` with each entry at the floor of its parts' mean; unused ones stay.

    A task adds up its own rows first, so only codebook-sized sums are shuffled.
    """
    n_parts, n_entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_parts, n_entries, width + 1), np.int64)
        for batch in batches:
            parts = matrix(batch.column(0)).reshape(batch.num_rows, n_parts, width)
            codes = matrix(batch.column(1))
            for p in range(n_parts):
                np.add.at(sums[p, :, :width], codes[:, p], parts[:, p])
                sums[p, :, width] += np.bincount(codes[:, p], minlength=n_entries)
        flat = sums.ravel()
        used = np.flatnonzero(flat)
        yield pa.record_batch({"place": pa.array(used), "amount": pa.array(flat[used])})

    totals = (state.select("vector", "state.codes").mapInArrow(add_up, "place bigint, amount bigint")
              .groupBy("place").agg(F.sum("amount").alias("amount")).toArrow())
    sums = np.zeros(books.size + n_parts * n_entries, np.int64)
    sums[totals["place"].to_numpy()] = totals["amount"].to_numpy()
    sums = sums.reshape(n_parts, n_entries, width + 1)
    counts = sums[:, :, width:]
    return np.where(counts > 0, sums[:, :, :width] // np.maximum(counts, 1), books)


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, label, codes, error), codebooks) of all usable vectors.

    ``vectors`` has the columns vec_id, embedding and label; others are ignored.
    Rows whose embedding is null or has a null or non-finite component are
    dropped. ``codes`` holds an entry number per part and ``error`` is the
    squared distance between a vector, in whole components, and what its codes
    stand for. ``codebooks`` is an array of part x entry x component.

    The codebooks start from the vectors of the smallest vec_ids, fewer than
    ``entries`` if the table is smaller. Repeated rows count as often as they
    occur. An empty table gives an empty result and codebooks without entries.
    Vectors must have one length, which ``parts`` divides.
    """
    kept = vectors.where(usable(F.col("embedding"))).select(
        "vec_id", "label", whole_components(F.col("embedding")).alias("vector"))
    first = [r["vector"] for r in kept.orderBy("vec_id", "vector").limit(entries).collect()]
    result = ["vec_id", "label", "state.codes",
              F.aggregate("state.distances", F.lit(0).cast("bigint"), lambda a, x: a + x).alias("error")]
    if not first:
        empty = F.lit(None).cast(_STATE).alias("state")
        return kept.select("*", empty).select(result), np.zeros((parts, 0, 0), np.int64)
    if len(first[0]) % parts:
        raise ValueError(f"vectors of {len(first[0])} components cannot be cut into {parts} equal parts")
    books = np.array(first, np.int64).reshape(len(first), parts, -1).transpose(1, 0, 2)
    state = stage(kept.withColumn("state", _first_codes(books)), "vector-codes")
    for _ in range(rounds):
        after = _moved_to_means(state, books)
        moved = (after != books).any(axis=2)
        books = after
        state = stage(state.withColumn("state", _next_codes(books, moved)), "vector-codes")
    return state.select(result), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The code of every usable embedding in hexadecimal, its error, the summed error
    of all rows with its label, and a digest of the codebooks."""
    codes, books = compress(read_table(spark, tables_dir, "embeddings"))
    totals = codes.groupBy("label").agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return (codes.join(checked(totals.withColumnRenamed("label", "of")), F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
                    .alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
