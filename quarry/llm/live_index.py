"""Exact duplicate texts through a cuckoo-filter index of live digests.

The index is split by digest. Each part is a cuckoo filter, which answers most
lookups of new texts from a few bytes, beside buckets of the stored digests:
a hit in the filter counts only if the whole digest stands in its bucket. Digests
can be added and removed, and a filter that overflows is built anew at twice
its size from the stored digests.

Tasks first merge the rows they hold and then send one row per digest, so a text
that is repeated in a third of all documents reaches its part as a few rows.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import stage
from quarry.sources.tables import read_table

SLOTS = 4
MAX_MOVES = 200
#: Digests that one part of the index is planned to hold.
PART_DIGESTS = 200_000
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
INDEX_SCHEMA = "text_sha256 string, keep_id bigint, group_size bigint"


class CuckooFilter:
    """Sixteen-bit tags of 64-bit keys, each in one of two buckets of four slots."""

    def __init__(self, buckets: int) -> None:
        self.mask = buckets - 1
        self.tags = array("H", bytes(2 * SLOTS * buckets))

    def _places(self, key: int) -> tuple[int, int, int]:
        tag = (key & 0xFFFF) or 1
        first = (key >> 16) & self.mask
        return tag, first, self._other(first, tag)

    def _other(self, bucket: int, tag: int) -> int:
        return (bucket ^ (tag * 0x9E3779B1)) & self.mask

    def _find(self, bucket: int, tag: int) -> int:
        """The slot of ``tag`` in ``bucket``, or -1."""
        for slot in range(bucket * SLOTS, bucket * SLOTS + SLOTS):
            if self.tags[slot] == tag:
                return slot
        return -1

    def __contains__(self, key: int) -> bool:
        tag, first, second = self._places(key)
        return self._find(first, tag) >= 0 or self._find(second, tag) >= 0

    def add(self, key: int) -> bool:
        """False if no slot came free, in which case some stored tag is lost."""
        tag, first, second = self._places(key)
        for bucket in (first, second):
            if (slot := self._find(bucket, 0)) >= 0:
                self.tags[slot] = tag
                return True
        bucket = second
        for move in range(MAX_MOVES):
            slot = bucket * SLOTS + move % SLOTS
            tag, self.tags[slot] = self.tags[slot], tag
            bucket = self._other(bucket, tag)
            if (slot := self._find(bucket, 0)) >= 0:
                self.tags[slot] = tag
                return True
        return False

    def remove(self, key: int) -> None:
        tag, first, second = self._places(key)
        slot = max(self._find(first, tag), self._find(second, tag))
        if slot >= 0:
            self.tags[slot] = 0


class LiveIndex:
    """Live digests with the greatest doc_id and the number of rows of each."""

    def __init__(self, buckets: int = 1024) -> None:
        self.filter = CuckooFilter(buckets)
        self.content: dict[int, list[list]] = {}
        self.size = 0

    def _bucket(self, key: int) -> list[list]:
        return self.content.setdefault((key >> 16) & self.filter.mask, [])

    def find(self, digest: str) -> list | None:
        """The record [digest, keep_id, group_size] of a live digest."""
        key = int(digest[:16], 16)
        if key not in self.filter:
            return None
        return next((record for record in self._bucket(key) if record[0] == digest), None)

    def add(self, digest: str, doc_id: int | None, rows: int = 1) -> None:
        if (record := self.find(digest)) is not None:
            record[2] += rows
            if record[1] is None or (doc_id is not None and doc_id > record[1]):
                record[1] = doc_id
            return
        key = int(digest[:16], 16)
        self._bucket(key).append([digest, doc_id, rows])
        self.size += 1
        if not self.filter.add(key):
            self._grow()

    def remove(self, digest: str) -> None:
        if (record := self.find(digest)) is not None:
            key = int(digest[:16], 16)
            self._bucket(key).remove(record)
            self.filter.remove(key)
            self.size -= 1

    def _grow(self) -> None:
        records, buckets, fits = list(self.records()), self.filter.mask + 1, False
        while not fits:
            buckets *= 2
            self.filter = CuckooFilter(buckets)
            fits = all(self.filter.add(int(digest[:16], 16)) for digest, _, _ in records)
        self.content = {}
        for record in records:
            self._bucket(int(record[0][:16], 16)).append(record)

    def records(self) -> Iterator[list]:
        return (record for bucket in self.content.values() for record in bucket)


def _merge(limit: int | None):
    """Rows into a LiveIndex and its records out, early ones after ``limit`` digests.

    Rows are (text_sha256, keep_id, group_size); a group_size of zero removes.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = LiveIndex()

        def rows() -> pa.RecordBatch:
            columns = list(zip(*index.records())) or [(), (), ()]
            return pa.record_batch([pa.array(columns[0], pa.string()), pa.array(columns[1], pa.int64()),
                                    pa.array(columns[2], pa.int64())], ["text_sha256", "keep_id", "group_size"])

        for batch in batches:
            for digest, doc_id, count in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if count:
                    index.add(digest, doc_id, count)
                else:
                    index.remove(digest)
            if limit and index.size > limit:
                yield rows()
                index = LiveIndex()
        yield rows()

    return merge


def text_digest(text: Column) -> Column:
    """SHA-256 of the text with A-Z lower-cased; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), 256)


def build_index(digests: DataFrame) -> DataFrame:
    """The index (text_sha256, keep_id, group_size) of rows (doc_id, text_sha256)."""
    rows = digests.select("text_sha256", F.col("doc_id").cast("bigint").alias("keep_id"),
                          F.lit(1).cast("bigint").alias("group_size"))
    merged = rows.mapInArrow(_merge(PART_DIGESTS), INDEX_SCHEMA)
    return _parts(merged, digests.count()).mapInArrow(_merge(None), INDEX_SCHEMA)


def update_index(index: DataFrame, removed: DataFrame, added: DataFrame) -> DataFrame:
    """``index`` without the digests of ``removed``, then with the rows of ``added``.

    ``removed`` has text_sha256, ``added`` doc_id and text_sha256. A digest that
    is removed and added again starts with the added rows alone.
    """
    gone = removed.select("text_sha256", F.lit(None).cast("bigint").alias("keep_id"),
                          F.lit(0).cast("bigint").alias("group_size")).distinct()
    steps = [index.select("text_sha256", "keep_id", "group_size"), gone, build_index(added)]
    rows = steps[0].withColumn("step", F.lit(0))
    for k, step in enumerate(steps[1:], 1):
        rows = rows.union(step.withColumn("step", F.lit(k)))
    return (_parts(rows, index.count() + added.count()).sortWithinPartitions("step")
            .drop("step").mapInArrow(_merge(None), INDEX_SCHEMA))


def _parts(rows: DataFrame, digests: int) -> DataFrame:
    least = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(least, -(-digests // PART_DIGESTS)), "text_sha256")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they are identical once A-Z are lower-cased; null and
    empty texts are equal. The row with the greatest doc_id stays, and a null
    doc_id stays only where no equal text has an id. Rows that repeat a doc_id
    with an equal text are one document: each counts, and each has the same
    ``kept``. An empty table gives an empty result.
    """
    digests = stage(docs.select("doc_id", text_digest(F.col("text")).alias("text_sha256")), "text-digests")
    repeated = build_index(digests).where("group_size > 1").hint("rebalance")
    return digests.join(repeated, "text_sha256", "left").select(
        "doc_id",
        F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (F.col("group_size").isNull() | F.col("doc_id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        "text_sha256")


def duplicate_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_duplicates(read_table(spark, tables_dir, "documents"))
