"""Near-duplicate documents by SimHash, linked at a small Hamming distance.

Fingerprints are found near each other through a coarser space. Each 64-bit
fingerprint is cut into 16 segments of 4 bits, and the number of set bits of
each segment gives a point on a 16-dimensional grid. The Manhattan distance of
two points never exceeds the Hamming distance of their fingerprints, so
fingerprints that differ in at most two bits lie at most two steps apart and
share a cell when each is put into its own cell and the 32 cells one step away.

Cells with a single fingerprint are dropped. In the others the distance is
verified exactly without comparing pairs: two fingerprints differ in at most
two bits just when some value is at most one flipped bit from both, and at most
65 fingerprints can be that close to one value. Work stays linear in the
number of fingerprints however many documents resemble each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.components import connected_components
from quarry.session import stage
from quarry.sources.tables import read_table

SHINGLE_WORDS = 3
HASH_SEED = 42
SEGMENTS = 16
#: Hashes whose bits are unpacked at a time.
BLOCK = 65_536


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text's word shingles, repeats included.

    A-Z are lower-cased and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; a text without words gives zero.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    span = min(shingle_words, len(words))
    joined = b" ".join(words)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(joined[a:b], HASH_SEED)
         for a, b in zip(starts[:-span].tolist(), (starts[span:] - 1).tolist())),
        np.uint64, len(words) - span + 1)
    ones = np.zeros(64, np.int64)
    for k in range(0, len(hashes), BLOCK):
        octets = hashes[k:k + BLOCK].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """``fingerprint_of`` as a signed bigint column."""

    @F.arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            values = [fingerprint_of(t.as_py(), shingle_words) for t in texts]
            yield pa.array(np.array(values, np.uint64).view(np.int64))

    return simhash(text)


def grid_point(bits: Column) -> Column:
    """The set bits of each 4-bit segment, counted in place: one hex digit each.

    Pairs of bits are counted without a sum, which could overflow a bigint.
    """
    fives, threes = F.lit(int("5" * 16, 16)), F.lit(int("3" * 16, 16))
    next_bits = F.shiftrightunsigned(bits, 1)
    pairs = (F.shiftleft(bits.bitwiseAND(next_bits).bitwiseAND(fives), 1)
             .bitwiseOR(bits.bitwiseXOR(next_bits).bitwiseAND(fives)))
    return pairs.bitwiseAND(threes) + F.shiftrightunsigned(pairs, 2).bitwiseAND(threes)


def _cells(point: Column) -> Column:
    """Structs (cell, segment) of a point's own cell and those one step away."""
    cells = [F.struct(point.alias("cell"), F.lit(None).cast("int").alias("segment"))]
    for segment in range(SEGMENTS):
        count = F.shiftrightunsigned(point, 4 * segment).bitwiseAND(F.lit(15))
        for step, possible in ((1, count < 4), (-1, count > 0)):
            moved = F.lit(step << (4 * segment)).cast("bigint")
            cells.append(F.when(possible, F.struct(
                (point + moved).alias("cell"), F.lit(segment).alias("segment"))))
    return F.array(*cells)


def near_links(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that join all fingerprints at most two bits apart.

    ``fingerprints`` has distinct values in a column ``fingerprint``. Two
    values that far apart are linked directly or through a third one that is
    within two bits of both, so components are those of all such pairs.

    A fingerprint has up to 33 cells, far more than its size lets Spark expect. So the
    fingerprints are spread over all tasks first, and the cells are never broadcast.
    """
    n_parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = fingerprints.select("fingerprint").repartition(n_parts, F.hash("fingerprint"))
    cells = (spread.select("fingerprint", F.explode(_cells(grid_point(F.col("fingerprint")))).alias("at"))
             .where("at IS NOT NULL").select("fingerprint", "at.cell", "at.segment"))
    shared = (cells.groupBy("cell").agg(F.min("fingerprint").alias("low"), F.max("fingerprint").alias("high"))
              .where("low < high").select("cell").hint("rebalance"))
    met = cells.hint("merge").join(shared, "cell")
    flipped = [F.col("fingerprint").bitwiseXOR(F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("segment") * 4 + k)) for k in range(4)]
    between = met.select("fingerprint", "cell", F.explode(
        F.when(F.col("segment").isNull(), F.array("fingerprint"))
        .otherwise(F.array(*flipped))).alias("between")).where(grid_point(F.col("between")) == F.col("cell"))
    groups = (between.groupBy("between").agg(F.sort_array(F.collect_set("fingerprint")).alias("near"))
              .where(F.size("near") > 1))
    return groups.select(F.element_at("near", 1).alias("a"),
                         F.explode(F.slice("near", 2, 64)).alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, fingerprint (bigint) and component_id.

    ``component_id`` is the smallest doc_id that can be reached over links of
    at most two differing bits, the document itself included. Null and empty
    texts have the fingerprint zero and are linked like any other. Rows without
    a doc_id are reported and linked too, but never name a component, which is
    null if no row of it has an id. Repeated rows are reported as often as they
    occur. An empty table gives an empty result.
    """
    marked = stage(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")),
                   "fingerprints")
    first = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    linked = connected_components(near_links(first.select("fingerprint")))
    placed = stage(first.join(linked, F.col("fingerprint") == F.col("node"), "left")
                   .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")),
                   "fingerprint-components")
    ids = placed.groupBy("component").agg(F.min("first_id").alias("component_id")).hint("rebalance")
    names = placed.join(ids, "component").select("fingerprint", "component_id").hint("rebalance")
    return marked.join(names, "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate component of every document, fingerprints in hexadecimal."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
