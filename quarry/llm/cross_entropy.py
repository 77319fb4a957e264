"""Choosing text for a target domain by cross-entropy difference.

Two bigram models are counted over whole corpora: one over the documents of the
target domain, one over all documents. Both use the same vocabulary and the same
smoothing, so a token's loss under one can be taken from its loss under the
other. The mean difference scores a document: the lower, the more it reads like
the target and unlike the rest.

Every word and every word pair of the corpus has counts of its own. Documents are
gathered in blocks of bounded size, in which each word is a number. A block counts
its words and pairs once, the counts are summed over all blocks, and each block gets
back the sums, in the order of its own keys. What moves is one compressed entry per
distinct word or pair of a block, not of a document. A document's own words are taken
out of the counts before it is scored, so documents of the target gain nothing from
having been counted there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.chunks import ChunkIndex, slices
from quarry.llm.joins import checked
from quarry.session import stage
from quarry.sources.tables import read_table

#: Pairs' worth of weight that the single word's share has in a pair's.
BACKOFF = 5.0
#: Words and distinct words after which a task starts a new block. Larger blocks repeat
#: fewer pairs of each other but take more memory.
BLOCK_WORDS, FREQUENT_KEYS = 3_000_000, 500_000
#: Words of the corpus for each range of keys that is summed at a time.
RANGE_WORDS = 1_000_000


def word_id(word: str) -> int:
    """A word's unsigned 64-bit hash, which a hundred million words share with a chance of one in thousands."""
    return xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))


#: The number of a text's start in every block; its end has the next one.
START = 0
#: The ids of start and end, told from words by the blank in them.
ENDS = [word_id(" start"), word_id(" end")]
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _pack(values: np.ndarray) -> bytes:
    """Numbers as compressed bytes, the lowest byte of all first, so that unused high bytes take no room."""
    return pa.compress(values.view(np.uint8).reshape(len(values), -1).T.tobytes(), codec="zstd", asbytes=True)


def _unpack(packed: pa.Scalar, n: int, kind: type) -> np.ndarray:
    width = np.dtype(kind).itemsize
    octets = np.frombuffer(pa.decompress(packed.as_buffer(), n * width, codec="zstd"), np.uint8)
    return np.ascontiguousarray(octets.reshape(width, n).T).view(kind).ravel()


def numbered_words(docs: DataFrame) -> DataFrame:
    """The documents (doc_id, text, in_target) as numbered words, some per row and many rows per block, staged.

    ``words`` holds the numbers of all words of the row's documents between START and
    END, ``sizes`` how many each document has, and ``fresh`` the ids of the words that
    were numbered in this ``part`` of the block, in order. ``n_inside`` counts the words
    of the target's documents.
    """
    most_words, most_distinct = BLOCK_WORDS, FREQUENT_KEYS

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, part, index, n_words = TaskContext.get().partitionId() << 32, 0, ChunkIndex(), 0
        for batch in batches:
            done = 0
            for texts in slices(batch.column("text")):
                if n_words > most_words or len(index) > most_distinct:
                    block, index, n_words = block + 1, ChunkIndex(), 0
                known = len(index)
                if not known:
                    index.number([("", " ")])
                words, sizes = index.number(("", *t.lower().split(), " ") for t in texts)
                fresh = index.since(known)
                ids = [*ENDS, *map(word_id, fresh[2:])] if not known else list(map(word_id, fresh))
                rows = batch.slice(done, len(texts))
                chosen = rows.column("in_target").fill_null(False)
                done, part, n_words = done + len(texts), part + 1, n_words + len(words)
                inside = int(sizes[chosen.to_numpy(zero_copy_only=False)].sum())
                lists = [rows.column("doc_id"), chosen, pa.array(sizes), pa.array(np.array(ids, np.uint64).view(np.int64))]
                yield pa.record_batch(
                    [pa.array([block]), pa.array([part]), pa.array([len(words)]), pa.array([inside]),
                     pa.array([_pack(words)]), *(pa.ListArray.from_arrays([0, len(v)], v) for v in lists)],
                    ["block", "part", "n_words", "n_inside", "words", "doc_id", "in_target", "sizes", "fresh"])

    return stage(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", "in_target").mapInArrow(
        gather, "block bigint, part bigint, n_words bigint, n_inside bigint, words binary, doc_id array<bigint>, "
                "in_target array<boolean>, sizes array<bigint>, fresh array<bigint>"), "numbered-words")


class _Block:
    """A block's documents and the distinct keys of its words and pairs, in order."""

    def __init__(self, rows: pa.Table) -> None:
        rows = rows.sort_by("part").combine_chunks()
        flat = {c: rows.column(c).combine_chunks().flatten() for c in ("doc_id", "in_target", "sizes", "fresh")}
        self.doc_id, self.sizes = flat["doc_id"], flat["sizes"].to_numpy()
        self.chosen = flat["in_target"].to_numpy(zero_copy_only=False)
        ids = flat["fresh"].to_numpy().view(np.uint64)
        self.words = np.concatenate([_unpack(w, n.as_py(), np.int32)
                                     for w, n in zip(rows.column("words"), rows.column("n_words"))])
        # A pair stands at its first word's place; those of a document's last word are none.
        self.pairs = ids[self.words[:-1]]
        self.pairs *= _MIX
        self.pairs += ids[self.words[1:]]
        self.keys = _counted(np.concatenate([ids, self.pairs[self.words[1:] != START]]))[0]
        #: Where each word's key stands.
        self.place = np.searchsorted(self.keys, ids)

    def counts(self, chosen: np.ndarray) -> np.ndarray:
        """Occurrences of each key in the chosen documents."""
        inside = np.repeat(chosen, self.sizes)
        found, times = _counted(self.pairs[(self.words[1:] != START) & inside[1:]])
        counts = np.zeros(len(self.keys), np.int64)
        counts[np.searchsorted(self.keys, found)] = times
        counts[self.place] = np.bincount(self.words[inside], minlength=len(self.place))
        return counts


def _counted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(distinct keys in order, occurrences of each); sorts ``keys`` in place."""
    keys.sort()
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    return keys[first], np.diff(first, append=len(keys))


_COUNTS = "bucket int, block bigint, n int, everywhere binary, in_target binary"


def _table(entries: list[tuple]) -> pa.Table:
    """Rows of _COUNTS, and their keys if they have any."""
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
    names = ["bucket", "block", "n", "everywhere", "in_target", "keys"][:len(entries[0])]
    return pa.table([pa.array([e[i] for e in entries], kinds[i]) for i in range(len(names))], names)


def _read(entries: pa.Table, column: str) -> np.ndarray:
    """The counts of all entries, one after the other."""
    return np.concatenate([_unpack(c, n.as_py(), np.int64) for c, n in zip(entries.column(column), entries.column("n"))])


def _sum_counts(entries: pa.Table) -> pa.Table:
    """The entries with each key's sums over all blocks for its counts."""
    sizes = entries.column("n").to_pylist()
    keys = np.concatenate([np.cumsum(_unpack(k, n, np.uint64), dtype=np.uint64)
                           for k, n in zip(entries.column("keys"), sizes)])
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    times = np.diff(first, append=len(keys))
    sums = []
    for column in ("everywhere", "in_target"):
        counts = _read(entries, column)
        counts[order] = np.repeat(np.add.reduceat(counts[order], first), times)
        sums.append([_pack(part) for part in np.split(counts, np.cumsum(sizes)[:-1])])
    return _table(list(zip(*(entries.column(c).to_pylist() for c in ("bucket", "block", "n")), *sums)))


def _own(owner: np.ndarray, values: np.ndarray) -> np.ndarray:
    """For each value, how often its owner has it."""
    _, at, counts = np.unique((owner << 40) + values, return_inverse=True, return_counts=True)
    return counts[at]


def score(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text, in_target) to doc_id, n_tokens, loss_target, loss_background and score.

    Losses are means per token in nats. A pair's share is its count, smoothed
    with the second word's share of all words, which is smoothed with one
    occurrence of every word. ``score`` is the target loss less the background
    loss; the document's end counts as a token. A null or empty text has that
    token alone. Repeated rows are each scored; an empty table gives an empty
    result.
    """
    found = numbered_words(docs)
    n_docs, n_chosen, everywhere, in_target = (n or 0 for n in found.agg(
        F.sum(F.size("sizes")), F.sum(F.size(F.filter("in_target", lambda chosen: chosen))),
        F.sum("n_words"), F.sum("n_inside")).first())
    everywhere, in_target = everywhere - n_docs, in_target - n_chosen
    size = found.select(F.explode("fresh").alias("word")).agg(F.count_distinct("word")).first()[0] - 1
    bits = max(1, (everywhere // RANGE_WORDS).bit_length())
    # Both uses of the blocks read the same shuffled rows.
    blocks = found.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "block")

    def count(key: tuple, rows: pa.Table) -> pa.Table:
        block = _Block(rows)
        ends = np.searchsorted(block.keys, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits))
        counts = block.counts(np.ones_like(block.chosen)), block.counts(block.chosen)
        parts = zip(*(np.split(v, ends) for v in (block.keys, *counts)))
        return _table([(k, key[0].as_py(), len(keys), _pack(everywhere), _pack(inside),
                        _pack(np.diff(keys, prepend=np.uint64(0))))
                       for k, (keys, everywhere, inside) in enumerate(parts) if len(keys)])

    def losses(rows: pa.Table, sums: pa.Table) -> pa.Table:
        block, sums = _Block(rows), sums.sort_by("bucket")
        all_counts, target_counts = _read(sums, "everywhere"), _read(sums, "in_target")
        ends = np.cumsum(block.sizes)
        result = [np.empty(len(ends)), np.empty(len(ends))]
        low = 0
        while low < len(ends):
            start = ends[low] - block.sizes[low]
            high = max(low + 1, int(np.searchsorted(ends, start + 200_000)))
            words, sizes = block.words[start:ends[high - 1]], block.sizes[low:high]
            owner = np.repeat(np.arange(high - low), sizes)
            inner = np.flatnonzero(words[1:] != START)
            pair = np.searchsorted(block.keys, block.pairs[start:ends[high - 1] - 1][inner])
            own_word, own_pair = _own(owner, words), _own(owner[inner], pair)
            word, owner = block.place[words], owner[inner]
            for out, counts, total, held in (
                    (result[0], target_counts, in_target, block.chosen[low:high].astype(np.int64)),
                    (result[1], all_counts, everywhere, np.ones(high - low, np.int64))):
                others = counts[word] - np.repeat(held, sizes) * own_word
                share = (others[inner + 1] + 1) / (total - held * (sizes - 1) + size)[owner]
                share = (counts[pair] - held[owner] * own_pair + BACKOFF * share) / (others[inner] + BACKOFF)
                out[low:high] = np.bincount(owner, -np.log(share), high - low) / (sizes - 1)
            low = high
        return pa.table({"doc_id": block.doc_id, "n_tokens": block.sizes - 1,
                         "loss_target": result[0], "loss_background": result[1]})

    counted = blocks.groupBy("block").applyInArrow(count, f"{_COUNTS}, keys binary")
    sums = counted.groupBy("bucket").applyInArrow(_sum_counts, _COUNTS)
    return blocks.groupBy("block").cogroup(sums.groupBy("block")).applyInArrow(
        losses, "doc_id bigint, n_tokens bigint, loss_target double, loss_background double").withColumn(
        "score", F.col("loss_target") - F.col("loss_background"))


def domain_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document reads like those labelled as good quality."""
    good = (read_table(spark, tables_dir, "labels").where("quality = 1 AND doc_id IS NOT NULL")
            .select("doc_id", F.lit(True).alias("good")).distinct())
    docs = (read_table(spark, tables_dir, "documents").select("doc_id", "text").join(checked(good), "doc_id", "left")
            .select("doc_id", "text", F.coalesce("good", F.lit(False)).alias("in_target")))
    return score(docs)
