"""Token ids in Parquet files that can be read by document or by column.

Documents are dealt out by ranges of doc_id, encoded, and written in ascending
order, one list of ids per row. Ids repeat within a page, so they are stored as
dictionary indexes; doc_id and positions rise, so they are stored as deltas.
Row groups and pages have fixed target sizes, and the page index that Parquet
keeps lets a reader take a few documents, or only their sizes, without reading
the ids of the rest.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import tokenizers
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.chunks import ListTable, slices
from quarry.session import scratch_path
from quarry.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 1
FILE_SCHEMA = "doc_id bigint, ids array<int>, n_tokens int, start_in_part bigint, part int"
LAYOUT = {
    "parquet.enable.dictionary": "true",
    "parquet.writer.version": "v2",
    "parquet.block.size": str(64 << 20),
    "parquet.page.size": str(1 << 20),
    "parquet.page.row.count.limit": "1000",
    "maxRecordsPerFile": "0",
}
#: Letters in every version of Unicode, with a lower case of one character and no other composed form.
LETTERS = "A-Za-zÀ-ÖØ-öø-įĲ-žЀ-џ一-龥"
#: The steps of a tokenizer that cuts texts of LETTERS, printable ASCII characters and
#: white space into the same pieces as PIECES does once they are in lower case.
NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
PRE_TOKENIZER = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
     "behavior": "Removed", "invert": True},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}
PIECES = re.compile(rf"'s|'t|'re|'ve|'m|'ll|'d|[{LETTERS}]+|[0-9]|[^\s0-9{LETTERS}]+")
OTHER_CHARACTER = re.compile(rf"[^\t-\r -~{LETTERS}]")


def load_tokenizer(path: str | None = None) -> str:
    """A tokenizer's JSON; ``path`` defaults to the word tokenizer in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return file.read()


def words_of(text: str) -> list[str]:
    """The stretches between blanks and line ends.

    A tokenizer that drops white space encodes each of them on its own.
    """
    return text.replace("\n", " ").split(" ")


@lru_cache(maxsize=1)
def chunk_encoder(tokenizer: str) -> tuple[Callable[[str], list[str]], Callable[[list[str]], list[list[int]]]]:
    """(cut, ids_of): the chunks of a text, and the ids of each of many chunks.

    The ids of a text are those of its chunks in order. The smaller the chunks, the
    more often they repeat: a word recurs with other punctuation and case. So a text
    is cut into the tokenizer's own pieces, which go straight to its model. A text
    with characters outside LETTERS and ASCII, or with a special token, is cut into
    words, as are all texts if the tokenizer takes other steps, and is left whole if
    words depend on each other. A worker loads the tokenizer once for all its tasks.
    """
    model = tokenizers.Tokenizer.from_str(tokenizer)

    def encode(chunks: list[str]) -> list[list[int]]:
        return [e.ids for e in model.encode_batch_fast(chunks, add_special_tokens=False)]

    apart = encode(["a b", "a", "b"])
    coarse = words_of if apart[0] == apart[1] + apart[2] else lambda text: [text]
    settings = json.loads(tokenizer)
    special = settings.get("added_tokens", [])
    if (settings.get("normalizer"), settings.get("pre_tokenizer")) != (NORMALIZER, PRE_TOKENIZER) or \
            settings.get("truncation") or settings.get("padding") or any(t["normalized"] for t in special):
        return coarse, encode
    special = [t["content"] for t in special]
    # The model spells each byte of a letter outside ASCII as a character of its own.
    spell, merge = model.pre_tokenizer[1].pre_tokenize_str, model.model.tokenize
    spelt = {}
    for letter in map(chr, [*range(0x80, 0x800), *range(0x1000, 0xD000, 0x1000)]):
        spelt.update(zip(letter.encode(), spell(letter)[0][0]))

    def cut(text: str) -> list[str]:
        if OTHER_CHARACTER.search(text) or any(s in text for s in special):
            return coarse(text)
        return PIECES.findall(text.lower())

    def ids_of(chunks: list[str]) -> list[list[int]]:
        pieces = [c.isalpha() and c == c.lower() and (c.isascii() or not OTHER_CHARACTER.search(c)) for c in chunks]
        rest = iter(encode([c for c, piece in zip(chunks, pieces) if not piece]))
        return [[t.id for t in merge(c if c.isascii() else c.encode().decode("latin-1").translate(spelt))]
                if piece else next(rest) for c, piece in zip(chunks, pieces)]

    return cut, ids_of


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every whole text and write its ids, closed by ``end_id``, to ``path``.

    Files and the rows in them are in ascending order of doc_id, rows without
    an id first and rows that repeat an id in order of their text. A null or
    empty text has the end id alone. An empty table leaves files without rows.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        cut, ids_of = chunk_encoder(tokenizer)
        end = object()
        table = ListTable(lambda chunks: [[end_id] if c is end else ids for c, ids in zip(
            chunks, ids_of(["" if c is end else c for c in chunks]))])
        part, start = TaskContext.get().partitionId(), 0
        for batch in batches:
            done = 0
            for group in slices(batch.column("text")):
                ids = table.lay_out([*cut(t), end] for t in group)
                sizes = ids.value_lengths().to_pylist()
                starts = []
                for size in sizes:
                    starts.append(start)
                    start += size
                yield pa.record_batch(
                    [batch.column("doc_id").slice(done, len(group)), ids, pa.array(sizes, pa.int32()),
                     pa.array(starts, pa.int64()), pa.array([part] * len(group), pa.int32())],
                    ["doc_id", "ids", "n_tokens", "start_in_part", "part"])
                done += len(group)

    (docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
     .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
     .mapInArrow(encode, FILE_SCHEMA).write.options(**LAYOUT).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids.

    Positions come from one sum per file, few enough to broadcast. Columns that are not used, and pages
    that a filter on doc_id rules out, are not read.
    """
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("in_part"))
    before = F.sum("in_part").over(Window.orderBy("part")) - F.col("in_part")
    return files.join(F.broadcast(totals.select("part", before.alias("before"))), "part").select(
        "doc_id", (F.col("before") + F.col("start_in_part")).alias("start"),
        F.col("n_tokens").cast("bigint").alias("n_tokens"), "ids")


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of each list of ids as little-endian unsigned 32-bit integers."""

    @F.arrow_udf("bigint")
    def checksum(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for lists in batches:
            flat = lists.values.to_numpy(zero_copy_only=False).astype("<u4")
            ends = lists.offsets.to_pylist()
            yield pa.array([zlib.crc32(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())

    return checksum(ids)


def token_file_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the documents' token files and report position, size and checksum of each."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), path, load_tokenizer())
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", ids_crc32(F.col("ids")).alias("ids_crc32"))
