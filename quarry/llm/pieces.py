"""SentencePiece encoding and decoding through a table of distinct marked words.

SentencePiece writes a blank as a marker and starts each text with one. When no
piece of the model holds a marker after another character, no merge crosses
from one marked word (markers, then other characters) into the next. Each
distinct marked word is then segmented once per task, and its ids are joined
back at every position where it stands. The result is the library's own, id for
id. Models whose pieces do cross markers are encoded text by text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.chunks import ListTable, slices
from quarry.sources.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
MARKER = "▁"
MARKED_WORD = re.compile(f"[ {MARKER}]+[^ {MARKER}]*")


def load_model(path: str | None = None) -> bytes:
    """A model's bytes; ``path`` defaults to the model in TOKENIZER_DIR.

    Read where the job is planned and sent along with the tasks, so executors
    need no copy of the file.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
        return file.read()


def splits_at_markers(model: sentencepiece.SentencePieceProcessor) -> bool:
    """Whether marked words can be encoded on their own.

    True if no piece crosses into a marker and blanks are kept as they are,
    with one put before the text.
    """
    crossing = re.compile(f"[^{MARKER}]{MARKER}")
    pieces = map(model.id_to_piece, range(model.vocab_size()))
    return (not any(map(crossing.search, pieces))
            and model.encode("a  a") == model.encode("a") + model.encode(" a")
            and model.encode("  a ") != model.encode("a"))


def marked_words(text: str) -> list[str | None]:
    """The marked words of a text, each without the first marker.

    The library puts that marker back when it encodes the word, except that it gives
    an empty word no ids; None stands for a marker on its own.
    """
    return [word[1:] or None for word in MARKED_WORD.findall(" " + text)] if text else []


def _segmenter(processor: sentencepiece.SentencePieceProcessor) -> Callable[[list[str]], pa.ListArray]:
    """A function from texts to their ids that segments each distinct marked word once."""
    if not splits_at_markers(processor):
        return lambda texts: pa.array(processor.encode(texts, num_threads=1), pa.list_(pa.int32()))
    lone = [processor.piece_to_id(MARKER)]

    def segment(words: list[str | None]) -> list[list[int]]:
        found = processor.encode([w or "" for w in words], num_threads=1)
        return [lone if w is None else ids for w, ids in zip(words, found)]

    table = ListTable(segment)
    return lambda texts: table.lay_out(marked_words(t) for t in texts)


def encoded_slices(batches: Iterator[pa.Array], model: bytes) -> Iterator[pa.StructArray]:
    """(ids, decoded) of every text, handed over slice by slice.

    A batch may hold many long texts; its results are never all in memory.
    """
    processor = sentencepiece.SentencePieceProcessor(model_proto=model)
    segment = _segmenter(processor)
    for texts in batches:
        for group in slices(texts):
            ids = segment(group)
            decoded = pa.array([processor.decode(one.as_py()) or "" for one in ids], pa.string())
            yield pa.StructArray.from_arrays([ids, decoded], ["ids", "decoded"])


def encode(text: Column, model: bytes) -> Column:
    """Piece ids of each whole text and the text they decode to, ``struct<ids: array<int>,
    decoded: string>``; null and empty texts have no ids and decode to an empty text.

    Both come from one function, so that a task keeps a single Python worker.
    """

    @F.arrow_udf("struct<ids: array<int>, decoded: string>")
    def piece_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from encoded_slices(batches, model)

    # Spark may repeat a deterministic function for each use of its column.
    return piece_ids.asNondeterministic()(text)


def decode(ids: Column, model: bytes) -> Column:
    """The text that each list of piece ids stands for; null ids give an empty text."""

    @F.arrow_udf("string")
    def text_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        for lists in batches:
            yield pa.array([processor.decode(ids.as_py() or []) or "" for ids in lists], pa.string())

    return text_of(ids)


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of ids and decoded text for every document."""
    model = load_model()
    encoded = read_table(spark, tables_dir, "documents").select("doc_id", encode(F.col("text"), model).alias("piece"))
    return encoded.select(
        "doc_id", F.size("piece.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("piece.ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("piece.decoded", 256).alias("decoded_sha256"))
