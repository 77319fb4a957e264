"""A search index of text: for every word, the documents and places where it stands.

The index is a Parquet table laid out for looking words up. Words are dealt to
folders by their hash, so a search opens one folder, and each file is sorted by
word, so that its statistics lead to the few row groups that hold the word.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.text import line_tokens

FOLDERS = 64
#: Bytes of a row group, the least that a search reads of a file.
ROW_GROUP_BYTES = 4 << 20


def _folder(word):
    return F.pmod(F.xxhash64(word), F.lit(FOLDERS)).cast("int")


def word_positions(lines: DataFrame) -> DataFrame:
    """(word, doc_name, positions): every (line_no, position) of a word in a document.

    Rows with equal (doc_name, line_no) are one line, delivered more than once.
    """
    places = F.collect_set(F.struct("line_no", "position"))
    return line_tokens(lines).groupBy(F.col("token").alias("word"), "doc_name").agg(
        F.sort_array(places).alias("positions"))


def write_index(positions: DataFrame, path: str) -> None:
    """Write ``word_positions`` to ``path``, which must not exist.

    Files hold ranges of (folder, word, document), so a word that stands in most
    documents is spread over several tasks and files.
    """
    placed = positions.withColumn("folder", _folder(F.col("word")))
    (placed.repartitionByRange("folder", "word", "doc_name").sortWithinPartitions("folder", "word", "doc_name")
     .write.option("parquet.block.size", ROW_GROUP_BYTES).partitionBy("folder").parquet(path))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select("word", "doc_name", "positions")


def look_up(spark: SparkSession, path: str, word: str) -> DataFrame:
    """The index rows of one word, from its folder alone."""
    folder = spark.range(1).select(_folder(F.lit(word))).first()[0]
    return spark.read.parquet(path).where((F.col("folder") == folder) & (F.col("word") == word)).select(
        "word", "doc_name", "positions")
