"""From raw documents to token ids for training a language model.

``STAGES`` lists the stages in order. Each takes the documents that its
predecessor kept, and the folder of tables for what else it needs, and returns
the documents it keeps with all their columns. The last one adds token ids.

Every row is a document of its own, also if its doc_id is missing or stands in
other rows too. Empty tables pass through.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm import decontaminate, language, live_index, pieces, simhash
from quarry.llm.joins import checked
from quarry.session import stage
from quarry.sources.tables import read_table


def _without(docs: DataFrame, find: Callable[[DataFrame], DataFrame], nulls_last: bool = False) -> DataFrame:
    """``docs`` without the rows whose doc_id ``find`` returns for them.

    If a doc_id is missing or repeated, ``find`` gets row numbers in its place.
    They ascend with doc_id, so that it prefers the same documents; rows without
    one come first or last.
    """
    keyed, key = docs, "doc_id"
    rows, ids = docs.agg(F.count("*"), F.count_distinct("doc_id")).first()
    if rows != ids:
        key = "_".join(["row", *docs.columns])  # longer than any of their names, so it is none of them
        numbered = stage(docs.withColumn(key, F.monotonically_increasing_id()), "numbered-documents")
        order = F.asc_nulls_last("doc_id") if nulls_last else F.asc_nulls_first("doc_id")
        keyed = stage(numbered.orderBy(order, key).withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    dropped = find(keyed.withColumn("doc_id", F.col(key)).select(docs.columns))
    names = stage(dropped.select(F.col("doc_id").alias(key)).distinct(), "dropped-documents")
    return keyed.join(checked(names), key, "left_anti").select(docs.columns)


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told."""
    network = language.learn(docs)
    if network is None:
        return docs
    return docs.where(language.identify(F.col("text"), network)["lang_pred"] != language.UNKNOWN)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, the one with the greatest doc_id."""
    return _without(docs, lambda rows: live_index.exact_duplicates(rows).where("NOT kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest doc_id."""
    return _without(docs, lambda rows: simhash.near_duplicates(rows).where("doc_id != component_id"), nulls_last=True)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, lambda rows: decontaminate.find_leaks(rows, read_table(spark, sf_dir, "benchmark")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds piece_ids, and round_trip: whether they decode to the very text.

    Columns that already have these names are replaced.
    """
    encoded = docs.select(F.struct("*").alias("doc"), pieces.encode(F.col("text"), pieces.load_model()).alias("piece"))
    kept = [F.col("doc")[name].alias(name) for name in docs.columns if name.lower() not in ("piece_ids", "round_trip")]
    return encoded.select(*kept, F.col("piece.ids").alias("piece_ids"),
                          (F.col("piece.decoded") == F.coalesce("doc.text", F.lit(""))).alias("round_trip"))


STAGES = [
    ("language identification", keep_known_language),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``, writing the result of each."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
