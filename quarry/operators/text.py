"""Operators over text lines: tokens, counts and document profiles.

Input is a DataFrame with a ``line`` column (and ``doc_name`` where documents
matter). Tokens are the space tokens of ``quarry.functions.tokens``. Every
count is a ``groupBy`` whose partial aggregation runs before the shuffle, so a
very frequent token costs one row per partition, not one per occurrence.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.tokens import (is_blank, normalized_pieces, space_tokens,
                                     token_count, trim_edge_punctuation)
from quarry.session import stage


def tokenize(lines: DataFrame, keep: tuple[str, ...] = (), line_col: str = "line",
             token_col: str = "word") -> DataFrame:
    """One row per token occurrence, with the ``keep`` columns of its line."""
    return lines.select(*keep, F.explode(space_tokens(F.col(line_col))).alias(token_col))


def line_tokens(lines: DataFrame) -> DataFrame:
    """(doc_name, line_no, position, token): positions count from 1 within a line."""
    return (lines.select("doc_name", "line_no",
                         F.posexplode(space_tokens(F.col("line"))).alias("pos", "token"))
            .select("doc_name", "line_no", (F.col("pos") + 1).cast("int").alias("position"),
                    "token"))


def count_words(lines: DataFrame) -> DataFrame:
    """(word, count): occurrences of every distinct token, counts 64-bit."""
    return tokenize(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int) -> DataFrame:
    """(rank, word, count): the ``k`` most frequent words, ties by word bytes.

    ``orderBy().limit()`` plans as a per-partition top-k and a merge of k rows
    per partition; ranks are numbered over those k rows only.
    """
    from pyspark.sql.window import Window
    top = counts.orderBy(F.col("count").desc(), F.col("word")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word")))
    return top.select(rank.alias("rank"), "word", "count")


def word_count_per_document(lines: DataFrame) -> DataFrame:
    """(doc_name, word, count) for every token of every document."""
    return (tokenize(lines, keep=("doc_name",))
            .groupBy("doc_name", "word").agg(F.count(F.lit(1)).alias("count")))


def document_frequency(lines: DataFrame) -> DataFrame:
    """(word, n_docs): distinct documents containing each token."""
    pairs = tokenize(lines, keep=("doc_name",)).distinct()
    return pairs.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs"))


def tf_idf(lines: DataFrame) -> DataFrame:
    """(doc_name, word, tf, idf, tf_idf) with tf = count / tokens of the document
    and idf = ln(N / documents containing the word), N = distinct documents.

    N is a single number computed first, and the per-document totals are a
    window over documents. The counts and the document frequencies are staged
    before they are joined on the word: the corpus is tokenised once, and both
    sides of the join are plain scans, so that adaptive execution can split the
    partition of a word that most documents contain.
    """
    from pyspark.sql.window import Window
    n_docs_total = lines.select("doc_name").distinct().count()
    counts = stage(word_count_per_document(lines).withColumn(
        "total", F.sum("count").over(Window.partitionBy("doc_name"))), "document-words")
    doc_freq = stage(counts.groupBy("word").agg(F.count(F.lit(1)).alias("n_docs")), "document-frequency")
    tf = F.col("count") / F.col("total")
    idf = F.log(F.lit(float(n_docs_total)) / F.col("n_docs"))
    return (counts.join(doc_freq, "word")
            .select("doc_name", "word", tf.alias("tf"), idf.alias("idf"),
                    (tf * idf).alias("tf_idf")))


def word_bigrams(lines: DataFrame) -> DataFrame:
    """(first, second, count) over adjacent tokens within each line.

    The pairs are built by zipping the token array with itself shifted by one,
    so a very long line never copies its whole token array per token.
    """
    toks = lines.select(space_tokens(F.col("line")).alias("t"))
    n = F.size("t")
    pairs = F.when(n >= 2, F.arrays_zip(F.slice("t", F.lit(1), n - 1).alias("first"),
                                        F.slice("t", F.lit(2), n - 1).alias("second")))
    return (toks.select(F.explode(pairs).alias("p"))
            .groupBy(F.col("p.first").alias("first"), F.col("p.second").alias("second"))
            .agg(F.count(F.lit(1)).alias("count")))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """(line, n_docs, n_rows) for non-blank line texts found in two or more documents."""
    return (lines.where(~is_blank(F.col("line")))
            .groupBy("line")
            .agg(F.count_distinct("doc_name").alias("n_docs"), F.count(F.lit(1)).alias("n_rows"))
            .where(F.col("n_docs") >= 2))


def document_stats(lines: DataFrame) -> DataFrame:
    """(doc_name, n_lines, n_empty, n_tokens, max_chars, landed_at) per document.

    Rows with equal (doc_name, line_no) are copies and count once. Each line is
    first reduced to a few numbers; the data is then shuffled once by document,
    and both aggregations reuse that partitioning.
    """
    per_line = lines.select(
        "doc_name", "line_no", "landed_at",
        is_blank(F.col("line")).alias("blank"),
        token_count(F.col("line")).alias("tokens"),
        F.char_length(F.col("line")).alias("chars"))
    distinct_lines = (per_line.repartition("doc_name")
                      .groupBy("doc_name", "line_no")
                      .agg(F.first("blank").alias("blank"), F.first("tokens").alias("tokens"),
                           F.first("chars").alias("chars"), F.min("landed_at").alias("landed_at")))
    return distinct_lines.groupBy("doc_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(F.col("blank"), 1)).alias("n_empty"),
        F.sum("tokens").cast("bigint").alias("n_tokens"),
        F.max("chars").cast("int").alias("max_chars"),
        F.min("landed_at").alias("landed_at"))


def normalized_word_count(lines: DataFrame) -> DataFrame:
    """(word, count) after NFC normalisation, lower-casing, white-space splitting
    and trimming of leading and trailing non-alphanumeric characters.

    The stretches between single spaces are counted as they stand, and only the
    distinct ones are normalised: no step of it looks across a space.
    """
    raw = (lines.select(F.explode(F.split("line", " ")).alias("raw"))
           .groupBy("raw").agg(F.count(F.lit(1)).alias("n")))
    pieces = raw.select("n", F.explode(normalized_pieces(F.col("raw"))).alias("piece"))
    words = pieces.select("n", trim_edge_punctuation(F.col("piece")).alias("word")).where(
        F.col("word") != "")
    return words.groupBy("word").agg(F.sum("n").alias("count"))


def approx_distinct_words(lines: DataFrame, rsd: float = 0.005) -> DataFrame:
    """(n_words_est): HyperLogLog++ estimate of distinct tokens in fixed memory."""
    return tokenize(lines).agg(
        F.approx_count_distinct("word", rsd).cast("bigint").alias("n_words_est"))


def heavy_hitters(tokens: DataFrame, phi: float, token_col: str = "word") -> DataFrame:
    """(word, count_est) for tokens that make up at least ``phi`` of all occurrences.

    Spark's frequent-items sketch keeps a bounded number of counters per task and
    overestimates a count by at most 3.5 / size of all occurrences. The size
    chosen here is above 20 / phi, an error below phi / 5: every token at ``phi``
    appears, and none below four fifths of it. ``phi`` must be at least 1.5e-5,
    where the sketch reaches its largest size.
    """
    summary = tokens.agg(
        F.call_function("approx_top_k", F.col(token_col), F.lit(math.ceil(1.25 / phi)),
                        F.lit(math.ceil(15 / phi))).alias("top"),
        F.count(token_col).alias("total"))
    return (summary.select("total", F.inline("top").alias("word", "count_est"))
            .where(F.col("count_est") >= F.col("total") * phi).select("word", "count_est"))


def total_tokens(lines: DataFrame) -> int:
    """Number of token occurrences in ``lines``, counted without exploding them."""
    return lines.agg(F.sum(token_count(F.col("line")))).first()[0] or 0
