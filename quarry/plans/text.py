"""Token counts and text profiles over ``corpus_lines``.

``corpus_lines`` holds one row per delivered text line (doc_name, line_no,
line, landed_at). A file delivered twice appears twice; token counts count
every delivered row, while per-document line statistics count a
(doc_name, line_no) once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import text as ops
from quarry.operators.index import read_index, word_positions, write_index
from quarry.session import scratch_path
from quarry.sources.sinks import write_text_report
from quarry.sources.tables import read_table
from quarry.sources.text_files import read_text_lines

TOP_WORDS_K = 100
HEAVY_HITTER_PHI = 0.001


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "corpus_lines")


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of every space-separated token: (word, count)."""
    return ops.count_words(corpus(spark, tables_dir))


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per token occurrence: (doc_name, line_no, position, token)."""
    return ops.line_tokens(corpus(spark, tables_dir))


def top_words(spark: SparkSession, tables_dir: str, k: int = TOP_WORDS_K) -> DataFrame:
    """The k most frequent tokens: (rank, word, count)."""
    return ops.top_words(ops.count_words(corpus(spark, tables_dir)), k)


def word_count_per_document(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_count_per_document(corpus(spark, tables_dir))


def document_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.document_frequency(corpus(spark, tables_dir))


def tf_idf_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.tf_idf(corpus(spark, tables_dir))


def inverted_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(word, doc_name, positions): where each word stands, as (line_no, position).

    The index is written as a table in which ``operators.index.look_up`` finds a word
    without reading the rest.
    """
    path = scratch_path(spark, "inverted_index")
    write_index(word_positions(corpus(spark, tables_dir)), path)
    return read_index(spark, path)


def word_bigram_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.word_bigrams(corpus(spark, tables_dir))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.repeated_lines(corpus(spark, tables_dir))


def document_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.document_stats(corpus(spark, tables_dir))


def normalized_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.normalized_word_count(corpus(spark, tables_dir))


def approx_distinct_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ops.approx_distinct_words(corpus(spark, tables_dir))


def approx_top_words(spark: SparkSession, tables_dir: str,
                     phi: float = HEAVY_HITTER_PHI) -> DataFrame:
    """Heavy-hitter tokens with estimated counts, from bounded per-task summaries."""
    return ops.heavy_hitters(ops.tokenize(corpus(spark, tables_dir)), phi)


def word_count_report(lines: DataFrame, output_path: str) -> None:
    """Write ``word<TAB>count`` lines in word byte order; never replaces existing output."""
    counts = ops.count_words(lines)
    line = F.concat_ws("\t", F.col("word"), F.col("count").cast("string"))
    write_text_report(counts.select("word", line.alias("line")), "line", ["word"], output_path)


def word_count_job(spark: SparkSession, input_path: str, output_path: str) -> None:
    """Token counts of every text file under ``input_path``, as a sorted report."""
    word_count_report(read_text_lines(spark, input_path), output_path)


# Space tokens of a line in DuckDB: the same rules as quarry.functions.tokens.
_TOKENS = ("CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[] "
           "ELSE string_split(rtrim(line, ' '), ' ') END")

WORD_COUNT_SQL = f"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest({_TOKENS}) AS word FROM corpus_lines)
GROUP BY word
"""

LINE_TOKENS_SQL = f"""
SELECT doc_name, line_no, CAST(generate_subscripts(t, 1) AS INTEGER) AS position,
       unnest(t) AS token
FROM (SELECT doc_name, line_no, {_TOKENS} AS t FROM corpus_lines)
"""

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL})
ORDER BY count DESC, word
LIMIT {TOP_WORDS_K}
"""

WORD_COUNT_PER_DOCUMENT_SQL = f"""
SELECT doc_name, word, count(*)::BIGINT AS count
FROM (SELECT doc_name, unnest({_TOKENS}) AS word FROM corpus_lines)
GROUP BY doc_name, word
"""

DOCUMENT_FREQUENCY_SQL = f"""
SELECT word, count(DISTINCT doc_name)::BIGINT AS n_docs
FROM (SELECT doc_name, unnest({_TOKENS}) AS word FROM corpus_lines)
GROUP BY word
"""

TF_IDF_SCORES_SQL = f"""
WITH c AS ({WORD_COUNT_PER_DOCUMENT_SQL}),
t AS (SELECT doc_name, sum(count) AS total FROM c GROUP BY doc_name),
d AS (SELECT word, count(*) AS n_docs FROM c GROUP BY word),
n AS (SELECT count(DISTINCT doc_name) AS n FROM corpus_lines)
SELECT c.doc_name, c.word, c.count / t.total AS tf, ln(n.n / d.n_docs) AS idf,
       (c.count / t.total) * ln(n.n / d.n_docs) AS tf_idf
FROM c JOIN t USING (doc_name) JOIN d USING (word), n
"""

WORD_BIGRAM_COUNT_SQL = f"""
SELECT t[i] AS first, t[i + 1] AS second, count(*)::BIGINT AS count
FROM (SELECT t, unnest(range(1, len(t))) AS i FROM (SELECT {_TOKENS} AS t FROM corpus_lines))
GROUP BY first, second
"""

_BLANK = r"regexp_full_match(line, '[\s\p{Z}\x1c-\x1f\x85]*')"

REPEATED_LINES_SQL = f"""
SELECT line, count(DISTINCT doc_name)::BIGINT AS n_docs, count(*)::BIGINT AS n_rows
FROM corpus_lines WHERE NOT {_BLANK}
GROUP BY line HAVING count(DISTINCT doc_name) >= 2
"""

DOCUMENT_STATS_SQL = f"""
WITH l AS (
  SELECT doc_name, line_no, any_value(line) AS line, min(landed_at) AS landed_at
  FROM corpus_lines GROUP BY doc_name, line_no)
SELECT doc_name, count(*)::BIGINT AS n_lines,
       count(*) FILTER (WHERE {_BLANK})::BIGINT AS n_empty,
       sum(len({_TOKENS}))::BIGINT AS n_tokens,
       max(length(line))::INTEGER AS max_chars, min(landed_at) AS landed_at
FROM l GROUP BY doc_name
"""

NORMALIZED_WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT regexp_replace(piece, '^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$', '', 'g') AS word
      FROM (SELECT unnest(regexp_split_to_array(lower(nfc_normalize(line)),
                                                '[\s\p{Z}\x1c-\x1f\x85]+')) AS piece
            FROM corpus_lines))
WHERE word <> ''
GROUP BY word
"""
