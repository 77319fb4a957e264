"""Typing raw line tables, with malformed lines set aside in a quarantine table.

A data team runs ``ingest_job`` as files land: valid lines become typed rows
(repeats kept, provenance copied) and failing lines go, with their reason, to
a quarantine table. Nothing fails the job because of a bad line.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from quarry.plans.layout_sql import (PARSED_EDGE_LINES_SQL, PARSED_MARK_LINES_SQL,
                                     PARSED_RATING_LINES_SQL, PARSED_STUDENT_LINES_SQL)
from quarry.sources.layouts import (EDGES, LAYOUTS, MARKS, RATINGS, STUDENTS, LineLayout,
                                    malformed_rows, typed_rows)
from quarry.sources.sinks import write_table
from quarry.sources.tables import read_table


def raw_lines(spark: SparkSession, tables_dir: str, layout: LineLayout) -> DataFrame:
    return read_table(spark, tables_dir, layout.source)


def ingest_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, id, name, file_name, line_no, landed_at) for valid student lines."""
    return typed_rows(raw_lines(spark, tables_dir, STUDENTS), STUDENTS)


def ingest_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, id, assign_1, assign_2, file_name, line_no, landed_at) for valid mark lines."""
    return typed_rows(raw_lines(spark, tables_dir, MARKS), MARKS)


def ingest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, user_id, item, rating, rated_at, file_name, line_no, landed_at)."""
    return typed_rows(raw_lines(spark, tables_dir, RATINGS), RATINGS)


def ingest_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(line_id, src, dst, weight, file_name, line_no, landed_at) for valid edge lines."""
    return typed_rows(raw_lines(spark, tables_dir, EDGES), EDGES)


def malformed_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(source, line_id, file_name, line_no, line, reason) over all four raw tables."""
    parts = [malformed_rows(raw_lines(spark, tables_dir, layout), layout)
             for layout in (STUDENTS, MARKS, RATINGS, EDGES)]
    return reduce(DataFrame.unionByName, parts)


def ingest_job(spark: SparkSession, raw: DataFrame, source: str, typed_path: str,
               quarantine_path: str, mode: str = "errorifexists") -> None:
    """Write the typed rows of ``raw`` to ``typed_path`` and its malformed lines,
    with line_id and reason, to ``quarantine_path``."""
    layout = LAYOUTS[source]
    write_table(typed_rows(raw, layout), typed_path, mode)
    write_table(malformed_rows(raw, layout), quarantine_path, mode)


def _typed_sql(parsed: str, cols: str) -> str:
    return f"SELECT {cols} FROM ({parsed}) WHERE reason IS NULL"


INGEST_STUDENTS_SQL = _typed_sql(PARSED_STUDENT_LINES_SQL,
                                 "line_id, id, name, file_name, line_no, landed_at")
INGEST_MARKS_SQL = _typed_sql(PARSED_MARK_LINES_SQL,
                              "line_id, id, assign_1, assign_2, file_name, line_no, landed_at")
INGEST_RATINGS_SQL = _typed_sql(
    PARSED_RATING_LINES_SQL,
    "line_id, user_id, item, rating, rated_at, file_name, line_no, landed_at")
INGEST_EDGES_SQL = _typed_sql(PARSED_EDGE_LINES_SQL,
                              "line_id, src, dst, weight, file_name, line_no, landed_at")

MALFORMED_LINE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS source, line_id, file_name, line_no, line, reason "
    f"FROM ({sql}) WHERE reason IS NOT NULL"
    for name, sql in [("student_lines", PARSED_STUDENT_LINES_SQL),
                      ("mark_lines", PARSED_MARK_LINES_SQL),
                      ("rating_lines", PARSED_RATING_LINES_SQL),
                      ("edge_lines", PARSED_EDGE_LINES_SQL)])
