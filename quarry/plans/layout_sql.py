"""Reference SQL (DuckDB dialect) that types the four raw line tables.

Each constant is a SELECT over one raw table that returns every line with its
typed fields and ``reason`` (NULL when valid), following the same rules as
``quarry.sources.layouts``: split on the delimiter, drop trailing empty
fields, require the layout's field count, and require integer fields to be a
sign plus ASCII digits within 32 bits.
"""

from __future__ import annotations


def _fields(delimiter: str) -> str:
    parts = f"string_split(line, '{delimiter}')"
    return (f"CASE WHEN line = '' THEN [''] ELSE {parts}[1:coalesce(len({parts}) + 1 - "
            f"list_position(list_reverse(list_transform({parts}, lambda x: x <> '')), true), 0)] END")


def _int(field: str) -> str:
    return (f"CASE WHEN regexp_full_match({field}, '[+-]?[0-9]+') "
            f"THEN TRY_CAST({field} AS INTEGER) END")


def _typed(table: str, delimiter: str, names: list[str], ints: list[str], extra: str = "") -> str:
    cols = []
    for i, name in enumerate(names, start=1):
        cols.append(f"{_int(f'f[{i}]') if name in ints else f'f[{i}]'} AS {name}")
    bad = " OR ".join(f"{_int(f'f[{names.index(n) + 1}]')} IS NULL" for n in ints) or "false"
    reason = (f"CASE WHEN len(f) < {len(names)} THEN 'too_few_fields' "
              f"WHEN {bad} THEN 'bad_integer' END AS reason")
    return (f"SELECT *, {', '.join(cols)}{extra}, {reason} "
            f"FROM (SELECT *, {_fields(delimiter)} AS f FROM {table})")


PARSED_STUDENT_LINES_SQL = _typed("student_lines", ",", ["id", "name"], [])
PARSED_MARK_LINES_SQL = _typed("mark_lines", ",", ["id", "assign_1", "assign_2"],
                               ["assign_1", "assign_2"])
PARSED_RATING_LINES_SQL = _typed(
    "rating_lines", "::", ["user_id", "item", "rating"], ["rating"],
    extra=(", CASE WHEN regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS BIGINT) <= 9223372036854 "
           "THEN to_timestamp(CAST(f[4] AS BIGINT)) END AS rated_at"))
PARSED_EDGE_LINES_SQL = _typed("edge_lines", ",", ["src", "dst", "weight"], ["weight"])

VALID_STUDENTS_SQL = f"SELECT * FROM ({PARSED_STUDENT_LINES_SQL}) WHERE reason IS NULL"
VALID_MARKS_SQL = f"SELECT * FROM ({PARSED_MARK_LINES_SQL}) WHERE reason IS NULL"
VALID_RATINGS_SQL = f"SELECT * FROM ({PARSED_RATING_LINES_SQL}) WHERE reason IS NULL"
VALID_EDGES_SQL = f"SELECT * FROM ({PARSED_EDGE_LINES_SQL}) WHERE reason IS NULL"
