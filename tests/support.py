"""Helpers for checking a Spark result against reference SQL run in DuckDB."""

from __future__ import annotations

import datetime
import math
from collections.abc import Iterable

import duckdb
import pandas as pd
from pyspark.sql import DataFrame


def duckdb_over_tables(tables_dir: str, names: Iterable[str]) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per named Parquet table of ``tables_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM "
                    f"read_parquet('{tables_dir.rstrip('/')}/{name}.parquet')")
    return con


def _plain(value):
    if isinstance(value, float) and math.isnan(value):
        return None
    if hasattr(value, "tolist"):
        value = value.tolist()
    if isinstance(value, dict):
        return tuple(sorted((k, _plain(v)) for k, v in value.items()))
    if hasattr(value, "asDict"):
        return tuple(_plain(v) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(_plain(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo is None else value.tz_convert(None)
    if hasattr(value, "isoformat") and getattr(value, "tzinfo", None) is not None:
        return pd.Timestamp(value).tz_convert(None)
    if hasattr(value, "isoformat") and hasattr(value, "hour"):
        return pd.Timestamp(value)
    return value


def rows_of_spark(df: DataFrame) -> list[tuple]:
    return [tuple(_plain(v) for v in row) for row in df.collect()]


def rows_of_duckdb(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    is_map = [str(t).upper().startswith("MAP") for t in rel.types]
    out = []
    for row in rel.fetchall():
        vals = []
        for v, as_map in zip(row, is_map):
            if as_map and isinstance(v, dict) and not (set(v) == {"key", "value"}):
                v = {k: _duck_value(x) for k, x in v.items()}
            else:
                v = _duck_value(v)
            vals.append(_plain(v))
        out.append(tuple(vals))
    return cols, out


def _duck_value(v):
    """DuckDB returns structs as dicts in field order and maps as key/value lists."""
    if isinstance(v, dict):
        if set(v) == {"key", "value"} and isinstance(v["key"], list):
            return {k: _duck_value(x) for k, x in zip(v["key"], v["value"])}
        return tuple(_duck_value(x) for x in v.values())
    if isinstance(v, list):
        return [_duck_value(x) for x in v]
    return v


def _key(row):
    return tuple((v is None, repr(type(v)), v if not isinstance(v, float) else round(v, 6))
                 for v in row)


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel_tol: float = 1e-9) -> None:
    """Equal as multisets of rows; floats compared with a relative tolerance."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(sorted(actual, key=_key), sorted(expected, key=_key)):
        assert len(a) == len(e), (a, e)
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None:
                    assert x is None and y is None, (a, e)
                else:
                    assert math.isclose(x, y, rel_tol=rel_tol, abs_tol=1e-12), (a, e)
            else:
                assert x == y, (a, e)


def raw_lines(spark, lines, file_name="f.txt"):
    """A raw line table (line_id, file_name, line_no, line, landed_at) from text lines."""
    landed = datetime.datetime(2025, 1, 1)
    rows = [(i + 1, file_name, i + 1, line, landed) for i, line in enumerate(lines)]
    return spark.createDataFrame(
        rows, "line_id bigint, file_name string, line_no int, line string, landed_at timestamp")


def corpus(spark, lines, doc_name="doc.txt"):
    landed = datetime.datetime(2025, 1, 1)
    rows = [(doc_name, i + 1, line, landed) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "doc_name string, line_no int, line string, landed_at timestamp")
