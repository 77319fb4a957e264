"""Each query with reference SQL must return the same rows as DuckDB running
that SQL over the same Parquet tables."""

import importlib

import pytest

from support import assert_same_rows, duckdb_over_tables, rows_of_duckdb, rows_of_spark

MODULES = ["quarry.plans.text", "quarry.plans.ingest", "quarry.plans.students",
           "quarry.plans.ratings", "quarry.plans.graph"]
TABLES = ["corpus_lines", "student_lines", "mark_lines", "rating_lines", "edge_lines"]


def oracle_pairs():
    for modname in MODULES:
        module = importlib.import_module(modname)
        for attr in sorted(dir(module)):
            if not attr.endswith("_SQL") or attr.startswith(("_", "VALID_", "PARSED_")):
                continue
            fn = getattr(module, attr[:-4].lower(), None)
            if callable(fn):
                yield attr[:-4].lower(), fn, getattr(module, attr)


CASES = [(folder, name, fn, sql) for folder in ["sf0.001", "odd"]
         for name, fn, sql in oracle_pairs()]


@pytest.mark.parametrize("folder,name,fn,sql", CASES, ids=[f"{c[0]}-{c[1]}" for c in CASES])
def test_query_matches_sql(spark, data_root, folder, name, fn, sql):
    tables_dir = f"{data_root}/{folder}"
    con = duckdb_over_tables(tables_dir, TABLES)
    df = fn(spark, tables_dir)
    cols, expected = rows_of_duckdb(con, sql)
    assert df.columns == cols
    assert_same_rows(rows_of_spark(df), expected)
