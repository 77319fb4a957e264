"""Queries and jobs over a folder of raw tables.

Each query is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` and returns its result lazily. Jobs take
explicit input and output paths and write reports or tables. Where a query's
result can be stated in plain SQL, the SQL sits beside it as a constant named
for what it computes; it runs in DuckDB over the same tables as a check.
"""
