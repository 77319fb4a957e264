"""Operators that prepare text for training language models.

Each module holds one operator and the query that runs it over a folder of
tables. Nothing outside this package imports it.
"""
