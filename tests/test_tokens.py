# Text lines below are made up for these tests.
import os

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from support import corpus
from quarry.functions.tokens import space_tokens, token_count
from quarry.operators import text as ops
from quarry.plans.text import word_count_report


def tokens_of(spark, lines):
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    return [r.t for r in df.select(space_tokens(F.col("line")).alias("t")).collect()]


def java_split(line):
    """String.split(" ") in Java: trailing empty strings are removed."""
    parts = line.split(" ")
    while parts and parts[-1] == "" and len(parts) > 1:
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


def test_token_rules(spark):
    got = tokens_of(spark, ["a  b", " a", "a  ", "", "   ", "a\tb", "x \r"])
    assert got == [["a", "", "b"], ["", "a"], ["a"], [""], [], ["a\tb"], ["x", "\r"]]


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet=" ab\t", max_size=8), min_size=1, max_size=6))
def test_tokens_match_java_split(spark, lines):
    assert tokens_of(spark, lines) == [java_split(s) for s in lines]


def test_token_count_matches_tokens(spark):
    lines = ["a  b", " a", "a  ", "", "   ", "a\tb", "one two three"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    rows = df.select(F.size(space_tokens(F.col("line"))).alias("n"),
                     token_count(F.col("line")).alias("c")).collect()
    assert all(r.n == r.c for r in rows)


def test_word_count_report_bytes(spark, tmp_path):
    lines = ["to be or not to be", "To  be,", " or", "be  ", "", "   ", "a\tb"]
    out = str(tmp_path / "report")
    word_count_report(corpus(spark, lines), out)
    parts = sorted(p for p in os.listdir(out) if p.startswith("part-"))
    text = "".join(open(os.path.join(out, p), encoding="utf-8").read() for p in parts)
    assert text.split("\n")[:-1] == ["\t3", "To\t1", "a\tb\t1", "be\t3", "be,\t1", "not\t1",
                                     "or\t2", "to\t2"]


def test_word_count_report_refuses_existing_output(spark, tmp_path):
    out = tmp_path / "exists"
    out.mkdir()
    with pytest.raises(Exception):
        word_count_report(corpus(spark, ["a"]), str(out))


def test_counts_sum_to_tokens_and_ignore_partitioning(spark):
    lines = ["é é É", "x  y", "", "   ", "x"] * 7
    df = corpus(spark, lines)
    counts = ops.count_words(df)
    total = sum(r["count"] for r in counts.collect())
    assert total == ops.total_tokens(df)
    again = {r.word: r["count"] for r in ops.count_words(df.repartition(7)).collect()}
    assert again == {r.word: r["count"] for r in counts.collect()}
    assert again["é"] == 7 and again["é"] == 7 and again["É"] == 7


def test_normalized_words_merge_spellings(spark):
    df = corpus(spark, ["Café café CAFÉ!", "\t(café) --", "🙂 x-y"])
    got = {r.word: r["count"] for r in ops.normalized_word_count(df).collect()}
    assert got == {"caf\u00e9": 4, "x-y": 1}


def test_line_tokens_positions(spark):
    df = corpus(spark, ["a  b", ""], doc_name="d")
    rows = sorted(tuple(r) for r in ops.line_tokens(df).collect())
    assert rows == [("d", 1, 1, "a"), ("d", 1, 2, ""), ("d", 1, 3, "b"), ("d", 2, 1, "")]


def test_bigrams_stay_within_lines(spark):
    df = corpus(spark, ["a b c", "c a", "z", ""])
    got = {(r.first, r.second): r["count"] for r in ops.word_bigrams(df).collect()}
    assert got == {("a", "b"): 1, ("b", "c"): 1, ("c", "a"): 1}


def test_heavy_hitters_bounds(spark):
    # made-up token stream: a few frequent tokens over a long tail of rare ones
    words = ["hot"] * 500 + ["warm"] * 120 + ["cool"] * 40 + [f"w{i}" for i in range(3000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(5)
    phi = 0.02
    total = len(words)
    got = {r.word: r.count_est for r in ops.heavy_hitters(df, phi).collect()}
    exact = {"hot": 500, "warm": 120, "cool": 40}
    for w, c in exact.items():
        if c >= phi * total:
            assert w in got
    for w, est in got.items():
        true = exact.get(w, 1)
        assert true >= phi * total / 2
        assert abs(est - true) <= phi * total / 2


def test_document_stats_counts_copies_once(spark):
    df = corpus(spark, ["a b", "", " \t"], doc_name="d")
    row = ops.document_stats(df.unionByName(df)).collect()[0]
    assert (row.n_lines, row.n_empty, row.n_tokens, row.max_chars) == (3, 2, 5, 3)
