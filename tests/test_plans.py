"""Physical plan shape: filters and projections reach the scan, no Python UDF
in the hot path of the exact queries, no Cartesian products."""

import pytest

from quarry.plans import graph, ingest, ratings, students, text


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("fn", [
    text.word_count, text.tf_idf_scores, text.document_stats, text.word_bigram_count,
    ingest.malformed_line_report, students.student_marks_report, students.top_students,
    ratings.item_pair_support, ratings.item_pair_cosine_similarity, ratings.user_rating_histories,
    graph.deduplicated_edges, graph.node_degrees, graph.adjacency_lists,
])
def test_no_python_or_cartesian(spark, data_root, fn):
    plan = plan_of(fn(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = plan_of(text.word_count(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<line:string>" in plan


def test_merge_join_adds_no_shuffle_after_aggregates(spark, data_root):
    df = students.merged_student_marks(spark, f"{data_root}/sf0.001")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning(id") == 2
