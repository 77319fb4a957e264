"""Approximate queries and the rating model stay within their error bounds."""

import math

import pytest
from pyspark.sql import functions as F

from quarry.operators import text as text_ops
from quarry.plans import graph, ratings, text
from support import corpus, raw_lines


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_words_and_nodes_within_three_percent(spark, tables):
    words, nodes = text.word_count(spark, tables).count(), graph.graph_nodes(spark, tables).count()
    assert abs(text.approx_distinct_words(spark, tables).first().n_words_est - words) <= 0.03 * words
    assert abs(graph.approx_distinct_nodes(spark, tables).first().n_nodes_est - nodes) <= 0.03 * nodes


def test_raters_of_every_item_within_five_percent_or_two(spark, tables):
    exact = {r.item: r.n for r in ratings.valid_ratings(spark, tables).groupBy("item").agg(
        F.count_distinct("user_id").alias("n")).collect()}
    found = {r.item: r.n_users_est for r in ratings.approx_distinct_raters_per_item(spark, tables).collect()}
    assert found.keys() == exact.keys()
    assert all(n >= 1 and abs(n - exact[item]) <= max(0.05 * exact[item], 2) for item, n in found.items())


def test_top_words_within_half_the_threshold(spark, tables):
    exact = {r.word: r["count"] for r in text.word_count(spark, tables).collect()}
    threshold = text.HEAVY_HITTER_PHI * sum(exact.values())
    found = {r.word: r.count_est for r in text.approx_top_words(spark, tables).collect()}
    assert {word for word, n in exact.items() if n >= threshold} <= found.keys()
    assert all(exact[w] >= threshold / 2 and abs(n - exact[w]) <= threshold / 2 for w, n in found.items())


def test_pair_support_within_a_tenth(spark, tables):
    least = ratings.PAIR_SUPPORT_MIN
    exact = {(r.item1, r.item2): r.n_users
             for r in ratings.item_pair_support(spark, tables).where(F.col("n_users") >= 0.5 * least).collect()}
    found = {(r.item1, r.item2): r.n_users_est
             for r in ratings.approx_item_pair_support(spark, tables).collect()}
    assert {pair for pair, n in exact.items() if n >= 1.1 * least} <= found.keys()
    assert all(exact[p] >= 0.9 * least and abs(n - exact[p]) <= 0.1 * exact[p] for p, n in found.items())


def test_similar_rater_sets_are_found(spark, tmp_path):
    """Made-up pairs of items with 20 raters each, 16 of them shared."""
    lines = [f"u{pair}-{user}::{side}{pair}::3" for pair in range(100) for side, users in (("a", range(20)), ("b", range(4, 24)))
             for user in users]
    raw_lines(spark, lines).write.parquet(str(tmp_path / "rating_lines.parquet"))
    found = {(r.item1, r.item2): r.jaccard_est for r in ratings.approx_item_jaccard(spark, str(tmp_path)).collect()}
    assert sum((f"a{pair}", f"b{pair}") in found for pair in range(100)) >= 95
    assert all(s == pytest.approx(16 / 24) for s in found.values())


def test_reported_similarity_is_exact(spark, tables):
    exact = {(r.item1, r.item2): r.jaccard
             for r in ratings.item_pair_jaccard(spark, tables).where("jaccard >= 0.3").collect()}
    found = {(r.item1, r.item2): r.jaccard_est for r in ratings.approx_item_jaccard(spark, tables).collect()}
    assert all(s == pytest.approx(exact[pair]) and s >= ratings.JACCARD_THRESHOLD for pair, s in found.items())


def test_rating_model_beats_item_means(spark, tables):
    train, held_out = ratings.holdout_split(ratings.current_ratings(spark, tables))
    overall = train.agg(F.avg("rating")).first()[0]
    means = {r.item: r.mean for r in train.groupBy("item").agg(F.avg("rating").alias("mean")).collect()}
    scored = ratings.rating_prediction_model(spark, tables).collect()
    assert {(r.user_id, r.item, r.rating) for r in scored} == {
        (r.user_id, r.item, r.rating) for r in held_out.collect()}
    assert all(math.isfinite(r.predicted) for r in scored)
    error = sum((r.predicted - r.rating) ** 2 for r in scored)
    baseline = sum((means.get(r.item, overall) - r.rating) ** 2 for r in scored)
    assert math.sqrt(error / baseline) <= 0.97


def test_recommendations_are_ranked_and_unrated(spark, tables):
    found = ratings.user_item_recommendations(spark, tables)
    rated = ratings.latest_rating_per_user_item(spark, tables).select(
        "user_id", F.translate("item", "()", "").alias("item"))
    assert found.join(rated, ["user_id", "item"], "left_semi").count() == 0
    per_user = found.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("rank").alias("last"))
    assert per_user.where(f"n != last OR n > {ratings.RECOMMENDATIONS_K}").count() == 0
    assert per_user.count() > 0


def test_a_word_of_every_document_is_joined_by_several_tasks(spark):
    # made-up documents that all share one word
    docs = corpus(spark, ["x"]).limit(0)
    docs = docs.unionByName(spark.range(0, 20000, 1, 4).select(
        F.concat(F.lit("d"), "id").alias("doc_name"), F.lit(1).alias("line_no"),
        F.concat(F.lit("common w"), F.col("id") % 50).alias("line"),
        F.lit(None).cast("timestamp").alias("landed_at")))
    small = {"spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
             "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
             "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
             "spark.sql.adaptive.coalescePartitions.enabled": "false",
             "spark.sql.files.maxPartitionBytes": "50k", "spark.sql.files.openCostInBytes": "1k",
             "spark.sql.shuffle.partitions": "16", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name, None) for name in small}
    for name, value in small.items():
        spark.conf.set(name, value)
    try:
        scores = text_ops.tf_idf(docs)
        assert len(scores.collect()) == 40000
        assert "skew=true" in scores._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
