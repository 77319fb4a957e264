"""Scores of items with the leniency of their raters taken out.

A rating is taken as mean + leniency of its user + merit of its item. The numbers
sought minimise the squared errors plus PENALTY times their own squares, which
keeps users and items with few ratings near the mean. Given the merits, a user's
leniency is a plain average, so only the merits are solved for, by the method of
conjugate gradients: each step passes one number per item to its raters and back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import stage

PENALTY = 5.0
#: The search ends when the error left is this share of the one it began with.
TOLERANCE = 1e-6


def fair_scores(ratings: DataFrame, penalty: float = PENALTY, tolerance: float = TOLERANCE) -> DataFrame:
    """(item, n_ratings, mean_rating, score) from one (user_id, item, rating) per user and item.

    ``score`` is the mean of all ratings plus the item's merit. An empty table gives
    an empty result.
    """
    ratings = stage(ratings.select("user_id", "item", F.col("rating").cast("double").alias("rating")), "fair-ratings")
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0

    def over_users(values: DataFrame) -> DataFrame:
        """(item, shared): for (user_id, item, value), the sum over an item's raters of their smoothed averages."""
        users = values.groupBy("user_id").agg((F.sum("value") / (F.count("*") + penalty)).alias("value"))
        return ratings.join(users, "user_id").groupBy("item").agg(F.sum("value").alias("shared"))

    items = ratings.groupBy("item").agg(F.count("*").alias("n_ratings"), F.avg("rating").alias("mean_rating"))
    shared = over_users(ratings.withColumn("value", F.col("rating") - mean))
    weight = F.col("n_ratings") + penalty
    rest = F.col("n_ratings") * (F.col("mean_rating") - mean) - F.col("shared")
    # rest: what the merits do not yet explain; way: the direction of the next step.
    state = stage(items.join(shared, "item").select(
        "*", F.lit(0.0).alias("merit"), rest.alias("rest"), (rest / weight).alias("way")).drop("shared"), "merits")
    size = first = state.agg(F.sum(F.col("rest") ** 2 / weight)).first()[0] or 0.0
    while size > tolerance ** 2 * first:
        moved = over_users(ratings.join(state.select("item", F.col("way").alias("value")), "item"))
        state = stage(state.join(moved, "item").withColumn("pull", weight * F.col("way") - F.col("shared"))
                      .drop("shared"), "merits")
        step = size / state.agg(F.sum(F.col("way") * F.col("pull"))).first()[0]
        state = state.withColumn("merit", F.col("merit") + step * F.col("way")).withColumn(
            "rest", F.col("rest") - step * F.col("pull"))
        before, size = size, state.agg(F.sum(F.col("rest") ** 2 / weight)).first()[0]
        state = state.withColumn("way", F.col("rest") / weight + size / before * F.col("way")).drop("pull")
    return state.select("item", "n_ratings", "mean_rating", (mean + F.col("merit")).alias("score"))
