"""Per-user histories and the item pairs they generate.

A user's history is the list of that user's ratings in a fixed order. Every
two positions a < b of a history give one pair record (item at a, item at b),
so a user with n records yields n(n-1)/2 pairs, built from the array with two
generators rather than a self-join that would have to be de-mirrored.

The pair count is quadratic in history length. Histories longer than
HEAVY_HISTORY are cut into blocks that different tasks pair with the rest of the
history, so one very active user does not produce all its pairs in a single
task; ordinary users pay no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEAVY_HISTORY = 1000


def strip_parentheses(item: Column) -> Column:
    """Delete every '(' and ')' from an item id."""
    return F.translate(item, "()", "")


def history_sort_key(item: Column, rating: Column) -> Column:
    """The text 'item,rating)': histories are ordered by these bytes, so '10'
    sorts before '9' and 'Up 2' before 'Up'."""
    return F.concat(item, F.lit(","), rating.cast("string"), F.lit(")"))


def user_histories(ratings: DataFrame) -> DataFrame:
    """(user_id, items ARRAY<STRUCT<item, rating>>, n_ratings): every record of
    each user, repeats kept, in history order."""
    entry = F.struct(history_sort_key(F.col("item"), F.col("rating")).alias("k"),
                     F.col("item"), F.col("rating"))
    grouped = ratings.groupBy("user_id").agg(F.sort_array(F.collect_list(entry)).alias("_h"))
    items = F.transform("_h", lambda e: F.struct(e["item"].alias("item"),
                                                 e["rating"].alias("rating")))
    return grouped.select("user_id", items.alias("items"),
                          F.size("_h").cast("int").alias("n_ratings"))


def render_history(items: Column) -> Column:
    """'[(item,rating),(item,rating)]' for a history array."""
    rendered = F.transform(items, lambda e: F.concat(
        F.lit("("), e["item"], F.lit(","), e["rating"].cast("string"), F.lit(")")))
    return F.concat(F.lit("["), F.array_join(rendered, ","), F.lit("]"))


def ordered_pairs(groups: DataFrame, group_col: str, array_col: str,
                  heavy: int = HEAVY_HISTORY) -> DataFrame:
    """(group_col, x, y) for every two positions a < b of each array; x is the
    element at a, y the element at b.

    Arrays of more than ``heavy`` elements are cut into blocks of that many. A task
    gets one block with all that follows it and pairs the block's elements, so a long
    array is shuffled once per block and its pairs come from many tasks.
    """
    n = F.size(array_col)
    whole = groups.where(n <= heavy).select(group_col, F.col(array_col).alias("_rest"), n.alias("_own"))
    start = F.explode(F.sequence(F.lit(0), n - 1, F.lit(heavy))).alias("_start")
    blocks = (groups.where(n > heavy).select(group_col, array_col, start)
              .select(group_col, "_start", F.slice(array_col, F.col("_start") + 1, n - F.col("_start")).alias("_rest"))
              .repartition(group_col, "_start")
              .select(group_col, "_rest", F.least(F.size("_rest"), F.lit(heavy)).alias("_own")))
    first = whole.unionByName(blocks).select(
        group_col, "_rest", F.posexplode(F.slice("_rest", 1, F.col("_own"))).alias("_a", "x"))
    after = F.slice("_rest", F.col("_a") + 2, F.size("_rest") - F.col("_a") - 1)
    return first.select(group_col, "x", F.explode(after).alias("y"))


def item_pair_rows(histories: DataFrame, heavy: int = HEAVY_HISTORY) -> DataFrame:
    """(item1, item2, user_id, rating1, rating2) from histories; parentheses are
    removed from item ids after ordering, without reordering."""
    stripped = histories.select("user_id", F.transform(
        "items", lambda e: F.struct(strip_parentheses(e["item"]).alias("item"),
                                    e["rating"].alias("rating"))).alias("items"))
    pairs = ordered_pairs(stripped.where(F.size("items") > 1), "user_id", "items", heavy)
    return pairs.select(F.col("x.item").alias("item1"), F.col("y.item").alias("item2"),
                        "user_id", F.col("x.rating").alias("rating1"),
                        F.col("y.rating").alias("rating2"))


def pair_raters(pair_rows: DataFrame) -> DataFrame:
    """(item1, item2, raters): the co-ratings of each pair sorted by
    (user_id, rating1, rating2). No list is ever truncated."""
    entry = F.struct("user_id", "rating1", "rating2")
    return pair_rows.groupBy("item1", "item2").agg(F.sort_array(F.collect_list(entry))
                                                   .alias("raters"))


def render_pair_raters(pairs: DataFrame) -> Column:
    """'(item1,item2)<TAB>[(user,r1,r2),...]'."""
    rendered = F.transform("raters", lambda e: F.concat(
        F.lit("("), e["user_id"], F.lit(","), e["rating1"].cast("string"), F.lit(","),
        e["rating2"].cast("string"), F.lit(")")))
    key = F.concat(F.lit("("), F.col("item1"), F.lit(","), F.col("item2"), F.lit(")"))
    return F.concat(key, F.lit("\t["), F.array_join(rendered, ","), F.lit("]"))


def distinct_item_pairs(user_items: DataFrame, value_cols: tuple[str, ...] = (),
                        heavy: int = HEAVY_HISTORY) -> DataFrame:
    """(user_id, item1, item2, *value1, *value2) for every two distinct items
    item1 < item2 (byte order) of each user; ``user_items`` is unique on
    (user_id, item)."""
    entry = F.struct("item", *value_cols)
    per_user = (user_items.groupBy("user_id")
                .agg(F.sort_array(F.collect_list(entry)).alias("items"))
                .where(F.size("items") > 1))
    pairs = ordered_pairs(per_user, "user_id", "items", heavy)
    values = [F.col(f"x.{v}").alias(f"{v}1") for v in value_cols] + \
             [F.col(f"y.{v}").alias(f"{v}2") for v in value_cols]
    return pairs.select("user_id", F.col("x.item").alias("item1"),
                        F.col("y.item").alias("item2"), *values)
