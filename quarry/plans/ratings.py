"""Rating queries: histories, co-rated pairs, item similarity and summaries.

Ratings come from lines ``user::movie::rating[::epoch_seconds[::...]]``; the
API calls a movie an ``item``. Ids are text and compared byte for byte. Pair
and similarity queries delete '(' and ')' from item ids; summaries keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.functions.fields import utc_day
from quarry.operators import itemsets
from quarry.operators import pairs as P
from quarry.operators.leniency import fair_scores
from quarry.operators.merge import last_per_key
from quarry.plans.ingest import ingest_ratings
from quarry.plans.layout_sql import VALID_RATINGS_SQL
from quarry.session import scratch_path
from quarry.sources.layouts import RATINGS, malformed_rows, typed_rows
from quarry.sources.sinks import content_mark, stage_for, write_table, write_text_report

# First second after the last date that SQL can name.
END_OF_YEAR_9999 = 253_402_300_800
TOP_CO_RATED_K = 10
# A set of items is frequent if so many users, and one user in so many, rated all of it.
FREQUENT_USERS = 5
FREQUENT_ONE_IN = 1000


def valid_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ingest_ratings(spark, tables_dir)


def stage(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back, cutting the lineage there."""
    write_table(df, path, mode="overwrite")
    return spark.read.parquet(path)


def user_rating_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, items, n_ratings): each user's records in history order."""
    return P.user_histories(valid_ratings(spark, tables_dir))


def user_histories_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, value, line) with value '[(item,rating),...]'."""
    h = user_rating_histories(spark, tables_dir)
    value = P.render_history(F.col("items"))
    return h.select("user_id", value.alias("value"),
                    F.concat_ws("\t", "user_id", value).alias("line"))


def item_pair_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flat co-rating records, one per user and pair of history positions."""
    return P.item_pair_rows(user_rating_histories(spark, tables_dir))


def co_rated_pairs_from_histories(histories: DataFrame) -> DataFrame:
    """(item1, item2, raters, line) from staged user histories."""
    grouped = P.pair_raters(P.item_pair_rows(histories))
    return grouped.select("item1", "item2", "raters", P.render_pair_raters(grouped).alias("line"))


def co_rated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every pair of items rated by one user: who rated both, and how.

    The user histories are staged as a table under the checkpoint folder first;
    pairs are generated from that table.
    """
    histories = stage(spark, user_rating_histories(spark, tables_dir),
                      scratch_path(spark, "user_histories"))
    return co_rated_pairs_from_histories(histories)


def user_histories_job(spark: SparkSession, rating_raw: DataFrame, output_dir: str) -> None:
    """Ratings to the report of user histories, one line per user in order of
    user_id, replacing earlier output. Malformed lines go to ``quarantine``."""
    out = output_dir.rstrip("/")
    write_table(malformed_rows(rating_raw, RATINGS), f"{out}/quarantine", "overwrite")
    histories = P.user_histories(typed_rows(rating_raw, RATINGS))
    lines = histories.select("user_id", F.concat_ws("\t", "user_id", P.render_history(F.col("items"))).alias("line"))
    write_text_report(lines, "line", ["user_id"], f"{out}/report", mode="overwrite")


def co_rated_pairs_job(spark: SparkSession, rating_raw: DataFrame, output_dir: str) -> None:
    """Ratings to the pair report, replacing earlier output of the job.

    Writes ``histories`` (Parquet), ``report`` (text ordered by item1, item2)
    and ``quarantine`` under ``output_dir``. Histories that a stopped run had
    finished for the same input are used again.
    """
    out = output_dir.rstrip("/")
    write_table(malformed_rows(rating_raw, RATINGS), f"{out}/quarantine", "overwrite")
    histories = stage_for(spark, P.user_histories(typed_rows(rating_raw, RATINGS)),
                          f"{out}/histories", content_mark(rating_raw))
    pairs = co_rated_pairs_from_histories(histories)
    write_text_report(pairs, "line", ["item1", "item2"], f"{output_dir}/report", mode="overwrite")


def latest_rating_per_user_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, item, rating, rated_at, line_id) of the last valid line per pair."""
    return last_per_key(valid_ratings(spark, tables_dir), ["user_id", "item"],
                        ["rating", "rated_at"], keep_order=True)


def _stripped_user_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (user_id, item) with parentheses deleted from item ids."""
    r = valid_ratings(spark, tables_dir)
    return r.select("user_id", P.strip_parentheses(F.col("item")).alias("item")).distinct()


def _support(user_items: DataFrame) -> DataFrame:
    return (P.distinct_item_pairs(user_items).groupBy("item1", "item2")
            .agg(F.count(F.lit(1)).alias("n_users")))


def item_pair_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(item1, item2, n_users): distinct users who rated both items, item1 < item2."""
    return _support(_stripped_user_items(spark, tables_dir))


def item_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(antecedent, consequent, n_users, confidence, lift): which item is rated by the
    users who rated a set of others, for all frequent sets.

    The frequent sets with their user counts are written as a table first.
    """
    user_items = stage(spark, _stripped_user_items(spark, tables_dir), scratch_path(spark, "user_items"))
    n_users = user_items.select("user_id").distinct().count()
    least = max(FREQUENT_USERS, -(-n_users // FREQUENT_ONE_IN))
    sets = stage(spark, itemsets.frequent_sets(user_items, least), scratch_path(spark, "frequent_sets"))
    return itemsets.association_rules(sets, n_users)


def item_pair_jaccard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(item1, item2, n_common, n_union, jaccard) for pairs sharing a rater."""
    ui = _stripped_user_items(spark, tables_dir)
    sizes = ui.groupBy("item").agg(F.count(F.lit(1)).alias("n"))
    support = _support(ui)
    s1 = sizes.select(F.col("item").alias("item1"), F.col("n").alias("n1"))
    s2 = sizes.select(F.col("item").alias("item2"), F.col("n").alias("n2"))
    union = F.col("n1") + F.col("n2") - F.col("n_users")
    return (support.join(s1, "item1").join(s2, "item2")
            .select("item1", "item2", F.col("n_users").alias("n_common"),
                    union.alias("n_union"), (F.col("n_users") / union).alias("jaccard")))


def item_pair_cosine_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(item1, item2, n_common, cosine) over each user's latest rating per item."""
    r = valid_ratings(spark, tables_dir).select(
        "user_id", P.strip_parentheses(F.col("item")).alias("item"), "rating", "line_id")
    latest = last_per_key(r, ["user_id", "item"], ["rating"])
    norms = latest.groupBy("item").agg(
        F.sum(F.col("rating").cast("decimal(20,0)") * F.col("rating").cast("decimal(10,0)")).alias("sq"))
    pairs = P.distinct_item_pairs(latest, ("rating",))
    dots = pairs.groupBy("item1", "item2").agg(
        F.count(F.lit(1)).alias("n_common"),
        F.sum(F.col("rating1").cast("decimal(20,0)") * F.col("rating2").cast("decimal(10,0)")).alias("dot"))
    n1 = norms.select(F.col("item").alias("item1"), F.col("sq").alias("sq1"))
    n2 = norms.select(F.col("item").alias("item2"), F.col("sq").alias("sq2"))
    denom = F.sqrt(F.col("sq1").cast("double")) * F.sqrt(F.col("sq2").cast("double"))
    return (dots.join(n1, "item1").join(n2, "item2")
            .select("item1", "item2", "n_common",
                    F.when(denom != 0, F.col("dot").cast("double") / denom).alias("cosine")))


def top_co_rated_items(spark: SparkSession, tables_dir: str, k: int = TOP_CO_RATED_K) -> DataFrame:
    """(item, rank, partner, n_common): each item's k most co-rated partners."""
    support = item_pair_support(spark, tables_dir)
    both = support.select(F.col("item1").alias("item"), F.col("item2").alias("partner"),
                          F.col("n_users").alias("n_common")).unionByName(
        support.select(F.col("item2").alias("item"), F.col("item1").alias("partner"),
                       F.col("n_users").alias("n_common")))
    w = Window.partitionBy("item").orderBy(F.col("n_common").desc(), F.col("partner"))
    return (both.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("item", F.col("rank").cast("int"), "partner", "n_common"))


def item_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(item, n_ratings, n_users, mean_rating, min_rating, max_rating), ids as given."""
    return valid_ratings(spark, tables_dir).groupBy("item").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"), F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"))


def fair_item_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(item, n_ratings, mean_rating, score): items scored without the leniency of their raters."""
    r = valid_ratings(spark, tables_dir).withColumn("item", P.strip_parentheses(F.col("item")))
    return fair_scores(last_per_key(r, ["user_id", "item"], ["rating"]))


def item_rating_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(item, month, n_ratings, mean_rating) by UTC month of rating time.

    Ratings without a time, or with one after the year 9999, are left out.
    """
    day = utc_day(F.col("rated_at"))
    timed = valid_ratings(spark, tables_dir).where(F.unix_seconds("rated_at") < END_OF_YEAR_9999)
    return timed.groupBy("item", F.trunc(day, "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating"))


def user_rating_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, n_ratings, n_items, mean_rating, first_rated_at, last_rated_at)."""
    return valid_ratings(spark, tables_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("item").alias("n_items"),
        F.avg("rating").alias("mean_rating"), F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"))


def rating_value_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(rating, n_lines) over every valid line."""
    return valid_ratings(spark, tables_dir).groupBy("rating").agg(
        F.count(F.lit(1)).alias("n_lines"))


_V = f"({VALID_RATINGS_SQL})"
_HIST = f"""
SELECT user_id, list(struct_pack(item := item, rating := rating)
                     ORDER BY item || ',' || rating || ')') AS items,
       count(*)::INTEGER AS n_ratings
FROM {_V} GROUP BY user_id
"""
_POS = f"""
SELECT user_id, replace(replace(item, '(', ''), ')', '') AS item, rating,
       row_number() OVER (PARTITION BY user_id ORDER BY item || ',' || rating || ')', line_id) AS pos
FROM {_V}
"""
_PAIRS = f"""
SELECT a.item AS item1, b.item AS item2, a.user_id, a.rating AS rating1, b.rating AS rating2
FROM ({_POS}) a JOIN ({_POS}) b ON a.user_id = b.user_id AND a.pos < b.pos
"""
_UI = f"SELECT DISTINCT user_id, replace(replace(item, '(', ''), ')', '') AS item FROM {_V}"
_SUPPORT = f"""
SELECT a.item AS item1, b.item AS item2, count(*)::BIGINT AS n_users
FROM ({_UI}) a JOIN ({_UI}) b ON a.user_id = b.user_id AND a.item < b.item
GROUP BY a.item, b.item
"""

USER_RATING_HISTORIES_SQL = _HIST

USER_HISTORIES_REPORT_SQL = f"""
SELECT user_id, value, user_id || chr(9) || value AS line
FROM (SELECT user_id, '[' || array_to_string(list_transform(items, lambda e:
        '(' || e.item || ',' || e.rating || ')'), ',') || ']' AS value FROM ({_HIST}))
"""

ITEM_PAIR_ROWS_SQL = _PAIRS

CO_RATED_PAIRS_SQL = f"""
SELECT item1, item2, raters, '(' || item1 || ',' || item2 || ')' || chr(9) || '[' ||
       array_to_string(list_transform(raters, lambda e:
         '(' || e.user_id || ',' || e.rating1 || ',' || e.rating2 || ')'), ',') || ']' AS line
FROM (SELECT item1, item2,
             list(struct_pack(user_id := user_id, rating1 := rating1, rating2 := rating2)
                  ORDER BY user_id, rating1, rating2) AS raters
      FROM ({_PAIRS}) GROUP BY item1, item2)
"""

LATEST_RATING_PER_USER_ITEM_SQL = f"""
SELECT user_id, item, arg_max(rating, line_id) AS rating, arg_max_null(rated_at, line_id) AS rated_at,
       max(line_id) AS line_id
FROM {_V} GROUP BY user_id, item
"""

ITEM_PAIR_SUPPORT_SQL = _SUPPORT

ITEM_PAIR_JACCARD_SQL = f"""
WITH s AS ({_SUPPORT}), n AS (SELECT item, count(*) AS n FROM ({_UI}) GROUP BY item)
SELECT item1, item2, n_users AS n_common, (n1.n + n2.n - n_users)::BIGINT AS n_union,
       n_users / (n1.n + n2.n - n_users) AS jaccard
FROM s JOIN n n1 ON n1.item = s.item1 JOIN n n2 ON n2.item = s.item2
"""

ITEM_PAIR_COSINE_SIMILARITY_SQL = f"""
WITH r AS (SELECT user_id, replace(replace(item, '(', ''), ')', '') AS item,
                  arg_max(rating, line_id) AS rating
           FROM {_V} GROUP BY 1, 2),
q AS (SELECT item, sum(rating::BIGINT * rating) AS sq FROM r GROUP BY item),
d AS (SELECT a.item AS item1, b.item AS item2, count(*)::BIGINT AS n_common,
             sum(a.rating::BIGINT * b.rating) AS dot
      FROM r a JOIN r b ON a.user_id = b.user_id AND a.item < b.item GROUP BY 1, 2)
SELECT item1, item2, n_common,
       CASE WHEN q1.sq * q2.sq <> 0 THEN dot / (sqrt(q1.sq) * sqrt(q2.sq)) END AS cosine
FROM d JOIN q q1 ON q1.item = d.item1 JOIN q q2 ON q2.item = d.item2
"""

TOP_CO_RATED_ITEMS_SQL = f"""
WITH s AS ({_SUPPORT}),
b AS (SELECT item1 AS item, item2 AS partner, n_users AS n_common FROM s
      UNION ALL SELECT item2, item1, n_users FROM s)
SELECT item, rank, partner, n_common FROM (
  SELECT item, CAST(row_number() OVER (PARTITION BY item ORDER BY n_common DESC, partner)
                    AS INTEGER) AS rank, partner, n_common FROM b)
WHERE rank <= {TOP_CO_RATED_K}
"""

ITEM_RATING_SUMMARY_SQL = f"""
SELECT item, count(*)::BIGINT AS n_ratings, count(DISTINCT user_id)::BIGINT AS n_users,
       avg(rating) AS mean_rating, min(rating) AS min_rating, max(rating) AS max_rating
FROM {_V} GROUP BY item
"""

ITEM_RATING_DRIFT_SQL = f"""
SELECT item, date_trunc('month', rated_at AT TIME ZONE 'UTC')::DATE AS month,
       count(*)::BIGINT AS n_ratings, avg(rating) AS mean_rating
FROM {_V} WHERE epoch(rated_at) < {END_OF_YEAR_9999} GROUP BY ALL
"""

USER_RATING_SUMMARY_SQL = f"""
SELECT user_id, count(*)::BIGINT AS n_ratings, count(DISTINCT item)::BIGINT AS n_items,
       avg(rating) AS mean_rating, min(rated_at) AS first_rated_at,
       max(rated_at) AS last_rated_at
FROM {_V} GROUP BY user_id
"""

RATING_VALUE_HISTOGRAM_SQL = f"""
SELECT rating, count(*)::BIGINT AS n_lines FROM {_V} GROUP BY rating
"""


# ---------------------------------------------------------------------------
# Approximate and pruned versions of the pair queries.

APPROX_RATERS_RSD = 0.01
PAIR_SUPPORT_MIN = 20
JACCARD_THRESHOLD = 0.5
JACCARD_MIN_USERS = 5
MINHASH_BANDS = 32
MINHASH_ROWS = 4


def approx_distinct_raters_per_item(spark: SparkSession, tables_dir: str,
                                    rsd: float = APPROX_RATERS_RSD) -> DataFrame:
    """(item, n_users_est): HyperLogLog++ estimate of distinct raters per item,
    a fixed-size sketch per item whatever its popularity."""
    r = valid_ratings(spark, tables_dir)
    est = F.greatest(F.approx_count_distinct("user_id", rsd), F.lit(1)).cast("bigint")
    return r.groupBy("item").agg(est.alias("n_users_est"))


def _items_with_raters(spark: SparkSession, tables_dir: str, least: int) -> DataFrame:
    """(user_id, item) of the items that at least ``least`` users rated.

    Both sides of the semi-join are staged, so that adaptive execution can split
    the partition of an item that very many users rated.
    """
    ui = stage(spark, _stripped_user_items(spark, tables_dir), scratch_path(spark, "item_raters"))
    frequent = ui.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
    return ui.join(stage(spark, frequent.select("item"), scratch_path(spark, "frequent_items")),
                   "item", "left_semi")


def approx_item_pair_support(spark: SparkSession, tables_dir: str,
                             s: int = PAIR_SUPPORT_MIN) -> DataFrame:
    """(item1, item2, n_users_est) for pairs rated by at least ``s`` common users.

    A-priori pruning: a pair can only reach ``s`` common users if both items
    have ``s`` users, so pairs are generated among those items only. The
    estimate is the exact count over the surviving items.
    """
    return (_support(_items_with_raters(spark, tables_dir, s)).where(F.col("n_users") >= s)
            .select("item1", "item2", F.col("n_users").alias("n_users_est")))


def approx_item_jaccard(spark: SparkSession, tables_dir: str,
                        threshold: float = JACCARD_THRESHOLD,
                        min_users: int = JACCARD_MIN_USERS, bands: int = MINHASH_BANDS,
                        rows: int = MINHASH_ROWS) -> DataFrame:
    """(item1, item2, jaccard_est) for item pairs whose rater sets overlap by at
    least ``threshold``, found by MinHash banding instead of comparing all pairs.

    With 32 bands of 4 rows a pair at Jaccard 0.6 becomes a candidate with
    probability 0.988 and one at 0.3 with probability 0.23. Candidates are then
    verified by counting their common raters, so the reported similarity is
    exact and pairs below the threshold are dropped.
    """
    from quarry.operators.sketches import band_candidates, exact_pair_jaccard, minhash_signatures
    members = stage(spark, _items_with_raters(spark, tables_dir, min_users),
                    scratch_path(spark, "frequent_item_raters"))
    sigs = stage(spark, minhash_signatures(members, "item", "user_id", bands * rows),
                 scratch_path(spark, "item_signatures"))
    cand = band_candidates(sigs, "item", bands, rows)
    scored = exact_pair_jaccard(cand, members, "item", "user_id")
    return scored.where(F.col("jaccard") >= threshold).select(
        F.col("k1").alias("item1"), F.col("k2").alias("item2"), F.col("jaccard").alias("jaccard_est"))


# ---------------------------------------------------------------------------
# Learned rating model and recommendations.

HOLDOUT_MIN_ITEMS = 5
RECOMMENDATIONS_K = 10


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(user_id, item, rating, line_id): the latest valid line per (user, item)."""
    return last_per_key(valid_ratings(spark, tables_dir), ["user_id", "item"], ["rating"],
                        keep_order=True)


def holdout_split(ratings: DataFrame, min_items: int = HOLDOUT_MIN_ITEMS):
    """(train, test): each user with ``min_items`` or more items gives up the pair
    of its latest line to ``test``; everything else trains."""
    last = (ratings.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.max_by(F.struct("item", "rating"), "line_id").alias("last"))
            .where(F.col("n") >= min_items)
            .select("user_id", "last.item", "last.rating"))
    train = ratings.join(last.select("user_id", "item"), ["user_id", "item"], "left_anti")
    return train, last


def rating_prediction_model(spark: SparkSession, tables_dir: str,
                            model_dir: str | None = None) -> DataFrame:
    """(user_id, item, rating, predicted) for each active user's held-out latest rating.

    Fits the bias + factor model on the training pairs only, saves it under
    ``model_dir`` (a new folder under the checkpoint root by default) and
    scores the held-out pairs from the saved model.
    """
    from quarry.operators import model
    model_dir = model_dir or scratch_path(spark, "rating_model")
    ratings = stage(spark, current_ratings(spark, tables_dir), f"{model_dir}-ratings")
    train, test = holdout_split(ratings)
    model.fit(spark, train, model_dir)
    return model.score(spark, model_dir, test).select("user_id", "item", "rating", "predicted")


def user_item_recommendations(spark: SparkSession, tables_dir: str,
                              k: int = RECOMMENDATIONS_K) -> DataFrame:
    """(user_id, rank, item, score): up to k unrated items per user.

    Each item a user rated above their own mean votes for its most co-rated
    partners (``top_co_rated_items``), weighted by how far above the mean the
    rating is and by the number of common raters; items the user already rated
    are removed and the highest totals win. The fan-out of a user is bounded by
    their history length times the partners per item.
    """
    r = current_ratings(spark, tables_dir).select(
        "user_id", P.strip_parentheses(F.col("item")).alias("item"), "rating")
    liked = (r.withColumn("lift", F.col("rating") - F.avg("rating").over(
        Window.partitionBy("user_id"))).where(F.col("lift") > 0))
    partners = top_co_rated_items(spark, tables_dir).select(
        "item", "partner", "n_common")
    votes = (liked.join(partners, "item")
             .groupBy("user_id", F.col("partner").alias("item"))
             .agg(F.sum(F.col("lift") * F.col("n_common")).alias("score")))
    unrated = votes.join(r.select("user_id", "item"), ["user_id", "item"], "left_anti")
    w = Window.partitionBy("user_id").orderBy(F.col("score").desc(), F.col("item"))
    return (unrated.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_id", F.col("rank").cast("int"), "item", "score"))
