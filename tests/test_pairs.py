# Rating lines below are made up for these tests.
import os

from hypothesis import given, settings, strategies as st

from support import raw_lines
from quarry.operators import pairs as P
from quarry.plans.ratings import co_rated_pairs_from_histories, co_rated_pairs_job, item_pair_cosine_similarity
from quarry.sources.layouts import RATINGS, typed_rows


def pair_lines(spark, lines, heavy=P.HEAVY_HISTORY):
    hist = P.user_histories(typed_rows(raw_lines(spark, lines), RATINGS))
    grouped = P.pair_raters(P.item_pair_rows(hist, heavy))
    return sorted(r.line for r in grouped.select(P.render_pair_raters(grouped).alias("line"))
                  .collect())


def test_string_order_extra_field_single_rating_user(spark):
    lines = ["U1::M1::2::999", "U1::M2::4", "U1::M10::5", "U2::M2::3", "U2::M1::1", "U3::M1::5"]
    assert pair_lines(spark, lines) == ["(M1,M10)\t[(U1,2,5)]", "(M1,M2)\t[(U1,2,4),(U2,1,3)]",
                                        "(M10,M2)\t[(U1,5,4)]"]


def test_same_item_rated_twice_gives_self_pair(spark):
    assert pair_lines(spark, ["U1::M1::9", "U1::M1::10", "U1::M2::3"]) == [
        "(M1,M1)\t[(U1,10,9)]", "(M1,M2)\t[(U1,9,3),(U1,10,3)]"]


def test_space_sorts_below_comma(spark):
    assert pair_lines(spark, ["U1::Up::4", "U1::Up 2::3"]) == ["(Up 2,Up)\t[(U1,3,4)]"]


def test_parentheses_removed_after_ordering(spark):
    assert pair_lines(spark, ["U1::(9)::1", "U1::10::2"]) == ["(9,10)\t[(U1,1,2)]"]


def test_heavy_histories_give_the_same_pairs(spark):
    lines = [f"U1::M{i}::{i % 5 + 1}" for i in range(12)] + ["U2::M1::3", "U2::M3::4"]
    assert pair_lines(spark, lines, heavy=3) == pair_lines(spark, lines)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["u1", "u2", "u3"]), st.sampled_from(["a", "b", "c", "d"]),
                          st.integers(1, 5)), min_size=1, max_size=25))
def test_entries_total_triangular_numbers(spark, ratings):
    lines = [f"{u}::{i}::{r}" for u, i, r in ratings]
    hist = P.user_histories(typed_rows(raw_lines(spark, lines), RATINGS))
    n_rows = P.item_pair_rows(hist, heavy=4).count()
    per_user = {}
    for u, _, _ in ratings:
        per_user[u] = per_user.get(u, 0) + 1
    assert n_rows == sum(n * (n - 1) // 2 for n in per_user.values())


def test_job_stages_histories_and_replaces_output(spark, tmp_path):
    out = str(tmp_path / "pairs")
    raw = raw_lines(spark, ["U1::M1::2", "U1::M2::4", "bad"])
    co_rated_pairs_job(spark, raw, out)
    co_rated_pairs_job(spark, raw, out)
    report = os.path.join(out, "report")
    text = "".join(open(os.path.join(report, p), encoding="utf-8").read()
                   for p in sorted(os.listdir(report)) if p.startswith("part-"))
    assert text == "(M1,M2)\t[(U1,2,4)]\n"
    assert spark.read.parquet(os.path.join(out, "histories")).count() == 1
    assert [r.line for r in spark.read.parquet(os.path.join(out, "quarantine")).collect()] == ["bad"]


def test_history_render(spark):
    hist = P.user_histories(typed_rows(raw_lines(spark, ["U::10::+4", "U::9::1"]), RATINGS))
    assert hist.select(P.render_history(hist["items"]).alias("v")).first().v == "[(10,4),(9,1)]"
    assert co_rated_pairs_from_histories(hist).first().line == "(10,9)\t[(U,4,1)]"


def test_thirteen_digit_time_is_kept(spark):
    rows = typed_rows(raw_lines(spark, ["U::M::3::1650778791000", "U::M::3::99999999999999999999"]), RATINGS)
    seconds = [r[0] for r in rows.orderBy("line_id").selectExpr("unix_seconds(rated_at)").collect()]
    assert seconds == [1650778791000, None]


def test_cosine_of_the_greatest_ratings(spark, tmp_path):
    """Sums of products of 32-bit ratings may exceed 64 bits."""
    lines = [f"U{u}::{item}::2147483647" for u in range(4) for item in ("A", "B")]
    raw_lines(spark, lines).write.parquet(str(tmp_path / "rating_lines.parquet"))
    row = item_pair_cosine_similarity(spark, str(tmp_path)).first()
    assert (row.n_common, round(row.cosine, 12)) == (4, 1.0)
