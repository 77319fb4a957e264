# Ratings below are made up for these tests.
import random

import numpy as np
import pytest

from quarry.operators.leniency import PENALTY, fair_scores


def exact_scores(rows):
    """Scores from solving the whole linear system at once."""
    users, items = (sorted({r[i] for r in rows}) for i in (0, 1))
    ratings = np.array([r[2] for r in rows], float)
    a = np.zeros((len(rows), len(users) + len(items)))
    for n, (user, item, _) in enumerate(rows):
        a[n, users.index(user)] = a[n, len(users) + items.index(item)] = 1
    solved = np.linalg.solve(a.T @ a + PENALTY * np.eye(a.shape[1]), a.T @ (ratings - ratings.mean()))
    return dict(zip(items, ratings.mean() + solved[len(users):]))


def test_scores_match_the_exact_solution(spark):
    rng = random.Random(5)
    rows = [(f"u{u}", f"m{m}", rng.randint(1, 5)) for u in range(40) for m in range(30) if rng.random() < 8 / (m + 4)]
    got = {r.item: r for r in fair_scores(spark.createDataFrame(rows, "user_id string, item string, rating int")).collect()}
    exact = exact_scores(rows)
    assert {item: r.score for item, r in got.items()} == pytest.approx(exact, rel=1e-4)
    assert got["m0"].n_ratings == sum(r[1] == "m0" for r in rows)


@pytest.mark.parametrize("rows,expected", [([], {}), ([("u", "m", 4), ("v", "m", 4)], {"m": 4.0})])
def test_no_ratings_and_equal_ratings(spark, rows, expected):
    got = fair_scores(spark.createDataFrame(rows, "user_id string, item string, rating int")).collect()
    assert {r.item: r.score for r in got} == expected
