# Rating lines below are made up for these tests.
import itertools
import random

import pytest

from quarry.plans import ratings
from support import raw_lines


def plain_rules(baskets, least):
    """Every set of items counted, and every rule between its members."""
    n = len(baskets)
    items = sorted(set().union(*baskets.values()))
    count = lambda chosen: sum(set(chosen) <= basket for basket in baskets.values())
    counts = {c: count(c) for size in range(1, len(items) + 1) for c in itertools.combinations(items, size)}
    return {(tuple(i for i in chosen if i != item), item):
            (both, both / counts[tuple(i for i in chosen if i != item)],
             both / counts[tuple(i for i in chosen if i != item)] / (counts[(item,)] / n))
            for chosen, both in counts.items() if both >= least and len(chosen) > 1 for item in chosen}


@pytest.mark.parametrize("users", [40, 3])
def test_rules_match_counting_every_set(spark, tmp_path, users):
    draw = random.Random(4)
    items = ["10", "9", "é", "Z", "a b", "7"]
    baskets = {f"u{u}": {i for k, i in enumerate(items) if draw.random() < 0.9 - k * 0.12} or {"9"} for u in range(users)}
    lines = [f"{u}::{i}::3" for u, basket in baskets.items() for i in basket] + ["u0::(9)::4", "bad"]
    baskets["u0"].add("9")
    raw_lines(spark, lines).write.parquet(str(tmp_path / "rating_lines.parquet"))
    found = {(tuple(r.antecedent), r.consequent): (r.n_users, r.confidence, r.lift)
             for r in ratings.item_association_rules(spark, str(tmp_path)).collect()}
    expected = plain_rules(baskets, 5)
    assert found.keys() == expected.keys() and bool(expected) == (users == 40)
    assert all(found[key] == pytest.approx(expected[key]) for key in expected)
    assert users < 40 or max(len(a) for a, _ in expected) >= 2
