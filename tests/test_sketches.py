# Rater sets below are generated for these tests.
import random

from pyspark.sql import functions as F

from quarry.operators.sketches import (band_candidates, exact_pair_jaccard, minhash_signatures,
                                      signature_similarity)


def jaccard(a, b):
    return len(a & b) / len(a | b)


def test_minhash_banding_finds_overlapping_sets(spark):
    rng = random.Random(11)
    users = [f"u{i}" for i in range(400)]
    sets = {}
    for g in range(12):
        base = set(rng.sample(users, 30))
        for k in range(3):
            keep = {u for u in sorted(base) if rng.random() < 0.85}
            sets[f"g{g}-{k}"] = keep | set(rng.sample(users, 3))
    for i in range(20):
        sets[f"x{i}"] = set(rng.sample(users, 25))
    rows = [(item, u) for item, members in sets.items() for u in members]
    members = spark.createDataFrame(rows, "item string, user_id string").repartition(4)
    sigs = minhash_signatures(members, "item", "user_id", 128)
    cand = band_candidates(sigs, "item", 32, 4)
    s1 = sigs.select(F.col("item").alias("k1"), F.col("sig").alias("s1"))
    s2 = sigs.select(F.col("item").alias("k2"), F.col("sig").alias("s2"))
    est = {(r.k1, r.k2): r.e for r in cand.join(s1, "k1").join(s2, "k2").select(
        "k1", "k2", signature_similarity(F.col("s1"), F.col("s2"), 128).alias("e")).collect()}
    found = {k: v for k, v in est.items() if v >= 0.5}
    items = sorted(sets)
    exact = {(a, b): jaccard(sets[a], sets[b]) for i, a in enumerate(items) for b in items[i + 1:]}
    high = [k for k, v in exact.items() if v >= 0.6]
    assert high
    assert sum(k in found for k in high) >= 0.95 * len(high)
    assert sum(exact[k] < 0.4 for k in found) <= 0.05 * len(found)
    assert sum(abs(v - exact[k]) <= 0.1 for k, v in found.items()) >= 0.95 * len(found)


def test_candidates_are_scored_exactly(spark):
    rows = [("a", "u1"), ("a", "u2"), ("a", "u3"), ("b", "u2"), ("b", "u3"), ("c", "u9")]
    members = spark.createDataFrame(rows, "item string, user_id string")
    cand = spark.createDataFrame([("a", "b"), ("a", "c")], "k1 string, k2 string")
    got = {(r.k1, r.k2): r.jaccard for r in exact_pair_jaccard(cand, members, "item", "user_id")
           .collect()}
    assert got == {("a", "b"): 2 / 3, ("a", "c"): 0.0}
