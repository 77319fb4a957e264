"""Bounded-memory summaries: MinHash signatures and locality-sensitive banding.

A MinHash signature of a set holds, for each of ``n_hashes`` hash functions,
the least hash of any member. Two sets agree on one position with probability
equal to their Jaccard similarity, so the share of agreeing positions
estimates it. Signatures are built with one minimum per hash function, which
Spark aggregates partially on every partition: a key with a huge set costs
n_hashes numbers per partition, never the set itself.

Banding splits a signature into ``bands`` runs of ``rows`` positions; keys
that agree on a whole band become candidate pairs. A pair with similarity s is
a candidate with probability 1 - (1 - s^rows)^bands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def minhash_signatures(members: DataFrame, key: str, member: str, n_hashes: int,
                       seed: int = 0) -> DataFrame:
    """(key, sig ARRAY<BIGINT>) with ``n_hashes`` minimum hashes per key."""
    hashed = members.select(key, F.xxhash64(member).alias("h"))
    least = [F.min(F.xxhash64("h", F.lit(j + seed))) for j in range(n_hashes)]
    return hashed.groupBy(key).agg(F.array(*least).alias("sig"))


def band_candidates(signatures: DataFrame, key: str, bands: int, rows: int) -> DataFrame:
    """Distinct (key1, key2) with key1 < key2 that agree on at least one band."""
    band_hashes = F.array(*[
        F.struct(F.lit(b).alias("band"),
                 F.xxhash64(F.slice("sig", b * rows + 1, rows)).alias("bucket"))
        for b in range(bands)])
    buckets = signatures.select(key, F.inline(band_hashes))
    left = buckets.select(F.col(key).alias("k1"), "band", "bucket")
    right = buckets.select(F.col(key).alias("k2"), "band", "bucket")
    return (left.join(right, ["band", "bucket"]).where(F.col("k1") < F.col("k2"))
            .select("k1", "k2").distinct())


def signature_similarity(sig1, sig2, n_hashes: int):
    """Share of positions where two signatures agree."""
    agree = F.zip_with(sig1, sig2, lambda a, b: F.when(a == b, 1).otherwise(0))
    return F.aggregate(agree, F.lit(0), lambda acc, x: acc + x) / F.lit(float(n_hashes))


def exact_pair_jaccard(candidates: DataFrame, members: DataFrame, key: str,
                       member: str) -> DataFrame:
    """(k1, k2, jaccard) computed exactly for the candidate pairs only.

    ``members`` is unique on (key, member). Each candidate is expanded by the
    members of its smaller set, which are looked up in the larger one, so a very
    large set is never copied for its small partners.
    """
    sizes = members.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    n1, n2 = (sizes.select(F.col(key).alias(k), F.col("n").alias(n)) for k, n in (("k1", "n1"), ("k2", "n2")))
    first_is_smaller = F.col("n1") <= F.col("n2")
    sized = candidates.join(n1, "k1").join(n2, "k2").select(
        "*", F.when(first_is_smaller, F.col("k1")).otherwise(F.col("k2")).alias("small"),
        F.when(first_is_smaller, F.col("k2")).otherwise(F.col("k1")).alias("large"))
    few = members.select(F.col(key).alias("small"), F.col(member).alias("m"))
    many = members.select(F.col(key).alias("large"), F.col(member).alias("m"), F.lit(1).alias("shared"))
    common = (sized.join(few, "small").join(many, ["large", "m"], "left")
              .groupBy("k1", "k2", "n1", "n2").agg(F.count("shared").alias("common")))
    return common.select("k1", "k2", (F.col("common") / (F.col("n1") + F.col("n2") - F.col("common")))
                         .alias("jaccard"))
