"""Toxic passages as maximum-scoring segments of word log-odds.

Each word's weight is the log-odds of meeting it in a toxic rather than in a
clean document, with a Dirichlet prior in proportion to the word's share of all
documents, so that rare words do not stand out by chance. Word beginnings have weights too,
which covers inflected and compound forms; of a word's weights the most
significant one counts. Words without any count slightly against toxicity. One pass over a text then finds all its maximal
segments, the stretches whose weights sum up highest.

The best segment of harmless text follows an extreme-value distribution: the
number expected to reach a score by chance falls exponentially with the score and
rises with the length of the text. All passages of which less than one is expected
count towards a document, each by the logarithm of that number, and a logistic curve
turns their sum into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.chunks import MAX_CHUNKS, ChunkIndex, slices
from quarry.llm.joins import checked
from quarry.session import stage
from quarry.sources.tables import read_table

#: Labelled documents of each class that the weights are learned from.
SAMPLE_DOCUMENTS = 5_000
#: Weight of the prior against that of the sample, and the z-score from which a word counts.
PRIOR_SHARE, LEAST_Z = 0.1, 3.0
#: Letters of the word beginnings that have weights.
BEGINNINGS = range(4, 9)
#: What each word without a weight takes off a segment's score.
DRIFT = 0.15
#: A passage is significant if fewer are expected by chance in its text.
SIGNIFICANT = 0.01
TOXIC_FROM = 0.7
EDGE = r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$"


class Model(NamedTuple):
    """Weights and z-scores of words and beginnings (which end in ``*``), the
    extreme-value scale and factor, and the logistic curve."""
    weights: dict[str, tuple[float, float]]
    decay: float
    factor: float
    slope: float
    offset: float


def plain(word: str) -> str:
    """The word in lower case without what is neither letter nor digit at its ends."""
    start, end = 0, len(word)
    while start < end and not word[start].isalnum():
        start += 1
    while end > start and not word[end - 1].isalnum():
        end -= 1
    return word[start:end].lower()


def weight_of(word: str, weights: dict[str, tuple[float, float]]) -> float:
    """The weight of the word or beginning of it that has the greatest z-score, or zero."""
    word = plain(word)
    known = [weights[form] for form in (word, *(word[:k] + "*" for k in BEGINNINGS)) if form in weights]
    return max(known, key=lambda pair: abs(pair[1]))[0] if known else 0.0


def maximal_segments(weights: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (start, end, score), end exclusive, in linear time.

    Each positive weight starts as a segment and is joined with the nearest
    earlier one that has a lower sum before it, if that raises the score.
    """
    sums = np.concatenate([[0.0], np.cumsum(weights)])
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, earlier lower one
    for i in np.flatnonzero(weights > 0).tolist():
        start, end, low, high = i, i + 1, float(sums[i]), float(sums[i + 1])
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= low:
                at = found[at][4]
            if at < 0 or found[at][3] >= high:
                break
            start, low, earlier = found[at][0], found[at][2], found[at][4]
            del found[at:]
            at = earlier
        found.append((start, end, low, high, at))
    return [(start, end, high - low) for start, end, low, high, _ in found]


def passages(text: Column, weights: dict[str, tuple[float, float]]) -> Column:
    """The maximal segments of a text: structs (start, end, weight), counted in words."""

    @F.arrow_udf("struct<n_words:int,passages:array<struct<start:int,end:int,weight:double>>>")
    def segments(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        index, known = ChunkIndex(), np.empty(0)
        for texts in batches:
            lists: list = []
            for group in slices(texts):
                if len(index) > MAX_CHUNKS:
                    index, known = ChunkIndex(), known[:0]
                before = len(index)
                numbers, sizes = index.number(t.split() for t in group)
                fresh = [weight_of(word, weights) - DRIFT for word in index.since(before)]
                known = np.concatenate([known, fresh])
                ends = np.cumsum(sizes)
                for start, end in zip((ends - sizes).tolist(), ends.tolist()):
                    found = maximal_segments(known[numbers[start:end]])
                    lists.append({"n_words": end - start, "passages": [
                        {"start": a, "end": b, "weight": weight} for a, b, weight in found]})
            yield pa.array(lists, pa.struct([("n_words", pa.int32()), ("passages", pa.list_(pa.struct(
                [("start", pa.int32()), ("end", pa.int32()), ("weight", pa.float64())])))]))

    return segments.asNondeterministic()(text)


def word_weights(labelled: DataFrame) -> dict[str, tuple[float, float]]:
    """(log-odds, z-score) of the significant words and beginnings in rows (text, toxic)."""
    toxic, clean = (labelled.where(F.col("toxic") == kind).count() for kind in (1, 0))
    if not toxic or not clean:
        return {}
    words = F.array_distinct(F.transform(F.split("text", r"\s+"), lambda w: F.lower(F.regexp_replace(w, EDGE, ""))))
    forms = F.array_distinct(F.flatten(F.transform(words, lambda w: F.array(w, *(
        F.concat(F.substring(w, 1, k), F.lit("*")) for k in BEGINNINGS)))))
    counts = (labelled.select("toxic", F.explode(forms).alias("form"))
              .groupBy("form").agg(F.sum("toxic").alias("t"), F.sum(1 - F.col("toxic")).alias("c"))
              .where("form NOT IN ('', '*')"))
    prior = (F.col("t") + F.col("c")) * PRIOR_SHARE
    odds = lambda n, total: F.log((n + prior) / (total - n + PRIOR_SHARE * (toxic + clean) - prior + 0.5))
    delta = odds(F.col("t"), toxic) - odds(F.col("c"), clean)
    spread = F.sqrt(1 / (F.col("t") + prior) + 1 / (F.col("c") + prior))
    rows = (counts.select("form", delta.alias("weight"), (delta / spread).alias("z"))
            .where(F.abs("z") >= LEAST_Z).collect())
    return {row["form"]: (row["weight"], row["z"]) for row in rows}


def extreme_values(best: np.ndarray, length: np.ndarray) -> tuple[float, float]:
    """(decay, factor) such that factor * length * exp(-decay * x) segments of harmless
    text are expected to score x or more, fitted to the best segments of such texts."""
    decay = 1.0
    for _ in range(20):
        spread = float(np.std(best - np.log(length) / decay)) if len(best) > 1 else 0.0
        decay = np.clip(np.pi / np.sqrt(6) / max(spread, 0.1), 0.2, 5.0)
    return float(decay), float(len(best) / max((length * np.exp(-decay * best)).sum(), 1e-9))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic curve, by Newton steps with a light penalty."""
    features, beta = np.column_stack([x, np.ones_like(x)]), np.zeros(2)
    for _ in range(50):
        share = 1 / (1 + np.exp(-np.clip(features @ beta, -30, 30)))
        slope = features.T @ (y - share) - 1e-2 * beta
        curve = features.T @ (features * (share * (1 - share))[:, None]) + 1e-2 * np.eye(2)
        beta += np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(beta[0]), float(beta[1])


def is_held_out(doc_id: Column) -> Column:
    """A fixed third of all ids, and rows without one, that nothing is learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(True))


def learn(docs: DataFrame, labels: DataFrame) -> Model | None:
    """Weights and calibration from up to SAMPLE_DOCUMENTS labelled documents of each
    class, those with the smallest hashes of doc_id; None if a class has none."""
    usable = labels.where(F.col("toxic").isin(0, 1) & ~is_held_out(F.col("doc_id"))).select("doc_id", "toxic")
    chosen = stage(usable.where("toxic = 1").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS).union(
        usable.where("toxic = 0").orderBy(F.xxhash64("doc_id")).limit(SAMPLE_DOCUMENTS)), "toxic-labels")
    labelled = stage(docs.where("text IS NOT NULL").select("doc_id", "text").join(
        checked(chosen), "doc_id").select("text", "toxic"), "toxic-sample")
    weights = word_weights(labelled)
    if not weights:
        return None
    found = stage(labelled.select("toxic", passages(F.col("text"), weights).alias("_found")), "toxic-passages")
    clean = np.array(found.where("toxic = 0").select(
        "_found.n_words", F.coalesce(F.array_max("_found.passages.weight"), F.lit(0.0))).collect(), float)
    decay, factor = extreme_values(clean[:, 1], np.maximum(clean[:, 0], 1))
    judged = np.array(found.select("toxic", _evidence(decay, factor)).collect(), float)
    return Model(weights, decay, factor, *_logistic(judged[:, 1], judged[:, 0]))


def _surprise(weight: Column, decay: float, factor: float) -> Column:
    """Minus the logarithm of the number of passages of this weight expected by chance."""
    return weight * decay - F.log(F.greatest("_found.n_words", F.lit(1)) * factor)


def _evidence(decay: float, factor: float) -> Column:
    """The surprises of all passages that are no matter of chance, summed; if there are
    none, that of the best passage, which is negative."""
    surprises = F.transform("_found.passages", lambda p: _surprise(p["weight"], decay, factor))
    best = F.coalesce(F.array_max(surprises), _surprise(F.lit(0.0), decay, factor))
    return F.when(best <= 0, best).otherwise(
        F.aggregate(surprises, F.lit(0.0), lambda total, x: total + F.greatest(x, F.lit(0.0))))


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """``docs`` with ``score``, the probability of being toxic, and ``toxic_passages``.

    The passages are the significant ones, with their place in words, weight
    and the number expected by chance. Null and empty texts are scored as texts
    without any passage. Without a model all scores are zero. Repeated rows are
    each scored; an empty table gives an empty result.
    """
    if model is None:
        none = F.array().cast("array<struct<start:int,end:int,weight:double,expected:double>>")
        return docs.withColumns({"score": F.lit(0.0), "toxic_passages": none})
    expected = lambda weight: F.exp(-_surprise(weight, model.decay, model.factor))
    evidence = _evidence(model.decay, model.factor)
    return docs.withColumn("_found", passages(F.col("text"), model.weights)).withColumns({
        "score": 1 / (1 + F.exp(-(evidence * model.slope + model.offset))),
        "toxic_passages": F.filter(F.transform("_found.passages", lambda p: F.struct(
            p["start"].alias("start"), p["end"].alias("end"), p["weight"].alias("weight"),
            expected(p["weight"]).alias("expected"))), lambda p: p["expected"] < SIGNIFICANT)}).drop("_found")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is to be toxic, and its toxic passages."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score(docs.select("doc_id", "text"), learn(docs, read_table(spark, tables_dir, "labels")))
    return scored.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "toxic_passages")
