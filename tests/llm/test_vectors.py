"""Vector codes and hard negatives, against versions that compare everything."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.llm import hard_negatives, vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, codes string, score string, vector string"


def rows_of(n, width, seed=1, classes=3):
    """Made-up vectors with close copies, ties and rows that can't be used."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    rows = []
    for i in range(n):
        vector = centres[i % 6] * rng.choice([0.5, 1.0, 2.0]) + rng.choice([0.0, 0.02, 0.5]) * rng.normal(size=width)
        rows.append((i, [float(np.float32(x)) for x in vector], int(rng.integers(classes)), "c", "s", "v"))
    rows += [(n, None, 1, None, None, None), (n + 1, [None] * width, 1, "", "", ""),
             (n + 2, [float("nan")] * width, 1, "", "", ""), (n + 3, [float("inf")] * width, 2, "", "", ""),
             (n + 4, [0.0] * width, None, "", "", ""), (n + 5, [0.0] * width, 0, "", "", "")]
    return rows


def usable(rows):
    return [r for r in rows if r[1] and all(x is not None and np.isfinite(x) for x in r[1])]


def whole(rows):
    return np.floor(np.array([r[1] for r in rows]) * 256).astype(np.int64)


def plain_codes(vectors, parts, entries, rounds):
    """Every part compared with every entry in every round."""
    parts_of = vectors.reshape(len(vectors), parts, -1)
    books = parts_of[:entries].copy()
    for last in range(rounds + 1):
        distances = ((parts_of[:, None] - books[None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=1)
        if last == rounds:
            return codes, distances.min(axis=1).sum(axis=1), books.transpose(1, 0, 2)
        for p in range(parts):
            for e in range(len(books)):
                own = parts_of[codes[:, p] == e, p]
                if len(own):
                    books[e, p] = own.sum(axis=0) // len(own)


@pytest.mark.parametrize("n, rounds", [(200, 2), (200, 6), (9, 2)])
def test_codes_match_full_comparison(spark, n, rounds):
    rows = rows_of(n, 8)
    found, books = vector_codes.compress(spark.createDataFrame(rows, VECTORS), parts=4, entries=16, rounds=rounds)
    kept = usable(rows)
    codes, errors, expected = plain_codes(whole(kept), 4, 16, rounds)
    assert (books == expected).all()
    assert {r["vec_id"]: (r["codes"], r["error"]) for r in found.collect()} == {
        row[0]: (c.tolist(), int(e)) for row, c, e in zip(kept, codes, errors)}


def test_codes_of_repeated_rows_and_of_none(spark):
    rows = usable(rows_of(20, 8))
    found, _ = vector_codes.compress(spark.createDataFrame(rows * 2, VECTORS), parts=4, entries=5)
    assert sorted(r["vec_id"] for r in found.collect()) == sorted([r[0] for r in rows] * 2)
    found, books = vector_codes.compress(spark.createDataFrame([], VECTORS))
    assert found.count() == 0 and books.size == 0


def test_embedding_codes(spark, data_root):
    table = spark.read.parquet(f"{data_root}/odd/embeddings.parquet").collect()
    kept = sorted(usable([(r["vec_id"], r["embedding"], r["label"]) for r in table]), key=lambda r: r[0])
    codes, errors, books = plain_codes(whole(kept), 16, 64, 2)
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = {label: int(sum(e for r, e in zip(kept, errors) if r[2] == label)) for label in {r[2] for r in kept}}
    found = {tuple(r) for r in vector_codes.embedding_codes(spark, f"{data_root}/odd").collect()}
    assert found == {(r[0], bytes(c.tolist()).hex(), int(e), by_label[r[2]], digest)
                     for r, c, e in zip(kept, codes, errors)}


def plain_negatives(rows, every):
    rows = [r for r in usable(rows) if r[2] is not None]
    vectors, ids, labels = whole(rows), np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    found = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[a]
        order = [i for i in np.lexsort((ids, -scores)) if i != a]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            fits = [i for i in order if labels[i] != labels[a]
                    and 80 * scores[p] <= 100 * scores[i] <= 100 * scores[p]][:5]
            found |= {(int(ids[a]), int(ids[p]), k + 1, int(ids[i]), int(scores[p]), int(scores[i]))
                      for k, i in enumerate(fits)}
    return found


@pytest.mark.parametrize("width, anchors_at_once", [(3, 7), (16, 50_000)])
def test_negatives_match_full_comparison(spark, monkeypatch, width, anchors_at_once):
    monkeypatch.setattr(hard_negatives, "BLOCK_ANCHORS", anchors_at_once)
    rows = rows_of(400, width)
    # The last repeats a vec_id and the vector of row 8: only its lesser label takes part.
    table = spark.createDataFrame(rows + [(8, rows[8][1], 9, "", "", "")], VECTORS)
    found = hard_negatives.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    expected = plain_negatives(rows, 10)
    assert len(expected) > 100
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected


def test_coordinate_ranges_leave_few_candidates():
    rng = np.random.default_rng(3)
    vectors = np.floor(rng.normal(size=(5000, 16)) * 256).astype(np.int64)
    anchors = vectors[:40]
    needed = 0.97 * (anchors ** 2).sum(axis=1)
    vectors = np.floor(vectors / np.sqrt((vectors ** 2).sum(axis=1))[:, None] * 1000).astype(np.int64)
    needed = needed / np.sqrt((anchors ** 2).sum(axis=1)) * 1000
    scores = anchors @ vectors.T
    seen, tried = set(), 0
    for at, rows, found in hard_negatives.Bucket(vectors).pairs(anchors, needed):
        tried += len(rows)
        assert (scores[at, rows] == found).all()
        seen |= {pair for pair, s in zip(zip(at.tolist(), rows.tolist()), found) if s >= needed[pair[0]]}
    assert seen == {(int(a), int(r)) for a, r in zip(*np.nonzero(scores >= needed[:, None]))}
    assert len(seen) >= 40 and tried < 0.02 * scores.size


def test_negatives_of_an_empty_table(spark):
    assert hard_negatives.hard_negatives(spark.createDataFrame([], VECTORS), F.col("vec_id") % 10 == 0).count() == 0
