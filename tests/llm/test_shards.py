"""The uniform shuffle into shards of exact size."""

from collections import Counter

import numpy as np
import pytest

from quarry.llm import shards


def test_matrix_rows_fit_together():
    partition_sizes = np.array([5, 0, 130, 1, 64, 300])
    shard_sizes = np.array([72, 72, 72, 71, 71, 71, 71])
    rows = [shards.counts_to_shards(p, partition_sizes, shard_sizes, 3) for p in range(6)]
    assert [r.sum() for r in rows] == partition_sizes.tolist()
    assert sum(rows).tolist() == shard_sizes.tolist()
    assert min(r.min() for r in rows) >= 0


@pytest.mark.parametrize("good, bad, draws", [(7, 12, 9), (1, 500, 20), (40, 3, 30), (5000, 20_000, 900)])
def test_draws_follow_the_hypergeometric_law(good, bad, draws):
    rng = np.random.default_rng(1)
    drawn = np.array([shards.hypergeometric(good, bad, draws, rng) for _ in range(4000)])
    expected = rng.hypergeometric(good, bad, draws, 100_000)
    assert abs(drawn.mean() - expected.mean()) < 5 * expected.std() / 4000 ** 0.5 + 1e-9
    assert abs(drawn.std() - expected.std()) < 0.06 * expected.std() + 0.01
    assert drawn.min() >= max(0, draws - bad) and drawn.max() <= min(good, draws)


def test_draws_from_more_rows_than_numpy_allows():
    rng = np.random.default_rng(1)
    drawn = [shards.hypergeometric(10**10, 39 * 10**10, 2 * 10**11, rng) for _ in range(20)]
    assert abs(np.mean(drawn) - 5 * 10**9) < 10**6


def test_every_row_gets_its_own_slot(spark, monkeypatch, tmp_path):
    monkeypatch.setattr(shards, "CELL_ROWS", 10)
    rows = [(i % 50, None if i % 9 == 0 else "x" * (i % 7), "kept", -1) for i in range(203)] + [(None, "y" * 10**6, None, -1)]
    spark.createDataFrame(rows, "doc_id long, text string, cell string, shard int").repartition(5) \
        .write.parquet(str(tmp_path / "rows"))
    table = spark.read.parquet(str(tmp_path / "rows"))
    placed = shards.shuffle_into_shards(table, 7)
    assert placed.columns == ["doc_id", "text", "cell", "shard", "slot"]
    found = placed.collect()
    assert sorted(Counter(r["shard"] for r in found).values()) == [29] * 6 + [30]
    for shard in range(7):
        slots = sorted(r["slot"] for r in found if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert Counter((r["doc_id"], r["text"], r["cell"]) for r in found) == Counter(r[:3] for r in rows)
    again = shards.shuffle_into_shards(table, 7).collect()
    assert sorted(map(repr, again)) == sorted(map(repr, found))
    assert shards.shuffle_into_shards(table.limit(0), 7).count() == 0


def test_each_place_is_equally_likely(spark):
    rows = spark.range(0, 12, 1, 3)
    seen = Counter((r["id"], r["shard"]) for seed in range(60)
                   for r in shards.shuffle_into_shards(rows, 3, seed).collect())
    assert len(seen) == 36 and 5 <= min(seen.values()) and max(seen.values()) <= 38


def test_document_shards(spark, data_root):
    from zlib import crc32
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    placed = shards.document_shards(spark, f"{data_root}/odd").collect()
    assert len(placed) == spark.read.parquet(f"{data_root}/odd/documents.parquet").count()
    for r in placed:
        text = texts[r["doc_id"]].encode()
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (len(text) + 16, crc32(text), "rows", None)
