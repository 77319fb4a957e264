"""Operators that judge or encode each document, against plain Python versions."""

import hashlib
import math
import random
import re
import string
import time
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from quarry.llm import cross_entropy, language, pieces, secret_scan, token_files, toxicity
from quarry.session import checkpoint_root

# Made-up texts: null, empty, blanks only, markers, no letters, repeated rows and a long text.
ODD = [None, "", "  \n ", "a▁ b ", "  two  blanks ", "12 !?", "One two\tthree <s> É\u0301", "One two\tthree <s> É\u0301",
       "x" * 200, "lorem Ipsum dolor " * 3000, "<|endoftext|> it's\x0085 ΑΣ"]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(i, text, i % 2 == 0) for i, text in enumerate(ODD)],
                                 "doc_id long, text string, in_target boolean").cache()


def test_pieces_equal_the_library(spark):
    model = pieces.load_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    draw = random.Random(8)
    texts = [*ODD, "▁", "▁▁", " ▁", "a ▁", "▁ ", " ", *("".join(draw.choices("▁▁  ab\n1", k=k % 9)) for k in range(600))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", pieces.encode(F.col("text"), model).alias("piece")).select(
        "doc_id", "piece.*", pieces.decode(F.col("piece.ids"), model).alias("again")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert row.ids == library.encode(texts[row.doc_id] or "")
        assert row.decoded == row.again == library.decode(row.ids)


def test_pieces_of_a_batch_are_handed_over_in_slices():
    texts = [None, *["lorem ipsum " * 50_000] * 4, ""]
    parts = list(pieces.encoded_slices(iter([pa.array(texts)]), pieces.load_model()))
    assert [len(part) for part in parts] == [3, 2, 1]
    assert [text for part in parts for text in part.field("decoded").to_pylist()] == [
        text or "" for text in texts]


def test_words_share_their_pieces_and_keep_the_ids_of_the_library():
    tokenizer = token_files.load_tokenizer()
    library = tokenizers.Tokenizer.from_str(tokenizer)
    cut, ids_of = token_files.chunk_encoder(tokenizer)
    assert set(cut("Word, word! (WORD)\n")) == {"word", ",", "!", "(", ")"}
    # Texts made up for this test.
    for text in ["", "It's 42°, they'RE 'sure'...", "Élan ÀÉ straße--x_1\t中文字 Жук", "e\u0301a \u0130I\u03a3 a\u00a0b ½",
                 "A<|endoftext|>b c", "\u0301x 'S''ll\x0b\x0c\r\n\x1fq"]:
        assert [i for ids in ids_of(cut(text)) for i in ids] == library.encode(text, add_special_tokens=False).ids


def test_token_files_keep_ids_and_positions(spark, odd, tmp_path):
    tokenizer = token_files.load_tokenizer()
    library = tokenizers.Tokenizer.from_str(tokenizer)
    token_files.write_token_files(odd.orderBy(F.desc("doc_id")), str(tmp_path / "tokens"), tokenizer)
    rows = token_files.read_token_files(spark, str(tmp_path / "tokens")).withColumn(
        "crc", token_files.ids_crc32(F.col("ids"))).orderBy("doc_id").collect()
    start = 0
    for row, text in zip(rows, ODD, strict=True):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        assert (row.ids, row.start, row.n_tokens) == (ids, start, len(ids))
        assert row.crc == zlib.crc32(np.array(ids, "<u4").tobytes())
        start += len(ids)
    token_files.write_token_files(odd.limit(0), str(tmp_path / "none"), tokenizer)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0


def test_language_gradients_match_differences():
    draw = np.random.default_rng(0)
    weights = lambda *shape: draw.standard_normal(shape) * 0.5
    n = language.HIDDEN
    network = language.Network(("a", "b"), *(language.Direction(weights(3 * n, 256), weights(3 * n, n)) for _ in range(2)),
                               weights(2, 2 * n + 1))
    octets, truth = draw.integers(97, 110, (5, 7)), draw.integers(0, 2, 7)
    parameters = [*network.forward, *network.backward, network.output]
    for weight, gradient in zip(parameters, language.loss_and_gradients(network, octets, truth)[1]):
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        kept, losses = weight[at], []
        for change in (1e-3, -1e-3):
            weight[at] = kept + change
            losses.append(language.loss_and_gradients(network, octets, truth)[0])
        weight[at] = kept
        assert math.isclose((losses[0] - losses[1]) / 2e-3, gradient[at], rel_tol=1e-2, abs_tol=1e-5)


def test_languages_of_held_out_and_odd_texts(spark, data_root, odd):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    network = language.learn(docs)
    found = docs.where(language.is_held_out(F.col("doc_id"))).select(
        "lang", language.identify(F.col("text"), network).alias("found")).select("lang", "found.*").collect()
    assert np.mean([row.lang == row.lang_pred for row in found]) > 0.95
    odd_rows = odd.select("doc_id", language.identify(F.col("text"), network).alias("found")).collect()
    assert {row.doc_id for row in odd_rows if row.found.lang_pred == "und"} == {0, 1, 2, 5}
    assert language.learn(docs.limit(0)) is None


def brute_secrets(text):
    kinds = [("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
              lambda m: len(m[2]) >= 6),
             ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 24)]
    return [(m.start(), rank, name, m.end()) for rank, (name, pattern, fits) in enumerate(kinds)
            for m in re.finditer(pattern, text or "") if fits(m)]


def test_secrets_match_plain_patterns(spark):
    # Credentials made up for this test.
    texts = [*ODD, "secret: token: abcdefgh", 'é PassWord = "hunter22x" \x01 AKIA' + "A1" * 9 + "x",
             "token=" + "0a" * 20 + " " + "0a" * 20, "key Zx9Qv2Lm8Rt4Yw7Kp1Ns5Bd3 and 2024-01-01/notes-and-more-notes",
             "123e4567-e89b-12d3-a456-426614174000"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in secret_scan.find_secrets(docs).collect():
        assert [(s.start, s.rank, s.kind, s.end) for s in row.base] == sorted(brute_secrets(texts[row.doc_id]))
        assert [s.value for s in row.added] == (
            ["Zx9Qv2Lm8Rt4Yw7Kp1Ns5Bd3"] if row.doc_id == len(texts) - 2 else [])


def test_window_entropy_matches_counts(spark):
    values = ["a" * 30, "abcdefghijklmnopqrstuvwxyz", "0a1b" * 9 + "ZYXWVUTSRQPONM", "short"]
    rows = spark.createDataFrame(list(enumerate(values)), "i int, value string").select(
        "i", secret_scan.window_entropy(F.col("value")).alias("bits")).collect()
    for row in rows:
        windows = [values[row.i][k:k + 20] for k in range(len(values[row.i]) - 19)]
        entropy = [-sum(c / 20 * math.log2(c / 20) for c in Counter(w).values()) for w in windows]
        assert math.isclose(row.bits, max(entropy, default=0.0), abs_tol=1e-9)


def test_strings_of_a_million_characters_are_scanned(spark):
    # Strings made up for this test: parts of words and numbers, and random key characters.
    draw = random.Random(6)
    texts = ["item-7-" * 143_000, "".join(draw.choices(string.ascii_letters + string.digits + "+/", k=1_000_000)), "a1" * 500_000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    began = time.monotonic()
    found = {r.doc_id: [(s.start, s.end) for s in r.added] for r in secret_scan.find_secrets(docs).collect()}
    assert found == {0: [], 1: [(0, 1_000_000)], 2: []}
    assert time.monotonic() - began < 60
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_maximal_segments_match_recursive_definition():
    def expected(weights, start, end):
        best = max(((sum(weights[i:j]), i, j) for i in range(start, end) for j in range(i + 1, end + 1)),
                   default=(0, 0, 0))
        if best[0] <= 1e-12:
            return []
        return [*expected(weights, start, best[1]), best[1:], *expected(weights, best[2], end)]

    draw = np.random.default_rng(0)
    for _ in range(200):
        weights = draw.normal(-0.2, 1, draw.integers(0, 14))
        assert [s[:2] for s in toxicity.maximal_segments(weights)] == expected(weights.tolist(), 0, len(weights))


def test_toxicity_of_held_out_and_odd_texts(spark, data_root, odd):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    model = toxicity.learn(docs, labels)
    held = toxicity.score(docs.where(toxicity.is_held_out(F.col("doc_id"))), model).join(labels, "doc_id").collect()
    toxic, clean = ([row.score for row in held if row.toxic == kind] for kind in (1, 0))
    assert np.mean([a > b for a in toxic for b in clean]) > 0.85
    assert np.mean([score >= 0.7 for score in clean]) < 0.05
    assert all(0 <= row.score <= 1 for row in toxicity.score(odd, model).collect())
    assert toxicity.learn(docs, labels.limit(0)) is None


@pytest.mark.parametrize("frequent", [3, 500_000])
def test_losses_match_plain_counting(spark, odd, monkeypatch, frequent):
    monkeypatch.setattr(cross_entropy, "FREQUENT_KEYS", frequent)
    # Made-up words, more of them than a table of 2 ** 18 places can tell apart.
    many = " ".join(f"w{i}" for i in range(300_000))
    texts = [*ODD, many, many[:1000]]
    docs = odd.union(spark.createDataFrame([(i, texts[i], i % 2 == 0) for i in range(len(ODD), len(texts))], odd.schema))
    got = {row.doc_id: row for row in cross_entropy.score(docs).collect()}
    words = [["<start>", *(text or "").lower().split(), "<end>"] for text in texts]
    size = len({w for doc in words for w in doc[1:]})
    for k, own in enumerate(words):
        for column, chosen in (("loss_background", range(len(texts))), ("loss_target", range(0, len(texts), 2))):
            others = [words[i] for i in chosen if i != k]
            single = Counter(w for doc in others for w in doc)
            double = Counter(pair for doc in others for pair in zip(doc, doc[1:]))
            total = sum(single.values()) - single["<start>"]
            shares = [(double[a, b] + 5 * (single[b] + 1) / (total + size)) / (single[a] + 5)
                      for a, b in zip(own, own[1:])]
            assert math.isclose(got[k][column], -np.mean(np.log(shares)), rel_tol=1e-6), (k, column)
    assert cross_entropy.score(odd.limit(0)).count() == 0


def test_losses_do_not_depend_on_blocks_and_stage_less_than_the_text(spark, data_root, monkeypatch):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(
        "doc_id", "text", (F.col("doc_id") % 3 == 0).alias("in_target"))

    def losses(rows):
        return {row.doc_id: (row.loss_target, row.loss_background) for row in cross_entropy.score(rows).collect()}

    def staged():
        return sum(f.stat().st_size for f in Path(checkpoint_root(spark)).rglob("*") if f.is_file())

    before, whole = staged(), losses(docs.coalesce(1))
    assert staged() - before < docs.agg(F.sum(F.octet_length("text"))).first()[0]
    monkeypatch.setattr(cross_entropy, "RANGE_WORDS", 1_000)
    dealt = losses(docs.repartition(5))
    assert dealt.keys() == whole.keys() and len(whole) == docs.count()
    assert all(np.allclose(dealt[k], whole[k], rtol=1e-9) for k in whole)


def test_digests_of_the_piece_query(spark, data_root):
    library = sentencepiece.SentencePieceProcessor(model_proto=pieces.load_model())
    texts = {row.doc_id: row.text for row in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()}
    for row in pieces.piece_digests(spark, f"{data_root}/sf0.001").collect():
        ids = library.encode(texts[row.doc_id] or "")
        assert row.ids_sha256 == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()
