"""Operators that compare documents with each other, with a benchmark or with rules."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import decontaminate, live_index, simhash, url_rules

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, score string, hash string"


def documents(spark, texts):
    """Rows with columns whose names the operators use for their own."""
    return spark.createDataFrame([(i, text, "en", "s", 1, "x", "y") for i, text in texts], DOCUMENTS)


# Made-up texts: nulls, empty and long texts, repeated rows and a row without an id.
ODD = [(1, None), (2, ""), (3, "One TWO"), (4, "one two"), (4, "one two"), (None, "ONE two"), (5, "É"), (6, "é"),
       (7, "word " * 20_000), (None, "alone here")]


def test_exact_duplicates_of_odd_rows(spark):
    rows = live_index.exact_duplicates(documents(spark, ODD)).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in rows) == [
        (0, 0, 1, True), (0, 4, 4, False), (1, 2, 2, False), (2, 2, 2, True), (3, 4, 4, False),
        (4, 4, 4, True), (4, 4, 4, True), (5, 5, 1, True), (6, 6, 1, True), (7, 7, 1, True)]
    assert live_index.exact_duplicates(documents(spark, [])).count() == 0


def test_live_index_follows_a_dictionary():
    draw, index, expected = random.Random(1), live_index.LiveIndex(buckets=2), {}
    for _ in range(20_000):
        digest = f"{draw.randrange(3000) * 0x9E3779B97F4A7C15 % 2**64:016x}" + "0" * 48
        if draw.random() < 0.3:
            index.remove(digest)
            expected.pop(digest, None)
        else:
            doc_id = draw.randrange(10**6)
            index.add(digest, doc_id)
            old = expected.get(digest, (doc_id, 0))
            expected[digest] = max(old[0], doc_id), old[1] + 1
    assert {digest: (keep, size) for digest, keep, size in index.records()} == expected


def test_index_update_removes_then_adds(spark):
    digests = lambda rows: spark.createDataFrame(rows, "doc_id long, text string").select(
        "doc_id", live_index.text_digest(F.col("text")).alias("text_sha256"))
    index = live_index.build_index(digests([(1, "a"), (2, "A"), (3, "b"), (4, "c")]))
    updated = live_index.update_index(index, digests([(0, "a"), (0, "b")]), digests([(9, "b"), (2, "c")]))
    assert sorted((r.keep_id, r.group_size) for r in updated.collect()) == [(4, 2), (9, 1)]


def test_links_match_all_pairs(spark):
    draw = random.Random(2)
    centres = [draw.getrandbits(64) for _ in range(20)]
    values = {centre ^ sum({1 << draw.randrange(64) for _ in range(draw.randrange(5))}) for centre in centres * 15}
    signed = [v - (1 << 64) if v >> 63 else v for v in values]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint long")).collect()

    def groups(pairs):
        root = {v: v for v in signed}
        for a, b in pairs:
            old, new = root[a], root[b]
            root = {v: new if r == old else r for v, r in root.items()}
        return {frozenset(v for v in signed if root[v] == r) for r in root.values()}

    near = [(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 2]
    assert groups((row.a, row.b) for row in links) == groups(near)


def test_cells_of_fingerprints_are_not_broadcast(spark, tmp_path):
    spark.range(1000).withColumnRenamed("id", "fingerprint").write.parquet(str(tmp_path / "fingerprints"))
    links = simhash.near_links(spark.read.parquet(str(tmp_path / "fingerprints")))
    assert "BroadcastHashJoin" not in links._jdf.queryExecution().executedPlan().toString()


def test_near_duplicates_of_odd_rows(spark):
    rows = simhash.near_duplicates(documents(spark, ODD)).collect()
    assert len(rows) == len(ODD)
    component = {row.doc_id: row.component_id for row in rows if row.doc_id}
    assert component == {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 6, 7: 7}
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


QUESTION = "If Tom buys 12 red apples and then Tom eats 3 of the apples how many does Tom have at the end of the day"


def test_changed_questions_are_found_if_consistent(spark):
    changed = QUESTION.replace("Tom", "Ann").replace("12", "15")
    mixed = QUESTION.replace("then Tom", "then Bob").replace("does Tom", "does Eve")
    docs = documents(spark, [*ODD, (20, f"Before. {QUESTION}. After"), (21, f"Xx yy, {changed}!"), (22, mixed),
                             (23, QUESTION[:40])])
    benchmark = spark.createDataFrame([(5, QUESTION), (5, QUESTION), (6, None), (7, "too short")],
                                      "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id, r.changed_values) for r in found) == [(20, 5, 0), (21, 5, 2)]
    assert decontaminate.find_leaks(documents(spark, []), benchmark).count() == 0


def test_one_inconsistent_value_leaves_the_other_windows(spark):
    item = ("A farmer packs 5 red apples and 5 green pears into every box before the truck leaves for the market "
            "where a baker buys half of the boxes and gives the rest to the school")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = decontaminate.find_leaks(documents(spark, [(1, item.replace("5 green", "7 green"))]), benchmark).collect()
    assert [(r.doc_id, r.changed_values) for r in found] == [(1, 1)] and 0.5 < found[0].share < 1


NAMES = "Ada Bela Caro Dino Edda Fritz Gesa Hanno Ilka Jonas Karla Linus"


def test_short_items_and_long_parts_are_found(spark):
    item = ("A farmer packs red apples and green pears into every box before the truck leaves for the market "
            "where a baker buys half of the boxes and gives the rest to the school that stands behind the old mill")
    benchmark = spark.createDataFrame([(1, item), (2, "What is the capital of France?"), (3, "What is 12 times 13?"),
                                       (4, "Photosynthesis equation"), (5, NAMES)], "item_id long, text string")
    docs = documents(spark, [(1, " ".join(item.split()[:14])), (2, " ".join(item.split()[:12])),
                             (3, "Quiz. What is the capital of France? Paris"), (4, "what is 12 times 13"),
                             (5, "So what is 12 times 14 then"), (6, "the capital of France"),
                             (7, "the photosynthesis equation says"), (8, "photosynthesis has an equation"),
                             (9, f"Members: {NAMES}."), (10, " ".join(reversed(NAMES.split())))])
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (3, 2), (4, 3), (7, 4), (9, 5)]


def test_repeated_phrases_count_once(spark):
    phrase = "the old mill beside the river grinds corn"
    docs = documents(spark, [(1, " and so on ".join([phrase] * 6)), (2, phrase + " for every village in this valley")])
    benchmark = spark.createDataFrame([(1, phrase + " for every village in this valley")], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert [(r.doc_id, r.share) for r in found] == [(2, 1.0)]


@pytest.mark.parametrize("url,host,path,rule,verdict", [
    ("http://WWW.Example.com/en/1?x#y", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
    ("https://a.example.com/en/", "a.example.com", "/en/", "example.com/en/", "block"),
    ("https://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("ftp://x.net/fr/a://b", "x.net", "/fr/a://b", "net/fr/", "block"),
    ("http://x.com?q=/", "x.com", "", None, None), ("no scheme", "", "", None, None), (None, "", "", None, None)])
def test_fixed_url_rules(spark, url, host, path, rule, verdict):
    pages = spark.createDataFrame([(1, url)], "page_id long, url string")
    row = url_rules.judge_urls(pages).first()
    assert (row.host, row.path, row.rule) == (host, path, rule)
    assert row.verdict == (verdict or url_rules.DEFAULT_VERDICT)


def test_mined_url_rules_judge_the_rest(spark):
    urls = [f"http://a{i}.net/es/{i}" for i in range(20)] + [f"http://b{i}.com/de/{i}" for i in range(20)]
    urls += ["http://c.org/es/7", "http://c.org/de/7", None]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {row.page_id: row.verdict for row in url_rules.judge_urls(pages).collect()}
    assert len(verdicts) == 43 and (verdicts[40], verdicts[41]) == ("block", "allow")


def test_narrow_url_rules_do_not_spread(spark):
    urls = [f"http://example.com/en/{i}" for i in range(20)] + [f"http://b{i}.com/de/{i}" for i in range(20)]
    urls += [f"http://site{i}.org/en/{i}" for i in range(30)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = {row.page_id: row.verdict for row in url_rules.judge_urls(pages).collect()}
    assert [verdicts[i] for i in range(len(urls))] == ["block"] * 20 + ["allow"] * 50


def test_pipeline_keeps_clean_documents_and_columns(spark, data_root):
    draw = random.Random(3)
    words = [" ".join(draw.choice("the of and house river stone cloud bread".split()) + str(draw.randrange(90))
                      for _ in range(60)) for _ in range(4)]
    docs = documents(spark, [(1, words[0]), (2, words[0].upper()), (3, words[1]), (4, words[2]), (5, "123 !!"),
                             (6, None), (None, words[3])])
    kept = docs
    for name, step in corpus_pipeline.STAGES:
        kept = step(spark, kept, f"{data_root}/sf0.001")
        if name != "piece encoding":
            assert kept.columns == docs.columns
    assert sorted(row.doc_id or 0 for row in kept.collect()) == [0, 2, 3, 4]
    for _, step in corpus_pipeline.STAGES:
        assert step(spark, docs.limit(0), f"{data_root}/sf0.001").count() == 0


def test_pipeline_judges_rows_with_missing_and_repeated_ids(spark, data_root):
    item = spark.read.parquet(f"{data_root}/sf0.001/benchmark.parquet").where("length(text) > 150").first().text
    draw = random.Random(5)
    a, b, c = (" ".join(f"w{draw.randrange(10_000)}" for _ in range(60)) for _ in range(3))
    texts = lambda step, rows: sorted((r.doc_id or 0, r.text) for r in step(
        spark, documents(spark, rows), f"{data_root}/sf0.001").collect())
    rows = [(None, a), (None, a), (3, a), (4, b), (4, b), (5, b), (5, c)]
    assert texts(corpus_pipeline.drop_exact_copies, rows) == sorted([(3, a), (5, b), (5, c)])
    assert texts(corpus_pipeline.drop_near_copies, rows) == sorted([(3, a), (4, b), (5, c)])
    assert texts(corpus_pipeline.drop_benchmark_leaks, [(None, item), (1, item), (1, a)]) == [(1, a)]


def test_pipeline_runs_on_tables_and_keeps_clashing_columns(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{source}/documents.parquet").limit(80)
    docs = docs.unionByName(docs.limit(5)).withColumn("row_number", F.col("doc_id") + 70).withColumn("piece_ids", F.lit(1))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.read.parquet(f"{source}/benchmark.parquet").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert 20 < len(kept) <= 80 and len({r.doc_id for r in kept}) == len(kept)
    assert all(r.row_number == r.doc_id + 70 and len(r.piece_ids) > 0 for r in kept)
