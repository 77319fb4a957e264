# The texts below are made up for these tests.
import os

import pyarrow.parquet as pq

from quarry.operators import index
from quarry.plans.text import inverted_index
from support import corpus


def test_positions_count_a_line_once(spark):
    lines = corpus(spark, ["b a  b", "", "   ", "a"])
    rows = index.word_positions(lines.union(lines)).collect()
    assert {r.word: [tuple(p) for p in r.positions] for r in rows} == {
        "a": [(1, 2), (4, 1)], "b": [(1, 1), (1, 4)], "": [(1, 3), (2, 1)]}
    assert index.word_positions(corpus(spark, ["x"]).limit(0)).count() == 0


def test_a_word_is_found_in_one_folder(spark, tmp_path):
    path = str(tmp_path / "index")
    lines = corpus(spark, [f"w{i} common" for i in range(500)])
    index.write_index(index.word_positions(lines), path)
    found = index.look_up(spark, path, "w77")
    assert [(r.word, [tuple(p) for p in r.positions]) for r in found.collect()] == [("w77", [(78, 1)])]
    assert "PartitionFilters: [isnotnull(folder" in found._jdf.queryExecution().toString()
    assert len(os.listdir(path)) > 30 and index.look_up(spark, path, "none").count() == 0
    assert index.read_index(spark, path).count() == 501


def test_inverted_index_holds_every_token_once(spark, data_root):
    folder = f"{data_root}/odd"
    rows = {(r["doc_name"], r["line_no"]): r["line"] for r in pq.read_table(f"{folder}/corpus_lines.parquet").to_pylist()}
    expected = {}
    for (doc, line_no), line in rows.items():
        tokens = [""] if line == "" else line.rstrip(" ").split(" ") if line.strip(" ") else []
        for position, word in enumerate(tokens, 1):
            expected.setdefault((word, doc), []).append((line_no, position))
    found = {(r.word, r.doc_name): [tuple(p) for p in r.positions] for r in inverted_index(spark, folder).collect()}
    assert found == {key: sorted(places) for key, places in expected.items()}
