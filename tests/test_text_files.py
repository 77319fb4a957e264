# Input files below are made up for this test.
from quarry.sources.text_files import read_raw_line_files


def test_lines_keep_their_order_when_a_file_is_read_by_many_tasks(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    contents = {"b.txt": [f"b{i}" * (i % 7) for i in range(900)], "a.txt": ["x", "", "y"], "c.txt": []}
    for name, lines in contents.items():
        (folder / name).write_text("".join(line + "\n" for line in lines), encoding="utf-8")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        found = read_raw_line_files(spark, str(folder))
        rows = sorted(tuple(r) for r in found.select("line_id", "file_name", "line_no", "line").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = [(name, k, line) for name in sorted(contents) for k, line in enumerate(contents[name], 1)]
    assert [(r[1].rsplit("/", 1)[1], r[2], r[3]) for r in rows] == expected
    assert [r[0] for r in rows] == list(range(1, len(expected) + 1))
