# Input files below are made up for this test.
import os

from quarry.cli import main


def read_parts(folder):
    return "".join(open(os.path.join(folder, p), encoding="utf-8").read()
                   for p in sorted(os.listdir(folder)) if p.startswith("part-"))


def test_jobs_from_text_files(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("to be or\nnot to be\n", encoding="utf-8")
    main(["word-count", str(tmp_path / "in"), str(tmp_path / "wc")])
    assert read_parts(tmp_path / "wc") == "be\t2\nnot\t1\nor\t1\nto\t2\n"

    (tmp_path / "students.csv").write_text("1,Ann\n2,Bo\n", encoding="utf-8")
    (tmp_path / "marks.csv").write_text("1,70,80\n3,1,2\n1,75,85\n", encoding="utf-8")
    main(["student-marks", str(tmp_path / "students.csv"), str(tmp_path / "marks.csv"),
          str(tmp_path / "sm")])
    assert read_parts(tmp_path / "sm" / "report") == "1\tAnn 75 85\n2\tBo -1 -1\n3\t 1 2\n"

    (tmp_path / "edges.txt").write_text("N0,A,1\nA,B,2\nN0,A,5\nC,D,1\n", encoding="utf-8")
    main(["shortest-paths", "N0", str(tmp_path / "edges.txt"), str(tmp_path / "sp")])
    assert read_parts(tmp_path / "sp" / "report") == "A,5,N0-A\nB,7,N0-A-B\nC,-1\nD,-1\n"


def test_reruns_report_their_own_input(spark, tmp_path):
    edges, out = tmp_path / "edges.txt", tmp_path / "sp"
    edges.write_text("N0,A,1\nA,B,2\n", encoding="utf-8")
    main(["shortest-paths", "N0", str(edges), str(out)])
    main(["shortest-paths", "A", str(edges), str(out)])
    assert read_parts(out / "report") == "B,2,A-B\nN0,-1\n"
    edges.write_text("N0,A,1\nA,B,7\n", encoding="utf-8")
    main(["shortest-paths", "N0", str(edges), str(out)])
    assert read_parts(out / "report") == "A,1,N0-A\nB,8,N0-A-B\n"
    main(["shortest-paths", "N0", str(edges), str(out), "--cap", "5"])
    assert read_parts(out / "report") == "A,1,N0-A\nB,-1\n"

    ratings, pairs = tmp_path / "ratings.txt", tmp_path / "pairs"
    ratings.write_text("1::10::4\n1::20::5\n", encoding="utf-8")
    main(["co-rated-pairs", str(ratings), str(pairs)])
    first = read_parts(pairs / "report")
    ratings.write_text("1::10::4\n1::20::5\n2::10::3\n2::20::1\n", encoding="utf-8")
    main(["co-rated-pairs", str(ratings), str(pairs)])
    assert read_parts(pairs / "report") not in ("", first)

    main(["user-histories", str(ratings), str(tmp_path / "histories")])
    lines = read_parts(tmp_path / "histories" / "report").splitlines()
    assert [line.split("\t")[0] for line in lines] == ["1", "2"]
