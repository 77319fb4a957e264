# Student and mark lines below are made up for these tests.
import os

from support import raw_lines
from quarry.plans.students import match_stray_marks, merge_students_marks, report_lines, student_marks_job
from quarry.sources.layouts import MARKS, STUDENTS, typed_rows


def test_merge_example(spark):
    students = typed_rows(raw_lines(spark, ["1,Ann", "2,Bo Li", "10,Cy"]), STUDENTS)
    marks = typed_rows(raw_lines(spark, ["1,70,80", "3,55,65", "10,1,2", "10,90,95"]), MARKS)
    lines = sorted(r.line for r in report_lines(merge_students_marks(students, marks)).collect())
    assert lines == ["1\tAnn 70 80", "10\tCy 90 95", "2\tBo Li -1 -1", "3\t 55 65"]


def test_name_never_blanks_marks_and_flags(spark):
    students = typed_rows(raw_lines(spark, ["7,,x", "7,Al", "8,Bea"]), STUDENTS)
    marks = typed_rows(raw_lines(spark, ["7,10,20", "9,1,1"]), MARKS)
    rows = {r.id: r for r in merge_students_marks(students, marks).collect()}
    assert (rows["7"].name, rows["7"].assign_1, rows["7"].assign_2) == ("Al", 10, 20)
    assert (rows["8"].has_student, rows["8"].has_marks) == (True, False)
    assert (rows["9"].has_student, rows["9"].has_marks, rows["9"].name) == (False, True, "")
    assert set(rows) == {"7", "8", "9"}


def test_report_job_writes_ordered_lines_and_quarantine(spark, tmp_path):
    out = tmp_path / "out"
    student_marks_job(spark, raw_lines(spark, ["1,Ann", "", "10,Cy"]),
                      raw_lines(spark, ["1,70,80", "3,x,65"]), str(out / "report"),
                      quarantine_path=str(out / "quarantine"))
    parts = sorted(p for p in os.listdir(out / "report") if p.startswith("part-"))
    text = "".join(open(out / "report" / p, encoding="utf-8").read() for p in parts)
    assert text == "1\tAnn 70 80\n10\tCy -1 -1\n"
    bad = spark.read.parquet(str(out / "quarantine")).collect()
    assert sorted((r.source, r.reason) for r in bad) == [("mark_lines", "bad_integer"),
                                                         ("student_lines", "too_few_fields")]


def test_union_inputs_gives_one_record_shape(spark):
    from quarry.operators.merge import union_inputs
    students = typed_rows(raw_lines(spark, ["1,Ann"]), STUDENTS).select("id", "name")
    marks = typed_rows(raw_lines(spark, ["1,70,80", "2,5,6"]), MARKS).select(
        "id", "assign_1", "assign_2")
    rows = sorted(tuple(r) for r in union_inputs(
        students, marks, {"name": "", "assign_1": -1, "assign_2": -1}).collect())
    assert rows == [("1", "", 70, 80), ("1", "Ann", -1, -1), ("2", "", 5, 6)]


def test_stray_marks_find_the_student_meant(spark):
    students = typed_rows(raw_lines(spark, ["Ab1,Ann", "x,Bo", "X,Cy", "q,Di", "ÉA,Ed"]), STUDENTS)
    marks = typed_rows(raw_lines(spark, ["\u2003ab1\xa0,1,2", " x,3,4", "q,5,6", "Q,7,8", "Q,9,9", "éa,1,1", "zz,0,0"]), MARKS)
    rows = {tuple(r) for r in match_stray_marks(students, marks).collect()}
    assert rows == {("\u2003ab1\xa0", "Ab1", 1, False, 1, 2), (" x", None, 2, None, 3, 4), ("Q", "q", 1, True, 9, 9),
                    ("éa", "ÉA", 1, False, 1, 1), ("zz", None, 0, None, 0, 0)}
