# The raw lines below, malformed ones included, are made up for these tests.
from pyspark.sql import functions as F

from support import raw_lines
from quarry.functions.fields import split_fields
from quarry.sources.layouts import EDGES, MARKS, RATINGS, STUDENTS, malformed_rows, typed_rows


def reasons(spark, layout, lines):
    bad = malformed_rows(raw_lines(spark, lines), layout).orderBy("line_id").collect()
    return {r.line: r.reason for r in bad}


def test_split_drops_trailing_empty_fields(spark):
    df = spark.createDataFrame([(s,) for s in ["a,b,,", "a,,b", ",a", "", ",,,"]], "line string")
    got = [r.f for r in df.select(split_fields(F.col("line"), ",").alias("f")).collect()]
    assert got == [["a", "b"], ["a", "", "b"], ["", "a"], [""], [""]]


def test_double_colon_split_scans_left_to_right(spark):
    lines = ["a::b::4:::", "u::m::3::::", "u::m:::::", "::x::", "u::::m::"]
    df = spark.createDataFrame([(s,) for s in lines], "line string")
    got = [r.f for r in df.select(split_fields(F.col("line"), "::").alias("f")).collect()]
    assert got == [["a", "b", "4", ":"], ["u", "m", "3"], ["u", "m", "", ":"], ["", "x"],
                   ["u", "", "m"]]


def test_malformed_students(spark):
    got = reasons(spark, STUDENTS, ["", "7", "7,", "7,,", "1,Ann", "id,name", "2,Voss, Kael"])
    assert got == {"": "too_few_fields", "7": "too_few_fields", "7,": "too_few_fields",
                   "7,,": "too_few_fields"}


def test_malformed_marks(spark):
    lines = ["1,70", "1, 70,80", "id,a1,a2", "1,+70,-5", "1,72.5,1", "1,99999999999,1",
             "1,70,80\r", "1,70,80,late", "1,2147483647,-2147483648"]
    assert reasons(spark, MARKS, lines) == {
        "1,70": "too_few_fields", "1, 70,80": "bad_integer", "id,a1,a2": "bad_integer",
        "1,72.5,1": "bad_integer", "1,99999999999,1": "bad_integer", "1,70,80\r": "bad_integer"}
    typed = typed_rows(raw_lines(spark, lines), MARKS).orderBy("line_id").collect()
    assert [(r.assign_1, r.assign_2) for r in typed] == [(70, -5), (70, 80),
                                                         (2147483647, -2147483648)]


def test_ratings_fields_and_time(spark):
    lines = ["U1::M1", "U1::M1::4.5", "U1::(7)::+4::1650778791::x", "U2::M2::6",
             "U3::M3::2::abc", "U4::M4::3\r"]
    assert reasons(spark, RATINGS, lines) == {"U1::M1": "too_few_fields",
                                              "U1::M1::4.5": "bad_integer",
                                              "U4::M4::3\r": "bad_integer"}
    typed = typed_rows(raw_lines(spark, lines), RATINGS).orderBy("line_id").collect()
    assert [(r.user_id, r.item, r.rating) for r in typed] == [("U1", "(7)", 4), ("U2", "M2", 6),
                                                              ("U3", "M3", 2)]
    assert typed[0].rated_at.year == 2022 and typed[1].rated_at is None
    assert typed[2].rated_at is None


def test_edges_keep_ids_byte_exact(spark):
    lines = ["A,B", "A,B,2147483648", " N5,N5,+5", "N5,N6,21.0", "N5,N6,-3,road"]
    assert reasons(spark, EDGES, lines) == {"A,B": "too_few_fields",
                                            "A,B,2147483648": "bad_integer",
                                            "N5,N6,21.0": "bad_integer"}
    typed = typed_rows(raw_lines(spark, lines), EDGES).orderBy("line_id").collect()
    assert [(r.src, r.dst, r.weight) for r in typed] == [(" N5", "N5", 5), ("N5", "N6", -3)]
