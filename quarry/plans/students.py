"""Student and marks tables: the one-row-per-id merge and its reports.

Students come from lines ``id,name`` and marks from ``id,assign_1,assign_2``.
On each side the valid line with the greatest line_id wins for an id. The
merge keeps the sides apart, so a student's name never blanks its marks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.merge import fill_missing, full_outer_merge, last_per_key, top_k, union_inputs
from quarry.plans.ingest import ingest_marks, ingest_students
from quarry.plans.layout_sql import VALID_MARKS_SQL, VALID_STUDENTS_SQL
from quarry.session import stage
from quarry.sources.layouts import MARKS, STUDENTS, typed_rows
from quarry.sources.sinks import write_table, write_text_report

TOP_STUDENTS_K = 10
#: All characters that Unicode counts as white space.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")
MISSING = {"name": "", "assign_1": -1, "assign_2": -1}


def latest_students(students: DataFrame) -> DataFrame:
    return last_per_key(students, ["id"], ["name"])


def latest_marks(marks: DataFrame) -> DataFrame:
    return last_per_key(marks, ["id"], ["assign_1", "assign_2"])


def merge_students_marks(students: DataFrame, marks: DataFrame) -> DataFrame:
    """(id, name, assign_1, assign_2, has_student, has_marks), one row per id."""
    merged = full_outer_merge(latest_students(students), latest_marks(marks), "id",
                              "has_student", "has_marks")
    return fill_missing(merged, MISSING).select(
        "id", "name", "assign_1", "assign_2", "has_student", "has_marks")


def report_lines(merged: DataFrame) -> DataFrame:
    """Adds ``line``: id, a tab, then 'name assign_1 assign_2'."""
    value = F.concat_ws(" ", "name", F.col("assign_1").cast("string"),
                        F.col("assign_2").cast("string"))
    return merged.select("id", "name", "assign_1", "assign_2",
                         F.concat_ws("\t", "id", value).alias("line"))


def merged_student_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_students_marks(ingest_students(spark, tables_dir), ingest_marks(spark, tables_dir))


def student_marks_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, name, assign_1, assign_2, line) with defaults for a missing side."""
    return report_lines(merged_student_marks(spark, tables_dir))


def all_student_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, name, assign_1, assign_2): every valid student and mark line in the
    layout of the merged report, with defaults for what its input lacks."""
    students = ingest_students(spark, tables_dir).select("id", "name")
    marks = ingest_marks(spark, tables_dir).select("id", "assign_1", "assign_2")
    return union_inputs(students, marks, {"name": "", "assign_1": -1, "assign_2": -1})


def record_history(students: DataFrame, marks: DataFrame) -> DataFrame:
    """(id, valid_from, valid_to, name, assign_1, assign_2): every state of each merged record.

    At any instant a record holds the lines with the greatest line_id that have landed
    by then. A line that changes no value starts no period; the current one has no end.
    """
    lines = students.select("id", "landed_at", F.struct("line_id", "name").alias("s")).unionByName(
        marks.select("id", "landed_at", F.struct("line_id", "assign_1", "assign_2").alias("m")),
        allowMissingColumns=True)
    by_time = Window.partitionBy("id").orderBy("landed_at")  # rows of one instant see each other
    states = lines.select("id", "landed_at", F.max("s").over(by_time).alias("s"), F.max("m").over(by_time).alias("m"))
    states = fill_missing(states.select("id", "landed_at", "s.name", "m.assign_1", "m.assign_2").distinct(), MISSING)
    record = F.struct("name", "assign_1", "assign_2")
    starts = states.withColumn("changed", ~record.eqNullSafe(F.lag(record).over(by_time))).where("changed")
    return starts.select("id", F.col("landed_at").alias("valid_from"), F.lead("landed_at").over(by_time).alias("valid_to"),
                         "name", "assign_1", "assign_2")


def student_record_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each merged student record changed as lines arrived, written as a table."""
    return stage(record_history(ingest_students(spark, tables_dir), ingest_marks(spark, tables_dir)), "record-history")


def unmatched_student_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, side) for ids present among students or marks but not both."""
    students = ingest_students(spark, tables_dir).select("id").distinct()
    marks = ingest_marks(spark, tables_dir).select("id").distinct()
    merged = full_outer_merge(students, marks, "id", "s", "m")
    return (merged.where(F.col("s") != F.col("m"))
            .select("id", F.when(F.col("s"), "student_only").otherwise("marks_only").alias("side")))


def match_stray_marks(students: DataFrame, marks: DataFrame) -> DataFrame:
    """(id, student_id, n_alike, has_own_marks, assign_1, assign_2) for each id with marks but no student.

    Ids are alike if only case or surrounding white space tells them apart.
    ``student_id`` is the student meant, if exactly one is alike, and
    ``has_own_marks`` tells whether that student has marks under the right id too.
    """
    known, latest = students.select("id").distinct(), latest_marks(marks)
    alike = F.lower(F.btrim("id", F.lit(WHITE_SPACE))).alias("plain_id")
    # Marks first: has_own_marks comes with the students' own ids, without another look at the marks.
    owners = known.join(latest.select("id", F.lit(True).alias("own")), "id", "left").groupBy(alike).agg(
        F.count("*").alias("n_alike"), F.min("id").alias("student_id"), F.first("own").isNotNull().alias("own"))
    only = F.col("n_alike") == 1
    return latest.join(known, "id", "left_anti").withColumn("plain_id", alike).join(owners, "plain_id", "left").select(
        "id", F.when(only, F.col("student_id")).alias("student_id"), F.coalesce("n_alike", F.lit(0)).alias("n_alike"),
        F.when(only, F.col("own")).alias("has_own_marks"), "assign_1", "assign_2")


def stray_mark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The student meant by each id that has marks but no student."""
    return match_stray_marks(ingest_students(spark, tables_dir), ingest_marks(spark, tables_dir))


def assignment_mark_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(assignment, n_ids, mean, min_mark, max_mark) over the latest marks per id."""
    marks = latest_marks(ingest_marks(spark, tables_dir))
    stats = marks.agg(
        F.count("assign_1").alias("n1"), F.avg("assign_1").alias("mean1"),
        F.min("assign_1").alias("min1"), F.max("assign_1").alias("max1"),
        F.count("assign_2").alias("n2"), F.avg("assign_2").alias("mean2"),
        F.min("assign_2").alias("min2"), F.max("assign_2").alias("max2"))

    def row(i):
        return F.struct(F.lit(i).alias("assignment"), F.col(f"n{i}").alias("n_ids"),
                        F.col(f"mean{i}").alias("mean"), F.col(f"min{i}").alias("min_mark"),
                        F.col(f"max{i}").alias("max_mark"))

    return stats.select(F.inline(F.array(row(1), row(2))))


def top_students(spark: SparkSession, tables_dir: str, k: int = TOP_STUDENTS_K) -> DataFrame:
    """(rank, id, name, total) for the k ids with both sides and the highest total."""
    merged = merged_student_marks(spark, tables_dir).where("has_student AND has_marks")
    scored = merged.select(
        "id", "name", (F.col("assign_1").cast("bigint") + F.col("assign_2")).alias("total"))
    return top_k(scored, [F.col("total").desc(), F.col("id")], k).select(
        F.col("rank").cast("int"), "id", "name", "total")


def conflicting_student_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(id, n_lines, n_names, latest_name) for ids whose valid lines disagree on the name."""
    students = ingest_students(spark, tables_dir)
    return (students.groupBy("id")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("name").alias("n_names"),
                 F.max_by("name", "line_id").alias("latest_name"))
            .where(F.col("n_names") >= 2))


def student_marks_job(spark: SparkSession, student_raw: DataFrame, mark_raw: DataFrame,
                      report_path: str, table_path: str | None = None,
                      quarantine_path: str | None = None) -> None:
    """Merge raw student and mark lines; write the report ordered by id bytes,
    optionally the merged table and the quarantined lines."""
    from quarry.sources.layouts import malformed_rows
    merged = merge_students_marks(typed_rows(student_raw, STUDENTS), typed_rows(mark_raw, MARKS))
    if table_path:
        write_table(merged, table_path)
    if quarantine_path:
        write_table(malformed_rows(student_raw, STUDENTS).unionByName(
            malformed_rows(mark_raw, MARKS)), quarantine_path)
    write_text_report(report_lines(merged), "line", ["id"], report_path)


_LATEST_STUDENTS = (f"SELECT id, arg_max(name, line_id) AS name FROM ({VALID_STUDENTS_SQL}) "
                    f"GROUP BY id")
_LATEST_MARKS = (f"SELECT id, arg_max(assign_1, line_id) AS assign_1, "
                 f"arg_max(assign_2, line_id) AS assign_2 FROM ({VALID_MARKS_SQL}) GROUP BY id")

MERGED_STUDENT_MARKS_SQL = f"""
SELECT coalesce(s.id, m.id) AS id, coalesce(s.name, '') AS name,
       coalesce(m.assign_1, -1) AS assign_1, coalesce(m.assign_2, -1) AS assign_2,
       s.id IS NOT NULL AS has_student, m.id IS NOT NULL AS has_marks
FROM ({_LATEST_STUDENTS}) s FULL OUTER JOIN ({_LATEST_MARKS}) m ON s.id = m.id
"""

ALL_STUDENT_RECORDS_SQL = f"""
SELECT id, name, -1 AS assign_1, -1 AS assign_2 FROM ({VALID_STUDENTS_SQL})
UNION ALL SELECT id, '', assign_1, assign_2 FROM ({VALID_MARKS_SQL})
"""

STUDENT_MARKS_REPORT_SQL = f"""
SELECT id, name, assign_1, assign_2,
       id || chr(9) || name || ' ' || assign_1 || ' ' || assign_2 AS line
FROM ({MERGED_STUDENT_MARKS_SQL})
"""

UNMATCHED_STUDENT_IDS_SQL = f"""
SELECT id, CASE WHEN has_student THEN 'student_only' ELSE 'marks_only' END AS side
FROM ({MERGED_STUDENT_MARKS_SQL}) WHERE has_student <> has_marks
"""

STRAY_MARK_MATCHES_SQL = f"""
WITH s AS (SELECT id, lower(trim(id, '{WHITE_SPACE}')) AS plain_id FROM ({_LATEST_STUDENTS})),
m AS (SELECT *, lower(trim(id, '{WHITE_SPACE}')) AS plain_id FROM ({_LATEST_MARKS})),
f AS (SELECT m.id, m.assign_1, m.assign_2, count(s.id) AS n_alike, min(s.id) AS one
      FROM m LEFT JOIN s USING (plain_id) WHERE m.id NOT IN (SELECT id FROM s) GROUP BY ALL)
SELECT id, CASE WHEN n_alike = 1 THEN one END AS student_id, n_alike,
       CASE WHEN n_alike = 1 THEN one IN (SELECT id FROM m) END AS has_own_marks, assign_1, assign_2
FROM f
"""

ASSIGNMENT_MARK_SUMMARY_SQL = f"""
SELECT 1 AS assignment, count(assign_1)::BIGINT AS n_ids, avg(assign_1) AS mean,
       min(assign_1) AS min_mark, max(assign_1) AS max_mark FROM ({_LATEST_MARKS})
UNION ALL
SELECT 2, count(assign_2)::BIGINT, avg(assign_2), min(assign_2), max(assign_2)
FROM ({_LATEST_MARKS})
"""

TOP_STUDENTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total DESC, id) AS INTEGER) AS rank, id, name, total
FROM (SELECT id, name, CAST(assign_1 AS BIGINT) + assign_2 AS total
      FROM ({MERGED_STUDENT_MARKS_SQL}) WHERE has_student AND has_marks)
ORDER BY total DESC, id LIMIT {TOP_STUDENTS_K}
"""

CONFLICTING_STUDENT_IDS_SQL = f"""
SELECT id, count(*)::BIGINT AS n_lines, count(DISTINCT name)::BIGINT AS n_names,
       arg_max(name, line_id) AS latest_name
FROM ({VALID_STUDENTS_SQL}) GROUP BY id HAVING count(DISTINCT name) >= 2
"""

STUDENT_RECORD_HISTORY_SQL = f"""
WITH l AS (
  SELECT id, landed_at, line_id AS s, name, NULL AS m, NULL AS assign_1, NULL AS assign_2 FROM ({VALID_STUDENTS_SQL})
  UNION ALL SELECT id, landed_at, NULL, NULL, line_id, assign_1, assign_2 FROM ({VALID_MARKS_SQL})),
t AS (SELECT DISTINCT id, landed_at FROM l),
r AS (
  SELECT t.id, t.landed_at, coalesce(arg_max(name, s), '') AS name, coalesce(arg_max(assign_1, m), -1) AS assign_1,
         coalesce(arg_max(assign_2, m), -1) AS assign_2
  FROM t JOIN l ON t.id = l.id AND l.landed_at <= t.landed_at GROUP BY t.id, t.landed_at),
c AS (
  SELECT *, lag(name || '/' || assign_1 || '/' || assign_2) OVER (PARTITION BY id ORDER BY landed_at) AS before FROM r)
SELECT id, landed_at AS valid_from, lead(landed_at) OVER (PARTITION BY id ORDER BY landed_at) AS valid_to,
       name, assign_1::INTEGER AS assign_1, assign_2::INTEGER AS assign_2
FROM c WHERE before IS DISTINCT FROM name || '/' || assign_1 || '/' || assign_2
"""
