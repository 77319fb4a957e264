"""Typed views of raw delimited lines, with malformed lines set aside.

Each raw table holds one row per delivered text line, with provenance columns
(line_id, file_name, line_no, landed_at). A layout names the leading fields of
a line and which of them are 32-bit integers. ``parse_lines`` adds the typed
columns and a ``reason`` that is NULL for a valid line:

* ``too_few_fields`` - fewer fields remain after trailing empties are dropped
* ``bad_integer``    - a needed integer field is not a sign plus digits in 32 bits

Extra fields are ignored and text fields are kept byte for byte.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.fields import epoch_seconds, int32, split_fields

PROVENANCE = ("line_id", "file_name", "line_no", "landed_at")


@dataclass(frozen=True)
class LineLayout:
    source: str
    delimiter: str
    fields: tuple[str, ...]
    integer_fields: tuple[str, ...] = ()
    # Name for an optional field after ``fields`` read as epoch seconds (NULL if absent).
    epoch_field: str | None = None

    @property
    def columns(self) -> tuple[str, ...]:
        return self.fields + ((self.epoch_field,) if self.epoch_field else ())


STUDENTS = LineLayout("student_lines", ",", ("id", "name"))
MARKS = LineLayout("mark_lines", ",", ("id", "assign_1", "assign_2"), ("assign_1", "assign_2"))
RATINGS = LineLayout("rating_lines", "::", ("user_id", "item", "rating"), ("rating",),
                     epoch_field="rated_at")
EDGES = LineLayout("edge_lines", ",", ("src", "dst", "weight"), ("weight",))

LAYOUTS = {layout.source: layout for layout in (STUDENTS, MARKS, RATINGS, EDGES)}


def parse_lines(raw: DataFrame, layout: LineLayout, line_col: str = "line") -> DataFrame:
    """``raw`` with the layout's typed fields and a ``reason`` column added."""
    parts = "_fields"
    # The fields come out of a one-element generator so that a later filter on
    # the reason cannot be pushed below it and re-split the line per condition.
    df = raw.select("*", F.explode(F.array(split_fields(F.col(line_col), layout.delimiter)))
                    .alias(parts))
    typed = []
    for i, name in enumerate(layout.fields):
        text = F.get(F.col(parts), i)
        typed.append((int32(text) if name in layout.integer_fields else text).alias(name))
    if layout.epoch_field:
        typed.append(epoch_seconds(F.get(F.col(parts), len(layout.fields)))
                     .alias(layout.epoch_field))
    df = df.select("*", *typed)
    bad_int = F.lit(False)
    for name in layout.integer_fields:
        bad_int = bad_int | F.col(name).isNull()
    reason = (F.when(F.size(F.col(parts)) < len(layout.fields), F.lit("too_few_fields"))
              .when(bad_int, F.lit("bad_integer")))
    return df.withColumn("reason", reason).drop(parts)


def typed_rows(raw: DataFrame, layout: LineLayout) -> DataFrame:
    """Valid lines as typed rows, repeats kept, provenance copied."""
    return (parse_lines(raw, layout).where(F.col("reason").isNull())
            .select("line_id", *layout.columns, "file_name", "line_no", "landed_at"))


def malformed_rows(raw: DataFrame, layout: LineLayout) -> DataFrame:
    """Lines that fail the layout, with the reason, for the quarantine table."""
    return (parse_lines(raw, layout).where(F.col("reason").isNotNull())
            .select(F.lit(layout.source).alias("source"), "line_id", "file_name",
                    "line_no", "line", "reason"))
