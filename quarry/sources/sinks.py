"""Writers for text reports and staged tables.

Reports are ``key<TAB>value`` style text lines written with ``write.text``
(the CSV writer would quote empty strings and trim spaces). A report is
range-partitioned and sorted, so its part files concatenate in key order; a
single-file report sorts inside one partition and is meant for small results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def write_text_report(df: DataFrame, line: str | Column, order: Sequence[str | Column],
                      path: str, mode: str = "errorifexists", single_file: bool = False) -> None:
    """Write one text line per row, ordered by ``order``.

    ``mode='errorifexists'`` refuses to replace an existing folder; pass
    ``'overwrite'`` for jobs that replace their earlier output on a rerun.
    """
    if single_file:
        ordered = df.repartition(1).sortWithinPartitions(*order)
    else:
        ordered = df.orderBy(*order)
    ordered.select(line if isinstance(line, Column) else df[line]).write.mode(mode).text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def content_mark(df: DataFrame, *parameters: object) -> str:
    """A short name for the rows of ``df``, in any order, and the parameters of a job.

    Jobs keep it with their staged tables, so that a rerun uses them only if it
    has the same input and parameters.
    """
    row = F.xxhash64(*df.columns)
    mark = df.agg(F.count(F.lit(1)), F.bit_xor(row), F.sum(row.cast("decimal(20,0)"))).first()
    return hashlib.sha256(repr((*mark, *parameters)).encode()).hexdigest()[:16]


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a table was written to ``path`` to the end."""
    done = spark._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def stage_for(spark: SparkSession, df: DataFrame, path: str, mark: str) -> DataFrame:
    """``df`` as a table at ``path``, reused if it was finished there for the same ``mark``.

    The mark stands in a small table beside it, which names no input while the
    table is being replaced.
    """
    note = f"{path}-input"
    if not (is_complete(spark, path) and is_complete(spark, note)
            and spark.read.text(note).where(F.col("value") == mark).count()):
        for value, step in (("", lambda: write_table(df, path, mode="overwrite")), (mark, lambda: None)):
            spark.createDataFrame([(value,)], "value string").write.mode("overwrite").text(note)
            step()
    return spark.read.parquet(path)
