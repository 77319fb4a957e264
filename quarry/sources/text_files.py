"""Reading plain text files as lines.

``spark.read.text`` splits on LF, CRLF and CR, keeps empty lines and never
parses the content. Each line gets its file path and an order key that grows
with the position of the line in its file, so that "the last line wins" rules
can be applied to files as well as to raw line tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quarry.session import stage


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """(file_name, seq, line) for every line under ``path``.

    ``seq`` orders lines by file, then by position in the file.
    """
    df = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"))
    return df.select("file_name", F.struct("file_name", "_block", "_pos").alias("seq"), "line")


def read_raw_line_files(spark: SparkSession, path: str) -> DataFrame:
    """Text files in the raw line table shape: line_id, file_name, line_no, line, landed_at.

    line_no counts from 1 within each file, line_id over all files in path order.

    A large file is read by many tasks, each numbering the lines of its own
    blocks from wherever it starts. The blocks' line counts then give every block
    the number of lines before it. Only these counts, one row per block, are
    ordered in one task. The lines are staged first, so that numbers and counts
    come from the same division into blocks.
    """
    lines = stage(read_text_lines(spark, path).select("file_name", "seq._block", "seq._pos", "line"),
                  "text-lines")
    blocks = lines.groupBy("file_name", "_block").agg(F.min("_pos").alias("_first"),
                                                      F.count(F.lit(1)).alias("_lines"))
    earlier = Window.orderBy("file_name", "_block").rowsBetween(Window.unboundedPreceding, -1)
    earlier_in_file = (Window.partitionBy("file_name").orderBy("_block")
                       .rowsBetween(Window.unboundedPreceding, -1))
    offsets = stage(blocks.select(
        "file_name", "_block", "_first",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"),
        F.coalesce(F.sum("_lines").over(earlier_in_file), F.lit(0)).alias("_before_in_file")),
        "text-blocks")
    place = F.col("_pos") - F.col("_first") + 1
    return lines.join(offsets, ["file_name", "_block"]).select(
        (F.col("_before") + place).alias("line_id"),
        "file_name", (F.col("_before_in_file") + place).cast("int").alias("line_no"), "line",
        F.lit(None).cast("timestamp").alias("landed_at"))
