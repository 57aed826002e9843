"""Log files as tables of numbered lines.

Spark splits large text files over tasks, which then don't know their line
numbers. Each task numbers the lines of its stretch of a file; the numbers of
lines per stretch, added up along the file, tell where each stretch begins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.session import materialize


def read_log_lines(spark: SparkSession, path: str, file_path: Column | None = None) -> DataFrame:
    """file_path, line_no (from 1), line: every line of the text files in ``path``.

    Only a line feed ends a line. ``file_path`` may name a partition column of
    the folder, or an expression of one; the default is the file's own path.
    Lines with equal ``file_path`` must come from one file.
    """
    name = F.col("_metadata.file_path") if file_path is None else file_path
    lines = spark.read.option("lineSep", "\n").text(path).select(
        name.alias("file_path"), F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"))
    # Row numbers and stretches depend on how the files were split, so both uses read one written copy.
    lines = materialize(lines)
    stretches = lines.groupBy("file_path", "_start").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    before = Window.partitionBy("file_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    begins = stretches.select("file_path", "_start", (
        1 + F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return lines.join(begins, ["file_path", "_start"]).select(
        "file_path", (F.col("_row") + F.col("_shift")).alias("line_no"), "line")
