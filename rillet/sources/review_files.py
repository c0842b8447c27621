"""Gzipped JSON-lines review files, read line by line.

Spark's text source decompresses gzip itself.  A gzip file cannot be split,
so each file is read by one task in order.  ``monotonically_increasing_id``
captures that order in the scan's own stage; a line's number is its distance
from the file's first line, so lines are neither shuffled nor sorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_review_files(spark: SparkSession, folder: str, pattern: str = "*.json.gz") -> DataFrame:
    """All lines of the review files as ``(file_name, line_no, value)``, line numbers from 1.

    Line ends are removed by the reader; a carriage return before them stays
    in the value.  The reader drops a UTF-8 byte-order mark at the start of a
    file (validation would remove it anyway).
    """
    lines = (spark.read.option("pathGlobFilter", pattern).option("lineSep", "\n").text(folder)
             .select(F.col("_metadata.file_name").alias("file_name"), "value",
                     F.monotonically_increasing_id().alias("_pos")))
    first = lines.groupBy("file_name").agg(F.min("_pos").alias("_first"))
    return lines.join(first, "file_name").select(
        "file_name", (F.col("_pos") - F.col("_first") + 1).alias("line_no"), "value")


def review_file_stream(spark: SparkSession, folder: str, pattern: str = "*.json.gz",
                       max_files_per_trigger: int | None = 1) -> DataFrame:
    """New review files as a stream of raw lines with their file name (no line numbers)."""
    reader = spark.readStream.option("pathGlobFilter", pattern).option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.text(folder).select(F.col("_metadata.file_name").alias("file_name"), "value")
