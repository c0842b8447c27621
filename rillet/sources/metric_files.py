"""Headerless metric CSV exports: ``series, ts, value`` per line, one file per run and family."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import use_utc
from rillet.sources.tables import read_table

# Declared schema of an export line; nothing is inferred.
METRIC_CSV_SCHEMA = "series string, ts string, value double"


def read_metric_csvs(spark: SparkSession, folder: str, pattern: str = "*.csv") -> DataFrame:
    """All export files of a folder as ``(file_name, series, ts, value)``.

    One scan over every run, in the folder and its sub-folders; the run
    identity stays in ``file_name`` (taken
    from the file metadata) and is parsed by the operators.  Empty fields
    read as nulls, so the ``,,`` padding lines of the exports survive as
    all-null rows for the quality report.
    """
    use_utc(spark)
    df = (spark.read.schema(METRIC_CSV_SCHEMA)
          .option("header", "false")
          .option("mode", "PERMISSIVE")
          .option("pathGlobFilter", pattern)
          .option("recursiveFileLookup", "true")
          .csv(folder))
    return df.select(F.col("_metadata.file_name").alias("file_name"), "series", "ts", "value")


def read_metric_samples(spark: SparkSession, folder: str) -> DataFrame:
    """The ``metric_samples`` table: export lines already loaded with their file name."""
    return read_table(spark, folder, "metric_samples")
