"""Batch writers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.metrics import RUN_COLUMNS


def write_mean_csvs(means: DataFrame, out_dir: str, mode: str = "overwrite") -> None:
    """Write one CSV file (with a header) per run and metric.

    The output folder is partitioned as ``engine=/experiment=/workers=/metric=``;
    each partition holds one file because the data is first clustered by the
    same keys, and rows are in sample order inside it.
    """
    keys = list(RUN_COLUMNS) + ["metric"]
    (means.repartition(*keys)
     .sortWithinPartitions(*keys, "sample_no")
     .write.mode(mode)
     .partitionBy(*keys)
     .option("header", "true")
     .csv(out_dir))


def write_lines(lines: DataFrame, out_dir: str, column: str = "line", mode: str = "overwrite") -> None:
    """Write one text line per row."""
    lines.select(F.col(column).alias("value")).write.mode(mode).text(out_dir)
