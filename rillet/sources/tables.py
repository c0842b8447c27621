"""Parquet tables in a folder, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rillet.session import use_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; column pruning and filters push into the scan.

    The session is switched to UTC first, since the queries' day, hour and
    time-text boundaries are defined in UTC.
    """
    use_utc(spark)
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))

