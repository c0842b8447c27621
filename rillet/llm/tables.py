"""Helpers shared by the operators: reading tables, naming columns, cutting lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import checkpoint_root


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, on any store that Spark can read."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def with_results(df: DataFrame, columns: dict) -> DataFrame:
    """Add result columns; an input column whose name clashes (in any case) gives way to the result."""
    taken = {name.lower() for name in columns}
    kept = [F.col(f"`{c}`") for c in df.columns if c.lower() not in taken]
    return df.select(*kept, *[expr.alias(name) for name, expr in columns.items()])


def written(df: DataFrame) -> DataFrame:
    """Write the rows once to the shared ``spark.checkpoint.dir`` and read them back.

    Cuts the lineage: later steps, and repeats after a lost executor, read the
    written rows.  From Parquet, they read only the columns they need, and small
    results in few tasks.
    """
    path = f"{checkpoint_root(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bounded(df: DataFrame, most: int = 100_000) -> DataFrame:
    """Mark a written table of up to ``most`` rows for a broadcast; a larger one is joined by shuffle."""
    return F.broadcast(df) if df.limit(most + 1).count() <= most else df
