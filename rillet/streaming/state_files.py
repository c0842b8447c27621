"""Small JSON files that a stream job keeps beside its checkpoint, on any store that Spark can write."""

from __future__ import annotations

import json

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession


def write_json(spark: SparkSession, path: str, value) -> None:
    """Write a value; a repeated batch overwrites what it wrote before."""
    spark.createDataFrame([(json.dumps(value),)], "value string").coalesce(1).write.mode("overwrite").text(path)


def read_json(spark: SparkSession, path: str):
    """The value written to ``path``, None if there is none."""
    try:
        row = spark.read.text(path).first()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    return json.loads(row[0]) if row else None


def names_in(spark: SparkSession, folder: str, complete: bool = False) -> set[str]:
    """Names in a folder, none if it is missing; with ``complete``, only subfolders whose writing has ended."""
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    store = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not store.exists(path):
        return set()
    found = {entry.getPath().getName() for entry in store.listStatus(path)}
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    return {name for name in found if not complete or store.exists(hadoop_path(f"{folder}/{name}/_SUCCESS"))}
