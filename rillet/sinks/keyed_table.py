"""A stored table with one row per key, brought up to date batch by batch.

The rows lie in buckets by a hash of the key.  A merge rewrites only the buckets its batch
touches, into a folder of its own, and then writes a list of where each bucket now is.  The
list is what readers go by, so they see a merge as a whole or not at all, and a merge that
was broken off leaves the table as it was.

A merge keeps each key's largest version.  That does not depend on the order of batches or
on how often one is merged, so batches may be repeated, also by a job that starts anew.

Folders that later merges replaced stay, for readers that still use them; delete them by
age with the storage's own rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.streaming.state_files import names_in, read_json, write_json


class KeyedTable:
    """The table in ``folder``: ``keys`` name a row, ``version`` orders its versions.

    ``buckets`` is fixed when the table is first written; choose it so that a
    bucket fits in a task.
    """

    def __init__(self, spark: SparkSession, folder: str, keys: list[str], version: list[str], buckets: int = 64):
        self.spark, self.folder, self.keys, self.version, self.buckets = spark, folder.rstrip("/"), keys, version, buckets

    def _state(self) -> tuple[int, dict[str, int]]:
        """The number of the last whole merge, and the merge that wrote each bucket."""
        merges = [int(name.split("-")[1]) for name in names_in(self.spark, f"{self.folder}/merges", complete=True)]
        last = max(merges, default=0)
        return last, read_json(self.spark, f"{self.folder}/merges/merge-{last}") or {} if merges else {}

    def _newest(self, rows: DataFrame) -> DataFrame:
        others = [c for c in rows.columns if c not in (*self.keys, *self.version)]
        return rows.groupBy(*self.keys).agg(F.max(F.struct(*self.version, *others)).alias("_row")).select(*self.keys, "_row.*")

    def merge(self, rows: DataFrame) -> None:
        """Add rows; of each key's versions, old and new, the largest stays."""
        last, places = self._state()
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        fresh = self._newest(rows).persist()
        touched = [r[0] for r in fresh.select(bucket).distinct().collect()]
        if touched:
            old = [f"{self.folder}/rows/merge-{places[str(b)]}/bucket={b}" for b in touched if str(b) in places]
            both = fresh.unionByName(self.spark.read.schema(fresh.schema).parquet(*old)) if old else fresh
            out = self._newest(both).select(*fresh.columns).withColumn("bucket", bucket)
            out.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{self.folder}/rows/merge-{last + 1}")
            write_json(self.spark, f"{self.folder}/merges/merge-{last + 1}", {**places, **{str(b): last + 1 for b in touched}})
        fresh.unpersist()

    def read(self, schema: str) -> DataFrame:
        """The table as of the last whole merge; empty before the first."""
        _, places = self._state()
        paths = [f"{self.folder}/rows/merge-{merge}/bucket={b}" for b, merge in places.items()]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)
