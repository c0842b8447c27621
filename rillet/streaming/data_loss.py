"""Stopping a job when files of its topic stand-in were deleted before it read them.

Spark's file source reads a listed file that is gone as empty, without an error.  Before
each micro-batch, this check compares the files the job has seen so far with those still
there.  A file that was deleted after it had been read is no loss, nor is anything that
was missing before the job first looked.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rillet.streaming.state_files import names_in, read_json, write_json


class DataLossError(RuntimeError):
    """Records were deleted before the job had read them."""


def _read_up_to(spark: SparkSession, checkpoint: str, batch_id: int) -> int:
    """The last entry of the source's file log that belongs to a batch; -1 before the first."""
    if batch_id < 0:
        return -1
    last = [r[0] for r in spark.read.text(f"{checkpoint}/offsets/{batch_id}").collect()][-1]
    return -1 if last == "-" else int(json.loads(last)["logOffset"])


def unread_file_check(spark: SparkSession, source: str, checkpoint: str) -> Callable[[int], None]:
    """A function to call with each batch number before the batch is written; it raises ``DataLossError`` on a loss.

    The job must read ``source``, a folder of files, as its only stream.
    """
    def check(batch_id: int) -> None:
        log = spark.read.text(f"{checkpoint}/sources/0").where(F.col("value").startswith("{"))
        entries = log.select(F.get_json_object("value", "$.path"), F.get_json_object("value", "$.batchId").cast("long")).collect()
        taken = {unquote(urlparse(path).path).rsplit("/", 1)[-1]: entry for path, entry in entries}
        before = _read_up_to(spark, checkpoint, batch_id - 1)
        there = names_in(spark, source)
        waiting = set(read_json(spark, f"{checkpoint}/unread/batch-{batch_id - 1}") or ())
        due = {name for name, entry in taken.items() if entry > before}
        lost = sorted((due | (waiting - taken.keys())) - there)
        if lost:
            raise DataLossError(f"{len(lost)} files of {source} were deleted before they were read, such as {lost[0]}")
        write_json(spark, f"{checkpoint}/unread/batch-{batch_id}",
                   sorted(name for name in there - taken.keys() if name[0] not in "._"))

    return check
