"""Recording the progress of stream jobs as a table, to follow their load and state over time.

Rows have the layout of the ``stream_progress`` table, so the queries over it read them too.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener

PROGRESS_SCHEMA = ("file_name string, query_id string, run_id string, query_name string, batch_id bigint, event_time timestamp, "
                   "num_input_rows bigint, state_operators array<struct<operator_name string, num_rows_total bigint, "
                   "num_rows_updated bigint, memory_used_bytes bigint>>")


class ProgressLog(StreamingQueryListener):
    """Appends each progress event of the session's stream jobs to a folder of Parquet files.

    ``run`` names the measured run as the metric exports do (``spark-exp001_4TM``).
    Events are written ``every`` so many, and when a job ends.  Register it with
    ``spark.streams.addListener``.
    """

    def __init__(self, spark: SparkSession, folder: str, run: str, every: int = 20):
        self.spark, self.folder, self.name, self.every = spark, folder, f"{run}_progress.json", every
        self.waiting: list[tuple] = []

    def onQueryStarted(self, event) -> None:
        """Nothing to record yet."""

    def onQueryProgress(self, event) -> None:
        p = event.progress
        time = dt.datetime.fromisoformat(p.timestamp.replace("Z", "+00:00"))
        operators = [(o.operatorName, o.numRowsTotal, o.numRowsUpdated, o.memoryUsedBytes) for o in p.stateOperators]
        self.waiting.append((self.name, str(p.id), str(p.runId), p.name, p.batchId, time, p.numInputRows, operators))
        if len(self.waiting) >= self.every:
            self.flush()

    def onQueryIdle(self, event) -> None:
        """An idle trigger reports nothing new."""

    def onQueryTerminated(self, event) -> None:
        self.flush()

    def flush(self) -> None:
        """Write the events that wait."""
        rows, self.waiting = self.waiting, []
        if rows:
            self.spark.createDataFrame(rows, PROGRESS_SCHEMA).coalesce(1).write.mode("append").parquet(self.folder)
