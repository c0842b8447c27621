"""Results of whole windows on a stream: count-fired averages and pairs, and all pairs of a window.

Spark has no count trigger, and its stream joins emit pairs before a window is complete.  These jobs land each micro-batch's parsed records below
the checkpoint and number a window's records once the window is closed.  By then all
of them have arrived, so the numbers follow arrival in the topic (record time,
partition, offset) and do not depend on how the topic was cut into batches.

A window is closed when every topic partition has passed its end by ``delay``: each
partition has a clock of its own, so one that is read ahead of the others closes
nothing early.  Until all ``partitions`` of every topic have been heard from, no window
closes.  A result is as late as its window's end plus ``delay`` on the slowest partition.

Closed windows are computed by the batch operators, which spread a hot reviewer over
many tasks.  The driver holds one time per topic partition and one range of times per
batch whose windows are still open, and reads only those batches again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.reviews import seconds_to_timestamp, with_strict_review
from rillet.operators import joins, triggers
from rillet.sources.topics import DEFAULT_PARTITIONS, LEFT_TOPIC, RIGHT_TOPIC
from rillet.streaming.jobs import _records, batch_writer
from rillet.streaming.state_files import read_json, write_json


@dataclass
class Progress:
    """How far a job has got after a batch; all times are epoch microseconds."""

    clocks: dict[str, int] = field(default_factory=dict)
    open_batches: list[list[int]] = field(default_factory=list)
    closed_to: int | None = None

    def after(self, batch_id: int, heard: dict[str, int], first: int | None, last: int | None,
              expected: int, delay: int, size: int) -> Progress:
        """Add a batch: the latest time of each partition in it, and its range of times."""
        clocks = {**self.clocks, **{key: max(time, self.clocks.get(key, time)) for key, time in heard.items()}}
        closed_to = self.closed_to
        if len(clocks) >= expected:
            closed_to = max(min(clocks.values()) - delay, closed_to if closed_to is not None else min(clocks.values()) - delay)
        batches = [b for b in self.open_batches if self.closed_to is None or b[2] + size > self.closed_to]
        return Progress(clocks, batches + ([[batch_id, first, last]] if first is not None else []), closed_to)


def _micros(spark: SparkSession, duration: str) -> int:
    return spark.sql(f"SELECT unix_micros(timestamp_seconds(0) + INTERVAL '{duration}')").first()[0]


def _closed_windows(records: DataFrame, checkpoint: str, sink: str, clock: str, size: str, delay: str, expected: int,
                    fire: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A batch function that lands records and writes what ``fire`` makes of the windows that have closed."""
    spark = records.sparkSession
    length, lateness, write = _micros(spark, size), _micros(spark, delay), batch_writer(sink)

    def landed(batch_id: int) -> str:
        return f"{checkpoint}/landed/batch-{batch_id}"

    def step(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(landed(batch_id))
        time = F.unix_micros(clock)
        heard = spark.read.schema(batch.schema).parquet(landed(batch_id)).where(F.col(clock).isNotNull()).groupBy(
            "topic", "partition").agg(F.min(time).alias("first"), F.max(time).alias("last")).collect()
        before = Progress(**(read_json(spark, f"{checkpoint}/progress/batch-{batch_id - 1}") or {}))
        now = before.after(batch_id, {f"{r['topic']}/{r['partition']}": r["last"] for r in heard},
                           min((r["first"] for r in heard), default=None), max((r["last"] for r in heard), default=None),
                           expected, lateness, length)
        if now.closed_to != before.closed_to and now.open_batches:
            rows = spark.read.schema(batch.schema).parquet(*[landed(b[0]) for b in now.open_batches])
            end = F.unix_micros("window_end")
            due, closed = time < now.closed_to, end <= now.closed_to
            if before.closed_to is not None:
                due, closed = due & (time >= before.closed_to - length), closed & (end > before.closed_to)
            write(fire(rows.where(due & F.col("reason").isNull()).distinct()).where(closed), batch_id)
        write_json(spark, f"{checkpoint}/progress/batch-{batch_id}", vars(now))

    return step


def _reviews(spark: SparkSession, source: str, topics: tuple[str, ...], starting_offsets, checkpoint: str,
             max_per_trigger: int | None) -> DataFrame:
    # Copies of a record are removed when its windows close, so the stream itself keeps no state.
    recs = _records(spark, source, topics, starting_offsets, checkpoint, max_per_trigger=max_per_trigger, copies=True)
    return with_strict_review(recs, "text").drop("text", "value").withColumn("review_time", seconds_to_timestamp("review_time_s"))


def _run(records: DataFrame, name: str, checkpoint: str, step: Callable[[DataFrame, int], None], trigger: dict | None) -> StreamingQuery:
    writer = records.writeStream.queryName(name).option("checkpointLocation", checkpoint).foreachBatch(step)
    return (writer.trigger(**trigger) if trigger else writer).start()


def running_avg_stream(spark: SparkSession, source: str, checkpoint: str, sink: str,
                       topic: str = LEFT_TOPIC, starting_offsets="earliest", clock: str = "record_time",
                       size: str = "8 seconds", slide: str = "4 seconds", every: int = 100,
                       max_per_trigger: int | None = None, delay: str = "5 minutes",
                       partitions: int = DEFAULT_PARTITIONS, trigger: dict | None = None) -> StreamingQuery:
    """Running mean per reviewer and window of ``clock``, at every ``every``-th accepted review."""
    records = _reviews(spark, source, (topic,), starting_offsets, checkpoint, max_per_trigger)
    step = _closed_windows(records, checkpoint, sink, clock, size, delay, partitions,
                           lambda rows: triggers.count_fired_avg(rows, clock, size, slide, every))
    return _run(records, "running_avg", checkpoint, step, trigger)


def reviewer_window_join_stream(spark: SparkSession, source: str, checkpoint: str, sink: str,
                                left_topic: str = LEFT_TOPIC, right_topic: str = RIGHT_TOPIC,
                                starting_offsets="earliest", size: str = "8 seconds", slide: str = "4 seconds",
                                delay: str = "5 minutes", partitions: int = DEFAULT_PARTITIONS,
                                max_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Cross-topic pairs of one reviewer sharing a record-time window, once per window, when it is complete."""
    records = _reviews(spark, source, (left_topic, right_topic), starting_offsets, checkpoint, max_per_trigger)

    def fire(rows: DataFrame) -> DataFrame:
        left, right = (rows.where(F.col("topic") == topic) for topic in (left_topic, right_topic))
        return joins.window_pair_means(left, right, "record_time", size, slide)

    step = _closed_windows(records, checkpoint, sink, "record_time", size, delay, 2 * partitions, fire)
    return _run(records, "reviewer_window_join", checkpoint, step, trigger)


def review_pairs_stream(spark: SparkSession, source: str, checkpoint: str, sink: str,
                        left_topic: str = LEFT_TOPIC, right_topic: str = RIGHT_TOPIC,
                        starting_offsets="earliest", size: str = "8 seconds", slide: str = "4 seconds",
                        every: int = 10, first_firing_only: bool = False,
                        max_per_trigger: int | None = None, delay: str = "5 minutes",
                        partitions: int = DEFAULT_PARTITIONS, trigger: dict | None = None) -> StreamingQuery:
    """Cross-topic pairs per reviewer and record-time window, fired at every ``every``-th record of both sides."""
    records = _reviews(spark, source, (left_topic, right_topic), starting_offsets, checkpoint, max_per_trigger)

    def fire(rows: DataFrame) -> DataFrame:
        left, right = (rows.where(F.col("topic") == topic) for topic in (left_topic, right_topic))
        return triggers.count_fired_pairs(left, right, "record_time", size, slide, every, first_firing_only)

    step = _closed_windows(records, checkpoint, sink, "record_time", size, delay, 2 * partitions, fire)
    return _run(records, "review_pairs", checkpoint, step, trigger)
