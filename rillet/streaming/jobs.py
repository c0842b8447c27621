"""Structured Streaming jobs over the review topics.

Every job takes a source (``kafka:<servers>`` or a folder of envelope Parquet
files standing in for the topics), the topics, a checkpoint location and a
start position, and returns the running ``StreamingQuery``.  Offsets and
operator state live in the checkpoint, so a stopped job resumes where it
left off; sinks are either Spark's own (console, memory) or folder sinks that
write each micro-batch to its own ``batch_id=N`` partition, which a retried
batch overwrites, so every batch lands exactly once.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.reviews import (
    seconds_to_timestamp, with_permissive_review, with_strict_review,
)
from rillet.operators.windows import sliding_avg
from rillet.session import use_utc
from rillet.sinks.keyed_table import KeyedTable
from rillet.sources.topics import LEFT_TOPIC, RIGHT_TOPIC, message_stream, positions_at, starts_at_time
from rillet.streaming.data_loss import unread_file_check
from rillet.streaming.state_files import read_json, write_json


def _records(spark: SparkSession, source: str, topics: tuple[str, ...], starting_offsets, checkpoint: str,
             fail_on_data_loss: bool = False, max_per_trigger: int | None = None,
             dedupe_delay: str | None = None, copies: bool = False) -> DataFrame:
    """Streaming topic records decoded to text, each record id once.

    A Kafka topic delivers each (partition, offset) once, so nothing is kept.
    A file stand-in may hold replayed copies; they are dropped by a streaming
    de-duplication, whose state ``dedupe_delay`` bounds by a record-time
    watermark instead of keeping every id.  A job that removes copies itself takes
    them with ``copies``.  Where a start time falls in a file stand-in is looked up
    once and kept beside the checkpoint, so a restart does not move it.
    """
    use_utc(spark)
    if starts_at_time(starting_offsets) and not source.startswith("kafka:"):
        kept = f"{checkpoint}/start-{'-'.join(topics)}"
        positions = read_json(spark, kept)
        if positions is None:
            positions = positions_at(spark, source, topics, starting_offsets)
            write_json(spark, kept, positions)
        starting_offsets = positions
    df = message_stream(spark, source, topics, starting_offsets, fail_on_data_loss, max_per_trigger)
    df = df.select("topic", "partition", "offset", F.col("timestamp").alias("record_time"), "value")
    if source.startswith("kafka:") or copies:
        pass
    elif dedupe_delay:
        df = (df.withWatermark("record_time", dedupe_delay)
              .dropDuplicatesWithinWatermark(["topic", "partition", "offset"]))
    else:
        df = df.dropDuplicates(["topic", "partition", "offset"])
    return df.withColumn("text", F.col("value").cast("string"))


def batch_writer(sink: str) -> Callable[[DataFrame, int], None]:
    """A function that writes each micro-batch to a sink; a retried batch overwrites what it wrote before."""
    def write(batch: DataFrame, batch_id: int) -> None:
        if sink == "console":
            batch.show(truncate=False)
        elif sink.startswith("text:"):
            batch.select("line").write.mode("overwrite").text(f"{sink[len('text:'):]}/batch_id={batch_id}")
        else:
            batch.write.mode("overwrite").parquet(os.path.join(sink, f"batch_id={batch_id}"))

    if sink.startswith("memory:"):
        raise ValueError("this job writes to the console, to text files or to a folder")
    return write


def _start(df: DataFrame, name: str, checkpoint: str, mode: str, sink: str,
           trigger: dict | None, check: Callable[[int], None] | None = None) -> StreamingQuery:
    """Start a job; ``check`` is called before each batch is written and stops the job by an error."""
    writer = (df.writeStream.queryName(name).outputMode(mode)
              .option("checkpointLocation", checkpoint))
    if trigger:
        writer = writer.trigger(**trigger)
    if check is None and sink == "console":
        return writer.format("console").option("truncate", "false").start()
    if check is None and sink.startswith("memory:"):
        return writer.format("memory").queryName(sink[len("memory:"):]).start()
    write = batch_writer(sink)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if check is not None:
            check(batch_id)
        write(batch, batch_id)

    return writer.foreachBatch(write_batch).start()


def reviewer_avg_stream(spark: SparkSession, source: str, checkpoint: str, sink: str,
                        topic: str = LEFT_TOPIC, starting_offsets="earliest",
                        size: str = "8 seconds", slide: str = "4 seconds", clock: str = "review_time",
                        fail_on_data_loss: bool = False, max_per_trigger: int | None = None,
                        watermark: str | None = None, dedupe_delay: str | None = None,
                        trigger: dict | None = None) -> StreamingQuery:
    """Per-reviewer sliding-window mean, re-emitting changed groups (update mode).

    ``clock`` is ``review_time`` (the payload's time; rows without one are
    dropped) or ``record_time`` (the topic's timestamp; every row counts).
    With no watermark a row of any age revises its windows, so after the
    topic has been read the latest change of every group equals the batch
    result.  ``fail_on_data_loss`` stops the job when records were deleted
    from the topic before it read them.  ``watermark`` (for example
    ``"1 hour"``) lets Spark drop windows older than that behind the newest
    time, bounding the state, at the price of ignoring rows later than it.
    ``dedupe_delay`` bounds the record-id state kept for a file stand-in.
    """
    recs = _records(spark, source, (topic,), starting_offsets, checkpoint, fail_on_data_loss, max_per_trigger,
                    dedupe_delay)
    reviews = with_permissive_review(recs, "text").withColumn(
        "review_time", seconds_to_timestamp("review_time_s"))
    if watermark:
        reviews = reviews.withWatermark(clock, watermark)
    agg = sliding_avg(reviews, "reviewer_id", clock, size, slide)
    check = unread_file_check(spark, source, checkpoint) if fail_on_data_loss and not source.startswith("kafka:") else None
    return _start(agg, "reviewer_avg", checkpoint, "update", sink, trigger, check)


def reviewer_avg_append_stream(spark: SparkSession, source: str, checkpoint: str, sink: str,
                               topic: str = LEFT_TOPIC, starting_offsets="earliest",
                               size: str = "8 seconds", slide: str = "4 seconds",
                               delay: str = "5 minutes", max_per_trigger: int | None = None,
                               trigger: dict | None = None) -> StreamingQuery:
    """Final per-reviewer window means with a lateness allowance, each emitted once (append mode).

    Spark advances the watermark between micro-batches, so rows of one batch
    never count as late against each other; with one record per batch the
    result is the record-by-record one of ``reviews.reviewer_avg_append``.
    """
    recs = _records(spark, source, (topic,), starting_offsets, checkpoint, max_per_trigger=max_per_trigger)
    reviews = with_permissive_review(recs, "text").withColumn(
        "review_time", seconds_to_timestamp("review_time_s"))
    reviews = reviews.filter(F.col("review_time").isNotNull()).withWatermark("review_time", delay)
    agg = sliding_avg(reviews, "reviewer_id", "review_time", size, slide)
    return _start(agg, "reviewer_avg_append", checkpoint, "append", sink, trigger)


def product_avg_after_join_stream(spark: SparkSession, source: str, checkpoint: str, sink: str,
                                  left_topic: str = LEFT_TOPIC, right_topic: str = RIGHT_TOPIC,
                                  starting_offsets="earliest", size: str = "8 seconds",
                                  slide: str = "4 seconds", delay: str = "5 minutes",
                                  within: str | None = None, max_per_trigger: int | None = None,
                                  trigger: dict | None = None) -> StreamingQuery:
    """Join both topics on reviewer, then the mean left rating per left product and window (append).

    Each input has its own watermark on review time; the query's watermark
    is the slower one.  Without ``within`` the join has no time bound, so its
    state keeps every row; ``within`` (for example ``"1 hour"``) bounds it and
    lets the watermark evict old rows.
    """
    def side(topic: str, prefix: str) -> DataFrame:
        recs = _records(spark, source, (topic,), starting_offsets, checkpoint, max_per_trigger=max_per_trigger)
        df = with_permissive_review(recs, "text", time_as_text=True)
        df = df.select(*[F.col(c).alias(f"{prefix}_{c}") for c in
                         ("reviewer_id", "asin", "rating", "review_time")])
        return df.withWatermark(f"{prefix}_review_time", delay)

    left, right = side(left_topic, "l"), side(right_topic, "r")
    cond = F.col("l_reviewer_id") == F.col("r_reviewer_id")
    if within:
        cond = cond & F.expr(f"r_review_time BETWEEN l_review_time - INTERVAL {within} "
                             f"AND l_review_time + INTERVAL {within}")
    pairs = left.join(right, cond, "inner")
    w = F.window("l_review_time", size, slide)
    agg = (pairs.groupBy(w.alias("window"), F.col("l_asin").alias("asin"))
           .agg(F.avg("l_rating").alias("avg_rating")))
    out = agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                     "asin", "avg_rating")
    return _start(out, "product_avg_after_join", checkpoint, "append", sink, trigger)


def reviewer_join_stream(spark: SparkSession, source: str, checkpoint: str, sink: str,
                         left_topic: str = LEFT_TOPIC, right_topic: str = RIGHT_TOPIC,
                         starting_offsets="earliest", within_seconds: int | None = None,
                         delay: str = "5 minutes", max_per_trigger: int | None = None,
                         trigger: dict | None = None) -> StreamingQuery:
    """Stream-stream reviewer join of the two topics, all pairs or pairs at most ``within_seconds`` apart.

    Join state is kept in the checkpoint, so pairs between rows read before
    and after a restart are still produced.  Without ``within_seconds`` the state
    keeps every row.  With it, rows leave the state once both topics have passed
    them by that time and ``delay``; reviews later than ``delay`` may go unpaired.
    """
    def side(topic: str, prefix: str) -> DataFrame:
        recs = _records(spark, source, (topic,), starting_offsets, checkpoint, max_per_trigger=max_per_trigger)
        df = with_permissive_review(recs, "text", time_as_text=True).filter(F.col("reviewer_id").isNotNull())
        if within_seconds is not None:
            df = df.filter(F.col("review_time").isNotNull()).withWatermark("review_time", delay)
        return df.select(F.col("reviewer_id").alias(f"{prefix}_rid"),
                         *[F.col(c).alias(f"{prefix}_{c}")
                           for c in ("partition", "offset", "asin", "rating", "review_time")])

    left, right = side(left_topic, "left"), side(right_topic, "right")
    cond = F.col("left_rid") == F.col("right_rid")
    if within_seconds is not None:
        cond = cond & F.expr(f"right_review_time BETWEEN left_review_time - INTERVAL {within_seconds} SECONDS "
                             f"AND left_review_time + INTERVAL {within_seconds} SECONDS")
    pairs = left.join(right, cond, "inner").withColumnRenamed("left_rid", "reviewer_id").drop("right_rid")
    return _start(pairs, "reviewer_join", checkpoint, "append", sink, trigger)


def review_ingest_stream(spark: SparkSession, source: str, checkpoint: str, out_dir: str,
                         topics: tuple[str, ...] = (LEFT_TOPIC, RIGHT_TOPIC), starting_offsets="earliest",
                         fail_on_data_loss: bool = False, max_per_trigger: int | None = None,
                         dedupe_delay: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Validate records strictly; land accepted reviews and quarantined records, exactly once.

    Each micro-batch is written to ``<out_dir>/accepted/batch_id=N`` and
    ``<out_dir>/rejects/batch_id=N``.  A batch that is retried after a
    failure rewrites the same partitions with the same records, and the
    checkpoint's offsets make a restarted job continue with the next batch,
    so every record is in exactly one table exactly once.
    """
    recs = _records(spark, source, topics, starting_offsets, checkpoint, fail_on_data_loss, max_per_trigger, dedupe_delay)
    checked = with_strict_review(recs, "text")
    check = unread_file_check(spark, source, checkpoint) if fail_on_data_loss and not source.startswith("kafka:") else None

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if check is not None:
            check(batch_id)
        batch = batch.persist()
        (batch.filter(F.col("reason").isNull())
         .select("topic", "partition", "offset", "record_time", "reviewer_id", "asin", "review_time_s", "rating")
         .write.mode("overwrite").parquet(os.path.join(out_dir, "accepted", f"batch_id={batch_id}")))
        (batch.filter(F.col("reason").isNotNull())
         .select("topic", "partition", "offset", F.coalesce("text", F.lit("")).alias("value"), "reason")
         .write.mode("overwrite").parquet(os.path.join(out_dir, "rejects", f"batch_id={batch_id}")))
        batch.unpersist()

    writer = checked.writeStream.queryName("review_ingest").option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.foreachBatch(write_batch).start()


CURRENT_REVIEWS_SCHEMA = ("reviewer_id string, asin string, review_time_s bigint, rating double, record_time timestamp, "
                          "partition int, offset bigint")


def current_reviews_table(spark: SparkSession, folder: str, buckets: int = 64) -> KeyedTable:
    """The stored table of current reviews: one row per reviewer and product."""
    return KeyedTable(spark, folder, ["reviewer_id", "asin"], ["review_time_s", "record_time", "partition", "offset"], buckets)


def current_reviews_stream(spark: SparkSession, source: str, checkpoint: str, table: str, topic: str = LEFT_TOPIC,
                           starting_offsets="earliest", max_per_trigger: int | None = None, buckets: int = 64,
                           trigger: dict | None = None) -> StreamingQuery:
    """Keep the table of current reviews up to date: each batch's reviews replace older versions.

    The stream keeps no state of its own, and copies of a record change nothing.
    Read the table with ``current_reviews_table(spark, table).read(CURRENT_REVIEWS_SCHEMA)``.
    """
    recs = _records(spark, source, (topic,), starting_offsets, checkpoint, max_per_trigger=max_per_trigger, copies=True)
    accepted = with_strict_review(recs, "text").filter(F.col("reason").isNull()).select(
        "reviewer_id", "asin", "review_time_s", "rating", "record_time", "partition", "offset")
    stored = current_reviews_table(spark, table, buckets)
    writer = (accepted.writeStream.queryName("current_reviews").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, batch_id: stored.merge(batch)))
    return (writer.trigger(**trigger) if trigger else writer).start()


def latest_changes(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """The current result of an update-mode job written by a folder sink: each key's last change."""
    df = spark.read.parquet(folder)
    value_cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    last = F.max_by(F.struct(*value_cols), F.col("batch_id"))
    return df.groupBy(*keys).agg(last.alias("_v")).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in value_cols])
