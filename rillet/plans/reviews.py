"""Review-stream queries over the ``review_messages`` and ``review_lines`` tables.

These are the batch forms of the stream jobs: each reads the whole topic
table and returns the rows the stream job ends with.  The streaming runners
in ``rillet.streaming`` apply the same column logic to a live source.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.reviews import seconds_to_timestamp, with_permissive_review, with_strict_review
from rillet.operators import triggers, windows
from rillet.sources.review_files import read_review_files
from rillet.sources.tables import read_table
from rillet.sources.topics import LEFT_TOPIC, REVIEW_TOPICS, envelope_text, read_messages

REVIEW_OUT = ["reviewer_id", "asin", "review_time_s", "rating"]
ARRIVAL = ["record_time", "partition", "offset"]


def permissive_reviews(spark: SparkSession, folder: str, topics=REVIEW_TOPICS,
                       time_as_text: bool = False) -> DataFrame:
    """Distinct records of the topics with the leniently parsed review columns.

    Payloads are parsed where they are read and copies removed afterwards,
    so the shuffle carries parsed columns, not payloads.
    """
    recs = envelope_text(read_messages(spark, folder, topics))
    return with_permissive_review(recs, "text", time_as_text=time_as_text).drop("text").distinct()


def strict_reviews(spark: SparkSession, folder: str, topics=REVIEW_TOPICS) -> DataFrame:
    """Distinct records of the topics, validated strictly, with a reject reason.

    ``text`` is kept for rejected records only (the quarantine shows it).
    """
    recs = envelope_text(read_messages(spark, folder, topics))
    checked = with_strict_review(recs, "text")
    return checked.withColumn("text", F.when(F.col("reason").isNotNull(), F.col("text"))).distinct()


def accepted_reviews(spark: SparkSession, folder: str, topics=REVIEW_TOPICS) -> DataFrame:
    """Records that pass strict validation, with typed review columns."""
    return strict_reviews(spark, folder, topics).filter(F.col("reason").isNull())


def reviews_permissive(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of both topics parsed against the fixed schema; bad input gives nulls."""
    df = permissive_reviews(spark, folder)
    return df.select("topic", "partition", "offset", "record_time", *REVIEW_OUT)


def review_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Records of both topics that pass strict validation, as typed reviews."""
    return accepted_reviews(spark, folder).select("topic", "partition", "offset", "record_time", *REVIEW_OUT)


def review_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Records of both topics that fail strict validation, with the first failing test."""
    df = strict_reviews(spark, folder).filter(F.col("reason").isNotNull())
    return df.select("topic", "partition", "offset", F.coalesce("text", F.lit("")).alias("value"), "reason")


def clean_line(value: F.Column) -> F.Column:
    """A file line without a leading byte-order mark and one trailing carriage return."""
    no_bom = F.regexp_replace(value, "^\ufeff", "")
    return F.regexp_replace(no_bom, "\r\\z", "")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Review-file lines validated strictly: typed review for good lines, a reason for the rest."""
    df = with_strict_review(lines.withColumn("text", clean_line(F.col("value"))), "text")
    return df.select("file_name", "line_no", *REVIEW_OUT, "reason")


def review_file_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the review files validated strictly: typed review or a reason."""
    # A line is one row (file name and line number identify it), so no de-duplication is needed.
    lines = read_table(spark, folder, "review_lines").select("file_name", "line_no", "value")
    return validate_lines(lines)


def land_review_files(spark: SparkSession, files_folder: str, out_dir: str) -> None:
    """Batch job: read gzipped JSON-lines review files and write accepted reviews and
    rejected lines as two outputs (``<out_dir>/accepted``, ``<out_dir>/rejects``)."""
    checked = validate_lines(read_review_files(spark, files_folder)).persist()
    checked.filter(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(
        os.path.join(out_dir, "accepted"))
    checked.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason").write.mode(
        "overwrite").parquet(os.path.join(out_dir, "rejects"))
    checked.unpersist()


def _review_time_rows(spark: SparkSession, folder: str) -> DataFrame:
    df = permissive_reviews(spark, folder, (LEFT_TOPIC,))
    return df.withColumn("review_time", seconds_to_timestamp("review_time_s"))


def reviewer_avg_short(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per reviewer in 8 s windows sliding by 4 s over review time."""
    return windows.sliding_avg(_review_time_rows(spark, folder), "reviewer_id", "review_time",
                               "8 seconds", "4 seconds")


def reviewer_avg_long(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per reviewer in 6 min windows sliding by 3 min over review time."""
    return windows.sliding_avg(_review_time_rows(spark, folder), "reviewer_id", "review_time",
                               "6 minutes", "3 minutes")


def reviewer_avg_rising_rate(spark: SparkSession, folder: str) -> DataFrame:
    """The short-window reviewer mean; as a stream it runs under a rising rate and stops on data loss."""
    return reviewer_avg_short(spark, folder)


def reviewer_avg_record_time(spark: SparkSession, folder: str) -> DataFrame:
    """Mean rating per reviewer in 8 s / 4 s windows over the record time."""
    df = permissive_reviews(spark, folder, (LEFT_TOPIC,))
    return windows.sliding_avg(df, "reviewer_id", "record_time", "8 seconds", "4 seconds")


def reviewer_avg_append(spark: SparkSession, folder: str) -> DataFrame:
    """Final 8 s / 4 s reviewer means with a 5-minute watermark on review time; late rows left out."""
    return windows.sliding_avg_watermarked(_review_time_rows(spark, folder), "reviewer_id", "review_time",
                                           "8 seconds", "4 seconds", delay_seconds=300, order=ARRIVAL)


def _accepted_left(spark: SparkSession, folder: str) -> DataFrame:
    df = accepted_reviews(spark, folder, (LEFT_TOPIC,))
    return df.withColumn("review_time", seconds_to_timestamp("review_time_s"))


def reviewer_running_avg_short(spark: SparkSession, folder: str) -> DataFrame:
    """Running reviewer mean per 8 s / 4 s record-time window, emitted at every 100th review."""
    return triggers.count_fired_avg(_accepted_left(spark, folder), "record_time",
                                    "8 seconds", "4 seconds", every=100)


def reviewer_running_avg_long(spark: SparkSession, folder: str) -> DataFrame:
    """Running reviewer mean per 6 min / 3 min record-time window, emitted at every 100th review."""
    return triggers.count_fired_avg(_accepted_left(spark, folder), "record_time",
                                    "6 minutes", "3 minutes", every=100)


def reviewer_running_avg_review_time(spark: SparkSession, folder: str) -> DataFrame:
    """Running reviewer mean per 8 s / 4 s review-time window, emitted at every 100th review."""
    return triggers.count_fired_avg(_accepted_left(spark, folder), "review_time",
                                    "8 seconds", "4 seconds", every=100)


def reviewer_overall_avg(spark: SparkSession, folder: str) -> DataFrame:
    """All-time count, rating sum and mean per reviewer from mergeable partial (count, sum) pairs."""
    # Spark's partial aggregation is exactly the mergeable (count, sum) pair: each task
    # combines its rows, the partials are shuffled by reviewer and merged, then divided.
    df = accepted_reviews(spark, folder, (LEFT_TOPIC,))
    out = df.groupBy("reviewer_id").agg(F.count(F.lit(1)).alias("reviews"),
                                        F.sum("rating").alias("rating_sum"))
    return out.withColumn("avg_rating", F.col("rating_sum") / F.col("reviews"))


def reviewer_window_last_review(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer and 8 s / 4 s record-time window: review count, mean rating and the last review.

    The window result of the count-triggered job without its trigger: every
    window is reported once, with the fields of the review that arrived last
    (record time, partition, offset) beside the mean of all its reviews.
    """
    return windows.avg_with_last(accepted_reviews(spark, folder, (LEFT_TOPIC,)), "reviewer_id", "record_time",
                                 "8 seconds", "4 seconds", ARRIVAL)


def keyed_state_growth(spark: SparkSession, folder: str) -> DataFrame:
    """State a no-watermark windowed average holds as reviews-in-1 streams in.

    Per minute of record time: the (reviewer, 8 s / 4 s review-time window)
    groups first seen in that minute, and the running total of groups, which
    is the number of state rows an update-mode job without a watermark keeps
    after that minute.  Each group's first arrival is an aggregate; the
    running total runs over one row per minute.
    """
    rows = _review_time_rows(spark, folder).filter(F.col("review_time").isNotNull())
    w = F.window("review_time", "8 seconds", "4 seconds")
    first = rows.groupBy(F.col("reviewer_id"), w.start.alias("ws")).agg(F.min("record_time").alias("first_seen"))
    per_minute = first.groupBy(F.date_trunc("minute", "first_seen").alias("minute_start")).agg(
        F.count(F.lit(1)).alias("new_groups"))
    running = Window.orderBy("minute_start").rowsBetween(Window.unboundedPreceding, 0)
    return per_minute.select("minute_start", "new_groups",
                             F.sum("new_groups").over(running).alias("state_rows"))


#: A review's versions in ascending order: the last one is current.
VERSION = ["review_time_s", "record_time", "partition", "offset"]


def newest_versions(reviews: DataFrame) -> DataFrame:
    """The current version of each reviewer's review of a product: the latest review time, then the latest arrival."""
    return reviews.groupBy("reviewer_id", "asin").agg(
        F.max(F.struct(*VERSION, "rating")).alias("v")).select(
        "reviewer_id", "asin", "v.review_time_s", "v.rating", "v.record_time", "v.partition", "v.offset")


def current_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Per reviewer and product, only the latest review; late arrivals never replace a newer one."""
    return newest_versions(accepted_reviews(spark, folder, (LEFT_TOPIC,)))


def reviewer_bursts(spark: SparkSession, folder: str, gap: int = 300) -> DataFrame:
    """Each reviewer's bursts of reviews, at most ``gap`` seconds apart: to find bots and the load of one key."""
    return windows.bursts(accepted_reviews(spark, folder, (LEFT_TOPIC,)), "reviewer_id", "review_time_s", gap)


def reviewer_avg_update_changes(spark: SparkSession, folder: str, batch: str = "1 day") -> DataFrame:
    """The rows that an update-mode run of ``reviewer_avg_short`` emits after each batch of record time."""
    return windows.avg_changes(_review_time_rows(spark, folder), "reviewer_id", "review_time",
                               "8 seconds", "4 seconds", "record_time", batch)
