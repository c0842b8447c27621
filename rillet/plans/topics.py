"""Topic bookkeeping queries: load, balance, copies, gaps, consumer positions, skew, lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.reviews import seconds_to_timestamp
from rillet.operators import topics as T
from rillet.plans.reviews import permissive_reviews
from rillet.sources.tables import read_table
from rillet.sources.topics import REVIEW_TOPICS, read_messages

DEFAULT_GROUP = "reviewer-avg-short"


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "consumer_commits").select(
        "group_id", "topic", "partition", "committed_offset", "commit_time")


def topic_rate_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Records, empty records and payload bytes per topic and minute of record time."""
    return T.rate_per_minute(T.record_sizes(read_messages(spark, folder)))


def partition_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Record counts, offset and time ranges per topic partition."""
    return T.partition_balance(T.record_sizes(read_messages(spark, folder)))


def duplicate_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Payloads published more than once to a topic, with copy count and time span.

    Repeated rows are removed first, spread by whole row; the copies of a
    payload are then combined before they are shuffled by payload, so one
    payload published very often does not land in one task.
    """
    msgs = read_messages(spark, folder).select("topic", "partition", "offset",
                                               F.col("timestamp").alias("record_time"), "value")
    return T.duplicate_payloads(msgs.distinct())


def review_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One record per topic and payload: the first copy to arrive."""
    msgs = read_messages(spark, folder).select("topic", "partition", "offset",
                                               F.col("timestamp").alias("record_time"), "value")
    return T.first_copies(msgs)


def offset_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every run of missing offsets inside each topic partition."""
    return T.offset_gaps(read_messages(spark, folder).select("topic", "partition", "offset"))


def resume_from_commits(spark: SparkSession, folder: str, group_id: str = DEFAULT_GROUP) -> DataFrame:
    """The records a consumer group reads when it restarts from its committed offsets."""
    msgs = read_messages(spark, folder).select("topic", "partition", "offset",
                                               F.col("timestamp").alias("record_time"), "value")
    return T.resume_records(msgs, _commits(spark, folder), group_id)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Committed position, log end, unread records and rewinds per group and partition."""
    recs = read_messages(spark, folder).select("topic", "partition", "offset")
    return T.consumer_lag(recs, _commits(spark, folder))


def hot_reviewers(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 reviewers with most records over both topics and their share."""
    return T.hot_keys(permissive_reviews(spark, folder), k=20)


def publish_delay_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 99th percentile of publish delay per topic and day."""
    return T.delay_quantiles(permissive_reviews(spark, folder))


def hourly_distinct_reviewers_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and approximate distinct reviewers per hour of review time."""
    df = permissive_reviews(spark, folder).withColumn("review_time", seconds_to_timestamp("review_time_s"))
    return T.hourly_distinct(df)


def late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic, rows a 5-minute watermark on review time would call late, and by how much."""
    return T.late_rows(permissive_reviews(spark, folder))


def topic_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Every payload that reached only one of the two review topics, and where it landed."""
    return T.one_sided(read_messages(spark, folder), REVIEW_TOPICS)


def topic_from_time(spark: SparkSession, folder: str, start_ms: int = 1_771_113_600_000) -> DataFrame:
    """The records read when both topics are started at a moment (by default 2026-02-15 00:00 UTC)."""
    return T.records_from(read_messages(spark, folder, REVIEW_TOPICS), F.timestamp_millis(F.lit(start_ms)))
