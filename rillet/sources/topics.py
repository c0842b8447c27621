"""Review topic records: the message envelope, de-duplication, stream sources.

Records carry the envelope Spark's Kafka source produces
(``key, value, topic, partition, offset, timestamp, timestampType``).  The
same layout stored as Parquet files stands in for the broker wherever no
Kafka connector is installed; every operator works on either.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.sources.tables import read_table

ENVELOPE_SCHEMA = ("key binary, value binary, topic string, partition int, offset bigint, "
                   "timestamp timestamp, timestampType int")

# The two review topics: both carry the same review feed, published independently.
LEFT_TOPIC = "reviews-in-1"
RIGHT_TOPIC = "reviews-in-2"
REVIEW_TOPICS = (LEFT_TOPIC, RIGHT_TOPIC)

#: Partitions of each topic.
DEFAULT_PARTITIONS = 24

RECORD_ID = ("topic", "partition", "offset")

#: Start positions that name a time begin with this.
AT_TIME = "time:"
#: Kafka's offset for the earliest record of a partition.
EARLIEST = -2


def read_messages(spark: SparkSession, folder: str, topics: tuple[str, ...] | None = None) -> DataFrame:
    """Topic records from the ``review_messages`` table, optionally for some topics."""
    df = read_table(spark, folder, "review_messages")
    if topics:
        df = df.filter(F.col("topic").isin(*topics))
    return df


def distinct_records(messages: DataFrame) -> DataFrame:
    """One row per record: rows equal in topic, partition and offset are copies.

    Copies are equal in every column, so a plain ``distinct`` over the
    selected columns removes them.  It runs as a hash aggregate with
    map-side combining (``dropDuplicates`` keeps the first payload with a
    sort-based aggregate, since binary buffers are not hashable).
    """
    return messages.distinct()


def decoded_records(messages: DataFrame, topics: tuple[str, ...] | None = None) -> DataFrame:
    """Distinct records with ``record_time`` and the payload as UTF-8 ``text``."""
    if topics:
        messages = messages.filter(F.col("topic").isin(*topics))
    return (distinct_records(messages.select("topic", "partition", "offset",
                                             F.col("timestamp").alias("record_time"), "value"))
            .withColumn("text", F.col("value").cast("string")))


def envelope_text(messages: DataFrame, topics: tuple[str, ...] | None = None) -> DataFrame:
    """Records (copies not yet removed) with ``record_time`` and the payload as ``text``.

    For parse-then-deduplicate plans: parsing is deterministic, so copies
    parse alike, and removing them after the parse shuffles the small parsed
    columns instead of the payload.
    """
    if topics:
        messages = messages.filter(F.col("topic").isin(*topics))
    return messages.select("topic", "partition", "offset", F.col("timestamp").alias("record_time"),
                           F.col("value").cast("string").alias("text"))


def message_stream(spark: SparkSession, source: str, topics: tuple[str, ...],
                   starting_offsets: str | dict | None = None,
                   fail_on_data_loss: bool = False,
                   max_per_trigger: int | None = None,
                   options: dict | None = None) -> DataFrame:
    """A streaming DataFrame of topic records.

    ``source`` is either ``kafka:<bootstrap servers>`` (needs the Kafka
    connector on the classpath) or a folder of Parquet files with the
    envelope layout, which stands in for the topics.  ``starting_offsets``
    is the Kafka ``startingOffsets`` value (``earliest``, ``latest`` or a JSON
    map of partition offsets), or ``time:<timestamp>`` to start each partition at
    its first record published then or later; a file source looks that up first
    and then drops the records before it.
    """
    options = dict(options or {})
    if source.startswith("kafka:"):
        reader = spark.readStream.format("kafka")
        kafka = kafka_options(source[len("kafka:"):], topics, starting_offsets, fail_on_data_loss,
                              max_per_trigger)
        for k, v in {**kafka, **options}.items():
            reader = reader.option(k, v)
        return reader.load()
    # Spark's file source reads a listed file that was deleted before it was read
    # as empty; ``rillet.streaming.data_loss`` checks for that.
    reader = spark.readStream.schema(ENVELOPE_SCHEMA).format("parquet")
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.load(source).filter(F.col("topic").isin(*topics))
    if starts_at_time(starting_offsets):
        starting_offsets = positions_at(spark, source, topics, starting_offsets)
    if isinstance(starting_offsets, dict):
        df = from_positions(df, starting_offsets)
    elif starting_offsets == "latest":
        raise ValueError("a file source replays its files; start it at 'earliest' or at offsets")
    return df


def offsets_at(messages: DataFrame, start: Column) -> DataFrame:
    """Per topic partition, the smallest offset whose record time is at or after ``start``; null if there is none."""
    return messages.groupBy("topic", "partition").agg(
        F.min(F.when(F.col("timestamp") >= start, F.col("offset"))).alias("start_offset"), (F.max("offset") + 1).alias("end_offset"))


def starts_at_time(position: str | dict | None) -> bool:
    """Whether a start position names a time."""
    return isinstance(position, str) and position.startswith(AT_TIME)


def positions_at(spark: SparkSession, folder: str, topics: tuple[str, ...], position: str) -> dict:
    """Where each partition of a file source starts for a ``time:<timestamp>`` position.

    A partition with no record since then starts at its end, as with Kafka.  The
    map has one entry per topic partition.
    """
    records = spark.read.schema(ENVELOPE_SCHEMA).parquet(folder).filter(F.col("topic").isin(*topics))
    out: dict = {}
    for row in offsets_at(records, F.lit(_start_time(position))).collect():
        start = row["end_offset"] if row["start_offset"] is None else row["start_offset"]
        out.setdefault(row["topic"], {})[str(row["partition"])] = start
    return out


def _start_time(position: str) -> dt.datetime:
    """The time of a ``time:<timestamp>`` position; UTC unless it names a zone."""
    when = dt.datetime.fromisoformat(position[len(AT_TIME):])
    return when if when.tzinfo else when.replace(tzinfo=dt.timezone.utc)


def start_map(positions: dict, topics: tuple[str, ...], partitions: int) -> dict:
    """Start offsets of exactly the partitions of ``topics``, as Kafka's source requires.

    A partition without a committed offset starts at its earliest record.
    """
    return {topic: {str(p): positions.get(topic, {}).get(str(p), EARLIEST) for p in range(partitions)}
            for topic in topics}


def kafka_options(servers: str, topics: tuple[str, ...], starting_offsets: str | dict | None = None,
                  fail_on_data_loss: bool = False, max_per_trigger: int | None = None) -> dict:
    """Options of Spark's Kafka source for the review topics.

    ``starting_offsets`` is ``earliest``, ``latest``, ``time:<timestamp>`` or a
    ``{topic: {partition: offset}}`` map of all subscribed partitions (for
    example from ``start_map``); it only applies
    to a query's first start, later starts resume from the checkpoint.
    """
    opts = {"kafka.bootstrap.servers": servers, "subscribe": ",".join(topics),
            "failOnDataLoss": str(fail_on_data_loss).lower()}
    if isinstance(starting_offsets, str) and starting_offsets.startswith(AT_TIME):
        opts["startingTimestamp"] = str(round(_start_time(starting_offsets).timestamp() * 1000))
        opts["startingOffsetsByTimestampStrategy"] = "latest"
    elif starting_offsets is not None:
        opts["startingOffsets"] = (starting_offsets if isinstance(starting_offsets, str)
                                   else json.dumps(starting_offsets, sort_keys=True))
    if max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
    return opts


def from_positions(records: DataFrame, positions: dict) -> DataFrame:
    """Keep records at or after a per-partition start offset.

    ``positions`` maps topic to ``{partition: offset}`` (Kafka's
    ``startingOffsets`` layout); partitions not named start at their first
    record.  The map has one entry per topic partition, so it is small and
    becomes a literal predicate.
    """
    cond = None
    for topic, parts in positions.items():
        for part, off in parts.items():
            c = ((F.col("topic") == topic) & (F.col("partition") == int(part))
                 & (F.col("offset") < int(off)))
            cond = c if cond is None else (cond | c)
    return records if cond is None else records.filter(~cond)


def committed_positions(commits: DataFrame, group_id: str) -> dict:
    """A consumer group's start offsets as a ``{topic: {partition: offset}}`` map.

    The position in a partition is the committed offset of the group's latest
    commit there (ties: the larger offset).  The map has one entry per topic
    partition the group committed, so collecting it is bounded by the
    partition count, not by the data.
    """
    last = F.max_by(F.struct("committed_offset", "commit_time"), F.struct("commit_time", "committed_offset"))
    pos = (commits.filter(F.col("group_id") == group_id)
           .groupBy("topic", "partition").agg(last.alias("c"))
           .select("topic", "partition", F.col("c.committed_offset").alias("offset")))
    out: dict = {}
    for row in pos.collect():
        out.setdefault(row["topic"], {})[str(row["partition"])] = int(row["offset"])
    return out
