"""Feeding the review files into the topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.sources.tables import read_table
from rillet.sources.topics import DEFAULT_PARTITIONS, REVIEW_TOPICS


def plan_publication(lines: DataFrame, topics=REVIEW_TOPICS, partitions: int = DEFAULT_PARTITIONS) -> DataFrame:
    """Where each line lands when every line is published once to each topic.

    Lines are unkeyed, so the partition is chosen per file (a hash of the file
    name): a file's lines stay in order in one partition.  Offsets rise in
    publish order (file name, then line number): a file's base offset is the
    line count of the earlier files in its partition, computed over a
    one-row-per-file table, so no task ever holds a whole partition's lines.
    """
    lines = lines.select("file_name", "line_no", "value")
    part = F.pmod(F.xxhash64("file_name"), F.lit(partitions)).cast("int")
    files = lines.groupBy("file_name").agg(F.max("line_no").alias("_len")).withColumn("partition", part)
    earlier = Window.partitionBy("partition").orderBy("file_name").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("file_name", "partition",
                         F.coalesce(F.sum("_len").over(earlier), F.lit(0)).alias("_base"))
    placed = lines.join(files, "file_name")
    placed = placed.select(F.explode(F.array(*[F.lit(t) for t in topics])).alias("topic"),
                           "file_name", "line_no", F.col("value").cast("binary").alias("value"),
                           "partition", (F.col("_base") + F.col("line_no") - 1).alias("offset"))
    return placed


def review_file_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Every review-file line as one unkeyed record in each review topic."""
    lines = read_table(spark, folder, "review_lines")
    return plan_publication(lines)


def in_publish_order(records: DataFrame) -> DataFrame:
    """Each topic partition's records in one task and in offset order, so the broker numbers them as planned."""
    return records.repartition("topic", "partition").sortWithinPartitions("topic", "partition", "offset")


def publish(records: DataFrame, target: str) -> None:
    """Write planned records to ``kafka:<servers>`` or, as a stand-in, to a Parquet folder.

    The Parquet stand-in keeps the envelope layout the stream sources read,
    partitioned by topic.
    """
    if target.startswith("kafka:"):
        (in_publish_order(records).select("topic", "value", "partition")
         .write.format("kafka").option("kafka.bootstrap.servers", target[len("kafka:"):]).save())
        return
    env = records.select(F.lit(None).cast("binary").alias("key"), "value", "topic", "partition", "offset",
                         F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"))
    env.write.mode("append").parquet(target)
