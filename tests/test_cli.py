"""The command line runs named queries and batch jobs."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rillet import cli
from rillet.plans.publish import in_publish_order
from rillet.sources.topics import offsets_at, kafka_options, start_map


def test_query_to_parquet(spark, data_dir, tmp_path):
    out = str(tmp_path / "hot")
    cli.main(["query", "hot_reviewers", os.path.join(data_dir, "sf0.001"), "--out", out])
    assert spark.read.parquet(out).count() == 20


def test_publish_to_parquet_stand_in(spark, data_dir, tmp_path):
    target = str(tmp_path / "feed")
    cli.main(["publish", os.path.join(data_dir, "sf0.001"), target])
    feed = spark.read.parquet(target)
    lines = spark.read.parquet(os.path.join(data_dir, "sf0.001", "review_lines.parquet"))
    assert feed.count() == 2 * lines.count()
    assert set(feed.columns) >= {"key", "value", "topic", "partition", "offset", "timestamp"}


def test_start_map_names_exactly_the_subscribed_partitions():
    committed = {"reviews-in-1": {"1": 40}, "other": {"0": 7}}
    assert start_map(committed, ("reviews-in-1", "reviews-in-2"), 2) == {
        "reviews-in-1": {"0": -2, "1": 40}, "reviews-in-2": {"0": -2, "1": -2}}


def test_kafka_start_at_a_time():
    options = kafka_options("broker:9092", ("reviews-in-1",), "time:1970-01-01T00:00:02")
    assert options["startingTimestamp"] == "2000" and "startingOffsets" not in options



@pytest.mark.parametrize("start", ["group", "time"])
def test_stream_begins_where_told_and_resumes(spark, data_dir, tmp_path, start):
    folder, feed, out = os.path.join(data_dir, "sf0.001"), str(tmp_path / "feed"), str(tmp_path / "out")
    records = spark.read.parquet(os.path.join(folder, "review_messages.parquet"))
    middle = records.where("topic = 'reviews-in-1'").orderBy("timestamp", "partition").collect()[100]
    if start == "group":
        commits = records.limit(1).select(
            F.lit("readers").alias("group_id"), F.lit(middle["topic"]).alias("topic"), F.lit(middle["partition"]).alias("partition"),
            F.lit(middle["offset"]).alias("committed_offset"), F.lit(middle["timestamp"]).alias("commit_time"))
        commits.write.parquet(str(tmp_path / "commits"))
        begin = ["--group", "readers", "--commits", str(tmp_path / "commits")]
        skipped = ((F.col("topic") == middle["topic"]) & (F.col("partition") == middle["partition"])
                   & (F.col("offset") < middle["offset"]))
    else:
        begin = ["--start", f"time:{middle['timestamp'].astimezone(dt.timezone.utc).isoformat()}"]
        first = offsets_at(records, F.lit(middle["timestamp"])).select("topic", "partition", "start_offset")
        records = records.join(first, ["topic", "partition"]).select("start_offset", *records.columns)
        skipped = F.coalesce(F.col("offset") < F.col("start_offset"), F.lit(True))
    job = ["stream", "ingest", "--source", feed, "--checkpoint", str(tmp_path / "ckpt"), "--sink", out, "--available-now"]
    late = records.agg(F.percentile(F.unix_micros("timestamp"), 0.6)).first()[0]
    for half in (0, 1):
        records.where((F.unix_micros("timestamp") > late).cast("int") == half).drop("start_offset").coalesce(1).write.mode("append").parquet(feed)
        cli.main(job + begin)
    ids = ["topic", "partition", "offset"]
    got = spark.read.parquet(f"{out}/accepted").select(ids).union(spark.read.parquet(f"{out}/rejects").select(ids))
    want = records.where(~skipped).select(ids).distinct()
    assert 0 < want.count() < records.select(ids).distinct().count()
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_publication_is_in_offset_order_per_partition(spark):
    records = spark.range(200, numPartitions=5).select(
        F.lit("t").alias("topic"), (F.col("id") % 3).alias("partition"), (199 - F.col("id")).alias("offset"))
    rows = in_publish_order(records).withColumn("task", F.spark_partition_id()).collect()
    for number in range(3):
        mine = [r for r in rows if r["partition"] == number]
        assert len({r["task"] for r in mine}) == 1
        assert [r["offset"] for r in mine] == sorted(r["offset"] for r in mine)
