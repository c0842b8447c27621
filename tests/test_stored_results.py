"""Stored tables, change logs and progress logs of the stream jobs."""

import os
import random

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillet.operators import metrics
from rillet.plans import reviews as review_plans
from rillet.sinks.keyed_table import KeyedTable
from rillet.streaming import jobs
from rillet.streaming.progress_log import PROGRESS_SCHEMA, ProgressLog
from tests.test_streaming import ENVELOPE, arrival_table, run, same, write_feed

ONCE = {"availableNow": True}


def test_current_reviews_table_after_stops_and_repeats(spark, data_dir, arrival_table, tmp_path):
    feed, table = str(tmp_path / "feed"), str(tmp_path / "table")
    for ckpt, stop in (("one", 2), ("one", 4), ("two", 4)):  # the second checkpoint reads all batches again
        write_feed(arrival_table, feed, 4, 0, stop)
        run(jobs.current_reviews_stream(spark, feed, str(tmp_path / ckpt), table, max_per_trigger=2, buckets=4, trigger=ONCE))
    want = review_plans.current_reviews(spark, os.path.join(data_dir, "sf0.01"))
    assert same(jobs.current_reviews_table(spark, table).read(jobs.CURRENT_REVIEWS_SCHEMA).select(*want.columns), want)


def test_merges_in_any_order(spark, tmp_path):
    rng = random.Random(2)
    rows = [(rng.randint(0, 20), rng.randint(0, 9), rng.randint(0, 99)) for _ in range(120)]
    schema, want = "k int, v int, x int", {}
    for k, v, x in rows:
        want[k] = max(want.get(k, (v, x)), (v, x))
    table = KeyedTable(spark, str(tmp_path), ["k"], ["v"], buckets=3)
    assert table.read(schema).count() == 0
    for part in (rows[:50], [], rows[40:], rows[:10]):
        table.merge(spark.createDataFrame(part, schema))
    assert {r["k"]: (r["v"], r["x"]) for r in table.read(schema).collect()} == want


def test_a_broken_off_merge_changes_nothing(spark, tmp_path, monkeypatch):
    table = KeyedTable(spark, str(tmp_path), ["k"], ["v"], buckets=2)
    table.merge(spark.createDataFrame([(1, 1)], "k int, v int"))
    with monkeypatch.context() as patch:
        patch.setattr("rillet.sinks.keyed_table.write_json", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.merge(spark.createDataFrame([(1, 2), (2, 2)], "k int, v int"))
    assert [tuple(r) for r in table.read("k int, v int").collect()] == [(1, 1)]
    table.merge(spark.createDataFrame([(1, 2), (2, 2)], "k int, v int"))
    assert sorted(tuple(r) for r in table.read("k int, v int").collect()) == [(1, 2), (2, 2)]


def test_update_stream_emits_the_changes_and_logs_its_progress(spark, data_dir, arrival_table, tmp_path):
    """One file per five days of record time; a stop in between; the progress read back by its query."""
    feed, ckpt, out, log = (str(tmp_path / name) for name in ("feed", "ckpt", "out", "log"))
    five_days = 5 * 86_400_000_000
    batch = pc.divide(arrival_table["timestamp"].cast(pa.int64()), five_days)
    starts = sorted(set(batch.to_pylist()))
    listener = ProgressLog(spark, log, "spark-exp001_2TM", every=2)
    spark.streams.addListener(listener)
    os.makedirs(feed)
    try:
        for part in (starts[:2], starts[2:]):
            for start in part:
                path = os.path.join(feed, f"{start}.parquet")
                pq.write_table(arrival_table.filter(pc.equal(batch, start)), path)
                os.utime(path, (1_700_000_000 + start, 1_700_000_000 + start))
            run(jobs.reviewer_avg_stream(spark, feed, ckpt, out, max_per_trigger=1, trigger=ONCE))
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    finally:
        spark.streams.removeListener(listener)
    listener.flush()
    folder = os.path.join(data_dir, "sf0.01")
    want = review_plans.reviewer_avg_update_changes(spark, folder, "5 days")
    first = spark.createDataFrame(list(enumerate(starts)), "batch_id int, number long")
    got = spark.read.parquet(out).join(first, "batch_id").withColumn("batch_start", F.timestamp_micros(F.col("number") * five_days))
    assert same(got.select(*want.columns), want)

    progress = spark.read.schema(PROGRESS_SCHEMA).parquet(log)
    means = spark.createDataFrame([], "engine string, experiment int, workers int, metric string, ts timestamp, mean_kb double")
    sizes = metrics.state_sizes(progress, means).orderBy("batch_id").collect()
    assert [r["batch_id"] for r in sizes] == list(range(len(starts)))
    assert sum(r["num_input_rows"] for r in sizes) == arrival_table.num_rows
    assert (sizes[0]["engine"], sizes[0]["workers"], sizes[0]["query_name"]) == ("spark", 2, "reviewer_avg")
    assert 0 < sizes[0]["state_rows"] < sizes[-1]["state_rows"] and sizes[-1]["state_bytes"] > 0


def test_bounded_reviewer_join_lets_state_go(spark, tmp_path):
    """Made-up reviews a day apart: pairs within an hour are found, and old rows leave the state."""
    import datetime as dt

    feed = tmp_path / "feed"
    feed.mkdir()
    for day in range(4):
        rows = [{"value": f'{{"reviewerID":"u","asin":"p{day}","unixReviewTime":{1_770_000_000 + 86_400 * day + late},"overall":4.0}}'.encode(),
                 "topic": topic, "partition": 0, "offset": day, "timestampType": 0,
                 "timestamp": dt.datetime(2026, 2, 2 + day, tzinfo=dt.timezone.utc)}
                for topic, late in (("reviews-in-1", 0), ("reviews-in-2", 3600 + day // 3))]
        pq.write_table(pa.Table.from_pylist(rows, schema=ENVELOPE), feed / f"{day}.parquet")
        os.utime(feed / f"{day}.parquet", (1_700_000_000 + day, 1_700_000_000 + day))
    query = jobs.reviewer_join_stream(spark, str(feed), str(tmp_path / "ckpt"), str(tmp_path / "out"), within_seconds=3600,
                                      max_per_trigger=1, trigger=ONCE)
    run(query)
    rows = spark.read.parquet(str(tmp_path / "out")).orderBy("left_offset").collect()
    assert [(r["left_offset"], r["right_offset"]) for r in rows] == [(0, 0), (1, 1), (2, 2)]
    join = next(s for s in query.lastProgress["stateOperators"] if s["operatorName"] == "symmetricHashJoin")
    assert join["numRowsTotal"] <= 4
