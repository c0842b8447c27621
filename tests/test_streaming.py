"""Streaming jobs end with the batch result, across micro-batch cuts and restarts."""

import datetime as dt
import os

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from rillet.functions.reviews import seconds_to_timestamp
from rillet.operators import triggers
from rillet.plans import reviews as review_plans
from rillet.plans.reviews import accepted_reviews
from rillet.streaming import count_trigger, jobs

ENVELOPE = pa.schema([("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()),
                      ("partition", pa.int32()), ("offset", pa.int64()),
                      ("timestamp", pa.timestamp("us", tz="UTC")), ("timestampType", pa.int32())])


def write_feed(table: pa.Table, folder: str, parts: int, start: int = 0, stop: int | None = None) -> None:
    """Cut records (in arrival order) into ``parts`` files with rising modification times."""
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    bounds = [n * i // parts for i in range(parts + 1)]
    for i in range(start, parts if stop is None else stop):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.fixture(scope="module")
def arrival_table(data_dir):
    t = pq.read_table(os.path.join(data_dir, "sf0.01", "review_messages.parquet")).cast(ENVELOPE)
    return t.sort_by([("timestamp", "ascending"), ("partition", "ascending"), ("offset", "ascending")])


def run(query):
    query.processAllAvailable()
    query.stop()


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_reviewer_avg_stream_equals_batch_after_restart(spark, data_dir, arrival_table, tmp_path):
    feed, ckpt, out = str(tmp_path / "feed"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    write_feed(arrival_table, feed, 6, 0, 3)
    trig = {"availableNow": True}
    run(jobs.reviewer_avg_stream(spark, feed, ckpt, out, max_per_trigger=1, trigger=trig))
    write_feed(arrival_table, feed, 6, 3, 6)
    run(jobs.reviewer_avg_stream(spark, feed, ckpt, out, max_per_trigger=1, trigger=trig))
    got = jobs.latest_changes(spark, out, ["window_start", "window_end", "reviewer_id"])
    want = review_plans.reviewer_avg_short(spark, os.path.join(data_dir, "sf0.01"))
    assert same(got.select(*want.columns), want)


def test_ingest_stream_lands_each_record_once(spark, data_dir, arrival_table, tmp_path):
    feed, ckpt, out = str(tmp_path / "feed"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    write_feed(arrival_table, feed, 5, 0, 2)
    trig = {"availableNow": True}
    run(jobs.review_ingest_stream(spark, feed, ckpt, out, max_per_trigger=1, trigger=trig))
    write_feed(arrival_table, feed, 5, 2, 5)
    run(jobs.review_ingest_stream(spark, feed, ckpt, out, max_per_trigger=1, trigger=trig))
    folder = os.path.join(data_dir, "sf0.01")
    accepted = spark.read.parquet(os.path.join(out, "accepted")).drop("batch_id")
    rejects = spark.read.parquet(os.path.join(out, "rejects")).drop("batch_id")
    assert same(accepted, review_plans.review_ingest(spark, folder))
    assert same(rejects, review_plans.review_rejects(spark, folder))


def write_cut_feed(table: pa.Table, folder: str, cut: str, start: int, stop: int) -> None:
    """Four files that cut the records by time, by partition or each partition at places of its own, then one that closes all windows."""
    number, partition = np.arange(table.num_rows), table["partition"].to_numpy()
    places = np.sort(np.random.default_rng(1).integers(0, table.num_rows, (24, 3)), axis=1)
    file = {"time": number * 4 // table.num_rows, "partition": partition % 4,
            "uneven": (places[partition] <= number[:, None]).sum(axis=1)}[cut]
    os.makedirs(folder, exist_ok=True)
    for i in range(start, stop):
        # The last file's records are made up for the test: a reviewer of their own, long after all others.
        rows = table.filter(pa.array(file == i)) if i < 4 else pa.Table.from_pylist([{
            "value": b'{"reviewerID":"later","asin":"p","unixReviewTime":4000000000,"overall":1.0}',
            "topic": topic, "partition": p, "offset": 10**12, "timestampType": 0,
            "timestamp": dt.datetime(2100, 1, 1, tzinfo=dt.timezone.utc)}
            for topic in ("reviews-in-1", "reviews-in-2") for p in range(24)], schema=ENVELOPE)
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(rows, path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


@pytest.mark.parametrize("cut, clock", [
    ("time", "record_time"), ("partition", "record_time"), ("uneven", "record_time"), ("uneven", "review_time")])
def test_running_avg_stream_equals_batch_however_it_is_cut(spark, data_dir, arrival_table, tmp_path, cut, clock):
    feed, ckpt, out = str(tmp_path / "feed"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    # Reviews come up to days after they were written; record times nearly rise within a partition.
    delay = {} if clock == "record_time" else {"delay": "18250 days"}
    for start, stop in ((0, 2), (2, 5)):
        write_cut_feed(arrival_table, feed, cut, start, stop)
        run(count_trigger.running_avg_stream(spark, feed, ckpt, out, clock=clock, every=3, max_per_trigger=1,
                                             trigger={"availableNow": True}, **delay))
    got = spark.read.parquet(out).drop("batch_id")
    acc = accepted_reviews(spark, os.path.join(data_dir, "sf0.01"), ("reviews-in-1",)).withColumn(
        "review_time", seconds_to_timestamp("review_time_s"))
    want = triggers.count_fired_avg(acc, clock, "8 seconds", "4 seconds", every=3)
    assert want.count() > 0
    assert same(got.select(*want.columns), want)


@pytest.mark.parametrize("cut, first_only", [("time", True), ("partition", False), ("uneven", False)])
def test_review_pairs_stream_equals_batch_however_it_is_cut(spark, data_dir, arrival_table, tmp_path, cut, first_only):
    feed, ckpt, out = str(tmp_path / "feed"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    for start, stop in ((0, 2), (2, 5)):
        write_cut_feed(arrival_table, feed, cut, start, stop)
        run(count_trigger.review_pairs_stream(spark, feed, ckpt, out, every=2, max_per_trigger=1,
                                              first_firing_only=first_only, trigger={"availableNow": True}))
    got = spark.read.parquet(out).drop("batch_id")
    acc = accepted_reviews(spark, os.path.join(data_dir, "sf0.01"))
    want = triggers.count_fired_pairs(acc.filter(F.col("topic") == "reviews-in-1"),
                                      acc.filter(F.col("topic") == "reviews-in-2"),
                                      "record_time", "8 seconds", "4 seconds", every=2, first_firing_only=first_only)
    assert want.count() > 0
    assert same(got.select(*want.columns), want)


def test_no_window_closes_before_all_partitions_are_heard_from():
    progress = count_trigger.Progress().after(0, {"t/0": 900}, 100, 900, expected=2, delay=50, size=10)
    assert progress.closed_to is None
    progress = progress.after(1, {"t/1": 400}, 300, 400, expected=2, delay=50, size=10)
    assert progress.closed_to == 350 and [b[0] for b in progress.open_batches] == [0, 1]
    # A batch is read again only while it can hold records of open windows.
    progress = progress.after(2, {"t/1": 2000}, 1900, 2000, expected=2, delay=50, size=10)
    assert progress.closed_to == 850
    assert [b[0] for b in progress.after(3, {}, None, None, expected=2, delay=50, size=10).open_batches] == [0, 2]


# Rows (reviewer, asin, epoch seconds, rating) per batch and side; made up for the test.
# Reviewers y and z only move the watermark.
FEED = [
    ([("u1", "p1", 1000, 5), ("u1", "p2", 1001, 3), ("u2", "p1", 1001, 1)],
     [("u1", "q1", 1002, 4), ("u1", "q2", 1005, 2), ("u2", "q3", 1002, 2)]),
    ([("z", "z", 5000, 1)], [("y", "y", 5000, 1)]),
    ([("z", "z", 9000, 1)], [("y", "y", 9000, 1)]),
    ([("u1", "p3", 1002, 1)], []),
]


def write_fixture_feed(folder):
    os.makedirs(folder, exist_ok=True)
    offset = 0
    for b, (left, right) in enumerate(FEED):
        rows = []
        for topic, recs in (("reviews-in-1", left), ("reviews-in-2", right)):
            for rid, asin, t, rating in recs:
                value = (f'{{"reviewerID":"{rid}","asin":"{asin}","unixReviewTime":{t},'
                         f'"overall":{rating}.0}}').encode()
                ts = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=offset)
                rows.append({"key": None, "value": value, "topic": topic, "partition": 0, "offset": offset,
                             "timestamp": ts, "timestampType": 0})
                offset += 1
        path = os.path.join(folder, f"batch-{b}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema=ENVELOPE), path)
        os.utime(path, (1_700_000_000 + b, 1_700_000_000 + b))


def _by_window(rows, key):
    return {(int(r["window_start"].timestamp()) % 100_000, r[key]): r["avg_rating"] for r in rows}


def test_append_stream_drops_late_row(spark, tmp_path):
    feed = str(tmp_path / "feed")
    write_fixture_feed(feed)
    run(jobs.reviewer_avg_append_stream(spark, feed, str(tmp_path / "ckpt"), "memory:append_fixture",
                                        max_per_trigger=1, trigger={"availableNow": True}))
    rows = spark.table("append_fixture").filter(F.col("reviewer_id").isin("u1", "u2")).collect()
    assert _by_window(rows, "reviewer_id") == {(996, "u1"): 4.0, (1000, "u1"): 4.0,
                                               (996, "u2"): 1.0, (1000, "u2"): 1.0}


def test_update_stream_revises_with_late_row(spark, tmp_path):
    feed = str(tmp_path / "feed")
    write_fixture_feed(feed)
    out = str(tmp_path / "out")
    run(jobs.reviewer_avg_stream(spark, feed, str(tmp_path / "ckpt"), out, max_per_trigger=1,
                                 trigger={"availableNow": True}))
    got = jobs.latest_changes(spark, out, ["window_start", "window_end", "reviewer_id"])
    rows = got.filter(F.col("reviewer_id").isin("u1", "u2")).collect()
    assert _by_window(rows, "reviewer_id") == {(996, "u1"): 3.0, (1000, "u1"): 3.0,
                                               (996, "u2"): 1.0, (1000, "u2"): 1.0}


def test_join_then_average_stream(spark, tmp_path):
    feed = str(tmp_path / "feed")
    write_fixture_feed(feed)
    run(jobs.product_avg_after_join_stream(spark, feed, str(tmp_path / "ckpt"), "memory:join_fixture",
                                           max_per_trigger=1, trigger={"availableNow": True}))
    rows = spark.table("join_fixture").filter(F.col("asin").isin("p1", "p2", "p3")).collect()
    got = _by_window(rows, "asin")
    assert got[(996, "p1")] == pytest.approx(11 / 3) and got[(1000, "p1")] == pytest.approx(11 / 3)
    assert got[(996, "p2")] == 3.0 and got[(1000, "p2")] == 3.0
    assert not any(k[1] == "p3" for k in got)


def test_record_time_stream_and_text_sink(spark, data_dir, arrival_table, tmp_path):
    feed = str(tmp_path / "feed")
    write_feed(arrival_table, feed, 3)
    out = str(tmp_path / "out")
    run(jobs.reviewer_avg_stream(spark, feed, str(tmp_path / "ckpt"), out, clock="record_time",
                                 max_per_trigger=1, trigger={"availableNow": True}))
    got = jobs.latest_changes(spark, out, ["window_start", "window_end", "reviewer_id"])
    want = review_plans.reviewer_avg_record_time(spark, os.path.join(data_dir, "sf0.01"))
    assert same(got.select(*want.columns), want)
    lines = str(tmp_path / "lines")
    run(count_trigger.running_avg_stream(spark, feed, str(tmp_path / "ckpt2"), "text:" + lines, every=3,
                                         max_per_trigger=1, trigger={"availableNow": True}))
    text = spark.read.text(lines)
    assert text.count() > 0
    assert text.filter(~F.col("value").startswith("reviewerID: ")).count() == 0


def test_start_at_committed_offsets(spark, data_dir):
    from rillet.plans import topics as topic_plans
    from rillet.sources.topics import committed_positions, decoded_records, from_positions
    folder = os.path.join(data_dir, "sf0.01")
    commits = spark.read.parquet(os.path.join(folder, "consumer_commits.parquet"))
    pos = committed_positions(commits, "reviewer-avg-short")
    recs = decoded_records(spark.read.parquet(os.path.join(folder, "review_messages.parquet")), tuple(pos))
    got = from_positions(recs, pos).select("topic", "partition", "offset", "record_time", "value")
    want = topic_plans.resume_from_commits(spark, folder)
    assert same(got, want)


def test_join_stream_with_time_bound(spark, tmp_path):
    feed = str(tmp_path / "feed")
    write_fixture_feed(feed)
    run(jobs.product_avg_after_join_stream(spark, feed, str(tmp_path / "ckpt"), "memory:join_within_fixture",
                                           within="1 hour", max_per_trigger=1, trigger={"availableNow": True}))
    rows = spark.table("join_within_fixture").filter(F.col("asin").isin("p1", "p2", "p3")).collect()
    got = _by_window(rows, "asin")
    assert got[(996, "p1")] == pytest.approx(11 / 3) and got[(1000, "p2")] == 3.0


def test_update_stream_with_watermark_drops_late_row(spark, tmp_path):
    feed = str(tmp_path / "feed")
    write_fixture_feed(feed)
    out = str(tmp_path / "out")
    run(jobs.reviewer_avg_stream(spark, feed, str(tmp_path / "ckpt"), out, max_per_trigger=1,
                                 watermark="5 minutes", trigger={"availableNow": True}))
    got = jobs.latest_changes(spark, out, ["window_start", "window_end", "reviewer_id"])
    rows = got.filter(F.col("reviewer_id").isin("u1", "u2")).collect()
    # With a watermark the late row of the last batch no longer revises its windows.
    assert _by_window(rows, "reviewer_id") == {(996, "u1"): 4.0, (1000, "u1"): 4.0,
                                               (996, "u2"): 1.0, (1000, "u2"): 1.0}


def test_file_stand_in_carries_on_past_lost_files(spark, arrival_table, tmp_path):
    from rillet.sources.topics import message_stream
    feed = str(tmp_path / "feed")
    write_feed(arrival_table, feed, 3)
    doomed = os.path.join(feed, "part-0002.parquet")
    seen = []

    def batch(df, batch_id):
        seen.append(df.count())
        if batch_id == 0 and os.path.exists(doomed):
            os.remove(doomed)  # the test's own file: records lost before the job read them

    stream = message_stream(spark, feed, ("reviews-in-1", "reviews-in-2"), max_per_trigger=1)
    q = (stream.writeStream.foreachBatch(batch).option("checkpointLocation", str(tmp_path / "ckpt"))
         .trigger(availableNow=True).start())
    q.processAllAvailable()
    q.stop()
    assert len(seen) == 3 and seen[2] == 0 and q.exception() is None


def test_job_stops_when_unread_files_are_lost(spark, arrival_table, tmp_path):
    feed, ckpt, out = str(tmp_path / "feed"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    args = dict(max_per_trigger=1, fail_on_data_loss=True, trigger={"availableNow": True})
    write_feed(arrival_table, feed, 6, 1, 3)  # the first records were never there, which is no loss
    run(jobs.reviewer_avg_stream(spark, feed, ckpt, out, **args))
    os.remove(os.path.join(feed, "part-0001.parquet"))  # the test's own file, read before
    write_feed(arrival_table, feed, 6, 3, 6)
    write = jobs.batch_writer

    def losing(sink):
        def batch(df, batch_id):
            write(sink)(df, batch_id)
            doomed = os.path.join(feed, "part-0005.parquet")
            if os.path.exists(doomed):
                os.remove(doomed)  # the test's own file, not read yet
        return batch

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(jobs, "batch_writer", losing)
        query = jobs.reviewer_avg_stream(spark, feed, ckpt, out, **args)
        with pytest.raises(StreamingQueryException, match="part-0005"):
            query.awaitTermination()
    assert len(os.listdir(out)) == 3  # the batches before it have been written


def test_ingest_stream_with_bounded_dedupe_state(spark, data_dir, arrival_table, tmp_path):
    feed, ckpt, out = str(tmp_path / "feed"), str(tmp_path / "ckpt"), str(tmp_path / "out")
    write_feed(arrival_table, feed, 3)
    run(jobs.review_ingest_stream(spark, feed, ckpt, out, max_per_trigger=1, dedupe_delay="1 day",
                                  trigger={"availableNow": True}))
    accepted = spark.read.parquet(os.path.join(out, "accepted")).drop("batch_id")
    assert same(accepted, review_plans.review_ingest(spark, os.path.join(data_dir, "sf0.01")))
