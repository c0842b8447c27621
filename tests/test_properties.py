"""Random small streams: count triggers and per-record watermarks equal the record-at-a-time models."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillet.operators import triggers, windows
from tests import models
from tests.models import micros

T0 = dt.datetime(2026, 2, 1, 0, 0, 0)

# One generated record: reviewer, side, record-time step in ms (0 gives ties), partition,
# review-time offset in seconds (wide enough to produce late rows), rating.
RECORD = st.tuples(st.sampled_from(["a", "b"]), st.integers(0, 1), st.integers(0, 3000),
                   st.integers(0, 2), st.integers(-400, 400), st.sampled_from([1.0, 2.0, 4.5, 5.0]))

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frame(spark, records):
    rows, clock, offsets = [], T0, {}
    for i, (rid, side, step, part, review_offset, rating) in enumerate(records):
        clock = clock + dt.timedelta(milliseconds=step)
        offsets[part] = offsets.get(part, 0) + 1 + (i % 2)
        rows.append((rid, side, clock, part, offsets[part], 1_769_904_000 + review_offset, f"p{i}", rating))
    df = spark.createDataFrame(rows, "reviewer_id string, side int, record_time timestamp, partition int, "
                                     "offset bigint, review_time_s bigint, asin string, rating double")
    return df, [r.asDict() for r in df.collect()]


@SETTINGS
@given(st.lists(RECORD, min_size=1, max_size=40))
def test_count_fired_avg_property(spark, records):
    df, rows = _frame(spark, records)
    out = triggers.count_fired_avg(df, "record_time", "8 seconds", "4 seconds", every=2)
    got = {(r["reviewer_id"], micros(r["window_start"]), r["n"]): (r["asin"], r["avg"], r["avg_truncated"])
           for r in out.collect()}
    want = models.count_fired_avg(rows, "record_time", 8_000_000, 4_000_000, 2)
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert got[k][0] == v[0] and abs(got[k][1] - v[1]) < 1e-9 and abs(got[k][2] - v[2]) < 1e-9


@SETTINGS
@given(st.lists(RECORD, min_size=1, max_size=30), st.sampled_from([2, 3]), st.booleans())
def test_count_fired_pairs_property(spark, records, every, salted):
    df, rows = _frame(spark, records)
    left, right = df.filter("side = 0"), df.filter("side = 1")
    out = triggers.count_fired_pairs(left, right, "record_time", "8 seconds", "4 seconds", every,
                                     pairs_per_task=1 if salted else 1 << 22)
    got = sorted((r["reviewer_id"], micros(r["window_start"]), r["firing"], r["left_partition"], r["left_offset"],
                  r["right_partition"], r["right_offset"], r["pair_mean"]) for r in out.collect())
    want = models.count_fired_pairs([r for r in rows if r["side"] == 0], [r for r in rows if r["side"] == 1],
                                    8_000_000, 4_000_000, every)
    assert len(got) == len(set(got)) and set(got) == want


@SETTINGS
@given(st.lists(RECORD, min_size=1, max_size=40))
def test_append_watermark_property(spark, records):
    df, rows = _frame(spark, records)
    df = df.withColumn("review_time", F.timestamp_seconds("review_time_s"))
    out = windows.sliding_avg_watermarked(df, "reviewer_id", "review_time", "8 seconds", "4 seconds",
                                          delay_seconds=300, order=["record_time", "partition", "offset"],
                                          levels=(1, 2))
    got = {(micros(r["window_start"]) // 1_000_000, r["reviewer_id"]): r["avg_rating"] for r in out.collect()}
    want = models.append_avg(rows)
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
