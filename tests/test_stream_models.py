"""Watermark, join and count-trigger queries against record-at-a-time models."""

import os

import pytest
from pyspark.sql import functions as F

from rillet.functions.reviews import seconds_to_timestamp
from rillet.operators import topics, triggers, windows
from rillet.plans import reviews as review_plans
from rillet.plans import topics as topic_plans
from rillet.plans.reviews import accepted_reviews, permissive_reviews
from tests import models
from tests.models import micros

SCALES = ["sf0.01", "odd"]


def _rows(df):
    return [r.asDict() for r in df.collect()]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) <= 1e-9 * max(1.0, abs(a), abs(b))


@pytest.mark.parametrize("scale", SCALES)
def test_reviewer_avg_append_matches_model(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {(micros(r["window_start"]) // 1_000_000, r["reviewer_id"]): r["avg_rating"]
           for r in _rows(review_plans.reviewer_avg_append(spark, folder))}
    rows = _rows(permissive_reviews(spark, folder, ("reviews-in-1",)))
    want = models.append_avg(rows)
    assert set(got) == set(want)
    assert all(_close(got[k], want[k]) for k in want)


@pytest.mark.parametrize("every", [3, 100])
@pytest.mark.parametrize("clock,size,slide", [("record_time", 8, 4), ("record_time", 360, 180),
                                              ("review_time", 8, 4)])
def test_count_fired_avg_matches_model(spark, data_dir, clock, size, slide, every):
    folder = os.path.join(data_dir, "sf0.01")
    acc = accepted_reviews(spark, folder, ("reviews-in-1",)).withColumn(
        "review_time", seconds_to_timestamp("review_time_s"))
    out = triggers.count_fired_avg(acc, clock, f"{size} seconds", f"{slide} seconds", every)
    got = {(r["reviewer_id"], micros(r["window_start"]), r["n"]): (r["asin"], r["avg"], r["avg_truncated"])
           for r in _rows(out)}
    key = "record_time" if clock == "record_time" else "review_time_s"
    want = models.count_fired_avg(_rows(acc), key, size * 1_000_000, slide * 1_000_000, every)
    assert set(got) == set(want)
    for k, (asin, avg, trunc) in want.items():
        assert got[k][0] == asin and _close(got[k][1], avg) and _close(got[k][2], trunc)
    if every == 3:
        assert want


@pytest.mark.parametrize("first_only,pairs_per_task", [(False, 1 << 22), (True, 1 << 22), (False, 3)])
@pytest.mark.parametrize("every", [2, 10])
def test_count_fired_pairs_match_model(spark, data_dir, every, first_only, pairs_per_task):
    folder = os.path.join(data_dir, "sf0.01")
    acc = accepted_reviews(spark, folder)
    left = acc.filter(F.col("topic") == "reviews-in-1")
    right = acc.filter(F.col("topic") == "reviews-in-2")
    out = triggers.count_fired_pairs(left, right, "record_time", "8 seconds", "4 seconds", every,
                                     first_firing_only=first_only, pairs_per_task=pairs_per_task)
    got = {(r["reviewer_id"], micros(r["window_start"]), r["firing"], r["left_partition"], r["left_offset"],
            r["right_partition"], r["right_offset"], r["pair_mean"]) for r in _rows(out)}
    want = models.count_fired_pairs(_rows(left), _rows(right), 8_000_000, 4_000_000, every, first_only)
    assert got == want and want


@pytest.mark.parametrize("scale", SCALES)
def test_late_rows_matches_model(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {r["topic"]: (r["timed_rows"], r["late_rows"], r["max_lateness_s"])
           for r in _rows(topic_plans.late_rows(spark, folder))}
    assert got == models.late_rows(_rows(permissive_reviews(spark, folder)))


def test_offset_gaps_across_ranges(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    msgs = spark.read.parquet(os.path.join(folder, "review_messages.parquet"))
    small = topics.offset_gaps(msgs, bucket_size=7)
    whole = topics.offset_gaps(msgs, bucket_size=1 << 40)
    assert small.exceptAll(whole).count() == 0 and whole.exceptAll(small).count() == 0


def test_sliding_avg_watermarked_without_lateness_is_plain_avg(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    df = permissive_reviews(spark, folder, ("reviews-in-1",)).withColumn(
        "review_time", seconds_to_timestamp("review_time_s"))
    huge = windows.sliding_avg_watermarked(df, "reviewer_id", "review_time", "8 seconds", "4 seconds",
                                           delay_seconds=10 ** 9,
                                           order=["record_time", "partition", "offset"])
    plain = windows.sliding_avg(df, "reviewer_id", "review_time", "8 seconds", "4 seconds")
    assert huge.exceptAll(plain).count() == 0 and plain.exceptAll(huge).count() == 0


@pytest.mark.parametrize("levels", [(1,), (1, 5, 60), (2, 3600)])
def test_prior_max_levels_agree(spark, data_dir, levels):
    folder = os.path.join(data_dir, "odd")
    got = {r["topic"]: (r["timed_rows"], r["late_rows"], r["max_lateness_s"])
           for r in topics.late_rows(permissive_reviews(spark, folder), levels=levels).collect()}
    assert got == models.late_rows(_rows(permissive_reviews(spark, folder)))


def test_window_last_review_matches_model(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {(r["reviewer_id"], micros(r["window_start"])): (r["n"], r["asin"], r["avg"])
           for r in review_plans.reviewer_window_last_review(spark, folder).collect()}
    rows = sorted(_rows(accepted_reviews(spark, folder, ("reviews-in-1",))),
                  key=lambda r: (micros(r["record_time"]), r["partition"], r["offset"]))
    want = {}
    for r in rows:
        for s in models.window_starts(micros(r["record_time"]), 8_000_000, 4_000_000):
            n, _, total = want.get((r["reviewer_id"], s), (0, None, 0.0))
            want[(r["reviewer_id"], s)] = (n + 1, r["asin"], total + r["rating"])
    want = {k: (n, asin, total / n) for k, (n, asin, total) in want.items()}
    assert set(got) == set(want)
    assert all(got[k][:2] == want[k][:2] and _close(got[k][2], want[k][2]) for k in want)
