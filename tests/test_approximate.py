"""Queries whose result is approximate or partly open, checked against exact brute force."""

import os

import pytest
from pyspark.sql import functions as F

from rillet.functions.reviews import seconds_to_timestamp
from rillet.plans import publish, topics
from rillet.plans.reviews import permissive_reviews


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_distinct_within_bounds(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {r["hour_start"]: (r["rows"], r["distinct_reviewers_est"])
           for r in topics.hourly_distinct_reviewers_approx(spark, folder).collect()}
    df = permissive_reviews(spark, folder).withColumn("review_time", seconds_to_timestamp("review_time_s"))
    df = df.filter(F.col("reviewer_id").isNotNull() & F.col("review_time").isNotNull())
    exact = {r["h"]: (r["rows"], r["d"]) for r in df.groupBy(F.date_trunc("hour", "review_time").alias("h")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("reviewer_id").alias("d")).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[h][1] - exact[h][1]) / exact[h][1] for h in exact]
    assert all(got[h][0] == exact[h][0] for h in exact)
    assert max(errors) <= 0.10
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_delay_quantiles_within_rank_bounds(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    got = {(r["topic"], r["day"]): r for r in topics.publish_delay_quantiles(spark, folder).collect()}
    df = permissive_reviews(spark, folder).filter(F.col("review_time_s").isNotNull())
    delays = {}
    for r in df.select("topic", F.to_date("record_time").alias("day"),
                       (F.unix_micros("record_time") / 1e6 - F.col("review_time_s")).alias("d")).collect():
        delays.setdefault((r["topic"], r["day"]), []).append(r["d"])
    assert set(got) == set(delays)

    def exact(values, q):
        values = sorted(values)
        q = min(max(q, 0.0), 1.0)
        for i, v in enumerate(values):
            if (i + 1) / len(values) >= q:
                return v
        return values[-1]

    for key, values in delays.items():
        row = got[key]
        assert row["rows"] == len(values)
        for q, col in ((0.5, "p50_delay_s"), (0.99, "p99_delay_s")):
            assert exact(values, q - 0.01) <= row[col] <= exact(values, q + 0.01)


def test_file_publish_places_every_line_once_per_topic(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    out = publish.review_file_publish(spark, folder)
    lines = spark.read.parquet(os.path.join(folder, "review_lines.parquet"))
    for topic in ("reviews-in-1", "reviews-in-2"):
        t = out.filter(F.col("topic") == topic)
        assert t.count() == lines.count()
        back = t.select("file_name", "line_no", F.col("value").cast("string").alias("value"))
        assert back.exceptAll(lines).count() == 0
        assert t.groupBy("partition", "offset").count().filter("count > 1").count() == 0
    rows = sorted((r["topic"], r["partition"], r["file_name"], r["line_no"], r["offset"]) for r in out.collect())
    prev = None
    for r in rows:
        if prev and prev[:2] == r[:2]:
            assert r[4] > prev[4]
        prev = r
