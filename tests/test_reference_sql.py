"""Every query with reference SQL returns the same rows as the SQL run in DuckDB."""

import os

import pytest

from rillet.plans import metrics, reviews, topics
from rillet.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same

QUERIES = {
    **{n: getattr(metrics, n) for n in (
        "memory_means", "memory_profile", "memory_means_published", "memory_profile_aligned",
        "metric_rollup", "metric_run_catalog", "metric_quality_report", "run_peak_memory",
        "memory_growth_slope", "host_memory_spread", "worker_scaling", "memory_used_share",
        "heap_blend_gap", "engine_memory_comparison", "stream_state_size", "constant_series", "small_machine_rerun")},
    **{n: getattr(reviews, n) for n in (
        "reviews_permissive", "review_ingest", "review_rejects", "review_file_ingest", "reviewer_avg_short",
        "reviewer_running_avg_short", "reviewer_running_avg_long", "reviewer_running_avg_review_time",
        "reviewer_overall_avg", "reviewer_window_last_review", "reviewer_avg_append", "keyed_state_growth", "reviewer_avg_long", "reviewer_avg_rising_rate",
        "reviewer_avg_record_time", "current_reviews", "reviewer_bursts", "reviewer_avg_update_changes")},
    **{n: getattr(topics, n) for n in (
        "topic_rate_per_minute", "partition_balance", "duplicate_messages", "review_dedup",
        "offset_gap_report", "consumer_lag", "resume_from_commits", "hot_reviewers", "late_rows", "topic_reconciliation", "topic_from_time")},
}


def test_every_reference_has_a_query():
    assert set(REFERENCE_SQL) == set(QUERIES)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    assert_same(QUERIES[name](spark, folder), folder, REFERENCE_SQL[name])
