"""Plan checks: batch queries run JVM-side, without Python UDFs, cartesian products or nested loops."""

import os

import pytest

from rillet.cli import named_queries

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin",
             "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize("name", sorted(named_queries()))
def test_plan_is_jvm_only(spark, data_dir, name):
    df = named_queries()[name](spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_topic_scan_prunes_and_pushes(spark, data_dir):
    from rillet.plans import reviews
    df = reviews.reviewer_avg_short(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(topic,reviews-in-1)" in plan
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan \
        or "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in plan
