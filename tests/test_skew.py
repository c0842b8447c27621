"""A key holding most rows is spread over several tasks, with every pair produced once."""

import re

import pytest
from pyspark.sql import functions as F


@pytest.fixture
def no_coalescing(spark):
    """Plan the small test tables the way large ones are planned: shuffled, not broadcast or merged."""
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1"}
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_running_totals_spread_a_hot_group(spark, no_coalescing):
    import datetime as dt

    from rillet.operators.running import running_totals
    t0 = dt.datetime(2026, 2, 1)
    # Made-up rows: one group of 600 records over a minute, plus a small group.
    rows = [("hot", t0 + dt.timedelta(milliseconds=100 * i), 0, i) for i in range(600)]
    rows += [("cold", t0 + dt.timedelta(seconds=i), 0, i) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, record_time timestamp, partition int, offset long")
    out = running_totals(df, ["k"], ["record_time", "partition", "offset"], {"n": F.lit(1).cast("bigint")},
                         totals=("n",))
    tagged = out.withColumn("task", F.spark_partition_id())
    hot = tagged.filter(F.col("k") == "hot")
    assert {r["offset"]: r["n"] for r in hot.collect()} == {i: i + 1 for i in range(600)}
    assert {r["n_total"] for r in hot.collect()} == {600}
    assert hot.select("task").distinct().count() > 1
