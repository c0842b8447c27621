"""Running aggregates over an arrival order, computed without a global sort.

A streaming engine's event-time watermark after a record is "the largest
event time seen so far, minus a delay".  For a batch replay that must match
a record-at-a-time stream, every record needs the largest event time among
the records that arrived strictly before it.

A plain window function over the whole stream would run in one task.  Here
the arrival order is cut into time buckets (the first order column must be
a timestamp, and the bucket is its floor to the first of ``levels``, in
seconds):

1. per bucket, the maximum event time (a grouped aggregate);
2. per bucket, the maximum over all earlier buckets: the same computation
   applied to the bucket table with the next, coarser level (seconds, then
   hours), and a plain window only over the coarsest table;
3. per record, the maximum over earlier records of its own bucket (a window
   partitioned by bucket, so each task holds one bucket).

The answer is the larger of 2 and 3.  Task size is bounded by one bucket's
records; the only unpartitioned step scans one row per coarsest bucket (an
hour), a few thousand rows for a month of data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_LEVELS = (1, 3600)


def _bucket(time_col: str, bucket_seconds: int) -> Column:
    micros = F.unix_micros(F.col(time_col))
    return F.floor(micros / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def _bucket_start(time_col: str, bucket_seconds: int) -> Column:
    return F.timestamp_micros(_bucket(time_col, bucket_seconds) * F.lit(bucket_seconds * 1_000_000))


def prior_max(df: DataFrame, scope: list[str], order: list[str], values: dict[str, Column],
              levels: tuple[int, ...] = DEFAULT_LEVELS) -> DataFrame:
    """Add, for each named value expression, its maximum over earlier records.

    ``scope`` columns separate independent streams (for example the topic);
    ``order`` is the arrival order, its first column a timestamp.  Nulls are
    ignored; a record with no earlier non-null value gets null.
    """
    step, coarser = levels[0], levels[1:]
    bucket = f"_bt{step}"
    tmp = df.withColumn(bucket, _bucket_start(order[0], step))
    for name, expr in values.items():
        tmp = tmp.withColumn(f"_v_{name}", expr)
    keys = scope + [bucket]
    per_bucket = tmp.groupBy(*keys).agg(*[F.max(f"_v_{n}").alias(f"_b_{n}") for n in values])
    if coarser:
        per_bucket = prior_max(per_bucket, scope, [bucket], {f"_p_{n}": F.col(f"_b_{n}") for n in values},
                               levels=coarser)
    else:
        before_bucket = Window.partitionBy(*scope).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
        per_bucket = per_bucket.select(
            *keys, *[F.max(f"_b_{n}").over(before_bucket).alias(f"_p_{n}") for n in values])
    per_bucket = per_bucket.select(*keys, *[f"_p_{n}" for n in values])
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    tmp = tmp.select("*", *[F.max(f"_v_{n}").over(within).alias(f"_w_{n}") for n in values])
    out = tmp.join(per_bucket, keys, "left")
    return out.select(*df.columns,
                      *[F.greatest(F.col(f"_p_{n}"), F.col(f"_w_{n}")).alias(n) for n in values])


def running_totals(df: DataFrame, scope: list[str], order: list[str], sums: dict[str, Column],
                   bucket_seconds: int = 1, totals: tuple[str, ...] = ()) -> DataFrame:
    """Add inclusive running sums of the named expressions within each ``scope`` group.

    The same two-level scheme as ``prior_max``: per-bucket totals, a prefix
    over the bucket table, and a running sum inside each bucket.  A group
    that holds a large share of all rows is thus spread over as many tasks
    as it has buckets.  For each name in ``totals`` the group's grand total
    is added as ``<name>_total``, taken from the same bucket table, so it
    costs no extra pass over the rows.
    """
    tmp = df.withColumn("_bucket", _bucket(order[0], bucket_seconds))
    for name, expr in sums.items():
        tmp = tmp.withColumn(f"_v_{name}", expr)
    keys = scope + ["_bucket"]
    per_bucket = tmp.groupBy(*keys).agg(*[F.sum(f"_v_{n}").alias(f"_b_{n}") for n in sums])
    before_bucket = Window.partitionBy(*scope).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    whole_group = Window.partitionBy(*scope)
    per_bucket = per_bucket.select(
        *keys, *[F.coalesce(F.sum(f"_b_{n}").over(before_bucket), F.lit(0)).alias(f"_p_{n}")
                 for n in sums],
        *[F.sum(f"_b_{n}").over(whole_group).alias(f"{n}_total") for n in totals])
    within = Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    tmp = tmp.select("*", *[F.sum(f"_v_{n}").over(within).alias(f"_w_{n}") for n in sums])
    out = tmp.join(per_bucket, keys, "left")
    return out.select(*df.columns,
                      *[(F.col(f"_p_{n}") + F.coalesce(F.col(f"_w_{n}"), F.lit(0))).alias(n) for n in sums],
                      *[f"{n}_total" for n in totals])
