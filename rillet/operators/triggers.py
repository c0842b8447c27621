"""Count-fired window results: emit at every N-th record of a key and window.

Spark has no count trigger, so the batch form numbers each (key, window)
group's records in arrival order and keeps the multiples of N.  Numbering
and running sums use ``running_totals``, which splits a hot group over its
record-time buckets instead of sorting it in one task.  The streaming form
lives in ``rillet.streaming.count_trigger`` and gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rillet.functions.reviews import format_pair_line, format_review_line
from rillet.operators.running import running_totals
from rillet.operators.skew import CELL, DEFAULT_PAIRS_PER_TASK, grid, in_cells

ARRIVAL = ["record_time", "partition", "offset"]


def _windowed(df: DataFrame, time_col: str, size: str, slide: str) -> DataFrame:
    w = F.window(F.col(time_col), size, slide)
    return (df.filter(F.col(time_col).isNotNull())
            .select("*", w.start.alias("window_start"), w.end.alias("window_end")))


def count_fired_avg(reviews: DataFrame, time_col: str, size: str, slide: str, every: int,
                    key: str = "reviewer_id", order: list[str] | None = None) -> DataFrame:
    """Running mean per key and window, emitted at the ``every``-th, 2*``every``-th ... record.

    State is never cleared, so each emitted mean covers records 1..n; a
    remainder below the next multiple is never emitted.  Each row carries
    record n's own fields, the exact running mean and the mean of ratings
    rounded down, and a rendered text line.
    """
    order = order or ARRIVAL
    df = _windowed(reviews, time_col, size, slide)
    scope = [key, "window_start"]
    # Most groups never reach the count; only those that do are numbered.
    firing = df.groupBy(*scope).agg(F.count("*").alias("_n")).filter(F.col("_n") >= every).select(*scope)
    df = running_totals(df.join(firing, scope, "left_semi"), scope=scope, order=order,
                        sums={"n": F.lit(1).cast("bigint"),
                              "_sum": F.col("rating"),
                              "_sum_floor": F.floor(F.col("rating")).cast("double")})
    df = df.filter(F.col("n") % every == 0)
    avg = F.col("_sum") / F.col("n")
    avg_trunc = F.col("_sum_floor") / F.col("n")
    return df.select(
        key, "window_start", "window_end", F.col("n").cast("bigint").alias("n"),
        "asin", "review_time_s", "rating",
        avg.alias("avg"), avg_trunc.alias("avg_truncated"),
        format_review_line(F.col(key), F.col("asin"), F.col("review_time_s"),
                           F.col("rating"), avg_trunc).alias("line"))


def count_fired_pairs(left: DataFrame, right: DataFrame, time_col: str, size: str, slide: str,
                      every: int, first_firing_only: bool = False,
                      key: str = "reviewer_id", pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Cross-topic pairs per key and window, fired at every ``every``-th record of both sides.

    Records of both sides are numbered 1..N together in arrival order
    (record time, left before right, partition, offset).  Firing k happens
    at position ``every * k <= N`` and emits every left-right pair with both
    positions up to ``every * k``; a pair with larger position m therefore
    appears at firings ceil(m / every) .. floor(N / every).  With
    ``first_firing_only`` each pair appears once, at ceil(m / every).
    """
    cols = ["partition", "offset", "asin", "rating"]
    times = list(dict.fromkeys([time_col, "record_time"]))
    both = (left.select(key, *times, F.lit(0).alias("side"), *cols)
            .unionByName(right.select(key, *times, F.lit(1).alias("side"), *cols)))
    both = _windowed(both.filter(F.col(key).isNotNull()), time_col, size, slide)
    scope, group = [key, "window_start"], [key, "window_start", "window_end"]
    lefts, rights = F.count_if(F.col("side") == 0), F.count_if(F.col("side") == 1)
    # Only groups that fire and hold both sides are numbered.
    firing_groups = both.groupBy(*scope).agg(F.count("*").alias("_n"), lefts.alias("_l"), rights.alias("_r")).filter(
        (F.col("_n") >= every) & (F.col("_l") > 0) & (F.col("_r") > 0)).select(
        *scope, (F.floor(F.col("_n") / every) * every).alias("_last"),
        grid(F.col("_l"), F.col("_r"), pairs_per_task).alias("_grid"))
    both = running_totals(both.join(firing_groups, scope), scope=scope,
                          order=["record_time", "side", "partition", "offset"], sums={"pos": F.lit(1).cast("bigint")})
    both = both.filter(F.col("pos") <= F.col("_last"))

    def side(s: int, prefix: str) -> DataFrame:
        rows = both.filter(F.col("side") == s).select(
            *group, "_last", "_grid", *[F.col(c).alias(f"{prefix}_{c}") for c in cols + ["pos"]])
        return in_cells(rows, prefix, [f"{prefix}_partition", f"{prefix}_offset"])

    pairs = side(0, "left").join(side(1, "right").drop("_last"), group + CELL).drop(*CELL)
    first = F.ceil(F.greatest("left_pos", "right_pos") / F.lit(every)).cast("int")
    if first_firing_only:
        firing = first
    else:
        firing = F.explode(F.sequence(first, (F.col("_last") / every).cast("int")))
    mean = (F.col("left_rating") + F.col("right_rating")) / 2
    return pairs.select(
        key, "window_start", "window_end", firing.alias("firing"),
        "left_partition", "left_offset", "right_partition", "right_offset",
        "left_asin", "right_asin", mean.alias("pair_mean"),
        format_pair_line(F.col("left_asin"), F.col("right_asin"), mean).alias("line"))
