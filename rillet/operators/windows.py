"""Sliding event-time windows and windowed averages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.running import DEFAULT_LEVELS, prior_max


def with_windows(df: DataFrame, time_col: str, size: str, slide: str) -> DataFrame:
    """One row per (row, window) for every epoch-aligned ``[start, start + size)``
    window that holds the row's time; rows with a null time get no window."""
    w = F.window(F.col(time_col), size, slide)
    return (df.filter(F.col(time_col).isNotNull())
            .select("*", w.start.alias("window_start"), w.end.alias("window_end")))


def sliding_avg(df: DataFrame, key: str, time_col: str, size: str, slide: str,
                value: str = "rating", out: str = "avg_rating") -> DataFrame:
    """Mean of ``value`` per key and sliding window; nulls are skipped, a null key is its own group.

    Works on batch and streaming input; the aggregation is partial per task
    before the shuffle, so a hot key costs one partial row per task.
    """
    w = F.window(F.col(time_col), size, slide)
    agg = (df.filter(F.col(time_col).isNotNull())
           .groupBy(w.alias("window"), F.col(key))
           .agg(F.avg(value).alias(out)))
    return agg.select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), key, out)


def sliding_avg_watermarked(df: DataFrame, key: str, time_col: str, size: str, slide: str,
                            delay_seconds: int, order: list[str], value: str = "rating",
                            out: str = "avg_rating", levels: tuple[int, ...] = DEFAULT_LEVELS) -> DataFrame:
    """Final window means of an append-mode stream replayed record by record.

    When a row arrives (in ``order``), the watermark is the largest event time
    among earlier rows minus ``delay_seconds``; the row is left out of each
    of its windows that ends at or before it.  The running maximum is
    computed by ``prior_max`` without a global sort.
    """
    df = df.filter(F.col(time_col).isNotNull())
    marked = prior_max(df, scope=[], order=order,
                       values={"_prior": F.unix_seconds(F.col(time_col))},
                       levels=levels)
    w = F.window(F.col(time_col), size, slide)
    rows = marked.select("*", w.start.alias("window_start"), w.end.alias("window_end"))
    wm = F.col("_prior") - delay_seconds
    rows = rows.filter(F.col("_prior").isNull() | (F.unix_seconds("window_end") > wm))
    agg = rows.groupBy("window_start", "window_end", key).agg(F.avg(value).alias(out))
    return agg.select("window_start", "window_end", key, out)


def avg_with_last(df: DataFrame, key: str, time_col: str, size: str, slide: str, order: list[str],
                  value: str = "rating", fields: tuple[str, ...] = ("asin", "review_time_s", "rating")) -> DataFrame:
    """Mean of ``value`` per key and window, with the fields of the last row to arrive.

    ``max_by`` over the arrival order is an ordinary aggregate, so it is
    combined map-side like the mean.
    """
    w = F.window(F.col(time_col), size, slide)
    agg = (df.filter(F.col(time_col).isNotNull())
           .groupBy(w.alias("window"), F.col(key))
           .agg(F.avg(value).alias("avg"), F.count(F.lit(1)).alias("n"),
                F.max_by(F.struct(*fields), F.struct(*order)).alias("_last")))
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      key, "n", *[F.col(f"_last.{f}").alias(f) for f in fields], "avg")


def partial_avgs(df: DataFrame, keys: list[str], value: str = "rating") -> DataFrame:
    """The (count, sum) partial of a mean per key, for a batch or a slice of a stream."""
    return df.groupBy(*keys).agg(F.count(F.col(value)).alias("count"), F.sum(value).alias("sum"))


def merge_avgs(partials: DataFrame, keys: list[str]) -> DataFrame:
    """Merge (count, sum) partials (of batches, slices or workers) into count, sum and mean per key."""
    out = partials.groupBy(*keys).agg(F.sum("count").alias("count"), F.sum("sum").alias("sum"))
    return out.withColumn("avg", F.when(F.col("count") > 0, F.col("sum") / F.col("count")))


def truncated_avg(col: str) -> F.Column:
    """Mean of the values each rounded down to a whole number (an integer running sum's mean)."""
    return F.avg(F.floor(F.col(col)))


def avg_changes(df: DataFrame, key: str, time_col: str, size: str, slide: str, arrival: str, batch: str,
                value: str = "rating", out: str = "avg_rating") -> DataFrame:
    """What an update-mode run of ``sliding_avg`` emits when it reads one batch per ``batch`` of arrival time.

    Each batch is reduced to counts and sums per group before they are added up
    over the batches, so no group is sorted row by row.
    """
    w = F.window(F.col(time_col), size, slide)
    partial = (df.filter(F.col(time_col).isNotNull())
               .withColumn("batch_start", F.window(arrival, batch).start)
               .groupBy("batch_start", w.alias("window"), F.col(key))
               .agg(F.count(value).alias("_n"), F.sum(value).alias("_sum")))
    so_far = Window.partitionBy("window", key).orderBy("batch_start").rowsBetween(Window.unboundedPreceding, 0)
    return partial.select("batch_start", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), key,
                          F.try_divide(F.sum("_sum").over(so_far), F.sum("_n").over(so_far)).alias(out))


def bursts(df: DataFrame, key: str, seconds: str, gap: int, products: str = "asin", value: str = "rating") -> DataFrame:
    """Split each key's rows into bursts: a row at most ``gap`` seconds after the one before it continues its burst.

    Rows are first joined up within each hour, then one row per hour and burst
    over the hours, so a key with a large share of all rows is spread over tasks.
    """
    def starts(over: Window, begin: str, end: str) -> F.Column:
        """The start of the burst that a row belongs to."""
        before = F.lag(end).over(over)
        joined = F.coalesce(F.try_subtract(F.col(begin), before) <= gap, F.lit(False))
        return F.when(~joined, F.col(begin))

    hour = F.floor(F.col(seconds) / 3600).alias("_hour")
    rows = df.select(key, F.col(seconds).alias("_t"), hour, products, value)
    inside = Window.partitionBy(key, "_hour").orderBy("_t")
    rows = rows.withColumn("_new", starts(inside, "_t", "_t"))
    rows = rows.withColumn("_part", F.max("_new").over(inside)).drop("_new")
    parts = rows.groupBy(key, "_hour", "_part").agg(F.max("_t").alias("_end"))
    across = Window.partitionBy(key).orderBy("_part")
    parts = parts.withColumn("_new", starts(across, "_part", "_end"))
    parts = parts.select(key, "_hour", "_part", F.max("_new").over(across).alias("first_time_s"))
    return rows.join(parts, [key, "_hour", "_part"]).groupBy(key, "first_time_s").agg(
        F.max("_t").alias("last_time_s"), F.count(F.lit(1)).alias("reviews"), F.count_distinct(products).alias("products"),
        F.avg(value).alias("avg_rating"))
