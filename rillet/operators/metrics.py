"""Cluster-memory roll-ups over exported metric samples.

Input is the long format ``(file_name, series, ts, value)`` of the metric
exports, one file per run and family.  Every operator here is a grouped
aggregate keyed by run (and metric, series or sample time), so the shuffles
are keyed by small, evenly spread groups; window functions are partitioned
by run and metric, whose size is bounded by one run's sample count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.functions.metrics import (
    DEFAULT_CAPACITY_KB, JVM_FAMILY, MEMORY_FAMILY, METRICS, PROGRESS_FILE_PATTERN, RUN_COLUMNS,
    SMALL_MACHINE_CAPACITY_KB, metric_of_series, parse_metric_time, published_metrics,
    percent_of_capacity, run_columns, time_format_name, usable_value,
)

RUN = list(RUN_COLUMNS)


def series_filter(samples: DataFrame, pattern: str) -> DataFrame:
    """Samples whose series name contains a match of the regular expression."""
    return samples.filter(F.col("series").rlike(pattern))


def with_run(samples: DataFrame) -> DataFrame:
    """Add engine, experiment, workers and family from the file name."""
    return samples.select("*", *run_columns("file_name"))


def clean_samples(samples: DataFrame) -> DataFrame:
    """Samples that count toward the memory means.

    Keeps rows whose series names one of the four metrics by its exact
    suffix, whose time is readable, and whose value is present, not NaN and
    not zero.  Repeated rows are kept.  Columns: run, family, metric,
    file_name, series, ts (timestamp), value.
    """
    df = with_run(samples)
    df = df.select(*RUN, "family", "file_name", "series",
                   metric_of_series().alias("metric"),
                   parse_metric_time("ts").alias("ts"),
                   "value")
    return df.filter(F.col("metric").isNotNull() & F.col("ts").isNotNull() & usable_value("value"))


def stable_mean(col: str) -> F.Column:
    """Mean of a few doubles, added in ascending order: the same value in whatever order
    the rows arrive, so equal means compare equal (peaks and their times are stable)."""
    total = F.aggregate(F.array_sort(F.collect_list(col)), F.lit(0.0), lambda a, b: a + b)
    return total / F.count(col)


def memory_means(samples: DataFrame) -> DataFrame:
    """Mean across workers per run, metric and sample time, numbered in time order."""
    means = (clean_samples(samples)
             .groupBy(*RUN, "metric", "ts")
             .agg(stable_mean("value").alias("mean_kb"), F.count(F.lit(1)).alias("reporters")))
    order = Window.partitionBy(*RUN, "metric").orderBy("ts")
    return means.select(*RUN, "metric", "ts",
                        (F.row_number().over(order) - 1).cast("int").alias("sample_no"),
                        "mean_kb", "reporters")


def elapsed_seconds(means: DataFrame) -> DataFrame:
    """Add ``elapsed_s``: seconds since the first sample of the same run and metric."""
    first = Window.partitionBy(*RUN, "metric")
    return means.withColumn("elapsed_s", F.unix_seconds("ts") - F.min(F.unix_seconds("ts")).over(first))


def memory_profile(means: DataFrame, samples: int = 31,
                   capacity_kb: float = DEFAULT_CAPACITY_KB) -> DataFrame:
    """Line up a run's four mean curves by sample position.

    Positions 0 to ``samples - 1``; a metric with fewer samples gives nulls.
    Elapsed seconds are measured from each metric's own first sample, and
    percentages are of ``capacity_kb``.
    """
    df = elapsed_seconds(means.filter(F.col("sample_no") < samples))

    def pick(metric: str, col: str):
        return F.max(F.when(F.col("metric") == metric, F.col(col)))

    wide = df.groupBy(*RUN, "sample_no").agg(
        *[pick(m, "mean_kb").alias(m) for m in METRICS],
        pick("used", "elapsed_s").alias("used_elapsed_s"),
        pick("heap", "elapsed_s").alias("heap_elapsed_s"),
    )
    return wide.select(
        *RUN, "sample_no", *METRICS, "used_elapsed_s", "heap_elapsed_s",
        *[percent_of_capacity(m, capacity_kb).alias(f"{m}_pct") for m in METRICS],
    )


def published_means(samples: DataFrame) -> DataFrame:
    """Mean series as originally published.

    Loose series patterns (a row may count for several metrics), zeros kept,
    and the time text left unparsed: samples are numbered by plain text order.
    Rows without a series, value or time text are dropped.
    """
    df = with_run(samples)
    df = (df.filter(F.col("series").isNotNull() & F.col("ts").isNotNull()
                    & usable_value("value", keep_zero=True))
          .select(*RUN, F.explode(published_metrics()).alias("metric"),
                  F.col("ts").alias("ts_text"), "value"))
    means = df.groupBy(*RUN, "metric", "ts_text").agg(F.avg("value").alias("mean_kb"))
    order = Window.partitionBy(*RUN, "metric").orderBy("ts_text")
    return means.select(*RUN, "metric", "ts_text",
                        (F.row_number().over(order) - 1).cast("int").alias("sample_no"),
                        "mean_kb")


def metric_rollup(samples: DataFrame, step: str = "1 minute") -> DataFrame:
    """One value per file, series and epoch-aligned time step: sample count and mean.

    Zeros are kept; rows without a series, a readable time or a usable value
    are dropped.
    """
    df = samples.select("file_name", "series", parse_metric_time("ts").alias("t"), "value")
    df = df.filter(F.col("series").isNotNull() & F.col("t").isNotNull()
                   & usable_value("value", keep_zero=True))
    out = df.groupBy("file_name", "series", F.window("t", step).alias("w")).agg(
        F.count(F.lit(1)).alias("samples"), F.avg("value").alias("mean_kb"))
    return out.select("file_name", "series", F.col("w.start").alias("window_start"),
                      "samples", "mean_kb")


def minute_curves(samples: DataFrame) -> DataFrame:
    """One value per run, metric and elapsed minute, so that runs with different sample steps compare.

    Each series is first rolled up to minutes, then averaged over series per
    run, metric and minute; minute 0 is the run's earliest minute over all
    four metrics.
    """
    kept = clean_samples(samples)
    per_series = (kept.groupBy(*RUN, "metric", "file_name", "series",
                               F.window("ts", "1 minute").start.alias("minute_start"))
                  .agg(F.avg("value").alias("v")))
    per_metric = per_series.groupBy(*RUN, "metric", "minute_start").agg(F.avg("v").alias("v"))
    run_start = Window.partitionBy(*RUN)
    return per_metric.withColumn(
        "minute",
        ((F.unix_seconds("minute_start") - F.min(F.unix_seconds("minute_start")).over(run_start))
         / 60).cast("int"))


def memory_profile_aligned(samples: DataFrame, minutes: int = 31) -> DataFrame:
    """The four curves of each run side by side for its first minutes."""
    df = minute_curves(samples).filter(F.col("minute") < minutes)
    return df.groupBy(*RUN, "minute").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("v"))).alias(m) for m in METRICS])


def engine_comparison(samples: DataFrame, engines: tuple[str, str] = ("spark", "flink")) -> DataFrame:
    """Two engines' memory for equal experiments and worker counts, over the minutes for which both have a value."""
    one, other = engines
    both = minute_curves(samples).filter(F.col("engine").isin(one, other)).groupBy("experiment", "workers", "metric", "minute").agg(
        *[F.max(F.when(F.col("engine") == e, F.col("v"))).alias(e) for e in engines])
    out = both.filter(F.col(one).isNotNull() & F.col(other).isNotNull()).groupBy("experiment", "workers", "metric").agg(
        F.count(F.lit(1)).alias("minutes"), *[F.avg(e).alias(f"{e}_avg_kb") for e in engines],
        *[F.max(e).alias(f"{e}_peak_kb") for e in engines])
    return out.withColumn(f"{other}_to_{one}", F.try_divide(f"{other}_avg_kb", f"{one}_avg_kb"))


def batch_events(progress: DataFrame) -> DataFrame:
    """One event per run, query and micro-batch: the latest, since idle triggers, reruns and shipped copies repeat batches."""
    events = progress.select(*run_columns("file_name", PROGRESS_FILE_PATTERN)[:3], "query_id", "batch_id",
                             "event_time", "query_name", "num_input_rows", "state_operators")
    return events.groupBy(*RUN, "query_id", "batch_id").agg(F.max_by(
        F.struct("query_name", "event_time", "num_input_rows", "state_operators"), "event_time").alias("e")).select(
        *RUN, "query_id", "batch_id", "e.*")


def _state_total(name: str) -> F.Column:
    """The sum of a figure over all stateful operators: 0 without any, null if one lacks it."""
    return F.aggregate(F.coalesce(F.col("state_operators"), F.array()), F.lit(0).cast("bigint"), lambda total, op: total + op[name])


def state_sizes(progress: DataFrame, means: DataFrame) -> DataFrame:
    """State rows and bytes of each stream job and batch, beside the cluster's latest used memory at that time.

    The latest reading is carried forward along each run's own time line, which
    holds one run's readings and batches.
    """
    events = batch_events(progress).select(
        *RUN, "query_id", "batch_id", "query_name", "event_time", "num_input_rows",
        _state_total("num_rows_total").alias("state_rows"), _state_total("memory_used_bytes").alias("state_bytes"))
    used = means.filter(F.col("metric") == "used").select(*RUN, F.col("ts").alias("event_time"), F.col("mean_kb").alias("_kb"))
    line = events.withColumn("_event", F.lit(1)).unionByName(used.withColumn("_event", F.lit(0)), allowMissingColumns=True)
    so_far = Window.partitionBy(*RUN).orderBy("event_time", "_event").rowsBetween(Window.unboundedPreceding, 0)
    return line.withColumn("used_kb", F.last("_kb", ignorenulls=True).over(so_far)).filter(F.col("_event") == 1).drop("_event", "_kb")


def run_catalog(samples: DataFrame) -> DataFrame:
    """One row per run: files present, host count, time range and sample step."""
    df = with_run(samples).withColumn("t", parse_metric_time("ts"))
    df = df.filter(F.col("engine") != "")
    base = df.groupBy(*RUN).agg(
        F.max((F.col("family") == MEMORY_FAMILY).cast("int")).cast("boolean").alias("has_memory_file"),
        F.max((F.col("family") == JVM_FAMILY).cast("int")).cast("boolean").alias("has_jvm_file"),
        F.count_distinct(F.when((F.col("family") == MEMORY_FAMILY) & F.col("series").contains(".meminfo."),
                                F.substring_index("series", ".meminfo.", 1))).alias("hosts"),
        F.min("t").alias("first_ts"),
        F.max("t").alias("last_ts"),
    )
    times = (df.filter(F.col("series").isNotNull() & F.col("t").isNotNull())
             .select(*RUN, "file_name", "series", "t").distinct())
    order = Window.partitionBy(*RUN, "file_name", "series").orderBy("t")
    gaps = times.select(*RUN, (F.unix_seconds("t") - F.lag(F.unix_seconds("t")).over(order)).alias("gap"))
    steps = gaps.filter(F.col("gap") > 0).groupBy(*RUN).agg(F.min("gap").alias("step_s"))
    return base.join(steps, RUN, "left").select(
        *RUN, "has_memory_file", "has_jvm_file", "hosts", "first_ts", "last_ts",
        F.col("step_s").cast("bigint").alias("step_s"))


def quality_report(samples: DataFrame) -> DataFrame:
    """Data-quality counts per export file."""
    dup = (samples.groupBy("file_name", "series", "ts", "value").agg(F.count(F.lit(1)).alias("n"))
           .groupBy("file_name").agg(F.sum(F.col("n") - 1).alias("repeated_rows")))
    v = F.col("value")
    fmt = time_format_name("ts")
    per_file = samples.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("series").isNull() & F.col("ts").isNull() & v.isNull()).alias("padding_rows"),
        F.count_if(F.col("series").isNotNull() & (v.isNull() | F.isnan(v))).alias("null_values"),
        F.count_if(v == 0).alias("zero_values"),
        F.count_if(F.col("ts").isNotNull() & fmt.isNull()).alias("unreadable_ts"),
        F.array_sort(F.collect_set(fmt)).alias("formats"),
    )
    return per_file.join(dup, "file_name").select(
        "file_name", "rows", "padding_rows", "null_values", "zero_values", "unreadable_ts",
        F.col("repeated_rows").cast("bigint").alias("repeated_rows"), "formats")


def run_peaks(means: DataFrame) -> DataFrame:
    """Peak (earliest time at the peak) and time-averaged mean per run and metric."""
    return means.groupBy(*RUN, "metric").agg(
        F.count(F.lit(1)).alias("samples"),
        F.max("mean_kb").alias("peak_kb"),
        F.min_by("ts", F.struct((-F.col("mean_kb")).alias("neg"), F.col("ts"))).alias("peak_ts"),
        F.avg("mean_kb").alias("avg_kb"),
    )


def growth_slopes(means: DataFrame) -> DataFrame:
    """Least-squares slope of each mean curve against seconds since its first sample."""
    first = Window.partitionBy(*RUN, "metric")
    df = means.withColumn("x", (F.unix_seconds("ts") - F.min(F.unix_seconds("ts")).over(first)).cast("double"))
    out = df.groupBy(*RUN, "metric").agg(
        F.count(F.lit(1)).alias("samples"),
        F.regr_slope(F.col("mean_kb"), F.col("x")).alias("slope_kb_per_s"))
    return out.filter(F.col("samples") >= 2)


def host_spread(samples: DataFrame) -> DataFrame:
    """Lowest and highest used memory among reporting hosts per run and sample time."""
    used = clean_samples(samples).filter(F.col("metric") == "used")
    return used.groupBy(*RUN, "ts").agg(
        F.count(F.lit(1)).alias("reporters"),
        F.min("value").alias("min_kb"),
        F.max("value").alias("max_kb"),
    ).withColumn("spread_kb", F.col("max_kb") - F.col("min_kb"))


def worker_scaling(peaks: DataFrame, workers: tuple[int, ...] = (2, 4, 8)) -> DataFrame:
    """Used-memory peaks of each engine and experiment side by side per worker count."""
    used = peaks.filter(F.col("metric") == "used")
    return used.groupBy("engine", "experiment").agg(
        *[F.max(F.when(F.col("workers") == w, F.col("peak_kb"))).alias(f"peak_kb_{w}") for w in workers])


def used_share(samples: DataFrame) -> DataFrame:
    """Used memory as a share of each host's total memory, averaged over hosts."""
    df = with_run(samples)
    df = df.filter((F.col("family") == MEMORY_FAMILY)
                   & (F.col("series").endswith(".meminfo.used") | F.col("series").endswith(".meminfo.tot")))
    df = df.select(*RUN, F.substring_index("series", ".meminfo.", 1).alias("host"),
                   F.col("series").endswith(".meminfo.used").alias("is_used"),
                   parse_metric_time("ts").alias("ts"), "value")
    df = df.filter(F.col("ts").isNotNull() & usable_value("value"))
    per_host = df.groupBy(*RUN, "host", "ts").agg(
        F.avg(F.when(F.col("is_used"), F.col("value"))).alias("used"),
        F.avg(F.when(~F.col("is_used"), F.col("value"))).alias("tot"))
    shares = per_host.select(*RUN, "ts", (F.col("used") / F.col("tot")).alias("share"))
    shares = shares.filter(F.col("share").isNotNull())
    return shares.groupBy(*RUN, "ts").agg(
        F.count(F.lit(1)).alias("hosts"),
        (F.lit(100.0) * F.avg("share")).alias("used_share_pct"))


def heap_blend_gap(means: DataFrame, published: DataFrame) -> DataFrame:
    """True heap and non-heap peaks against the published (blended) heap peak."""
    true_peaks = means.filter(F.col("metric").isin("heap", "non_heap")).groupBy(*RUN).agg(
        F.max(F.when(F.col("metric") == "heap", F.col("mean_kb"))).alias("heap_peak_kb"),
        F.max(F.when(F.col("metric") == "non_heap", F.col("mean_kb"))).alias("non_heap_peak_kb"))
    true_peaks = true_peaks.filter(F.col("heap_peak_kb").isNotNull())
    pub = published.filter(F.col("metric") == "heap").groupBy(*RUN).agg(
        F.max("mean_kb").alias("published_heap_peak_kb"))
    out = true_peaks.join(pub, RUN, "left")
    return out.select(*RUN, "heap_peak_kb", "non_heap_peak_kb", "published_heap_peak_kb",
                      (F.col("published_heap_peak_kb") / F.col("heap_peak_kb")).alias("ratio"))


def constant_series(samples: DataFrame) -> DataFrame:
    """Per run, metric and series: whether the kept readings ever change."""
    kept = clean_samples(samples)
    out = kept.groupBy(*RUN, "metric", "series").agg(
        F.count(F.lit(1)).alias("samples"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("value").alias("min_kb"),
        F.max("value").alias("max_kb"))
    return out.withColumn("constant", F.col("distinct_values") == 1)


def small_machine_profile(means: DataFrame, experiment: int = 5,
                          capacities: dict | None = None) -> DataFrame:
    """Memory of the small-machine rerun, against the small machines' capacity.

    Per run of the experiment and metric: samples, peak and time-averaged
    mean, the engine's small-machine capacity and the peak as a share of it,
    and for comparison the peak as a share of the default large-machine
    capacity.
    """
    capacities = capacities or SMALL_MACHINE_CAPACITY_KB
    peaks = run_peaks(means.filter(F.col("experiment") == experiment))
    cap = None
    for engine, kb in capacities.items():
        test = F.col("engine") == engine
        cap = F.when(test, F.lit(float(kb))) if cap is None else cap.when(test, F.lit(float(kb)))
    return peaks.select(
        *RUN, "metric", "samples", "peak_kb", "peak_ts", "avg_kb",
        cap.alias("capacity_kb"),
        (F.lit(100.0) * F.col("peak_kb") / cap).alias("peak_pct"),
        percent_of_capacity("peak_kb").alias("peak_pct_large"))
