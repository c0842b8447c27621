"""Memory-benchmark queries over the ``metric_samples`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rillet.operators import metrics as M
from rillet.sources.metric_files import read_metric_csvs, read_metric_samples
from rillet.sources.tables import read_table
from rillet.sinks.files import write_mean_csvs


def _samples(spark: SparkSession, folder: str) -> DataFrame:
    return read_metric_samples(spark, folder).select("file_name", "series", "ts", "value")


def memory_means(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned samples averaged across workers per run, metric and time, numbered in time order."""
    return M.memory_means(_samples(spark, folder))


def memory_profile(spark: SparkSession, folder: str) -> DataFrame:
    """A run's four curves by sample position (first 31), with elapsed time and capacity share."""
    return M.memory_profile(M.memory_means(_samples(spark, folder)))


def memory_means_published(spark: SparkSession, folder: str) -> DataFrame:
    """Mean series exactly as published: loose patterns, zeros kept, time text unparsed."""
    return M.published_means(_samples(spark, folder))


def memory_profile_aligned(spark: SparkSession, folder: str) -> DataFrame:
    """Curves rolled up to minutes and lined up by elapsed minute, for runs of different steps."""
    return M.memory_profile_aligned(_samples(spark, folder))


def metric_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Every exported series rolled up to one value per minute."""
    return M.metric_rollup(_samples(spark, folder))


def metric_run_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per benchmark run: files present, hosts, time range, sample step."""
    return M.run_catalog(_samples(spark, folder))


def metric_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality counts per export file."""
    return M.quality_report(_samples(spark, folder))


def run_peak_memory(spark: SparkSession, folder: str) -> DataFrame:
    """Peak and time-averaged cluster memory per run and metric."""
    return M.run_peaks(M.memory_means(_samples(spark, folder)))


def memory_growth_slope(spark: SparkSession, folder: str) -> DataFrame:
    """Least-squares growth rate of each mean curve in KB per second."""
    return M.growth_slopes(M.memory_means(_samples(spark, folder)))


def host_memory_spread(spark: SparkSession, folder: str) -> DataFrame:
    """Lowest and highest used memory among hosts per run and sample time."""
    return M.host_spread(_samples(spark, folder))


def worker_scaling(spark: SparkSession, folder: str) -> DataFrame:
    """Used-memory peaks with 2, 4 and 8 workers side by side."""
    return M.worker_scaling(M.run_peaks(M.memory_means(_samples(spark, folder))))


def memory_used_share(spark: SparkSession, folder: str) -> DataFrame:
    """Used memory as a share of each host's total, averaged over hosts."""
    return M.used_share(_samples(spark, folder))


def heap_blend_gap(spark: SparkSession, folder: str) -> DataFrame:
    """How far the published (heap + non-heap) curve's peak is from the true heap peak."""
    samples = _samples(spark, folder)
    return M.heap_blend_gap(M.memory_means(samples), M.published_means(samples))


def constant_series(spark: SparkSession, folder: str) -> DataFrame:
    """Series whose kept readings never change within a run."""
    return M.constant_series(_samples(spark, folder))


def small_machine_rerun(spark: SparkSession, folder: str) -> DataFrame:
    """The fifth experiment's memory on small machines, against their capacity."""
    return M.small_machine_profile(M.memory_means(_samples(spark, folder)))


def engine_memory_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Memory of Spark and Flink for the same experiment and worker count, over the minutes both ran."""
    return M.engine_comparison(_samples(spark, folder))


def stream_state_size(spark: SparkSession, folder: str) -> DataFrame:
    """Operator state per stream job and micro-batch, beside the cluster's used memory at that time."""
    return M.state_sizes(read_table(spark, folder, "stream_progress"), M.memory_means(_samples(spark, folder)))


def memory_means_from_csv(spark: SparkSession, csv_folder: str, out_dir: str) -> DataFrame:
    """Batch job: read a folder of headerless CSV exports and write one mean CSV per run and metric.

    Returns the means that were written.
    """
    means = M.memory_means(read_metric_csvs(spark, csv_folder))
    write_mean_csvs(means, out_dir)
    return means
