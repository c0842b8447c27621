"""Spark session settings used by the jobs and tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for all time arithmetic, ANSI mode kept
# on (the code uses try_* functions wherever input may be dirty), adaptive
# execution for runtime coalescing and skew-join splitting.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "rillet", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def use_utc(spark: SparkSession) -> None:
    """All time arithmetic of the library is in UTC (day and hour boundaries,
    parsing of zone-less time text); make the session agree."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


_LOCAL_ROOT: dict[str, str] = {}


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lineage cuts.

    On a cluster this is ``spark.checkpoint.dir`` as the deployment sets it;
    it must name shared storage.  Without the setting, a local session gets a
    folder of its own, once per process, and a cluster an error: its executors
    could not share such a folder.
    """
    try:
        context = spark.sparkContext
    except Exception:  # sessions without a local SparkContext (Spark Connect)
        context = None
    root = (context.getConf().get("spark.checkpoint.dir", None) if context is not None
            else spark.conf.get("spark.checkpoint.dir", None))
    if not root:
        if context is None or not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = _LOCAL_ROOT.get("root")
        if root is None:
            root = tempfile.mkdtemp(prefix="rillet-ckpt-")
            _LOCAL_ROOT["root"] = root
    if context is not None and not context.getCheckpointDir():
        context.setCheckpointDir(os.path.join(root, "lineage"))
    return root
