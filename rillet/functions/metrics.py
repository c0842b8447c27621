"""Column logic for exported metric samples: run identity, time parsing, series rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Export file names: <engine>-exp<NNN>_<W>TM_<family>.csv
RUN_FILE_PATTERN = r"^([^/]+)-exp([0-9]+)_([0-9]+)TM_(.+)\.csv$"
# Progress logs of a run's stream jobs: <engine>-exp<NNN>_<W>TM_progress.json
PROGRESS_FILE_PATTERN = r"^([^/]+)-exp([0-9]+)_([0-9]+)TM_(progress)\.json$"
RUN_COLUMNS = ("engine", "experiment", "workers")

MEMORY_FAMILY = "Memory_used_cached"
JVM_FAMILY = "JVM_Heap_Non-Heap"

# The four memory metrics of a run, in display order.
METRICS = ("used", "cached", "heap", "non_heap")

# Sample time formats found in the exports, by name.
TIME_FORMATS = (
    ("ymd_hms", "yyyy-MM-dd HH:mm:ss"),
    ("dmy_hm", "dd.MM.yyyy HH:mm"),
    ("dmy_hms", "dd.MM.yyyy HH:mm:ss"),
)

# The shape of text each format can read; only a text of the right shape is
# handed to the parser, so no row pays for failed parse attempts.
_TIME_SHAPES = {
    "ymd_hms": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$",
    "dmy_hm": r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4} [0-9]{1,2}:[0-9]{2}$",
    "dmy_hms": r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$",
}

# Exact series-name suffixes per family and metric (case-sensitive).
METRIC_SUFFIXES = {
    MEMORY_FAMILY: {
        "used": (".meminfo.used",),
        "cached": (".meminfo.cached",),
    },
    JVM_FAMILY: {
        "heap": (".jvm.heap.used", ".Status.JVM.Memory.Heap.Used"),
        "non_heap": (".jvm.non-heap.used", ".Status.JVM.Memory.NonHeap.Used"),
    },
}

# The loose regular expressions the published mean series were made with,
# searched anywhere in the series name; an unescaped "." matches any
# character, so non-heap series also match the heap pattern.
PUBLISHED_PATTERNS = {
    (MEMORY_FAMILY, None): {"used": "used", "cached": "cached"},
    (JVM_FAMILY, "spark"): {"heap": ".heap.used", "non_heap": ".non-heap.used"},
    (JVM_FAMILY, "flink"): {"heap": ".Heap.Used", "non_heap": ".NonHeap.Used"},
}

# Machine capacity the profiles are shown against, in KB.
DEFAULT_CAPACITY_KB = 10_500_000.0

# Capacities of the small machines of the fifth experiment, in KB.
SMALL_MACHINE_CAPACITY_KB = {"spark": 1_024_000.0, "flink": 512_000.0}


def run_columns(file_col: str = "file_name", pattern: str = RUN_FILE_PATTERN) -> list[Column]:
    """engine, experiment, workers and family taken from an export file name."""
    f = F.col(file_col)
    return [
        F.regexp_extract(f, pattern, 1).alias("engine"),
        F.regexp_extract(f, pattern, 2).try_cast("int").alias("experiment"),
        F.regexp_extract(f, pattern, 3).try_cast("int").alias("workers"),
        F.regexp_extract(f, pattern, 4).alias("family"),
    ]


def parse_metric_time(col: str | Column = "ts") -> Column:
    """Sample time text in any of the export formats, read as UTC; null if unreadable."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(*[F.when(c.rlike(_TIME_SHAPES[name]), F.try_to_timestamp(c, F.lit(fmt)))
                        for name, fmt in TIME_FORMATS])


def time_format_name(col: str | Column = "ts") -> Column:
    """Name of the export format a time text is written in, null if none."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for name, fmt in TIME_FORMATS:
        test = c.rlike(_TIME_SHAPES[name]) & F.try_to_timestamp(c, F.lit(fmt)).isNotNull()
        expr = F.when(test, F.lit(name)) if expr is None else expr.when(test, F.lit(name))
    return expr


def metric_of_series(family: str | Column = "family", series: str | Column = "series") -> Column:
    """The metric a series belongs to by its exact suffix, null if none."""
    fam = F.col(family) if isinstance(family, str) else family
    ser = F.col(series) if isinstance(series, str) else series
    expr = None
    for fam_name, rules in METRIC_SUFFIXES.items():
        for metric, suffixes in rules.items():
            test = fam == fam_name
            match = None
            for suffix in suffixes:
                m = ser.endswith(suffix)
                match = m if match is None else (match | m)
            test = test & match
            expr = F.when(test, F.lit(metric)) if expr is None else expr.when(test, F.lit(metric))
    return expr


def published_metrics(family: str | Column = "family", engine: str | Column = "engine",
                      series: str | Column = "series") -> Column:
    """All metrics whose loose pattern matches a series (an array, possibly empty)."""
    fam = F.col(family) if isinstance(family, str) else family
    eng = F.col(engine) if isinstance(engine, str) else engine
    ser = F.col(series) if isinstance(series, str) else series
    labels = []
    for (fam_name, eng_name), rules in PUBLISHED_PATTERNS.items():
        scope = fam == fam_name
        if eng_name is not None:
            # An engine's own patterns; exports of other engines get both sets.
            others = [e for (_, e) in PUBLISHED_PATTERNS if e is not None and e != eng_name]
            scope = scope & ~eng.isin(*others)
        for metric, pattern in rules.items():
            labels.append(F.when(scope & ser.rlike(pattern), F.lit(metric)))
    return F.array_compact(F.array(*labels))


def usable_value(col: str | Column = "value", keep_zero: bool = False) -> Column:
    """True for a present, non-NaN (and by default non-zero) reading."""
    c = F.col(col) if isinstance(col, str) else col
    ok = c.isNotNull() & ~F.isnan(c)
    if not keep_zero:
        ok = ok & (c != 0)
    return ok


def percent_of_capacity(col: str | Column, capacity_kb: float = DEFAULT_CAPACITY_KB) -> Column:
    """A reading as a percentage of a machine's capacity in KB (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lit(100.0) * c / F.lit(float(capacity_kb))
