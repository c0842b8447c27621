"""Health and bookkeeping of the review topics: load, balance, copies, gaps, lag.

Inputs are topic records and consumer-group offset commits.  Each operator
says whether it needs copies of a record removed first; where it does not
(maxima, first arrivals, gaps), the payloads are not shuffled for it.
Everything is a grouped aggregate or a join against per-partition
positions, whose size is bounded by the number of topic partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.running import DEFAULT_LEVELS, prior_max
from rillet.sources.topics import offsets_at

RECORD_ORDER = ["record_time", "partition", "offset"]


def record_sizes(messages: DataFrame) -> DataFrame:
    """Distinct records as (topic, partition, offset, record_time, bytes): the payload's size only.

    Copies are removed after the payload is reduced to its length, so the
    shuffle carries a few numbers per record instead of the payload.
    """
    return messages.select("topic", "partition", "offset", F.col("timestamp").alias("record_time"),
                           F.coalesce(F.octet_length("value"), F.lit(0)).alias("bytes")).distinct()


def rate_per_minute(records: DataFrame) -> DataFrame:
    """Records, empty records and payload bytes per topic and minute of record time.

    ``records`` are distinct records with a ``bytes`` column (``record_sizes``).
    """
    size = F.col("bytes")
    out = records.groupBy("topic", F.window("record_time", "1 minute").start.alias("minute_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(size == 0).alias("empty_records"),
        F.sum(size).cast("bigint").alias("payload_bytes"))
    return out


def partition_balance(records: DataFrame) -> DataFrame:
    """Record counts, offset range and time range per topic partition (records from ``record_sizes``)."""
    size = F.col("bytes")
    return records.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(size == 0).alias("empty_records"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.min("record_time").alias("first_record_time"),
        F.max("record_time").alias("last_record_time"))


def duplicate_payloads(records: DataFrame) -> DataFrame:
    """Payloads held by two or more distinct records of one topic (byte-for-byte equal)."""
    df = records.filter(F.octet_length("value") > 0)
    out = df.groupBy("topic", "value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min("record_time").alias("first_record_time"),
        F.max("record_time").alias("last_record_time"))
    return out.filter(F.col("copies") >= 2).select(
        "topic", F.col("value").cast("string").alias("value"), "copies",
        "first_record_time", "last_record_time")


def first_copies(records: DataFrame) -> DataFrame:
    """One record per topic and payload: the copy that arrived first.

    An aggregate (``min_by`` on the arrival order) rather than a ranking
    window, so a payload copied many times is reduced map-side.  Repeated
    rows of one record do not change the first arrival, so ``records`` may
    still hold them: the payloads are shuffled once.
    """
    df = records.filter(F.octet_length("value") > 0)
    first = F.min_by(F.struct("partition", "offset", "record_time"),
                     F.struct(*RECORD_ORDER))
    out = df.groupBy("topic", "value").agg(first.alias("f"))
    return out.select("topic", F.col("f.partition").alias("partition"),
                      F.col("f.offset").alias("offset"),
                      F.col("f.record_time").alias("record_time"), "value")


def offset_gaps(records: DataFrame, bucket_size: int = 1 << 20) -> DataFrame:
    """Every maximal run of absent offsets inside each topic partition.

    Offsets are split into fixed ranges so one partition's offsets are sorted
    by many tasks: gaps inside a range come from a window over that range, and
    gaps across ranges from the first and last offset of consecutive
    non-empty ranges (one row per range).
    """
    # Repeated offsets are harmless here (a repeat is no gap), so no de-duplication.
    offs = records.select("topic", "partition", "offset")
    offs = offs.withColumn("_r", F.floor(F.col("offset") / bucket_size))
    inner = Window.partitionBy("topic", "partition", "_r").orderBy("offset")
    within = (offs.select("topic", "partition", "offset",
                          F.lead("offset").over(inner).alias("_next"))
              .filter(F.col("_next") - F.col("offset") > 1)
              .select("topic", "partition", (F.col("offset") + 1).alias("gap_start"),
                      (F.col("_next") - 1).alias("gap_end")))
    ranges = offs.groupBy("topic", "partition", "_r").agg(
        F.min("offset").alias("_lo"), F.max("offset").alias("_hi"))
    across_w = Window.partitionBy("topic", "partition").orderBy("_r")
    across = (ranges.select("topic", "partition", "_hi", F.lead("_lo").over(across_w).alias("_next_lo"))
              .filter(F.col("_next_lo") - F.col("_hi") > 1)
              .select("topic", "partition", (F.col("_hi") + 1).alias("gap_start"),
                      (F.col("_next_lo") - 1).alias("gap_end")))
    gaps = within.unionByName(across)
    return gaps.select("topic", "partition", "gap_start", "gap_end",
                       (F.col("gap_end") - F.col("gap_start") + 1).alias("missing"))


def group_positions(commits: DataFrame) -> DataFrame:
    """Each group's position per topic partition: the latest commit (ties: larger offset)."""
    last = F.max_by(F.struct("committed_offset", "commit_time"),
                    F.struct("commit_time", "committed_offset"))
    out = commits.groupBy("group_id", "topic", "partition").agg(last.alias("c"))
    return out.select("group_id", "topic", "partition",
                      F.col("c.committed_offset").alias("committed_offset"),
                      F.col("c.commit_time").alias("last_commit_time"))


def resume_records(records: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """The records a consumer group reads on restart.

    The group reads the topics it has commits for; in each partition it
    starts at its position, or at the first record where it never committed.
    The positions table has one row per topic partition, so it is broadcast.
    """
    pos = group_positions(commits.filter(F.col("group_id") == group_id))
    topics = pos.select("topic").distinct()
    df = records.join(F.broadcast(topics), "topic", "left_semi")
    df = df.join(F.broadcast(pos.select("topic", "partition", "committed_offset")),
                 ["topic", "partition"], "left")
    df = df.filter(F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset")))
    # Copies are removed after the position filter, so only unread records are shuffled.
    return df.select("topic", "partition", "offset", "record_time", "value").distinct()


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Per group and topic partition: position, log end, unread records, commits and rewinds.

    ``records`` may hold copies: the log end is a maximum, and unread
    records are counted as distinct offsets only past each position, so
    copies are never removed from the whole topic.
    """
    pos = group_positions(commits)
    order = Window.partitionBy("group_id", "topic", "partition").orderBy("commit_time", "committed_offset")
    rew = (commits.select("group_id", "topic", "partition", "committed_offset",
                          F.lag("committed_offset").over(order).alias("_prev"))
           .groupBy("group_id", "topic", "partition").agg(
               F.count(F.lit(1)).alias("commits"),
               F.count_if(F.col("committed_offset") < F.col("_prev")).alias("rewinds")))
    ends = records.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    small = pos.select("group_id", "topic", "partition", "committed_offset")
    # Records that some group has yet to read, each offset once, before they are counted for every group.
    lowest = small.groupBy("topic", "partition").agg(F.min("committed_offset").alias("_low"))
    ahead = (records.select("topic", "partition", "offset").join(lowest, ["topic", "partition"])
             .filter(F.col("offset") >= F.col("_low")).select("topic", "partition", "offset").distinct())
    unread = (ahead.join(small, ["topic", "partition"])
              .filter(F.col("offset") >= F.col("committed_offset"))
              .groupBy("group_id", "topic", "partition").agg(F.count("*").alias("lag_records")))
    out = (pos.join(ends, ["topic", "partition"], "left")
           .join(unread, ["group_id", "topic", "partition"], "left")
           .join(rew, ["group_id", "topic", "partition"], "left"))
    return out.select("group_id", "topic", "partition", "committed_offset", "last_commit_time",
                      "end_offset", F.coalesce("lag_records", F.lit(0)).alias("lag_records"),
                      "commits", "rewinds")


def hot_keys(reviews: DataFrame, k: int = 20, key: str = "reviewer_id") -> DataFrame:
    """The k keys with the most rows and their share of all keyed rows.

    The top-k is a distributed ``TakeOrderedAndProject``; the total is a
    scalar subquery over the per-key counts; ranks come from sorting the k
    winners, so no window ever spans the data.
    """
    counts = reviews.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows")).scalar()
    top = counts.orderBy(F.col("rows").desc(), F.col(key).asc()).limit(k)
    # The k winners, ranked by their position in one sorted array of at most k entries.
    ranked = top.agg(F.array_sort(F.collect_list(F.struct((-F.col("rows")).alias("o"), F.col(key).alias("id"),
                                                          "rows"))).alias("top"))
    out = ranked.select(F.posexplode("top").alias("pos", "e"))
    return out.select((F.col("pos") + 1).cast("int").alias("rank"), F.col("e.id").alias(key),
                      F.col("e.rows").alias("rows"), (F.col("e.rows") / total).alias("share"))


def delay_quantiles(reviews: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 99th percentile of record time minus review time, per topic and day."""
    df = reviews.filter(F.col("review_time_s").isNotNull())
    delay = F.unix_micros("record_time") / F.lit(1_000_000.0) - F.col("review_time_s")
    out = df.groupBy("topic", F.to_date("record_time").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx(delay, [0.5, 0.99], accuracy).alias("q"))
    return out.select("topic", "day", "rows",
                      F.col("q")[0].alias("p50_delay_s"), F.col("q")[1].alias("p99_delay_s"))


def hourly_distinct(reviews: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct reviewers per hour of review time."""
    df = reviews.filter(F.col("reviewer_id").isNotNull() & F.col("review_time").isNotNull())
    out = df.groupBy(F.window("review_time", "1 hour").start.alias("hour_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("reviewer_id", rsd).cast("double").alias("distinct_reviewers_est"))
    return out


def late_rows(reviews: DataFrame, delay_seconds: int = 300, levels: tuple[int, ...] = DEFAULT_LEVELS) -> DataFrame:
    """Per topic: rows later than a watermark of (largest earlier review time - delay) allows."""
    df = reviews.filter(F.col("review_time_s").isNotNull())
    marked = prior_max(df, scope=["topic"], order=RECORD_ORDER,
                       values={"_prior": F.col("review_time_s")}, levels=levels)
    lateness = F.col("_prior") - F.col("review_time_s")
    is_late = F.col("_prior").isNotNull() & (lateness > delay_seconds)
    return marked.groupBy("topic").agg(
        F.count(F.lit(1)).alias("timed_rows"),
        F.count_if(is_late).alias("late_rows"),
        F.max(F.when(is_late, lateness)).cast("bigint").alias("max_lateness_s"))


def one_sided(messages: DataFrame, topics: tuple[str, str]) -> DataFrame:
    """Payloads held by exactly one of two topics: its first record there, the number of copies and the payload.

    Payloads are compared by SHA-256 digest, so only digests are shuffled; the few
    payloads that are reported are looked up by record afterwards.
    """
    msgs = messages.filter(F.col("topic").isin(*topics) & (F.octet_length("value") > 0))
    records = msgs.select("topic", "partition", "offset", F.col("timestamp").alias("record_time"),
                          F.unhex(F.sha2("value", 256)).alias("digest")).distinct()
    first = F.min(F.struct(*RECORD_ORDER)).alias("f")
    alone = (records.groupBy("digest").agg(F.min("topic").alias("topic"), F.max("topic").alias("_other"),
                                           F.count(F.lit(1)).alias("copies"), first)
             .filter(F.col("topic") == F.col("_other")).select("topic", "f.*", "copies"))
    values = msgs.select("topic", "partition", "offset", "value").join(alone, ["topic", "partition", "offset"])
    return values.distinct().select("topic", "partition", "offset", "record_time", "copies", "value")


def records_from(messages: DataFrame, start: F.Column) -> DataFrame:
    """Records at or after the first offset of their partition published at ``start`` or later.

    Record times do not strictly rise with offsets: records behind that offset
    count whatever their own time.  The positions, one row per topic partition,
    are broadcast.
    """
    first = offsets_at(messages.select("topic", "partition", "offset", "timestamp"), start).filter(F.col("start_offset").isNotNull())
    df = messages.join(F.broadcast(first.drop("end_offset")), ["topic", "partition"]).filter(F.col("offset") >= F.col("start_offset"))
    return df.select("topic", "partition", "offset", F.col("timestamp").alias("record_time"), "value").distinct()
