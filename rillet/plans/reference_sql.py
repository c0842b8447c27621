"""Reference SQL (DuckDB dialect) stating what several queries return.

Each constant is a standalone query over views named after the tables
(``metric_samples``, ``review_messages``, ``consumer_commits``,
``review_lines``, ``stream_progress``).  The test suite runs them in DuckDB and compares the
results with the Spark queries of the same name.  Record times are taken in
UTC explicitly, so the DuckDB session's zone does not matter.
"""

from __future__ import annotations

# Export file name: engine, experiment number, worker count, family.
_RUN_RE = r"^([^/]+)-exp([0-9]+)_([0-9]+)TM_(.+)\.csv$"

_METRIC_ROWS = f"""
s AS (
  SELECT regexp_extract(file_name, '{_RUN_RE}', 1) AS engine,
         TRY_CAST(regexp_extract(file_name, '{_RUN_RE}', 2) AS INTEGER) AS experiment,
         TRY_CAST(regexp_extract(file_name, '{_RUN_RE}', 3) AS INTEGER) AS workers,
         regexp_extract(file_name, '{_RUN_RE}', 4) AS family,
         file_name, series, ts AS ts_text,
         coalesce(try_strptime(ts, '%Y-%m-%d %H:%M:%S'),
                  try_strptime(ts, '%d.%m.%Y %H:%M:%S'),
                  try_strptime(ts, '%d.%m.%Y %H:%M')) AS ts,
         value
  FROM metric_samples),
k AS (
  SELECT *, CASE
      WHEN family = 'Memory_used_cached' AND suffix(series, '.meminfo.used') THEN 'used'
      WHEN family = 'Memory_used_cached' AND suffix(series, '.meminfo.cached') THEN 'cached'
      WHEN family = 'JVM_Heap_Non-Heap' AND (suffix(series, '.jvm.heap.used')
           OR suffix(series, '.Status.JVM.Memory.Heap.Used')) THEN 'heap'
      WHEN family = 'JVM_Heap_Non-Heap' AND (suffix(series, '.jvm.non-heap.used')
           OR suffix(series, '.Status.JVM.Memory.NonHeap.Used')) THEN 'non_heap'
    END AS metric
  FROM s),
kept AS (
  SELECT * FROM k
  WHERE metric IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND value <> 0),
means AS (
  SELECT engine, experiment, workers, metric, ts,
         (row_number() OVER (PARTITION BY engine, experiment, workers, metric ORDER BY ts) - 1)::INTEGER
           AS sample_no,
         mean_kb, reporters
  FROM (SELECT engine, experiment, workers, metric, ts, avg(value::DECIMAL(38, 9))::DOUBLE AS mean_kb,
               count(*) AS reporters
        FROM kept GROUP BY ALL))"""

MEMORY_MEANS = f"WITH {_METRIC_ROWS}\nSELECT * FROM means"

RUN_PEAK_MEMORY = f"""WITH {_METRIC_ROWS},
peaks AS (
  SELECT engine, experiment, workers, metric, count(*) AS samples, max(mean_kb) AS peak_kb,
         avg(mean_kb) AS avg_kb
  FROM means GROUP BY ALL)
SELECT p.engine, p.experiment, p.workers, p.metric, p.samples, p.peak_kb,
       (SELECT min(m.ts) FROM means m WHERE m.engine = p.engine AND m.experiment = p.experiment
          AND m.workers = p.workers AND m.metric = p.metric AND m.mean_kb = p.peak_kb) AS peak_ts,
       p.avg_kb
FROM peaks p"""

WORKER_SCALING = f"""WITH {_METRIC_ROWS}
SELECT engine, experiment,
       max(CASE WHEN workers = 2 THEN peak END) AS peak_kb_2,
       max(CASE WHEN workers = 4 THEN peak END) AS peak_kb_4,
       max(CASE WHEN workers = 8 THEN peak END) AS peak_kb_8
FROM (SELECT engine, experiment, workers, max(mean_kb) AS peak FROM means WHERE metric = 'used' GROUP BY ALL)
GROUP BY ALL"""

MEMORY_GROWTH_SLOPE = f"""WITH {_METRIC_ROWS},
x AS (
  SELECT *, (epoch(ts) - min(epoch(ts)) OVER (PARTITION BY engine, experiment, workers, metric))::DOUBLE AS x
  FROM means)
SELECT engine, experiment, workers, metric, count(*) AS samples, regr_slope(mean_kb, x) AS slope_kb_per_s
FROM x GROUP BY ALL HAVING count(*) >= 2"""

HOST_MEMORY_SPREAD = f"""WITH {_METRIC_ROWS}
SELECT engine, experiment, workers, ts, count(*) AS reporters, min(value) AS min_kb, max(value) AS max_kb,
       max(value) - min(value) AS spread_kb
FROM kept WHERE metric = 'used' GROUP BY ALL"""

CONSTANT_SERIES = f"""WITH {_METRIC_ROWS}
SELECT engine, experiment, workers, metric, series, count(*) AS samples,
       count(DISTINCT value) AS distinct_values, min(value) AS min_kb, max(value) AS max_kb,
       count(DISTINCT value) = 1 AS constant
FROM kept GROUP BY ALL"""

MEMORY_PROFILE = f"""WITH {_METRIC_ROWS},
e AS (
  SELECT *, (epoch(ts) - min(epoch(ts)) OVER (PARTITION BY engine, experiment, workers, metric))::BIGINT
           AS elapsed_s
  FROM means WHERE sample_no < 31),
w AS (
  SELECT engine, experiment, workers, sample_no,
         max(CASE WHEN metric = 'used' THEN mean_kb END) AS used,
         max(CASE WHEN metric = 'cached' THEN mean_kb END) AS cached,
         max(CASE WHEN metric = 'heap' THEN mean_kb END) AS heap,
         max(CASE WHEN metric = 'non_heap' THEN mean_kb END) AS non_heap,
         max(CASE WHEN metric = 'used' THEN elapsed_s END) AS used_elapsed_s,
         max(CASE WHEN metric = 'heap' THEN elapsed_s END) AS heap_elapsed_s
  FROM e GROUP BY ALL)
SELECT *, 100.0 * used / 10500000.0 AS used_pct, 100.0 * cached / 10500000.0 AS cached_pct,
       100.0 * heap / 10500000.0 AS heap_pct, 100.0 * non_heap / 10500000.0 AS non_heap_pct
FROM w"""

MEMORY_PROFILE_ALIGNED = f"""WITH {_METRIC_ROWS},
per_series AS (
  SELECT engine, experiment, workers, metric, file_name, series,
         time_bucket(INTERVAL 1 MINUTE, ts) AS m, avg(value) AS v
  FROM kept GROUP BY ALL),
per_metric AS (
  SELECT engine, experiment, workers, metric, m, avg(v) AS v FROM per_series GROUP BY ALL),
numbered AS (
  SELECT *, ((epoch(m) - min(epoch(m)) OVER (PARTITION BY engine, experiment, workers)) / 60)::INTEGER
           AS minute
  FROM per_metric)
SELECT engine, experiment, workers, minute,
       max(CASE WHEN metric = 'used' THEN v END) AS used,
       max(CASE WHEN metric = 'cached' THEN v END) AS cached,
       max(CASE WHEN metric = 'heap' THEN v END) AS heap,
       max(CASE WHEN metric = 'non_heap' THEN v END) AS non_heap
FROM numbered WHERE minute < 31 GROUP BY ALL"""

MEMORY_USED_SHARE = f"""WITH {_METRIC_ROWS},
h AS (
  SELECT engine, experiment, workers, split_part(series, '.meminfo.', 1) AS host, ts,
         avg(CASE WHEN suffix(series, '.meminfo.used') THEN value END) AS used,
         avg(CASE WHEN suffix(series, '.meminfo.tot') THEN value END) AS tot
  FROM s
  WHERE family = 'Memory_used_cached' AND (suffix(series, '.meminfo.used') OR suffix(series, '.meminfo.tot'))
    AND ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value) AND value <> 0
  GROUP BY ALL)
SELECT engine, experiment, workers, ts, count(*) AS hosts, 100.0 * avg(used / tot) AS used_share_pct
FROM h WHERE used IS NOT NULL AND tot IS NOT NULL GROUP BY ALL"""

_PUBLISHED = f"""{_METRIC_ROWS},
pub_rows AS (
  SELECT engine, experiment, workers, ts_text, value, unnest(list_filter([
      CASE WHEN family = 'Memory_used_cached' AND regexp_matches(series, 'used') THEN 'used' END,
      CASE WHEN family = 'Memory_used_cached' AND regexp_matches(series, 'cached') THEN 'cached' END,
      CASE WHEN family = 'JVM_Heap_Non-Heap' AND engine <> 'flink' AND regexp_matches(series, '.heap.used')
           THEN 'heap' END,
      CASE WHEN family = 'JVM_Heap_Non-Heap' AND engine <> 'flink' AND regexp_matches(series, '.non-heap.used')
           THEN 'non_heap' END,
      CASE WHEN family = 'JVM_Heap_Non-Heap' AND engine <> 'spark' AND regexp_matches(series, '.Heap.Used')
           THEN 'heap' END,
      CASE WHEN family = 'JVM_Heap_Non-Heap' AND engine <> 'spark' AND regexp_matches(series, '.NonHeap.Used')
           THEN 'non_heap' END], lambda x: x IS NOT NULL)) AS metric
  FROM s
  WHERE series IS NOT NULL AND ts_text IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)),
published AS (
  SELECT engine, experiment, workers, metric, ts_text,
         (row_number() OVER (PARTITION BY engine, experiment, workers, metric
                             ORDER BY ts_text COLLATE "C") - 1)::INTEGER AS sample_no,
         mean_kb
  FROM (SELECT engine, experiment, workers, metric, ts_text, avg(value) AS mean_kb
        FROM pub_rows GROUP BY ALL))"""

MEMORY_MEANS_PUBLISHED = f"WITH {_PUBLISHED}\nSELECT * FROM published"

HEAP_BLEND_GAP = f"""WITH {_PUBLISHED},
t AS (
  SELECT engine, experiment, workers,
         max(CASE WHEN metric = 'heap' THEN mean_kb END) AS heap_peak_kb,
         max(CASE WHEN metric = 'non_heap' THEN mean_kb END) AS non_heap_peak_kb
  FROM means GROUP BY ALL),
p AS (
  SELECT engine, experiment, workers, max(mean_kb) AS published_heap_peak_kb
  FROM published WHERE metric = 'heap' GROUP BY ALL)
SELECT t.engine, t.experiment, t.workers, heap_peak_kb, non_heap_peak_kb, published_heap_peak_kb,
       published_heap_peak_kb / heap_peak_kb AS ratio
FROM t LEFT JOIN p USING (engine, experiment, workers)
WHERE heap_peak_kb IS NOT NULL"""

METRIC_ROLLUP = f"""WITH {_METRIC_ROWS}
SELECT file_name, series, time_bucket(INTERVAL 1 MINUTE, ts) AS window_start, count(*) AS samples,
       avg(value) AS mean_kb
FROM s
WHERE series IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL AND NOT isnan(value)
GROUP BY ALL"""

METRIC_QUALITY_REPORT = """WITH f AS (
  SELECT *, CASE
      WHEN try_strptime(ts, '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN 'ymd_hms'
      WHEN try_strptime(ts, '%d.%m.%Y %H:%M:%S') IS NOT NULL THEN 'dmy_hms'
      WHEN try_strptime(ts, '%d.%m.%Y %H:%M') IS NOT NULL THEN 'dmy_hm' END AS fmt
  FROM metric_samples),
d AS (
  SELECT file_name, sum(n - 1) AS repeated_rows
  FROM (SELECT file_name, series, ts, value, count(*) AS n FROM metric_samples GROUP BY ALL)
  GROUP BY ALL)
SELECT file_name, count(*) AS rows,
       count(*) FILTER (WHERE series IS NULL AND ts IS NULL AND value IS NULL) AS padding_rows,
       count(*) FILTER (WHERE series IS NOT NULL AND (value IS NULL OR isnan(value))) AS null_values,
       count(*) FILTER (WHERE value = 0) AS zero_values,
       count(*) FILTER (WHERE ts IS NOT NULL AND fmt IS NULL) AS unreadable_ts,
       any_value(d.repeated_rows)::BIGINT AS repeated_rows,
       list_sort(list_distinct(list(fmt) FILTER (WHERE fmt IS NOT NULL))) AS formats
FROM f JOIN d USING (file_name)
GROUP BY file_name"""

METRIC_RUN_CATALOG = f"""WITH {_METRIC_ROWS},
runs AS (
  SELECT engine, experiment, workers,
         bool_or(family = 'Memory_used_cached') AS has_memory_file,
         bool_or(family = 'JVM_Heap_Non-Heap') AS has_jvm_file,
         count(DISTINCT CASE WHEN family = 'Memory_used_cached' AND contains(series, '.meminfo.')
                             THEN split_part(series, '.meminfo.', 1) END) AS hosts,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM s WHERE engine <> '' GROUP BY ALL),
t AS (SELECT DISTINCT engine, experiment, workers, file_name, series, ts FROM s
      WHERE engine <> '' AND series IS NOT NULL AND ts IS NOT NULL),
g AS (
  SELECT engine, experiment, workers,
         epoch(ts) - lag(epoch(ts)) OVER (PARTITION BY engine, experiment, workers, file_name, series
                                          ORDER BY ts) AS gap
  FROM t),
steps AS (SELECT engine, experiment, workers, min(gap)::BIGINT AS step_s FROM g WHERE gap > 0 GROUP BY ALL)
SELECT r.*, steps.step_s FROM runs r LEFT JOIN steps USING (engine, experiment, workers)"""

# Distinct topic records with the record time in UTC and the payload as text.
_RECORDS = """
rec AS (
  SELECT topic, "partition", "offset", any_value(timezone('UTC', "timestamp")) AS record_time,
         any_value(value) AS value
  FROM review_messages GROUP BY topic, "partition", "offset"),
txt AS (SELECT *, decode(value) AS text FROM rec),
js AS (
  SELECT *, CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN text END AS j FROM txt),
perm AS (
  SELECT topic, "partition", "offset", record_time, value, text,
    CASE json_type(j, '$.reviewerID') WHEN 'VARCHAR' THEN json_extract_string(j, '$.reviewerID')
      WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.reviewerID')::VARCHAR END AS reviewer_id,
    CASE json_type(j, '$.asin') WHEN 'VARCHAR' THEN json_extract_string(j, '$.asin')
      WHEN 'NULL' THEN NULL ELSE json_extract(j, '$.asin')::VARCHAR END AS asin,
    CASE WHEN json_type(j, '$.unixReviewTime') IN ('BIGINT', 'UBIGINT')
      THEN TRY_CAST(json_extract(j, '$.unixReviewTime')::VARCHAR AS INTEGER)::BIGINT END AS review_time_s,
    CASE WHEN json_type(j, '$.overall') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
      THEN json_extract(j, '$.overall')::DOUBLE END AS rating
  FROM js)"""

REVIEWS_PERMISSIVE = f"""WITH {_RECORDS}
SELECT topic, "partition", "offset", record_time, reviewer_id, asin, review_time_s, rating FROM perm"""


def _sliding(size: int, slide: int, time_expr: str, where: str) -> str:
    return f"""WITH {_RECORDS},
w AS (
  SELECT reviewer_id, rating, t, make_timestamp(((floor(t / {slide}) - i) * {slide} * 1000000)::BIGINT) AS ws
  FROM (SELECT reviewer_id, rating, {time_expr} AS t FROM perm WHERE topic = 'reviews-in-1' AND {where}),
       unnest(range({size // slide})) AS u(i)
  WHERE t < (floor(t / {slide}) - i) * {slide} + {size})
SELECT ws AS window_start, ws + INTERVAL {size} SECOND AS window_end, reviewer_id, avg(rating) AS avg_rating
FROM w GROUP BY ws, reviewer_id"""


REVIEWER_AVG_SHORT = _sliding(8, 4, "review_time_s", "review_time_s IS NOT NULL")
REVIEWER_AVG_LONG = _sliding(360, 180, "review_time_s", "review_time_s IS NOT NULL")
REVIEWER_AVG_RECORD_TIME = _sliding(8, 4, "epoch_us(record_time) / 1000000.0", "TRUE")

TOPIC_RATE_PER_MINUTE = f"""WITH {_RECORDS}
SELECT topic, time_bucket(INTERVAL 1 MINUTE, record_time) AS minute_start, count(*) AS records,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_records,
       sum(octet_length(value))::BIGINT AS payload_bytes
FROM rec GROUP BY ALL"""

PARTITION_BALANCE = f"""WITH {_RECORDS}
SELECT topic, "partition", count(*) AS records,
       count(*) FILTER (WHERE octet_length(value) = 0) AS empty_records,
       min("offset") AS first_offset, max("offset") AS last_offset,
       min(record_time) AS first_record_time, max(record_time) AS last_record_time
FROM rec GROUP BY ALL"""

DUPLICATE_MESSAGES = f"""WITH {_RECORDS}
SELECT topic, decode(value) AS value, count(*) AS copies, min(record_time) AS first_record_time,
       max(record_time) AS last_record_time
FROM rec WHERE octet_length(value) > 0 GROUP BY topic, value HAVING count(*) >= 2"""

REVIEW_DEDUP = f"""WITH {_RECORDS}
SELECT topic, "partition", "offset", record_time, value
FROM (SELECT *, row_number() OVER (PARTITION BY topic, value ORDER BY record_time, "partition", "offset") AS rn
      FROM rec WHERE octet_length(value) > 0)
WHERE rn = 1"""

OFFSET_GAP_REPORT = """WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM review_messages),
n AS (SELECT *, lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end, nxt - "offset" - 1 AS missing
FROM n WHERE nxt - "offset" > 1"""

_POSITIONS = """
pos AS (
  SELECT group_id, topic, "partition",
         arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset,
         max(commit_time) AS last_commit_time
  FROM consumer_commits GROUP BY ALL)"""

CONSUMER_LAG = f"""WITH {_POSITIONS},
o AS (SELECT DISTINCT topic, "partition", "offset" FROM review_messages),
ends AS (SELECT topic, "partition", max("offset") + 1 AS end_offset FROM o GROUP BY ALL),
c AS (
  SELECT group_id, topic, "partition", count(*) AS commits,
         count(*) FILTER (WHERE committed_offset < prev) AS rewinds
  FROM (SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                               ORDER BY commit_time, committed_offset) AS prev
        FROM consumer_commits)
  GROUP BY ALL)
SELECT p.group_id, p.topic, p."partition", p.committed_offset, timezone('UTC', p.last_commit_time)
         AS last_commit_time,
       e.end_offset,
       (SELECT count(*) FROM o WHERE o.topic = p.topic AND o."partition" = p."partition"
          AND o."offset" >= p.committed_offset) AS lag_records,
       c.commits, c.rewinds
FROM pos p LEFT JOIN ends e USING (topic, "partition") JOIN c USING (group_id, topic, "partition")"""

RESUME_FROM_COMMITS = f"""WITH {_POSITIONS}, {_RECORDS}
SELECT r.topic, r."partition", r."offset", r.record_time, r.value
FROM rec r LEFT JOIN (SELECT * FROM pos WHERE group_id = 'reviewer-avg-short') p
  ON r.topic = p.topic AND r."partition" = p."partition"
WHERE r.topic IN (SELECT topic FROM pos WHERE group_id = 'reviewer-avg-short')
  AND (p.committed_offset IS NULL OR r."offset" >= p.committed_offset)"""

HOT_REVIEWERS = f"""WITH {_RECORDS},
c AS (SELECT reviewer_id, count(*) AS rows FROM perm WHERE reviewer_id IS NOT NULL GROUP BY ALL)
SELECT (row_number() OVER (ORDER BY rows DESC, reviewer_id COLLATE "C"))::INTEGER AS rank, reviewer_id, rows,
       rows / (SELECT sum(rows) FROM c) AS share
FROM c ORDER BY rows DESC, reviewer_id COLLATE "C" LIMIT 20"""

_TEXT_TIME_SIDES = f"""{_RECORDS},
tt AS (
  SELECT *, CASE WHEN json_type(j, '$.unixReviewTime') = 'VARCHAR'
                   THEN json_extract_string(j, '$.unixReviewTime')
                 WHEN json_type(j, '$.unixReviewTime') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                   THEN json_extract(j, '$.unixReviewTime')::VARCHAR END AS t_text
  FROM perm JOIN js USING (topic, "partition", "offset")),
sides AS (
  SELECT topic, "partition", "offset", record_time, reviewer_id, asin, rating,
         CASE WHEN regexp_full_match(t_text, '[+-]?[0-9]+') THEN TRY_CAST(t_text AS BIGINT) END AS rt
  FROM tt)"""

JOIN_FANOUT = f"""WITH {_TEXT_TIME_SIDES},
l AS (SELECT reviewer_id, count(*) AS left_rows FROM sides WHERE topic = 'reviews-in-1'
      AND reviewer_id IS NOT NULL GROUP BY ALL),
r AS (SELECT reviewer_id, count(*) AS right_rows FROM sides WHERE topic = 'reviews-in-2'
      AND reviewer_id IS NOT NULL GROUP BY ALL)
SELECT reviewer_id, left_rows, right_rows, left_rows * right_rows AS pairs FROM l JOIN r USING (reviewer_id)"""

JOINED_PRODUCT_AVG_BATCH = f"""WITH {_TEXT_TIME_SIDES},
l AS (SELECT * FROM sides WHERE topic = 'reviews-in-1' AND reviewer_id IS NOT NULL AND rt IS NOT NULL),
r AS (SELECT reviewer_id, count(*) AS c FROM sides WHERE topic = 'reviews-in-2' AND reviewer_id IS NOT NULL
      GROUP BY ALL),
w AS (
  SELECT l.asin, l.rating, r.c, make_timestamp(((floor(rt / 4) - i) * 4 * 1000000)::BIGINT) AS ws
  FROM l JOIN r USING (reviewer_id), unnest(range(2)) AS u(i))
SELECT ws AS window_start, ws + INTERVAL 8 SECOND AS window_end, asin, sum(c)::BIGINT AS pairs,
       sum(rating * c) / sum(CASE WHEN rating IS NOT NULL THEN c END) AS avg_rating
FROM w GROUP BY ws, asin"""

# Strict validation of a text column ``text`` of relation ``src``.
_STRICT = r"""
sj AS (SELECT *, CASE WHEN json_valid(text) AND json_type(text) = 'OBJECT' THEN text END AS j FROM src),
sk AS (
  SELECT *, json_type(j, '$.reviewerID') AS k1, json_type(j, '$.asin') AS k2,
         json_type(j, '$.unixReviewTime') AS k3, json_type(j, '$.overall') AS k4,
         json_extract_string(j, '$.unixReviewTime') AS t_str, json_extract_string(j, '$.overall') AS r_str
  FROM sj),
sv AS (
  SELECT *,
    CASE WHEN k1 = 'VARCHAR' THEN json_extract_string(j, '$.reviewerID')
         WHEN k1 IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN json_extract(j, '$.reviewerID')::VARCHAR
    END AS v_rid,
    CASE WHEN k2 = 'VARCHAR' THEN json_extract_string(j, '$.asin')
         WHEN k2 IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN json_extract(j, '$.asin')::VARCHAR END AS v_asin,
    CASE WHEN k3 IN ('BIGINT', 'UBIGINT', 'HUGEINT') THEN TRY_CAST(json_extract(j, '$.unixReviewTime')::VARCHAR AS BIGINT)
         WHEN k3 = 'DOUBLE' THEN TRY_CAST(trunc(json_extract(j, '$.unixReviewTime')::DOUBLE) AS BIGINT)
         WHEN k3 = 'VARCHAR' AND regexp_full_match(t_str, '[+-]?[0-9]+') THEN TRY_CAST(t_str AS BIGINT) END AS v_time,
    CASE WHEN k4 IN ('BIGINT', 'UBIGINT', 'HUGEINT', 'DOUBLE') THEN json_extract(j, '$.overall')::DOUBLE
         WHEN k4 = 'VARCHAR' AND regexp_full_match(r_str, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(r_str AS DOUBLE) END AS v_rating
  FROM sk),
checked AS (
  SELECT *, CASE WHEN length(coalesce(text, '')) <= 20 THEN 'too_short'
                 WHEN j IS NULL THEN 'malformed'
                 WHEN k1 IS NULL OR k2 IS NULL OR k3 IS NULL OR k4 IS NULL THEN 'missing_field'
                 WHEN v_rid IS NULL OR v_asin IS NULL OR v_time IS NULL OR v_rating IS NULL THEN 'bad_value'
            END AS reason
  FROM sv)"""

REVIEW_INGEST = f"""WITH {_RECORDS},
src AS (SELECT topic, "partition", "offset", record_time, text FROM txt),{_STRICT}
SELECT topic, "partition", "offset", record_time, v_rid AS reviewer_id, v_asin AS asin, v_time AS review_time_s,
       v_rating AS rating
FROM checked WHERE reason IS NULL"""

REVIEW_REJECTS = f"""WITH {_RECORDS},
src AS (SELECT topic, "partition", "offset", record_time, text FROM txt),{_STRICT}
SELECT topic, "partition", "offset", coalesce(text, '') AS value, reason FROM checked WHERE reason IS NOT NULL"""

REVIEW_FILE_INGEST = f"""WITH src AS (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(value, '^\\x{{FEFF}}', ''), '\\r$', '') AS text
  FROM review_lines),{_STRICT}
SELECT file_name, line_no,
       CASE WHEN reason IS NULL THEN v_rid END AS reviewer_id,
       CASE WHEN reason IS NULL THEN v_asin END AS asin,
       CASE WHEN reason IS NULL THEN v_time END AS review_time_s,
       CASE WHEN reason IS NULL THEN v_rating END AS rating,
       reason
FROM checked"""


def _ts(seconds: str) -> str:
    return f"CASE WHEN abs({seconds}) < 9000000000000 THEN make_timestamp(({seconds}) * 1000000) END"


# Records accepted by strict validation, both topics, with 0/1 for the side.
_ACCEPTED = f"""{_RECORDS},
src AS (SELECT topic, "partition", "offset", record_time, text FROM txt),{_STRICT},
acc AS (
  SELECT topic, CASE WHEN topic = 'reviews-in-1' THEN 0 ELSE 1 END AS side, "partition", "offset",
         record_time, v_rid AS reviewer_id, v_asin AS asin, v_time AS review_time_s, v_rating AS rating
  FROM checked WHERE reason IS NULL)"""


def _record_windows(rel: str, size_us: int, slide_us: int) -> str:
    return f"""SELECT {rel}.*, make_timestamp(((floor(epoch_us(record_time) / {slide_us}) - i) * {slide_us})::BIGINT) AS ws
  FROM {rel}, unnest(range({size_us // slide_us})) AS u(i)"""


def _running_avg(size_s: int, slide_s: int, clock: str) -> str:
    if clock == "record_time":
        starts = f"(floor(epoch_us(record_time) / {slide_s * 1000000}) - i) * {slide_s * 1000000}"
    else:
        starts = f"(floor(review_time_s / {slide_s}) - i) * {slide_s} * 1000000"
    return f"""WITH {_ACCEPTED},
w AS (
  SELECT acc.*, make_timestamp(({starts})::BIGINT) AS ws
  FROM acc, unnest(range({size_s // slide_s})) AS u(i)
  WHERE topic = 'reviews-in-1' {"AND review_time_s IS NOT NULL AND abs(review_time_s) < 9000000000000" if clock != "record_time" else ""}),
n AS (
  SELECT *, row_number() OVER g AS n, sum(rating) OVER g AS total, sum(floor(rating)) OVER g AS total_floor
  FROM w
  WINDOW g AS (PARTITION BY reviewer_id, ws ORDER BY record_time, "partition", "offset"
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT reviewer_id, ws AS window_start, ws + INTERVAL {size_s} SECOND AS window_end, n, asin, review_time_s, rating,
       total / n AS avg, total_floor / n AS avg_truncated,
       'reviewerID: ' || reviewer_id || ', asin: ' || asin || ', unixReviewTime: ' || review_time_s::VARCHAR
         || ', overall: ' || rating::VARCHAR || ', avg: ' || (total_floor / n)::VARCHAR AS line
FROM n WHERE n % 100 = 0"""


REVIEWER_RUNNING_AVG_SHORT = _running_avg(8, 4, "record_time")
REVIEWER_RUNNING_AVG_LONG = _running_avg(360, 180, "record_time")
REVIEWER_RUNNING_AVG_REVIEW_TIME = _running_avg(8, 4, "review_time")

REVIEWER_OVERALL_AVG = f"""WITH {_ACCEPTED}
SELECT reviewer_id, count(*) AS reviews, sum(rating) AS rating_sum, sum(rating) / count(*) AS avg_rating
FROM acc WHERE topic = 'reviews-in-1' GROUP BY reviewer_id"""

REVIEWER_WINDOW_LAST_REVIEW = f"""WITH {_ACCEPTED},
w AS ({_record_windows("acc", 8000000, 4000000)})
SELECT ws AS window_start, ws + INTERVAL 8 SECOND AS window_end, reviewer_id, count(*) AS n,
       arg_max(asin, (record_time, "partition", "offset")) AS asin,
       arg_max(review_time_s, (record_time, "partition", "offset")) AS review_time_s,
       arg_max(rating, (record_time, "partition", "offset")) AS rating,
       avg(rating) AS avg
FROM w WHERE topic = 'reviews-in-1' GROUP BY ws, reviewer_id"""

REVIEWER_WINDOW_JOIN = f"""WITH {_ACCEPTED},
w AS ({_record_windows("acc", 8000000, 4000000)})
SELECT l.reviewer_id, l.ws AS window_start, l.ws + INTERVAL 8 SECOND AS window_end,
       l."partition" AS left_partition, l."offset" AS left_offset, r."partition" AS right_partition,
       r."offset" AS right_offset, l.asin AS left_asin, r.asin AS right_asin, (l.rating + r.rating) / 2 AS pair_mean
FROM w l JOIN w r ON l.reviewer_id = r.reviewer_id AND l.ws = r.ws
WHERE l.side = 0 AND r.side = 1"""


def _review_pairs(first_only: bool) -> str:
    firing = ("ceil(greatest(l.pos, r.pos) / 10)::INTEGER" if first_only
              else "unnest(generate_series(ceil(greatest(l.pos, r.pos) / 10)::INTEGER, (l.n // 10)::INTEGER))")
    return f"""WITH {_ACCEPTED},
w AS ({_record_windows("acc", 8000000, 4000000)}),
p AS (
  SELECT *, row_number() OVER (PARTITION BY reviewer_id, ws ORDER BY record_time, side, "partition", "offset") AS pos,
         count(*) OVER (PARTITION BY reviewer_id, ws) AS n
  FROM w),
pairs AS (
  SELECT l.reviewer_id, l.ws, {firing} AS firing,
         l."partition" AS left_partition, l."offset" AS left_offset, r."partition" AS right_partition,
         r."offset" AS right_offset, l.asin AS left_asin, r.asin AS right_asin, (l.rating + r.rating) / 2 AS pair_mean
  FROM p l JOIN p r ON l.reviewer_id = r.reviewer_id AND l.ws = r.ws
  WHERE l.side = 0 AND r.side = 1 AND greatest(l.pos, r.pos) <= (l.n // 10) * 10)
SELECT reviewer_id, ws AS window_start, ws + INTERVAL 8 SECOND AS window_end, firing::INTEGER AS firing,
       left_partition, left_offset, right_partition, right_offset, left_asin, right_asin, pair_mean,
       left_asin || ',' || right_asin || ', overall avg: ' || pair_mean::VARCHAR AS line
FROM pairs"""


REVIEW_PAIRS = _review_pairs(False)
REVIEW_PAIRS_FIRST_FIRING = _review_pairs(True)

_PAIR_COLUMNS = f"""l.reviewer_id, l."partition" AS left_partition, l."offset" AS left_offset,
       r."partition" AS right_partition, r."offset" AS right_offset, l.asin AS left_asin, r.asin AS right_asin,
       l.rating AS left_rating, r.rating AS right_rating, {_ts("l.rt")} AS left_review_time,
       {_ts("r.rt")} AS right_review_time"""

REVIEWER_STREAM_JOIN = f"""WITH {_TEXT_TIME_SIDES}
SELECT {_PAIR_COLUMNS}
FROM sides l JOIN sides r ON l.reviewer_id = r.reviewer_id
WHERE l.topic = 'reviews-in-1' AND r.topic = 'reviews-in-2'"""

REVIEWER_JOIN_WITHIN = f"""WITH {_TEXT_TIME_SIDES}
SELECT {_PAIR_COLUMNS}
FROM sides l JOIN sides r ON l.reviewer_id = r.reviewer_id
WHERE l.topic = 'reviews-in-1' AND r.topic = 'reviews-in-2' AND abs(l.rt) < 9000000000000
  AND abs(r.rt) < 9000000000000 AND abs(l.rt - r.rt) <= 3600"""

LATE_ROWS = f"""WITH {_RECORDS},
t AS (
  SELECT topic, review_time_s,
         max(review_time_s) OVER (PARTITION BY topic ORDER BY record_time, "partition", "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM perm WHERE review_time_s IS NOT NULL)
SELECT topic, count(*) AS timed_rows,
       count(*) FILTER (WHERE prior - review_time_s > 300) AS late_rows,
       max(CASE WHEN prior - review_time_s > 300 THEN prior - review_time_s END)::BIGINT AS max_lateness_s
FROM t GROUP BY topic"""

REVIEWER_AVG_APPEND = f"""WITH {_RECORDS},
t AS (
  SELECT reviewer_id, rating, review_time_s AS t,
         max(review_time_s) OVER (ORDER BY record_time, "partition", "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
  FROM perm WHERE topic = 'reviews-in-1' AND review_time_s IS NOT NULL),
w AS (
  SELECT reviewer_id, rating, (floor(t / 4) - i) * 4 AS s, prior
  FROM t, unnest(range(2)) AS u(i))
SELECT make_timestamp((s * 1000000)::BIGINT) AS window_start, make_timestamp(((s + 8) * 1000000)::BIGINT) AS window_end,
       reviewer_id, avg(rating) AS avg_rating
FROM w WHERE prior IS NULL OR s + 8 > prior - 300
GROUP BY s, reviewer_id"""

PRODUCT_AVG_AFTER_JOIN = f"""WITH {_TEXT_TIME_SIDES},
u AS (
  SELECT *, CASE WHEN topic = 'reviews-in-1' THEN 0 ELSE 1 END AS side,
         CASE WHEN abs(rt) < 9000000000000 THEN rt END AS t
  FROM sides WHERE topic IN ('reviews-in-1', 'reviews-in-2')),
m AS (
  SELECT *,
    max(CASE WHEN side = 0 THEN t END) OVER o AS max_l,
    max(CASE WHEN side = 1 THEN t END) OVER o AS max_r
  FROM u
  WINDOW o AS (ORDER BY record_time, side, "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
wm AS (SELECT *, CASE WHEN max_l IS NOT NULL AND max_r IS NOT NULL THEN least(max_l, max_r) - 300 END AS wm FROM m),
pairs AS (
  SELECT l.asin, l.rating, l.t,
         CASE WHEN (l.record_time, l.side, l."partition", l."offset") > (r.record_time, r.side, r."partition", r."offset")
              THEN l.wm ELSE r.wm END AS pair_wm
  FROM wm l JOIN wm r ON l.reviewer_id = r.reviewer_id
  WHERE l.side = 0 AND r.side = 1 AND l.t IS NOT NULL),
w AS (SELECT asin, rating, pair_wm, (floor(t / 4) - i) * 4 AS s FROM pairs, unnest(range(2)) AS u(i))
SELECT make_timestamp((s * 1000000)::BIGINT) AS window_start, make_timestamp(((s + 8) * 1000000)::BIGINT) AS window_end,
       asin, avg(rating) AS avg_rating
FROM w WHERE pair_wm IS NULL OR s + 8 > pair_wm
GROUP BY s, asin"""

SMALL_MACHINE_RERUN = f"""WITH {_METRIC_ROWS},
peaks AS (
  SELECT engine, experiment, workers, metric, count(*) AS samples, max(mean_kb) AS peak_kb,
         arg_min(ts, (-mean_kb, ts)) AS peak_ts, avg(mean_kb) AS avg_kb
  FROM means WHERE experiment = 5 GROUP BY ALL)
SELECT engine, experiment, workers, metric, samples, peak_kb, peak_ts, avg_kb,
       CASE engine WHEN 'spark' THEN 1024000.0 WHEN 'flink' THEN 512000.0 END AS capacity_kb,
       100.0 * peak_kb / CASE engine WHEN 'spark' THEN 1024000.0 WHEN 'flink' THEN 512000.0 END AS peak_pct,
       100.0 * peak_kb / 10500000.0 AS peak_pct_large
FROM peaks"""


KEYED_STATE_GROWTH = f"""WITH {_RECORDS},
g AS (
  SELECT reviewer_id, (floor(review_time_s / 4) - i) * 4 AS s, min(record_time) AS first_seen
  FROM perm, unnest(range(2)) AS u(i)
  WHERE topic = 'reviews-in-1' AND review_time_s IS NOT NULL
  GROUP BY ALL),
m AS (SELECT date_trunc('minute', first_seen) AS minute_start, count(*) AS new_groups FROM g GROUP BY ALL)
SELECT minute_start, new_groups, sum(new_groups) OVER (ORDER BY minute_start)::BIGINT AS state_rows FROM m"""

# Query name -> reference SQL.
_CURRENT = f"""{_ACCEPTED},
cur AS (
  SELECT * FROM acc WHERE topic = 'reviews-in-1'
  QUALIFY row_number() OVER (PARTITION BY reviewer_id, asin
            ORDER BY review_time_s DESC, record_time DESC, "partition" DESC, "offset" DESC) = 1)"""

CURRENT_REVIEWS = f"""WITH {_CURRENT}
SELECT reviewer_id, asin, review_time_s, rating, record_time, "partition", "offset" FROM cur"""

REVIEWER_BURSTS = f"""WITH {_ACCEPTED},
marked AS (
  SELECT *, coalesce(review_time_s - lag(review_time_s) OVER o > 300, TRUE)::INTEGER AS new
  FROM acc WHERE topic = 'reviews-in-1'
  WINDOW o AS (PARTITION BY reviewer_id ORDER BY review_time_s, "partition", "offset")),
numbered AS (
  SELECT *, sum(new) OVER (PARTITION BY reviewer_id ORDER BY review_time_s, "partition", "offset"
                           ROWS UNBOUNDED PRECEDING) AS burst
  FROM marked)
SELECT reviewer_id, min(review_time_s) AS first_time_s, max(review_time_s) AS last_time_s, count(*) AS reviews,
       count(DISTINCT asin) AS products, avg(rating) AS avg_rating
FROM numbered GROUP BY reviewer_id, burst"""

REVIEWER_AVG_UPDATE_CHANGES = f"""WITH {_RECORDS},
w AS (
  SELECT reviewer_id, rating, time_bucket(INTERVAL 1 DAY, record_time) AS b,
         make_timestamp(((floor(review_time_s / 4) - i) * 4 * 1000000)::BIGINT) AS ws
  FROM perm, unnest(range(2)) AS u(i) WHERE topic = 'reviews-in-1' AND review_time_s IS NOT NULL),
touched AS (SELECT DISTINCT b, ws, reviewer_id FROM w)
SELECT t.b AS batch_start, t.ws AS window_start, t.ws + INTERVAL 8 SECOND AS window_end, t.reviewer_id,
       avg(w.rating) AS avg_rating
FROM touched t JOIN w ON w.ws = t.ws AND w.reviewer_id IS NOT DISTINCT FROM t.reviewer_id AND w.b <= t.b
GROUP BY ALL"""

TOPIC_RECONCILIATION = f"""WITH {_RECORDS},
full_ AS (SELECT * FROM rec WHERE octet_length(value) > 0 AND topic IN ('reviews-in-1', 'reviews-in-2'))
SELECT topic, "partition", "offset", record_time,
       (SELECT count(*) FROM full_ c WHERE c.value = f.value) AS copies, value
FROM full_ f
WHERE NOT EXISTS (SELECT 1 FROM full_ o WHERE o.value = f.value AND o.topic <> f.topic)
QUALIFY row_number() OVER (PARTITION BY value ORDER BY record_time, "partition", "offset") = 1"""

TOPIC_FROM_TIME = f"""WITH {_RECORDS},
s AS (
  SELECT topic, "partition", min("offset") AS first_offset
  FROM rec WHERE record_time >= TIMESTAMP '2026-02-15 00:00:00' GROUP BY ALL)
SELECT topic, "partition", "offset", record_time, value
FROM rec JOIN s USING (topic, "partition") WHERE "offset" >= first_offset"""

ENGINE_MEMORY_COMPARISON = f"""WITH {_METRIC_ROWS},
per_series AS (
  SELECT engine, experiment, workers, metric, file_name, series, time_bucket(INTERVAL 1 MINUTE, ts) AS m, avg(value) AS v
  FROM kept GROUP BY ALL),
curves AS (
  SELECT engine, experiment, workers, metric, v,
         epoch(m) - min(epoch(m)) OVER (PARTITION BY engine, experiment, workers) AS second
  FROM (SELECT engine, experiment, workers, metric, m, avg(v) AS v FROM per_series GROUP BY ALL))
SELECT experiment, workers, metric, count(*) AS minutes, avg(s.v) AS spark_avg_kb, avg(f.v) AS flink_avg_kb,
       max(s.v) AS spark_peak_kb, max(f.v) AS flink_peak_kb,
       CASE WHEN avg(s.v) <> 0 THEN avg(f.v) / avg(s.v) END AS flink_to_spark
FROM (FROM curves WHERE engine = 'spark') s JOIN (FROM curves WHERE engine = 'flink') f
  USING (experiment, workers, metric, second)
GROUP BY experiment, workers, metric"""

_PROGRESS_RE = r"^([^/]+)-exp([0-9]+)_([0-9]+)TM_progress\.json$"

STREAM_STATE_SIZE = f"""WITH {_METRIC_ROWS},
e AS (
  SELECT DISTINCT ON (file_name, query_id, batch_id)
         regexp_extract(file_name, '{_PROGRESS_RE}', 1) AS engine,
         regexp_extract(file_name, '{_PROGRESS_RE}', 2)::INTEGER AS experiment,
         regexp_extract(file_name, '{_PROGRESS_RE}', 3)::INTEGER AS workers,
         query_id, batch_id, query_name, timezone('UTC', event_time) AS event_time, num_input_rows,
         coalesce(state_operators, []) AS ops
  FROM stream_progress ORDER BY file_name, query_id, batch_id, event_time DESC)
SELECT engine, experiment, workers, query_id, batch_id, query_name, event_time, num_input_rows,
       CASE WHEN len(ops) = 0 THEN 0 WHEN len(list_filter(ops, lambda o: o.num_rows_total IS NULL)) = 0
         THEN list_sum(list_transform(ops, lambda o: o.num_rows_total)) END::BIGINT AS state_rows,
       CASE WHEN len(ops) = 0 THEN 0 WHEN len(list_filter(ops, lambda o: o.memory_used_bytes IS NULL)) = 0
         THEN list_sum(list_transform(ops, lambda o: o.memory_used_bytes)) END::BIGINT AS state_bytes,
       (SELECT max_by(mean_kb, m.ts) FROM means m WHERE m.engine = e.engine AND m.experiment = e.experiment
          AND m.workers = e.workers AND m.metric = 'used' AND m.ts <= e.event_time) AS used_kb
FROM e"""


REFERENCE_SQL = {
    "memory_means": MEMORY_MEANS,
    "memory_profile": MEMORY_PROFILE,
    "memory_means_published": MEMORY_MEANS_PUBLISHED,
    "memory_profile_aligned": MEMORY_PROFILE_ALIGNED,
    "metric_rollup": METRIC_ROLLUP,
    "metric_run_catalog": METRIC_RUN_CATALOG,
    "metric_quality_report": METRIC_QUALITY_REPORT,
    "run_peak_memory": RUN_PEAK_MEMORY,
    "memory_growth_slope": MEMORY_GROWTH_SLOPE,
    "host_memory_spread": HOST_MEMORY_SPREAD,
    "worker_scaling": WORKER_SCALING,
    "memory_used_share": MEMORY_USED_SHARE,
    "heap_blend_gap": HEAP_BLEND_GAP,
    "constant_series": CONSTANT_SERIES,
    "reviews_permissive": REVIEWS_PERMISSIVE,
    "reviewer_avg_short": REVIEWER_AVG_SHORT,
    "reviewer_avg_long": REVIEWER_AVG_LONG,
    "reviewer_avg_rising_rate": REVIEWER_AVG_SHORT,
    "reviewer_avg_record_time": REVIEWER_AVG_RECORD_TIME,
    "topic_rate_per_minute": TOPIC_RATE_PER_MINUTE,
    "partition_balance": PARTITION_BALANCE,
    "duplicate_messages": DUPLICATE_MESSAGES,
    "review_dedup": REVIEW_DEDUP,
    "offset_gap_report": OFFSET_GAP_REPORT,
    "consumer_lag": CONSUMER_LAG,
    "resume_from_commits": RESUME_FROM_COMMITS,
    "hot_reviewers": HOT_REVIEWERS,
    "review_ingest": REVIEW_INGEST,
    "review_rejects": REVIEW_REJECTS,
    "review_file_ingest": REVIEW_FILE_INGEST,
    "reviewer_running_avg_short": REVIEWER_RUNNING_AVG_SHORT,
    "reviewer_running_avg_long": REVIEWER_RUNNING_AVG_LONG,
    "reviewer_running_avg_review_time": REVIEWER_RUNNING_AVG_REVIEW_TIME,
    "reviewer_overall_avg": REVIEWER_OVERALL_AVG,
    "reviewer_window_last_review": REVIEWER_WINDOW_LAST_REVIEW,
    "late_rows": LATE_ROWS,
    "reviewer_avg_append": REVIEWER_AVG_APPEND,
    "small_machine_rerun": SMALL_MACHINE_RERUN,
    "keyed_state_growth": KEYED_STATE_GROWTH,
    "current_reviews": CURRENT_REVIEWS,
    "reviewer_bursts": REVIEWER_BURSTS,
    "reviewer_avg_update_changes": REVIEWER_AVG_UPDATE_CHANGES,
    "topic_reconciliation": TOPIC_RECONCILIATION,
    "topic_from_time": TOPIC_FROM_TIME,
    "engine_memory_comparison": ENGINE_MEMORY_COMPARISON,
    "stream_state_size": STREAM_STATE_SIZE,
}
