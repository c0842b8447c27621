"""Small hand-built inputs with known answers: parsing, count triggers, metric exports."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from rillet.functions.reviews import with_permissive_review, with_strict_review
from rillet.operators import metrics as M
from rillet.operators import triggers
from rillet.plans import metrics as metric_plans
from rillet.plans import reviews as review_plans
from rillet.plans.publish import plan_publication
from rillet.sources.metric_files import read_metric_csvs

BASE = '{"reviewerID":"u1","asin":"p1","unixReviewTime":8,"overall":5}'

# (payload, permissive result, strict result or reject reason); payloads are made up for the test.
PARSER_CASES = [
    (BASE, ("u1", "p1", 8, 5.0), ("u1", "p1", 8, 5.0)),
    ('{"reviewerID":"u1","asin":"p1","unixReviewTime":8,"overall":5,"extra":[1]}',
     ("u1", "p1", 8, 5.0), ("u1", "p1", 8, 5.0)),
    ("", (None, None, None, None), "too_short"),
    ('{"a":1}', (None, None, None, None), "too_short"),
    ("not json at all, but long enough", (None, None, None, None), "malformed"),
    (BASE[:-1], (None, None, None, None), "malformed"),
    ("[" + BASE + "]", (None, None, None, None), "malformed"),
    ('{"reviewerID":"u1","asin":"p1","unixReviewTime":8}', ("u1", "p1", 8, None), "missing_field"),
    ('{"reviewerID":null,"asin":"p1","unixReviewTime":8,"overall":5}', (None, "p1", 8, 5.0), "bad_value"),
    ('{"reviewerID":{"x":1},"asin":"p1","unixReviewTime":8,"overall":5}',
     ('{"x":1}', "p1", 8, 5.0), "bad_value"),
    ('{"reviewerID":"u1","asin":"p1","unixReviewTime":"8","overall":"4.0"}',
     ("u1", "p1", None, None), ("u1", "p1", 8, 4.0)),
    ('{"reviewerID":7,"asin":"p1","unixReviewTime":8.9,"overall":5}', ("7", "p1", None, 5.0),
     ("7", "p1", 8, 5.0)),
    ('  {"reviewerID":"u1 ","asin":"p1","unixReviewTime":-8,"overall":4.5}\n',
     ("u1 ", "p1", -8, 4.5), ("u1 ", "p1", -8, 4.5)),
    ("{'reviewerID':'u1','asin':'p1','unixReviewTime':8,'overall':5}", (None, None, None, None), "malformed"),
    ('{"reviewerID":"u1","asin":"p1","unixReviewTime":99999999999,"overall":5}',
     ("u1", "p1", None, 5.0), ("u1", "p1", 99999999999, 5.0)),
    ('{"reviewerID":true,"asin":"p1","unixReviewTime":8,"overall":5}', ("true", "p1", 8, 5.0), "bad_value"),
    ('{"reviewerID":"u1","asin":"p1","unixReviewTime":"8.5","overall":5}', ("u1", "p1", None, 5.0),
     "bad_value"),
    ('{"reviewerID":"u1","asin":"p1","unixReviewTime":8,"overall":"five"}', ("u1", "p1", 8, None),
     "bad_value"),
    ("null", (None, None, None, None), "too_short"),
    (BASE + " trailing text", (None, None, None, None), "malformed"),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _, _) in enumerate(PARSER_CASES)], "id int, text string")
    perm = {r["id"]: r for r in with_permissive_review(df, "text").collect()}
    strict = {r["id"]: r for r in with_strict_review(df, "text").collect()}
    return perm, strict


@pytest.mark.parametrize("i", range(len(PARSER_CASES)))
def test_permissive_parse(parsed, i):
    r = parsed[0][i]
    assert (r["reviewer_id"], r["asin"], r["review_time_s"], r["rating"]) == PARSER_CASES[i][1]


@pytest.mark.parametrize("i", range(len(PARSER_CASES)))
def test_strict_parse(parsed, i):
    r = parsed[1][i]
    want = PARSER_CASES[i][2]
    if isinstance(want, str):
        assert r["reason"] == want
        assert (r["reviewer_id"], r["asin"], r["review_time_s"], r["rating"]) == (None,) * 4
    else:
        assert r["reason"] is None
        assert (r["reviewer_id"], r["asin"], r["review_time_s"], r["rating"]) == want


def _reviews(spark, rows):
    t0 = dt.datetime(2026, 2, 1, 0, 0, 1)
    data = [(rid, asin, 1000, rating, t0 + dt.timedelta(milliseconds=10 * i), 0, i)
            for i, (rid, asin, rating) in enumerate(rows)]
    return spark.createDataFrame(
        data, "reviewer_id string, asin string, review_time_s bigint, rating double, "
              "record_time timestamp, partition int, offset bigint")


def test_count_fired_avg_every_two(spark):
    df = _reviews(spark, [("u", f"p{i}", r) for i, r in enumerate([5.0, 3.0, 1.0, 1.0, 4.0])])
    out = triggers.count_fired_avg(df, "record_time", "8 seconds", "4 seconds", every=2)
    rows = out.filter(F.col("window_start") == F.lit(dt.datetime(2026, 2, 1, 0, 0, 0))).orderBy("n").collect()
    assert [(r["n"], r["avg"], r["asin"]) for r in rows] == [(2, 4.0, "p1"), (4, 2.5, "p3")]
    assert rows[0]["line"] == "reviewerID: u, asin: p1, unixReviewTime: 1000, overall: 3.0, avg: 4.0"


def test_count_fired_avg_thresholds(spark):
    for n, expected in [(99, 0), (100, 1), (250, 2)]:
        df = _reviews(spark, [("u", "p", 5.0)] * n)
        out = triggers.count_fired_avg(df, "record_time", "8 seconds", "4 seconds", every=100)
        assert out.filter(F.col("window_start") == F.lit(dt.datetime(2026, 2, 1, 0, 0, 0))).count() == expected


def test_truncated_average(spark):
    df = _reviews(spark, [("u", "p", 4.5), ("u", "p", 3.5)])
    out = triggers.count_fired_avg(df, "record_time", "8 seconds", "4 seconds", every=2).first()
    assert (out["avg"], out["avg_truncated"]) == (4.0, 3.5)


def test_count_fired_pairs_fixture(spark):
    t0 = dt.datetime(2026, 2, 1, 0, 0, 1)
    order = [("L", 1), ("R", 1), ("L", 2), ("R", 2), ("L", 3)]
    rows = [(side, "u", f"{side}{k}", 2.0 * k, t0 + dt.timedelta(milliseconds=i), 0, i)
            for i, (side, k) in enumerate(order)]
    df = spark.createDataFrame(rows, "side string, reviewer_id string, asin string, rating double, "
                                     "record_time timestamp, partition int, offset bigint")
    out = triggers.count_fired_pairs(df.filter("side = 'L'"), df.filter("side = 'R'"), "record_time",
                                     "8 seconds", "4 seconds", every=2)
    got = sorted((r["firing"], r["left_asin"], r["right_asin"])
                 for r in out.filter(F.col("window_start") == F.lit(dt.datetime(2026, 2, 1, 0, 0, 0))).collect())
    assert got == [(1, "L1", "R1"), (2, "L1", "R1"), (2, "L1", "R2"), (2, "L2", "R1"), (2, "L2", "R2")]
    line = out.filter("left_asin = 'L2' and right_asin = 'R2'").first()["line"]
    assert line == "L2,R2, overall avg: 4.0"


MEMORY_CSV = """a.meminfo.used,2024-01-31 23:59:00,100.0
b.meminfo.used,2024-01-31 23:59:00,300
a.meminfo.used,2024-02-01 00:00:00,400
b.meminfo.used,2024-02-01 00:00:00,
a.meminfo.cached,2024-01-31 23:59:00,50
b.meminfo.cached,2024-01-31 23:59:00,0
a.meminfo.tot,2024-01-31 23:59:00,1000
"""

JVM_CSV = """app.0.jvm.heap.used,31.01.2024 23:58,80
app.0.jvm.non-heap.used,31.01.2024 23:58,20
app.0.jvm.heap.used,01.02.2024 00:00:00,90
,,
"""


@pytest.fixture(scope="module")
def demo_exports(tmp_path_factory):
    folder = tmp_path_factory.mktemp("exports")
    (folder / "demo-exp001_2TM_Memory_used_cached.csv").write_text(MEMORY_CSV)
    (folder / "demo-exp001_2TM_JVM_Heap_Non-Heap.csv").write_text(JVM_CSV)
    return str(folder)


def test_memory_profile_from_csv(spark, demo_exports):
    samples = read_metric_csvs(spark, demo_exports)
    assert samples.count() == 11
    prof = M.memory_profile(M.memory_means(samples), capacity_kb=1000.0).orderBy("sample_no").collect()
    got = [(r["sample_no"], r["used"], r["cached"], r["heap"], r["non_heap"]) for r in prof]
    assert got == [(0, 200.0, 50.0, 80.0, 20.0), (1, 400.0, None, 90.0, None)]
    assert (prof[1]["used_elapsed_s"], prof[1]["heap_elapsed_s"]) == (60, 120)
    assert (prof[0]["used_pct"], prof[1]["used_pct"]) == (20.0, 40.0)


def test_published_means_from_csv(spark, demo_exports):
    pub = M.published_means(read_metric_csvs(spark, demo_exports))
    heap = {r["ts_text"]: (r["sample_no"], r["mean_kb"]) for r in pub.filter("metric = 'heap'").collect()}
    # Day-first text sorts the February sample before the January one.
    assert heap == {"31.01.2024 23:58": (1, 50.0), "01.02.2024 00:00:00": (0, 90.0)}
    cached = pub.filter("metric = 'cached'").first()
    assert cached["mean_kb"] == 25.0


def test_quality_report_from_csv(spark, demo_exports):
    rep = {r["file_name"]: r for r in M.quality_report(read_metric_csvs(spark, demo_exports)).collect()}
    jvm = rep["demo-exp001_2TM_JVM_Heap_Non-Heap.csv"]
    assert (jvm["rows"], jvm["padding_rows"], jvm["formats"]) == (4, 1, ["dmy_hm", "dmy_hms"])
    mem = rep["demo-exp001_2TM_Memory_used_cached.csv"]
    assert (mem["null_values"], mem["zero_values"], mem["formats"]) == (1, 1, ["ymd_hms"])


def test_mean_csv_job_writes_one_file_per_run_and_metric(spark, demo_exports, tmp_path):
    out = str(tmp_path / "means")
    metric_plans.memory_means_from_csv(spark, demo_exports, out)
    files = []
    for root, _, names in os.walk(out):
        files += [os.path.join(root, n) for n in names if n.endswith(".csv")]
    assert len(files) == 4
    used = [f for f in files if "metric=used" in f][0]
    lines = open(used).read().splitlines()
    assert lines[0].startswith("ts,sample_no,mean_kb") and len(lines) == 3


def test_review_file_ingest_cleans_lines(spark, tmp_path):
    # Made-up file lines with a byte-order mark, a CRLF end, a blank line and junk.
    good = '{"reviewerID":"u1","asin":"p1","unixReviewTime":8,"overall":5}'
    rows = [("f.json.gz", 1, "\ufeff" + good), ("f.json.gz", 2, good + "\r"), ("f.json.gz", 3, ""),
            ("f.json.gz", 4, "junk junk junk junk junk"), ("f.json.gz", 5, good + "\r\r")]
    spark.createDataFrame(rows, "file_name string, line_no bigint, value string").write.parquet(
        str(tmp_path / "review_lines.parquet"))
    out = {r["line_no"]: r for r in review_plans.review_file_ingest(spark, str(tmp_path)).collect()}
    assert out[1]["reason"] is None and out[1]["reviewer_id"] == "u1"
    assert out[2]["reason"] is None
    assert out[3]["reason"] == "too_short"
    assert out[4]["reason"] == "malformed"
    assert out[5]["reason"] is None  # one \r removed, the other is JSON white space


def test_publication_offsets_rise_per_partition(spark):
    rows = [(f"f{i}.json.gz", n, f"line {i}-{n}") for i in range(30) for n in range(1, 4 + i % 3)]
    lines = spark.createDataFrame(rows, "file_name string, line_no bigint, value string")
    out = plan_publication(lines, partitions=4).collect()
    assert len(out) == 2 * len(rows)
    for topic in ("reviews-in-1", "reviews-in-2"):
        by_part = {}
        for r in out:
            if r["topic"] == topic:
                by_part.setdefault(r["partition"], []).append(((r["file_name"], r["line_no"]), r["offset"]))
        for recs in by_part.values():
            recs.sort()
            offsets = [o for _, o in recs]
            assert offsets == sorted(offsets) and len(set(offsets)) == len(offsets)


def test_read_gzipped_review_files(spark, tmp_path):
    import gzip

    from rillet.sources.review_files import read_review_files
    # Made-up review files: one with a byte-order mark and CRLF ends, one plain.
    good = '{"reviewerID":"u1","asin":"p1","unixReviewTime":8,"overall":5}'
    with gzip.open(tmp_path / "a.json.gz", "wb") as f:
        f.write(("\ufeff" + good + "\r\n\r\n" + good + "\r\n").encode())
    with gzip.open(tmp_path / "b.json.gz", "wb") as f:
        f.write(("\n".join([good] * 5) + "\n").encode())
    lines = {(r["file_name"], r["line_no"]): r["value"] for r in read_review_files(spark, str(tmp_path)).collect()}
    # The text reader drops a leading byte-order mark; a trailing carriage return stays.
    assert lines[("a.json.gz", 1)] == good + "\r"
    assert lines[("a.json.gz", 2)] == "\r"
    assert sorted(k[1] for k in lines if k[0] == "b.json.gz") == [1, 2, 3, 4, 5]
    out = tmp_path / "landed"
    review_plans.land_review_files(spark, str(tmp_path), str(out))
    assert spark.read.parquet(str(out / "accepted")).count() == 7
    assert spark.read.parquet(str(out / "rejects")).first()["reason"] == "too_short"


def test_avg_with_last_record(spark):
    from rillet.operators.windows import avg_with_last
    df = _reviews(spark, [("u", "p1", 5.0), ("u", "p2", 3.0), ("u", "p3", 1.0)])
    out = avg_with_last(df, "reviewer_id", "record_time", "8 seconds", "4 seconds",
                        ["record_time", "partition", "offset"]).collect()
    assert {(r["n"], r["asin"], r["avg"]) for r in out} == {(3, "p3", 3.0)}


def test_partial_means_merge(spark):
    from rillet.operators.windows import merge_avgs, partial_avgs, truncated_avg
    df = _reviews(spark, [("u", "p", 4.5), ("u", "p", 3.5), ("v", "p", 2.0)])
    parts = partial_avgs(df.filter("offset < 1"), ["reviewer_id"]).unionByName(
        partial_avgs(df.filter("offset >= 1"), ["reviewer_id"]))
    merged = {r["reviewer_id"]: (r["count"], r["avg"]) for r in merge_avgs(parts, ["reviewer_id"]).collect()}
    assert merged == {"u": (2, 4.0), "v": (1, 2.0)}
    assert df.filter("reviewer_id = 'u'").agg(truncated_avg("rating")).first()[0] == 3.5


def test_kafka_source_options():
    from rillet.sources.topics import kafka_options
    opts = kafka_options("broker:9092", ("reviews-in-1", "reviews-in-2"),
                         {"reviews-in-1": {"0": 12, "3": 7}}, fail_on_data_loss=True, max_per_trigger=500)
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "reviews-in-1,reviews-in-2",
                    "failOnDataLoss": "true", "startingOffsets": '{"reviews-in-1": {"0": 12, "3": 7}}',
                    "maxOffsetsPerTrigger": "500"}
    assert kafka_options("b:1", ("t",), "earliest")["startingOffsets"] == "earliest"


def _parse_both(spark, *payloads):
    from rillet.functions.reviews import with_permissive_review, with_strict_review
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "i int, text string")
    lenient = {r["i"]: r for r in with_permissive_review(df).collect()}
    strict = {r["i"]: r for r in with_strict_review(df).collect()}
    return lenient, strict


def test_text_after_the_object_is_invalid(spark):
    good = '{"reviewerID":"A1","asin":"B1","unixReviewTime":1770000000,"overall":4.0}'
    lenient, strict = _parse_both(spark, good, f' {good}\n', good + ' {"b":2}', good + "}", good + "," + good, good + "] [" + good)
    assert [lenient[i]["reviewer_id"] for i in range(6)] == ["A1", "A1", None, None, None, None]
    assert [strict[i]["reason"] for i in range(6)] == [None, None] + ["malformed"] * 4


def test_quoted_numbers_are_matched_to_their_end(spark):
    row = '{"reviewerID":"A1","asin":"B1","unixReviewTime":"%s","overall":"%s"}'
    _, strict = _parse_both(spark, row % ("8", "4e0"), row % ("8\\n", "4.0"), row % ("8", "4.0\\n"))
    assert [strict[i]["reason"] for i in range(3)] == [None, "bad_value", "bad_value"]
    assert strict[0]["rating"] == 4.0


def test_smallest_review_time_gives_no_timestamp(spark):
    from pyspark.sql import functions as F
    from rillet.functions.reviews import epoch_text_to_timestamp
    df = spark.createDataFrame([("-9223372036854775808",), ("0",)], "t string")
    got = [r[0] for r in df.select(epoch_text_to_timestamp(F.col("t")).isNull()).collect()]
    assert got == [True, False]


def test_numeric_ids_keep_their_literal_text(spark):
    # Made-up payloads.
    long_id = "123456789012345678901234567890123456789012345"
    texts = [f'{{"reviewerID": {r}, "asin" : {a}, "unixReviewTime": 8, "overall": 4}}'
             for r, a in ((1.5, "1e3"), ("1.50", '"1.5"'), (long_id, "-7"))]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    want = [("1.5", "1e3"), ("1.50", "1.5"), (long_id, "-7")]
    for parse in (with_permissive_review, with_strict_review):
        assert [(r["reviewer_id"], r["asin"]) for r in parse(df).orderBy("i").collect()] == want


def test_memory_means_hold_extreme_values(spark):
    from rillet.operators.metrics import stable_mean
    rows = [("a", 1e30), ("a", 3e30), ("b", 1e-10), ("c", float("inf")), ("c", 1.0)]
    df = spark.createDataFrame(rows, "k string, v double").groupBy("k").agg(stable_mean("v").alias("m"))
    assert {r["k"]: r["m"] for r in df.collect()} == {"a": 2e30, "b": 1e-10, "c": float("inf")}
