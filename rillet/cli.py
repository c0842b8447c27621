"""Command line for the batch queries and the stream jobs.

    python -m rillet.cli query NAME FOLDER [--out PATH] [--show N]
    python -m rillet.cli memory-means EXPORTS_FOLDER OUT_FOLDER
    python -m rillet.cli land-files REVIEW_FILES_FOLDER OUT_FOLDER
    python -m rillet.cli publish FOLDER TARGET
    python -m rillet.cli stream JOB --source S --checkpoint C --sink K [--start P] ...
"""

from __future__ import annotations

import argparse
import inspect
import json
import os

from rillet.plans import joins, metrics, publish, reviews, topics
from rillet.session import build_session, checkpoint_root
from rillet.sources.topics import DEFAULT_PARTITIONS, LEFT_TOPIC, RIGHT_TOPIC, committed_positions, start_map
from rillet.streaming import count_trigger, jobs
from rillet.streaming.progress_log import ProgressLog

#: Stream jobs that read ``--right-topic`` as well.
TWO_TOPIC_JOBS = ("product-avg-join", "reviewer-join", "reviewer-window-join", "ingest", "review-pairs")


def named_queries() -> dict:
    """All named queries of ``rillet.plans``: functions taking exactly (spark, folder)."""
    found = {}
    for mod in (reviews, joins, topics, metrics, publish):
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            if fn.__module__ != mod.__name__ or name.startswith("_"):
                continue
            required = [p.name for p in inspect.signature(fn).parameters.values()
                        if p.default is inspect.Parameter.empty]
            if required == ["spark", "folder"]:
                found[name] = fn
    return found


def _start_position(spark, args):
    """Where a job's first start begins: ``--start``, else the group's committed offsets, else the earliest record."""
    if args.start is None:
        if bool(args.group) != bool(args.commits):
            raise SystemExit("--group and --commits go together: a consumer group and the table of its commits")
        if not args.group:
            return "earliest"
        names = (args.topic, args.right_topic) if args.job in TWO_TOPIC_JOBS else (args.topic,)
        return start_map(committed_positions(spark.read.parquet(args.commits), args.group), names, args.partitions)
    if args.start in ("earliest", "latest") or args.start.startswith("time:"):
        return args.start
    return json.loads(args.start)


def _stream(args) -> None:
    spark = build_session(args.master)
    if not args.checkpoint and not spark.sparkContext.getConf().get("spark.checkpoint.dir", None):
        raise SystemExit("a stream job needs --checkpoint, or spark.checkpoint.dir, to resume after a restart")
    ckpt = args.checkpoint or os.path.join(checkpoint_root(spark), "streams", args.job)
    start = _start_position(spark, args)
    if args.progress:
        spark.streams.addListener(ProgressLog(spark, args.progress, args.run))
    trigger = {"availableNow": True} if args.available_now else (
        {"processingTime": args.interval} if args.interval else None)
    common = dict(starting_offsets=start, trigger=trigger)
    if args.job in ("reviewer-avg", "rising-rate"):
        q = jobs.reviewer_avg_stream(spark, args.source, ckpt, args.sink, topic=args.topic,
                                     size=args.size, slide=args.slide, clock=args.clock or "review_time",
                                     fail_on_data_loss=args.job == "rising-rate",
                                     max_per_trigger=args.max_per_trigger, watermark=args.watermark,
                                     dedupe_delay=args.dedupe_delay, **common)
    elif args.job == "reviewer-avg-append":
        q = jobs.reviewer_avg_append_stream(spark, args.source, ckpt, args.sink, topic=args.topic,
                                            size=args.size, slide=args.slide,
                                            max_per_trigger=args.max_per_trigger, **common)
    elif args.job == "product-avg-join":
        q = jobs.product_avg_after_join_stream(spark, args.source, ckpt, args.sink, args.topic, args.right_topic,
                                               size=args.size, slide=args.slide, within=args.within,
                                               max_per_trigger=args.max_per_trigger, **common)
    elif args.job == "reviewer-join":
        q = jobs.reviewer_join_stream(spark, args.source, ckpt, args.sink, args.topic, args.right_topic,
                                      within_seconds=args.within_seconds, delay=args.watermark or "5 minutes",
                                      max_per_trigger=args.max_per_trigger, **common)
    elif args.job == "reviewer-window-join":
        q = count_trigger.reviewer_window_join_stream(
            spark, args.source, ckpt, args.sink, args.topic, args.right_topic, size=args.size, slide=args.slide,
            delay=args.watermark or "5 minutes", partitions=args.partitions,
            max_per_trigger=args.max_per_trigger, **common)
    elif args.job == "ingest":
        q = jobs.review_ingest_stream(spark, args.source, ckpt, args.sink, (args.topic, args.right_topic),
                                      max_per_trigger=args.max_per_trigger, dedupe_delay=args.dedupe_delay,
                                      **common)
    elif args.job == "current-reviews":
        q = jobs.current_reviews_stream(spark, args.source, ckpt, args.sink, args.topic,
                                        max_per_trigger=args.max_per_trigger, **common)
    elif args.job == "running-avg":
        q = count_trigger.running_avg_stream(spark, args.source, ckpt, args.sink, topic=args.topic,
                                             clock=args.clock or "record_time", size=args.size, slide=args.slide,
                                             every=args.every or 100, max_per_trigger=args.max_per_trigger,
                                             delay=args.watermark or "5 minutes", partitions=args.partitions, **common)
    elif args.job == "review-pairs":
        q = count_trigger.review_pairs_stream(spark, args.source, ckpt, args.sink, args.topic, args.right_topic,
                                              size=args.size, slide=args.slide, every=args.every or 10,
                                              first_firing_only=args.first_firing_only,
                                              delay=args.watermark or "5 minutes", partitions=args.partitions,
                                              max_per_trigger=args.max_per_trigger, **common)
    else:
        raise SystemExit(f"unknown job {args.job}")
    q.awaitTermination()


def main(argv=None) -> None:
    p = argparse.ArgumentParser(prog="rillet")
    p.add_argument("--master", default="local[*]")
    sub = p.add_subparsers(dest="cmd", required=True)

    q = sub.add_parser("query", help="run a named batch query over a folder of tables")
    q.add_argument("name")
    q.add_argument("folder")
    q.add_argument("--out")
    q.add_argument("--show", type=int, default=20)

    m = sub.add_parser("memory-means", help="headerless metric CSVs to one mean CSV per run and metric")
    m.add_argument("exports")
    m.add_argument("out")

    lf = sub.add_parser("land-files", help="gzipped JSON-lines review files to accepted reviews and rejected lines")
    lf.add_argument("files")
    lf.add_argument("out")

    pb = sub.add_parser("publish", help="feed review_lines into both topics (Kafka or a Parquet stand-in)")
    pb.add_argument("folder")
    pb.add_argument("target")

    s = sub.add_parser("stream", help="run a streaming job")
    s.add_argument("job", choices=["reviewer-avg", "rising-rate", "reviewer-avg-append", "product-avg-join",
                                   "reviewer-join", "reviewer-window-join", "ingest", "current-reviews", "running-avg", "review-pairs"])
    s.add_argument("--source", required=True)
    s.add_argument("--topic", default=LEFT_TOPIC)
    s.add_argument("--right-topic", default=RIGHT_TOPIC)
    s.add_argument("--checkpoint")
    s.add_argument("--sink", default="console")
    s.add_argument("--start", help="earliest, latest, time:<timestamp> or a JSON map of offsets")
    s.add_argument("--group", help="consumer group whose committed offsets a first start begins at")
    s.add_argument("--commits", help="table of committed offsets")
    s.add_argument("--partitions", type=int, default=DEFAULT_PARTITIONS, help="partitions of each topic")
    s.add_argument("--size", default="8 seconds")
    s.add_argument("--slide", default="4 seconds")
    s.add_argument("--clock", choices=["record_time", "review_time"])
    s.add_argument("--every", type=int)
    s.add_argument("--first-firing-only", action="store_true")
    s.add_argument("--within")
    s.add_argument("--within-seconds", type=int)
    s.add_argument("--max-per-trigger", type=int)
    s.add_argument("--watermark")
    s.add_argument("--dedupe-delay")
    s.add_argument("--interval")
    s.add_argument("--progress", help="folder to record the job's progress in")
    s.add_argument("--run", default="spark-exp001_1TM", help="measured run that the progress belongs to")
    s.add_argument("--available-now", action="store_true")

    args = p.parse_args(argv)
    if args.cmd == "stream":
        _stream(args)
        return
    spark = build_session(args.master)
    if args.cmd == "query":
        df = named_queries()[args.name](spark, args.folder)
        if args.out:
            df.write.mode("overwrite").parquet(args.out)
        else:
            df.show(args.show, truncate=False)
    elif args.cmd == "memory-means":
        metrics.memory_means_from_csv(spark, args.exports, args.out)
    elif args.cmd == "land-files":
        reviews.land_review_files(spark, args.files, args.out)
    elif args.cmd == "publish":
        publish.publish(publish.review_file_publish(spark, args.folder), args.target)


if __name__ == "__main__":
    main()
