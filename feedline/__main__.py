"""Command line: list the named queries, or run one over a data folder.

    python -m feedline list
    python -m feedline run hopping_distinct_users /data --out /results/hopping
    python -m feedline run decode_changes /data --show 20
    python -m feedline stream change_statistics /topics/changes /out/stats /chk/stats --every 60
"""

from __future__ import annotations

import argparse
import sys


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="feedline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="print the names of the queries")
    run = sub.add_parser("run", help="run one query over a folder of <table>.parquet files")
    run.add_argument("name")
    run.add_argument("data_dir")
    run.add_argument("--out", help="write the result as Parquet to this folder")
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--master", default=None, help="Spark master; unset keeps spark-submit's (local by default)")
    run.add_argument("--shuffle-partitions", type=int, default=None, help="unset keeps the cluster default")
    stream = sub.add_parser("stream", help="run a streaming job until stopped (or once over what is there)")
    stream.add_argument("job", choices=sorted(STREAM_JOBS))
    stream.add_argument("source", help="topic folder, capture folder, or Kafka topic with --format kafka")
    stream.add_argument("out", help="output folder (or keyed table folder)")
    stream.add_argument("checkpoint", help="checkpoint folder; reuse it to resume")
    stream.add_argument("--rejects", help="quarantine folder for records that do not decode")
    stream.add_argument("--every", type=int, default=0, help="trigger every N seconds; 0 processes what is there and stops")
    stream.add_argument("--lateness", default=None, help="lateness bound of windowed jobs, such as '1 day'")
    stream.add_argument("--format", default="parquet", help="source format: parquet (topic dump) or kafka")
    stream.add_argument("--option", action="append", default=[], help="source option key=value, repeatable")
    stream.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    from feedline.plans.registry import QUERIES

    if args.command == "stream":
        return _stream(args)
    if args.command == "list":
        for name, fn in sorted(QUERIES.items()):
            print(f"{name}: {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if args.name not in QUERIES:
        parser.error(f"unknown query {args.name!r}; see 'python -m feedline list'")
    from feedline.session import build_session

    spark = build_session(args.master, args.shuffle_partitions)
    result = QUERIES[args.name](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        print(result.count())
    return 0


STREAM_JOBS = ["topic_scan", "decode_to_table", "feed_to_topic", "multiply_numbers", "change_statistics", "late_data_window",
               "interval_report", "topic_to_table", "topic_to_ttl_table"]


def _stream(args: argparse.Namespace) -> int:
    from feedline.session import build_session
    from feedline.streaming import jobs

    spark = build_session(args.master, None)
    options = dict(item.split("=", 1) for item in args.option)
    trigger = {"processingTime": f"{args.every} seconds"} if args.every else None
    common = {"trigger": trigger, "source_format": args.format, **options}
    windowed = {"lateness": args.lateness} if args.lateness else {}
    rejects = args.rejects or f"{args.out.rstrip('/')}_rejects"
    started = []
    if args.job == "topic_scan":
        started.append(jobs.topic_scan(spark, args.source, args.out, args.checkpoint, **common))
    elif args.job == "decode_to_table":
        started.append(jobs.decode_to_table(spark, args.source, args.out, rejects, args.checkpoint, **common))
    elif args.job == "feed_to_topic":
        started.append(jobs.feed_to_topic(spark, args.source, args.out, rejects, args.checkpoint, trigger=trigger))
    elif args.job == "multiply_numbers":
        started.append(jobs.multiply_numbers(spark, args.source, args.out, rejects, args.checkpoint, **common))
    elif args.job in ("topic_to_table", "topic_to_ttl_table"):
        job = getattr(jobs, args.job)
        started.append(job(spark, args.source, args.out, args.checkpoint, rejects_out=rejects, **common))
    else:
        job = {"change_statistics": jobs.change_statistics, "late_data_window": jobs.window_updates,
               "interval_report": jobs.interval_report}[args.job]
        started.append(jobs.change_quarantine(spark, args.source, rejects, f"{args.checkpoint.rstrip('/')}_rejects",
                                              **common))
        started.append(job(spark, args.source, args.out, args.checkpoint, **windowed, **common))
    if trigger:
        spark.streams.awaitAnyTermination()
    else:
        jobs.run(*started)
    return 0


if __name__ == "__main__":
    sys.exit(main())
