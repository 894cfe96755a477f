"""Command line: `spark-submit -m trendlake <command> ...` or `python -m trendlake <command> ...`.

Commands:
  ingest   landed responses (Parquet) into the lake, replacing the hours written
  refresh  the eight report tables from the lake for a local clock
  expired  dates and categories of a lake past retention, listed without deleting anything
  stream   the streaming ingest, with kept tables and report refresh
  job      any named job over a folder of landed tables, written to a folder
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession

from trendlake.config import DEFAULT
from trendlake.plans import jobs
from trendlake.plans.ingest import ingest
from trendlake.plans.refresh import refresh
from trendlake.plans.retention import expired_parts
from trendlake.sources.lake import read_lake
from trendlake.sources.responses import read_responses
from trendlake.streaming.ingest import ALL_TABLES, StreamLayout, start_ingest


def _now_local() -> dt.datetime:
    return dt.datetime.now(ZoneInfo(DEFAULT.tz)).replace(tzinfo=None)


def _job_names() -> list[str]:
    return sorted(
        name
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if not name.startswith("_") and fn.__module__ == jobs.__name__
    )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trendlake", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("--ui", action="store_true", help="serve Spark's web UI while the command runs")
    sub = parser.add_subparsers(dest="command", required=True)

    p = sub.add_parser("ingest", help="write landed responses into the lake")
    p.add_argument("--responses", required=True, help="Parquet files of landed responses")
    p.add_argument("--lake", required=True)
    p.add_argument("--batch-id", default=None, help="default: one batch per local hour of snapshots")

    p = sub.add_parser("refresh", help="publish the eight reports")
    p.add_argument("--lake", required=True)
    p.add_argument("--sink", default=None, help="folder of report tables; catalog tables when omitted")
    p.add_argument("--now", default=None, help="local ISO date-time; default: now in the deployment's zone")
    p.add_argument("--seed", type=int, default=DEFAULT.seed)
    p.add_argument("--format", default="parquet")
    p.add_argument(
        "--option", action="append", default=[], metavar="KEY=VALUE",
        help="option of the sink; {table} in a value stands for the table's name",
    )

    p = sub.add_parser("expired", help="list what a lake holds past retention")
    p.add_argument("--lake", required=True)
    p.add_argument("--today", default=None, help="ISO date; default: today in the deployment's zone")

    p = sub.add_parser("stream", help="run the streaming ingest")
    p.add_argument("--landing", required=True)
    p.add_argument("--root", required=True, help="folder for the lake, stores, kept tables and checkpoint")
    p.add_argument("--reports", default=None, help="refresh reports into this folder after every batch")
    p.add_argument("--once", action="store_true", help="process what has landed, then stop")

    p = sub.add_parser("job", help="run a named job over a folder of landed tables")
    p.add_argument("name", choices=_job_names())
    p.add_argument("--tables", required=True)
    p.add_argument("--out", required=True)
    p.add_argument("--format", default="parquet")

    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"trendlake-{args.command}")
    spark = builder.config("spark.ui.enabled", "true" if args.ui else "false").getOrCreate()

    if args.command == "ingest":
        ingest(spark, read_responses(spark, args.responses), args.lake, args.batch_id)
    elif args.command == "refresh":
        now = dt.datetime.fromisoformat(args.now) if args.now else _now_local()
        options = dict(option.split("=", 1) for option in args.option)
        refresh(spark, args.lake, now, args.sink, seed=args.seed, fmt=args.format, options=options)
    elif args.command == "expired":
        today = dt.date.fromisoformat(args.today) if args.today else _now_local().date()
        parts = expired_parts(read_lake(spark, args.lake), today, DEFAULT.retention_days).orderBy("date", "category")
        for part in parts.toLocalIterator():
            print(*part, sep="\t")
    elif args.command == "stream":
        trigger = {"availableNow": True} if args.once else None
        clock = _now_local if args.reports else None
        query = start_ingest(
            spark, args.landing, StreamLayout(args.root), tables=ALL_TABLES, trigger=trigger,
            refresh_clock=clock, reports_root=args.reports,
        )
        query.awaitTermination()
    else:
        getattr(jobs, args.name)(spark, args.tables).write.mode("overwrite").format(args.format).save(args.out)


if __name__ == "__main__":
    main()
