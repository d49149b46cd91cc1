"""Command-line entry points for the batch jobs, for ``spark-submit`` or a scheduler.

    spark-submit -m farebox.cli revenue-report --green G --yellow Y --output OUT
    spark-submit -m farebox.cli build-marts --tables DIR --target DIR [--full-refresh]
    spark-submit -m farebox.cli ingest-month --tables DIR --target DIR --service yellow (--month 2024-03 | --trigger-date 2024-04-01)
    spark-submit -m farebox.cli backfill --tables DIR --target DIR --service yellow --first 2024-01 --last 2024-06

Stored tables and staging folders go below the session's ``spark.checkpoint.dir``
unless a target folder is given.
"""

from __future__ import annotations

import argparse
import datetime as dt

from pyspark.sql import SparkSession

from farebox.session import configure


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="farebox")
    sub = parser.add_subparsers(dest="command", required=True)
    rr = sub.add_parser("revenue-report", help="monthly revenue per zone over raw green and yellow trips")
    rr.add_argument("--green", required=True)
    rr.add_argument("--yellow", required=True)
    rr.add_argument("--output", required=True)
    bm = sub.add_parser("build-marts", help="staging, star schema, revenue mart and data tests")
    bm.add_argument("--tables", required=True)
    bm.add_argument("--target", required=True)
    bm.add_argument("--full-refresh", action="store_true")
    im = sub.add_parser("ingest-month", help="idempotent load of one service-month")
    im.add_argument("--tables", required=True)
    im.add_argument("--target", required=True)
    im.add_argument("--service", required=True, choices=["yellow", "green", "fhv"])
    when = im.add_mutually_exclusive_group(required=True)
    when.add_argument("--month")
    when.add_argument("--trigger-date", type=dt.date.fromisoformat)
    bf = sub.add_parser("backfill", help="load a range of months in order")
    bf.add_argument("--tables", required=True)
    bf.add_argument("--target", required=True)
    bf.add_argument("--service", required=True, choices=["yellow", "green", "fhv"])
    bf.add_argument("--first", required=True)
    bf.add_argument("--last", required=True)
    return parser


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = configure(SparkSession.builder.appName(f"farebox-{args.command}").getOrCreate())
    if args.command == "revenue-report":
        from farebox.plans.reports import revenue_report_job

        revenue_report_job(spark, args.green, args.yellow, args.output)
    elif args.command == "build-marts":
        from farebox.plans.dimensional import build_trip_marts

        build_trip_marts(spark, args.tables, args.target, full_refresh=args.full_refresh, fail_on_violation=True)
    elif args.command in ("ingest-month", "backfill"):
        from farebox.plans import ingestion
        from farebox.sources import tables

        raw = tables.load(spark, args.tables, ingestion.SERVICE_TABLES[args.service])
        table_dir = f"{args.target.rstrip('/')}/{args.service}_tripdata"
        if args.command == "ingest-month":
            month = args.month or ingestion.month_from_trigger(args.trigger_date)
            ingestion.load_month(spark, raw, args.service, month, table_dir, f"{table_dir}_staging")
        else:
            ingestion.backfill(spark, raw, args.service, args.first, args.last, table_dir)


if __name__ == "__main__":
    main()
