"""Command line for the report and ingestion jobs.

Run with ``spark-submit`` (or plain ``python -m tallyline``); the session
comes from the submit configuration. Inputs are either folders of text files
or Parquet tables; outputs go to the folder given with ``--out``.

    python -m tallyline sales-report --text-dir /data/exports --out /reports/sales
    python -m tallyline log-report --table /tables/web_requests.parquet --out /reports/logs
    python -m tallyline all-reports --sales-text-dir /data/exports --log-text-dir /data/logs --out /reports
    python -m tallyline archive-logs --text-dir /data/logs --out /archive/requests
    python -m tallyline merge-sales --table /feeds/shop_sales --out /tables/current_sales
    python -m tallyline stream-logs --landing /landing/logs --out /tables/requests \\
        --checkpoint /checkpoints/requests --every "1 minute"

Stream commands (stream-logs, stream-sales, stream-hourly-counts,
stream-status-counts, stream-error-rate, stream-top-ips, stream-city-totals)
run until stopped with ``--every``, or catch up on what has landed and stop
without it.
"""

from __future__ import annotations

import argparse
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from tallyline.operators import parsing
from tallyline.plans import ingest, reports, upsert
from tallyline.sources.text import scan_text_lines
from tallyline.streaming import aggregates
from tallyline.streaming import ingest as ingest_streams


STREAMS = {
    "stream-logs": ingest_streams.start_log_ingest,
    "stream-sales": ingest_streams.start_sales_ingest,
    "stream-hourly-counts": aggregates.start_hourly_counts,
    "stream-status-counts": aggregates.start_status_counts,
    "stream-error-rate": aggregates.start_error_rate,
    "stream-top-ips": aggregates.start_top_ips,
    "stream-city-totals": aggregates.start_city_totals,
}


def _lines(spark: SparkSession, text_dir: str | None, table: str | None) -> DataFrame:
    if text_dir:
        return scan_text_lines(spark, text_dir)
    return spark.read.parquet(table)


def _input_args(p: argparse.ArgumentParser, prefix: str = "") -> None:
    group = p.add_mutually_exclusive_group(required=True)
    group.add_argument(f"--{prefix}text-dir", help="folder of text files (read recursively)")
    group.add_argument(f"--{prefix}table", help="Parquet table with a value column (or typed rows)")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyline", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("sales-report", "log-report", "archive-logs", "merge-sales"):
        p = sub.add_parser(name)
        _input_args(p)
        p.add_argument("--out", required=True)
        if name in ("sales-report", "log-report"):
            p.add_argument("--typed", action="store_true", help="the table holds typed rows, not text")
    p = sub.add_parser("all-reports")
    _input_args(p, "sales-")
    _input_args(p, "log-")
    p.add_argument("--out", required=True)
    for name in STREAMS:
        p = sub.add_parser(name)
        p.add_argument("--landing", required=True, help="folder (or glob) where Parquet deliveries land")
        p.add_argument("--out", required=True)
        p.add_argument("--checkpoint", required=True)
        p.add_argument("--every", help="micro-batch interval such as '1 minute'; without it, catch up and stop")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"tallyline {args.command}").getOrCreate()
    if args.command == "sales-report":
        rows = _lines(spark, args.text_dir, args.table)
        if args.typed:
            reports.sales_report_from_table(rows, args.out)
        else:
            reports.sales_report_job(rows, args.out)
    elif args.command == "log-report":
        rows = _lines(spark, args.text_dir, args.table)
        if args.typed:
            reports.log_report_from_table(rows, args.out)
        else:
            reports.log_report_job(rows, args.out)
    elif args.command == "all-reports":
        sales_lines = _lines(spark, args.sales_text_dir, args.sales_table)
        log_lines = _lines(spark, args.log_text_dir, args.log_table)
        try:
            reports.run_all_reports(spark, sales_lines, log_lines, args.out)
        except reports.ReportJobsFailed as failed:
            print(failed, file=sys.stderr)
            return 1
    elif args.command == "archive-logs":
        lines = _lines(spark, args.text_dir, args.table)
        requests = parsing.distinct_lines(parsing.log_parse(lines, keep=parsing.LINE_KEY))
        ingest.archive_requests_by_day(requests, args.out, uuid.uuid4().hex).show(1000, truncate=False)
    elif args.command == "merge-sales":
        updates = spark.read.parquet(args.table)
        upsert.merge_latest(spark, args.out, updates, "sale_id", "received_at")
    elif args.command in STREAMS:
        trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
        query = STREAMS[args.command](spark, args.landing, args.out, args.checkpoint, trigger=trigger)
        query.awaitTermination()
        if query.exception() is not None:
            print(query.exception(), file=sys.stderr)
            return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
