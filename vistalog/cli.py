"""Command-line entry points for the scheduled and ad-hoc jobs.

Run with ``spark-submit`` (or ``python -m vistalog.cli``) on a cluster whose
session already carries its settings; for example::

    python -m vistalog.cli kv-extract LOGS OUT action:live_share status:1
    python -m vistalog.cli missing-gid LOGS OUT
    python -m vistalog.cli daily-report LOGS CHANNELS OUT 2025-06-18
    python -m vistalog.cli scheduled-report LOGS CHANNELS OUT_ROOT "2025-06-19 00:30:00"
    python -m vistalog.cli backfill LOG_TABLE CHANNELS OUT_ROOT 2025-06-02 2025-06-29
    python -m vistalog.cli keyword-export ARTICLES TERMS OUT
    python -m vistalog.cli quarantine LOG_TABLE QUARANTINE CLEAN
    python -m vistalog.cli multi-extract LOGS OUT name=k:v name=k:v name2=k:v
    python -m vistalog.cli parse LOGS TABLE
    python -m vistalog.cli snapshot-upsert ARTICLE_BATCH SNAPSHOT_TABLE BATCH_ID
    python -m vistalog.cli view-click-counts LOGS OUT
    python -m vistalog.cli stream-ingest LANDING TABLE CHECKPOINT [--once]
    python -m vistalog.cli stream-report LANDING CHANNELS OUT_ROOT CHECKPOINT 2025-06-02 2025-06-29

``LOGS`` is raw log text (files, folders, globs or a comma-separated list).
Text outputs fail when the folder already exists; reports replace the days
they write.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vistalog.operators import audits, extract
from vistalog.operators.articles import lookup_document
from vistalog.operators.parse import parse_log_table, write_log_table
from vistalog.plans import article_jobs, report_jobs
from vistalog.functions.dates import date_range
from vistalog.session import apply_defaults
from vistalog.streaming import jobs as streaming
from vistalog.sources.sinks import write_log_lines
from vistalog.sources.tables import read_articles, read_log_text


def _session(input_bytes: int) -> SparkSession:
    spark = SparkSession.builder.appName("vistalog").getOrCreate()
    apply_defaults(spark, input_bytes)
    return spark


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="vistalog")
    p.add_argument(
        "--input-bytes", type=int, default=0, help="approximate input size, to size shuffle partitions"
    )
    sub = p.add_subparsers(dest="cmd", required=True)

    a = sub.add_parser("kv-extract", help="lines meeting every key:value condition")
    a.add_argument("input")
    a.add_argument("output")
    a.add_argument("conditions", nargs="*")

    a = sub.add_parser("missing-gid", help="view and click lines without a content id")
    a.add_argument("input")
    a.add_argument("output")

    a = sub.add_parser("view-click-counts", help="count view and click lines")
    a.add_argument("input")
    a.add_argument("output")

    a = sub.add_parser("multi-extract", help="several named extracts in one pass")
    a.add_argument("input")
    a.add_argument("output")
    a.add_argument("sets", nargs="+", help="name=k:v,k:v")

    a = sub.add_parser("daily-report", help="one day's report as a TSV file")
    a.add_argument("input")
    a.add_argument("channels")
    a.add_argument("output")
    a.add_argument("date")
    a.add_argument("--extended", action="store_true")

    a = sub.add_parser("scheduled-report", help="report of the day before a run time")
    a.add_argument("input")
    a.add_argument("channels")
    a.add_argument("output_root")
    a.add_argument("as_of")

    a = sub.add_parser("backfill", help="one report per day of a range, restartable")
    a.add_argument("log_table", help="Parquet log table (value, log_file, arrived_at)")
    a.add_argument("channels")
    a.add_argument("output_root")
    a.add_argument("start")
    a.add_argument("end")
    a.add_argument("--redo", nargs="*", default=[])

    a = sub.add_parser("keyword-export", help="gid TAB source per field and term")
    a.add_argument("articles")
    a.add_argument("terms")
    a.add_argument("output")
    a.add_argument("--sources", nargs="*", default=list(article_jobs.EXPORT_SOURCES))
    a.add_argument("--format", default="parquet")

    a = sub.add_parser("quarantine", help="split malformed lines from clean ones")
    a.add_argument("log_table")
    a.add_argument("quarantine")
    a.add_argument("clean")

    a = sub.add_parser("snapshot-upsert", help="merge a batch of article documents into the current table")
    a.add_argument("batch")
    a.add_argument("table")
    a.add_argument("batch_id", type=int)
    a.add_argument("--format", default="parquet")

    a = sub.add_parser("stream-ingest", help="keep the log table current as log files land")
    a.add_argument("landing")
    a.add_argument("table")
    a.add_argument("checkpoint")
    a.add_argument("--format", default="text", choices=["text", "parquet"])
    a.add_argument("--once", action="store_true", help="process what has landed, then stop")

    a = sub.add_parser("stream-kv-extract", help="append lines meeting key:value conditions as files land")
    a.add_argument("landing")
    a.add_argument("output")
    a.add_argument("checkpoint")
    a.add_argument("conditions", nargs="*")
    a.add_argument("--format", default="text", choices=["text", "parquet"])
    a.add_argument("--once", action="store_true")

    a = sub.add_parser("stream-report", help="keep every day's report current as lines land")
    a.add_argument("landing", help="collected rows as Parquet (value, log_file, arrived_at)")
    a.add_argument("channels")
    a.add_argument("output_root")
    a.add_argument("checkpoint")
    a.add_argument("start")
    a.add_argument("end")
    a.add_argument("--once", action="store_true")

    for name, help_text in (
        ("stream-visitors", "keep each visitor's first arrival, lines and days current"),
        ("stream-hourly", "hourly lines per action, closing each hour two hours after it ends"),
        ("stream-missing-gid", "append view and click lines without a content id"),
        ("stream-late-lines", "append lines arriving more than a day after their server day"),
    ):
        a = sub.add_parser(name, help=help_text)
        a.add_argument("landing")
        a.add_argument("output")
        a.add_argument("checkpoint")
        a.add_argument("--format", default="text", choices=["text", "parquet"])
        a.add_argument("--start", default=report_jobs.SPAN_START)
        a.add_argument("--end", default=report_jobs.SPAN_END)
        a.add_argument("--once", action="store_true")

    a = sub.add_parser("stream-articles", help="merge article versions into the current table as they land")
    a.add_argument("landing")
    a.add_argument("table")
    a.add_argument("checkpoint")
    a.add_argument("--once", action="store_true")

    a = sub.add_parser("parse", help="parse raw log text into the log table")
    a.add_argument("input")
    a.add_argument("table")

    a = sub.add_parser("article-lookup", help="the stored document of a content id and publisher")
    a.add_argument("articles")
    a.add_argument("gid")
    a.add_argument("news_source")
    a.add_argument("--format", default="parquet")

    args = p.parse_args(argv)
    spark = _session(args.input_bytes)

    if args.cmd == "kv-extract":
        write_log_lines(extract.select_by_kv(read_log_text(spark, args.input), args.conditions), args.output)
    elif args.cmd == "missing-gid":
        write_log_lines(extract.audit_missing_key(read_log_text(spark, args.input)), args.output)
    elif args.cmd == "view-click-counts":
        counts = extract.action_line_counts(read_log_text(spark, args.input))
        counts.select(F.concat_ws("\t", "action", F.col("pv").cast("string")).alias("value")).coalesce(1).write.mode(
            "errorifexists"
        ).text(args.output)
    elif args.cmd == "multi-extract":
        sets = {}
        for item in args.sets:
            name, _, condition = item.partition("=")
            sets.setdefault(name, []).extend([condition] if condition else [])
        out = extract.multi_condition_extract(read_log_text(spark, args.input), sets)
        out.write.mode("errorifexists").partitionBy("extract").text(args.output)
    elif args.cmd == "daily-report":
        report_jobs.run_daily_report(spark, args.input, args.channels, args.output, args.date, args.extended)
    elif args.cmd == "scheduled-report":
        report_jobs.run_scheduled_daily_report(spark, args.input, args.channels, args.output_root, args.as_of)
    elif args.cmd == "backfill":
        lines = spark.read.parquet(args.log_table)
        channels = spark.read.parquet(args.channels)
        report_jobs.run_report_backfill(spark, lines, channels, args.output_root, args.start, args.end, args.redo)
    elif args.cmd == "keyword-export":
        article_jobs.run_keyword_hit_export(spark, args.articles, args.terms, args.output, args.sources, args.format)
    elif args.cmd == "quarantine":
        lines = spark.read.parquet(args.log_table)
        audits.log_line_quarantine(lines).write.mode("errorifexists").parquet(args.quarantine)
        audits.clean_log_lines(lines).write.mode("errorifexists").parquet(args.clean)
    elif args.cmd == "snapshot-upsert":
        article_jobs.run_snapshot_upsert(spark, args.batch, args.table, args.batch_id, args.format)
    elif args.cmd in ("stream-ingest", "stream-kv-extract", "stream-report"):
        trigger = {"availableNow": True} if args.once else None
        fmt = getattr(args, "format", "parquet")
        lines = streaming.read_log_stream(spark, args.landing, fmt=fmt, max_files_per_trigger=None)
        if args.cmd == "stream-ingest":
            query = streaming.start_log_ingest(lines, args.table, args.checkpoint, trigger)
        elif args.cmd == "stream-kv-extract":
            query = streaming.start_kv_extract(lines, args.conditions, args.output, args.checkpoint, trigger)
        else:
            channels = spark.read.parquet(args.channels)
            dates = date_range(args.start, args.end)
            query = streaming.start_daily_report(lines, channels, dates, args.output_root, args.checkpoint, trigger)
        query.awaitTermination()
    elif args.cmd in ("stream-visitors", "stream-hourly", "stream-missing-gid", "stream-late-lines"):
        trigger = {"availableNow": True} if args.once else None
        lines = streaming.read_log_stream(spark, args.landing, fmt=args.format, max_files_per_trigger=None)
        if args.cmd == "stream-visitors":
            query = streaming.start_visitor_first_seen(lines, args.output, args.checkpoint, trigger)
        elif args.cmd == "stream-hourly":
            dates = date_range(args.start, args.end)
            query = streaming.start_hourly_action_counts(lines, dates, args.output, args.checkpoint, trigger)
        elif args.cmd == "stream-missing-gid":
            query = streaming.start_missing_gid_audit(lines, args.output, args.checkpoint, trigger)
        else:
            query = streaming.start_late_line_quarantine(lines, args.output, args.checkpoint, trigger)
        query.awaitTermination()
    elif args.cmd == "stream-articles":
        trigger = {"availableNow": True} if args.once else None
        docs = streaming.read_article_stream(spark, args.landing, max_files_per_trigger=None)
        streaming.start_article_upsert(docs, args.table, args.checkpoint, trigger).awaitTermination()
    elif args.cmd == "article-lookup":
        docs = read_articles(spark, args.articles, fmt=args.format)
        for row in lookup_document(docs, args.gid, args.news_source).toJSON().take(1):
            print(row)
    elif args.cmd == "parse":
        write_log_table(parse_log_table(read_log_text(spark, args.input, origin=True)), args.table)
    return 0


if __name__ == "__main__":
    sys.exit(main())
