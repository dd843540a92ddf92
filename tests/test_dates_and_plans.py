"""Date helpers on hand-written times, and the shape of key physical plans."""

from __future__ import annotations

from pyspark.sql import functions as F

from vistalog.functions.dates import days_before, format_epoch_millis, report_week_bounds
from vistalog.functions.kv import strict_server_timestamp
from vistalog.operators.articles import keyword_hits
from vistalog.operators.extract import assign_report_week, relative_day_slice
from vistalog.plans import report

# epoch_ms, formatted, one day earlier, report week start and end.
DATES = [
    ("1704105000000", "2024-01-01 10:30:00", "2023-12-31", "2024-01-01 10:30:00", "2024-01-07 10:30:00"),
    ("1704537000000", "2024-01-06 10:30:00", "2024-01-05", "2024-01-01 10:30:00", "2024-01-07 10:30:00"),
    ("1704623400000", "2024-01-07 10:30:00", "2024-01-06", "2024-01-08 10:30:00", "2024-01-14 10:30:00"),
    ("1709251200999", "2024-03-01 00:00:00", "2024-02-29", "2024-02-26 00:00:00", "2024-03-03 00:00:00"),
]


def test_epoch_formatting_and_weeks(spark):
    df = spark.createDataFrame([(d[0],) for d in DATES], "epoch_ms string")
    ts = F.to_timestamp(format_epoch_millis(F.col("epoch_ms")))
    start, end = report_week_bounds(ts)
    got = df.select(
        format_epoch_millis(F.col("epoch_ms")).alias("f"),
        F.date_format(start, "yyyy-MM-dd HH:mm:ss").alias("s"),
        F.date_format(end, "yyyy-MM-dd HH:mm:ss").alias("e"),
    ).collect()
    assert [(r.f, r.s, r.e) for r in got] == [(d[1], d[3], d[4]) for d in DATES]
    assert [days_before(d[1], 1) for d in DATES] == [d[2] for d in DATES]


def test_unreadable_epochs_give_null(spark):
    df = spark.createDataFrame([("",), (None,), ("2025-06-01 10:00:00",), ("12.5",), ("-1000",)], "t string")
    got = [r.f for r in df.select(format_epoch_millis(F.col("t")).alias("f")).collect()]
    assert got == [None, None, None, None, "1969-12-31 23:59:59"]


def test_report_week_of_log_lines_sunday_rule(spark):
    # Made-up log lines: a Sunday, a Saturday, and a malformed time.
    lines = ["2025-06-08 10:30:00\t-\tx", "2025-06-07 10:30:00\t-\tx", "2025-6-7 10:30:00\t-\tx", "2025-02-30 10:00:00\t-\tx"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = {r.value.split("\t")[0]: (r.week_start, r.week_end) for r in assign_report_week(df).collect()}
    assert got["2025-06-08 10:30:00"] == ("2025-06-09 10:30:00", "2025-06-15 10:30:00")
    assert got["2025-06-07 10:30:00"] == ("2025-06-02 10:30:00", "2025-06-08 10:30:00")
    assert got["2025-6-7 10:30:00"] == (None, None)
    assert got["2025-02-30 10:00:00"] == (None, None)


def test_strict_time_rejects_loose_forms(spark):
    texts = ["2025-06-02 00:05:11", "2025-06-02 24:00:00", "2025/06/02 00:05:11", "1750106807", "2025-06-02 00:05:11\r"]
    df = spark.createDataFrame([(t + "\t-\tx",) for t in texts], "value string")
    got = [r.t is not None for r in df.select(strict_server_timestamp("value").alias("t")).collect()]
    assert got == [True, False, False, False, False]


def test_relative_day_slice(spark):
    lines = ["2025-06-18 23:59:59\ta", "2025-06-19 00:00:00\ta", "2025-06-1\ta", "2025-06-18"]
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    got = sorted(r.value for r in relative_day_slice(df, "2025-06-19 08:00:00", 1).collect())
    assert got == ["2025-06-18", "2025-06-18 23:59:59\ta"]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_report_reads_logs_once_and_stays_in_jvm(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/app_log_lines.parquet")
    channels = spark.read.parquet(f"{sf001}/app_channels.parquet")
    plan = _plan(report.daily_live_report_extended(lines, channels, "2025-06-18"))
    assert plan.count("app_log_lines.parquet") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan


def test_keyword_search_is_one_scan_without_shuffle(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/articles.parquet").select("gid", "source", "title", "summary", "content")
    hits = keyword_hits(docs, [(1, "a.b"), (2, "[xy]z")], ["opencms"])
    plan = _plan(hits)
    assert plan.count("articles.parquet") == 1
    assert "Exchange" not in plan
    # The source filter reaches the scan (a one-value IN becomes an equality).
    assert "In(source" in plan or "EqualTo(source,opencms)" in plan


def test_period_jobs_on_any_table(spark):
    from vistalog.operators import periods

    df = spark.createDataFrame([(d[0],) for d in DATES], "epoch_ms string")
    norm = periods.normalize_event_times(df, "epoch_ms")
    assert [r.epoch_ms_text for r in norm.collect()] == [d[1] for d in DATES]
    ts = norm.withColumn("ts", F.to_timestamp("epoch_ms_text"))
    weeks = periods.assign_report_week(ts, "ts")
    assert [(r.week_start, r.week_end) for r in weeks.collect()] == [(d[3], d[4]) for d in DATES]
    iso = periods.assign_report_week(ts, "ts", fmt="yyyy-MM-dd", iso=True).collect()
    assert [r.week_start for r in iso] == ["2024-01-01", "2024-01-01", "2024-01-01", "2024-02-26"]
    sliced = periods.relative_day_slice(ts, "ts", "2024-01-07 08:00:00", 1)
    assert [r.epoch_ms_text for r in sliced.collect()] == ["2024-01-06 10:30:00"]
    today = periods.relative_day_slice(ts, "ts", "2024-01-07 08:00:00", 0)
    assert [r.epoch_ms_text for r in today.collect()] == ["2024-01-07 10:30:00"]


def test_document_scan_pushes_predicate_and_columns(spark, sf001):
    from vistalog.sources.tables import read_articles

    docs = read_articles(
        spark, f"{sf001}/articles.parquet", columns=("gid", "source"), predicate="source IN ('rss', 'wire')"
    )
    plan = _plan(docs)
    assert "ReadSchema: struct<gid:string,source:string>" in plan
    assert "In(source" in plan
    assert {r.source for r in docs.collect()} <= {"rss", "wire"}
    assert "_id" not in docs.columns
