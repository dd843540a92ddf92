"""Nightly restatement of the daily live report for the server days that new arrivals touch."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistalog.functions.dates import date_range
from vistalog.operators.gate import gate_each_day
from vistalog.plans import report
from vistalog.plans.log_sql import gated_events
from vistalog.plans.report_jobs import LIVE_REPORT_ALL_DAYS_SQL, SPAN_END, SPAN_START
from vistalog.sources.sinks import write_report_tsv
from vistalog.sources.tables import read_channels, read_log_lines

ARRIVAL_DAY = "2025-06-19"


def _day_micros(day: str) -> tuple[int, int]:
    """First microsecond of a UTC day and of the next one."""
    start = datetime.fromisoformat(day).replace(tzinfo=timezone.utc)
    return tuple(int(t.timestamp()) * 1_000_000 for t in (start, start + timedelta(days=1)))


def restated_reports(lines: DataFrame, channels: DataFrame, arrival_day: str, first_day: str, last_day: str) -> DataFrame:
    """Report rows of each server day for which a line first arrived on ``arrival_day``.

    Lines delivered again count once, from their first arrival.  What arrived
    after ``arrival_day`` does not exist yet, so a run can be repeated later.
    """
    start, end = _day_micros(arrival_day)
    arrived = F.unix_micros("arrived_at")
    known = (
        gate_each_day(lines.filter(arrived < end), date_range(first_day, last_day))
        .groupBy("event_date", "value")
        .agg(F.min(arrived).alias("arrived"))
    )
    touched = sorted(r.event_date for r in known.filter(F.col("arrived") >= start).select("event_date").distinct().collect())
    rows = report.metric_rows_for_days(known.select("value"), channels, touched or [arrival_day])
    return rows if touched else rows.limit(0)


def run_nightly_refresh(
    lines: DataFrame, channels: DataFrame, out_root: str, arrival_day: str, first_day: str, last_day: str
) -> None:
    """Replace the report files of the touched days; other days keep theirs.

    A run that was stopped can be started again and ends with the same files.
    """
    rows = restated_reports(lines, channels, arrival_day, first_day, last_day).drop("total")
    write_report_tsv(rows, out_root, by_day=True)


def nightly_report_refresh_job(spark: SparkSession, root: str, arrival_day: str = ARRIVAL_DAY) -> DataFrame:
    """The report rows that the nightly run of ``arrival_day`` restates."""
    rows = restated_reports(read_log_lines(spark, root), read_channels(spark, root), arrival_day, SPAN_START, SPAN_END)
    return rows.select(*report.REPORT_COLUMNS)


_START, _END = _day_micros(ARRIVAL_DAY)
_KNOWN = f"""FROM (
  SELECT value, min(log_file) AS log_file, min(arrived_at) AS arrived_at FROM app_log_lines
  GROUP BY value HAVING epoch_us(min(arrived_at)) < {_END}
)"""
_TOUCHED = f"{gated_events(date_range(SPAN_START, SPAN_END), ('mid',))} SELECT event_date FROM ev WHERE epoch_us(arrived_at) >= {_START}"

NIGHTLY_REPORT_REFRESH_SQL = f"""SELECT * FROM ({LIVE_REPORT_ALL_DAYS_SQL.replace('FROM app_log_lines', _KNOWN)})
WHERE report_date IN ({_TOUCHED.replace('FROM app_log_lines', _KNOWN)})"""
