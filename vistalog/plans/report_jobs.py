"""Report jobs over a table folder: the daily report, its metrics and backfills.

Each ``*_job(spark, root)`` reads the tables of ``root`` and returns the
result DataFrame; the ``run_*`` functions are the scheduled entry points that
write report files.  Defaults are the report's usual parameters; every one
can be passed explicitly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vistalog.functions.dates import date_range, days_before
from vistalog.plans import report
from vistalog.plans.log_sql import gated_events
from vistalog.sources.sinks import write_report_tsv
from vistalog.sources.tables import read_channels, read_log_lines, read_log_text

REPORT_DAY = "2025-06-18"
SPAN_START = "2025-06-02"
SPAN_END = "2025-06-29"
SCHEDULED_AS_OF = "2025-06-19 00:30:00"


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_log_lines(spark, root), read_channels(spark, root)


def daily_live_report_job(spark: SparkSession, root: str, report_date: str = REPORT_DAY) -> DataFrame:
    """The daily live report of one day."""
    lines, channels = _inputs(spark, root)
    return report.daily_live_report(lines, channels, report_date)


def daily_live_report_extended_job(spark: SparkSession, root: str, report_date: str = REPORT_DAY) -> DataFrame:
    """The daily report with the switched-off metrics appended."""
    lines, channels = _inputs(spark, root)
    return report.daily_live_report_extended(lines, channels, report_date)


def _subset(spark, root, names, report_date, with_total=False):
    lines, channels = _inputs(spark, root)
    metrics = report.metrics_named(*names)
    return report.single_day_metrics(lines, channels, report_date, metrics, with_total=with_total)


def live_numbers_breakdown_job(spark: SparkSession, root: str, report_date: str = REPORT_DAY) -> DataFrame:
    """Broadcasts started: by topic tag presence, start type and three flags."""
    return _subset(spark, root, ["live_numbers"], report_date)


def channel_click_pv_uv_job(spark: SparkSession, root: str, report_date: str = REPORT_DAY) -> DataFrame:
    """Clicks and distinct clicking visitors per reported live channel."""
    df = _subset(spark, root, ["app_channel_switch"], report_date)
    return df.filter(F.col("dimension") == "click")


def channel_view_pv_uv_job(spark: SparkSession, root: str, report_date: str = REPORT_DAY) -> DataFrame:
    """Views and distinct viewing visitors per reported live channel."""
    df = _subset(spark, root, ["app_channel_switch"], report_date)
    return df.filter(F.col("dimension") == "view")


def bubble_click_pv_uv_job(spark: SparkSession, root: str, report_date: str = REPORT_DAY) -> DataFrame:
    """Viewer reactions per bubble type and per screen type."""
    return _subset(spark, root, ["bubble_click"], report_date)


SINGLE_ACTIONS = ("live_topic_click", "live_preview_entrance_click", "live_only_host", "live_at")


def single_action_pv_uv_job(spark: SparkSession, root: str, report_date: str = REPORT_DAY) -> DataFrame:
    """Topic clicks, preview entrance clicks, host-only mode and @-mentions."""
    return _subset(spark, root, list(SINGLE_ACTIONS), report_date)


def share_status_pv_uv_job(spark: SparkSession, root: str, report_date: str = REPORT_DAY) -> DataFrame:
    """Successful ('1') and failed ('0') shares with distinct sharers."""
    return _subset(spark, root, ["live_share"], report_date)


def beauty_level_counts_job(spark: SparkSession, root: str, report_date: str = REPORT_DAY) -> DataFrame:
    """Broadcasts per beauty-filter level as written."""
    return _subset(spark, root, ["live_with_beauty"], report_date)


def tab_click_counts_job(spark: SparkSession, root: str, report_date: str = REPORT_DAY) -> DataFrame:
    """Bottom-tab clicks per tab id (switched off in the report)."""
    return _subset(spark, root, ["app_tab_click"], report_date)


def live_room_pv_uv_job(spark: SparkSession, root: str, report_date: str = REPORT_DAY) -> DataFrame:
    """Broadcast-room visits and distinct visitors (switched off in the report)."""
    return _subset(spark, root, ["live_room"], report_date)


def live_duration_by_module_job(spark: SparkSession, root: str, report_date: str = REPORT_DAY) -> DataFrame:
    """Count and total dwell time per entry module (switched off in the report)."""
    df = _subset(spark, root, ["live_duration"], report_date, with_total=True)
    return df.select("report_date", "metric", "dimension", "dim_value", "pv", "total")


def live_report_all_days_job(
    spark: SparkSession, root: str, start: str = SPAN_START, end: str = SPAN_END
) -> DataFrame:
    """The daily report of every day of a date range, from one scan."""
    lines, channels = _inputs(spark, root)
    return report.live_report_all_days(lines, channels, date_range(start, end))


def channel_daily_pv_uv_job(
    spark: SparkSession, root: str, start: str = SPAN_START, end: str = SPAN_END
) -> DataFrame:
    """Clicks and views with distinct visitors per reported live channel, every day of a range."""
    lines, channels = _inputs(spark, root)
    metrics = report.metrics_named("app_channel_switch")
    rows = report.metric_rows_for_days(lines, channels, date_range(start, end), metrics)
    return rows.select(*report.REPORT_COLUMNS)


def scheduled_daily_report_job(spark: SparkSession, root: str, as_of: str = SCHEDULED_AS_OF) -> DataFrame:
    """The daily report of the day before ``as_of``."""
    return daily_live_report_job(spark, root, days_before(as_of, 1))


def report_day_over_day(all_days: DataFrame, first_day: str) -> DataFrame:
    """Each report row from the day after ``first_day`` next to the previous day's row.

    Rows match on ``(metric, dimension, dim_value)`` with NULL matching NULL (a
    window partition keeps NULL keys together); the frame holds exactly the
    row one calendar day earlier, so a gap gives NULL ``prev_pv``/``prev_uv``.
    One window over the report rows replaces a self-join, so the logs are
    scanned once.
    """
    day_number = F.datediff(F.to_date("report_date"), F.to_date(F.lit(first_day)))
    w = (
        Window.partitionBy("metric", "dimension", "dim_value")
        .orderBy(F.col("_n"))
        .rangeBetween(-1, -1)
    )
    with_prev = all_days.withColumn("_n", day_number).select(
        "*",
        F.max("pv").over(w).alias("prev_pv"),
        F.max("uv").over(w).alias("prev_uv"),
    )
    return with_prev.filter(F.col("_n") > 0).select(
        "report_date",
        "metric",
        "dimension",
        "dim_value",
        "pv",
        "prev_pv",
        (F.col("pv") - F.col("prev_pv")).alias("pv_change"),
        "uv",
        "prev_uv",
    )


def report_day_over_day_job(
    spark: SparkSession, root: str, start: str = SPAN_START, end: str = SPAN_END
) -> DataFrame:
    """Day-over-day change of every report row of a date range."""
    return report_day_over_day(live_report_all_days_job(spark, root, start, end), start)


# ---------------------------------------------------------------- entry points


def run_daily_report(
    spark: SparkSession,
    log_paths: str | Sequence[str],
    channels_path: str,
    out_dir: str,
    report_date: str,
    extended: bool = False,
) -> None:
    """Read raw log text, build one day's report and write it as one TSV file."""
    lines = read_log_text(spark, log_paths)
    channels = spark.read.parquet(channels_path)
    metrics = report.REPORT_METRICS + (report.EXTRA_METRICS if extended else ())
    rows = report.metric_rows_for_day(lines, channels, report_date, metrics)
    if not extended:
        rows = rows.drop("total")
    write_report_tsv(rows, out_dir)


def run_scheduled_daily_report(
    spark: SparkSession, log_paths: str | Sequence[str], channels_path: str, out_root: str, as_of: str
) -> str:
    """Write the report of the day before ``as_of`` to ``out_root/report_date=D``.

    Rerunning for the same ``as_of`` replaces that day's report only.
    """
    day = days_before(as_of, 1)
    out_dir = f"{out_root.rstrip('/')}/report_date={day}"
    run_daily_report(spark, log_paths, channels_path, out_dir, day)
    return out_dir


def _written_days(spark: SparkSession, out_root: str) -> set[str]:
    """Days that already have a report folder under ``out_root``."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(out_root)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return set()
    days = set()
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("report_date="):
            success = jvm.org.apache.hadoop.fs.Path(status.getPath(), "_DONE")
            if fs.exists(success):
                days.add(name.split("=", 1)[1])
    return days


def run_report_backfill(
    spark: SparkSession,
    lines: DataFrame,
    channels: DataFrame,
    out_root: str,
    start: str,
    end: str,
    redo: Sequence[str] = (),
) -> list[str]:
    """Write one report folder per day of ``start .. end``; returns the days written.

    Days already finished by an earlier (possibly stopped) run are skipped
    unless listed in ``redo``; the remaining days are computed in one scan and
    written with dynamic partition overwrite, so other days' folders stay as
    they are.  A day counts as finished once its ``_DONE`` marker exists.
    """
    done = _written_days(spark, out_root) - set(redo)
    todo = [d for d in date_range(start, end) if d not in done]
    if not todo:
        return []
    rows = report.metric_rows_for_days(lines, channels, todo).drop("total")
    write_report_tsv(rows, out_root, by_day=True)
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    for day in todo:
        marker = jvm.org.apache.hadoop.fs.Path(f"{out_root.rstrip('/')}/report_date={day}/_DONE")
        marker.getFileSystem(conf).create(marker, True).close()
    return todo


# --------------------------------------------------------------- DuckDB SQL

_REPORT_KEYS = (
    "mid", "topic_tag", "type", "with_gps", "with_cover", "anti_shake", "bubble_type",
    "screen_type", "status", "beauty", "pid", "init_module", "duration",
)


def _days_cte(days: Sequence[str]) -> str:
    return "days AS (SELECT unnest([" + ", ".join(f"'{d}'" for d in days) + "]) AS report_date)"


def _fixed_sql(metric, dimension, bucket, buckets, action, with_uv, cond="TRUE"):
    values = ", ".join("(NULL::VARCHAR)" if b is None else f"('{b}')" for b in buckets)
    dim = "NULL::VARCHAR" if dimension is None else f"'{dimension}'"
    uv = "count(DISTINCT e.mid)" if with_uv else "NULL::BIGINT"
    return (
        f"SELECT d.report_date, '{metric}' AS metric, {dim} AS dimension, b.v AS dim_value, "
        f"count(e.event_date) AS pv, {uv} AS uv, NULL::BIGINT AS total "
        f"FROM days d CROSS JOIN (VALUES {values}) b(v) LEFT JOIN ev e "
        f"ON e.event_date = d.report_date AND e.action = '{action}' AND ({cond}) "
        f"AND ({bucket}) IS NOT DISTINCT FROM b.v GROUP BY d.report_date, b.v"
    )


def _grouped_sql(metric, dimension, value, action, with_uv, cond="TRUE", total="NULL::BIGINT"):
    dim = "NULL::VARCHAR" if dimension is None else f"'{dimension}'"
    uv = "count(DISTINCT mid)" if with_uv else "NULL::BIGINT"
    return (
        f"SELECT event_date AS report_date, '{metric}' AS metric, {dim} AS dimension, "
        f"{value} AS dim_value, count(*) AS pv, {uv} AS uv, {total} AS total FROM ev "
        f"WHERE action = '{action}' AND ({cond}) GROUP BY event_date, {value}"
    )


_CHANNEL_COND = "channel IN (SELECT channel_id FROM app_channels WHERE reported) AND mid <> ''"

_SECTIONS = {
    "live_numbers": [
        _fixed_sql("live_numbers", "topic_tag", "CASE WHEN e.topic_tag <> '' THEN '1' ELSE '0' END",
                   ["1", "0"], "live_numbers", False),
        _grouped_sql("live_numbers", "type", "type", "live_numbers", False),
        _fixed_sql("live_numbers", "with_gps", "e.with_gps", ["1", "0"], "live_numbers", False),
        _fixed_sql("live_numbers", "with_cover", "e.with_cover", ["1", "0"], "live_numbers", False),
        _fixed_sql("live_numbers", "anti_shake", "e.anti_shake", ["1", "0"], "live_numbers", False),
    ],
    "channel_click": [
        _grouped_sql("app_channel_switch", "click", "channel", "click", True, _CHANNEL_COND),
    ],
    "bubble_click": [
        _grouped_sql("bubble_click", "bubble_type", "bubble_type", "bubble_click", True, "bubble_type <> ''"),
        _grouped_sql("bubble_click", "screen_type", "screen_type", "bubble_click", True, "screen_type <> ''"),
    ],
    "single": [
        _fixed_sql(a, None, "NULL::VARCHAR", [None], a, True)
        for a in ("live_topic_click", "live_preview_entrance_click", "live_only_host", "live_at")
    ],
    "live_share": [
        _fixed_sql("live_share", None, "e.status", ["1", "0"], "live_share", True),
    ],
    "beauty": [
        _grouped_sql("live_with_beauty", None, "beauty", "live_with_beauty", False, "beauty <> ''"),
    ],
    "tab": [_grouped_sql("app_tab_click", None, "pid", "app_tab_click", False)],
    "room": [_fixed_sql("live_room", None, "NULL::VARCHAR", [None], "live_room", True)],
    "duration": [
        _grouped_sql(
            "live_duration", None, "init_module", "live_duration", False,
            total="sum(CASE WHEN regexp_full_match(duration, '-?[0-9]+') THEN TRY_CAST(duration AS BIGINT) END)",
        )
    ],
    "channel_view": [
        _grouped_sql("app_channel_switch", "view", "channel", "view", True, _CHANNEL_COND),
    ],
}

_BASE = ["live_numbers", "channel_click", "bubble_click", "single", "live_share", "beauty"]
_EXTRA = ["tab", "room", "duration", "channel_view"]


def report_sql(days: Sequence[str], sections: Sequence[str], columns: Sequence[str]) -> str:
    """DuckDB SQL for the chosen report sections over ``days``."""
    parts = [p for s in sections for p in _SECTIONS[s]]
    body = "\nUNION ALL\n".join(parts)
    return (
        gated_events(days, _REPORT_KEYS, with_channel=True)
        + ",\n"
        + _days_cte(days)
        + ",\nrep AS (\n"
        + body
        + "\n)\nSELECT "
        + ", ".join(columns)
        + " FROM rep"
    )


_COLS = ["report_date", "metric", "dimension", "dim_value", "pv", "uv"]
_DAY = [REPORT_DAY]
_SPAN = date_range(SPAN_START, SPAN_END)

DAILY_LIVE_REPORT_SQL = report_sql(_DAY, _BASE, _COLS)
DAILY_LIVE_REPORT_EXTENDED_SQL = report_sql(_DAY, _BASE + _EXTRA, _COLS + ["total"])
LIVE_NUMBERS_BREAKDOWN_SQL = report_sql(_DAY, ["live_numbers"], _COLS)
CHANNEL_CLICK_PV_UV_SQL = report_sql(_DAY, ["channel_click"], _COLS)
CHANNEL_VIEW_PV_UV_SQL = report_sql(_DAY, ["channel_view"], _COLS)
BUBBLE_CLICK_PV_UV_SQL = report_sql(_DAY, ["bubble_click"], _COLS)
SINGLE_ACTION_PV_UV_SQL = report_sql(_DAY, ["single"], _COLS)
SHARE_STATUS_PV_UV_SQL = report_sql(_DAY, ["live_share"], _COLS)
BEAUTY_LEVEL_COUNTS_SQL = report_sql(_DAY, ["beauty"], _COLS)
TAB_CLICK_COUNTS_SQL = report_sql(_DAY, ["tab"], _COLS)
LIVE_ROOM_PV_UV_SQL = report_sql(_DAY, ["room"], _COLS)
LIVE_DURATION_BY_MODULE_SQL = report_sql(
    _DAY, ["duration"], ["report_date", "metric", "dimension", "dim_value", "pv", "total"]
)
LIVE_REPORT_ALL_DAYS_SQL = report_sql(_SPAN, _BASE, _COLS)
SCHEDULED_DAILY_REPORT_SQL = DAILY_LIVE_REPORT_SQL
CHANNEL_DAILY_PV_UV_SQL = report_sql(_SPAN, ["channel_click", "channel_view"], _COLS)

REPORT_DAY_OVER_DAY_SQL = (
    report_sql(_SPAN, _BASE, _COLS).replace(
        "\nSELECT report_date, metric, dimension, dim_value, pv, uv FROM rep", ""
    )
    + """
SELECT r.report_date, r.metric, r.dimension, r.dim_value, r.pv, p.pv AS prev_pv,
       r.pv - p.pv AS pv_change, r.uv, p.uv AS prev_uv
FROM rep r LEFT JOIN rep p
  ON CAST(p.report_date AS DATE) + 1 = CAST(r.report_date AS DATE)
 AND p.metric IS NOT DISTINCT FROM r.metric
 AND p.dimension IS NOT DISTINCT FROM r.dimension
 AND p.dim_value IS NOT DISTINCT FROM r.dim_value
WHERE r.report_date > '"""
    + SPAN_START
    + "'"
)
