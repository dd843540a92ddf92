"""Multi-day activity metrics over gated lines.

Every line is gated for its own server day (see
:func:`vistalog.operators.gate.gate_each_day`), then read once into
``event_date, server_time, action (last), mid (first), ...``.  An absent or
empty ``mid`` stays ``''`` and counts as one visitor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistalog.functions.channel import channel_sql
from vistalog.functions.dates import report_week_start_date
from vistalog.functions.kv import first_value, last_value, server_time
from vistalog.operators.gate import DEFAULT_CLIENT_IDS, DEFAULT_LOG_TYPE, gate_each_day

DIGITS = "^[0-9]+\\z"

def gated_activity(
    lines: DataFrame,
    dates: Sequence[str],
    keys: Sequence[str] = ("mid",),
    log_type: str = DEFAULT_LOG_TYPE,
    client_ids: Sequence[str] = DEFAULT_CLIENT_IDS,
    with_channel: bool = False,
) -> DataFrame:
    """Gated lines of ``dates`` as ``event_date, server_time, action, <keys>``."""
    line = F.col("value")
    cols = [
        "event_date",
        server_time(line).alias("server_time"),
        last_value(line, "action").alias("action"),
    ]
    cols += [first_value(line, k).alias(k) for k in keys]
    gated = gate_each_day(lines, dates, log_type, client_ids)
    if not with_channel:
        return gated.select(*cols)
    with_position = gated.select(*cols, first_value(line, "channel_position").alias("_position"))
    return with_position.withColumn("channel", F.expr(channel_sql("_position"))).drop("_position")


def action_daily_pv_uv(events: DataFrame) -> DataFrame:
    """Lines and exact distinct visitors per (day, action)."""
    return events.groupBy("event_date", "action").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("mid").alias("uv")
    )


def approx_daily_uv(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and HyperLogLog++ distinct-visitor estimates per (day, action).

    The sketch has a fixed size per group whatever the number of visitors,
    and repeated lines cannot raise it.
    """
    return events.groupBy("event_date", "action").agg(
        F.count(F.lit(1)).alias("pv"),
        F.approx_count_distinct("mid", rsd).alias("uv_estimate"),
    )


def hourly_action_counts(events: DataFrame) -> DataFrame:
    """Lines per (day, server hour text, action)."""
    return events.groupBy(
        "event_date", F.substring("server_time", 12, 2).alias("hour"), "action"
    ).agg(F.count(F.lit(1)).alias("pv"))


def visitor_daily_activity(events: DataFrame) -> DataFrame:
    """Per (day, visitor): lines, distinct actions, first and last server time text."""
    return events.groupBy("event_date", "mid").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("action").alias("actions"),
        F.min("server_time").alias("first_time"),
        F.max("server_time").alias("last_time"),
    )


def weekly_live_report(events: DataFrame, iso: bool = False) -> DataFrame:
    """Lines and exact distinct visitors per (report week start, action)."""
    week = report_week_start_date(F.to_date("event_date"), iso)
    return events.groupBy(week.alias("week_start"), "action").agg(
        F.count(F.lit(1)).alias("pv"), F.count_distinct("mid").alias("uv")
    )


def _visitor_lines(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date", "mid").agg(F.count(F.lit(1)).alias("lines"))


def hot_visitor_share(events: DataFrame, threshold: float = 0.01, days: int | None = None) -> DataFrame:
    """Visitors producing at least ``threshold`` of a day's gated lines, exactly.

    Day totals are summed from the per-visitor counts (one scan), and the
    per-day totals -- one row per day, at most ``days`` rows -- are broadcast.
    """
    per_visitor = _visitor_lines(events)
    totals = per_visitor.groupBy("event_date").agg(F.sum("lines").alias("_total"))
    if days is not None:
        totals = F.broadcast(totals)
    pct = round(threshold * 100, 9)
    return (
        per_visitor.join(totals, "event_date")
        .filter(F.col("lines") * F.lit(100) >= F.col("_total") * F.lit(pct))
        .select(
            "event_date",
            "mid",
            F.col("lines").cast("long").alias("lines"),
            (F.col("lines") / F.col("_total")).cast("double").alias("share"),
        )
    )


def heavy_hitter_visitors(events: DataFrame, threshold: float = 0.01, error: float = 0.0005) -> DataFrame:
    """Approximate per-day heavy hitters from frequent-item sketches.

    Each task keeps one sketch of fixed size per day, whatever the number of
    visitors, and the sketches are merged.  A count is never too low and at
    most ``error`` times the day's lines too high.  Every visitor at or above
    ``threshold`` of the day is found, and none below ``threshold - 2 * error``.
    """
    most = int(1 / (threshold - 2 * error)) + 1
    tracked = int(4 / error)
    days = events.groupBy("event_date").agg(
        F.count(F.lit(1)).alias("_total"), F.expr(f"approx_top_k(mid, {most}, {tracked})").alias("top")
    )
    return (
        days.select("event_date", "_total", F.explode("top").alias("t"))
        .filter(F.col("t.count") >= F.col("_total") * F.lit(threshold - error))
        .select("event_date", F.col("t.item").alias("mid"), F.col("t.count").alias("est_lines"))
    )


def live_duration_stats(events: DataFrame) -> DataFrame:
    """Daily dwell-time statistics per entry module over digit-only durations.

    ``total`` is NULL when the sum does not fit 64 bits; the mean is still given.
    """
    d = F.when(F.col("duration").rlike(DIGITS), F.col("duration").try_cast("long"))
    return (
        events.filter(F.col("action") == F.lit("live_duration"))
        .select("event_date", "init_module", d.alias("d"))
        .filter(F.col("d").isNotNull())
        .groupBy("event_date", "init_module")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("d").cast("decimal(20,0)")).alias("total"),
            F.min("d").alias("min_duration"),
            F.max("d").alias("max_duration"),
        )
        .withColumn("mean_duration", F.col("total").cast("double") / F.col("lines"))
        .withColumn("total", F.col("total").try_cast("long"))
    )


def approx_duration_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of digit-only durations per module."""
    d = F.when(F.col("duration").rlike(DIGITS), F.col("duration").try_cast("long"))
    q = F.percentile_approx("d", [0.5, 0.9], accuracy)
    return (
        events.filter(F.col("action") == F.lit("live_duration"))
        .select("init_module", d.alias("d"))
        .filter(F.col("d").isNotNull())
        .groupBy("init_module")
        .agg(F.count(F.lit(1)).alias("lines"), q.alias("q"))
        .select(
            "init_module",
            "lines",
            F.get("q", 0).cast("long").alias("p50"),
            F.get("q", 1).cast("long").alias("p90"),
        )
    )


def share_success_rate_daily(events: DataFrame) -> DataFrame:
    """Daily share attempts by logged status and the success rate."""
    s = F.col("status")
    return (
        events.filter(F.col("action") == F.lit("live_share"))
        .groupBy("event_date")
        .agg(
            F.count_if(s.isin("1", "0")).alias("shares"),
            F.count_if(s == F.lit("1")).alias("ok"),
            F.count_if(s == F.lit("0")).alias("failed"),
            F.count(F.lit(1)).alias("_all"),
        )
        .select(
            "event_date",
            "shares",
            "ok",
            "failed",
            (F.col("_all") - F.col("shares")).alias("other"),
            F.when(F.col("shares") > 0, F.col("ok") / F.col("shares")).cast("double").alias("rate"),
        )
    )


def approx_channel_uv_weekly(events: DataFrame, reported: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Weekly clicks and estimated distinct clickers per reported channel."""
    week = report_week_start_date(F.to_date("event_date"))
    kept = events.filter((F.col("action") == F.lit("click")) & (F.col("mid") != F.lit(""))).join(
        reported, F.col("channel") == F.col("reported_channel"), "left_semi"
    )
    return kept.groupBy(week.alias("week_start"), "channel").agg(
        F.count(F.lit(1)).alias("pv"), F.approx_count_distinct("mid", rsd).alias("uv_estimate")
    )


def approx_distinct_gids_per_channel(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Lines and estimated distinct articles per channel for view and click lines."""
    gid = F.when(~F.col("gid").isin("", "null"), F.col("gid"))
    return (
        events.filter(F.col("action").isin("view", "click") & F.col("channel").isNotNull() & (F.col("channel") != ""))
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("lines"), F.approx_count_distinct(gid, rsd).alias("gids_estimate"))
    )
