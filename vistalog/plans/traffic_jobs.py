"""Traffic and funnel jobs over a table folder, with DuckDB SQL that restates their results."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from vistalog.functions.dates import date_range
from vistalog.functions.kv import last_value
from vistalog.operators import activity, traffic, visits
from vistalog.plans.log_sql import gated_events, strict_time_sql
from vistalog.plans.report_jobs import SPAN_END, SPAN_START
from vistalog.sources.tables import read_log_lines

SPAN = date_range(SPAN_START, SPAN_END)


def _events(spark: SparkSession, root: str, *keys: str) -> DataFrame:
    return activity.gated_activity(read_log_lines(spark, root), SPAN, keys)


def live_viewer_funnel_job(spark: SparkSession, root: str) -> DataFrame:
    """How many viewers go on from a preview to a room, a reaction and a share, per day."""
    return visits.live_viewer_funnel(_events(spark, root, "mid", "status"))


def unusual_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Hours in which an action's traffic is far from normal for that weekday and hour."""
    return traffic.unusual_hours(activity.hourly_action_counts(_events(spark, root)), SPAN)


def peak_live_viewers_job(spark: SparkSession, root: str) -> DataFrame:
    """Most viewers in broadcast rooms at one moment of each day; a line that repeats is one stay."""
    stays = read_log_lines(spark, root).select("value").filter(last_value("value", "action") == "live_duration").distinct()
    return traffic.peak_live_viewers(activity.gated_activity(stays, SPAN, ("duration",)), SPAN)


def visitor_range_counts_job(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Estimated visitors of every range of days.

    Daily sketches are stored in ``table``, by default a new folder beside the
    session's checkpoints; ranges are answered from it without reading logs.
    """
    if table is None:
        shared = spark.sparkContext.getCheckpointDir()
        if not shared:
            raise ValueError("give a table folder, or set a checkpoint folder that all executors share")
        table = f"{shared}/daily-visitors-{uuid.uuid4().hex}"
    traffic.store_daily_visitors(_events(spark, root, "mid"), table)
    return traffic.visitor_range_counts(spark, table, SPAN)


_DAYS = f"SELECT unnest({SPAN}) AS event_date"

LIVE_VIEWER_FUNNEL_SQL = f"""{gated_events(SPAN, ("mid", "status"))},
steps AS (SELECT unnest([1, 2, 3, 4]) AS step, unnest({list(visits.LIVE_STEPS)}) AS action),
seen AS (
  SELECT DISTINCT event_date, mid, step, {strict_time_sql('toks[1]')} AS t FROM ev JOIN steps USING (action)
  WHERE mid NOT IN ('', '{visits.SHARED_VISITOR}') AND (action <> 'live_share' OR status = '1')
    AND ({strict_time_sql('toks[1]')}) IS NOT NULL
),
p1 AS (SELECT event_date, mid, t AS t1, t FROM seen WHERE step = 1),
p2 AS (SELECT DISTINCT p.event_date, p.mid, t1, s.t FROM p1 p JOIN seen s ON s.mid = p.mid AND step = 2 AND s.t > p.t AND s.t <= t1 + INTERVAL 24 HOUR),
p3 AS (SELECT DISTINCT p.event_date, p.mid, t1, s.t FROM p2 p JOIN seen s ON s.mid = p.mid AND step = 3 AND s.t > p.t AND s.t <= t1 + INTERVAL 24 HOUR),
p4 AS (SELECT DISTINCT p.event_date, p.mid, t1, s.t FROM p3 p JOIN seen s ON s.mid = p.mid AND step = 4 AND s.t > p.t AND s.t <= t1 + INTERVAL 24 HOUR),
reached AS (
  SELECT 1 AS step, event_date, mid FROM p1 UNION ALL SELECT 2, event_date, mid FROM p2
  UNION ALL SELECT 3, event_date, mid FROM p3 UNION ALL SELECT 4, event_date, mid FROM p4
)
SELECT d.event_date, CAST(s.step AS INTEGER) AS step, s.action, count(DISTINCT mid) AS visitors
FROM (SELECT DISTINCT event_date FROM p1) d CROSS JOIN steps s LEFT JOIN reached r ON r.event_date = d.event_date AND r.step = s.step
GROUP BY ALL"""

UNUSUAL_HOURS_SQL = f"""{gated_events(SPAN, ("mid",))},
hourly AS (SELECT event_date, substr(toks[1], 12, 2) AS hour, action, count(*) AS pv FROM ev WHERE action IS NOT NULL GROUP BY ALL),
hours AS (SELECT lpad(CAST(unnest(range(24)) AS VARCHAR), 2, '0') AS hour),
grid AS (
  SELECT event_date, hour, action, coalesce(pv, 0) AS pv
  FROM (SELECT DISTINCT action FROM hourly WHERE hour IN (SELECT hour FROM hours)) CROSS JOIN ({_DAYS}) CROSS JOIN hours
  LEFT JOIN hourly USING (event_date, hour, action)
),
usuals AS (SELECT *, median(pv) OVER (PARTITION BY action, hour, isodow(CAST(event_date AS DATE))) AS usual FROM grid),
spreads AS (SELECT *, median(abs(pv - usual)) OVER (PARTITION BY action, hour, isodow(CAST(event_date AS DATE))) AS spread FROM usuals)
SELECT event_date, hour, action, pv, usual, abs(pv - usual) > 5 * greatest(1, spread, sqrt(usual)) AS unusual FROM spreads"""

PEAK_LIVE_VIEWERS_SQL = f"""{gated_events(SPAN, ("duration",))},
stays AS (
  SELECT DISTINCT value, {strict_time_sql('toks[1]')} AS t, TRY_CAST(duration AS BIGINT) AS d FROM ev
  WHERE action = 'live_duration' AND regexp_full_match(duration, '[0-9]+')
),
spans AS (SELECT epoch(t)::BIGINT - d AS a, epoch(t)::BIGINT AS b FROM stays WHERE t IS NOT NULL AND d BETWEEN 1 AND 86400),
midnights AS (SELECT event_date, epoch(CAST(event_date AS TIMESTAMP))::BIGINT AS m FROM ({_DAYS})),
moments AS (SELECT event_date, greatest(a, m) AS s FROM spans JOIN midnights ON a < m + 86400 AND b > m GROUP BY ALL),
counts AS (SELECT event_date, s, count(*) AS n FROM moments JOIN spans ON a <= s AND b > s GROUP BY ALL),
peaks AS (SELECT event_date, max({{'n': n, 's': -s}}) AS p FROM counts GROUP BY event_date)
SELECT event_date, coalesce(p.n, 0) AS peak_viewers, strftime(make_timestamp(-p.s * 1000000), '%Y-%m-%d %H:%M:%S') AS peak_at
FROM midnights LEFT JOIN peaks USING (event_date)"""
