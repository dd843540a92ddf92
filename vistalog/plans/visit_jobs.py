"""Visitor jobs over a table folder, with DuckDB SQL that restates their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vistalog.functions.dates import date_range
from vistalog.operators import activity, visits
from vistalog.plans.log_sql import gated_events, strict_time_sql
from vistalog.plans.report_jobs import SPAN_END, SPAN_START
from vistalog.sources.tables import read_log_lines

SPAN = date_range(SPAN_START, SPAN_END)


def _events(spark: SparkSession, root: str, *keys: str) -> DataFrame:
    return activity.gated_activity(read_log_lines(spark, root), SPAN, keys)


def visitor_sessions_job(spark: SparkSession, root: str) -> DataFrame:
    """Each visitor's sessions with their length and articles read."""
    return visits.visitor_sessions(_events(spark, root, "mid", "gid"))


def visitor_retention_job(spark: SparkSession, root: str) -> DataFrame:
    """Share of visitors who come back, by days since their first visit."""
    return visits.visitor_retention(_events(spark, root, "mid"), SPAN_END)


def broadcast_engagement_job(spark: SparkSession, root: str) -> DataFrame:
    """Visits, reactions, mentions and shares per broadcast and day."""
    return visits.broadcast_engagement(_events(spark, root, "mid", "gid", "status"))


def topic_popularity_daily_job(spark: SparkSession, root: str) -> DataFrame:
    """Broadcasts started and topic clicks per topic tag and day."""
    return visits.topic_popularity(_events(spark, root, "mid", "topic_tag"))


_TIMED = f"""timed AS (
  SELECT * FROM (SELECT *, toks[1] AS st, {strict_time_sql('toks[1]')} AS t FROM ev WHERE mid <> '') WHERE t IS NOT NULL
)"""

VISITOR_SESSIONS_SQL = f"""{gated_events(SPAN, ("mid", "gid"))},
{_TIMED},
opened AS (
  SELECT *, CASE WHEN t <= lag(t) OVER (PARTITION BY mid ORDER BY t) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS opens FROM timed
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY mid ORDER BY t RANGE UNBOUNDED PRECEDING) AS k FROM opened)
SELECT mid, min(st) AS session_start, max(st) AS session_end, count(*) AS events,
       count(DISTINCT gid) FILTER (WHERE action IN ('view', 'click') AND gid NOT IN ('', 'null')) AS articles
FROM numbered GROUP BY mid, k"""

VISITOR_RETENTION_SQL = f"""{gated_events(SPAN, ("mid",))},
days AS (SELECT DISTINCT mid, CAST(event_date AS DATE) AS d FROM ev WHERE mid <> ''),
firsts AS (SELECT mid, min(d) AS c FROM days GROUP BY mid),
grid AS (
  SELECT c, count(*) AS size, unnest(range(0, date_diff('day', c, DATE '{SPAN_END}') + 1)) AS n FROM firsts GROUP BY c
)
SELECT strftime(c, '%Y-%m-%d') AS cohort_date, CAST(n AS INTEGER) AS day_number, size AS cohort_size,
       count(days.mid) AS visitors, count(days.mid) / size AS retention
FROM grid JOIN firsts USING (c) LEFT JOIN days ON days.mid = firsts.mid AND days.d = c + CAST(n AS INTEGER)
GROUP BY c, n, size"""

BROADCAST_ENGAGEMENT_SQL = f"""{gated_events(SPAN, ("mid", "gid", "status"))},
{_TIMED},
entries AS (SELECT * FROM timed WHERE action = 'live_room' AND gid NOT IN ('', 'null')),
acts AS (
  SELECT row_number() OVER () AS id, event_date, mid, st, action FROM timed
  WHERE mid <> '{visits.SHARED_VISITOR}' AND (action IN ('bubble_click', 'live_at') OR action = 'live_share' AND status = '1')
),
owned AS (
  SELECT a.id, a.event_date, a.action, max({{'st': e.st, 'gid': e.gid}}).gid AS gid
  FROM acts a JOIN entries e ON e.mid = a.mid AND e.event_date = a.event_date AND e.st <= a.st
  GROUP BY a.id, a.event_date, a.action
),
rooms AS (SELECT event_date, gid, count(*) AS visits, count(DISTINCT mid) AS visitors FROM entries GROUP BY event_date, gid)
SELECT event_date, gid, visits, visitors, count(*) FILTER (WHERE action = 'bubble_click') AS reactions,
       count(*) FILTER (WHERE action = 'live_at') AS mentions, count(*) FILTER (WHERE action = 'live_share') AS shares
FROM rooms LEFT JOIN owned USING (event_date, gid) GROUP BY event_date, gid, visits, visitors"""

TOPIC_POPULARITY_DAILY_SQL = f"""{gated_events(SPAN, ("mid", "topic_tag"))},
tags AS (
  SELECT event_date, action, mid, unnest(list_distinct(string_split(topic_tag, ';'))) AS tag FROM ev
  WHERE action IN ('live_numbers', 'live_topic_click')
)
SELECT event_date, tag, count(*) FILTER (WHERE action = 'live_numbers') AS broadcasts,
       count(*) FILTER (WHERE action = 'live_topic_click') AS clicks,
       count(DISTINCT mid) FILTER (WHERE action = 'live_topic_click') AS clickers
FROM tags WHERE tag <> '' GROUP BY event_date, tag"""
