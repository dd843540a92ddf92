"""Log extract, audit and activity jobs over a table folder.

Each ``*_job(spark, root)`` reads the tables of ``root`` and returns the
result; the constants ending in ``_SQL`` restate the same results in DuckDB
SQL over the raw tables (see :mod:`vistalog.plans.log_sql`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vistalog.functions.dates import date_range
from vistalog.operators import activity, audits, extract
from vistalog.operators.gate import gate_daily_events, gate_rejection_audit
from vistalog.operators.parse import parse_log_table
from vistalog.plans.log_sql import (
    PARSED_LINES,
    channel_sql,
    count_sql,
    first_sql,
    gate_sql,
    gated_events,
    last_sql,
    strict_time_sql,
)
from vistalog.plans.report import reported_channels
from vistalog.plans.report_jobs import REPORT_DAY, SPAN_END, SPAN_START
from vistalog.sources.tables import read_channels, read_log_lines, read_table

KV_CONDITIONS = ("action:live_share", "status:1")
CONDITION_SETS = {
    "shares_ok": ["action:live_share", "status:1"],
    "tab_home": ["action:app_tab_click", "pid:home"],
    "gid_empty": ["gid:"],
    "any": ["nocolon"],
}
SLICE_AS_OF = "2025-06-19 08:00:00"
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20250602


def _span() -> list[str]:
    return date_range(SPAN_START, SPAN_END)


# ------------------------------------------------------------- extracts


def gate_daily_events_job(spark: SparkSession, root: str, report_date: str = REPORT_DAY) -> DataFrame:
    """One day's gated lines, unchanged."""
    return gate_daily_events(read_log_lines(spark, root), report_date).select("value")


def gate_rejection_audit_job(spark: SparkSession, root: str, report_date: str = REPORT_DAY) -> DataFrame:
    """Lines per first failing gate check, or passed."""
    return gate_rejection_audit(read_log_lines(spark, root), report_date)


def kv_line_extract_job(spark: SparkSession, root: str, conditions=KV_CONDITIONS) -> DataFrame:
    """Lines meeting every key:value condition."""
    return extract.select_by_kv(read_log_lines(spark, root), list(conditions)).select("value")


def multi_condition_extract_job(spark: SparkSession, root: str, condition_sets=None) -> DataFrame:
    """Several named extracts in one pass."""
    return extract.multi_condition_extract(read_log_lines(spark, root), condition_sets or CONDITION_SETS)


def missing_gid_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """View and click lines without a content id."""
    return extract.audit_missing_key(read_log_lines(spark, root)).select("value")


def view_click_line_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """All view lines and all click lines, no gate."""
    return extract.action_line_counts(read_log_lines(spark, root))


def relative_day_slice_job(spark: SparkSession, root: str, as_of: str = SLICE_AS_OF, n: int = 1) -> DataFrame:
    """Raw rows of the day ``n`` days before ``as_of``."""
    return extract.relative_day_slice(read_log_lines(spark, root), as_of, n).select("value", "log_file", "arrived_at")


def channel_events_job(spark: SparkSession, root: str) -> DataFrame:
    """Lines naming a reported live channel, with the decoded channel."""
    return extract.channel_events(read_log_lines(spark, root), reported_channels(read_channels(spark, root)))


def sample_log_lines_job(
    spark: SparkSession, root: str, fraction: float = SAMPLE_FRACTION, seed: int = SAMPLE_SEED
) -> DataFrame:
    """A repeatable Bernoulli sample of raw rows."""
    lines = read_table(spark, root, "app_log_lines")
    return extract.sample_lines(lines, fraction, seed).select("value", "log_file", "arrived_at")


def assign_report_week_job(spark: SparkSession, root: str) -> DataFrame:
    """Each line with its report week bounds."""
    return extract.assign_report_week(read_log_lines(spark, root))


def parse_log_table_job(spark: SparkSession, root: str) -> DataFrame:
    """The parsed log table (one text column per attribute key)."""
    return parse_log_table(read_log_lines(spark, root))


# ---------------------------------------------------------------- audits


def client_id_mix_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.client_id_mix(read_log_lines(spark, root))


def log_type_daily_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.log_type_daily_counts(read_log_lines(spark, root))


def channel_position_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.channel_position_quality(read_log_lines(spark, root))


def kv_key_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.kv_key_profile(read_log_lines(spark, root))


def repeated_key_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.repeated_key_audit(read_log_lines(spark, root))


def log_line_quarantine_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.log_line_quarantine(read_log_lines(spark, root)).select("value", "log_file", "arrived_at", "reason")


def late_line_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.late_line_audit(read_log_lines(spark, root))


def dedup_log_lines_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.dedup_log_lines(read_log_lines(spark, root))


def retired_channel_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return audits.retired_channel_audit(read_log_lines(spark, root), read_channels(spark, root))


# -------------------------------------------------------------- activity


def _events(spark, root, keys=("mid",), with_channel=False):
    return activity.gated_activity(read_log_lines(spark, root), _span(), keys, with_channel=with_channel)


def action_daily_pv_uv_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.action_daily_pv_uv(_events(spark, root))


def approx_daily_uv_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_daily_uv(_events(spark, root))


def hourly_action_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.hourly_action_counts(_events(spark, root))


def visitor_daily_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.visitor_daily_activity(_events(spark, root))


def weekly_live_report_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.weekly_live_report(_events(spark, root))


def hot_visitor_share_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.hot_visitor_share(_events(spark, root), days=len(_span()))


def heavy_hitter_visitors_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.heavy_hitter_visitors(_events(spark, root))


def live_duration_stats_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.live_duration_stats(_events(spark, root, ("mid", "init_module", "duration")))


def approx_duration_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_duration_quantiles(_events(spark, root, ("mid", "init_module", "duration")))


def share_success_rate_daily_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.share_success_rate_daily(_events(spark, root, ("mid", "status")))


def approx_channel_uv_weekly_job(spark: SparkSession, root: str) -> DataFrame:
    events = _events(spark, root, with_channel=True)
    return activity.approx_channel_uv_weekly(events, reported_channels(read_channels(spark, root)))


def approx_distinct_gids_per_channel_job(spark: SparkSession, root: str) -> DataFrame:
    return activity.approx_distinct_gids_per_channel(_events(spark, root, ("mid", "gid"), with_channel=True))


# --------------------------------------------------------- DuckDB SQL

_D = [REPORT_DAY]
_SPAN = date_range(SPAN_START, SPAN_END)
_W = "WITH " + PARSED_LINES

GATE_DAILY_EVENTS_SQL = f"{_W}\nSELECT value FROM kv WHERE {gate_sql(_D)}"

GATE_REJECTION_AUDIT_SQL = f"""{_W}
SELECT reason, count(*) AS lines FROM (
  SELECT CASE
    WHEN len(toks) < 3 THEN 'few_tokens'
    WHEN lower(toks[3]) <> 'app.api.click' THEN 'log_type'
    WHEN length(toks[1]) < 10 THEN 'short_time'
    WHEN substr(toks[1], 1, 10) <> '{REPORT_DAY}' THEN 'other_day'
    WHEN len(list_filter(kvs, lambda p: p.k = 'client_id' AND p.v NOT IN ('3', '4'))) > 0 THEN 'client_id'
    ELSE 'passed' END AS reason
  FROM kv) GROUP BY reason"""


def _conditions_sql(conditions) -> str:
    parts = []
    for c in conditions:
        if ":" not in c:
            continue
        k, v = c.split(":", 1)
        parts.append(f"coalesce({last_sql(k)} = '{v}', false)")
    return " AND ".join(parts) if parts else "TRUE"


KV_LINE_EXTRACT_SQL = f"{_W}\nSELECT value FROM kv WHERE {_conditions_sql(KV_CONDITIONS)}"

MULTI_CONDITION_EXTRACT_SQL = _W + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS extract, value FROM kv WHERE {_conditions_sql(conds)}"
    for name, conds in CONDITION_SETS.items()
)

MISSING_GID_AUDIT_SQL = (
    f"{_W}\nSELECT value FROM kv WHERE {first_sql('gid')} = '' AND {first_sql('action')} IN ('view', 'click')"
)

VIEW_CLICK_LINE_COUNTS_SQL = f"""{_W}
SELECT a.action, (SELECT count(*) FROM kv WHERE {last_sql('action')} = a.action) AS pv
FROM (VALUES ('view'), ('click')) a(action)"""

RELATIVE_DAY_SLICE_SQL = f"""{_W}
SELECT value, log_file, arrived_at FROM kv
WHERE length(toks[1]) >= 10 AND substr(toks[1], 1, 10) = '2025-06-18'"""

CHANNEL_EVENTS_SQL = f"""{_W}
SELECT * FROM (
  SELECT value, {channel_sql(first_sql('channel_position'))} AS channel, {last_sql('action')} AS action,
         {first_sql('mid')} AS mid, {first_sql('gid')} AS gid FROM kv)
WHERE channel IN (SELECT channel_id FROM app_channels WHERE reported)"""

_PARSE_KEYS = (
    "client_id", "action", "mid", "gid", "channel_position", "topic_tag", "type", "with_gps",
    "with_cover", "anti_shake", "bubble_type", "screen_type", "status", "beauty", "pid",
    "init_module", "duration",
)

PARSE_LOG_TABLE_SQL = (
    f"{_W}\nSELECT value, log_file, arrived_at, toks[1] AS server_time, "
    "CASE WHEN length(toks[1]) >= 10 THEN substr(toks[1], 1, 10) END AS event_date, "
    "CASE WHEN len(toks) >= 3 THEN toks[3] END AS log_type, "
    + ", ".join(
        (f"coalesce({last_sql(k)}, '') AS {k}" if k == "action" else f"{first_sql(k)} AS {k}")
        for k in _PARSE_KEYS
    )
    + " FROM kv"
)

ASSIGN_REPORT_WEEK_SQL = f"""{_W},
t AS (SELECT value, {strict_time_sql('toks[1]')} AS ts FROM kv),
w AS (SELECT value, ts + to_days(CAST(CASE WHEN isodow(ts) = 7 THEN 1 ELSE 1 - isodow(ts) END AS INTEGER)) AS ws FROM t)
SELECT value, strftime(ws, '%Y-%m-%d %H:%M:%S') AS week_start,
       strftime(ws + INTERVAL 6 DAY, '%Y-%m-%d %H:%M:%S') AS week_end FROM w"""

CLIENT_ID_MIX_SQL = f"""{_W}
SELECT substr(toks[1], 1, 10) AS event_date,
       CASE WHEN {count_sql('client_id')} > 0 THEN {first_sql('client_id')} END AS client_id,
       count(*) AS lines, count(*) FILTER (WHERE {count_sql('client_id')} >= 2) AS multi
FROM kv GROUP BY ALL"""

LOG_TYPE_DAILY_COUNTS_SQL = f"""{_W}
SELECT substr(toks[1], 1, 10) AS event_date, toks[3] AS log_type, count(*) AS lines,
       count(*) FILTER (WHERE lower(toks[3]) = 'app.api.click') AS gate_match
FROM kv WHERE len(toks) >= 3 GROUP BY ALL"""

CHANNEL_POSITION_QUALITY_SQL = f"""{_W},
c AS (SELECT substr(toks[1], 1, 10) AS event_date, {last_sql('action')} AS action,
             {first_sql('channel_position')} AS cp FROM kv)
SELECT event_date, action,
  CASE WHEN cp = '' THEN 'absent' WHEN NOT json_valid(cp) THEN 'invalid'
       WHEN json_type(cp) <> 'ARRAY' THEN 'not_array'
       WHEN json_array_length(cp) <> 3 THEN 'wrong_size' ELSE 'ok' END AS class,
  count(*) AS lines
FROM c WHERE action IN ('view', 'click') GROUP BY ALL"""

_BODY_PAIRS = f"""{_W},
r AS (SELECT row_number() OVER () AS rid, value,
             list_filter(toks[4:], lambda t: strpos(t, ':') > 0) AS body FROM lines),
p AS (SELECT rid, value, unnest(generate_series(1, len(body))) AS pos, body FROM r),
q AS (SELECT rid, value, pos, substr(body[pos], 1, strpos(body[pos], ':') - 1) AS k,
             substr(body[pos], strpos(body[pos], ':') + 1) AS v FROM p)"""

KV_KEY_PROFILE_SQL = f"""{_BODY_PAIRS}
SELECT k AS key, count(DISTINCT rid) AS lines, count(*) AS tokens,
       count(*) FILTER (WHERE v = '') AS empty_values, count(DISTINCT v) AS distinct_values
FROM q GROUP BY k"""

REPEATED_KEY_AUDIT_SQL = f"""{_BODY_PAIRS}
SELECT any_value(value) AS value, k AS key, CAST(count(*) AS INTEGER) AS occurrences,
       arg_min(v, pos) AS first_value, arg_max(v, pos) AS last_value
FROM q GROUP BY rid, k HAVING count(*) >= 2 AND count(DISTINCT v) > 1"""

LOG_LINE_QUARANTINE_SQL = f"""{_W}
SELECT value, log_file, arrived_at, reason FROM (
  SELECT value, log_file, arrived_at, CASE
    WHEN len(toks) < 3 THEN 'few_tokens'
    WHEN ({strict_time_sql('toks[1]')}) IS NULL THEN 'bad_time'
    WHEN {count_sql('action')} = 0 THEN 'no_action' END AS reason FROM kv)
WHERE reason IS NOT NULL"""

LATE_LINE_AUDIT_SQL = f"""{_W},
t AS (SELECT substr(toks[1], 1, 10) AS event_date, {strict_time_sql('toks[1]')} AS ts, arrived_at FROM kv)
SELECT event_date, count(*) AS lines,
       count(*) FILTER (WHERE epoch_us(arrived_at) >= epoch_us(date_trunc('day', ts)) + CAST(90000000000 AS BIGINT)) AS late_lines,
       CAST(floor(max(epoch_us(arrived_at) - epoch_us(ts)) / 1000000) AS BIGINT) AS max_delay_seconds
FROM t WHERE ts IS NOT NULL GROUP BY event_date"""

DEDUP_LOG_LINES_SQL = """
WITH m AS (SELECT value, count(*) AS copies, min(arrived_at) AS fa FROM app_log_lines GROUP BY value)
SELECT m.value, m.copies, m.fa AS first_arrived_at, min(l.log_file) AS first_log_file
FROM m JOIN app_log_lines l ON l.value = m.value AND l.arrived_at = m.fa
GROUP BY m.value, m.copies, m.fa"""

RETIRED_CHANNEL_AUDIT_SQL = f"""{_W},
c AS (SELECT {channel_sql(first_sql('channel_position'))} AS channel, {strict_time_sql('toks[1]')} AS ts,
             {first_sql('mid')} AS mid FROM kv),
f AS (SELECT c.channel, c.mid, CASE WHEN a.channel_id IS NULL THEN 'unknown'
             WHEN a.retired_at IS NOT NULL AND epoch_us(a.retired_at) <= epoch_us(c.ts) THEN 'retired' END AS status
      FROM c LEFT JOIN app_channels a ON a.channel_id = c.channel
      WHERE c.ts IS NOT NULL AND c.channel IS NOT NULL AND c.channel <> '')
SELECT channel, status, count(*) AS lines, count(DISTINCT CASE WHEN mid <> '' THEN mid END) AS visitors
FROM f WHERE status IS NOT NULL GROUP BY channel, status"""

_EV = gated_events(_SPAN, ("mid", "init_module", "duration", "status"))

ACTION_DAILY_PV_UV_SQL = f"{_EV}\nSELECT event_date, action, count(*) AS pv, count(DISTINCT mid) AS uv FROM ev GROUP BY ALL"

HOURLY_ACTION_COUNTS_SQL = (
    f"{_EV}\nSELECT event_date, substr(toks[1], 12, 2) AS hour, action, count(*) AS pv FROM ev GROUP BY ALL"
)

VISITOR_DAILY_ACTIVITY_SQL = f"""{_EV}
SELECT event_date, mid, count(*) AS events, count(DISTINCT action) AS actions,
       min(toks[1]) AS first_time, max(toks[1]) AS last_time FROM ev GROUP BY ALL"""

WEEKLY_LIVE_REPORT_SQL = f"""{_EV}
SELECT CAST(CAST(event_date AS DATE) + CAST(CASE WHEN isodow(CAST(event_date AS DATE)) = 7 THEN 1
            ELSE 1 - isodow(CAST(event_date AS DATE)) END AS INTEGER) AS DATE) AS week_start,
       action, count(*) AS pv, count(DISTINCT mid) AS uv FROM ev GROUP BY ALL"""

HOT_VISITOR_SHARE_SQL = f"""{_EV},
c AS (SELECT event_date, mid, count(*) AS lines FROM ev GROUP BY ALL),
t AS (SELECT event_date, sum(lines) AS total FROM c GROUP BY ALL)
SELECT c.event_date, c.mid, c.lines, CAST(c.lines AS DOUBLE) / t.total AS share
FROM c JOIN t USING (event_date) WHERE c.lines * 100 >= t.total"""

LIVE_DURATION_STATS_SQL = f"""{_EV},
d AS (SELECT event_date, init_module, TRY_CAST(duration AS BIGINT) AS d FROM ev
      WHERE action = 'live_duration' AND regexp_full_match(duration, '[0-9]+'))
SELECT event_date, init_module, count(*) AS lines, sum(d) AS total, min(d) AS min_duration,
       max(d) AS max_duration, CAST(sum(d) AS DOUBLE) / count(*) AS mean_duration
FROM d WHERE d IS NOT NULL GROUP BY ALL"""

SHARE_SUCCESS_RATE_DAILY_SQL = f"""{_EV}
SELECT event_date, count(*) FILTER (WHERE status IN ('1', '0')) AS shares,
       count(*) FILTER (WHERE status = '1') AS ok, count(*) FILTER (WHERE status = '0') AS failed,
       count(*) FILTER (WHERE status NOT IN ('1', '0')) AS other,
       CASE WHEN count(*) FILTER (WHERE status IN ('1', '0')) > 0 THEN
         CAST(count(*) FILTER (WHERE status = '1') AS DOUBLE) / count(*) FILTER (WHERE status IN ('1', '0')) END AS rate
FROM ev WHERE action = 'live_share' GROUP BY ALL"""

