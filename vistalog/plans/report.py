"""The daily live report, computed from one scan of the logs.

Every report metric has the same shape: the action it selects (read by the
*last* ``action`` token), an optional extra condition, the value it groups
by, what it measures (lines, distinct visitors, a summed amount) and the
groups that must always be written, even at zero.  The metrics are kept as
data (:data:`REPORT_METRICS`, :data:`EXTRA_METRICS`) and one plan serves
them all:

1. gate the lines and project the needed attributes once;
2. turn each line into at most a handful of ``(metric group, visitor,
   amount)`` rows with ``inline(array_compact(array(when(...), ...)))``;
3. add one weight-0 row per always-present group, so that zero rows appear
   without a join;
4. group once by ``(report_date, section, dim_value)``; ``count_distinct``
   on the visitor is planned as a two-level aggregation that first shuffles
   on ``(group, visitor)`` with map-side pre-aggregation, so a default
   device id that produces a large share of all lines is collapsed in every
   map task before the shuffle and never lands in one task as raw rows.

The channel list is joined as a broadcast only after its size is checked
(:func:`reported_channels`); above the limit it is an ordinary join.

Report rows have the columns ``report_date, metric, dimension, dim_value,
pv, uv`` (and ``total`` for the extended report), with NULL in the slots a
metric does not use.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistalog.functions.channel import channel_sql
from vistalog.functions.kv import first_sql, last_sql, sql_literal
from vistalog.operators.gate import (
    DEFAULT_CLIENT_IDS,
    DEFAULT_LOG_TYPE,
    gate_daily_events,
    gate_each_day,
)

# Attribute keys the report reads by their first occurrence.
REPORT_KEYS = (
    "mid",
    "topic_tag",
    "type",
    "with_gps",
    "with_cover",
    "anti_shake",
    "bubble_type",
    "screen_type",
    "status",
    "beauty",
    "pid",
    "init_module",
    "duration",
)

INTEGER_TEXT = "^-?[0-9]+\\z"


@dataclass(frozen=True)
class Metric:
    """One report metric, with its expressions written as Spark SQL.

    ``value`` gives the ``dim_value`` (None writes NULL); ``condition``
    further restricts the lines; ``visitor`` gives the column whose distinct
    values make ``uv`` (None: no uv); ``amount`` gives the summed ``total``
    (None: no total); ``fixed`` lists the ``dim_value`` groups written even
    when no line falls in them.  Expressions refer to the projected event
    columns (``action``, ``mid``, ``channel``, ``reported_channel`` and the
    keys of :data:`REPORT_KEYS`).
    """

    metric: str
    action: str
    dimension: str | None = None
    value: str | None = None
    condition: str | None = None
    visitor: str | None = None
    amount: str | None = None
    fixed: tuple[str | None, ...] = field(default_factory=tuple)


def _flag_metric(key: str) -> Metric:
    # Lines with exactly '1' or '0'; other values count in neither bucket.
    return Metric(
        metric="live_numbers",
        action="live_numbers",
        dimension=key,
        value=key,
        condition=f"{key} IN ('1', '0')",
        fixed=("1", "0"),
    )


def _single_action(action: str) -> Metric:
    return Metric(metric=action, action=action, visitor="mid", fixed=(None,))


def _channel_metric(action: str) -> Metric:
    # Channel metrics drop lines with an empty visitor id from pv and uv.
    return Metric(
        metric="app_channel_switch",
        action=action,
        dimension=action,
        value="channel",
        condition="reported_channel IS NOT NULL AND mid <> ''",
        visitor="mid",
    )


def _bubble_metric(key: str) -> Metric:
    return Metric(
        metric="bubble_click",
        action="bubble_click",
        dimension=key,
        value=key,
        condition=f"{key} <> ''",
        visitor="mid",
    )


# Base-10 integers that fit 64 bits add to the total; other text adds nothing.
_DURATION_AMOUNT = f"CASE WHEN duration RLIKE r'{INTEGER_TEXT}' THEN try_cast(duration AS BIGINT) END"

# The report's metrics, in the order they are written.
REPORT_METRICS: tuple[Metric, ...] = (
    Metric(
        metric="live_numbers",
        action="live_numbers",
        dimension="topic_tag",
        value="CASE WHEN topic_tag <> '' THEN '1' ELSE '0' END",
        fixed=("1", "0"),
    ),
    Metric(metric="live_numbers", action="live_numbers", dimension="type", value="type"),
    _flag_metric("with_gps"),
    _flag_metric("with_cover"),
    _flag_metric("anti_shake"),
    _channel_metric("click"),
    _bubble_metric("bubble_type"),
    _bubble_metric("screen_type"),
    _single_action("live_topic_click"),
    _single_action("live_preview_entrance_click"),
    _single_action("live_only_host"),
    Metric(
        metric="live_share",
        action="live_share",
        value="status",
        condition="status IN ('1', '0')",
        visitor="mid",
        fixed=("1", "0"),
    ),
    _single_action("live_at"),
    Metric(metric="live_with_beauty", action="live_with_beauty", value="beauty", condition="beauty <> ''"),
)

# Metrics the report defines but leaves switched off unless asked for.
EXTRA_METRICS: tuple[Metric, ...] = (
    Metric(metric="app_tab_click", action="app_tab_click", value="pid"),
    _single_action("live_room"),
    Metric(metric="live_duration", action="live_duration", value="init_module", amount=_DURATION_AMOUNT),
    _channel_metric("view"),
)

REPORT_COLUMNS = ["report_date", "metric", "dimension", "dim_value", "pv", "uv"]
EXTENDED_COLUMNS = REPORT_COLUMNS + ["total"]


def reported_channels(channels: DataFrame) -> DataFrame:
    """Distinct reported channel ids as ``reported_channel``.

    Adaptive execution broadcasts them when it finds them small.
    """
    return (
        channels.filter("reported = true AND channel_id IS NOT NULL")
        .select(F.col("channel_id").alias("reported_channel"))
        .distinct()
    )


def project_events(gated: DataFrame, channels: DataFrame | None, keys: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """Project a gated line to the attributes the report reads.

    ``action`` is read by its last token and every other key by its first.
    With a channel list, ``channel`` is decoded only for view and click lines
    and ``reported_channel`` is non-NULL when it is a reported channel.
    """
    # One scan per key: the metrics' action filter is evaluated first, so
    # the other keys are read only from lines of the report's actions.
    cols = ["report_date", f"{last_sql('action')} AS action"] + [f"{first_sql(k)} AS {k}" for k in keys]
    if channels is None:
        return gated.selectExpr(*cols, "CAST(NULL AS STRING) AS channel", "CAST(NULL AS STRING) AS reported_channel")
    position = first_sql("channel_position")
    events = gated.selectExpr(*cols, f"{position} AS _position").selectExpr(
        "*", f"CASE WHEN action IN ('click', 'view') THEN {channel_sql('_position')} END AS channel"
    ).drop("_position")
    return events.join(reported_channels(channels), F.col("channel") == F.col("reported_channel"), "left")


def _q(v: str | None) -> str:
    return "CAST(NULL AS STRING)" if v is None else sql_literal(v)


def _emit_sql(index: int, m: Metric) -> str:
    cond = f"action = {sql_literal(m.action)}"
    if m.condition is not None:
        cond += f" AND coalesce({m.condition}, false)"
    value = f"CAST({m.value} AS STRING)" if m.value is not None else "CAST(NULL AS STRING)"
    visitor = f"CAST({m.visitor} AS STRING)" if m.visitor is not None else "CAST(NULL AS STRING)"
    amount = f"CAST({m.amount} AS BIGINT)" if m.amount is not None else "CAST(NULL AS BIGINT)"
    return (
        f"CASE WHEN {cond} THEN named_struct('section', {index}, 'dim_value', {value}, "
        f"'visitor', {visitor}, 'amount', {amount}, 'w', CAST(1 AS BIGINT)) END"
    )


def _fixed_rows(events: DataFrame, metrics: Sequence[Metric], dates: Sequence[str]) -> DataFrame:
    """One weight-0 row per (date, always-present group), built from parameters."""
    groups = [
        f"named_struct('section', {i}, 'dim_value', {_q(v)})" for i, m in enumerate(metrics) for v in m.fixed
    ]
    days = ", ".join(sql_literal(d) for d in dates)
    base = events.sparkSession.range(1).selectExpr(f"explode(array({days})) AS report_date")
    if groups:
        rows = base.selectExpr("report_date", f"inline(array({', '.join(groups)}))")
    else:
        rows = base.filter("false").selectExpr(
            "report_date", "CAST(NULL AS INT) AS section", "CAST(NULL AS STRING) AS dim_value"
        )
    return rows.selectExpr(
        "report_date",
        "section",
        "dim_value",
        "CAST(NULL AS STRING) AS visitor",
        "CAST(NULL AS BIGINT) AS amount",
        "CAST(0 AS BIGINT) AS w",
    )


def _case_on_section(metrics: Sequence[Metric], attr: str) -> str:
    whens = " ".join(f"WHEN {i} THEN {_q(getattr(m, attr))}" for i, m in enumerate(metrics))
    return f"CASE section {whens} END"


def _sections_where(metrics: Sequence[Metric], pred) -> str:
    ids = [str(i) for i, m in enumerate(metrics) if pred(m)]
    return f"section IN ({', '.join(ids)})" if ids else "false"


def _slot_sql(metrics: Sequence[Metric]) -> str:
    whens = []
    for i, m in enumerate(metrics):
        for s, v in enumerate(m.fixed):
            test = "dim_value IS NULL" if v is None else f"dim_value = {sql_literal(v)}"
            whens.append(f"WHEN section = {i} AND {test} THEN {s}")
    return f"CAST(CASE {' '.join(whens)} END AS INT)" if whens else "CAST(NULL AS INT)"


def emit_metric_rows(events: DataFrame, metrics: Sequence[Metric]) -> DataFrame:
    """Each projected event as its metric rows: ``report_date, section, dim_value,
    visitor, amount, w`` (at most a handful per event)."""
    actions = ", ".join(sql_literal(a) for a in sorted({m.action for m in metrics}))
    emits = ", ".join(_emit_sql(i, m) for i, m in enumerate(metrics))
    return events.filter(f"action IN ({actions})").selectExpr(
        "report_date", f"inline(array_compact(array({emits})))"
    )


def finalize_metric_rows(rows: DataFrame, metrics: Sequence[Metric], dates: Sequence[str]) -> DataFrame:
    """Report rows from metric rows (raw, or pre-summed per visitor).

    Adds the always-present groups of every date, then groups once.  Adds
    ``section`` (metric position) and ``slot`` (position of a fixed bucket,
    NULL for data-driven groups) for writing rows in order.
    """
    rows = rows.unionByName(_fixed_rows(rows, metrics, dates))
    grouped = rows.groupBy("report_date", "section", "dim_value").agg(
        F.sum("w").alias("pv"),
        F.count_distinct("visitor").alias("uv"),
        F.sum(F.col("amount").cast("decimal(38,0)")).alias("total"),
    )
    return grouped.selectExpr(
        "report_date",
        f"{_case_on_section(metrics, 'metric')} AS metric",
        f"{_case_on_section(metrics, 'dimension')} AS dimension",
        "dim_value",
        "CAST(pv AS BIGINT) AS pv",
        f"CAST(CASE WHEN {_sections_where(metrics, lambda m: m.visitor is not None)} THEN uv END AS BIGINT) AS uv",
        f"try_cast(CASE WHEN {_sections_where(metrics, lambda m: m.amount is not None)} THEN total END AS BIGINT) AS total",
        "section",
        f"{_slot_sql(metrics)} AS slot",
    )


def aggregate_metrics(events: DataFrame, metrics: Sequence[Metric], dates: Sequence[str]) -> DataFrame:
    """Report rows of ``metrics`` for each date in ``dates`` from projected events."""
    return finalize_metric_rows(emit_metric_rows(events, metrics), metrics, dates)


def _needs_channels(metrics: Sequence[Metric]) -> bool:
    return any(m.metric == "app_channel_switch" for m in metrics)


def metric_rows_for_day(
    lines: DataFrame,
    channels: DataFrame | None,
    report_date: str,
    metrics: Sequence[Metric] = REPORT_METRICS,
    log_type: str = DEFAULT_LOG_TYPE,
    client_ids: Sequence[str] = DEFAULT_CLIENT_IDS,
) -> DataFrame:
    """Report rows (with ``section``/``slot``) of ``metrics`` for one day."""
    gated = gate_daily_events(lines, report_date, log_type, client_ids).select(
        F.lit(report_date).alias("report_date"), "value"
    )
    events = project_events(gated, channels if _needs_channels(metrics) else None)
    return aggregate_metrics(events, metrics, [report_date])


def metric_rows_for_days(
    lines: DataFrame,
    channels: DataFrame | None,
    dates: Sequence[str],
    metrics: Sequence[Metric] = REPORT_METRICS,
    log_type: str = DEFAULT_LOG_TYPE,
    client_ids: Sequence[str] = DEFAULT_CLIENT_IDS,
) -> DataFrame:
    """Report rows of every day in ``dates``; each line counts for its own day."""
    gated = gate_each_day(lines, dates, log_type, client_ids).select(
        F.col("event_date").alias("report_date"), "value"
    )
    events = project_events(gated, channels if _needs_channels(metrics) else None)
    return aggregate_metrics(events, metrics, dates)


def daily_live_report(
    lines: DataFrame,
    channels: DataFrame,
    report_date: str,
    log_type: str = DEFAULT_LOG_TYPE,
    client_ids: Sequence[str] = DEFAULT_CLIENT_IDS,
) -> DataFrame:
    """The daily report (14 always-present rows plus the data-driven groups)."""
    rows = metric_rows_for_day(lines, channels, report_date, REPORT_METRICS, log_type, client_ids)
    return rows.select(*REPORT_COLUMNS)


def daily_live_report_extended(
    lines: DataFrame,
    channels: DataFrame,
    report_date: str,
    log_type: str = DEFAULT_LOG_TYPE,
    client_ids: Sequence[str] = DEFAULT_CLIENT_IDS,
) -> DataFrame:
    """The daily report with its switched-off metrics appended, with ``total``."""
    rows = metric_rows_for_day(
        lines, channels, report_date, REPORT_METRICS + EXTRA_METRICS, log_type, client_ids
    )
    return rows.select(*EXTENDED_COLUMNS)


def live_report_all_days(
    lines: DataFrame,
    channels: DataFrame,
    dates: Sequence[str],
    log_type: str = DEFAULT_LOG_TYPE,
    client_ids: Sequence[str] = DEFAULT_CLIENT_IDS,
) -> DataFrame:
    """The daily report of every date in ``dates``, from one scan."""
    rows = metric_rows_for_days(lines, channels, dates, REPORT_METRICS, log_type, client_ids)
    return rows.select(*REPORT_COLUMNS)


def metrics_named(*names: str, extended: bool = True) -> tuple[Metric, ...]:
    """Metrics whose ``metric`` label is one of ``names``, in report order."""
    pool = REPORT_METRICS + (EXTRA_METRICS if extended else ())
    return tuple(m for m in pool if m.metric in names)


def single_day_metrics(
    lines: DataFrame,
    channels: DataFrame | None,
    report_date: str,
    metrics: Sequence[Metric],
    with_total: bool = False,
    log_type: str = DEFAULT_LOG_TYPE,
    client_ids: Sequence[str] = DEFAULT_CLIENT_IDS,
) -> DataFrame:
    """Rows of a chosen subset of the report's metrics for one day."""
    rows = metric_rows_for_day(lines, channels, report_date, metrics, log_type, client_ids)
    cols = REPORT_COLUMNS + (["total"] if with_total else [])
    return rows.select(*cols)
