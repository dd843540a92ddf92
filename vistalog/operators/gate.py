"""The daily gate: one day's valid click-API lines from allowed clients.

Every daily report metric starts from the gated lines.  A line passes when

1. it has at least 3 TAB tokens (empty tokens count),
2. token 2, lower-cased (nothing trimmed), equals the log type,
3. token 0 has at least 10 characters,
4. its first 10 characters equal the report date, and
5. every ``client_id`` token carries an allowed client id exactly (a line
   with no ``client_id`` passes; ``client_id:`` and `` 3`` fail).

The checks are cheap column expressions in one ``filter`` and run inside
whole-stage code generation; the cheapest checks come first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vistalog.functions.kv import TAB, any_value_outside, outside_pattern, server_time, sql_literal

DEFAULT_LOG_TYPE = "app.api.click"
DEFAULT_CLIENT_IDS = ("3", "4")

GATE_CHECKS = ("few_tokens", "log_type", "short_time", "other_day", "client_id")


def _head(line: Column) -> Column:
    return F.split(line, TAB, 4)


def gate_checks(
    line: Column,
    day: Column,
    log_type: str = DEFAULT_LOG_TYPE,
    client_ids: Sequence[str] = DEFAULT_CLIENT_IDS,
) -> dict[str, Column]:
    """Each gate check as a column that is TRUE when the line fails it."""
    head = _head(line)
    t0 = server_time(line)
    return {
        "few_tokens": F.size(head) < 3,
        "log_type": F.coalesce(F.lower(F.get(head, 2)) != F.lit(log_type), F.lit(True)),
        "short_time": F.length(t0) < 10,
        "other_day": F.coalesce(F.substring(t0, 1, 10) != day, F.lit(True)),
        "client_id": any_value_outside(line, "client_id", list(client_ids)),
    }


def passes_gate(
    line: Column,
    day: Column,
    log_type: str = DEFAULT_LOG_TYPE,
    client_ids: Sequence[str] = DEFAULT_CLIENT_IDS,
) -> Column:
    """TRUE when the line passes every gate check for report date ``day``."""
    checks = gate_checks(line, day, log_type, client_ids)
    result = None
    for name in GATE_CHECKS:
        ok = ~checks[name]
        result = ok if result is None else (result & ok)
    return result


def gate_sql(
    day: str,
    log_type: str = DEFAULT_LOG_TYPE,
    client_ids: Sequence[str] = DEFAULT_CLIENT_IDS,
    line: str = "value",
) -> str:
    """SQL text of :func:`passes_gate` for the SQL expression ``day``."""
    head = f"split(`{line}`, '\\t', 4)"
    t0 = f"substring_index(`{line}`, '\\t', 1)"
    outside = sql_literal(outside_pattern("client_id", list(client_ids)))
    return (
        f"(size({head}) >= 3 AND lower(get({head}, 2)) = {sql_literal(log_type)} "
        f"AND length({t0}) >= 10 AND substring({t0}, 1, 10) = {day} "
        f"AND NOT (`{line}` RLIKE {outside}))"
    )


def gate_daily_events(
    lines: DataFrame,
    report_date: str,
    log_type: str = DEFAULT_LOG_TYPE,
    client_ids: Sequence[str] = DEFAULT_CLIENT_IDS,
    column: str = "value",
) -> DataFrame:
    """Keep the lines of ``report_date`` that pass the gate; rows stay unchanged."""
    # startswith is a cheap prefilter that is evaluated first.
    day = sql_literal(report_date)
    return lines.filter(
        F.expr(f"startswith(`{column}`, {day}) AND {gate_sql(day, log_type, client_ids, column)}")
    )


def gate_each_day(
    lines: DataFrame,
    dates: Sequence[str],
    log_type: str = DEFAULT_LOG_TYPE,
    client_ids: Sequence[str] = DEFAULT_CLIENT_IDS,
    column: str = "value",
) -> DataFrame:
    """Gate every line for its own server day, keeping days listed in ``dates``.

    Adds ``event_date``.  ``dates`` becomes a hash-set membership test, so a
    long backfill range costs the same per line as a single day.
    """
    day_list = ", ".join(sql_literal(d) for d in dates)
    return (
        lines.withColumn("event_date", F.expr(f"substring(substring_index(`{column}`, '\\t', 1), 1, 10)"))
        .filter(F.expr(f"event_date IN ({day_list}) AND {gate_sql('event_date', log_type, client_ids, column)}"))
    )


def gate_rejection_reason(
    line: Column,
    report_date: str,
    log_type: str = DEFAULT_LOG_TYPE,
    client_ids: Sequence[str] = DEFAULT_CLIENT_IDS,
) -> Column:
    """First failing gate check of a line, in order, or ``'passed'``."""
    checks = gate_checks(line, F.lit(report_date), log_type, client_ids)
    reason = None
    for name in GATE_CHECKS:
        reason = F.when(checks[name], F.lit(name)) if reason is None else reason.when(checks[name], F.lit(name))
    return reason.otherwise(F.lit("passed"))


def gate_rejection_audit(
    lines: DataFrame,
    report_date: str,
    log_type: str = DEFAULT_LOG_TYPE,
    client_ids: Sequence[str] = DEFAULT_CLIENT_IDS,
    column: str = "value",
) -> DataFrame:
    """Lines per first failing gate check (or ``passed``): ``reason, lines``."""
    return (
        lines.select(gate_rejection_reason(F.col(column), report_date, log_type, client_ids).alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
