"""Line extracts: ``key:value`` selection, missing-id audits, slices and samples.

All of these are narrow transformations (a filter or a projection), so they
run in one pass over the input with no shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistalog.functions.channel import channel_sql
from vistalog.functions.dates import days_before, report_week_bounds
from vistalog.functions.kv import (
    first_value,
    last_value,
    matches_conditions,
    server_time,
    strict_server_timestamp,
)


def select_by_kv(lines: DataFrame, conditions: Sequence[str], column: str = "value") -> DataFrame:
    """Lines meeting every ``key:value`` condition (last occurrence of each key).

    A condition without a colon is ignored; when all are ignored every line is
    kept.  An absent key fails.  Rows are kept unchanged, repeats included.
    """
    return lines.filter(matches_conditions(F.col(column), list(conditions)))


def multi_condition_extract(
    lines: DataFrame, condition_sets: Mapping[str, Sequence[str]], column: str = "value"
) -> DataFrame:
    """Every named condition set evaluated in one pass: ``extract, value``.

    A line meeting several sets appears once per set.
    """
    line = F.col(column)
    tagged = [
        F.when(matches_conditions(line, list(conds)), F.lit(name)) for name, conds in condition_sets.items()
    ]
    return lines.select(
        F.explode(F.array_compact(F.array(*tagged))).alias("extract"), line.alias("value")
    )


def audit_missing_key(
    lines: DataFrame,
    key: str = "gid",
    actions: Sequence[str] = ("view", "click"),
    column: str = "value",
) -> DataFrame:
    """Lines whose first ``key`` is empty or absent and whose first action is listed.

    No gate is applied; the literal text ``null`` is a value, not a missing id.
    """
    line = F.col(column)
    return lines.filter(
        (first_value(line, key) == F.lit("")) & first_value(line, "action").isin(list(actions))
    )


def action_line_counts(
    lines: DataFrame, actions: Sequence[str] = ("view", "click"), column: str = "value"
) -> DataFrame:
    """Lines per action (read by its last token), one row per listed action.

    One aggregate row with a conditional count per action, then unpivoted, so
    every listed action has a row even when it counts zero.
    """
    action = last_value(F.col(column), "action")
    counts = lines.agg(
        *[F.count_if(F.coalesce(action == F.lit(a), F.lit(False))).alias(f"_a{i}") for i, a in enumerate(actions)]
    )
    stacked = F.explode(
        F.array(*[F.struct(F.lit(a).alias("action"), F.col(f"_a{i}").alias("pv")) for i, a in enumerate(actions)])
    )
    return counts.select(stacked.alias("r")).select("r.action", F.col("r.pv").cast("long").alias("pv"))


def relative_day_slice(lines: DataFrame, as_of: str, n: int = 1, column: str = "value") -> DataFrame:
    """Rows whose server day (first 10 characters of token 0) is ``n`` days before ``as_of``."""
    target = days_before(as_of, n)
    t0 = server_time(F.col(column))
    return lines.filter((F.length(t0) >= 10) & (F.substring(t0, 1, 10) == F.lit(target)))


def channel_events(lines: DataFrame, reported: DataFrame, column: str = "value") -> DataFrame:
    """Lines whose channel is a reported one: ``value, channel, action, mid, gid``.

    ``reported`` holds one column ``reported_channel``; it is joined as given
    (see :func:`vistalog.plans.report.reported_channels`).
    """
    line = F.col(column)
    decoded = lines.select(line.alias("value"), first_value(line, "channel_position").alias("_position")).select(
        "value", F.expr(channel_sql("_position")).alias("channel")
    )
    return decoded.join(reported, F.col("channel") == F.col("reported_channel"), "left_semi").select(
        "value",
        "channel",
        last_value("value", "action").alias("action"),
        first_value("value", "mid").alias("mid"),
        first_value("value", "gid").alias("gid"),
    )


def sample_lines(lines: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample: each row kept independently with probability ``fraction``.

    ``lines`` is a table read from Parquet files.  A row is kept or not by a
    hash of the seed, its file's name and its place there, so the same files
    and seed give the same rows however the files are split among tasks.
    """
    steps = 1 << 40
    place = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    return lines.filter(F.pmod(place, F.lit(steps)) < F.lit(int(fraction * steps)))


def assign_report_week(lines: DataFrame, iso: bool = False, column: str = "value") -> DataFrame:
    """Each line with the start and end of its report week, time of day kept.

    Lines whose token 0 is not exactly a valid ``yyyy-MM-dd HH:mm:ss`` time
    get NULL bounds.
    """
    ts = strict_server_timestamp(F.col(column))
    start, end = report_week_bounds(ts, iso)
    fmt = "yyyy-MM-dd HH:mm:ss"
    return lines.select(
        F.col(column).alias("value"),
        F.date_format(start, fmt).alias("week_start"),
        F.date_format(end, fmt).alias("week_end"),
    )
