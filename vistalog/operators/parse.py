"""Turning raw log lines into a table with one column per attribute key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistalog.functions.kv import event_date, log_type, lookup_first_sql, lookup_last_sql, pair_arrays_sql, server_time

# Attribute keys the log table gets a column for.
LOG_TABLE_KEYS = (
    "client_id",
    "action",
    "mid",
    "gid",
    "channel_position",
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

# Keys read by their last occurrence; every other key by its first.
LAST_WINS = frozenset({"action"})


def parse_log_table(
    lines: DataFrame,
    keys: Sequence[str] = LOG_TABLE_KEYS,
    column: str = "value",
    passthrough: Sequence[str] = ("log_file", "arrived_at"),
) -> DataFrame:
    """One row per line: header columns and one text column per key.

    ``server_time`` is token 0, ``log_type`` token 2 (NULL with fewer than 3
    tokens) and ``event_date`` the first 10 characters of token 0 (NULL when
    shorter).  A missing key reads as ``''``.  Columns in ``passthrough`` that
    the input has are kept.
    """
    line = F.col(column)
    kept = [c for c in passthrough if c in lines.columns]
    cols = [line.alias("value"), *[F.col(c) for c in kept]]
    cols += [
        server_time(line).alias("server_time"),
        event_date(line).alias("event_date"),
        log_type(line).alias("log_type"),
    ]
    # All attributes come from two scans of the line (keys and values), then
    # one array lookup per key.
    keys_sql, values_sql = pair_arrays_sql(column)
    exprs = [
        f"coalesce({lookup_last_sql(k)}, '') AS `{k}`" if k in LAST_WINS else f"{lookup_first_sql(k)} AS `{k}`"
        for k in keys
    ]
    names = [c for c in ("value", *kept, "server_time", "event_date", "log_type")]
    with_pairs = lines.select(*cols, F.expr(keys_sql).alias("_k"), F.expr(values_sql).alias("_v"))
    return with_pairs.selectExpr(*[f"`{n}`" for n in names], *exprs)


def in_day_folders(table: DataFrame) -> DataFrame:
    """The parsed table as it is stored by ``event_date``: NULL where that is not ``yyyy-MM-dd``.

    Odd server times, such as epoch seconds, begin with nearly as many texts as there are
    lines, and each would be a folder.  They share one; ``server_time`` holds the whole text.
    """
    is_day = F.col("event_date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z")
    return table.withColumn("event_date", F.when(is_day, F.col("event_date")))


def write_log_table(table: DataFrame, out_dir: str, mode: str = "append") -> None:
    """Store the parsed table partitioned by ``event_date`` (see :func:`in_day_folders`).

    No shuffle: each task sorts its rows by day and writes one file per day it
    holds.  Collected logs are roughly in time order, so a task touches few
    days, and a very busy day is still written by many tasks.
    """
    (
        in_day_folders(table)
        .sortWithinPartitions("event_date")
        .write.mode(mode)
        .partitionBy("event_date")
        .parquet(out_dir)
    )
