"""Building blocks of the DuckDB DuckDB SQL for the log jobs.

The DuckDB SQL restates a job's result in a second, independent way: it
splits each line into tokens and ``key:value`` pairs with list functions
instead of the regular expressions the Spark jobs use, so a parsing mistake
in either shows up as a difference.  The SQL reads the tables as views named
``app_log_lines``, ``articles``, ``app_channels`` and ``watch_terms``.
"""

from __future__ import annotations

from collections.abc import Sequence

# Each line with its TAB tokens and its key:value pairs (split at the first colon).
PARSED_LINES = """
lines AS (
  SELECT value, log_file, arrived_at, string_split(value, chr(9)) AS toks
  FROM app_log_lines
),
kv AS (
  SELECT *,
         list_transform(
           list_filter(toks, lambda t: strpos(t, ':') > 0),
           lambda t: {'k': substr(t, 1, strpos(t, ':') - 1), 'v': substr(t, strpos(t, ':') + 1)}
         ) AS kvs
  FROM lines
)"""


def first_sql(key: str, kvs: str = "kvs") -> str:
    """First value of ``key`` or ''."""
    return f"coalesce(list_filter({kvs}, lambda p: p.k = '{key}')[1].v, '')"


def last_sql(key: str, kvs: str = "kvs") -> str:
    """Last value of ``key`` or NULL."""
    return f"list_filter({kvs}, lambda p: p.k = '{key}')[-1].v"


def count_sql(key: str, kvs: str = "kvs") -> str:
    return f"len(list_filter({kvs}, lambda p: p.k = '{key}'))"


def in_list(values: Sequence[str]) -> str:
    return "(" + ", ".join("'" + v.replace("'", "''") + "'" for v in values) + ")"


def gate_sql(days: Sequence[str], log_type: str = "app.api.click", clients: Sequence[str] = ("3", "4")) -> str:
    """Gate of the daily report for lines whose own day is in ``days``."""
    return (
        f"len(toks) >= 3 AND lower(toks[3]) = '{log_type}' AND length(toks[1]) >= 10 "
        f"AND substr(toks[1], 1, 10) IN {in_list(days)} "
        f"AND len(list_filter(kvs, lambda p: p.k = 'client_id' AND p.v NOT IN {in_list(clients)})) = 0"
    )


def channel_sql(position: str) -> str:
    """Middle element of a valid 3-element JSON array, else ''."""
    return (
        f"CASE WHEN json_valid({position}) AND json_type({position}) = 'ARRAY' "
        f"AND json_array_length({position}) = 3 THEN json_extract_string({position}, '$[1]') ELSE '' END"
    )


def strict_time_sql(text: str) -> str:
    """``text`` as a timestamp when it is exactly a valid yyyy-MM-dd HH:mm:ss time."""
    return (
        f"CASE WHEN regexp_full_match({text}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S') END"
    )


def gated_events(days: Sequence[str], keys: Sequence[str], with_channel: bool = False) -> str:
    """CTE ``ev``: gated lines with ``event_date``, last action and first keys."""
    cols = [f"{first_sql(k)} AS {k}" for k in keys]
    if with_channel:
        cols.append(f"{channel_sql(first_sql('channel_position'))} AS channel")
    return (
        "WITH "
        + PARSED_LINES
        + ",\nev AS (\n  SELECT substr(toks[1], 1, 10) AS event_date, value, toks, arrived_at, "
        + f"{last_sql('action')} AS action, "
        + ", ".join(cols)
        + f"\n  FROM kv WHERE {gate_sql(days)}\n)"
    )
