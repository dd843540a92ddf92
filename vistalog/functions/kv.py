"""Column expressions that read the tab-separated ``key:value`` event log.

A log line is ``server time TAB unused TAB log type TAB key:value TAB ...``.
Every token (header tokens included) is split at its first colon; a token
without a colon carries no attribute.  Keys may repeat inside a line, and the
jobs read them in three ways:

* :func:`first_value` -- the value of the first token with the key, ``''``
  when the key is absent (the reading used by every metric);
* :func:`last_value` -- the value of the last such token, NULL when absent
  (the reading used when selecting lines by ``key:value``);
* :func:`all_values` -- every value, in line order.

All three are single regular-expression scans of the line that run inside
Spark's generated code; none of them builds a map, so repeated keys and bare
tokens never raise errors.  Jobs that read many keys use
:func:`pair_arrays_sql` instead: two scans give aligned arrays of every
token's key and value, and each key is then an array lookup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quote_regex(text: str) -> str:
    """Quote ``text`` for a Java regular expression."""
    return "\\Q" + text.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def key_pattern(key: str) -> str:
    """Regex matching a token whose text before its first colon is ``key``.

    Group 1 captures the token's value (the rest of the token).
    """
    if ":" in key or TAB in key:
        raise ValueError(f"attribute key {key!r} cannot contain ':' or TAB")
    return "(?:^|\\t)" + quote_regex(key) + ":([^\\t]*)"


def sql_literal(text: str) -> str:
    """``text`` as a raw Spark SQL string literal (no escape processing)."""
    if "'" in text:
        raise ValueError(f"cannot write {text!r} as a raw SQL literal")
    return "r'" + text + "'"


def sql_string(text: str) -> str:
    """``text`` as an ordinary Spark SQL string literal, escaped."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def first_sql(key: str, line: str = "value") -> str:
    """SQL text of :func:`first_value` over the column named ``line``."""
    return f"regexp_extract(`{line}`, {sql_literal(key_pattern(key))}, 1)"


def all_sql(key: str, line: str = "value") -> str:
    """SQL text of :func:`all_values` over the column named ``line``."""
    return f"regexp_extract_all(`{line}`, {sql_literal(key_pattern(key))}, 1)"


def last_sql(key: str, line: str = "value") -> str:
    """SQL text of :func:`last_value` over the column named ``line``."""
    return f"try_element_at({all_sql(key, line)}, -1)"


# Every token that has a colon, as (key, value) captured at a token start.
PAIR_PATTERN = "(?:^|\\t)([^:\\t]*):([^\\t]*)"


def pair_arrays_sql(line: str = "value") -> tuple[str, str]:
    """SQL text of two aligned arrays: every token's key and every token's value.

    Two regular-expression scans of the line read all attributes at once;
    :func:`lookup_first_sql` and :func:`lookup_last_sql` then read single
    keys from the arrays, which is cheaper than one scan per key when a job
    reads many keys.
    """
    pattern = sql_literal(PAIR_PATTERN)
    return (
        f"regexp_extract_all(`{line}`, {pattern}, 1)",
        f"regexp_extract_all(`{line}`, {pattern}, 2)",
    )


def lookup_first_sql(key: str, keys: str = "_k", values: str = "_v") -> str:
    """SQL text: value of the first token of ``key`` from the pair arrays, or ''."""
    return f"coalesce(get({values}, array_position({keys}, {sql_string(key)}) - 1), '')"


def lookup_last_sql(key: str, keys: str = "_k", values: str = "_v") -> str:
    """SQL text: value of the last token of ``key`` from the pair arrays, or NULL."""
    return f"get({values}, size({keys}) - array_position(reverse({keys}), {sql_string(key)}))"


def first_value(line: Column | str, key: str) -> Column:
    """Value of the first token of ``key``, or ``''`` when there is none."""
    if isinstance(line, str):
        return F.expr(first_sql(key, line))
    return F.regexp_extract(line, key_pattern(key), 1)


def all_values(line: Column | str, key: str) -> Column:
    """Array of the values of every token of ``key``, in line order."""
    if isinstance(line, str):
        return F.expr(all_sql(key, line))
    return F.regexp_extract_all(line, F.lit(key_pattern(key)), F.lit(1))


def last_value(line: Column | str, key: str) -> Column:
    """Value of the last token of ``key``, or NULL when there is none."""
    if isinstance(line, str):
        return F.expr(last_sql(key, line))
    return F.try_element_at(all_values(line, key), F.lit(-1))


def has_key(line: Column | str, key: str) -> Column:
    """True when the line has at least one token of ``key``."""
    return _col(line).rlike(key_pattern(key))


def outside_pattern(key: str, allowed: list[str]) -> str:
    """Regex matching a token of ``key`` whose value is not exactly in ``allowed``."""
    if ":" in key or TAB in key:
        raise ValueError(f"attribute key {key!r} cannot contain ':' or TAB")
    alternatives = "|".join(quote_regex(v) for v in allowed) if allowed else "(?!)"
    return "(?:^|\\t)" + quote_regex(key) + ":(?!(?:" + alternatives + ")(?:\\t|\\z))"


def any_value_outside(line: Column | str, key: str, allowed: list[str]) -> Column:
    """True when some token of ``key`` has a value not exactly in ``allowed``.

    Uses ``\\z`` rather than ``$`` so that a trailing carriage return stays part
    of the value.
    """
    return _col(line).rlike(outside_pattern(key, allowed))


def tokens(line: Column | str) -> Column:
    """All TAB tokens of the line, empty ones kept."""
    return F.split(_col(line), TAB, -1)


def server_time(line: Column | str) -> Column:
    """Token 0: the server time text (the whole line when it has no TAB)."""
    return F.substring_index(_col(line), TAB, 1)


def log_type(line: Column | str) -> Column:
    """Token 2 as written, NULL when the line has fewer than 3 tokens."""
    head = F.split(_col(line), TAB, 4)
    return F.when(F.size(head) >= 3, F.get(head, 2))


def day_prefix(line: Column | str) -> Column:
    """First 10 characters of token 0, all of it when shorter."""
    return F.substring(server_time(line), 1, 10)


def event_date(line: Column | str) -> Column:
    """First 10 characters of token 0, NULL when token 0 is shorter."""
    t0 = server_time(line)
    return F.when(F.length(t0) >= 10, F.substring(t0, 1, 10))


def hour_of(line: Column | str) -> Column:
    """Characters 12 and 13 of token 0 (the hour of ``yyyy-MM-dd HH:...``)."""
    return F.substring(server_time(line), 12, 2)


STRICT_TIME_REGEX = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z"


def strict_server_timestamp(line: Column | str) -> Column:
    """Token 0 read as a UTC timestamp when it is exactly ``yyyy-MM-dd HH:mm:ss``.

    The text must have 19 characters and name a real calendar day and clock
    time; anything else gives NULL.  The result is ``TIMESTAMP_NTZ`` so that it
    does not depend on the session time zone.
    """
    t0 = server_time(line)
    return F.when(
        t0.rlike(STRICT_TIME_REGEX),
        t0.try_cast("timestamp_ntz"),
    )


def split_condition(condition: str) -> tuple[str, str] | None:
    """Split ``key:value`` at its first colon; None when there is no colon."""
    if ":" not in condition:
        return None
    key, wanted = condition.split(":", 1)
    return key, wanted


def matches_conditions(line: Column | str, conditions: list[str]) -> Column:
    """AND of ``last_value(key) == wanted`` over the ``key:value`` conditions.

    A condition with no colon is ignored; when every condition is ignored the
    result is TRUE.  An absent key fails, even for an empty wanted value.
    Conditions are split once here, while the plan is built.
    """
    parsed = [p for p in (split_condition(c) for c in conditions) if p is not None]
    result = F.lit(True)
    for key, wanted in parsed:
        if TAB in key:
            # A key with a TAB spans two tokens and can match no token.
            result = result & F.lit(False)
            continue
        result = result & F.coalesce(last_value(line, key) == F.lit(wanted), F.lit(False))
    return result
