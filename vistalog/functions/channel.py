"""Decoding of the ``channel_position`` attribute and of other JSON text.

``channel_position`` holds JSON text ``["page", "channel id", "section"]``.
Only standard JSON counts (double-quoted strings; white space between elements
is fine; an object may repeat a member).  Elements that are not strings read
back as their JSON text.  All parsing states its own options, so no session
setting changes what is valid.

The functions give SQL text and name their input more than once: pass the name
of a column, so that a longer expression is worked out only once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vistalog.functions.kv import sql_literal

STANDARD_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"

_PLAIN = r'"[^"\\\p{Cntrl}]*"'
#: The usual form of a position, whose channel needs no JSON parser.
PLAIN_POSITION = rf'^\[{_PLAIN}, ?"([^"\\\p{{Cntrl}}]*)", ?{_PLAIN}\]\z'


def from_json_sql(text: str, schema: str) -> str:
    """SQL text: ``text`` parsed as standard JSON; a parser reads one value and ignores what follows."""
    return f"from_json({text}, '{schema}', {STANDARD_JSON})"


def is_json_sql(text: str) -> str:
    """SQL text: whether ``text`` is one JSON value and nothing else."""
    # Inside an array and an object whatever follows the value breaks one or the
    # other, except a comma and more values, which the array's size tells.
    array = from_json_sql(f"'[' || {text} || ']'", "array<string>")
    member = from_json_sql(f"""'{{"v":' || {text} || '}}'""", "map<string,string>")
    return f"coalesce(size({array}) = 1 AND {member} IS NOT NULL, false)"


def channel_sql(position: str) -> str:
    """SQL text: middle element, as text, of a JSON array of three elements; else ``''``.

    A JSON ``null`` in the middle gives NULL, which matches no channel.
    """
    array = from_json_sql(position, "array<string>")
    return (
        f"CASE WHEN {position} = '' THEN '' "
        f"WHEN {position} RLIKE {sql_literal(PLAIN_POSITION)} THEN regexp_extract({position}, {sql_literal(PLAIN_POSITION)}, 1) "
        f"WHEN {_starts_sql(position, '[')} AND {is_json_sql(position)} AND size({array}) = 3 THEN get({array}, 1) ELSE '' END"
    )


def position_class_sql(position: str) -> str:
    """SQL text: state of a channel position: absent, invalid, not_array, wrong_size or ok."""
    return (
        f"CASE WHEN {position} = '' THEN 'absent' WHEN NOT {is_json_sql(position)} THEN 'invalid' "
        f"WHEN NOT {_starts_sql(position, '[')} THEN 'not_array' "
        f"WHEN size({from_json_sql(position, 'array<string>')}) <> 3 THEN 'wrong_size' ELSE 'ok' END"
    )


def _starts_sql(text: str, sign: str) -> str:
    return f"startswith(trim(LEADING ' \t\n\r' FROM {text}), '{sign}')"


def stream_shape_sql(streams: str) -> str:
    """SQL text: ``array``, ``object`` or ``invalid``, by what JSON value ``streams`` is."""
    return (
        f"CASE WHEN NOT {is_json_sql(streams)} THEN 'invalid' WHEN {_starts_sql(streams, '[')} THEN 'array' "
        f"WHEN {_starts_sql(streams, '{')} THEN 'object' ELSE 'invalid' END"
    )


def with_marked_strings(text: Column) -> Column:
    """JSON text whose strings, member names included, all begin with an added ``s``.

    Read as text, the string ``"5"`` and the number 5 look alike; afterwards only
    strings begin with a letter ``s``.
    """
    return F.regexp_replace(text, r'"((?:[^"\\]|\\.)*+)"', '"s$1"')
