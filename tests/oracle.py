"""Run DuckDB SQL in DuckDB, in its own process, and compare with Spark."""

from __future__ import annotations

import datetime as dt
import json
import math
import os
import subprocess
import sys

_RUNNER = r"""
import json, sys, duckdb, datetime, decimal
root, sql = sys.argv[1], sys.stdin.read()
con = duckdb.connect()
con.execute("SET TimeZone='UTC'")
con.execute("SET enable_progress_bar=false")
for t in ("app_log_lines", "articles", "app_channels", "watch_terms", "article_requests"):
    con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
cur = con.execute(sql)
cols = [d[0] for d in cur.description]
def conv(v):
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v
rows = [[conv(v) for v in r] for r in cur.fetchall()]
times = [str(d[1]).upper().startswith(("DATE", "TIMESTAMP")) for d in cur.description]
json.dump({"columns": cols, "times": times, "rows": rows}, sys.stdout)
"""


def duckdb_result(root: str, sql: str) -> dict:
    """``columns``, whether each holds ``times``, and ``rows``."""
    out = subprocess.run(
        [sys.executable, "-c", _RUNNER, root],
        input=sql,
        capture_output=True,
        text=True,
        timeout=600,
        env=dict(os.environ),
    )
    if out.returncode != 0:
        raise AssertionError("DuckDB failed:\n" + out.stderr[-4000:])
    return json.loads(out.stdout)


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def spark_rows(df) -> tuple[list[str], list[list]]:
    cols = df.columns
    return cols, [[_norm(r[c]) for c in cols] for r in df.collect()]


def assert_same(df, root: str, sql: str) -> None:
    """The Spark result equals the SQL result as a multiset of rows; text is no match for a time."""
    s_cols, s_rows = spark_rows(df)
    expected = duckdb_result(root, sql)
    d_cols, d_rows = expected["columns"], expected["rows"]
    assert s_cols == d_cols, (s_cols, d_cols)
    assert [kind.startswith(("date", "timestamp")) for _, kind in df.dtypes] == expected["times"], df.dtypes
    d_rows = [[_norm(v) for v in r] for r in d_rows]
    s_sorted = sorted(s_rows, key=_key)
    d_sorted = sorted(d_rows, key=_key)
    if s_sorted != d_sorted:
        s_set = {tuple(r) for r in s_sorted}
        d_set = {tuple(r) for r in d_sorted}
        only_s = sorted(s_set - d_set, key=_key)[:10]
        only_d = sorted(d_set - s_set, key=_key)[:10]
        raise AssertionError(
            f"{len(s_rows)} Spark rows vs {len(d_rows)} SQL rows\n"
            f"only in Spark: {only_s}\nonly in SQL: {only_d}"
        )
