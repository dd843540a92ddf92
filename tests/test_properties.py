"""Property tests: attribute reads and the gate against a plain reading of lines.

The lines are random, made-up log text built from a small alphabet of keys,
values, separators and dirt (bare tokens, repeated keys, colons in values,
carriage returns, other log types and days).
"""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from vistalog.functions.kv import first_value, last_value, lookup_first_sql, lookup_last_sql, pair_arrays_sql
from vistalog.operators.gate import gate_daily_events
from vistalog.plans import report

KEYS = ["action", "mid", "client_id", "type", "topic_tag", "status", "gid"]
VALUES = ["", "view", "click", "live_numbers", "live_share", "3", "4", " 3", "1", "0", "u1", "u2", "a:b", "x\r"]
HEADS = ["2024-01-15 10:00:00", "2024-01-14 23:59:59", "2024-1-15", "", "2024-01-15"]
TYPES = ["app.api.click", "APP.API.Click", "app.api.click ", "app.api.other"]

token = st.one_of(
    st.tuples(st.sampled_from(KEYS), st.sampled_from(VALUES)).map(lambda kv: f"{kv[0]}:{kv[1]}"),
    st.sampled_from(["debug", "action", ""]),
)
line = st.tuples(
    st.sampled_from(HEADS), st.sampled_from(["-", "10.0.0.1"]), st.sampled_from(TYPES), st.lists(token, max_size=8)
).map(lambda t: "\t".join([t[0], t[1], t[2], *t[3]]))


def first_py(text, key):
    for tok in text.split("\t"):
        if ":" in tok and tok.split(":", 1)[0] == key:
            return tok.split(":", 1)[1]
    return ""


def last_py(text, key):
    found = None
    for tok in text.split("\t"):
        if ":" in tok and tok.split(":", 1)[0] == key:
            found = tok.split(":", 1)[1]
    return found


def gate_py(text, day="2024-01-15"):
    toks = text.split("\t")
    if len(toks) < 3 or toks[2].lower() != "app.api.click" or len(toks[0]) < 10 or toks[0][:10] != day:
        return False
    return all(t.split(":", 1)[1] in ("3", "4") for t in toks if ":" in t and t.split(":", 1)[0] == "client_id")


@settings(max_examples=15, deadline=None)
@given(st.lists(line, min_size=1, max_size=40))
def test_reads_and_gate_match_plain_python(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    cols = [first_value("value", k).alias(f"f_{k}") for k in KEYS] + [
        last_value("value", k).alias(f"l_{k}") for k in KEYS
    ]
    rows = df.select("value", *cols).collect()
    for r in rows:
        for k in KEYS:
            assert r[f"f_{k}"] == first_py(r.value, k)
            assert r[f"l_{k}"] == last_py(r.value, k)
    keys_sql, values_sql = pair_arrays_sql("value")
    paired = df.selectExpr("value", f"{keys_sql} AS _k", f"{values_sql} AS _v").selectExpr(
        "value",
        *[f"{lookup_first_sql(k)} AS f_{k}" for k in KEYS],
        *[f"{lookup_last_sql(k)} AS l_{k}" for k in KEYS],
    )
    for r in paired.collect():
        for k in KEYS:
            assert r[f"f_{k}"] == first_py(r.value, k)
            assert r[f"l_{k}"] == last_py(r.value, k)
    kept = sorted(x.value for x in gate_daily_events(df, "2024-01-15").collect())
    assert kept == sorted(v for v in lines if gate_py(v))


@settings(max_examples=10, deadline=None)
@given(st.lists(line, min_size=1, max_size=60))
def test_report_laws(spark, lines):
    df = spark.createDataFrame([(v,) for v in lines], "value string")
    channels = spark.createDataFrame([("ch1", True)], "channel_id string, reported boolean")
    rows = report.daily_live_report(df, channels, "2024-01-15").collect()
    again = report.daily_live_report(df.repartition(3), channels, "2024-01-15").collect()
    key = lambda r: (r.metric, r.dimension or "", r.dim_value or "")
    assert sorted(rows, key=key) == sorted(again, key=key)
    for r in rows:
        assert r.uv is None or r.uv <= r.pv
    topic = sum(r.pv for r in rows if r.dimension == "topic_tag")
    types = sum(r.pv for r in rows if r.dimension == "type")
    assert topic == types
    started = sum(1 for v in lines if gate_py(v) and last_py(v, "action") == "live_numbers")
    assert topic == started
    assert len([r for r in rows if r.dimension in ("topic_tag", "with_gps", "with_cover", "anti_shake")]) == 8
