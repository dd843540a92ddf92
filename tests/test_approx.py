"""Approximate and sampling jobs checked against exact brute-force results."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from vistalog.operators import activity
from vistalog.plans import log_jobs as lj


def _within(est, exact):
    if exact < 40:
        return abs(est - exact) <= 2
    return abs(est - exact) <= 0.05 * exact


def test_approx_daily_uv_bounds(spark, sf001):
    approx = {(r.event_date, r.action): (r.pv, r.uv_estimate) for r in lj.approx_daily_uv_job(spark, sf001).collect()}
    exact = {(r.event_date, r.action): (r.pv, r.uv) for r in lj.action_daily_pv_uv_job(spark, sf001).collect()}
    assert approx.keys() == exact.keys()
    for k, (pv, uv) in exact.items():
        assert approx[k][0] == pv
        assert _within(approx[k][1], uv), (k, approx[k], uv)


def test_approx_daily_uv_is_repeatable(spark, sf001):
    def rows():
        return sorted(lj.approx_daily_uv_job(spark, sf001).collect(), key=lambda r: tuple(map(str, r)))

    assert rows() == rows()


def test_approx_channel_uv_weekly_bounds(spark, sf001):
    events = lj._events(spark, sf001, with_channel=True)
    reported = [r.channel_id for r in spark.read.parquet(f"{sf001}/app_channels.parquet").filter("reported").collect()]
    kept = events.filter((F.col("action") == "click") & (F.col("mid") != "") & F.col("channel").isin(reported))
    week = F.date_add(F.to_date("event_date"), F.lit(2) - F.dayofweek(F.to_date("event_date")))
    exact = {
        (r.week_start, r.channel): (r.pv, r.uv)
        for r in kept.groupBy(week.alias("week_start"), "channel")
        .agg(F.count("*").alias("pv"), F.count_distinct("mid").alias("uv"))
        .collect()
    }
    got = {(r.week_start, r.channel): (r.pv, r.uv_estimate) for r in lj.approx_channel_uv_weekly_job(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, (pv, uv) in exact.items():
        assert got[k][0] == pv and _within(got[k][1], uv)


def test_approx_distinct_gids_bounds(spark, sf001):
    events = lj._events(spark, sf001, ("mid", "gid"), with_channel=True)
    kept = events.filter(F.col("action").isin("view", "click") & F.col("channel").isNotNull() & (F.col("channel") != ""))
    exact = {
        r.channel: (r.lines, r.g)
        for r in kept.groupBy("channel")
        .agg(F.count("*").alias("lines"), F.count_distinct(F.when(~F.col("gid").isin("", "null"), F.col("gid"))).alias("g"))
        .collect()
    }
    got = {r.channel: (r.lines, r.gids_estimate) for r in lj.approx_distinct_gids_per_channel_job(spark, sf001).collect()}
    assert got.keys() == exact.keys()
    for k, (n, g) in exact.items():
        assert got[k][0] == n and _within(got[k][1], g)


def test_heavy_hitters_against_exact_counts(spark, sf001):
    events = lj._events(spark, sf001)
    counts = events.groupBy("event_date", "mid").count()
    totals = {r.event_date: r.t for r in events.groupBy("event_date").agg(F.count("*").alias("t")).collect()}
    exact = {(r.event_date, r.mid): r["count"] for r in counts.collect()}
    got = {(r.event_date, r.mid): r.est_lines for r in lj.heavy_hitter_visitors_job(spark, sf001).collect()}
    for (day, mid), n in exact.items():
        if n * 100 >= totals[day]:
            assert (day, mid) in got
    for (day, mid), est in got.items():
        n = exact[(day, mid)]
        assert n >= 0.009 * totals[day]
        assert abs(est - n) <= 0.001 * totals[day]


def test_heavy_hitters_small_summary_still_bounded(spark):
    # Made-up visitors: one very hot id and many rare ones, with a tiny
    # counter budget so the summaries really drop counters.
    rows = [("2025-06-01", "hot")] * 400 + [("2025-06-01", f"v{i}") for i in range(600)]
    events = spark.createDataFrame(rows, "event_date string, mid string").repartition(4)
    got = {r.mid: r.est_lines for r in activity.heavy_hitter_visitors(events, threshold=0.1, error=0.02).collect()}
    assert set(got) == {"hot"}
    assert abs(got["hot"] - 400) <= 0.02 * 1000


def test_duration_quantiles_ranks(spark, sf001):
    events = lj._events(spark, sf001, ("mid", "init_module", "duration"))
    d = events.filter((F.col("action") == "live_duration") & F.col("duration").rlike("^[0-9]+$"))
    values = {}
    for r in d.select("init_module", F.col("duration").cast("long").alias("d")).collect():
        values.setdefault(r.init_module, []).append(r.d)
    got = {r.init_module: r for r in lj.approx_duration_quantiles_job(spark, sf001).collect()}
    assert got.keys() == values.keys()
    for m, vs in values.items():
        vs.sort()
        n = len(vs)
        row = got[m]
        assert row.lines == n and row.p50 <= row.p90
        slack = max(1, math.floor(0.01 * n))
        for q, v in ((0.5, row.p50), (0.9, row.p90)):
            target = math.ceil(q * n)
            lo = vs[max(0, target - 1 - slack)]
            hi = vs[min(n - 1, target - 1 + slack)]
            assert lo <= v <= hi, (m, q, v, lo, hi)


def test_sample_size_and_repeatability(spark, sf001):
    n = spark.read.parquet(f"{sf001}/app_log_lines.parquet").count()
    a = lj.sample_log_lines_job(spark, sf001)
    got = a.count()
    sd = math.sqrt(n * 0.01 * 0.99)
    assert abs(got - 0.01 * n) <= 5 * sd
    assert sorted(a.collect()) == sorted(lj.sample_log_lines_job(spark, sf001).collect())
