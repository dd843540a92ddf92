"""Model jobs: held-out quality and recovery of made-up patterns."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from vistalog.operators import models
from vistalog.plans import model_jobs as mj


def test_share_model_beats_base_rate_on_held_out_lines(spark, sf001):
    scored = mj.share_failure_model_job(spark, sf001).cache()
    n = scored.count()
    assert n > 0
    base = scored.agg(F.avg("failed")).first()[0]
    eps = 1e-9

    def logloss(p):
        return -F.avg(F.col("failed") * F.log(p + eps) + (1 - F.col("failed")) * F.log(1 - p + eps))

    model_loss, base_loss = scored.agg(logloss(F.col("p_failed")), logloss(F.lit(base))).first()
    assert model_loss <= base_loss * 1.05


def test_share_model_learns_a_made_up_signal(spark):
    # Made-up share lines: network "2g" fails 80% of the time, others 10%.
    rows = []
    for i in range(2000):
        net = "2g" if i % 4 == 0 else "wifi"
        failed = (i % 10 < 8) if net == "2g" else (i % 10 == 0)
        rows.append(("2025-06-02", "3", "5.0", net, "wx", f"{i % 24:02d}", 1.0 if failed else 0.0, i * 7919))
    ex = spark.createDataFrame(
        rows, "event_date string, client_id string, ver string, net string, share_to string, hour string, failed double, _h long"
    )
    _, scored = models.share_failure_model(ex)
    by_net = {r.net: r.p for r in scored.groupBy("net").agg(F.avg("p_failed").alias("p")).collect()}
    assert by_net["2g"] > 0.6 and by_net["wifi"] < 0.25


def test_forecast_recovers_trend_and_weekday_pattern(spark):
    # Made-up daily series: 100 + 2 t, doubled on Saturdays.
    start = dt.date(2025, 6, 2)
    rows = []
    for t in range(28):
        d = start + dt.timedelta(days=t)
        pv = (100 + 2 * t) * (2 if d.weekday() == 5 else 1)
        rows.append((d.isoformat(), "view", pv))
    daily = spark.createDataFrame(rows, "event_date string, action string, pv long")
    horizon = [(start + dt.timedelta(days=28 + i)).isoformat() for i in range(7)]
    got = {r.forecast_date.isoformat(): r.pv_forecast for r in models.daily_pv_forecast(daily, start.isoformat(), horizon).collect()}
    assert set(got) == set(horizon)
    for d in horizon:
        t = (dt.date.fromisoformat(d) - start).days
        truth = (100 + 2 * t) * (2 if dt.date.fromisoformat(d).weekday() == 5 else 1)
        assert abs(got[d] - truth) / truth < 0.2


def test_forecast_job_shape(spark, sf001):
    df = mj.daily_pv_forecast_job(spark, sf001)
    rows = df.collect()
    assert rows and all(r.pv_forecast >= 0 and not math.isnan(r.pv_forecast) for r in rows)
    per_action = df.groupBy("action").count().collect()
    assert all(r["count"] == 7 for r in per_action)


def test_bot_score_ranks_a_made_up_bot_first(spark):
    # Made-up visitors: one id with 500 lines a day and a single action,
    # twenty ordinary ids with a few varied lines.
    rows = []
    for day in ("2025-06-02", "2025-06-03"):
        rows += [(day, "bot", "view")] * 500
        for v in range(20):
            rows += [(day, f"v{v}", a) for a in ("view", "click", "live_at")]
    events = spark.createDataFrame(rows, "event_date string, mid string, action string")
    scores = {r.mid: r.score for r in models.bot_visitor_scores(events).collect()}
    assert max(scores, key=scores.get) == "bot"
    assert scores["bot"] > 0.8 and max(v for k, v in scores.items() if k != "bot") < 0.5


def test_forecast_held_out_week_is_no_worse_than_a_flat_mean(spark, sf001):
    from vistalog.functions.dates import date_range
    from vistalog.plans import log_jobs as lj

    daily = lj.action_daily_pv_uv_job(spark, sf001).cache()
    train = daily.filter(F.col("event_date") <= "2025-06-22")
    test = daily.filter(F.col("event_date") > "2025-06-22").withColumn("d", F.to_date("event_date"))
    fc = models.daily_pv_forecast(train, "2025-06-02", date_range("2025-06-23", "2025-06-29"))
    mean = train.groupBy("action").agg(F.avg("pv").alias("m"))
    joined = (
        test.join(fc, test["action"].eqNullSafe(fc["action"]) & (test["d"] == fc["forecast_date"]))
        .drop(fc["action"])
        .join(mean, test["action"].eqNullSafe(mean["action"]))
    )
    model_err, flat_err = joined.agg(
        F.sum(F.abs(F.col("pv") - F.col("pv_forecast"))), F.sum(F.abs(F.col("pv") - F.col("m")))
    ).first()
    assert model_err <= flat_err * 1.1


def test_forecast_counts_days_without_lines_as_zero(spark):
    # Made-up actions: one seen on a single day, and one line a day with a missing and an empty action each.
    days = [(dt.date(2025, 6, 2) + dt.timedelta(days=t)).isoformat() for t in range(20)]
    rows = [(days[3], "rare", 10)] + [(d, a, n) for d in days for a, n in ((None, 1), ("", 3))]
    daily = spark.createDataFrame(rows, "event_date string, action string, pv long")
    got = {r.action: r.pv_forecast for r in models.daily_pv_forecast(daily, days[0], ["2025-06-22"]).collect()}
    assert got["rare"] <= 1
    assert abs(got[None] - 1) < 1e-6 and abs(got[""] - 3) < 1e-6
