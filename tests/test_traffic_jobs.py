"""Traffic and funnel jobs against DuckDB SQL, and on rows made up for the test."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from vistalog.operators import traffic, visits
from vistalog.plans import traffic_jobs

NAMES = ["live_viewer_funnel", "unusual_hours", "peak_live_viewers"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_duckdb_sql(spark, data_root, name, folder):
    root = os.path.join(data_root, folder)
    assert_same(getattr(traffic_jobs, f"{name}_job")(spark, root), root, getattr(traffic_jobs, f"{name.upper()}_SQL"))


def test_viewers_follow_the_steps_in_order(spark):
    preview, room, reaction, share = visits.LIVE_STEPS
    paths = {
        "all": [("02 23:00:00", preview), ("03 01:00:00", room), ("03 02:00:00", reaction), ("03 22:59:59", share), ("03 23:00:00", share)],
        "late": [("02 10:00:00", preview), ("02 11:00:00", room), ("03 10:00:01", reaction)],
        "same": [("02 10:00:00", preview), ("02 10:00:00", room)],
        "back": [("02 10:00:00", preview), ("02 11:00:00", reaction), ("02 12:00:00", room), ("02 13:00:00", share)],
        "next": [("03 10:00:00", preview), ("03 09:00:00", room)],
        visits.SHARED_VISITOR: [("02 10:00:00", preview)],
    }
    rows = [(f"2025-06-{t[:2]}", f"2025-06-{t}", action, mid, "1") for mid, path in paths.items() for t, action in path] * 2
    events = spark.createDataFrame(rows, "event_date string, server_time string, action string, mid string, status string")
    found = {(r.event_date[-2:], r.step): r.visitors for r in visits.live_viewer_funnel(events).collect()}
    assert found == {("02", 1): 4, ("02", 2): 3, ("02", 3): 1, ("02", 4): 1, ("03", 1): 1, ("03", 2): 0, ("03", 3): 0, ("03", 4): 0}


def test_ranges_come_from_stored_days(spark, scratch):
    days = ["2025-06-02", "2025-06-03", "2025-06-04"]

    def day(k, first, last):
        return spark.range(first, last).select(F.lit(days[k]).alias("event_date"), F.col("id").cast("string").alias("mid"))

    traffic.store_daily_visitors(day(0, 0, 5000).unionByName(day(1, 0, 10)), f"{scratch}/t")
    traffic.store_daily_visitors(day(1, 4000, 9000), f"{scratch}/t")  # restates one day
    found = {(days.index(r.start_date), days.index(r.end_date)): r.uv_estimate for r in traffic.visitor_range_counts(spark, f"{scratch}/t", days).collect()}
    exact = {(0, 0): 5000, (0, 1): 9000, (0, 2): 9000, (1, 1): 5000, (1, 2): 5000, (2, 2): 0}
    assert found.keys() == exact.keys()
    assert all(abs(found[r] - n) <= 0.05 * n for r, n in exact.items())


def test_range_estimates_are_near_the_exact_counts(spark, sf001):
    events = traffic_jobs._events(spark, sf001, "mid").select("event_date", "mid").distinct().collect()
    found = traffic_jobs.visitor_range_counts_job(spark, sf001).collect()
    assert len(found) == 406
    for row in found:
        exact = len({e.mid for e in events if row.start_date <= e.event_date <= row.end_date})
        assert abs(row.uv_estimate - exact) <= max(0.05 * exact, 2 if exact < 40 else 0)
