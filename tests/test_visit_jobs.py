"""Visitor jobs against DuckDB SQL, and on lines made up for the test."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same
from vistalog.operators import visits
from vistalog.plans import visit_jobs

NAMES = ["visitor_sessions", "visitor_retention", "broadcast_engagement", "topic_popularity_daily"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_duckdb_sql(spark, data_root, name, folder):
    root = os.path.join(data_root, folder)
    assert_same(getattr(visit_jobs, f"{name}_job")(spark, root), root, getattr(visit_jobs, f"{name.upper()}_SQL"))


def _events(spark, rows):
    return spark.createDataFrame(
        [(t[:10], t, *rest) for t, *rest in rows],
        "event_date string, server_time string, action string, mid string, gid string, status string",
    )


def test_a_session_ends_after_more_than_thirty_minutes(spark):
    events = _events(spark, [
        ("2025-06-02 23:45:00", "view", "v", "a", ""),
        ("2025-06-03 00:15:00", "click", "v", "b", ""),
        ("2025-06-03 00:15:00", "click", "v", "b", ""),
        ("2025-06-03 00:45:01", "view", "v", "null", ""),
        ("2025-06-03 99:00:00", "view", "v", "a", ""),
        ("2025-06-03 00:00:00", "view", "", "a", ""),
    ])
    assert sorted(map(tuple, visits.visitor_sessions(events).collect())) == [
        ("v", "2025-06-02 23:45:00", "2025-06-03 00:15:00", 3, 2),
        ("v", "2025-06-03 00:45:01", "2025-06-03 00:45:01", 1, 0),
    ]


def test_reactions_count_for_the_room_entered_last(spark):
    events = _events(spark, [
        ("2025-06-02 10:00:00", "bubble_click", "v", "", ""),
        ("2025-06-02 10:01:00", "live_room", "v", "r1", ""),
        ("2025-06-02 10:02:00", "live_room", "v", "r2", ""),
        ("2025-06-02 10:02:00", "live_room", "v", "r3", ""),
        ("2025-06-02 10:02:00", "live_at", "v", "", ""),
        ("2025-06-02 10:03:00", "live_share", "v", "", "1"),
        ("2025-06-02 10:03:00", "live_share", "v", "", "0"),
        ("2025-06-03 10:03:00", "bubble_click", "v", "", ""),
        ("2025-06-02 10:00:00", "live_room", visits.SHARED_VISITOR, "r1", ""),
        ("2025-06-02 10:05:00", "bubble_click", visits.SHARED_VISITOR, "", ""),
    ])
    assert sorted(map(tuple, visits.broadcast_engagement(events).collect())) == [
        ("2025-06-02", "r1", 2, 2, 0, 0, 0),
        ("2025-06-02", "r2", 1, 1, 0, 0, 0),
        ("2025-06-02", "r3", 1, 1, 0, 1, 1),
    ]
