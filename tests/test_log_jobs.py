"""Extract, audit and activity jobs on the sf0.01 tables against DuckDB SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from vistalog.plans import log_jobs as lj

NAMES = [
    "gate_daily_events", "gate_rejection_audit", "kv_line_extract", "multi_condition_extract",
    "missing_gid_audit", "view_click_line_counts", "relative_day_slice", "channel_events",
    "parse_log_table", "assign_report_week", "client_id_mix", "log_type_daily_counts",
    "channel_position_quality", "kv_key_profile", "repeated_key_audit", "log_line_quarantine",
    "late_line_audit", "dedup_log_lines", "retired_channel_audit", "action_daily_pv_uv",
    "hourly_action_counts", "visitor_daily_activity", "weekly_live_report", "hot_visitor_share",
    "live_duration_stats", "share_success_rate_daily",
]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_duckdb_sql(spark, sf001, name):
    job = getattr(lj, f"{name}_job")
    sql = getattr(lj, f"{name.upper()}_SQL")
    assert_same(job(spark, sf001), sf001, sql)
