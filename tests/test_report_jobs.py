"""Report jobs on the sf0.01 tables against their DuckDB SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from vistalog.plans import report_jobs as rj

CASES = [
    (rj.daily_live_report_job, rj.DAILY_LIVE_REPORT_SQL),
    (rj.daily_live_report_extended_job, rj.DAILY_LIVE_REPORT_EXTENDED_SQL),
    (rj.live_numbers_breakdown_job, rj.LIVE_NUMBERS_BREAKDOWN_SQL),
    (rj.channel_click_pv_uv_job, rj.CHANNEL_CLICK_PV_UV_SQL),
    (rj.channel_view_pv_uv_job, rj.CHANNEL_VIEW_PV_UV_SQL),
    (rj.bubble_click_pv_uv_job, rj.BUBBLE_CLICK_PV_UV_SQL),
    (rj.single_action_pv_uv_job, rj.SINGLE_ACTION_PV_UV_SQL),
    (rj.share_status_pv_uv_job, rj.SHARE_STATUS_PV_UV_SQL),
    (rj.beauty_level_counts_job, rj.BEAUTY_LEVEL_COUNTS_SQL),
    (rj.tab_click_counts_job, rj.TAB_CLICK_COUNTS_SQL),
    (rj.live_room_pv_uv_job, rj.LIVE_ROOM_PV_UV_SQL),
    (rj.live_duration_by_module_job, rj.LIVE_DURATION_BY_MODULE_SQL),
    (rj.live_report_all_days_job, rj.LIVE_REPORT_ALL_DAYS_SQL),
    (rj.scheduled_daily_report_job, rj.SCHEDULED_DAILY_REPORT_SQL),
    (rj.report_day_over_day_job, rj.REPORT_DAY_OVER_DAY_SQL),
    (rj.channel_daily_pv_uv_job, rj.CHANNEL_DAILY_PV_UV_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_duckdb_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sf001, sql)
