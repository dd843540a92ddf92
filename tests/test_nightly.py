"""The nightly run restates the days that new arrivals touch, and only those."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_same
from vistalog.plans import nightly
from vistalog.sources.tables import read_channels, read_log_lines


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_duckdb_sql(spark, data_root, folder):
    root = os.path.join(data_root, folder)
    assert_same(nightly.nightly_report_refresh_job(spark, root), root, nightly.NIGHTLY_REPORT_REFRESH_SQL)


def test_replaces_only_touched_days(spark, sf0001, scratch):
    lines, channels = read_log_lines(spark, sf0001), read_channels(spark, sf0001)

    def run(day):
        nightly.run_nightly_refresh(lines, channels, f"{scratch}/out", day, "2025-06-02", "2025-06-29")
        return {d: sorted(os.listdir(f"{scratch}/out/{d}")) for d in os.listdir(f"{scratch}/out") if d.startswith("report_date=")}

    before = run("2025-06-10")
    touched = {f"report_date={r.report_date}" for r in nightly.nightly_report_refresh_job(spark, sf0001, "2025-06-20").collect()}
    after = run("2025-06-20")
    assert touched and before.keys() - touched
    assert all(after[day] == before[day] for day in before.keys() - touched)
    assert touched <= after.keys()
