"""Laws that tie the jobs together, checked on the odd tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from vistalog.plans import article_jobs as aj
from vistalog.plans import log_jobs as lj
from vistalog.plans import report_jobs as rj


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


def _rows(spark, odd):
    return spark.read.parquet(f"{odd}/app_log_lines.parquet").count()


def test_gate_audit_accounts_for_every_line(spark, odd):
    audit = {r.reason: r.lines for r in lj.gate_rejection_audit_job(spark, odd).collect()}
    assert sum(audit.values()) == _rows(spark, odd)
    assert audit.get("passed", 0) == lj.gate_daily_events_job(spark, odd).count()


def test_dedup_copies_sum_to_rows(spark, odd):
    total = lj.dedup_log_lines_job(spark, odd).agg(F.sum("copies")).first()[0]
    assert total == _rows(spark, odd)


def test_daily_activity_agrees_with_single_day_metrics(spark, odd):
    day = rj.REPORT_DAY
    daily = {
        r.action: (r.pv, r.uv)
        for r in lj.action_daily_pv_uv_job(spark, odd).filter(F.col("event_date") == day).collect()
    }
    for r in rj.single_action_pv_uv_job(spark, odd).collect():
        if r.pv:
            assert daily[r.metric] == (r.pv, r.uv)
        else:
            assert r.metric not in daily


def test_hourly_counts_sum_to_daily(spark, odd):
    hourly = {
        (r.event_date, r.action): r.pv
        for r in lj.hourly_action_counts_job(spark, odd).groupBy("event_date", "action").agg(F.sum("pv").alias("pv")).collect()
    }
    daily = {(r.event_date, r.action): r.pv for r in lj.action_daily_pv_uv_job(spark, odd).collect()}
    assert hourly == daily


def test_uv_never_exceeds_pv(spark, odd):
    for job in (rj.daily_live_report_extended_job, rj.live_report_all_days_job):
        bad = job(spark, odd).filter(F.col("uv") > F.col("pv")).count()
        assert bad == 0


def test_keyword_any_is_the_export_for_one_source(spark, odd):
    any_ids = {r._id for r in aj.keyword_any_match_job(spark, odd).collect()}
    docs = spark.read.parquet(f"{odd}/articles.parquet")
    export = aj.keyword_hit_export_job(spark, odd, sources=["opencms"])
    gids = {r.gid for r in export.collect()}
    assert {r.gid for r in docs.filter(F.col("_id").isin(list(any_ids) or [""])).collect()} == gids


def test_snapshot_has_one_row_per_gid(spark, odd):
    snap = aj.article_snapshot_upsert_job(spark, odd)
    assert snap.count() == snap.select("gid").distinct().count()
    docs = spark.read.parquet(f"{odd}/articles.parquet")
    assert snap.count() == docs.filter(F.col("gid").isNotNull()).select("gid").distinct().count()
