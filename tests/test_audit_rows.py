"""Audits and joins over a few log lines, with results worked out by hand.

All lines are made up for the tests; ``|`` stands for a TAB.
"""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest

from vistalog.operators.articles import ARTICLE_COLUMNS
from vistalog.plans import article_jobs, log_jobs

N = "2025-06-18 10:00:00|-|app.api.click"
LINES = [
    N + '|client_id:3|action:view|mid:u1|gid:g1|channel_position:["p","c1","s"]',
    N + '|client_id:3|action:view|mid:u1|gid:g1|channel_position:["p","c1","s"]',
    N + '|client_id:4|action:click|mid:|gid:g1|channel_position:["p","c2","s"]',
    N + '|client_id:4|client_id:3|action:click|gid:null|channel_position:["p","c9"]',
    N + "|action:live_duration|init_module:feed|duration:30|duration:12|mid:u2",
    N + "|action:live_duration|init_module:feed|duration:007|mid:u2",
    N + "|action:live_duration|duration:5.5",
    N + "|action:live_duration|duration:5",
    N + "|action:live_share|status:1|mid:u1",
    N + "|action:live_share|status:0",
    N + "|action:live_share|status:1",
    N + "|action:live_share|status:",
    "2025-06-19 00:00:00|-|APP.API.CLICK|action:live_share",
    "2025-06-19|-|app.api.click |action:view|channel_position:oops|mid:u3|gid:g1",
    "x",
    '2025-06-20 09:00:00|-|app.api.click|client_id:|action:view|channel_position:["p","c3","s"]|mid:u5',
    '2025-06-20 08:59:59|-|t|channel_position:["p","C1","s"]|mid:u7|mid:u8',
]
#: Arrivals other than 1.9 seconds after the server time: at the hour when a line starts to be late, and just before.
ARRIVED = {2: datetime(2025, 6, 19, 1), 3: datetime(2025, 6, 19, 0, 59, 59, 900000)}
CHANNELS = [("c1", None), ("c2", datetime(2025, 6, 18, 10, 0, 1)), ("c3", datetime(2025, 6, 20, 9))]
ARTICLES = [("1", "g1", "old", "100"), ("2", "g1", "new", "200"), ("3", "g2", "other", "100")]

EXPECTED = {
    log_jobs.client_id_mix_job: (
        "event_date string, client_id string, lines bigint, multi bigint",
        [
            ("2025-06-18", "3", 2, 0), ("2025-06-18", "4", 2, 1), ("2025-06-18", None, 8, 0),
            ("2025-06-19", None, 2, 0), ("2025-06-20", "", 1, 0), ("2025-06-20", None, 1, 0), ("x", None, 1, 0),
        ],
    ),
    log_jobs.log_type_daily_counts_job: (
        "event_date string, log_type string, lines bigint, gate_match bigint",
        [
            ("2025-06-18", "app.api.click", 12, 12), ("2025-06-19", "APP.API.CLICK", 1, 1),
            ("2025-06-19", "app.api.click ", 1, 0), ("2025-06-20", "app.api.click", 1, 1), ("2025-06-20", "t", 1, 0),
        ],
    ),
    log_jobs.channel_position_quality_job: (
        "event_date string, action string, class string, lines bigint",
        [
            ("2025-06-18", "view", "ok", 2), ("2025-06-18", "click", "ok", 1), ("2025-06-18", "click", "wrong_size", 1),
            ("2025-06-19", "view", "invalid", 1), ("2025-06-20", "view", "ok", 1),
        ],
    ),
    log_jobs.kv_key_profile_job: (
        "key string, lines bigint, tokens bigint, empty_values bigint, distinct_values bigint",
        [
            ("client_id", 5, 6, 1, 3), ("action", 15, 15, 0, 4), ("mid", 9, 10, 1, 7), ("gid", 5, 5, 0, 2),
            ("channel_position", 7, 7, 0, 6), ("init_module", 2, 2, 0, 1), ("duration", 4, 5, 0, 5), ("status", 4, 4, 1, 3),
        ],
    ),
    log_jobs.repeated_key_audit_job: (
        "value string, key string, occurrences int, first_value string, last_value string",
        [
            (LINES[3].replace("|", "\t"), "client_id", 2, "4", "3"),
            (LINES[4].replace("|", "\t"), "duration", 2, "30", "12"),
            (LINES[16].replace("|", "\t"), "mid", 2, "u7", "u8"),
        ],
    ),
    log_jobs.late_line_audit_job: (
        "event_date string, lines bigint, late_lines bigint, max_delay_seconds bigint",
        [("2025-06-18", 12, 1, 54000), ("2025-06-19", 1, 0, 1), ("2025-06-20", 2, 0, 1)],
    ),
    log_jobs.retired_channel_audit_job: (
        "channel string, status string, lines bigint, visitors bigint",
        [("C1", "unknown", 1, 1), ("c3", "retired", 1, 1)],
    ),
    log_jobs.live_duration_stats_job: (
        "event_date string, init_module string, lines bigint, total bigint, min_duration bigint, max_duration bigint,"
        " mean_duration double",
        [("2025-06-18", "feed", 2, 37, 7, 30, 18.5), ("2025-06-18", "", 1, 5, 5, 5, 5.0)],
    ),
    log_jobs.share_success_rate_daily_job: (
        "event_date string, shares bigint, ok bigint, failed bigint, other bigint, rate double",
        [("2025-06-18", 3, 2, 1, 1, 2 / 3), ("2025-06-19", 0, 0, 0, 1, None)],
    ),
    article_jobs.engagement_by_article_source_job: (
        "event_date string, action string, source string, pv bigint, uv bigint",
        [
            ("2025-06-18", "view", "new", 2, 1), ("2025-06-18", "click", "new", 1, 1), ("2025-06-18", "click", None, 1, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))
    rows = []
    for k, raw in enumerate(LINES):
        try:
            at = datetime.strptime(raw.split("|")[0], "%Y-%m-%d %H:%M:%S") + timedelta(seconds=1.9)
        except ValueError:
            at = datetime(2025, 6, 19)
        rows.append((raw.replace("|", "\t"), "f", str(ARRIVED.get(k, at))))
    lines = spark.createDataFrame(rows, "value string, log_file string, arrived_at string")
    lines.selectExpr("value", "log_file", "cast(arrived_at AS timestamp) AS arrived_at").write.parquet(f"{root}/app_log_lines.parquet")
    channels = spark.createDataFrame([(c, c, str(r) if r else None) for c, r in CHANNELS], "channel_id string, channel_name string, r string")
    channels.selectExpr(
        "channel_id", "channel_name", "'p' AS page_id", "true AS reported",
        "timestamp'2020-01-01' AS created_at", "cast(r AS timestamp) AS retired_at",
    ).write.parquet(f"{root}/app_channels.parquet")
    articles = [{"_id": i, "gid": g, "source": s, "update_time": u} for i, g, s, u in ARTICLES]
    schema = ", ".join(f"{c} string" for c in ARTICLE_COLUMNS)
    spark.createDataFrame([tuple(a.get(c) for c in ARTICLE_COLUMNS) for a in articles], schema).write.parquet(f"{root}/articles.parquet")
    return root


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows_worked_out_by_hand(spark, tables, job):
    schema, rows = EXPECTED[job]
    found = job(spark, tables)
    assert ", ".join(f"{name} {kind}" for name, kind in found.dtypes) == schema
    assert sorted(map(tuple, found.collect()), key=str) == sorted(rows, key=str)
