"""Writers and entry points: text folders, report files, backfills, exports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests import golden
from vistalog import cli
from vistalog.operators import extract
from vistalog.plans import report_jobs
from vistalog.sources.sinks import write_keyword_hits, write_log_lines
from vistalog.operators.articles import keyword_hits


def _write_lines(path, lines):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")


def _read_folder(path):
    out = []
    for f in sorted(os.listdir(path)):
        if f.startswith("part-"):
            with open(os.path.join(path, f), encoding="utf-8") as fh:
                out += fh.read().splitlines()
    return out


def test_kv_extract_entry_point_writes_and_refuses_existing(spark, scratch):
    src = os.path.join(scratch, "logs", "a.log")
    _write_lines(src, golden.LINES)
    out = os.path.join(scratch, "out")
    cli.main(["kv-extract", src, out, "action:click", "mid:u1"])
    assert sorted(_read_folder(out)) == sorted(golden.numbers("12 13"))
    with pytest.raises(Exception):
        cli.main(["kv-extract", src, out, "action:click"])


def test_missing_gid_entry_point(spark, scratch):
    src = os.path.join(scratch, "logs", "a.log")
    _write_lines(src, golden.LINES)
    out = os.path.join(scratch, "out")
    cli.main(["missing-gid", src, out])
    assert sorted(_read_folder(out)) == sorted(golden.numbers("9 11 14 18 22"))


@pytest.mark.parametrize(
    "conditions,expected",
    [
        (["action:view"], "9 18"),
        (["action:live_at"], "7 8 10 22 23"),
        (["action:click", "mid:u1"], "12 13"),
        (["gid:"], "14"),
        (["type:1"], "1 2"),
        (["url:http://h:80/a"], "18"),
        (["action:view", "action:click"], ""),
    ],
)
def test_select_by_kv_golden(spark, conditions, expected):
    df = spark.createDataFrame([(v,) for v in golden.LINES], "value string")
    got = sorted(r.value for r in extract.select_by_kv(df, conditions).collect())
    assert got == sorted(golden.numbers(expected)) if expected else got == []


def test_condition_without_colon_keeps_everything(spark):
    df = spark.createDataFrame([(v,) for v in golden.LINES], "value string")
    assert extract.select_by_kv(df, ["nocolon"]).count() == len(golden.LINES)


def test_view_and_click_counts_golden(spark):
    df = spark.createDataFrame([(v,) for v in golden.LINES], "value string")
    got = {r.action: r.pv for r in extract.action_line_counts(df).collect()}
    assert got == {"view": 2, "click": 7}


def test_scheduled_report_replaces_its_day(spark, scratch):
    src = os.path.join(scratch, "logs", "a.log")
    _write_lines(src, golden.LINES)
    channels = os.path.join(scratch, "channels")
    spark.createDataFrame([(c, True) for c in golden.CHANNELS], "channel_id string, reported boolean").write.parquet(
        channels
    )
    root = os.path.join(scratch, "reports")
    out = report_jobs.run_scheduled_daily_report(spark, src, channels, root, "2024-01-16 00:30:00")
    first = _read_folder(out)
    assert [r.replace("\t", "|") for r in first] == golden.REPORT
    report_jobs.run_scheduled_daily_report(spark, src, channels, root, "2024-01-16 00:30:00")
    assert _read_folder(out) == first


def test_backfill_skips_finished_days(spark, scratch):
    lines = spark.createDataFrame([(v,) for v in golden.LINES], "value string")
    channels = spark.createDataFrame([(c, True) for c in golden.CHANNELS], "channel_id string, reported boolean")
    root = os.path.join(scratch, "backfill")
    done = report_jobs.run_report_backfill(spark, lines, channels, root, "2024-01-14", "2024-01-15")
    assert done == ["2024-01-14", "2024-01-15"]
    day15 = _read_folder(os.path.join(root, "report_date=2024-01-15"))
    assert len(day15) == len(golden.REPORT)
    assert report_jobs.run_report_backfill(spark, lines, channels, root, "2024-01-14", "2024-01-16") == ["2024-01-16"]
    assert _read_folder(os.path.join(root, "report_date=2024-01-15")) == day15
    assert len(_read_folder(os.path.join(root, "report_date=2024-01-16"))) == 14


def test_keyword_export_writes_null_text(spark, scratch):
    # Made-up documents for the keyword fixture.
    docs = spark.createDataFrame(
        [
            ("g1", "a", "apple apple", "pear", "pineapple"),
            ("g2", "b", "Apple", None, "nothing"),
            ("g3", "c", "apple", "apple", "apple"),
            (None, "b", None, None, "a pear"),
        ],
        "gid string, source string, title string, summary string, content string",
    )
    terms = [(1, "apple"), (2, "p.ar"), (3, "plum")]
    hits = keyword_hits(docs, terms, ["a", "b"])
    got = sorted((r.field, r.term_id, r.gid, r.source) for r in hits.collect())
    assert got == sorted(
        [("title", 1, "g1", "a"), ("summary", 2, "g1", "a"), ("content", 1, "g1", "a"), ("content", 2, None, "b")]
    )
    out = os.path.join(scratch, "hits")
    write_keyword_hits(hits, out)
    assert _read_folder(os.path.join(out, "field=content", "term=2")) == ["null\tb"]
    assert not os.path.exists(os.path.join(out, "field=title", "term=3"))


def test_write_log_lines_keeps_lines(spark, scratch):
    df = spark.createDataFrame([(v,) for v in golden.LINES], "value string")
    out = os.path.join(scratch, "copy")
    write_log_lines(df, out)
    back = spark.read.option("lineSep", "\n").text(out)
    assert sorted(r.value for r in back.collect()) == sorted(golden.LINES)
    assert back.filter(F.col("value").contains("\t")).count() > 0


def test_multi_extract_entry_point_writes_one_folder_per_set(spark, scratch):
    src = os.path.join(scratch, "logs", "a.log")
    _write_lines(src, golden.LINES)
    out = os.path.join(scratch, "multi")
    cli.main(["multi-extract", src, out, "clicks=action:click", "clicks=mid:u1", "empty_gid=gid:"])
    assert sorted(_read_folder(os.path.join(out, "extract=clicks"))) == sorted(golden.numbers("12 13"))
    assert _read_folder(os.path.join(out, "extract=empty_gid")) == golden.numbers("14")


def test_quarantine_entry_point_splits_lines(spark, scratch):
    # Made-up rows: one clean line and one of each malformed kind.
    rows = [
        ("2025-06-18 10:00:00\t-\tapp.api.click\taction:view", "f1"),
        ("action:view\tmid:u1", "f1"),
        ("2025-6-18 10:00:00\t-\tapp.api.click\taction:view", "f2"),
        ("2025-06-18 10:00:00\t-\tapp.api.click\tmid:u1", "f2"),
    ]
    table = os.path.join(scratch, "table")
    spark.createDataFrame(rows, "value string, log_file string").withColumn(
        "arrived_at", F.current_timestamp()
    ).write.parquet(table)
    q, c = os.path.join(scratch, "q"), os.path.join(scratch, "c")
    cli.main(["quarantine", table, q, c])
    reasons = sorted(r.reason for r in spark.read.parquet(q).collect())
    assert reasons == ["bad_time", "few_tokens", "no_action"]
    assert [r.value for r in spark.read.parquet(c).collect()] == [rows[0][0]]


def test_scale_settings_size_partitions():
    from vistalog.session import scale_settings

    hundred_tb = 100 * 1024**4
    s = scale_settings(hundred_tb, cores=8000)
    assert int(s["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (256 * 1024**2)
    assert s["spark.sql.adaptive.skewJoin.enabled"] == "true"
    assert int(scale_settings(0, cores=8)["spark.sql.shuffle.partitions"]) == 200


def test_stream_ingest_entry_point_resumes(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _write_lines(os.path.join(landing, "a.log"), golden.LINES[:10])
    table, ckpt = os.path.join(scratch, "table"), os.path.join(scratch, "ckpt")
    cli.main(["stream-ingest", landing, table, ckpt, "--once"])
    _write_lines(os.path.join(landing, "b.log"), golden.LINES[10:])
    cli.main(["stream-ingest", landing, table, ckpt, "--once"])
    rows = spark.read.parquet(table)
    assert rows.count() == len(golden.LINES)
    assert rows.filter("event_date = '2024-01-15'").count() == sum(1 for v in golden.LINES if v.startswith("2024-01-15"))


def test_stream_missing_gid_entry_point(spark, scratch):
    landing = os.path.join(scratch, "landing")
    _write_lines(os.path.join(landing, "a.log"), golden.LINES)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    cli.main(["stream-missing-gid", landing, out, ckpt, "--once"])
    got = sorted(r.value for r in spark.read.option("lineSep", "\n").text(out).collect())
    assert got == sorted(golden.numbers("9 11 14 18 22"))
