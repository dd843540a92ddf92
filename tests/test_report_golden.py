"""The daily report and its gate on the hand-written log."""

from __future__ import annotations

import os


from tests import golden
from vistalog.operators.gate import gate_daily_events
from vistalog.plans import report
from vistalog.sources.sinks import write_report_tsv


def _lines(spark, lines):
    return spark.createDataFrame([(v,) for v in lines], "value string")


def _channels(spark):
    rows = [(c, True) for c in golden.CHANNELS] + [("ch11", False), ("ch2", True)]
    return spark.createDataFrame(rows, "channel_id string, reported boolean")


def test_gate_rejects_expected_lines(spark):
    kept = gate_daily_events(_lines(spark, golden.LINES), golden.REPORT_DATE)
    got = sorted(r.value for r in kept.collect())
    rejected = set(golden.numbers("4 5 6 7 9 10 11"))
    assert got == sorted(v for v in golden.LINES if v not in rejected)


def _read_report(path):
    files = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    out = []
    for f in files:
        with open(os.path.join(path, f), encoding="utf-8") as fh:
            out += fh.read().splitlines()
    return [r.replace("\t", "|") for r in out]


def test_report_file_matches_golden(spark, scratch):
    rows = report.metric_rows_for_day(
        _lines(spark, golden.LINES), _channels(spark), golden.REPORT_DATE, report.REPORT_METRICS
    )
    out = os.path.join(scratch, "report")
    write_report_tsv(rows.drop("total"), out)
    assert _read_report(out) == golden.REPORT


def test_extended_report_appends_extra_sections(spark, scratch):
    rows = report.metric_rows_for_day(
        _lines(spark, golden.LINES),
        _channels(spark),
        golden.REPORT_DATE,
        report.REPORT_METRICS + report.EXTRA_METRICS,
    )
    out = os.path.join(scratch, "report")
    write_report_tsv(rows, out)
    assert _read_report(out) == golden.REPORT + golden.EXTRA


def test_empty_day_has_fixed_rows(spark):
    rows = report.daily_live_report(_lines(spark, golden.LINES), _channels(spark), "2030-01-01")
    got = rows.collect()
    assert len(got) == 14
    assert all(r.pv == 0 for r in got)
    ext = report.daily_live_report_extended(_lines(spark, golden.LINES), _channels(spark), "2030-01-01")
    assert ext.count() == 15


def test_report_scans_logs_once_without_python(spark):
    lines = _lines(spark, golden.LINES)
    plan = report.daily_live_report_extended(lines, _channels(spark), golden.REPORT_DATE)
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in text and "BatchEvalPython" not in text
    assert text.count("Scan ExistingRDD") + text.count("LocalTableScan") >= 1


def test_duplicated_input_doubles_pv_keeps_uv(spark):
    lines = golden.LINES
    once = {
        (r.metric, r.dimension, r.dim_value): (r.pv, r.uv)
        for r in report.daily_live_report(_lines(spark, lines), _channels(spark), golden.REPORT_DATE).collect()
    }
    twice = {
        (r.metric, r.dimension, r.dim_value): (r.pv, r.uv)
        for r in report.daily_live_report(_lines(spark, lines + lines), _channels(spark), golden.REPORT_DATE).collect()
    }
    assert once.keys() == twice.keys()
    for k, (pv, uv) in once.items():
        assert twice[k][0] == 2 * pv
        assert twice[k][1] == uv


def test_gate_keeps_carriage_return_in_client_id(spark):
    # Made-up lines: a trailing carriage return belongs to the last value.
    lines = [
        "2024-01-15 10:00:00\t-\tapp.api.click\taction:live_at\tclient_id:3\r",
        "2024-01-15 10:00:00\t-\tapp.api.click\tclient_id:3\taction:live_at\r",
        "2024-01-15 10:00:00\t-\tapp.api.click \tclient_id:3\taction:live_at",
    ]
    kept = [r.value for r in gate_daily_events(_lines(spark, lines), golden.REPORT_DATE).collect()]
    assert kept == [lines[1]]
