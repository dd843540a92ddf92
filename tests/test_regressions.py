"""Small hand-written cases for values, orders and sizes that are easy to get wrong."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vistalog import cli
from vistalog.functions.channel import channel_sql, is_json_sql, position_class_sql
from vistalog.functions.dates import format_epoch_millis
from vistalog.functions.kv import strict_server_timestamp
from vistalog.operators import articles, extract
from vistalog.operators.components import connected_components
from vistalog.plans import article_jobs
from vistalog.sources.tables import read_log_text

POSITIONS = {
    '["p","c","s"]': "ok",
    ' [ "p" , "c" , "s" ] ': "ok",
    '["p","c","s"]["x"]': "invalid",
    '["p","c","s"],1': "invalid",
    '["p","c","s"]]': "invalid",
    '["p","c","s"]} x': "invalid",
    "['p','c','s']": "invalid",
    '["p",NaN,"s"]': "invalid",
    '["p","c",{"a":1,"a":2}]': "ok",
    '{"a":1}}': "invalid",
    "5 xyz": "invalid",
    "5": "not_array",
    '{"a":1}': "not_array",
    "[]": "wrong_size",
    "oops": "invalid",
    "": "absent",
}


def test_only_one_whole_json_value_is_valid(spark):
    rows = spark.createDataFrame([(p,) for p in POSITIONS], "p string")
    got = rows.selectExpr("p", f"{position_class_sql('p')} AS c", f"{is_json_sql('p')} AS v", f"{channel_sql('p')} AS channel")
    for row in got.collect():
        assert row.c == POSITIONS[row.p], row.p
        assert row.v == (row.c not in ("invalid", "absent")), row.p
        assert row.channel == ("c" if row.c == "ok" else ""), row.p


def test_channels_do_not_depend_on_what_ran_before(spark):
    lines = spark.createDataFrame([('channel_position:["p","c1",{"a":1,"a":2}]',), ('channel_position:["p","\\u0063\\u0031","s"]',)], "value string")
    reported = spark.createDataFrame([("c1",)], "reported_channel string")
    before = extract.channel_events(lines, reported).collect()
    articles.explode_stream_urls(spark.createDataFrame([("1", "g", "[]")], "_id string, gid string, streams string")).collect()
    assert len(before) == 2
    assert extract.channel_events(lines, reported).collect() == before


def test_only_strings_are_stream_urls(spark):
    streams = '[{"stream_url":"5"}, {"stream_url":5}, "{\\"stream_url\\":\\"x\\"}", {"a":{"stream_url":"x"}}, {"stream\\u005furl":"s\\"t"}, null]'
    docs = spark.createDataFrame([("1", "g", streams)], "_id string, gid string, streams string")
    assert [r.stream_url for r in articles.explode_stream_urls(docs).orderBy("pos").collect()] == ["5", None, None, None, 's"t', None]


def test_repeated_members_keep_a_stream_array_valid(spark):
    docs = spark.createDataFrame([("1", "g", '[{"stream_url":"u","bitrate":1,"bitrate":2}]')], "_id string, gid string, streams string")
    assert [tuple(r) for r in articles.explode_stream_urls(docs).collect()] == [("1", "g", "array", 0, "u")]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        epochs = {
            "1730611800000": "2024-11-03 05:30:00",
            "1730615400000": "2024-11-03 06:30:00",
            "-1": "1969-12-31 23:59:59",
            "-9223372036854775808": None,
            "x": None,
        }
        rows = spark.createDataFrame([(e,) for e in epochs], "e string").select("e", format_epoch_millis(F.col("e")).alias("t"))
        assert {r.e: r.t for r in rows.collect()} == epochs
        lines = spark.createDataFrame([("2025-03-09 02:30:00\t-\tx",), ("2025-02-30 02:30:00\t-\tx",)], "value string")
        times = lines.select(strict_server_timestamp("value").cast("string").alias("t")).collect()
        assert [r.t for r in times] == ["2025-03-09 02:30:00", None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_carriage_returns_stay_in_raw_lines(spark, scratch):
    with open(f"{scratch}/log.txt", "w", newline="") as out:
        out.write("a\tclient_id:3\r\nb\n")
    assert [r.value for r in read_log_text(spark, scratch).collect()] == ["a\tclient_id:3\r", "b"]
    assert read_log_text(spark, scratch, origin=True).columns == ["value", "log_file", "arrived_at"]


def test_a_sample_does_not_depend_on_splits(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/app_log_lines.parquet")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    found = []
    try:
        for size in (before, "64k"):
            spark.conf.set("spark.sql.files.maxPartitionBytes", size)
            found.append(sorted(extract.sample_lines(lines, 0.05).select("value", "log_file").collect()))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found[0] == found[1]
    assert 0.03 < len(found[0]) / lines.count() < 0.07


def test_long_chains_are_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901), (950, 950), (None, 3)], "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {**{i: 0 for i in range(301)}, 900: 900, 901: 900, 950: 950}


def test_snapshot_batches_in_any_order(spark, scratch):
    def batch(name, *rows):
        table = [(i, g, "s", "n", t, None, None, u, None) for i, g, t, u in rows]
        spark.createDataFrame(table, ", ".join(f"{c} string" for c in articles.ARTICLE_COLUMNS)).write.parquet(f"{scratch}/{name}")
        return f"{scratch}/{name}"

    five = batch("five", ("1", "a", "new", "200"), ("2", "b", "b", "100"))
    three = batch("three", ("3", "a", "old", "100"), ("4", "c", "c", "100"))
    for number, path in ((5, five), (3, three), (5, five)):
        article_jobs.run_snapshot_upsert(spark, path, f"{scratch}/table", number)
    found = {r.gid: r.title for r in article_jobs.current_snapshot(spark, f"{scratch}/table").collect()}
    assert found == {"a": "new", "b": "b", "c": "c"}
    cli.main(["article-lookup", five, "a", "n"])


def test_a_long_watch_list_is_searched_whole(spark):
    docs = spark.createDataFrame([("g", "s", "word7 word3000.", None, None)], "gid string, source string, title string, summary string, content string")
    terms = spark.createDataFrame([(i, f"word{i}\\b") for i in range(3001)], "term_id bigint, pattern string")
    hits = articles.keyword_hits(docs, articles.watch_list(terms), None, ("title",)).collect()
    assert sorted(r.term_id for r in hits) == [7, 3000]
