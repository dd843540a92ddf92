"""Readership and search jobs against DuckDB SQL, and on rows made up for the test."""

from __future__ import annotations

import os
import re
import time

import pytest

from tests.oracle import assert_same
from vistalog.operators import articles, readership, text_search
from vistalog.plans import readership_jobs

NAMES = ["search_demand_coverage", "co_viewed_articles", "watched_term_traffic", "article_version_views", "story_reach"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_duckdb_sql(spark, data_root, name, folder):
    root = os.path.join(data_root, folder)
    job = getattr(readership_jobs, f"{name}_job")(spark, root)
    assert_same(job, root, getattr(readership_jobs, f"{name.upper()}_SQL"))


def test_words_are_found_as_written(spark):
    fields = {"1": ("a.b c", None), "2": ("aXb", "end of d"), "3": ("xend", ""), "4": (None, None), "5": ("漢字😀 ok", "of")}
    docs = spark.createDataFrame([(i, *texts) for i, texts in fields.items()], "id string, t string, u string")
    words = ["a.b", "b", "end", "end of", "d", " ", "漢字😀 ", "😀", "of", "END", "endof", "bend", "\\", "f d", "long word that no text holds"]
    found = text_search.texts_with_words(docs, spark.createDataFrame([(w,) for w in words], "word string"), "id", ("t", "u"))
    expected = {(w, i) for w in words for i, texts in fields.items() if any(w in (text or "") for text in texts)}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected


@pytest.mark.parametrize("sent", [0, 1000])
def test_texts_are_taken_apart_once(spark, monkeypatch, sent):
    monkeypatch.setattr(text_search, "SENT_RUNS", sent)
    docs = spark.createDataFrame([("1", "some words"), ("2", "other words")], "id string, t string")
    found = text_search.texts_with_words(docs, spark.createDataFrame([("words",), ("me",)], "word string"), "id", ("t",))
    assert sorted(map(tuple, found.collect())) == [("me", "1"), ("words", "1"), ("words", "2")]
    assert "regexp_extract_all" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_blocks_of_a_heavy_reader_meet(spark, monkeypatch):
    monkeypatch.setattr(readership, "BLOCK_ARTICLES", 3)
    rows = [("view", "reader", f"g{i:02}") for i in range(20)] * 2 + [("click", "other", g) for g in ("g03", "g07", "null", "")]
    found = readership.co_viewed_articles(spark.createDataFrame(rows, "action string, mid string, gid string"), k=2).collect()
    assert len(found) == 40
    assert [tuple(r) for r in found if r.gid == "g03"] == [("g03", 1, "g07", 2), ("g03", 2, "g00", 1)]
    assert [r.related_gid for r in found if r.gid == "g00"] == ["g01", "g02"]


def test_equally_related_articles_stand_in_text_order(spark):
    ids = ["10", "9", "B", "a", "é", "漢", " "]
    rows = [("view", mid, gid) for mid in ("x", "y") for gid in ids] * 2 + [("view", None, "a"), ("view", "x", None), ("view", "", "9"), ("view", "x", "null")]
    found = readership.co_viewed_articles(spark.createDataFrame(rows, "action string, mid string, gid string"), k=3).collect()
    expected = {(gid, rank, other, 2) for gid in ids for rank, other in enumerate(sorted(set(ids) - {gid})[:3], 1)}
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    assert readership.co_viewed_articles(spark.createDataFrame([], "action string, mid string, gid string")).count() == 0


def test_pairs_of_articles_are_numbers_in_sized_tasks(spark, monkeypatch):
    monkeypatch.setattr(readership, "TASK_PAIRS", 2)
    events = spark.range(60).selectExpr("'view' AS action", "'m' AS mid", "concat('g', id) AS gid")
    plan = readership.co_viewed_articles(events)._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"Aggregate \[a#\d+L, b#\d+L\]", plan)
    assert re.search(r"RepartitionByExpression \[mid#\d+, block#\d+L\], 900\b", plan)
    assert "concat(g" not in plan


def test_a_line_belongs_to_the_version_of_its_moment(spark):
    midnight = 1748908800000  # 2025-06-03 00:00:00
    docs = spark.createDataFrame(
        [("g", str(midnight)), ("g", str(midnight + 1000)), ("g", str(midnight)), ("g", "bad"), ("old", "5"), (None, "7")],
        "gid string, update_time string",
    )
    times = ["2025-06-02 23:59:59", "2025-06-03 00:00:00", "2025-06-03 00:00:01", "2025-06-04 10:00:00", "2025-06-03 77:00:00"]
    rows = [(t[:10], t, "view", str(i % 3), g) for i, t in enumerate(times) for g in ("g", "old")]
    events = spark.createDataFrame(rows, "event_date string, server_time string, action string, mid string, gid string")
    days = ["2025-06-02", "2025-06-03", "2025-06-04"]
    found = {(r.gid, r.version_time): (r.views, r.clicks, r.visitors) for r in readership.article_version_views(events, docs, days).collect()}
    assert found == {("g", midnight): (1, 0, 1), ("g", midnight + 1000): (2, 0, 2), ("old", 5): (4, 0, 3)}


def test_a_story_reads_stored_versions_once_for_its_publishers(spark, sf001):
    plan = readership_jobs.story_reach_job(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("news_source") and plan.count("Relation [_id") == 1 and plan.count("Relation [") == 2


def test_first_publisher_of_odd_versions(spark):
    cols = "_id string, gid string, update_time string, news_source string"
    rows = [("1", "a", "9", "old"), ("2", "a", "12", "new"), ("3", "b", "10", "x"), ("4", "c", "bad", None), ("5", "d", None, "x"), ("6", None, "1", "y"), ("1", "a", "9", "old")]
    snapshot = articles.latest_versions(spark.createDataFrame(rows, cols), first_time=readership.first_update_time())
    clusters = spark.createDataFrame([("a", "a"), ("b", "a"), ("c", "c"), ("d", "c"), ("gone", "c")], "gid string, cluster_id string")
    reads = [("view", "m", "a"), ("click", "m", "b"), ("view", None, "b"), ("view", "m", None), ("search", "m", "a")]
    events = spark.createDataFrame(reads, "action string, mid string, gid string")
    found = sorted(map(tuple, readership.story_reach(events, clusters, snapshot).collect()))
    assert found == [("a", 2, 2, "a", "new", 2, 1, 1), ("c", 3, 1, None, None, 0, 0, 0)]


def test_long_watch_lists_are_searched_together(spark):
    words = [f"word{i}x" for i in range(10_000)] + ["wor", "a\nb", "Übung", "x#y", "c.t"]
    texts = ["word9999x!", "word9999", "a\nb", "übung", "Übungen", "x#y", "cat", "c", None, "two w", "w ord"]
    docs = spark.createDataFrame([(str(i), "g", "s", text, None) for i, text in enumerate(texts)], "_id string, gid string, source string, t string, u string")
    begun = time.monotonic()
    for skipped, expected in (("", {0, 1, 2, 4, 5, 6}), ("wor", {0, 2, 4, 5, 6})):
        terms = [(i, word) for i, word in enumerate(words) if word != skipped]
        assert {int(r._id) for r in articles.keyword_any(docs, terms, "s", ("t", "u")).collect()} == expected
    assert time.monotonic() - begun < 20
