"""Article jobs on the sf0.01 tables against their DuckDB SQL."""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from vistalog.plans import article_jobs as aj

NAMES = [
    "keyword_hit_export", "keyword_any_match", "keyword_hit_counts", "explode_stream_urls",
    "stream_host_counts", "normalize_update_times", "article_daily_updates", "article_snapshot_upsert",
    "article_duplicate_documents", "orphan_gid_audit", "engagement_by_article_source", "top_viewed_articles",
    "near_duplicate_article_clusters", "article_lookup_batch",
]


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_duckdb_sql(spark, sf001, name):
    job = getattr(aj, f"{name}_job")
    sql = getattr(aj, f"{name.upper()}_SQL")
    assert_same(job(spark, sf001), sf001, sql)


def test_lookup_returns_one_matching_document(spark):
    # Made-up documents: two versions of g1 by the same publisher.
    docs = spark.createDataFrame(
        [
            ("a1", "g1", "P", "1", "[]"),
            ("a2", "g1", "P", "2", '[{"stream_url":"u"}]'),
            ("a3", "g1", "Q", "3", None),
            ("a4", None, "P", "4", None),
        ],
        "_id string, gid string, news_source string, update_time string, streams string",
    )
    from vistalog.operators.articles import lookup_document

    rows = lookup_document(docs, "g1", "P").collect()
    assert len(rows) == 1
    assert (rows[0].gid, rows[0].news_source) == ("g1", "P")
    assert (rows[0].update_time, rows[0].streams) in {("1", "[]"), ("2", '[{"stream_url":"u"}]')}
    assert lookup_document(docs, "g1", "Z").count() == 0
    assert lookup_document(docs, None, "P").count() == 0


def test_stream_shapes(spark):
    # Made-up stream values of every shape.
    docs = spark.createDataFrame(
        [
            ("1", "g1", '[{"stream_url":"u1"},{"x":1}]'),
            ("2", "g2", "[]"),
            ("3", "g3", '{"stream_url":"u"}'),
            ("4", "g4", "bad"),
            ("5", "g5", "5"),
            ("6", "g6", None),
            ("7", "g7", '[{"stream_url":5},{"stream_url":null},"s"]'),
        ],
        "_id string, gid string, streams string",
    )
    from vistalog.operators.articles import explode_stream_urls

    got = sorted((r._id, r.shape, r.pos, r.stream_url) for r in explode_stream_urls(docs).collect())
    assert got == [
        ("1", "array", 0, "u1"),
        ("1", "array", 1, None),
        ("2", "array", None, None),
        ("3", "object", None, None),
        ("4", "invalid", None, None),
        ("5", "invalid", None, None),
        ("6", "invalid", None, None),
        ("7", "array", 0, None),
        ("7", "array", 1, None),
        ("7", "array", 2, None),
    ]


def test_snapshot_merge_is_order_and_batch_independent(spark):
    # Made-up versions of two articles, one with an unreadable time.
    cols = "_id string, gid string, source string, news_source string, title string, summary string, content string, update_time string, streams string"
    rows = [
        ("a", "g1", "s", "n", "t1", None, "c", "100", None),
        ("b", "g1", "s", "n", "t2", None, "c", "200", None),
        ("c", "g1", "s", "n", "t3", None, "c", "2025-01-01 00:00:00", None),
        ("d", "g2", "s", "n", "t4", None, "c", "", None),
        ("e", "g2", "s", "n", "t5", None, "c", None, None),
        ("f", None, "s", "n", "t6", None, "c", "999", None),
    ]
    from vistalog.operators.articles import latest_versions, merge_snapshot

    whole = sorted(latest_versions(spark.createDataFrame(rows, cols)).collect())
    assert [(r.gid, r._id) for r in whole] == [("g1", "b"), ("g2", "e")]
    first = latest_versions(spark.createDataFrame(rows[3:], cols))
    merged = merge_snapshot(first, spark.createDataFrame(rows[:3], cols))
    again = merge_snapshot(merged, spark.createDataFrame(rows, cols))
    assert sorted(again.collect()) == whole


def test_snapshot_upsert_entry_point_batches_in_any_order(spark, scratch, sf001):
    import os

    from vistalog import cli

    docs = spark.read.parquet(f"{sf001}/articles.parquet")
    halves = docs.randomSplit([0.5, 0.5], seed=7)
    paths = []
    for i, part in enumerate(halves):
        path = os.path.join(scratch, f"batch{i}")
        part.write.parquet(path)
        paths.append(path)
    table = os.path.join(scratch, "snapshot")
    # Newer half first, then the older one, then the first batch again.
    cli.main(["snapshot-upsert", paths[1], table, "1"])
    cli.main(["snapshot-upsert", paths[0], table, "2"])
    cli.main(["snapshot-upsert", paths[1], table, "3"])
    got = aj.current_snapshot(spark, table)
    assert_same(got.select(*aj.article_snapshot_upsert_job(spark, sf001).columns), sf001, aj.ARTICLE_SNAPSHOT_UPSERT_SQL)
