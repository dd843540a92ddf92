"""Readership and search jobs over a table folder, with DuckDB SQL that restates their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vistalog.functions.dates import date_range
from vistalog.operators import activity, articles, readership, text_search
from vistalog.operators.components import settle
from vistalog.operators.visits import SHARED_VISITOR
from vistalog.plans import article_jobs
from vistalog.plans.log_sql import gated_events, strict_time_sql
from vistalog.plans.report_jobs import SPAN_END, SPAN_START
from vistalog.sources.tables import read_articles_table, read_log_lines

SPAN = date_range(SPAN_START, SPAN_END)


def _events(spark: SparkSession, root: str, *keys: str) -> DataFrame:
    return activity.gated_activity(read_log_lines(spark, root), SPAN, keys)


def search_demand_coverage_job(spark: SparkSession, root: str) -> DataFrame:
    """What visitors search for, and how many current articles mention it."""
    columns = ("_id", "gid", "update_time", "title", "summary", "content")
    snapshot = settle(articles.latest_versions(read_articles_table(spark, root, columns)))
    return text_search.search_demand(_events(spark, root, "mid", "kw"), snapshot)


def co_viewed_articles_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten articles that readers of each article have read most often, too."""
    return readership.co_viewed_articles(_events(spark, root, "mid", "gid"))


def watched_term_traffic_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily readership of the articles that mention each watched term."""
    return readership.watched_term_traffic(_events(spark, root, "mid", "gid"), article_jobs.keyword_hit_export_job(spark, root))


def article_version_views_job(spark: SparkSession, root: str) -> DataFrame:
    """Readership of each article version while it was current."""
    docs = read_articles_table(spark, root, ("gid", "update_time"))
    return readership.article_version_views(_events(spark, root, "mid", "gid"), docs, SPAN)


def story_reach_job(spark: SparkSession, root: str) -> DataFrame:
    """Readership of each story over all its reposted copies."""
    docs = read_articles_table(spark, root, ("_id", "gid", "update_time", "news_source"))
    clusters = article_jobs.near_duplicate_article_clusters_job(spark, root)
    snapshot = articles.latest_versions(docs, first_time=readership.first_update_time())
    return readership.story_reach(_events(spark, root, "mid", "gid"), clusters, snapshot)


_READS = "action IN ('view', 'click') AND gid NOT IN ('', 'null')"
_COUNTS = """count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'click') AS clicks,
       count(DISTINCT mid) AS visitors"""

SEARCH_DEMAND_COVERAGE_SQL = f"""{gated_events(SPAN, ("mid", "kw"))},
asked AS (
  SELECT kw, count(*) AS searches, count(DISTINCT mid) AS visitors FROM ev WHERE action = 'search' AND kw <> '' GROUP BY kw
),
snapshot AS ({article_jobs.ARTICLE_SNAPSHOT_UPSERT_SQL})
SELECT kw, searches, visitors, count(gid) AS articles FROM asked
LEFT JOIN snapshot ON contains(title, kw) OR contains(summary, kw) OR contains(content, kw)
GROUP BY kw, searches, visitors"""

CO_VIEWED_ARTICLES_SQL = f"""{gated_events(SPAN, ("mid", "gid"))},
reads AS (SELECT DISTINCT mid, gid FROM ev WHERE {_READS} AND mid NOT IN ('', '{SHARED_VISITOR}')),
pairs AS (
  SELECT a.gid, b.gid AS related_gid, count(*) AS shared FROM reads a JOIN reads b ON a.mid = b.mid AND a.gid <> b.gid
  GROUP BY a.gid, b.gid
)
SELECT gid, CAST(row_number() OVER best AS INTEGER) AS rank, related_gid, shared FROM pairs
WINDOW best AS (PARTITION BY gid ORDER BY shared DESC, related_gid) QUALIFY row_number() OVER best <= 10"""

WATCHED_TERM_TRAFFIC_SQL = f"""{gated_events(SPAN, ("mid", "gid"))},
terms_of AS (SELECT DISTINCT term_id, pattern, gid FROM ({article_jobs.KEYWORD_HIT_EXPORT_SQL}) WHERE gid IS NOT NULL)
SELECT event_date, term_id, pattern, {_COUNTS}
FROM ev JOIN terms_of USING (gid) WHERE {_READS} GROUP BY event_date, term_id, pattern"""

ARTICLE_VERSION_VIEWS_SQL = f"""{gated_events(SPAN, ("mid", "gid"))},
versions AS (
  SELECT DISTINCT gid, TRY_CAST(update_time AS BIGINT) AS version_time FROM articles
  WHERE gid IS NOT NULL AND regexp_full_match(update_time, '[0-9]+') AND TRY_CAST(update_time AS BIGINT) IS NOT NULL
),
reads AS (SELECT gid, mid, action, epoch_ms({strict_time_sql('toks[1]')}) AS t FROM ev WHERE {_READS}),
met AS (SELECT r.*, v.version_time FROM reads r ASOF JOIN versions v ON r.gid = v.gid AND r.t >= v.version_time)
SELECT v.gid, v.version_time, count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'click') AS clicks, count(DISTINCT mid) AS visitors
FROM versions v LEFT JOIN met m ON m.gid = v.gid AND m.version_time = v.version_time GROUP BY v.gid, v.version_time"""

STORY_REACH_SQL = f"""{gated_events(SPAN, ("mid", "gid"))},
clusters AS ({article_jobs.NEAR_DUPLICATE_ARTICLE_CLUSTERS_SQL}),
current AS ({article_jobs.ARTICLE_SNAPSHOT_UPSERT_SQL}),
firsts AS (
  SELECT gid, min(CAST(update_time AS HUGEINT)) AS t FROM articles WHERE regexp_full_match(update_time, '[0-9]+') GROUP BY gid
),
stories AS (
  SELECT cluster_id, count(*) AS copies, count(DISTINCT news_source) AS publishers,
         min({{'t': t, 'gid': gid}}) FILTER (WHERE t IS NOT NULL).gid AS first_gid
  FROM clusters LEFT JOIN current USING (gid) LEFT JOIN firsts USING (gid) GROUP BY cluster_id
),
reads AS (
  SELECT cluster_id, {_COUNTS} FROM ev JOIN clusters USING (gid) WHERE {_READS} GROUP BY cluster_id
)
SELECT s.cluster_id, copies, publishers, first_gid, c.news_source AS first_publisher, coalesce(views, 0) AS views,
       coalesce(clicks, 0) AS clicks, coalesce(visitors, 0) AS visitors
FROM stories s LEFT JOIN current c ON c.gid = first_gid LEFT JOIN reads r ON r.cluster_id = s.cluster_id"""
