"""Article jobs over a table folder, and log jobs that join to the articles.

Each ``*_job(spark, root)`` reads the tables of ``root``; the ``_SQL``
constants restate the results in DuckDB SQL over the raw tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vistalog.functions.dates import date_range
from vistalog.operators import activity, articles
from vistalog.operators.near_duplicates import near_duplicate_clusters
from vistalog.plans.log_sql import PARSED_LINES, first_sql, gated_events, in_list
from vistalog.plans.report_jobs import SPAN_END, SPAN_START
from vistalog.sources.sinks import write_keyword_hits
from vistalog.streaming.tables import latest_version, read_latest, write_version
from vistalog.sources.tables import read_articles, read_articles_table, read_log_lines, read_watch_terms, table_path

EXPORT_SOURCES = ("opencms", "opencms_ops")
ANY_MATCH_SOURCE = "opencms"
SEARCH_COLUMNS = ("gid", "source", "title", "summary", "content")


def _terms(spark: SparkSession, root: str) -> list[tuple[int, str]]:
    return articles.watch_list(read_watch_terms(spark, root))


def keyword_hit_export_job(spark: SparkSession, root: str, sources=EXPORT_SOURCES) -> DataFrame:
    """Matches of watched terms in title, summary and content of chosen sources."""
    docs = read_articles(spark, table_path(root, "articles"), columns=SEARCH_COLUMNS)
    return articles.keyword_hits(docs, _terms(spark, root), list(sources))


def run_keyword_hit_export(
    spark: SparkSession, articles_path: str, terms_path: str, out_dir: str, sources=EXPORT_SOURCES, fmt: str = "parquet"
) -> None:
    """Write ``gid TAB source`` lines to ``out_dir/field=F/term=T`` folders."""
    docs = read_articles(spark, articles_path, fmt=fmt, columns=SEARCH_COLUMNS)
    terms = articles.watch_list(spark.read.parquet(terms_path))
    write_keyword_hits(articles.keyword_hits(docs, terms, list(sources)), out_dir)


def keyword_any_match_job(spark: SparkSession, root: str, source: str = ANY_MATCH_SOURCE) -> DataFrame:
    docs = read_articles(spark, table_path(root, "articles"), columns=("_id",) + SEARCH_COLUMNS)
    return articles.keyword_any(docs, _terms(spark, root), source)


def keyword_hit_counts_job(spark: SparkSession, root: str) -> DataFrame:
    docs = read_articles(spark, table_path(root, "articles"), columns=SEARCH_COLUMNS)
    return articles.keyword_hit_counts(docs, _terms(spark, root))


def article_lookup_batch_job(spark: SparkSession, root: str) -> DataFrame:
    """Update time and streams of every requested article."""
    docs = read_articles_table(spark, root, ("_id", "gid", "news_source", "update_time", "streams"))
    return articles.lookup_documents(docs, spark.read.parquet(table_path(root, "article_requests")))


ARTICLE_LOOKUP_BATCH_SQL = """WITH latest AS (
  SELECT gid, news_source, max({'id': _id, 'update_time': update_time, 'streams': streams}) AS d
  FROM articles GROUP BY gid, news_source
)
SELECT request_id, gid, news_source, d.update_time AS update_time, d.streams AS streams
FROM article_requests JOIN latest USING (gid, news_source)"""


def explode_stream_urls_job(spark: SparkSession, root: str) -> DataFrame:
    return articles.explode_stream_urls(read_articles_table(spark, root, ("_id", "gid", "streams")))


def stream_host_counts_job(spark: SparkSession, root: str) -> DataFrame:
    return articles.stream_host_counts(explode_stream_urls_job(spark, root))


def normalize_update_times_job(spark: SparkSession, root: str) -> DataFrame:
    return articles.normalize_update_times(read_articles_table(spark, root, ("_id", "update_time")))


def article_daily_updates_job(spark: SparkSession, root: str) -> DataFrame:
    return articles.article_daily_updates(read_articles_table(spark, root, ("gid", "source", "update_time")))


def article_snapshot_upsert_job(spark: SparkSession, root: str) -> DataFrame:
    return articles.latest_versions(read_articles_table(spark, root))


SNAPSHOT_SCHEMA = ", ".join(
    f"{c} string" for c in ("gid", "_id", "source", "news_source", "title", "summary", "content", "update_time", "streams")
)


def run_snapshot_upsert(spark: SparkSession, batch_path: str, table: str, batch_id: int, fmt: str = "parquet") -> None:
    """Merge one batch of article documents into the current-article table.

    The table is a folder of versions; a new one is the newest so far with the
    batch upserted (a newer version of a gid replaces it, an older one is
    ignored).  It is numbered ``batch_id``, or next after the newest if that is
    higher.  Feeding batches in any order or twice gives the same table,
    because the merge keeps the greatest version.
    """
    batch = read_articles(spark, batch_path, fmt=fmt)
    newest = latest_version(spark, table)
    current = read_latest(spark, table, SNAPSHOT_SCHEMA)
    write_version(articles.merge_snapshot(current, batch), table, batch_id if newest is None else max(batch_id, newest + 1))


def current_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete version of the current-article table."""
    return read_latest(spark, table, SNAPSHOT_SCHEMA)


def article_duplicate_documents_job(spark: SparkSession, root: str) -> DataFrame:
    return articles.duplicate_documents(read_articles_table(spark, root))


def orphan_gid_audit_job(spark: SparkSession, root: str) -> DataFrame:
    return articles.orphan_gid_audit(read_log_lines(spark, root), read_articles_table(spark, root, ("gid",)))


def near_duplicate_article_clusters_job(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Clusters of current articles whose bodies are near copies (5-word shingles)."""
    snapshot = articles.latest_versions(read_articles_table(spark, root, ("_id", "gid", "update_time", "content")))
    return near_duplicate_clusters(snapshot.select("gid", "content"), threshold)


def _view_click_events(spark, root):
    return activity.gated_activity(read_log_lines(spark, root), date_range(SPAN_START, SPAN_END), ("mid", "gid"))


def engagement_by_article_source_job(spark: SparkSession, root: str) -> DataFrame:
    snapshot = articles.latest_versions(read_articles_table(spark, root, ("_id", "gid", "update_time", "source")))
    return articles.engagement_by_article_source(_view_click_events(spark, root), snapshot)


def top_viewed_articles_job(spark: SparkSession, root: str) -> DataFrame:
    snapshot = articles.latest_versions(read_articles_table(spark, root, ("_id", "gid", "update_time", "title")))
    return articles.top_viewed_articles(_view_click_events(spark, root), snapshot)


# --------------------------------------------------------- DuckDB SQL


def _terms_cte() -> str:
    return "terms AS (SELECT term_id, pattern FROM watch_terms)"


_FIELDS_CTE = "fields AS (SELECT unnest(['title', 'summary', 'content']) AS field)"

_HITS = f"""WITH {_terms_cte()}, {_FIELDS_CTE},
hits AS (
  SELECT a._id, f.field, t.term_id, t.pattern, a.gid, a.source
  FROM articles a, terms t, fields f
  WHERE regexp_matches(CASE f.field WHEN 'title' THEN a.title WHEN 'summary' THEN a.summary
                       ELSE a.content END, t.pattern)
)"""

KEYWORD_HIT_EXPORT_SQL = (
    _HITS + f"\nSELECT field, term_id, pattern, gid, source FROM hits WHERE source IN {in_list(EXPORT_SOURCES)}"
)

KEYWORD_ANY_MATCH_SQL = _HITS + f"\nSELECT DISTINCT _id, gid, source FROM hits WHERE source = '{ANY_MATCH_SOURCE}'"

KEYWORD_HIT_COUNTS_SQL = (
    _HITS
    + """
SELECT t.term_id, f.field, count(h._id) AS docs, count(DISTINCT h.gid) AS gids
FROM terms t CROSS JOIN fields f LEFT JOIN hits h ON h.term_id = t.term_id AND h.field = f.field
GROUP BY t.term_id, f.field"""
)

EXPLODE_STREAM_URLS_SQL = """
WITH a AS (
  SELECT _id, gid, streams,
         CASE WHEN json_valid(streams) AND json_type(streams) = 'ARRAY' THEN 'array'
              WHEN json_valid(streams) AND json_type(streams) = 'OBJECT' THEN 'object'
              ELSE 'invalid' END AS shape
  FROM articles
)
SELECT _id, gid, shape, CAST(i - 1 AS INTEGER) AS pos,
       CASE WHEN json_type(streams, '$[' || (i - 1) || ']') = 'OBJECT'
             AND json_type(streams, '$[' || (i - 1) || '].stream_url') = 'VARCHAR'
            THEN json_extract_string(streams, '$[' || (i - 1) || '].stream_url') END AS stream_url
FROM a, generate_series(1, CAST(json_array_length(streams) AS BIGINT)) t(i)
WHERE shape = 'array' AND json_array_length(streams) > 0
UNION ALL
SELECT _id, gid, shape, NULL::INTEGER, NULL::VARCHAR FROM a
WHERE shape <> 'array' OR json_array_length(streams) = 0"""

STREAM_HOST_COUNTS_SQL = (
    "WITH e AS ("
    + EXPLODE_STREAM_URLS_SQL
    + """
)
SELECT CASE WHEN strpos(stream_url, '://') > 0 THEN lower(regexp_extract(stream_url, '://([^/:]*)', 1)) END AS host,
       count(*) AS urls, count(DISTINCT gid) AS articles
FROM e WHERE stream_url IS NOT NULL GROUP BY 1"""
)

_EPOCH_TS = (
    "CASE WHEN regexp_full_match(update_time, '-?[0-9]+') AND TRY_CAST(update_time AS BIGINT) IS NOT NULL "
    "THEN make_timestamp(TRY_CAST(update_time AS BIGINT) * 1000) END"
)

NORMALIZE_UPDATE_TIMES_SQL = (
    f"SELECT _id, update_time, strftime({_EPOCH_TS}, '%Y-%m-%d %H:%M:%S') AS updated_at FROM articles"
)

ARTICLE_DAILY_UPDATES_SQL = f"""
SELECT CAST({_EPOCH_TS} AS DATE) AS day, source, count(*) AS versions, count(DISTINCT gid) AS gids
FROM articles WHERE ({_EPOCH_TS}) IS NOT NULL GROUP BY 1, 2"""

_RANKED = """
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY gid
    ORDER BY CASE WHEN regexp_full_match(update_time, '[0-9]+') AND TRY_CAST(update_time AS BIGINT) IS NOT NULL
                  THEN 1 ELSE 0 END DESC,
             CASE WHEN regexp_full_match(update_time, '[0-9]+') THEN TRY_CAST(update_time AS BIGINT) END DESC NULLS LAST,
             _id DESC) AS rn
  FROM articles WHERE gid IS NOT NULL
),
snapshot AS (
  SELECT gid, _id, source, news_source, title, summary, content, update_time, streams FROM ranked WHERE rn = 1
)"""

ARTICLE_SNAPSHOT_UPSERT_SQL = "WITH " + _RANKED + "\nSELECT * FROM snapshot"

ARTICLE_DUPLICATE_DOCUMENTS_SQL = """
SELECT min(_id) AS min_id, gid, count(*) AS copies, max(_id) AS max_id FROM articles
GROUP BY gid, source, news_source, title, summary, content, update_time, streams
HAVING count(*) >= 2"""

ORPHAN_GID_AUDIT_SQL = f"""WITH {PARSED_LINES},
g AS (SELECT {first_sql('gid')} AS gid, {first_sql('mid')} AS mid FROM kv)
SELECT gid, count(*) AS lines, count(DISTINCT CASE WHEN mid <> '' THEN mid END) AS visitors
FROM g WHERE gid NOT IN ('', 'null')
  AND gid NOT IN (SELECT gid FROM articles WHERE gid IS NOT NULL)
GROUP BY gid"""

_EV = gated_events(date_range(SPAN_START, SPAN_END), ("mid", "gid"))

ENGAGEMENT_BY_ARTICLE_SOURCE_SQL = (
    _EV
    + ","
    + _RANKED
    + """
SELECT e.event_date, e.action, s.source, count(*) AS pv, count(DISTINCT e.mid) AS uv
FROM ev e LEFT JOIN snapshot s ON s.gid = e.gid AND e.gid NOT IN ('', 'null')
WHERE e.action IN ('view', 'click')
GROUP BY ALL"""
)

TOP_VIEWED_ARTICLES_SQL = (
    _EV
    + ","
    + _RANKED
    + """,
c AS (SELECT event_date, gid, count(*) AS pv FROM ev
      WHERE action IN ('view', 'click') AND gid NOT IN ('', 'null') GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY pv DESC, gid ASC) AS rank FROM c)
SELECT r.event_date, CAST(r.rank AS INTEGER) AS rank, r.gid, r.pv, s.title
FROM r LEFT JOIN snapshot s ON s.gid = r.gid WHERE r.rank <= 10"""
)

NEAR_DUPLICATE_ARTICLE_CLUSTERS_SQL = (
    "WITH RECURSIVE "
    + _RANKED
    + """,
sets AS (
  SELECT gid, list_distinct(list_transform(range(1, len(w) - 3), lambda i: array_to_string(w[i:i + 4], ' '))) AS sh
  FROM (SELECT gid, regexp_extract_all(content, '\\S+') AS w FROM snapshot)
  WHERE len(w) >= 5
),
links AS (
  SELECT a.gid AS a, b.gid AS b FROM sets a JOIN sets b ON a.gid < b.gid
  WHERE 10 * len(list_intersect(a.sh, b.sh)) >= 7 * (len(a.sh) + len(b.sh) - len(list_intersect(a.sh, b.sh)))
),
edges AS (SELECT a, b FROM links UNION ALL SELECT b, a FROM links),
reach(gid, lab) AS (
  SELECT a, a FROM edges
  UNION
  SELECT e.b, r.lab FROM reach r JOIN edges e ON e.a = r.gid
),
comp AS (SELECT gid, min(lab) AS cluster_id FROM reach GROUP BY gid)
SELECT gid, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM comp"""
)
