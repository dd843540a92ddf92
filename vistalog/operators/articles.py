"""Jobs over the article collection: keyword search, streams, snapshots, copies.

Keyword search compiles every watched pattern into one projection, so the
collection is scanned once for all fields and terms and no shuffle is
needed; the watch list is a configuration table that becomes part of the plan.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from vistalog.functions.channel import from_json_sql, stream_shape_sql, with_marked_strings
from vistalog.functions.dates import epoch_millis_text_to_timestamp, format_epoch_millis
from vistalog.functions.kv import first_value, sql_string
from vistalog.operators.text_search import any_of_regex

#: What makes a term more than the characters that it is written in.
SIGNS = re.compile(r"[\\^$.|?*+()\[\]{}]")
TEXT_FIELDS = ("title", "summary", "content")
ARTICLE_COLUMNS = ("_id", "gid", "source", "news_source", "title", "summary", "content", "update_time", "streams")


def watch_list(terms: DataFrame) -> list[tuple[int, str]]:
    """``(term_id, pattern)`` pairs of the watch list, in order of ``term_id``."""
    return [(int(r.term_id), r.pattern) for r in terms.select("term_id", "pattern").orderBy("term_id").collect()]


def _hits_sql(terms: Sequence[tuple[int, str]], fields: Sequence[str]) -> str:
    """One ``CASE`` per (field, term) giving the hit struct or NULL, as SQL text."""
    cases = [
        f"CASE WHEN `{f}` RLIKE {sql_string(pattern)} THEN named_struct('field', {sql_string(f)}, "
        f"'term_id', CAST({int(tid)} AS BIGINT), 'pattern', {sql_string(pattern)}) END"
        for f in fields
        for tid, pattern in terms
    ]
    return f"inline(array_compact(array({', '.join(cases)})))"


def keyword_hits(
    docs: DataFrame,
    terms: Sequence[tuple[int, str]],
    sources: Sequence[str] | None,
    fields: Sequence[str] = TEXT_FIELDS,
) -> DataFrame:
    """One row per (document, field, term) match: ``field, term_id, pattern, gid, source``.

    Patterns are unanchored, case-sensitive Java regular expressions used as
    given; a NULL field matches nothing.  ``sources=None`` searches every
    source.
    """
    picked = docs if sources is None else docs.filter(F.col("source").isin(list(sources)))
    return picked.selectExpr("gid", "source", _hits_sql(terms, fields)).select(
        "field", "term_id", "pattern", "gid", "source"
    )


def keyword_any(
    docs: DataFrame, terms: Sequence[tuple[int, str]], source: str, fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Documents of ``source`` matching any (field, term) pair, each once.

    Terms without signs of a regular expression are searched together, so a long
    list of words costs little more than a short one.
    """
    plain = [pattern for _, pattern in terms if pattern and not SIGNS.search(pattern)]
    patterns = [pattern for _, pattern in terms if not pattern or SIGNS.search(pattern)]
    patterns += [any_of_regex(plain)] if plain else []
    found = F.lit(False)
    for field in fields:
        for pattern in patterns:
            found = found | F.coalesce(F.col(field).rlike(pattern), F.lit(False))
    return docs.filter(F.col("source") == F.lit(source)).filter(found).select("_id", "gid", "source")


def keyword_hit_counts(
    docs: DataFrame, terms: Sequence[tuple[int, str]], fields: Sequence[str] = TEXT_FIELDS
) -> DataFrame:
    """Matching documents and distinct gids per (term, field), zero rows included."""
    hits = keyword_hits(docs, terms, None, fields).select("term_id", "field", "gid", F.lit(1).alias("w"))
    zero = docs.sparkSession.range(1).select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(tid).cast("long").alias("term_id"), F.lit(f).alias("field"))
                    for tid, _ in terms
                    for f in fields
                ]
            )
        )
    ).select("term_id", "field", F.lit(None).cast("string").alias("gid"), F.lit(0).alias("w"))
    return hits.unionByName(zero).groupBy("term_id", "field").agg(
        F.sum("w").cast("long").alias("docs"), F.count_distinct("gid").alias("gids")
    )


def lookup_document(docs: DataFrame, gid: str | None, news_source: str | None) -> DataFrame:
    """At most one document with this gid and publisher: ``gid, news_source, update_time, streams``.

    When several match, the one with the greatest ``_id`` is returned.
    """
    if gid is None or news_source is None:
        return docs.filter(F.lit(False)).select("gid", "news_source", "update_time", "streams")
    return (
        docs.filter((F.col("gid") == F.lit(gid)) & (F.col("news_source") == F.lit(news_source)))
        .orderBy(F.col("_id").desc())
        .limit(1)
        .select("gid", "news_source", "update_time", "streams")
    )


def lookup_documents(docs: DataFrame, requests: DataFrame) -> DataFrame:
    """Answers to many lookups: ``request_id, gid, news_source, update_time, streams``.

    ``requests`` holds ``request_id, gid, news_source``; one without a matching
    document gives no row.  Of several matching documents the one with the
    greatest ``_id`` is taken, as by :func:`lookup_document`.
    """
    keys = ["gid", "news_source"]
    wanted = docs.join(requests.select(*keys), keys, "left_semi")
    latest = wanted.groupBy(*keys).agg(F.max(F.struct("_id", "update_time", "streams")).alias("d"))
    return requests.join(latest, keys).select("request_id", *keys, "d.update_time", "d.streams")


def explode_stream_urls(docs: DataFrame) -> DataFrame:
    """One row per stream of each document: ``_id, gid, shape, pos, stream_url``.

    ``shape`` is ``array``, ``object`` or ``invalid``.  Each array element
    gives a row; ``stream_url`` is read only from object elements whose
    member is a JSON string.  Empty arrays, objects and invalid values give
    one row with NULL ``pos`` and ``stream_url``.
    """
    shaped = docs.select(
        "_id", "gid", F.expr(stream_shape_sql("streams")).alias("shape"), with_marked_strings(F.col("streams")).alias("marked")
    )
    elements = F.expr(f"CASE WHEN shape = 'array' THEN {from_json_sql('marked', 'array<string>')} END")
    exploded = shaped.select("_id", "gid", "shape", F.posexplode_outer(elements).alias("pos", "element"))
    member = F.expr(f"CASE WHEN startswith(element, '{{') THEN {from_json_sql('element', 'sstream_url string')}.sstream_url END")
    return exploded.select("_id", "gid", "shape", F.col("pos").cast("int").alias("pos"), member.alias("url")).select(
        "_id", "gid", "shape", "pos", F.expr("CASE WHEN startswith(url, 's') THEN substring(url, 2) END").alias("stream_url")
    )


def stream_host_counts(streams: DataFrame) -> DataFrame:
    """URLs and distinct articles per streaming host (lower-cased; NULL without ``://``)."""
    url = F.col("stream_url")
    host = F.when(F.instr(url, "://") > 0, F.lower(F.regexp_extract(url, "://([^/:]*)", 1)))
    return (
        streams.filter(url.isNotNull())
        .groupBy(host.alias("host"))
        .agg(F.count(F.lit(1)).alias("urls"), F.count_distinct("gid").alias("articles"))
    )


def normalize_update_times(docs: DataFrame, fmt: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """``_id, update_time`` and ``updated_at``: epoch-millisecond text formatted in UTC."""
    return docs.select("_id", "update_time", format_epoch_millis(F.col("update_time"), fmt).alias("updated_at"))


def article_daily_updates(docs: DataFrame) -> DataFrame:
    """Stored versions and distinct gids per (UTC update day, source)."""
    day = F.to_date(epoch_millis_text_to_timestamp(F.col("update_time")))
    return (
        docs.select(day.alias("day"), "source", "gid")
        .filter(F.col("day").isNotNull())
        .groupBy("day", "source")
        .agg(F.count(F.lit(1)).alias("versions"), F.count_distinct("gid").alias("gids"))
    )


def version_rank(update_time: Column, doc_id: Column) -> Column:
    """Sortable rank of a stored version: readable epoch first, then time, then ``_id``."""
    readable = update_time.rlike("^[0-9]+\\z") & update_time.try_cast("long").isNotNull()
    return F.struct(
        readable.alias("readable"),
        F.when(readable, update_time.try_cast("long")).alias("millis"),
        doc_id.alias("doc_id"),
    )


def latest_versions(docs: DataFrame, **over_all: Column) -> DataFrame:
    """The latest stored version of each non-NULL gid, with the article columns that ``docs`` has.

    ``gid``, ``_id`` and ``update_time`` must be among them.  ``over_all`` are
    aggregates over all versions of a gid, added as columns of those names.

    ``max`` over ``(rank, document)`` is associative, commutative and
    idempotent, so the result is the same for any order or batching of the
    input and for repeated input; it is combined map-side, so a gid with
    many versions costs one row per task before the shuffle.
    """
    columns = [c for c in ARTICLE_COLUMNS if c in docs.columns]
    doc = F.struct(*columns)
    best = F.max(F.struct(version_rank(F.col("update_time"), F.col("_id")).alias("r"), doc.alias("d")))
    return (
        docs.filter(F.col("gid").isNotNull())
        .groupBy("gid")
        .agg(best.alias("b"), *[total.alias(name) for name, total in over_all.items()])
        .select(*[F.col(f"b.d.{c}").alias(c) for c in ["gid", *(c for c in columns if c != "gid")]], *over_all)
    )


def merge_snapshot(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the ``current`` snapshot: newer versions replace."""
    cols = list(ARTICLE_COLUMNS)
    return latest_versions(current.select(*cols).unionByName(batch.select(*cols)))


def duplicate_documents(docs: DataFrame) -> DataFrame:
    """Groups of documents identical in every field but ``_id``."""
    keys = [c for c in ARTICLE_COLUMNS if c != "_id"]
    return (
        docs.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("_id").alias("min_id"), F.max("_id").alias("max_id"))
        .filter(F.col("copies") >= 2)
        .select("min_id", "gid", "copies", "max_id")
    )


def _content_id(line: Column) -> Column:
    g = first_value(line, "gid")
    return F.when(~g.isin("", "null"), g)


def orphan_gid_audit(lines: DataFrame, docs: DataFrame, column: str = "value") -> DataFrame:
    """Content ids in log lines that match no stored article, with lines and visitors.

    Lines are first reduced to one row per content id, so the anti-join with
    the article ids compares two sets of distinct ids.
    """
    line = F.col(column)
    per_gid = (
        lines.select(_content_id(line).alias("gid"), first_value(line, "mid").alias("mid"))
        .filter(F.col("gid").isNotNull())
        .groupBy("gid")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct(F.when(F.col("mid") != F.lit(""), F.col("mid"))).alias("visitors"),
        )
    )
    known = docs.select("gid").filter(F.col("gid").isNotNull()).distinct()
    return per_gid.join(known, "gid", "left_anti")


def engagement_by_article_source(events: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Daily view and click lines and visitors per ingest source of the article.

    Lines are first reduced to distinct ``(day, action, gid, visitor)`` with a
    count, then joined to the snapshot on gid.  A very popular article makes
    one join key hot; adaptive execution splits such a skewed partition.
    """
    gid = F.when(~F.col("gid").isin("", "null"), F.col("gid"))
    reduced = (
        events.filter(F.col("action").isin("view", "click"))
        .select("event_date", "action", gid.alias("gid"), "mid")
        .groupBy("event_date", "action", "gid", "mid")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    sources = snapshot.select("gid", F.col("source").alias("article_source"))
    return (
        reduced.join(sources, "gid", "left")
        .groupBy("event_date", "action", F.col("article_source").alias("source"))
        .agg(F.sum("n").cast("long").alias("pv"), F.count_distinct("mid").alias("uv"))
    )


def top_viewed_articles(events: DataFrame, snapshot: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most viewed or clicked articles per day with their current titles.

    The rank filter lets Spark keep only the top ``k`` rows per day in each
    task before the shuffle, so no task ever holds a whole day of articles.
    """
    gid = F.col("gid")
    counts = (
        events.filter(F.col("action").isin("view", "click") & ~gid.isin("", "null"))
        .groupBy("event_date", "gid")
        .agg(F.count(F.lit(1)).alias("pv"))
    )
    w = Window.partitionBy("event_date").orderBy(F.col("pv").desc(), F.col("gid").asc())
    top = counts.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)
    titles = snapshot.select("gid", "title")
    return top.join(titles, "gid", "left").select(
        "event_date", F.col("rank").cast("int").alias("rank"), "gid", F.col("pv").cast("long").alias("pv"), "title"
    )
