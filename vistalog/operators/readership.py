"""Who reads which article: related articles, versions, watched terms and stories.

All jobs take gated lines with ``event_date, action, mid, gid`` as
:func:`vistalog.operators.activity.gated_activity` gives them, and count views
and clicks of lines that name an article.  An absent or empty visitor id counts
as one visitor.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vistalog.functions.kv import strict_server_timestamp
from vistalog.operators.components import settle
from vistalog.operators.visits import SHARED_VISITOR

#: Articles of one reader that a task pairs with all the others.
BLOCK_ARTICLES = 1000
#: Pairs of articles that a task makes, about; it holds each distinct one.
TASK_PAIRS = 1_000_000


def article_reads(events: DataFrame) -> DataFrame:
    """The view and click lines that name an article."""
    return events.filter("action IN ('view', 'click') AND gid NOT IN ('', 'null')")


def _engagement() -> list:
    """Views, clicks and visitors of lines counted before as ``views, clicks`` for each visitor."""
    return [
        F.sum("views").alias("views"),
        F.sum("clicks").alias("clicks"),
        F.count_distinct("mid").alias("visitors"),
    ]


def _per_visitor(reads: DataFrame, *keys: str) -> DataFrame:
    return reads.groupBy(*keys, "mid").agg(
        F.count_if(F.col("action") == "view").alias("views"), F.count_if(F.col("action") == "click").alias("clicks")
    )


def co_viewed_articles(events: DataFrame, k: int = 10) -> DataFrame:
    """``gid, rank, related_gid, shared``: the ``k`` articles that most readers of an article have read, too.

    Ties go to the smaller id.  A reader of many articles gives pairs in
    proportion to their square, so such a reader is split into blocks, and each
    block meets all of the reader's articles in a task of its own.  There are many
    more pairs than reads, so pairs hold numbers in the order of the ids, and the
    number of tasks that make them follows the number of pairs.
    """
    read = settle(
        article_reads(events)
        .filter((F.col("mid") != "") & (F.col("mid") != SHARED_VISITOR))
        .select("mid", "gid")
        .distinct()
    )
    numbers = settle(read.select("gid").distinct().sort("gid").select("gid", F.monotonically_increasing_id().alias("number")))
    articles = F.count(F.lit(1))
    readers = read.groupBy("mid").agg(articles.alias("articles"), F.ceil(articles / BLOCK_ARTICLES).alias("blocks"))
    pairs = readers.agg(F.sum(F.col("articles") * F.col("articles") / 2)).first()[0] or 0
    tasks = max(int(pairs // TASK_PAIRS), read.sparkSession.sparkContext.defaultParallelism)

    sizes = readers.filter("blocks > 1").select("mid", "blocks")
    sized = (
        read.join(numbers, "gid")
        .join(sizes, "mid", "left")
        .select("mid", "number", F.coalesce("blocks", F.lit(1).cast("bigint")).alias("blocks"))
    )
    ones = sized.select("mid", F.expr("pmod(xxhash64(number), blocks)").alias("block"), F.col("number").alias("a"))
    others = sized.select("mid", F.explode(F.expr("sequence(0L, blocks - 1)")).alias("block"), F.col("number").alias("b"))
    shared = (
        ones.repartition(tasks, "mid", "block")
        .join(others, ["mid", "block"])
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("shared"))
    )
    both = F.array(*[F.struct(F.col(x).alias("one"), F.col(y).alias("other")) for x, y in ("ab", "ba")])
    best = Window.partitionBy("one").orderBy(F.desc("shared"), "other")
    return (
        shared.select(F.inline(both), "shared")
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .join(numbers.select("gid", F.col("number").alias("one")), "one")
        .join(numbers.select(F.col("gid").alias("related_gid"), F.col("number").alias("other")), "other")
        .select("gid", "rank", "related_gid", "shared")
    )


def watched_term_traffic(events: DataFrame, hits: DataFrame) -> DataFrame:
    """``event_date, term_id, pattern, views, clicks, visitors`` of the articles that mention a watched term.

    ``hits`` are those of :func:`vistalog.operators.articles.keyword_hits`.  A
    line counts once for a term, however often and where its article mentions it.
    """
    mentioned = hits.filter("gid IS NOT NULL").select("term_id", "pattern", "gid").distinct()
    read = _per_visitor(article_reads(events), "event_date", "gid")
    return read.join(mentioned, "gid").groupBy("event_date", "term_id", "pattern").agg(*_engagement())


def article_version_views(events: DataFrame, docs: DataFrame, days: Sequence[str]) -> DataFrame:
    """``gid, version_time, views, clicks, visitors`` of every stored version while it was the current one.

    A version is a distinct ``update_time`` in epoch milliseconds.  A line
    belongs to the latest version of its article at or before its time; lines
    without a readable time, or older than all versions, belong to none.
    ``days`` are those that the lines may be of.

    Each version holds from its time to the next one's.  It meets the lines by
    article and day, so a line is compared only with the versions of its day,
    and a popular article is spread over its days.
    """
    readable = F.col("update_time").rlike("^[0-9]+\\z")
    versions = (
        docs.filter("gid IS NOT NULL")
        .select("gid", F.when(readable, F.col("update_time").try_cast("bigint")).alias("version_time"))
        .filter("version_time IS NOT NULL")
        .distinct()
        .withColumn("until", F.lead("version_time").over(Window.partitionBy("gid").orderBy("version_time")))
    )
    midnights = ", ".join(f"named_struct('day', '{d}', 'at', unix_millis(to_timestamp('{d} 00:00:00+00:00')))" for d in days)
    day_length = 24 * 60 * 60 * 1000
    current = f"filter(array({midnights}), d -> d.at + {day_length} > version_time AND (until IS NULL OR d.at < until))"
    by_day = versions.select("gid", "version_time", "until", F.explode(F.expr(current)["day"]).alias("event_date"))

    time = F.timestamp_diff("MILLISECOND", F.lit("1970-01-01").cast("timestamp_ntz"), strict_server_timestamp("server_time"))
    lines = article_reads(events).select("event_date", "gid", "mid", "action", time.alias("time")).filter("time IS NOT NULL")
    read = lines.join(by_day, ["gid", "event_date"]).filter("time >= version_time AND (until IS NULL OR time < until)")
    counts = _per_visitor(read, "gid", "version_time").groupBy("gid", "version_time").agg(*_engagement())
    return versions.select("gid", "version_time").join(counts, ["gid", "version_time"], "left").fillna(0, ["views", "clicks", "visitors"])


def first_update_time() -> Column:
    """The smallest readable ``update_time`` of a group of stored versions, in epoch milliseconds."""
    readable = F.col("update_time").rlike("^[0-9]+\\z")
    return F.min(F.when(readable, F.col("update_time").cast("decimal(38,0)")))


def story_reach(events: DataFrame, clusters: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Readership of each story over all its copies, and who published it first.

    ``clusters`` holds ``gid, cluster_id``, ``snapshot`` the current articles with
    their ``news_source`` and, as ``first_time``, the :func:`first_update_time` of
    all their versions.  The first copy is that with the smallest such time, then
    the smallest id.
    """
    copies = clusters.select("gid", "cluster_id")
    published = (
        copies.join(snapshot.select("gid", "news_source", F.col("first_time").alias("time")), "gid", "left")
        .groupBy("cluster_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("news_source").alias("publishers"),
            F.min(F.when(F.col("time").isNotNull(), F.struct("time", "gid", "news_source"))).alias("first"),
        )
    )
    read = _per_visitor(article_reads(events), "gid").join(copies, "gid").groupBy("cluster_id").agg(*_engagement())
    return (
        published.join(read, "cluster_id", "left")
        .fillna(0, ["views", "clicks", "visitors"])
        .select(
            "cluster_id",
            "copies",
            "publishers",
            F.col("first.gid").alias("first_gid"),
            F.col("first.news_source").alias("first_publisher"),
            "views",
            "clicks",
            "visitors",
        )
    )
