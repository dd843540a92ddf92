"""What visitors do over time: sessions, return visits, broadcasts and topics.

All jobs take gated lines as :func:`vistalog.operators.activity.gated_activity`
gives them.  A default device id may send a large part of all lines, so lines
are first counted per visitor and second; a window over one visitor then sees
at most one row for each second, however many lines there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vistalog.functions.kv import strict_server_timestamp

#: The id that devices without one of their own send.
SHARED_VISITOR = "0000000000000000"


def _timed(events: DataFrame) -> DataFrame:
    """Lines with a visitor and a readable time."""
    return events.filter((F.col("mid") != "") & strict_server_timestamp("server_time").isNotNull())


def _named(gid: str = "gid"):
    return ~F.col(gid).isin("", "null")


def visitor_sessions(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``mid, session_start, session_end, events, articles`` of each session.

    A session ends when its visitor sends nothing for more than
    ``gap_minutes``; it may run on across midnight.  ``articles`` counts the
    distinct articles viewed or clicked.
    """
    article = F.when(F.col("action").isin("view", "click") & _named(), F.col("gid"))
    seen = _timed(events).groupBy("mid", "server_time", article.alias("article")).agg(F.count(F.lit(1)).alias("n"))
    in_order = Window.partitionBy("mid").orderBy("server_time")
    time, before = F.col("server_time"), F.lag("server_time").over(in_order)
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    goes_on = time.cast("timestamp_ntz") <= before.cast("timestamp_ntz") + gap
    started = (
        seen.select("mid", "server_time")
        .distinct()
        .withColumn("opens", F.when(~F.coalesce(goes_on, F.lit(False)), time))
        .select("mid", "server_time", F.last("opens", ignorenulls=True).over(in_order).alias("session_start"))
    )
    return (
        seen.join(started, ["mid", "server_time"])
        .groupBy("mid", "session_start")
        .agg(
            F.max("server_time").alias("session_end"),
            F.sum("n").alias("events"),
            F.count_distinct("article").alias("articles"),
        )
    )


def visitor_retention(events: DataFrame, last_day: str) -> DataFrame:
    """``cohort_date, day_number, cohort_size, visitors, retention`` up to ``last_day``.

    A cohort is the visitors first seen on one day.  Days on which none of
    them came back are listed with 0 visitors.
    """
    days = events.filter("mid <> ''").select("mid", "event_date").distinct()
    first = F.min("event_date").over(Window.partitionBy("mid"))  # at most one row a day for each visitor
    returns = (
        days.withColumn("cohort_date", first)
        .groupBy("cohort_date", F.datediff("event_date", "cohort_date").alias("day_number"))
        .agg(F.count(F.lit(1)).alias("visitors"))
    )
    by_day = F.map_from_entries(F.collect_list(F.struct("day_number", "visitors"))).alias("by_day")
    numbers = F.sequence(F.lit(0), F.datediff(F.lit(last_day), F.col("cohort_date")))
    return (
        returns.groupBy("cohort_date")
        .agg(by_day)
        .select("cohort_date", "by_day", F.explode(numbers).alias("day_number"))
        .select(
            "cohort_date",
            "day_number",
            F.try_element_at("by_day", F.lit(0)).alias("cohort_size"),
            F.coalesce(F.try_element_at("by_day", F.col("day_number")), F.lit(0).cast("long")).alias("visitors"),
        )
        .withColumn("retention", F.col("visitors") / F.col("cohort_size"))
    )


def broadcast_engagement(events: DataFrame) -> DataFrame:
    """``event_date, gid, visits, visitors, reactions, mentions, shares`` of each broadcast room.

    Reactions, mentions and shares name no room.  They count for the one that
    their visitor entered last on that day; of rooms entered in the same
    second, for the greatest id.  Those of :data:`SHARED_VISITOR` count for none.
    """
    action = F.col("action")
    room = F.when((action == "live_room") & _named(), F.col("gid"))
    kinds = {
        "reactions": action == "bubble_click",
        "mentions": action == "live_at",
        "shares": (action == "live_share") & (F.col("status") == "1"),
    }
    seen = (
        _timed(events)
        .groupBy("event_date", "mid", "server_time", room.alias("gid"))
        .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(is_kind).alias(k) for k, is_kind in kinds.items()])
    )
    visits = (
        seen.filter("gid IS NOT NULL")
        .groupBy("event_date", "gid")
        .agg(F.sum("n").alias("visits"), F.count_distinct("mid").alias("visitors"))
    )
    so_far = Window.partitionBy("event_date", "mid").orderBy("server_time")
    credited = (
        seen.filter(F.col("mid") != SHARED_VISITOR)
        .groupBy("event_date", "mid", "server_time")
        .agg(F.max("gid").alias("entered"), *[F.sum(k).alias(k) for k in kinds])
        .withColumn("gid", F.last("entered", ignorenulls=True).over(so_far))
        .groupBy("event_date", "gid")
        .agg(*[F.sum(k).alias(k) for k in kinds])
    )
    return visits.join(credited, ["event_date", "gid"], "left").select(
        "event_date", "gid", "visits", "visitors", *[F.coalesce(k, F.lit(0)).alias(k) for k in kinds]
    )


def topic_popularity(events: DataFrame) -> DataFrame:
    """``event_date, tag, broadcasts, clicks, clickers`` of each topic tag; a line counts once for a tag."""
    tags = F.array_distinct(F.split("topic_tag", ";"))
    clicked = F.col("action") == "live_topic_click"
    return (
        events.filter(F.col("action").isin("live_numbers", "live_topic_click"))
        .select("event_date", "action", "mid", F.explode(tags).alias("tag"))
        .filter("tag <> ''")
        .groupBy("event_date", "tag")
        .agg(
            F.count_if(~clicked).alias("broadcasts"),
            F.count_if(clicked).alias("clicks"),
            F.count_distinct(F.when(clicked, F.col("mid"))).alias("clickers"),
        )
    )


#: From the preview of a broadcast to sharing it.
LIVE_STEPS = ("live_preview_entrance_click", "live_room", "bubble_click", "live_share")


def live_viewer_funnel(events: DataFrame, hours: int = 24) -> DataFrame:
    """``event_date, step, action, visitors``: how many go on from one of :data:`LIVE_STEPS` to the next.

    A path begins with the first step and takes later lines of the same visitor
    in order, each at a later second, within ``hours``.  It counts for the day on
    which it begins.  A share must have succeeded.

    Walking back in time, every line learns when the rest of its path can end at
    the earliest, so a visitor's lines are sorted and passed once for each step.
    """
    time = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), strict_server_timestamp("server_time"))
    wanted = F.col("action").isin(*LIVE_STEPS) & ((F.col("action") != LIVE_STEPS[3]) | (F.col("status") == "1"))
    step = F.array_position(F.array(*map(F.lit, LIVE_STEPS)), F.col("action")).cast("int")
    seen = (
        _timed(events)
        .filter(wanted & (F.col("mid") != SHARED_VISITOR))
        .select("event_date", "mid", step.alias("step"), time.alias("t"))
        .distinct()
        .withColumn("reach", F.array("t"))
    )
    # reach[k] is the earliest second at which a path from this line is k steps further.
    later = Window.partitionBy("mid").orderBy(F.desc("t")).rangeBetween(Window.unboundedPreceding, -1)
    for at in (3, 2, 1):
        following = F.min(F.when(F.col("step") == at + 1, F.col("reach"))).over(later)
        reach = F.concat(F.array("t"), F.coalesce(following, F.array()))
        seen = seen.withColumn("reach", F.when(F.col("step") == at, reach).otherwise(F.col("reach")))
    in_time = F.size(F.filter("reach", lambda t: t <= F.col("t") + hours * 3600))
    return (
        seen.filter("step = 1")
        .groupBy("event_date", "mid")
        .agg(F.max(in_time).alias("reached"))
        .groupBy("event_date")
        .agg(*[F.count_if(F.col("reached") >= k).alias(f"s{k}") for k in range(1, 5)])
        .select("event_date", F.inline(F.array(*[
            F.struct(F.lit(k).alias("step"), F.lit(action).alias("action"), F.col(f"s{k}").alias("visitors"))
            for k, action in enumerate(LIVE_STEPS, 1)
        ])))
    )
