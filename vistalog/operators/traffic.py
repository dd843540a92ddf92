"""Traffic over days and hours: unusual hours, visitors of any range of days, viewers at one moment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vistalog.functions.kv import sql_literal, strict_server_timestamp

#: A visitor sketch of a day has 2 to this power registers; estimates are then within about 2 % in nearly all cases.
SKETCH_SIZE = 14
SKETCHES = "event_date string, visitors binary"
DAY_SECONDS = 24 * 60 * 60


def _table_of(spark: SparkSession, name: str, values: Sequence[str]) -> DataFrame:
    return spark.range(1).selectExpr(f"explode(array({', '.join(map(sql_literal, values))})) AS {name}")


def unusual_hours(hourly: DataFrame, days: Sequence[str], most: float = 5) -> DataFrame:
    """``event_date, hour, action, pv, usual, unusual`` of every action, day and hour, silent hours included.

    An hour is compared with the same hour and weekday of the other weeks.
    ``usual`` is their median; an hour is unusual when it is further off than
    ``most`` times the usual distance.  That is at least 1 and at least the
    square root of ``usual``, by which counts vary without any cause.
    """
    spark = hourly.sparkSession
    hours = [f"{h:02}" for h in range(24)]
    known = hourly.filter(F.col("action").isNotNull() & F.col("hour").isin(hours) & F.col("event_date").isin(list(days)))
    # A few dozen actions, each with every hour of the days.
    slots = F.array(*[F.lit(d) for d in days])
    grid = known.select("action").distinct().select("action", F.explode(slots).alias("event_date"))
    grid = grid.select("*", F.explode(F.array(*[F.lit(h) for h in hours])).alias("hour"))
    same_hour = Window.partitionBy("action", "hour", F.weekday("event_date"))
    return (
        grid.join(known, ["event_date", "hour", "action"], "left")
        .withColumn("pv", F.coalesce("pv", F.lit(0).cast("bigint")))
        .withColumn("usual", F.median("pv").over(same_hour))
        .withColumn("off", F.abs(F.col("pv") - F.col("usual")))
        .withColumn("spread", F.median("off").over(same_hour))
        .withColumn("unusual", F.col("off") > most * F.greatest(F.lit(1.0), "spread", F.sqrt("usual")))
        .select("event_date", "hour", "action", "pv", "usual", "unusual")
    )


def store_daily_visitors(events: DataFrame, table: str) -> None:
    """Stores one sketch of the visitors of each day of ``events``; only those days are replaced."""
    daily = events.groupBy("event_date").agg(F.hll_sketch_agg("mid", SKETCH_SIZE).alias("visitors"))
    daily.write.partitionBy("event_date").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(table)


def visitor_range_counts(spark: SparkSession, table: str, days: Sequence[str]) -> DataFrame:
    """``start_date, end_date, uv_estimate`` of every range of ``days``, from the stored sketches alone."""
    known = F.array(*map(F.lit, days))

    def from_day(day: str):
        return F.explode(F.filter(known, lambda d: d >= F.col(day))).alias("end_date")

    empty = _table_of(spark, "start_date", days).select("start_date", from_day("start_date"), F.lit(None).cast("binary").alias("visitors"))
    started = F.explode(F.filter(known, lambda d: d <= F.col("event_date"))).alias("start_date")
    sketches = spark.read.schema(SKETCHES).parquet(table).select("event_date", "visitors", started)
    return (
        sketches.select("start_date", from_day("event_date"), "visitors")
        .unionByName(empty)
        .groupBy("start_date", "end_date")
        .agg(F.hll_union_agg("visitors").alias("visitors"))
        .select("start_date", "end_date", F.coalesce(F.hll_sketch_estimate("visitors"), F.lit(0).cast("bigint")).alias("uv_estimate"))
    )


def peak_live_viewers(stays: DataFrame, days: Sequence[str]) -> DataFrame:
    """``event_date, peak_viewers, peak_at``: the most viewers in broadcast rooms at one second of each day.

    ``stays`` holds ``server_time`` (the end) and ``duration`` in seconds, as
    text.  A stay past midnight is cut there; a day then has no more moments to
    compare than it has seconds.
    """
    end = F.timestamp_diff("SECOND", F.lit("1970-01-01").cast("timestamp_ntz"), strict_server_timestamp("server_time"))
    length = F.when(F.col("duration").rlike("^[0-9]+\\z"), F.col("duration").try_cast("bigint"))
    spans = stays.select(end.alias("end"), length.alias("length")).filter(f"end IS NOT NULL AND length BETWEEN 1 AND {DAY_SECONDS}")
    day = F.explode(F.expr(f"sequence((end - length) div {DAY_SECONDS}, (end - 1) div {DAY_SECONDS})"))
    cut = spans.select((F.col("end") - F.col("length")).alias("start"), "end", day.alias("day"))
    moments = (
        cut.selectExpr("day", f"greatest(start, day * {DAY_SECONDS}) AS start", "end")
        .selectExpr("day", f"inline(array(struct(start AS at, 1 AS change), struct(least(end, (day + 1) * {DAY_SECONDS}) AS at, -1 AS change)))")
        .groupBy("day", "at")
        .agg(F.sum("change").alias("change"))
    )
    viewers = F.sum("change").over(Window.partitionBy("day").orderBy("at"))
    peaks = (
        moments.withColumn("viewers", viewers)
        .groupBy(F.date_add(F.lit("1970-01-01").cast("date"), F.col("day").cast("int")).cast("string").alias("event_date"))
        .agg(F.max(F.struct("viewers", -F.col("at"))).alias("peak"))
    )
    at = F.expr("CAST(TIMESTAMP_NTZ '1970-01-01' + make_dt_interval(0, 0, 0, -peak.col2) AS STRING)")
    return _table_of(stays.sparkSession, "event_date", days).join(peaks, "event_date", "left").select(
        "event_date", F.coalesce("peak.viewers", F.lit(0).cast("bigint")).alias("peak_viewers"), at.alias("peak_at")
    )
