"""Models over the gated logs: share failures, daily forecasts, bot-like visitors.

All three run as Spark jobs: Spark ML for the classifier, grouped SQL
aggregates (``regr_slope``/``regr_intercept``, averages per weekday) for the
forecast, and per-visitor aggregates with global approximate quantiles for
the bot score.  Nothing collects rows to the driver except a handful of
fitted scalars.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistalog.operators.components import settle

SHARE_FEATURES = ("client_id", "ver", "net", "share_to", "hour")


def _category(c, name: str | None = None):
    # An empty attribute value is its own category, named so that encoders
    # can label it.
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col == F.lit(""), F.lit("(empty)")).otherwise(col).alias(name or c)


def share_examples(events: DataFrame) -> DataFrame:
    """Gated share lines with a logged outcome as ``features..., failed``.

    ``events`` holds gated lines with ``action``, ``status`` and the feature
    keys read by their first token, plus ``server_time``.
    """
    return (
        events.filter((F.col("action") == "live_share") & F.col("status").isin("1", "0"))
        .select(
            "event_date",
            *[_category(c) for c in ("client_id", "ver", "net", "share_to")],
            _category(F.substring("server_time", 12, 2), "hour"),
            (F.col("status") == "0").cast("double").alias("failed"),
            F.xxhash64("server_time", "mid", "ver", "net", "share_to").alias("_h"),
        )
    )


def share_failure_model(examples: DataFrame, test_share: float = 0.2, reg: float = 0.3):
    """Fit a logistic regression on a hash split; return ``(model, scored test rows)``.

    The split is by a hash of each line's content, so it is repeatable and
    independent of partitioning.  Unseen categories in the test rows map to
    an extra "unknown" slot.
    """
    examples = settle(examples)
    buckets = 1000
    cut = int(buckets * (1 - test_share))
    bucket = F.pmod(F.col("_h"), F.lit(buckets))
    train = examples.filter(bucket < cut)
    test = examples.filter(bucket >= cut)
    indexer = StringIndexer(
        inputCols=list(SHARE_FEATURES),
        outputCols=[f"{c}_i" for c in SHARE_FEATURES],
        handleInvalid="keep",
        stringOrderType="alphabetAsc",
    )
    encoder = OneHotEncoder(
        inputCols=[f"{c}_i" for c in SHARE_FEATURES],
        outputCols=[f"{c}_v" for c in SHARE_FEATURES],
        handleInvalid="keep",
    )
    assembler = VectorAssembler(inputCols=[f"{c}_v" for c in SHARE_FEATURES], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="failed", regParam=reg, maxIter=50)
    model = Pipeline(stages=[indexer, encoder, assembler, lr]).fit(train)
    scored = model.transform(test).select(
        "event_date",
        *SHARE_FEATURES,
        "failed",
        F.get(vector_to_array("probability"), 1).alias("p_failed"),
        F.col("prediction").alias("predicted_failed"),
    )
    return model, scored


FORECAST_MODELS = ("flat", "weekday", "trend_weekday")


def _fit(days: DataFrame) -> DataFrame:
    """Per action: mean, linear trend and weekday means of ``days`` (t, dow, pv)."""
    fit = days.groupBy("action").agg(
        F.avg("pv").alias("mean_pv"),
        F.regr_slope("pv", "t").alias("slope"),
        F.regr_intercept("pv", "t").alias("intercept"),
    )
    weekday = days.groupBy("action", "dow").agg(F.avg("pv").alias("dow_pv"))
    return fit, weekday


def _predict(rows: DataFrame, fit: DataFrame, weekday: DataFrame) -> DataFrame:
    """Add one prediction column per candidate model to ``rows`` (action, t, dow)."""
    j = rows.join(fit, "action").join(weekday, ["action", "dow"], "left")
    factor = F.when(F.col("mean_pv") > 0, F.coalesce(F.col("dow_pv") / F.col("mean_pv"), F.lit(1.0))).otherwise(1.0)
    trend = F.coalesce(F.col("intercept") + F.col("slope") * F.col("t"), F.col("mean_pv"))
    return j.select(
        *rows.columns,
        F.col("mean_pv").alias("flat"),
        (F.col("mean_pv") * factor).alias("weekday"),
        F.greatest(F.lit(0.0), trend * factor).alias("trend_weekday"),
    )


def daily_pv_forecast(daily: DataFrame, span_start: str, horizon: Sequence[str], holdout_days: int = 7) -> DataFrame:
    """Forecast each action's daily lines on the ``horizon`` dates, choosing the model by backtest.

    Candidates per action: the flat mean, the mean times a weekday factor,
    and a linear trend (``regr_slope``/``regr_intercept``) times the weekday
    factor.  Each is fitted on the history before the last ``holdout_days``
    days and scored by absolute error on those days; the best one is refitted
    on the whole history and forecasts the horizon.  The history runs from
    ``span_start`` to the day before the horizon.  ``daily`` holds
    ``event_date, action, pv``, one row per day an action was seen; on its other
    days it had 0 lines.  Lines without an action (NULL) are forecast apart
    from those with an empty one.
    """
    first = F.to_date(F.lit(span_start))
    last = F.date_sub(F.to_date(F.lit(min(horizon))), 1)
    # A missing action gets a key of its own, so that joins keep it.
    seen = daily.select(
        F.coalesce(F.concat(F.lit("="), "action"), F.lit("")).alias("action"), F.to_date("event_date").alias("day"), "pv"
    )
    calendar = seen.select("action").distinct().select("action", F.explode(F.sequence(first, last)).alias("day"))
    marked = settle(
        calendar.join(seen, ["action", "day"], "left").select(
            "action",
            F.datediff("day", first).alias("t"),
            F.dayofweek("day").alias("dow"),
            F.coalesce("pv", F.lit(0)).cast("double").alias("pv"),
            (F.col("day") > F.date_sub(last, holdout_days)).alias("held"),
        )
    )
    days = marked.drop("held")
    fit_v, weekday_v = _fit(marked.filter(~F.col("held")).select("action", "t", "dow", "pv"))
    scored = _predict(marked.filter("held").select("action", "t", "dow", "pv"), fit_v, weekday_v)
    errors = scored.groupBy("action").agg(*[F.sum(F.abs(F.col(m) - F.col("pv"))).alias(m) for m in FORECAST_MODELS])
    best = F.when(F.col("flat") <= F.least(F.col("weekday"), F.col("trend_weekday")), F.lit("flat")).when(
        F.col("weekday") <= F.col("trend_weekday"), F.lit("weekday")
    ).otherwise(F.lit("trend_weekday"))
    choice = errors.select("action", best.alias("model"))

    fit, weekday = _fit(days)
    ahead = fit.select("action", F.explode(F.array(*[F.lit(d) for d in horizon])).alias("forecast_date")).select(
        "action",
        "forecast_date",
        F.datediff(F.to_date("forecast_date"), F.to_date(F.lit(span_start))).alias("t"),
        F.dayofweek(F.to_date("forecast_date")).alias("dow"),
    )
    predicted = _predict(ahead, fit, weekday).join(choice, "action", "left")
    value = (
        F.when(F.col("model") == "weekday", F.col("weekday"))
        .when(F.col("model") == "trend_weekday", F.col("trend_weekday"))
        .otherwise(F.col("flat"))
    )
    return predicted.select(
        F.when(F.col("action") != "", F.substring("action", 2, 2**31 - 1)).alias("action"),
        F.to_date("forecast_date").alias("forecast_date"),
        F.coalesce(F.col("model"), F.lit("flat")).alias("model"),
        F.greatest(F.lit(0.0), value).alias("pv_forecast"),
    )


def bot_visitor_scores(events: DataFrame) -> DataFrame:
    """Score visitors by how automated or shared their traffic looks (0 to 1).

    Per visitor: active days, lines, lines per active day, the largest share
    of one day's lines, and action variety.  The score rises with lines per
    day relative to the population's median and 99th percentile (global
    approximate quantiles), with the largest daily share, and with low
    action variety; the empty id (lines without a visitor id) is scored too.
    """
    per_day = events.groupBy("event_date", "mid").agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("action").alias("acts")
    )
    day_totals = per_day.groupBy("event_date").agg(F.sum("n").alias("day_total"))
    with_share = per_day.join(F.broadcast(day_totals), "event_date").withColumn(
        "share", F.col("n") / F.col("day_total")
    )
    visitors = with_share.groupBy("mid").agg(
        F.countDistinct("event_date").alias("days"),
        F.sum("n").alias("lines"),
        F.max("share").alias("max_day_share"),
        F.max("acts").alias("max_actions"),
    ).withColumn("lines_per_day", F.col("lines") / F.col("days"))
    visitors = settle(visitors)
    q = visitors.agg(F.percentile_approx(F.log1p("lines_per_day"), [0.5, 0.99], 10000).alias("q")).first()["q"]
    med, p99 = float(q[0]), float(q[1])
    spread = max(p99 - med, 1e-9)
    volume = F.least(F.lit(1.0), F.greatest(F.lit(0.0), (F.log1p("lines_per_day") - F.lit(med)) / F.lit(spread)))
    dominance = F.least(F.lit(1.0), F.col("max_day_share") * F.lit(100.0))
    variety = F.lit(1.0) / F.col("max_actions")
    score = F.lit(0.6) * volume + F.lit(0.3) * dominance + F.lit(0.1) * variety * volume
    return visitors.select(
        "mid",
        "days",
        F.col("lines").cast("long").alias("lines"),
        "lines_per_day",
        "max_day_share",
        "max_actions",
        F.round(score, 6).alias("score"),
    )
