"""Model jobs over a table folder: share failures, daily forecasts, bot scores.

Their results are estimates, so they have no DuckDB SQL; the tests check
held-out accuracy and recovery of known patterns instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vistalog.functions.dates import date_range
from vistalog.operators import activity, models
from vistalog.plans.report_jobs import SPAN_END, SPAN_START
from vistalog.sources.tables import read_log_lines

FORECAST_START = "2025-06-30"
FORECAST_END = "2025-07-06"


def _events(spark: SparkSession, root: str, keys) -> DataFrame:
    return activity.gated_activity(read_log_lines(spark, root), date_range(SPAN_START, SPAN_END), keys)


def share_failure_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Held-out share lines scored by a logistic model of share failure."""
    events = _events(spark, root, ("mid", "status", "client_id", "ver", "net", "share_to"))
    _, scored = models.share_failure_model(models.share_examples(events))
    return scored


def daily_pv_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    """Each action's forecast daily lines for the week after the log span."""
    daily = activity.action_daily_pv_uv(_events(spark, root, ("mid",)))
    return models.daily_pv_forecast(daily, SPAN_START, date_range(FORECAST_START, FORECAST_END))


def bot_visitor_scoring_job(spark: SparkSession, root: str) -> DataFrame:
    """Per-visitor bot-likeness scores from daily activity."""
    return models.bot_visitor_scores(_events(spark, root, ("mid",)))
