"""Period jobs over any table: epoch normalisation, day slices, report weeks.

These work on a named column of any DataFrame; the log-line versions in
:mod:`vistalog.operators.extract` read the server time from token 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vistalog.functions.dates import DEFAULT_FORMAT, days_before, format_epoch_millis, report_week_bounds


def normalize_event_times(df: DataFrame, column: str, fmt: str = DEFAULT_FORMAT, out: str | None = None) -> DataFrame:
    """Add ``out`` (default ``<column>_text``): epoch-millisecond text formatted in UTC.

    ``fmt`` is a Spark datetime pattern.  Text that is not an optional minus
    sign and digits gives NULL.
    """
    return df.withColumn(out or f"{column}_text", format_epoch_millis(F.col(column), fmt))


def relative_day_slice(df: DataFrame, column: str, as_of: str, n: int = 1) -> DataFrame:
    """Rows whose timestamp or date ``column`` falls on the day ``n`` days before ``as_of``.

    The day is taken in the session time zone; ``as_of`` is a parameter, never
    the machine clock.
    """
    return df.filter(F.to_date(F.col(column)) == F.to_date(F.lit(days_before(as_of, n))))


def assign_report_week(
    df: DataFrame, column: str, fmt: str = DEFAULT_FORMAT, iso: bool = False
) -> DataFrame:
    """Add ``week_start`` and ``week_end`` text for the timestamp ``column``.

    The time of day is kept; with a date-only ``fmt`` the labels serve as
    grouping keys.  By default a Sunday belongs to the week starting the next
    day; ``iso=True`` gives ISO weeks (Sunday ends its week).
    """
    start, end = report_week_bounds(F.col(column).cast("timestamp"), iso)
    return df.withColumn("week_start", F.date_format(start, fmt)).withColumn("week_end", F.date_format(end, fmt))
