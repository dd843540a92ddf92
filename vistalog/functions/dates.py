"""Report periods: day offsets, report weeks and epoch formatting.

Formats are Spark datetime patterns (``yyyy-MM-dd HH:mm:ss`` by default).
Report weeks run Monday to Sunday, except that a Sunday belongs to the week
that starts on the following day: the weekly reports were first built in a
Sunday-first calendar, so a Sunday's "Monday of this week" is the next day.
``iso=True`` gives plain ISO weeks instead.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_FORMAT = "yyyy-MM-dd HH:mm:ss"


def epoch_millis_text_to_timestamp(text: Column) -> Column:
    """Epoch milliseconds written as text (optional minus, digits) to a UTC time.

    Anything else -- NULL, empty, a formatted date, a fraction -- gives NULL.
    The result is ``TIMESTAMP_NTZ`` holding the UTC wall-clock time.
    """
    millis = F.when(text.rlike("^-?[0-9]+\\z"), text.try_cast("long"))
    # Keep within the range a microsecond timestamp can hold.
    millis = F.when(millis.between(-9_000_000_000_000_000, 9_000_000_000_000_000), millis)
    day = 86_400_000
    since = F.make_dt_interval(
        days=((millis - millis % day) / day).cast("int"), secs=((millis % day) / F.lit(1000)).cast("decimal(18,6)")
    )
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + since


def format_epoch_millis(text: Column, fmt: str = DEFAULT_FORMAT) -> Column:
    """Format epoch-millisecond text as UTC wall-clock text; milliseconds truncate."""
    return F.date_format(epoch_millis_text_to_timestamp(text), fmt)


def days_before(as_of: str, n: int) -> str:
    """Calendar date ``n`` days before the date of ``as_of`` as ``yyyy-MM-dd``.

    ``as_of`` is a ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` text; the run
    time is always a parameter, never the machine clock.
    """
    day = _dt.date.fromisoformat(as_of.strip()[:10])
    return (day - _dt.timedelta(days=n)).isoformat()


def date_range(start: str, end: str) -> list[str]:
    """Every ``yyyy-MM-dd`` date from ``start`` to ``end`` inclusive."""
    first = _dt.date.fromisoformat(start)
    last = _dt.date.fromisoformat(end)
    if last < first:
        raise ValueError(f"empty date range {start} .. {end}")
    return [(first + _dt.timedelta(days=i)).isoformat() for i in range((last - first).days + 1)]


def report_week_offset(day: Column, iso: bool = False) -> Column:
    """Days from ``day`` to the start of its report week (negative or +1)."""
    dow = F.dayofweek(day)  # 1 = Sunday .. 7 = Saturday
    if iso:
        return -((dow + 5) % 7)
    return F.lit(2) - dow


def report_week_start_date(day: Column, iso: bool = False) -> Column:
    """Monday that starts the report week of the DATE ``day``."""
    return F.date_add(day, report_week_offset(day, iso))


def report_week_bounds(ts: Column, iso: bool = False) -> tuple[Column, Column]:
    """Start and end of the report week of a timestamp, keeping its time of day."""
    start = F.timestamp_add("DAY", report_week_offset(ts, iso), ts)
    end = F.timestamp_add("DAY", F.lit(6), start)
    return start, end


def relative_day_filter(day_text: Column, as_of: str, n: int = 1) -> Column:
    """True where ``day_text`` (``yyyy-MM-dd``) is the day ``n`` days before ``as_of``."""
    return day_text == F.lit(days_before(as_of, n))
