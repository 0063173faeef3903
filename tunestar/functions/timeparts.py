"""Event-time conversions and calendar parts, all in UTC.

``ts`` is epoch milliseconds.  ``timestamp_millis`` keeps the milliseconds
exactly; dividing by 1000 first would go through a double and lose precision
for some values.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_timestamp(ms: str | Column) -> Column:
    """Epoch milliseconds to a timestamp, milliseconds kept."""
    return F.timestamp_millis(_col(ms))


def event_date(ms: str | Column) -> Column:
    """UTC calendar date of epoch milliseconds."""
    return F.to_date(epoch_ms_to_timestamp(ms))


def calendar_parts(t: str | Column) -> dict[str, Column]:
    """hour, day of month, ISO-8601 week, month and calendar year of a timestamp."""
    t = _col(t)
    return {
        "hour": F.hour(t),
        "day": F.dayofmonth(t),
        "week": F.weekofyear(t),
        "month": F.month(t),
        "year": F.year(t),
    }


def weekday_name(t: str | Column) -> Column:
    """English three-letter weekday name, 'Mon' to 'Sun'."""
    return F.date_format(_col(t), "E")


def weekday_monday_zero(t: str | Column) -> Column:
    """Weekday as text, '0' for Monday up to '6' for Sunday."""
    return F.weekday(_col(t)).cast("string")


def weekday_sunday_zero(t: str | Column) -> Column:
    """Weekday as an integer, 0 for Sunday up to 6 for Saturday."""
    return (F.dayofweek(_col(t)) - 1).cast("int")


def iso_week_start(d: str | Column) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_trunc("week", _col(d)).cast("date")


def file_date(path: str | Column) -> Column:
    """The YYYY-MM-DD date written in a file name, or null."""
    return F.try_to_date(F.regexp_extract(_col(path), r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")
