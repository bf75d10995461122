"""UTC date and time arithmetic, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    date_from_unix_date,
    dayofmonth,
    expr,
    floor,
    hour,
    lit,
    month,
    pmod,
    regexp_extract,
    rpad,
    substring_index,
    timestamp_add,
    trunc,
    weekday,
    weekofyear,
    year,
)

SECOND = 1_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY

LAST_MILLISECOND_OF_2099 = 4_102_444_799_999

# The week is the ISO week, the year is the calendar year, and Monday is weekday 0.
CALENDAR_PARTS = {
    "hour": hour,
    "day": dayofmonth,
    "week": weekofyear,
    "month": month,
    "year": year,
    "weekday": weekday,
}


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def midnight_millis(day: date) -> int:
    """Return the start of a UTC day in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY


def utc_time(millis: Column) -> Column:
    """Convert epoch milliseconds to a ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("MILLISECOND", millis, _epoch())


def epoch_millis(timestamp: Column) -> Column:
    """Convert a ``TIMESTAMP_NTZ`` in UTC to epoch milliseconds.

    Avoids ``timestamp_diff``, which converts through the session time zone and shifts timestamps in a DST gap.
    """
    return call_function("div", timestamp - _epoch(), expr("INTERVAL '0.001' SECOND"))


def floor_to(millis: Column, interval_millis: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``interval_millis``."""
    return millis - pmod(millis, lit(interval_millis))


def utc_day(millis: Column) -> Column:
    return date_from_unix_date(floor(millis / DAY).cast("int"))


def week_start(day: Column) -> Column:
    """Truncate a date or ``TIMESTAMP_NTZ`` to the Monday of its week."""
    return trunc(day.cast("date"), "week")


def format_timestamp_millis(timestamp: Column) -> Column:
    """Format a ``TIMESTAMP_NTZ`` as ``YYYY-MM-DD HH:MM:SS.mmm``.

    Avoids ``date_format``, which converts through the session time zone and shifts timestamps in a DST gap.
    """
    text = timestamp.cast("string")
    fraction = rpad(regexp_extract(text, r"\.(\d+)", 1), 3, "0")
    return concat(substring_index(text, ".", 1), lit("."), fraction)
