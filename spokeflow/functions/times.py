"""Arithmetic on wall-clock times.

``date_trunc``, ``date_format`` and ``timestampdiff`` pass through the session time zone and move the
hour that a clock change skips. Nothing here does.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from spokeflow.functions.columns import as_column

EPOCH = datetime(1970, 1, 1)
DATE_PARTS = ("year", "month", "day", "hour", "weekday")

# The lengths of a day and a week, in hours.
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY

_SECONDS_PER_HOUR = 3600


def timestamp_ntz_literal(value: datetime) -> Column:
    """A ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(' ')}'")


def epoch_hour(time: Column | str) -> Column:
    """Whole hours since 1970, by division: ``hour`` and the cast to a date make a calendar lookup for every row.

    Earlier times still take the lookup, because division would round them up.
    """
    time = as_column(time)
    by_division = (F.unix_timestamp(time) / _SECONDS_PER_HOUR).cast("int")
    by_calendar = F.unix_date(time.cast("date")) * HOURS_PER_DAY + F.hour(time)
    return F.when(time >= timestamp_ntz_literal(EPOCH), by_division).otherwise(
        by_calendar
    )


def epoch_day(time: Column | str) -> Column:
    """Whole days since 1970."""
    return F.floor(epoch_hour(time) / HOURS_PER_DAY).cast("int")


def hour_of_day(time: Column | str) -> Column:
    """The hour from 0 to 23."""
    return F.pmod(epoch_hour(time), F.lit(HOURS_PER_DAY))


def year_month(time: Column | str) -> Column:
    """The month as a number like 202306."""
    return F.year(time) * 100 + F.month(time)


def add_hours(time: Column | str, hours: Column | str) -> Column:
    """The time that many hours later on the wall clock."""
    return F.timestamp_add("HOUR", hours, time)


def from_epoch_hour(number: Column | str) -> Column:
    """The inverse of :func:`hour_number`."""
    return add_hours(timestamp_ntz_literal(EPOCH), number)


def floor_hour(time: Column | str) -> Column:
    """A time cut to the hour."""
    return from_epoch_hour(epoch_hour(time))


def hour_window_start(time: str) -> Column:
    """:func:`floor_hour` for the large tables, as a tumbling window needs only integer arithmetic.

    As with any window, a projection can hold just one, and rows without a time are dropped.
    """
    return F.window(time, "1 hour")["start"]


def floor_month(time: Column | str) -> Column:
    """The first day of the month, as a date."""
    return F.trunc(as_column(time).cast("date"), "month")


def hourly_sequence(first: Column, count: Column | int) -> Column:
    """The list of ``count`` hours, at least one, from ``first`` on. Far cheaper than adding hours row by row."""
    return F.sequence(
        first, add_hours(first, F.lit(count) - 1), F.expr("INTERVAL 1 HOUR")
    )


def date_parts(time: str) -> dict[str, Column]:
    """Year, month, day, hour and weekday (Monday is 0), by name."""
    return {part: F.expr(f"{part}(`{time}`)") for part in DATE_PARTS}


def iso_milliseconds(hour: Column) -> Column:
    """A whole hour written like ``2023-06-19T01:00:00.000``."""
    return F.concat(
        F.replace(hour.cast("string"), F.lit(" "), F.lit("T")), F.lit(".000")
    )
