"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` convert these timestamps through the session
time zone, which shifts values that fall in a daylight-saving gap. The expressions here use only
interval arithmetic, so they are independent of the time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from sensorhouse.functions.columns import as_column, truncate_divide, floor_divide

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Ticks are counted from 0001-01-01, so they are never negative.
ORIGIN = datetime(1, 1, 1)
EPOCH = datetime(1970, 1, 1)


def moment(value: datetime | date) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def to_ticks(timestamp: Column | str, unit: timedelta = MICROSECOND) -> Column:
    """Return the number of whole ``unit`` intervals from ``ORIGIN`` to ``timestamp``."""
    return truncate_divide(as_column(timestamp) - moment(ORIGIN), F.lit(unit))


def from_ticks(ticks: Column | str, unit: timedelta = MICROSECOND) -> Column:
    """Return the start of the ``unit`` interval at index ``ticks``; the inverse of :func:`to_ticks`."""
    return moment(ORIGIN) + F.lit(unit) * as_column(ticks)


def floor_time(timestamp: Column | str, unit: timedelta) -> Column:
    return from_ticks(to_ticks(timestamp, unit), unit)


def interval_to_units(interval: Column, unit: timedelta) -> Column:
    """Convert an interval to a whole number of ``unit``, rounding toward negative infinity."""
    return floor_divide(
        truncate_divide(interval, F.lit(MICROSECOND)), unit // MICROSECOND
    )


def day_of(timestamp: Column | str) -> Column:
    return as_column(timestamp).cast("date")


def week_of(timestamp: Column | str) -> Column:
    """Return the Monday of the timestamp's calendar week."""
    return F.trunc(day_of(timestamp), "week")


def days_between(start_date: date, end_date: date) -> Column:
    """Return an array of the dates from ``start_date`` to ``end_date``, inclusive."""
    return F.sequence(day_of(moment(start_date)), day_of(moment(end_date)))


def from_nanoseconds(nanoseconds: Column | str) -> Column:
    """Convert nanoseconds since the Unix epoch to a timestamp, rounded down to the microsecond."""
    return moment(EPOCH) + F.lit(MICROSECOND) * floor_divide(nanoseconds, 1000)


def format_file_timestamp(timestamp: Column | str) -> Column:
    """Format a whole-second timestamp for use in file names: ``2023-01-05 10-07-00``."""
    return F.replace(as_column(timestamp).cast("string"), F.lit(":"), F.lit("-"))


def to_instant(timestamp: Column | str) -> Column:
    """Interpret a wall-clock timestamp as UTC, since watermarks and streaming windows need a zoned timestamp."""
    return F.timestamp_micros(
        truncate_divide(as_column(timestamp) - moment(EPOCH), F.lit(MICROSECOND))
    )


def from_instant(instant: Column | str) -> Column:
    """Convert an instant to its UTC wall-clock timestamp; the inverse of :func:`to_instant`."""
    return moment(EPOCH) + F.lit(MICROSECOND) * F.unix_micros(instant)
