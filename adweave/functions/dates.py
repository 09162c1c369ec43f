"""Helpers for date keys, dates and TIMESTAMP_NTZ values, independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    convert_timezone,
    date_add,
    date_sub,
    dayofmonth,
    hour,
    lit,
    make_date,
    make_dt_interval,
    pmod,
    regexp_replace,
    weekday,
    when,
)


def days_before(day: date, days: int) -> date:
    return day - timedelta(days=days)


def to_date_key(day: date) -> int:
    """Convert a date to the ``yyyyMMdd`` integer used as the logs' partition key."""
    return day.year * 10_000 + day.month * 100 + day.day


def day_key_to_date(key: Column) -> Column:
    """Convert a ``yyyyMMdd`` integer to a date, or null if it is not a valid date."""
    year, month, day = (
        part.cast("int") for part in (key / 10_000, key / 100 % 100, key % 100)
    )
    # Spark's "try" functions incur an exception per invalid value, so let bad keys roll over instead.
    candidate = date_add(make_date(year, pmod(month - 1, lit(12)) + 1, lit(1)), day - 1)
    in_range = key.between(1000_01_01, 9999_12_31) & month.between(1, 12)
    return when(in_range & (dayofmonth(candidate) == day), candidate)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for anything else."""
    return when(text.rlike(r"^\d{4}-\d\d-\d\d\z"), text.try_cast("date"))


def parse_report_date(text: Column) -> Column:
    """Parse a hand-entered spreadsheet date (``M/d/yyyy`` or ``yyyy-M-d``), or return null."""
    iso = regexp_replace(text, r"^(\d\d?)/(\d\d?)/(\d{4})\z", "$3-$1-$2")
    return when(iso.rlike(r"^\d{4}-\d\d?-\d\d?\z"), iso.try_cast("date"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before a date."""
    return date_sub(day, weekday(day))


def start_of_day(timestamp: Column) -> Column:
    return timestamp.cast("date").cast("timestamp_ntz")


def time_of_day(timestamp: Column) -> Column:
    """Return the interval since midnight."""
    return timestamp - start_of_day(timestamp)


def floor_time(timestamp: Column, minutes: int) -> Column:
    """Round a timestamp down to the start of its time bucket. ``minutes`` must divide 60."""
    minute = F.minute(timestamp) - F.minute(timestamp) % minutes
    return start_of_day(timestamp) + make_dt_interval(
        hours=hour(timestamp), mins=minute
    )


def utc_to_local(utc_timestamp: Column, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in ``time_zone``, accounting for daylight saving."""
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` as a decimal with microsecond precision."""
    return (end - start).cast("decimal(20,6)")
