"""UTC calendar fields of instants, independent of the session time zone.

Spark's ``to_date`` and ``hour`` read an instant in the session zone; these
work from epoch seconds instead, so a day or hour is always the UTC one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    days = F.floor(F.unix_seconds(ts) / F.lit(SECONDS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts), "month")


def utc_hour_of_day(ts: Column) -> Column:
    """Hour 0-23 of an instant in UTC."""
    return (F.pmod(F.unix_seconds(ts), F.lit(SECONDS_PER_DAY)) / F.lit(SECONDS_PER_HOUR)).cast("int")


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour holding an instant."""
    seconds = F.unix_seconds(ts)
    return F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(SECONDS_PER_HOUR)))


def iso_weekday(day: Column) -> Column:
    """ISO weekday of a date: 1 is Monday, 7 is Sunday."""
    return F.weekday(day) + F.lit(1)


def day_start(day: Column) -> Column:
    """Midnight UTC at the start of a date, as an instant."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * F.lit(SECONDS_PER_DAY))
