"""Clock and calendar helpers.

All day arithmetic is in UTC and independent of the session time zone: a
timestamp's UTC date is derived from its epoch microseconds.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_SECOND = 1_000_000


def parse_as_of(as_of: str | dt.datetime | dt.date) -> dt.datetime:
    """The run clock as an aware UTC datetime; naive values are taken as UTC."""
    if isinstance(as_of, str):
        value = dt.datetime.fromisoformat(as_of.strip().replace("Z", "+00:00"))
    elif isinstance(as_of, dt.datetime):
        value = as_of
    else:
        value = dt.datetime(as_of.year, as_of.month, as_of.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def shift_months(day: dt.date, months: int) -> dt.date:
    """Move a date by calendar months; a missing day becomes the month's last."""
    index = day.year * 12 + (day.month - 1) + months
    year, month = divmod(index, 12)
    last = calendar.monthrange(year, month + 1)[1]
    return dt.date(year, month + 1, min(day.day, last))


def lookback_cutoff(as_of, months: int) -> dt.datetime:
    """Midnight UTC of the run date moved back ``months`` calendar months."""
    day = shift_months(parse_as_of(as_of).date(), -months)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def days_before(as_of, days: int) -> dt.datetime:
    """The run clock minus a whole number of days."""
    return parse_as_of(as_of) - dt.timedelta(days=days)


def utc_day_number(ts: Column) -> Column:
    """Days since 1970-01-01 of the UTC date of a timestamp."""
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(utc_day_number(ts).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def age_days(ts: Column, as_of) -> Column:
    """Calendar days from the UTC date of ``ts`` to the UTC date of the clock."""
    clock = parse_as_of(as_of)
    clock_day = (clock.date() - dt.date(1970, 1, 1)).days
    return (F.lit(clock_day) - utc_day_number(ts)).cast("int")


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(float(MICROS_PER_SECOND))


def iso_utc(ts: Column) -> Column:
    """ISO 8601 UTC text with microseconds, e.g. ``2024-11-09T23:58:12.145206Z``,
    built from epoch microseconds so the session time zone plays no part."""
    us = F.unix_micros(ts)
    day = F.floor(us / F.lit(MICROS_PER_DAY))
    rest = us - day * F.lit(MICROS_PER_DAY)
    return F.format_string(
        "%sT%02d:%02d:%02d.%06dZ",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        F.floor(rest / F.lit(MICROS_PER_HOUR)).cast("int"),
        F.floor((rest % F.lit(MICROS_PER_HOUR)) / F.lit(60 * MICROS_PER_SECOND)).cast("int"),
        F.floor((rest % F.lit(60 * MICROS_PER_SECOND)) / F.lit(MICROS_PER_SECOND)).cast("int"),
        (rest % F.lit(MICROS_PER_SECOND)).cast("int"))
