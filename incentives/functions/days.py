"""Calendar days of instants, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp.  A record at exactly 00:00:00
    belongs to the day that starts then."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def local_day(ts: Column, tz: str) -> Column:
    """The calendar date of a timestamp on the wall clock of zone ``tz``
    (daylight-saving changes included)."""
    if tz.upper() in ("UTC", "Z", "ETC/UTC", "GMT"):
        return utc_day(ts)
    return utc_day(F.from_utc_timestamp(ts, tz))


def day_start(day: Column) -> Column:
    """The instant a UTC day starts."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(_MICROS_PER_DAY))


def month_start(day: Column) -> Column:
    """The first day of the calendar month of a date."""
    return F.trunc(day, "month")


def micros_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in microseconds."""
    return F.unix_micros(later) - F.unix_micros(earlier)
