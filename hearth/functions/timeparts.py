"""Date and clock expressions used by the calendar, time and movement models.

All of them assume the session zone is UTC (see :func:`hearth.session.use_utc`).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Zone of the household's wall clock, used for the time-of-day key of a fix.
LOCAL_ZONE = "Europe/Copenhagen"


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(_c(ts))


def year_month(ts: str | Column) -> Column:
    """``YYYY-MM`` of an instant or date in UTC."""
    return F.date_format(_c(ts), "yyyy-MM")


def local_clock(ts: str | Column, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock ``HH:MM:SS`` of an instant in ``zone``; follows daylight saving."""
    return F.date_format(F.from_utc_timestamp(_c(ts), zone), "HH:mm:ss")


def local_hour(ts: str | Column, zone: str = LOCAL_ZONE) -> Column:
    return F.hour(F.from_utc_timestamp(_c(ts), zone))


def minute_boundaries(start: str | Column, end: str | Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (10:00:59 to 10:01:01 is 1)."""
    s = F.unix_seconds(F.date_trunc("minute", _c(start)))
    e = F.unix_seconds(F.date_trunc("minute", _c(end)))
    return ((e - s) / 60).cast("bigint")


def whole_minutes(start: str | Column, end: str | Column) -> Column:
    """Elapsed whole minutes from ``start`` to ``end``, rounded down."""
    micros = F.unix_micros(_c(end)) - F.unix_micros(_c(start))
    return F.floor(micros / F.lit(60_000_000)).cast("bigint")


def elapsed_seconds(start: str | Column, end: str | Column) -> Column:
    """Seconds from ``start`` to ``end`` with microsecond fractions."""
    return (F.unix_micros(_c(end)) - F.unix_micros(_c(start))) / F.lit(1_000_000.0)


def month_end(year: str | Column, month: str | Column) -> Column:
    """Last day of a month; NULL when the year or month is NULL."""
    return F.last_day(F.make_date(_c(year).cast("int"), _c(month).cast("int"), F.lit(1)))


def iso_week(d: str | Column) -> Column:
    """Two-digit ISO week number as text."""
    return F.lpad(F.weekofyear(_c(d)).cast("string"), 2, "0")


def iso_year(d: str | Column) -> Column:
    """ISO week-numbering year as text (2021-01-03 belongs to 2020).

    It is the year of the Thursday in the same ISO week.
    """
    day = _c(d)
    return F.year(F.date_add(day, 4 - iso_weekday(day))).cast("string")


def iso_weekday(d: str | Column) -> Column:
    """Monday = 1 ... Sunday = 7."""
    return ((F.dayofweek(_c(d)) + 5) % 7 + 1).cast("int")
