"""Shared dimensions: the calendar (one row per day) and the time of day (one row per second).

Both are generated, bounded in size (4,383 and 86,400 rows) and small enough
for Spark to broadcast into the facts that join them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.timeparts import iso_week, iso_weekday, iso_year

# Danish public holidays. Fixed dates are (month, day); movable feasts are
# days after Easter Sunday. Year bounds are inclusive; None is open-ended.
# Fixed dates come first so that on a shared date the fixed name wins.
DANISH_FIXED_HOLIDAYS = [
    ("New year", 1, 1, None, None),
    ("Constitution Day", 6, 5, None, None),
    ("Christmas Eve", 12, 24, None, None),
    ("Christmas Day", 12, 25, None, None),
    ("Second Day of Christmas", 12, 26, None, None),
]
DANISH_EASTER_HOLIDAYS = [
    ("Palm Sunday", -7, None, None),
    ("Holy Thursday", -3, None, None),
    ("Good Friday", -2, None, None),
    ("Easter Sunday", 0, None, None),
    ("Easter Monday", 1, None, None),
    ("Great Prayer Day", 26, None, 2023),
    ("Ascension Thursday", 39, None, None),
    ("Pentecost Sunday", 49, None, None),
    ("Pentecost Monday", 50, None, None),
]


def easter_sunday(year: Column) -> Column:
    """Gregorian Easter Sunday of ``year`` by the anonymous (Meeus/Jones/Butcher) rule."""
    y = year.cast("int")
    a = y % 19
    b = F.floor(y / 100).cast("int")
    c = y % 100
    d = F.floor(b / 4).cast("int")
    e = b % 4
    f = F.floor((b + 8) / 25).cast("int")
    g = F.floor((b - f + 1) / 3).cast("int")
    h = (19 * a + b - d - g + 15) % 30
    i = F.floor(c / 4).cast("int")
    k = c % 4
    ll = (32 + 2 * e + 2 * i - h - k) % 7
    m = F.floor((a + 11 * h + 22 * ll) / 451).cast("int")
    month = F.floor((h + ll - 7 * m + 114) / 31).cast("int")
    day = ((h + ll - 7 * m + 114) % 31) + 1
    return F.make_date(y, month, day)


def holiday_table(spark: SparkSession, first_year: int, last_year: int) -> DataFrame:
    """One row per holiday date in the year range: ``date, holiday, priority``."""
    year = F.col("year")

    def active(lo: int | None, hi: int | None) -> Column:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (year >= lo)
        if hi is not None:
            cond = cond & (year <= hi)
        return cond

    rules = []
    for p, (name, month, day, lo, hi) in enumerate(DANISH_FIXED_HOLIDAYS):
        rules.append(F.struct(F.make_date(year, F.lit(month), F.lit(day)).alias("date"),
                              F.lit(name).alias("holiday"), F.lit(p).alias("priority"),
                              active(lo, hi).alias("active")))
    easter = F.col("easter")
    for p, (name, offset, lo, hi) in enumerate(DANISH_EASTER_HOLIDAYS, len(DANISH_FIXED_HOLIDAYS)):
        rules.append(F.struct(F.date_add(easter, offset).alias("date"),
                              F.lit(name).alias("holiday"), F.lit(p).alias("priority"),
                              active(lo, hi).alias("active")))
    years = spark.range(first_year, last_year + 1).select(F.col("id").cast("int").alias("year"))
    years = years.withColumn("easter", easter_sunday(year))
    return (years.select(F.inline(F.array(*rules)))
            .where("active").drop("active"))


def calendar_dimension(spark: SparkSession, as_of: dt.date | str = "2024-12-31",
                       years_back: int = 10, years_ahead: int = 1) -> DataFrame:
    """One row per day from 1 January of ``as_of``'s year - 10 to 31 December of year + 1.

    Names are English; ``weekday_actual`` is ISO (Monday = 1). A working day is
    Monday to Friday and not a Danish public holiday; ``holiday`` names the
    first matching holiday.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    first, last = as_of.year - years_back, as_of.year + years_ahead
    days = spark.range(1).select(F.explode(F.sequence(
        F.make_date(F.lit(first), F.lit(1), F.lit(1)),
        F.make_date(F.lit(last), F.lit(12), F.lit(31)))).alias("d"))
    holidays = holiday_table(spark, first, last)
    named = (holidays.groupBy("date")
             .agg(F.min_by("holiday", "priority").alias("holiday")))
    d = F.col("d")
    quarter = F.quarter(d)
    weekday = iso_weekday(d)
    cal = days.join(F.broadcast(named), days.d == named.date, "left")
    return cal.select(
        d.alias("calendar_id"),
        d.alias("date_actual"),
        F.dayofmonth(d).cast("string").alias("day_actual"),
        F.date_format(d, "dd").alias("day_zero_added"),
        weekday.alias("weekday_actual"),
        F.date_format(d, "EEE").alias("weekday_name_short"),
        F.date_format(d, "EEEE").alias("weekday_name_long"),
        F.month(d).cast("string").alias("month_actual"),
        F.date_format(d, "MM").alias("month_zero_added"),
        F.date_format(d, "MMM").alias("month_name_short"),
        F.date_format(d, "MMMM").alias("month_name_long"),
        quarter.cast("int").alias("quarter_actual"),
        F.concat(F.lit("Q"), quarter.cast("string")).alias("quarter_name"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), quarter.cast("string")).alias("year_quarter_name"),
        F.dayofyear(d).cast("int").alias("day_of_year"),
        iso_week(d).alias("iso_week_of_year"),
        iso_year(d).alias("iso_year"),
        F.year(d).cast("string").alias("year"),
        F.trunc(d, "month").cast("timestamp").alias("first_day_of_month"),
        F.last_day(d).cast("timestamp").alias("end_of_month"),
        F.trunc(d, "year").cast("timestamp").alias("first_day_of_year"),
        ((weekday <= 5) & F.col("holiday").isNull()).alias("is_working_day"),
        F.col("holiday"),
    )


def number_series(spark: SparkSession, n: int = 86400) -> DataFrame:
    """``generated_number`` from 1 to ``n``."""
    return spark.range(1, n + 1).select(F.col("id").alias("generated_number"))


def time_of_day_dimension(spark: SparkSession) -> DataFrame:
    """One row per second of the day, keyed by ``HH:MM:SS``.

    Built from seconds 1 to 86,400 after midnight; the last wraps to 00:00:00.
    Hours 23 and 0-4 are night, 5-11 morning, 12-17 noon, 18-22 evening.
    """
    n = F.col("generated_number") % 86400
    h, m, s = (n / 3600).cast("int"), ((n % 3600) / 60).cast("int"), (n % 60).cast("int")
    hh, mm, ss = (F.lpad(x.cast("string"), 2, "0") for x in (h, m, s))
    part = (F.when((h >= 23) | (h < 5), "night")
            .when(h < 12, "morning")
            .when(h < 18, "noon")
            .otherwise("evening"))
    return number_series(spark).select(
        F.concat_ws(":", hh, mm, ss).alias("time_id"),
        h.alias("hour_int"), m.alias("minute_int"), s.alias("second_int"),
        F.concat(hh, F.lit(":00:00")).alias("hour_string"),
        F.concat(hh, F.lit(":"), mm, F.lit(":00")).alias("minute_string"),
        F.concat_ws(":", hh, mm, ss).alias("second_string"),
        part.alias("time_of_day"),
    )
