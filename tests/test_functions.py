"""Golden values of the scalar functions."""

import datetime as dt

from pyspark.sql import functions as F
from hearth.functions.keys import surrogate_key
from hearth.functions.money import to_money
from hearth.functions.timeparts import iso_week, iso_year, local_clock, minute_boundaries
from hearth.plans.shared import calendar_dimension, easter_sunday, time_of_day_dimension


def test_surrogate_keys(spark):
    df = spark.createDataFrame([("Groceries", 55.5, 10.0), (None, None, None)], "c string, a double, b double")
    got = df.select(surrogate_key("c"), surrogate_key("a", "b"), surrogate_key("a")).collect()
    assert got[0][0] == "7c3765bf72361083d820071fb21308a9"
    assert got[0][1] == "6be17d6c5a15182d4074d2058939f5c8"
    assert got[1][2] == "f14cc5cdce0420f4a5a6b6d9d7b85f39"


def test_money_rounds_printed_cents(spark):
    df = spark.createDataFrame([(1.005,), (2.675,), (-0.125,)], "x double")
    got = [float(r[0]) for r in df.select(to_money("x")).collect()]
    assert got == [1.00, 2.68, -0.13]


def test_iso_week_and_year(spark):
    df = spark.createDataFrame([(dt.date(2021, 1, 3),), (dt.date(2024, 12, 30),)], "d date")
    got = df.select(iso_week("d"), iso_year("d")).collect()
    assert tuple(got[0]) == ("53", "2020")
    assert tuple(got[1]) == ("01", "2025")


def test_local_clock_follows_daylight_saving(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    times = ["2024-03-31 00:59:59", "2024-03-31 01:00:00", "2024-10-27 00:30:00", "2024-10-27 01:30:00"]
    df = spark.createDataFrame([(t,) for t in times], "t string").select(F.to_timestamp("t").alias("t"))
    got = [r[0] for r in df.select(local_clock("t")).collect()]
    assert got == ["01:59:59", "03:00:00", "02:30:00", "02:30:00"]


def test_minute_boundaries(spark):
    df = spark.createDataFrame([("2024-06-01 10:00:59", "2024-06-01 10:01:01")], "a string, b string")
    got = df.select(minute_boundaries(F.to_timestamp("a"), F.to_timestamp("b"))).first()[0]
    assert got == 1


def test_easter_and_holidays(spark):
    df = spark.createDataFrame([(2023,), (2024,)], "y int")
    got = [r[0] for r in df.select(easter_sunday(F.col("y"))).collect()]
    assert got == [dt.date(2023, 4, 9), dt.date(2024, 3, 31)]
    cal = calendar_dimension(spark, "2024-12-31")
    assert cal.count() == 4383
    day = cal.where(F.col("date_actual") == dt.date(2024, 3, 29)).first()
    assert day.holiday == "Good Friday" and day.is_working_day is False
    prayer = cal.where(F.col("holiday") == "Great Prayer Day").select(F.year("date_actual")).collect()
    assert max(r[0] for r in prayer) == 2023


def test_time_of_day(spark):
    tod = time_of_day_dimension(spark)
    assert tod.select("time_id").distinct().count() == 86400
    parts = {r.hour_int: r.time_of_day for r in tod.where(F.col("minute_int") == 0).collect()}
    assert [parts[h] for h in (4, 5, 11, 12, 18, 23)] == ["night", "morning", "morning", "noon", "evening", "night"]
