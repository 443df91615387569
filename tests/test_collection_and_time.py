"""Buildable sets, time per place and join audits on worked cases. All rows are made up."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hearth.operators.quality import audit_joins
from hearth.plans.inventory import unowned_set_buildability, unowned_set_needs
from hearth.plans.location import daily_time_per_place

PARTS = "set_num string, part__part_num string, color__id long, color__name string, quantity long, is_spare boolean"
OWNED = "fields__set_number string"


def test_buildable_sets(spark):
    parts = spark.createDataFrame([
        ("1-1", "brick", 1, "red", 4, False), ("1-1", "brick", 1, "red", 9, True), ("1-1", "plate", 2, "blue", 3, None),
        ("2-1", "brick", 1, "red", 5, False), ("2-1", "brick", 1, "red", 3, False), ("2-1", "plate", 2, "blue", 6, False),
        ("3-1", "brick", 2, "blue", 1, False), ("3-1", "brick", 1, "red", 9, False), ("4-1", "brick", 1, "red", 1, True)], PARTS)
    catalogue = spark.createDataFrame([("2-1", "Castle")], "set_num string, name string")

    def judged(numbers):
        needs = unowned_set_needs(spark.createDataFrame([(n,) for n in numbers], OWNED), parts)
        return {tuple(r) for r in unowned_set_buildability(needs, catalogue).collect()}

    # Two copies of set 1-1 hold 8 red bricks and 6 blue plates; set 4-1 has only spares.
    assert judged(["1-1", "1-1", None]) == {("2-1", "Castle", 14, 14, 0, True), ("3-1", None, 10, 8, 2, False)}
    assert judged(["1-1"]) == {("2-1", "Castle", 14, 7, 2, False), ("3-1", None, 10, 4, 2, False)}
    assert judged([]) == {("1-1", None, 7, 0, 2, False), ("2-1", "Castle", 14, 0, 2, False), ("3-1", None, 10, 0, 2, False)}


def test_time_per_place_is_split_at_midnight(spark):
    def at(day, hour, second=0.0):
        return dt.datetime(2024, 3, day, hour) + dt.timedelta(seconds=second)

    rows = [("a", "home", at(1, 20), at(1, 20)), ("a", "not_home", at(3, 6), at(3, 6)), ("a", "unknown", at(3, 6, 1.5), at(3, 7)), ("a", "home", at(3, 8), at(3, 8)),
            # One fix told twice: the later update counts.
            ("a", "Work", at(3, 6), at(3, 9)), ("b", "home", at(2, 0), at(2, 0)), ("b", "home", at(3, 0), at(3, 0)), ("c", "home", None, at(3, 0))]
    states = spark.createDataFrame(rows, "entity_id string, state string, last_changed timestamp, last_updated timestamp").withColumn("_loaded_at", F.col("last_updated"))
    day = [dt.date(2024, 3, d) for d in (1, 2, 3)]
    assert {tuple(r) for r in daily_time_per_place(states.unionByName(states)).collect()} == {
        ("a", day[0], "Home", 4 * 3600), ("a", day[1], "Home", 86400), ("a", day[2], "Home", 6 * 3600), ("a", day[2], "Work", 1.5), ("a", day[2], "unknown", 7198.5),
        ("b", day[1], "Home", 86400)}


def test_seconds_add_up(spark, data_dir):
    states = spark.read.parquet(f"{data_dir}/odd/device_states.parquet")
    spans = {r[0]: r[1] for r in states.where("last_changed is not null").groupBy("entity_id").agg(
        (F.unix_micros(F.max("last_changed")) - F.unix_micros(F.min("last_changed"))) / 1e6).collect() if r[1]}
    found = {r[0]: r[1] for r in daily_time_per_place(states).groupBy("entity_id").agg(F.sum("seconds")).collect()}
    assert found == pytest.approx(spans) and found


def test_join_audit_equals_the_joins(spark):
    facts = spark.createDataFrame([("a", 1), ("a", 2), ("b", 1), ("c", None), (None, 1)], "x string, y long")
    sides = {"letters": (spark.createDataFrame([("a",), ("a",), ("a",), ("b",), (None,)], "k string"), "k"), "numbers": (spark.createDataFrame([(1,), (3,)], "k long"), "k")}
    got = {tuple(r) for r in audit_joins({"f": (facts, {"letters": "x", "numbers": "y"}), "none": (facts.limit(0), {"letters": "x"})}, sides).collect()}
    assert got == {("f", "letters", 5, 2, 2, 9), ("f", "numbers", 5, 2, 0, 5), ("none", "letters", 0, 0, 0, 0)}
    for name, column in (("letters", "x"), ("numbers", "y")):
        joined = facts.join(sides[name][0], F.col(column) == F.col("k"), "left").count()
        assert joined == next(g[5] for g in got if g[:2] == ("f", name))
