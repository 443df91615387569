"""Ordered windows, merges and medians against plain computations."""

import random
import statistics

from pyspark.sql import Window
from pyspark.sql import functions as F

from hearth.operators.merge import latest_per_key, merge_upsert
from hearth.operators.ordered import Key, previous_row, running_totals
from hearth.operators.stats import exact_median


def _events(spark, n=400, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        day = rnd.choice([None] + list(range(1, 9)))
        rows.append((f"k{rnd.randint(0, 2)}", day, i, rnd.choice([None, 1.5, -2.0, 3.25])))
    return spark.createDataFrame(rows, "g string, day int, seq int, v double")


def test_bucketed_windows_equal_plain_windows(spark):
    df = _events(spark).repartition(5)
    order = [Key("day"), Key("seq")]
    got = running_totals(df, order, [(F.col("day"), True)], partition_by=["g"],
                         measure="v", total="total")
    got = previous_row(got, order, [(F.col("day"), True)], {"prev_seq": "seq"}, partition_by=["g"])
    w = Window.partitionBy("g").orderBy(F.col("day").asc_nulls_last(), "seq")
    want = df.select("g", "seq", F.row_number().over(w).alias("rn"),
                     F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("tot"),
                     F.lag("seq").over(w).alias("prev"))
    a = sorted((r.g, r.seq, r.row_number, r.total, r.prev_seq) for r in got.collect())
    b = sorted((r.g, r.seq, r.rn, r.tot, r.prev) for r in want.collect())
    assert a == b


def test_upsert_replaces_and_is_idempotent(spark):
    cur = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    batch = spark.createDataFrame([(2, "c"), (3, "d")], "k int, v string")
    once = merge_upsert(cur, batch, ["k"])
    twice = merge_upsert(once, batch, ["k"])
    assert sorted(once.collect()) == sorted(twice.collect())
    assert sorted(tuple(r) for r in once.collect()) == [(1, "a"), (2, "c"), (3, "d")]


def test_latest_per_key(spark):
    df = spark.createDataFrame([(1, 5, "x"), (1, 9, "y"), (None, 1, "n"), (None, 2, "m")], "k int, t int, v string")
    got = sorted((r.k if r.k is not None else -1, r.v) for r in latest_per_key(df, ["k"], [F.col("t")]).collect())
    assert got == [(-1, "m"), (1, "y")]


def test_exact_median(spark):
    rnd = random.Random(3)
    rows = [(g, float(rnd.randint(0, 20))) for g in ("a", "b") for _ in range(rnd.randint(5, 40))]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: r.m for r in exact_median(df, ["g"], "x", "m").collect()}
    for g in ("a", "b"):
        assert got[g] == statistics.median([x for k, x in rows if k == g])
