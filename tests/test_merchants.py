"""Merchants recognised in descriptions. All transactions are made up."""

import datetime as dt

import pytest

from hearth.plans.merchants import merchant_spending


def test_merchants(spark):
    texts = [("Dankort NETTO FØTEX Aarhus 123", -10.0), ("netto  føtex odense", -5.5), ("Netto Føtex Odense", 2.0), ("Spotify", -9.0), ("SPOTIFY ", -9.0),
             ("  ", -1.0), ("a b", -1.0), ("a b c d", -1.0), ("x y z", 0.0)]
    rows = [(t, a, "Mad" if i % 2 else None, dt.datetime(2024, 1, i + 1)) for i, (t, a) in enumerate(texts)] + [("netto føtex", -99.0, "Kontooverførsel", dt.datetime(2023, 1, 1))]
    tx = spark.createDataFrame(rows, "description string, amount double, category_name string, date timestamp").repartition(3)
    got = {r.merchant: tuple(r)[1:] for r in merchant_spending(tx).collect()}

    def day(n):
        return dt.date(2024, 1, n)

    assert got == {"netto føtex": (3, 3, -15.5, 2.0, day(1), day(3)), "spotify": (2, 2, -18.0, 0.0, day(4), day(5)), "": (1, 1, -1.0, 0.0, day(6), day(6)),
                   "a b": (2, 2, -2.0, 0.0, day(7), day(8)), "x y": (1, 1, 0.0, 0.0, day(9), day(9))}


def test_totals_add_up(spark, data_dir):
    tx = spark.read.parquet(f"{data_dir}/odd/bank_transactions.parquet")
    kept = [r for r in tx.collect() if r.category_name != "Kontooverførsel"]
    got = merchant_spending(tx).collect()
    assert sum(r.transactions for r in got) == len(kept) and len({r.merchant for r in got}) == len(got)
    assert sum(r.outflow + r.inflow for r in got) == pytest.approx(sum(r.amount or 0 for r in kept))
