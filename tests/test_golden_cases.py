"""Small hand-built inputs with worked-out answers (all rows are made up for the tests)."""

import datetime as dt

from pyspark.sql import functions as F

from hearth.plans import finance as fin
from hearth.plans import inventory as inv
from hearth.plans import location as loc
from hearth.plans.shared import calendar_dimension, time_of_day_dimension

RULES = fin.LedgerRules(budget_account="Budget", salary_account="Salary", building_account="Building",
                        transfer_category="Transfer", replacement_category="Other income")
TX_SCHEMA = ("id string, date timestamp, account_name string, counter_entry_id string, description string, "
             "amount double, currency string, comment string, category_name string, main_category_name string, "
             "category_type string, expense_type string")


def _tx(spark):
    def t(i, d, acct, ptr, cat, ctype, amount):
        return (i, dt.datetime.fromisoformat(d), acct, ptr, f"row {i}", amount, "DKK", None, cat,
                None if cat in (None, "None") else f"main {cat}", ctype, None)
    rows = [t("t1", "2024-01-02", "Budget", "t2", "Transfer", "Exclude", 1000.0),
            t("t2", "2024-01-02", "Salary", "t1", "Transfer", "Exclude", -1000.0),
            t("t3", "2024-01-03", "Budget", None, "Groceries", "Expense", -250.5),
            t("t4", "2024-01-04", "Budget", "t99", "Pension", "Saving", -100.0),
            t("t5", "2024-01-05", "Budget", None, "None", None, -10.0),
            t("t6", "1990-01-01", "Budget", None, "Other income", "Income", 5.0)]
    return spark.createDataFrame(rows, TX_SCHEMA)


def test_ledger_golden_case(spark):
    tx = _tx(spark)
    cal = calendar_dimension(spark, "2024-06-30", years_back=0, years_ahead=0)
    assert fin.category_dimension(tx, RULES).count() == 4
    postings = fin.postings_with_eliminations(tx, RULES)
    assert postings.count() == 8
    total = postings.agg(F.sum("amount")).first()[0]
    assert round(total, 2) == round(sum(r.amount for r in tx.collect()), 2)
    report = fin.ledger_balance_report(postings, cal, fin.category_dimension(tx, RULES), RULES)
    rows = report.collect()
    assert [r.row_number for r in rows] == list(range(8, 0, -1))
    balances = [float(r.balance) for r in sorted(rows, key=lambda r: r.row_number)]
    assert balances == [8894.57, 9894.57, 8894.57, 9894.57, 9644.07, 9544.07, 9534.07, 9539.07]
    by_id = {(r.posting_id, r.leg): r for r in rows}
    assert {by_id[("t1", leg)].category_type for leg in (0, 1, 2)} == {"Income"}
    assert by_id[("t4", 0)].category_type == "Expense"
    assert by_id[("t5", 0)].category_name is None
    assert by_id[("t6", 0)].date_actual is None and by_id[("t6", 0)].row_number == 8


def test_budget_unpivot_golden_case(spark):
    schema = "id bigint, fields__year bigint, fields__category string, fields__type string, " + \
        ", ".join(f"fields__{m} double" for m in fin.MONTHS)
    base = [None] * 12
    r1 = list(base)
    r1[0], r1[1], r1[3] = 100.0, 50.0, 0.0
    r2 = list(base)
    r2[0] = 25.0
    df = spark.createDataFrame([(1, 2024, "Food", "Expense", *r1), (2, 2024, "Food", "Expense", *r2)], schema)
    got = {r.calendar_id: r.amount for r in fin.monthly_budget_fact(df).collect()}
    assert got == {dt.date(2024, 1, 31): 125.0, dt.date(2024, 2, 29): 50.0, dt.date(2024, 4, 30): 0.0}


def test_positions_golden_case(spark):
    schema = ("entity_id string, state string, last_changed timestamp, last_updated timestamp, "
              "attributes__latitude double, attributes__longitude double, attributes__gps_accuracy bigint, "
              "attributes__speed double, attributes__course bigint")

    def s(e, t, lat, lon, state):
        ts = dt.datetime.fromisoformat(f"2024-06-01 {t}")
        return (e, state, ts, ts, lat, lon, 5, 1.0, 0)
    states = spark.createDataFrame([
        s("a", "10:00:59", 55.5, 10.0, "home"), s("a", "10:01:01", 55.5, 10.5, "not_home"),
        s("b", "22:30:00", 56.0, 10.5, "Work"), s("a", "22:45:00", None, None, "not_home"),
        s("a", "23:00:00", 55.5, 10.0, "not_home")], schema)
    fact = loc.position_movement_fact(states).orderBy("end_event_at").collect()
    assert [r.event_time_id for r in fact] == ["12:00:59", "12:01:01", "00:30:00", "00:45:00", "01:00:00"]
    assert [r.duration_minutes for r in fact] == [None, 1, 749, 15, 15]
    dist = [None if r.aerial_distance is None else round(r.aerial_distance, 3) for r in fact]
    assert dist == [None, 31597.874, 55668.637, None, None]
    assert {r.event_date_id for r in fact} == {dt.date(2024, 6, 1)}
    lookups = spark.createDataFrame([], "lookup_id bigint, _locations_latitude_degrees double, "
                                        "_locations_longitude_degrees double, fetched_at timestamp, "
                                        + ", ".join(f"{c} string" for c, _ in loc.ADDRESS_COLUMNS
                                                    if c != "adgangspunkt__h_jde") + ", adgangspunkt__h_jde double")
    dim = loc.location_dimension(states, lookups)
    assert dim.count() == 5 and dim.select("location_id").distinct().count() == 4
    cal = calendar_dimension(spark, "2024-06-30", years_back=0, years_ahead=0)
    report = loc.position_report(loc.position_movement_fact(states), dim, cal, time_of_day_dimension(spark))
    assert report.count() == 7
    assert loc.pending_address_lookups(states, lookups).count() == 3


def test_inventory_golden_case(spark):
    owned = spark.createDataFrame([(1, "A"), (2, "A"), (3, "B")], "id bigint, fields__set_number string")
    cat = spark.createDataFrame([("A", "Set A", 2020, "img", "url", 10)],
                                "set_num string, name string, year bigint, set_img_url string, set_url string, "
                                "num_parts bigint")
    figs = spark.createDataFrame([(1, "f1", "Fig", 1, None, "A"), (2, "f1", "Fig", 1, None, "B")],
                                 "id bigint, set_num string, set_name string, quantity bigint, "
                                 "set_img_url string, _inventory_sets_set_num string")
    sets = inv.owned_set_dimension(owned, cat)
    assert sets.count() == 2
    assert sets.where(F.col("lego_set_number") == "B").first().lego_set_name is None
    assert inv.minifig_dimension(figs).count() == 1
    fact = inv.minifig_inventory_fact(figs)
    assert fact.count() == 2
    assert inv.collection_minifigs_report(fact, sets, inv.minifig_dimension(figs)).count() == 2
    dup = inv.duplicate_minifigs(owned, figs).first()
    assert (dup.figure_num, dup.copies, dup.sets) == ("f1", 3, 2)
