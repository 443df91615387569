"""Reports over a few rows each, with answers worked out by hand. All rows are made up for the tests."""

import datetime as dt

import pytest

from hearth.plans import finance, inventory, location, tracking


def at(text):
    return dt.datetime.fromisoformat(text)


def values(df, *columns):
    """The rows' values, in the order of their printed form."""
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=repr)


# -- tracking --------------------------------------------------------------------

@pytest.fixture(scope="module")
def states(spark):
    rows = [("a", "home", "2024-01-09 23:30", 55.0, 0.0), ("a", "home", "2024-01-10 01:00", 55.0, 0.0),
            ("a", "not_home", "2024-01-10 08:00", 55.1, 20.0), ("a", "not_home", "2024-01-10 08:30", 55.2, 30.0),
            ("a", "work", "2024-01-10 09:00", 55.3, None), ("b", "home", "2024-01-10 02:00", 56.0, 10.0)]
    return spark.createDataFrame(
        [(e, s, at(t), at(t), lat, 10.0, v, "L1", at("2024-01-11")) for e, s, t, lat, v in rows],
        "entity_id string, state string, last_changed timestamp, last_updated timestamp, attributes__latitude double, "
        "attributes__longitude double, attributes__speed double, _load_id string, _loaded_at timestamp").cache()


def test_runs_and_trips(states):
    runs = location.state_runs(states)
    assert values(runs, "entity_id", "run_no", "state", "fixes", "minutes") == [
        ("a", 1, "home", 2, 90), ("a", 2, "not_home", 2, 30), ("a", 3, "work", 1, 0), ("b", 1, "home", 1, 0)]
    assert values(location.trip_origin_destination(runs), "origin", "destination", "trips", "trackers", "avg_minutes") == [("home", "work", 1, 1, 30.0)]


def test_tracks_distance_and_jumps(states):
    tracks = location.per_device_tracks(states)
    days = {(r.entity_id, r.day.day): r for r in location.daily_distance_per_tracker(tracks).collect()}
    assert {k: r.fixes for k, r in days.items()} == {("a", 9): 1, ("a", 10): 4, ("b", 10): 1}
    # A tenth of a degree of latitude is about 11.134 km at 55 degrees north.
    assert days["a", 10].distance_m == pytest.approx(3 * 11134, rel=1e-3) and days["a", 9].distance_m == 0
    assert days["a", 10].max_speed_kmh == 108.0
    jumps = location.implausible_jumps(tracks, max_kmh=20.0)
    assert values(jumps, "start_event_at", "seconds") == [(at("2024-01-10 08:00"), 1800), (at("2024-01-10 08:30"), 1800)]
    assert location.implausible_jumps(tracks).count() == 0


def test_places(states):
    # 23:30 UTC is half past midnight in Copenhagen.
    assert values(location.home_location_inference(states), "entity_id", "home_latitude", "night_fixes", "share") == [("a", 55.0, 2, 1.0), ("b", 56.0, 1, 1.0)]
    assert values(location.top_visited_places(states, 2), "rank", "latitude", "fixes", "trackers") == [(1, 55.0, 2, 1), (2, 55.1, 1, 1)]
    assert values(location.approx_daily_distinct_places(states), "fixes", "approx_places") == [(1, 1.0), (5, 5.0)]
    assert values(location.approx_speed_quantiles(states), "entity_id", "samples", "p50", "p90", "p99") == [("a", 4, 0.0, 108.0, 108.0), ("b", 1, 36.0, 36.0, 36.0)]


def test_sessions_and_load_window(states):
    # Fixes exactly half an hour apart are in one session.
    assert values(tracking.activity_sessions(states).where("entity_id = 'a'"), "session_start", "session_end", "fixes", "distinct_states") == [
        (at("2024-01-10 01:00"), at("2024-01-10 01:30"), 1, 1), (at("2024-01-10 08:00"), at("2024-01-10 09:30"), 3, 2),
        (at("2024-01-09 23:30"), at("2024-01-10 00:00"), 1, 1)]
    now = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    assert values(tracking.next_load_window(states, now), "window_start", "window_end", "first_load") == [(at("2024-01-10 09:00"), at("2024-07-01"), False)]
    assert values(tracking.next_load_window(states.limit(0), now), "window_start", "first_load") == [(at("2024-01-03"), True)]


# -- finance ---------------------------------------------------------------------

def transactions(spark, rows):
    return spark.createDataFrame([(i, "main", at(d), float(a), c, t) for i, d, a, c, t in rows],
                                 "id string, account_name string, date timestamp, amount double, category_name string, description string")


def test_balances_and_repeats(spark):
    tx = transactions(spark, [("2", "2024-01-01", -0.1, None, "Shop"), ("1", "2024-01-01", 10.1, None, "Pay"), ("3", "2024-01-02", -0.1, None, "Shop"),
                              ("4", "2024-01-02 09:00", -0.1, None, "Shop")])
    assert [(r.id, r.row_number, float(r.balance)) for r in finance.account_running_balances(tx).orderBy("row_number").collect()] == [
        ("1", 1, 10.1), ("2", 2, 10.0), ("3", 3, 9.9), ("4", 4, 9.8)]
    assert values(finance.duplicate_transaction_candidates(tx), "ids", "count") == [(["3", "4"], 2)]


def test_recurring_and_unusual_payments(spark):
    monthly = [(f"g{m}", f"2024-0{m}-05", -50, "sport", "Gym") for m in range(1, 7)]
    weekly = [(f"w{d}", f"2024-0{1 + d // 4}-{1 + 7 * (d % 4):02}", -10, "food", "Market") for d in range(24)]
    found = finance.recurring_payments(transactions(spark, monthly + weekly))
    assert values(found, "months", "occurrences", "median_amount", "last_day") == [(6, 6, -50.0, dt.date(2024, 6, 5))]
    # Sizes 10 to 19 and 100: median 15, median deviation 3.
    spread = [(str(n), "2024-01-01", -n, None, "x") for n in (*range(10, 20), 100)]
    assert values(finance.unusual_spending_flags(transactions(spark, spread)), "id", "group_median", "group_mad") == [("100", 15.0, 3.0)]
    assert finance.unusual_spending_flags(transactions(spark, spread[2:])).count() == 0  # nine rows are too few


def test_budget_report(spark):
    fact = spark.createDataFrame([("Expense", "20240301", "c", 12.5), ("Income", None, "gone", 3.0)], "transaction_type string, calendar_id string, category_id string, amount double")
    calendar = spark.createDataFrame([("20240301", "2024", 3, "March", "Mar", "03")],
                                     "calendar_id string, year string, month_actual int, month_name_long string, month_name_short string, month_zero_added string")
    categories = spark.createDataFrame([("c", "Fixed", "Home", "Rent")], "category_id string, expense_type string, main_category_name string, category_name string")
    rows = {r.category_type: r for r in finance.budget_report(fact, calendar, categories).collect()}
    march, unknown = rows["Expense"], rows["Income"]
    assert (march.month, march.year, march.month_actual, march.category_name, float(march.amount)) == ("2024-03", 2024, 3, "Rent", 12.5)
    assert (unknown.month, unknown.category_name, float(unknown.amount)) == (None, None, 3.0)


# -- collection ------------------------------------------------------------------

@pytest.fixture(scope="module")
def collection(spark):
    owned = spark.createDataFrame([("100-1", 10.0), ("100-1", 20.0), ("200", None), (None, 1.0), ("999-1", 5.0)], "fields__set_number string, fields__price double")
    catalogue = spark.createDataFrame([("100-1", 2020, 1, 50), ("200-1", 2021, 1, None)], "set_num string, year long, theme_id long, num_parts long")
    parts = spark.createDataFrame([("100-1", "p1", 1, 10, False), ("100-1", "p1", 1, 5, True), ("100-1", "p2", 1, 5, None)],
                                  "set_num string, part__part_num string, color__id long, quantity long, is_spare boolean")
    alternates = spark.createDataFrame([("A2", "Boat", "x", 30, "100-1"), ("A1", "Car", "y", 40, "100-1"), ("A3", "Hut", "z", 1, "300-1")],
                                       "set_num string, name string, designer_name string, num_parts long, _inventory_sets_set_num string")
    return owned, catalogue, parts, alternates


def test_owned_sets(collection):
    owned, catalogue, parts, _ = collection
    assert values(inventory.unmatched_owned_sets(owned, catalogue), "set_number", "copies", "suggested_set_num") == [
        ("200", 1, "200-1"), ("999-1", 1, None), (None, 1, None)]
    assert values(inventory.owned_sets_by_year_theme(owned, catalogue), "year", "theme_id", "sets", "copies", "parts", "spent") == [(2020, 1, 1, 2, 100, 30.0)]
    assert values(inventory.approx_distinct_parts_by_theme(catalogue, parts), "theme_id", "lines", "approx_combinations") == [(1, 3, 2.0)]


def test_alternate_builds(collection):
    owned, _, parts, alternates = collection
    assert values(inventory.alternate_builds_per_set(owned, alternates), "set_number", "alternates", "alternate_nums", "max_parts") == [("100-1", 2, ["A1", "A2"], 40)]
    # Two copies hold 15 pieces each; spares don't count.
    assert values(inventory.alternate_build_feasibility(alternates, parts, owned), "alternate_num", "base_copies", "available_pieces", "feasible") == [
        ("A1", 2, 30, False), ("A2", 2, 30, True), ("A3", 0, 0, False)]
