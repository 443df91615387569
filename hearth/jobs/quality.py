"""The project's uniqueness tests on source keys and the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.operators.quality import assert_passes, audit_joins, run_checks
from hearth.plans import finance, inventory, location
from hearth.plans.shared import calendar_dimension, time_of_day_dimension
from hearth.session import use_utc
from hearth.sources.tables import read_table, read_tables

CALENDAR_AS_OF = "2024-12-31"


def source_uniqueness_checks(spark: SparkSession, root: str) -> DataFrame:
    """Repeated values of each tested key; :func:`require_unique_sources` fails on any."""
    use_utc(spark)
    t = {n: read_table(spark, root, n)
         for n in ("bank_transactions", "set_catalogue", "set_parts", "set_alternates")}
    return run_checks([
        (t["bank_transactions"], "id", "bank_transactions"),
        (t["set_catalogue"], "set_num", "set_catalogue"),
        (t["set_parts"], "inv_part_id", "set_parts"),
        (t["set_alternates"], "set_num", "set_alternates"),
        (calendar_dimension(spark, CALENDAR_AS_OF), "calendar_id", "calendar_dimension"),
    ])


def report_join_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows that find no dimension row, or several, in each join behind the reports."""
    use_utc(spark)
    tx, budget, owned, catalogue, parts, minifigs, states, lookups = read_tables(
        spark, root, "bank_transactions", "budget_lines", "owned_sets", "set_catalogue", "set_parts", "set_minifigs", "device_states", "address_lookups")
    return audit_joins({
        "postings_with_eliminations": (finance.postings_with_eliminations(tx), {"category_dimension": "category_id", "calendar_dimension": "calendar_posting_id"}),
        "monthly_budget_fact": (finance.monthly_budget_fact(budget), {"category_dimension": "category_id", "calendar_dimension": "calendar_id"}),
        "set_parts_fact": (inventory.set_parts_fact(parts, catalogue), {"owned_set_dimension": "lego_set_id", "part_dimension": "lego_part_id"}),
        "minifig_inventory_fact": (inventory.minifig_inventory_fact(minifigs), {"owned_set_dimension": "lego_set_id", "minifig_dimension": "lego_minifig_id"}),
        "position_movement_fact": (location.position_movement_fact(states), {
            "location_dimension": "location_id", "calendar_dimension": "event_date_id", "time_of_day_dimension": "event_time_id"}),
    }, {
        "category_dimension": (finance.category_dimension(tx), "category_id"),
        "calendar_dimension": (calendar_dimension(spark, CALENDAR_AS_OF), "calendar_id"),
        "time_of_day_dimension": (time_of_day_dimension(spark), "time_id"),
        "owned_set_dimension": (inventory.owned_set_dimension(owned, catalogue), "lego_set_id"),
        "part_dimension": (inventory.part_dimension(parts), "lego_part_id"),
        "minifig_dimension": (inventory.minifig_dimension(minifigs), "lego_minifig_id"),
        "location_dimension": (location.location_dimension(states, lookups), "location_id"),
    })


def require_unique_sources(spark: SparkSession, root: str) -> None:
    """Fails the run with :class:`hearth.operators.quality.CheckFailed` if any tested key is repeated."""
    assert_passes(source_uniqueness_checks(spark, root))
