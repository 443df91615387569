"""Rebuild of every curated and reporting table, in dependency order.

Dimensions are published before facts and facts before reports. Each table
is written as a new complete snapshot (see :mod:`hearth.sources.writers`);
later steps read the published snapshots back, so each model is computed
once. The first failure stops the run and leaves every table published so
far, and every older snapshot, as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hearth.plans import finance as fin
from hearth.plans import inventory as inv
from hearth.plans import location as loc
from hearth.plans.shared import calendar_dimension, time_of_day_dimension
from hearth.session import use_utc, warehouse_root
from hearth.sources.tables import read_table
from hearth.sources.writers import publish_table, read_published

CALENDAR_AS_OF = "2024-12-31"

# Publication order: (table name, function of (tables, published) -> DataFrame).
STEPS = [
    ("calendar_dimension", lambda s, t, p: calendar_dimension(s, CALENDAR_AS_OF)),
    ("time_of_day_dimension", lambda s, t, p: time_of_day_dimension(s)),
    ("category_dimension", lambda s, t, p: fin.category_dimension(t["bank_transactions"])),
    ("postings_with_eliminations", lambda s, t, p: fin.postings_with_eliminations(t["bank_transactions"])),
    ("monthly_budget_fact", lambda s, t, p: fin.monthly_budget_fact(t["budget_lines"])),
    ("owned_set_dimension", lambda s, t, p: inv.owned_set_dimension(t["owned_sets"], t["set_catalogue"])),
    ("part_dimension", lambda s, t, p: inv.part_dimension(t["set_parts"])),
    ("minifig_dimension", lambda s, t, p: inv.minifig_dimension(t["set_minifigs"])),
    ("set_parts_fact", lambda s, t, p: inv.set_parts_fact(t["set_parts"], t["set_catalogue"])),
    ("minifig_inventory_fact", lambda s, t, p: inv.minifig_inventory_fact(t["set_minifigs"])),
    ("location_dimension", lambda s, t, p: loc.location_dimension(t["device_states"], t["address_lookups"])),
    ("position_movement_fact", lambda s, t, p: loc.position_movement_fact(t["device_states"])),
    ("ledger_balance_report", lambda s, t, p: fin.ledger_balance_report(
        p("postings_with_eliminations"), p("calendar_dimension"), p("category_dimension"))),
    ("budget_report", lambda s, t, p: fin.budget_report(
        p("monthly_budget_fact"), p("calendar_dimension"), p("category_dimension"))),
    ("collection_parts_report", lambda s, t, p: inv.collection_parts_report(
        p("set_parts_fact"), p("owned_set_dimension"), p("part_dimension"))),
    ("collection_minifigs_report", lambda s, t, p: inv.collection_minifigs_report(
        p("minifig_inventory_fact"), p("owned_set_dimension"), p("minifig_dimension"))),
    ("position_report", lambda s, t, p: loc.position_report(
        p("position_movement_fact"), p("location_dimension"), p("calendar_dimension"),
        p("time_of_day_dimension"))),
    ("location_snapshot_publish", lambda s, t, p: p("location_dimension")),
]
SOURCES = ["bank_transactions", "budget_lines", "owned_sets", "set_catalogue", "set_parts",
           "set_minifigs", "device_states", "address_lookups"]
# Facts that grow with the data are written partitioned by their date, whose rows their models keep together.
PARTITIONS = {"position_movement_fact": ["event_date_id"]}


def refresh_warehouse(spark: SparkSession, root: str, out: str) -> list[tuple[str, int]]:
    """Publishes every table under ``out``; returns (table, rows) in publication order."""
    use_utc(spark)
    tables = {n: read_table(spark, root, n) for n in SOURCES}

    def published(name: str) -> DataFrame:
        return read_published(spark, out, name)

    counts = []
    for name, build in STEPS:
        # Rows are counted as they are written, so that no table is read back for it.
        written = Observation()
        table = build(spark, tables, published).observe(written, F.count(F.lit(1)).alias("rows"))
        publish_table(table, out, name, PARTITIONS.get(name), gathered=True)
        counts.append((name, written.get["rows"]))
    return counts


def warehouse_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Runs the refresh into the warehouse folder and reports each published table's row count."""
    out = warehouse_root(spark) + "/warehouse"
    counts = refresh_warehouse(spark, root, out)
    return spark.createDataFrame(counts, "table_name string, rows bigint").select(
        "table_name", F.col("rows").cast("bigint"))
