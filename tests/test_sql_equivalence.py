"""Queries against independent DuckDB SQL over the same Parquet tables."""

import os

import duckdb
import pytest

from hearth.jobs import finance, inventory, location
from hearth.plans import finance as fin_sql
from hearth.plans import inventory as inv_sql
from hearth.plans import location as loc_sql

from .conftest import rows_of

CASES = [
    (inventory.owned_set_dimension, inv_sql.OWNED_SET_DIMENSION_SQL),
    (inventory.minifig_dimension, inv_sql.MINIFIG_DIMENSION_SQL),
    (inventory.minifig_inventory_fact, inv_sql.MINIFIG_INVENTORY_FACT_SQL),
    (inventory.set_parts_fact, inv_sql.SET_PARTS_FACT_SQL),
    (inventory.catalogue_request_keys, inv_sql.CATALOGUE_REQUEST_KEYS_SQL),
    (inventory.set_inventory_reconciliation, inv_sql.SET_INVENTORY_RECONCILIATION_SQL),
    (inventory.duplicate_minifigs, inv_sql.DUPLICATE_MINIFIGS_SQL),
    (inventory.part_colour_demand, inv_sql.PART_COLOUR_DEMAND_SQL),
    (inventory.top_parts_by_set_count, inv_sql.TOP_PARTS_BY_SET_COUNT_SQL),
    (inventory.collection_spend_by_year, inv_sql.COLLECTION_SPEND_BY_YEAR_SQL),
    (finance.category_dimension, fin_sql.CATEGORY_DIMENSION_SQL),
    (finance.monthly_cashflow, fin_sql.MONTHLY_CASHFLOW_SQL),
    (finance.transfer_pair_audit, fin_sql.TRANSFER_PAIR_AUDIT_SQL),
    (finance.budget_total_check, fin_sql.BUDGET_TOTAL_CHECK_SQL),
    (finance.postings_with_eliminations, fin_sql.POSTINGS_WITH_ELIMINATIONS_SQL),
    (location.tracker_fix_repeats, loc_sql.TRACKER_FIX_REPEATS_SQL),
    (location.address_cache_merge, loc_sql.ADDRESS_CACHE_MERGE_SQL),
    (location.top_visited_places, loc_sql.TOP_VISITED_PLACES_SQL),
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(folder):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{folder}/{name}')")
    return con


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_dir, folder, job, sql):
    root = os.path.join(data_dir, folder)
    got = job(spark, root)
    con = duck(root)
    rel = con.sql(sql)
    assert got.columns == rel.columns
    assert rows_of(got.collect()) == rows_of(rel.fetchall())
