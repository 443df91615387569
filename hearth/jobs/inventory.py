"""Collection jobs: each reads the landed tables under ``root`` and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.plans import inventory as inv
from hearth.session import checkpoint_root, use_utc, warehouse_root
from hearth.sources.tables import read_table
from hearth.sources.writers import publish_table


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [read_table(spark, root, n) for n in names]


def owned_set_dimension(spark: SparkSession, root: str) -> DataFrame:
    owned, cat = _tables(spark, root, "owned_sets", "set_catalogue")
    return inv.owned_set_dimension(owned, cat)


def part_dimension(spark: SparkSession, root: str) -> DataFrame:
    (parts,) = _tables(spark, root, "set_parts")
    return inv.part_dimension(parts)


def minifig_dimension(spark: SparkSession, root: str) -> DataFrame:
    (figs,) = _tables(spark, root, "set_minifigs")
    return inv.minifig_dimension(figs)


def set_parts_fact(spark: SparkSession, root: str) -> DataFrame:
    parts, cat = _tables(spark, root, "set_parts", "set_catalogue")
    return inv.set_parts_fact(parts, cat)


def minifig_inventory_fact(spark: SparkSession, root: str) -> DataFrame:
    (figs,) = _tables(spark, root, "set_minifigs")
    return inv.minifig_inventory_fact(figs)


def collection_parts_report(spark: SparkSession, root: str) -> DataFrame:
    parts, cat, owned = _tables(spark, root, "set_parts", "set_catalogue", "owned_sets")
    return inv.collection_parts_report(inv.set_parts_fact(parts, cat),
                                       inv.owned_set_dimension(owned, cat),
                                       inv.part_dimension(parts))


def collection_minifigs_report(spark: SparkSession, root: str) -> DataFrame:
    figs, cat, owned = _tables(spark, root, "set_minifigs", "set_catalogue", "owned_sets")
    return inv.collection_minifigs_report(inv.minifig_inventory_fact(figs),
                                          inv.owned_set_dimension(owned, cat),
                                          inv.minifig_dimension(figs))


def catalogue_request_keys(spark: SparkSession, root: str) -> DataFrame:
    (owned,) = _tables(spark, root, "owned_sets")
    return inv.catalogue_request_keys(owned)


def part_colour_demand(spark: SparkSession, root: str) -> DataFrame:
    owned, parts = _tables(spark, root, "owned_sets", "set_parts")
    return inv.part_colour_demand(owned, parts)


def duplicate_minifigs(spark: SparkSession, root: str) -> DataFrame:
    owned, figs = _tables(spark, root, "owned_sets", "set_minifigs")
    return inv.duplicate_minifigs(owned, figs)


def unmatched_owned_sets(spark: SparkSession, root: str) -> DataFrame:
    owned, cat = _tables(spark, root, "owned_sets", "set_catalogue")
    return inv.unmatched_owned_sets(owned, cat)


def alternate_build_feasibility(spark: SparkSession, root: str) -> DataFrame:
    alts, parts, owned = _tables(spark, root, "set_alternates", "set_parts", "owned_sets")
    return inv.alternate_build_feasibility(alts, parts, owned)


def owned_sets_by_year_theme(spark: SparkSession, root: str) -> DataFrame:
    owned, cat = _tables(spark, root, "owned_sets", "set_catalogue")
    return inv.owned_sets_by_year_theme(owned, cat)


def set_inventory_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    cat, parts = _tables(spark, root, "set_catalogue", "set_parts")
    return inv.set_inventory_reconciliation(cat, parts)


def approx_distinct_parts_by_theme(spark: SparkSession, root: str) -> DataFrame:
    cat, parts = _tables(spark, root, "set_catalogue", "set_parts")
    return inv.approx_distinct_parts_by_theme(cat, parts)


def top_parts_by_set_count(spark: SparkSession, root: str) -> DataFrame:
    (parts,) = _tables(spark, root, "set_parts")
    return inv.top_parts_by_set_count(parts)


def alternate_builds_per_set(spark: SparkSession, root: str) -> DataFrame:
    owned, alts = _tables(spark, root, "owned_sets", "set_alternates")
    return inv.alternate_builds_per_set(owned, alts)


def unowned_set_buildability(spark: SparkSession, root: str) -> DataFrame:
    """Judges every set outside the collection; the pieces each lacks are published as ``missing_pieces``."""
    owned, parts, cat = _tables(spark, root, "owned_sets", "set_parts", "set_catalogue")
    checkpoint_root(spark)
    needs = inv.unowned_set_needs(owned, parts).checkpoint()
    missing = needs.where("needed > stock").select("set_num", "part_num", "color_id", (F.col("needed") - F.col("stock")).alias("missing"))
    publish_table(missing, warehouse_root(spark), "missing_pieces")
    return inv.unowned_set_buildability(needs, cat)


def collection_spend_by_year(spark: SparkSession, root: str) -> DataFrame:
    (owned,) = _tables(spark, root, "owned_sets")
    return inv.collection_spend_by_year(owned)
