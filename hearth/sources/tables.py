"""Scans of landed base tables and published models.

Every table of a load is one Parquet dataset named ``<name>.parquet`` (a file
or a folder) under a root. Reads stay lazy so that Catalyst prunes columns and
pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Current snapshot of one base table under ``root``."""
    return spark.read.parquet(table_path(root, name))


def scan_base_table(spark: SparkSession, root: str, source: str, name: str,
                    fmt: str = "parquet") -> DataFrame:
    """A base table stored as ``<root>/base/<source>/<name>`` in any format Spark reads."""
    return spark.read.format(fmt).load(f"{root.rstrip('/')}/base/{source}/{name}")


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]
