"""Data checks that return their violations: an empty result passes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str, table_name: str) -> DataFrame:
    """Every non-NULL value of ``column`` held by more than one row, with its row count.

    Counting is a plain aggregate, combined map-side, so a hot value costs no
    more than any other. Values are reported as text.
    """
    rows = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_v")).agg(
        F.count(F.lit(1)).alias("count"))
    return rows.where(F.col("count") > 1).select(
        F.lit(table_name).alias("table_name"), F.lit(column).alias("column_name"),
        F.col("_v").cast("string").alias("value"), "count")


def run_checks(checks: list[tuple[DataFrame, str, str]]) -> DataFrame:
    """Union of the violations of several ``(df, column, table_name)`` uniqueness checks."""
    return reduce(DataFrame.unionByName, [check_unique(df, c, t) for df, c, t in checks])


def audit_joins(facts: dict[str, tuple[DataFrame, dict[str, str]]], dimensions: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """How each fact table would fare in a join with each dimension it refers to, without running the joins.

    ``facts`` maps a name to its rows and to the column that refers to each dimension;
    ``dimensions`` maps a name to its rows and key. Only how often each key occurs is
    compared, so hot keys and multiplied rows cost nothing. A null key matches nothing.
    Returns ``fact, dimension, fact_rows, unmatched_rows, multiplied_rows, joined_rows``.
    """
    used = []
    for name, (rows, keys) in facts.items():
        pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).cast("string").alias("key")) for d, c in keys.items()])
        used.append(rows.select(F.lit(name).alias("fact"), F.inline(pairs)).groupBy("fact", "dimension", "key").agg(F.count(F.lit(1)).alias("n")))
    held = [rows.where(F.col(key).isNotNull()).groupBy(F.lit(name).alias("_dimension"), F.col(key).cast("string").alias("_key")).agg(F.count(F.lit(1)).alias("m"))
            for name, (rows, key) in dimensions.items()]
    left, right = reduce(DataFrame.unionByName, used), reduce(DataFrame.unionByName, held)
    met = left.join(right, (F.col("dimension") == F.col("_dimension")) & (F.col("key") == F.col("_key")), "left")

    def total(rows: Column) -> Column:
        return F.coalesce(F.sum(rows), F.lit(0)).cast("bigint")

    found = met.groupBy("fact", "dimension").agg(
        total(F.col("n")).alias("fact_rows"), total(F.when(F.col("m").isNull(), F.col("n"))).alias("unmatched_rows"),
        total(F.when(F.col("m") > 1, F.col("n"))).alias("multiplied_rows"), total(F.col("n") * F.coalesce("m", F.lit(1))).alias("joined_rows"))
    # Empty fact tables have a row too.
    names = left.sparkSession.createDataFrame([(f, d) for f, (_, keys) in facts.items() for d in keys], "fact string, dimension string")
    return names.join(found, ["fact", "dimension"], "left").na.fill(0)


class CheckFailed(RuntimeError):
    """Raised when a check returns rows."""


def assert_passes(violations: DataFrame, limit: int = 20) -> None:
    """Fails the run when any check returns rows, listing the first ``limit`` of them."""
    sample = violations.limit(limit).collect()
    if sample:
        raise CheckFailed("uniqueness checks failed: " + "; ".join(
            f"{r.table_name}.{r.column_name}={r.value!r} x{r['count']}" for r in sample))
