"""Keyed merges: latest row per key and upserts that never delete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """One row per key: the row that sorts last by ``order`` (all ascending).

    Runs as a hash aggregate with ``max_by`` over an ordering struct, so each
    key is reduced map-side before the shuffle and a hot key never gathers its
    rows in one task. NULL keys form their own group.
    """
    cols = df.columns
    rank = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    row = F.struct(*[F.col(c) for c in cols])
    picked = df.groupBy(*[F.col(k).alias(f"_k_{k}") for k in keys]).agg(
        F.max_by(row, rank).alias("_row"))
    return picked.select(*[F.col("_row")[c].alias(c) for c in cols])


def with_common_types(left: DataFrame, right: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both tables with one type for each column they share: double for different numbers, else text."""
    numbers = ("bigint", "int", "double", "float")
    types = dict(right.dtypes)
    casts = {name: "double" if kind in numbers and types[name] in numbers else "string" for name, kind in left.dtypes if types.get(name, kind) != kind}
    cast = {name: F.col(name).cast(kind) for name, kind in casts.items()}
    return left.withColumns(cast), right.withColumns(cast)


def merge_upsert(current: DataFrame, batch: DataFrame, keys: list[str],
                 batch_order: list[Column] | None = None) -> DataFrame:
    """Rows of ``batch`` replace rows of ``current`` with an equal key; the rest stay.

    The batch is first reduced to one row per key (the last by ``batch_order``).
    Keys compare null-safe. Nothing is deleted, and merging the same batch
    twice gives the same table.
    """
    if batch_order is not None:
        batch = latest_per_key(batch, keys, batch_order)
    cond = None
    for k in keys:
        c = current[k].eqNullSafe(batch[k])
        cond = c if cond is None else cond & c
    kept = current.join(batch, cond, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)
