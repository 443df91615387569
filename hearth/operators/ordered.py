"""Ordered windows (row number, running sum, previous row) that scale past one task.

A window with no ``PARTITION BY`` - or one whose partition is a hot key such as
a tracker holding a tenth of all fixes - makes Spark sort everything in a
single task. These operators split the order into *buckets*: expressions that
are monotone in the sort order (the day of a timestamp, a prefix of an id).
Each bucket is windowed on its own, in parallel. A small per-bucket summary
(row count, measure total, last row) gets prefix totals with a window over
that summary alone, and is joined back on the bucket. The result equals the
plain window for any data partitioning.

Sort keys are given as :class:`Key` entries so NULL placement is explicit on
both the row order and the bucket order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Key:
    """One ascending sort key; ``nulls_last`` picks where NULLs go."""

    column: str
    nulls_last: bool = True

    def asc(self) -> Column:
        c = F.col(self.column)
        return c.asc_nulls_last() if self.nulls_last else c.asc_nulls_first()


def _bucket_names(n: int) -> list[str]:
    return [f"_bucket{i}" for i in range(n)]


def _prepare(df: DataFrame, buckets: list[tuple[Column, bool]]) -> tuple[DataFrame, list[str], list[Column]]:
    names = _bucket_names(len(buckets))
    df = df.withColumns({n: expr for n, (expr, _) in zip(names, buckets)})
    order = [F.col(n).asc_nulls_last() if last else F.col(n).asc_nulls_first()
             for n, (_, last) in zip(names, buckets)]
    return df, names, order


def _join_back(df: DataFrame, summary: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = df[k].eqNullSafe(summary[k])
        cond = c if cond is None else cond & c
    out = df.join(summary, cond, "left")
    for k in keys:
        out = out.drop(summary[k])
    return out


def running_totals(df: DataFrame, order: list[Key], buckets: list[tuple[Column, bool]],
                   partition_by: tuple[str, ...] | list[str] = (),
                   row_number: str | None = "row_number",
                   measure: str | None = None, total: str | None = None,
                   total_type: str | None = None) -> DataFrame:
    """Adds a 1-based ``row_number`` and/or a running sum of ``measure`` as ``total``.

    ``buckets`` are ``(expression, nulls_last)`` pairs that never decrease along
    ``order`` within a partition of ``partition_by``.
    """
    parts = list(partition_by)
    df, bnames, border = _prepare(df, buckets)
    group = parts + bnames
    w = Window.partitionBy(*group).orderBy(*[k.asc() for k in order])
    frame = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The summary comes from the rows before the window, so that branch is a
    # partial aggregate combined map-side, not a second sort.
    aggs = [F.count(F.lit(1)).alias("_bucket_rows")]
    if measure is not None:
        m = F.col(measure) if total_type is None else F.col(measure).cast(total_type)
        aggs.append(F.sum(m).alias("_bucket_total"))
    summary = df.groupBy(*group).agg(*aggs)
    local = {"_local_rn": F.row_number().over(w)}
    if measure is not None:
        local["_local_total"] = F.sum(m).over(frame)
    df = df.withColumns(local)
    before = Window.partitionBy(*parts).orderBy(*border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = {"_rows_before": F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0))}
    if measure is not None:
        offsets["_total_before"] = F.sum("_bucket_total").over(before)
    summary = summary.withColumns(offsets).drop("_bucket_rows", "_bucket_total")

    out = _join_back(df, summary, group)
    result = {}
    if row_number:
        result[row_number] = (F.col("_rows_before") + F.col("_local_rn")).cast("bigint")
    if measure is not None and total:
        # A NULL measure adds nothing, as SUM does.
        tot = F.col("_local_total")
        prior = F.col("_total_before")
        combined = (F.when(tot.isNull(), prior)
                    .when(prior.isNull(), tot)
                    .otherwise(tot + prior))
        result[total] = combined if total_type is None else combined.cast(total_type)
    out = out.withColumns(result)
    return out.drop("_local_rn", "_local_total", "_rows_before", "_total_before", *bnames)


def previous_row(df: DataFrame, order: list[Key], buckets: list[tuple[Column, bool]],
                 columns: dict[str, str], partition_by: tuple[str, ...] | list[str] = (),
                 together: list[int] | None = None) -> DataFrame:
    """Adds, for each ``out: source`` in ``columns``, the source value of the previous row.

    The first row of each partition gets NULLs. NULL values are not skipped.
    ``together`` names buckets by position: rows that agree on them (and on
    ``partition_by``) then stay in one task, ready to be written partitioned by
    them, and rows are shuffled only once.
    """
    if together is not None:
        return _previous_row_together(df, order, buckets, columns, partition_by, together)
    parts = list(partition_by)
    df, bnames, border = _prepare(df, buckets)
    group = parts + bnames
    w = Window.partitionBy(*group).orderBy(*[k.asc() for k in order])
    base = df
    df = df.withColumns({"_local_rn": F.row_number().over(w),
                         **{f"_lag_{o}": F.lag(src, 1).over(w) for o, src in columns.items()}})

    # The last row of every bucket, chosen by the same order as the window,
    # as a map-side-combined aggregate over the rows before the window.
    rank_key = F.struct(*[
        (F.col(k.column).isNull() if k.nulls_last else F.col(k.column).isNotNull()).alias(f"n{i}")
        if j == 0 else F.col(k.column).alias(f"v{i}")
        for i, k in enumerate(order) for j in (0, 1)])
    payload = F.struct(*[F.col(src).alias(o) for o, src in columns.items()])
    summary = base.groupBy(*group).agg(F.max_by(payload, rank_key).alias("_last"))
    before = Window.partitionBy(*parts).orderBy(*border)
    summary = summary.withColumn("_prev_last", F.lag("_last", 1).over(before)).drop("_last")

    out = _join_back(df, summary, group)
    first = F.col("_local_rn") == 1
    out = out.withColumns({
        o: F.when(first, F.col("_prev_last")[o]).otherwise(F.col(f"_lag_{o}"))
        for o in columns})
    return out.drop("_local_rn", "_prev_last", *[f"_lag_{o}" for o in columns], *bnames)


def _previous_row_together(df: DataFrame, order: list[Key], buckets: list[tuple[Column, bool]], columns: dict[str, str],
                           partition_by: tuple[str, ...] | list[str], together: list[int]) -> DataFrame:
    parts = list(partition_by)
    df, bnames, border = _prepare(df, buckets)
    group = parts + bnames

    # The last row of every bucket, chosen by the same order as the window,
    # as a map-side-combined aggregate over the rows before the window.
    rank_key = F.struct(*[
        (F.col(k.column).isNull() if k.nulls_last else F.col(k.column).isNotNull()).alias(f"n{i}")
        if j == 0 else F.col(k.column).alias(f"v{i}")
        for i, k in enumerate(order) for j in (0, 1)])
    sources = [c for c in dict.fromkeys(columns.values()) if c not in group]
    payload = F.struct(F.lit(True).alias("_carried"), *sources)
    summary = df.groupBy(*group).agg(F.max_by(payload, rank_key).alias("_last"))
    before = Window.partitionBy(*parts).orderBy(*border)
    summary = summary.withColumn("_prev_last", F.lag("_last", 1).over(before))

    # Each bucket but the first starts with a row that carries those values over, so no join has to bring them.
    carried = summary.where(F.col("_prev_last").isNotNull()).select(*group, "_prev_last.*")
    rows = df.withColumn("_carried", F.lit(False)).unionByName(carried, allowMissingColumns=True)
    rows = rows.repartition(*parts, *[bnames[i] for i in together])
    w = Window.partitionBy(*group).orderBy(F.col("_carried").desc(), *[k.asc() for k in order])
    rows = rows.withColumns({o: F.lag(src, 1).over(w) for o, src in columns.items()})
    return rows.where(~F.col("_carried")).drop("_carried", *bnames)
