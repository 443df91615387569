"""Exact order statistics that stay bounded for hot groups."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, group: list[str], value: str, out: str,
                 null_safe: bool = False, count_as: str | None = None) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for even counts).

    Values are first counted per (group, value), combined map-side, so a group
    holding a third of all rows becomes one row per distinct value. The rank
    search then runs a window over those distinct values only. NULL values
    are ignored; with ``null_safe`` a NULL group key is a group of its own.
    Returns the group columns, ``out`` and optionally the row count as ``count_as``.
    """
    hist = (df.where(F.col(value).isNotNull())
            .groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c")))
    order = Window.partitionBy(*group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*group)
    hist = hist.withColumns({"_cum": F.sum("_c").over(order), "_n": F.sum("_c").over(whole)})
    lower = F.floor((F.col("_n") + 1) / 2)
    upper = F.floor(F.col("_n") / 2) + 1
    res = hist.groupBy(*group).agg(
        F.min(F.when(F.col("_cum") >= lower, F.col(value))).alias("_lo"),
        F.min(F.when(F.col("_cum") >= upper, F.col(value))).alias("_hi"),
        F.max("_n").alias("_n"))
    cols = [*group, ((F.col("_lo") + F.col("_hi")) / 2).cast("double").alias(out)]
    if count_as:
        cols.append(F.col("_n").cast("bigint").alias(count_as))
    return res.select(*cols)
