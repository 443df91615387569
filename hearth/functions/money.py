"""Money columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def to_money(c: str | Column) -> Column:
    """A double amount rounded half away from zero to cents, as ``decimal(10,2)``.

    The double is scaled to cents and rounded before the decimal cast, so
    1.005 gives 1.00 and 2.675 gives 2.68, as a reader of the printed cents
    expects; amounts of 10^8 or more raise under ANSI mode.
    """
    col = F.col(c) if isinstance(c, str) else c
    cents = F.round(col * 100).cast("decimal(12,0)")
    return (cents / 100).cast("decimal(10,2)")


def exact_money(c: str | Column) -> Column:
    """A double with at most two decimals read as ``decimal(10,2)``."""
    col = F.col(c) if isinstance(c, str) else c
    return to_money(col)


def exact_sum(c: str | Column) -> Column:
    """Sum of double amounts computed in decimal, so the total does not depend
    on the order partitions are combined in; returned as a double."""
    col = F.col(c) if isinstance(c, str) else c
    return F.sum(col.cast("decimal(38,10)")).cast("double")
