"""Surrogate keys shared by every dimension and fact."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for NULL inside a hashed key, so NULL keys still hash.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


def plain_text(value: Column) -> Column:
    """A value as text; a double that Spark would print with an exponent (``5.0E-4``) is written out (``0.0005``)."""
    text = value.cast("string")
    written_out = F.regexp_replace(text.try_cast("decimal(38,18)").cast("string"), r"(\.\d+?)0+$", "$1")
    return F.when((F.typeof(value) == "double") & text.contains("E"), F.coalesce(written_out, text)).otherwise(text)


def surrogate_key(*columns: str | Column) -> Column:
    """Lower-case hex MD5 of the values as text, joined by ``-``; NULL hashes as a fixed text.

    Numbers print in plain decimal, doubles in their shortest round-trip form
    (``55.5``, ``10.0``), so keys stay stable across loads.
    """
    parts = []
    for c in columns:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(plain_text(col), F.lit(NULL_KEY_TEXT)))
    return F.md5(F.concat_ws("-", *parts))
