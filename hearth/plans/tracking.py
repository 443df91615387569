"""Load-by-load rules for tracker history: the inclusive cursor, late rows and the next window.

Each ``_load_id`` is one batch, applied in ``_loaded_at`` order. A row's
cursor is ``last_changed``, else ``last_updated``. Before a batch, M is the
highest cursor appended so far. Because the highest row of a batch is always
appended (it is at least M), M equals the running maximum of the per-load
maxima of all earlier loads. That turns a sequential replay into one
aggregation over loads plus a join, which is how the batch form runs; the
streaming form (:mod:`hearth.streaming.tracker_append`) applies the same rule
per micro-batch against the target table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ["entity_id", "last_changed", "_cursor"]


def cursor(df: DataFrame) -> Column:
    return F.coalesce(F.col("last_changed"), F.col("last_updated"))


def load_cursors(states: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Per load: ``_load_id, _load_at, _prior_max`` (highest cursor of all earlier loads).

    ``earlier`` holds rows appended before ``states``. It may hold part of a load
    that ``states`` continues; a load is never compared with its own first part.
    The summary has one row per load, so its ordered window is small.
    """
    seen = states.select("_load_id", "_loaded_at", cursor(states).alias("_cursor"))
    if earlier is not None:
        seen = seen.unionByName(earlier.select("_load_id", "_loaded_at", cursor(earlier).alias("_cursor")))
    loads = seen.groupBy("_load_id").agg(F.min("_loaded_at").alias("_load_at"), F.max("_cursor").alias("_load_max"))
    w = Window.orderBy("_load_at", "_load_id").rowsBetween(Window.unboundedPreceding, -1)
    return loads.select("_load_id", "_load_at", F.max("_load_max").over(w).alias("_prior_max"))


def classify_rows(states: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """Adds ``_cursor``, ``_prior_max``, ``_load_at`` and ``_late`` (cursor below the prior maximum)."""
    loads = load_cursors(states, earlier)
    rows = states.withColumn("_cursor", cursor(states))
    rows = rows.join(loads, "_load_id", "left")
    late = F.coalesce(F.col("_cursor") < F.col("_prior_max"), F.lit(False))
    return rows.withColumn("_late", late)


def first_per_key(rows: DataFrame, columns: list[str]) -> DataFrame:
    """One row per (entity_id, last_changed, cursor), NULLs equal: the earliest load's copy."""
    first = F.struct(F.col("_load_at"), F.col("_load_id"), *[F.col(c) for c in columns])
    out = rows.groupBy(*[F.col(k).alias(f"_k_{k}") for k in KEY]).agg(
        F.min_by(F.struct(*[F.col(c) for c in columns]), first).alias("_row"))
    return out.select(*[F.col("_row")[c].alias(c) for c in columns])


def incremental_append(states: DataFrame) -> DataFrame:
    """The rows an inclusive-cursor append keeps, load by load, with every column unchanged."""
    columns = states.columns
    rows = classify_rows(states).where(~F.col("_late"))
    return first_per_key(rows, columns)


def late_rows(states: DataFrame) -> DataFrame:
    return classify_rows(states).where(F.col("_late"))


def late_fix_report(states: DataFrame) -> DataFrame:
    """Per tracker: rows dropped as late, the largest miss in whole seconds and the last such load."""
    late = late_rows(states)
    lag = F.floor((F.unix_micros("_prior_max") - F.unix_micros("_cursor")) / F.lit(1_000_000))
    return late.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(lag).cast("bigint").alias("max_lag_seconds"),
        F.max("_loaded_at").alias("last_late_load"))


def next_load_window(states: DataFrame, now: dt.datetime | None = None,
                     start: dt.date | None = None, end: dt.date | None = None,
                     first_load_days: int = 180) -> DataFrame:
    """The window the next history load must request, from the cursor stored in the table."""
    now = now or dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    now_lit = F.lit(now).cast("timestamp")
    stored = states.agg(F.max(cursor(states)).alias("_max"))
    default_start = (F.lit(dt.datetime.combine(start, dt.time(), dt.timezone.utc)).cast("timestamp")
                     if start else now_lit - F.expr(f"INTERVAL {first_load_days} DAYS"))
    window_end = (F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time(), dt.timezone.utc))
                  .cast("timestamp") if end else now_lit)
    return stored.select(F.coalesce(F.col("_max"), default_start).alias("window_start"),
                         window_end.alias("window_end"),
                         F.col("_max").isNull().alias("first_load"))


def activity_sessions(states: DataFrame, gap_minutes: int = 30, delay_hours: int = 2) -> DataFrame:
    """Session windows of tracker activity with an event-time watermark, replayed load by load.

    Before each load, W is the highest ``last_changed`` of earlier loads minus
    ``delay_hours``; rows older than W are dropped as late. Kept fixes of a
    tracker closer than ``gap_minutes`` join one session.
    """
    from hearth.operators.ordered import Key, previous_row, running_totals

    rows = states.where(F.col("last_changed").isNotNull()).select(
        "entity_id", "state", "last_changed", "_load_id", "_loaded_at")
    loads = rows.groupBy("_load_id").agg(F.min("_loaded_at").alias("_load_at"),
                                         F.max("last_changed").alias("_load_max"))
    w = Window.orderBy("_load_at", "_load_id").rowsBetween(Window.unboundedPreceding, -1)
    loads = loads.select("_load_id", (F.max("_load_max").over(w)
                                      - F.expr(f"INTERVAL {delay_hours} HOURS")).alias("_watermark"))
    rows = rows.join(loads, "_load_id", "left")
    kept = rows.where(F.col("_watermark").isNull() | (F.col("last_changed") >= F.col("_watermark")))
    kept = kept.withColumn("_ts", F.unix_micros("last_changed"))
    order = [Key("_ts"), Key("state"), Key("_load_id")]
    day = [(F.date_trunc("day", "last_changed"), True)]
    kept = previous_row(kept, order, day, {"_prev_ts": "_ts"}, partition_by=["entity_id"])
    gap = F.lit(gap_minutes * 60_000_000)
    kept = kept.withColumn("_new", F.when(F.col("_prev_ts").isNull()
                                          | (F.col("_ts") - F.col("_prev_ts") > gap), 1).otherwise(0))
    kept = running_totals(kept, order, day, partition_by=["entity_id"], row_number=None,
                          measure="_new", total="_session", total_type="bigint")
    sessions = kept.groupBy("entity_id", "_session").agg(
        F.min("last_changed").alias("session_start"),
        F.max("last_changed").alias("_last"),
        F.count(F.lit(1)).alias("fixes"),
        F.countDistinct("state").alias("distinct_states"))
    return sessions.select("entity_id", "session_start",
                           (F.col("_last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
                           "fixes", "distinct_states")
