"""Tracking jobs: each reads the landed tables under ``root`` and returns its result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.plans import location as loc
from hearth.plans import meetings, tracking
from hearth.plans.shared import calendar_dimension, time_of_day_dimension
from hearth.session import checkpoint_root, use_utc, warehouse_root
from hearth.sources.tables import read_table
from hearth.sources.writers import publish_table, read_published

CALENDAR_AS_OF = "2024-12-31"


def _states(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "device_states")


def _lookups(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "address_lookups")


def location_dimension(spark: SparkSession, root: str) -> DataFrame:
    return loc.location_dimension(_states(spark, root), _lookups(spark, root))


def position_movement_fact(spark: SparkSession, root: str) -> DataFrame:
    return loc.position_movement_fact(_states(spark, root))


def position_report(spark: SparkSession, root: str) -> DataFrame:
    states, lookups = _states(spark, root), _lookups(spark, root)
    return loc.position_report(loc.position_movement_fact(states), loc.location_dimension(states, lookups),
                               calendar_dimension(spark, CALENDAR_AS_OF), time_of_day_dimension(spark))


def location_snapshot_publish(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the location dimension as the snapshot the address lookup reads, and reads it back."""
    dim = location_dimension(spark, root)
    out = warehouse_root(spark)
    publish_table(dim, out, "location_snapshot")
    return read_published(spark, out, "location_snapshot")


def pending_address_lookups(spark: SparkSession, root: str) -> DataFrame:
    return loc.pending_address_lookups(_states(spark, root), _lookups(spark, root))


def nearby_address_reuse(spark: SparkSession, root: str) -> DataFrame:
    return loc.nearby_address_reuse(_states(spark, root), _lookups(spark, root))


def address_cache_merge(spark: SparkSession, root: str) -> DataFrame:
    return loc.address_cache(_lookups(spark, root))


def address_answer_changes(spark: SparkSession, root: str) -> DataFrame:
    return loc.address_answer_changes(_lookups(spark, root))


def per_device_tracks(spark: SparkSession, root: str) -> DataFrame:
    return loc.per_device_tracks(_states(spark, root))


def tracker_fix_repeats(spark: SparkSession, root: str) -> DataFrame:
    return loc.tracker_fix_repeats(_states(spark, root))


def tracker_state_dedup(spark: SparkSession, root: str) -> DataFrame:
    return loc.tracker_state_dedup(_states(spark, root))


def daily_distance_per_tracker(spark: SparkSession, root: str) -> DataFrame:
    return loc.daily_distance_per_tracker(loc.per_device_tracks(_states(spark, root)))


def daily_time_per_place(spark: SparkSession, root: str) -> DataFrame:
    return loc.daily_time_per_place(_states(spark, root))


def tracker_meetings(spark: SparkSession, root: str) -> DataFrame:
    return meetings.tracker_meetings(_states(spark, root))


def state_runs(spark: SparkSession, root: str) -> DataFrame:
    return loc.state_runs(_states(spark, root))


def trip_origin_destination(spark: SparkSession, root: str) -> DataFrame:
    return loc.trip_origin_destination(loc.state_runs(_states(spark, root)))


def implausible_jumps(spark: SparkSession, root: str) -> DataFrame:
    return loc.implausible_jumps(loc.per_device_tracks(_states(spark, root)))


def time_of_day_movement_profile(spark: SparkSession, root: str) -> DataFrame:
    return loc.time_of_day_movement_profile(loc.position_movement_fact(_states(spark, root)),
                                            time_of_day_dimension(spark))


def visits_by_postcode(spark: SparkSession, root: str) -> DataFrame:
    return loc.visits_by_postcode(_states(spark, root), _lookups(spark, root))


def home_location_inference(spark: SparkSession, root: str) -> DataFrame:
    return loc.home_location_inference(_states(spark, root))


def top_visited_places(spark: SparkSession, root: str) -> DataFrame:
    return loc.top_visited_places(_states(spark, root))


def approx_daily_distinct_places(spark: SparkSession, root: str) -> DataFrame:
    return loc.approx_daily_distinct_places(_states(spark, root))


def approx_speed_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return loc.approx_speed_quantiles(_states(spark, root))


def late_fix_report(spark: SparkSession, root: str) -> DataFrame:
    return tracking.late_fix_report(_states(spark, root))


def next_load_window(spark: SparkSession, root: str) -> DataFrame:
    return tracking.next_load_window(_states(spark, root))


def activity_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Session windows replayed load by load in one batch job (the stream's final output)."""
    return tracking.activity_sessions(_states(spark, root))


def incremental_append(spark: SparkSession, root: str) -> DataFrame:
    """Rows the inclusive-cursor append keeps, computed as one batch job."""
    return tracking.incremental_append(_states(spark, root))


def place_clusters(spark: SparkSession, root: str) -> DataFrame:
    from hearth.plans.places import place_clusters as run
    checkpoint_root(spark)
    return run(_states(spark, root))
