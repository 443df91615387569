"""GPS tracking: the location dimension, the movement fact and reports, and tracker analytics.

Tracker history is the largest table and is skewed twice over: one tracker
holds about a tenth of all fixes, and stays repeat the same coordinates, so a
home coordinate can be a third of all rows. Ordered steps therefore run
through :mod:`hearth.operators.ordered` (bucketed by hour or day instead of
one task per tracker), and joins on coordinates first collapse fixes to one
row per coordinate with combined counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.functions.geo import with_ellipsoid_distance
from hearth.functions.keys import plain_text, surrogate_key
from hearth.functions.money import exact_sum
from hearth.functions.timeparts import (elapsed_seconds, local_clock, local_hour,
                                        minute_boundaries, utc_date, whole_minutes)
from hearth.operators.merge import latest_per_key
from hearth.operators.nearest import nearest_within
from hearth.operators.ordered import Key, previous_row, running_totals

LAT, LON = "attributes__latitude", "attributes__longitude"
REQ_LAT, REQ_LON = "_locations_latitude_degrees", "_locations_longitude_degrees"
# Address answer columns and their names in the location dimension.
ADDRESS_COLUMNS = [
    ("adressebetegnelse", "dawa_adressebetegnelse"),
    ("vejstykke__navn", "dawa_vejstykke_navn"),
    ("husnr", "dawa_husnummer"),
    ("postnummer__nr", "dawa_postnummer_nr"),
    ("postnummer__navn", "dawa_postnummer_navn"),
    ("adgangspunkt__h_jde", "dawa_hoejde"),
    ("sogn__navn", "dawa_sogn_navn"),
    ("region__navn", "dawa_region_navn"),
    ("landsdel__navn", "dawa_landsdel_navn"),
    ("retskreds__navn", "dawa_retskreds_navn"),
    ("politikreds__navn", "dawa_politikreds_navn"),
    ("storkreds__navn", "dawa_storkreds_navn"),
    ("valglandsdel__navn", "dawa_valglandsdel_navn"),
]
# States that name no place.
UNNAMED_STATES = ["not_home", "unavailable", "unknown"]


def known_location(state: str | Column = "state") -> Column:
    s = F.col(state) if isinstance(state, str) else state
    return F.when(s == "not_home", "Unknown").when(s == "home", "Home").otherwise(s)


def location_key() -> Column:
    return surrogate_key(LAT, LON)


def address_cache(lookups: DataFrame) -> DataFrame:
    """The latest answer per requested coordinate pair (ties: highest lookup id); empty answers count."""
    return latest_per_key(lookups, [REQ_LAT, REQ_LON], [F.col("fetched_at"), F.col("lookup_id")])


def location_dimension(states: DataFrame, lookups: DataFrame) -> DataFrame:
    """Distinct visited coordinates and states with their cached address."""
    places = states.select(F.col(LAT).alias("latitude_degrees"), F.col(LON).alias("longitude_degrees"),
                           F.col("state").alias("location_of_interest")).distinct()
    cache = address_cache(lookups).select(
        F.col(REQ_LAT).alias("_lat"), F.col(REQ_LON).alias("_lon"),
        *[F.col(src).alias(dst) for src, dst in ADDRESS_COLUMNS])
    j = places.join(cache, (places.latitude_degrees == cache._lat)
                    & (places.longitude_degrees == cache._lon), "left")
    return j.select(
        surrogate_key("latitude_degrees", "longitude_degrees").alias("location_id"),
        "latitude_degrees", "longitude_degrees",
        F.when(F.col("_lat").isNotNull(), 1).otherwise(0).cast("int").alias("dawa_enriched"),
        *[F.col(dst) for _, dst in ADDRESS_COLUMNS],
        "location_of_interest")


def position_movement_fact(states: DataFrame) -> DataFrame:
    """One row per fix with the interval since the previous fix across all trackers.

    The previous row follows the order (last_changed, entity_id, last_updated,
    latitude, longitude), NULLs last. The order is split by hour of
    ``last_changed`` (fixes without one by tracker), so no task sorts the
    whole history. Fixes of one day stay in one task, so that the fact can be
    written by date without another shuffle.
    """
    rows = states.select("entity_id", "state", "last_changed", "last_updated", LAT, LON,
                         "attributes__gps_accuracy", "attributes__speed", "attributes__course")
    order = [Key("last_changed"), Key("entity_id"), Key("last_updated"), Key(LAT), Key(LON)]
    buckets = [(utc_date("last_changed"), True), (F.date_trunc("hour", "last_changed"), True),
               (F.when(F.col("last_changed").isNull(), F.col("entity_id")), True)]
    rows = previous_row(rows, order, buckets,
                        {"start_event_at": "last_changed", "_prev_lat": LAT, "_prev_lon": LON}, together=[0, 2])
    rows = with_ellipsoid_distance(rows, "_prev_lat", "_prev_lon", LAT, LON, "aerial_distance")
    return rows.select(
        location_key().alias("location_id"),
        F.col("attributes__gps_accuracy").alias("gps_accuracy_meters"),
        F.col("last_changed").alias("create_at"),
        utc_date("last_changed").alias("event_date_id"),
        local_clock("last_changed").alias("event_time_id"),
        "start_event_at",
        F.col("last_changed").alias("end_event_at"),
        minute_boundaries("start_event_at", "last_changed").alias("duration_minutes"),
        (F.col("attributes__speed") * 3.6).alias("speed_kilometers_per_hour"),
        F.col("attributes__course").alias("course_degrees"),
        known_location().alias("known_location"),
        "aerial_distance")


def position_report(fact: DataFrame, locations: DataFrame, calendar: DataFrame, times: DataFrame) -> DataFrame:
    """Flat movement log; a location with several states multiplies its fixes, as the dimension does."""
    loc = locations.select(F.col("location_id").alias("_loc_id"),
                           F.col("latitude_degrees").alias("latitude"),
                           F.col("longitude_degrees").alias("longitude"))
    # Calendar and clock dimensions have fixed sizes (4,383 and 86,400 rows).
    cal = F.broadcast(calendar.select("calendar_id", "date_actual"))
    tod = F.broadcast(times.select("time_id", "second_string"))
    j = (fact.join(loc, fact.location_id == loc._loc_id, "left")
         .join(cal, fact.event_date_id == cal.calendar_id, "left")
         .join(tod, fact.event_time_id == tod.time_id, "left"))
    return j.select("latitude", "longitude", F.col("known_location").alias("location_of_interest"),
                    "date_actual", "second_string", "start_event_at", "end_event_at",
                    "duration_minutes", "aerial_distance")


def pending_address_lookups(states: DataFrame, lookups: DataFrame) -> DataFrame:
    """Distinct tracker coordinates no lookup has asked for yet, with the request path."""
    coords = (states.where(F.col(LAT).isNotNull() & F.col(LON).isNotNull())
              .select(F.col(LAT).alias("latitude_degrees"), F.col(LON).alias("longitude_degrees"))
              .distinct())
    asked = lookups.select(F.col(REQ_LAT).alias("_lat"), F.col(REQ_LON).alias("_lon")).distinct()
    pending = coords.join(asked, (coords.latitude_degrees == asked._lat)
                          & (coords.longitude_degrees == asked._lon), "left_anti")
    path = F.concat(F.lit("/adgangsadresser/reverse?x="), plain_text(F.col("longitude_degrees")),
                    F.lit("&y="), plain_text(F.col("latitude_degrees")))
    return pending.select("latitude_degrees", "longitude_degrees", path.alias("request_path"))


def nearby_address_reuse(states: DataFrame, lookups: DataFrame, radius: float = 150.0) -> DataFrame:
    """Coordinates that still need a lookup, with the nearest known address at most ``radius`` metres away.

    Saves requests to the geocoder. Equally near addresses give the lowest lookup id;
    coordinates without an address in reach are left out.
    """
    pending = pending_address_lookups(states, lookups).select("latitude_degrees", "longitude_degrees")
    known = address_cache(lookups).where(F.col("adressebetegnelse").isNotNull()).select(
        F.col(REQ_LAT).alias("latitude_degrees"), F.col(REQ_LON).alias("longitude_degrees"), "lookup_id", F.col("adressebetegnelse").alias("address"))
    found = nearest_within(pending, known, radius, "latitude_degrees", "longitude_degrees", "lookup_id")
    return found.select("latitude_degrees", "longitude_degrees", "nearest.lookup_id", "nearest.address", "distance_metres")


def with_current_address(positions: DataFrame, lookups: DataFrame) -> DataFrame:
    """Adds ``address``, the label kept for exactly the coordinates ``latitude`` and ``longitude``."""
    cache = address_cache(lookups).select(F.col(REQ_LAT).alias("_lat"), F.col(REQ_LON).alias("_lon"), F.col("adressebetegnelse").alias("address"))
    return positions.join(cache, (F.col("latitude") == F.col("_lat")) & (F.col("longitude") == F.col("_lon")), "left").drop("_lat", "_lon")


def address_answer_changes(lookups: DataFrame) -> DataFrame:
    """Consecutive answers for one coordinate pair whose address label differs."""
    w = Window.partitionBy(REQ_LAT, REQ_LON).orderBy("fetched_at", "lookup_id")
    rows = lookups.select(REQ_LAT, REQ_LON, "fetched_at", "adressebetegnelse",
                          F.lag("adressebetegnelse").over(w).alias("previous_label"),
                          F.lag("fetched_at").over(w).alias("previous_fetched_at"),
                          F.row_number().over(w).alias("_n"))
    changed = rows.where((F.col("_n") > 1)
                         & ~F.col("previous_label").eqNullSafe(F.col("adressebetegnelse")))
    return changed.select(F.col(REQ_LAT).alias("latitude"), F.col(REQ_LON).alias("longitude"),
                          "previous_fetched_at", F.col("fetched_at").alias("current_fetched_at"),
                          "previous_label", F.col("adressebetegnelse").alias("current_label"))


def tracker_fixes(states: DataFrame) -> DataFrame:
    """One row per (entity_id, last_changed); rows with NULL last_changed are left out.

    Rows sharing a key agree on position and state in practice; the one
    landed first stands.
    """
    rows = states.where(F.col("last_changed").isNotNull()).select(
        "entity_id", "last_changed", "state", LAT, LON, "attributes__speed", "_loaded_at", "_load_id")
    fix = latest_per_key(rows, ["entity_id", "last_changed"],
                         [-F.unix_micros("_loaded_at"), F.col("_load_id")])
    return fix


def per_device_tracks(states: DataFrame, with_state: bool = False) -> DataFrame:
    """Each tracker's fixes with the previous fix of the same tracker, minutes and distance."""
    fixes = tracker_fixes(states)
    fixes = previous_row(fixes, [Key("last_changed")], [(F.date_trunc("day", "last_changed"), True)],
                         {"start_event_at": "last_changed", "_prev_lat": LAT, "_prev_lon": LON},
                         partition_by=["entity_id"])
    fixes = with_ellipsoid_distance(fixes, "_prev_lat", "_prev_lon", LAT, LON, "aerial_distance")
    cols = ["entity_id", F.col("last_changed").alias("end_event_at"), "start_event_at",
            minute_boundaries("start_event_at", "last_changed").alias("duration_minutes"),
            "aerial_distance",
            (F.col("attributes__speed") * 3.6).alias("speed_kilometers_per_hour"),
            known_location().alias("known_location")]
    if with_state:
        cols.append("state")
    return fixes.select(*cols)


def daily_distance_per_tracker(tracks: DataFrame) -> DataFrame:
    """Fixes, distance and top speed per tracker and UTC day of the step's end."""
    return tracks.groupBy("entity_id", utc_date("end_event_at").alias("day")).agg(
        F.count(F.lit(1)).alias("fixes"),
        F.coalesce(exact_sum("aerial_distance"), F.lit(0.0)).alias("distance_m"),
        F.max("speed_kilometers_per_hour").alias("max_speed_kmh"))


def daily_time_per_place(states: DataFrame) -> DataFrame:
    """Seconds that each tracker spent at each place per UTC day.

    A tracker stays in a fix's state until its next fix; its last fix lasts no time.
    Rows of one tracker and time are one fix, whose state was updated last.
    """
    fixes = states.where(F.col("last_changed").isNotNull()).groupBy("entity_id", "last_changed").agg(
        F.max(F.struct("last_updated", "_loaded_at", "state"))["state"].alias("state"))
    stays = previous_row(fixes, [Key("last_changed")], [(F.date_trunc("day", "last_changed"), True)],
                         {"_since": "last_changed", "_state": "state"}, partition_by=["entity_id"]).where(F.col("_since").isNotNull())
    day = 86_400_000_000
    since, until = F.unix_micros("_since"), F.unix_micros("last_changed")
    days = F.sequence(F.floor(since / day), F.floor(until / day))
    parts = stays.select("entity_id", known_location("_state").alias("place"), since.alias("since"), until.alias("until"), F.explode(days).alias("day"))
    spent = F.least("until", (F.col("day") + 1) * day) - F.greatest("since", F.col("day") * day)
    total = parts.groupBy("entity_id", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "place").agg(F.sum(spent).alias("micros"))
    return total.where("micros > 0").select("entity_id", "day", "place", (F.col("micros") / 1_000_000).alias("seconds"))


def state_runs(states: DataFrame) -> DataFrame:
    """Maximal runs of consecutive fixes of one tracker with the same state."""
    fixes = tracker_fixes(states).select("entity_id", "last_changed", "state")
    day = [(F.date_trunc("day", "last_changed"), True)]
    fixes = previous_row(fixes, [Key("last_changed")], day, {"_prev_state": "state"},
                         partition_by=["entity_id"])
    fixes = fixes.withColumn("_starts", F.when(F.col("_prev_state").eqNullSafe(F.col("state")), 0)
                             .otherwise(1))
    fixes = running_totals(fixes, [Key("last_changed")], day, partition_by=["entity_id"],
                           row_number=None, measure="_starts", total="run_no", total_type="bigint")
    runs = fixes.groupBy("entity_id", "run_no").agg(
        F.first("state").alias("state"),
        F.min("last_changed").alias("start_at"),
        F.max("last_changed").alias("end_at"),
        F.count(F.lit(1)).alias("fixes"))
    return runs.select("entity_id", "run_no", "state", "start_at", "end_at", "fixes",
                       whole_minutes("start_at", "end_at").alias("minutes"))


def trip_origin_destination(runs: DataFrame) -> DataFrame:
    """Trips: a not_home run between two named runs goes from the first name to the second."""
    prev = runs.select("entity_id", (F.col("run_no") + 1).alias("run_no"), F.col("state").alias("origin"))
    nxt = runs.select("entity_id", (F.col("run_no") - 1).alias("run_no"), F.col("state").alias("destination"))
    away = runs.where(F.col("state") == "not_home").select("entity_id", "run_no", "minutes")
    trips = (away.join(prev, ["entity_id", "run_no"], "inner")
             .join(nxt, ["entity_id", "run_no"], "inner"))
    trips = trips.where(~F.col("origin").isin(UNNAMED_STATES) & ~F.col("destination").isin(UNNAMED_STATES))
    return trips.groupBy("origin", "destination").agg(
        F.count(F.lit(1)).alias("trips"),
        F.countDistinct("entity_id").alias("trackers"),
        F.avg("minutes").cast("double").alias("avg_minutes"))


def implausible_jumps(tracks: DataFrame, min_metres: float = 1000.0, max_kmh: float = 250.0) -> DataFrame:
    """Steps longer than ``min_metres`` done instantly or faster than ``max_kmh``."""
    steps = tracks.where(F.col("start_event_at").isNotNull() & F.col("aerial_distance").isNotNull())
    secs = elapsed_seconds("start_event_at", "end_event_at")
    steps = steps.withColumn("seconds", secs)
    kmh = F.when(F.col("seconds") != 0, F.col("aerial_distance") / F.col("seconds") * 3.6)
    steps = steps.withColumn("implied_kmh", kmh)
    flagged = steps.where((F.col("aerial_distance") > min_metres)
                          & ((F.col("seconds") == 0) | (F.col("implied_kmh") > max_kmh)))
    return flagged.select("entity_id", "start_event_at", "end_event_at", "aerial_distance",
                          "seconds", "implied_kmh")


def time_of_day_movement_profile(fact: DataFrame, times: DataFrame) -> DataFrame:
    """Fixes, distance and mean duration per part of day and location label."""
    tod = F.broadcast(times.select("time_id", "time_of_day"))
    j = fact.join(tod, fact.event_time_id == tod.time_id, "left")
    return j.groupBy("time_of_day", "known_location").agg(
        F.count(F.lit(1)).alias("fixes"),
        F.coalesce(exact_sum("aerial_distance"), F.lit(0.0)).alias("distance_m"),
        F.avg("duration_minutes").cast("double").alias("avg_duration_minutes"))


def visits_by_postcode(states: DataFrame, lookups: DataFrame) -> DataFrame:
    """Fixes, trackers and places per postcode of the cached address."""
    per_place = (states.where(F.col(LAT).isNotNull() & F.col(LON).isNotNull())
                 .groupBy(F.col(LAT).alias("lat"), F.col(LON).alias("lon"), "entity_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("last_changed").alias("first_seen"),
                      F.max("last_changed").alias("last_seen")))
    cache = address_cache(lookups).select(F.col(REQ_LAT).alias("_lat"), F.col(REQ_LON).alias("_lon"),
                                          "postnummer__nr", "postnummer__navn")
    j = per_place.join(cache, (per_place.lat == cache._lat) & (per_place.lon == cache._lon), "inner")
    j = j.where(F.col("postnummer__nr").isNotNull())
    return j.groupBy(F.col("postnummer__nr").alias("postnummer_nr"),
                     F.col("postnummer__navn").alias("postnummer_navn")).agg(
        F.sum("n").cast("bigint").alias("fixes"),
        F.countDistinct("entity_id").alias("trackers"),
        F.countDistinct("lat", "lon").alias("places"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"))


def home_location_inference(states: DataFrame, night_hours: tuple[int, int] = (0, 4)) -> DataFrame:
    """Each tracker's most reported coordinate pair between local 00:00 and 04:59."""
    lo, hi = night_hours
    night = states.where(F.col(LAT).isNotNull() & F.col(LON).isNotNull()
                         & F.col("last_changed").isNotNull()
                         & local_hour("last_changed").between(lo, hi))
    counts = night.groupBy("entity_id", LAT, LON).agg(F.count(F.lit(1)).alias("n"))
    rank = F.struct(F.col("n"), -F.col(LAT), -F.col(LON))
    best = counts.groupBy("entity_id").agg(
        F.max_by(F.struct(F.col(LAT).alias("lat"), F.col(LON).alias("lon"), "n"), rank).alias("b"),
        F.sum("n").alias("total"))
    return best.select("entity_id", F.col("b.lat").alias("home_latitude"),
                       F.col("b.lon").alias("home_longitude"),
                       F.col("b.n").cast("bigint").alias("night_fixes"),
                       (F.col("b.n") / F.col("total")).cast("double").alias("share"))


def top_visited_places(states: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most reported coordinate pairs with the number of trackers at each."""
    per = (states.where(F.col(LAT).isNotNull() & F.col(LON).isNotNull())
           .groupBy(F.col(LAT).alias("latitude"), F.col(LON).alias("longitude"), "entity_id")
           .agg(F.count(F.lit(1)).alias("n")))
    places = per.groupBy("latitude", "longitude").agg(
        F.sum("n").cast("bigint").alias("fixes"), F.count(F.lit(1)).alias("trackers"))
    order = [F.col("fixes").desc(), F.col("latitude").asc(), F.col("longitude").asc()]
    top = places.orderBy(*order).limit(k)
    # Ranks are numbered over the k rows left after the top-k.
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "latitude", "longitude", "fixes", "trackers")


def approx_daily_distinct_places(states: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ count of distinct coordinate pairs per UTC day (1% standard error)."""
    rows = states.where(F.col("last_changed").isNotNull() & F.col(LAT).isNotNull() & F.col(LON).isNotNull())
    out = rows.groupBy(utc_date("last_changed").alias("day")).agg(
        F.count(F.lit(1)).alias("fixes"),
        F.approx_count_distinct(F.struct(LAT, LON), rsd).alias("_approx"))
    return out.select("day", "fixes", F.least(F.col("_approx"), F.col("fixes")).cast("double")
                      .alias("approx_places"))


def approx_speed_quantiles(states: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of device speed (km/h) per tracker.

    ``percentile_approx`` keeps a bounded quantile sketch per group; with
    ``accuracy`` 10,000 its rank error is 0.01%, far inside the 1% bound.
    """
    rows = states.where(F.col("attributes__speed").isNotNull()).select(
        "entity_id", (F.col("attributes__speed") * 3.6).alias("kmh"))
    out = rows.groupBy("entity_id").agg(
        F.count(F.lit(1)).alias("samples"),
        F.percentile_approx("kmh", [0.5, 0.9, 0.99], accuracy).alias("q"))
    return out.select("entity_id", "samples", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def tracker_fix_repeats(states: DataFrame) -> DataFrame:
    """Declared keys (entity_id, last_changed) held by more than one row."""
    payload = [c for c in states.columns if c not in ("_load_id", "_loaded_at")]
    rows = states.where(F.col("entity_id").isNotNull() & F.col("last_changed").isNotNull())
    body = F.struct(*payload)
    out = rows.groupBy("entity_id", "last_changed").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("_load_id").alias("loads"),
        F.min(body).alias("_lo"), F.max(body).alias("_hi"))
    out = out.where(F.col("copies") > 1)
    return out.select("entity_id", "last_changed", "copies", "loads",
                      F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def tracker_state_dedup(states: DataFrame) -> DataFrame:
    """One row per (entity_id, last_changed): the copy landed first, with the number of copies."""
    cols = states.columns
    rows = states.where(F.col("last_changed").isNotNull())
    first = F.struct(F.col("_loaded_at"), F.col("_load_id"))
    out = rows.groupBy(F.col("entity_id").alias("_e"), F.col("last_changed").alias("_t")).agg(
        F.min_by(F.struct(*cols), first).alias("_row"), F.count(F.lit(1)).alias("copies"))
    return out.select(*[F.col("_row")[c].alias(c) for c in cols], "copies")


# The same results stated in plain SQL (DuckDB dialect, tables as views by name); the tests compare them.
TRACKER_FIX_REPEATS_SQL = """
SELECT entity_id, last_changed, count(*) AS copies, count(DISTINCT _load_id) AS loads,
       count(DISTINCT (state, last_updated, attributes__latitude, attributes__longitude,
                       attributes__gps_accuracy, attributes__speed, attributes__course, attributes__altitude,
                       attributes__vertical_accuracy, attributes__source_type, attributes__friendly_name)) = 1
         AS identical
FROM device_states WHERE entity_id IS NOT NULL AND last_changed IS NOT NULL
GROUP BY entity_id, last_changed HAVING count(*) > 1
"""

ADDRESS_CACHE_MERGE_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY _locations_latitude_degrees, _locations_longitude_degrees
                               ORDER BY fetched_at DESC, lookup_id DESC) AS rn
  FROM address_lookups) WHERE rn = 1
"""

TOP_VISITED_PLACES_SQL = """
WITH p AS (
  SELECT attributes__latitude AS latitude, attributes__longitude AS longitude, count(*) AS fixes,
         count(DISTINCT entity_id) AS trackers
  FROM device_states WHERE attributes__latitude IS NOT NULL AND attributes__longitude IS NOT NULL
  GROUP BY 1, 2)
SELECT CAST(row_number() OVER (ORDER BY fixes DESC, latitude, longitude) AS INTEGER) AS rank,
       latitude, longitude, fixes, trackers
FROM p QUALIFY rank <= 10
"""


def write_compacted_states(compacted: DataFrame, path: str) -> None:
    """Merges deduplicated tracker states into the table at ``path``, partitioned by UTC day of ``last_changed``.

    Days with new rows are merged with what the table holds for them and replaced;
    other days stay. Compacting load by load ends in the same table as compacting
    all loads at once.
    """
    from hearth.session import checkpoint_root
    from hearth.sources.writers import path_exists, replace_partitions
    spark = compacted.sparkSession
    rows = compacted.withColumn("day", utc_date("last_changed"))
    if path_exists(spark, path):
        checkpoint_root(spark)
        stored = spark.read.parquet(path)
        stored = stored.join(rows.select("day").distinct(), "day", "left_semi").select(*rows.columns)
        columns = [c for c in rows.columns if c != "copies"]
        merged = rows.unionByName(stored).groupBy(F.col("entity_id").alias("_e"), F.col("last_changed").alias("_t")).agg(
            F.min_by(F.struct(*columns), F.struct("_loaded_at", "_load_id")).alias("_row"), F.sum("copies").alias("copies"))
        # The files read here are about to be replaced.
        rows = merged.select(*[F.col("_row")[c].alias(c) for c in columns], "copies").checkpoint()
    replace_partitions(rows, path, ["day"])
