"""When two trackers were at the same place at the same time.

Stays at unchanged coordinates are cut at full hours and dealt out by hour and by
cubes in space, so that only trackers close in both are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.geo import ellipsoid_distance
from hearth.operators.nearest import SLACK, cubes_in_reach, in_space, on_earth
from hearth.operators.ordered import Key, previous_row, running_totals
from hearth.plans.location import LAT, LON
from hearth.session import checkpoint_root

HOUR = 3_600_000_000
DAY = 24 * HOUR
AXES = ("_x", "_y", "_z")


def stays(states: DataFrame) -> DataFrame:
    """Each tracker's time at one pair of coordinates: ``entity_id``, ``since`` and ``until`` in microseconds, and the coordinates.

    A tracker stays at a fix's coordinates until its next fix; its last fix lasts no
    time. Rows of one tracker and time are one fix, placed by the row updated last, then
    loaded last. Time at missing or impossible coordinates is left out.
    """
    fixes = states.where(F.col("last_changed").isNotNull()).groupBy("entity_id", F.unix_micros("last_changed").alias("since")).agg(
        F.max(F.struct("last_updated", "_loaded_at", LAT, LON)).alias("at"))
    fixes = fixes.select("entity_id", "since", F.when(on_earth(f"at.{LAT}", f"at.{LON}"), F.struct(f"at.{LAT}", f"at.{LON}")).alias("place"))
    order, days = [Key("since")], [(F.floor(F.col("since") / DAY), True)]
    moves = previous_row(fixes, order, days, {"_before": "place", "_earlier": "since"}, partition_by=["entity_id"], together=[0])
    moves = moves.where(F.col("_earlier").isNull() | ~F.col("place").eqNullSafe(F.col("_before"))).select("entity_id", "since", "place")
    ends = fixes.groupBy("entity_id").agg(F.max("since").alias("since")).withColumn("place", F.lit(None).cast(fixes.schema["place"].dataType))
    steps = previous_row(moves.unionByName(ends).checkpoint(), order, days, {"_from": "since", "_place": "place"}, partition_by=["entity_id"], together=[0])
    return steps.where("_place is not null and _from < since").select("entity_id", F.col("_from").alias("since"), F.col("since").alias("until"), "_place.*")


def in_cubes(parts: DataFrame, radius: float) -> DataFrame:
    """Adds each part's point in space, and its cube as ``d_x``, ``d_y`` and ``d_z``."""
    return parts.withColumns(in_space(LAT, LON)).withColumns({f"d{a}": F.floor(F.col(a) / (2 * (radius + SLACK))) for a in AXES})


def copies_ahead(placed: DataFrame, radius: float) -> DataFrame:
    """Each part in its own cube, and ``copied`` to the cubes in reach that sort after it, as ``c_x``, ``c_y`` and ``c_z``.

    Of two parts in different cubes, only one has to come to the other. Points in space
    are left out: they are soon found again from the coordinates, and take much to shuffle.
    """
    parts = [c for c in placed.columns if c not in AXES and c not in [f"d{a}" for a in AXES]]
    placed = placed.withColumn("copied", F.lit(False))
    for axis in AXES:
        cube, own = F.col(f"c{axis}"), F.col(f"d{axis}")
        placed = placed.withColumn(f"c{axis}", F.explode(cubes_in_reach(axis, radius)))
        placed = placed.where(F.col("copied") | (cube >= own)).withColumn("copied", F.col("copied") | (cube > own))
    return placed.select(*parts, *[f"c{a}" for a in AXES], "copied")


def tracker_meetings(states: DataFrame, radius: float = 150.0) -> DataFrame:
    """One row per pair of trackers and unbroken stretch of time at most ``radius`` metres apart.

    ``tracker_a`` is the smaller id. Fixes that keep two trackers together don't split
    their stretch, and repeated rows change nothing.
    """
    checkpoint_root(states.sparkSession)
    hours = F.explode(F.sequence(F.floor(F.col("since") / HOUR), F.floor((F.col("until") - 1) / HOUR)))
    parts = stays(states).withColumn("hour", hours).withColumns({
        "since": F.greatest("since", F.col("hour") * HOUR), "until": F.least("until", (F.col("hour") + 1) * HOUR)})
    placed = in_cubes(parts, radius).checkpoint()
    one = copies_ahead(placed, radius)
    other = placed.select(*[F.col(c).alias(f"o_{c}") for c in parts.columns], *[f"d{a}" for a in AXES])
    here, there = in_space(LAT, LON), in_space(f"o_{LAT}", f"o_{LON}")
    line = sum((F.pow(here[a] - there[a], 2) for a in AXES), F.lit(0.0))
    met = one.join(other, [F.col("hour") == F.col("o_hour"), *[F.col(f"c{a}") == F.col(f"d{a}") for a in AXES],
                           F.when(F.col("copied"), F.col("entity_id") != F.col("o_entity_id")).otherwise(F.col("entity_id") < F.col("o_entity_id")),
                           F.col("since") < F.col("o_until"), F.col("o_since") < F.col("until"), line <= (radius + SLACK) ** 2])
    both = [F.struct(*[F.col(f"{o}{c}").alias(c) for c in ("entity_id", LAT, LON)]) for o in ("", "o_")]
    met = met.select(F.least(*both).alias("a"), F.greatest(*both).alias("b"), F.greatest("since", "o_since").alias("since"), F.least("until", "o_until").alias("until"))
    met = met.where(ellipsoid_distance(*[F.col(t)[c] for t in "ab" for c in (LAT, LON)]) <= radius)
    met = met.select(F.col("a.entity_id").alias("tracker_a"), F.col("b.entity_id").alias("tracker_b"), "since", "until").checkpoint()

    # Parts of a pair never overlap; those that touch are one stretch.
    pair, order, days = ["tracker_a", "tracker_b"], [Key("since")], [(F.floor(F.col("since") / DAY), True)]
    met = previous_row(met, order, days, {"_ended": "until"}, partition_by=pair)
    met = met.withColumn("_new", F.when(F.col("_ended") == F.col("since"), 0).otherwise(1))
    met = running_totals(met, order, days, partition_by=pair, row_number=None, measure="_new", total="_stretch", total_type="bigint")
    return met.groupBy(*pair, "_stretch").agg(
        F.timestamp_micros(F.min("since")).alias("start_at"), F.timestamp_micros(F.max("until")).alias("end_at")).drop("_stretch")
