"""Joins every point to the nearest of other points within a radius on the Earth.

Points are placed in space, where the straight line between two of them is never
longer than the way along the ellipsoid. Cubes of twice the radius then hold all
candidates, also at the poles and on both sides of the 180 degree meridian. The
search starts with a small radius and widens it only for points that found nothing,
so places with many points on both sides don't compare them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.geo import WGS84_A, WGS84_F, ellipsoid_distance
from hearth.session import checkpoint_root

#: Radii tried, as shares of the full one.
STEPS = (1 / 64, 1 / 16, 1 / 4, 1)
#: Metres that rounding may move a point in space, with much to spare.
SLACK = 0.001


def on_earth(lat: str, lon: str) -> Column:
    """True for coordinates that exist; null and NaN don't."""
    return F.coalesce(F.col(lat).between(-90, 90) & F.col(lon).between(-180, 180), F.lit(False))


def in_space(lat: str, lon: str) -> dict[str, Column]:
    """Metres from the Earth's centre along three axes, as columns ``_x``, ``_y`` and ``_z``."""
    squash = WGS84_F * (2 - WGS84_F)
    phi, lam = F.radians(lat), F.radians(lon)
    to_axis = WGS84_A / F.sqrt(1 - squash * F.sin(phi) * F.sin(phi))
    return {"_x": to_axis * F.cos(phi) * F.cos(lam), "_y": to_axis * F.cos(phi) * F.sin(lam), "_z": to_axis * (1 - squash) * F.sin(phi)}


def cubes_in_reach(axis: str, radius: float) -> Column:
    """The one or two cubes along an axis that hold all points within the radius."""
    reach = radius + SLACK
    return F.array_distinct(F.array(*[F.floor((F.col(axis) + way) / (2 * reach)) for way in (-reach, reach)]))


def nearest_within(points: DataFrame, others: DataFrame, radius: float, lat: str, lon: str, number: str) -> DataFrame:
    """Rows of ``points`` with ``distance_metres`` and ``nearest``, the nearest row of ``others`` at most ``radius`` metres away.

    Both sides have the columns ``lat`` and ``lon``; ``points`` has one row per pair.
    Equal distances go to the smallest ``number`` of ``others``. Points with nothing in
    reach are left out, and so are coordinates outside the valid ranges on both sides.
    """
    checkpoint_root(points.sparkSession)
    columns = [F.col(c) for c in points.columns]
    left = points.where(on_earth(lat, lon)).withColumns(in_space(lat, lon)).checkpoint()
    right = others.where(on_earth(lat, lon)).select(F.struct(*others.columns).alias("nearest"), lat, lon).withColumns(in_space(lat, lon))
    right = right.select("nearest", *[F.col(c).alias(f"o{c}") for c in ("_x", "_y", "_z")]).checkpoint()
    found = None
    for share in STEPS:
        near = radius * share
        side = 2 * (near + SLACK)
        keyed = left
        for axis in ("_x", "_y", "_z"):
            keyed = keyed.withColumn(f"c{axis}", F.explode(cubes_in_reach(axis, near)))
        cells = right.withColumns({f"d{a}": F.floor(F.col(f"o{a}") / side) for a in ("_x", "_y", "_z")})
        pairs = keyed.join(cells, [F.col(f"c{a}") == F.col(f"d{a}") for a in ("_x", "_y", "_z")])
        line = sum((F.pow(F.col(a) - F.col(f"o{a}"), 2) for a in ("_x", "_y", "_z")), F.lit(0.0))
        pairs = pairs.where(line <= (near + SLACK) ** 2).select(F.struct(*columns).alias("point"), "nearest")
        away = ellipsoid_distance(F.col("point")[lat], F.col("point")[lon], F.col("nearest")[lat], F.col("nearest")[lon])
        pairs = pairs.withColumn("distance_metres", away).where(F.col("distance_metres") <= near)
        best = pairs.groupBy("point").agg(F.min_by(F.struct("distance_metres", "nearest"), F.struct("distance_metres", F.col("nearest")[number])).alias("best"))
        best = best.select("point.*", "best.*").checkpoint()
        found = best if found is None else found.unionByName(best)
        left = left.join(best.select(F.col(lat).alias("_lat"), F.col(lon).alias("_lon")), (F.col(lat) == F.col("_lat")) & (F.col(lon) == F.col("_lon")), "left_anti")
    return found
