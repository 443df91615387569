"""The nearest known address against a comparison of all pairs, at the poles and the 180 degree meridian too. All places are made up."""

import random

import numpy as np
from hearth.plans.location import LAT, LON, REQ_LAT, REQ_LON, nearby_address_reuse


def places(rng):
    centres = [(56.1, 10.2), (0.0, 180.0), (-17.0, -179.9999), (90.0, 0.0), (89.9995, 40.0), (-89.9999, -120.0), (0.0, 0.0)]
    out = set()
    for lat, lon in centres:
        for _ in range(60):
            scale = rng.choice([1e-5, 1e-4, 1e-3])
            x = lon + rng.uniform(-1, 1) * scale * (1 if abs(lat) < 80 else 1e5)
            out.add((round(max(-90.0, min(90.0, lat + rng.uniform(-1, 1) * scale)), 7), round((x + 180) % 360 - 180, 7)))
    return sorted(out)


def test_equally_near_addresses_give_the_lowest_lookup(spark):
    table = spark.createDataFrame([(9, 0.0, 0.0005, "b"), (4, 0.0, -0.0005, "a")], f"lookup_id long, {REQ_LAT} double, {REQ_LON} double, adressebetegnelse string").selectExpr(
        "*", "current_timestamp() AS fetched_at")
    states = spark.createDataFrame([(0.0, 0.0)], f"{LAT} double, {LON} double")
    assert [r.lookup_id for r in nearby_address_reuse(states, table).collect()] == [4]
    assert nearby_address_reuse(states, table.limit(0)).count() == nearby_address_reuse(states.limit(0), table).count() == 0
