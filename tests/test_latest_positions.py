"""The stream of latest tracker positions: any order, repeats and restarts give the same rows. All states are made up."""

import datetime as dt
import itertools

from hearth.jobs.streams import latest_tracker_positions
from hearth.plans.location import LAT, LON, REQ_LAT, REQ_LON

STATES = f"entity_id string, state string, last_changed timestamp, last_updated timestamp, _loaded_at timestamp, {LAT} double, {LON} double"


def at(hour):
    return None if hour is None else dt.datetime(2024, 1, 1, hour)


def state(name, value, changed, updated, loaded, lat=None, lon=None):
    return name, value, at(changed), at(updated), at(loaded), lat, lon


LOADS = [
    [state("a", "home", 8, 8, 9, 56.0, 10.0), state("b", "home", 8, 8, 9, 55.0, None), state("a ", "Work", 7, 7, 9, 1.0, 2.0)],
    [state("a", "not_home", 9, 9, 10), state("a", "away", 9, 9, 10), state("c", "home", None, 9, 10, 1.0, 1.0), state("b", "old", 7, 9, 10, 55.0, 11.0)],
    [state("a", "late", 6, 12, 12, 57.0, 10.0), state("a", "Work", 9, 8, 12), state("b", "home", 8, 8, 9, 55.0, None), state("a ", "Work", 7, 7, 9, 1.5, 0.0)],
]
WANT = {("a", "not_home", at(9), 56.0, 10.0, at(8), "New road"), ("a ", "Work", at(7), 1.5, 0.0, at(7), None), ("b", "home", at(8), 55.0, 11.0, at(7), None)}


def test_order_repeats_and_restarts_change_nothing(spark, tmp_path):
    lookups = [(1, 56.0, 10.0, at(1), "Old road"), (2, 56.0, 10.0, at(2), "New road"), (3, 55.0, 11.0, at(1), None)]
    for number, order in enumerate(itertools.islice(itertools.permutations(LOADS), 0, 6, 2)):
        root = tmp_path / str(number)
        spark.createDataFrame(lookups, f"lookup_id long, {REQ_LAT} double, {REQ_LON} double, fetched_at timestamp, adressebetegnelse string").write.parquet(f"{root}/address_lookups.parquet")
        spark.conf.set("hearth.state.dir", f"{root}/state")
        try:
            # Each load lands after the stream has stopped; the next run goes on from there.
            for load in order:
                spark.createDataFrame(load, STATES).coalesce(1).write.mode("append").parquet(f"{root}/device_states.parquet")
                got = latest_tracker_positions(spark, str(root))
            assert {tuple(r) for r in got.collect()} == WANT
            assert {tuple(r) for r in latest_tracker_positions(spark, str(root)).collect()} == WANT
        finally:
            spark.conf.unset("hearth.state.dir")
        assert {tuple(r) for r in latest_tracker_positions(spark, str(root)).collect()} == WANT
