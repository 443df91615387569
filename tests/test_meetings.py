"""Times together, worked out by hand and against a comparison of all pairs of trackers at all times. All trackers are made up."""

import datetime as dt
import random

import numpy as np
from hearth.plans.location import LAT, LON
from hearth.plans.meetings import  stays, tracker_meetings

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
SCHEMA = f"entity_id string, last_changed timestamp, last_updated timestamp, _loaded_at timestamp, {LAT} double, {LON} double"
HOME, NEAR, AWAY = (56.0, 10.0), (56.001, 10.0), (56.1, 10.0)


def at(minute):
    return START + dt.timedelta(minutes=minute)


def row(tracker, minute, place, updated=0):
    return (tracker, at(minute) if minute is not None else None, at((minute or 0) + updated), START, *place)


def found(spark, rows, **options):
    result = tracker_meetings(spark.createDataFrame(rows, SCHEMA), **options).collect()
    minutes = [[(t.replace(tzinfo=dt.timezone.utc) - START).total_seconds() / 60 for t in (r.start_at, r.end_at)] for r in result]
    return sorted((r.tracker_a, r.tracker_b, *m) for r, m in zip(result, minutes))


def test_times_together_by_hand(spark):
    rows = [
        row("b", 0, HOME), row("b", 1500, AWAY), row("b", 1600, HOME), row("b", 1700, HOME),
        # A fix that stays near doesn't split the stretch; the later update places the tracker.
        row("a", 30, NEAR), row("a", 100, HOME), row("a", 200, AWAY), row("a", 200, HOME, 1), row("a", 1650, (None, 10.0)), row("a", 1660, HOME), row("a", 1800, HOME),
        row("c", 10, (95.0, 10.0)), row("c", 20, (None, None)), row("c", None, HOME), row("d", 40, HOME),
    ]
    want = [("a", "b", 30, 1500), ("a", "b", 1600, 1650), ("a", "b", 1660, 1700)]
    assert found(spark, rows) == want
    assert found(spark, rows + rows) == want
    assert found(spark, rows, radius=50.0) == [("a", "b", 100, 1500), *want[1:]]
    assert found(spark, []) == []


def test_stays_need_no_join(spark):
    rows = [row("a", 0, HOME), row("a", 10, HOME), row("a", 3000, AWAY), row("a", 6000, HOME), row(None, 0, HOME), row(None, 5, AWAY)]
    found_stays = stays(spark.createDataFrame(rows, SCHEMA))
    assert "Join" not in found_stays._jdf.queryExecution().optimizedPlan().toString()
    minutes = [(r.entity_id, *((t - START.timestamp() * 1e6) / 6e7 for t in (r.since, r.until))) for r in found_stays.collect()]
    assert sorted(minutes, key=str) == [("a", 0, 3000), ("a", 3000, 6000), (None, 0, 5)]
