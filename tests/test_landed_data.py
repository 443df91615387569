"""Landed bodies, split loads and compaction. All responses and fixes here are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hearth.plans import location
from hearth.sources.responses import classify_responses
from hearth.streaming.tracker_append import append_batch, read_appended

RESPONSE = "response_id long, source string, resource string, request_key string, fetched_at timestamp, status long, body string"
AT = dt.datetime(2024, 1, 1)


def responses(spark, source, resource, *bodies):
    return spark.createDataFrame([(i, source, resource, "100-1", AT, 200, b) for i, b in enumerate(bodies)], RESPONSE)


@pytest.mark.parametrize("body, verdict", [
    ('{"a": 1}', "ok"), ("[1, 2]", "ok"), ("3", "ok"), ('{"a": 1, "a": 2}', "ok"), ("﻿[]", "ok"),
    ('{"a": 1} junk', "malformed"), ("[1, 2]]", "malformed"), ("1, 2", "malformed"), ('{"a": 1', "malformed"), ("", "malformed"), ("<html></html>", "malformed")])
def test_only_complete_json_is_usable(spark, body, verdict):
    assert classify_responses(responses(spark, "task_sync", "items", body)).first().verdict == verdict


STATES = "entity_id string, last_changed timestamp, last_updated timestamp, _load_id string, _loaded_at timestamp"


def fix(hour, load):
    at = AT + dt.timedelta(hours=hour)
    return ("a", at, at, f"L{load}", AT + dt.timedelta(days=load))


def test_a_load_split_over_batches_stays_whole(spark):
    run = tempfile.mkdtemp(prefix="split-")
    for number, rows in enumerate(([fix(12, 1)], [fix(10, 1)], [fix(11, 2), fix(12, 2), fix(13, 2)])):
        append_batch(spark.createDataFrame(rows, STATES), number, os.path.join(run, "out"), os.path.join(run, "late"))
    got = sorted((r._load_id, r.last_changed.hour) for r in read_appended(spark, os.path.join(run, "out")).collect())
    assert got == [("L1", 10), ("L1", 12), ("L2", 13)]


def test_compacting_load_by_load_equals_all_at_once(spark):
    rows = [fix(1, 1), fix(2, 1), fix(30, 1), fix(2, 2), fix(3, 2), fix(60, 2)]
    run = tempfile.mkdtemp(prefix="compact-")
    for name, loads in (("steps", ([r for r in rows if r[3] == "L1"], [r for r in rows if r[3] == "L2"])), ("once", (rows,))):
        for part in loads:
            location.write_compacted_states(location.tracker_state_dedup(spark.createDataFrame(part, STATES)), os.path.join(run, name))
    steps, once = (sorted(map(tuple, spark.read.parquet(os.path.join(run, n)).select("last_changed", "_load_id", "copies", F.col("day").cast("string")).collect())) for n in ("steps", "once"))
    assert steps == once and len(once) == 5
