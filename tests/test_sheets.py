"""The owned-set load and the change log of sheets on worked cases. All answers are made up."""

import datetime as dt
import json

from hearth.plans.sheets import  sheet_change_log

RESPONSE = "response_id long, source string, resource string, request_key string, fetched_at timestamp, status long, body string"


def answer(number, day, records, key="d/Sets", status=200):
    body = records if isinstance(records, str) else json.dumps({"records": [{"id": i, "fields": f} for i, f in records]})
    return number, "spreadsheet", "records", key, dt.datetime(2024, 1, day), status, body


def test_change_log(spark):
    rows = [
        answer(1, 1, [(1, {"a": 5, "b": "x"}), (2, {"a": 1}), (2, {"a": 2})]),
        # 5 equals 5.0 and a null field equals a missing one.
        answer(2, 2, [(2, {"a": 2, "c": None}), (1, {"b": "x", "a": 5.0})]),
        answer(3, 2, [(1, {"a": "5", "b": "X", "é": [1]}), (3, {})]),
        answer(4, 3, "<html>", status=502),
        answer(5, 4, []), answer(6, 5, [(3, {})]),
        answer(7, 2, [(1, {"a": 5})], "d/sets")]
    got = {(r.request_key, r.response_id, r.id, r.change, tuple(r.changed_fields or ())) for r in sheet_change_log(spark.createDataFrame(rows + rows[1:3], RESPONSE)).collect()}
    assert got == {
        ("d/Sets", 1, 1, "added", ()), ("d/Sets", 1, 2, "added", ()), ("d/Sets", 3, 1, "changed", ("a", "b", "é")), ("d/Sets", 3, 2, "removed", ()),
        ("d/Sets", 3, 3, "added", ()), ("d/Sets", 5, 1, "removed", ()), ("d/Sets", 5, 3, "removed", ()), ("d/Sets", 6, 3, "added", ()), ("d/sets", 7, 1, "added", ())}


def test_change_log_rebuilds_the_latest_answers(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/odd/sheet_responses.parquet")
    held, latest = {}, {}
    for r in sorted(sheet_change_log(table).collect(), key=lambda r: (r.changed_at, r.response_id)):
        ids = held.setdefault(r.request_key, set())
        assert (r.id in ids) == (r.change != "added")
        (ids.discard if r.change == "removed" else ids.add)(r.id)
    for r in sorted(table.where("source = 'spreadsheet' and resource = 'records' and status = 200").collect(), key=lambda r: (r.fetched_at, r.response_id)):
        try:
            latest[r.request_key] = {x["id"] for x in json.loads(r.body.removeprefix("\ufeff"))["records"]}
        except ValueError:
            continue
    assert {k: v for k, v in held.items() if v} == {k: v for k, v in latest.items() if v} and latest
