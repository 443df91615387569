"""Repeated loads into stored tables, checks that fail a run, and partitioned publishing. All rows here are made up for the tests."""

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from hearth.functions.keys import plain_text
from hearth.jobs import base_tables
from hearth.jobs.base_tables import TABLES, base_tables_load, committed_files, load_base_tables, quarantine, read_base_table
from hearth.operators.quality import CheckFailed, assert_passes, check_unique

RESPONSE = "response_id long, source string, resource string, request_key string, fetched_at timestamp, status long, body string"
FIRST = [
    ("bank_export", "transactions", "e", 200, '[{"Id": "1", "Amount": 5}]'),
    ("spreadsheet", "orgs", "", 200, '[{"id": 1, "name": "home"}]'),
    ("spreadsheet", "docs", "7", 200, '{"docs": [{"id": "d", "name": "budget"}]}'),
    ("spreadsheet", "records", "d/Sets", 200, '{"records": [{"id": 1, "fields": {"Number": "100-1"}}, {"id": 2, "fields": {"Number": "200-1"}}]}'),
    ("catalogue", "lego_parts", "100-1?page=1", 200, '{"results": [{"id": 1, "quantity": 3}, {"id": 2, "quantity": 4}]}'),
    ("device_history", "states", "t", 200, '[{"entity_id": "t", "state": "home"}, {"entity_id": "t", "state": "away"}]'),
    ("task_sync", "items", "items", 200, '{"sync_token": "a", "items": [{"id": "1", "name": "x", "labels": ["red", "blue"]}, {"id": "2", "name": "y"}]}'),
]
SECOND = [
    ("catalogue", "lego_parts", "100-1?page=1", 200, '{"results": [{"id": 2, "quantity": 9}]}'),
    ("device_history", "states", "t", 200, '[{"entity_id": "t", "state": "work"}]'),
    ("task_sync", "items", "items", 200, '{"sync_token": "b", "items": [{"id": "2", "name": "z"}]}'),
    ("task_sync", "items", "items", 502, "<html>bad gateway</html>"),
]


def land(spark, folder, rows, first_id):
    at = dt.datetime(2024, 1, 1)
    spark.createDataFrame([(first_id + i, s, r, k, at + dt.timedelta(hours=first_id + i), st, b) for i, (s, r, k, st, b) in enumerate(rows)],
                          RESPONSE).write.parquet(f"{folder}/api_responses.parquet")
    return str(folder)


def stored(spark, out):
    """All rows of all base tables under ``out``, in order."""
    files = committed_files(spark, out)
    names = [name for tables in TABLES.values() for name in tables] + ["items__labels"]
    rows = {name: sorted(str(r.asDict()) for r in read_base_table(spark, out, name).collect()) if name in files else [] for name in names}
    return rows | {"quarantine": [str(r) for r in quarantine(spark, out).collect()]}


def load(spark, root, out):
    load_base_tables(spark.read.parquet(f"{root}/api_responses.parquet"), out)
    return stored(spark, out)


def test_a_later_load_deletes_nothing_and_repeats_change_nothing(spark, tmp_path):
    out = str(tmp_path / "out")
    first, second = land(spark, tmp_path / "a", FIRST, 0), land(spark, tmp_path / "b", SECOND, 100)
    before = load(spark, first, out)
    assert load(spark, first, out) == before
    assert {n: len(before[n]) for n in ("transactions", "orgs", "workspaces", "docs", "sets", "lego_parts", "states", "items", "items__labels", "quarantine")} == {
        "transactions": 1, "orgs": 1, "workspaces": 0, "docs": 1, "sets": 2, "lego_parts": 2, "states": 2, "items": 2, "items__labels": 2, "quarantine": 0}
    after = load(spark, second, out)
    assert {n: len(after[n]) for n in ("orgs", "docs", "sets", "lego_parts", "states", "items", "items__labels", "quarantine")} == {
        "orgs": 1, "docs": 1, "sets": 2, "lego_parts": 2, "states": 3, "items": 2, "items__labels": 2, "quarantine": 1}
    assert any("'quantity': 9" in r for r in after["lego_parts"]) and any("'name': 'z'" in r for r in after["items"])
    assert load(spark, second, out) == after


def test_a_load_that_stops_halfway_changes_nothing(spark, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    before = load(spark, land(spark, tmp_path / "a", FIRST, 0), out)
    second = land(spark, tmp_path / "b", SECOND, 100)

    def fail(*_):
        raise RuntimeError("lost")

    with monkeypatch.context() as broken:
        broken.setitem(base_tables.LOADERS, "catalogue", fail)
        with pytest.raises(RuntimeError, match="lost"):
            load(spark, second, out)
    assert stored(spark, out) == before
    after = load(spark, second, out)
    assert after != before
    land(spark, tmp_path / "c", FIRST, 0)
    both = spark.read.parquet(f"{tmp_path}/c/api_responses.parquet", f"{second}/api_responses.parquet")
    load_base_tables(both, str(tmp_path / "once"))
    assert stored(spark, str(tmp_path / "once")) == after


def test_row_counts_of_all_tables(spark, tmp_path):
    counts = {(r.dataset, r.table_name): r.rows for r in base_tables_load(spark, land(spark, tmp_path / "a", FIRST, 0)).collect()}
    assert len(counts) == 24 and {k[1]: n for k, n in counts.items() if n} == {
        "transactions": 1, "orgs": 1, "docs": 1, "sets": 2, "lego_parts": 2, "states": 2, "items": 2}
    none = tmp_path / "none"
    spark.createDataFrame([], RESPONSE).write.parquet(f"{none}/api_responses.parquet")
    assert {r.rows for r in base_tables_load(spark, str(none)).collect()} == {0}


def test_a_repeated_key_fails_the_run(spark):
    keys = spark.createDataFrame([("a",), ("b",), ("a",), (None,), (None,)], "id string")
    assert [tuple(r) for r in check_unique(keys, "id", "things").collect()] == [("things", "id", "a", 2)]
    with pytest.raises(CheckFailed, match="things.id='a' x2"):
        assert_passes(check_unique(keys, "id", "things"))
    assert_passes(check_unique(keys.distinct(), "id", "things"))


def test_small_numbers_are_written_out(spark):
    values = spark.createDataFrame([(0.0005,), (55.5,), (10.0,), (-0.00012,), (12345678.0,), (None,)], "v double")
    assert [r[0] for r in values.select(plain_text(F.col("v"))).collect()] == ["0.0005", "55.5", "10.0", "-0.00012", "12345678.0", None]
    assert spark.range(1).select(plain_text(F.lit("1E5"))).first()[0] == "1E5"
