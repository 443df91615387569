"""The tracker append stream: equal to the batch rule, restartable, late rows reported."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from hearth.plans import tracking
from hearth.streaming.tracker_append import read_appended, start_append_stream

SCHEMA = ("entity_id string, state string, last_changed timestamp, last_updated timestamp, "
          "_load_id string, _loaded_at timestamp")


def _row(e, t, load, at, changed=True):
    ts = dt.datetime.fromisoformat(t)
    return (e, "home", ts if changed else None, ts, load, dt.datetime.fromisoformat(at))


def test_cursor_rule_golden_case(spark):
    # Loaded (a, 10:00) first; the next load holds a late row, a boundary repeat and two new rows.
    rows = [_row("a", "2024-01-01 10:00", "L1", "2024-01-02 00:00"),
            _row("a", "2024-01-01 09:00", "L2", "2024-01-03 00:00"),
            _row("a", "2024-01-01 10:00", "L2", "2024-01-03 00:00"),
            _row("b", "2024-01-01 10:00", "L2", "2024-01-03 00:00"),
            _row("a", "2024-01-01 11:00", "L2", "2024-01-03 00:00")]
    df = spark.createDataFrame(rows, SCHEMA)
    kept = tracking.incremental_append(df)
    got = sorted((r.entity_id, r.last_changed.hour, r._load_id) for r in kept.collect())
    assert got == [("a", 10, "L1"), ("a", 11, "L2"), ("b", 10, "L2")]
    late = tracking.late_fix_report(df).collect()
    assert [(r.entity_id, r.late_rows, r.max_lag_seconds) for r in late] == [("a", 1, 3600)]


def test_stream_equals_batch_and_restarts(spark):
    rows = [_row("a", "2024-01-01 10:00", "L1", "2024-01-02 00:00"),
            _row("a", "2024-01-01 12:00", "L1", "2024-01-02 00:00"),
            _row("a", "2024-01-01 09:00", "L2", "2024-01-03 00:00"),
            _row("a", "2024-01-01 12:00", "L2", "2024-01-03 00:00"),
            _row("c", "2024-01-01 13:00", "L2", "2024-01-03 00:00", changed=False),
            _row("b", "2024-01-01 14:00", "L3", "2024-01-04 00:00")]
    df = spark.createDataFrame(rows, SCHEMA)
    run = tempfile.mkdtemp(prefix="append-")
    land = os.path.join(run, "landing")
    os.makedirs(land)
    # One file per load, modified in load order, as an uploader would land them.
    for i, load in enumerate(("L1", "L2", "L3")):
        path = os.path.join(land, f"{load}.parquet")
        table = pa.Table.from_pandas(df.where(df._load_id == load).toPandas(), preserve_index=False)
        pq.write_table(table, path, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    want = sorted(tuple(r) for r in tracking.incremental_append(df).collect())
    for attempt in range(2):
        q = start_append_stream(spark, land, df.schema, os.path.join(run, "out"), os.path.join(run, "late"),
                                os.path.join(run, "ckpt"), file_glob="*.parquet", max_files_per_trigger=1)
        q.awaitTermination()
        got = sorted(tuple(r) for r in read_appended(spark, os.path.join(run, "out")).select(*df.columns).collect())
        assert got == want, f"attempt {attempt}"


def test_session_stream_emits_closed_sessions(spark):
    from hearth.streaming.sessions import start_session_stream

    def fix(e, t, load, at):
        ts = dt.datetime.fromisoformat(t)
        return (e, "home", ts, ts, load, dt.datetime.fromisoformat(at))
    rows = [fix("a", "2024-01-01 10:00", "L1", "2024-01-01 12:00"),
            fix("a", "2024-01-01 10:20", "L1", "2024-01-01 12:00"),
            fix("a", "2024-01-01 15:00", "L2", "2024-01-01 18:00"),
            fix("a", "2024-01-01 20:00", "L3", "2024-01-01 23:00")]
    df = spark.createDataFrame(rows, SCHEMA)
    run = tempfile.mkdtemp(prefix="sessions-")
    land = os.path.join(run, "landing")
    os.makedirs(land)
    for i, load in enumerate(("L1", "L2", "L3")):
        path = os.path.join(land, f"{load}.parquet")
        table = pa.Table.from_pandas(df.where(df._load_id == load).toPandas(), preserve_index=False)
        pq.write_table(table, path, coerce_timestamps="us", allow_truncated_timestamps=True)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    q = start_session_stream(spark, land, df.schema, os.path.join(run, "out"), os.path.join(run, "ckpt"),
                             file_glob="*.parquet")
    q.awaitTermination()
    got = {(r.session_start.hour, r.session_start.minute, r.fixes)
           for r in spark.read.parquet(os.path.join(run, "out")).collect()}
    want = {(r.session_start.hour, r.session_start.minute, r.fixes)
            for r in tracking.activity_sessions(df).collect()}
    # Sessions the watermark has closed are emitted, and each equals the replayed result.
    assert (10, 0, 2) in got and got <= want
