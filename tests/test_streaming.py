"""Streaming jobs on small landing folders built here (made-up snapshot files for the test)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from transitpulse.streaming import  ingest

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 8, 1, 12, tzinfo=UTC)


def _ts(values):
    return pa.array(values, pa.timestamp("us", tz="UTC"))


def land(root: str, fmt: str, name: str, table: pa.Table, modified: dt.datetime) -> None:
    folder = os.path.join(root, f"format={fmt}", f"snapshot_file={name}")
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, "part-0.parquet")
    pq.write_table(table, path)
    os.utime(path, (modified.timestamp(), modified.timestamp()))


def current_file(ts, trips, delays, routes=None):
    n = len(trips)
    return pa.table({
        "ingestion_ts": _ts([ts] * n), "trip_id": trips, "route_id": routes or ["01"] * n,
        "stop_id": ["S1"] * n, "stop_sequence": pa.array([1] * n, pa.int32()),
        "arrival_delay": pa.array(delays, pa.int32()), "arrival_time": _ts([ts] * n),
        "departure_delay": pa.array(delays, pa.int32()), "departure_time": _ts([ts] * n),
        "schedule_relationship": pa.array([0] * n, pa.int32()), "vehicle_label": ["v"] * n})


def legacy_file(ts, trips, delays):
    n = len(trips)
    return pa.table({"timestamp": _ts([ts] * n), "trip_id": trips, "route_id": ["02"] * n, "stop_id": ["S2"] * n,
                     "arrival_delay": delays, "arrival_time": _ts([ts] * n), "departure_delay": delays})


def test_ingest_conforms_both_formats(spark):
    root, table, chk = (tempfile.mkdtemp(prefix="tp-") for _ in range(3))
    land(root, "current", "a.parquet", current_file(T0, ["t1", "t2"], [30, None]), T0)
    land(root, "legacy", "b.parquet", legacy_file(T0, ["t3", "t4"], [60.5, float("nan")]), T0 + dt.timedelta(seconds=5))
    ingest.run_to_end(ingest.start_trip_ingest(spark, root, table, chk))
    rows = sorted((r.trip_id, r.route_id, r.arrival_delay, r.stop_sequence, r.departure_time is None)
                  for r in ingest.read_ingested_trips(spark, table).collect())
    assert rows == [("t1", "01", 30, 1, False), ("t2", "01", None, 1, False),
                    ("t3", "02", 60, 0, True), ("t4", "02", None, 0, True)]


def test_null_header_time_fails_the_batch(spark):
    root, table, chk = (tempfile.mkdtemp(prefix="tp-") for _ in range(3))
    bad = current_file(T0, ["t1"], [5]).set_column(0, "ingestion_ts", _ts([None]))
    land(root, "current", "a.parquet", bad, T0)
    with pytest.raises(Exception, match="NULL ingestion_ts"):
        ingest.run_to_end(ingest.start_trip_ingest(spark, root, table, chk))
    assert ingest.read_ingested_trips(spark, table).count() == 0


def test_ingest_writes_one_file_for_a_date_and_not_one_for_each_task(spark):
    root, table, chk = (tempfile.mkdtemp(prefix="tp-") for _ in range(3))
    for k in range(12):
        land(root, "current", f"f{k}.parquet", current_file(T0 + dt.timedelta(days=k % 2), [f"t{k}"], [k]), T0)
    ingest.run_to_end(ingest.start_trip_ingest(spark, root, table, chk, max_files_per_trigger=None))
    assert ingest.read_ingested_trips(spark, table).count() == 12
    days = [name for name in os.listdir(table) if name.startswith("ingestion_date=")]
    assert [sum(f.endswith(".parquet") for f in os.listdir(os.path.join(table, day))) for day in days] == [1, 1]


def test_dedupe_stores_the_changes_of_a_batch(spark):
    root, table, chk = (tempfile.mkdtemp(prefix="tp-") for _ in range(3))
    for name, trips in (("f1.parquet", ["t1", "t2"]), ("f2.parquet", ["t2", "t3"])):
        land(root, "current", name, current_file(T0, trips, [5, 5]), T0)
        ingest.run_to_end(ingest.start_trip_ingest(spark, root, table, chk, dedupe=True))
    assert sorted(r.trip_id for r in ingest.read_ingested_trips(spark, table).collect()) == ["t1", "t2", "t3"]
    stored = [f for _, _, files in os.walk(os.path.join(chk, "state")) for f in files]
    assert any(f.endswith(".changelog") for f in stored)
