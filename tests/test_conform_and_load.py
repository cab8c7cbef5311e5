"""Schema drift, full refresh, failed loads, reruns, retention, rollup upserts and state merges."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from comparison import assert_same
from transitpulse.operators import trip_state
from transitpulse.operators.conform import conform
from transitpulse.plans import rollup, state_merge
from transitpulse.schemas import (SERVICE_ALERTS, TRIP_COLUMNS, TRIP_DEFAULTS, TRIP_FILE_PATTERN,
                                  TRIP_UPDATES)
from transitpulse.sources.feeds import conformed_trips, feed_files

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 8, 1, 12, tzinfo=UTC)
LOAD_TS = dt.datetime(2026, 9, 1, tzinfo=UTC)


def new_dir() -> str:
    return tempfile.mkdtemp(prefix="tp-test-")


def test_current_format_is_unchanged(spark):
    schema = T.StructType([*TRIP_UPDATES.fields, T.StructField("vehicle_label", T.StringType())])
    raw = spark.createDataFrame([(T0, "t", "01", "S", 3, 61, T0, 70, T0, 0, "v1")], schema)
    out = conform(raw, TRIP_UPDATES, TRIP_DEFAULTS, LOAD_TS)
    assert out.columns == list(TRIP_COLUMNS)
    assert tuple(out.collect()[0]) == (T0.replace(tzinfo=None), "t", "01", "S", 3, 61, T0.replace(tzinfo=None),
                                       70, T0.replace(tzinfo=None), 0)


def test_legacy_time_column_defaults_and_rounding(spark):
    raw = spark.createDataFrame([(T0, "t", "01", "S", 60.5, T0, -0.5), (T0, "t", "01", "S", float("nan"), None, None),
                                 (T0, "t", "01", "S", 61.5, None, 1.49)],
                                "timestamp timestamp, trip_id string, route_id string, stop_id string, "
                                "arrival_delay double, arrival_time timestamp, departure_delay double")
    rows = conform(raw, TRIP_UPDATES, TRIP_DEFAULTS, LOAD_TS).collect()
    assert [(r.stop_sequence, r.schedule_relationship, r.departure_time) for r in rows] == [(0, 0, None)] * 3
    assert [(r.arrival_delay, r.departure_delay) for r in rows] == [(60, 0), (None, None), (62, 1)]


def test_both_time_columns_keep_ingestion_ts(spark):
    t1 = dt.datetime(2026, 8, 2, tzinfo=UTC)
    raw = spark.createDataFrame([(T0, t1, "t")], "ingestion_ts timestamp, timestamp timestamp, trip_id string")
    row = conform(raw, TRIP_UPDATES, TRIP_DEFAULTS, LOAD_TS).collect()[0]
    assert row.ingestion_ts == T0.replace(tzinfo=None)


def test_no_time_column_gets_the_load_time(spark):
    raw = spark.createDataFrame([("t",)], "trip_id string")
    row = conform(raw, TRIP_UPDATES, TRIP_DEFAULTS, LOAD_TS).collect()[0]
    assert row.ingestion_ts == LOAD_TS.replace(tzinfo=None)


def test_present_null_is_not_defaulted_and_names_match_any_case(spark):
    raw = spark.createDataFrame([(T0, None, " 01")], "ingestion_ts timestamp, stop_sequence int, Route_ID string")
    row = conform(raw, TRIP_UPDATES, TRIP_DEFAULTS, LOAD_TS).collect()[0]
    assert (row.stop_sequence, row.schedule_relationship, row.route_id) == (None, 0, " 01")


def test_alert_with_only_an_id(spark):
    raw = spark.createDataFrame([(T0, "A1")], "ingestion_ts timestamp, alert_id string")
    out = conform(raw, SERVICE_ALERTS, {}, LOAD_TS)
    assert [f.dataType for f in out.schema.fields] == [f.dataType for f in SERVICE_ALERTS.fields]
    assert tuple(out.collect()[0])[1:] == ("A1",) + (None,) * 8


def test_null_ingestion_ts_fails(spark):
    raw = spark.createDataFrame([(None, "t")], "ingestion_ts timestamp, trip_id string")
    with pytest.raises(Exception):
        conform(raw, TRIP_UPDATES, TRIP_DEFAULTS, LOAD_TS).collect()


def test_rollup_upserts_recomputed_dates(spark):
    place = new_dir()
    d1, d2 = dt.datetime(2026, 8, 1, 10, tzinfo=UTC), dt.datetime(2026, 8, 2, 10, tzinfo=UTC)
    def rows(data):
        return spark.createDataFrame([(ts, trip, "01", "S", 1, d, ts, d, ts, 0) for ts, trip, d in data], TRIP_UPDATES)
    first = rows([(d1, "a", 30), (d2, "b", 90)])
    late = rows([(d1, "c", 120)])
    rollup.refresh_daily_kpis(spark, first, place)
    both = first.unionByName(late)
    out = {r.service_date: r for r in rollup.refresh_daily_kpis(spark, both, place, rollup.changed_dates(late)).collect()}
    assert out[d1.date()].records == 2 and out[d1.date()].avg_delay_minutes == 1.25
    assert out[d2.date()].records == 1 and out[d2.date()].on_time_pct == 0.0
    assert len(out) == 2


def test_state_merge_is_independent_of_batches_and_restarts(spark, sf_tiny):
    rows = conformed_trips(spark, sf_tiny, keep=("snapshot_file",))
    listing = feed_files(spark, sf_tiny)
    want = trip_state.latest_stop_predictions(rows).drop("reports")
    expected = [tuple(r) for r in want.collect()]
    one_go = state_merge.merge_snapshots(spark, rows, listing, new_dir(), TRIP_FILE_PATTERN, batch_files=1000)
    assert_same(one_go, expected)
    place = new_dir()
    state_merge.merge_snapshots(spark, rows, listing, place, TRIP_FILE_PATTERN, batch_files=3, max_batches=2)
    resumed = state_merge.merge_snapshots(spark, rows, listing, place, TRIP_FILE_PATTERN, batch_files=5)
    assert_same(resumed, expected)


def test_state_merge_keeps_rows_of_unlisted_files_and_survives_a_repeated_batch(spark, sf_tiny):
    rows = conformed_trips(spark, sf_tiny, keep=("snapshot_file",))
    listing = feed_files(spark, sf_tiny).filter("pmod(hash(file_name), 3) != 0")
    want = [tuple(r) for r in trip_state.latest_stop_predictions(rows).drop("reports").collect()]
    place = new_dir()
    assert_same(state_merge.merge_snapshots(spark, rows, listing, place, TRIP_FILE_PATTERN, batch_files=30), want)
    merged = state_merge.merged_files(spark, place)
    assert merged.count() == merged.distinct().count() > 0
    # As if the last run had stopped after writing its rows, before listing its files.
    reports = spark.read.parquet(os.path.join(place, "reports"))
    reports.checkpoint().write.mode("append").parquet(os.path.join(place, "reports"))
    assert_same(state_merge.merge_snapshots(spark, rows, listing, place, TRIP_FILE_PATTERN, batch_files=30), want)
