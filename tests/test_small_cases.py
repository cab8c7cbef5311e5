"""Reports on a few rows each, with results worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import types as T

from transitpulse.operators import alerts, files, network, trends, trip_state
from transitpulse.schemas import SERVICE_ALERTS, TRIP_UPDATES

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 8, 3, 8, tzinfo=UTC)
TRIPS = T.StructType([T.StructField("snapshot_file", T.StringType()), *TRIP_UPDATES.fields])
ALERTS = T.StructType([T.StructField("snapshot_file", T.StringType()), T.StructField("file_row", T.IntegerType()),
                       *SERVICE_ALERTS.fields])


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def trips(spark, rows):
    """Rows of (file, header minute, trip, route, stop, sequence, delay, arrival minute, departure minute)."""
    moment = lambda m: None if m is None else at(m)
    return spark.createDataFrame([(f, at(ts), trip, route, stop, seq, d, moment(a), d, moment(b), 0)
                                  for f, ts, trip, route, stop, seq, d, a, b in rows], TRIPS)


def listings(spark, rows):
    """Rows of (file, row, header minute, alert, effect, header, routes, start minute, end minute)."""
    moment = lambda m: None if m is None else at(m)
    return spark.createDataFrame([(f, n, at(ts), alert, 1, effect, header, None, routes, None, moment(a), moment(b))
                                  for f, n, ts, alert, effect, header, routes, a, b in rows], ALERTS)


def values(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_latest_prediction_is_by_header_time_then_file_then_values(spark):
    rows = trips(spark, [
        ("f1", 0, "a", "01", "S1", 1, 10, 5, 6), ("f9", -5, "a", "01", "S1", 1, 99, 9, 9),  # a late file loses
        ("f1", 0, "a", "01", "S2", 2, 10, 5, 6), ("f2", 0, "a", "01", "S2", 2, 20, 4, 6),  # the greater name wins
        ("f1", 0, "b", "01", "S1", 1, 30, 5, 6), ("f1", 0, "b", "01", "S1", 1, 40, 5, 6),  # the greater delay wins
        ("f1", 0, None, "01", "S1", 1, 1, 5, 6), ("f1", 0, "c", "01", None, 1, 1, 5, 6)])
    assert values(trip_state.latest_stop_predictions(rows), "trip_id", "stop_id", "arrival_delay", "reports") == [
        ("a", "S1", 10, 2), ("a", "S2", 20, 2), ("b", "S1", 40, 2)]


def test_trip_outcome_takes_the_next_stop_of_the_newest_snapshot(spark):
    rows = trips(spark, [
        ("f1", 0, "a", "01", "S1", 1, 500, 1, 1), ("f2", 5, "a", "01", "S3", 3, 90, 12, 12),
        ("f2", 5, "a", "01", "S2", 2, 70, 8, 8), ("f2", 5, "a", "01", "S2", 2, 60, 8, 8),
        ("f3", 9, "a", "01", "S4", 4, None, 9, 9), ("f1", 0, "b", "01", "S1", 1, 5, None, None)])
    assert values(trip_state.trip_outcomes(rows), "trip_id", "snapshots", "stops_reported", "max_delay_s", "current_delay_s") == [
        ("a", 3, 4, 500, 60), ("b", 1, 1, 5, None)]


@pytest.fixture
def arrivals(spark):
    """Trips of route 01 arrive at S1 at 8:00, 8:10, 8:10:30 and 9:10:30, and once on the next day."""
    rows = [("f", 0, f"t{k}", "01", "S1", 1, 0, m, m) for k, m in enumerate((0, 10, 10.5, 70.5, 1440))]
    return trip_state.latest_stop_predictions(trips(spark, [*rows, ("f", 0, "u", "02", "S1", 1, 0, 5, 5)]))


def test_headways_within_a_day(arrivals):
    assert values(trip_state.headway_by_stop(arrivals), "*") == [("01", "S1", 3, 1410.0, 30, 3600)]
    assert values(trip_state.bunching_events(arrivals), "first_trip", "second_trip", "headway_s") == [("t1", "t2", 30)]
    regular = trip_state.route_headway_regularity(arrivals).collect()
    assert [(r.hour, r.headways, r.mean_headway_s, r.cv) for r in regular] == [
        (8, 2, 315.0, pytest.approx(285 / 315)), (9, 1, 3600.0, 0.0)]


def test_stops_are_adjacent_within_one_snapshot_of_a_trip(spark):
    rows = trips(spark, [
        ("f", 0, "a", "01", "S1", 1, 0, 0, 1), ("f", 0, "a", "01", "S2", 2, 0, 3, 4), ("f", 0, "a", "01", "S4", 4, 0, 9, 9),
        ("g", 5, "a", "01", "S2", 2, 0, 8, None), ("g", 5, "a", "01", "S3", 3, 0, 9, 9),
        ("f", 0, "b", "01", "S1", 1, 0, 0, 2), ("f", 0, "b", "01", "S2", 2, 0, 3, 3)])
    assert values(network.stop_adjacency(rows), "*") == [("S1", "S2", 2, 90.0), ("S2", "S3", 1, None)]


def test_copies_of_files_ignore_row_order_but_not_repeats(spark):
    rows = [("a", 1, None), ("a", 2, "x"), ("b", 2, "x"), ("b", 1, None), ("c", 2, "x"), ("c", 2, "x"), ("c", 1, None),
            ("d", None, "x"), ("d", 2, None)]
    prints = files.file_fingerprints(spark.createDataFrame(rows, "snapshot_file string, n int, s string"), "trips")
    assert values(files.duplicate_snapshot_files(prints), "*") == [("b", "a", 2)]


def test_late_files_are_over_an_hour_behind_their_name(spark):
    name = "metro_trip_updates_20260803_100000.parquet"
    rows = [("t", name, at(60)), ("t", name, at(119)), ("t", name.replace("10", "09", 1), at(-1)), ("u", name, at(59.9))]
    found = files.late_snapshot_files(spark.createDataFrame(rows, "feed string, snapshot_file string, ingestion_ts timestamp"))
    assert values(found, "feed", "lag_s") == [("t", 3660), ("u", 3606)]


def test_alerts_in_force_come_from_the_newest_listing(spark):
    rows = listings(spark, [
        ("f1", 0, 0, "gone", 1, "h", "01", None, None), ("f2", 0, 10, "open", 1, "h", "01", None, None),
        ("f2", 1, 10, "starts now", 1, "h", "01", 15, 16), ("f2", 2, 10, "ends now", 1, "h", "01", 0, 15),
        ("f3", 0, 20, "later", 1, "h", "01", None, None)])
    assert values(alerts.active_alerts_at(rows, at(15)), "alert_id") == [("open",), ("starts now",)]


def test_alert_lifecycle_and_durations(spark):
    rows = listings(spark, [
        ("f1", 0, 0, "a", 1, "x", "01", 0, 60), ("f2", 0, 5, "a", 2, None, "01", 0, 120), ("f2", 1, 5, "a", 2, "y", "01", 0, 180),
        ("f1", 1, 0, "b", 2, "z", "01", 0, None), ("f1", 2, 0, "c", 2, "z", "01", 60, 0)])
    assert values(alerts.alert_lifecycle(rows), "alert_id", "listings", "snapshots", "header_versions", "latest_header") == [
        ("a", 3, 2, 3, "y"), ("b", 1, 1, 1, "z"), ("c", 1, 1, 1, "z")]
    assert values(alerts.alert_duration_stats(rows), "*") == [(2, 3, 1, 1, 3.0, 3.0)]


def test_anomaly_day_is_covered_by_an_alert_of_its_route_on_that_day(spark):
    day = T0.date()
    days = spark.createDataFrame([(r, day, 900.0, 4.0) for r in ("01", "02", "03", "04")],
                                 "route_id string, service_date date, day_mean_s double, z double")
    midnight = -8 * 60
    rows = listings(spark, [
        ("f1", 0, 0, "a", 1, "h", "01, 04", midnight - 60, midnight + 1), ("f2", 0, 5, "a", 1, "h", "01", midnight - 60, midnight + 1),
        ("f1", 1, 0, "b", 1, "h", "02", midnight - 60, midnight), ("f1", 2, 0, "c", 1, "h", "03", midnight + 1440, None)])
    assert values(alerts.alert_coverage_gaps(days, rows), "route_id") == [("02",), ("03",)]


def test_rolling_share_covers_seven_days(spark):
    rows = trips(spark, [("f", 1440 * day, "t", "01", "S", 1, d, 0, 0) for day, d in ((0, 300), (1, 0), (6, 0), (7, 300), (20, None))])
    assert [tuple(r)[2:] for r in trends.rolling_route_on_time(rows).collect()] == [
        (1, 0, 0.0), (2, 1, 50.0), (3, 2, 66.7), (3, 2, 66.7), (1, 1, 100.0)]


def test_routes_with_one_mean_share_a_rank(spark):
    rows = trips(spark, [("f", 0, "t", route, "S", 1, d, 0, 0) for route, d in (("01", 60), ("02", 120), ("03", 120), (None, 999))])
    assert values(trends.route_day_rank(rows), "route_id", "delay_rank", "routes_that_day") == [
        ("01", 3, 3), ("02", 1, 3), ("03", 1, 3)]


def test_anomaly_day_is_three_deviations_above_the_mean(spark):
    # Eleven days at 0 s and one at 1,200 s: mean 100, deviation 331.7, so z is 3.3. With nine such days, z is 3 at most.
    rows = [("f", 1440 * day, "t", "01", "S", 1, 1200 * (day == 5), 0, 0) for day in range(12)]
    rows += [("f", 1440 * day, "t", "02", "S", 1, 1200 * (day == 5), 0, 0) for day in range(9)]
    found = trends.route_delay_anomaly_days(trips(spark, rows)).collect()
    assert [(r.route_id, r.day_mean_s, r.route_mean_s, round(r.z, 2)) for r in found] == [("01", 1200.0, 100.0, 3.32)]
