"""Threshold, rounding, NULL and tie rules of the reports, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitpulse.operators import alerts, dashboard, snapshot, trends
from transitpulse.schemas import TRIP_UPDATES, SERVICE_ALERTS

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 1, 31, tzinfo=UTC)
T0 = dt.datetime(2024, 1, 30, 8, tzinfo=UTC)
EDGE_DELAYS = [-119, -61, -60, 0, 1, 60, 61, 180, 181, 300, 301, 600, 601, None]


def trips(spark, rows):
    """Rows of (ingestion_ts, trip, route, stop, delay, arrival_time)."""
    full = [(ts, trip, route, stop, 1, d, arr, d, arr, 0) for ts, trip, route, stop, d, arr in rows]
    return spark.createDataFrame(full, TRIP_UPDATES)


@pytest.fixture
def edge(spark):
    return trips(spark, [(T0, "T1", "01", "S01", d, T0) for d in EDGE_DELAYS])


def test_overview_on_threshold_rows(edge):
    row = dashboard.system_overview(dashboard.recent_window(edge, AS_OF)).collect()[0]
    assert (row.total_records, row.unique_trips, row.active_routes, row.stops_tracked) == (14, 1, 1, 1)
    assert (row.avg_delay_minutes, row.max_delay_minutes) == (2.62, 10.0)


def test_route_on_time_counts_missing_delay_as_on_time(edge):
    assert [tuple(r) for r in dashboard.route_on_time(edge).collect()] == [("01", 14, 7, 50.0, 2.62)]


def test_hourly_profile_and_histogram(edge):
    assert [tuple(r) for r in dashboard.hourly_profile(edge).collect()] == [(8, 14, 2.62)]
    hist = [tuple(r) for r in dashboard.delay_distribution(edge).collect()]
    assert hist == [("Early/On-Time", 5), ("0-1 min", 2), ("1-3 min", 2), ("3-5 min", 2),
                    ("5-10 min", 2), ("10+ min", 1)]


def test_stop_detail_on_threshold_rows(edge):
    assert [tuple(r) for r in dashboard.route_stop_detail(edge, "01").collect()] == [("S01", 14, 2.62, 10.0, 7)]


def test_explorer_classes_on_threshold_rows(edge):
    rows = {r.category: (r.updates, r.pct) for r in snapshot.punctuality_breakdown(edge).collect()}
    assert {k: v[0] for k, v in rows.items()} == {"on_time": 4, "minor_delay": 4, "major_delay": 3, "early": 2}
    assert rows["on_time"][1] == pytest.approx(400 / 13)
    summary = snapshot.system_summary(edge, edge.limit(0).select(F.lit(1).alias("x"))).collect()[0]
    assert summary.on_time_pct == pytest.approx(30.769230769, rel=1e-9)


def test_whole_minute_maximum_truncates_toward_zero(spark):
    for d, want in ((119, 1.0), (-119, -1.0)):
        df = trips(spark, [(T0, "T", "01", "S", d, T0)])
        assert dashboard.system_overview(df).collect()[0].max_delay_minutes == want


def test_mean_rounds_exactly_half_away_from_zero(spark):
    # Ten delays summing to 51 s: 0.085 minutes exactly, which doubles round down.
    delays = [5] * 9 + [6]
    df = trips(spark, [(T0, "T", "01", "S", d, T0) for d in delays])
    assert dashboard.system_overview(df).collect()[0].avg_delay_minutes == 0.09
    neg = trips(spark, [(T0, "T", "01", "S", -d, T0) for d in delays])
    assert dashboard.system_overview(neg).collect()[0].avg_delay_minutes == -0.09


def test_route_without_delays(spark):
    df = trips(spark, [(T0, f"T{i}", "07", "S", None, T0) for i in range(10)])
    assert [tuple(r) for r in dashboard.route_on_time(df).collect()] == [("07", 10, 10, 100.0, 0.0)]
    assert [tuple(r) for r in dashboard.avg_delay_by_route(df).collect()] == [("07", None)]
    assert snapshot.route_delay_ranking(df).count() == 0


def test_minimum_support(spark):
    rows = [(T0, "T", "09", "S1", 5, T0)] * 9 + [(T0, "T", "10", "S1", 5, T0)] * 10
    rows += [(T0, "T", "01", "A", 5, T0)] * 4 + [(T0, "T", "01", "B", 5, T0)] * 5
    df = trips(spark, rows)
    assert [r.route_id for r in dashboard.route_on_time(df).collect()] == ["10"]
    assert [r.stop_id for r in dashboard.route_stop_detail(df, "01").collect()] == ["B"]


def test_window_bounds(spark):
    cutoff = AS_OF - dt.timedelta(days=7)
    tick = dt.timedelta(microseconds=1)
    df = trips(spark, [(cutoff - tick, "a", "01", "S", 1, T0), (cutoff, "b", "01", "S", 1, T0),
                       (AS_OF + dt.timedelta(days=1), "c", "01", "S", 1, T0)])
    assert sorted(r.trip_id for r in dashboard.recent_window(df, AS_OF).collect()) == ["b", "c"]
    assert [r.trip_id for r in dashboard.route_recent_updates(df, "01", AS_OF).collect()] == ["c"]


def test_hours_follow_the_requested_zone(spark):
    arrivals = [dt.datetime(2024, 3, 10, 9, 30, tzinfo=UTC), dt.datetime(2024, 3, 10, 10, 30, tzinfo=UTC)]
    df = trips(spark, [(a, "T", "01", "S", 1, a) for a in arrivals])
    hours = [r.hour for r in dashboard.hourly_profile(df, tz="America/Los_Angeles").collect()]
    assert hours == [1, 3]


def test_null_routes(spark):
    df = trips(spark, [(T0, "T", None, "S", 30, T0), (T0, "T", "01", "S", 30, T0)])
    assert dashboard.system_overview(df).collect()[0].total_records == 2
    assert [r.route_id for r in dashboard.avg_delay_by_route(df).collect()] == [None, "01"]
    assert [r.route_id for r in dashboard.route_list(df).collect()] == ["01"]
    assert [r.route_id for r in snapshot.active_trips_by_route(df).collect()] == ["01"]


def test_alert_route_tokens(spark):
    lists = ["01, 02", "01,01", "02,", "", "\t03", None]
    rows = [(T0, f"A{i}", 1, 1, "h", "d", r, None, None, None) for i, r in enumerate(lists)]
    df = spark.createDataFrame(rows, SERVICE_ALERTS)
    got = {r.route_id: r.alert_count for r in alerts.alerts_by_route(df).collect()}
    assert got == {"01": 3, "": 2, "02": 2, "03": 1}


def test_header_digest(spark):
    headers = ["x" * 80, "y" * 81, "", None, "   "]
    rows = [("f", i, T0, f"A{i}", 1, 1, h, "d", "01", None, None, None) for i, h in enumerate(headers)]
    schema = T.StructType([T.StructField("snapshot_file", T.StringType()),
                           T.StructField("file_row", T.IntegerType()), *SERVICE_ALERTS.fields])
    df = spark.createDataFrame(rows, schema)
    got = [r.header for r in alerts.alert_digest(df).orderBy("alert_no").collect()]
    assert got == ["x" * 80, "y" * 80, None, None, "   "]


def test_sixteen_tied_stops_keep_lowest_ids(spark):
    rows = [(T0, "T", "01", f"S{i:02d}", 90, T0) for i in range(16) for _ in range(5)]
    got = [r.stop_id for r in dashboard.route_stop_detail(trips(spark, rows), "01").collect()]
    assert got == [f"S{i:02d}" for i in range(15)]


def test_empty_input(spark):
    df = trips(spark, [])
    overview = dashboard.system_overview(df).collect()
    assert [tuple(r) for r in overview] == [(0, 0, 0, 0, 0.0, 0.0, None, None)]
    for report in (dashboard.route_on_time, dashboard.hourly_profile, dashboard.delay_distribution,
                   snapshot.delay_stats, snapshot.punctuality_breakdown):
        assert report(df).count() == 0


def test_percentiles_use_nearest_rank(spark):
    rows = [(T0, "T", "01", "S", d, T0) for d in range(1, 21)]
    got = trends.delay_percentiles_by_route(trips(spark, rows)).collect()[0]
    assert (got.n, got.p50_delay_s, got.p90_delay_s, got.p95_delay_s) == (20, 10, 18, 19)


def test_reports_do_not_depend_on_the_session_zone(spark, sf_small):
    from transitpulse.operators import files
    from transitpulse.sources.feeds import conformed_trips, feed_files

    def run():
        trips = conformed_trips(spark, sf_small)
        return (sorted(map(tuple, dashboard.hourly_ingest_volume(trips).collect())),
                sorted(map(tuple, trends.daily_route_on_time(trips).collect())),
                sorted(map(tuple, files.snapshot_gaps(feed_files(spark, sf_small)).collect())))
    before = run()
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        during = run()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == during


def test_dwell_outlier_is_flagged(spark):
    dwell = [30] * 25 + [600]
    rows = [(f"t{i}", "S1", "01", T0, T0 + dt.timedelta(seconds=d)) for i, d in enumerate(dwell)]
    rows += [(f"u{i}", "S2", "01", T0, T0 + dt.timedelta(seconds=30 + i)) for i in range(5)]
    latest = spark.createDataFrame(rows, "trip_id string, stop_id string, route_id string, "
                                         "arrival_time timestamp, departure_time timestamp")
    got = [(r.stop_id, r.trip_id, r.dwell_s) for r in trends.stop_dwell_outliers(latest).collect()]
    assert got == [("S1", "t25", 600.0)]


def test_alert_delay_impact_over_several_days_matches_brute_force(spark):
    start = dt.datetime(2026, 8, 1, 12, tzinfo=UTC)
    end = dt.datetime(2026, 8, 4, 6, tzinfo=UTC)
    stamps = [start + dt.timedelta(hours=7 * i) - dt.timedelta(days=1) for i in range(20)] + [start, end]
    trips_df = trips(spark, [(ts, f"t{i}", "01", "S", (i * 37) % 400 - 100, ts) for i, ts in enumerate(stamps)])
    schema = T.StructType([T.StructField("snapshot_file", T.StringType()),
                           T.StructField("file_row", T.IntegerType()), *SERVICE_ALERTS.fields])
    alert_rows = [("f1", 0, start, "A1", 1, 1, "h", "d", "01, 02", None, start, end),
                  ("f0", 0, start - dt.timedelta(days=1), "A1", 1, 1, "h", "d", "09", None, start, start)]
    a = spark.createDataFrame(alert_rows, schema)
    got = {(r.alert_id, r.route_id): (r.during_rows, r.during_mean_s, r.outside_mean_s)
           for r in alerts.alert_delay_impact(trips_df, a).collect()}
    delays = [((i * 37) % 400 - 100, ts) for i, ts in enumerate(stamps)]
    during = [d for d, ts in delays if start <= ts < end]
    outside = [d for d, ts in delays if not start <= ts < end]
    assert set(got) == {("A1", "01")}
    rows, mean_in, mean_out = got[("A1", "01")]
    assert rows == len(during)
    assert mean_in == pytest.approx(sum(during) / len(during))
    assert mean_out == pytest.approx(sum(outside) / len(outside))
