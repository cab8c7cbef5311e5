"""Curated rows and the reports on them on small hand-computed cases; stored summaries, trip history and trip lookups."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from comparison import assert_same
from transitpulse.operators import service_quality
from transitpulse.operators.curation import curated_trip_updates, set_aside_trip_updates, usable_trip_updates
from transitpulse.plans import curated, lookbacks, trip_history
from transitpulse.schemas import TRIP_COLUMNS, TRIP_UPDATES
from transitpulse.sources.feeds import conformed_trips

MIDNIGHT = dt.datetime(2026, 8, 2, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return MIDNIGHT + dt.timedelta(minutes=minutes)


def naive(minutes: float) -> dt.datetime:
    return at(minutes).replace(tzinfo=None)


def trips(spark, *rows):
    """Trip rows from dicts of the columns that matter."""
    base = dict.fromkeys(TRIP_COLUMNS) | {"ingestion_ts": at(0), "trip_id": "t", "route_id": "01", "stop_id": "S", "schedule_relationship": 0}
    return spark.createDataFrame([tuple((base | row)[c] for c in TRIP_COLUMNS) for row in rows], TRIP_UPDATES)


def test_codes_are_standard_and_repeats_go(spark):
    rows = trips(spark, *[{"route_id": r, "stop_id": s} for r, s in
                          [(" 01", "kvr1"), ("1", "KVR1 "), ("01 ", "\tKvr1"), ("n1", "KVR1"), ("", "KVR1"), (None, "KVR1"), ("é1", "KVR1")]])
    found = usable_trip_updates(rows)
    assert sorted((str(r.route_id), r.stop_id, r.occurrences) for r in found.collect()) == [
        ("01", "KVR1", 3), ("N1", "KVR1", 1), ("None", "KVR1", 2), ("é1", "KVR1", 1)]
    once = curated_trip_updates(rows)
    assert_same(curated_trip_updates(once), [tuple(r) for r in once.collect()])


def test_unusable_rows_are_set_aside_unchanged(spark):
    rows = trips(spark, {"trip_id": None}, {"trip_id": "  "}, {"trip_id": ""}, {"stop_id": " ", "route_id": " 1"}, {"stop_id": None},
                 {"stop_id": None}, {"route_id": None})
    aside = set_aside_trip_updates(rows).select("trip_id", "route_id", "stop_id", "reason").collect()
    assert sorted(map(str, map(tuple, aside))) == sorted(map(str, [
        (None, "01", "S", "no trip_id"), ("  ", "01", "S", "no trip_id"), ("", "01", "S", "no trip_id"),
        ("t", " 1", " ", "no stop_id"), ("t", "01", None, "no stop_id"), ("t", "01", None, "no stop_id")]))


def test_written_tables_account_for_every_row(spark, sf_tiny):
    rows, place = conformed_trips(spark, sf_tiny), tempfile.mkdtemp(prefix="tp-curated-")
    for _ in range(2):  # a second run gives the same tables
        kept = curated.write_curated(spark, rows, place)
        aside = curated.read_set_aside(spark, place)
        assert kept.count() == kept.select(*TRIP_COLUMNS).distinct().count()
        assert kept.agg(F.sum("occurrences")).first()[0] + aside.count() == rows.count()


def test_disruptions_cross_midnight_and_end_after_a_long_gap(spark):
    readings = [(-20, 400), (-10, 301), (20, 900), (50.001, 500), (60, 300), (70, 301), (100, 301), (500, 299)]
    rows = [{"ingestion_ts": at(m), "arrival_delay": d, "trip_id": t} for m, mean in readings for t, d in (("a", mean - 50), ("b", mean + 50))]
    rows += [{"ingestion_ts": at(-15), "arrival_delay": 0, "route_id": "02"}, {"ingestion_ts": at(-15), "route_id": "01"}]
    found = service_quality.route_disruptions(trips(spark, *rows))
    assert [tuple(r) for r in found.collect()] == [("01", naive(-20), naive(20), 3, 900.0), ("01", naive(50.001), naive(50.001), 1, 500.0),
                                                  ("01", naive(70), naive(100), 2, 301.0)]


def test_predictions_are_judged_by_the_last_report(spark):
    def report(seen, arrival, stop="S"):
        return {"ingestion_ts": at(seen), "arrival_time": at(arrival), "stop_id": stop}

    rows = trips(spark, report(0, 12), report(5, 9), report(9.5, 10), report(11, 9), report(11, 10.5),  # observed: 10.5
                 report(0, 12, "not yet there"), report(5, 9, "not yet there"))
    assert [tuple(r) for r in service_quality.prediction_accuracy_by_lead_time(rows).collect()] == [
        (1, 1, -30.0, 30.0), (5, 1, -90.0, 90.0), (10, 1, 90.0, 90.0)]


def test_only_the_latest_report_skips_a_stop(spark):
    def report(seen, relationship, **other):
        return {"ingestion_ts": at(seen), "schedule_relationship": relationship} | other

    rows = trips(spark, report(0, 1), report(5, 0), report(-5, 1, route_id=" 1"),  # skipped first, served later
                 report(0, 0, stop_id="b"), report(5, 0, stop_id="b"), report(5, 1, stop_id="B "),  # one of two last rows skips it
                 report(5, 2, stop_id="C"), report(-5, 1, trip_id="u"), report(0, 1, trip_id=None), report(0, 1, route_id=" "))
    assert [tuple(r) for r in service_quality.skipped_stops_by_route(rows).collect()] == [
        (dt.date(2026, 8, 1), "01", 1, 1, 100.0), (dt.date(2026, 8, 2), "01", 3, 1, 33.3)]


def test_summaries_count_empty_text_but_not_null(spark):
    place = tempfile.mkdtemp(prefix="tp-summaries-")
    lookbacks.refresh_summaries(spark, trips(spark, {"route_id": "", "stop_id": None}), place)
    row = lookbacks.overview_by_lookback(lookbacks.read_summaries(spark, place), MIDNIGHT).first()
    assert (row["unique_trips"], row["active_routes"], row["stops_tracked"]) == (1, 1, 0)


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows_scanned(df) -> int:
    """Rows that the scan of a plan without shuffles hands on."""
    executed = df._jdf.queryExecution()
    executed.toRdd().count()
    leaves = executed.executedPlan().collectLeaves()
    return sum(leaves.apply(k).metrics().get("numOutputRows").get().value() for k in range(leaves.size()))


def test_worst_trips_go_to_the_smallest_id(spark):
    rows = [{"trip_id": t, "arrival_delay": d} for t, d in [("b", 10), ("b", 30), ("a", 20), ("c", None), (None, 99)]]
    found = trip_history.worst_trips(trips(spark, *rows, {"ingestion_ts": at(-1), "trip_id": "c"})).collect()
    assert [tuple(r) for r in found] == [(dt.date(2026, 8, 2), "a")]
