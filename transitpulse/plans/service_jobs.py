"""Runnable jobs over curated and stored trip rows: service quality, lookbacks and single trips.

Like the jobs in ``plans.jobs``, each takes a session and the folder with the
raw tables. Jobs that write do so below a new folder of the shared checkpoint
root.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from transitpulse.operators import service_quality
from transitpulse.operators.curation import curated_trip_updates
from transitpulse.plans import curated, lookbacks, rollup, trip_history, warehouse
from transitpulse.plans.jobs import REPORT_AS_OF
from transitpulse.schemas import TRIP_COLUMNS
from transitpulse.session import scratch_path, use_utc
from transitpulse.sources.feeds import TRIP_TABLES, conformed_trips, read_table


def _trips(spark: SparkSession, base_dir: str, tables=TRIP_TABLES) -> DataFrame:
    use_utc(spark)
    return conformed_trips(spark, base_dir, tables=tables)


def _stored_trips(spark: SparkSession, base_dir: str, place: str) -> DataFrame:
    """The trip table of a new warehouse below ``place``, partitioned by date."""
    use_utc(spark)
    warehouse.load_trip_updates(spark, [read_table(spark, base_dir, name) for name in TRIP_TABLES], place)
    return warehouse.read_trip_table(spark, place)


def curated_trip_updates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the processed trip table and the rows set aside; returns the first."""
    return curated.write_curated(spark, _trips(spark, base_dir), scratch_path(spark, "warehouse")).select(*TRIP_COLUMNS)


def route_disruptions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return service_quality.route_disruptions(curated_trip_updates(_trips(spark, base_dir)))


def prediction_accuracy_by_lead_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return service_quality.prediction_accuracy_by_lead_time(curated_trip_updates(_trips(spark, base_dir)))


def skipped_stops_by_route_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the current collector's rows tell whether a stop is served."""
    return service_quality.skipped_stops_by_route(_trips(spark, base_dir, ["trip_feed"]))


def overview_any_lookback_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summarise each day once, renew the days that the older collector's rows touch, and answer all lookbacks from that."""
    place = scratch_path(spark, "warehouse")
    trips, summaries = _stored_trips(spark, base_dir, place), os.path.join(place, "daily_summaries")
    for table in TRIP_TABLES:
        lookbacks.refresh_summaries(spark, trips, summaries, rollup.changed_dates(_trips(spark, base_dir, [table])))
    return lookbacks.overview_by_lookback(lookbacks.read_summaries(spark, summaries), REPORT_AS_OF)


def trip_history_table_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_history.write_trip_history(_trips(spark, base_dir), "trip_history", scratch_path(spark, "trip-history"))


def worst_trip_reports_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find the worst trips in the history table, and look their reports up there."""
    return trip_history.worst_trip_reports(trip_history_table_job(spark, base_dir))
