"""Runnable report jobs: each reads the feed tables in ``base_dir`` and returns a DataFrame.

These are the entry points a scheduler calls. Each takes a session and the
folder holding the raw tables (``trip_feed``, ``trip_feed_legacy``,
``alert_feed``, ``feed_files``), conforms the rows it needs and runs one
report with the standard parameters of the nightly run.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.models import delay_model, stop_clusters
from transitpulse.operators import (alerts, dashboard, files, network, sketches, snapshot, trends,
                                     trip_state)
from transitpulse.operators import conform as conform_ops
from transitpulse.operators.conform import union_snapshots
from transitpulse.plans import pages, rollup, state_merge, warehouse
from transitpulse.schemas import TRIP_DEFAULTS, TRIP_FILE_PATTERN, TRIP_UPDATES
from transitpulse.session import scratch_path, use_utc
from transitpulse.sources import scan
from transitpulse.sources.feeds import (TRIP_TABLES, conformed_alerts, conformed_trips, feed_files,
                                        read_table)

# Reference time of the nightly report run and its parameters.
REPORT_AS_OF = dt.datetime(2026, 10, 29, tzinfo=dt.timezone.utc)
LOOKBACK_DAYS = 7
DRILLDOWN_ROUTE = "01"
ALERTS_AS_OF = dt.datetime(2026, 9, 15, 12, tzinfo=dt.timezone.utc)


def _trips(spark: SparkSession, base_dir: str, keep=()) -> DataFrame:
    use_utc(spark)
    return conformed_trips(spark, base_dir, keep=keep)


def _window(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.recent_window(_trips(spark, base_dir), REPORT_AS_OF, LOOKBACK_DAYS)


def _alerts_raw(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "alert_feed")


def _alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return conformed_alerts(spark, base_dir)


# Monitoring page.

def recent_window_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return _window(spark, base_dir)


def route_recent_updates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.route_recent_updates(_trips(spark, base_dir), DRILLDOWN_ROUTE, REPORT_AS_OF, LOOKBACK_DAYS)


def system_overview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.system_overview(_window(spark, base_dir))


def overview_caption_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return dashboard.overview_caption(system_overview_job(spark, base_dir))


def route_on_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.route_on_time(_window(spark, base_dir))


def top_delayed_routes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.top_delayed_routes(_window(spark, base_dir))


def hourly_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.hourly_profile(_window(spark, base_dir))


def delay_distribution_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.delay_distribution(_window(spark, base_dir))


def route_list_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.route_list(_trips(spark, base_dir))


def route_stop_detail_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.route_stop_detail(_window(spark, base_dir), DRILLDOWN_ROUTE)


def top_delayed_stops_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.top_delayed_stops(_window(spark, base_dir), DRILLDOWN_ROUTE)


# Documented whole-table queries.

def record_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.record_count(_trips(spark, base_dir))


def avg_delay_by_route_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.avg_delay_by_route(_trips(spark, base_dir))


def hourly_ingest_volume_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.hourly_ingest_volume(_trips(spark, base_dir))


def load_validation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return dashboard.load_validation(_trips(spark, base_dir))


# Explorer reports over all conformed rows.

def snapshot_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot.snapshot_profile(_trips(spark, base_dir))


def active_trips_by_route_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot.active_trips_by_route(_trips(spark, base_dir))


def delay_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot.delay_stats(_trips(spark, base_dir))


def punctuality_breakdown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot.punctuality_breakdown(_trips(spark, base_dir))


def route_delay_ranking_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot.route_delay_ranking(_trips(spark, base_dir))


def data_completeness_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot.data_completeness(_trips(spark, base_dir))


def system_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return snapshot.system_summary(_trips(spark, base_dir), _alerts(spark, base_dir))


# Alerts.

def alert_count_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.alert_count(_alerts(spark, base_dir))


def alert_digest_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.alert_digest(_alerts_raw(spark, base_dir))


def alerts_by_route_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.alerts_by_route(_alerts(spark, base_dir))


def alerts_by_stop_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.alerts_by_stop(_alerts_raw(spark, base_dir))


def distinct_alerts_by_route_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.distinct_alerts_by_route(_alerts_raw(spark, base_dir))


def alert_cause_effect_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.alert_cause_effect(_alerts_raw(spark, base_dir))


def alert_duration_stats_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.alert_duration_stats(_alerts_raw(spark, base_dir))


def alert_lifecycle_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.alert_lifecycle(_alerts_raw(spark, base_dir))


def active_alerts_at_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.active_alerts_at(_alerts_raw(spark, base_dir), ALERTS_AS_OF)


def route_alert_delay_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.route_alert_delay(_trips(spark, base_dir), _alerts_raw(spark, base_dir))


def alert_delay_impact_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.alert_delay_impact(_trips(spark, base_dir), _alerts_raw(spark, base_dir))


def alert_change_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return alerts.alert_change_events(_alerts_raw(spark, base_dir))


# Trends over the whole history.

def daily_route_on_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.daily_route_on_time(_trips(spark, base_dir))


def rolling_route_on_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.rolling_route_on_time(_trips(spark, base_dir))


def route_hour_delay_matrix_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.route_hour_delay_matrix(_trips(spark, base_dir))


def stop_on_time_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.stop_on_time(_trips(spark, base_dir))


def weekday_hour_profile_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.weekday_hour_profile(_trips(spark, base_dir))


def route_day_rank_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.route_day_rank(_trips(spark, base_dir))


def delay_percentiles_by_route_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.delay_percentiles_by_route(_trips(spark, base_dir))


def route_delay_anomaly_days_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.route_delay_anomaly_days(_trips(spark, base_dir))


def dwell_time_by_stop_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trends.dwell_time_by_stop(_trips(spark, base_dir))


# Approximate and sampled reports.

def approx_system_overview_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_system_overview(_window(spark, base_dir))


def approx_distinct_trips_by_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_distinct_trips_by_day(_trips(spark, base_dir))


def approx_delay_quantiles_by_route_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.approx_delay_quantiles_by_route(_trips(spark, base_dir))


def heavy_hitter_delay_stops_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.heavy_hitter_delay_stops(_trips(spark, base_dir))


def stratified_delay_sample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sketches.stratified_delay_sample(_trips(spark, base_dir))


# Trip state.

def deduplicated_trip_updates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_state.deduplicated_trip_updates(_trips(spark, base_dir))


def latest_stop_predictions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_state.latest_stop_predictions(_trips(spark, base_dir, keep=("snapshot_file",)))


def trip_outcomes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return trip_state.trip_outcomes(_trips(spark, base_dir))


def headway_by_stop_job(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = trip_state.latest_stop_predictions(_trips(spark, base_dir, keep=("snapshot_file",)))
    return trip_state.headway_by_stop(latest)


def bunching_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = trip_state.latest_stop_predictions(_trips(spark, base_dir, keep=("snapshot_file",)))
    return trip_state.bunching_events(latest)


# Landing-folder audits.

def _file_rows(spark: SparkSession, base_dir: str):
    use_utc(spark)
    trips = union_snapshots([read_table(spark, base_dir, t).select("snapshot_file") for t in TRIP_TABLES])
    return trips, read_table(spark, base_dir, "alert_feed").select("snapshot_file")


def load_audit_job(spark: SparkSession, base_dir: str) -> DataFrame:
    trip_rows, alert_rows = _file_rows(spark, base_dir)
    return files.load_audit(feed_files(spark, base_dir), trip_rows, alert_rows)


def latest_snapshot_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return files.latest_snapshot(feed_files(spark, base_dir))


def duplicate_snapshot_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    prints = [files.file_fingerprints(read_table(spark, base_dir, t), files.TRIP_FEED) for t in TRIP_TABLES]
    prints.append(files.file_fingerprints(read_table(spark, base_dir, "alert_feed"), files.ALERT_FEED))
    return files.duplicate_snapshot_files(union_snapshots(prints))


def late_snapshot_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _trips(spark, base_dir, keep=("snapshot_file",)).select(
        F.lit(files.TRIP_FEED).alias("feed"), "snapshot_file", "ingestion_ts")
    alerts_ = read_table(spark, base_dir, "alert_feed").select(
        F.lit(files.ALERT_FEED).alias("feed"), "snapshot_file", "ingestion_ts")
    return files.late_snapshot_files(trips.unionByName(alerts_))


def snapshot_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return files.snapshot_gaps(feed_files(spark, base_dir))


# Stop network.

def stop_adjacency_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.stop_adjacency(trip_state.deduplicated_trip_updates(_trips(spark, base_dir)))


def stop_network_components_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return network.stop_network_components(spark, stop_adjacency_job(spark, base_dir))


def fastest_travel_times_job(spark: SparkSession, base_dir: str) -> DataFrame:
    trips = _trips(spark, base_dir)
    adjacency = network.stop_adjacency(trip_state.deduplicated_trip_updates(trips))
    return network.fastest_travel_times(spark, adjacency, network.busiest_stop(trips))


# Warehouse jobs. Each writes below a new folder of the shared checkpoint root.

def _raw_trip_frames(spark: SparkSession, base_dir: str):
    use_utc(spark)
    return [read_table(spark, base_dir, t) for t in TRIP_TABLES]


def _warehouse(spark: SparkSession) -> str:
    return scratch_path(spark, "warehouse")


def load_trip_updates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.load_trip_updates(spark, _raw_trip_frames(spark, base_dir), _warehouse(spark))


def load_service_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.load_service_alerts(spark, [_alerts_raw(spark, base_dir)], _warehouse(spark))


def full_warehouse_load_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full refresh of both tables; prints the files found per feed and the rows of each file."""
    return warehouse.full_warehouse_load(spark, _raw_trip_frames(spark, base_dir), [_alerts_raw(spark, base_dir)],
                                         feed_files(spark, base_dir), _warehouse(spark), report=print)


def partitioned_write_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return warehouse.partitioned_write(spark, _trips(spark, base_dir), _alerts(spark, base_dir), _warehouse(spark))


RETENTION_DAYS = 90


def retention_purge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    place = _warehouse(spark)
    warehouse.load_trip_updates(spark, _raw_trip_frames(spark, base_dir), place)
    return warehouse.retention_purge(spark, place, REPORT_AS_OF, RETENTION_DAYS)


def daily_kpi_rollup_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the rollup from the partitioned trip table, one refresh per collector format.

    The second refresh touches only the dates of the rows it brings, which is
    how late-arriving files are folded in.
    """
    place = _warehouse(spark)
    trips = warehouse.load_trip_updates(spark, _raw_trip_frames(spark, base_dir), place)
    table = warehouse.read_trip_table(spark, place)
    rollup_dir = os.path.join(place, "daily_kpis")
    first, second = [conformed_trips(spark, base_dir, tables=[t]) for t in TRIP_TABLES]
    rollup.refresh_daily_kpis(spark, table, rollup_dir, rollup.changed_dates(first))
    return rollup.refresh_daily_kpis(spark, table, rollup_dir, rollup.changed_dates(second))


MERGE_BATCH_FILES = 512
#: A longer backlog is merged in larger batches, so that their fixed cost doesn't grow with it.
MERGE_BATCHES = 32


def merge_batch_files(files: int) -> int:
    """Snapshot files in one merge when ``files`` are listed."""
    return max(MERGE_BATCH_FILES, -(-files // MERGE_BATCHES))


def trip_stop_state_merge_job(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _trips(spark, base_dir, keep=("snapshot_file",))
    state_dir = os.path.join(_warehouse(spark), "trip_stop_state")
    listing = feed_files(spark, base_dir)
    return state_merge.merge_snapshots(spark, rows, listing, state_dir, TRIP_FILE_PATTERN, merge_batch_files(listing.count()))


# Models.

MODEL_SPLIT_AT = dt.datetime(2026, 10, 15, tzinfo=dt.timezone.utc)


def delay_prediction_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    model_path = os.path.join(scratch_path(spark, "models"), "delay_gbt")
    return delay_model.evaluate_delay_model(_trips(spark, base_dir), MODEL_SPLIT_AT, model_path)


def stop_delay_clusters_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stop_clusters.stop_delay_clusters(_trips(spark, base_dir))


# Composite pages.

def dashboard_page_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.monitoring_page(_trips(spark, base_dir), REPORT_AS_OF, DRILLDOWN_ROUTE, LOOKBACK_DAYS)


def explorer_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages.explorer_report(_trips(spark, base_dir, keep=("snapshot_file",)), _alerts_raw(spark, base_dir),
                                 feed_files(spark, base_dir))


# Conformance steps, each applied to the older collector's table, whose
# schema differs most from the warehouse table.

# Load time stamped on rows of files that carry no header time at all.
_LOAD_TS = REPORT_AS_OF


def _legacy(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, base_dir, "trip_feed_legacy")


def resolve_ingestion_ts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform_ops.resolve_ingestion_ts(_legacy(spark, base_dir), _LOAD_TS)


def fill_default_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform_ops.fill_default_columns(_legacy(spark, base_dir), TRIP_DEFAULTS)


def fill_missing_columns_job(spark: SparkSession, base_dir: str) -> DataFrame:
    df = conform_ops.fill_default_columns(conform_ops.resolve_ingestion_ts(_legacy(spark, base_dir)), TRIP_DEFAULTS)
    return conform_ops.fill_missing_columns(df, TRIP_UPDATES)


def project_canonical_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform_ops.project_canonical(fill_missing_columns_job(spark, base_dir), TRIP_UPDATES)


def enforce_schema_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return conform_ops.enforce_schema(project_canonical_job(spark, base_dir), TRIP_UPDATES)


def union_snapshots_job(spark: SparkSession, base_dir: str) -> DataFrame:
    use_utc(spark)
    return conform_ops.union_snapshots(
        [conform_ops.conform(read_table(spark, base_dir, t), TRIP_UPDATES, TRIP_DEFAULTS, _LOAD_TS)
         for t in TRIP_TABLES])


def scan_feed_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scan the trip tables of ``base_dir`` as raw files, grouped by their own schemas."""
    use_utc(spark)
    return scan.scan_feed_files(spark, base_dir, "trip_feed*.parquet", TRIP_UPDATES, TRIP_DEFAULTS, _LOAD_TS)


def reset_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load both tables, reset them, and report the rows each holds afterwards (none)."""
    place = _warehouse(spark)
    warehouse.full_warehouse_load(spark, _raw_trip_frames(spark, base_dir), [_alerts_raw(spark, base_dir)],
                                  feed_files(spark, base_dir), place, report=None)
    warehouse.reset_tables(spark, place)
    return (warehouse.read_trip_table(spark, place).agg(F.count(F.lit(1)).alias("records"))
            .withColumn("table_name", F.lit("trip_updates"))
            .unionByName(warehouse.read_alert_table(spark, place).agg(F.count(F.lit(1)).alias("records"))
                         .withColumn("table_name", F.lit("service_alerts")))
            .select("table_name", "records"))


# Further domain reports.

def route_headway_regularity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = trip_state.latest_stop_predictions(_trips(spark, base_dir, keep=("snapshot_file",)))
    return trip_state.route_headway_regularity(latest)


def alert_coverage_gaps_job(spark: SparkSession, base_dir: str) -> DataFrame:
    anomalies = trends.route_delay_anomaly_days(_trips(spark, base_dir))
    return alerts.alert_coverage_gaps(anomalies, _alerts_raw(spark, base_dir))


def stop_dwell_outliers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = trip_state.latest_stop_predictions(_trips(spark, base_dir, keep=("snapshot_file",)))
    return trends.stop_dwell_outliers(latest)
