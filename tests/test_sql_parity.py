"""Every report job equals its reference SQL, run by DuckDB over the same raw tables.

The second set runs on a small copy of the tables with NULLs, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from comparison import assert_same, duck_rows
from transitpulse.plans import jobs, jobs_sql, service_jobs, service_sql

PAIRS = [
    (jobs.recent_window_job, jobs_sql.RECENT_WINDOW),
    (jobs.route_recent_updates_job, jobs_sql.ROUTE_RECENT_UPDATES),
    (jobs.system_overview_job, jobs_sql.SYSTEM_OVERVIEW),
    (jobs.overview_caption_job, jobs_sql.OVERVIEW_CAPTION),
    (jobs.route_on_time_job, jobs_sql.ROUTE_ON_TIME),
    (jobs.top_delayed_routes_job, jobs_sql.TOP_DELAYED_ROUTES),
    (jobs.hourly_profile_job, jobs_sql.HOURLY_PROFILE),
    (jobs.delay_distribution_job, jobs_sql.DELAY_DISTRIBUTION),
    (jobs.route_list_job, jobs_sql.ROUTE_LIST),
    (jobs.route_stop_detail_job, jobs_sql.ROUTE_STOP_DETAIL),
    (jobs.top_delayed_stops_job, jobs_sql.TOP_DELAYED_STOPS),
    (jobs.record_count_job, jobs_sql.RECORD_COUNT),
    (jobs.avg_delay_by_route_job, jobs_sql.AVG_DELAY_BY_ROUTE),
    (jobs.hourly_ingest_volume_job, jobs_sql.HOURLY_INGEST_VOLUME),
    (jobs.load_validation_job, jobs_sql.LOAD_VALIDATION),
    (jobs.snapshot_profile_job, jobs_sql.SNAPSHOT_PROFILE),
    (jobs.active_trips_by_route_job, jobs_sql.ACTIVE_TRIPS_BY_ROUTE),
    (jobs.delay_stats_job, jobs_sql.DELAY_STATS),
    (jobs.punctuality_breakdown_job, jobs_sql.PUNCTUALITY_BREAKDOWN),
    (jobs.route_delay_ranking_job, jobs_sql.ROUTE_DELAY_RANKING),
    (jobs.data_completeness_job, jobs_sql.DATA_COMPLETENESS),
    (jobs.system_summary_job, jobs_sql.SYSTEM_SUMMARY),
    (jobs.alert_count_job, jobs_sql.ALERT_COUNT),
    (jobs.alert_digest_job, jobs_sql.ALERT_DIGEST),
    (jobs.alerts_by_route_job, jobs_sql.ALERTS_BY_ROUTE),
    (jobs.alerts_by_stop_job, jobs_sql.ALERTS_BY_STOP),
    (jobs.distinct_alerts_by_route_job, jobs_sql.DISTINCT_ALERTS_BY_ROUTE),
    (jobs.alert_cause_effect_job, jobs_sql.ALERT_CAUSE_EFFECT),
    (jobs.alert_duration_stats_job, jobs_sql.ALERT_DURATION_STATS),
    (jobs.alert_lifecycle_job, jobs_sql.ALERT_LIFECYCLE),
    (jobs.active_alerts_at_job, jobs_sql.ACTIVE_ALERTS_AT),
    (jobs.route_alert_delay_job, jobs_sql.ROUTE_ALERT_DELAY),
    (jobs.alert_delay_impact_job, jobs_sql.ALERT_DELAY_IMPACT),
    (jobs.alert_change_events_job, jobs_sql.ALERT_CHANGE_EVENTS),
    (jobs.daily_route_on_time_job, jobs_sql.DAILY_ROUTE_ON_TIME),
    (jobs.rolling_route_on_time_job, jobs_sql.ROLLING_ROUTE_ON_TIME),
    (jobs.route_hour_delay_matrix_job, jobs_sql.ROUTE_HOUR_DELAY_MATRIX),
    (jobs.stop_on_time_job, jobs_sql.STOP_ON_TIME),
    (jobs.weekday_hour_profile_job, jobs_sql.WEEKDAY_HOUR_PROFILE),
    (jobs.route_day_rank_job, jobs_sql.ROUTE_DAY_RANK),
    (jobs.delay_percentiles_by_route_job, jobs_sql.DELAY_PERCENTILES_BY_ROUTE),
    (jobs.route_delay_anomaly_days_job, jobs_sql.ROUTE_DELAY_ANOMALY_DAYS),
    (jobs.dwell_time_by_stop_job, jobs_sql.DWELL_TIME_BY_STOP),
    (jobs.heavy_hitter_delay_stops_job, jobs_sql.HEAVY_HITTER_DELAY_STOPS),
    (jobs.deduplicated_trip_updates_job, jobs_sql.DEDUPLICATED_TRIP_UPDATES),
    (jobs.latest_stop_predictions_job, jobs_sql.LATEST_STOP_PREDICTIONS),
    (jobs.trip_outcomes_job, jobs_sql.TRIP_OUTCOMES),
    (jobs.headway_by_stop_job, jobs_sql.HEADWAY_BY_STOP),
    (jobs.bunching_events_job, jobs_sql.BUNCHING_EVENTS),
    (jobs.route_headway_regularity_job, jobs_sql.ROUTE_HEADWAY_REGULARITY),
    (jobs.alert_coverage_gaps_job, jobs_sql.ALERT_COVERAGE_GAPS),
    (jobs.stop_dwell_outliers_job, jobs_sql.STOP_DWELL_OUTLIERS),
    (jobs.load_audit_job, jobs_sql.LOAD_AUDIT),
    (jobs.latest_snapshot_job, jobs_sql.LATEST_SNAPSHOT),
    (jobs.duplicate_snapshot_files_job, jobs_sql.DUPLICATE_SNAPSHOT_FILES),
    (jobs.late_snapshot_files_job, jobs_sql.LATE_SNAPSHOT_FILES),
    (jobs.snapshot_gaps_job, jobs_sql.SNAPSHOT_GAPS),
    (jobs.stop_adjacency_job, jobs_sql.STOP_ADJACENCY),
    (jobs.load_trip_updates_job, jobs_sql.LOAD_TRIP_UPDATES),
    (jobs.load_service_alerts_job, jobs_sql.LOAD_SERVICE_ALERTS),
    (jobs.full_warehouse_load_job, jobs_sql.FULL_WAREHOUSE_LOAD),
    (jobs.partitioned_write_job, jobs_sql.PARTITIONED_WRITE),
    (jobs.retention_purge_job, jobs_sql.RETENTION_PURGE),
    (jobs.daily_kpi_rollup_job, jobs_sql.DAILY_KPI_ROLLUP),
    (jobs.trip_stop_state_merge_job, jobs_sql.TRIP_STOP_STATE_MERGE),
    (jobs.resolve_ingestion_ts_job, jobs_sql.RESOLVE_INGESTION_TS),
    (jobs.fill_default_columns_job, jobs_sql.FILL_DEFAULT_COLUMNS),
    (jobs.fill_missing_columns_job, jobs_sql.FILL_MISSING_COLUMNS),
    (jobs.project_canonical_job, jobs_sql.PROJECT_CANONICAL),
    (jobs.enforce_schema_job, jobs_sql.ENFORCE_SCHEMA),
    (jobs.union_snapshots_job, jobs_sql.LOAD_TRIP_UPDATES),
    (jobs.scan_feed_files_job, jobs_sql.LOAD_TRIP_UPDATES),
    (jobs.reset_tables_job, jobs_sql.RESET_TABLES),
    (service_jobs.curated_trip_updates_job, service_sql.CURATED_TRIP_UPDATES),
    (service_jobs.route_disruptions_job, service_sql.ROUTE_DISRUPTIONS),
    (service_jobs.prediction_accuracy_by_lead_time_job, service_sql.PREDICTION_ACCURACY_BY_LEAD_TIME),
    (service_jobs.skipped_stops_by_route_job, service_sql.SKIPPED_STOPS_BY_ROUTE),
    (service_jobs.trip_history_table_job, service_sql.TRIP_HISTORY_TABLE),
    (service_jobs.worst_trip_reports_job, service_sql.WORST_TRIP_REPORTS),
]

# Reports whose order is part of their meaning.
ORDERED = {jobs.route_on_time_job, jobs.top_delayed_routes_job, jobs.hourly_profile_job,
           jobs.delay_distribution_job, jobs.route_list_job, jobs.route_stop_detail_job,
           jobs.top_delayed_stops_job, jobs.avg_delay_by_route_job, jobs.hourly_ingest_volume_job,
           jobs.active_trips_by_route_job, jobs.punctuality_breakdown_job, jobs.route_delay_ranking_job, jobs.alerts_by_route_job,
           jobs.alerts_by_stop_job, jobs.distinct_alerts_by_route_job, jobs.heavy_hitter_delay_stops_job}


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_reference_sql(spark, sf_small, job, sql):
    assert_same(job(spark, sf_small), duck_rows(sf_small, sql), ordered=job in ORDERED)


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_job_matches_reference_sql_on_odd_rows(spark, job, sql):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same(job(spark, odd), duck_rows(odd, sql), ordered=job in ORDERED)
