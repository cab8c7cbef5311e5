"""The composite page outputs carry exactly the rows of their component reports."""

from __future__ import annotations

import json

from comparison import duck_rows
from transitpulse.plans import jobs


def _sections(df):
    out = {}
    for row in df.orderBy("section", "position").collect():
        out.setdefault(row.section, []).append(json.loads(row.payload))
    return out


def test_dashboard_page_sections_equal_their_reports(spark, sf_small):
    page = _sections(jobs.dashboard_page_job(spark, sf_small))
    for name, job in (("route_on_time", jobs.route_on_time_job), ("hourly_profile", jobs.hourly_profile_job),
                      ("delay_distribution", jobs.delay_distribution_job), ("route_list", jobs.route_list_job),
                      ("route_stop_detail", jobs.route_stop_detail_job),
                      ("top_delayed_routes", jobs.top_delayed_routes_job)):
        report = [r.asDict() for r in job(spark, sf_small).collect()]
        assert page[name] == [{k: v for k, v in r.items()} for r in report], name
    assert page["system_overview"][0]["total_records"] == \
        jobs.system_overview_job(spark, sf_small).collect()[0].total_records


def test_explorer_report_profiles_the_newest_files(spark, sf_small):
    page = _sections(jobs.explorer_report_job(spark, sf_small))
    newest = {r["feed"]: r["file_name"] for r in page["latest_snapshot"]}
    want = duck_rows(sf_small, f"""
        SELECT count(*), count(DISTINCT trip_id), count(DISTINCT route_id) FROM (
          SELECT snapshot_file, trip_id, route_id FROM trip_feed
          UNION ALL SELECT snapshot_file, trip_id, route_id FROM trip_feed_legacy)
        WHERE snapshot_file = '{newest["trip_updates"]}'""")[0]
    profile = page["snapshot_profile"][0]
    assert (profile["total_updates"], profile["unique_trips"], profile["unique_routes"]) == want
    alerts = duck_rows(sf_small, f"SELECT count(*) FROM alert_feed WHERE snapshot_file = '{newest['service_alerts']}'")
    assert page["alert_count"][0]["total_alerts"] == alerts[0][0]
    listed = duck_rows(sf_small, """
        SELECT arg_max(file_name, (modified_at, file_name)) FROM feed_files
        WHERE regexp_full_match(file_name, 'metro_trip_updates_.*\\.parquet')""")
    assert newest["trip_updates"] == listed[0][0]
