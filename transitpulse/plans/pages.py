"""Composite outputs: the monitoring page and the explorer run, each as one DataFrame.

Both return ``section, position, payload``: one row per row of every report
on the page, with the report row as JSON, so a front end fetches a whole
page with one query. Every report is small, so ordering each one in a
single window partition is cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.functions.measures import DELAY_BUCKETS
from transitpulse.operators import alerts, dashboard, snapshot
from transitpulse.operators.conform import union_snapshots
from transitpulse.operators.files import ALERT_FEED, TRIP_FEED, latest_snapshot
from transitpulse.session import scratch_path

#: What the monitoring page's reports read.
PAGE_COLUMNS = ("ingestion_ts", "trip_id", "route_id", "stop_id", "arrival_time", "arrival_delay")


def _section(name: str, df: DataFrame, order: list) -> DataFrame:
    """Rows of one report as (section, position, JSON payload), in the report's order."""
    pos = F.row_number().over(Window.orderBy(*order))
    return df.select(F.lit(name).alias("section"), pos.alias("position"),
                     F.to_json(F.struct(*df.columns)).alias("payload"))


def monitoring_page(t: DataFrame, as_of: dt.datetime | str, route_id: str, days_back: int = 7) -> DataFrame:
    """Overview, route punctuality, hourly profile, delay histogram, route list and one route's stops.

    The window's rows are stored once, with the columns the reports need, and
    every report but the route list reads that copy.
    """
    spark = t.sparkSession
    w = dashboard.recent_window(t, as_of, days_back).select(*PAGE_COLUMNS)
    copy = scratch_path(spark, "page-window")
    w.write.parquet(copy)
    w = spark.read.schema(w.schema).parquet(copy)
    sections = [
        _section("system_overview", dashboard.system_overview(w), [F.lit(1)]),
        _section("route_on_time", dashboard.route_on_time(w), [F.desc("on_time_pct"), "route_id"]),
        _section("top_delayed_routes", dashboard.top_delayed_routes(w), [F.desc("avg_delay_minutes"), "route_id"]),
        _section("hourly_profile", dashboard.hourly_profile(w), ["hour"]),
        _section("delay_distribution", dashboard.delay_distribution(w),
                 [F.array_position(F.array(*[F.lit(b) for b in DELAY_BUCKETS]), F.col("delay_category"))]),
        _section("route_list", dashboard.route_list(t), ["route_id"]),
        _section("route_stop_detail", dashboard.route_stop_detail(w, route_id), [F.desc("avg_delay"), "stop_id"]),
    ]
    return union_snapshots(sections)


def explorer_report(trips: DataFrame, alert_rows: DataFrame, listing: DataFrame) -> DataFrame:
    """The explorer run over the newest snapshot file of each feed (by modification time).

    ``trips`` are conformed trip rows and ``alert_rows`` raw alert rows, both
    with ``snapshot_file``. The newest file names are one row per feed; they
    are fetched and used as literal filters, which reach the Parquet scans
    (row groups of other files are skipped by their statistics).
    """
    newest = latest_snapshot(listing)
    names = {row["feed"]: row["file_name"] for row in newest.collect()}

    def rows_of(df: DataFrame, feed: str) -> DataFrame:
        name = names.get(feed)
        return df.filter(F.col("snapshot_file") == F.lit(name)) if name is not None else df.limit(0)

    t, a = rows_of(trips, TRIP_FEED), rows_of(alert_rows, ALERT_FEED)
    sections = [
        _section("latest_snapshot", newest, ["feed"]),
        _section("snapshot_profile", snapshot.snapshot_profile(t), [F.lit(1)]),
        _section("active_trips_by_route", snapshot.active_trips_by_route(t), [F.desc("active_trips"), "route_id"]),
        _section("delay_stats", snapshot.delay_stats(t), [F.lit(1)]),
        _section("punctuality_breakdown", snapshot.punctuality_breakdown(t), [F.lit(1)]),
        _section("route_delay_ranking", snapshot.route_delay_ranking(t), [F.desc("avg_delay_min"), "route_id"]),
        _section("alert_count", alerts.alert_count(a), [F.lit(1)]),
        _section("alert_digest", alerts.alert_digest(a), ["snapshot_file", "alert_no"]),
        _section("alerts_by_route", alerts.alerts_by_route(a), [F.desc("alert_count"), "route_id"]),
        _section("system_summary", snapshot.system_summary(t, a), [F.lit(1)]),
        _section("data_completeness", snapshot.data_completeness(t), [F.lit(1)]),
    ]
    return union_snapshots(sections)
