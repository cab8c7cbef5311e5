"""Monitoring-page reports over the ``trip_updates`` table.

Each report is a function from a trips DataFrame (``t``) to a small result
DataFrame. The page's reports first apply ``recent_window``; the documented
whole-table queries do not. Column names are kept from the monitoring page,
including the ones that count rows rather than what their name says
(``total_trips``, ``trip_count``, ``visits``, ``trips``).

All grouping is by low-cardinality keys (route, stop, hour, bucket), so Spark
runs a partial aggregation before the shuffle and a hot route costs no more
than a cold one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.measures import (DELAY, bucket_label, dashboard_avg_minutes,
                                             dashboard_max_minutes, delay_bucket_ordinal,
                                             is_dashboard_on_time, is_delayed, percent_1dp,
                                             avg_minutes)
from transitpulse.functions.timeparts import as_utc, date_of, hour_of, instant

DEFAULT_DAYS_BACK = 7


def _cutoff(as_of: dt.datetime | str, days: int) -> dt.datetime:
    return as_utc(as_of) - dt.timedelta(days=days)


def _time_bound(t: DataFrame, cutoff: dt.datetime, strict: bool) -> DataFrame:
    ts = F.col("ingestion_ts")
    cond = ts > instant(cutoff) if strict else ts >= instant(cutoff)
    if "ingestion_date" in t.columns:
        # A partitioned table: the same bound on the partition column prunes whole days.
        cond = cond & (F.col("ingestion_date") >= F.lit(cutoff.date()))
    return t.filter(cond)


def recent_window(t: DataFrame, as_of: dt.datetime | str, days_back: int = DEFAULT_DAYS_BACK) -> DataFrame:
    """Rows with ``ingestion_ts >= as_of - days_back``; inclusive, and rows after ``as_of`` stay."""
    return _time_bound(t, _cutoff(as_of, days_back), strict=False)


def route_recent_updates(t: DataFrame, route_id: str, as_of: dt.datetime | str,
                         days: int = DEFAULT_DAYS_BACK) -> DataFrame:
    """All rows of one route (exact text) ingested strictly after ``as_of - days``."""
    return _time_bound(t, _cutoff(as_of, days), strict=True).filter(F.col("route_id") == F.lit(route_id))


def system_overview(w: DataFrame) -> DataFrame:
    """One row: volume, exact distinct trips/routes/stops, mean and worst delay, time span.

    Always one row; on empty input the counts and delays are 0 and the times NULL.
    """
    return w.agg(
        F.count(F.lit(1)).alias("total_records"),
        F.count_distinct("trip_id").alias("unique_trips"),
        F.count_distinct("route_id").alias("active_routes"),
        F.count_distinct("stop_id").alias("stops_tracked"),
        dashboard_avg_minutes().alias("avg_delay_minutes"),
        dashboard_max_minutes().alias("max_delay_minutes"),
        F.min("ingestion_ts").alias("earliest_data"),
        F.max("ingestion_ts").alias("latest_data"),
    )


#: Shown when the window holds no rows.
NO_DATA = "No data found in the selected date range. Try increasing the number of days."


def overview_caption(overview: DataFrame) -> DataFrame:
    """The line under the key figures of ``system_overview``: period in UTC, routes and stops."""
    minute = lambda name: F.date_format(name, "yyyy-MM-dd HH:mm")
    line = F.concat(F.lit("Data from "), minute("earliest_data"), F.lit(" to "), minute("latest_data"), F.lit(" | "),
                    F.col("active_routes"), F.lit(" routes | "), F.col("stops_tracked"), F.lit(" stops"))
    return overview.select(F.coalesce(line, F.lit(NO_DATA)).alias("caption"))


def _route_on_time_rows(w: DataFrame, threshold_s: int, min_rows: int) -> DataFrame:
    on_time = F.count_if(is_dashboard_on_time(DELAY, threshold_s))
    return (w.filter(F.col("route_id").isNotNull())
            .groupBy("route_id")
            .agg(F.count(F.lit(1)).alias("total_trips"),
                 on_time.alias("on_time"),
                 percent_1dp(on_time, F.count(F.lit(1))).alias("on_time_pct"),
                 dashboard_avg_minutes().alias("avg_delay_minutes"))
            .filter(F.col("total_trips") >= F.lit(min_rows)))


def route_on_time(w: DataFrame, threshold_s: int = 60, min_rows: int = 10) -> DataFrame:
    """Per route with at least ``min_rows`` rows: share of rows with delay NULL or <= threshold.

    ``total_trips`` counts rows. Best routes first, ties by route id.
    """
    return (_route_on_time_rows(w, threshold_s, min_rows)
            .orderBy(F.desc("on_time_pct"), F.asc("route_id")))


def top_delayed_routes(w: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of ``route_on_time`` with the highest rounded mean delay."""
    return (_route_on_time_rows(w, 60, 10)
            .orderBy(F.desc("avg_delay_minutes"), F.asc("route_id"))
            .limit(k))


def hourly_profile(w: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rows and mean delay per hour of ``arrival_time`` in ``tz``; empty hours are absent."""
    return (w.filter(F.col("arrival_time").isNotNull())
            .groupBy(hour_of("arrival_time", tz).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trip_count"),
                 dashboard_avg_minutes().alias("avg_delay"))
            .orderBy("hour"))


def delay_distribution(w: DataFrame) -> DataFrame:
    """Six-bucket histogram of arrival delay in bucket order, empty buckets left out."""
    return (w.groupBy(delay_bucket_ordinal().alias("bucket"))
            .agg(F.count(F.lit(1)).alias("count"))
            .filter(F.col("count") > 0)
            .orderBy("bucket")
            .select(bucket_label("bucket").alias("delay_category"), "count"))


def route_list(t: DataFrame) -> DataFrame:
    """Distinct non-NULL route codes over all history, in binary order."""
    return (t.select("route_id").filter(F.col("route_id").isNotNull())
            .distinct().orderBy("route_id"))


def _stop_detail_rows(w: DataFrame, route_id: str, min_rows: int) -> DataFrame:
    return (w.filter((F.col("route_id") == F.lit(route_id)) & F.col("stop_id").isNotNull())
            .groupBy("stop_id")
            .agg(F.count(F.lit(1)).alias("visits"),
                 dashboard_avg_minutes().alias("avg_delay"),
                 dashboard_max_minutes().alias("max_delay"),
                 F.count_if(is_delayed()).alias("delayed_arrivals"))
            .filter(F.col("visits") >= F.lit(min_rows)))


def route_stop_detail(w: DataFrame, route_id: str, min_rows: int = 5, limit: int = 15) -> DataFrame:
    """One route's worst ``limit`` stops (with at least ``min_rows`` rows) by rounded mean delay.

    ``visits`` counts rows; ``delayed_arrivals`` counts delays over 60 s.
    """
    return (_stop_detail_rows(w, route_id, min_rows)
            .orderBy(F.desc("avg_delay"), F.asc("stop_id"))
            .limit(limit))


def top_delayed_stops(w: DataFrame, route_id: str, k: int = 10) -> DataFrame:
    """The first ``k`` rows of ``route_stop_detail``."""
    return route_stop_detail(w, route_id).limit(k)


def record_count(t: DataFrame) -> DataFrame:
    """Total rows."""
    return t.agg(F.count(F.lit(1)).alias("records"))


def avg_delay_by_route(t: DataFrame) -> DataFrame:
    """Mean delay in minutes (2 places) per route, keeping the NULL route and NULL means.

    NULL means sort first, then by route with the NULL route first.
    """
    return (t.groupBy("route_id")
            .agg(avg_minutes().alias("avg_delay_min"))
            .orderBy(F.desc_nulls_first("avg_delay_min"), F.asc_nulls_first("route_id")))


def hourly_ingest_volume(t: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rows per hour of day of ``ingestion_ts`` in ``tz``, all dates together."""
    return (t.groupBy(hour_of("ingestion_ts", tz).alias("hour"))
            .agg(F.count(F.lit(1)).alias("trips"))
            .orderBy("hour"))


def load_validation(t: DataFrame) -> DataFrame:
    """Row count and time span after a load."""
    return t.agg(F.count(F.lit(1)).alias("records"),
                 F.min("ingestion_ts").alias("earliest"),
                 F.max("ingestion_ts").alias("latest"))


def with_ingestion_date(t: DataFrame, tz: str = "UTC") -> DataFrame:
    """Add ``ingestion_date``, the calendar date of ``ingestion_ts`` in ``tz``."""
    return t.withColumn("ingestion_date", date_of("ingestion_ts", tz))
