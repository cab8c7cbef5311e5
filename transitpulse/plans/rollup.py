"""Materialised daily KPIs: one row per date, recomputed only for dates that received rows.

The dashboard reads this small table instead of scanning the trip history.
A refresh recomputes the KPIs of the dates present in newly landed rows
(late files included, since their rows carry their own, older dates) from
the full trip table, then writes a new version in which those dates'
rows replace the old ones (upsert by date).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitpulse.functions.measures import (dashboard_avg_minutes, dashboard_max_minutes,
                                             is_dashboard_on_time, percent_1dp)
from transitpulse.functions.timeparts import date_of
from transitpulse.plans import tables

KPI_SCHEMA = T.StructType([
    T.StructField("service_date", T.DateType()),
    T.StructField("records", T.LongType()),
    T.StructField("unique_trips", T.LongType()),
    T.StructField("active_routes", T.LongType()),
    T.StructField("stops_tracked", T.LongType()),
    T.StructField("on_time_pct", T.DoubleType()),
    T.StructField("avg_delay_minutes", T.DoubleType()),
    T.StructField("max_delay_minutes", T.DoubleType()),
])


def daily_kpis(t: DataFrame, tz: str = "UTC") -> DataFrame:
    """System KPIs per ingestion date."""
    return (t.groupBy(date_of("ingestion_ts", tz).alias("service_date"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_distinct("trip_id").alias("unique_trips"),
                 F.count_distinct("route_id").alias("active_routes"),
                 F.count_distinct("stop_id").alias("stops_tracked"),
                 percent_1dp(F.count_if(is_dashboard_on_time()), F.count(F.lit(1))).alias("on_time_pct"),
                 dashboard_avg_minutes().alias("avg_delay_minutes"),
                 dashboard_max_minutes().alias("max_delay_minutes")))


def changed_dates(new_rows: DataFrame, tz: str = "UTC") -> DataFrame:
    """The distinct ingestion dates present in newly landed rows."""
    return new_rows.select(date_of("ingestion_ts", tz).alias("service_date")).distinct()


def replace_dates(spark: SparkSession, trips: DataFrame, table_dir: str, schema: T.StructType,
                  summarise: Callable[[DataFrame], DataFrame], dates: DataFrame | None = None) -> DataFrame:
    """Recompute the rows of ``dates`` (all dates when None) in a table whose first column is the date.

    ``summarise`` makes such rows from trip rows. ``dates`` has one row per
    date, a set bounded by the calendar, so it is fetched and applied as a
    literal filter: on a table partitioned by ``ingestion_date`` Spark then
    reads only those dates' folders. A date that no longer has rows leaves the
    table.
    """
    scope, kept = trips, tables.read_current(spark, table_dir, schema).limit(0)
    if dates is not None:
        days = [row["service_date"] for row in dates.select("service_date").distinct().collect()]
        day = F.col("ingestion_date") if "ingestion_date" in trips.columns else date_of("ingestion_ts")
        scope = trips.filter(day.isin(days))
        kept = tables.read_current(spark, table_dir, schema).filter(~F.col(schema.names[0]).isin(days))
    fresh = summarise(scope).select(*schema.names)
    tables.write_version(spark, kept.unionByName(fresh).coalesce(1), table_dir)
    return tables.read_current(spark, table_dir, schema)


def refresh_daily_kpis(spark: SparkSession, trips: DataFrame, rollup_dir: str,
                       dates: DataFrame | None = None) -> DataFrame:
    """Recompute the KPIs of ``dates`` (all dates when None) and upsert them into the rollup."""
    return replace_dates(spark, trips, rollup_dir, KPI_SCHEMA, daily_kpis, dates).orderBy("service_date")
