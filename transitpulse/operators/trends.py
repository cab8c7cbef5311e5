"""Trend reports over the whole history: by day, hour, weekday, stop and percentile.

Heavy inputs are always reduced first by a grouped aggregation on small keys
(route, day, hour, stop, delay value); windows then run over those reduced
rows, whose number is bounded by routes x days and not by trip rows. A route
holding a third of all rows therefore never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.functions.measures import (DELAY, dashboard_avg_minutes, is_dashboard_on_time,
                                             percent_1dp)
from transitpulse.functions.timeparts import date_of, exact_seconds_between, hour_of, iso_weekday_of


def _punctuality_aggs(threshold_s: int = 60):
    on_time = F.count_if(is_dashboard_on_time(DELAY, threshold_s))
    return [F.count(F.lit(1)).alias("row_count"),
            on_time.alias("on_time"),
            percent_1dp(on_time, F.count(F.lit(1))).alias("on_time_pct"),
            dashboard_avg_minutes().alias("avg_delay_minutes")]


def daily_route_on_time(t: DataFrame, tz: str = "UTC") -> DataFrame:
    """Dashboard punctuality per (service date of ingestion, route); no minimum support."""
    return (t.filter(F.col("route_id").isNotNull())
            .groupBy(date_of("ingestion_ts", tz).alias("service_date"), "route_id")
            .agg(*_punctuality_aggs())
            .orderBy("service_date", "route_id"))


def rolling_route_on_time(t: DataFrame, days: int = 7, tz: str = "UTC") -> DataFrame:
    """Trailing ``days``-day on-time percentage per route for each day the route has rows.

    Rows are first counted per (route, day); the range window then runs over
    those day rows, one small partition per route.
    """
    daily = (t.filter(F.col("route_id").isNotNull())
             .groupBy("route_id", date_of("ingestion_ts", tz).alias("service_date"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(is_dashboard_on_time()).alias("k")))
    w = (Window.partitionBy("route_id").orderBy(F.unix_date("service_date"))
         .rangeBetween(-(days - 1), 0))
    rows, on_time = F.sum("n").over(w), F.sum("k").over(w)
    return (daily.select("route_id", "service_date",
                         rows.alias("window_rows"), on_time.alias("window_on_time"))
            .withColumn("rolling_on_time_pct", percent_1dp(F.col("window_on_time"), F.col("window_rows")))
            .orderBy("route_id", "service_date"))


def route_hour_delay_matrix(t: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rows and mean delay per (route, hour of arrival) for a heat map."""
    return (t.filter(F.col("route_id").isNotNull() & F.col("arrival_time").isNotNull())
            .groupBy("route_id", hour_of("arrival_time", tz).alias("hour"))
            .agg(F.count(F.lit(1)).alias("row_count"), dashboard_avg_minutes().alias("avg_delay_minutes"))
            .orderBy("route_id", "hour"))


def stop_on_time(t: DataFrame) -> DataFrame:
    """Dashboard punctuality per stop across all routes and all history."""
    return (t.filter(F.col("stop_id").isNotNull())
            .groupBy("stop_id").agg(*_punctuality_aggs())
            .orderBy("stop_id"))


def weekday_hour_profile(t: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rows and mean delay per (ISO weekday, hour) of arrival."""
    return (t.filter(F.col("arrival_time").isNotNull())
            .groupBy(iso_weekday_of("arrival_time", tz).alias("weekday"),
                     hour_of("arrival_time", tz).alias("hour"))
            .agg(F.count(F.lit(1)).alias("row_count"), dashboard_avg_minutes().alias("avg_delay_minutes"))
            .orderBy("weekday", "hour"))


def route_day_rank(t: DataFrame, tz: str = "UTC") -> DataFrame:
    """Each day's ranking of routes by rounded mean delay, most delayed first (ties share a rank)."""
    daily = daily_route_on_time(t, tz).select("service_date", "route_id", "avg_delay_minutes")
    w = Window.partitionBy("service_date").orderBy(F.desc("avg_delay_minutes"))
    return (daily.select("service_date", "route_id", "avg_delay_minutes",
                         F.rank().over(w).cast("int").alias("delay_rank"),
                         F.count(F.lit(1)).over(Window.partitionBy("service_date")).alias("routes_that_day"))
            .orderBy("service_date", "delay_rank", "route_id"))


def delay_percentiles_by_route(t: DataFrame, percents=(50, 90, 95)) -> DataFrame:
    """Exact nearest-rank percentiles of arrival delay per route.

    The delays are first counted per (route, delay value): seconds take a
    bounded set of values, so this reduction is small whatever the row count.
    A running count over a route's distinct values then finds, for each
    percent p, the smallest value whose cumulative count reaches
    ``ceil(p * n / 100)`` (at least 1).
    """
    values = (t.filter(F.col("route_id").isNotNull() & F.col(DELAY).isNotNull())
              .groupBy("route_id", F.col(DELAY).alias("d")).agg(F.count(F.lit(1)).alias("c")))
    w = Window.partitionBy("route_id").orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    cum = values.select("route_id", "d", F.sum("c").over(w).alias("cum"),
                        F.sum("c").over(Window.partitionBy("route_id")).alias("n"))
    aggs = []
    for p in percents:
        rank = F.greatest(F.ceil(F.lit(p) * F.col("n") / F.lit(100)), F.lit(1))
        aggs.append(F.min(F.when(F.col("cum") >= rank, F.col("d"))).cast("int").alias(f"p{p}_delay_s"))
    return (cum.groupBy("route_id").agg(F.max("n").alias("n"), *aggs).orderBy("route_id"))


def route_delay_anomaly_days(t: DataFrame, min_days: int = 7, z_min: float = 3.0,
                             tz: str = "UTC") -> DataFrame:
    """Days whose mean delay is at least ``z_min`` population deviations above the route's usual level."""
    daily = (t.filter(F.col("route_id").isNotNull() & F.col(DELAY).isNotNull())
             .groupBy("route_id", date_of("ingestion_ts", tz).alias("service_date"))
             .agg(F.avg(DELAY).alias("day_mean_s")))
    w = Window.partitionBy("route_id")
    scored = daily.select("route_id", "service_date", "day_mean_s",
                          F.avg("day_mean_s").over(w).alias("route_mean_s"),
                          F.stddev_pop("day_mean_s").over(w).alias("sigma"),
                          F.count(F.lit(1)).over(w).alias("days"))
    z = (F.col("day_mean_s") - F.col("route_mean_s")) / F.col("sigma")
    return (scored.filter((F.col("days") >= min_days) & (F.col("sigma") > 0))
            .withColumn("z", z)
            .filter(F.col("z") >= F.lit(z_min))
            .select("route_id", "service_date", "day_mean_s", "route_mean_s", "z")
            .orderBy("route_id", "service_date"))


def dwell_time_by_stop(t: DataFrame) -> DataFrame:
    """Seconds between arrival and departure per stop; negative dwell is kept."""
    dwell = exact_seconds_between("departure_time", "arrival_time")
    rows = t.filter(F.col("stop_id").isNotNull() & F.col("arrival_time").isNotNull()
                    & F.col("departure_time").isNotNull())
    return (rows.groupBy("stop_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.avg(dwell).alias("mean_dwell_s"),
                 F.floor(F.min(dwell)).cast("long").alias("min_dwell_s"),
                 F.floor(F.max(dwell)).cast("long").alias("max_dwell_s"))
            .orderBy("stop_id"))


def stop_dwell_outliers(latest: DataFrame, min_visits: int = 20, z_min: float = 3.0) -> DataFrame:
    """Stop visits whose dwell is far above the stop's usual dwell (door or boarding problems).

    A visit is a trip's latest prediction at a stop with both times. Each
    stop's mean and population deviation of dwell come from a grouped
    aggregation; visits at stops with at least ``min_visits`` visits and a
    positive deviation are kept when ``(dwell - mean) / deviation >= z_min``.
    """
    visits = (latest.filter(F.col("stop_id").isNotNull() & F.col("arrival_time").isNotNull()
                            & F.col("departure_time").isNotNull())
              .select("stop_id", "trip_id", "route_id", "arrival_time",
                      exact_seconds_between("departure_time", "arrival_time").alias("dwell_s")))
    stats = (visits.groupBy("stop_id")
             .agg(F.count(F.lit(1)).alias("visits"), F.avg("dwell_s").alias("stop_mean_s"),
                  F.stddev_pop("dwell_s").alias("stop_sigma_s"))
             .filter((F.col("visits") >= min_visits) & (F.col("stop_sigma_s") > 0)))
    z = (F.col("dwell_s") - F.col("stop_mean_s")) / F.col("stop_sigma_s")
    return (visits.join(stats, "stop_id")
            .withColumn("z", z)
            .filter(F.col("z") >= F.lit(z_min))
            .select("stop_id", "trip_id", "route_id", "arrival_time", "dwell_s", "stop_mean_s", "z")
            .orderBy("stop_id", "trip_id"))
