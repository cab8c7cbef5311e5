"""Explorer reports: profile of a set of trip snapshots.

These summarise any trips DataFrame, from one snapshot file to the whole
history. Their rules differ from the monitoring page on purpose: on time means
within a minute either way, and only rows that carry a delay are considered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.measures import (DELAY, PUNCTUALITY_CLASSES, is_explorer_on_time,
                                             pandas_round, punctuality_ordinal)


def snapshot_profile(t: DataFrame) -> DataFrame:
    """One row: updates, distinct trips and routes, and the earliest header time."""
    return t.agg(F.count(F.lit(1)).alias("total_updates"),
                 F.count_distinct("trip_id").alias("unique_trips"),
                 F.count_distinct("route_id").alias("unique_routes"),
                 F.min("ingestion_ts").alias("data_timestamp"))


def active_trips_by_route(t: DataFrame) -> DataFrame:
    """Distinct trips per non-NULL route, most first; a trip seen many times counts once."""
    return (t.filter(F.col("route_id").isNotNull())
            .groupBy("route_id")
            .agg(F.count_distinct("trip_id").alias("active_trips"))
            .orderBy(F.desc("active_trips"), F.asc("route_id")))


def delay_stats(t: DataFrame) -> DataFrame:
    """Count, mean, max and min delay in fractional minutes; no row without delays."""
    d = F.col(DELAY)
    return (t.agg(F.count(d).alias("updates_with_delay"),
                  (F.avg(d) / F.lit(60.0)).alias("avg_delay_min"),
                  (F.max(d) / F.lit(60.0)).alias("max_delay_min"),
                  (F.min(d) / F.lit(60.0)).alias("min_delay_min"))
            .filter(F.col("updates_with_delay") > 0))


def punctuality_breakdown(t: DataFrame) -> DataFrame:
    """Four explorer classes over rows with a delay, in class order, empty classes included.

    One aggregation pass computes all four counts; the result is unpivoted.
    No rows at all when no row carries a delay.
    """
    ordinal = punctuality_ordinal()
    counts = t.agg(F.count(F.col(DELAY)).alias("n"),
                   *[F.count_if(ordinal == F.lit(i)).alias(f"c{i}") for i in range(4)])
    stacked = counts.select(
        "n",
        F.explode(F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(name).alias("category"),
                                     F.col(f"c{i}").alias("updates"))
                            for i, name in enumerate(PUNCTUALITY_CLASSES)])).alias("c"))
    return (stacked.filter(F.col("n") > 0)
            .select("c.pos", "c.category", "c.updates",
                    (F.lit(100.0) * F.col("c.updates") / F.col("n")).alias("pct"))
            .orderBy("pos")
            .drop("pos"))


def route_delay_ranking(t: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` routes with the highest mean delay, with no minimum support.

    ``avg_delay_sec`` is rounded to 2 places as NumPy rounds; ``num_stops``
    counts rows with a delay.
    """
    return (t.filter(F.col("route_id").isNotNull() & F.col(DELAY).isNotNull())
            .groupBy("route_id")
            .agg(pandas_round(F.avg(DELAY), 2).alias("avg_delay_sec"),
                 F.count(DELAY).alias("num_stops"))
            .withColumn("avg_delay_min", F.col("avg_delay_sec") / F.lit(60.0))
            .orderBy(F.desc("avg_delay_min"), F.asc("route_id"))
            .limit(k))


def data_completeness(t: DataFrame) -> DataFrame:
    """Rows with a delay and rows with an arrival time."""
    return t.agg(F.count(DELAY).alias("with_delay"), F.count("arrival_time").alias("with_arrival_time"))


def system_summary(t: DataFrame, a: DataFrame) -> DataFrame:
    """One row across both feeds.

    ``stops_tracked`` counts trip rows, as the explorer does. ``on_time_pct``
    uses the explorer rule and is NULL without delay data. Both feeds are
    tagged and appended, so one aggregation pass produces the row.
    """
    trips = t.select("trip_id", "route_id", F.col(DELAY), F.lit(True).alias("_trip"))
    alerts = a.select(F.lit(None).cast("string").alias("trip_id"), F.lit(None).cast("string").alias("route_id"),
                      F.lit(None).cast("int").alias(DELAY), F.lit(False).alias("_trip"))
    return (trips.unionByName(alerts)
            .agg(F.count_distinct("trip_id").alias("active_trips"),
                 F.count_distinct("route_id").alias("routes_in_service"),
                 F.count_if(F.col("_trip")).alias("stops_tracked"),
                 F.count_if(~F.col("_trip")).alias("service_alerts"),
                 F.try_divide(F.lit(100.0) * F.count_if(is_explorer_on_time()),
                              F.nullif(F.count(DELAY), F.lit(0))).alias("on_time_pct")))
