"""Trip-level state: deduplication, latest prediction per stop, trip outcomes, headways.

The same (trip, stop) is reported in many consecutive snapshots. The latest
state is chosen with ``max(struct(...))``, an aggregate Spark merges map-side,
so the shuffle carries at most one row per key and map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.functions.measures import DELAY
from transitpulse.functions.timeparts import date_of, hour_of, seconds_between
from transitpulse.schemas import TRIP_COLUMNS

# Tie-break order after ingestion_ts and snapshot_file; NULL sorts lowest in a struct.
PREDICTION_TIEBREAK = ("arrival_time", "arrival_delay", "departure_time", "departure_delay", "stop_sequence")
STATE_COLUMNS = ("route_id", "stop_sequence", "arrival_delay", "arrival_time", "departure_delay", "departure_time")


def by_report(t: DataFrame) -> DataFrame:
    """The rows of each trip in each snapshot in one partition, equal rows included."""
    return t.repartition("trip_id", "ingestion_ts")


def deduplicated_trip_updates(t: DataFrame) -> DataFrame:
    """Each distinct combination of the ten table columns once; NULL equals NULL.

    Rows are gathered by trip and header time. Those of one trip in one
    snapshot then lie together in the shuffle files, which compress better,
    and later steps by trip and header time need no further shuffle.
    """
    return by_report(t.select(*TRIP_COLUMNS)).distinct()


def prediction_rank(prefix: str = "") -> Column:
    """The ordering struct that decides which report of a (trip, stop) is the latest."""
    names = ("ingestion_ts", "snapshot_file", *PREDICTION_TIEBREAK)
    return F.struct(*[F.col(f"{prefix}{n}").alias(n) for n in names])


def latest_stop_predictions(t: DataFrame) -> DataFrame:
    """Latest report per (trip, stop), with how often the pair was reported.

    Needs ``snapshot_file``. The winner has the greatest ``ingestion_ts``, then
    ``snapshot_file``, then the greatest (arrival time, arrival delay,
    departure time, departure delay, stop sequence) and finally the greatest
    ``route_id``, NULL lowest, so a full tie is still decided the same way on
    every run. A late file with older header times never wins.
    """
    latest = F.max(F.struct(prediction_rank().alias("rank"),
                            *[F.col(c) for c in STATE_COLUMNS])).alias("m")
    return (t.filter(F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull())
            .groupBy("trip_id", "stop_id")
            .agg(latest, F.count(F.lit(1)).alias("reports"))
            .select("trip_id", "stop_id", *[F.col(f"m.{c}").alias(c) for c in STATE_COLUMNS],
                    F.col("m.rank.ingestion_ts").alias("last_report_ts"), "reports"))


def trip_outcomes(t: DataFrame) -> DataFrame:
    """Per trip: first/last seen, snapshots, stops, worst delay and current delay.

    The current delay comes from the newest snapshot's rows with both a delay
    and an arrival time: the earliest arrival, ties to the smaller delay.
    """
    has_both = F.col(DELAY).isNotNull() & F.col("arrival_time").isNotNull()
    current = F.max(F.when(has_both, F.struct(F.col("ingestion_ts"),
                                               (-F.unix_micros("arrival_time")).alias("a"),
                                               (-F.col(DELAY).cast("long")).alias("d"))))
    return (t.filter(F.col("trip_id").isNotNull())
            .groupBy("trip_id")
            .agg(F.min("ingestion_ts").alias("first_seen"),
                 F.max("ingestion_ts").alias("last_seen"),
                 F.count_distinct("ingestion_ts").alias("snapshots"),
                 F.count_distinct("stop_id").alias("stops_reported"),
                 F.max(DELAY).alias("max_delay_s"),
                 (-current.getField("d")).cast("int").alias("current_delay_s")))


def _consecutive_arrivals(latest: DataFrame, tz: str = "UTC") -> DataFrame:
    """Consecutive arrivals per (route, stop, service day), ordered by arrival then trip.

    The window partition is one stop of one route on one day: its size is set
    by the timetable, not by how much history is stored.
    """
    rows = latest.filter(F.col("route_id").isNotNull() & F.col("arrival_time").isNotNull())
    w = (Window.partitionBy("route_id", "stop_id", date_of("arrival_time", tz))
         .orderBy("arrival_time", "trip_id"))
    return (rows.select("route_id", "stop_id", "trip_id", "arrival_time",
                        F.lag("trip_id").over(w).alias("first_trip"),
                        F.lag("arrival_time").over(w).alias("prev_arrival"))
            .filter(F.col("prev_arrival").isNotNull())
            .withColumn("headway_s", seconds_between("arrival_time", "prev_arrival")))


def headway_by_stop(latest: DataFrame, tz: str = "UTC") -> DataFrame:
    """Spacing between consecutive trips of a route at each stop, from latest predictions."""
    return (_consecutive_arrivals(latest, tz)
            .groupBy("route_id", "stop_id")
            .agg(F.count(F.lit(1)).alias("headways"),
                 F.avg("headway_s").alias("mean_headway_s"),
                 F.min("headway_s").alias("min_headway_s"),
                 F.max("headway_s").alias("max_headway_s"))
            .orderBy("route_id", "stop_id"))


def bunching_events(latest: DataFrame, max_gap_s: int = 60, tz: str = "UTC") -> DataFrame:
    """Consecutive arrivals of one route at a stop less than ``max_gap_s`` apart."""
    return (_consecutive_arrivals(latest, tz)
            .filter(F.col("headway_s") < max_gap_s)
            .select("route_id", "stop_id", "first_trip", F.col("trip_id").alias("second_trip"),
                    F.col("arrival_time").alias("second_arrival"), "headway_s"))


def route_headway_regularity(latest: DataFrame, tz: str = "UTC") -> DataFrame:
    """Headway regularity per route and hour of arrival: mean, spread and coefficient of variation.

    Uses the consecutive arrivals of ``headway_by_stop``, grouped by the hour
    of the later arrival. A coefficient of variation near 0 means evenly
    spaced service; NULL when the mean headway is 0.
    """
    pairs = _consecutive_arrivals(latest, tz)
    return (pairs.groupBy("route_id", hour_of("arrival_time", tz).alias("hour"))
            .agg(F.count(F.lit(1)).alias("headways"),
                 F.avg("headway_s").alias("mean_headway_s"),
                 F.stddev_pop("headway_s").alias("stddev_headway_s"))
            .withColumn("cv", F.try_divide(F.col("stddev_headway_s"),
                                           F.nullif(F.col("mean_headway_s"), F.lit(0.0))))
            .orderBy("route_id", "hour"))
