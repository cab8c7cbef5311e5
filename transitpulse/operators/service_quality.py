"""What riders notice: disruptions, predictions that don't hold, and stops that aren't served.

The first two take curated trip rows (``operators.curation``), so that
re-delivered files and spellings of a code don't change them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.functions.measures import DELAY, percent_1dp
from transitpulse.functions.timeparts import date_of, exact_seconds_between, seconds_between
from transitpulse.operators.curation import with_standard_codes

#: Mean delay of a route from which it counts as disrupted, and the longest gap inside one disruption.
MAJOR_DELAY_S, LONGEST_GAP_S = 300, 30 * 60
#: ``schedule_relationship`` of a stop that the trip doesn't serve.
SKIPPED = 1


def route_disruptions(curated: DataFrame, min_mean_delay_s: int = MAJOR_DELAY_S, max_gap_s: int = LONGEST_GAP_S) -> DataFrame:
    """Periods in which a route ran seriously late.

    A reading is the mean delay of a route's rows in one snapshot time. A
    disruption is a longest run of successive readings above
    ``min_mean_delay_s``, each at most ``max_gap_s`` after the one before. A
    run goes on across midnight, and one reading is enough. Returns
    ``route_id``, ``started_at``, ``ended_at``, ``readings`` and
    ``worst_mean_delay_s``.

    The window over a route holds one row for each snapshot, whatever the
    number of its trips.
    """
    readings = (curated.filter(F.col("route_id").isNotNull() & F.col(DELAY).isNotNull())
                .groupBy("route_id", "ingestion_ts").agg(F.avg(DELAY).alias("mean"))
                .withColumn("late", F.col("mean") > min_mean_delay_s))
    by_time = Window.partitionBy("route_id").orderBy("ingestion_ts")
    before = F.lag(F.struct("late", "ingestion_ts")).over(by_time)
    follows = F.col("before.late") & (exact_seconds_between("ingestion_ts", "before.ingestion_ts") <= max_gap_s)
    starts = F.col("late") & ~F.coalesce(follows, F.lit(False))
    runs = (readings.withColumn("before", before).withColumn("starts", starts.cast("long"))
            .withColumn("run", F.sum("starts").over(by_time)).filter("late"))
    return (runs.groupBy("route_id", "run")
            .agg(F.min("ingestion_ts").alias("started_at"), F.max("ingestion_ts").alias("ended_at"),
                 F.count(F.lit(1)).alias("readings"), F.max("mean").alias("worst_mean_delay_s"))
            .drop("run").orderBy("route_id", "started_at"))


def prediction_accuracy_by_lead_time(curated: DataFrame) -> DataFrame:
    """Error of arrival predictions by how many minutes ahead they were made.

    A trip's arrival at a stop counts as observed if its last report, the
    latest arrival in it, lies at or before the time of that report. All
    earlier reports made before that arrival are predictions. Errors are in
    seconds, positive where the feed promised too late an arrival. Returns
    ``lead_min`` (rounded down), ``predictions``, ``mean_error_s`` and
    ``mean_abs_error_s``.

    The observed arrivals are one row for each trip and stop, found by an
    aggregation that combines before the shuffle, and joined back. A trip with
    very many reports is split by Spark's handling of skewed joins.
    """
    keys = ["trip_id", "stop_id"]
    reports = curated.filter(F.col("arrival_time").isNotNull())
    last = reports.groupBy(*keys).agg(F.max(F.struct("ingestion_ts", "arrival_time")).alias("last"))
    observed = (last.filter(F.col("last.arrival_time") <= F.col("last.ingestion_ts"))
                .select(*keys, F.col("last.arrival_time").alias("arrived_at")))
    error = exact_seconds_between("arrival_time", "arrived_at")
    return (reports.select(*keys, "ingestion_ts", "arrival_time").join(observed, keys)
            .filter(F.col("ingestion_ts") < F.col("arrived_at"))
            .groupBy(F.floor(seconds_between("arrived_at", "ingestion_ts") / 60).alias("lead_min"))
            .agg(F.count(F.lit(1)).alias("predictions"), F.avg(error).alias("mean_error_s"),
                 F.avg(F.abs(error)).alias("mean_abs_error_s"))
            .orderBy("lead_min"))


def skipped_stops_by_route(t: DataFrame) -> DataFrame:
    """Planned and skipped stops per route and day, from conformed trip rows that tell whether a stop is served.

    A planned stop is one stop of one trip on a route. It is skipped if any
    row of its latest report says so; what earlier reports said doesn't count.
    Its day is the UTC date of that report. Rows without a route, trip or stop
    are left out. Returns ``service_date``, ``route_id``, ``planned_stops``,
    ``skipped_stops`` and ``skipped_pct``.
    """
    keys = ["route_id", "trip_id", "stop_id"]
    # The greatest pair is the latest report, and of its rows one that skips the stop, if there is any.
    latest = F.max(F.struct("ingestion_ts", F.coalesce(F.col("schedule_relationship") == SKIPPED, F.lit(False)).alias("skipped")))
    stops = with_standard_codes(t).dropna(subset=keys).groupBy(*keys).agg(latest.alias("latest"))
    skipped, planned = F.count_if("latest.skipped"), F.count(F.lit(1))
    return (stops.groupBy(date_of("latest.ingestion_ts").alias("service_date"), "route_id")
            .agg(planned.alias("planned_stops"), skipped.alias("skipped_stops"), percent_1dp(skipped, planned).alias("skipped_pct"))
            .orderBy("service_date", "route_id"))
