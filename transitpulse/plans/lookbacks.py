"""The system overview for any number of days back, from one stored summary row per day.

Counts, sums and extremes of days add up, but distinct trips don't: a trip
seen on two days counts once. So each day stores a sketch of its distinct
values, and sketches merge. A lookback then reads a few dozen rows instead of
the trip history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitpulse.functions.measures import DELAY, dashboard_max_minutes, exact_round_ratio
from transitpulse.functions.timeparts import as_utc, date_of
from transitpulse.plans import rollup, tables

#: Sketches of 2^14 registers: about 0.8 % standard error and 16 KB each.
SKETCH_BITS = 14
#: Counted column and the name of its distinct count in the overview.
DISTINCT = {"trip_id": "unique_trips", "route_id": "active_routes", "stop_id": "stops_tracked"}

SUMMARY_SCHEMA = T.StructType([
    T.StructField("summary_date", T.DateType()),
    T.StructField("records", T.LongType()),
    T.StructField("delay_sum_s", T.LongType()),
    T.StructField("delays", T.LongType()),
    T.StructField("max_delay_s", T.IntegerType()),
    T.StructField("earliest_data", T.TimestampType()),
    T.StructField("latest_data", T.TimestampType()),
    *[T.StructField(f"{column}_sketch", T.BinaryType()) for column in DISTINCT],
])


def _sketch(column: str) -> Column:
    """Aggregate: sketch of the distinct values that aren't NULL; hashed first, as a sketch skips empty text."""
    return F.hll_sketch_agg(F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS).alias(f"{column}_sketch")


def daily_summaries(t: DataFrame) -> DataFrame:
    """One row per UTC date of ``ingestion_ts``."""
    return t.groupBy(date_of("ingestion_ts").alias("summary_date")).agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col(DELAY).cast("long")).alias("delay_sum_s"), F.count(DELAY).alias("delays"),
        F.max(DELAY).alias("max_delay_s"), F.min("ingestion_ts").alias("earliest_data"), F.max("ingestion_ts").alias("latest_data"),
        *map(_sketch, DISTINCT))


def refresh_summaries(spark: SparkSession, trips: DataFrame, summary_dir: str, dates: DataFrame | None = None) -> DataFrame:
    """Store the summaries of ``dates`` (column ``service_date``; all when None) anew; other dates keep theirs.

    ``trips`` is the whole trip table, of which only these dates are read.
    """
    return rollup.replace_dates(spark, trips, summary_dir, SUMMARY_SCHEMA, daily_summaries, dates)


def read_summaries(spark: SparkSession, summary_dir: str) -> DataFrame:
    return tables.read_current(spark, summary_dir, SUMMARY_SCHEMA)


def overview_by_lookback(summaries: DataFrame, as_of: dt.datetime | str, most_days: int = 30) -> DataFrame:
    """The columns of ``system_overview`` for every lookback from 1 to ``most_days`` days before ``as_of``.

    Distinct counts are estimates, all else is exact. Days without rows give
    zeros and NULL times. ``as_of`` must be a UTC midnight, since summaries
    hold whole days; later days are included, as in the dashboard.
    """
    as_of = as_utc(as_of)
    if as_of.time() != dt.time():
        raise ValueError(f"{as_of} is not a UTC midnight")
    nearest = F.greatest(F.lit(1), F.date_diff(F.lit(as_of.date()), "summary_date"))
    by_lookback = (summaries.filter(nearest <= most_days)
                   .withColumn("days_back", F.explode(F.sequence(nearest, F.lit(most_days)))).groupBy("days_back"))
    found = by_lookback.agg(
        F.sum("records").alias("total_records"),
        *[F.hll_sketch_estimate(F.hll_union_agg(f"{column}_sketch")).alias(name) for column, name in DISTINCT.items()],
        exact_round_ratio(F.sum("delay_sum_s"), 60 * F.sum("delays"), 2).alias("avg_delay_minutes"),
        dashboard_max_minutes("max_delay_s").alias("max_delay_minutes"),
        F.min("earliest_data").alias("earliest_data"), F.max("latest_data").alias("latest_data"))
    every = summaries.sparkSession.range(1, most_days + 1).select(F.col("id").cast("int").alias("days_back"))
    return (every.join(found, "days_back", "left")
            .fillna(0, ["total_records", *DISTINCT.values(), "avg_delay_minutes", "max_delay_minutes"]).orderBy("days_back"))
