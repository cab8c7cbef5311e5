"""Group stops by the shape of their delay over the day.

Each stop becomes a 24-value profile: its mean arrival delay per hour of
arrival, minus the stop's own overall mean (so stops group by shape, not by
level), with hours the stop never sees set to 0. KMeans in Spark ML then
clusters the profiles. Profiles are one row per stop, built by a grouped
aggregation and a pivot over the fixed 24 hours.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.measures import DELAY
from transitpulse.functions.timeparts import hour_of

HOURS = list(range(24))


def hourly_profiles(t: DataFrame, tz: str = "UTC") -> DataFrame:
    """``stop_id, row_count, mean_delay_s, peak_hour, h0..h23`` (centred hourly means, seconds)."""
    rows = t.filter(F.col("stop_id").isNotNull() & F.col(DELAY).isNotNull() & F.col("arrival_time").isNotNull())
    per_hour = rows.groupBy("stop_id", hour_of("arrival_time", tz).alias("hour")) \
        .agg(F.sum(F.col(DELAY).cast("long")).alias("s"), F.count(F.lit(1)).alias("n"))
    overall = per_hour.groupBy("stop_id").agg(F.sum("n").alias("row_count"),
                                              (F.sum("s") / F.sum("n")).alias("mean_delay_s"),
                                              F.max_by("hour", F.col("s") / F.col("n")).alias("peak_hour"))
    wide = per_hour.groupBy("stop_id").pivot("hour", HOURS).agg(F.first(F.col("s") / F.col("n")))
    out = wide.join(overall, "stop_id")
    centred = [F.coalesce(F.col(str(h)) - F.col("mean_delay_s"), F.lit(0.0)).alias(f"h{h}") for h in HOURS]
    return out.select("stop_id", "row_count", "mean_delay_s", "peak_hour", *centred)


def stop_delay_clusters(t: DataFrame, k: int = 6, seed: int = 42) -> DataFrame:
    """Cluster id per stop, with its row count, mean delay and the hour of its worst mean delay."""
    profiles = hourly_profiles(t)
    vectors = VectorAssembler(inputCols=[f"h{h}" for h in HOURS], outputCol="features").transform(profiles)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(vectors)
    return (model.transform(vectors)
            .select("stop_id", F.col("cluster").cast("int").alias("cluster"), "row_count",
                    "mean_delay_s", F.col("peak_hour").cast("int").alias("peak_hour"))
            .orderBy("cluster", "stop_id"))
