"""Following single trips: a copy of the trip table arranged by trip, and lookups of a few trips in the dated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.functions.measures import DELAY
from transitpulse.functions.timeparts import date_of
from transitpulse.schemas import TRIP_COLUMNS

#: Buckets of the history table; a task reads one. Raise it so that a bucket stays near 1 GB.
BUCKETS = 64
#: Rows of a Parquet page: the least that a lookup reads of a bucket, as rows are sorted by trip.
PAGE_ROWS = 1000


def write_trip_history(trips: DataFrame, table: str, path: str, buckets: int = BUCKETS) -> DataFrame:
    """Write ``trips`` to ``path``, bucketed by ``trip_id``, and make it the catalog's ``table``; returns the table.

    Grouping or joining the table by trip, or by trip and stop, needs no
    shuffle, and lookups read a few pages. All rows stay, repeats and NULL
    trips included. ``path`` must be new; an older copy stays where it is, and
    readers see it until the new one is complete. Trips with very many rows are
    written by several tasks.
    """
    spark = trips.sparkSession
    arranged = trips.select(*TRIP_COLUMNS).hint("rebalance", buckets, "trip_id")
    staged = f"{table}_staged"
    spark.sql(f"DROP TABLE IF EXISTS {staged}")
    (arranged.write.bucketBy(buckets, "trip_id").sortBy("trip_id", "stop_id").option("path", path)
     .option("parquet.page.row.count.limit", PAGE_ROWS).format("parquet").saveAsTable(staged))
    spark.sql(f"DROP TABLE IF EXISTS {table}")  # the catalog's entry only; files at a given path are never dropped
    spark.sql(f"ALTER TABLE {staged} RENAME TO {table}")
    return spark.table(table)


def worst_trips(t: DataFrame) -> DataFrame:
    """``service_date, trip_id``: the trip with the highest mean delay over its rows of each UTC date of ingestion.

    Ties go to the smallest trip id. Dates without a delay are missing.
    """
    means = (t.filter(F.col("trip_id").isNotNull() & F.col(DELAY).isNotNull())
             .groupBy(date_of("ingestion_ts").alias("service_date"), "trip_id").agg(F.avg(DELAY).alias("mean")))
    worst = F.min(F.struct((-F.col("mean")).alias("rank"), "trip_id"))
    return means.groupBy("service_date").agg(worst.alias("worst")).select("service_date", "worst.trip_id")


def trip_reports(table: DataFrame, trips: list[str]) -> DataFrame:
    """All rows of a few trips, of whatever date.

    The condition reaches the Parquet scan. In the history table it leaves a
    few pages of some buckets. In the dated trip table, whose rows aren't in
    the order of trips, each file's bloom filter or dictionary of trips rules
    out the files without them. Spark tests each id where they are at most as
    many as ``spark.sql.parquet.pushdown.inFilterThreshold``, so it is raised.
    """
    conf, key = table.sparkSession.conf, "spark.sql.parquet.pushdown.inFilterThreshold"
    conf.set(key, str(max(len(trips), int(conf.get(key)))))
    return table.filter(F.col("trip_id").isin(trips)).select(*TRIP_COLUMNS)


def worst_trip_reports(table: DataFrame) -> DataFrame:
    """Everything ever reported about each date's worst trip; a trip that is the worst on several dates comes once.

    ``table`` is best the history table, as the trips lie on all dates. Only
    the ids, one for each date, go through the driver.
    """
    return trip_reports(table, sorted({row["trip_id"] for row in worst_trips(table).collect()}))
