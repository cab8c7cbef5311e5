"""Write the processed trip table, and the rows that it can't use to a table of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from transitpulse.operators.curation import set_aside_trip_updates, usable_trip_updates
from transitpulse.plans import tables, warehouse

CURATED_TABLE, SET_ASIDE_TABLE = "curated_trip_updates", "set_aside_trip_updates"


def write_curated(spark: SparkSession, trips: DataFrame, place: str) -> DataFrame:
    """Replace both tables below ``place`` by what conformed ``trips`` give; returns the processed one.

    Each is laid out like the trip table. Both are replaced only after both are
    written. The sum of ``occurrences`` in the first and the rows of the second
    make up the input, so no row is lost unseen.
    """
    written = {}
    for name, rows in ((CURATED_TABLE, usable_trip_updates(trips)), (SET_ASIDE_TABLE, set_aside_trip_updates(trips))):
        laid_out = warehouse.partitioned_layout(rows, warehouse.TRIPS.cluster_by)
        where = warehouse.table_dir(place, name)
        written[where] = tables.stage(laid_out, where, [warehouse.PARTITION_COLUMN], warehouse.MAX_RECORDS_PER_FILE)
    for where, version in written.items():
        tables.commit(spark, where, version)
    return read_curated(spark, place)


def read_curated(spark: SparkSession, place: str) -> DataFrame:
    """Distinct usable rows with standard codes and their ``occurrences``."""
    return _read(spark, place, CURATED_TABLE, T.StructField("occurrences", T.LongType()))


def read_set_aside(spark: SparkSession, place: str) -> DataFrame:
    """Unusable rows as they came, each with its ``reason``."""
    return _read(spark, place, SET_ASIDE_TABLE, T.StructField("reason", T.StringType()))


def _read(spark: SparkSession, place: str, name: str, added: T.StructField) -> DataFrame:
    return tables.read_current(spark, warehouse.table_dir(place, name), T.StructType([*warehouse.TRIP_TABLE_SCHEMA.fields, added]))
