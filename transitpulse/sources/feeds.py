"""Readers for the raw feed tables and the landing-folder listing.

A feed table holds rows of many snapshot files, with the file name in
``snapshot_file``. The trip feed exists in two formats: the current
collector's (``trip_feed``) and an older one with a drifted schema
(``trip_feed_legacy``). Each format is read with its own schema, conformed,
and the two are appended by name.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.operators.conform import conform, union_snapshots
from transitpulse.schemas import (ALERT_DEFAULTS, SERVICE_ALERTS, TRIP_DEFAULTS,
                                  TRIP_UPDATES)

TRIP_TABLES = ("trip_feed", "trip_feed_legacy")
ALERT_TABLES = ("alert_feed",)
LISTING_TABLE = "feed_files"


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` in ``base_dir`` (one Parquet file or folder per table)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``base_dir`` with the schema stored in its files."""
    return spark.read.parquet(table_path(base_dir, name))


def conformed_trips(spark: SparkSession, base_dir: str, keep: Iterable[str] = (),
                    load_ts: dt.datetime | None = None,
                    tables: Iterable[str] = TRIP_TABLES) -> DataFrame:
    """All trip rows of both collector formats, conformed to ``trip_updates``, for reporting.

    ``keep`` carries raw columns such as ``snapshot_file`` next to the ten
    table columns. Rejecting a NULL ``ingestion_ts`` is the load's job; here
    the time column stays a bare column so report time filters reach the
    Parquet scan.
    """
    frames = [conform(read_table(spark, base_dir, t), TRIP_UPDATES, TRIP_DEFAULTS, load_ts, keep, validate=False)
              for t in tables]
    return union_snapshots(frames)


def conformed_alerts(spark: SparkSession, base_dir: str, keep: Iterable[str] = (),
                     load_ts: dt.datetime | None = None) -> DataFrame:
    """All alert rows, conformed to ``service_alerts``, for reporting (see ``conformed_trips``)."""
    frames = [conform(read_table(spark, base_dir, t), SERVICE_ALERTS, ALERT_DEFAULTS, load_ts, keep, validate=False)
              for t in ALERT_TABLES]
    return union_snapshots(frames)


def feed_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The landing-folder listing: ``file_name, modified_at, size_bytes``."""
    return read_table(spark, base_dir, LISTING_TABLE)


def raw_trip_rows(spark: SparkSession, base_dir: str) -> list[tuple[str, DataFrame]]:
    """Each trip table as stored, with its name (used where raw columns matter)."""
    return [(t, read_table(spark, base_dir, t)) for t in TRIP_TABLES]


def with_file_column(df: DataFrame, name: str = "snapshot_file") -> DataFrame:
    """Add the source file name of each row from Spark's ``_metadata`` column."""
    return df.withColumn(name, F.col("_metadata.file_name"))
