"""Current-state table of trip-stop predictions, kept up to date snapshot batch by snapshot batch.

Snapshot files are merged in landing order (modification time, then name),
``batch_files`` at a time. Each batch appends its newest report per (trip,
stop) to a plain Parquet table, found with a ``max(struct)`` aggregate that
combines before the shuffle. One such aggregate over all appended rows is the
state: the greatest report wins (newer ``ingestion_ts``, then
``snapshot_file``, then values), so an older report never overwrites a newer
one, and neither batch sizes, order nor a repeated batch change the result.

The files of a batch are listed after its rows are written. A run that stops
in between merges the batch again, which adds nothing new.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.operators.files import global_ordinal
from transitpulse.operators.trip_state import STATE_COLUMNS, prediction_rank
from transitpulse.session import ensure_checkpoint_dir, scratch_path

KEY = ("trip_id", "stop_id")
STATE_SCHEMA = ("trip_id string, stop_id string, rank struct<ingestion_ts:timestamp,snapshot_file:string,arrival_time:timestamp,"
                "arrival_delay:int,departure_time:timestamp,departure_delay:int,stop_sequence:int>, route_id string")


def landing_batches(listing: DataFrame, file_pattern: str, batch_files: int) -> DataFrame:
    """``snapshot_file, batch`` for listed files matching ``file_pattern``, in landing order.

    Files are numbered in (modification time, name) order per landing day
    plus the count of earlier days, so no single task holds the listing.
    """
    files = listing.filter(F.col("file_name").rlike(file_pattern))
    numbered = global_ordinal(files, "modified_at", "file_name")
    return numbered.select(F.col("file_name").alias("snapshot_file"),
                           F.floor((F.col("ordinal") - 1) / F.lit(batch_files)).cast("long").alias("batch"))


def _newest(reports: DataFrame) -> DataFrame:
    best = F.max(F.struct("rank", "route_id")).alias("m")
    return reports.groupBy(*KEY).agg(best).select(*KEY, "m.rank", "m.route_id")


def _appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows appended to ``path`` so far."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def merged_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """``snapshot_file`` of every file that the state holds."""
    return _appended(spark, os.path.join(table_dir, "merged_files"), "snapshot_file string")


def read_state(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current prediction of every trip at every stop."""
    state = _newest(_appended(spark, os.path.join(table_dir, "reports"), STATE_SCHEMA))
    return state.select(*KEY, "route_id", *[F.col(f"rank.{c}").alias(c) for c in STATE_COLUMNS if c != "route_id"],
                        F.col("rank.ingestion_ts").alias("last_report_ts"))


def merge_snapshots(spark: SparkSession, rows: DataFrame, listing: DataFrame, table_dir: str,
                    file_pattern: str, batch_files: int = 64, max_batches: int | None = None) -> DataFrame:
    """Merge every not yet merged file into the state table, batch by batch.

    ``rows`` are conformed trip rows with ``snapshot_file``. Rows are first
    tagged with their batch number (a join with the per-file batch table), so
    each batch reads only its own rows. Rows of files that the listing lacks
    come in a last batch. ``max_batches`` stops early, as a scheduler's time
    budget would; a later call resumes where it stopped. Returns the current
    state table.
    """
    ensure_checkpoint_dir(spark)
    done = merged_files(spark, table_dir).distinct()
    todo = landing_batches(listing, file_pattern, batch_files).join(done, "snapshot_file", "left_anti").checkpoint()
    # Batch numbers only (files / batch_files of them), never data rows.
    batches = [r["batch"] for r in todo.select("batch").distinct().orderBy("batch").collect()]
    unlisted = batches[-1] + 1 if batches else 0
    # Tag every pending row with its batch once; each merge step then reads one partition.
    staged = scratch_path(spark, "merge-input")
    pending = (rows.join(done, "snapshot_file", "left_anti").join(todo, "snapshot_file", "left")
               .withColumn("batch", F.coalesce("batch", F.lit(unlisted))))
    pending.write.partitionBy("batch").parquet(staged)
    tagged = spark.read.schema(pending.schema).parquet(staged)
    if not tagged.filter(F.col("batch") == unlisted).isEmpty():
        batches.append(unlisted)
    for batch in batches[:max_batches]:
        own = tagged.filter(F.col("batch") == batch)
        files = todo.filter(F.col("batch") == batch) if batch != unlisted else own
        keyed = own.dropna(subset=list(KEY)).select(*KEY, prediction_rank().alias("rank"), "route_id")
        _newest(keyed).write.mode("append").parquet(os.path.join(table_dir, "reports"))
        files.select("snapshot_file").distinct().write.mode("append").parquet(os.path.join(table_dir, "merged_files"))
    return read_state(spark, table_dir)
