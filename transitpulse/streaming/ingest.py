"""Continuous ingestion of landed snapshot files into the warehouse tables.

A Structured Streaming file source feeds a Parquet file sink partitioned by
``ingestion_date``. The source's checkpoint records which files were read
and the sink's commit log which batches were written, so after a stop the
query resumes with the next file and never appends a file twice. A NULL
``ingestion_ts`` raises inside the batch, so that batch fails and nothing
of it is committed.

``dedupe=True`` adds ``dropDuplicates`` over the ten table columns: the
state store then remembers every row already written (NULL equal to NULL)
and drops repeats and re-delivered copies before they reach the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from transitpulse.functions.timeparts import date_of
from transitpulse.plans.warehouse import ALERT_TABLE_SCHEMA, PARTITION_COLUMN, TRIP_TABLE_SCHEMA
from transitpulse.schemas import ALERT_COLUMNS, TRIP_COLUMNS
from transitpulse.streaming.landing import landed_alerts, landed_trips

STATE_STORE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": STATE_STORE_PROVIDER,
    # A batch stores the rows that it adds, not its state files, and doesn't look each row up again to count them.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def _sink(rows: DataFrame, table_dir: str, checkpoint_dir: str, available_now: bool,
          query_name: str) -> StreamingQuery:
    # Rows of one date are gathered first, or each task would write a small file for every date that it meets.
    writer = (rows.withColumn(PARTITION_COLUMN, date_of("ingestion_ts")).hint("rebalance", PARTITION_COLUMN)
              .writeStream.format("parquet").outputMode("append")
              .partitionBy(PARTITION_COLUMN)
              .option("path", table_dir)
              .option("checkpointLocation", checkpoint_dir)
              .queryName(query_name))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_trip_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                      max_files_per_trigger: int | None = 1, available_now: bool = True,
                      dedupe: bool = False) -> StreamingQuery:
    """Start appending landed trip snapshots to ``trip_updates`` at ``table_dir``.

    With ``dedupe`` the session's state store is switched to RocksDB, which
    keeps the remembered rows on local disk instead of the executor heap.
    The number of state partitions is fixed by ``spark.sql.shuffle.partitions``
    when the checkpoint is first created, so set it for the expected state
    size before the first start.
    """
    rows = landed_trips(spark, landing_dir, max_files_per_trigger, keep=()).select(*TRIP_COLUMNS)
    if dedupe:
        for key, value in STATE_STORE_CONF.items():
            spark.conf.set(key, value)
        rows = rows.dropDuplicates(list(TRIP_COLUMNS))
    name = "trip_dedupe_ingest" if dedupe else "trip_ingest"
    return _sink(rows, table_dir, checkpoint_dir, available_now, name)


def start_alert_ingest(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                       max_files_per_trigger: int | None = 1, available_now: bool = True) -> StreamingQuery:
    """Start appending landed alert snapshots to ``service_alerts`` at ``table_dir``."""
    rows = landed_alerts(spark, landing_dir, max_files_per_trigger, keep=()).select(*ALERT_COLUMNS)
    return _sink(rows, table_dir, checkpoint_dir, available_now, "alert_ingest")


def read_ingested_trips(spark: SparkSession, table_dir: str) -> DataFrame:
    """The sink's committed rows (the sink log hides files of uncommitted batches)."""
    return spark.read.schema(TRIP_TABLE_SCHEMA).parquet(table_dir).select(*TRIP_COLUMNS)


def read_ingested_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(ALERT_TABLE_SCHEMA).parquet(table_dir).select(*ALERT_COLUMNS)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
