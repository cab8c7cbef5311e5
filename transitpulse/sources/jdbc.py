"""Relational warehouse over JDBC: batched appends and parallel range scans.

Appends use Spark's JDBC writer in append mode, with the batch size of the
original loader (10,000 trip rows, 5,000 alert rows per batch) and a cap on
concurrent connections. Scans split the table into ranges of
``ingestion_ts`` read in parallel: Spark generates half-open ranges whose
first also takes NULLs and whose last is open-ended, so every stored row is
read exactly once however the bounds are chosen.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, DataFrameReader, SparkSession

TRIP_BATCH_ROWS = 10_000
ALERT_BATCH_ROWS = 5_000
MAX_CONNECTIONS = 8


def append_options(batch_rows: int, max_connections: int = MAX_CONNECTIONS,
                   properties: dict[str, str] | None = None) -> dict[str, str]:
    """Writer options for a batched append."""
    opts = {"batchsize": str(batch_rows), "numPartitions": str(max_connections),
            "isolationLevel": "READ_COMMITTED", "reWriteBatchedInserts": "true"}
    opts.update(properties or {})
    return opts


def jdbc_append(df: DataFrame, url: str, table: str, batch_rows: int,
                properties: dict[str, str] | None = None, max_connections: int = MAX_CONNECTIONS) -> None:
    """Append ``df`` to an existing table; columns are matched by name."""
    writer = df.write.format("jdbc").mode("append").option("url", url).option("dbtable", table)
    for key, value in append_options(batch_rows, max_connections, properties).items():
        writer = writer.option(key, value)
    writer.save()


def scan_options(lower: dt.datetime, upper: dt.datetime, partitions: int,
                 column: str = "ingestion_ts", properties: dict[str, str] | None = None) -> dict[str, str]:
    """Reader options for a parallel range scan on a timestamp column."""
    opts = {"partitionColumn": column, "lowerBound": lower.strftime("%Y-%m-%d %H:%M:%S"),
            "upperBound": upper.strftime("%Y-%m-%d %H:%M:%S"), "numPartitions": str(partitions)}
    opts.update(properties or {})
    return opts


def jdbc_scan(spark: SparkSession, url: str, table: str, partitions: int = MAX_CONNECTIONS,
              column: str = "ingestion_ts", properties: dict[str, str] | None = None) -> DataFrame:
    """Read the table in ``partitions`` parallel ranges of ``column``.

    The bounds come from one ``min``/``max`` query pushed to the database;
    they only shape the ranges, never filter rows.
    """
    def reader() -> DataFrameReader:  # a new one for each load, as options stay on a reader
        return spark.read.format("jdbc").options(url=url, **(properties or {}))

    bounds = reader().option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}").load().first()
    if bounds["lo"] is None:
        return reader().option("dbtable", table).load()
    upper = bounds["hi"] if bounds["hi"] > bounds["lo"] else bounds["lo"] + dt.timedelta(seconds=1)
    return reader().option("dbtable", table).options(**scan_options(bounds["lo"], upper, partitions, column)).load()
