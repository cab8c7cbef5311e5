"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import gc

from pyspark.sql import DataFrame, SparkSession

from transitpulse.session import scratch_path


def stored(df: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """``df`` written as a Parquet table below the checkpoint folder, and read back.

    Takes a fraction of the space of ``checkpoint()`` for rows with texts or
    lists, and survives lost executors as well.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path, compression=codec)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of finished jobs now.

    It deletes them once the JVM of the driver has collected the jobs' plans,
    which may take half an hour; a job of many passes would fill the disks.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
