"""File-level audits of the landing folder: row counts, newest file, re-deliveries, late files, gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitpulse.functions.timeparts import date_of, name_time, seconds_between
from transitpulse.schemas import ALERT_FILE_PATTERN, TRIP_FILE_PATTERN

TRIP_FEED = "trip_updates"
ALERT_FEED = "service_alerts"


def classify_files(listing: DataFrame) -> DataFrame:
    """Tag each listed snapshot file with its feed; other names (temp files, other feeds) drop out."""
    name = F.col("file_name")
    feed = (F.when(name.rlike(TRIP_FILE_PATTERN), F.lit(TRIP_FEED))
            .when(name.rlike(ALERT_FILE_PATTERN), F.lit(ALERT_FEED)))
    return listing.withColumn("feed", feed).filter(F.col("feed").isNotNull())


def load_audit(listing: DataFrame, trip_rows: DataFrame, alert_rows: DataFrame) -> DataFrame:
    """Rows contributed by each listed snapshot file; files without rows show 0.

    ``trip_rows`` and ``alert_rows`` need only ``snapshot_file``. Counting is a
    map-side aggregate per file; the join is between two per-file tables.
    """
    counts = (trip_rows.select("snapshot_file", F.lit(TRIP_FEED).alias("feed"))
              .unionByName(alert_rows.select("snapshot_file", F.lit(ALERT_FEED).alias("feed")))
              .groupBy("feed", "snapshot_file").agg(F.count(F.lit(1)).alias("records")))
    files = classify_files(listing).select("feed", "file_name")
    return (files.join(counts, (files.feed == counts.feed) & (files.file_name == counts.snapshot_file), "left")
            .select(files.feed, files.file_name,
                    F.coalesce(counts.records, F.lit(0).cast("long")).alias("records")))


def latest_snapshot(listing: DataFrame) -> DataFrame:
    """Per feed, the file with the newest modification time (ties to the larger name)."""
    newest = F.max(F.struct("modified_at", "file_name")).alias("m")
    return (classify_files(listing).groupBy("feed").agg(newest)
            .select("feed", F.col("m.file_name").alias("file_name"), F.col("m.modified_at").alias("modified_at"))
            .orderBy("feed"))


def file_fingerprints(rows: DataFrame, feed: str) -> DataFrame:
    """Order-independent fingerprint of the multiset of rows in each snapshot file.

    Two 64-bit hashes of every row (all columns but ``snapshot_file``), summed
    per file as exact decimals, plus the row count. Equal multisets give
    equal fingerprints; a chance collision needs 128 bits to agree.
    """
    cols = [F.col(c) for c in rows.columns if c != "snapshot_file"]
    # A NULL leaves a column hash unchanged, so NULL positions are hashed as flags too.
    flags = [c.isNull() for c in cols]
    h1 = F.xxhash64(F.lit(17), *cols, *flags).cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit(91), *reversed(cols), *flags).cast("decimal(38,0)")
    return (rows.groupBy("snapshot_file")
            .agg(F.count(F.lit(1)).alias("records"), F.sum(h1).alias("h1"), F.sum(h2).alias("h2"))
            .withColumn("feed", F.lit(feed)))


def duplicate_snapshot_files(fingerprints: DataFrame) -> DataFrame:
    """Files whose rows equal those of a file with a smaller name; ``duplicate_of`` is the smallest.

    ``fingerprints`` is the union of ``file_fingerprints`` of each raw table.
    The smallest name is a window minimum over the few files with one
    fingerprint, so the tables are read once.
    """
    copies = Window.partitionBy("feed", "records", "h1", "h2")
    return (fingerprints.withColumn("duplicate_of", F.min("snapshot_file").over(copies))
            .filter(F.col("snapshot_file") != F.col("duplicate_of"))
            .select(F.col("snapshot_file").alias("file_name"), "duplicate_of", "records")
            .orderBy("file_name"))


def late_snapshot_files(header_times: DataFrame, min_lag_s: int = 3600) -> DataFrame:
    """Files whose earliest header time lies more than ``min_lag_s`` before the time in their name.

    ``header_times`` has ``feed, snapshot_file, ingestion_ts`` rows.
    """
    per_file = (header_times.groupBy("feed", "snapshot_file")
                .agg(F.min("ingestion_ts").alias("header_time"))
                .withColumn("name_time", name_time("snapshot_file")))
    return (per_file.withColumn("lag_s", seconds_between("name_time", "header_time"))
            .filter(F.col("lag_s") > min_lag_s)
            .select("feed", F.col("snapshot_file").alias("file_name"), "name_time", "header_time", "lag_s")
            .orderBy("file_name"))


def consecutive_pairs(df: DataFrame, time_col: str, tie_col: str, bucket_days: int = 1) -> DataFrame:
    """Each row with its predecessor in the global order (time, tie), without a global window.

    Rows are windowed per time bucket (a day); the first row of a bucket gets
    its predecessor from the last row of the nearest earlier non-empty bucket,
    found over the per-bucket maxima, one row per bucket.
    """
    bucket = F.floor(F.unix_date(date_of(time_col)) / F.lit(bucket_days))
    rows = df.withColumn("_bucket", bucket)
    w = Window.partitionBy("_bucket").orderBy(time_col, tie_col)
    inner = rows.select("*", F.lag(F.struct(time_col, tie_col)).over(w).alias("_prev"))
    last = rows.groupBy("_bucket").agg(F.max(F.struct(time_col, tie_col)).alias("_last"))
    # One row per bucket (days of history): small, and ordered globally here.
    carry = last.select("_bucket", F.lag("_last").over(Window.orderBy("_bucket")).alias("_carry"))
    return (inner.join(carry, "_bucket", "left")
            .withColumn("_prev", F.coalesce("_prev", "_carry"))
            .drop("_bucket", "_carry"))


def snapshot_gaps(listing: DataFrame, min_gap_s: int = 1800) -> DataFrame:
    """Pairs of consecutive trip snapshot names more than ``min_gap_s`` apart (collection outages)."""
    files = (classify_files(listing).filter(F.col("feed") == TRIP_FEED)
             .select("file_name", name_time("file_name").alias("name_time"))
             .filter(F.col("name_time").isNotNull()))
    pairs = consecutive_pairs(files, "name_time", "file_name").filter(F.col("_prev").isNotNull())
    return (pairs.select(F.col("_prev.file_name").alias("prev_file"), F.col("file_name").alias("next_file"),
                         seconds_between("name_time", F.col("_prev.name_time")).alias("gap_s"))
            .filter(F.col("gap_s") > min_gap_s)
            .orderBy("prev_file"))


def global_ordinal(df: DataFrame, time_col: str, tie_col: str, name: str = "ordinal") -> DataFrame:
    """Number rows 1, 2, ... in the global order (time, tie) without a single-partition window.

    Rows are numbered within their day; each day then adds the number of rows
    of all earlier days, a running sum over one row per day.
    """
    day = F.unix_date(date_of(time_col))
    rows = df.withColumn("_day", day)
    within = F.row_number().over(Window.partitionBy("_day").orderBy(time_col, tie_col))
    per_day = rows.groupBy("_day").agg(F.count(F.lit(1)).alias("_n"))
    # One row per day of history.
    offsets = per_day.select("_day", (F.sum("_n").over(Window.orderBy("_day")) - F.col("_n")).alias("_before"))
    return (rows.withColumn("_within", within).join(offsets, "_day")
            .withColumn(name, F.col("_before") + F.col("_within"))
            .drop("_day", "_within", "_before"))
