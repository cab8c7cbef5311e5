"""The two warehouse tables, their defaults and the raw-file naming rules."""

from __future__ import annotations

from pyspark.sql import types as T

TRIP_UPDATES = T.StructType([
    T.StructField("ingestion_ts", T.TimestampType(), False),
    T.StructField("trip_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("stop_sequence", T.IntegerType()),
    T.StructField("arrival_delay", T.IntegerType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("departure_delay", T.IntegerType()),
    T.StructField("departure_time", T.TimestampType()),
    T.StructField("schedule_relationship", T.IntegerType()),
])

SERVICE_ALERTS = T.StructType([
    T.StructField("ingestion_ts", T.TimestampType(), False),
    T.StructField("alert_id", T.StringType()),
    T.StructField("cause", T.IntegerType()),
    T.StructField("effect", T.IntegerType()),
    T.StructField("header_text", T.StringType()),
    T.StructField("description_text", T.StringType()),
    T.StructField("affected_routes", T.StringType()),
    T.StructField("affected_stops", T.StringType()),
    T.StructField("active_period_start", T.TimestampType()),
    T.StructField("active_period_end", T.TimestampType()),
])

TRIP_COLUMNS = tuple(TRIP_UPDATES.names)
ALERT_COLUMNS = tuple(SERVICE_ALERTS.names)

# Columns that get 0 when a trip file lacks them entirely; a NULL in a present column stays NULL.
TRIP_DEFAULTS = {"stop_sequence": 0, "schedule_relationship": 0}
ALERT_DEFAULTS: dict[str, int] = {}

# Delay columns that older collectors stored as doubles (fractional seconds, NaN for missing).
DELAY_COLUMNS = ("arrival_delay", "departure_delay")

# Older name of the feed header time column.
LEGACY_TIME_COLUMN = "timestamp"

# Snapshot file names: <prefix>_<feed>_YYYYMMDD_HHMMSS.parquet. The patterns are the
# globs below as whole-name regular expressions, so "x.parquet.tmp" does not match.
TRIP_FILE_PATTERN = r"^metro_trip_updates_.*\.parquet$"
ALERT_FILE_PATTERN = r"^metro_service_alerts_.*\.parquet$"
# The UTC time a collector wrote into a snapshot name.
NAME_TIME_PATTERN = r"(\d{8}_\d{6})\.parquet$"
NAME_TIME_FORMAT = "yyyyMMdd_HHmmss"
TRIP_FILE_GLOB = "metro_trip_updates_*.parquet"
ALERT_FILE_GLOB = "metro_service_alerts_*.parquet"

TRIP_TABLE = "trip_updates"
ALERT_TABLE = "service_alerts"

# Raw column layouts of the collectors, as a file stream must declare them up front.
TRIP_FEED_RAW = T.StructType([
    T.StructField("ingestion_ts", T.TimestampType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("stop_sequence", T.IntegerType()),
    T.StructField("arrival_delay", T.IntegerType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("departure_delay", T.IntegerType()),
    T.StructField("departure_time", T.TimestampType()),
    T.StructField("schedule_relationship", T.IntegerType()),
    T.StructField("vehicle_label", T.StringType()),
])
TRIP_FEED_LEGACY_RAW = T.StructType([
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("trip_id", T.StringType()),
    T.StructField("route_id", T.StringType()),
    T.StructField("stop_id", T.StringType()),
    T.StructField("arrival_delay", T.DoubleType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("departure_delay", T.DoubleType()),
])
ALERT_FEED_RAW = T.StructType([
    T.StructField("file_row", T.IntegerType()),
    T.StructField("ingestion_ts", T.TimestampType()),
    T.StructField("alert_id", T.StringType()),
    T.StructField("cause", T.IntegerType()),
    T.StructField("effect", T.IntegerType()),
    T.StructField("header_text", T.StringType()),
    T.StructField("description_text", T.StringType()),
    T.StructField("affected_routes", T.StringType()),
    T.StructField("affected_stops", T.StringType()),
    T.StructField("active_period_start", T.TimestampType()),
    T.StructField("active_period_end", T.TimestampType()),
])
# Landing folders hold one sub-folder per collector format: format=<name>/.
TRIP_FORMATS = {"current": TRIP_FEED_RAW, "legacy": TRIP_FEED_LEGACY_RAW}
ALERT_FORMATS = {"current": ALERT_FEED_RAW}
