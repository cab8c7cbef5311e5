"""Options the JDBC connectors hand to Spark (no database is started by these tests)."""

from __future__ import annotations

import datetime as dt

from transitpulse.sources import jdbc


def test_append_uses_loader_batch_sizes():
    trips = jdbc.append_options(jdbc.TRIP_BATCH_ROWS, properties={"user": "u"})
    alerts = jdbc.append_options(jdbc.ALERT_BATCH_ROWS)
    assert trips["batchsize"] == "10000" and alerts["batchsize"] == "5000"
    assert trips["numPartitions"] == str(jdbc.MAX_CONNECTIONS) and trips["user"] == "u"


def test_scan_splits_on_ingestion_time():
    lo, hi = dt.datetime(2026, 7, 1), dt.datetime(2026, 10, 29, 12, 30)
    opts = jdbc.scan_options(lo, hi, 16)
    assert opts == {"partitionColumn": "ingestion_ts", "lowerBound": "2026-07-01 00:00:00",
                    "upperBound": "2026-10-29 12:30:00", "numPartitions": "16"}
