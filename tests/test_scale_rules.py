"""Results that must not depend on file splits, file ages, or the number of distinct codes."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitpulse.functions.measures import exact_round_ratio
from transitpulse.models import delay_model
from transitpulse.operators import network, trip_state
from transitpulse.operators.conform import enforce_schema
from transitpulse.operators.files import duplicate_snapshot_files
from transitpulse.plans import jobs
from transitpulse.plans.rollup import refresh_daily_kpis
from transitpulse.schemas import TRIP_UPDATES
from transitpulse.sources import jdbc
from transitpulse.sources.feeds import conformed_trips


def test_delay_model_takes_any_number_of_stops(spark):
    day = F.expr("timestamp'2026-07-01 00:00:00' + make_interval(0, 0, 0, 0, 0, id % 1440)")
    trips = spark.range(6000).select(
        day.alias("ingestion_ts"), day.alias("arrival_time"), F.lit("01").alias("route_id"),
        F.concat(F.lit("S"), F.col("id") % 3000).alias("stop_id"), F.lit(1).alias("stop_sequence"),
        (F.col("id") % 3000 % 7 * 60).cast("int").alias("arrival_delay"))
    rows = delay_model.feature_rows(trips)
    model = delay_model.build_pipeline(num_trees=3, max_depth=3).fit(rows)
    assert model.transform(rows).filter("prediction is null").count() == 0


def test_delay_model_learns_from_each_combination_of_features_once(spark):
    day = F.expr("timestamp'2026-07-01 00:00:00' + make_interval(0, 0, 0, 0, id % 3)")
    trips = spark.range(6000).select(
        day.alias("ingestion_ts"), day.alias("arrival_time"), F.expr("if(id % 5 = 0, null, 'R' || id % 2)").alias("route_id"),
        F.expr("'S' || id % 4").alias("stop_id"), F.lit(1).alias("stop_sequence"), (F.col("id") % 7 * 60).cast("int").alias("arrival_delay"))
    rows = delay_model.feature_rows(trips)
    combinations = delay_model.feature_combinations(rows)
    assert combinations.count() == rows.select("route_id", "stop_key", "hour").distinct().count()
    assert combinations.agg(F.sum(delay_model.WEIGHT)).first()[0] == 6000
    pipeline = delay_model.build_pipeline(num_trees=3, max_depth=3)
    new = rows.limit(1).withColumn("stop_key", F.lit("not seen in training"))
    levels = [{(r.route_key, r.stop_key): (r.route_level, r.stop_level) for r in model.transform(rows.unionByName(new)).collect()}
              for model in (pipeline.fit(rows), delay_model.fit_combinations(combinations, pipeline))]
    assert levels[0].keys() == levels[1].keys()
    assert all(abs(a - b) < 1e-9 for k in levels[0] for a, b in zip(levels[0][k], levels[1][k]))


def test_nanosecond_times_are_exact(spark):
    start = 1_782_864_000_000_000  # microseconds since the epoch
    table = T.StructType([T.StructField("at", T.TimestampType())])
    raw = spark.range(50_000).select(((F.col("id") * 997 + start) * 1000 + F.col("id") % 1000).alias("at"), "id")
    times = enforce_schema(raw, table, keep=("id",))
    assert times.filter(F.unix_micros("at") != F.col("id") * 997 + start).count() == 0


def test_small_negative_means_have_no_negative_zero(spark):
    row = spark.range(1).select(exact_round_ratio(F.lit(-1), F.lit(6000), 2).cast("string").alias("r")).first()
    assert row["r"] == "0.0"


def test_copies_of_a_file_are_named_after_the_smallest(spark):
    rows = [("t", n, 2, h, h) for n, h in (("b", 1), ("a", 1), ("c", 1), ("d", 2))] + [("u", "e", 2, 1, 1)]
    prints = spark.createDataFrame(rows, "feed string, snapshot_file string, records long, h1 long, h2 long")
    assert [tuple(r) for r in duplicate_snapshot_files(prints).collect()] == [("b", "a", 2), ("c", "a", 2)]


def test_recomputed_day_without_rows_leaves_the_rollup(spark, sf_tiny, tmp_path):
    trips = conformed_trips(spark, sf_tiny)
    before = refresh_daily_kpis(spark, trips, str(tmp_path / "kpi")).select("service_date").collect()
    gone = before[0]["service_date"]
    dates = spark.createDataFrame([(gone,)], "service_date date")
    after = refresh_daily_kpis(spark, trips.filter(F.to_date("ingestion_ts") != F.lit(gone)), str(tmp_path / "kpi"), dates)
    assert [r["service_date"] for r in after.select("service_date").collect()] == [r["service_date"] for r in before[1:]]


def test_table_scan_uses_a_new_reader_for_each_load():
    class Reader:
        def __init__(self):
            self.set = {}

        def format(self, _):
            return self

        def options(self, **more):
            self.set |= more
            return self

        def option(self, key, value):
            return self.options(**{key: value})

        def load(self):
            assert not {"query", "dbtable"} <= self.set.keys()
            loads.append(self.set)
            return self

        def first(self):
            return {"lo": dt.datetime(2026, 7, 1), "hi": dt.datetime(2026, 7, 2)}

    class Session:
        read = property(lambda self: Reader())

    loads = []
    jdbc.jdbc_scan(Session(), "jdbc:none", "trips")
    assert "query" in loads[0] and loads[1]["partitionColumn"] == "ingestion_ts"
    assert jdbc.append_options(10)["reWriteBatchedInserts"] == "true"


def test_network_steps_shuffle_trip_rows_once(spark, capsys):
    at = dt.datetime(2026, 8, 1, 12)
    rows = spark.createDataFrame([(at, "t", "01", "S1", 1, 0, at, 0, at, 0)], TRIP_UPDATES)
    network.stop_adjacency(trip_state.deduplicated_trip_updates(rows)).explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning(trip_id") == 1


def test_a_long_backlog_is_merged_in_a_bounded_number_of_batches():
    assert jobs.merge_batch_files(100) == 512
    assert all(-(-files // jobs.merge_batch_files(files)) <= 32 for files in (20_000, 1_500_000))
