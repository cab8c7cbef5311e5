"""Properties over generated rows: exact rounding, bucket sums and idempotent conformance."""

from __future__ import annotations

import datetime as dt
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from transitpulse.functions.measures import exact_round_ratio
from transitpulse.operators import dashboard, snapshot
from transitpulse.operators.conform import conform
from transitpulse.schemas import TRIP_DEFAULTS, TRIP_UPDATES

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 8, 1, 12, tzinfo=UTC)
FAST = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
delays = st.lists(st.one_of(st.none(), st.integers(-90_000, 90_000), st.sampled_from([-61, -60, 0, 60, 61, 300, 301])),
                  min_size=0, max_size=40)


def half_away(num: int, den: int, places: int) -> float:
    q = Fraction(num, den) * 10 ** places
    whole = (abs(q.numerator) * 2 + q.denominator) // (2 * q.denominator)
    return float((1 if q >= 0 else -1) * whole) / 10 ** places


@FAST
@given(st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(1, 10**9)), min_size=1, max_size=30))
def test_exact_rounding_matches_rational_arithmetic(spark, pairs):
    df = spark.createDataFrame(pairs, "n long, m long")
    got = [r.v for r in df.select(exact_round_ratio(F.col("n"), F.col("m"), 2).alias("v")).collect()]
    assert got == [half_away(n, m, 2) for n, m in pairs]


def trips(spark, values):
    rows = [(T0, f"t{i}", "01", "S", 1, d, T0, d, T0, 0) for i, d in enumerate(values)]
    return spark.createDataFrame(rows, TRIP_UPDATES)


@FAST
@given(delays)
def test_histogram_counts_sum_to_rows(spark, values):
    hist = dashboard.delay_distribution(trips(spark, values)).collect()
    assert sum(r["count"] for r in hist) == len(values)
    assert all(r["count"] > 0 for r in hist)


@FAST
@given(delays)
def test_punctuality_classes_sum_to_rows_with_delay(spark, values):
    rows = snapshot.punctuality_breakdown(trips(spark, values)).collect()
    with_delay = sum(v is not None for v in values)
    if with_delay == 0:
        assert rows == []
    else:
        assert [r.category for r in rows] == ["on_time", "minor_delay", "major_delay", "early"]
        assert sum(r.updates for r in rows) == with_delay


@FAST
@given(st.lists(st.one_of(st.none(), st.just(float("nan")), st.floats(-1e5, 1e5)), min_size=1, max_size=20))
def test_conformance_is_idempotent(spark, values):
    raw = spark.createDataFrame([(T0, "t", d, d) for d in values],
                                "timestamp timestamp, trip_id string, arrival_delay double, departure_delay double")
    once = conform(raw, TRIP_UPDATES, TRIP_DEFAULTS, T0)
    twice = conform(once, TRIP_UPDATES, TRIP_DEFAULTS, T0)
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
