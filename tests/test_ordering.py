"""Global numbering and predecessors computed per day match a single ordered window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from transitpulse.operators.files import consecutive_pairs, global_ordinal
from transitpulse.sources.feeds import feed_files

UTC = dt.timezone.utc


def _rows(spark):
    base = dt.datetime(2026, 7, 1, 23, 59, 59, tzinfo=UTC)
    # Equal times, day boundaries and empty days between rows.
    times = [base, base, base + dt.timedelta(seconds=1), base + dt.timedelta(days=3), base - dt.timedelta(days=1)]
    return spark.createDataFrame([(f"f{i}", t) for i, t in enumerate(times)], "name string, at timestamp")


def test_global_ordinal_matches_row_number(spark, sf_small):
    for df, t, tie in ((_rows(spark), "at", "name"), (feed_files(spark, sf_small), "modified_at", "file_name")):
        got = {r[tie]: r.ordinal for r in global_ordinal(df, t, tie).collect()}
        want = {r[tie]: r.o for r in df.select(tie, F.row_number().over(Window.orderBy(t, tie)).alias("o")).collect()}
        assert got == want


def test_consecutive_pairs_match_lag(spark, sf_small):
    for df, t, tie in ((_rows(spark), "at", "name"), (feed_files(spark, sf_small), "modified_at", "file_name")):
        got = {r[tie]: (r["_prev"][tie] if r["_prev"] else None) for r in consecutive_pairs(df, t, tie).collect()}
        lagged = df.select(tie, F.lag(tie).over(Window.orderBy(t, tie)).alias("p"))
        assert got == {r[tie]: r.p for r in lagged.collect()}
