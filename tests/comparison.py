"""Compare query results with those of reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if hasattr(v, "__float__") and not isinstance(v, (int, bool)):
        return round(float(v), 6) + 0.0
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows, ordered: bool):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if ordered else sorted(out, key=_key)


def duck_rows(base_dir: str, sql: str):
    """Run reference SQL in DuckDB over the raw tables of ``base_dir``."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("trip_feed", "trip_feed_legacy", "alert_feed", "feed_files"):
        path = os.path.join(base_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


def assert_same(spark_df, expected_rows, ordered: bool = False):
    got = normalise([tuple(r) for r in spark_df.collect()], ordered)
    want = normalise(expected_rows, ordered)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for i, (g, w) in enumerate(zip(got, want)):
        assert g == w, f"row {i}: {g} != {w}"
