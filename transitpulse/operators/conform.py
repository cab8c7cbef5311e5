"""Conform raw snapshot rows to a warehouse schema.

Collectors changed over time: the header time was once called ``timestamp``,
some columns are missing from older files, delays were stored as doubles with
NaN for missing values, and column-name case varies. Each step below is a
plain projection, so Catalyst keeps the scan pruned and inside whole-stage
codegen. Defaults are per column, never per row: a NULL in a column that
exists stays NULL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitpulse.functions.timeparts import instant
from transitpulse.schemas import DELAY_COLUMNS, LEGACY_TIME_COLUMN


def _lookup(df: DataFrame, name: str) -> str | None:
    """The actual column name matching ``name`` case-insensitively, if any."""
    wanted = name.lower()
    for actual in df.columns:
        if actual.lower() == wanted:
            return actual
    return None


def resolve_ingestion_ts(df: DataFrame, load_ts: dt.datetime | None = None) -> DataFrame:
    """Provide ``ingestion_ts``: keep it, else rename the older ``timestamp``, else stamp ``load_ts``.

    When both time columns exist ``ingestion_ts`` wins and ``timestamp`` is left
    for ``project_canonical`` to drop. One ``load_ts`` serves a whole run.
    """
    current = _lookup(df, "ingestion_ts")
    if current is not None:
        return df.withColumnRenamed(current, "ingestion_ts") if current != "ingestion_ts" else df
    legacy = _lookup(df, LEGACY_TIME_COLUMN)
    if legacy is not None:
        return df.withColumnRenamed(legacy, "ingestion_ts")
    stamp = load_ts or dt.datetime.now(dt.timezone.utc)
    return df.withColumn("ingestion_ts", instant(stamp))


def fill_default_columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Add each absent column of ``defaults`` with its constant; present columns are untouched."""
    missing = {name: F.lit(value) for name, value in defaults.items() if _lookup(df, name) is None}
    return df.withColumns(missing) if missing else df


def fill_missing_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add every other absent column of ``schema`` as a NULL of the column's type."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if _lookup(df, f.name) is None}
    return df.withColumns(missing) if missing else df


def project_canonical(df: DataFrame, schema: T.StructType, keep: Iterable[str] = ()) -> DataFrame:
    """Select the table columns in table order (matched case-insensitively), plus ``keep``."""
    cols = [F.col(_lookup(df, name) or name).alias(name) for name in schema.names]
    extra = [F.col(_lookup(df, name) or name).alias(name) for name in keep]
    return df.select(*cols, *extra)


def _to_int_delay(c: Column, source: T.DataType) -> Column:
    """Seconds as int: doubles round half to even, NaN becomes NULL."""
    if isinstance(source, (T.DoubleType, T.FloatType)):
        return F.when(F.isnan(c), F.lit(None)).otherwise(F.bround(c, 0)).cast("int")
    if isinstance(source, T.DecimalType):
        return F.bround(c, 0).cast("int")
    return c.cast("int")


def _to_timestamp(c: Column, source: T.DataType) -> Column:
    if isinstance(source, T.LongType):
        # Nanoseconds since the epoch, as pandas writes them when read as integers.
        return F.timestamp_micros(F.call_function("div", c - F.pmod(c, F.lit(1000)), F.lit(1000)))
    return c.cast("timestamp")


def enforce_schema(df: DataFrame, schema: T.StructType, keep: Iterable[str] = (),
                   validate: bool = True) -> DataFrame:
    """Cast every table column to its type and, with ``validate``, fail on a NULL in a required column.

    A failure raises inside the job, so a write that includes this projection
    never commits rows that break the schema. The check wraps the column in
    an expression Catalyst cannot push into the scan, so readers of rows
    that were validated when they were loaded pass ``validate=False`` and
    keep their time filters pushed down to Parquet.
    """
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        c = F.col(field.name)
        source = types[field.name]
        if field.name in DELAY_COLUMNS:
            c = _to_int_delay(c, source)
        elif isinstance(field.dataType, T.TimestampType):
            c = _to_timestamp(c, source)
        elif isinstance(source, (T.DoubleType, T.FloatType)) and isinstance(field.dataType, T.IntegerType):
            c = F.when(F.isnan(c), F.lit(None)).otherwise(F.bround(c, 0)).cast("int")
        else:
            c = c.cast(field.dataType)
        if validate and not field.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL {field.name} in a required column"))).otherwise(c)
        cols.append(c.alias(field.name))
    return df.select(*cols, *[F.col(k) for k in keep])


def conform(df: DataFrame, schema: T.StructType, defaults: Mapping[str, object],
            load_ts: dt.datetime | None = None, keep: Iterable[str] = (), validate: bool = True) -> DataFrame:
    """All conformance steps in order: time column, defaults, NULL columns, projection, types."""
    keep = tuple(keep)
    out = resolve_ingestion_ts(df, load_ts)
    out = fill_default_columns(out, defaults)
    out = fill_missing_columns(out, schema)
    out = project_canonical(out, schema, keep)
    return enforce_schema(out, schema, keep, validate)


def union_snapshots(frames: Iterable[DataFrame]) -> DataFrame:
    """Append conformed frames (UNION ALL by name); duplicates stay."""
    frames = list(frames)
    if not frames:
        raise ValueError("union_snapshots needs at least one frame")
    return reduce(lambda a, b: a.unionByName(b), frames)
