"""Calendar parts of instants, stated in an explicit zone.

Warehouse timestamps are instants. Hours and dates are read in a named zone
(UTC by default) whatever the session zone is, so a report gives the same
rows on every cluster.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from transitpulse.schemas import NAME_TIME_FORMAT, NAME_TIME_PATTERN


def wall_clock(ts: Column | str, tz: str = "UTC") -> Column:
    """The local date-time of instant ``ts`` in zone ``tz`` (a TIMESTAMP_NTZ)."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.convert_timezone(None, F.lit(tz), col)


def hour_of(ts: Column | str, tz: str = "UTC") -> Column:
    """Hour of day 0-23 of ``ts`` in ``tz``."""
    return F.hour(wall_clock(ts, tz))


def date_of(ts: Column | str, tz: str = "UTC") -> Column:
    """Calendar date of ``ts`` in ``tz``."""
    return F.to_date(wall_clock(ts, tz))


def iso_weekday_of(ts: Column | str, tz: str = "UTC") -> Column:
    """Day of week of ``ts`` in ``tz``: 1 = Monday to 7 = Sunday."""
    # dayofweek is 1 = Sunday .. 7 = Saturday.
    return ((F.dayofweek(wall_clock(ts, tz)) + 5) % 7 + 1).cast("int")


def hour_start_of(ts: Column | str) -> Column:
    """``ts`` truncated to the whole UTC hour, as an instant."""
    col = F.col(ts) if isinstance(ts, str) else ts
    micros = F.unix_micros(col)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Whole seconds from ``earlier`` to ``later``, rounded down (floor)."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return F.floor((F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000)).cast("long")


def exact_seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Seconds from ``earlier`` to ``later`` as a double, to the microsecond."""
    a = F.col(later) if isinstance(later, str) else later
    b = F.col(earlier) if isinstance(earlier, str) else earlier
    return (F.unix_micros(a) - F.unix_micros(b)) / F.lit(1_000_000.0)


def instant(value: dt.datetime | str) -> Column:
    """A timestamp literal for an instant; naive values and strings are read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def as_utc(value: dt.datetime | str) -> dt.datetime:
    """A timezone-aware UTC datetime from a datetime or ISO string (naive means UTC)."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def name_time(file_name: Column | str) -> Column:
    """The ``YYYYMMDD_HHMMSS`` time in a snapshot file name, read as UTC; NULL if absent."""
    col = F.col(file_name) if isinstance(file_name, str) else file_name
    text = F.regexp_extract(col, NAME_TIME_PATTERN, 1)
    # An explicit UTC offset makes the parse independent of the session zone.
    return F.try_to_timestamp(F.concat(F.nullif(text, F.lit("")), F.lit("Z")), F.lit(NAME_TIME_FORMAT + "X"))
