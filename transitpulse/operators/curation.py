"""The processed trip table that analyses start from: standard codes, no repeats, unusable rows set aside.

Collectors and operators write one route or stop in several ways (``' 01'``,
``'1'``, ``'n1'``), and re-delivered files repeat their rows. Reports that
count or average over routes and stops read the curated rows.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.text import strip_unicode
from transitpulse.operators.trip_state import by_report
from transitpulse.schemas import TRIP_COLUMNS

#: Why a row can't be used.
NO_TRIP, NO_STOP = "no trip_id", "no stop_id"


def standard_code(code: Column | str) -> Column:
    """A code without surrounding Unicode white space and with a-z in upper case; NULL if nothing is left."""
    bare = strip_unicode(code)
    # ``upper`` is faster, but changes letters other than a-z as well.
    upper = F.when(F.octet_length(bare) == F.length(bare), F.upper(bare)).otherwise(
        F.translate(bare, string.ascii_lowercase, string.ascii_uppercase))
    return F.nullif(upper, F.lit(""))


def standard_route(route: Column | str) -> Column:
    """``standard_code`` of a route, single digits with a leading zero."""
    code = standard_code(route)
    return F.when(code.isin(list(string.digits)), F.concat(F.lit("0"), code)).otherwise(code)


def with_standard_codes(t: DataFrame) -> DataFrame:
    """Trip rows with standard ``route_id`` and ``stop_id``."""
    return t.withColumns({"route_id": standard_route("route_id"), "stop_id": standard_code("stop_id")})


def is_blank(text: Column | str) -> Column:
    """True for text that is NULL, empty or only white space."""
    return F.coalesce(strip_unicode(text), F.lit("")) == ""


def set_aside_reason() -> Column:
    """Why a row is unusable, or NULL. A missing route is no reason."""
    return F.when(is_blank("trip_id"), NO_TRIP).when(is_blank("stop_id"), NO_STOP)


def usable_trip_updates(t: DataFrame) -> DataFrame:
    """Each distinct usable row once, with standard codes and ``occurrences``, the input rows that it stands for.

    Applied to its own rows it changes nothing.
    """
    usable = t.select(*TRIP_COLUMNS).filter(~is_blank("trip_id") & ~is_blank("stop_id"))
    return by_report(with_standard_codes(usable)).groupBy(*TRIP_COLUMNS).agg(F.count(F.lit(1)).alias("occurrences"))


def curated_trip_updates(t: DataFrame) -> DataFrame:
    """The ten table columns of ``usable_trip_updates``."""
    return usable_trip_updates(t).select(*TRIP_COLUMNS)


def set_aside_trip_updates(t: DataFrame) -> DataFrame:
    """Unusable rows, unchanged and with repeats, and the ``reason`` of each."""
    return t.select(*TRIP_COLUMNS, set_aside_reason().alias("reason")).filter("reason is not null")
