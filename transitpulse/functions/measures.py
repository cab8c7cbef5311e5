"""Delay measures shared by the reports.

Dashboard means and percentages are rounded exactly, half away from zero,
from integer sums and counts; rounding a double would be wrong in a small
share of cases. Dashboard maxima are whole minutes, truncated toward zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DELAY = "arrival_delay"

# Dashboard histogram buckets of arrival delay in seconds, in display order:
# NULL or <= 0, (0, 60], (60, 180], (180, 300], (300, 600], > 600.
DELAY_BUCKETS = ("Early/On-Time", "0-1 min", "1-3 min", "3-5 min", "5-10 min", "10+ min")

# Explorer punctuality classes, in display order: [-60, 60], (60, 300], > 300, < -60.
PUNCTUALITY_CLASSES = ("on_time", "minor_delay", "major_delay", "early")

ON_TIME_THRESHOLD_S = 60


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_round_ratio(num: Column, den: Column, places: int) -> Column:
    """``num / den`` rounded to ``places`` decimals, halves away from zero, as a double.

    Both inputs are integral; the rounding is done in 38-digit decimals, so it
    is exact. NULL when ``den`` is 0 or NULL.
    """
    scale = 10 ** places
    n = num.cast("decimal(38,0)")
    m = F.nullif(den.cast("decimal(38,0)"), F.lit(0).cast("decimal(38,0)"))
    a = F.lit(2 * scale).cast("decimal(38,0)") * F.abs(n) + m
    b = F.lit(2).cast("decimal(38,0)") * m
    # a - (a mod b) is a multiple of b, so this quotient is an exact integer.
    whole = ((a - F.pmod(a, b)) / b).cast("decimal(38,0)")
    return (F.signum(n) * whole.cast("double")) / F.lit(float(scale)) + F.lit(0.0)  # no negative zero


def avg_minutes(d: Column | str = DELAY) -> Column:
    """Aggregate: mean delay in minutes to 2 places over non-NULL ``d``; NULL if none."""
    c = _col(d)
    return exact_round_ratio(F.sum(c.cast("long")), F.lit(60) * F.count(c), 2)


def dashboard_avg_minutes(d: Column | str = DELAY) -> Column:
    """Aggregate: ``avg_minutes`` with 0 for a group without delays."""
    return F.coalesce(avg_minutes(d), F.lit(0.0))


def dashboard_max_minutes(d: Column | str = DELAY) -> Column:
    """Aggregate: largest delay in whole minutes, truncated toward zero; 0 if none."""
    c = _col(d)
    return F.coalesce((F.max(c).cast("long") / F.lit(60)).cast("long").cast("double"), F.lit(0.0))


def is_dashboard_on_time(d: Column | str = DELAY, threshold_s: int = ON_TIME_THRESHOLD_S) -> Column:
    """Dashboard rule: a missing delay counts as on time, as does any delay <= threshold."""
    return F.coalesce(_col(d), F.lit(0)) <= F.lit(threshold_s)


def is_explorer_on_time(d: Column | str = DELAY) -> Column:
    """Explorer rule: within a minute either way; NULL for a missing delay."""
    return F.abs(_col(d)) <= F.lit(ON_TIME_THRESHOLD_S)


def is_delayed(d: Column | str = DELAY, threshold_s: int = ON_TIME_THRESHOLD_S) -> Column:
    """Drill-down rule: a delay above the threshold; a missing delay is not delayed."""
    return F.coalesce(_col(d), F.lit(0)) > F.lit(threshold_s)


def percent_1dp(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` rounded exactly to one decimal, halves away from zero."""
    return exact_round_ratio(F.lit(100) * part.cast("long"), whole, 1)


def delay_bucket_ordinal(d: Column | str = DELAY) -> Column:
    """Index into ``DELAY_BUCKETS`` for delay ``d`` (NULL goes to the first bucket)."""
    c = _col(d)
    return (F.when(c.isNull() | (c <= 0), 0)
            .when(c <= 60, 1)
            .when(c <= 180, 2)
            .when(c <= 300, 3)
            .when(c <= 600, 4)
            .otherwise(5))


def bucket_label(ordinal: Column | str) -> Column:
    """Label of a ``DELAY_BUCKETS`` ordinal."""
    return F.element_at(F.array(*[F.lit(b) for b in DELAY_BUCKETS]), _col(ordinal) + 1)


def punctuality_ordinal(d: Column | str = DELAY) -> Column:
    """Index into ``PUNCTUALITY_CLASSES`` for a non-NULL delay; NULL for NULL."""
    c = _col(d)
    return (F.when(c.isNull(), None)
            .when((c >= -60) & (c <= 60), 0)
            .when((c > 60) & (c <= 300), 1)
            .when(c > 300, 2)
            .otherwise(3))


def pandas_round(x: Column, places: int) -> Column:
    """Round a double as NumPy does: ``rint(x * 10**p) / 10**p`` (halves to even)."""
    scale = float(10 ** places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)
