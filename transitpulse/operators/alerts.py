"""Service-alert reports.

An alert is listed in every snapshot while it runs, so ``alert_id`` repeats
and a listing-based count differs from an alert-based one. Where a report
needs an alert's current state it takes the alert's latest listing: greatest
``ingestion_ts``, then greatest ``snapshot_file``, then greatest ``file_row``,
found with a ``max(struct(...))`` aggregate that Spark combines map-side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.measures import DELAY, is_dashboard_on_time, percent_1dp
from transitpulse.functions.text import code_points_prefix, list_tokens
from transitpulse.functions.timeparts import date_of, exact_seconds_between, instant
from transitpulse.session import ensure_checkpoint_dir

HEADER_DIGEST_CHARS = 80
LATEST_ORDER = ("ingestion_ts", "snapshot_file", "file_row")


def alert_count(a: DataFrame) -> DataFrame:
    """Alert rows, with no deduplication or active-period test."""
    return a.agg(F.count(F.lit(1)).alias("total_alerts"))


def alert_digest(a: DataFrame, chars: int = HEADER_DIGEST_CHARS) -> DataFrame:
    """Numbered list of alerts per snapshot file.

    ``alert_no`` is the 1-based position in the file; ``header`` the first
    ``chars`` characters of the header, NULL when missing or empty; empty
    route lists become NULL. Needs ``snapshot_file`` and ``file_row``.
    """
    return a.select(
        "snapshot_file",
        (F.col("file_row") + 1).cast("int").alias("alert_no"),
        F.nullif(code_points_prefix("header_text", chars), F.lit("")).alias("header"),
        F.nullif(F.col("affected_routes"), F.lit("")).alias("affected_routes"),
        "active_period_start")


def _token_counts(a: DataFrame, list_col: str, key: str) -> DataFrame:
    return (a.filter(F.col(list_col).isNotNull())
            .select(F.explode(list_tokens(list_col)).alias(key))
            .groupBy(key).agg(F.count(F.lit(1)).alias("alert_count"))
            .orderBy(F.desc("alert_count"), F.asc(key)))


def alerts_by_route(a: DataFrame) -> DataFrame:
    """Occurrences of each stripped route token over all listings; every token counts."""
    return _token_counts(a, "affected_routes", "route_id")


def alerts_by_stop(a: DataFrame) -> DataFrame:
    """Occurrences of each stripped stop token over all listings; every token counts."""
    return _token_counts(a, "affected_stops", "stop_id")


def route_tokens(a: DataFrame, *cols: str) -> DataFrame:
    """One row per listing and distinct non-empty route token it names, with ``cols``."""
    tokens = F.array_distinct(F.filter(list_tokens("affected_routes"), lambda x: x != F.lit("")))
    return (a.filter(F.col("affected_routes").isNotNull())
            .select(*cols, F.explode(tokens).alias("route_id")))


def distinct_alerts_by_route(a: DataFrame) -> DataFrame:
    """Per non-empty route token: distinct alerts that ever named it, and listings naming it."""
    return (route_tokens(a, "alert_id")
            .groupBy("route_id")
            .agg(F.count_distinct("alert_id").alias("alerts"), F.count(F.lit(1)).alias("listings"))
            .orderBy(F.desc("alerts"), F.asc("route_id")))


def latest_listing(a: DataFrame, payload: tuple[str, ...]) -> DataFrame:
    """Each alert's latest listing: ``alert_id`` plus ``payload`` columns of that row."""
    latest = F.max(F.struct(*[F.col(c) for c in LATEST_ORDER],
                            *[F.col(c).alias(f"p_{c}") for c in payload])).alias("m")
    return (a.groupBy("alert_id").agg(latest)
            .select("alert_id", *[F.col(f"m.p_{c}").alias(c) for c in payload]))


def alert_cause_effect(a: DataFrame) -> DataFrame:
    """Distinct alerts per coded (cause, effect) of their latest listing; NULL is a value."""
    return (latest_listing(a, ("cause", "effect"))
            .groupBy("cause", "effect").agg(F.count(F.lit(1)).alias("alerts"))
            .orderBy(F.asc_nulls_first("cause"), F.asc_nulls_first("effect")))


def alert_duration_stats(a: DataFrame) -> DataFrame:
    """Per coded effect of the latest listing: alerts, open-ended, bounded, mean and max hours."""
    latest = latest_listing(a, ("effect", "active_period_start", "active_period_end"))
    start, end = F.col("active_period_start"), F.col("active_period_end")
    bounded = start.isNotNull() & end.isNotNull() & (end >= start)
    hours = F.when(bounded, exact_seconds_between(end, start) / F.lit(3600.0))
    return (latest.groupBy("effect")
            .agg(F.count(F.lit(1)).alias("alerts"),
                 F.count_if(end.isNull()).alias("open_ended"),
                 F.count_if(bounded).alias("bounded"),
                 F.avg(hours).alias("mean_hours"),
                 F.max(hours).alias("max_hours"))
            .orderBy(F.asc_nulls_first("effect")))


def alert_lifecycle(a: DataFrame) -> DataFrame:
    """Per alert: first and last listing, listings, snapshots, header versions, latest header.

    NULL and '' headers each count as one version.
    """
    latest = F.max(F.struct(*[F.col(c) for c in LATEST_ORDER], F.col("header_text").alias("h")))
    return (a.groupBy("alert_id")
            .agg(F.min("ingestion_ts").alias("first_seen"),
                 F.max("ingestion_ts").alias("last_seen"),
                 F.count(F.lit(1)).alias("listings"),
                 F.count_distinct("snapshot_file").alias("snapshots"),
                 (F.count_distinct("header_text")
                  + F.max(F.when(F.col("header_text").isNull(), 1).otherwise(0))).alias("header_versions"),
                 latest.getField("h").alias("latest_header")))


def active_alerts_at(a: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Alerts in force at ``as_of`` according to the newest snapshot taken by then.

    The newest header time is a one-row aggregate, so joining it back is a
    broadcast of one row.
    """
    at = instant(as_of)
    before = a.filter(F.col("ingestion_ts") <= at)
    newest = before.agg(F.max("ingestion_ts").alias("listed_at"))
    start, end = F.col("active_period_start"), F.col("active_period_end")
    return (before.join(F.broadcast(newest), F.col("ingestion_ts") == F.col("listed_at"))
            .filter((start.isNull() | (start <= at)) & (end.isNull() | (end > at)))
            .select("alert_id", "header_text", "active_period_start", "active_period_end", "listed_at")
            .distinct())


def route_alert_delay(t: DataFrame, a: DataFrame) -> DataFrame:
    """Per trip route: rows, dashboard on-time percentage and distinct alerts naming it."""
    perf = (t.filter(F.col("route_id").isNotNull())
            .groupBy("route_id")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 percent_1dp(F.count_if(is_dashboard_on_time()), F.count(F.lit(1))).alias("on_time_pct")))
    named = route_tokens(a, "alert_id").groupBy("route_id").agg(F.count_distinct("alert_id").alias("alerts"))
    # Both sides hold one row per route code, a vocabulary that does not grow with the data.
    return (perf.join(named, "route_id", "left")
            .select("route_id", "row_count", "on_time_pct",
                    F.coalesce(F.col("alerts"), F.lit(0).cast("long")).alias("alerts"))
            .orderBy("route_id"))


def alert_delay_impact(t: DataFrame, a: DataFrame) -> DataFrame:
    """Per (alert, named route): mean delay on the route while the alert ran, and otherwise.

    Alerts are taken at their latest listing with a bounded period
    (end > start). Trip rows are first reduced to sums per (route, header
    time) and per (route, day); an alert's period is cut into days, fully
    covered days use the day totals and the two edge days the per-time sums.
    So the range join touches pre-aggregated rows only, and a long alert costs
    one row per day on which there are trips, not one per trip row. The
    per-time sums are checkpointed, so the trips are read once.
    """
    ensure_checkpoint_dir(t.sparkSession)
    rows = t.filter(F.col(DELAY).isNotNull() & F.col("route_id").isNotNull())
    per_ts = (rows.groupBy("route_id", "ingestion_ts")
              .agg(F.sum(F.col(DELAY).cast("long")).alias("s"), F.count(F.lit(1)).alias("n"))
              .withColumn("day", date_of("ingestion_ts")).checkpoint())
    span = per_ts.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
    first, last = F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date")
    per_day = per_ts.groupBy("route_id", "day").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
    per_route = per_day.groupBy("route_id").agg(F.sum("s").alias("total_s"), F.sum("n").alias("total_n"))

    latest = latest_listing(a, ("affected_routes", "active_period_start", "active_period_end"))
    start, end = F.col("active_period_start"), F.col("active_period_end")
    periods = (route_tokens(latest.filter(start.isNotNull() & end.isNotNull() & (end > start)),
                            "alert_id", "active_period_start", "active_period_end")
               .filter((date_of(start) <= last) & (date_of(end) >= first))
               .withColumn("day", F.explode(F.sequence(F.greatest(date_of(start), first), F.least(date_of(end), last)))))
    periods = periods.withColumn(
        "full_day",
        (instant_of_day(F.col("day")) >= start) & (instant_of_day(F.date_add(F.col("day"), 1)) <= end))

    full = (periods.filter("full_day").join(per_day, ["route_id", "day"])
            .select("alert_id", "route_id", "s", "n"))
    edge = (periods.filter(~F.col("full_day")).join(per_ts, ["route_id", "day"])
            .filter((F.col("ingestion_ts") >= start) & (F.col("ingestion_ts") < end))
            .select("alert_id", "route_id", "s", "n"))
    during = (full.unionByName(edge).groupBy("alert_id", "route_id")
              .agg(F.sum("s").alias("during_s"), F.sum("n").alias("during_rows"))
              .filter(F.col("during_rows") > 0))
    outside_n = F.col("total_n") - F.col("during_rows")
    return (during.join(per_route, "route_id")
            .select("alert_id", "route_id", "during_rows",
                    (F.col("during_s") / F.col("during_rows")).alias("during_mean_s"),
                    F.when(outside_n > 0, (F.col("total_s") - F.col("during_s")) / outside_n)
                    .alias("outside_mean_s")))


def instant_of_day(day) -> F.Column:
    """Midnight UTC at the start of a DATE column, as an instant."""
    return F.timestamp_micros(F.unix_date(day).cast("long") * F.lit(86_400_000_000))


def alert_change_events(a: DataFrame) -> DataFrame:
    """Per alert, 'new' at its first listing and 'revised' where the header changes.

    Listings are ordered by (ingestion_ts, snapshot_file, file_row); headers
    compare exactly with NULL equal to NULL. The window is per alert, whose
    listings are bounded by the alert's lifetime.
    """
    from pyspark.sql import Window
    w = Window.partitionBy("alert_id").orderBy(*LATEST_ORDER)
    prev = F.lag("header_text").over(w)
    pos = F.row_number().over(w)
    events = (a.select("alert_id", *LATEST_ORDER, "header_text")
              .withColumn("pos", pos).withColumn("prev", prev)
              .filter((F.col("pos") == 1) | ~F.col("header_text").eqNullSafe(F.col("prev")))
              .select("alert_id",
                      F.when(F.col("pos") == 1, F.lit("new")).otherwise(F.lit("revised")).alias("event"),
                      F.col("ingestion_ts").alias("at"), "header_text"))
    return events


def alert_coverage_gaps(anomaly_days: DataFrame, a: DataFrame) -> DataFrame:
    """Anomaly days of a route on which no alert naming that route was in force.

    ``anomaly_days`` comes from ``route_delay_anomaly_days`` (one row per
    flagged route and day). The alert's repeated listings are reduced to
    distinct periods before they meet the days. An alert covers a day when any of
    its listings names the route and its stated period, with NULL bounds open,
    overlaps that UTC day.
    """
    days = anomaly_days.select("route_id", "service_date", "day_mean_s", "z")
    start, end = F.col("active_period_start"), F.col("active_period_end")
    named = (route_tokens(a, "active_period_start", "active_period_end")
             .select("route_id", "active_period_start", "active_period_end").distinct())
    day_start = instant_of_day(F.col("service_date"))
    day_end = instant_of_day(F.date_add(F.col("service_date"), 1))
    covered = (named.join(days.select("route_id", "service_date"), "route_id")
               .filter((start.isNull() | (start < day_end)) & (end.isNull() | (end > day_start)))
               .select("route_id", "service_date").distinct())
    return (days.join(covered, ["route_id", "service_date"], "left_anti")
            .orderBy("route_id", "service_date"))
