"""Reference SQL (DuckDB dialect) of the jobs in ``plans.service_jobs`` and of landing loads, over the raw tables."""

from __future__ import annotations

from transitpulse.plans.jobs_sql import CONFORMED_TRIPS, _round

#: Unicode white space at either end of a text.
_EDGES = r"'^[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+" \
         r"|[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$'"


def _strip(column: str) -> str:
    return f"regexp_replace({column}, {_EDGES}, '', 'g')"


def _code(column: str) -> str:
    return f"nullif(translate({_strip(column)}, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'), '')"


_ROUTE = f"regexp_replace({_code('route_id')}, '^([0-9])$', '0\\1')"

_CURATED = f"""{CONFORMED_TRIPS},
curated AS (
  SELECT DISTINCT ingestion_ts, trip_id, {_ROUTE} AS route_id, {_code('stop_id')} AS stop_id, stop_sequence, arrival_delay,
         arrival_time, departure_delay, departure_time, schedule_relationship
  FROM trips WHERE coalesce({_strip('trip_id')}, '') <> '' AND {_code('stop_id')} IS NOT NULL)"""

CURATED_TRIP_UPDATES = f"WITH {_CURATED} SELECT * FROM curated"

ROUTE_DISRUPTIONS = f"""WITH {_CURATED},
readings AS (SELECT route_id, ingestion_ts, avg(arrival_delay) AS mean FROM curated
             WHERE route_id IS NOT NULL AND arrival_delay IS NOT NULL GROUP BY ALL),
numbered AS (SELECT *, row_number() OVER (PARTITION BY route_id ORDER BY ingestion_ts) AS place FROM readings),
late AS (SELECT now.*, NOT (coalesce(before.mean > 300, false)
                            AND now.ingestion_ts - before.ingestion_ts <= INTERVAL 30 MINUTE) IS NOT FALSE AS starts
         FROM numbered AS now LEFT JOIN numbered AS before ON before.route_id = now.route_id AND before.place = now.place - 1
         WHERE now.mean > 300),
runs AS (SELECT *, sum(CAST(starts AS INTEGER)) OVER (PARTITION BY route_id ORDER BY ingestion_ts) AS run FROM late)
SELECT route_id, min(ingestion_ts) AS started_at, max(ingestion_ts) AS ended_at, count(*) AS readings,
       max(mean) AS worst_mean_delay_s
FROM runs GROUP BY route_id, run ORDER BY route_id, started_at"""

PREDICTION_ACCURACY_BY_LEAD_TIME = f"""WITH {_CURATED},
reports AS (SELECT *, max(ingestion_ts) OVER (PARTITION BY trip_id, stop_id) AS last_ts FROM curated WHERE arrival_time IS NOT NULL),
observed AS (SELECT *, max(arrival_time) FILTER (WHERE ingestion_ts = last_ts) OVER (PARTITION BY trip_id, stop_id) AS arrived_at
             FROM reports),
errors AS (SELECT (epoch_us(arrived_at) - epoch_us(ingestion_ts)) // 60000000 AS lead_min,
                  (epoch_us(arrival_time) - epoch_us(arrived_at)) / 1e6 AS error_s
           FROM observed WHERE arrived_at <= last_ts AND ingestion_ts < arrived_at)
SELECT lead_min, count(*) AS predictions, avg(error_s) AS mean_error_s, avg(abs(error_s)) AS mean_abs_error_s
FROM errors GROUP BY lead_min ORDER BY lead_min"""

SKIPPED_STOPS_BY_ROUTE = f"""WITH
coded AS (SELECT {_ROUTE} AS route_id, trip_id, {_code('stop_id')} AS stop_id, ingestion_ts, schedule_relationship FROM trip_feed),
stops AS (SELECT *, max(ingestion_ts) OVER (PARTITION BY route_id, trip_id, stop_id) AS last_ts FROM coded
          WHERE route_id IS NOT NULL AND trip_id IS NOT NULL AND stop_id IS NOT NULL),
planned AS (SELECT route_id, CAST(last_ts AT TIME ZONE 'UTC' AS DATE) AS service_date,
                   bool_or(ingestion_ts = last_ts AND schedule_relationship = 1) AS skipped
            FROM stops GROUP BY route_id, trip_id, stop_id, last_ts)
SELECT service_date, route_id, count(*) AS planned_stops, count(*) FILTER (WHERE skipped) AS skipped_stops,
       {_round("100 * count(*) FILTER (WHERE skipped)", "count(*)", 1)} AS skipped_pct
FROM planned GROUP BY service_date, route_id ORDER BY service_date, route_id"""

TRIP_HISTORY_TABLE = f"WITH {CONFORMED_TRIPS} SELECT * FROM trips"

WORST_TRIP_REPORTS = f"""WITH {CONFORMED_TRIPS},
means AS (SELECT CAST(ingestion_ts AT TIME ZONE 'UTC' AS DATE) AS service_date, trip_id, avg(arrival_delay) AS mean
          FROM trips WHERE trip_id IS NOT NULL AND arrival_delay IS NOT NULL GROUP BY ALL),
worst AS (SELECT trip_id FROM means QUALIFY row_number() OVER (PARTITION BY service_date ORDER BY mean DESC, trip_id) = 1)
SELECT * FROM trips WHERE trip_id IN (SELECT trip_id FROM worst)"""

LANDING_FOLDER_LOAD = """WITH
files AS (SELECT file_name FROM feed_files UNION SELECT snapshot_file FROM trip_feed UNION SELECT snapshot_file FROM trip_feed_legacy
          UNION SELECT snapshot_file FROM alert_feed),
rows AS (SELECT snapshot_file, ingestion_ts FROM trip_feed UNION ALL SELECT snapshot_file, "timestamp" FROM trip_feed_legacy
         UNION ALL SELECT snapshot_file, ingestion_ts FROM alert_feed)
SELECT CASE WHEN file_name LIKE 'metro_trip%' THEN 'trip_updates' ELSE 'service_alerts' END AS feed, file_name,
       count(ingestion_ts) AS records, min(ingestion_ts) AS earliest, max(ingestion_ts) AS latest
FROM files LEFT JOIN rows ON snapshot_file = file_name
WHERE regexp_full_match(file_name, 'metro_(trip_updates|service_alerts)_.*\\.parquet')
GROUP BY file_name ORDER BY feed, file_name"""
