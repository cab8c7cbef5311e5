"""Reference SQL (DuckDB dialect) stating what each report job returns.

Each statement reads the raw tables registered as views under their own
names (``trip_feed``, ``trip_feed_legacy``, ``alert_feed``, ``feed_files``)
and is used by the tests to check the Spark jobs row by row. Exact rounding
uses integer arithmetic only, as the reports do.
"""

from __future__ import annotations


def _round(n: str, m: str, p: int) -> str:
    """``n / m`` rounded to ``p`` places, halves away from zero, from integers; NULL if m = 0."""
    s = 10 ** p
    return (f"(CAST(sign({n}) * ((2 * {s} * abs(CAST({n} AS HUGEINT)) + ({m})) "
            f"// nullif(2 * ({m}), 0)) AS DOUBLE) / {s})")


AVG_MIN = _round("sum(arrival_delay)", "60 * count(arrival_delay)", 2)
ON_TIME = "count(*) FILTER (WHERE coalesce(arrival_delay, 0) <= 60)"
ON_TIME_PCT = _round(f"100 * {ON_TIME}", "count(*)", 1)
MAX_MIN = "CAST(coalesce(trunc(max(arrival_delay) / 60), 0) AS DOUBLE)"

CONFORMED_TRIPS = """
trips AS (
  SELECT ingestion_ts, trip_id, route_id, stop_id, stop_sequence, arrival_delay, arrival_time,
         departure_delay, departure_time, schedule_relationship
  FROM trip_feed
  UNION ALL
  SELECT "timestamp" AS ingestion_ts, trip_id, route_id, stop_id, 0 AS stop_sequence,
         CAST(CASE WHEN isnan(arrival_delay) THEN NULL ELSE round_even(arrival_delay, 0) END AS INTEGER),
         arrival_time,
         CAST(CASE WHEN isnan(departure_delay) THEN NULL ELSE round_even(departure_delay, 0) END AS INTEGER),
         CAST(NULL AS TIMESTAMPTZ), 0
  FROM trip_feed_legacy
)"""

WINDOW = f"""WITH {CONFORMED_TRIPS},
w AS (SELECT * FROM trips WHERE ingestion_ts >= TIMESTAMPTZ '2026-10-22 00:00:00+00')
"""

RECENT_WINDOW = WINDOW + "SELECT * FROM w"

ROUTE_RECENT_UPDATES = f"""WITH {CONFORMED_TRIPS}
SELECT * FROM trips
WHERE route_id = '01' AND ingestion_ts > TIMESTAMPTZ '2026-10-22 00:00:00+00'"""

SYSTEM_OVERVIEW = WINDOW + f"""
SELECT count(*) AS total_records,
       count(DISTINCT trip_id) AS unique_trips,
       count(DISTINCT route_id) AS active_routes,
       count(DISTINCT stop_id) AS stops_tracked,
       coalesce({AVG_MIN}, 0.0) AS avg_delay_minutes,
       {MAX_MIN} AS max_delay_minutes,
       min(ingestion_ts) AS earliest_data,
       max(ingestion_ts) AS latest_data
FROM w"""

OVERVIEW_CAPTION = f"""
SELECT coalesce('Data from ' || strftime(earliest_data AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M')
                || ' to ' || strftime(latest_data AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M')
                || ' | ' || active_routes || ' routes | ' || stops_tracked || ' stops',
                'No data found in the selected date range. Try increasing the number of days.') AS caption
FROM ({SYSTEM_OVERVIEW})"""

_ROUTE_ROWS = f"""
SELECT route_id, count(*) AS total_trips, {ON_TIME} AS on_time,
       {ON_TIME_PCT} AS on_time_pct, coalesce({AVG_MIN}, 0.0) AS avg_delay_minutes
FROM w WHERE route_id IS NOT NULL
GROUP BY route_id HAVING count(*) >= 10"""

ROUTE_ON_TIME = WINDOW + _ROUTE_ROWS + "\nORDER BY on_time_pct DESC, route_id"

TOP_DELAYED_ROUTES = WINDOW + _ROUTE_ROWS + "\nORDER BY avg_delay_minutes DESC, route_id LIMIT 10"

HOURLY_PROFILE = WINDOW + f"""
SELECT CAST(hour(arrival_time AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS trip_count,
       coalesce({AVG_MIN}, 0.0) AS avg_delay
FROM w WHERE arrival_time IS NOT NULL
GROUP BY 1 ORDER BY 1"""

DELAY_DISTRIBUTION = WINDOW + """,
b AS (
  SELECT CASE WHEN arrival_delay IS NULL OR arrival_delay <= 0 THEN 0
              WHEN arrival_delay <= 60 THEN 1 WHEN arrival_delay <= 180 THEN 2
              WHEN arrival_delay <= 300 THEN 3 WHEN arrival_delay <= 600 THEN 4 ELSE 5 END AS k
  FROM w)
SELECT (['Early/On-Time', '0-1 min', '1-3 min', '3-5 min', '5-10 min', '10+ min'])[k + 1] AS delay_category,
       count(*) AS count
FROM b GROUP BY k ORDER BY k"""

ROUTE_LIST = f"""WITH {CONFORMED_TRIPS}
SELECT DISTINCT route_id FROM trips WHERE route_id IS NOT NULL ORDER BY route_id"""

_STOP_ROWS = f"""
SELECT stop_id, count(*) AS visits, coalesce({AVG_MIN}, 0.0) AS avg_delay, {MAX_MIN} AS max_delay,
       count(*) FILTER (WHERE coalesce(arrival_delay, 0) > 60) AS delayed_arrivals
FROM w WHERE route_id = '01' AND stop_id IS NOT NULL
GROUP BY stop_id HAVING count(*) >= 5
ORDER BY avg_delay DESC, stop_id"""

ROUTE_STOP_DETAIL = WINDOW + _STOP_ROWS + " LIMIT 15"
TOP_DELAYED_STOPS = WINDOW + _STOP_ROWS + " LIMIT 10"

RECORD_COUNT = f"WITH {CONFORMED_TRIPS} SELECT count(*) AS records FROM trips"

AVG_DELAY_BY_ROUTE = f"""WITH {CONFORMED_TRIPS}
SELECT route_id, {AVG_MIN} AS avg_delay_min FROM trips GROUP BY route_id
ORDER BY avg_delay_min DESC NULLS FIRST, route_id NULLS FIRST"""

HOURLY_INGEST_VOLUME = f"""WITH {CONFORMED_TRIPS}
SELECT CAST(hour(ingestion_ts AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS trips
FROM trips GROUP BY 1 ORDER BY 1"""

LOAD_VALIDATION = f"""WITH {CONFORMED_TRIPS}
SELECT count(*) AS records, min(ingestion_ts) AS earliest, max(ingestion_ts) AS latest FROM trips"""

SNAPSHOT_PROFILE = f"""WITH {CONFORMED_TRIPS}
SELECT count(*) AS total_updates, count(DISTINCT trip_id) AS unique_trips,
       count(DISTINCT route_id) AS unique_routes, min(ingestion_ts) AS data_timestamp FROM trips"""

ACTIVE_TRIPS_BY_ROUTE = f"""WITH {CONFORMED_TRIPS}
SELECT route_id, count(DISTINCT trip_id) AS active_trips FROM trips WHERE route_id IS NOT NULL
GROUP BY route_id ORDER BY active_trips DESC, route_id"""

DELAY_STATS = f"""WITH {CONFORMED_TRIPS}
SELECT count(arrival_delay) AS updates_with_delay, avg(arrival_delay) / 60.0 AS avg_delay_min,
       max(arrival_delay) / 60.0 AS max_delay_min, min(arrival_delay) / 60.0 AS min_delay_min
FROM trips HAVING count(arrival_delay) > 0"""

PUNCTUALITY_BREAKDOWN = f"""WITH {CONFORMED_TRIPS},
d AS (SELECT arrival_delay AS d FROM trips WHERE arrival_delay IS NOT NULL),
c AS (SELECT * FROM (VALUES (0, 'on_time'), (1, 'minor_delay'), (2, 'major_delay'), (3, 'early')) v(pos, category)),
k AS (SELECT CASE WHEN d BETWEEN -60 AND 60 THEN 0 WHEN d > 60 AND d <= 300 THEN 1
                  WHEN d > 300 THEN 2 ELSE 3 END AS pos FROM d),
n AS (SELECT count(*) AS n FROM d)
SELECT c.category, count(k.pos) AS updates, 100.0 * count(k.pos) / n.n AS pct
FROM c CROSS JOIN n LEFT JOIN k ON k.pos = c.pos
WHERE n.n > 0
GROUP BY c.pos, c.category, n.n ORDER BY c.pos"""

DATA_COMPLETENESS = f"""WITH {CONFORMED_TRIPS}
SELECT count(arrival_delay) AS with_delay, count(arrival_time) AS with_arrival_time FROM trips"""

SYSTEM_SUMMARY = f"""WITH {CONFORMED_TRIPS}
SELECT (SELECT count(DISTINCT trip_id) FROM trips) AS active_trips,
       (SELECT count(DISTINCT route_id) FROM trips) AS routes_in_service,
       (SELECT count(*) FROM trips) AS stops_tracked,
       (SELECT count(*) FROM alert_feed) AS service_alerts,
       (SELECT 100.0 * count(*) FILTER (WHERE arrival_delay BETWEEN -60 AND 60) / nullif(count(arrival_delay), 0)
        FROM trips) AS on_time_pct"""

ALERT_COUNT = "SELECT count(*) AS total_alerts FROM alert_feed"

ALERT_DIGEST = """
SELECT snapshot_file, CAST(file_row + 1 AS INTEGER) AS alert_no,
       nullif(substring(header_text, 1, 80), '') AS header,
       nullif(affected_routes, '') AS affected_routes, active_period_start
FROM alert_feed"""

_TOKENS = r"regexp_replace(regexp_replace(tok, '^\s+', ''), '\s+$', '')"

ALERTS_BY_ROUTE = f"""
WITH t AS (SELECT unnest(string_split(affected_routes, ',')) AS tok FROM alert_feed WHERE affected_routes IS NOT NULL)
SELECT {_TOKENS} AS route_id, count(*) AS alert_count FROM t GROUP BY 1 ORDER BY alert_count DESC, route_id"""

ALERTS_BY_STOP = f"""
WITH t AS (SELECT unnest(string_split(affected_stops, ',')) AS tok FROM alert_feed WHERE affected_stops IS NOT NULL)
SELECT {_TOKENS} AS stop_id, count(*) AS alert_count FROM t GROUP BY 1 ORDER BY alert_count DESC, stop_id"""

DISTINCT_ALERTS_BY_ROUTE = f"""
WITH r AS (SELECT row_number() OVER () AS rid, alert_id, affected_routes FROM alert_feed WHERE affected_routes IS NOT NULL),
t AS (SELECT rid, alert_id, unnest(string_split(affected_routes, ',')) AS tok FROM r),
s AS (SELECT DISTINCT rid, alert_id, {_TOKENS} AS route_id FROM t)
SELECT route_id, count(DISTINCT alert_id) AS alerts, count(*) AS listings
FROM s WHERE route_id <> '' GROUP BY route_id ORDER BY alerts DESC, route_id"""

_LATEST = """latest AS (
  SELECT * FROM alert_feed
  QUALIFY row_number() OVER (PARTITION BY alert_id
                             ORDER BY ingestion_ts DESC, snapshot_file DESC, file_row DESC) = 1)"""

ALERT_CAUSE_EFFECT = f"""WITH {_LATEST}
SELECT cause, effect, count(*) AS alerts FROM latest GROUP BY cause, effect
ORDER BY cause NULLS FIRST, effect NULLS FIRST"""

ALERT_DURATION_STATS = f"""WITH {_LATEST},
b AS (SELECT effect, active_period_end IS NULL AS open_ended,
             active_period_start IS NOT NULL AND active_period_end IS NOT NULL
             AND active_period_end >= active_period_start AS bounded,
             (epoch_us(active_period_end) - epoch_us(active_period_start)) / 3600e6 AS hours
      FROM latest)
SELECT effect, count(*) AS alerts, count(*) FILTER (WHERE open_ended) AS open_ended,
       count(*) FILTER (WHERE bounded) AS bounded,
       avg(hours) FILTER (WHERE bounded) AS mean_hours, max(hours) FILTER (WHERE bounded) AS max_hours
FROM b GROUP BY effect ORDER BY effect NULLS FIRST"""

ALERT_LIFECYCLE = """
SELECT alert_id, min(ingestion_ts) AS first_seen, max(ingestion_ts) AS last_seen, count(*) AS listings,
       count(DISTINCT snapshot_file) AS snapshots,
       count(DISTINCT coalesce('v' || header_text, 'n')) AS header_versions,
       arg_max(header_text, (ingestion_ts, snapshot_file, file_row)) AS latest_header
FROM alert_feed GROUP BY alert_id"""

ACTIVE_ALERTS_AT = """
WITH t AS (SELECT max(ingestion_ts) AS listed_at FROM alert_feed
           WHERE ingestion_ts <= TIMESTAMPTZ '2026-09-15 12:00:00+00')
SELECT DISTINCT a.alert_id, a.header_text, a.active_period_start, a.active_period_end, t.listed_at
FROM alert_feed a JOIN t ON a.ingestion_ts = t.listed_at
WHERE (a.active_period_start IS NULL OR a.active_period_start <= TIMESTAMPTZ '2026-09-15 12:00:00+00')
  AND (a.active_period_end IS NULL OR a.active_period_end > TIMESTAMPTZ '2026-09-15 12:00:00+00')"""

ROUTE_ALERT_DELAY = f"""WITH {CONFORMED_TRIPS},
r AS (SELECT alert_id, unnest(string_split(affected_routes, ',')) AS tok FROM alert_feed
      WHERE affected_routes IS NOT NULL),
n AS (SELECT {_TOKENS} AS route_id, count(DISTINCT alert_id) AS alerts FROM r GROUP BY 1),
p AS (SELECT route_id, count(*) AS row_count, {ON_TIME_PCT} AS on_time_pct
      FROM trips WHERE route_id IS NOT NULL GROUP BY route_id)
SELECT p.route_id, p.row_count, p.on_time_pct, coalesce(n.alerts, 0) AS alerts
FROM p LEFT JOIN n ON n.route_id = p.route_id ORDER BY p.route_id"""

ALERT_DELAY_IMPACT = f"""WITH {CONFORMED_TRIPS}, {_LATEST},
tok AS (SELECT alert_id, active_period_start AS s, active_period_end AS e,
               unnest(string_split(affected_routes, ',')) AS tok
        FROM latest WHERE affected_routes IS NOT NULL AND active_period_start IS NOT NULL
          AND active_period_end IS NOT NULL AND active_period_end > active_period_start),
ar AS (SELECT DISTINCT alert_id, s, e, {_TOKENS} AS route_id FROM tok),
d AS (SELECT route_id, ingestion_ts, arrival_delay FROM trips WHERE arrival_delay IS NOT NULL),
tot AS (SELECT route_id, sum(arrival_delay) AS ts, count(*) AS tn FROM d GROUP BY route_id),
dur AS (SELECT ar.alert_id, ar.route_id, sum(d.arrival_delay) AS ds, count(*) AS dn
        FROM ar JOIN d ON d.route_id = ar.route_id AND d.ingestion_ts >= ar.s AND d.ingestion_ts < ar.e
        WHERE ar.route_id <> ''
        GROUP BY ar.alert_id, ar.route_id)
SELECT dur.alert_id, dur.route_id, dur.dn AS during_rows, dur.ds / dur.dn AS during_mean_s,
       CASE WHEN tot.tn > dur.dn THEN (tot.ts - dur.ds) / (tot.tn - dur.dn) END AS outside_mean_s
FROM dur JOIN tot ON tot.route_id = dur.route_id"""

ALERT_CHANGE_EVENTS = """
WITH o AS (
  SELECT alert_id, ingestion_ts, header_text,
         row_number() OVER w AS pos, lag(header_text) OVER w AS prev
  FROM alert_feed
  WINDOW w AS (PARTITION BY alert_id ORDER BY ingestion_ts, snapshot_file, file_row))
SELECT alert_id, CASE WHEN pos = 1 THEN 'new' ELSE 'revised' END AS event, ingestion_ts AS at, header_text
FROM o WHERE pos = 1 OR header_text IS DISTINCT FROM prev"""

_DAY = "CAST(ingestion_ts AT TIME ZONE 'UTC' AS DATE)"

DAILY_ROUTE_ON_TIME = f"""WITH {CONFORMED_TRIPS}
SELECT {_DAY} AS service_date, route_id, count(*) AS row_count, {ON_TIME} AS on_time,
       {ON_TIME_PCT} AS on_time_pct, coalesce({AVG_MIN}, 0.0) AS avg_delay_minutes
FROM trips WHERE route_id IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

ROLLING_ROUTE_ON_TIME = f"""WITH {CONFORMED_TRIPS},
d AS (SELECT route_id, {_DAY} AS service_date, count(*) AS n, {ON_TIME} AS k
      FROM trips WHERE route_id IS NOT NULL GROUP BY 1, 2),
r AS (SELECT a.route_id, a.service_date, sum(b.n) AS window_rows, sum(b.k) AS window_on_time
      FROM d a JOIN d b ON a.route_id = b.route_id
       AND b.service_date BETWEEN a.service_date - INTERVAL 6 DAY AND a.service_date
      GROUP BY 1, 2)
SELECT route_id, service_date, CAST(window_rows AS BIGINT) AS window_rows,
       CAST(window_on_time AS BIGINT) AS window_on_time,
       {_round("100 * window_on_time", "window_rows", 1)} AS rolling_on_time_pct
FROM r ORDER BY 1, 2"""

ROUTE_HOUR_DELAY_MATRIX = f"""WITH {CONFORMED_TRIPS}
SELECT route_id, CAST(hour(arrival_time AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS row_count,
       coalesce({AVG_MIN}, 0.0) AS avg_delay_minutes
FROM trips WHERE route_id IS NOT NULL AND arrival_time IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

STOP_ON_TIME = f"""WITH {CONFORMED_TRIPS}
SELECT stop_id, count(*) AS row_count, {ON_TIME} AS on_time, {ON_TIME_PCT} AS on_time_pct,
       coalesce({AVG_MIN}, 0.0) AS avg_delay_minutes
FROM trips WHERE stop_id IS NOT NULL GROUP BY 1 ORDER BY 1"""

WEEKDAY_HOUR_PROFILE = f"""WITH {CONFORMED_TRIPS}
SELECT CAST(isodow(arrival_time AT TIME ZONE 'UTC') AS INTEGER) AS weekday,
       CAST(hour(arrival_time AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS row_count,
       coalesce({AVG_MIN}, 0.0) AS avg_delay_minutes
FROM trips WHERE arrival_time IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

ROUTE_DAY_RANK = f"""WITH {CONFORMED_TRIPS},
d AS (SELECT {_DAY} AS service_date, route_id, coalesce({AVG_MIN}, 0.0) AS avg_delay_minutes
      FROM trips WHERE route_id IS NOT NULL GROUP BY 1, 2)
SELECT service_date, route_id, avg_delay_minutes,
       CAST(rank() OVER (PARTITION BY service_date ORDER BY avg_delay_minutes DESC) AS INTEGER) AS delay_rank,
       count(*) OVER (PARTITION BY service_date) AS routes_that_day
FROM d ORDER BY 1, 4, 2"""

DELAY_PERCENTILES_BY_ROUTE = f"""WITH {CONFORMED_TRIPS},
r AS (SELECT route_id, arrival_delay AS d,
             row_number() OVER (PARTITION BY route_id ORDER BY arrival_delay) AS rn,
             count(*) OVER (PARTITION BY route_id) AS n
      FROM trips WHERE route_id IS NOT NULL AND arrival_delay IS NOT NULL)
SELECT route_id, max(n) AS n,
       CAST(min(d) FILTER (WHERE rn >= greatest(ceil(50 * n / 100), 1)) AS INTEGER) AS p50_delay_s,
       CAST(min(d) FILTER (WHERE rn >= greatest(ceil(90 * n / 100), 1)) AS INTEGER) AS p90_delay_s,
       CAST(min(d) FILTER (WHERE rn >= greatest(ceil(95 * n / 100), 1)) AS INTEGER) AS p95_delay_s
FROM r GROUP BY route_id ORDER BY route_id"""

ROUTE_DELAY_ANOMALY_DAYS = f"""WITH {CONFORMED_TRIPS},
d AS (SELECT route_id, {_DAY} AS service_date, avg(arrival_delay) AS day_mean_s
      FROM trips WHERE route_id IS NOT NULL AND arrival_delay IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, avg(day_mean_s) OVER (PARTITION BY route_id) AS route_mean_s,
             stddev_pop(day_mean_s) OVER (PARTITION BY route_id) AS sigma,
             count(*) OVER (PARTITION BY route_id) AS days FROM d)
SELECT route_id, service_date, day_mean_s, route_mean_s, (day_mean_s - route_mean_s) / sigma AS z
FROM s WHERE days >= 7 AND sigma > 0 AND (day_mean_s - route_mean_s) / sigma >= 3 ORDER BY 1, 2"""

DWELL_TIME_BY_STOP = f"""WITH {CONFORMED_TRIPS},
d AS (SELECT stop_id, (epoch_us(departure_time) - epoch_us(arrival_time)) / 1e6 AS dwell FROM trips
      WHERE stop_id IS NOT NULL AND arrival_time IS NOT NULL AND departure_time IS NOT NULL)
SELECT stop_id, count(*) AS row_count, avg(dwell) AS mean_dwell_s,
       CAST(floor(min(dwell)) AS BIGINT) AS min_dwell_s, CAST(floor(max(dwell)) AS BIGINT) AS max_dwell_s
FROM d GROUP BY 1 ORDER BY 1"""

HEAVY_HITTER_DELAY_STOPS = f"""WITH {CONFORMED_TRIPS}
SELECT stop_id, count(*) AS est_count FROM trips WHERE stop_id IS NOT NULL AND arrival_delay > 300
GROUP BY 1 ORDER BY est_count DESC, stop_id LIMIT 20"""

DEDUPLICATED_TRIP_UPDATES = f"WITH {CONFORMED_TRIPS} SELECT DISTINCT * FROM trips"

_TRIPS_WITH_FILE = """
tf AS (
  SELECT snapshot_file, ingestion_ts, trip_id, route_id, stop_id, stop_sequence, arrival_delay, arrival_time,
         departure_delay, departure_time
  FROM trip_feed
  UNION ALL
  SELECT snapshot_file, "timestamp", trip_id, route_id, stop_id, 0,
         CAST(CASE WHEN isnan(arrival_delay) THEN NULL ELSE round_even(arrival_delay, 0) END AS INTEGER),
         arrival_time,
         CAST(CASE WHEN isnan(departure_delay) THEN NULL ELSE round_even(departure_delay, 0) END AS INTEGER),
         CAST(NULL AS TIMESTAMPTZ)
  FROM trip_feed_legacy
)"""

_LATEST_PREDICTIONS = f"""{_TRIPS_WITH_FILE},
lp AS (
  SELECT trip_id, stop_id, route_id, stop_sequence, arrival_delay, arrival_time, departure_delay,
         departure_time, ingestion_ts AS last_report_ts,
         count(*) OVER (PARTITION BY trip_id, stop_id) AS reports
  FROM tf WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY trip_id, stop_id
      ORDER BY ingestion_ts DESC, snapshot_file DESC, arrival_time DESC NULLS LAST,
               arrival_delay DESC NULLS LAST, departure_time DESC NULLS LAST,
               departure_delay DESC NULLS LAST, stop_sequence DESC NULLS LAST, route_id DESC NULLS LAST) = 1
)"""

LATEST_STOP_PREDICTIONS = f"WITH {_LATEST_PREDICTIONS} SELECT * FROM lp"

TRIP_OUTCOMES = f"""WITH {CONFORMED_TRIPS},
c AS (SELECT trip_id, arrival_delay AS cur FROM trips
      WHERE trip_id IS NOT NULL AND arrival_delay IS NOT NULL AND arrival_time IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY trip_id
                                 ORDER BY ingestion_ts DESC, arrival_time, arrival_delay) = 1)
SELECT t.trip_id, min(ingestion_ts) AS first_seen, max(ingestion_ts) AS last_seen,
       count(DISTINCT ingestion_ts) AS snapshots, count(DISTINCT stop_id) AS stops_reported,
       max(arrival_delay) AS max_delay_s, any_value(c.cur) AS current_delay_s
FROM trips t LEFT JOIN c ON c.trip_id = t.trip_id
WHERE t.trip_id IS NOT NULL GROUP BY t.trip_id"""

_PAIRS = f"""WITH {_LATEST_PREDICTIONS},
p AS (SELECT route_id, stop_id, trip_id AS second_trip, arrival_time AS second_arrival,
             lag(trip_id) OVER w AS first_trip, lag(arrival_time) OVER w AS prev
      FROM lp WHERE route_id IS NOT NULL AND arrival_time IS NOT NULL
      WINDOW w AS (PARTITION BY route_id, stop_id, CAST(arrival_time AT TIME ZONE 'UTC' AS DATE)
                   ORDER BY arrival_time, trip_id)),
h AS (SELECT *, CAST(floor((epoch_us(second_arrival) - epoch_us(prev)) / 1e6) AS BIGINT) AS headway_s
      FROM p WHERE prev IS NOT NULL)"""

HEADWAY_BY_STOP = _PAIRS + """
SELECT route_id, stop_id, count(*) AS headways, avg(headway_s) AS mean_headway_s,
       min(headway_s) AS min_headway_s, max(headway_s) AS max_headway_s
FROM h GROUP BY 1, 2 ORDER BY 1, 2"""

BUNCHING_EVENTS = _PAIRS + """
SELECT route_id, stop_id, first_trip, second_trip, second_arrival, headway_s FROM h WHERE headway_s < 60"""

_FILES = """
files AS (
  SELECT file_name, modified_at,
         CASE WHEN regexp_full_match(file_name, 'metro_trip_updates_.*\\.parquet') THEN 'trip_updates'
              WHEN regexp_full_match(file_name, 'metro_service_alerts_.*\\.parquet') THEN 'service_alerts'
         END AS feed
  FROM feed_files)"""

LOAD_AUDIT = f"""WITH {_FILES},
rows AS (SELECT 'trip_updates' AS feed, snapshot_file FROM trip_feed
         UNION ALL SELECT 'trip_updates', snapshot_file FROM trip_feed_legacy
         UNION ALL SELECT 'service_alerts', snapshot_file FROM alert_feed),
c AS (SELECT feed, snapshot_file, count(*) AS n FROM rows GROUP BY 1, 2)
SELECT f.feed, f.file_name, coalesce(c.n, 0) AS records
FROM files f LEFT JOIN c ON c.feed = f.feed AND c.snapshot_file = f.file_name
WHERE f.feed IS NOT NULL"""

LATEST_SNAPSHOT = f"""WITH {_FILES}
SELECT feed, arg_max(file_name, (modified_at, file_name)) AS file_name, max(modified_at) AS modified_at
FROM files WHERE feed IS NOT NULL GROUP BY feed ORDER BY feed"""

_NAME_TIME = "strptime(regexp_extract({0}, '(\\d{{8}}_\\d{{6}})\\.parquet$', 1) || '+00', '%Y%m%d_%H%M%S%z')"

LATE_SNAPSHOT_FILES = f"""WITH
h AS (SELECT 'trip_updates' AS feed, snapshot_file, ingestion_ts FROM trip_feed
      UNION ALL SELECT 'trip_updates', snapshot_file, "timestamp" FROM trip_feed_legacy
      UNION ALL SELECT 'service_alerts', snapshot_file, ingestion_ts FROM alert_feed),
f AS (SELECT feed, snapshot_file, min(ingestion_ts) AS header_time,
             {_NAME_TIME.format('snapshot_file')} AS name_time FROM h GROUP BY 1, 2)
SELECT feed, snapshot_file AS file_name, name_time, header_time,
       CAST(floor((epoch_us(name_time) - epoch_us(header_time)) / 1e6) AS BIGINT) AS lag_s
FROM f WHERE floor((epoch_us(name_time) - epoch_us(header_time)) / 1e6) > 3600"""

SNAPSHOT_GAPS = f"""WITH {_FILES},
t AS (SELECT file_name, {_NAME_TIME.format('file_name')} AS name_time FROM files WHERE feed = 'trip_updates'),
p AS (SELECT lag(file_name) OVER w AS prev_file, file_name AS next_file,
             CAST((epoch_us(name_time) - epoch_us(lag(name_time) OVER w)) / 1000000 AS BIGINT) AS gap_s
      FROM t WINDOW w AS (ORDER BY name_time, file_name))
SELECT prev_file, next_file, gap_s FROM p WHERE gap_s > 1800 ORDER BY prev_file"""

STOP_ADJACENCY = f"""WITH {CONFORMED_TRIPS},
d AS (SELECT DISTINCT * FROM trips),
r AS (SELECT * FROM d WHERE trip_id IS NOT NULL AND stop_id IS NOT NULL AND stop_sequence > 0)
SELECT a.stop_id AS from_stop_id, b.stop_id AS to_stop_id, count(*) AS observations,
       avg((epoch_us(b.arrival_time) - epoch_us(a.departure_time)) / 1e6) AS mean_travel_s
FROM r a JOIN r b ON a.trip_id = b.trip_id AND a.ingestion_ts = b.ingestion_ts
 AND b.stop_sequence = a.stop_sequence + 1
GROUP BY 1, 2 ORDER BY 1, 2"""

LOAD_TRIP_UPDATES = f"WITH {CONFORMED_TRIPS} SELECT * FROM trips"

LOAD_SERVICE_ALERTS = """
SELECT ingestion_ts, alert_id, cause, effect, header_text, description_text, affected_routes, affected_stops,
       active_period_start, active_period_end FROM alert_feed"""

FULL_WAREHOUSE_LOAD = f"""WITH {CONFORMED_TRIPS}
SELECT 'trip_updates' AS table_name,
       (SELECT count(*) FROM feed_files
        WHERE regexp_full_match(file_name, 'metro_trip_updates_.*\\.parquet')) AS files,
       (SELECT count(*) FROM trips) AS records
UNION ALL
SELECT 'service_alerts',
       (SELECT count(*) FROM feed_files
        WHERE regexp_full_match(file_name, 'metro_service_alerts_.*\\.parquet')),
       (SELECT count(*) FROM alert_feed)"""

PARTITIONED_WRITE = f"""WITH {CONFORMED_TRIPS}
SELECT *, CAST(ingestion_ts AT TIME ZONE 'UTC' AS DATE) AS ingestion_date FROM trips"""

RETENTION_PURGE = f"""WITH {CONFORMED_TRIPS}
SELECT * FROM trips WHERE ingestion_ts >= TIMESTAMPTZ '2026-07-31 00:00:00+00'"""

DAILY_KPI_ROLLUP = f"""WITH {CONFORMED_TRIPS}
SELECT {_DAY} AS service_date, count(*) AS records, count(DISTINCT trip_id) AS unique_trips,
       count(DISTINCT route_id) AS active_routes, count(DISTINCT stop_id) AS stops_tracked,
       {ON_TIME_PCT} AS on_time_pct, coalesce({AVG_MIN}, 0.0) AS avg_delay_minutes,
       {MAX_MIN} AS max_delay_minutes
FROM trips GROUP BY 1 ORDER BY 1"""

TRIP_STOP_STATE_MERGE = f"""WITH {_LATEST_PREDICTIONS}
SELECT trip_id, stop_id, route_id, stop_sequence, arrival_delay, arrival_time, departure_delay, departure_time,
       last_report_ts
FROM lp"""

PROJECT_CANONICAL = """
SELECT "timestamp" AS ingestion_ts, trip_id, route_id, stop_id, 0 AS stop_sequence, arrival_delay, arrival_time,
       departure_delay, CAST(NULL AS TIMESTAMPTZ) AS departure_time, 0 AS schedule_relationship
FROM trip_feed_legacy"""

ENFORCE_SCHEMA = """
SELECT "timestamp" AS ingestion_ts, trip_id, route_id, stop_id, 0 AS stop_sequence,
       CAST(CASE WHEN isnan(arrival_delay) THEN NULL ELSE round_even(arrival_delay, 0) END AS INTEGER) AS arrival_delay,
       arrival_time,
       CAST(CASE WHEN isnan(departure_delay) THEN NULL ELSE round_even(departure_delay, 0) END AS INTEGER)
         AS departure_delay,
       CAST(NULL AS TIMESTAMPTZ) AS departure_time, 0 AS schedule_relationship
FROM trip_feed_legacy"""

RESET_TABLES = "SELECT 'trip_updates' AS table_name, 0 AS records UNION ALL SELECT 'service_alerts', 0"

DUPLICATE_SNAPSHOT_FILES = """
WITH t AS (
  SELECT 'trip_updates' AS feed, snapshot_file,
         CAST(ROW(ingestion_ts, trip_id, route_id, stop_id, stop_sequence, arrival_delay, arrival_time,
                  departure_delay, departure_time, schedule_relationship, vehicle_label) AS VARCHAR) AS r
  FROM trip_feed
  UNION ALL
  SELECT 'trip_updates_legacy', snapshot_file,
         CAST(ROW("timestamp", trip_id, route_id, stop_id, arrival_delay, arrival_time, departure_delay) AS VARCHAR)
  FROM trip_feed_legacy
  UNION ALL
  SELECT 'service_alerts', snapshot_file,
         CAST(ROW(file_row, ingestion_ts, alert_id, cause, effect, header_text, description_text, affected_routes,
                  affected_stops, active_period_start, active_period_end) AS VARCHAR)
  FROM alert_feed),
f AS (SELECT feed, snapshot_file, count(*) AS records, string_agg(r, chr(1) ORDER BY r) AS body
      FROM t GROUP BY 1, 2),
g AS (SELECT *, min(snapshot_file) OVER (PARTITION BY feed, body) AS first FROM f)
SELECT snapshot_file AS file_name, first AS duplicate_of, records FROM g WHERE snapshot_file <> first
ORDER BY 1"""

ROUTE_HEADWAY_REGULARITY = _PAIRS + """
SELECT route_id, CAST(hour(second_arrival AT TIME ZONE 'UTC') AS INTEGER) AS hour, count(*) AS headways,
       avg(headway_s) AS mean_headway_s, stddev_pop(headway_s) AS stddev_headway_s,
       stddev_pop(headway_s) / nullif(avg(headway_s), 0) AS cv
FROM h GROUP BY 1, 2 ORDER BY 1, 2"""

ALERT_COVERAGE_GAPS = f"""WITH {CONFORMED_TRIPS},
d AS (SELECT route_id, {_DAY} AS service_date, avg(arrival_delay) AS day_mean_s
      FROM trips WHERE route_id IS NOT NULL AND arrival_delay IS NOT NULL GROUP BY 1, 2),
s AS (SELECT *, avg(day_mean_s) OVER (PARTITION BY route_id) AS route_mean_s,
             stddev_pop(day_mean_s) OVER (PARTITION BY route_id) AS sigma,
             count(*) OVER (PARTITION BY route_id) AS days FROM d),
an AS (SELECT route_id, service_date, day_mean_s, (day_mean_s - route_mean_s) / sigma AS z
       FROM s WHERE days >= 7 AND sigma > 0 AND (day_mean_s - route_mean_s) / sigma >= 3),
tok AS (SELECT active_period_start AS ps, active_period_end AS pe, unnest(string_split(affected_routes, ',')) AS tok
        FROM alert_feed WHERE affected_routes IS NOT NULL),
named AS (SELECT ps, pe, {_TOKENS} AS route_id FROM tok)
SELECT an.* FROM an
WHERE NOT EXISTS (
  SELECT 1 FROM named n WHERE n.route_id = an.route_id AND n.route_id <> ''
    AND (n.ps IS NULL OR n.ps < CAST(an.service_date + 1 AS TIMESTAMP) AT TIME ZONE 'UTC')
    AND (n.pe IS NULL OR n.pe > CAST(an.service_date AS TIMESTAMP) AT TIME ZONE 'UTC'))
ORDER BY 1, 2"""

RESOLVE_INGESTION_TS = """
SELECT snapshot_file, "timestamp" AS ingestion_ts, trip_id, route_id, stop_id, arrival_delay, arrival_time,
       departure_delay
FROM trip_feed_legacy"""

FILL_DEFAULT_COLUMNS = """
SELECT *, 0 AS stop_sequence, 0 AS schedule_relationship FROM trip_feed_legacy"""

FILL_MISSING_COLUMNS = """
SELECT snapshot_file, "timestamp" AS ingestion_ts, trip_id, route_id, stop_id, arrival_delay, arrival_time,
       departure_delay, 0 AS stop_sequence, 0 AS schedule_relationship, CAST(NULL AS TIMESTAMPTZ) AS departure_time
FROM trip_feed_legacy"""

ROUTE_DELAY_RANKING = f"""WITH {CONFORMED_TRIPS},
r AS (SELECT route_id, round_even(avg(arrival_delay) * 100, 0) / 100 AS avg_delay_sec,
             count(arrival_delay) AS num_stops
      FROM trips WHERE route_id IS NOT NULL AND arrival_delay IS NOT NULL GROUP BY route_id)
SELECT route_id, avg_delay_sec, num_stops, avg_delay_sec / 60 AS avg_delay_min FROM r
ORDER BY avg_delay_min DESC, route_id LIMIT 5"""

STOP_DWELL_OUTLIERS = f"""WITH {_LATEST_PREDICTIONS},
v AS (SELECT stop_id, trip_id, route_id, arrival_time,
             (epoch_us(departure_time) - epoch_us(arrival_time)) / 1e6 AS dwell_s
      FROM lp WHERE arrival_time IS NOT NULL AND departure_time IS NOT NULL),
s AS (SELECT *, count(*) OVER (PARTITION BY stop_id) AS visits, avg(dwell_s) OVER (PARTITION BY stop_id) AS m,
             stddev_pop(dwell_s) OVER (PARTITION BY stop_id) AS sd FROM v)
SELECT stop_id, trip_id, route_id, arrival_time, dwell_s, m AS stop_mean_s, (dwell_s - m) / sd AS z
FROM s WHERE visits >= 20 AND sd > 0 AND (dwell_s - m) / sd >= 3 ORDER BY 1, 2"""
