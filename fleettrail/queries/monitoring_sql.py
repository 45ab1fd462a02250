"""DuckDB reference queries for :mod:`fleettrail.queries.monitoring`."""

from fleettrail.queries.collection_sql import ROSTER_SCAN
from fleettrail.queries.shared_sql import (
    ARCHIVE,
    FLUSH_WINDOW,
    VALIDATED_BATCHES,
    VALIDATED_READINGS,
    KNOWN_KEYS,
    LOCAL_ARRIVAL,
    MESSAGES,
    READINGS,
    RECORD_LINES,
    SNAPSHOT_RECORDS,
    VALID_TIMED_READINGS,
    cells,
    apply_validation_rules,
    great_circle_distance,
    number,
    seconds,
)

INGEST_COUNTS = f"""
SELECT {FLUSH_WINDOW} AS flush_window, count(*) AS received, count(*) - count(kept) AS empty,
       count(DISTINCT batch_no) AS batches, count(*) FILTER (corrupt) AS corrupt,
       count(*) FILTER (NOT kept) AS rejected, count(*) FILTER (kept) AS loaded
FROM topic_messages
LEFT JOIN (SELECT seq, batch_no, corrupt, kept FROM ({VALIDATED_BATCHES})) USING (seq)
GROUP BY ALL"""

BATCH_CUT_EFFECTS = f"""
SELECT seq, cut.trip_id,
       CASE WHEN NOT whole.kept THEN 'only_batched' WHEN NOT cut.kept THEN 'only_whole'
            ELSE 'speed_differs' END AS effect,
       cut.speed AS batched_speed, whole.speed AS whole_speed
FROM ({VALIDATED_BATCHES}) AS cut JOIN ({apply_validation_rules(MESSAGES)}) AS whole USING (seq)
WHERE cut.kept <> whole.kept OR cut.kept AND cut.speed IS DISTINCT FROM whole.speed"""

ARCHIVE_PREVIEW = f"""
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY seq))::INT AS record_no,
       seq, line, count(*) OVER (PARTITION BY file_name) AS records
{RECORD_LINES} QUALIFY record_no <= 2"""

PAYLOAD_SCHEMA_DRIFT = f"""
SELECT *, json_key IN {KNOWN_KEYS} AS known,
       file_name = min(file_name) OVER (PARTITION BY json_key, json_type) AS is_new
FROM (
    SELECT file_name, entry.key AS json_key,
           CASE WHEN entry.type = 'VARCHAR' THEN 'string'
                WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(entry.type) END AS json_type,
           count(*) AS records
    FROM ({ARCHIVE}), LATERAL json_each(record) AS entry GROUP BY ALL)"""

SNAPSHOT_ARCHIVE_RECONCILE = f"""
WITH sides AS (
    SELECT vehicle_id, trip_id, opd_date, act_time, true AS is_reported
    FROM ({SNAPSHOT_RECORDS}) WHERE NOT corrupt
    UNION ALL
    SELECT vehicle_id, trip_id, opd_date, act_time, false FROM ({ARCHIVE}) WHERE NOT corrupt
), counted AS (
    SELECT * EXCLUDE (is_reported),
           count(*) FILTER (is_reported) AS r, count(*) FILTER (NOT is_reported) AS a
    FROM sides GROUP BY ALL
)
SELECT vehicle_id, trip_id, sum(r)::BIGINT AS reported, sum(a)::BIGINT AS archived,
       sum(least(r, a))::BIGINT AS matched, sum(greatest(r - a, 0))::BIGINT AS missing,
       sum(greatest(a - r, 0))::BIGINT AS surplus
FROM counted GROUP BY ALL"""

ROSTER_COVERAGE = f"""
SELECT coalesce(requested_id, vehicle_id::VARCHAR) AS vehicle,
       CASE WHEN requested_id IS NULL THEN 'unlisted' WHEN vehicle_id IS NULL THEN 'silent'
            ELSE 'active' END AS status,
       count(seq) AS readings, count(DISTINCT service_date::DATE) AS service_days,
       max(service_date::DATE) AS last_service_day
FROM (FROM ({READINGS}) WHERE vehicle_id IS NOT NULL)
FULL JOIN (SELECT DISTINCT requested_id FROM ({ROSTER_SCAN})) ON requested_id = vehicle_id::VARCHAR
GROUP BY ALL"""

ARRIVAL_DELAY_PROFILE = f"""
SELECT arrival_day, count(*) AS readings, count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay > 3600) AS over_hour, quantile_cont(delay, 0.5) AS p50,
       quantile_cont(delay, 0.95) AS p95, quantile_cont(delay, 0.99) AS p99, max(delay) AS max_delay
FROM (SELECT {LOCAL_ARRIVAL}::DATE AS arrival_day, {seconds("tstamp", LOCAL_ARRIVAL)} AS delay
      FROM ({READINGS}) WHERE tstamp IS NOT NULL)
GROUP BY ALL"""

DAILY_VOLUME_CHECK = """
WITH calendar AS (
    SELECT unnest(generate_series(min(tstamp)::DATE, max(tstamp)::DATE, INTERVAL 1 DAY))::DATE
           AS event_day
    FROM breadcrumb_history
), days AS (
    SELECT event_day, count(tstamp) AS loaded,
           count(DISTINCT (trip_id, tstamp)) FILTER (tstamp IS NOT NULL) AS points,
           count(DISTINCT trip_id) AS trips
    FROM calendar LEFT JOIN breadcrumb_history ON tstamp::DATE = event_day GROUP BY ALL
)
SELECT *, median(points) OVER (ORDER BY event_day ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING)
          AS baseline,
       (points < baseline / 4) IS TRUE AS thin, loaded > 1.5 * points AS reloaded
FROM days"""

VEHICLE_DAY_QUALITY = f"""
WITH verdicts AS MATERIALIZED (
    SELECT vehicle_id, service_date::DATE AS service_day, violations, kept FROM ({VALIDATED_READINGS})
), totals AS (
    SELECT vehicle_id, service_day, count(*) AS readings, count(*) FILTER (NOT kept) AS rejected
    FROM verdicts GROUP BY ALL
), worst AS (
    SELECT DISTINCT ON (vehicle_id, service_day) vehicle_id, service_day, code, count(*) AS hits
    FROM (SELECT *, unnest(split(violations, ',')) AS code FROM verdicts WHERE NOT kept)
    GROUP BY vehicle_id, service_day, code ORDER BY hits DESC, code[2:]::INT
)
SELECT totals.*, rejected / readings AS reject_rate, code AS top_rule,
       coalesce(hits, 0) AS top_rule_rows
FROM totals LEFT JOIN worst ON totals.vehicle_id IS NOT DISTINCT FROM worst.vehicle_id
                           AND totals.service_day IS NOT DISTINCT FROM worst.service_day"""

DUPLICATE_AUDIT = f"""
SELECT min(seq) AS first_seq, vehicle_id, opd_date, act_time, count(*) AS copies,
       count(DISTINCT (trip_id, meters, latitude, longitude, satellites, hdop)) AS variants,
       CASE WHEN variants = 1 THEN 'repeat' WHEN count(DISTINCT [trip_id]) > 1 THEN 'cross_trip'
            ELSE 'conflict' END AS kind,
       {seconds("min(arrived_at)", "max(arrived_at)")} AS spread_seconds
FROM ({READINGS}) GROUP BY vehicle_id, opd_date, act_time HAVING copies > 1"""

FIELD_PROFILE = f"""
WITH texts AS (
    FROM readings UNPIVOT INCLUDE NULLS (text FOR field IN
        (act_time, meters, gps_latitude, gps_longitude, gps_satellites, gps_hdop))
), parsed AS (
    SELECT {LOCAL_ARRIVAL}::DATE AS arrival_day, field, text, {number("text")} AS parsed FROM texts
)
SELECT arrival_day, field, count(*) - count(text) AS missing,
       count(text) - count(parsed) AS unreadable, count(*) FILTER (isinf(parsed)) AS infinite,
       count(*) FILTER (isfinite(parsed)) AS finite,
       count(DISTINCT parsed) FILTER (isfinite(parsed)) AS distinct_values,
       min(parsed) FILTER (isfinite(parsed)) AS min_value,
       max(parsed) FILTER (isfinite(parsed)) AS max_value
FROM parsed GROUP BY ALL"""

_IN_AREA = "latitude BETWEEN 45 AND 46 AND longitude BETWEEN -123 AND -122"

GPS_QUALITY_MAP = f"""
SELECT {cells(200)}, count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles,
       count(*) FILTER (satellites IS NULL OR satellites < 7) AS weak,
       avg(satellites) FILTER (satellites BETWEEN 3 AND 31) AS mean_satellites,
       avg(hdop) FILTER (isfinite(hdop) AND hdop > 0) AS mean_hdop
FROM ({READINGS}) WHERE {_IN_AREA} GROUP BY ALL"""

ODOMETER_GPS_MISMATCH = f"""
WITH steps AS (
    SELECT vehicle_id, {seconds("lag(tstamp) OVER trip", "tstamp")} AS duration,
           meters - lag(meters) OVER trip AS rolled,
           {great_circle_distance("lag(latitude) OVER trip", "lag(longitude) OVER trip", "latitude", "longitude")}
           AS moved
    {VALID_TIMED_READINGS}
    WINDOW trip AS (PARTITION BY vehicle_id, trip_id ORDER BY tstamp)
)
SELECT vehicle_id, count(*) AS steps, sum(rolled) AS odometer_m, sum(moved) AS gps_m,
       gps_m / odometer_m AS ratio, ratio < 0.9 OR ratio > 1.1 AS suspect
FROM steps WHERE duration <= 10 AND rolled BETWEEN 20 AND 400 AND moved <= 400
GROUP BY vehicle_id"""

POSITION_GAP_FILL = f"""
WITH fixes AS (
    SELECT *, CASE WHEN {_IN_AREA} THEN struct_pack(seq, tstamp, latitude, longitude) END AS fix
    FROM ({READINGS}) WHERE vehicle_id IS NOT NULL AND trip_id IS NOT NULL AND tstamp IS NOT NULL
), lost AS (
    SELECT seq, tstamp, lag(fix IGNORE NULLS) OVER trip AS a, lead(fix IGNORE NULLS) OVER trip AS b
    FROM fixes WINDOW trip AS (PARTITION BY vehicle_id, trip_id ORDER BY tstamp, seq)
    QUALIFY fix IS NULL
), placed AS (
    SELECT *, {seconds("a.tstamp", "b.tstamp")} AS gap,
           CASE WHEN gap > 0 AND gap <= 60 THEN {seconds("a.tstamp", "tstamp")} / gap END AS part
    FROM lost
)
SELECT seq, a.seq AS before_seq, b.seq AS after_seq,
       a.latitude + (b.latitude - a.latitude) * part AS latitude,
       a.longitude + (b.longitude - a.longitude) * part AS longitude
FROM placed"""
