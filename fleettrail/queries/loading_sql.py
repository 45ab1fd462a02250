"""DuckDB reference queries for :mod:`fleettrail.queries.loading`."""

from fleettrail.queries.shared_sql import (
    ARCHIVE,
    FACT_COLUMNS,
    VALIDATED_ARCHIVE,
    VALIDATED_READINGS,
    KNOWN_KEYS,
    LOCAL_ARRIVAL,
    POINTS,
    READINGS,
    TYPED_COLUMNS,
    apply_validation_rules,
)

TABLE_APPEND = f"SELECT {FACT_COLUMNS} FROM ({VALIDATED_READINGS}) WHERE kept"

LOAD_BREADCRUMBS = (
    f"SELECT {FACT_COLUMNS} FROM breadcrumb_history UNION ALL {TABLE_APPEND}"
)

ARCHIVE_SCAN = f"SELECT seq, file_name, corrupt, {TYPED_COLUMNS} FROM ({ARCHIVE})"

ARCHIVE_BACKFILL = (
    f"SELECT seq, file_name, {FACT_COLUMNS} FROM ({VALIDATED_ARCHIVE}) WHERE kept"
)

QUARANTINE_REJECTS = f"""
SELECT seq, file_name, line, corrupt, violations FROM ({VALIDATED_ARCHIVE}) WHERE NOT kept"""

ARCHIVE_TO_TYPED_TABLE = f"""
SELECT seq, file_name, service_date::DATE AS service_day, corrupt, {TYPED_COLUMNS},
       list_sort([name FOR name IN list_distinct(json_keys(record)) IF name NOT IN {KNOWN_KEYS}])
           AS extra_keys
FROM ({ARCHIVE})"""

BACKFILL_UPSERT = f"""
SELECT trip_id, tstamp,
       last(latitude ORDER BY file_name, seq) AS latitude,
       last(longitude ORDER BY file_name, seq) AS longitude,
       last(speed ORDER BY file_name, seq) FILTER (speed IS NOT NULL) AS speed,
       max(file_name) AS file_name
FROM ({ARCHIVE_BACKFILL}) WHERE tstamp IS NOT NULL GROUP BY ALL"""

TRIP_TABLE_UPSERT = f"""
SELECT trip_id, vehicle_id, count(*) AS readings,
       min(tstamp) AS first_tstamp, max(tstamp) AS last_tstamp,
       min(file_name) AS first_file, max(file_name) AS last_file
FROM ({VALIDATED_ARCHIVE}) WHERE kept GROUP BY ALL"""

_KNOWN_BY_DAY = f"""
SELECT * FROM ({READINGS})
JOIN (SELECT DISTINCT {LOCAL_ARRIVAL}::DATE AS arrival_day FROM readings)
ON {LOCAL_ARRIVAL}::DATE <= arrival_day"""

INCREMENTAL_TRIP_REFRESH = f"""
SELECT arrival_day, seq,
       CASE WHEN NOT was_kept THEN 'insert' WHEN NOT kept THEN 'delete' ELSE 'update' END AS action,
       trip_id, old_speed, new_speed
FROM (
    SELECT *, if(kept, speed, NULL) AS new_speed, lag(kept, 1, false) OVER life AS was_kept,
           lag(if(kept, speed, NULL)) OVER life AS old_speed
    FROM ({apply_validation_rules(_KNOWN_BY_DAY, "arrival_day")})
    WINDOW life AS (PARTITION BY seq ORDER BY arrival_day))
WHERE kept <> was_kept OR old_speed IS DISTINCT FROM new_speed"""

HISTORY_COMPACTION = POINTS

# Select every column except the raw CSV line, whose number formatting can vary.
BULK_LOAD_EXPORT_FIELDS = f"SELECT {FACT_COLUMNS} FROM breadcrumb_history"
