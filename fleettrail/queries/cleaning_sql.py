"""DuckDB SQL equivalents of the queries in :mod:`fleettrail.queries.cleaning`."""

from fleettrail.queries.shared_sql import (
    FACT_COLUMNS,
    VALIDATED_READINGS,
    MEASUREMENT_COLUMNS,
    READINGS,
    TYPED_COLUMNS,
    apply_validation_rules,
    typed,
)

TYPED_READINGS = (
    f"SELECT seq, {MEASUREMENT_COLUMNS}, service_date, tstamp FROM ({READINGS})"
)

ENRICH_READINGS = f"""
SELECT seq, vehicle_id, trip_id, row_no, tstamp, meters, delta_meters, delta_seconds,
       raw_speed, speed
FROM ({VALIDATED_READINGS})"""

READING_VIOLATIONS = f"SELECT seq, violations, kept FROM ({VALIDATED_READINGS})"

CLEAN_BREADCRUMBS = (
    f"SELECT seq, vehicle_id, {FACT_COLUMNS} FROM ({VALIDATED_READINGS}) WHERE kept"
)

VALIDATION_REPORT = f"""
WITH verdicts AS MATERIALIZED (SELECT violations FROM ({VALIDATED_READINGS})),
     rules AS (SELECT 'V' || number AS rule FROM range(1, 11) AS numbers(number)),
     counts AS (
         SELECT rule,
                (SELECT count(*) FROM verdicts WHERE rule IN split(violations, ',')) AS broken,
                (SELECT count(*) FROM verdicts WHERE violations = rule) AS sole_cause
         FROM rules
         UNION ALL
         SELECT 'ANY', count(*), count(*) FILTER (violations NOT LIKE '%,%')
         FROM verdicts WHERE violations <> '')
SELECT rule, (SELECT count(*) FROM verdicts) AS checked, broken, sole_cause, broken = 0 AS passed
FROM counts"""

REVALIDATE_WITH_BOUNDS = f"""
SELECT seq, if(kept, 'withdrawn', 'admitted') AS verdict, violations AS old_violations,
       concat_ws(',', if(v1, 'V1', NULL), if(v2, 'V2', NULL), if(v3, 'V3', NULL),
                 if(v4, 'V4', NULL), if(satellites BETWEEN 4 AND 31, NULL, 'V5'),
                 if(act_time > 108000, 'V6', NULL), if(speed > 30, 'V7', NULL),
                 if(v8, 'V8', NULL), if(v9, 'V9', NULL), if(v10, 'V10', NULL),
                 if(speed < 0, 'V11', NULL)) AS new_violations
FROM ({VALIDATED_READINGS})
WHERE kept <> (new_violations = '')"""

_DEDUPLICATED_READINGS = """
SELECT * EXCLUDE (seq, arrived_at), min(seq) AS seq, count(*) AS copies FROM readings GROUP BY ALL"""

CLEAN_AFTER_DEDUP = f"""
SELECT seq, vehicle_id, {FACT_COLUMNS}, copies FROM ({apply_validation_rules(typed(_DEDUPLICATED_READINGS))}) WHERE kept"""

_PREFILTERED_READINGS = f"""
SELECT seq, {TYPED_COLUMNS}, NOT kept AS rescued FROM ({VALIDATED_READINGS}) WHERE sound AND NOT v9"""

CLEAN_BEFORE_SPEED = f"""
SELECT seq, vehicle_id, {FACT_COLUMNS}, rescued FROM ({apply_validation_rules(_PREFILTERED_READINGS)}) WHERE kept"""
