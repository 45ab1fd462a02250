"""DuckDB reference SQL for the queries in :mod:`fleettrail.queries.steps`."""

from fleettrail.queries.shared_sql import (
    FACT_COLUMNS,
    VALIDATED_READINGS,
    MEASUREMENT_COLUMNS,
    READINGS,
    TYPED_COLUMNS,
)

COERCE_NUMERIC = f"SELECT seq, {MEASUREMENT_COLUMNS} FROM ({READINGS})"
SERVICE_DATE = f"SELECT seq, opd_date, service_date FROM ({READINGS})"
EVENT_TIMESTAMP = f"SELECT seq, service_date, act_time, tstamp FROM ({READINGS})"

TRIP_ORDER = f"SELECT seq, vehicle_id, trip_id, row_no FROM ({VALIDATED_READINGS})"
TRIP_DELTAS = f"SELECT seq, delta_meters, delta_seconds FROM ({VALIDATED_READINGS})"
TRIP_SPEED = f"SELECT seq, raw_speed FROM ({VALIDATED_READINGS})"
SPEED_BACKFILL = f"SELECT seq, raw_speed, speed FROM ({VALIDATED_READINGS})"
READINGS_WITH_SPEED = f"""
SELECT seq, {TYPED_COLUMNS}, delta_meters, delta_seconds, speed FROM ({VALIDATED_READINGS})"""

RULE_REQUIRED = f"""
SELECT seq, vehicle_id, trip_id, opd_date, act_time, latitude, longitude
FROM ({VALIDATED_READINGS}) WHERE v1"""
RULE_LATITUDE = f"SELECT seq, latitude FROM ({VALIDATED_READINGS}) WHERE v2"
RULE_LONGITUDE = f"SELECT seq, longitude FROM ({VALIDATED_READINGS}) WHERE v3"
RULE_METERS = f"SELECT seq, meters FROM ({VALIDATED_READINGS}) WHERE v4"
RULE_SATELLITES = f"SELECT seq, satellites FROM ({VALIDATED_READINGS}) WHERE v5"
RULE_ACT_TIME = f"SELECT seq, act_time FROM ({VALIDATED_READINGS}) WHERE v6"
RULE_SPEED = f"SELECT seq, speed FROM ({VALIDATED_READINGS}) WHERE v7"
RULE_HDOP = f"SELECT seq, hdop FROM ({VALIDATED_READINGS}) WHERE v8"
RULE_UNIQUE = (
    f"SELECT seq, vehicle_id, opd_date, act_time FROM ({VALIDATED_READINGS}) WHERE v9"
)
RULE_MONOTONIC = (
    f"SELECT seq, vehicle_id, trip_id, tstamp FROM ({VALIDATED_READINGS}) WHERE v10"
)

VIOLATION_UNION = f"SELECT seq, violations FROM ({VALIDATED_READINGS}) WHERE NOT kept"
DROP_INVALID = (
    f"SELECT seq, {TYPED_COLUMNS}, speed FROM ({VALIDATED_READINGS}) WHERE kept"
)
OUTPUT_PROJECTION = f"SELECT {FACT_COLUMNS} FROM ({VALIDATED_READINGS}) WHERE kept"
