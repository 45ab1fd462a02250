"""Column names and schemas shared across jobs."""

# JSON record keys and their corresponding columns in the raw readings table.
RECORD_KEYS = (
    "VEHICLE_ID",
    "EVENT_NO_TRIP",
    "OPD_DATE",
    "ACT_TIME",
    "METERS",
    "GPS_LATITUDE",
    "GPS_LONGITUDE",
    "GPS_SATELLITES",
    "GPS_HDOP",
)
RAW_FIELDS = tuple(key.lower() for key in RECORD_KEYS)

# Maps each measurement's raw string column to its parsed numeric column.
MEASUREMENTS = {
    "act_time": "act_time",
    "meters": "meters",
    "gps_latitude": "latitude",
    "gps_longitude": "longitude",
    "gps_satellites": "satellites",
    "gps_hdop": "hdop",
}
TYPED_FIELDS = ("vehicle_id", "trip_id", "opd_date", *MEASUREMENTS.values(), "tstamp")

TRIP_KEY = ("vehicle_id", "trip_id")

FACT_COLUMNS = ("tstamp", "latitude", "longitude", "speed", "trip_id")
CLEAN_COLUMNS = ("seq", "vehicle_id", *FACT_COLUMNS)

FACTS_SCHEMA = "tstamp timestamp_ntz, latitude double, longitude double, speed double, trip_id bigint"
CLEAN_READINGS_SCHEMA = f"seq bigint, vehicle_id bigint, {FACTS_SCHEMA}"
RAW_READINGS_SCHEMA = (
    "seq bigint, arrived_at timestamp, vehicle_id bigint, event_no_trip bigint, opd_date string, "
    "act_time string, meters string, gps_latitude string, gps_longitude string, "
    "gps_satellites string, gps_hdop string"
)
TYPED_READINGS_SCHEMA = (
    "vehicle_id bigint, trip_id bigint, opd_date string, act_time double, meters double, "
    "latitude double, longitude double, satellites double, hdop double, tstamp timestamp_ntz"
)
MESSAGES_SCHEMA = "seq bigint, message_id bigint, arrived_at timestamp, payload binary"
ARCHIVE_LINES_SCHEMA = "seq bigint, file_name string, line string"
ROSTER_LINES_SCHEMA = "line_no bigint, line string"
SNAPSHOT_FILES_SCHEMA = "path string, content string"
RESPONSES_SCHEMA = (
    "response_id bigint, requested_id string, fetched_at timestamp, http_status int, "
    "reason string, charset string, body binary"
)
