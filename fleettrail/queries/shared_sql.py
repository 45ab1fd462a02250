"""DuckDB SQL fragments shared by the reference queries."""

FACT_COLUMNS = "tstamp, latitude, longitude, speed, trip_id"
MEASUREMENT_COLUMNS = "act_time, meters, latitude, longitude, satellites, hdop"
TYPED_COLUMNS = f"vehicle_id, trip_id, opd_date, {MEASUREMENT_COLUMNS}, tstamp"
KNOWN_KEYS = (
    "['VEHICLE_ID', 'EVENT_NO_TRIP', 'OPD_DATE', 'ACT_TIME', 'METERS', "
    "'GPS_LATITUDE', 'GPS_LONGITUDE', 'GPS_SATELLITES', 'GPS_HDOP']"
)
LOCAL_ARRIVAL = "timezone('America/Los_Angeles', arrived_at)"
FLUSH_WINDOW = "to_timestamp(epoch_us(arrived_at) // 1200000000 * 1200)"


def seconds(start: str, end: str) -> str:
    """Build an expression for the seconds elapsed between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def cells(cells_per_degree: int | str) -> str:
    """Build the select expressions for a row's grid cell indices."""
    return (
        f"floor(latitude * {cells_per_degree})::INT AS cell_lat, "
        f"floor(longitude * {cells_per_degree})::INT AS cell_lon"
    )


def great_circle_distance(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> str:
    """Build an expression for the haversine distance between two positions, in metres."""
    return f"""(2 * 6371000 * asin(sqrt(pow(sin(radians({lat_b} - {lat_a}) / 2), 2)
        + cos(radians({lat_a})) * cos(radians({lat_b}))
        * pow(sin(radians({lon_b} - {lon_a}) / 2), 2))))"""


def number(text_expr: str) -> str:
    """Build an expression that parses a measurement string as a double, or null if invalid."""
    return rf"""try_cast(regexp_extract({text_expr},
        '(?i)^[[:space:]]*([+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity))[[:space:]]*$', 1)
        AS DOUBLE)"""


def typed(raw_sql: str) -> str:
    """Build a query that casts raw readings and derives their service date and timestamp."""
    return rf"""
    SELECT *, CASE WHEN abs(act_time) <= 9e9
                   THEN service_date + to_microseconds(round(act_time * 1e6)::BIGINT) END AS tstamp
    FROM (
        SELECT * EXCLUDE (event_no_trip)
                 REPLACE ({number("act_time")} AS act_time, {number("meters")} AS meters),
               event_no_trip AS trip_id,
               {number("gps_latitude")} AS latitude, {number("gps_longitude")} AS longitude,
               {number("gps_satellites")} AS satellites, {number("gps_hdop")} AS hdop,
               CASE WHEN regexp_extract(opd_date, '^\d\d?[A-Za-z]{{3}}(\d{{4}})(:\d\d?){{3}}$', 1)
                         BETWEEN '1678' AND '2261'
                    THEN try_strptime(opd_date, '%d%b%Y:%H:%M:%S') END AS service_date
        FROM ({raw_sql}))"""


def json_of_type(text_expr: str, json_type: str) -> str:
    """Build an expression that returns the text if it is JSON of the given type, else null."""
    return f"CASE WHEN try(json_type({text_expr})) = '{json_type}' THEN {text_expr} END"


def decoded(source_sql: str, json_expr: str) -> str:
    """Build a query that parses the JSON records in ``json_expr`` into typed readings."""

    def extract_id(key: str) -> str:
        return rf"try_cast(regexp_extract(record ->> '{key}', '^[+-]?\d+$') AS BIGINT)"

    return typed(
        f"""
    SELECT *, record IS NULL AS corrupt,
           {extract_id("VEHICLE_ID")} AS vehicle_id, {extract_id("EVENT_NO_TRIP")} AS event_no_trip,
           record ->> 'OPD_DATE' AS opd_date, record ->> 'ACT_TIME' AS act_time,
           record ->> 'METERS' AS meters, record ->> 'GPS_LATITUDE' AS gps_latitude,
           record ->> 'GPS_LONGITUDE' AS gps_longitude,
           record ->> 'GPS_SATELLITES' AS gps_satellites, record ->> 'GPS_HDOP' AS gps_hdop
    FROM (SELECT *, {json_of_type(json_expr, "OBJECT")} AS record FROM ({source_sql}))"""
    )


def apply_row_rules(readings_sql: str) -> str:
    """Build a query that flags each row-level rule violation and sets ``sound`` if there are none."""
    return f"""
    SELECT *, NOT (v1 OR v2 OR v3 OR v4 OR v5 OR v6 OR v8) AS sound
    FROM (
        SELECT *,
               vehicle_id IS NULL OR trip_id IS NULL OR opd_date IS NULL OR act_time IS NULL
                   OR latitude IS NULL OR longitude IS NULL AS v1,
               (latitude BETWEEN 45 AND 46) IS NOT TRUE AS v2,
               (longitude BETWEEN -123 AND -122) IS NOT TRUE AS v3,
               (meters < 0) IS TRUE AS v4,
               (satellites BETWEEN 3 AND 31) IS NOT TRUE AS v5,
               (act_time > 86400) IS TRUE AS v6,
               hdop IS NOT NULL AND satellites IS NULL AS v8
        FROM ({readings_sql}))"""


def apply_validation_rules(readings_sql: str, batch_key: str = "0") -> str:
    """Build a query that adds speeds, per-rule flags, ``violations`` and ``kept`` to typed readings."""
    trip_window = f"(PARTITION BY {batch_key}, vehicle_id, trip_id ORDER BY tstamp NULLS LAST, seq)"
    has_trip_key = "vehicle_id IS NOT NULL AND trip_id IS NOT NULL"
    violation_codes = ", ".join(
        f"CASE WHEN v{rule_no} THEN 'V{rule_no}' END" for rule_no in range(1, 11)
    )
    return f"""
    WITH deltas AS (
        SELECT *,
               count(*) OVER (PARTITION BY {batch_key}, vehicle_id, opd_date, act_time) > 1 AS v9,
               CASE WHEN {has_trip_key} THEN row_number() OVER {trip_window} END::INT AS row_no,
               CASE WHEN {has_trip_key}
                    THEN nullif(meters - lag(meters) OVER {trip_window}, 'NaN') END AS delta_meters,
               CASE WHEN {has_trip_key}
                    THEN {seconds(f"lag(tstamp) OVER {trip_window}", "tstamp")} END AS delta_seconds
        FROM ({apply_row_rules(readings_sql)})
    ), measured AS (
        SELECT *, CASE WHEN delta_seconds <> 0 THEN delta_meters / delta_seconds
                       WHEN delta_seconds = 0 THEN nullif(delta_meters * 'inf'::DOUBLE, 'NaN')
                  END AS raw_speed
        FROM deltas
    ), filled AS (
        SELECT *, coalesce(raw_speed, lead(raw_speed) OVER {trip_window}) AS speed FROM measured
    ), flagged AS (
        SELECT *, (speed > 40) IS TRUE AS v7, (delta_seconds <= 0) IS TRUE AS v10 FROM filled
    )
    SELECT *, concat_ws(',', {violation_codes}) AS violations, sound AND NOT (v7 OR v9 OR v10) AS kept
    FROM flagged"""


def elements(documents_sql: str) -> str:
    """Build a query that explodes the JSON array in ``content`` into one row per element."""
    return f"""
    SELECT * EXCLUDE (content, items), unnest(items)::VARCHAR AS payload,
           (generate_subscripts(items, 1) - 1)::INT AS element_no
    FROM (SELECT *, json_extract({json_of_type("content", "ARRAY")}, '$[*]') AS items
          FROM ({documents_sql}))"""


READINGS = typed("FROM readings")
VALIDATED_READINGS = apply_validation_rules(READINGS)
VALID_TIMED_READINGS = f"FROM ({VALIDATED_READINGS}) WHERE kept AND tstamp IS NOT NULL"

MESSAGES = decoded(
    f"SELECT *, {FLUSH_WINDOW} AS flush_window FROM topic_messages WHERE octet_length(payload) > 0",
    "try(decode(payload))",
)
VALIDATED_BATCHES = apply_validation_rules(
    f"""SELECT *, ((row_number() OVER (PARTITION BY flush_window ORDER BY seq) - 1) // 10000)::INT
                  AS batch_no
        FROM ({MESSAGES})""",
    "flush_window, batch_no",
)

RECORD_LINES = "FROM archive_lines WHERE regexp_matches(line, '[^[:space:]]')"
ARCHIVE = decoded(RECORD_LINES, "line")
VALIDATED_ARCHIVE = apply_validation_rules(ARCHIVE, "file_name")

SNAPSHOT_RECORDS = decoded(
    elements(r"""
    SELECT *, regexp_extract(path, '^breadcrumb_data_(\d{8})/vehicle[^/]*\.json$', 1) AS fetch_day
    FROM snapshot_files WHERE fetch_day <> ''"""),
    "payload",
)

POINTS = """
SELECT trip_id, tstamp, latitude, longitude, speed,
       count(*) OVER (PARTITION BY trip_id, tstamp) AS copies
FROM (SELECT * REPLACE (nullif(speed, 'NaN') AS speed) FROM breadcrumb_history)
WHERE tstamp IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY trip_id, tstamp ORDER BY speed DESC NULLS LAST, latitude, longitude) = 1"""
TRIP_WINDOW = "(PARTITION BY trip_id ORDER BY tstamp)"
