"""DuckDB reference SQL for :mod:`fleettrail.queries.streams`, written as batch queries.

Queries whose name ends in ``_FIELDS`` return every column except the archived ``line``.
"""

from fleettrail.queries.shared_sql import (
    FACT_COLUMNS,
    VALIDATED_BATCHES,
    LOCAL_ARRIVAL,
    MESSAGES,
    READINGS,
    cells,
    apply_validation_rules,
    apply_row_rules,
    seconds,
)

_ROW_VALID_READINGS = (
    f"FROM ({apply_row_rules(READINGS)}) WHERE sound AND tstamp IS NOT NULL"
)

MESSAGE_STREAM = "SELECT seq, message_id, arrived_at, payload FROM topic_messages"

STREAM_ARCHIVE_FIELDS = f"""
SELECT seq, strftime({LOCAL_ARRIVAL}, '%Y%m%d') AS arrival_day, corrupt,
       len(list_distinct(json_keys(record)))::INT AS key_count
FROM ({MESSAGES})"""

ARCHIVE_WRITE_FIELDS = f"SELECT seq, arrival_day FROM ({STREAM_ARCHIVE_FIELDS})"

STREAM_INGEST = f"SELECT seq, flush_window, batch_no, {FACT_COLUMNS} FROM ({VALIDATED_BATCHES}) WHERE kept"

STREAM_CONTINUOUS_TRIPS = f"SELECT seq, vehicle_id, {FACT_COLUMNS} FROM ({apply_validation_rules(MESSAGES)}) WHERE kept"

STREAM_DROP_REDELIVERIES = """
SELECT DISTINCT ON (message_id) message_id, seq, arrived_at, payload
FROM topic_messages ORDER BY message_id, seq"""

STREAM_RULE_MONITOR = f"""
SELECT flush_window AS window_start, count(*) AS messages, count(*) FILTER (corrupt) AS corrupt,
       count(*) FILTER (v1) AS v1, count(*) FILTER (v2) AS v2, count(*) FILTER (v3) AS v3,
       count(*) FILTER (v4) AS v4, count(*) FILTER (v5) AS v5, count(*) FILTER (v6) AS v6,
       count(*) FILTER (v8) AS v8, count(*) FILTER (NOT sound) AS bad, bad * 10 > messages AS alert
FROM ({apply_row_rules(MESSAGES)}) GROUP BY flush_window"""

STREAM_LATEST_POSITION = f"""
SELECT vehicle_id, seq, trip_id, tstamp, latitude, longitude,
       count(*) OVER (PARTITION BY vehicle_id) AS messages
FROM ({apply_row_rules(MESSAGES)}) WHERE sound AND tstamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY vehicle_id ORDER BY tstamp DESC, seq DESC) = 1"""

STREAM_VEHICLE_SESSIONS = f"""
WITH marked AS (
    SELECT *, tstamp > lag(tstamp) OVER (PARTITION BY vehicle_id ORDER BY tstamp)
                       + INTERVAL 20 MINUTE AS opens
    {_ROW_VALID_READINGS}
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY vehicle_id ORDER BY tstamp) AS session
    FROM marked
)
SELECT vehicle_id, min(tstamp) AS session_start, max(tstamp) AS session_end,
       count(*) AS readings, count(DISTINCT trip_id) AS trips
FROM numbered GROUP BY vehicle_id, session"""

STREAM_OUT_OF_ORDER = f"""
SELECT *, {seconds("tstamp", "newest_seen")} AS behind_s
FROM (
    SELECT seq, vehicle_id, trip_id, tstamp,
           max(tstamp) OVER (PARTITION BY vehicle_id, trip_id ORDER BY seq) AS newest_seen
    {_ROW_VALID_READINGS})
WHERE tstamp < newest_seen"""

STREAM_AREA_ACTIVITY = f"""
SELECT time_bucket(INTERVAL 5 MINUTE, tstamp) - to_minutes(back) AS window_start, {cells(100)},
       count(*) AS readings, count(DISTINCT vehicle_id) AS vehicles
FROM (SELECT *, unnest([0, 5, 10]) AS back {_ROW_VALID_READINGS}) GROUP BY ALL"""
