"""DuckDB reference queries for :mod:`fleettrail.queries.collection`.

Equivalent JSON can be serialised in different ways, so queries whose names end in ``_FIELDS``
return every column except ``payload``.
"""

from fleettrail.queries.shared_sql import (
    FACT_COLUMNS,
    LOCAL_ARRIVAL,
    MESSAGES,
    READINGS,
    SNAPSHOT_RECORDS,
    TYPED_COLUMNS,
    decoded,
    elements,
    json_of_type,
    apply_validation_rules,
)

ROSTER_SCAN = r"""
SELECT line_no, regexp_replace(replace(field.quoted, '""', '"') || field.plain, '^\s+|\s+$', '', 'g')
                AS requested_id
FROM (SELECT line_no, regexp_extract(line, '^(?:"((?:[^"]|"")*)"?)?([^,]*)', ['quoted', 'plain'])
                      AS field
      FROM vehicle_roster)
WHERE requested_id <> ''"""


def _decode_hex(hex_digits: str, width: int) -> str:
    codes = f"regexp_extract_all({hex_digits}, '.{{{width}}}')"
    return f"array_to_string([chr(('0x' || code)::INT) FOR code IN {codes}], '')"


# Covers UTF-8, ISO-8859-1, and UTF-16 with a byte order mark. Surrogate pairs become "?".
_BIG_ENDIAN = r"if(hex(body) LIKE 'FFFE%', regexp_replace(hex(body), '(..)(..)', '\2\1', 'g'), hex(body))"
_CONTENT = f"""
CASE WHEN http_status BETWEEN 200 AND 299 THEN
    CASE lower(coalesce(nullif(charset, ''), 'utf-8'))
        WHEN 'utf-8' THEN try(decode(body))
        WHEN 'iso-8859-1' THEN {_decode_hex("hex(body)", 2)}
        WHEN 'utf-16' THEN {_decode_hex(f"({_BIG_ENDIAN})[5:]", 4)}
    END
END"""

_OUTCOMES = f"""
SELECT *, coalesce(json_array_length({json_of_type("content", "ARRAY")}), 0)::BIGINT AS records,
       CASE WHEN http_status IS NULL THEN 'url_error'
            WHEN http_status NOT BETWEEN 200 AND 299 THEN 'http_error'
            WHEN records > 0 THEN 'ok'
            WHEN json_valid(content) THEN 'no_records'
            ELSE 'other_error' END AS outcome
FROM (SELECT * EXCLUDE (body), {_CONTENT} AS content FROM api_responses)"""

_ROSTER_OUTCOMES = f"FROM ({_OUTCOMES}) SEMI JOIN ({ROSTER_SCAN}) USING (requested_id)"

_PUBLISHED = f"""
SELECT *, row_number() OVER (ORDER BY fetched_at, response_id, line_no, element_no) - 1 AS seq,
       strftime(timezone('America/Los_Angeles', fetched_at), '%Y%m%d') AS arrival_day
FROM ({elements(_OUTCOMES)}) JOIN ({ROSTER_SCAN}) USING (requested_id)"""

_KEY_COUNT = "len(list_distinct(json_keys(record)))::INT AS key_count"

VEHICLE_FETCH = f"""
SELECT response_id, requested_id, http_status, reason, outcome, content FROM ({_ROSTER_OUTCOMES})"""

FETCH_OUTCOMES = f"""
SELECT response_id, requested_id, http_status, outcome, records FROM ({_OUTCOMES})"""

RESPONSE_EXPLODE_FIELDS = f"""
SELECT response_id, requested_id, element_no FROM ({elements(_ROSTER_OUTCOMES)})"""

VEHICLE_PUBLISH_COUNTS = f"""
SELECT requested_id, listed, count(response_id) AS responses,
       count(*) FILTER (outcome LIKE '%error') AS failed,
       (listed * coalesce(sum(records), 0))::BIGINT AS published
FROM (SELECT requested_id, count(*) AS listed FROM ({ROSTER_SCAN}) GROUP BY ALL)
LEFT JOIN ({_OUTCOMES}) USING (requested_id)
GROUP BY requested_id, listed"""

VEHICLE_COUNTS = (
    f"SELECT requested_id, count(*) AS published FROM ({_PUBLISHED}) GROUP BY ALL"
)

TOPIC_PUBLISH = f"SELECT seq, line_no, response_id, element_no FROM ({_PUBLISHED})"

FETCH_AND_PUBLISH_FIELDS = f"""
SELECT line_no, response_id, element_no, requested_id, {_KEY_COUNT}, trip_id, tstamp
FROM ({decoded(_PUBLISHED, "payload")})"""

_SNAPSHOTS = f"""
SELECT *, strftime(moment, '%Y%m%d') AS fetch_day,
       'breadcrumb_data_' || fetch_day || '/vehicle_' || requested_id
           || strftime(moment, '_%Y%m%d_%H%M%S.json') AS path
FROM (SELECT *, timezone('America/Los_Angeles', fetched_at) AS moment FROM ({_ROSTER_OUTCOMES}))
WHERE outcome IN ('ok', 'no_records')
QUALIFY row_number() OVER (PARTITION BY path ORDER BY fetched_at DESC, response_id DESC) = 1"""

SNAPSHOT_WRITE = (
    f"SELECT path, content, requested_id, response_id, fetch_day FROM ({_SNAPSHOTS})"
)

FETCH_TO_SNAPSHOTS = f"""
SELECT path, fetch_day, requested_id, response_id, records FROM ({_SNAPSHOTS})"""

SNAPSHOT_SCAN = f"SELECT path, element_no, {TYPED_COLUMNS} FROM ({SNAPSHOT_RECORDS})"

SNAPSHOT_REPLAY_FIELDS = f"""
SELECT path, element_no, fetch_day, {_KEY_COUNT}, trip_id, tstamp FROM ({SNAPSHOT_RECORDS})"""

MESSAGE_ENCODE_FIELDS = f"""
SELECT seq, 9 AS key_count, null_count, vehicle_id, trip_id, tstamp
FROM ({READINGS}) JOIN (
    SELECT seq, (9 - list_count([vehicle_id::VARCHAR, event_no_trip::VARCHAR, opd_date, act_time,
                                 meters, gps_latitude, gps_longitude, gps_satellites, gps_hdop])
                )::INT AS null_count
    FROM readings) USING (seq)"""

MESSAGE_DECODE = f"SELECT seq, corrupt, {TYPED_COLUMNS} FROM ({MESSAGES})"

LOCAL_DAY_KEY = f"""
SELECT seq, strftime({LOCAL_ARRIVAL}, '%Y%m%d') AS arrival_day,
       strftime({LOCAL_ARRIVAL}, '%Y%m%d_%H%M%S') AS arrival_time
FROM topic_messages"""

ROSTER_TO_TABLE = f"""
SELECT line_no, response_id, element_no, arrival_day, {FACT_COLUMNS}
FROM ({apply_validation_rules(decoded(_PUBLISHED, "payload"), "arrival_day")}) WHERE kept"""
