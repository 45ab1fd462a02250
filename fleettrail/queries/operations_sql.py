"""DuckDB reference SQL for the queries in :mod:`fleettrail.queries.operations`."""

from fleettrail.queries.shared_sql import (
    TRIP_WINDOW,
    VALIDATED_READINGS,
    POINTS,
    VALID_TIMED_READINGS,
    cells,
    great_circle_distance,
    seconds,
)

_POINT_DELTAS = f"""
SELECT *, lag(struct_pack(tstamp, latitude, longitude, speed)) OVER {TRIP_WINDOW} AS earlier,
       {seconds(f"lag(tstamp) OVER {TRIP_WINDOW}", "tstamp")} AS step_s
FROM ({POINTS})"""

TRIP_SUMMARY = f"""
SELECT vehicle_id, trip_id, count(*) AS readings, min(tstamp) AS start_time,
       max(tstamp) AS end_time, {seconds("min(tstamp)", "max(tstamp)")} AS duration_s,
       coalesce(sum(delta_meters) FILTER (raw_speed BETWEEN 0 AND 40), 0) AS distance_m,
       avg(speed) FILTER (speed BETWEEN 0 AND 40) AS mean_speed,
       max(speed) FILTER (speed BETWEEN 0 AND 40) AS max_speed
{VALID_TIMED_READINGS} GROUP BY ALL"""

VEHICLE_DAILY_USAGE = f"""
WITH trips AS MATERIALIZED (SELECT *, start_time::DATE AS event_day FROM ({TRIP_SUMMARY})),
events AS (
    SELECT vehicle_id, event_day, unnest([start_time, end_time]) AS moment, unnest([1, -1]) AS change
    FROM trips
), pieces AS (
    SELECT vehicle_id, event_day, sum(change) OVER shift AS running,
           epoch_us(lead(moment) OVER shift) - epoch_us(moment) AS micros
    FROM events WINDOW shift AS (PARTITION BY vehicle_id, event_day ORDER BY moment)
), times AS (
    SELECT vehicle_id, event_day, coalesce(sum(micros) FILTER (running > 0), 0) / 1e6 AS service_s,
           coalesce(sum(micros) FILTER (running = 0), 0) / 1e6 AS layover_s
    FROM pieces GROUP BY ALL
)
SELECT *, sum(distance_m) OVER (PARTITION BY vehicle_id ORDER BY event_day) AS running_distance_m
FROM (SELECT vehicle_id, event_day, count(*) AS trips, sum(distance_m) AS distance_m
      FROM trips GROUP BY ALL)
JOIN times USING (vehicle_id, event_day)"""

TRIP_OVERLAPS = f"""
WITH trips AS MATERIALIZED ({TRIP_SUMMARY}),
pairs AS (
    SELECT a.vehicle_id, a.trip_id, b.trip_id AS other,
           {seconds("greatest(a.start_time, b.start_time)", "least(a.end_time, b.end_time)")}
           AS shared
    FROM trips AS a JOIN trips AS b ON a.vehicle_id = b.vehicle_id AND a.trip_id <> b.trip_id
)
SELECT vehicle_id, trip_id, count(*) AS other_trips, max(shared) AS longest_overlap_s,
       first(other ORDER BY shared DESC, other) AS longest_with
FROM pairs WHERE shared > 0 GROUP BY ALL"""

REPORTING_GAPS = f"""
WITH verdicts AS MATERIALIZED (SELECT vehicle_id, trip_id, tstamp, kept FROM ({VALIDATED_READINGS})),
gaps AS (
    SELECT vehicle_id, trip_id,
           lag(tstamp) OVER (PARTITION BY vehicle_id, trip_id ORDER BY tstamp) AS gap_start,
           tstamp AS gap_end, {seconds("gap_start", "gap_end")} AS gap_s
    FROM verdicts WHERE kept AND tstamp IS NOT NULL QUALIFY gap_s > 30
), counted AS (
    SELECT *, (SELECT count(*) FROM verdicts AS v
               WHERE NOT kept AND v.vehicle_id = gaps.vehicle_id AND v.trip_id = gaps.trip_id
                     AND tstamp > gap_start AND tstamp < gap_end) AS rejected_inside
    FROM gaps
)
SELECT *, if(rejected_inside = 0, 'silence', 'rejected') AS cause FROM counted"""

FLEET_POSITIONS_AS_OF = f"""
SELECT vehicle_id, time_bucket(INTERVAL 5 MINUTE, tstamp) + to_minutes(ahead) AS as_of,
       seq, trip_id, latitude, longitude, speed, {seconds("tstamp", "as_of")} AS age_s
FROM (SELECT *, unnest([0, 5, 10]) AS ahead {VALID_TIMED_READINGS})
WHERE age_s BETWEEN 0 AND 600
QUALIFY row_number() OVER (PARTITION BY vehicle_id, as_of ORDER BY tstamp DESC, seq DESC) = 1"""

SLOWDOWNS_AGAINST_HISTORY = f"""
SELECT vehicle_id, trip_id, count(*) AS compared, avg(speed) AS mean_speed,
       avg(usual) AS usual_speed, mean_speed / usual_speed AS ratio, ratio < 0.5 AS slow
FROM (SELECT *, {cells(500)} {VALID_TIMED_READINGS} AND speed > 0.5 AND speed <= 40)
JOIN (SELECT {cells(500)}, avg(speed) AS usual FROM ({POINTS}) WHERE speed > 0.5 AND speed <= 40
      GROUP BY ALL HAVING count(*) >= 10) USING (cell_lat, cell_lon)
GROUP BY vehicle_id, trip_id"""

DWELL_EPISODES = f"""
WITH runs AS (
    SELECT *, count(*) FILTER ((speed BETWEEN 0 AND 0.5) IS NOT TRUE OR step_s > 60)
              OVER {TRIP_WINDOW} AS run
    FROM ({_POINT_DELTAS})
)
SELECT trip_id, min(tstamp) AS start_time, max(tstamp) AS end_time,
       {seconds("min(tstamp)", "max(tstamp)")} AS dwell_s, count(*) AS points,
       avg(latitude) AS latitude, avg(longitude) AS longitude
FROM runs WHERE speed BETWEEN 0 AND 0.5 GROUP BY trip_id, run HAVING dwell_s >= 15"""

HARSH_SPEED_CHANGES = f"""
SELECT trip_id, tstamp, latitude, longitude, speed, (speed - earlier.speed) / step_s AS acceleration,
       if(acceleration > 0, 'accelerate', 'brake') AS kind
FROM ({_POINT_DELTAS})
WHERE speed BETWEEN 0 AND 40 AND earlier.speed BETWEEN 0 AND 40 AND step_s <= 10
      AND abs(acceleration) >= 2"""

FASTEST_TRIPS = f"""
WITH stretches AS (
    SELECT trip_id, tstamp AS stretch_start, tstamp::DATE AS event_day,
           list(speed) OVER (PARTITION BY trip_id ORDER BY tstamp
                             ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS speeds,
           lead(tstamp, 4) OVER {TRIP_WINDOW} AS stretch_end
    FROM ({POINTS})
), best AS (
    SELECT DISTINCT ON (trip_id, event_day) *, list_min(speeds) AS sustained_speed
    FROM stretches
    WHERE stretch_end <= stretch_start + INTERVAL 60 SECOND AND list_count(speeds) = 5
          AND list_min(speeds) >= 0 AND list_max(speeds) <= 40
    ORDER BY sustained_speed DESC, stretch_start
)
SELECT event_day,
       (row_number() OVER (PARTITION BY event_day ORDER BY sustained_speed DESC, trip_id))::INT
       AS place,
       trip_id, sustained_speed, stretch_start
FROM best QUALIFY place <= 10"""

BUS_BUNCHING = f"""
WITH timed AS MATERIALIZED (SELECT *, epoch_us(tstamp) // 30000000 AS slot FROM ({POINTS})),
near AS (
    SELECT DISTINCT a.trip_id, a.tstamp, b.trip_id AS other
    FROM (SELECT *, unnest([slot - 1, slot, slot + 1]) AS sought FROM timed) AS a
    JOIN timed AS b ON b.slot = a.sought AND b.trip_id <> a.trip_id
    WHERE abs({seconds("a.tstamp", "b.tstamp")}) <= 30
          AND {great_circle_distance("a.latitude", "a.longitude", "b.latitude", "b.longitude")} <= 50
), pairs AS (SELECT trip_id, other, count(*) AS shared FROM near GROUP BY ALL)
FROM (SELECT trip_id, count(*) AS points FROM timed GROUP BY ALL)
JOIN (SELECT trip_id, count(DISTINCT tstamp) AS near_points FROM near GROUP BY ALL) USING (trip_id)
JOIN (SELECT trip_id, count(*) AS other_trips, first(other ORDER BY shared DESC, other) AS companion,
             max(shared) AS companion_points
      FROM pairs GROUP BY ALL) USING (trip_id)"""

TRIP_RESAMPLE = f"""
WITH ticks AS (
    SELECT *, unnest(range(time_bucket(INTERVAL 10 SECOND, earlier.tstamp) + INTERVAL 10 SECOND,
                           tstamp, INTERVAL 10 SECOND)) AS tick
    FROM ({_POINT_DELTAS}) WHERE step_s <= 60
), placed AS (
    SELECT *, (epoch_us(tick) - epoch_us(earlier.tstamp))
              / (epoch_us(tstamp) - epoch_us(earlier.tstamp)) AS part
    FROM ticks
)
SELECT trip_id, tick, earlier.latitude + (latitude - earlier.latitude) * part AS latitude,
       earlier.longitude + (longitude - earlier.longitude) * part AS longitude, false AS observed
FROM placed
UNION ALL
SELECT trip_id, tstamp, latitude, longitude, true FROM ({POINTS})
WHERE tstamp = time_bucket(INTERVAL 10 SECOND, tstamp)"""

# Omit the feature column, since equivalent JSON can be serialized in different ways.
TRIP_TRACKS_EXPORT_FIELDS = f"""
SELECT trip_id, min(tstamp)::DATE AS event_day, count(*) AS points,
       sum({great_circle_distance("earlier.latitude", "earlier.longitude", "latitude", "longitude")}) AS length_m
FROM ({_POINT_DELTAS}) GROUP BY trip_id HAVING count(*) >= 2"""
