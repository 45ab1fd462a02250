"""DuckDB reference queries that compute exact results for :mod:`fleettrail.queries.network`."""

from fleettrail.queries.shared_sql import TRIP_WINDOW, POINTS, cells, seconds

SPEED_BY_WEEKDAY_HOUR = f"""
SELECT isodow(tstamp)::INT AS day_of_week, hour(tstamp)::INT AS hour_of_day, count(*) AS points,
       count(DISTINCT trip_id) AS trips, avg(speed) AS mean_speed, max(speed) AS max_speed,
       avg((speed <= 0.5)::INT) AS still_share
FROM ({POINTS}) WHERE speed BETWEEN 0 AND 40 GROUP BY CUBE (day_of_week, hour_of_day)"""

SPEED_HEATMAP = f"""
SELECT cells_per_degree, {cells("cells_per_degree")}, count(*) AS points,
       count(DISTINCT trip_id) AS trips, avg(speed) AS mean_speed, median(speed) AS median_speed
FROM (SELECT *, unnest([10, 100, 1000]) AS cells_per_degree FROM ({POINTS}))
WHERE speed BETWEEN 0 AND 40 GROUP BY ALL"""

ACTIVE_TRIPS_BY_MINUTE = """
WITH trips AS (
    SELECT date_trunc('minute', min(tstamp)) AS opens, date_trunc('minute', max(tstamp)) AS closes
    FROM breadcrumb_history GROUP BY trip_id
), minutes AS (
    SELECT minute_start, count(*) AS active, count(*) FILTER (minute_start = opens) AS started,
           count(*) FILTER (minute_start = closes) AS ended
    FROM (SELECT *, unnest(generate_series(opens, closes, INTERVAL 1 MINUTE)) AS minute_start
          FROM trips)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY minute_start::DATE ORDER BY active DESC, minute_start) = 1
          AS daily_peak
FROM minutes"""

ORIGIN_DESTINATION_TIMES = f"""
WITH journeys AS (
    SELECT min_by(cell_lat, tstamp) AS origin_lat, min_by(cell_lon, tstamp) AS origin_lon,
           max_by(cell_lat, tstamp) AS destination_lat, max_by(cell_lon, tstamp) AS destination_lon,
           {seconds("min(tstamp)", "max(tstamp)")} AS duration
    FROM (SELECT *, {cells(100)} FROM ({POINTS})) GROUP BY trip_id HAVING count(*) >= 2
)
SELECT * EXCLUDE (duration), count(*) AS trips, min(duration) AS min_s,
       median(duration) AS median_s, quantile_cont(duration, 0.9) AS p90_s, max(duration) AS max_s
FROM journeys GROUP BY ALL"""

APPROX_BUSIEST_CELLS = f"""
SELECT *, (sum(readings) OVER ())::BIGINT AS total_readings
FROM (SELECT {cells(5000)}, count(*) AS readings FROM breadcrumb_history GROUP BY ALL)
QUALIFY readings * 1000 >= total_readings"""

_STATIONARY_AT_STOPS = f"""
WITH RECURSIVE still AS MATERIALIZED (
    SELECT *, {cells(5000)}, [cell_lat, cell_lon] AS cell FROM ({POINTS})
    WHERE speed BETWEEN 0 AND 0.5
), dense AS MATERIALIZED (
    SELECT cell FROM still GROUP BY cell HAVING count(DISTINCT trip_id) >= 3
), touching AS MATERIALIZED (
    SELECT a.cell, b.cell AS other FROM dense AS a JOIN dense AS b
    ON abs(a.cell[1] - b.cell[1]) <= 1 AND abs(a.cell[2] - b.cell[2]) <= 1
), connected AS (
    SELECT cell, cell AS origin FROM dense
    UNION
    SELECT other, origin FROM connected JOIN touching USING (cell)
)
SELECT * REPLACE (least_cell[1] AS cell_lat, least_cell[2] AS cell_lon)
FROM still JOIN (SELECT cell, min(origin) AS least_cell FROM connected GROUP BY cell) USING (cell)"""

STOP_DISCOVERY = f"""
SELECT cell_lat, cell_lon, count(DISTINCT cell) AS cells, count(*) AS points,
       count(DISTINCT trip_id) AS trips, avg(latitude) AS latitude, avg(longitude) AS longitude
FROM ({_STATIONARY_AT_STOPS}) GROUP BY ALL"""

STOP_HEADWAYS = f"""
WITH arrivals AS (
    SELECT cell_lat, cell_lon, trip_id, min(tstamp) AS arrival FROM ({_STATIONARY_AT_STOPS}) GROUP BY ALL
), gaps AS (
    SELECT *, {seconds("lag(arrival) OVER queue", "arrival")} AS gap
    FROM arrivals WINDOW queue AS (PARTITION BY cell_lat, cell_lon, arrival::DATE ORDER BY arrival)
)
SELECT cell_lat, cell_lon, count(*) AS headways, avg(gap) AS mean_s,
       sum(gap * gap) / nullif(2 * sum(gap), 0) AS expected_wait_s,
       median(gap) AS median_s, quantile_cont(gap, 0.9) AS p90_s
FROM gaps WHERE gap IS NOT NULL GROUP BY ALL"""

TRAVEL_TIME_REACH = f"""
WITH RECURSIVE placed AS MATERIALIZED (
    SELECT trip_id, tstamp, {cells(200)}, [cell_lat, cell_lon] AS cell FROM ({POINTS})
), visits AS (
    FROM placed QUALIFY cell IS DISTINCT FROM lag(cell) OVER {TRIP_WINDOW}
), moves AS (
    SELECT cell, lead(cell) OVER {TRIP_WINDOW} AS next_cell,
           {seconds("tstamp", f"lead(tstamp) OVER {TRIP_WINDOW}")} AS duration
    FROM visits
), links AS MATERIALIZED (
    SELECT cell, next_cell, median(duration) AS duration FROM moves
    WHERE abs(cell[1] - next_cell[1]) <= 1 AND abs(cell[2] - next_cell[2]) <= 1 GROUP BY ALL
), best(cell, travel_s) USING KEY (cell) AS (
    (SELECT cell, 0::DOUBLE FROM placed GROUP BY cell ORDER BY count(*) DESC, cell LIMIT 1)
    UNION ALL
    SELECT next_cell, min(best.travel_s + duration)
    FROM best JOIN links USING (cell) LEFT JOIN recurring.best AS known ON known.cell = next_cell
    WHERE best.travel_s + duration < coalesce(known.travel_s, 'inf') GROUP BY next_cell
)
SELECT cell[1] AS cell_lat, cell[2] AS cell_lon, travel_s FROM best"""

# Jaccard similarity for every pair of trips that share a grid cell, including self-pairs.
TRIP_SIMILARITIES = f"""
WITH covered AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY trip_id) AS cells
    FROM (SELECT DISTINCT trip_id, {cells(500)} FROM breadcrumb_history)
)
SELECT a.trip_id, b.trip_id AS other_trip_id, a.cells,
       count(*) / (a.cells + b.cells - count(*)) AS similarity
FROM covered AS a JOIN covered AS b USING (cell_lat, cell_lon)
GROUP BY a.trip_id, b.trip_id, a.cells, b.cells"""

ROUTE_FAMILIES = f"""
WITH RECURSIVE links AS MATERIALIZED (FROM ({TRIP_SIMILARITIES}) WHERE similarity >= 0.75),
connected AS (
    SELECT trip_id, trip_id AS origin FROM links GROUP BY ALL HAVING trip_id = min(other_trip_id)
    UNION
    SELECT other_trip_id, origin FROM connected JOIN links USING (trip_id)
)
SELECT trip_id, family_id, count(*) OVER (PARTITION BY family_id) AS family_trips, cells
FROM (SELECT trip_id, min(origin) AS family_id FROM connected GROUP BY ALL)
JOIN (FROM links WHERE trip_id = other_trip_id) USING (trip_id)"""
