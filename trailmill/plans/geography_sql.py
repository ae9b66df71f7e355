"""DuckDB reference queries for the geography jobs."""

from trailmill.plans.shared_sql import (
    DURATION,
    VALID_POINTS_CTE,
    STEPS_CTE,
    cell,
    km,
    valid_position,
)

_TRIP_ENDS_CTE = f"""{VALID_POINTS_CTE},
ends AS (SELECT activity_id, count(*) AS points, arg_min(p, id) AS a, arg_max(p, id) AS b FROM located p GROUP BY 1)"""

_CELL_ENTRIES_CTE = f"""{VALID_POINTS_CTE},
placed AS (SELECT *, [{cell("lat", 100)}, {cell("lon", 100)}] AS cell FROM located),
entered AS (SELECT * FROM placed QUALIFY cell IS DISTINCT FROM lag(cell) OVER (PARTITION BY activity_id ORDER BY id)),
entries AS (
    SELECT cell, lead(cell) OVER onward AS second_cell, lead(cell, 2) OVER onward AS third_cell
    FROM entered WINDOW onward AS (PARTITION BY activity_id ORDER BY id)
)"""

CELL_HEATMAP = f"""
SELECT digits, {cell("lat", "pow(10, digits)")} AS cell_lat, {cell("lon", "pow(10, digits)")} AS cell_lon,
    count(*) AS point_count, count(DISTINCT activity_id) AS activity_count, count(DISTINCT user_id) AS user_count
FROM (SELECT *, unnest([1, 2, 3]) AS digits FROM trackpoints) p LEFT JOIN activities t ON t.id = activity_id
WHERE {valid_position("p")} GROUP BY 1, 2, 3
"""

# Exact counts. The sketch matches these for up to 8,192 users.
APPROX_CELL_VISITORS = f"""
SELECT {cell("lat", 100)} AS cell_lat, {cell("lon", 100)} AS cell_lon, count(*) AS point_count,
    count(DISTINCT user_id) AS approx_users, count(DISTINCT activity_id) AS approx_activities
FROM trackpoints p JOIN activities t ON t.id = activity_id WHERE {valid_position("p")} GROUP BY 1, 2
"""

ORIGIN_DESTINATION_FLOWS = f"""
WITH {_TRIP_ENDS_CTE}
SELECT {cell("a.lat", 100)} AS from_lat, {cell("a.lon", 100)} AS from_lon,
    {cell("b.lat", 100)} AS to_lat, {cell("b.lon", 100)} AS to_lon, lower(transportation_mode) AS transportation_mode,
    count(*) AS trip_count, count(DISTINCT user_id) AS user_count, avg({DURATION}) AS avg_seconds
FROM ends JOIN activities ON id = activity_id WHERE points >= 2 GROUP BY 1, 2, 3, 4, 5
"""

TOP_USER_DESTINATIONS = f"""
WITH {_TRIP_ENDS_CTE},
counts AS (
    SELECT user_id, {cell("b.lat", 1000)} AS cell_lat, {cell("b.lon", 1000)} AS cell_lon, count(*) AS trip_count
    FROM ends JOIN activities ON id = activity_id WHERE user_id IS NOT NULL GROUP BY 1, 2, 3
)
SELECT user_id,
    row_number() OVER (PARTITION BY user_id ORDER BY trip_count DESC, cell_lat, cell_lon)::INTEGER AS cell_rank,
    cell_lat, cell_lon, trip_count, trip_count / sum(trip_count) OVER (PARTITION BY user_id) AS share
FROM counts QUALIFY cell_rank <= 3
"""

ROAD_SPEED_BY_CELL_HOUR = f"""
WITH {STEPS_CTE}
SELECT {cell("a.lat", 100)} AS cell_lat, {cell("a.lon", 100)} AS cell_lon, hour(a.date_time)::INTEGER AS hour_of_day,
    count(*) AS step_count, 3600 * sum(km) / sum(seconds) AS speed_kmh
FROM steps JOIN activities ON id = activity_id
WHERE lower(transportation_mode) IN ('bus', 'car', 'taxi') AND km IS NOT NULL AND seconds BETWEEN 1 AND 299
GROUP BY 1, 2, 3
"""

CELL_TRANSITIONS = f"""
WITH {_CELL_ENTRIES_CTE}
SELECT cell[1] AS from_lat, cell[2] AS from_lon, second_cell[1] AS to_lat, second_cell[2] AS to_lon,
    count(*) AS move_count, count(*) / sum(count(*)) OVER (PARTITION BY cell) AS probability
FROM entries WHERE second_cell IS NOT NULL GROUP BY cell, second_cell
"""

FREQUENT_CORRIDORS = f"""
WITH {_CELL_ENTRIES_CTE}
SELECT cell[1] AS lat_1, cell[2] AS lon_1, second_cell[1] AS lat_2, second_cell[2] AS lon_2,
    third_cell[1] AS lat_3, third_cell[2] AS lon_3, count(*) AS approx_passages,
    (sum(count(*)) OVER ())::BIGINT AS total_passages
FROM entries WHERE third_cell IS NOT NULL GROUP BY cell, second_cell, third_cell
QUALIFY 1000 * approx_passages >= total_passages
"""

PLACE_VISITS = f"""
WITH {VALID_POINTS_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY id) AS seq FROM located),
inside AS (
    SELECT p.*, place_id FROM numbered p JOIN places c ON isfinite(radius_m) AND 1000 * {km("p", "c")} <= radius_m
),
marked AS (
    SELECT *, if(lag(seq) OVER (PARTITION BY place_id, activity_id ORDER BY id) = seq - 1, NULL, id) AS entry
    FROM inside
),
visits AS (SELECT *, max(entry) OVER (PARTITION BY place_id, activity_id ORDER BY id) AS first_point_id FROM marked)
SELECT place_id, first_point_id, activity_id, user_id, count(*) AS point_count,
    arg_min(date_time, v.id) AS entered_at, arg_max(date_time, v.id) AS left_at
FROM visits v JOIN activities t ON t.id = activity_id GROUP BY 1, 2, 3, 4
"""

NEAREST_PLACE = f"""
SELECT point_id, best.place_id, best.distance_m
FROM (
    SELECT p.id AS point_id, min({{'distance_m': 1000 * {km("p", "c")}, 'place_id': place_id}}) AS best
    FROM trackpoints p LEFT JOIN places c ON {valid_position("c")} WHERE {valid_position("p")} GROUP BY 1
)
"""

POINTS_IN_DISTRICTS = f"""
WITH edges AS (
    SELECT layer, district_id, lat AS y, lon AS x,
        coalesce(lead(lat) OVER ring, first_value(lat) OVER ring) AS next_y,
        coalesce(lead(lon) OVER ring, first_value(lon) OVER ring) AS next_x
    FROM district_outlines WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND isfinite(lat + lon + ring_no + vertex_no)
    WINDOW ring AS (PARTITION BY layer, district_id, ring_no ORDER BY vertex_no)
),
beside AS (
    SELECT *, next_y - y AS dy, next_x - x AS dx,
        least(greatest(((lat - y) * dy + (lon - x) * dx) / nullif(dy * dy + dx * dx, 0), 0), 1) AS foot
    FROM trackpoints p JOIN edges ON lat BETWEEN least(y, next_y) - 1e-8 AND greatest(y, next_y) + 1e-8
    WHERE {valid_position("p")}
),
inside AS (
    SELECT layer, district_id, id AS point_id, activity_id FROM beside GROUP BY ALL
    HAVING count(*) FILTER ((y > lat) <> (next_y > lat) AND lon < x + (lat - y) * dx / dy) % 2 = 1
        OR min(sqrt(pow(lat - y - foot * dy, 2) + pow(lon - x - foot * dx, 2))) <= 1e-9
)
SELECT layer, district_id, count(point_id) AS point_count, count(DISTINCT activity_id) AS activity_count,
    count(DISTINCT user_id) AS user_count
FROM (SELECT DISTINCT layer, district_id FROM district_outlines WHERE layer + district_id IS NOT NULL)
    LEFT JOIN inside USING (layer, district_id) LEFT JOIN activities ON id = activity_id
GROUP BY 1, 2
"""

LOOKUP_BOX_AND_PERIOD = f"""
SELECT lookup_no, id AS point_id, activity_id, lat, lon, altitude, date_days, date_time
FROM trackpoints p JOIN (VALUES
    (1, 39.905, 39.92, 116.39, 116.405, DATE '2008-01-01', DATE '2009-01-01'),
    (2, -17, -16, 179.99, -179.99, DATE '2007-01-01', DATE '2012-01-01'),
    (3, -90, 90, -180, 180, DATE '2008-12-25', DATE '2009-01-01')
) AS lookups (lookup_no, south, north, west, east, since, until) ON date_time >= since AND date_time < until
WHERE {valid_position("p")} AND lat BETWEEN south AND north
    AND if(west <= east, lon BETWEEN west AND east, lon >= west OR lon <= east)
"""
