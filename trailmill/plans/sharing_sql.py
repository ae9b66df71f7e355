"""DuckDB reference queries for the data sharing jobs."""

from trailmill.plans.shared_sql import VALID_POINTS_CTE, USER_POINTS_CTE, cell, km

EXPORT_GEOJSON = f"""
WITH {VALID_POINTS_CTE},
stepped AS (
    SELECT *, row_number() OVER along AS seq, coalesce(abs(lon - lag(lon) OVER along) > 180, true) AS opens_part
    FROM located WINDOW along AS (PARTITION BY activity_id ORDER BY id)
),
parts AS (SELECT *, sum(opens_part::INTEGER) OVER (PARTITION BY activity_id ORDER BY id) AS part_no FROM stepped)
SELECT activity_id, seq::INTEGER AS seq, part_no::INTEGER AS part_no,
    if(count(*) OVER (PARTITION BY activity_id, part_no) = 1, 'Point', 'LineString') AS geometry_type,
    user_id, transportation_mode, lat, lon, date_time
FROM parts JOIN activities t ON t.id = activity_id
"""

# Expected release verdicts, with the activity id in place of the trip token.
UNMASKED_RELEASE = f"""
WITH {USER_POINTS_CTE},
usable AS (SELECT * FROM owned WHERE date_time IS NOT NULL),
ends AS (SELECT activity_id, arg_min(p, id) AS a, arg_max(p, id) AS b FROM usable p GROUP BY 1),
remaining AS (
    SELECT p.*, {cell("p.lat", 1000)} AS cell_lat, {cell("p.lon", 1000)} AS cell_lon
    FROM usable p JOIN ends USING (activity_id) WHERE 1000 * {km("p", "a")} > 200 AND 1000 * {km("p", "b")} > 200
),
released AS (
    SELECT id, activity_id, row_number() OVER (PARTITION BY activity_id ORDER BY id)::INTEGER AS seq,
        cell_lat, cell_lon, date_trunc('hour', date_time) AS hour_start
    FROM (FROM remaining QUALIFY count(DISTINCT user_id) OVER (PARTITION BY cell_lat, cell_lon) >= 5)
)
SELECT id AS point_id,
    CASE WHEN id NOT IN (SELECT id FROM usable) THEN 'unusable'
        WHEN id NOT IN (SELECT id FROM remaining) THEN 'trip_end'
        WHEN seq IS NULL THEN 'rare_cell' ELSE 'released' END AS verdict,
    r.activity_id, seq, cell_lat, cell_lon, hour_start
FROM trackpoints LEFT JOIN released r USING (id)
"""
