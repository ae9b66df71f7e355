"""DuckDB reference queries for the user co-location and trajectory similarity jobs."""

from trailmill.plans.shared_sql import VALID_POINTS_CTE, USER_POINTS_CTE, cell, km

USER_ENCOUNTERS = f"""
WITH {USER_POINTS_CTE}
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS close_pairs,
    min(least(a.date_time, b.date_time)) AS first_time, max(greatest(a.date_time, b.date_time)) AS last_time,
    min(1000 * {km("a", "b")}) AS min_distance_m
FROM owned a JOIN owned b
    ON b.date_time BETWEEN a.date_time - INTERVAL 60 SECOND AND a.date_time + INTERVAL 60 SECOND
WHERE a.user_id < b.user_id AND 1000 * {km("a", "b")} <= 50
GROUP BY 1, 2
"""

COMPANION_GROUPS = f"""
WITH RECURSIVE {USER_POINTS_CTE},
presence AS (
    SELECT DISTINCT user_id, date_trunc('minute', date_time) AS slot, {cell("lat", 1000)} AS y, {cell("lon", 1000)} AS x
    FROM owned
),
companions AS MATERIALIZED (
    SELECT a.user_id, b.user_id AS other FROM presence a JOIN presence b USING (slot, y, x)
    WHERE a.user_id <> b.user_id GROUP BY 1, 2 HAVING count(DISTINCT slot) >= 3
),
reach AS (
    SELECT user_id, user_id AS other FROM activities WHERE user_id IS NOT NULL
    UNION
    SELECT r.user_id, c.other FROM reach r JOIN companions c ON c.user_id = r.other
)
SELECT user_id, (SELECT count(*) FROM companions c WHERE c.user_id = r.user_id) AS companion_count,
    min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reach r GROUP BY user_id
"""

NEAREST_TRAJECTORIES = f"""
WITH {VALID_POINTS_CTE},
probe AS (
    SELECT * FROM located
    WHERE activity_id = (SELECT activity_id FROM located GROUP BY 1 HAVING count(*) >= 20 ORDER BY 1 LIMIT 1)
),
nearest AS (
    SELECT a.activity_id AS probe_id, b.activity_id, min({km("a", "b")}) AS km
    FROM probe a JOIN located b ON a.activity_id <> b.activity_id
    GROUP BY a.activity_id, b.activity_id, GROUPING SETS (a.id, b.id)
)
SELECT probe_id, activity_id, max(km) AS distance_km FROM nearest GROUP BY 1, 2 ORDER BY 3, 2 LIMIT 20
"""
