"""Expected results of the movement jobs, as DuckDB SQL queries."""

from trailmill.plans.questions_sql import MOST_USED_MODE
from trailmill.plans.shared_sql import (
    DURATION,
    ACTIVITY_METRICS_CTE,
    USER_POINTS_CTE,
    STEPS_CTE,
    km,
)

POINTS_WITH_ACTIVITY = """
SELECT p.id AS point_id, activity_id, user_id, transportation_mode, start_date_time, lat, lon, altitude, date_time
FROM trackpoints p JOIN activities t ON t.id = activity_id
"""

CONSECUTIVE_POINTS = f"""
WITH {STEPS_CTE}
SELECT b.id AS point_id, activity_id, b.seq::INTEGER AS seq, b.lat, b.lon, b.altitude, b.date_time,
    a.lat AS prev_lat, a.lon AS prev_lon, a.altitude AS prev_altitude, a.date_time AS prev_date_time
FROM steps
"""

ACTIVITY_SUMMARIES = f"""
WITH {ACTIVITY_METRICS_CTE}
SELECT id AS activity_id, user_id, point_count, duration AS duration_seconds, km AS distance_km,
    meters AS meters_gained, longest AS max_step_seconds, coalesce(longest >= 300, false) AS is_invalid
FROM measured
"""

DISTANCE_BY_USER_YEAR_MODE = f"""
WITH {ACTIVITY_METRICS_CTE}
SELECT (3 - grouping(user_id) - grouping(start_year) - grouping(mode))::INTEGER AS depth, user_id, start_year,
    mode AS transportation_mode, count(*) AS activity_count, coalesce(sum(km), 0) AS total_km
FROM (SELECT *, year(start_date_time)::INTEGER AS start_year, lower(transportation_mode) AS mode FROM measured)
GROUP BY ROLLUP (user_id, start_year, mode)
"""

USER_PROFILES = f"""
WITH {ACTIVITY_METRICS_CTE}
SELECT u.id AS user_id, count(m.id) AS activity_count, coalesce(sum(duration), 0) / 3600 AS total_hours,
    coalesce(sum(km), 0) AS total_km, coalesce(sum(meters), 0) AS meters_gained,
    count(*) FILTER (longest >= 300) AS invalid_activity_count, min(most_used_transportation_mode) AS most_used_mode
FROM gps_users u LEFT JOIN measured m ON m.user_id = u.id LEFT JOIN ({MOST_USED_MODE}) f ON f.user_id = u.id
GROUP BY u.id
"""

MONTHLY_MODE_SHARE = f"""
WITH months AS (
    SELECT date_trunc('month', start_date_time)::DATE AS month_start, lower(transportation_mode) AS transportation_mode,
        count(*) AS activity_count, count(DISTINCT user_id) AS user_count,
        coalesce(sum({DURATION}), 0) / 3600 AS total_hours
    FROM activities WHERE transportation_mode IS NOT NULL AND start_date_time IS NOT NULL GROUP BY 1, 2
)
SELECT m.*, m.activity_count / (SELECT sum(activity_count) FROM months WHERE month_start = m.month_start) AS share,
    m.activity_count - coalesce(p.activity_count, 0) AS count_change
FROM months m LEFT JOIN months p
    ON p.transportation_mode = m.transportation_mode AND p.month_start + INTERVAL 1 MONTH = m.month_start
"""

RADIUS_OF_GYRATION = f"""
WITH {USER_POINTS_CTE},
sums AS (
    SELECT user_id, sum(cos(radians(lat)) * cos(radians(lon))) AS x, sum(cos(radians(lat)) * sin(radians(lon))) AS y,
        sum(sin(radians(lat))) AS z
    FROM owned GROUP BY ALL
),
centres AS (SELECT user_id, degrees(atan2(z, sqrt(x * x + y * y))) AS lat, degrees(atan2(y, x)) AS lon FROM sums)
SELECT user_id, count(*) AS point_count, round(sqrt(avg(pow({km("p", "c")}, 2))), 3) AS radius_km,
    round(max({km("p", "c")}), 3) AS farthest_km
FROM owned p JOIN centres c USING (user_id) GROUP BY ALL
"""

# Exact distinct counts. The sketch estimates match these for up to 8,192 users.
APPROX_ACTIVE_USERS = """
WITH seen AS (
    SELECT date_time::DATE AS day, user_id, count(*) AS points FROM trackpoints JOIN activities t ON t.id = activity_id
    WHERE date_time IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL
)
SELECT day AS active_date, sum(points)::BIGINT AS point_count, count(*) AS approx_users_1d,
    (SELECT count(DISTINCT user_id) FROM seen s WHERE s.day BETWEEN d.day - 29 AND d.day) AS approx_users_30d
FROM seen d GROUP BY day
"""
