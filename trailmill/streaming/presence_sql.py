"""DuckDB reference queries for the final output of the streaming presence jobs."""

from trailmill.plans.shared_sql import cell, km, valid_position

_VALID_POINTS_CTE = f"fixes AS (SELECT DISTINCT * FROM point_feed p WHERE date_time IS NOT NULL AND {valid_position('p')})"

STREAM_USER_SESSIONS = """
WITH marked AS (
    SELECT *, date_time - lag(date_time) OVER (PARTITION BY user_id ORDER BY date_time) < INTERVAL 300 SECOND AS goes_on
    FROM (SELECT DISTINCT * FROM point_feed WHERE date_time IS NOT NULL)
),
assigned AS (
    SELECT *, max(if(goes_on, NULL, date_time)) OVER (PARTITION BY user_id ORDER BY date_time) AS session_start
    FROM marked
)
SELECT user_id, session_start, max(date_time) AS session_end, count(*) AS point_count FROM assigned GROUP BY 1, 2
"""

STREAM_CELL_TRAFFIC = f"""
WITH {_VALID_POINTS_CTE}
SELECT time_bucket(INTERVAL 15 MINUTE, date_time) - to_minutes(back) AS window_start,
    {cell("lat", 100)} AS cell_lat, {cell("lon", 100)} AS cell_lon,
    count(*) AS point_count, count(DISTINCT user_id) AS user_count
FROM (SELECT *, unnest([0, 15, 30, 45]) AS back FROM fixes) GROUP BY 1, 2, 3
"""

STREAM_PLACE_PRESENCE = f"""
WITH {_VALID_POINTS_CTE}
SELECT place_id, user_id, date_time::DATE AS visit_date, min(date_time) AS first_seen, max(date_time) AS last_seen,
    count(*) AS point_count
FROM fixes p JOIN places c ON isfinite(radius_m) AND 1000 * {km("p", "c")} <= radius_m GROUP BY 1, 2, 3
"""

STREAM_LAST_POSITION = f"""
WITH {_VALID_POINTS_CTE}
SELECT user_id, point_id, activity_id, lat, lon, date_time FROM fixes
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date_time DESC, point_id DESC) = 1
"""
