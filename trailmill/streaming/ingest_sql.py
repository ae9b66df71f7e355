"""DuckDB reference queries for the final output of the streaming ingestion jobs."""

from trailmill.plans.shared_sql import valid_position

STREAM_APPEND_POINTS = f"""
SELECT DISTINCT * FROM point_feed p WHERE activity_id IS NOT NULL AND date_time IS NOT NULL AND {valid_position("p")}
"""

STREAM_UPSERT_ACTIVITIES = """
WITH live AS (
    SELECT activity_id AS id, arg_min(p, point_id) AS a, arg_max(p, point_id) AS b
    FROM point_feed p WHERE activity_id IS NOT NULL AND date_time IS NOT NULL GROUP BY 1
)
SELECT t.* REPLACE (coalesce(b.date_time, end_date_time) AS end_date_time) FROM activities t LEFT JOIN live USING (id)
UNION ALL
SELECT id, a.user_id, NULL, a.date_time, b.date_time FROM live WHERE id NOT IN (SELECT id FROM activities)
"""
