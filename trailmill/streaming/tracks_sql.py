"""DuckDB reference queries for the final output of the streaming activity totals and gap alert jobs."""

from trailmill.plans.shared_sql import build_steps_cte

_FEED_STEPS = build_steps_cte("(SELECT DISTINCT point_id AS id, * FROM point_feed)")

STREAM_ACTIVITY_TOTALS = f"""
WITH {_FEED_STEPS}
SELECT p.activity_id, count(*) AS point_count, coalesce(sum(km), 0) AS distance_km,
    coalesce(sum(rise), 0)::DOUBLE * 0.3048 AS meters_gained
FROM numbered p LEFT JOIN steps ON b.id = p.id GROUP BY 1
"""

STREAM_GAP_ALERTS = f"""
WITH {_FEED_STEPS}
SELECT b.point_id, activity_id, b.user_id, a.point_id AS prev_point_id, a.date_time AS gap_start, seconds AS gap_seconds
FROM steps WHERE seconds >= 300
"""
