"""DuckDB reference queries for the final output of the streaming meeting and inactivity detection jobs."""

from trailmill.plans.shared_sql import km, valid_position

STREAM_MEETINGS = f"""
WITH fixes AS MATERIALIZED (SELECT DISTINCT * FROM point_feed p WHERE date_time IS NOT NULL AND {valid_position("p")}),
contacts AS (
    SELECT a.user_id AS user_a, b.user_id AS user_b, greatest(a.date_time, b.date_time) AS moment, count(*) AS pairs
    FROM fixes a JOIN fixes b
        ON b.date_time BETWEEN a.date_time - INTERVAL 60 SECOND AND a.date_time + INTERVAL 60 SECOND
    WHERE a.user_id < b.user_id AND 1000 * {km("a", "b")} <= 50
    GROUP BY 1, 2, 3
),
marked AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY user_a, user_b ORDER BY moment) < INTERVAL 300 SECOND AS goes_on
    FROM contacts
),
assigned AS (
    SELECT *, max(if(goes_on, NULL, moment)) OVER (PARTITION BY user_a, user_b ORDER BY moment) AS meeting_start
    FROM marked
)
SELECT user_a, user_b, meeting_start, max(moment) AS meeting_end, sum(pairs)::BIGINT AS contact_count
FROM assigned GROUP BY 1, 2, 3
"""

STREAM_SILENT_ACCOUNTS = """
SELECT user_id, max(received_at) AS last_heard,
    max(received_at) + INTERVAL 1 DAY < (SELECT max(received_at) FROM point_feed) AS is_silent
FROM point_feed GROUP BY 1
"""
