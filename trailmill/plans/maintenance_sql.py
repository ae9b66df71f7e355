"""Expected results of the maintenance jobs, as DuckDB SQL queries."""

from trailmill.plans.shared_sql import TRACK_FILES_CTE, seconds


def _primary_key_check_sql(constraint_name: str, table: str) -> str:
    return f"""
SELECT '{constraint_name}' AS constraint_name, count(*) AS rows_checked, count(*) FILTER (id IS NULL OR uses > 1) AS violations
FROM (SELECT id, count(*) OVER (PARTITION BY id) AS uses FROM {table})"""


def _foreign_key_check_sql(
    constraint_name: str, table: str, column: str, parent_table: str
) -> str:
    return f"""
SELECT '{constraint_name}', count(*), count({column}) FILTER (NOT EXISTS (FROM {parent_table} p WHERE p.id = {column})) FROM {table}"""


CHECK_KEYS = f"""
{_primary_key_check_sql("pk_users", "gps_users")}
UNION ALL {_primary_key_check_sql("pk_activities", "activities")}
UNION ALL {_primary_key_check_sql("pk_trackpoints", "trackpoints")}
UNION ALL {_foreign_key_check_sql("fk_activities_user", "activities", "user_id", "gps_users")}
UNION ALL {_foreign_key_check_sql("fk_trackpoints_activity", "trackpoints", "activity_id", "activities")}
"""

SCAN_TABLE = "SELECT * FROM activities"

WRITE_TABLES = """
SELECT 'gps_users' AS table_name, count(*) AS row_count FROM gps_users
UNION ALL SELECT 'activities', count(*) FROM activities
UNION ALL SELECT 'trackpoints', count(*) FROM trackpoints
"""

TABLE_ROUND_TRIP = f"""
SELECT stage, table_name, stage <> 'dropped' AS is_listed,
    CASE stage WHEN 'created' THEN 0 WHEN 'dropped' THEN NULL ELSE row_count END AS row_count
FROM (SELECT *, unnest(['created', 'filled', 'created_again', 'dropped']) AS stage FROM ({WRITE_TABLES}))
"""

APPEND_WITH_IDS = f"""
SELECT (SELECT coalesce(max(id), 0) FROM trackpoints) + row_number() OVER (ORDER BY activity_id NULLS LAST, point_id)
        AS id,
    activity_id, lat, lon, altitude, {seconds("TIMESTAMP '1899-12-30'", "date_time")} / 86400 AS date_days, date_time
FROM (SELECT DISTINCT * FROM point_feed)
"""

MERGE_DELIVERY = f"""
WITH {TRACK_FILES_CTE}
SELECT activity_id AS id, d.user_id, transportation_mode, d.start_date_time, d.end_date_time, point_count,
    if(s.id IS NULL, 'inserted', 'replaced') AS action
FROM accepted d LEFT JOIN activities s ON s.id = activity_id
UNION ALL
SELECT *, (SELECT count(*) FROM trackpoints WHERE activity_id = s.id), 'kept'
FROM activities s WHERE id NOT IN (SELECT activity_id FROM accepted)
"""

PURGE_DEPARTED_USERS = f"""
WITH departed AS (SELECT id FROM gps_users WHERE id NOT IN (SELECT user_id FROM user_dirs)),
theirs AS (SELECT id FROM activities WHERE user_id IN (SELECT id FROM departed)),
deleted AS (
    SELECT 'gps_users' AS table_name, count(*) AS rows_deleted FROM departed
    UNION ALL SELECT 'activities', count(*) FROM theirs
    UNION ALL SELECT 'trackpoints', count(*) FROM trackpoints WHERE activity_id IN (SELECT id FROM theirs)
)
SELECT table_name, row_count AS rows_before, rows_deleted, row_count - rows_deleted AS rows_after
FROM ({WRITE_TABLES}) JOIN deleted USING (table_name)
"""

MERGE_USERS = """
WITH delivered AS (
    SELECT user_id AS id, user_id IN (SELECT line FROM labeled_ids) AS has_labels FROM user_dirs
    WHERE user_id <> 'Trajectory'
)
SELECT d.*,
    CASE WHEN s.id IS NULL THEN 'inserted' WHEN s.has_labels = d.has_labels THEN 'kept' ELSE 'updated' END AS action
FROM delivered d LEFT JOIN gps_users s ON s.id = d.id
UNION ALL SELECT *, 'kept' FROM gps_users WHERE id NOT IN (SELECT id FROM delivered)
"""

PUBLISH_CHECKED_STORE = """
WITH ownerless AS (SELECT id FROM activities WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM gps_users))
SELECT 'gps_users' AS table_name, id AS row_id, 'published' AS verdict FROM gps_users
UNION ALL SELECT 'activities', id::VARCHAR, if(id IN (FROM ownerless), 'no_user', 'published') FROM activities
UNION ALL SELECT 'trackpoints', id::VARCHAR, CASE
    WHEN activity_id IS NOT NULL AND activity_id NOT IN (SELECT id FROM activities) THEN 'no_activity'
    WHEN activity_id IN (FROM ownerless) THEN 'activity_quarantined' ELSE 'published' END
FROM trackpoints
"""
