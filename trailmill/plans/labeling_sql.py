"""Expected results of the labeling jobs, as DuckDB SQL queries."""

from trailmill.plans.shared_sql import DURATION, LABELS_CTE, STEPS_CTE, seconds

_MATCHES_CTE = f"""{LABELS_CTE},
matches AS (
    SELECT id, line_no, mode FROM activities t JOIN mode_labels l
        ON t.user_id = l.user_id AND start_date_time = start_time AND end_date_time = end_time
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY line_no) = 1
),
flagged AS (
    SELECT id AS user_id, id IN (SELECT line FROM labeled_ids) AND id IN (SELECT user_id FROM label_lines) AS has_file
    FROM gps_users WHERE has_labels
),
audited AS (SELECT * FROM activities JOIN flagged USING (user_id) LEFT JOIN matches USING (id) WHERE has_file)"""

SCAN_LABEL_FILES = f"WITH {LABELS_CTE} SELECT * FROM mode_labels"

LABELED_USERS = "SELECT id FROM gps_users WHERE has_labels"

USER_ACTIVITIES = """
SELECT user_id, id AS activity_id, start_date_time, end_date_time, transportation_mode
FROM activities WHERE user_id IS NOT NULL
"""

LABELED_USER_ACTIVITIES = """
SELECT u.id AS user_id, t.id AS activity_id, start_date_time, end_date_time, transportation_mode
FROM gps_users u LEFT JOIN activities t ON t.user_id = u.id WHERE has_labels
"""

MATCH_LABELS = f"WITH {_MATCHES_CTE} SELECT id AS activity_id, line_no, mode AS label_mode FROM matches"

APPLY_LABELS = f"""
WITH {_MATCHES_CTE}
SELECT t.* REPLACE (coalesce(mode, t.transportation_mode) AS transportation_mode)
FROM activities t LEFT JOIN audited USING (id)
"""

UPDATE_TRANSPORTATION_MODES = APPLY_LABELS

LABEL_MISMATCHES = f"""
WITH {_MATCHES_CTE}
SELECT user_id, id AS activity_id, transportation_mode AS db_mode, mode AS label_mode
FROM audited WHERE mode IS NOT NULL AND mode IS DISTINCT FROM transportation_mode
"""

LABEL_COVERAGE_GAPS = f"""
WITH {_MATCHES_CTE}
SELECT user_id, if(has_file, 'no_match', 'no_label_file') AS reason
FROM flagged WHERE user_id NOT IN (SELECT user_id FROM audited WHERE mode IS NOT NULL)
"""

LABEL_AUDIT_SUMMARY = f"""
WITH {_MATCHES_CTE}
SELECT count(*) FILTER (mode = transportation_mode) AS correct_activities,
    count(mode) FILTER (mode IS DISTINCT FROM transportation_mode) AS inconsistent_activities,
    count(*) AS total_activities
FROM audited
"""

VERIFY_TRANSPORTATION_MODES = LABEL_AUDIT_SUMMARY

LABEL_POINTS_BY_INTERVAL = f"""
WITH {LABELS_CTE}
SELECT p.id AS point_id, activity_id, min(line_no) AS line_no, arg_min(mode, line_no) AS label_mode
FROM trackpoints p
LEFT JOIN activities t ON t.id = activity_id
LEFT JOIN mode_labels l ON l.user_id = t.user_id AND date_time BETWEEN start_time AND end_time
GROUP BY ALL
"""

BEST_OVERLAP_LABELS = f"""
WITH {LABELS_CTE}
SELECT id AS activity_id, line_no, mode AS label_mode,
    {seconds("greatest(start_time, start_date_time)", "least(end_time, end_date_time)")} AS overlap_seconds,
    overlap_seconds / {DURATION} AS coverage, start_time = start_date_time AND end_time = end_date_time AS is_exact
FROM activities JOIN mode_labels USING (user_id)
WHERE {DURATION} IS NOT NULL AND overlap_seconds > 0
QUALIFY row_number() OVER (PARTITION BY id ORDER BY overlap_seconds DESC, line_no) = 1
"""

TRIP_LEGS = f"""
WITH {STEPS_CTE},
modes AS (SELECT point_id AS id, lower(label_mode) AS mode FROM ({LABEL_POINTS_BY_INTERVAL})),
changes AS (
    SELECT p.*, m.mode, km, before.id IS NOT NULL AND before.mode IS DISTINCT FROM m.mode AS is_change
    FROM numbered p JOIN modes m USING (id) LEFT JOIN steps ON b.id = p.id LEFT JOIN modes before ON before.id = a.id
),
assigned AS (SELECT *, 1 + count_if(is_change) OVER (PARTITION BY activity_id ORDER BY id) AS leg_no FROM changes)
SELECT activity_id, leg_no::INTEGER AS leg_no, mode, min(id) AS first_point_id, max(id) AS last_point_id,
    count(*) AS point_count, arg_min(date_time, id) AS start_time, arg_max(date_time, id) AS end_time,
    coalesce(sum(km) FILTER (NOT is_change), 0) AS distance_km
FROM assigned GROUP BY 1, 2, 3
"""

LABEL_QUALITY_AUDIT = f"""
WITH {LABELS_CTE},
compared AS (
    SELECT *, first(line_no) OVER same AS first_line_no, first(mode) OVER same AS first_mode
    FROM mode_labels WINDOW same AS (PARTITION BY user_id, start_time, end_time ORDER BY line_no)
),
touching AS (
    SELECT user_id, line_no, bool_or(start_time = start_date_time AND end_time = end_date_time) AS is_exact
    FROM mode_labels JOIN activities USING (user_id)
    WHERE start_date_time <= least(end_time, end_date_time) AND start_time <= end_date_time GROUP BY ALL
)
SELECT user_id, line_no, start_time, end_time, mode,
    CASE WHEN end_time < start_time THEN 'reversed'
        WHEN line_no <> first_line_no THEN if(mode = first_mode, 'repeated', 'conflicting')
        WHEN is_exact THEN 'matched' WHEN NOT is_exact THEN 'inexact' ELSE 'no_recording'
    END AS status
FROM compared LEFT JOIN touching USING (user_id, line_no)
"""
