"""Expected results of the loading jobs, as DuckDB SQL queries."""

from trailmill.plans.shared_sql import LABELS_CTE, TRACK_FILES_CTE

SCAN_USER_DIRS = "SELECT user_id AS id FROM user_dirs WHERE user_id <> 'Trajectory'"

SCAN_LABELED_IDS = "SELECT DISTINCT line AS user_id FROM labeled_ids"

FLAG_LABELED_USERS = f"SELECT id, id IN (SELECT line FROM labeled_ids) AS has_labels FROM ({SCAN_USER_DIRS})"

LOAD_USERS = FLAG_LABELED_USERS

SCAN_TRAJECTORY_FILES = f"""
WITH {TRACK_FILES_CTE}
SELECT user_id, file_name, activity_id, n_lines, n_lines > 2500 AS oversized FROM listing
"""

DROP_OVERSIZED_FILES = (
    f"SELECT * EXCLUDE (oversized) FROM ({SCAN_TRAJECTORY_FILES}) WHERE NOT oversized"
)

BUILD_ACTIVITIES = f"""
WITH {TRACK_FILES_CTE}
SELECT activity_id AS id, user_id, NULL::VARCHAR AS transportation_mode, start_date_time, end_date_time FROM accepted
"""

LOAD_ACTIVITIES = BUILD_ACTIVITIES

PARSE_TRACKPOINTS = f"""
WITH {TRACK_FILES_CTE}
SELECT activity_id, seq, line_no, is_sound, if(is_sound, lat, NULL) AS lat, if(is_sound, lon, NULL) AS lon,
    if(is_sound, altitude, NULL) AS altitude, if(is_sound, date_days, NULL) AS date_days,
    if(is_sound, date_time, NULL) AS date_time
FROM records JOIN readable USING (user_id, file_name)
"""

DROP_MALFORMED_FILES = f"""
WITH {TRACK_FILES_CTE}
SELECT activity_id, seq, lat, lon, altitude, date_days, date_time
FROM records JOIN readable USING (user_id, file_name) WHERE all_sound
"""

LOAD_TRACKPOINTS = f"SELECT row_number() OVER (ORDER BY activity_id, seq) AS id, * FROM ({DROP_MALFORMED_FILES})"

INGEST_REJECTS = f"""
WITH {TRACK_FILES_CTE}, {LABELS_CTE}
SELECT user_id, file_name, NULL::BIGINT AS line_no, 'bad_activity_id' AS reason FROM files WHERE NOT is_usable
UNION ALL SELECT user_id, file_name, NULL, 'too_many_lines' FROM files WHERE is_usable AND n_lines > 2500
UNION ALL SELECT user_id, file_name, NULL, 'no_valid_time' FROM readable WHERE start_date_time IS NULL
UNION ALL SELECT user_id, file_name, NULL, 'points_discarded' FROM readable WHERE NOT all_sound
UNION ALL SELECT user_id, file_name, line_no, 'short_line'
    FROM split_lines JOIN readable USING (user_id, file_name) WHERE line_no > 6 AND len(f) < 7
UNION ALL SELECT user_id, file_name, line_no, 'bad_timestamp'
    FROM records JOIN readable USING (user_id, file_name) WHERE date_time IS NULL
UNION ALL SELECT user_id, 'labels.txt', line_no, 'bad_timestamp'
    FROM label_candidates WHERE start_time IS NULL OR end_time IS NULL
"""

RESUME_LOAD = f"""
WITH {TRACK_FILES_CTE}
SELECT activity_id, user_id, start_date_time, end_date_time, point_count FROM accepted
"""

LOAD_IN_BATCHES = RESUME_LOAD

LOAD_DATASET = f"""
WITH {TRACK_FILES_CTE}, {LABELS_CTE}
SELECT u.id AS user_id, has_labels, activity_id,
    (SELECT arg_min(mode, line_no) FROM mode_labels l
     WHERE l.user_id = u.id AND start_time = start_date_time AND end_time = end_date_time) AS transportation_mode,
    start_date_time, end_date_time, coalesce(point_count, 0) AS point_count
FROM ({LOAD_USERS}) u LEFT JOIN accepted ON accepted.user_id = u.id
"""
