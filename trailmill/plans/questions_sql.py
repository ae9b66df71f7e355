"""DuckDB reference queries for the standard questions."""

from trailmill.plans.shared_sql import DURATION, STEPS_CTE, cell

_YEARS_CTE = f"""years AS (
    SELECT year(start_date_time)::INTEGER AS year, count(*) AS activity_count,
        (sign(sum({DURATION})) * ((abs(sum({DURATION})) + 18) // 36))::DOUBLE / 100 AS total_hours
    FROM activities GROUP BY ALL
)"""

DATASET_COUNTS = """
SELECT count(*) FILTER (kind = 'u') AS user_count, count(*) FILTER (kind = 'a') AS activity_count,
    count(*) FILTER (kind = 'p') AS trackpoint_count
FROM (SELECT 'u' AS kind FROM gps_users UNION ALL SELECT 'a' FROM activities UNION ALL SELECT 'p' FROM trackpoints)
"""

AVG_ACTIVITIES_PER_USER = """
SELECT ((20000 * n + users) // nullif(2 * users, 0)) / 10000 AS avg_activities
FROM (SELECT count(*) AS n, count(DISTINCT [user_id]) AS users FROM activities)
"""

TOP_USERS_BY_ACTIVITY_COUNT = """
FROM activities SELECT user_id, count(id) AS activity_count GROUP BY ALL ORDER BY 2 DESC, 1 NULLS LAST LIMIT 20
"""

USERS_BY_MODE = "FROM activities SELECT user_id WHERE lower(transportation_mode) = 'taxi' GROUP BY 1 ORDER BY 1"

MODE_COUNTS = """
SELECT lower(transportation_mode) AS transportation_mode, count(transportation_mode) AS activity_count
FROM activities GROUP BY 1 HAVING activity_count > 0 ORDER BY 2 DESC, 1
"""

TOP_YEAR_BY_ACTIVITIES = f"WITH {_YEARS_CTE} SELECT year, activity_count FROM years ORDER BY 2 DESC, 1 NULLS LAST LIMIT 1"

TOP_YEAR_BY_HOURS = f"""
WITH {_YEARS_CTE} SELECT year, total_hours FROM years ORDER BY 2 DESC NULLS LAST, 1 NULLS LAST LIMIT 1
"""

COMPARE_TOP_YEARS = f"""
SELECT (SELECT year FROM ({TOP_YEAR_BY_ACTIVITIES})) AS activities_year,
    (SELECT activity_count FROM ({TOP_YEAR_BY_ACTIVITIES})) AS activity_count,
    (SELECT year FROM ({TOP_YEAR_BY_HOURS})) AS hours_year,
    (SELECT total_hours FROM ({TOP_YEAR_BY_HOURS})) AS total_hours,
    (SELECT year FROM ({TOP_YEAR_BY_ACTIVITIES})) IS NOT DISTINCT FROM (SELECT year FROM ({TOP_YEAR_BY_HOURS}))
        AS same_year
"""

TOTAL_DISTANCE = f"""
WITH {STEPS_CTE}
SELECT round(coalesce(sum(km), 0), 2) AS total_km FROM steps JOIN activities ON id = activity_id
WHERE (user_id, year(start_date_time), lower(transportation_mode)) = ('112', 2008, 'walk')
"""

TOP_ALTITUDE_GAIN = f"""
WITH {STEPS_CTE}
SELECT user_id, round(sum(rise)::DOUBLE * 0.3048, 2) AS total_meters_gained
FROM steps JOIN activities ON id = activity_id WHERE rise IS NOT NULL
GROUP BY 1 ORDER BY sum(rise) DESC, 1 NULLS LAST LIMIT 20
"""

INVALID_ACTIVITY_COUNTS = f"""
WITH {STEPS_CTE}
SELECT user_id, count(*) AS invalid_activity_count
FROM activities WHERE id IN (SELECT activity_id FROM steps WHERE seconds >= 300) GROUP BY 1 ORDER BY 2 DESC, 1
"""

USERS_IN_CELL = f"""
SELECT user_id FROM activities
WHERE id IN (SELECT activity_id FROM trackpoints WHERE {cell("lat", 1000)} = 39910 AND {cell("lon", 1000)} = 116397)
GROUP BY 1 ORDER BY 1
"""

MOST_USED_MODE = """
SELECT user_id, first(mode ORDER BY uses DESC, mode) AS most_used_transportation_mode
FROM (SELECT user_id, lower(transportation_mode) AS mode, count(*) AS uses FROM activities GROUP BY ALL)
WHERE mode IS NOT NULL GROUP BY 1 ORDER BY 1
"""

MOBILITY_REPORT = f"""
WITH counts AS ({DATASET_COUNTS}), top AS ({COMPARE_TOP_YEARS})
SELECT 1 AS question, 'users' AS item, NULL::VARCHAR AS detail, user_count::DOUBLE AS amount FROM counts
UNION ALL SELECT 1, 'activities', NULL, activity_count FROM counts
UNION ALL SELECT 1, 'trackpoints', NULL, trackpoint_count FROM counts
UNION ALL SELECT 2, NULL, NULL, avg_activities FROM ({AVG_ACTIVITIES_PER_USER})
UNION ALL SELECT 3, user_id, NULL, activity_count FROM ({TOP_USERS_BY_ACTIVITY_COUNT})
UNION ALL SELECT 4, user_id, NULL, NULL FROM ({USERS_BY_MODE})
UNION ALL SELECT 5, transportation_mode, NULL, activity_count FROM ({MODE_COUNTS})
UNION ALL SELECT 6, 'most_activities', activities_year::VARCHAR, activity_count FROM top
UNION ALL SELECT 6, 'most_hours', hours_year::VARCHAR, total_hours FROM top
UNION ALL SELECT 6, 'same_year', same_year::VARCHAR, NULL FROM top
UNION ALL SELECT 7, NULL, NULL, total_km FROM ({TOTAL_DISTANCE})
UNION ALL SELECT 8, user_id, NULL, total_meters_gained FROM ({TOP_ALTITUDE_GAIN})
UNION ALL SELECT 9, user_id, NULL, invalid_activity_count FROM ({INVALID_ACTIVITY_COUNTS})
UNION ALL SELECT 10, user_id, NULL, NULL FROM ({USERS_IN_CELL})
UNION ALL SELECT 11, user_id, most_used_transportation_mode, NULL FROM ({MOST_USED_MODE})
"""
