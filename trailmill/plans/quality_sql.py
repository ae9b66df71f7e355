"""DuckDB reference queries for the data quality audit and repair jobs."""

from trailmill.plans.shared_sql import (
    VALID_POINTS_CTE,
    STEPS_CTE,
    cell,
    km,
    seconds,
    valid_position,
)

POINT_QUALITY_AUDIT = f"""
WITH {STEPS_CTE}
SELECT user_id, count(*) AS point_count,
    count(*) FILTER ({valid_position("p")} IS NOT TRUE) AS bad_positions,
    count(*) FILTER (coalesce(altitude, -777) = -777) AS unknown_altitudes,
    count(*) - count(date_time) AS missing_times,
    count(*) FILTER (
        isfinite(date_days) AND abs(date_days - {seconds("TIMESTAMP '1899-12-30'", "date_time")} / 86400) > 1.5 / 86400
    ) AS day_mismatches,
    count(*) FILTER (seconds < 0) AS backward_steps,
    count(*) FILTER (seconds = 0) AS zero_steps,
    count(*) FILTER (seconds >= 300) AS gap_steps
FROM trackpoints p LEFT JOIN steps ON b.id = p.id LEFT JOIN activities t ON t.id = p.activity_id
GROUP BY user_id
"""

UPLOAD_QUALITY_AUDIT = f"""
WITH points AS (
    SELECT *, {seconds("date_time", "received_at")} AS delay,
        lag(received_at) OVER (PARTITION BY activity_id ORDER BY point_id) AS predecessor_at
    FROM (SELECT DISTINCT * FROM point_feed)
)
SELECT user_id, count(*) AS point_count,
    (SELECT count(*) FROM point_feed f WHERE f.user_id = points.user_id) - count(*) AS resent_rows,
    count(*) FILTER (delay > 600) AS late_points, count(*) FILTER (delay < 0) AS early_points,
    count(activity_id) FILTER (received_at < predecessor_at) AS overtaking_points, max(delay) AS max_delay_seconds
FROM points GROUP BY user_id
"""

ACTIVITY_BOUNDS_AUDIT = """
WITH observed AS (
    SELECT activity_id, count(*) AS points, list(date_time ORDER BY id) FILTER (date_time IS NOT NULL) AS times
    FROM trackpoints WHERE activity_id IS NOT NULL GROUP BY ALL
)
SELECT coalesce(id, activity_id) AS activity_id,
    CASE WHEN id IS NULL THEN 'no_activity' WHEN points IS NULL THEN 'no_points'
        WHEN start_date_time IS DISTINCT FROM times[1] OR end_date_time IS DISTINCT FROM times[-1] THEN 'times_differ'
    END AS finding,
    coalesce(points, 0) AS point_count, times[1] AS first_time, times[-1] AS last_time
FROM activities FULL JOIN observed ON id = activity_id WHERE finding IS NOT NULL
"""

DUPLICATE_TRAJECTORIES = """
WITH recordings AS (
    SELECT activity_id, list((lat + 0, lon + 0, date_time) ORDER BY id)::VARCHAR AS content, count(*) AS point_count
    FROM trackpoints WHERE activity_id IS NOT NULL GROUP BY ALL
)
SELECT activity_id, min(activity_id) OVER copies AS first_activity_id, count(*) OVER copies AS group_size, point_count
FROM recordings WINDOW copies AS (PARTITION BY content) QUALIFY group_size > 1
"""

OVERLAPPING_ACTIVITIES = f"""
SELECT user_id, a.id AS activity_a, b.id AS activity_b,
    {seconds("greatest(a.start_date_time, b.start_date_time)", "least(a.end_date_time, b.end_date_time)")}
        AS overlap_seconds
FROM activities a JOIN activities b USING (user_id)
WHERE a.id < b.id AND a.start_date_time < a.end_date_time AND b.start_date_time < b.end_date_time
    AND overlap_seconds > 0
"""

SPLIT_AT_GAPS = f"""
WITH {STEPS_CTE},
cuts AS (SELECT activity_id, b.id FROM steps WHERE seconds >= 300),
assigned AS (
    SELECT p.*, if(seconds >= 300, NULL, km) AS km,
        1 + (SELECT count(*) FROM cuts c WHERE c.activity_id = p.activity_id AND c.id <= p.id) AS segment_no
    FROM numbered p LEFT JOIN steps ON b.id = p.id
)
SELECT activity_id, segment_no::INTEGER AS segment_no, min(id) AS first_point_id, max(id) AS last_point_id,
    count(*) AS point_count, arg_min(date_time, id) AS start_time, arg_max(date_time, id) AS end_time,
    coalesce(sum(km), 0) AS distance_km
FROM assigned GROUP BY 1, 2
"""

REMOVE_POSITION_SPIKES = f"""
WITH {VALID_POINTS_CTE},
numbered AS (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY id) AS seq FROM located),
spikes AS (
    SELECT b.id FROM numbered b
    JOIN numbered a ON a.activity_id = b.activity_id AND a.seq = b.seq - 1
    JOIN numbered c ON c.activity_id = b.activity_id AND c.seq = b.seq + 1
    WHERE {km("a", "b")} > 0.5 AND {km("b", "c")} > 0.5 AND {km("a", "c")} < 0.5
)
SELECT id AS point_id, activity_id,
    CASE WHEN {valid_position("p")} IS NOT TRUE THEN 'bad_position' WHEN id IN (FROM spikes) THEN 'spike' ELSE 'kept' END
        AS verdict
FROM trackpoints p
"""

RESAMPLE_TRAJECTORIES = f"""
WITH {VALID_POINTS_CTE},
fixes AS (
    SELECT * FROM located WHERE date_time IS NOT NULL QUALIFY id = min(id) OVER (PARTITION BY activity_id, date_time)
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY date_time) AS seq FROM fixes),
ticks AS (
    SELECT a, b, unnest(generate_series(date_trunc('minute', a.date_time), b.date_time, INTERVAL 1 MINUTE)) AS tick
    FROM numbered a JOIN numbered b ON a.activity_id = b.activity_id AND a.seq + 1 = b.seq
    WHERE {seconds("a.date_time", "b.date_time")} < 300
),
moved AS (
    SELECT *, {seconds("a.date_time", "tick")} / {seconds("a.date_time", "b.date_time")} AS part,
        a.lon + part * (b.lon - a.lon - if(abs(b.lon - a.lon) > 180, 360 * sign(b.lon - a.lon), 0)) AS east
    FROM ticks WHERE a.date_time < tick AND tick < b.date_time
)
SELECT activity_id, date_time AS tick, lat, lon, false AS interpolated FROM fixes WHERE second(date_time) = 0
UNION ALL
SELECT a.activity_id, tick, a.lat + part * (b.lat - a.lat), east - if(abs(east) > 180, 360 * sign(east), 0), true
FROM moved
"""

ESTIMATE_UNKNOWN_ALTITUDES = f"""
WITH medians AS (
    SELECT *, median(nullif(altitude, -777)::DOUBLE) OVER (
        PARTITION BY digits, {cell("lat", "pow(10, digits)")}, {cell("lon", "pow(10, digits)")}
    ) AS feet
    FROM (SELECT *, unnest([1, 2, 3]) AS digits FROM trackpoints) p WHERE {valid_position("p")}
)
SELECT id AS point_id, activity_id, arg_max(feet, digits) AS estimated_feet,
    max(digits) FILTER (feet IS NOT NULL) AS digits
FROM medians WHERE coalesce(altitude, -777) = -777 GROUP BY 1, 2
"""

SMOOTH_ALTITUDE_GAIN = """
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT activity_id, nullif(altitude, -777)::DOUBLE AS feet,
        row_number() OVER (PARTITION BY activity_id ORDER BY id) AS seq
    FROM trackpoints WHERE activity_id IS NOT NULL
),
walk AS (
    SELECT *, feet AS level, 0::DOUBLE AS raw, 0::DOUBLE AS smoothed FROM numbered WHERE seq = 1
    UNION ALL
    SELECT p.*, coalesce(w.level + 0.25 * (p.feet - w.level), p.feet), greatest(p.feet - w.feet, 0),
        greatest(0.25 * (p.feet - w.level), 0)
    FROM walk w JOIN numbered p ON p.activity_id = w.activity_id AND p.seq = w.seq + 1
)
SELECT activity_id, count(feet) AS known_points, sum(raw) * 0.3048 AS raw_meters,
    sum(smoothed) * 0.3048 AS smoothed_meters
FROM walk GROUP BY 1 HAVING known_points > 0
"""
