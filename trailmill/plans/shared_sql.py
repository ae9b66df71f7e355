"""Shared fragments of the DuckDB reference queries that the tests use to validate job output.

The queries are deliberately naive, using self-joins and nested loops without optimisation. Each defines
a job's expected result for its default parameters, reading from views named after the tables.
"""

_WHITESPACE_PATTERN = r"[ \t\n\x0B\f\r]"


def valid_position(alias: str) -> str:
    return f"({alias}.lat BETWEEN -90 AND 90 AND {alias}.lon BETWEEN -180 AND 180)"


def km(a: str, b: str) -> str:
    haversine = (
        f"pow(sin(radians({b}.lat - {a}.lat) / 2), 2)"
        f" + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)"
    )
    return f"(CASE WHEN {valid_position(a)} AND {valid_position(b)} THEN 2 * 6371.0088 * asin(sqrt(least({haversine}, 1))) END)"


def seconds(start: str, end: str) -> str:
    return f"date_diff('second', {start}, {end})"


def cell(degrees: str, scale: int | str) -> str:
    scaled = f"({degrees} * {scale})"
    return f"TRY_CAST(if({scaled} - floor({scaled}) = 0.5, 2 * round({scaled} / 2), round({scaled})) AS INTEGER)"


def _strip_whitespace(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _parse_timestamp(text: str, separator: str) -> str:
    pattern = rf"\d{{4}}{separator}\d\d?{separator}\d\d?{_WHITESPACE_PATTERN}+([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
    parsed = f"try_strptime(regexp_replace({text}, '{_WHITESPACE_PATTERN}+', ' '), '%Y{separator}%m{separator}%d %H:%M:%S')"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND NOT starts_with({text}, '0000') THEN {parsed} END"


def _parse_number(text: str) -> str:
    value = f"TRY_CAST({_strip_whitespace(text)} AS DOUBLE)"
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    return f"CASE WHEN regexp_full_match({_strip_whitespace(text)}, '{pattern}') AND isfinite({value}) THEN {value} END"


def build_steps_cte(table: str) -> str:
    """Build the ``steps`` CTE, which joins each point ``b`` to the previous point ``a`` in its activity."""
    return f"""
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY id) AS seq FROM {table} WHERE activity_id IS NOT NULL
),
steps AS (
    SELECT b.activity_id, a, b, {km("a", "b")} AS km, {seconds("a.date_time", "b.date_time")} AS seconds,
        if(a.altitude <> -777 AND b.altitude <> -777, greatest(b.altitude::BIGINT - a.altitude, 0), NULL) AS rise
    FROM numbered a JOIN numbered b ON a.activity_id = b.activity_id AND a.seq + 1 = b.seq
)"""


DURATION = seconds("start_date_time", "end_date_time")
STEPS_CTE = build_steps_cte("trackpoints")

ACTIVITY_METRICS_CTE = f"""{STEPS_CTE},
measured AS (
    SELECT *, {DURATION} AS duration,
        (SELECT count(*) FROM trackpoints WHERE activity_id = t.id) AS point_count,
        (SELECT coalesce(sum(km), 0) FROM steps WHERE activity_id = t.id) AS km,
        (SELECT coalesce(sum(rise), 0)::DOUBLE * 0.3048 FROM steps WHERE activity_id = t.id) AS meters,
        (SELECT max(seconds) FROM steps WHERE activity_id = t.id) AS longest
    FROM activities t
)"""

VALID_POINTS_CTE = f"located AS (SELECT * FROM trackpoints p WHERE activity_id IS NOT NULL AND {valid_position('p')})"

USER_POINTS_CTE = f"""{VALID_POINTS_CTE},
owned AS (SELECT p.*, user_id FROM located p JOIN activities t ON t.id = activity_id WHERE user_id IS NOT NULL)"""

TRACK_FILES_CTE = f"""
split_lines AS (
    SELECT *, string_split({_strip_whitespace("line")}, ',') AS f FROM track_lines WHERE ends_with(file_name, '.plt')
),
typed AS (
    SELECT user_id, file_name, line_no, {_parse_timestamp("(f[6] || ' ' || f[7])", "-")} AS date_time,
        {_parse_number("f[1]")} AS lat, {_parse_number("f[2]")} AS lon, {_parse_number("f[5]")} AS date_days,
        TRY_CAST(trunc({_parse_number("f[4]")}) AS INTEGER) AS altitude
    FROM split_lines WHERE line_no > 6 AND len(f) >= 7
),
records AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, file_name ORDER BY line_no)::INTEGER AS seq,
        date_time IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL AND date_days IS NOT NULL
            AND altitude IS NOT NULL AS is_sound
    FROM typed
),
listing AS (
    SELECT user_id, file_name, count(*) FILTER (line_no > 6) AS n_lines,
        CASE WHEN regexp_full_match(user_id || left(file_name, -4), '[0-9]+')
            THEN TRY_CAST(user_id || left(file_name, -4) AS BIGINT) END AS activity_id
    FROM split_lines GROUP BY user_id, file_name
),
contents AS (
    SELECT user_id, file_name, bool_and(is_sound) AS all_sound, count(*) AS record_count,
        first(date_time ORDER BY line_no) FILTER (date_time IS NOT NULL) AS start_date_time,
        last(date_time ORDER BY line_no) FILTER (date_time IS NOT NULL) AS end_date_time
    FROM records GROUP BY ALL
),
files AS (
    SELECT *, if(all_sound, record_count, 0) AS point_count,
        count(activity_id) OVER (PARTITION BY activity_id) = 1 AS is_usable
    FROM listing LEFT JOIN contents USING (user_id, file_name)
),
readable AS (SELECT * FROM files WHERE is_usable AND n_lines <= 2500),
accepted AS (SELECT * FROM readable WHERE start_date_time IS NOT NULL)"""

LABELS_CTE = f"""
label_fields AS (
    SELECT *, string_split({_strip_whitespace("line")}, chr(9)) AS f
    FROM label_lines WHERE line_no > 1 AND user_id IN (SELECT line FROM labeled_ids)
),
label_candidates AS (
    SELECT user_id, line_no, {_parse_timestamp("f[1]", "/")} AS start_time, {_parse_timestamp("f[2]", "/")} AS end_time, f[3] AS mode
    FROM label_fields WHERE len(f) = 3
),
mode_labels AS (SELECT * FROM label_candidates WHERE start_time IS NOT NULL AND end_time IS NOT NULL)"""
