"""Small cases with hand-computed expected results, independent of both the jobs and their reference SQL."""

from datetime import date, datetime

from tests.building import TrackDataBuilder, at, label, write_tables
from tests.comparing import assert_same_rows
from trailmill.jobs import JOBS

# Length of 0.01 degrees along a meridian.
STEP_KM = 1.1119508023353


def assert_job_output(spark, job_name, data_dir, expected):
    assert_same_rows(JOBS[job_name](spark, data_dir).collect(), expected)


def build_northward_track(*points, mode=None):
    """Build activity 1 for user "a" from ``(hundredths of a degree north, second)`` tuples."""
    builder = TrackDataBuilder()
    builder.add(
        1, "a", [(north / 100, 0.0, at(second)) for north, second in points], mode
    )
    return builder


def test_place_visit_ends_on_leaving_radius_but_not_on_invalid_point(spark, tmp_path):
    builder = build_northward_track((0, 0), (9900, 10), (0.05, 20), (1, 30), (0, 40))
    data_dir = builder.write(tmp_path, places=[(7, "gate", 0.0, 0.0, 100.0)])
    assert_job_output(
        spark,
        "place_visits",
        data_dir,
        [(7, 1, 1, "a", 2, at(0), at(20)), (7, 5, 1, "a", 1, at(40), at(40))],
    )


def test_resampling_interpolates_but_not_across_a_gap(spark, tmp_path):
    data_dir = build_northward_track((0, 30), (9, 120), (50, 420), (62, 540)).write(
        tmp_path
    )
    samples = [
        (60, 0.03, True),
        (120, 0.09, False),
        (420, 0.5, False),
        (480, 0.56, True),
        (540, 0.62, False),
    ]
    assert_job_output(
        spark,
        "resample_trajectories",
        data_dir,
        [
            (1, at(second), lat, 0.0, interpolated)
            for second, lat, interpolated in samples
        ],
    )


def test_transitions_count_only_cell_changes(spark, tmp_path):
    data_dir = build_northward_track(
        *((north, 0) for north in (0, 0.2, 1, 0, 1, 0, 2))
    ).write(tmp_path)
    expected = [(0, 0, 1, 0, 2, 2 / 3), (0, 0, 2, 0, 1, 1 / 3), (1, 0, 0, 0, 2, 1.0)]
    assert_job_output(spark, "cell_transitions", data_dir, expected)


def test_monthly_mode_share_treats_missing_month_as_zero(spark, tmp_path):
    trips = [
        ("a", "Bus", 1, 9),
        ("b", "bus", 1, 10),
        ("a", "walk", 1, 7),
        ("a", "bus", 2, 9),
        (None, "walk", 3, 8),
    ]
    rows = [
        (
            activity_id,
            user,
            mode,
            datetime(2008, month, 5, 8),
            datetime(2008, month, 5, end_hour),
        )
        for activity_id, (user, mode, month, end_hour) in enumerate(trips)
    ]
    expected = [
        (date(2008, 1, 1), "bus", 2, 2, 3.0, 2 / 3, 2),
        (date(2008, 1, 1), "walk", 1, 1, -1.0, 1 / 3, 1),
        (date(2008, 2, 1), "bus", 1, 1, 1.0, 1.0, -1),
        (date(2008, 3, 1), "walk", 1, 0, 0.0, 1.0, 1),
    ]
    assert_job_output(
        spark, "monthly_mode_share", write_tables(tmp_path, activities=rows), expected
    )


def write_with_labels(builder, data_dir, *labels):
    lines = [
        ("a", line_no, label(at(start), at(end), mode))
        for line_no, (start, end, mode) in enumerate(labels, 2)
    ]
    return builder.write(data_dir, labeled_ids=[("a",)], label_lines=lines)


def test_trip_legs_exclude_step_between_legs(spark, tmp_path):
    builder = build_northward_track((0, 0), (1, 10), (2, 20), (5, 30), (6, 40))
    expected = [
        (1, 1, "walk", 1, 2, 2, at(0), at(10), STEP_KM),
        (1, 2, "bus", 3, 4, 2, at(20), at(30), 3 * STEP_KM),
        (1, 3, None, 5, 5, 1, at(40), at(40), 0.0),
    ]
    assert_job_output(
        spark,
        "trip_legs",
        write_with_labels(builder, tmp_path, (0, 10, "walk"), (10, 30, "Bus")),
        expected,
    )


def test_label_audit_assigns_first_matching_status(spark, tmp_path):
    cases = [
        ((0, 60, "walk"), "matched"),
        ((0, 60, "walk"), "repeated"),
        ((0, 60, "bus"), "conflicting"),
        ((60, 0, "walk"), "reversed"),
        ((60, 90, "walk"), "inexact"),
        ((61, 90, "walk"), "no_recording"),
    ]
    data_dir = write_with_labels(
        build_northward_track((0, 0), (1, 60)),
        tmp_path,
        *(input_label for input_label, _ in cases)
    )
    audit_rows = sorted(JOBS["label_quality_audit"](spark, data_dir).collect())
    assert [row.status for row in audit_rows] == [status for _, status in cases]


def test_uploads_are_late_only_beyond_ten_minutes(spark, tmp_path):
    uploads = [(1, 0, 600), (2, 10, 611), (2, 10, 611), (3, 20, 19), (4, 30, 30)]
    feed = [
        (point_id, "a", 1, 0.0, 0.0, 0, at(event_time), at(arrival_time))
        for point_id, event_time, arrival_time in uploads
    ]
    assert_job_output(
        spark,
        "upload_quality_audit",
        write_tables(tmp_path, point_feed=feed),
        [("a", 4, 1, 1, 1, 1, 601)],
    )


def test_missing_altitude_is_imputed_from_finest_cell_with_data(spark, tmp_path):
    readings = [
        (0.0, 10),
        (0.0, 20),
        (0.004, 90),
        (0.0, -777),
        (0.002, None),
        (5.0, -777),
    ]
    points = [
        (point_id, 1, lat, 0.0, altitude)
        for point_id, (lat, altitude) in enumerate(readings, 1)
    ]
    expected = [(4, 1, 15.0, 3), (5, 1, 20.0, 2), (6, 1, None, None)]
    assert_job_output(
        spark,
        "estimate_unknown_altitudes",
        write_tables(tmp_path, trackpoints=points),
        expected,
    )


def test_activity_summaries_count_steps_across_large_id_gaps(spark, tmp_path):
    readings = [
        (-(2**62), 0, 100, 0),
        (1, 1, 200, 10),
        (2, 2, -777, 20),
        (2**40, 3, 500, 320),
        (2**62, 4, 600, 330),
    ]
    points = [
        (point_id, 1, north / 100, 0.0, altitude_ft, None, at(second))
        for point_id, north, altitude_ft, second in readings
    ]
    data_dir = write_tables(
        tmp_path, activities=[(1, "a", None, at(0), at(330))], trackpoints=points
    )
    assert_job_output(
        spark,
        "activity_summaries",
        data_dir,
        [(1, "a", 5, 330, 4 * STEP_KM, 60.96, 300, True)],
    )


def test_merge_users_preserves_id_format_and_upserts_label_flag(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        gps_users=[("010", None), ("020", True), ("030", True), ("gone", None)],
        user_dirs=[("010",), ("10",), ("020",), ("030",), ("Trajectory",)],
        labeled_ids=[("10",), ("10",), ("020",), ("030 ",), ("only listed",)],
    )
    expected = [
        ("010", False, "updated"),
        ("10", True, "inserted"),
        ("020", True, "kept"),
        ("030", False, "updated"),
    ]
    assert_job_output(
        spark, "merge_users", data_dir, [*expected, ("gone", None, "kept")]
    )


def test_consecutive_points_are_paired_by_id_not_timestamp(spark, tmp_path):
    builder = build_northward_track((0, 50), (1, 10), (2, 30))
    builder.add(2, "b", [(5.0, 5.0, at(20))], "bus")
    data_dir = builder.write(tmp_path)
    second_point = (0.01, 0.0, 100, at(10))
    third_point = (0.02, 0.0, 100, at(30))
    expected_pairs = [
        (2, 1, 2, *second_point, 0.0, 0.0, 100, at(50)),
        (3, 1, 3, *third_point, *second_point),
    ]
    assert_job_output(spark, "consecutive_points", data_dir, expected_pairs)
    joined_df = JOBS["points_with_activity"](spark, data_dir).select(
        "point_id", "user_id", "start_date_time"
    )
    assert_same_rows(
        joined_df.collect(),
        [(1, "a", at(50)), (2, "a", at(50)), (3, "a", at(50)), (4, "b", at(20))],
    )
    activities_df = JOBS["user_activities"](spark, data_dir, user_id="b").select(
        "transportation_mode", "end_date_time"
    )
    assert_same_rows(activities_df.collect(), [("bus", at(20))])


def test_five_minute_gap_splits_recording_and_excludes_gap_distance(spark, tmp_path):
    data_dir = build_northward_track((0, 0), (1, 299), (5, 599), (7, 0)).write(tmp_path)
    segments_df = JOBS["split_at_gaps"](spark, data_dir).select(
        "segment_no", "point_count", "distance_km"
    )
    assert_same_rows(segments_df.collect(), [(1, 2, STEP_KM), (2, 2, 2 * STEP_KM)])


def test_encounters_companion_groups_and_nearest_trajectories(spark, tmp_path):
    builder = TrackDataBuilder()
    for activity_id, (user, north, minutes) in enumerate(
        [("a", 0, 3), ("b", 0.04, 3), ("c", 0.08, 1), ("d", 1, 3)]
    ):
        builder.add(
            activity_id,
            user,
            [(north / 100, 0.0, at(60 * minute)) for minute in range(minutes)],
        )
    data_dir = builder.write(tmp_path)
    distance_m = 40 * STEP_KM
    expected_encounters = [
        ("a", "b", 7, at(0), at(120), distance_m),
        ("b", "c", 2, at(0), at(60), distance_m),
    ]
    assert_job_output(spark, "user_encounters", data_dir, expected_encounters)
    expected_groups = [
        ("a", 1, "a", 2),
        ("b", 1, "a", 2),
        ("c", 0, "c", 1),
        ("d", 0, "d", 1),
    ]
    assert_job_output(spark, "companion_groups", data_dir, expected_groups)
    nearest = JOBS["nearest_trajectories"](spark, data_dir, k=2, probe_id=3).collect()
    assert_same_rows(nearest, [(3, 2, 0.92 * STEP_KM), (3, 1, 0.96 * STEP_KM)])
