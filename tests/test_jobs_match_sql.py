"""Check that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.building import TrackDataBuilder, at, offset
from tests.comparing import assert_matches_sql, query, read_reference_sql
from trailmill.jobs import JOBS

JOBS_WITH_SQL = [name for name in JOBS if read_reference_sql(name)]
ORDERED_JOBS = {
    "top_users_by_activity_count",
    "users_by_mode",
    "mode_counts",
    "top_altitude_gain",
    "invalid_activity_counts",
    "users_in_cell",
    "most_used_mode",
}
SIZE_DEPENDENT_JOBS = [
    "best_overlap_labels",
    "overlapping_activities",
    "trip_legs",
    "label_quality_audit",
    "check_keys",
    "total_distance",
    "consecutive_points",
    "activity_summaries",
    "point_quality_audit",
    "duplicate_trajectories",
    "split_at_gaps",
    "remove_position_spikes",
    "resample_trajectories",
    "smooth_altitude_gain",
    "road_speed_by_cell_hour",
    "cell_transitions",
    "frequent_corridors",
    "place_visits",
    "nearest_place",
    "points_in_districts",
    "user_encounters",
    "companion_groups",
    "nearest_trajectories",
    "export_geojson",
    "load_trackpoints",
]


def check(spark, name, folder):
    assert_matches_sql(
        JOBS[name](spark, folder),
        folder,
        read_reference_sql(name),
        ordered=name in ORDERED_JOBS,
    )


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def outcomes(request, spark):
    """Run the selected comparisons on one dataset and return their futures, keyed by job name.

    Small jobs spend most of their time waiting, so several run concurrently.
    """
    folder = request.getfixturevalue(f"{request.param}_dir")
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    job_names = [
        params["name"]
        for params in selected_params
        if params["outcomes"] == request.param
    ]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, name, folder) for name in job_names}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_result_matches_reference_sql(request, outcomes, name):
    if (name, request.node.callspec.params["outcomes"]) == (
        "points_in_districts",
        "sample",
    ):
        pytest.skip("The sample store has no outlines")
    outcomes[name].result()


def test_every_reference_query_returns_rows_on_edge_case_data(awkward_dir):
    assert [
        name
        for name in JOBS_WITH_SQL
        if query(awkward_dir, read_reference_sql(name)).fetchone() is None
    ] == []


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_large_group_plan_matches_reference_sql(spark, awkward_dir, tight_limits, name):
    check(spark, name, awkward_dir)


@pytest.mark.parametrize("name", ["companion_groups", "user_encounters"])
def test_mixed_skewed_and_unskewed_slots_match_reference_sql(
    spark, tmp_path, tight_limits, name
):
    # Co-located users for each minute. With these limits, a slot with four users counts as skewed.
    users_by_minute = (
        ["abcde"] * 3
        + ["ab", "ef", "ef", "ef"]
        + ["ghij"] * 2
        + ["gh", "ik"]
        + ["klmn", "klmo", "klop"]
    )
    users_by_minute += ["aqrs", "aq", "aq", "ar"]
    builder = TrackDataBuilder()
    for activity_id, user in enumerate(sorted(set("".join(users_by_minute)))):
        builder.add(
            activity_id,
            user,
            [
                (1.0, 2.0, at(60 * minute))
                for minute, users in enumerate(users_by_minute)
                if user in users
            ],
        )
    check(spark, name, builder.write(tmp_path))


@pytest.mark.parametrize("name", ["companion_groups", "user_encounters"])
def test_recordings_duplicated_across_many_users_match_reference_sql(
    spark, tmp_path, tight_limits, name
):
    def make_track(north_m):
        return [
            (*offset(north_m, 30 * step), at(25 * step)) for step in [*range(-6, 6), 0]
        ]

    builder = TrackDataBuilder()
    user_offsets = [
        *zip("abcdeeg", [0] * 7),
        *zip("defgh", [20] * 5),
        ("a", 10),
        ("z", 45),
        ("y", 500),
    ]
    for activity_id, (user, north_m) in enumerate(user_offsets):
        builder.add(activity_id, user, make_track(north_m))
    check(spark, name, builder.write(tmp_path))
