"""Compare iterative and approximate jobs with brute-force reference implementations."""

import itertools
import math
import random

import pytest

from tests import brute_force
from tests.building import TrackDataBuilder, at, offset
from tests.comparing import assert_same_rows, query
from trailmill.operators import estimates
from trailmill.plans import geography, movement, quality, relations
from trailmill.plans.shared_sql import STEPS_CTE


@pytest.fixture(params=["sample", "awkward", "awkward with tight limits", "empty"])
def folder(request):
    if "tight" in request.param:
        request.getfixturevalue("tight_limits")
    return request.getfixturevalue(f"{request.param.split()[0]}_dir")


def test_stay_points(spark, folder):
    assert_same_rows(
        geography.stay_points(spark, folder).collect(),
        brute_force.find_stay_points(folder, 200, 1200),
    )


def test_stay_points_with_slow_drift_chain_across_chunks(spark, tmp_path, tight_limits):
    builder = TrackDataBuilder()
    builder.add(
        1, "a", [(*offset(0, 4.7 * step - 300), at(60 * step)) for step in range(150)]
    )
    builder.add(2, "a", [(*offset(0, 0), at(seconds)) for seconds in (0, 1199)])
    builder.add(
        3, "a", [(*offset(0, 0), at(seconds)) for seconds in (0, 5000, 10, 1200)]
    )
    stays = geography.stay_points(spark, builder.write(tmp_path)).collect()
    assert sorted((stay.activity_id, stay.point_count) for stay in stays) == [
        (1, 21),
        *[(1, 43)] * 3,
        (3, 4),
    ]
    assert_same_rows(stays, brute_force.find_stay_points(tmp_path, 200, 1200))


def test_stay_points_of_stationary_devices_span_multiple_chunks(
    spark, tmp_path, tight_limits
):
    rng = random.Random(7)
    builder = TrackDataBuilder()

    def make_stationary_points(east_m, seconds):
        return [
            (*offset(rng.gauss(0, 10), rng.gauss(east_m, 10)), at(second))
            for second in seconds
        ]

    builder.add(
        1,
        "a",
        make_stationary_points(0, range(0, 3000, 10))
        + make_stationary_points(900, range(3000, 5120, 10)),
    )
    builder.add(2, "stuck clock", make_stationary_points(0, [0] * 200))
    builder.add(
        3,
        "clock set back",
        make_stationary_points(0, [9000] * 70 + list(range(0, 2000, 10))),
    )
    stays = geography.stay_points(spark, builder.write(tmp_path)).collect()
    assert sorted((stay.activity_id, stay.point_count) for stay in stays) == [
        (1, 212),
        (1, 300),
        (3, 200),
    ]
    assert_same_rows(stays, brute_force.find_stay_points(tmp_path, 200, 1200))


def test_simplification_preserves_shape_with_few_points(spark, folder):
    simplified = quality.simplify_trajectories(spark, folder).collect()
    retained_ids = {row.point_id for row in simplified}
    tracks = brute_force.read_tracks(folder)
    assert_same_rows(
        simplified,
        [
            (p.id, activity_id, p.lat, p.lon)
            for activity_id, track in tracks.items()
            for p in track
            if p.id in retained_ids
        ],
    )
    for track in tracks.values():
        assert track[0].id in retained_ids and track[-1].id in retained_ids
        for start, end in itertools.pairwise(
            i for i, point in enumerate(track) if point.id in retained_ids
        ):
            assert all(
                brute_force.metres_to_arc(p, track[start], track[end]) <= 20.001
                for p in track[start:end]
            )
    assert len(simplified) <= 1.05 * sum(
        brute_force.douglas_peucker_size(track, 20) for track in tracks.values()
    )


def test_long_straight_recording_simplifies_to_endpoints(spark, tmp_path):
    builder = TrackDataBuilder()
    builder.add(1, "a", [(step * 1e-5, 7.0, at(step)) for step in range(150_001)])
    simplified = quality.simplify_trajectories(spark, builder.write(tmp_path)).collect()
    assert sorted(row.point_id for row in simplified) == [1, 150_001]


def test_chunking_does_not_change_simplification(spark, tmp_path, request):
    rng = random.Random(2)
    builder = TrackDataBuilder()
    drift = itertools.accumulate(rng.gauss(0, 12) for _ in range(250))
    builder.add(
        1,
        "a",
        [
            (*offset(north, 10 * step - 900), at(step))
            for step, north in enumerate(drift)
        ],
    )
    builder.add(
        2, "a", [(*offset(0, 90 * (step % 2)), at(step)) for step in range(101)]
    )
    data_dir = builder.write(tmp_path)
    unchunked_rows = quality.simplify_trajectories(spark, data_dir).collect()
    request.getfixturevalue("tight_limits")
    assert_same_rows(
        quality.simplify_trajectories(spark, data_dir).collect(), unchunked_rows
    )


def test_destination_clusters(spark, folder):
    clusters = geography.destination_clusters(spark, folder).collect()
    assert_same_rows(clusters, brute_force.density_clusters(folder, 100, 5))


def test_dense_destination_clusters_near_distance_threshold(
    spark, tmp_path, tight_limits
):
    rng = random.Random(3)
    builder = TrackDataBuilder()
    centres = list(itertools.accumulate([-300, 125, 131, 137, 145, 128]))
    destinations = [
        (rng.uniform(-20, 20), centre + rng.uniform(-20, 20)) for centre in centres * 45
    ]
    destinations += (
        [(1000, 45 * step) for step in range(-20, 20)]
        + [(2000, 0)] * 5
        + [(2099, 0), (2150, 0), (2240, 0)]
    )
    for activity_id, destination in enumerate(
        rng.sample(destinations, len(destinations))
    ):
        builder.add(activity_id, "a", [(*offset(*destination), at(0))])
    clusters = geography.destination_clusters(spark, builder.write(tmp_path)).collect()
    assert_same_rows(clusters, brute_force.density_clusters(tmp_path, 100, 5))
    assert 4 < len({row.cluster_id for row in clusters}) < 9


def test_cell_and_user_ranks(spark, sample_dir):
    ranks = geography.rank_cells_and_users(spark, sample_dir).collect()
    assert_same_rows(ranks, brute_force.hits_scores(sample_dir, 20))


def test_ranks_before_convergence(spark, folder):
    ranks = geography.rank_cells_and_users(spark, folder, iterations=2).collect()
    assert_same_rows(ranks, brute_force.hits_scores(folder, 2))


def test_travel_times(spark, folder):
    times = geography.travel_times_from_cell(spark, folder).collect()
    assert_same_rows(times, brute_force.travel_times(folder, (3991, 11640)))


def check_similar_routes(spark, data_dir):
    matches = relations.approx_similar_routes(spark, data_dir).collect()
    exact_similarities = brute_force.route_similarities(data_dir)
    assert len({row.activity_id for row in matches}) == len(matches)
    for activity_id, similar_id, similarity in matches:
        assert similarity >= 0.5 and similarity == pytest.approx(
            exact_similarities[activity_id, similar_id]
        )
    expected_ids = {
        activity_id
        for (activity_id, _), similarity in exact_similarities.items()
        if similarity >= 0.7
    }
    assert len(expected_ids & {row.activity_id for row in matches}) >= 0.95 * len(
        expected_ids
    )


def test_similar_routes(spark, folder):
    check_similar_routes(spark, folder)


def test_similar_routes_with_many_near_duplicates(spark, tmp_path):
    builder = TrackDataBuilder()
    for activity_id in range(200):
        cells = range(activity_id // 4, activity_id // 4 + 12 + activity_id % 3)
        builder.add(
            activity_id, "a", [(0.25 + step / 1000, 10.0, at(step)) for step in cells]
        )
    check_similar_routes(spark, builder.write(tmp_path))


def test_speed_quantile_rank_error_is_within_half_a_percent(spark, folder):
    sql = f"""WITH {STEPS_CTE} SELECT lower(transportation_mode), list_sort(list(km / seconds * 3600))
        FROM steps JOIN activities ON id = activity_id WHERE km IS NOT NULL AND seconds BETWEEN 1 AND 299 GROUP BY 1"""
    speeds = dict(query(folder, sql).fetchall())
    rows = movement.approx_speed_quantiles(spark, folder).collect()
    assert_same_rows(
        [row[:2] for row in rows],
        [(mode, len(values)) for mode, values in speeds.items()],
    )
    for mode, count, *quantiles in rows:
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            min_rank = max(math.floor(count * (probability - 0.005)), 1)
            max_rank = math.ceil(count * (probability + 0.005))
            assert (
                speeds[mode][min_rank - 1] - 1e-6
                <= value
                <= speeds[mode][max_rank - 1] + 1e-6
            )


def test_sketches_stay_accurate_at_high_cardinality_and_ignore_duplicates(spark):
    activities_df = spark.range(60_000).selectExpr("id", "string(id div 2) AS user_id")
    timestamp_expr = (
        "timestamp_ntz '2008-01-01' + make_dt_interval(id % 3) AS date_time"
    )
    points_df = spark.range(60_000).selectExpr(
        "id AS activity_id", "1d AS lat", "2d AS lon", timestamp_expr
    )
    baseline, with_duplicates = (
        estimates.cell_visitors(activities_df, df).first()
        for df in (points_df, points_df.union(points_df))
    )
    assert (
        baseline.approx_users
        == with_duplicates.approx_users
        == pytest.approx(30_000, rel=0.04)
    )
    last_day = max(estimates.active_users(activities_df, points_df).collect())
    assert last_day[1:] == pytest.approx((20_000, 20_000, 30_000), rel=0.04)
