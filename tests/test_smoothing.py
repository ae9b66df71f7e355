"""Check smoothed positions against a joint Gaussian distribution conditioned on all GPS fixes in a run."""

import random
from itertools import pairwise

import numpy as np
import pytest

from tests import brute_force
from tests.building import TrackDataBuilder, at, offset
from trailmill.operators.smoothing import METERS_PER_DEGREE
from trailmill.plans.quality import smooth_positions


def split_track_runs(data_dir):
    for track in brute_force.read_tracks(data_dir, timed=True).values():
        seconds = np.array(
            [(point.time - track[0].time).total_seconds() for point in track]
        )
        boundaries = (
            np.flatnonzero((np.diff(seconds) < 0) | (np.diff(seconds) >= 300)) + 1
        )
        for start, stop in pairwise([0, *boundaries, len(track)]):
            yield track[start:stop], seconds[start:stop] - seconds[start]


def reference_kriging(run, seconds):
    """Return kriging estimates and standard deviations. Weights sum to 1 because the initial position is unknown."""
    t_min = np.minimum.outer(seconds, seconds)
    t_max = np.maximum.outer(seconds, seconds)
    ones = np.ones((len(run), 1))
    precision = np.linalg.inv(
        900 * t_min * t_max + t_min**2 * (3 * t_max - t_min) / 6 + 25 * np.eye(len(run))
    )
    weights = np.eye(len(run)) - 25 * (
        precision - precision @ ones @ ones.T @ precision / precision.sum()
    )
    fixes = np.column_stack(
        [
            [point.lat for point in run],
            np.unwrap([point.lon for point in run], period=360),
        ]
    )
    return zip(
        run, fixes[0] + weights @ (fixes - fixes[0]), np.sqrt(25 * weights.diagonal())
    )


def run_and_validate_smoothing(spark, data_dir):
    rows = smooth_positions(spark, data_dir).collect()
    rows_by_id = {row.point_id: row for row in rows}
    runs = list(split_track_runs(data_dir))
    assert len(rows) == len(rows_by_id) == sum(len(run) for run, _ in runs)
    # Skip longer runs, where inverting the full covariance matrix is too inaccurate to serve as a reference.
    for point, (lat, lon), sigma_m in (
        item for run in runs if run[1][-1] < 3_000 for item in reference_kriging(*run)
    ):
        row = rows_by_id[point.id]
        errors = (
            np.array([row.smooth_lat - lat, (row.smooth_lon - lon + 180) % 360 - 180])
            * METERS_PER_DEGREE
        )
        assert (
            np.abs(errors).max() < (0.01 if point.lat < 89 else 5)
            and abs(row.smooth_lon) <= 180
        )
        assert row.sigma_m == pytest.approx(sigma_m, abs=1e-4)
    return rows_by_id


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_smoothed_positions_match_conditional_distribution(spark, request, data):
    run_and_validate_smoothing(spark, request.getfixturevalue(f"{data}_dir"))


def test_chunked_smoothing_matches_reference_and_reduces_noise(
    spark, tmp_path, tight_limits
):
    rng, data = random.Random(0), TrackDataBuilder()
    truth = [
        (second, 0.5 * second, 8 * second - 2_000)
        for second in [*range(400), *[400] * 100, *range(900, 1_000)]
    ]
    data.add(
        1,
        "a",
        [
            (*offset(rng.gauss(north, 5), rng.gauss(east, 5)), at(second))
            for second, north, east in truth
        ],
    )
    data.add(2, "a", [(1.0, 2.0, at(0))])
    rows_by_id = run_and_validate_smoothing(spark, data.write(tmp_path))
    errors = [
        rows_by_id[i].smooth_lat * METERS_PER_DEGREE - north
        for i, (_, north, _) in enumerate(truth, 1)
    ]
    assert np.std(errors) < 2.5 and rows_by_id[len(truth) + 1][2:] == (1.0, 2.0, 5.0)
