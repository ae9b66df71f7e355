import cmath
import random
from datetime import datetime

import pytest

from tests.building import at, write_tables
from tests.comparing import fetch_rows
from trailmill.plans.movement import travel_rhythms

MONDAY = "2008-06-02 00:00:00"


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_strengths_match_reference_fourier_sums(spark, request, data):
    data_dir = request.getfixturevalue(f"{data}_dir")
    start_times_sql = "SELECT user_id, list(start_date_time) FROM activities WHERE start_date_time IS NOT NULL GROUP BY 1"
    expected = {}
    for user, start_times in fetch_rows(
        data_dir, f"{start_times_sql} HAVING user_id IS NOT NULL"
    ):
        week_offsets = [
            (time - datetime.fromisoformat(MONDAY)).total_seconds() / 604_800
            for time in start_times
        ]
        fourier_sums = (
            sum(
                cmath.exp(1j * cmath.tau * harmonic * offset) for offset in week_offsets
            )
            for harmonic in range(1, 29)
        )
        expected[user] = pytest.approx(
            max(map(abs, fourier_sums)) / len(start_times), abs=1e-6
        )
    assert {
        row.user_id: row.strength for row in travel_rhythms(spark, data_dir).collect()
    } == expected


def test_periodic_trips_are_significant_and_random_trips_are_not(spark, tmp_path):
    rng = random.Random(0)
    hour_samplers = {
        "commuter": lambda: 24 * rng.randrange(700) + rng.gauss(8, 0.7),
        "saturdays": lambda: 168 * rng.randrange(100) + rng.gauss(5 * 24 + 12, 3),
        "random": lambda: rng.uniform(0, 16_800),
    }
    trip_starts = [
        (user, at(round(3_600 * sample_hour()), MONDAY))
        for user, sample_hour in hour_samplers.items()
        for _ in range(80)
    ]
    data_dir = write_tables(
        tmp_path,
        activities=[
            (i, user, None, time, None) for i, (user, time) in enumerate(trip_starts)
        ],
    )
    significant_periods = (
        travel_rhythms(spark, data_dir).filter("chance < 0.01").collect()
    )
    assert {
        row.user_id: (row.period_hours, row.peak_hour) for row in significant_periods
    } == {
        "commuter": (24, pytest.approx(8, abs=0.3)),
        "saturdays": (168, pytest.approx(132, abs=1)),
    }
