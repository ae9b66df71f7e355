"""Check that taxi schedules are feasible and fleet sizes agree with a reference maximum bipartite matching."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tests import brute_force
from tests.building import TrackDataBuilder, at, offset
from tests.comparing import fetch_rows
from trailmill.plans.movement import minimum_taxi_fleet


def reference_min_fleet_size(trips, can_follow):
    predecessors = {}

    def try_augment(trip, visited):
        for next_trip in trips:
            if next_trip not in visited and can_follow(trip, next_trip):
                visited.add(next_trip)
                if next_trip not in predecessors or try_augment(
                    predecessors[next_trip], visited
                ):
                    predecessors[next_trip] = trip
                    return True
        return False

    return len(trips) - sum(try_augment(trip, set()) for trip in trips)


def run_and_validate_fleet_sizes(spark, data_dir, **options):
    tracks = brute_force.read_tracks(data_dir)
    activities = fetch_rows(
        data_dir, "SELECT id, start_date_time, end_date_time FROM activities"
    )
    intervals = {
        trip: (start, end)
        for trip, start, end in activities
        if trip in tracks and start and end and start < end
    }

    def can_follow(a, b):
        return (
            intervals[b][0] - intervals[a][1]
        ).total_seconds() >= brute_force.metres(tracks[a][-1], tracks[b][0]) * 0.12

    rows = minimum_taxi_fleet(spark, data_dir, **options).collect()
    daily_schedules = defaultdict(lambda: defaultdict(list))
    assert sorted(row.activity_id for row in rows) == sorted(intervals)
    for row in sorted(rows, key=lambda row: row.trip_no):
        schedule = daily_schedules[row.service_date, row.fleet_size][row.taxi_no]
        schedule.append(row.activity_id)
        assert (row.service_date, row.trip_no) == (
            intervals[row.activity_id][0].date(),
            len(schedule),
        )
    for (date, fleet_size), taxi_schedules in daily_schedules.items():
        assert sorted(taxi_schedules) == list(range(1, fleet_size + 1))
        assert all(
            can_follow(*pair)
            for schedule in taxi_schedules.values()
            for pair in pairwise(schedule)
        )
        assert fleet_size == reference_min_fleet_size(
            [trip for trip in intervals if intervals[trip][0].date() == date],
            can_follow,
        )
    return [fleet_size for _, fleet_size in sorted(daily_schedules)]


@pytest.mark.parametrize("data", ["large", "awkward", "empty"])
def test_fleet_sizes_are_minimal(spark, request, data):
    run_and_validate_fleet_sizes(spark, request.getfixturevalue(f"{data}_dir"))


@pytest.mark.parametrize("trips_per_task", [1_000, 30])
def test_schedule_is_optimal_even_when_daily_trips_exceed_task_limit(
    spark, tmp_path, trips_per_task
):
    rng = random.Random(3)
    builder = TrackDataBuilder()
    for index in range(90):
        start = rng.randrange(3_600) + 86_400 * (index < 8)
        endpoints = [
            offset(rng.uniform(-4_000, 4_000), rng.uniform(-4_000, 4_000))
            for _ in range(2)
        ]
        builder.add(
            2**60 + index,
            "a",
            [
                (*endpoints[0], at(start)),
                (*endpoints[1], at(start + rng.randrange(100, 900))),
            ],
        )
    assert (
        max(
            run_and_validate_fleet_sizes(
                spark, builder.write(tmp_path), trips_per_task=trips_per_task
            )
        )
        < 41
    )


def test_fleet_is_minimal_when_nearest_taxi_assignment_is_suboptimal(spark, tmp_path):
    builder = TrackDataBuilder()
    for activity_id, (east_m, start) in enumerate(
        [(0, 0), (-900, 0), (0, 220), (990, 221), (990, 321)]
    ):
        builder.add(
            activity_id,
            "a",
            [(*offset(0, east_m), at(start + seconds)) for seconds in (0, 100)],
        )
    assert run_and_validate_fleet_sizes(spark, builder.write(tmp_path)) == [2]
