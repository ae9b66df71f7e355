"""Compare contact tracing with a chronological scan, and mobility regions with planted communities."""

import itertools
import random
from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.building import TrackDataBuilder, at
from tests.comparing import assert_same_rows, fetch_rows
from trailmill.operators import contacts
from trailmill.plans import geography, relations
from trailmill.plans.shared_sql import USER_POINTS_CTE, cell
from trailmill.session import session_settings
from trailmill.settings import MAX_TASK_EDGES


def reference_contacts(data_dir, source):
    meetings_sql = f"""WITH {USER_POINTS_CTE} SELECT date_trunc('minute', date_time), list(DISTINCT user_id) FROM owned
        WHERE date_time IS NOT NULL GROUP BY 1, {cell("lat", 1000)}, {cell("lon", 1000)} ORDER BY 1"""
    reached = {source: (None, None, 0)}
    for minute, meetings in itertools.groupby(
        fetch_rows(data_dir, meetings_sql), lambda meeting: meeting[0]
    ):
        candidates = [
            (via, user)
            for _, users in meetings
            for via in users
            if via in reached
            for user in users
        ]
        for via, user in sorted(candidates):
            reached.setdefault(user, (minute, via, reached[via][2] + 1))
    return [(user, *contact) for user, contact in reached.items()]


@pytest.mark.parametrize("data", ["large", "awkward", "empty"])
def test_contact_tracing_matches_chronological_scan(spark, request, data):
    data_dir = request.getfixturevalue(f"{data}_dir")
    assert_same_rows(
        relations.trace_contacts(spark, data_dir).collect(),
        reference_contacts(data_dir, "112"),
    )


def test_contact_tracing_prefers_earliest_chain_and_allows_one_hop_per_minute(
    spark, tmp_path
):
    builder = TrackDataBuilder()
    meetings = [
        (0, "ax"),
        (1, "sa"),
        (1, "ay"),
        (2, "ab"),
        (3, "bc"),
        (4, "cd"),
        (4, "sd"),
        (9, "sc"),
        (10, "cde"),
    ]
    for index, (minute, users) in enumerate(meetings):
        for user in users:
            builder.add(
                len(builder.activities),
                user,
                [(float(index), 0.0, at(60 * minute + index))],
            )
    assert sorted(
        relations.trace_contacts(spark, builder.write(tmp_path), source="s").collect()
    ) == [
        ("a", at(60), "s", 1),
        ("b", at(120), "a", 2),
        ("c", at(180), "b", 3),
        ("d", at(240), "c", 4),
        ("e", at(600), "c", 4),
        ("s", None, None, 0),
    ]


def test_contact_tracing_iterations_do_not_broadcast(spark, tmp_path, checkpoint_plans):
    builder = TrackDataBuilder()
    plans = checkpoint_plans(contacts)
    for minute, users in enumerate(["sa", "ab", "bc", "sb", "bd"]):
        for user in users:
            builder.add(len(builder.activities), user, [(0.0, 0.0, at(60 * minute))])
    data_dir = builder.write(tmp_path)
    assert_same_rows(
        relations.trace_contacts(spark, data_dir, source="s").collect(),
        reference_contacts(data_dir, "s"),
    )
    assert len(plans) > 3 and not [
        plan for plan in plans if "BroadcastExchange" in plan
    ]


def read_cell_transitions(data_dir):
    tracks = (
        [brute_force.cell(point, 100) for point in track]
        for track in brute_force.read_tracks(data_dir).values()
    )
    return [(a, b) for track in tracks for a, b in itertools.pairwise(track) if a != b]


def modularity(edges, region_by_cell):
    volumes = Counter(region_by_cell[node] for edge in edges for node in edge)
    intra_region_share = sum(
        1 / len(edges) for a, b in edges if region_by_cell[a] == region_by_cell[b]
    )
    return intra_region_share - sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )


def run_and_validate_regions(spark, data_dir, output_dir):
    """Return each cell's region after validating counts, region connectivity and the reported modularity."""
    rows = geography.mobility_regions(spark, data_dir, target=str(output_dir)).collect()
    edges = read_cell_transitions(data_dir)
    assert {row[:2]: row.move_count for row in rows} == Counter(
        node for edge in edges for node in edge
    )
    region_by_cell = {row[:2]: row.region_id for row in rows}
    neighbours = defaultdict(set)
    for a, b in edges:
        if region_by_cell[a] == region_by_cell[b]:
            neighbours[a].add(b)
            neighbours[b].add(a)
    assert len(
        set(brute_force.components(list(region_by_cell), neighbours).values())
    ) == len(set(region_by_cell.values()))
    profiles = fetch_rows(
        output_dir, "SELECT region_id, cell_count, modularity FROM region_profiles"
    )
    assert {region_id: cell_count for region_id, cell_count, _ in profiles} == Counter(
        region_by_cell.values()
    )
    assert sum(contribution for _, _, contribution in profiles) == pytest.approx(
        modularity(edges, region_by_cell)
    )
    return region_by_cell


@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_regions_are_connected_and_deterministic(spark, request, tmp_path, data):
    data_dir = request.getfixturevalue(f"{data}_dir")
    baseline = run_and_validate_regions(spark, data_dir, tmp_path)
    with session_settings(spark, {"spark.sql.shuffle.partitions": 5}):
        assert run_and_validate_regions(spark, data_dir, tmp_path) == baseline


def test_regions_approach_planted_modularity_regardless_of_task_edge_limit(
    spark, tmp_path
):
    rng = random.Random(4)
    builder = TrackDataBuilder()
    for activity_id in range(900):
        north, east, size = (
            5 * rng.randrange(4),
            5 * rng.randrange(3),
            7 if activity_id % 30 == 0 else 5,
        )
        cells = [
            (north + rng.randrange(size), east + rng.randrange(size)) for _ in range(4)
        ]
        builder.add(
            activity_id, "a", [(lat / 100, lon / 100, at(0)) for lat, lon in cells]
        )
    data_dir = builder.write(tmp_path / "data")
    regions = run_and_validate_regions(spark, data_dir, tmp_path)
    with session_settings(spark, {MAX_TASK_EDGES.key: 60}):
        assert run_and_validate_regions(spark, data_dir, tmp_path) == regions
    ground_truth = {(lat, lon): (lat // 5, lon // 5) for lat, lon in regions}
    assert modularity(read_cell_transitions(data_dir), regions) >= 0.95 * modularity(
        read_cell_transitions(data_dir), ground_truth
    )


def test_moving_cell_to_neighbouring_region_does_not_improve_modularity(
    spark, tmp_path
):
    rng = random.Random(2)
    builder = TrackDataBuilder()
    for activity_id in range(150):
        north, east = 3 * rng.randrange(3), 3 * rng.randrange(2)
        cells = [(north + rng.randrange(4), east + rng.randrange(4)) for _ in range(3)]
        builder.add(
            activity_id, "a", [(lat / 100, lon / 100, at(0)) for lat, lon in cells]
        )
    data_dir = builder.write(tmp_path / "data")
    regions = run_and_validate_regions(spark, data_dir, tmp_path)
    edges = read_cell_transitions(data_dir)
    reassignments = {
        (node, regions[neighbour])
        for edge in edges
        for node, neighbour in itertools.permutations(edge)
    }
    best_modularity = max(
        modularity(edges, regions | {node: region}) for node, region in reassignments
    )
    assert best_modularity <= modularity(edges, regions) + 1e-12


def test_small_graph_modularity_is_near_optimal(spark, tmp_path):
    rng = random.Random(0)
    builder = TrackDataBuilder()
    for activity_id in range(40):
        start = rng.randrange(9)
        builder.add(
            activity_id,
            "a",
            [
                (0.0, cell % 9 / 100, at(0))
                for cell in (start, start + rng.choice([1, 1, 2, 4]))
            ],
        )
    data_dir = builder.write(tmp_path / "data")
    regions, edges, assignments = (
        run_and_validate_regions(spark, data_dir, tmp_path),
        read_cell_transitions(data_dir),
        [()],
    )
    for _ in regions:
        assignments = [
            (*labels, region)
            for labels in assignments
            for region in range(max(labels, default=-1) + 2)
        ]
    assert modularity(edges, regions) >= 0.9 * max(
        modularity(edges, dict(zip(regions, labels))) for labels in assignments
    )
