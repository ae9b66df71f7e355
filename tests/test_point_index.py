"""Tests that the Hilbert-indexed table preserves every point and that lookups scan only a small part of it."""

import random
from itertools import pairwise, product

from tests.comparing import assert_same_rows, fetch_rows
from trailmill.functions.hilbert import curve_ranges, with_curve_index
from trailmill.plans.geography import arrange_points, lookup_box_and_period
from trailmill.schemas import literal_table


def collect_curve_indexes(spark, positions):
    return with_curve_index(
        literal_table(spark, positions, "lat double, lon double"), "curve"
    ).collect()


def test_consecutive_curve_indexes_map_to_adjacent_cells(spark):
    cell_size = 2**-12
    positions = [
        (180 * cell_size * (row + 0.5), 360 * cell_size * (col + 0.5))
        for row, col in product(range(32), repeat=2)
    ]
    sorted_rows = sorted(
        collect_curve_indexes(spark, positions), key=lambda row: row.curve
    )
    assert {
        abs(a.lat - b.lat) / 180 + abs(a.lon - b.lon) / 360
        for a, b in pairwise(sorted_rows)
    } == {cell_size}


def test_curve_ranges_cover_bounding_box_with_few_false_positives(spark):
    rng = random.Random(0)
    corners = list(product([-90.0, 0.0, 90.0], [-180.0, 0.0, 180.0]))
    rows = collect_curve_indexes(
        spark,
        corners
        + [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(2_000)],
    )
    match_count = candidate_count = 0
    for a, b in [*product(rows[:9], repeat=2), *pairwise(rows[:100])]:
        (south, north), (west, east) = sorted([a.lat, b.lat]), sorted([a.lon, b.lon])
        ranges = curve_ranges(south, north, west, east)
        in_box = {
            row for row in rows if south <= row.lat <= north and west <= row.lon <= east
        }
        in_ranges = {
            row
            for row in rows
            if any(first <= row.curve <= last for first, last in ranges)
        }
        assert in_box <= in_ranges and len(ranges) < 40
        match_count = match_count + len(in_box)
        candidate_count = candidate_count + len(in_ranges)
    assert candidate_count < 1.5 * match_count


def test_indexed_table_preserves_all_points(spark, awkward_dir, tmp_path):
    arrange_points(spark, awkward_dir, target=str(tmp_path))
    indexed_rows = fetch_rows(
        tmp_path, "SELECT * EXCLUDE (curve, slab) FROM arranged_points"
    )
    assert_same_rows(indexed_rows, fetch_rows(awkward_dir, "SELECT * FROM trackpoints"))


def test_selective_lookups_prune_files_and_read_only_indexed_table(
    spark, large_dir, tmp_path
):
    arrange_points(spark, large_dir, target=str(tmp_path))
    lookup_predicates = {
        "39.905,39.91,116.39,116.395,2000-01-01,2020-01-01": "lat BETWEEN 39.905 AND 39.91"
        " AND lon BETWEEN 116.39 AND 116.395 AND year(date_time) BETWEEN 2000 AND 2019",
        "-90,90,-180,180,2009-03-01,2009-04-01": "strftime(date_time, '%Y%m') = '200903'",
        "-999,999,179,-179,2000-01-01,2020-01-01": "abs(lon) >= 179 AND year(date_time) BETWEEN 2000 AND 2019",
        "10,-10,0,1,2000-01-01,2020-01-01": "false",
    }
    result_df = lookup_box_and_period(
        spark,
        "no such store",
        target=str(tmp_path),
        lookups=";".join(lookup_predicates),
    )
    reference_sql = (
        "SELECT {}, id FROM trackpoints WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND {}"
    )
    expected = [
        row
        for lookup in enumerate(lookup_predicates.values(), 1)
        for row in fetch_rows(large_dir, reference_sql.format(*lookup))
    ]
    assert sorted(result_df.select("lookup_no", "point_id").collect()) == sorted(
        expected
    )
    costs = fetch_rows(tmp_path, "SELECT files_read, share_read FROM lookup_costs")
    assert max(share_read for _, share_read in costs) < 0.3 and len(
        result_df.inputFiles()
    ) <= sum(files_read for files_read, _ in costs)
    assert len(list((tmp_path / "arranged_points").iterdir())) == 1
