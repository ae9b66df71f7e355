"""Tests that exports are complete and that masked releases expose only the intended data."""

import hashlib
import hmac
import json

import pytest

from tests.building import TrackDataBuilder, at
from tests.comparing import assert_matches_sql, query, fetch_rows
from trailmill.plans import sharing, sharing_sql

# Dummy secret used only in tests.
SECRET = "only a test"


def test_geojson_export_splits_features_at_antimeridian(spark, tmp_path):
    builder = TrackDataBuilder()
    dst_gap_time = at(0, "2008-03-09 02:30:00")
    builder.add(
        2**60 + 1,
        ' "é\\\n',
        [(1e-7, 179.5, dst_gap_time), (99.0, 0.0, at(1)), (0.1, 180.0, None)],
        None,
    )
    builder.points.append((9, 2**60 + 1, -0.3, -179.0, 0, None, at(5)))
    data_dir = builder.write(tmp_path / "data")
    for _ in range(2):
        result_df = sharing.export_geojson(spark, data_dir, target=str(tmp_path))
    assert_matches_sql(result_df, data_dir, sharing_sql.EXPORT_GEOJSON)

    lines = [
        line
        for path in tmp_path.glob("geojson/v2-*/part-*")
        for line in path.read_text("utf-8").splitlines()
    ]
    common_properties = {
        "activity_id": str(2**60 + 1),
        "user_id": ' "é\\\n',
        "transportation_mode": None,
    }
    assert [json.loads(line) for line in sorted(lines)] == [
        {
            "type": "Feature",
            "geometry": {
                "type": "LineString",
                "coordinates": [[179.5, 1e-7], [180.0, 0.1]],
            },
            "properties": {
                **common_properties,
                "part_no": 1,
                "times": ["2008-03-09T02:30:00", None],
            },
        },
        {
            "type": "Feature",
            "geometry": {"type": "Point", "coordinates": [-179.0, -0.3]},
            "properties": {
                **common_properties,
                "part_no": 2,
                "times": ["2008-06-01T08:00:05"],
            },
        },
    ]


@pytest.mark.parametrize("data", ["large", "awkward", "empty"])
def test_release_applies_masking_rules_and_uses_hmac_tokens(
    spark, request, tmp_path, data
):
    def compute_token(activity_id):
        key = hashlib.sha256(SECRET.encode()).digest()
        return (
            None
            if activity_id is None
            else hmac.new(key, str(activity_id).encode(), "sha256").hexdigest()
        )

    data_dir = request.getfixturevalue(f"{data}_dir")
    actual = sharing.release_masked_tracks(
        spark, data_dir, target=str(tmp_path), secret=SECRET
    ).collect()
    expected = [
        (*row[:2], compute_token(row[2]), *row[3:])
        for row in fetch_rows(data_dir, sharing_sql.UNMASKED_RELEASE)
    ]
    assert sorted(actual) == sorted(expected)
    release = query(tmp_path, "FROM released_tracks")
    assert [column[0] for column in release.description] == [
        "trip_token",
        "seq",
        "cell_lat",
        "cell_lon",
        "hour_start",
    ]
    assert sorted(release.fetchall()) == sorted(
        row[2:] for row in expected if row[1] == "released"
    )
    assert data != "large" or len({row.verdict for row in actual}) == 4


def test_releases_without_secret_have_disjoint_tokens(spark, awkward_dir):
    first, second = (
        sharing.release_masked_tracks(spark, awkward_dir, k=1).dropna().collect()
        for _ in range(2)
    )
    assert first and {row.trip_token for row in first}.isdisjoint(
        row.trip_token for row in second
    )
