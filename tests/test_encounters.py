"""Check that proximity joins count every nearby pair exactly once and shuffle little data."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from tests.building import TrackDataBuilder, at, offset, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, read_reference_sql
from trailmill.functions.clock import epoch_seconds
from trailmill.jobs import JOBS
from trailmill.operators import encounters
from trailmill.scaling import crowds
from trailmill.session import session_settings
from trailmill.settings import MAX_BROADCAST_ROWS, MAX_ROWS_PER_KEY
from trailmill.sources.store import Store


def make_feed_row(point_id, user, east_m, seconds):
    return point_id, user, None, *offset(0, east_m), 0, at(seconds), at(0)


@pytest.fixture
def fixed_plans(spark):
    """Disable adaptive query execution and automatic broadcast joins."""
    with session_settings(
        spark,
        {
            "spark.sql.adaptive.enabled": False,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        yield


def run_and_get_shuffles(df):
    """Execute the DataFrame and return the shuffle exchanges in its physical plan."""
    df.collect()
    shuffles = []
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        shuffles += [node] * (node.nodeName() == "Exchange")
        nodes += [
            node.children().apply(index) for index in range(node.children().size())
        ]
    return shuffles


def count_shuffle_records(shuffles):
    return sum(
        shuffle.metrics().apply("shuffleRecordsWritten").value() for shuffle in shuffles
    )


@pytest.mark.parametrize("shards", [1, 2, 3])
def test_live_contacts_join_each_shard_pair_once(spark, tmp_path, fixed_plans, shards):
    points = [
        (point_id, f"u{point_id % 7}", None, 40.0, 116.0, 0, at(100 + point_id), at(0))
        for point_id in range(30)
    ]
    feed_df = Store(spark, write_tables(tmp_path, point_feed=points)).feed
    contacts_df = encounters.live_contacts(feed_df, 50.0, 60, shards)
    replicated_count = (
        encounters._ProximityGrid(50.0, 60)
        .slotted(feed_df.withColumn("second", epoch_seconds("date_time")))
        .count()
    )
    assert (
        count_shuffle_records(run_and_get_shuffles(contacts_df))
        == (shards + 1) * replicated_count
    )
    pairs = [(p, q) for p, q in itertools.permutations(points, 2) if p[1] < q[1]]
    assert_same_rows(
        contacts_df.collect(), [(p[1], q[1], max(p[6], q[6])) for p, q in pairs]
    )


def test_live_contacts_do_not_shuffle_recomputable_columns(
    spark, tmp_path, fixed_plans
):
    feed_df = Store(
        spark,
        write_tables(
            tmp_path,
            point_feed=[make_feed_row(1, "a", 0, 0), make_feed_row(2, "b", 9, 5)],
        ),
    ).feed
    shuffles = run_and_get_shuffles(encounters.live_contacts(feed_df, 50.0, 60, 2))
    assert [set(shuffle.schema().fieldNames()) for shuffle in shuffles] == 2 * [
        {"cube", "time_slot", "p_shard", "q_shard", "user_id", "second", "lat", "lon"}
    ]


@pytest.mark.parametrize("meters, expected", [(0.0, 1), (0.5, 3), (5e6, 10)])
def test_extreme_search_radii_at_coordinate_bounds(spark, tmp_path, meters, expected):
    positions = [(0, 0.0), (1, 0.0), (2, 0.4), (3, 30.0), (4, -900.0)]
    builder = TrackDataBuilder()
    for index, east_m in positions:
        builder.add(index, f"u{index}", [(*offset(0, east_m), at(0))])
    builder.add(9, "north", [(90.0, 0.0, at(0))])
    data_dir = builder.write(
        tmp_path,
        point_feed=[
            make_feed_row(index, f"u{index}", east_m, 0) for index, east_m in positions
        ],
    )
    assert (
        JOBS["user_encounters"](spark, data_dir, meters=meters)
        .agg(F.sum("close_pairs"))
        .first()[0]
        == expected
    )
    assert (
        encounters.live_contacts(Store(spark, data_dir).feed, meters, 60, 2).count()
        == expected
    )


def test_duplicate_and_incomplete_uploads_add_no_contacts(spark, tmp_path):
    valid_rows = [
        make_feed_row(1, "b", -20, 0),
        make_feed_row(2, "a", 20, 60),
        make_feed_row(3, "", 0, 30),
        make_feed_row(4, "a", 20, 61),
    ]
    lat, lon = offset(0, 0)
    invalid_rows = [
        (5, None, None, lat, lon, 0, at(30), at(0)),
        (6, "c", None, None, lon, 0, at(30), at(0)),
        (7, "c", None, lat, lon, 0, None, at(0)),
        (8, "c", None, lat, lon - 0.0001, 0, at(30), at(0)),
    ]
    data_dir = write_tables(
        tmp_path, point_feed=[*valid_rows, *invalid_rows, *valid_rows]
    )
    meetings_df = JOBS["stream_meetings"](spark, data_dir)
    expected = [
        ("", "a", at(60), at(61), 2),
        ("", "b", at(30), at(30), 1),
        ("a", "b", at(60), at(60), 1),
    ]
    assert_same_rows(meetings_df.collect(), expected)
    assert_matches_sql(meetings_df, data_dir, read_reference_sql("stream_meetings"))


def test_unskewed_slots_reuse_one_column_pruned_shuffle(spark, tmp_path):
    builder = TrackDataBuilder()
    for activity_id, user in enumerate("abc"):
        builder.add(
            activity_id,
            user,
            [
                (*offset(10 * activity_id, 40 * step), at(30 * step))
                for step in range(20)
            ],
        )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        encounters_df = JOBS["user_encounters"](spark, builder.write(tmp_path))
        assert len(encounters_df.collect()) == 3
    plan = re.sub(
        r"#\w+",
        "",
        encounters_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0],
    )
    assert "ReusedExchange [cube, time_slot, second, lat, lon, holder]" in plan


@pytest.mark.parametrize(
    "crowd_rows, lone_points", [(1, 0), (4, 0), (4, 200), (256, 0), (256, 200)]
)
def test_duplicate_and_incomplete_rows_count_equally_in_skewed_and_unskewed_slots(
    spark, tmp_path, crowd_rows, lone_points
):
    point = (*offset(0, 0), at(100))
    distant_point = (*offset(0, 5000), at(9000))
    builder = TrackDataBuilder()
    builder.add(
        1,
        "a",
        [
            point,
            point,
            point,
            distant_point,
            (None, point[1], at(100)),
            (*point[:2], None),
            (91.0, 0.0, at(100)),
        ],
    )
    builder.add(2, "b", [point, point, distant_point, (91.0, 0.0, at(100))])
    builder.add(3, None, [point, distant_point])
    builder.add(4, "a", [point])
    builder.add(5, "c", [(10.0, 20.0, at(second)) for second in range(1 + lone_points)])
    builder.activities.append(builder.activities[1])
    builder.points += [
        builder.points[0],
        (98, None, *point[:2], 0, None, at(100)),
        (99, 77, *point[:2], 0, None, at(100)),
    ]
    with session_settings(spark, {MAX_ROWS_PER_KEY.key: crowd_rows}):
        actual = JOBS["user_encounters"](spark, builder.write(tmp_path)).collect()
    assert_same_rows(actual, [("a", "b", 5 * 4 + 1 * 2, at(100), at(9000), 0.0)])


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_isolated_recordings_are_pruned_before_slot_search(
    spark, tmp_path, monkeypatch, broadcast_rows
):
    rng = random.Random(1)
    builder = TrackDataBuilder()
    searched_ids = []
    original_in_shared_slots = crowds.in_shared_slots
    for activity_id, user in enumerate("abca"):
        # Straddle the zone boundaries at the equator, the antimeridian and the Unix epoch.
        positions = [
            offset(rng.uniform(-90, 90), rng.uniform(-90, 90)) for _ in range(60)
        ]
        builder.add(
            activity_id,
            user,
            [
                (*position, at(rng.randint(-120, 120), "1970-01-01"))
                for position in positions
            ],
        )
    builder.add(
        9, "lone", [(*offset(9000 + step, 0), at(step)) for step in range(2000)]
    )
    data_dir = builder.write(tmp_path)

    def spy_in_shared_slots(df, slot, member):
        searched_ids.extend(
            row.activity_id for row in df.select("activity_id").distinct().collect()
        )
        return original_in_shared_slots(df, slot, member)

    monkeypatch.setattr(crowds, "in_shared_slots", spy_in_shared_slots)
    with session_settings(spark, {MAX_BROADCAST_ROWS.key: broadcast_rows}):
        assert_matches_sql(
            JOBS["user_encounters"](spark, data_dir),
            data_dir,
            read_reference_sql("user_encounters"),
        )
    assert sorted(searched_ids) == [0, 1, 2, 3]
