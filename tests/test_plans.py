"""Tests for the physical plan properties that keep jobs efficient on large tables."""

import re

import pytest

from tests.building import TrackDataBuilder, at, label, format_track_line
from trailmill.jobs import JOBS
from trailmill.schemas import ACTIVITIES, LABEL_LINES
from trailmill.session import session_settings
from trailmill.settings import MAX_GROUP_ROWS
from trailmill.sources.store import Store
from trailmill.sources.warehouse import Warehouse

BUILT_IN_ONLY = [
    "mobility_report",
    "check_keys",
    "drop_malformed_files",
    "apply_labels",
    "label_points_by_interval",
    "best_overlap_labels",
    "overlapping_activities",
    "resample_trajectories",
    "smooth_altitude_gain",
    "place_visits",
    "user_encounters",
]
STEP_AGGREGATION_JOBS = [
    "top_altitude_gain",
    "invalid_activity_counts",
    "activity_summaries",
]
SINGLE_PASS_JOBS = [
    "consecutive_points",
    "split_at_gaps",
    "resample_trajectories",
    "smooth_altitude_gain",
]
SKEWED_JOIN_KEYS = {
    "match_labels": "user_id",
    "labeled_user_activities": "user_id",
    "load_dataset": "user_id",
    "radius_of_gyration": "user_id",
    "duplicate_trajectories": "point_count",
}


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    """Return a function that captures a job's physical plan with automatic broadcast joins disabled."""

    def explain(job_name, data_dir=sample_dir):
        conf = {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 2000,
        }
        with session_settings(spark, conf):
            JOBS[job_name](spark, data_dir).explain()
        return capsys.readouterr().out

    return explain


def find_file_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


@pytest.mark.parametrize("name", BUILT_IN_ONLY)
def test_plan_has_no_python_udfs_or_nested_loop_joins(plan_of, name):
    assert not re.search("Python|Pandas|CartesianProduct|NestedLoop", plan_of(name))


@pytest.mark.parametrize("name", SINGLE_PASS_JOBS)
def test_points_are_read_once_and_shuffled_once(plan_of, name):
    plan = plan_of(name)
    assert len(find_file_scans(plan, "trackpoints")) == 1
    assert plan.count("Exchange hashpartitioning(activity_id") == 1 + len(
        find_file_scans(plan, "activities")
    )


@pytest.mark.parametrize("name", STEP_AGGREGATION_JOBS)
def test_step_aggregations_are_lazy_and_shuffle_points_once(spark, plan_of, name):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", f"plan {name}")
    plan = plan_of(name)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert sc.statusTracker().getJobIdsForGroup(f"plan {name}") == []
    (scan,) = find_file_scans(plan, "trackpoints")
    pre_agg_plan = plan[: plan.index(scan)].rpartition("Aggregate")[2]
    assert pre_agg_plan.count("Exchange") == 1 and re.search(
        r"activity_id#\w+, block#", pre_agg_plan
    )


@pytest.mark.parametrize(
    "name", [*SINGLE_PASS_JOBS, "stay_points", "simplify_trajectories"]
)
def test_oversized_activity_adds_no_shuffles_for_other_activities(
    spark, plan_of, tmp_path, name
):
    builder = TrackDataBuilder()
    for activity_id, point_count in enumerate([5, 5, 300]):
        builder.add(
            activity_id, "a", [(1.0, 2.0, at(second)) for second in range(point_count)]
        )
    with session_settings(spark, {MAX_GROUP_ROWS.key: 100}):
        plan = plan_of(name, builder.write(tmp_path))
    (scan,) = find_file_scans(plan, "trackpoints")
    unsplit_branch = plan[plan.index("Union") : plan.index(scan)]
    assert unsplit_branch.count("Exchange hashpartitioning") == 1


def test_unused_columns_are_pruned_from_scan(plan_of):
    plan = plan_of("top_altitude_gain")
    assert find_file_scans(plan, "trackpoints")[0].endswith(
        "struct<id:bigint,activity_id:bigint,altitude:int>"
    )
    assert "TakeOrderedAndProject" in plan


def test_activity_filter_is_applied_before_points_are_shuffled(plan_of):
    plan = plan_of("total_distance")
    assert (
        "GreaterThanOrEqual(start_date_time" in find_file_scans(plan, "activities")[0]
    )
    assert "GreaterThanOrEqual(activity_id" in find_file_scans(plan, "trackpoints")[0]
    assert plan.index("Exchange hashpartitioning(activity_id") < plan.index(
        "BroadcastHashJoin"
    )


def test_cell_filter_is_pushed_down_to_scan(plan_of):
    (scan,) = find_file_scans(plan_of("users_in_cell"), "trackpoints")
    assert "GreaterThanOrEqual(lat" in scan and "LessThanOrEqual(lon" in scan


def test_per_user_ranking_applies_group_limit_before_shuffle(plan_of):
    assert re.search(r"WindowGroupLimit .*Partial", plan_of("top_user_destinations"))


@pytest.mark.parametrize("name, key", SKEWED_JOIN_KEYS.items())
def test_aqe_splits_skewed_join_partitions(spark, tmp_path, capsys, name, key):
    builder = TrackDataBuilder()
    for activity_id in range(3000):
        builder.add(activity_id, "112", [(1.0, 2.0, at(0))])
    label_lines = [("112", i, label(at(i), at(2 * i), "walk")) for i in range(2, 3000)]
    track_lines = [
        ("112", f"{i}.plt", 7, format_track_line(1, 2, 3, at(i))) for i in range(3000)
    ]
    user_tables = {
        "gps_users": [("112", True)],
        "user_dirs": [("112",)],
        "labeled_ids": [("112",)],
    }
    data_dir = builder.write(
        tmp_path, label_lines=label_lines, track_lines=track_lines, **user_tables
    )
    for table in (ACTIVITIES, LABEL_LINES):
        Warehouse(spark, data_dir).replace(
            table.name, Store(spark, data_dir).read(table).repartition(4)
        )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": 500,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 500,
    }
    with session_settings(spark, skew_join_conf):
        result_df = JOBS[name](spark, data_dir)
        result_df.collect()
        result_df.explain()
    assert f"SortMergeJoin(skew=true) [{key}" in capsys.readouterr().out


def test_trajectory_file_scan_does_not_read_line_column(plan_of):
    (scan,) = find_file_scans(plan_of("scan_trajectory_files"), "track_lines")
    assert "line:string" not in scan
