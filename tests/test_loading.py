"""Tests for loading a small dataset with hand-computed expected results. The malformed lines are synthetic."""

import os
from datetime import datetime

import pytest

from tests.building import (
    HEADER,
    at,
    label,
    format_track_line,
    write_tables,
    write_text,
    write_track,
)
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    query,
    read_reference_sql,
)
from tests.outages import losing_shuffles
from trailmill.operators import ingest
from trailmill.operators.integrity import IntegrityError
from trailmill.plans import labeling, loading, questions
from trailmill.sources.batches import AppendTable
from trailmill.sources.delivery import open_delivery
from trailmill.sources.warehouse import CatalogTables, Warehouse
from trailmill.streaming.ingest import stream_file_ingest

MAX_LENGTH_TRACK = [
    format_track_line(39.6, 116.1, -777, at(second, "2009-01-02"))
    for second in range(2500)
]
TRACKS = {
    ("112", "20080601080000"): [
        format_track_line(39.9, 116.397, 100, "2008-06-01 08:00:00"),
        format_track_line(39.91, 116.397, 150.9, "2008-06-01 08:04:59"),
        format_track_line(39.92, 116.397, -777, "2008-06-01 08:05:04"),
        format_track_line(39.93, 116.397, 400, "2008-06-01 08:05:09"),
        format_track_line(39.94, 116.397, 390, "2008-06-01 08:05:14"),
    ],
    ("112", "20081231235800"): [
        format_track_line(40, 116, 0, "2008-12-31 23:58:0"),
        format_track_line(40, 116.01, 10, "2009-1-1 0:3:0"),
    ],
    ("112", "20090301100000"): [
        format_track_line(40.1, 116.1, 10, "2009-3-1 10:0:0"),
        format_track_line(40.2, 116.1, 20, "2009-3-1 10:1:0"),
    ],
    ("010", "20070501090000"): [
        format_track_line(39.9162, 116.3971, -10.9, "2007-05-01 09:00:00"),
        format_track_line(39.95, 116.4, 20, "2007-05-01 12:00:00"),
    ],
    ("010", "20080502090000"): [
        format_track_line(39.8, 116.3, 50, "2008-5-2 9:0:0"),
        format_track_line(39.8, 116.3, 50, "2008-5-2 9:0:30"),
    ],
    ("010", "20080503090000"): [
        format_track_line(39.8, 116.3, 50, "2008-5-3 9:0:0"),
        format_track_line(39.81, 116.3, 40, "2008-5-3 9:1:0"),
    ],
    ("020", "20080701120000"): [
        format_track_line(39.7, 116.2, 30, "2008-07-01 12:10:00"),
        format_track_line(39.7, 116.2, 20, "2008-07-01 12:00:00"),
    ],
    ("020", "20080702120000"): [
        format_track_line("abc", 116.2, 30, "2008-07-02 12:00:00"),
        format_track_line(39.7, 116.2, 20, "2008-07-02 12:00:05"),
    ],
    ("020", "20080703120000"): [
        format_track_line(39.7, 116.2, 30, "2008-7-3 25:0:0"),
        format_track_line(39.7, 116.2, 20, "2008-7-3 12:0:5"),
    ],
    ("150", "20090101000000"): [
        "1,2,3",
        format_track_line(39.6, 116.1, 5, "2009-01-01 00:00:00"),
    ],
    ("150", "20090102000000"): MAX_LENGTH_TRACK,
    ("150", "20090103000000"): [*MAX_LENGTH_TRACK, ""],
    ("150", "20090104000000"): [],
}
LABELS = {
    "010": [
        label("2007-05-01 09:00:00", "2007-05-01 12:00:00", "taxi"),
        label("2007-05-01 09:00:00", "2007-05-01 12:00:00", "bus"),
        label("2008-05-02 09:00:00", "2008-05-02 09:00:30", "bus"),
        label("2008-05-03 09:00:00", "2008-05-03 09:01:01", "walk"),
        label("2008-05-33 09:00:00", "2008-05-03 09:01:00", "walk"),
    ],
    "020": [
        label(
            "2008-07-02 12:00:00",
            "2008-07-02 12:00:05",
            "ignored, as its user is not listed",
        )
    ],
    "112": [
        label("2008-06-01 08:00:00", "2008-06-01 08:05:14", "walk"),
        label("2008-12-31 23:58:00", "2009-01-01 00:03:00", "walk"),
        label("2009-03-01 10:00:00", "2009-03-01 10:01:00", "bus"),
    ],
}


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    root = tmp_path_factory.mktemp("delivery") / "with [odd] name"
    for (user, stem), lines in TRACKS.items():
        write_track(root, user, stem, lines, "\n" if user == "010" else "\r\n")
    for user, lines in LABELS.items():
        write_text(root, f"Data/{user}/labels.txt", ["header", *lines])
    write_text(root, "labeled_ids.txt", ["010", "112", "150", "999", "020 "])
    (root / "dataset/Data/181").mkdir()
    (root / "dataset/Data/Trajectory").mkdir()
    write_text(root, "Data/readme.txt", ["not a user"])
    return str(root)


@pytest.fixture(scope="module")
def store(spark, tree, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("store"))
    loading.load_dataset(spark, tree, target=target)
    return target


def fetch_sorted_rows(data_dir, table):
    return query(data_dir, f"FROM {table} ORDER BY ALL").fetchall()


def test_loads_all_user_directories_including_empty_ones(store):
    assert fetch_sorted_rows(store, "gps_users") == [
        ("010", True),
        ("020", False),
        ("112", True),
        ("150", True),
        ("181", False),
    ]


def test_point_ids_are_consecutive_in_line_order(store):
    points = query(
        store, "SELECT id, altitude FROM trackpoints ORDER BY activity_id, seq"
    ).fetchall()
    assert [point_id for point_id, _ in points] == list(range(1, 2519))
    assert [altitude for _, altitude in points[:2]] == [-10, 20]


def test_skipped_input_is_reported(store):
    assert fetch_sorted_rows(store, "rejects") == [
        ("010", "labels.txt", 6, "bad_timestamp"),
        ("020", "20080702120000.plt", None, "points_discarded"),
        ("020", "20080703120000.plt", 7, "bad_timestamp"),
        ("020", "20080703120000.plt", None, "points_discarded"),
        ("150", "20090101000000.plt", 7, "short_line"),
        ("150", "20090103000000.plt", None, "too_many_lines"),
        ("150", "20090104000000.plt", None, "no_valid_time"),
    ]


def test_keys_and_labels_are_audited(store):
    assert [
        violations for _, _, violations in fetch_sorted_rows(store, "key_checks")
    ] == [0] * 5
    assert fetch_sorted_rows(store, "label_audit") == [(5, 0, 6)]
    assert fetch_sorted_rows(store, "label_mismatches") == []
    assert fetch_sorted_rows(store, "label_coverage_gaps") == [("150", "no_label_file")]


def test_mobility_report_matches_expected_answers(spark, store):
    answers = {
        (row.question, row.item): row[2:]
        for row in questions.mobility_report(spark, store).collect()
    }
    expected_amounts = {
        1: {"users": 5, "activities": 11, "trackpoints": 2518},
        2: {None: 2.75},
        3: {"010": 3, "020": 3, "112": 3, "150": 2},
        4: {"010": None},
        5: {"bus": 2, "walk": 2, "taxi": 1},
        7: {None: 5.3},
        8: {"112": 21.34, "010": 9.14, "020": 0},
        9: {"010": 1, "112": 1},
        10: {"112": None},
    }
    assert answers == {
        **{
            (question, item): (None, amount)
            for question, items in expected_amounts.items()
            for item, amount in items.items()
        },
        (6, "most_activities"): ("2008", 7),
        (6, "most_hours"): ("2007", 3),
        (6, "same_year"): ("false", None),
        (11, "010"): ("bus", None),
        (11, "112"): ("walk", None),
    }


def test_queries_accept_custom_parameters(spark, store):
    assert_same_rows(
        questions.users_in_cell(spark, store, lat=39.916).collect(), [("010",)]
    )
    assert_same_rows(
        questions.users_in_cell(spark, store, lat=39.7, lon=116.2, digits=1).collect(),
        [("020",)],
    )
    assert_same_rows(
        questions.users_by_mode(spark, store, mode="BUS").collect(),
        [("010",), ("112",)],
    )
    assert_same_rows(
        questions.total_distance(spark, store, year=2009, mode="bus").collect(),
        [(11.12,)],
    )
    assert_same_rows(
        questions.top_altitude_gain(spark, store, n=1).collect(), [("112", 21.34)]
    )
    assert dict(
        questions.invalid_activity_counts(spark, store, gap_seconds=299).collect()
    ) == {"112": 2, "010": 1}


def test_reload_overwrites_previous_load(spark, tree, store):
    tables = ["gps_users", "activities", "trackpoints", "rejects"]
    rows_before = [fetch_sorted_rows(store, table) for table in tables]
    result = loading.load_dataset(spark, tree, target=store).collect()
    assert [fetch_sorted_rows(store, table) for table in tables] == rows_before
    assert ("181", False, None, None, None, None, 0) in result
    assert (
        "020",
        False,
        2020080701120000,
        None,
        at(600, "2008-07-01 12:00"),
        datetime(2008, 7, 1, 12),
        2,
    ) in result
    assert sum(row.point_count for row in result) == 2518


def test_unreadable_delivery_leaves_store_unchanged(spark, store, tmp_path):
    write_track(tmp_path, "1", "1", MAX_LENGTH_TRACK[:1])
    with pytest.raises(Exception, match="labeled_ids.txt"):
        loading.load_dataset(spark, str(tmp_path), target=store)
    assert len(fetch_sorted_rows(store, "activities")) == 11


def test_foreign_key_violation_keeps_readers_on_previous_version(spark, tree, tmp_path):
    target = str(tmp_path / "store")
    loading.load_dataset(spark, tree, target=target)
    missing_user_source = write_tables(
        tmp_path, track_lines=[("1", "1.plt", 7, MAX_LENGTH_TRACK[0])]
    )
    with pytest.raises(IntegrityError, match="fk_activities_user"):
        loading.load_dataset(spark, missing_user_source, target=target)
    assert questions.dataset_counts(spark, target).first() == (5, 11, 2518)
    assert (
        spark.table(
            f"{CatalogTables(Warehouse(spark, target)).database}.trackpoints"
        ).count()
        == 2518
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n", "\r"])
def test_splitting_large_files_preserves_line_numbers(
    spark, tmp_path, tight_limits, line_end
):
    lines = ["x" * 399, *("é" * (i % 23) for i in range(900)), "y" * 1500, "last"]
    write_text(tmp_path, "Data/1/labels.txt", lines, line_end)
    write_track(tmp_path, "1", "2", lines, line_end)
    delivery = open_delivery(spark, str(tmp_path))
    assert_same_rows(
        delivery.label_lines.collect(),
        [("1", line_no, line) for line_no, line in enumerate(lines, 1)],
    )
    assert_same_rows(delivery.track_lengths.collect(), [("1", "2.plt", len(lines))])


def test_hidden_empty_and_misnamed_files_are_loaded_or_rejected(spark, tmp_path):
    source_dir = str(tmp_path / "tree")
    edge_case_stems = ["._2", "_3", "", "2008-06-01 08:00:00"]
    for stem in ["1", *edge_case_stems]:
        write_track(source_dir, "a" if stem == "" else "7", stem, MAX_LENGTH_TRACK[:2])
    write_track(source_dir, "8", "", MAX_LENGTH_TRACK[:2])
    write_text(source_dir, "Data/7/Trajectory/4.plt", [])
    write_text(source_dir, "labeled_ids.txt", [])
    invalid_files = [
        ("a" if stem == "" else "7", f"{stem}.plt") for stem in edge_case_stems
    ]

    expected_files = [
        ("7", "1.plt", 71, 2, False),
        ("8", ".plt", 8, 2, False),
        ("7", "4.plt", 74, 0, False),
    ]
    expected_files += [(*file_key, None, 2, False) for file_key in invalid_files]
    assert_same_rows(
        loading.scan_trajectory_files(spark, source_dir).collect(), expected_files
    )
    expected_rejects = [
        ("7", "4.plt", None, "no_valid_time"),
        *((*file_key, None, "bad_activity_id") for file_key in invalid_files),
    ]
    assert_same_rows(
        loading.ingest_rejects(spark, source_dir).collect(), expected_rejects
    )
    for job in (loading.load_dataset, stream_file_ingest):
        target = tmp_path / job.__name__
        loaded_df = job(spark, source_dir, target=str(target)).dropna(
            subset="activity_id"
        )
        assert_same_rows(
            loaded_df.select("activity_id", "point_count").collect(), [(71, 2), (8, 2)]
        )
        assert_same_rows(fetch_sorted_rows(target, "rejects"), expected_rejects)


def test_rejects_unreadable_files_and_undecodable_file_names(spark, tmp_path):
    file_to_delete = write_track(tmp_path, "7", "1", MAX_LENGTH_TRACK[:2])
    write_track(tmp_path, "7", os.fsdecode(b"\xff"), MAX_LENGTH_TRACK[:2])
    delivery = open_delivery(spark, str(tmp_path))
    files_df = ingest.validate_file_names(delivery.track_files).checkpoint()
    file_to_delete.unlink()
    rejects_df = ingest.file_rejects(
        ingest.judge_files(ingest.parse_lines(delivery, named_files=files_df))
    )
    assert {row.file_name: row.reason for row in rejects_df.collect()} == {
        "1.plt": "unreadable",
        "\\xff.plt": "bad_activity_id",
    }


def test_headers_and_oversized_files_are_never_parsed(spark, tree):
    parsed_df = ingest.parse_lines(open_delivery(spark, tree)).filter(
        "line_no IS NOT NULL"
    )
    assert parsed_df.count() == sum(
        len(lines) for lines in TRACKS.values() if len(lines) <= 2500
    )


def test_restart_parses_only_pending_files(spark, sample_dir, tmp_path, monkeypatch):
    first_batch_df = loading.load_in_batches(
        spark, sample_dir, target=str(tmp_path), batches=2, stop_after=1
    )
    committed_ids = {row.activity_id for row in first_batch_df.collect()}
    parsed_ids = set()
    original_judge_files = ingest.judge_files

    def record_parsed_ids(lines_df):
        parsed_ids.update(
            row.activity_id
            for row in original_judge_files(
                lines_df.filter("line_no IS NOT NULL")
            ).collect()
        )
        return original_judge_files(lines_df)

    monkeypatch.setattr(ingest, "judge_files", record_parsed_ids)
    loading.load_in_batches(spark, sample_dir, target=str(tmp_path), batches=2)
    assert committed_ids and parsed_ids and committed_ids.isdisjoint(parsed_ids)


@pytest.mark.parametrize("limits", ["usual", "tight_limits"])
def test_scan_handles_special_characters_and_line_endings(
    spark, tmp_path, request, limits
):
    if limits != "usual":
        request.getfixturevalue(limits)
    lines = MAX_LENGTH_TRACK[:20]
    write_track(tmp_path, "é + 100%", "1 (copy) [2]", lines, "\r")
    write_text(
        tmp_path, "Data/_7/Trajectory/2.plt", ["\n".join(HEADER + lines)], line_end=""
    )
    write_text(tmp_path, "Data/007/Trajectory/3.plt", HEADER[:2])
    write_text(tmp_path, "Data/007/Trajectory/4.PLT", HEADER + lines)
    assert_same_rows(
        loading.scan_trajectory_files(spark, str(tmp_path), max_lines=19).collect(),
        [
            ("é + 100%", "1 (copy) [2].plt", None, 20, True),
            ("_7", "2.plt", None, 20, True),
            ("007", "3.plt", 73, 0, False),
        ],
    )


def test_scans_are_empty_when_delivery_has_no_files(spark, tmp_path):
    write_text(tmp_path, "labeled_ids.txt", ["1"])
    (tmp_path / "dataset/Data/1").mkdir(parents=True)
    assert loading.scan_trajectory_files(spark, str(tmp_path)).isEmpty()
    assert labeling.scan_label_files(spark, str(tmp_path)).isEmpty()
    (tmp_path / "dataset/Data/1/Trajectory").mkdir()
    assert loading.scan_trajectory_files(spark, str(tmp_path)).isEmpty()


def test_load_resumes_after_failure_between_point_and_activity_writes(
    spark, sample_dir, tmp_path, monkeypatch
):
    original_write = AppendTable.write

    def fail_on_second_batch(table, batch_id, df):
        if (table.table.name, batch_id) == ("activities", 1):
            raise ConnectionError("made-up crash")
        original_write(table, batch_id, df)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(AppendTable, "write", fail_on_second_batch)
        loading.load_in_batches(spark, sample_dir, target=str(tmp_path), batches=3)
    orphan_count_sql = "SELECT count(*) FROM trackpoints WHERE activity_id NOT IN (SELECT id FROM activities)"
    assert (
        fetch_sorted_rows(tmp_path, "activities")
        and query(tmp_path, orphan_count_sql).fetchone()[0] > 0
    )

    for _ in range(2):
        result_df = loading.load_in_batches(
            spark, sample_dir, target=str(tmp_path), batches=2
        )
        assert_matches_sql(result_df, sample_dir, read_reference_sql("load_in_batches"))
    assert_same_rows(
        fetch_sorted_rows(tmp_path, "trackpoints"),
        query(sample_dir, read_reference_sql("load_trackpoints")).fetchall(),
    )


def test_point_ids_are_stable_when_shuffle_output_is_lost(spark, sample_dir):
    with losing_shuffles(spark) as injected_failures:
        points = loading.load_trackpoints(spark, sample_dir).collect()
    assert injected_failures
    assert_same_rows(points, loading.load_trackpoints(spark, sample_dir).collect())
