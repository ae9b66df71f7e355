"""Tests for paginated listing of large directories and for manifest-based loads that skip directory listing."""

import os
import tracemalloc

import pytest
from pyarrow import fs
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.building import at, label, format_track_line, write_text, write_track
from tests.comparing import assert_same_rows, query
from trailmill.operators.ingest import validate_file_names
from trailmill.plans import loading
from trailmill.session import session_settings
from trailmill.settings import MAX_PAGE_NAMES
from trailmill.sources import listing
from trailmill.sources.batches import AppendTable, UpsertTable
from trailmill.sources.delivery import FolderDelivery
from trailmill.sources.text_files import SharedFolder
from trailmill.streaming.ingest import ARRIVED_FILES, stream_file_ingest
from trailmill.streaming.runner import StreamRun

MANY_FILES, MANY_USERS = 30_000, 3_000
LINES = [format_track_line(1, 2, 3, at(second)) for second in range(5)]
EDGE_CASE_FILE_NAMES = [
    "_1.plt",
    ".2.plt",
    "a:b.plt",
    "[3]*.plt",
    "line\nbreak.plt",
    '"quoted".plt',
    "é %41\\.plt",
    " 4.plt",
]


@pytest.fixture(scope="module")
def crowded(tmp_path_factory):
    """Create a dataset with many empty user directories and one user with a large number of files."""
    root = tmp_path_factory.mktemp("crowded")
    source_file = write_track(root, "112", 0, LINES)
    for stem in range(1, MANY_FILES):
        os.link(source_file, source_file.with_stem(str(stem)))
    for user in range(1_000, 1_000 + MANY_USERS):
        (root / listing.USERS_FOLDER / str(user)).mkdir()
    return root


@pytest.fixture
def small(tmp_path):
    root = tmp_path / "delivery [1]"
    write_text(root, "labeled_ids.txt", ["010"])
    write_text(root, "Data/010/labels.txt", ["header", label(at(0), at(4), "bus")])
    for name in ["5.plt", "5.PLT", "deeper.plt/6.plt", *EDGE_CASE_FILE_NAMES]:
        write_text(root, f"Data/010/Trajectory/{name}", ["header"] * 6 + LINES)
    write_text(root, "Data/notes.txt", ["no user"])
    (root / listing.USERS_FOLDER / "011").mkdir()
    return root


def write_manifest(root, part, paths):
    write_text(root, f"manifest/{part}.txt", [f"dataset/Data/{path}" for path in paths])
    write_text(root, "manifest/_SUCCESS", [])


def forbid_walking(monkeypatch):
    monkeypatch.setattr(
        listing.FileSystemListing,
        "_in_pages",
        lambda *_: pytest.fail("The tree was walked"),
    )


@pytest.mark.parametrize(
    "folder, count", [("", MANY_USERS + 1), ("/112/Trajectory", MANY_FILES)]
)
def test_listing_uses_constant_memory(spark, crowded, folder, count):
    filesystem = SharedFolder.of(spark, str(crowded)).connect()
    tracemalloc.start()
    try:
        assert (
            sum(
                1
                for _ in listing.list_entries(filesystem, listing.USERS_FOLDER + folder)
            )
            == count
        )
        assert tracemalloc.get_traced_memory()[1] < 50_000
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize("page", [97, 10 * MANY_FILES])
def test_scan_results_are_independent_of_page_size(spark, crowded, page):
    with session_settings(spark, {MAX_PAGE_NAMES.key: page}):
        files = loading.scan_trajectory_files(spark, str(crowded)).collect()
        users = loading.scan_user_dirs(spark, str(crowded)).collect()
    assert sorted(files) == sorted(
        ("112", f"{stem}.plt", int(f"112{stem}"), 5, False)
        for stem in range(MANY_FILES)
    )
    assert sorted(user.id for user in users) == sorted(
        os.listdir(crowded / listing.USERS_FOLDER)
    )


def test_single_user_files_are_balanced_across_partitions(spark, crowded):
    delivery = FolderDelivery(spark, str(crowded))
    lines_df = delivery.track_data(validate_file_names(delivery.track_files), 10)
    partition_sizes = [
        count for _, count in lines_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 5 * MANY_FILES
        and len(partition_sizes) >= 4
        and max(partition_sizes) < 1.1 * min(partition_sizes)
    )


def test_unmounted_filesystem_lists_same_entries_as_mounted(spark, small):
    mounted_fs = SharedFolder.of(spark, str(small)).connect()
    subtree_fs = fs.SubTreeFileSystem("dataset", mounted_fs)
    for folder in (
        "Data",
        "Data/010/Trajectory",
        "Data/011/Trajectory",
        "Data/notes.txt",
    ):
        assert sorted(listing.list_entries(subtree_fs, folder)) == sorted(
            listing.list_entries(mounted_fs, f"dataset/{folder}")
        )


def test_manifest_produces_same_results_without_directory_listing(
    spark, small, monkeypatch
):
    jobs = loading.scan_user_dirs, loading.scan_trajectory_files, loading.load_dataset
    expected = [job(spark, str(small)).collect() for job in jobs]
    assert [len(rows) for rows in expected] == [2, 1 + len(EDGE_CASE_FILE_NAMES), 2]
    assert loading.write_manifest(spark, str(small)).count() == 3 + len(
        EDGE_CASE_FILE_NAMES
    )
    assert loading.write_manifest(spark, str(small)).isEmpty()
    forbid_walking(monkeypatch)
    for job, rows in zip(jobs, expected):
        assert_same_rows(job(spark, str(small)).collect(), rows)


def test_large_manifest_is_split_across_partitions(spark, tmp_path):
    write_manifest(
        tmp_path, "all", [f"112/Trajectory/{stem}.plt" for stem in range(MANY_FILES)]
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": 100_000}):
        manifest = listing.ManifestListing(spark, str(tmp_path))
        assert (
            manifest._lines.rdd.getNumPartitions() > 10
            and manifest.track_files.count() == MANY_FILES
        )


def test_manifest_audit_reports_missing_and_unlisted_paths(spark, tmp_path):
    for stem in "12":
        write_track(tmp_path, "7", stem, LINES)
    write_text(tmp_path, "labeled_ids.txt", [])
    write_text(tmp_path, "manifest/unfinished.txt", ["", "elsewhere/1.plt", '"broken'])
    assert isinstance(
        listing.open_listing(spark, str(tmp_path)), listing.FileSystemListing
    )
    write_manifest(
        tmp_path,
        "a",
        ["7/Trajectory/1.plt"] * 2
        + ["7/Trajectory/3.plt", "8/", "../Trajectory/1.plt", "x.txt"],
    )
    audit = loading.audit_manifest(spark, str(tmp_path)).collect()
    assert {path.removeprefix("dataset/Data/"): status for path, status in audit} == {
        "7/": "listed",
        "7/Trajectory/1.plt": "listed",
        "7/Trajectory/2.plt": "unlisted",
        "7/Trajectory/3.plt": "missing",
        "8/": "missing",
    }
    assert_same_rows(
        loading.ingest_rejects(spark, str(tmp_path)).collect(),
        [("7", "3.plt", None, "unreadable")],
    )


def test_stream_switches_to_manifest_and_recovers_failed_batch(
    spark, tmp_path, monkeypatch
):
    source_dir = tmp_path / "delivery"
    target = str(tmp_path / "target")
    original_write = AppendTable.write
    arrived_files = UpsertTable(spark, target, ARRIVED_FILES, buckets=1)
    monkeypatch.setattr(StreamRun, "upsert_table", lambda *_: arrived_files)

    def run_ingest():
        return sorted(
            row.activity_id
            for row in stream_file_ingest(
                spark, str(source_dir), target=target
            ).collect()
        )

    def fail_on_activities_write(table, batch_id, df):
        if table.table.name == "activities":
            raise ConnectionError("made-up crash")
        original_write(table, batch_id, df)

    write_track(source_dir, "7", 1, LINES)
    assert run_ingest() == run_ingest() == [71]
    forbid_walking(monkeypatch)
    for stem in "23":
        write_track(source_dir, "7", stem, LINES)
    write_manifest(
        source_dir,
        "a",
        ["7/Trajectory/1.plt", "7/Trajectory/2.plt", "7/Trajectory/2.plt"],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(AppendTable, "write", fail_on_activities_write)
        run_ingest()
    write_manifest(source_dir, "b", ["7/Trajectory/2.plt", "7/Trajectory/3.plt"])
    assert run_ingest() == [71, 72, 73]
    assert query(target, "SELECT list(id ORDER BY id) FROM trackpoints").fetchone() == (
        list(range(1, 16)),
    )
    assert sorted(arrived_files.changes.batches()) == [0, 1, 2]
    assert all(
        "arrived_files_snapshots.parquet/batch=2/" in path
        for path in arrived_files.read().inputFiles()
    )
