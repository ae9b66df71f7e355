"""Tests for warehouse writes, batch tables, key constraints and jobs that modify a store."""

import random
import re
import shutil

import pytest
from pyspark.errors import AnalysisException

from tests.building import write_table, write_tables
from tests.comparing import assert_same_rows, fetch_rows, read_reference_sql
from trailmill.operators.integrity import IntegrityError, violation_counts
from trailmill.plans import labeling, maintenance, quality, questions
from trailmill.schemas import Table, literal_table
from trailmill.session import session_settings
from trailmill.sources.batches import AppendTable, UpsertTable
from trailmill.sources.folders import SUCCESS_MARKER_SETTING
from trailmill.sources.store import Store
from trailmill.sources.warehouse import CatalogTables, Warehouse

NAMES = Table("names", "id bigint, name string", key=("id",))


def names(spark, *rows):
    return literal_table(spark, rows, NAMES.ddl)


def test_replace_keeps_existing_files_and_can_read_from_same_table(spark, tmp_path):
    write_table(tmp_path / "names.parquet", NAMES, [(1, "a")])
    store = Store(spark, str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path))
    for expected_id in (2, 4):
        files_before = set(tmp_path.rglob("*"))
        warehouse.replace("names", store.read(NAMES).selectExpr("id * 2 AS id", "name"))
        assert_same_rows(store.read(NAMES).collect(), [(expected_id, "a")])
        assert files_before < set(tmp_path.rglob("*"))


def test_failed_replace_keeps_previous_version(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    df = warehouse.replace("names", names(spark, (1, "a")))
    with pytest.raises(Exception, match="made-up failure"):
        warehouse.replace(
            "names",
            df.selectExpr("id", "string(raise_error('made-up failure')) AS name"),
        )
    assert_same_rows(Store(spark, str(tmp_path)).read(NAMES).collect(), [(1, "a")])


def test_catalog_tables_support_create_insert_reset_and_drop(spark, tmp_path):
    data_dir = str(tmp_path / "it's here")
    tables = CatalogTables(Warehouse(spark, data_dir))
    tables.create(NAMES)
    tables.insert(NAMES, names(spark, (1, "a")).select("name", "id"))
    tables.create(NAMES)
    assert_same_rows(
        spark.sql(f"SELECT * FROM {tables.database}.names").collect(), [(1, "a")]
    )
    assert_same_rows(Store(spark, data_dir).read(NAMES).collect(), [(1, "a")])
    tables.reset(NAMES)
    assert tables.read(NAMES).isEmpty()
    tables.drop(NAMES)
    tables.drop(NAMES)
    assert tables.names() == []
    with pytest.raises(AnalysisException):
        tables.drop(NAMES, if_exists=False)


def test_writes_are_visible_when_session_disables_success_markers(spark, tmp_path):
    replace_dir, catalog_dir, append_dir = paths = [
        str(tmp_path / name) for name in "abc"
    ]
    df = names(spark, (1, "a"))
    with session_settings(spark, {SUCCESS_MARKER_SETTING: False}):
        Warehouse(spark, replace_dir).replace("names", df)
        AppendTable(spark, append_dir, NAMES).write(0, df)
        tables = CatalogTables(Warehouse(spark, catalog_dir))
        tables.create(NAMES)
        tables.insert(NAMES, df)
    assert [Store(spark, path).read(NAMES).count() for path in paths] == [1, 1, 1]


def test_uncommitted_batch_is_invisible_and_retries_are_idempotent(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), NAMES)
    table.write(0, names(spark, (1, "a")))
    write_table(
        tmp_path / "names.parquet/batch=1/attempt=0/part-0.parquet",
        NAMES,
        [(9, "half written")],
    )
    assert_same_rows(table.read().collect(), [(1, "a")])
    for _ in range(2):
        table.write(1, names(spark, (2, "b")))
    for df in (table.read(), Store(spark, str(tmp_path)).read(NAMES)):
        assert_same_rows(df.collect(), [(1, "a"), (2, "b")])


def test_upserts_and_deletes_persist_across_snapshots(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), NAMES, buckets=2)
    table.seed(names(spark, (1, "a"), (2, "b"), (3, "c")))
    history = [
        ([(1, "A"), (4, "d")], [1, 2], {1: "A", 3: "c", 4: "d"}),
        ([(2, "back")], [4], {1: "A", 2: "back", 3: "c"}),
        ([(3, None)], [], {1: "A", 2: "back", 3: None}),
        ([], [1], {2: "back", 3: None}),
    ]
    for batch_id, (rows, replaced_keys, expected) in enumerate(history):
        table.write(
            batch_id,
            names(spark, *rows),
            replacing=names(spark, *((key, None) for key in replaced_keys)),
        )
        assert_same_rows(table.read().collect(), expected.items())
    assert_same_rows(table.read(before=2).collect(), history[1][2].items())
    assert_same_rows(table.read(among=spark.range(3)).collect(), [(2, "back")])
    assert all(
        "batch=2" in path or "batch=3" in path for path in table.read().inputFiles()
    )


def test_key_lookup_reads_only_its_bucket_and_recent_changes(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), NAMES, buckets=4)
    rng = random.Random(1)
    expected = dict.fromkeys(range(80), "seed")
    table.seed(names(spark, *expected.items()))
    for batch_id in range(10):
        updates = dict.fromkeys(rng.sample(range(100), 9), f"batch {batch_id}")
        table.write(batch_id, names(spark, *updates.items()))
        expected |= updates
    assert_same_rows(table.read().collect(), expected.items())

    lookup_df = table.read(before=10, among=spark.range(5, 6))
    assert_same_rows(lookup_df.collect(), [(5, expected[5])])
    scanned = {
        re.search(r"/names_(\w+)\.parquet/batch=(-?\d+)", path).groups()
        for path in lookup_df.inputFiles()
    }
    (snapshot_id,) = (
        int(batch_id) for suffix, batch_id in scanned if suffix == "snapshots"
    )
    assert table.snapshots.read(snapshot_id).count() < len(expected) / 2
    assert all(int(batch_id) >= snapshot_id >= 6 for _, batch_id in scanned)


def test_draft_commits_all_tables_atomically(spark, tmp_path):
    data_dir = str(tmp_path)
    tables = (NAMES, Table("others", NAMES.ddl))

    def read_names(store):
        return [store.read(table).first().name for table in tables]

    Warehouse(spark, data_dir).replace_all(
        {table.name: names(spark, (1, "old")) for table in tables}
    )
    with pytest.raises(ConnectionError), Warehouse(spark, data_dir).draft() as draft:
        draft.replace("names", names(spark, (1, "lost")))
        raise ConnectionError("made-up crash")
    with Warehouse(spark, data_dir).draft() as draft:
        draft.replace_all({table.name: names(spark, (1, "new")) for table in tables})
        pre_commit_store = Store(spark, data_dir)
        assert read_names(pre_commit_store) == ["old", "old"]
    assert (read_names(pre_commit_store), read_names(Store(spark, data_dir))) == (
        ["old", "old"],
        ["new", "new"],
    )


@pytest.mark.parametrize(
    "job", ["purge_departed_users", "merge_delivery", "publish_checked_store"]
)
def test_crash_between_writes_keeps_previous_store_version(
    spark, awkward_dir, tmp_path, monkeypatch, job
):
    store_dir = str(shutil.copytree(awkward_dir, tmp_path / "store"))
    original_replace = Warehouse.replace

    def crash_at_activities(warehouse, name, df):
        if name == "activities":
            raise ConnectionError("made-up crash")
        return original_replace(warehouse, name, df)

    monkeypatch.setattr(Warehouse, "replace", crash_at_activities)
    with pytest.raises(ConnectionError):
        getattr(maintenance, job)(spark, store_dir, target=store_dir)
    assert list((tmp_path / "store/trackpoints").iterdir())
    assert (
        questions.dataset_counts(spark, store_dir).first()
        == questions.dataset_counts(spark, awkward_dir).first()
    )


def test_publish_quarantines_orphans_without_losing_rows(spark, awkward_dir, tmp_path):
    maintenance.publish_checked_store(spark, awkward_dir, target=str(tmp_path))
    assert not any(
        violation_counts(maintenance.check_keys(spark, str(tmp_path))).values()
    )
    for table in ("activities", "trackpoints"):
        union_sql = f"FROM {table} UNION ALL SELECT * EXCLUDE (verdict) FROM quarantined_{table}"
        assert_same_rows(
            fetch_rows(tmp_path, union_sql), fetch_rows(awkward_dir, f"FROM {table}")
        )


def test_publish_rejects_duplicate_primary_keys(spark, tmp_path):
    source = write_tables(tmp_path / "a", gps_users=[("1",), ("1",)])
    target = write_tables(tmp_path / "b")
    with pytest.raises(IntegrityError, match="pk_users"):
        maintenance.publish_checked_store(spark, source, target=target)
    assert Store(spark, target).users.isEmpty()


def test_merging_users_then_delivery_creates_no_new_orphans(
    spark, sample_dir, tmp_path
):
    target = str(tmp_path)
    first_run = maintenance.merge_users(spark, sample_dir, target=target).collect()
    maintenance.merge_delivery(spark, sample_dir, target=target)
    before, after = (
        violation_counts(maintenance.check_keys(spark, data_dir))
        for data_dir in (sample_dir, target)
    )
    assert all(after[name] <= before[name] for name in before) and "inserted" in {
        row.action for row in first_run
    }
    second_run = maintenance.merge_users(
        spark, target, delivery_dir=sample_dir, target=target
    ).collect()
    assert_same_rows(second_run, [(*row[:2], "kept") for row in first_run])


def test_key_checks_count_null_keys_duplicate_keys_and_orphans(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        gps_users=[("010",), ("010",), (None,), ("1",)],
        activities=[(1, "010"), (2, "10"), (2, None), (2, "10")],
        trackpoints=[
            (1, 1),
            (2, 2),
            (3, 9),
            (4, None),
            (-64, 1),
            (-64, 1),
            (0, 1),
            (None, 1),
        ],
    )
    assert_same_rows(
        maintenance.check_keys(spark, data_dir).collect(),
        [
            ("pk_users", 4, 3),
            ("pk_activities", 4, 3),
            ("pk_trackpoints", 8, 3),
            ("fk_activities_user", 4, 2),
            ("fk_trackpoints_activity", 8, 1),
        ],
    )


def test_append_preserves_existing_points(spark, awkward_dir, tmp_path):
    new_rows = maintenance.append_with_ids(
        spark, awkward_dir, target=str(tmp_path)
    ).collect()
    assert_same_rows(
        fetch_rows(tmp_path, "FROM trackpoints"),
        fetch_rows(awkward_dir, "FROM trackpoints") + new_rows,
    )


def test_in_place_append_continues_id_sequence_without_recopying(
    spark, awkward_dir, tmp_path
):
    path = shutil.copytree(awkward_dir, tmp_path / "store")
    first_run, second_run = (
        maintenance.append_with_ids(spark, str(path), target=str(path)).collect()
        for _ in range(2)
    )
    assert min(second_run).id == max(first_run).id + 1
    assert len(list((path / "trackpoints").iterdir())) == 1


def test_merge_delivery_is_idempotent_except_for_point_ids(
    spark, awkward_dir, tmp_path
):
    once = str(tmp_path / "once")
    twice = str(tmp_path / "twice")
    maintenance.merge_delivery(spark, awkward_dir, target=once)
    maintenance.merge_delivery(spark, once, delivery_dir=awkward_dir, target=twice)
    points_sql = "SELECT * REPLACE (row_number() OVER (PARTITION BY activity_id ORDER BY id) AS id) FROM trackpoints"
    for sql in ("FROM activities", points_sql):
        assert_same_rows(fetch_rows(twice, sql), fetch_rows(once, sql))
    assert fetch_rows(
        once, "SELECT count(*) - count(DISTINCT id) FROM trackpoints"
    ) == [(0,)]
    assert fetch_rows(once, "SELECT DISTINCT action FROM merge_actions ORDER BY 1") == [
        ("inserted",),
        ("replaced",),
    ]


def test_purge_is_idempotent(spark, awkward_dir, tmp_path):
    first_run = maintenance.purge_departed_users(
        spark, awkward_dir, target=str(tmp_path)
    ).collect()
    second_run = maintenance.purge_departed_users(
        spark, str(tmp_path), delivery_dir=awkward_dir
    ).collect()
    assert all(row.rows_deleted for row in first_run) and not any(
        row.rows_deleted for row in second_run
    )


def test_in_place_labeling_is_idempotent_and_leaves_no_mismatches(
    spark, awkward_dir, tmp_path
):
    path = str(shutil.copytree(awkward_dir, tmp_path / "store"))
    once, twice = (
        labeling.update_transportation_modes(spark, path, target=path).collect()
        for _ in range(2)
    )
    assert_same_rows(twice, once)
    assert labeling.label_mismatches(spark, path).isEmpty()


def test_label_audit_writes_mismatches_and_coverage_gaps(spark, awkward_dir, tmp_path):
    labeling.verify_transportation_modes(spark, awkward_dir, target=str(tmp_path))
    for table in ("label_mismatches", "label_coverage_gaps"):
        assert_same_rows(
            fetch_rows(tmp_path, f"FROM {table}"),
            fetch_rows(awkward_dir, read_reference_sql(table)),
        )


def test_spike_removal_quarantines_points_unchanged(spark, awkward_dir, tmp_path):
    quality.remove_position_spikes(spark, awkward_dir, target=str(tmp_path))
    union_sql = (
        "FROM trackpoints UNION ALL SELECT * EXCLUDE (verdict) FROM quarantined_points"
    )
    assert_same_rows(
        fetch_rows(tmp_path, union_sql), fetch_rows(awkward_dir, "FROM trackpoints")
    )
    assert set(fetch_rows(tmp_path, "SELECT verdict FROM quarantined_points")) == {
        ("bad_position",),
        ("spike",),
    }
