"""Check that streaming results match batch results regardless of batching, arrival order, restarts and crashes."""

import os
import time
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward import generate_edge_case_tables
from tests.building import at, offset, format_track_line, write_table, write_track
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    query,
    read_reference_sql,
)
from trailmill import schemas
from trailmill.jobs import JOBS
from trailmill.streaming import ingest, presence, tracks, watch
from trailmill.streaming.runner import StreamRun

FEED_JOBS = [
    name for name in JOBS if name.startswith("stream_") and read_reference_sql(name)
]


def write_feed_file(data_dir, name, rows):
    write_table(
        data_dir / "point_feed.parquet" / f"{name}.parquet", schemas.POINT_FEED, rows
    )


def point(point_id, seconds):
    return point_id, "u", 1, 0.0, 0.0, 0, at(seconds), at(0)


def run_until_crash(monkeypatch, crash_batch_id, job):
    """Run a job and simulate a crash after a micro-batch is written but before it is committed to the checkpoint."""
    original_drain = StreamRun.drain

    def drain_with_crash(run, changes, write, **options):
        def write_and_crash(batch_id, batch_df):
            write(batch_id, batch_df)
            if batch_id >= crash_batch_id:
                raise ConnectionError("made-up crash")

        original_drain(run, changes, write_and_crash, **options)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up crash"
    ):
        patch.setattr(StreamRun, "drain", drain_with_crash)
        job()


@pytest.mark.parametrize("name", FEED_JOBS)
def test_out_of_order_batches_match_sql_after_restart_and_crash(
    spark, tmp_path, tight_limits, monkeypatch, name
):
    tables = generate_edge_case_tables()
    data_dir = tmp_path / "data"
    for table in (schemas.ACTIVITIES, schemas.PLACES):
        write_table(data_dir / f"{table.name}.parquet", table, tables[table.name])

    def run_job():
        return JOBS[name](
            spark, str(data_dir), target=str(tmp_path / "target"), files_per_batch=1
        )

    write_feed_file(data_dir, "first", tables["point_feed"][0::3])
    assert_matches_sql(run_job(), data_dir, read_reference_sql(name))
    write_feed_file(data_dir, "second", tables["point_feed"][1::3])
    write_feed_file(data_dir, "third", tables["point_feed"][2::3])
    run_until_crash(monkeypatch, 1, run_job)
    assert_matches_sql(run_job(), data_dir, read_reference_sql(name))


def test_late_point_retracts_alert_and_merges_sessions(spark, tmp_path):
    def run_jobs():
        alerts_df = tracks.stream_gap_alerts(
            spark, str(tmp_path), target=str(tmp_path / "alerts")
        )
        sessions_df = presence.stream_user_sessions(
            spark, str(tmp_path), target=str(tmp_path / "sessions")
        )
        return sorted(row.point_id for row in alerts_df.collect()), sorted(
            row[1:] for row in sessions_df.collect()
        )

    write_feed_file(
        tmp_path, "early", [point(1, 0), point(5000, 598), point(5001, 898)]
    )
    assert run_jobs() == (
        [5000, 5001],
        [(at(0), at(0), 1), (at(598), at(598), 1), (at(898), at(898), 1)],
    )
    write_feed_file(tmp_path, "late", [point(2500, 299), point(1, 0)])
    assert run_jobs() == ([5001], [(at(0), at(598), 3), (at(898), at(898), 1)])


def test_very_late_point_rewrites_only_adjacent_sessions(spark, tmp_path):
    week, target = 7 * 86_400, tmp_path / "sessions"
    write_feed_file(tmp_path, "early", [point(i, i * week) for i in range(150)])
    presence.stream_user_sessions(spark, str(tmp_path), target=str(target))
    write_feed_file(tmp_path, "late", [point(1000, 299), point(1001, 150 * week)])
    assert (
        presence.stream_user_sessions(spark, str(tmp_path), target=str(target)).count()
        == 151
    )
    changes_df = (
        StreamRun(spark, "", target=str(target))
        .upsert_table(presence.SESSIONS)
        .changes.read(1)
    )
    assert sorted(row[1:4] for row in changes_df.collect()) == [
        (at(0), at(299), 2),
        (*[at(150 * week)] * 2, 1),
    ]


def test_batch_jobs_read_table_upserted_by_stream(spark, awkward_dir, tmp_path):
    upserted_rows = ingest.stream_upsert_activities(
        spark, awkward_dir, target=str(tmp_path)
    ).collect()
    assert_same_rows(JOBS["scan_table"](spark, str(tmp_path)).collect(), upserted_rows)
    assert_matches_sql(
        JOBS["mode_counts"](spark, str(tmp_path)),
        awkward_dir,
        read_reference_sql("mode_counts"),
    )


def test_track_files_are_ingested_incrementally_exactly_once(
    spark, tmp_path, tight_limits, monkeypatch
):
    source = tmp_path / "delivery"
    target = tmp_path / "target"
    lines = [format_track_line(1, 2, 3, at(second)) for second in range(30)]

    def run_job():
        return ingest.stream_file_ingest(
            spark, str(source), target=str(target), max_lines=25
        )

    write_track(source, "010", "5", lines[:2])
    write_track(source, "010", "6", lines)
    assert_same_rows(run_job().collect(), [("010", "5.plt", 105, at(0), at(1), 2)])

    # Simulate a copied file with an old modification time and the same activity id as an earlier file.
    os.utime(write_track(source, "10", "5", lines[:25]), (0, 86_400))
    # The corrupt latitude is synthetic test data.
    write_track(source, "10", "7", [format_track_line("?", 2, 3, at(9))])
    run_until_crash(monkeypatch, 1, run_job)
    write_track(source, "10", "8", lines[:1])
    assert_same_rows(
        run_job().collect(),
        [
            ("010", "5.plt", 105, at(0), at(1), 2),
            ("10", "5.plt", 105, at(0), at(24), 25),
            ("10", "7.plt", 107, at(9), at(9), 0),
            ("10", "8.plt", 108, at(0), at(0), 1),
        ],
    )
    assert query(target, "SELECT list(id ORDER BY id) FROM trackpoints").fetchone() == (
        list(range(1, 29)),
    )
    rejects = query(
        target, "SELECT file_name, reason FROM rejects ORDER BY 1"
    ).fetchall()
    assert rejects == [("6.plt", "too_many_lines"), ("7.plt", "points_discarded")]


def test_live_points_are_accepted_or_quarantined_exactly_once(
    spark, awkward_dir, tmp_path
):
    ingest.stream_append_points(spark, awkward_dir, target=str(tmp_path))
    stored = query(
        tmp_path,
        "SELECT point_id FROM live_points UNION ALL SELECT point_id FROM quarantined_live_points",
    )
    assert_same_rows(
        stored.fetchall(),
        query(awkward_dir, "SELECT DISTINCT point_id FROM point_feed").fetchall(),
    )
    reasons = query(
        tmp_path, "SELECT DISTINCT reason FROM quarantined_live_points ORDER BY 1"
    ).fetchall()
    assert reasons == [("bad_position",), ("no_activity",), ("no_time",)]


def test_long_running_stream_uses_rocksdb_state_store(spark, tmp_path):
    write_feed_file(tmp_path, "first", [point(1, 50)])
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            presence.stream_last_position, spark, str(tmp_path), every_seconds=1
        )
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        (stream,) = spark.streams.active
        try:
            stream.processAllAvailable()
            write_feed_file(tmp_path, "_arriving", [point(2, 90), point(3, 10)])
            (tmp_path / "point_feed.parquet/_arriving.parquet").rename(
                tmp_path / "point_feed.parquet/second.parquet"
            )
            stream.processAllAvailable()
            metrics = stream.recentProgress[0].stateOperators[0].customMetrics
        finally:
            stream.stop()
    assert future.result().first().point_id == 2
    assert any(name.startswith("rocksdb") for name in metrics)


def test_late_point_merges_meetings_across_antimeridian(spark, tmp_path):
    def make_fix(point_id, user_id, east_m, seconds):
        return point_id, user_id, None, *offset(0, east_m), 0, at(seconds), at(0)

    def collect_meetings():
        return sorted(
            watch.stream_meetings(
                spark, str(tmp_path), target=str(tmp_path / "meetings")
            ).collect()
        )

    idle = [make_fix(i, "b", -20, seconds) for i, seconds in enumerate([0, 150, 360])]
    write_feed_file(
        tmp_path,
        "early",
        [
            *idle,
            make_fix(7, "a", 29, 60),
            make_fix(8, "a", 29, 300),
            make_fix(9, "c", 80, 60),
        ],
    )
    assert collect_meetings() == [
        ("a", "b", at(60), at(60), 1),
        ("a", "b", at(360), at(360), 1),
    ]
    write_feed_file(
        tmp_path,
        "late",
        [make_fix(10, "a", 0, 150), make_fix(11, "a", 0, 421), idle[0]],
    )
    assert collect_meetings() == [("a", "b", at(60), at(360), 3)]


def test_silent_flag_is_set_by_other_accounts_uploads_and_cleared_by_own_upload(
    spark, tmp_path
):
    def get_silent_users_after(name, *uploads):
        write_feed_file(
            tmp_path,
            name,
            [(seconds, user, *[None] * 5, at(seconds)) for user, seconds in uploads],
        )
        df = watch.stream_silent_accounts(
            spark, str(tmp_path), target=str(tmp_path / "out"), silence_seconds=100
        )
        return {row.user_id for row in df.collect() if row.is_silent}

    assert get_silent_users_after("first", ("a", 0), ("b", 100)) == set()
    assert get_silent_users_after("second", ("b", 101), ("overdue", -500)) == {
        "a",
        "overdue",
    }
    assert get_silent_users_after("third", ("a", 150)) == {"overdue"}


def test_meetings_state_stores_disable_disk_preallocation(spark, tmp_path, monkeypatch):
    conf_key = "spark.sql.streaming.stateStore.rocksdb.allowFAllocate"
    values = []
    monkeypatch.setattr(
        StreamRun,
        "drain",
        lambda run, *_, **options: values.append(spark.conf.get(conf_key, None)),
    )
    write_feed_file(tmp_path, "first", [point(1, 0)])
    watch.stream_meetings(spark, str(tmp_path))
    assert values == ["false"]
    assert spark.conf.get(conf_key, None) is None
