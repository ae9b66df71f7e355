"""Jobs that inspect a delivery of raw logs and load it into tables.

``data_dir`` contains the delivery, either as a directory tree or as tables of raw lines.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.functions import parsing
from trailmill.functions.columns import floor_div, sum_or_zero
from trailmill.operators import changes, ingest, integrity, labels
from trailmill.operators.ingest import MAX_DATA_LINES
from trailmill.scaling.concurrent import run_concurrently
from trailmill.scaling.joins import left_join_skewed
from trailmill.scaling.scratch import materialize
from trailmill.schemas import ACTIVITIES, LOADED_TRACKPOINTS, REJECTS, USERS
from trailmill.sources import listing
from trailmill.sources.batches import AppendTable
from trailmill.sources.delivery import open_delivery
from trailmill.sources.warehouse import CatalogTables, Warehouse, resolve_target_folder


def load_dataset(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    max_lines: int = MAX_DATA_LINES,
) -> DataFrame:
    """Rebuild the user, activity and trackpoint tables from a delivery, applying and auditing labels.

    Also writes ``rejects``, ``key_checks`` and the label audit tables to ``target``. Returns one row per
    stored activity with its user and point count, plus one per user with no activities. All tables are
    published atomically. If a key constraint is violated, ``IntegrityError`` is raised and the existing
    store is left unchanged.
    """
    delivery = open_delivery(spark, data_dir)
    warehouse = Warehouse(spark, target)
    labeled_ids = delivery.labeled_ids
    user_dirs = delivery.user_dirs
    with warehouse.draft() as draft, ExitStack() as stack:
        scan, label_lines, users = run_concurrently(
            lambda: stack.enter_context(
                ingest.scan_tracks(ingest.parse_lines(delivery, max_lines))
            ),
            lambda: materialize(delivery.label_lines),
            lambda: draft.replace(
                USERS.name, ingest.build_users(user_dirs, labeled_ids)
            ),
        )

        def write_and_audit_activities() -> DataFrame:
            label_intervals = materialize(labels.mode_labels(label_lines, labeled_ids))
            label_file_users = labels.users_with_label_files(label_lines, labeled_ids)
            written = draft.replace(
                ACTIVITIES.name,
                labels.apply_labels(scan.activities(), users, label_intervals),
            )
            draft.replace_all(
                labels.build_audit_tables(
                    written, users, label_intervals, label_file_users
                )
            )
            return written

        activities, points, _ = run_concurrently(
            write_and_audit_activities,
            lambda: draft.replace(LOADED_TRACKPOINTS.name, scan.trackpoints()),
            lambda: draft.replace(
                REJECTS.name,
                scan.rejects().union(labels.label_rejects(label_lines, labeled_ids)),
            ),
        )
        integrity.enforce_key_constraints(
            draft.replace("key_checks", integrity.check_keys(users, activities, points))
        )
    CatalogTables(warehouse).recreate(USERS, ACTIVITIES, LOADED_TRACKPOINTS)
    activities_with_counts = changes.with_point_counts(activities, points)
    return left_join_skewed(
        users.withColumnRenamed("id", "user_id"), activities_with_counts, "user_id"
    ).fillna({"point_count": 0})


def load_users(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Overwrite the user table with one row per user directory, flagging users listed as having labels."""
    return Warehouse(spark, target).replace(
        USERS.name, flag_labeled_users(spark, data_dir)
    )


def load_activities(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    max_lines: int = MAX_DATA_LINES,
) -> DataFrame:
    """Overwrite the activity table with one row per accepted track file; record the rest in ``rejected_files``."""
    files = materialize(
        ingest.judge_files(_read_parsed_lines(spark, data_dir, max_lines))
    )
    tables = {
        ACTIVITIES.name: ingest.build_activities(files),
        "rejected_files": ingest.file_rejects(files),
    }
    return Warehouse(spark, target).replace_all(tables)[ACTIVITIES.name]


def load_trackpoints(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    max_lines: int = MAX_DATA_LINES,
) -> DataFrame:
    """Overwrite the trackpoint table with records from valid files, assigning consecutive ids from 1.

    Files that are skipped or have their points discarded are recorded in ``rejected_files``.
    """
    with ingest.scan_tracks(_read_parsed_lines(spark, data_dir, max_lines)) as scan:
        tables = {
            LOADED_TRACKPOINTS.name: scan.trackpoints(),
            "rejected_files": ingest.file_rejects(scan.files),
        }
        return Warehouse(spark, target).replace_all(tables)[LOADED_TRACKPOINTS.name]


def ingest_rejects(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    max_lines: int = MAX_DATA_LINES,
) -> DataFrame:
    """Write every file and line that a load would skip to ``rejects``, with the reason."""
    delivery = open_delivery(spark, data_dir)
    rejected_labels = labels.label_rejects(delivery.label_lines, delivery.labeled_ids)
    with ingest.scan_tracks(ingest.parse_lines(delivery, max_lines)) as scan:
        return Warehouse(spark, target).replace(
            REJECTS.name, scan.rejects().unionByName(rejected_labels)
        )


def load_in_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    batches: int = 4,
    stop_after: int | None = None,
    max_lines: int = MAX_DATA_LINES,
) -> DataFrame:
    """Load activities and points in batches, resuming from those already committed to ``target``.

    Each batch commits its points before its activities, so readers never see an activity with missing
    points. After a crash between the two commits, the next run keeps those points and adds their
    activities. Committed files are not read again. ``stop_after`` limits the number of batches per run,
    for example to fit a maintenance window. Returns the committed activities with their point counts.
    """
    target_dir = resolve_target_folder(spark, target)
    activities = AppendTable(spark, target_dir, ACTIVITIES)
    points = AppendTable(spark, target_dir, LOADED_TRACKPOINTS)
    started_batches = points.batches()
    completed_batches = activities.batches()
    after_id = changes.last_id(points.read())
    orphaned_points = points.read_locations(
        [
            location
            for batch, location in started_batches.items()
            if batch not in completed_batches
        ]
    )

    delivery = open_delivery(spark, data_dir)
    unloaded_files = ingest.reject_loaded_files(
        ingest.validate_file_names(delivery.track_files), activities.read()
    )
    with ingest.scan_tracks(
        ingest.parse_lines(delivery, max_lines, unloaded_files)
    ) as scan:
        pending_files = materialize(
            ingest.with_point_ids(
                ingest.pending_files(scan.files, orphaned_points), after_id
            )
        )
        file_count, point_count = pending_files.agg(
            F.count("*"), sum_or_zero("point_count")
        ).first()

        # Distribute the pending points roughly evenly across the remaining batches.
        num_remaining = max(batches - len(completed_batches), 1)
        batch_ids = range(len(started_batches), len(started_batches) + num_remaining)[
            : stop_after if file_count else 0
        ]
        file_batch_id = batch_ids.start + floor_div(
            F.col("id_base") - after_id, point_count // num_remaining + 1
        )
        files = pending_files.withColumn("batch", file_batch_id).filter(
            F.col("batch") < batch_ids.stop
        )

        new_points = ingest.build_trackpoints(scan.lines, files, "batch")
        if len(batch_ids) > 1:
            new_points = materialize(new_points)
        for batch in batch_ids:
            points.write(batch, new_points.filter(F.col("batch") == batch))
            activities.write(
                batch, ingest.build_activities(files.filter(F.col("batch") == batch))
            )
    return changes.with_point_counts(activities.read(), points.read()).drop(
        "transportation_mode"
    )


def resume_load(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Stop a batched load halfway, resume it, and return the committed activities with their point counts."""
    target_dir = resolve_target_folder(spark, target)
    load_in_batches(spark, data_dir, target=target_dir, batches=2, stop_after=1)
    return load_in_batches(spark, data_dir, target=target_dir, batches=2)


def write_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add unlisted directories and track files to a delivery's manifest, so loads can skip recursive listing.

    The manifest is stored in the delivery and created if it does not exist. Returns the added paths.
    """
    added_paths = materialize(
        audit_manifest(spark, data_dir)
        .filter(F.col("status") == "unlisted")
        .select("path")
    )
    listing.ManifestListing(spark, str(data_dir)).extend(added_paths)
    return added_paths


def audit_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the manifest with the file system to find missing files and unlisted files that loads would skip."""
    return listing.compare_listings(
        listing.FileSystemListing(spark, str(data_dir)),
        listing.ManifestListing(spark, str(data_dir)),
    )


def scan_user_dirs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the users that have a directory in the delivery, even if it is empty."""
    return ingest.folder_users(open_delivery(spark, data_dir).user_dirs)


def scan_labeled_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct user ids that a delivery lists as having labels."""
    return ingest.listed_users(open_delivery(spark, data_dir).labeled_ids)


def flag_labeled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user table from a delivery without writing it."""
    delivery = open_delivery(spark, data_dir)
    return ingest.build_users(delivery.user_dirs, delivery.labeled_ids)


def scan_trajectory_files(
    spark: SparkSession, data_dir: str, *, max_lines: int = MAX_DATA_LINES
) -> DataFrame:
    """List each track file with its path-derived activity id, line count and ``oversized`` flag."""
    return ingest.build_file_inventory(
        open_delivery(spark, data_dir).track_lengths, max_lines
    )


def drop_oversized_files(
    spark: SparkSession, data_dir: str, *, max_lines: int = MAX_DATA_LINES
) -> DataFrame:
    """List the track files that do not exceed ``max_lines``."""
    return (
        scan_trajectory_files(spark, data_dir, max_lines=max_lines)
        .filter(~F.col("oversized"))
        .drop("oversized")
    )


def build_activities(
    spark: SparkSession, data_dir: str, *, max_lines: int = MAX_DATA_LINES
) -> DataFrame:
    """Build the activity table from a delivery without writing it."""
    return ingest.build_activities(
        ingest.judge_files(_read_parsed_lines(spark, data_dir, max_lines))
    )


def parse_trackpoints(
    spark: SparkSession, data_dir: str, *, max_lines: int = MAX_DATA_LINES
) -> DataFrame:
    """Parse readable files into typed records; ``is_sound`` is false for records that invalidate their file."""
    records = ingest.filter_records(_read_parsed_lines(spark, data_dir, max_lines))
    value_cols = (
        F.when(F.col("is_sound"), F.col(name)).alias(name)
        for name in ingest.RECORD_VALUES
    )
    return records.select(
        parsing.activity_id().alias("activity_id"),
        "seq",
        "line_no",
        "is_sound",
        *value_cols,
    )


def drop_malformed_files(
    spark: SparkSession, data_dir: str, *, max_lines: int = MAX_DATA_LINES
) -> DataFrame:
    """Return the points from files that contain no malformed records."""
    records = ingest.filter_valid_file_records(
        _read_parsed_lines(spark, data_dir, max_lines)
    )
    return records.select(
        parsing.activity_id().alias("activity_id"), "seq", *ingest.RECORD_VALUES
    )


def _read_parsed_lines(spark: SparkSession, data_dir: str, max_lines: int) -> DataFrame:
    return ingest.parse_lines(open_delivery(spark, data_dir), max_lines)
