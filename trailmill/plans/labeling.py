"""Jobs that attach transportation labels to stored activities and audit them.

Label files are read from ``delivery_dir``, which defaults to ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from trailmill.operators import label_intervals, labels
from trailmill.scaling.scratch import materialize
from trailmill.schemas import ACTIVITIES
from trailmill.sources.delivery import Delivery, open_delivery
from trailmill.sources.store import Store
from trailmill.sources.warehouse import Warehouse


def scan_label_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the label files of listed users into typed intervals, skipping lines that are not valid labels."""
    delivery = open_delivery(spark, data_dir)
    return labels.mode_labels(delivery.label_lines, delivery.labeled_ids)


def labeled_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored users who are flagged as having labels."""
    return labels.get_labeled_users(Store(spark, data_dir).users).toDF("id")


def user_activities(
    spark: SparkSession, data_dir: str, *, user_id: str | None = None
) -> DataFrame:
    """List each user's activities with their times and stored modes, optionally filtered by ``user_id``."""
    return labels.user_activities(Store(spark, data_dir).activities, user_id)


def labeled_user_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join users flagged as having labels to their activities, producing the input rows for labelling."""
    store = Store(spark, data_dir)
    return labels.join_labeled_user_activities(store.users, store.activities)


def match_labels(
    spark: SparkSession, data_dir: str, *, delivery_dir: str | None = None
) -> DataFrame:
    """Match each stored activity to the first label with exactly the same user, start time and end time."""
    return labels.match_labels(
        Store(spark, data_dir).activities,
        scan_label_files(spark, delivery_dir or data_dir),
    )


def apply_labels(
    spark: SparkSession, data_dir: str, *, delivery_dir: str | None = None
) -> DataFrame:
    """Preview the activity table with labels applied, without writing anything."""
    store = Store(spark, data_dir)
    return labels.apply_labels(
        store.activities, store.users, scan_label_files(spark, delivery_dir or data_dir)
    )


def label_mismatches(
    spark: SparkSession, data_dir: str, *, delivery_dir: str | None = None
) -> DataFrame:
    """List the activities whose stored mode differs from their matching label."""
    store = Store(spark, data_dir)
    return labels.label_mismatches(
        store.activities, store.users, scan_label_files(spark, delivery_dir or data_dir)
    )


def label_coverage_gaps(
    spark: SparkSession, data_dir: str, *, delivery_dir: str | None = None
) -> DataFrame:
    """List the flagged users who have no label file, or no label that matches an activity."""
    store = Store(spark, data_dir)
    delivery = open_delivery(spark, delivery_dir or data_dir)
    return labels.find_coverage_gaps(
        store.activities, store.users, *_read_labels_and_users(delivery)
    )


def label_audit_summary(
    spark: SparkSession, data_dir: str, *, delivery_dir: str | None = None
) -> DataFrame:
    """Count the stored modes that agree and disagree with the label files, without writing anything."""
    store = Store(spark, data_dir)
    delivery = open_delivery(spark, delivery_dir or data_dir)
    return labels.summarize_label_audit(
        store.activities, store.users, *_read_labels_and_users(delivery)
    )


def update_transportation_modes(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_dir: str | None = None,
    target: str | None = None
) -> DataFrame:
    """Write the activity table with the modes of matching labels filled in, and return it.

    Flagged users with no matching label are written to ``label_coverage_gaps``.
    """
    store = Store(spark, data_dir)
    warehouse = Warehouse(spark, target)
    intervals, label_file_users = _read_labels_and_users(
        open_delivery(spark, delivery_dir or data_dir)
    )
    intervals = materialize(intervals)
    tables = {
        ACTIVITIES.name: labels.apply_labels(store.activities, store.users, intervals),
        "label_coverage_gaps": labels.find_coverage_gaps(
            store.activities, store.users, intervals, label_file_users
        ),
    }
    return warehouse.replace_all(tables)[ACTIVITIES.name]


def verify_transportation_modes(
    spark: SparkSession,
    data_dir: str,
    *,
    delivery_dir: str | None = None,
    target: str | None = None
) -> DataFrame:
    """Audit the stored modes against the label files and return the counts.

    Writes the details to ``label_mismatches`` and ``label_coverage_gaps``, and the counts to ``label_audit``.
    """
    store = Store(spark, data_dir)
    warehouse = Warehouse(spark, target)
    intervals, label_file_users = _read_labels_and_users(
        open_delivery(spark, delivery_dir or data_dir)
    )
    audit_tables = labels.build_audit_tables(
        store.activities, store.users, materialize(intervals), label_file_users
    )
    return warehouse.replace_all(audit_tables)["label_audit"]


def label_points_by_interval(
    spark: SparkSession, data_dir: str, *, delivery_dir: str | None = None
) -> DataFrame:
    """Label each track point by the interval that contains it, which also handles multi-leg trips."""
    store = Store(spark, data_dir)
    intervals = scan_label_files(spark, delivery_dir or data_dir)
    labeled_points = label_intervals.with_covering_label(
        store.points, store.activities, intervals
    )
    return labeled_points.select(
        "id", "activity_id", "line_no", "label_mode"
    ).withColumnRenamed("id", "point_id")


def best_overlap_labels(
    spark: SparkSession, data_dir: str, *, delivery_dir: str | None = None
) -> DataFrame:
    """Match each activity to the label with the longest overlap, recovering labels with slightly misaligned times."""
    intervals = scan_label_files(spark, delivery_dir or data_dir)
    return label_intervals.best_overlap_labels(
        Store(spark, data_dir).activities, intervals
    )


def trip_legs(
    spark: SparkSession, data_dir: str, *, delivery_dir: str | None = None
) -> DataFrame:
    """Split trips into legs by labelled mode (e.g. walk, ride, walk), each with its own time and distance."""
    store = Store(spark, data_dir)
    intervals = scan_label_files(spark, delivery_dir or data_dir)
    return label_intervals.trip_legs(store.points, store.activities, intervals)


def label_quality_audit(
    spark: SparkSession, data_dir: str, *, delivery_dir: str | None = None
) -> DataFrame:
    """Report whether each label matches an activity and, if not, the reason."""
    intervals = scan_label_files(spark, delivery_dir or data_dir)
    return label_intervals.label_statuses(Store(spark, data_dir).activities, intervals)


def _read_labels_and_users(delivery: Delivery) -> tuple[DataFrame, DataFrame]:
    label_lines = delivery.label_lines
    labeled_ids = delivery.labeled_ids
    return labels.mode_labels(label_lines, labeled_ids), labels.users_with_label_files(
        label_lines, labeled_ids
    )
