"""Parse transportation labels, match them exactly to activities and audit the result.

A label is a line ``start<TAB>end<TAB>mode`` in the label file of a listed user. It matches an
activity with the same user, start and end. If several labels match, the lowest line number is used.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill import schemas
from trailmill.functions import parsing
from trailmill.functions.columns import sum_or_zero
from trailmill.operators.ingest import listed_users
from trailmill.operators.steps import rename_to_activity_id
from trailmill.scaling.joins import prepare_for_skew_join, left_join_skewed


def mode_labels(label_lines: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """Return ``(user_id, line_no, start_time, end_time, mode)`` for every label, without normalization."""
    return _split_label_lines(label_lines, labeled_ids).dropna(
        subset=["start_time", "end_time"]
    )


def label_rejects(label_lines: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """Build reject rows for otherwise well-formed label lines with an invalid timestamp."""
    return (
        _split_label_lines(label_lines, labeled_ids)
        .filter(F.col("start_time").isNull() | F.col("end_time").isNull())
        .withColumns(
            {"file_name": F.lit(parsing.LABEL_FILE), "reason": F.lit("bad_timestamp")}
        )
        .select(*schemas.REJECTS.columns)
    )


def users_with_label_files(label_lines: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each listed user with a label file, including header-only files."""
    return (
        label_lines.select("user_id")
        .distinct()
        .join(listed_users(labeled_ids), "user_id", "left_semi")
    )


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Keep the first label for each user, start and end, so that duplicates cannot cause join fan-out."""
    return labels.groupBy("user_id", "start_time", "end_time").agg(
        F.min("line_no").alias("line_no"), F.min_by("mode", "line_no").alias("mode")
    )


def get_labeled_users(users: DataFrame) -> DataFrame:
    """Return the ``user_id`` of each stored user with ``has_labels`` set."""
    return users.filter("has_labels").select(F.col("id").alias("user_id"))


def user_activities(activities: DataFrame, user_id: str | None = None) -> DataFrame:
    """Return activities with their times and stored mode, for all users or only for ``user_id``."""
    user_filter = (
        F.col("user_id").isNotNull() if user_id is None else F.col("user_id") == user_id
    )
    filtered = rename_to_activity_id(activities).filter(user_filter)
    return filtered.select(
        "user_id",
        "activity_id",
        "start_date_time",
        "end_date_time",
        "transportation_mode",
    )


def join_labeled_user_activities(users: DataFrame, activities: DataFrame) -> DataFrame:
    """Left join labeled users to their activities. Users without activities get null activity columns."""
    return left_join_skewed(
        get_labeled_users(users), user_activities(activities), "user_id"
    )


def with_matching_label(
    activities: DataFrame, labels: DataFrame, how: str = "left"
) -> DataFrame:
    """Join each activity to the ``line_no`` and ``label_mode`` of its matching label."""
    renames = {
        "start_time": "start_date_time",
        "end_time": "end_date_time",
        "mode": "label_mode",
    }
    candidates = prepare_for_skew_join(deduplicate_labels(labels)).withColumnsRenamed(
        renames
    )
    return activities.join(
        candidates, ["user_id", "start_date_time", "end_date_time"], how
    )


def match_labels(activities: DataFrame, labels: DataFrame) -> DataFrame:
    """Return ``(activity_id, line_no, label_mode)`` for activities that have a matching label."""
    matched = with_matching_label(activities, labels, "inner")
    return matched.select(F.col("id").alias("activity_id"), "line_no", "label_mode")


def apply_labels(
    activities: DataFrame, users: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return all activities, updating the mode of labeled users' activities that have a matching label."""
    return (
        with_matching_label(activities, _filter_to_labeled_users(labels, users))
        .withColumn(
            "transportation_mode", F.coalesce("label_mode", "transportation_mode")
        )
        .select(*activities.columns)
    )


def label_mismatches(
    activities: DataFrame, users: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return labeled users' matched activities whose stored mode is null or not identical to the label's."""
    return (
        with_matching_label(
            activities, _filter_to_labeled_users(labels, users), "inner"
        )
        .filter(~F.col("transportation_mode").eqNullSafe(F.col("label_mode")))
        .select(
            "user_id",
            F.col("id").alias("activity_id"),
            F.col("transportation_mode").alias("db_mode"),
            "label_mode",
        )
    )


def summarize_label_audit(
    activities: DataFrame,
    users: DataFrame,
    labels: DataFrame,
    label_file_users: DataFrame,
) -> DataFrame:
    """Return one row of correct, inconsistent and total activity counts for labeled users with a label file."""
    is_matched = F.col("label_mode").isNotNull()
    is_same_mode = F.col("transportation_mode").eqNullSafe(F.col("label_mode"))
    counts = {
        "correct_activities": F.count_if(is_matched & is_same_mode),
        "inconsistent_activities": F.count_if(is_matched & ~is_same_mode),
        "total_activities": F.count("*"),
    }
    return (
        with_matching_label(activities, labels)
        .groupBy("user_id")
        .agg(*(count.alias(name) for name, count in counts.items()))
        .join(_filter_to_labeled_users(label_file_users, users), "user_id")
        .agg(*(sum_or_zero(name).alias(name) for name in counts))
    )


def find_coverage_gaps(
    activities: DataFrame,
    users: DataFrame,
    labels: DataFrame,
    label_file_users: DataFrame,
) -> DataFrame:
    """Return labeled users who have no matched activities, with the reason: ``no_label_file`` or ``no_match``."""
    matched_users = (
        with_matching_label(activities, labels, "inner").select("user_id").distinct()
    )
    return (
        get_labeled_users(users)
        .join(matched_users, "user_id", "left_anti")
        .join(
            label_file_users.withColumn("reason", F.lit("no_match")), "user_id", "left"
        )
        .fillna({"reason": "no_label_file"})
    )


def build_audit_tables(
    activities: DataFrame,
    users: DataFrame,
    labels: DataFrame,
    label_file_users: DataFrame,
) -> dict[str, DataFrame]:
    """Build the three label audit reports, keyed by table name."""
    return {
        "label_audit": summarize_label_audit(
            activities, users, labels, label_file_users
        ),
        "label_mismatches": label_mismatches(activities, users, labels),
        "label_coverage_gaps": find_coverage_gaps(
            activities, users, labels, label_file_users
        ),
    }


def _filter_to_labeled_users(df: DataFrame, users: DataFrame) -> DataFrame:
    return df.join(get_labeled_users(users), "user_id", "left_semi")


def _split_label_lines(label_lines: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    start, end, mode = (
        F.get("fields", index) for index in parsing.LABEL_FIELDS.values()
    )
    parsed_label = F.struct(
        parsing.parse_label_time(start).alias("start_time"),
        parsing.parse_label_time(end).alias("end_time"),
        mode.alias("mode"),
    )
    return (
        label_lines.filter(F.col("line_no") > parsing.LABEL_HEADER_LINES)
        .join(
            labeled_ids.select(F.col("line").alias("user_id")), "user_id", "left_semi"
        )
        .withColumn("fields", F.split(parsing.strip("line"), "\t"))
        # The generator blocks predicate pushdown, so downstream timestamp filters do not parse the line again.
        .select(
            "user_id",
            "line_no",
            F.inline(
                F.when(
                    F.size("fields") == len(parsing.LABEL_FIELDS), F.array(parsed_label)
                )
            ),
        )
    )
