"""Data quality checks for faulty GPS loggers, cross-table inconsistencies and duplicate recordings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.clock import (
    DAY_COUNT_EPOCH,
    SECONDS_PER_DAY,
    epoch_seconds,
    moment,
    seconds_between,
)
from trailmill.functions.columns import (
    first_non_null,
    is_finite,
    last_non_null,
    set_digest,
)
from trailmill.functions.geo import bad_position
from trailmill.functions.tracks import GAP_SECONDS, altitude_or_null, step_seconds
from trailmill.operators.steps import (
    rename_to_activity_id,
    owners,
    filter_recorded_points,
    recording_order,
    steps,
)
from trailmill.scaling.crowds import crowd_join
from trailmill.scaling.intervals import join_point_in_interval
from trailmill.scaling.joins import broadcast_if_small, prepare_for_skew_join
from trailmill.scaling.scratch import materialize

# Maximum difference between a point's date_days and date_time before it counts as a mismatch.
DAY_NUMBER_TOLERANCE_SECONDS = 1.5
LATE_SECONDS = 600


def audit_point_quality(
    activities: DataFrame, points: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Count the points and steps failing each check, per user. Points with no known user are grouped under null."""
    drift = F.col("date_days") * SECONDS_PER_DAY - seconds_between(
        moment(DAY_COUNT_EPOCH), "date_time"
    )
    point_checks = {
        "bad_positions": bad_position(),
        "unknown_altitudes": altitude_or_null().isNull(),
        "missing_times": F.col("date_time").isNull(),
        "day_mismatches": is_finite("date_days")
        & (F.abs(drift) > DAY_NUMBER_TOLERANCE_SECONDS),
    }
    step_checks = {
        "backward_steps": F.col("seconds") < 0,
        "zero_steps": F.col("seconds") == 0,
        "gap_steps": F.col("seconds") >= gap_seconds,
    }
    check_names = [*point_checks, *step_checks]
    return (
        _steps_and_orphan_points(points.withColumns(point_checks), "date_time")
        .withColumn("seconds", step_seconds())
        .withColumns(step_checks)
        .groupBy("activity_id")
        .agg(
            F.count("*").alias("point_count"),
            *(F.count_if(name).alias(name) for name in check_names)
        )
        .join(owners(activities), "activity_id", "left")
        .groupBy("user_id")
        .agg(*(F.sum(name).alias(name) for name in ["point_count", *check_names]))
    )


def audit_upload_quality(
    feed: DataFrame, late_seconds: int = LATE_SECONDS
) -> DataFrame:
    """Count each user's live points that were resent, late, received before their event time, or out of order."""
    points = (
        feed.groupBy(
            F.col("point_id").alias("id"),
            "user_id",
            "activity_id",
            "date_time",
            "received_at",
        )
        .agg(F.count("*").alias("uploads"))
        .transform(materialize)
    )
    delay = seconds_between("date_time", "received_at")
    return (
        _steps_and_orphan_points(points, "received_at")
        .groupBy("user_id")
        .agg(
            F.count("*").alias("point_count"),
            F.sum(F.col("uploads") - 1).alias("resent_rows"),
            F.count_if(delay > late_seconds).alias("late_points"),
            F.count_if(delay < 0).alias("early_points"),
            F.count_if(F.col("received_at") < F.col("prev_received_at")).alias(
                "overtaking_points"
            ),
            F.max(delay).alias("max_delay_seconds"),
        )
    )


def audit_activity_bounds(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Reconcile activities with points and return mismatches: ``no_activity``, ``no_points`` or ``times_differ``."""
    point_stats = (
        filter_recorded_points(points)
        .groupBy("activity_id")
        .agg(
            F.count("*").alias("point_count"),
            first_non_null("date_time", "id").alias("first_time"),
            last_non_null("date_time", "id").alias("last_time"),
        )
    )
    same_start = F.col("start_date_time").eqNullSafe(F.col("first_time"))
    same_end = F.col("end_date_time").eqNullSafe(F.col("last_time"))
    finding = (
        F.when(F.col("is_stored").isNull(), "no_activity")
        .when(F.col("point_count").isNull(), "no_points")
        .when(~(same_start & same_end), "times_differ")
    )
    return (
        rename_to_activity_id(activities)
        .withColumn("is_stored", F.lit(True))
        .join(point_stats, "activity_id", "full")
        .select(
            "activity_id",
            finding.alias("finding"),
            "point_count",
            "first_time",
            "last_time",
        )
        .filter(F.col("finding").isNotNull())
        .fillna({"point_count": 0})
    )


def find_duplicate_recordings(points: DataFrame) -> DataFrame:
    """Find activities whose full sequence of positions and timestamps also occurs under another id.

    A cheap order-independent checksum rules out nearly all recordings without a sort.
    Only the remaining candidates are sorted and compared, using a SHA-256-based digest.
    """
    # Adding zero normalizes -0.0 to 0.0, so equal coordinates hash the same.
    normalized_points = filter_recorded_points(points).select(
        "activity_id",
        "id",
        (F.col("lat") + 0.0).alias("lat"),
        (F.col("lon") + 0.0).alias("lon"),
        "date_time",
    )
    checksums = normalized_points.groupBy("activity_id").agg(
        F.count("*").alias("point_count"),
        F.bit_xor(F.xxhash64("lat", "lon", "date_time")).alias("content"),
    )
    candidate_ids = broadcast_if_small(
        _filter_to_duplicates(materialize(checksums)).select("activity_id")
    )
    candidate_points = normalized_points.join(candidate_ids, "activity_id", "left_semi")
    digest = set_digest(
        "position", "lat", "lon", F.col("date_time").cast("string").alias("time")
    )
    digests = (
        recording_order(points)
        .with_position(candidate_points, "position")
        .groupBy("activity_id")
        .agg(F.count("*").alias("point_count"), digest.alias("content"))
    )
    return _filter_to_duplicates(materialize(digests)).select(
        "activity_id", "first_activity_id", "group_size", "point_count"
    )


def overlapping_activities(activities: DataFrame) -> DataFrame:
    """Return each pair of a user's activities that overlap in time, with the overlap in seconds."""
    intervals = activities.filter(
        F.col("start_date_time") < F.col("end_date_time")
    ).select(
        "user_id",
        "id",
        epoch_seconds("start_date_time").alias("start"),
        epoch_seconds("end_date_time").alias("end"),
    )
    later_intervals = intervals.toDF("user_id", "later_id", "later_start", "later_end")
    return (
        join_point_in_interval(
            later_intervals, "later_start", intervals, ["user_id"], crowd_join
        )
        .filter(
            (F.col("start") < F.col("later_start")) | (F.col("id") < F.col("later_id"))
        )
        .select(
            "user_id",
            F.least("id", "later_id").alias("activity_a"),
            F.greatest("id", "later_id").alias("activity_b"),
            (F.least("end", "later_end") - F.col("later_start")).alias(
                "overlap_seconds"
            ),
        )
    )


def _steps_and_orphan_points(points: DataFrame, column: str) -> DataFrame:
    # Points with a null activity_id have no steps, and must not all land in a single window partition.
    orphan_points = points.filter(F.col("activity_id").isNull())
    return steps(points, [column]).unionByName(orphan_points, allowMissingColumns=True)


def _filter_to_duplicates(recordings: DataFrame) -> DataFrame:
    groups = recordings.groupBy("point_count", "content").agg(
        F.min("activity_id").alias("first_activity_id"),
        F.count("*").alias("group_size"),
    )
    return recordings.join(
        prepare_for_skew_join(groups.filter(F.col("group_size") > 1)),
        ["point_count", "content"],
    )
