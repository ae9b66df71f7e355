"""Operators on points in recording order, which is always by id and never by timestamp."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmill.functions.columns import (
    first_non_null,
    floor_div,
    last_non_null,
    sum_or_zero,
)
from trailmill.functions.geo import is_valid_position
from trailmill.functions.tracks import step_km, step_altitude_gain_feet, step_seconds
from trailmill.scaling.joins import filter_by_keys
from trailmill.scaling.sequences import OrderedGroups
from trailmill.settings import MAX_GROUP_ROWS

POINT_VALUE_COLUMNS = ("lat", "lon", "altitude", "date_time")


def filter_recorded_points(points: DataFrame) -> DataFrame:
    """Return the points with a non-null ``activity_id``."""
    return points.filter(F.col("activity_id").isNotNull())


def located(points: DataFrame) -> DataFrame:
    """Return the recorded points that have a valid position."""
    return filter_recorded_points(points).filter(is_valid_position())


def filter_timed_points(points: DataFrame) -> DataFrame:
    """Return the recorded points that have a valid position and a timestamp."""
    return located(points).filter(F.col("date_time").isNotNull())


def rename_to_activity_id(activities: DataFrame) -> DataFrame:
    """Rename ``id`` to ``activity_id``, the join key used by points."""
    return activities.withColumnRenamed("id", "activity_id")


def owners(activities: DataFrame) -> DataFrame:
    """Return ``(activity_id, user_id)`` for the activities that have a user."""
    return (
        rename_to_activity_id(activities)
        .select("activity_id", "user_id")
        .filter(F.col("user_id").isNotNull())
    )


def filter_points_by_activities(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return the points of the given activities, filtering before any shuffle if there are few activities."""
    return filter_by_keys(points, rename_to_activity_id(activities), "activity_id")


def recording_order(points: DataFrame) -> OrderedGroups:
    """Return the ordering of points within each activity, splitting very long activities into chunks."""
    return OrderedGroups.measure(filter_recorded_points(points), ["activity_id"], "id")


def steps(points: DataFrame, columns: Sequence[str] = POINT_VALUE_COLUMNS) -> DataFrame:
    """Add the previous point's values to each recorded point; ``prev_*`` is null on an activity's first point."""
    return recording_order(points).with_previous(
        filter_recorded_points(points), columns
    )


def consecutive_points(points: DataFrame) -> DataFrame:
    """Return each point except an activity's first, with its sequence number ``seq`` and the previous point's values."""

    def pair_with_previous(order: OrderedGroups, rows: DataFrame) -> DataFrame:
        return order.with_previous(
            order.with_position(rows, "seq"), POINT_VALUE_COLUMNS
        ).filter(F.col("seq") > 1)

    pairs = recording_order(points).apart(
        filter_recorded_points(points), pair_with_previous
    )
    value_columns = [
        *POINT_VALUE_COLUMNS,
        *(f"prev_{name}" for name in POINT_VALUE_COLUMNS),
    ]
    return pairs.select(
        F.col("id").alias("point_id"),
        "activity_id",
        F.col("seq").cast("int"),
        *value_columns,
    )


def points_with_activity(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Inner join points to activities to add the user, transportation mode and start time."""
    return points.join(rename_to_activity_id(activities), "activity_id").select(
        F.col("id").alias("point_id"),
        "activity_id",
        "user_id",
        "transportation_mode",
        "start_date_time",
        *POINT_VALUE_COLUMNS,
    )


def with_activity_metrics(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Add aggregated step metrics to every activity; a metric is null if no step has a value for it.

    Points are shuffled once, in blocks of consecutive ids, so a recording of any length is distributed across
    partitions without being counted first. Steps across block boundaries are computed from one summary row per
    block. Spark prunes the metrics that a caller does not use, along with their source columns.
    """
    block_window = Window.partitionBy("activity_id", "block").orderBy("id")
    activity_window = Window.partitionBy("activity_id").orderBy("block")

    def sum_across_blocks(name: str, boundary_step: Column) -> Column:
        return F.sum(
            F.coalesce(F.col(name) + boundary_step, F.col(name), boundary_step)
        ).alias(name)

    metrics = (
        filter_recorded_points(points)
        .withColumn("block", floor_div("id", MAX_GROUP_ROWS.of(points.sparkSession)))
        .withColumns(
            {
                f"prev_{name}": F.lag(name).over(block_window)
                for name in POINT_VALUE_COLUMNS
            }
        )
        .groupBy("activity_id", "block")
        .agg(
            F.count("*").alias("point_count"),
            F.sum(step_km()).alias("distance_km"),
            F.sum(step_altitude_gain_feet()).alias("rise_feet"),
            F.max(step_seconds()).alias("max_step_seconds"),
            *(F.min_by(name, "id").alias(name) for name in POINT_VALUE_COLUMNS),
            *(
                F.max_by(name, "id").alias(f"last_{name}")
                for name in POINT_VALUE_COLUMNS
            ),
        )
        .withColumns(
            {
                f"prev_{name}": F.lag(f"last_{name}").over(activity_window)
                for name in POINT_VALUE_COLUMNS
            }
        )
        .groupBy("activity_id")
        .agg(
            F.sum("point_count").alias("point_count"),
            sum_across_blocks("distance_km", step_km()),
            sum_across_blocks("rise_feet", step_altitude_gain_feet()),
            F.max(F.greatest("max_step_seconds", step_seconds())).alias(
                "max_step_seconds"
            ),
        )
    )
    return rename_to_activity_id(activities).join(metrics, "activity_id", "left")


def split_into_segments(
    order: OrderedGroups,
    all_steps: DataFrame,
    is_boundary: Column,
    *constant_columns: str,
) -> DataFrame:
    """Split recordings at boundary steps and aggregate each segment. A boundary step belongs to neither segment.

    ``constant_columns`` must be constant within a segment and are included in the output.
    """
    flagged_steps = all_steps.withColumn(
        "is_cut", F.coalesce(is_boundary, F.lit(False))
    )
    return (
        order.with_running_sum(
            flagged_steps, "cuts_so_far", F.col("is_cut").cast("int")
        )
        .groupBy(
            "activity_id",
            (F.col("cuts_so_far") + 1).cast("int").alias("segment_no"),
            *constant_columns,
        )
        .agg(
            F.min("id").alias("first_point_id"),
            F.max("id").alias("last_point_id"),
            F.count("*").alias("point_count"),
            first_non_null("date_time", "id").alias("start_time"),
            last_non_null("date_time", "id").alias("end_time"),
            sum_or_zero(F.when(~F.col("is_cut"), step_km())).alias("distance_km"),
        )
    )


def get_trip_endpoints(points: DataFrame) -> DataFrame:
    """Return each recording's ``valid_points`` count and its first (``start_*``) and last (``end_*``) valid position."""
    return (
        located(points)
        .groupBy("activity_id")
        .agg(
            F.count("*").alias("valid_points"),
            *(F.min_by(axis, "id").alias(f"start_{axis}") for axis in ("lat", "lon")),
            *(F.max_by(axis, "id").alias(f"end_{axis}") for axis in ("lat", "lon")),
        )
    )
