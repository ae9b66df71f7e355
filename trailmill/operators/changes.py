"""Incremental updates to existing tables: append points, merge an incoming batch and purge deleted users."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill import schemas
from trailmill.functions.clock import day_number
from trailmill.functions.columns import ColumnOrName
from trailmill.operators.steps import rename_to_activity_id
from trailmill.scaling.joins import broadcast_if_small
from trailmill.scaling.numbering import with_offset


class StoredTables(NamedTuple):
    users: DataFrame
    activities: DataFrame
    points: DataFrame


def last_id(df: DataFrame) -> int:
    """Return the maximum ``id``, or 0 if the table is empty."""
    return df.agg(F.max("id")).first()[0] or 0


def with_point_counts(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return the activities, keyed by ``activity_id``, with a ``point_count`` column added."""
    point_counts = points.groupBy("activity_id").agg(F.count("*").alias("point_count"))
    return (
        rename_to_activity_id(activities)
        .join(point_counts, "activity_id", "left")
        .fillna({"point_count": 0})
    )


def with_sequential_ids(
    df: DataFrame, order: Sequence[ColumnOrName], after_id: int
) -> DataFrame:
    """Assign consecutive ``id`` values in the given order, starting at ``after_id + 1``."""
    return with_offset(df, "id", order).withColumn("id", F.col("id") + after_id + 1)


def feed_to_trackpoints(feed: DataFrame, after_id: int) -> DataFrame:
    """Deduplicate uploaded points and assign consecutive ids above ``after_id`` in recording order."""
    points = feed.select(
        "point_id", "activity_id", "lat", "lon", "altitude", "date_time"
    ).dropDuplicates(["point_id"])
    points_with_ids = with_sequential_ids(
        points, [F.asc_nulls_last("activity_id"), "point_id"], after_id
    )
    return points_with_ids.withColumn("date_days", day_number("date_time")).select(
        *schemas.TRACKPOINTS.columns
    )


def merge_users(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert users by id. A non-null incoming ``has_labels`` takes precedence; ``action`` records the outcome."""
    old = existing.withColumn("is_stored", F.lit(True))
    new = incoming.withColumnRenamed("has_labels", "is_listed")
    has_labels = F.coalesce("is_listed", "has_labels")
    action = F.when(F.col("is_stored").isNull(), "inserted").when(
        has_labels.eqNullSafe(F.col("has_labels")), "kept"
    )
    merged = old.join(new, "id", "full")
    return merged.select(
        "id",
        has_labels.alias("has_labels"),
        action.otherwise("updated").alias("action"),
    )


def merge_activities(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert activities by id. Matched rows retain only their existing mode; ``action`` records the outcome."""
    old = existing.alias("old")
    new = incoming.alias("new")
    is_incoming = F.col("new.id").isNotNull()
    columns = {
        name: F.when(is_incoming, F.col(f"new.{name}")).otherwise(F.col(f"old.{name}"))
        for name in old.columns
    }
    columns["transportation_mode"] = F.col("old.transportation_mode")
    columns["action"] = (
        F.when(~is_incoming, "kept")
        .when(F.col("old.id").isNull(), "inserted")
        .otherwise("replaced")
    )
    merged = old.join(new, F.col("old.id") == F.col("new.id"), "full")
    return merged.select(*(expr.alias(name) for name, expr in columns.items()))


def merge_points(
    existing: DataFrame, incoming_activities: DataFrame, incoming_points: DataFrame
) -> DataFrame:
    """Drop existing points that belong to the incoming activities, then append the incoming points."""
    unchanged_points = _drop_activity_points(incoming_activities, existing)
    return unchanged_points.unionByName(incoming_points.select(*existing.columns))


def drop_deleted_users(tables: StoredTables, user_dirs: DataFrame) -> StoredTables:
    """Drop users whose directory no longer exists, cascading the delete to their activities and points.

    Rows that were already orphaned do not belong to a deleted user, so they are retained.
    """
    active_user_ids = user_dirs.select(F.col("user_id").alias("id"))
    deleted_user_ids = broadcast_if_small(
        tables.users.join(active_user_ids, "id", "left_anti").select(
            F.col("id").alias("user_id")
        )
    )
    deleted_activities = tables.activities.join(
        deleted_user_ids, "user_id", "left_semi"
    )
    return StoredTables(
        tables.users.join(active_user_ids, "id", "left_semi"),
        tables.activities.join(deleted_user_ids, "user_id", "left_anti").select(
            *tables.activities.columns
        ),
        _drop_activity_points(deleted_activities, tables.points),
    )


def _drop_activity_points(activities: DataFrame, points: DataFrame) -> DataFrame:
    # Updates usually affect few activities, in which case broadcasting their ids avoids shuffling the points.
    activity_ids = broadcast_if_small(
        rename_to_activity_id(activities).select("activity_id")
    )
    return points.join(activity_ids, "activity_id", "left_anti").select(*points.columns)
