"""Interval-based label matching, for recordings that no label matches exactly."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions.clock import epoch_seconds
from trailmill.functions.tracks import normalize_mode
from trailmill.operators.labels import deduplicate_labels
from trailmill.operators.steps import (
    rename_to_activity_id,
    owners,
    filter_recorded_points,
    recording_order,
    split_into_segments,
)
from trailmill.scaling.intervals import (
    MIN_BUCKET_BITS,
    join_by_bucket,
    prune_intervals_by_rank,
)
from trailmill.scaling.joins import prepare_for_skew_join
from trailmill.scaling.overlaps import find_longest_overlaps
from trailmill.scaling.scratch import materialize
from trailmill.scaling.sequences import OrderedGroups


def with_covering_label(
    points: DataFrame, activities: DataFrame, labels: DataFrame
) -> DataFrame:
    """Add the ``line_no`` and ``label_mode`` of the user's first label that contains each point's timestamp, if any.

    Labels are looked up per activity and time bucket, since there are far fewer of those than points.
    The points then need only a single join, followed by a filter on their bucket's short candidate list.
    """
    intervals = _label_spans(labels).filter(F.col("start") <= F.col("end"))
    pruned_intervals = materialize(
        prune_intervals_by_rank(intervals, ["user_id"], "label")
    )
    bucketed_points = points.withColumn(
        "second", epoch_seconds("date_time")
    ).withColumn("slot", F.shiftright("second", MIN_BUCKET_BITS))
    buckets = (
        bucketed_points.groupBy("activity_id", "slot")
        .agg(F.min("second").alias("earliest"), F.max("second").alias("latest"))
        .join(owners(activities), "activity_id")
    )
    candidates = (
        join_by_bucket(buckets, "earliest", pruned_intervals, ["user_id"])
        .filter(
            (F.col("start") <= F.col("latest")) & (F.col("earliest") <= F.col("end"))
        )
        .groupBy("activity_id", "slot")
        .agg(F.collect_list(F.struct("label", "start", "end")).alias("choices"))
    )
    covering_labels = F.filter(
        "choices",
        lambda candidate: F.col("second").between(candidate.start, candidate.end),
    )
    return (
        bucketed_points.join(
            prepare_for_skew_join(candidates), ["activity_id", "slot"], "left"
        )
        .withColumn("label", F.array_min(covering_labels)["label"])
        .select(*points.columns, "label.line_no", "label.label_mode")
    )


def trip_legs(points: DataFrame, activities: DataFrame, labels: DataFrame) -> DataFrame:
    """Split each recording into legs wherever the label mode changes. Unlabeled segments also count as legs."""
    labeled_points = with_covering_label(
        filter_recorded_points(points), activities, labels
    ).withColumn("mode", normalize_mode("label_mode"))
    is_mode_change = F.col("prev_id").isNotNull() & ~F.col("mode").eqNullSafe(
        F.col("prev_mode")
    )

    def split_into_legs(order: OrderedGroups, df: DataFrame) -> DataFrame:
        return split_into_segments(
            order,
            order.with_previous(df, ["id", "mode", "lat", "lon"]),
            is_mode_change,
            "mode",
        )

    recordings = recording_order(points)
    return recordings.apart(
        recordings.settle(labeled_points), split_into_legs
    ).withColumnRenamed("segment_no", "leg_no")


def best_overlap_labels(activities: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the user's longest-overlapping label for each activity that has one, breaking ties by lowest line number."""
    trips = rename_to_activity_id(activities).select(
        "user_id", "activity_id", *_epoch_bounds("start_date_time", "end_date_time")
    )
    has_positive_duration = F.col("start") < F.col("end")
    candidates = materialize(
        _label_spans(deduplicate_labels(labels)).filter(has_positive_duration)
    )
    return find_longest_overlaps(
        trips.dropna().filter(has_positive_duration), candidates, ["user_id"]
    ).select(
        "activity_id",
        "offer.label.*",
        F.col("overlap").alias("overlap_seconds"),
        (F.col("overlap") / (F.col("end") - F.col("start"))).alias("coverage"),
        (
            (F.col("start") == F.col("offer.start"))
            & (F.col("end") == F.col("offer.end"))
        ).alias("is_exact"),
    )


def label_statuses(activities: DataFrame, labels: DataFrame) -> DataFrame:
    """Add a ``status`` to every label describing its exact-match outcome.

    The first applicable status is used:

    * ``reversed``: ends before it starts.
    * ``repeated``: has the same times and mode as the first label for that interval.
    * ``conflicting``: has the same times as that first label but a different mode.
    * ``matched``: matches one of the user's activities exactly.
    * ``inexact``: overlaps or touches one of the user's activities without matching any.
    * ``no_recording``: neither overlaps nor touches any of the user's activities.
    """
    labels = materialize(labels)
    interval_keys = ["user_id", "start_time", "end_time"]
    trips = activities.select("user_id", "start_date_time", "end_date_time").toDF(
        *interval_keys
    )
    trips = trips.dropna().filter(F.col("start_time") <= F.col("end_time"))
    trip_counts = materialize(_cumulative_trip_counts(trips, labels))
    status = (
        F.when(F.col("end_time") < F.col("start_time"), "reversed")
        .when(
            (F.col("line_no") > F.col("first_line_no"))
            & (F.col("mode") == F.col("first_mode")),
            "repeated",
        )
        .when(F.col("line_no") > F.col("first_line_no"), "conflicting")
        .when(F.col("is_trip"), "matched")
        .when(F.col("begun") > F.col("over"), "inexact")
        .otherwise("no_recording")
    )
    return (
        labels.join(
            prepare_for_skew_join(deduplicate_labels(labels)).toDF(
                *interval_keys, "first_line_no", "first_mode"
            ),
            interval_keys,
        )
        .join(
            prepare_for_skew_join(trips.distinct()).withColumn("is_trip", F.lit(True)),
            interval_keys,
            "left",
        )
        .join(
            trip_counts.select("user_id", F.col("time").alias("end_time"), "begun"),
            ["user_id", "end_time"],
        )
        .join(
            trip_counts.select("user_id", F.col("time").alias("start_time"), "over"),
            ["user_id", "start_time"],
        )
        .select(*labels.columns, status.alias("status"))
    )


def _cumulative_trip_counts(trips: DataFrame, labels: DataFrame) -> DataFrame:
    """Count the user's trips started by (``begun``) and ended before (``over``) each label boundary ``time``.

    The number of trips intersecting a label is ``begun`` at its end minus ``over`` at its start,
    which avoids a range join between labels and trips.
    """

    def to_boundary_events(intervals: DataFrame, weight: int) -> DataFrame:
        return intervals.select("user_id", "start_time", F.lit(weight), F.lit(0)).union(
            intervals.select("user_id", "end_time", F.lit(0), F.lit(weight))
        )

    events = (
        to_boundary_events(trips, 1)
        .union(to_boundary_events(labels, 0))
        .toDF("user_id", "time", "begins", "ends")
    )
    event_counts = events.groupBy("user_id", "time").agg(
        F.sum("begins").alias("begins"), F.sum("ends").alias("ends")
    )
    event_counts = materialize(event_counts.withColumn("second", epoch_seconds("time")))
    order = OrderedGroups.measure(event_counts, ["user_id"], "second")
    totals = order.with_running_sum(
        order.with_running_sum(event_counts, "begun", F.col("begins")),
        "ended",
        F.col("ends"),
    )
    return totals.select(
        "user_id", "time", "begun", (F.col("ended") - F.col("ends")).alias("over")
    )


def _label_spans(labels: DataFrame) -> DataFrame:
    label = F.struct("line_no", F.col("mode").alias("label_mode"))
    return labels.select(
        "user_id", label.alias("label"), *_epoch_bounds("start_time", "end_time")
    )


def _epoch_bounds(start_col: str, end_col: str) -> list[Column]:
    return [
        epoch_seconds(start_col).alias("start"),
        epoch_seconds(end_col).alias("end"),
    ]
