"""Movement metrics aggregated by activity, user, year, month and mode."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmill.functions import geo
from trailmill.functions.clock import SECONDS_PER_HOUR
from trailmill.functions.columns import sum_or_zero
from trailmill.functions.tracks import (
    GAP_SECONDS,
    METERS_PER_FOOT,
    duration_seconds,
    normalize_mode,
)
from trailmill.operators.questions import most_used_mode
from trailmill.operators.steps import located, with_activity_metrics, owners
from trailmill.scaling.joins import prepare_for_skew_join


def activity_summaries(
    activities: DataFrame, points: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Return one row per activity with its point count, duration, distance, elevation gain and longest time gap."""
    return (
        with_activity_metrics(activities, points)
        .fillna(0, ["point_count", "distance_km", "rise_feet"])
        .select(
            "activity_id",
            "user_id",
            "point_count",
            duration_seconds().alias("duration_seconds"),
            "distance_km",
            (F.col("rise_feet") * METERS_PER_FOOT).alias("meters_gained"),
            "max_step_seconds",
            F.coalesce(F.col("max_step_seconds") >= gap_seconds, F.lit(False)).alias(
                "is_invalid"
            ),
        )
    )


def distance_rollup(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Roll up activity count and distance by user, start year and mode; ``depth`` is a row's number of grouping keys."""
    keys = ["user_id", "start_year", "transportation_mode"]
    activity_distances = (
        with_activity_metrics(activities, points)
        .withColumns(
            {
                "start_year": F.year("start_date_time"),
                "transportation_mode": normalize_mode(),
            }
        )
        .select(*keys, F.lit(1).alias("activities"), "distance_km")
    )
    # A rollup of empty input has no grand total, so always include a zero-count placeholder row.
    placeholder = activities.sparkSession.range(0, 1, numPartitions=1).select(
        F.lit(0).alias("activities")
    )
    return (
        activity_distances.unionByName(placeholder, allowMissingColumns=True)
        .rollup(*keys)
        .agg(
            (len(keys) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("activities").alias("activity_count"),
            sum_or_zero("distance_km").alias("total_km"),
        )
        .filter((F.col("activity_count") > 0) | (F.col("depth") == 0))
        .select("depth", *keys, "activity_count", "total_km")
    )


def build_user_profiles(
    users: DataFrame,
    activities: DataFrame,
    points: DataFrame,
    gap_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Return one row per stored user with their activity totals (zero if none) and most frequent mode."""
    totals = (
        with_activity_metrics(activities, points)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("activity_count"),
            (F.sum(duration_seconds()) / SECONDS_PER_HOUR).alias("total_hours"),
            F.sum("distance_km").alias("total_km"),
            (F.sum("rise_feet") * METERS_PER_FOOT).alias("meters_gained"),
            F.count_if(F.col("max_step_seconds") >= gap_seconds).alias(
                "invalid_activity_count"
            ),
        )
    )
    return (
        users.select(F.col("id").alias("user_id"))
        .join(totals, "user_id", "left")
        .fillna(0)
        .join(
            most_used_mode(activities).toDF("user_id", "most_used_mode"),
            "user_id",
            "left",
        )
    )


def monthly_mode_share(activities: DataFrame) -> DataFrame:
    """Return activity and user counts, hours, mode share and month-over-month count change per month and mode."""
    monthly_totals = (
        activities.dropna(subset=["transportation_mode", "start_date_time"])
        .groupBy(
            F.trunc(F.col("start_date_time").cast("date"), "month").alias(
                "month_start"
            ),
            normalize_mode().alias("transportation_mode"),
        )
        .agg(
            F.count("*").alias("activity_count"),
            F.count_distinct("user_id").alias("user_count"),
            (sum_or_zero(duration_seconds()) / SECONDS_PER_HOUR).alias("total_hours"),
        )
    )
    month_index = F.year("month_start") * 12 + F.month("month_start")
    prev_month_window = (
        Window.partitionBy("transportation_mode")
        .orderBy(month_index)
        .rangeBetween(-1, -1)
    )
    count = F.col("activity_count")
    return monthly_totals.withColumns(
        {
            "share": count / F.sum(count).over(Window.partitionBy("month_start")),
            "count_change": count
            - F.coalesce(F.sum(count).over(prev_month_window), F.lit(0)),
        }
    )


def radius_of_gyration(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return the root-mean-square and maximum distance of each user's points from their centroid.

    The centroid is the direction of the summed position vectors. It is computed from per-activity
    sums and joined back by activity, so points are never shuffled by user.
    """
    positions = located(points).select("activity_id", "lat", "lon")
    axis_sums = [F.sum(axis).alias(axis) for axis in geo.AXES]
    centroids = (
        positions.withColumns(geo.cartesian())
        .groupBy("activity_id")
        .agg(*axis_sums)
        .join(owners(activities), "activity_id")
        .groupBy("user_id")
        .agg(*axis_sums)
        .select("user_id", *geo.vector_to_lat_lon(geo.AXES, "centre_"))
    )
    return (
        positions.join(
            owners(activities).join(prepare_for_skew_join(centroids), "user_id"),
            "activity_id",
        )
        .withColumn("km", geo.distance_km("lat", "lon", "centre_lat", "centre_lon"))
        .groupBy("user_id")
        .agg(
            F.count("*").alias("point_count"),
            F.round(F.sqrt(F.avg(F.col("km") * F.col("km"))), 3).alias("radius_km"),
            F.round(F.max("km"), 3).alias("farthest_km"),
        )
    )
