"""Jobs that compute user mobility metrics."""

from pyspark.sql import DataFrame, SparkSession

from trailmill.functions.tracks import GAP_SECONDS
from trailmill.operators import estimates, fleet, movement, rhythm, steps
from trailmill.sources.store import Store


def points_with_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join points to activities to add the user, transportation mode and start time."""
    store = Store(spark, data_dir)
    return steps.points_with_activity(store.activities, store.points)


def consecutive_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each point with the previous point in its activity, for computing step metrics."""
    return steps.consecutive_points(Store(spark, data_dir).points)


def activity_summaries(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Compute each activity's point count, duration, distance, altitude gain, maximum time step and gap flag."""
    store = Store(spark, data_dir)
    return movement.activity_summaries(store.activities, store.points, gap_seconds)


def distance_by_user_year_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up distance in km by user, year and mode, with subtotals at each level."""
    store = Store(spark, data_dir)
    return movement.distance_rollup(store.activities, store.points)


def user_profiles(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Compute each user's activity count, hours, distance, altitude gain, activities with gaps and most used mode."""
    store = Store(spark, data_dir)
    return movement.build_user_profiles(
        store.users, store.activities, store.points, gap_seconds
    )


def monthly_mode_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transportation mode's share of activities per month."""
    return movement.monthly_mode_share(Store(spark, data_dir).activities)


def radius_of_gyration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the root mean square distance of each user's points from their centroid."""
    store = Store(spark, data_dir)
    return movement.radius_of_gyration(store.activities, store.points)


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and 30-day active users from sketches."""
    store = Store(spark, data_dir)
    return estimates.active_users(store.activities, store.points)


def approx_speed_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of step speeds for each mode."""
    store = Store(spark, data_dir)
    return estimates.speed_quantiles(store.activities, store.points)


def travel_rhythms(
    spark: SparkSession, data_dir: str, *, harmonics: int = rhythm.HARMONICS
) -> DataFrame:
    """Find the dominant period (e.g. daily or weekly) of each user's start times and its statistical significance."""
    return rhythm.find_dominant_periods(Store(spark, data_dir).activities, harmonics)


def minimum_taxi_fleet(
    spark: SparkSession,
    data_dir: str,
    *,
    kmh: float = fleet.DEADHEAD_KMH,
    trips_per_task: int = fleet.TRIPS_PER_TASK
) -> DataFrame:
    """Compute the minimum taxi fleet needed to serve each day's trips, with a schedule for each taxi."""
    store = Store(spark, data_dir)
    return fleet.plan_fleet(store.activities, store.points, kmh, trips_per_task)
