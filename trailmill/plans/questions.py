"""Jobs that answer the standard questions about stored users, activities and track points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.functions.tracks import GAP_SECONDS
from trailmill.operators import questions
from trailmill.sources.store import Store


def mobility_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer all eleven standard questions in one run, as rows of question, item, detail and amount."""
    store = Store(spark, data_dir)
    return questions.mobility_report(store.users, store.activities, store.points)


def dataset_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored users, activities and track points."""
    store = Store(spark, data_dir)
    return questions.dataset_counts(store.users, store.activities, store.points)


def avg_activities_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average activity count per user, excluding users with no activities."""
    return questions.avg_activities_per_user(Store(spark, data_dir).activities)


def top_users_by_activity_count(
    spark: SparkSession, data_dir: str, *, n: int = questions.TOP_USERS
) -> DataFrame:
    """Return the top ``n`` users by activity count."""
    return questions.top_users_by_activity_count(Store(spark, data_dir).activities, n)


def users_by_mode(
    spark: SparkSession, data_dir: str, *, mode: str = questions.RIDE_MODE
) -> DataFrame:
    """List the users who have used the given transportation mode (case-insensitive)."""
    return questions.users_by_mode(Store(spark, data_dir).activities, mode)


def mode_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled activities by transportation mode, most frequent first."""
    return questions.mode_counts(Store(spark, data_dir).activities)


def top_year_by_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year in which the most activities started."""
    return questions.top_year(Store(spark, data_dir).activities, "activity_count")


def top_year_by_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year with the most recorded hours."""
    return questions.top_year(Store(spark, data_dir).activities, "total_hours")


def compare_top_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the year with the most activities also has the most recorded hours."""
    return questions.compare_top_years(Store(spark, data_dir).activities)


def total_distance(
    spark: SparkSession,
    data_dir: str,
    *,
    user_id: str = questions.DISTANCE_USER,
    year: int = questions.DISTANCE_YEAR,
    mode: str = questions.DISTANCE_MODE,
) -> DataFrame:
    """Compute the total distance in kilometres for the given user, year and transportation mode."""
    store = Store(spark, data_dir)
    return questions.total_distance(store.activities, store.points, user_id, year, mode)


def top_altitude_gain(
    spark: SparkSession, data_dir: str, *, n: int = questions.TOP_USERS
) -> DataFrame:
    """Return the top ``n`` users by altitude gain in metres, excluding steps to or from an unknown altitude."""
    store = Store(spark, data_dir)
    return questions.top_altitude_gain(
        questions.compute_user_step_totals(store.activities, store.points), n
    )


def invalid_activity_counts(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Count each user's activities with a gap of at least ``gap_seconds`` between consecutive points."""
    store = Store(spark, data_dir)
    return questions.invalid_activity_counts(
        questions.compute_user_step_totals(store.activities, store.points, gap_seconds)
    )


def users_in_cell(
    spark: SparkSession,
    data_dir: str,
    *,
    lat: float = questions.SITE_LAT,
    lon: float = questions.SITE_LON,
    digits: int = questions.SITE_DIGITS,
) -> DataFrame:
    """List the users with a track point at the given coordinates, rounded to ``digits`` decimal places."""
    store = Store(spark, data_dir)
    return questions.users_in_cell(store.activities, store.points, lat, lon, digits)


def most_used_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's most used transportation mode by activity count."""
    return questions.most_used_mode(Store(spark, data_dir).activities).orderBy(
        F.asc_nulls_last("user_id")
    )
