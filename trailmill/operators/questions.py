"""Queries for the eleven standard questions about the store, and a report that combines their results.

Ties are always broken by ascending key, nulls last, so that results are deterministic.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions.clock import SECONDS_PER_HOUR, in_year
from trailmill.functions.columns import (
    ColumnOrName,
    to_column,
    rounded_ratio,
    sum_or_zero,
)
from trailmill.functions.grid import cell_index
from trailmill.functions.tracks import (
    GAP_SECONDS,
    METERS_PER_FOOT,
    duration_seconds,
    normalize_mode,
    step_km,
)
from trailmill.operators.steps import (
    rename_to_activity_id,
    with_activity_metrics,
    filter_points_by_activities,
    steps,
)
from trailmill.scaling.concurrent import run_concurrently
from trailmill.scaling.scratch import materialize

# Default parameters for the standard questions.
TOP_USERS = 20
RIDE_MODE = "taxi"
DISTANCE_USER = "112"
DISTANCE_YEAR = 2008
DISTANCE_MODE = "walk"
SITE_LAT = 39.91
SITE_LON = 116.397
SITE_DIGITS = 3


def dataset_counts(
    users: DataFrame, activities: DataFrame, points: DataFrame
) -> DataFrame:
    """Return a single row with the row count of each table."""
    tables = {
        "user_count": users,
        "activity_count": activities,
        "trackpoint_count": points,
    }
    tagged = reduce(
        DataFrame.union,
        (df.select(F.lit(name).alias("table")) for name, df in tables.items()),
    )
    return tagged.agg(
        *(F.count_if(F.col("table") == name).alias(name) for name in tables)
    )


def activities_per_user(activities: DataFrame) -> DataFrame:
    return activities.groupBy("user_id").agg(F.count("*").alias("activity_count"))


def avg_activities_per_user(activities: DataFrame) -> DataFrame:
    """Return a single row with the mean activity count of users with at least one activity, rounded to 4 decimals."""
    average = rounded_ratio(F.sum("activity_count"), F.count("*"), 4)
    return activities_per_user(activities).agg(average.alias("avg_activities"))


def top_users_by_activity_count(activities: DataFrame, n: int = TOP_USERS) -> DataFrame:
    return _sort_by_measure(
        activities_per_user(activities), "activity_count", "user_id"
    ).limit(n)


def users_by_mode(activities: DataFrame, mode: str = RIDE_MODE) -> DataFrame:
    """Return the users who have used the given transportation mode."""
    return _sorted_users(
        activities.filter(normalize_mode() == normalize_mode(F.lit(mode)))
    )


def mode_counts(activities: DataFrame) -> DataFrame:
    """Count activities per transportation mode, most frequent first."""
    counts = (
        _filter_and_normalize_modes(activities)
        .groupBy("transportation_mode")
        .agg(F.count("*").alias("activity_count"))
    )
    return _sort_by_measure(counts, "activity_count", "transportation_mode")


def yearly_totals(activities: DataFrame) -> DataFrame:
    """Return the activity count and total hours per year. Each activity is attributed entirely to its start year."""
    return activities.groupBy(F.year("start_date_time").alias("year")).agg(
        F.count("*").alias("activity_count"),
        rounded_ratio(F.sum(duration_seconds()), F.lit(SECONDS_PER_HOUR), 2).alias(
            "total_hours"
        ),
    )


def top_year(activities: DataFrame, measure: str) -> DataFrame:
    """Return the year with the highest ``measure``, either ``activity_count`` or ``total_hours``."""
    return _sort_by_measure(
        yearly_totals(activities).select("year", measure), measure, "year"
    ).limit(1)


def compare_top_years(activities: DataFrame) -> DataFrame:
    """Return a single row with the top year by activity count, the top year by hours, and whether they match."""

    def top_year_by(measure: str) -> Column:
        sort_key = F.struct(
            F.col(measure).isNull(),
            -F.col(measure),
            F.col("year").isNull(),
            F.col("year"),
        )
        return F.min_by("year", sort_key)

    top_years = yearly_totals(activities).agg(
        top_year_by("activity_count").alias("activities_year"),
        F.max("activity_count").alias("activity_count"),
        top_year_by("total_hours").alias("hours_year"),
        F.max("total_hours").alias("total_hours"),
    )
    return top_years.withColumn(
        "same_year", F.col("activities_year").eqNullSafe(F.col("hours_year"))
    )


def total_distance(
    activities: DataFrame,
    points: DataFrame,
    user_id: str = DISTANCE_USER,
    year: int = DISTANCE_YEAR,
    mode: str = DISTANCE_MODE,
) -> DataFrame:
    """Return a single row with the total kilometres of a user's activities for the given mode and start year."""
    matching_activities = activities.filter(
        (F.col("user_id") == user_id)
        & in_year("start_date_time", year)
        & (normalize_mode() == normalize_mode(F.lit(mode)))
    )
    activity_steps = steps(
        filter_points_by_activities(matching_activities, points), ["lat", "lon"]
    )
    return activity_steps.agg(F.round(sum_or_zero(step_km()), 2).alias("total_km"))


def compute_user_step_totals(
    activities: DataFrame, points: DataFrame, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Per user, sum altitude gain in feet (null if no step is measurable) and count activities with a recording gap."""
    return (
        with_activity_metrics(activities, points)
        .groupBy("user_id")
        .agg(
            F.sum("rise_feet").alias("rise_feet"),
            F.count_if(F.col("max_step_seconds") >= gap_seconds).alias(
                "invalid_activity_count"
            ),
        )
    )


def top_altitude_gain(step_totals: DataFrame, n: int = TOP_USERS) -> DataFrame:
    """Return the top users by altitude gain in ``compute_user_step_totals``, ranked in whole feet, reported in metres."""
    top_users = _sort_by_measure(
        step_totals.dropna(subset="rise_feet"), "rise_feet", "user_id"
    ).limit(n)
    return top_users.select(
        "user_id",
        F.round(F.col("rise_feet") * METERS_PER_FOOT, 2).alias("total_meters_gained"),
    )


def invalid_activity_counts(step_totals: DataFrame) -> DataFrame:
    """Return the users in ``compute_user_step_totals`` with recording gaps, by descending invalid activity count."""
    counts = step_totals.select("user_id", "invalid_activity_count").filter(
        F.col("invalid_activity_count") > 0
    )
    return _sort_by_measure(counts, "invalid_activity_count", "user_id")


def users_in_cell(
    activities: DataFrame,
    points: DataFrame,
    lat: float = SITE_LAT,
    lon: float = SITE_LON,
    digits: int = SITE_DIGITS,
) -> DataFrame:
    """Return the users with a point that matches the given position to ``digits`` decimal places."""

    def is_same_cell(axis: str, degrees: float) -> Column:
        # The range predicate is logically redundant, but unlike the rounded comparison it enables data skipping.
        in_range = F.col(axis).between(
            degrees - 2 * 10.0**-digits, degrees + 2 * 10.0**-digits
        )
        return in_range & (
            cell_index(axis, digits) == cell_index(F.lit(float(degrees)), digits)
        )

    activity_ids = (
        points.filter(is_same_cell("lat", lat) & is_same_cell("lon", lon))
        .select("activity_id")
        .distinct()
    )
    return _sorted_users(
        rename_to_activity_id(activities).join(activity_ids, "activity_id", "left_semi")
    )


def most_used_mode(activities: DataFrame) -> DataFrame:
    """Return each user's most frequent transportation mode, omitting users with no labelled activity."""
    top_mode = F.min_by(
        "transportation_mode", F.struct(-F.col("count"), "transportation_mode")
    )
    counts = (
        _filter_and_normalize_modes(activities)
        .groupBy("user_id", "transportation_mode")
        .count()
    )
    return counts.groupBy("user_id").agg(
        top_mode.alias("most_used_transportation_mode")
    )


def mobility_report(
    users: DataFrame, activities: DataFrame, points: DataFrame
) -> DataFrame:
    """Return the answers to all questions as ``(question, item, detail, amount)`` rows.

    The two queries that need every step share a single pass over the points.
    """
    step_totals, distance = run_concurrently(
        lambda: materialize(compute_user_step_totals(activities, points)),
        lambda: total_distance(activities, points),
    )
    answers = [
        _explode_answers(
            dataset_counts(users, activities, points),
            _answer_struct(F.lit("users"), amount="user_count"),
            _answer_struct(F.lit("activities"), amount="activity_count"),
            _answer_struct(F.lit("trackpoints"), amount="trackpoint_count"),
        ),
        _explode_answers(
            avg_activities_per_user(activities), _answer_struct(amount="avg_activities")
        ),
        _explode_answers(
            top_users_by_activity_count(activities),
            _answer_struct("user_id", amount="activity_count"),
        ),
        _explode_answers(users_by_mode(activities), _answer_struct("user_id")),
        _explode_answers(
            mode_counts(activities),
            _answer_struct("transportation_mode", amount="activity_count"),
        ),
        _explode_answers(
            compare_top_years(activities),
            _answer_struct(
                F.lit("most_activities"), "activities_year", "activity_count"
            ),
            _answer_struct(F.lit("most_hours"), "hours_year", "total_hours"),
            _answer_struct(F.lit("same_year"), "same_year"),
        ),
        _explode_answers(distance, _answer_struct(amount="total_km")),
        _explode_answers(
            top_altitude_gain(step_totals),
            _answer_struct("user_id", amount="total_meters_gained"),
        ),
        _explode_answers(
            invalid_activity_counts(step_totals),
            _answer_struct("user_id", amount="invalid_activity_count"),
        ),
        _explode_answers(users_in_cell(activities, points), _answer_struct("user_id")),
        _explode_answers(
            most_used_mode(activities),
            _answer_struct("user_id", "most_used_transportation_mode"),
        ),
    ]
    numbered_answers = (
        df.select(F.lit(number).alias("question"), "*")
        for number, df in enumerate(answers, 1)
    )
    return reduce(DataFrame.unionByName, numbered_answers)


def _answer_struct(
    item: ColumnOrName | None = None,
    detail: ColumnOrName | None = None,
    amount: ColumnOrName | None = None,
) -> Column:
    fields = [
        ("item", item, "string"),
        ("detail", detail, "string"),
        ("amount", amount, "double"),
    ]
    return F.struct(
        *(
            F.lit(to_column(value)).cast(data_type).alias(name)
            for name, value, data_type in fields
        )
    )


def _explode_answers(df: DataFrame, *answers: Column) -> DataFrame:
    return df.select(F.inline(F.array(*answers)))


def _filter_and_normalize_modes(activities: DataFrame) -> DataFrame:
    return activities.filter(F.col("transportation_mode").isNotNull()).withColumn(
        "transportation_mode", normalize_mode()
    )


def _sort_by_measure(df: DataFrame, measure: str, tiebreaker: str) -> DataFrame:
    return df.orderBy(F.desc_nulls_last(measure), F.asc_nulls_last(tiebreaker))


def _sorted_users(activities: DataFrame) -> DataFrame:
    return activities.select("user_id").distinct().orderBy(F.asc_nulls_last("user_id"))
