"""Approximate distinct counts and quantiles from sketches, which can be merged without retaining their input.

Distinct counts use theta sketches. These retain the lowest hashes, so they are exact for small sets
and unaffected by input order or duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions.grid import CELL_COLUMNS, position_to_cell
from trailmill.functions.tracks import normalize_mode, has_speed, step_kmh
from trailmill.operators.cells import DISTRICT_DIGITS
from trailmill.operators.steps import rename_to_activity_id, located, owners, steps

ACTIVE_DAYS = 30
SPEED_PERCENTILES = (50, 90, 99)
# 2**13 hashes per sketch give a standard error of 1.1%.
_SKETCH_BITS = 13
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000


def cell_visitors(
    activities: DataFrame, points: DataFrame, digits: int = DISTRICT_DIGITS
) -> DataFrame:
    """Count points, users and activities per cell.

    Points are pre-aggregated to one row per activity and cell before the join, which makes the activity
    count exact at no extra cost. Only the user count needs a sketch.
    """
    return (
        located(points)
        .withColumns(position_to_cell(digits))
        .groupBy("activity_id", *CELL_COLUMNS)
        .count()
        .join(rename_to_activity_id(activities), "activity_id")
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.sum("count").alias("point_count"),
            F.theta_sketch_estimate(_user_theta_sketch()).alias("approx_users"),
            F.count("*").alias("approx_activities"),
        )
    )


def active_users(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return the point count and the daily and trailing 30-day active users for each date with points.

    Each daily sketch is merged into every rolling window that includes it, so user ids are scanned only once.
    """
    daily_stats = (
        points.groupBy("activity_id", F.col("date_time").cast("date").alias("day"))
        .count()
        .filter(F.col("day").isNotNull())
        .join(owners(activities), "activity_id")
        .groupBy("day")
        .agg(F.sum("count").alias("points"), _user_theta_sketch().alias("users"))
    )
    is_window_end = F.col("age") == 0
    return (
        daily_stats.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(ACTIVE_DAYS - 1)))
        )
        .groupBy(F.date_add("day", F.col("age")).alias("active_date"))
        .agg(
            F.max(F.when(is_window_end, F.col("points"))).alias("point_count"),
            F.max(F.when(is_window_end, F.theta_sketch_estimate("users"))).alias(
                "approx_users_1d"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("users", _SKETCH_BITS)).alias(
                f"approx_users_{ACTIVE_DAYS}d"
            ),
        )
        .filter(F.col("point_count").isNotNull())
    )


def speed_quantiles(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return the number of timed steps and their speed percentiles per transportation mode, including null."""
    quantiles = F.percentile_approx(
        "kmh",
        [percentile / 100 for percentile in SPEED_PERCENTILES],
        _QUANTILE_ACCURACY,
    )
    return (
        steps(points)
        .filter(has_speed())
        .select("activity_id", step_kmh().alias("kmh"))
        .join(
            rename_to_activity_id(activities).withColumn(
                "transportation_mode", normalize_mode()
            ),
            "activity_id",
        )
        .groupBy("transportation_mode")
        .agg(F.count("*").alias("step_count"), quantiles.alias("speeds"))
        .withColumns(
            {
                f"p{percentile}_kmh": F.col("speeds")[index]
                for index, percentile in enumerate(SPEED_PERCENTILES)
            }
        )
        .drop("speeds")
    )


def _user_theta_sketch() -> Column:
    # The sketch ignores empty strings as well as nulls. An empty string is a valid user id, so append a suffix.
    return F.theta_sketch_agg(F.concat("user_id", F.lit("/")), _SKETCH_BITS)
