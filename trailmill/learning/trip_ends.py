"""Predicting where a trip will end from its first half.

The model has two parts. It learns how much further trips carry on in the direction that they have
taken, which gives a rough end. And it learns each user's haunts, the spots where their trips start
and end, and moves the rough end to the likeliest haunt around it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions import geo
from trailmill.functions.columns import floor_div
from trailmill.functions.grid import CUBE_COLUMNS, containing_cube, with_cubes_within
from trailmill.learning.forests import is_held_out
from trailmill.operators.steps import (
    rename_to_activity_id,
    located,
    recording_order,
    get_trip_endpoints,
)
from trailmill.scaling.joins import prepare_for_skew_join
from trailmill.scaling.scratch import materialize

MIN_POINTS = 10
# Trips are classed by the distance seen so far: scale s stands for about 2**s metres.
_SCALES = range(8, 16)
# Ends in one cube of this many metres are one haunt.
_DESTINATION_SIZE_M = 64.0
# The rough end is typically off by this share of the distance seen; haunts count up to twice as far.
_TYPICAL_ERROR_RATIO = 0.3


def predict_destinations(
    activities: DataFrame, points: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Predictions for the held-out trips, and their median error beside that of answering the last point seen."""
    trips = materialize(_split_trips_at_midpoint(activities, points))
    training = trips.filter(~is_held_out())
    held_out = trips.filter(is_held_out())
    rough = materialize(
        _extrapolate_destinations(held_out.drop("end", "end_lat", "end_lon"), training)
    )
    place = [F.coalesce(F.col("haunt")[axis], axis) for axis in geo.AXES]
    with_haunts = rough.join(
        _match_frequent_destinations(rough, training), "activity_id", "left"
    )
    guesses = with_haunts.select(
        "activity_id", *geo.vector_to_lat_lon(place, "predicted_")
    )
    scored = materialize(
        held_out.join(guesses, "activity_id").select(
            "activity_id",
            F.col("end_lat").alias("actual_lat"),
            F.col("end_lon").alias("actual_lon"),
            "predicted_lat",
            "predicted_lon",
            geo.distance_km(
                "end_lat", "end_lon", "predicted_lat", "predicted_lon"
            ).alias("error_km"),
            geo.distance_km("end_lat", "end_lon", "seen_lat", "seen_lon").alias(
                "baseline_km"
            ),
        )
    )
    errors = scored.agg(
        F.count("*").alias("held_out"),
        F.percentile_approx("error_km", 0.5).alias("median_error_km"),
        F.percentile_approx("baseline_km", 0.5).alias("baseline_error_km"),
    )
    return scored.drop("baseline_km"), errors


def _split_trips_at_midpoint(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Each long enough trip with its ``start``, the last point ``seen`` in its first half, and its ``end``."""
    numbered = recording_order(points).with_position(located(points), "position")
    halfway = numbered.select(
        "activity_id",
        "position",
        F.col("lat").alias("seen_lat"),
        F.col("lon").alias("seen_lon"),
    )
    scale = F.least(
        F.greatest(F.floor(F.log2(F.col("seen_m") + 1)), F.lit(_SCALES[0])),
        F.lit(_SCALES[-1]),
    )
    return (
        get_trip_endpoints(points)
        .filter(F.col("valid_points") >= MIN_POINTS)
        .join(
            rename_to_activity_id(activities).select("activity_id", "user_id"),
            "activity_id",
        )
        .join(halfway, "activity_id")
        # As a difference this is no join key, so the points keep the partitioning of their window.
        .filter(F.col("position") - floor_div("valid_points", 2) == 0)
        .withColumns(
            {
                name: geo.cartesian_struct(f"{name}_lat", f"{name}_lon")
                for name in ("start", "seen", "end")
            }
        )
        .withColumn("seen_m", geo.length(geo.offset("start", "seen")))
        .withColumn("scale", scale.cast("int"))
    )


def _extrapolate_destinations(trips: DataFrame, training: DataFrame) -> DataFrame:
    """Carry each trip on by the median stretch of training trips of its scale; by 1 if there are none."""
    stretch = F.try_divide(
        geo.dot(geo.offset("start", "seen"), geo.offset("seen", "end")),
        F.pow("seen_m", 2.0),
    )
    # In whole percent within fixed limits, an exact median has few different values to keep.
    percent = F.when(F.abs(stretch) < 5, F.rint(stretch * 100)).otherwise(
        F.signum(stretch) * 500
    )
    stretches = training.groupBy("scale").agg(
        (F.median(percent) / 100).alias("stretch")
    )
    onward = zip(geo.AXES, geo.offset("start", "seen"))
    return (
        trips.join(stretches, "scale", "left")
        .fillna({"stretch": 1.0})
        .withColumns(
            {
                axis: F.col("seen")[axis] + F.col("stretch") * step
                for axis, step in onward
            }
        )
        .select(
            "activity_id",
            "user_id",
            "scale",
            *geo.AXES,
            _typical_error_m().alias("miss_m"),
        )
    )


def _match_frequent_destinations(rough: DataFrame, training: DataFrame) -> DataFrame:
    """For each rough end, the user's haunt around it that weighs most by visits and nearness.

    Per scale the haunts of each cube merge into one, which has the visits of all and lies at their
    likeliest spot. So a lookup meets a bounded number of haunts however many a user has.
    """
    cube = containing_cube(F.pow(2.0, F.col("scale")) / 2)
    haunts = (
        training.select(
            "user_id", "activity_id", F.explode(F.array("start", "end")).alias("haunt")
        )
        .select("*", "haunt.*")
        .withColumns(containing_cube(_DESTINATION_SIZE_M))
        .groupBy("user_id", *CUBE_COLUMNS)
        .agg(
            F.count("*").alias("visits"),
            F.max(F.struct("activity_id", "haunt"))["haunt"].alias("haunt"),
        )
        .select(
            "user_id",
            "visits",
            "haunt",
            "haunt.*",
            F.explode(F.lit(list(_SCALES))).alias("scale"),
        )
        .withColumns(cube)
        .groupBy("user_id", "scale", *CUBE_COLUMNS)
        .agg(
            F.sum("visits").alias("all_visits"),
            F.max(F.struct("visits", "haunt"))["haunt"].alias("spot"),
        )
    )
    misses = geo.length(
        [F.col("spot")[axis] - F.col(axis) for axis in geo.AXES]
    ) / F.col("miss_m")
    weight = F.col("all_visits") * F.exp(-F.pow(misses, 2.0))
    return (
        with_cubes_within(rough, 2 * F.col("miss_m"), F.pow(2.0, F.col("scale")) / 2)
        .join(prepare_for_skew_join(haunts), ["user_id", "scale", *CUBE_COLUMNS])
        # A haunt must outweigh the chance that the trip ends somewhere new.
        .filter((misses <= 2) & (weight >= 0.5))
        .groupBy("activity_id")
        .agg(F.max(F.struct(weight, "spot"))["spot"].alias("haunt"))
    )


def _typical_error_m() -> Column:
    return _TYPICAL_ERROR_RATIO * F.least(
        F.col("seen_m") + _DESTINATION_SIZE_M, F.pow(2.0, F.col("scale") + 1)
    )
