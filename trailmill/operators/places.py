"""Spatial joins between track points and places."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.columns import first_non_null, is_finite, last_non_null
from trailmill.functions.geo import is_valid_position
from trailmill.operators.steps import rename_to_activity_id, located, recording_order
from trailmill.scaling.proximity import CircleIndex, find_nearest_sites
from trailmill.scaling.sequences import OrderedGroups


def filter_valid_places(places: DataFrame) -> DataFrame:
    """Return the places that have a valid centre and a finite radius."""
    return places.filter(is_valid_position() & is_finite("radius_m"))


def build_place_index(places: DataFrame) -> CircleIndex:
    """Build a spatial index of the valid places."""
    centre_cols = F.col("lat").alias("centre_lat"), F.col("lon").alias("centre_lon")
    return CircleIndex(
        filter_valid_places(places).select("place_id", *centre_cols, "radius_m")
    )


def place_visits(
    activities: DataFrame, points: DataFrame, places: DataFrame
) -> DataFrame:
    """Return one row per visit: a run of an activity's consecutive valid points inside a place."""
    place_index = build_place_index(places)

    def add_row_numbers(order: OrderedGroups, df: DataFrame) -> DataFrame:
        points_in_places = place_index.containing(order.with_position(df, "position"))
        return order.within("place_id").with_position(
            points_in_places, "position_inside"
        )

    return (
        recording_order(points)
        .apart(located(points), add_row_numbers)
        # Gaps and islands: the row number difference is constant while the recording stays inside a place.
        .groupBy(
            "activity_id",
            "place_id",
            (F.col("position") - F.col("position_inside")).alias("visit"),
        )
        .agg(
            F.min("id").alias("first_point_id"),
            F.count("*").alias("point_count"),
            first_non_null("date_time", "id").alias("entered_at"),
            last_non_null("date_time", "id").alias("left_at"),
        )
        .join(rename_to_activity_id(activities), "activity_id")
        .select(
            "place_id",
            "first_point_id",
            "activity_id",
            "user_id",
            "point_count",
            "entered_at",
            "left_at",
        )
    )


def nearest_place(points: DataFrame, places: DataFrame) -> DataFrame:
    """Match every valid point to the place with the nearest centre, with no distance limit."""
    centres = places.filter(is_valid_position()).select(
        F.col("place_id").alias("site_id"), "lat", "lon"
    )
    nearest = find_nearest_sites(
        points.filter(is_valid_position()).select("id", "lat", "lon"), centres
    )
    return nearest.toDF("point_id", "place_id", "distance_m")
