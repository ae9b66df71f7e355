"""Spatial join of track points to districts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.geo import is_valid_position
from trailmill.operators.steps import owners
from trailmill.scaling.polygons import PolygonIndex

DISTRICT_KEYS = ["layer", "district_id"]
_COUNT_COLUMNS = ["point_count", "activity_count", "user_count"]


def point_districts(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return ``(layer, district_id, point_id, activity_id)`` for each valid point and each polygon containing it.

    Points on a boundary count as inside. Vertices with a null or an invalid position are dropped from their ring.
    """
    index = PolygonIndex(polygons.dropna().filter(is_valid_position()), DISTRICT_KEYS)
    positions = points.filter(is_valid_position()).select(
        F.col("id").alias("point_id"), "activity_id", "lat", "lon"
    )
    return index.containing(positions).drop("lat", "lon")


def district_counts(
    activities: DataFrame, district_points: DataFrame, polygons: DataFrame
) -> DataFrame:
    """Count points, activities and users per district from ``point_districts`` output; empty districts get zeros."""
    counts = (
        district_points.groupBy(*DISTRICT_KEYS, "activity_id")
        .count()
        .join(owners(activities), "activity_id", "left")
        .groupBy(*DISTRICT_KEYS)
        .agg(F.sum("count"), F.count("activity_id"), F.count_distinct("user_id"))
        .toDF(*DISTRICT_KEYS, *_COUNT_COLUMNS)
    )
    return (
        polygons.select(*DISTRICT_KEYS)
        .dropna()
        .distinct()
        .join(counts, DISTRICT_KEYS, "left")
        .fillna(0, _COUNT_COLUMNS)
    )
