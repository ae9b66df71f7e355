"""Movement aggregations on a spatial grid. A cell is a position rounded to ``digits``: 2 is ~1 km, 3 is ~100 m."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmill.functions.clock import SECONDS_PER_HOUR
from trailmill.functions.geo import is_valid_position
from trailmill.functions.grid import (
    CELL_COLUMNS,
    unpack_cell_key,
    position_to_cell,
    position_key,
)
from trailmill.functions.tracks import (
    duration_seconds,
    normalize_mode,
    has_speed,
    step_km,
    step_seconds,
)
from trailmill.operators.steps import (
    rename_to_activity_id,
    located,
    owners,
    filter_points_by_activities,
    recording_order,
    get_trip_endpoints,
)
from trailmill.scaling.scratch import materialize
from trailmill.scaling.sequences import OrderedGroups

DISTRICT_DIGITS = 2
BLOCK_DIGITS = 3
ZOOM_DIGITS = (1, 2, 3)
ROAD_MODES = ("bus", "car", "taxi")
TOP_DESTINATIONS = 3
CORRIDOR_SHARE = 0.001


def build_heatmap(
    activities: DataFrame, points: DataFrame, zoom_digits: Sequence[int] = ZOOM_DIGITS
) -> DataFrame:
    """Count points, activities and users per cell at each zoom level, in a single scan of the points."""
    cells = [
        F.struct(F.lit(digits).alias("digits"), position_key(digits).alias("cell"))
        for digits in zoom_digits
    ]
    return (
        points.filter(is_valid_position())
        .select("activity_id", F.inline(F.array(*cells)))
        .groupBy("activity_id", "digits", "cell")
        .count()
        .join(owners(activities), "activity_id", "left")
        .groupBy("digits", "cell")
        .agg(
            F.sum("count").alias("point_count"),
            F.count("activity_id").alias("activity_count"),
            F.count_distinct("user_id").alias("user_count"),
        )
        .select(
            "digits",
            *unpack_cell_key("cell"),
            "point_count",
            "activity_count",
            "user_count",
        )
    )


def origin_destination_flows(
    activities: DataFrame, points: DataFrame, digits: int = DISTRICT_DIGITS
) -> DataFrame:
    """Aggregate trip count, user count and mean duration by origin cell, destination cell and transportation mode."""
    origin = position_to_cell(digits, "start_lat", "start_lon").values()
    destination = position_to_cell(digits, "end_lat", "end_lon").values()
    route_columns = dict(
        zip(["from_lat", "from_lon", "to_lat", "to_lon"], [*origin, *destination])
    )
    return (
        get_trip_endpoints(points)
        .filter(F.col("valid_points") >= 2)
        .join(rename_to_activity_id(activities), "activity_id")
        .withColumns({**route_columns, "transportation_mode": normalize_mode()})
        .groupBy(*route_columns, "transportation_mode")
        .agg(
            F.count("*").alias("trip_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.avg(duration_seconds()).alias("avg_seconds"),
        )
    )


def top_destinations(
    activities: DataFrame,
    points: DataFrame,
    k: int = TOP_DESTINATIONS,
    digits: int = BLOCK_DIGITS,
) -> DataFrame:
    """Return each user's top ``k`` destination cells by trip count, with the share of their trips ending in each."""
    trip_counts = materialize(
        get_trip_endpoints(points)
        .join(owners(activities), "activity_id")
        .withColumns(position_to_cell(digits, "end_lat", "end_lon"))
        .groupBy("user_id", *CELL_COLUMNS)
        .agg(F.count("*").alias("trip_count"))
    )
    # Spark pushes the per-user top-k limit below the shuffle, but only if no total is computed over the same window.
    rank = F.row_number().over(
        Window.partitionBy("user_id").orderBy(F.desc("trip_count"), *CELL_COLUMNS)
    )
    return (
        trip_counts.withColumn("cell_rank", rank)
        .filter(F.col("cell_rank") <= k)
        .join(
            trip_counts.groupBy("user_id").agg(F.sum("trip_count").alias("trips")),
            "user_id",
        )
        .select(
            "user_id",
            "cell_rank",
            *CELL_COLUMNS,
            "trip_count",
            (F.col("trip_count") / F.col("trips")).alias("share"),
        )
    )


def road_speeds(
    activities: DataFrame,
    points: DataFrame,
    modes: Sequence[str] = ROAD_MODES,
    digits: int = DISTRICT_DIGITS,
) -> DataFrame:
    """Compute mean road traffic speed, grouped by each step's starting cell and hour of day."""
    road_activities = activities.filter(normalize_mode().isin(*modes))
    return (
        recording_order(points)
        .with_previous(
            filter_points_by_activities(road_activities, points),
            ["lat", "lon", "date_time"],
        )
        .filter(has_speed())
        .withColumns(
            {
                **position_to_cell(digits, "prev_lat", "prev_lon"),
                "hour_of_day": F.hour("prev_date_time"),
            }
        )
        .groupBy(*CELL_COLUMNS, "hour_of_day")
        .agg(
            F.count("*").alias("step_count"),
            (F.sum(step_km()) / (F.sum(step_seconds()) / SECONDS_PER_HOUR)).alias(
                "speed_kmh"
            ),
        )
    )


def cell_entries(order: OrderedGroups, positions: DataFrame, digits: int) -> DataFrame:
    """Return the positions where a recording enters a new ``cell``, with the preceding ``prev_cell``, if any."""
    with_cells = order.with_previous(
        positions.withColumn("cell", position_key(digits)), ["cell"]
    )
    return with_cells.filter(~F.col("cell").eqNullSafe(F.col("prev_cell")))


def transitions(points: DataFrame, digits: int = DISTRICT_DIGITS) -> DataFrame:
    """Count cell-to-cell transitions and compute the probability of each given its source cell."""
    entries = cell_entries(recording_order(points), located(points), digits)
    return (
        entries.filter(F.col("prev_cell").isNotNull())
        .groupBy("prev_cell", "cell")
        .agg(F.count("*").alias("move_count"))
        .select(
            *unpack_cell_key("prev_cell", ["from_lat", "from_lon"]),
            *unpack_cell_key("cell", ["to_lat", "to_lon"]),
            "move_count",
            (
                F.col("move_count")
                / F.sum("move_count").over(Window.partitionBy("prev_cell"))
            ).alias("probability"),
        )
    )


def frequent_corridors(
    points: DataFrame, min_share: float = CORRIDOR_SHARE, digits: int = DISTRICT_DIGITS
) -> DataFrame:
    """Find three-cell sequences that account for at least ``min_share`` of all three-cell traversals.

    The grid bounds the number of distinct sequences, so partial aggregates stay small and counts can be exact.
    """

    def build_cell_sequences(order: OrderedGroups, df: DataFrame) -> DataFrame:
        return order.with_previous(cell_entries(order, df, digits), ["prev_cell"])

    corridor_counts = materialize(
        recording_order(points)
        .apart(located(points), build_cell_sequences)
        .filter(F.col("prev_prev_cell").isNotNull())
        .groupBy("prev_prev_cell", "prev_cell", "cell")
        .agg(F.count("*").alias("approx_passages"))
    )
    return corridor_counts.select(
        *unpack_cell_key("prev_prev_cell", ["lat_1", "lon_1"]),
        *unpack_cell_key("prev_cell", ["lat_2", "lon_2"]),
        *unpack_cell_key("cell", ["lat_3", "lon_3"]),
        "approx_passages",
        corridor_counts.agg(F.sum("approx_passages")).scalar().alias("total_passages"),
    ).filter(F.col("approx_passages") / F.col("total_passages") >= min_share)
