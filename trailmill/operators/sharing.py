"""GeoJSON export of recordings and privacy masking for data releases."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions.clock import (
    SECONDS_PER_HOUR,
    epoch_seconds,
    from_epoch_seconds,
)
from trailmill.functions.columns import floor_div
from trailmill.functions.geo import distance_m, is_valid_position
from trailmill.functions.grid import CELL_COLUMNS, position_to_cell
from trailmill.operators.cells import BLOCK_DIGITS
from trailmill.operators.steps import (
    rename_to_activity_id,
    located,
    owners,
    recording_order,
    filter_timed_points,
    get_trip_endpoints,
)
from trailmill.scaling.joins import prepare_for_skew_join
from trailmill.scaling.scratch import materialize
from trailmill.scaling.sequences import OrderedGroups

TRIP_END_RADIUS_M = 200.0
MIN_USERS_PER_CELL = 5
RELEASED_COLUMNS = ("trip_token", "seq", *CELL_COLUMNS, "hour_start")

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss",
}
_FEATURE_SCHEMA = """geometry struct<type: string, coordinates: string>, properties struct<
    activity_id: string, part_no: int, user_id: string, transportation_mode: string, times: array<timestamp_ntz>>"""


def build_geojson_features(activities: DataFrame, points: DataFrame) -> DataFrame:
    """Split recordings at the antimeridian and serialize each part as a GeoJSON feature in ``value``.

    Each feature is written on a single line, so a part must fit in the memory of one task.
    """

    def assign_part_numbers(order: OrderedGroups, df: DataFrame) -> DataFrame:
        is_part_start = F.coalesce(
            F.abs(F.col("lon") - F.col("prev_lon")) > 180, F.lit(True)
        )
        return order.with_running_sum(
            order.with_previous(df, ["lon"]), "part_no", is_part_start.cast("int")
        )

    def to_feature_json(geometry_type: str, coordinates: Column) -> Column:
        geometry = F.struct(
            F.lit(geometry_type).alias("type"), coordinates.alias("coordinates")
        ).alias("geometry")
        id_string = F.col("activity_id").cast("string").alias("activity_id")
        times = F.col("fixes.date_time")
        properties = F.struct(
            id_string, "part_no", "user_id", "transportation_mode", times.alias("times")
        )
        return F.to_json(
            F.struct(
                F.lit("Feature").alias("type"), geometry, properties.alias("properties")
            ),
            _JSON_OPTIONS,
        )

    positions = F.transform("fixes", lambda point: F.array(point["lon"], point["lat"]))
    value = F.when(
        F.size("fixes") == 1, to_feature_json("Point", positions[0])
    ).otherwise(to_feature_json("LineString", positions))
    return (
        recording_order(points)
        .apart(located(points), assign_part_numbers)
        .groupBy("activity_id", "part_no")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("id", "lon", "lat", "date_time"))
            ).alias("fixes")
        )
        .join(rename_to_activity_id(activities), "activity_id")
        .select(value.alias("value"))
    )


def parse_geojson_positions(features: DataFrame) -> DataFrame:
    """Parse ``build_geojson_features`` output into one row per position, with properties; ``seq`` continues across parts."""
    parts = features.select(
        F.inline(F.array(F.from_json("value", _FEATURE_SCHEMA, _JSON_OPTIONS)))
    ).select("geometry", "properties.*")
    parts = parts.withColumn("activity_id", F.col("activity_id").cast("bigint"))
    raw_coords = F.col("geometry.coordinates")
    positions_json = F.when(
        F.col("geometry.type") == "Point", F.concat(F.lit("["), raw_coords, F.lit("]"))
    ).otherwise(raw_coords)
    return (
        OrderedGroups.measure(parts, ["activity_id"], "part_no")
        .with_running_sum(parts, "last_seq", F.size("times"))
        .select(
            "*",
            F.posexplode(F.from_json(positions_json, "array<array<double>>")).alias(
                "index", "position"
            ),
        )
        .select(
            "activity_id",
            (F.col("last_seq") - F.size("times") + F.col("index") + 1)
            .cast("int")
            .alias("seq"),
            "part_no",
            F.col("geometry.type").alias("geometry_type"),
            "user_id",
            "transportation_mode",
            F.col("position")[1].alias("lat"),
            F.col("position")[0].alias("lon"),
            F.col("times")[F.col("index")].alias("date_time"),
        )
    )


def apply_masking_rules(
    activities: DataFrame, points: DataFrame, secret: str, radius_m: float, k: int
) -> DataFrame:
    """Return each point's masking ``verdict``, with ``RELEASED_COLUMNS`` populated only for released points.

    A point is suppressed if it is invalid (``unusable``), near a trip endpoint (``trip_end``), or in a cell
    whose remaining points belong to fewer than ``k`` distinct users (``rare_cell``).
    """
    trips = get_trip_endpoints(filter_timed_points(points)).join(
        owners(activities), "activity_id"
    )
    is_usable = (
        is_valid_position()
        & F.col("date_time").isNotNull()
        & F.col("user_id").isNotNull()
    )
    endpoint_distance_m = F.least(
        *(
            distance_m("lat", "lon", f"{end}_lat", f"{end}_lon")
            for end in ("start", "end")
        )
    )
    suppression_reason = F.when(
        is_usable, F.when(endpoint_distance_m <= radius_m, "trip_end")
    ).otherwise("unusable")
    classified = points.join(
        prepare_for_skew_join(trips), "activity_id", "left"
    ).withColumn("verdict", suppression_reason)
    classified = classified.withColumns(position_to_cell(BLOCK_DIGITS))
    classified = materialize(
        classified.select(
            "id", "activity_id", "user_id", "date_time", "verdict", *CELL_COLUMNS
        )
    )

    candidates = classified.filter("verdict IS NULL")
    users_per_cell = candidates.groupBy(*CELL_COLUMNS).agg(
        F.count_distinct("user_id").alias("users")
    )
    candidates = materialize(
        candidates.join(prepare_for_skew_join(users_per_cell), list(CELL_COLUMNS))
    )
    hour = floor_div(epoch_seconds("date_time"), SECONDS_PER_HOUR)
    released = recording_order(points).with_position(
        candidates.filter(F.col("users") >= k), "seq"
    )
    released = released.select(
        "id",
        F.lit("released").alias("verdict"),
        _hmac_sha256(secret, F.col("activity_id").cast("string")).alias("trip_token"),
        F.col("seq").cast("int"),
        *CELL_COLUMNS,
        from_epoch_seconds(hour * SECONDS_PER_HOUR).alias("hour_start"),
    )
    rare_cell_points = candidates.filter(F.col("users") < k).select(
        "id", F.lit("rare_cell")
    )
    suppressed = (
        classified.filter("verdict IS NOT NULL")
        .select("id", "verdict")
        .union(rare_cell_points)
    )
    return released.unionByName(suppressed, allowMissingColumns=True).withColumnRenamed(
        "id", "point_id"
    )


def _hmac_sha256(secret: str, message: Column) -> Column:
    """Compute a hex-encoded HMAC-SHA256 (RFC 2104), using the secret's SHA-256 digest as the key."""
    key = hashlib.sha256(secret.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )
