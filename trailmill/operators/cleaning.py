"""Recording cleanup: gap splitting, spike removal, resampling, and altitude imputation and smoothing."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions import geo
from trailmill.functions.clock import epoch_seconds, from_epoch_seconds
from trailmill.functions.columns import floor_div
from trailmill.functions.grid import position_key
from trailmill.functions.tracks import (
    GAP_SECONDS,
    METERS_PER_FOOT,
    altitude_or_null,
    step_seconds,
)
from trailmill.operators.steps import (
    POINT_VALUE_COLUMNS,
    located,
    filter_recorded_points,
    recording_order,
    split_into_segments,
    filter_timed_points,
)
from trailmill.scaling.joins import prepare_for_skew_join
from trailmill.scaling.sequences import OrderedGroups

SPIKE_JUMP_KM = 0.5
TICK_SECONDS = 60
SMOOTHING_ALPHA = 0.25
# Terrain grid resolutions, in decimal places of a degree, finest first.
TERRAIN_DIGITS = (3, 2, 1)


def split_at_gaps(points: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Split each recording at forward time gaps of at least ``gap_seconds`` and summarize each segment."""

    def build_segments(order: OrderedGroups, df: DataFrame) -> DataFrame:
        return split_into_segments(
            order,
            order.with_previous(df, POINT_VALUE_COLUMNS),
            step_seconds() >= gap_seconds,
        )

    return recording_order(points).apart(filter_recorded_points(points), build_segments)


def with_position_status(
    points: DataFrame, jump_km: float = SPIKE_JUMP_KM
) -> DataFrame:
    """Label every point with a ``verdict``: ``bad_position``, ``spike`` or ``kept``.

    A spike is more than ``jump_km`` from both the previous and the next valid point, while those two are
    less than ``jump_km`` apart.
    """
    without_neighbours = points.filter(
        geo.bad_position() | F.col("activity_id").isNull()
    )
    return _classify_positions(recording_order(points), points, jump_km).unionByName(
        without_neighbours.withColumn(
            "verdict", F.when(geo.bad_position(), "bad_position").otherwise("kept")
        )
    )


def remove_spikes(order: OrderedGroups, points: DataFrame) -> DataFrame:
    """Return the valid points of each recording with spikes removed.

    The threshold grows with the distance between a point's neighbours. Unlike a fixed threshold, this also
    catches spikes at high speeds and low sampling rates.
    """
    prev_km, next_km, direct_km = _neighbour_distances_km()
    is_spike = F.least(prev_km, next_km) > SPIKE_JUMP_KM + 2 * direct_km
    return (
        _with_neighbours(order, points)
        .filter(~F.coalesce(is_spike, F.lit(False)))
        .select(*points.columns)
    )


def _classify_positions(
    order: OrderedGroups, points: DataFrame, jump_km: float
) -> DataFrame:
    prev_km, next_km, direct_km = _neighbour_distances_km()
    status = F.when(
        (prev_km > jump_km) & (next_km > jump_km) & (direct_km < jump_km), "spike"
    ).otherwise("kept")
    return _with_neighbours(order, points).select(
        *points.columns, status.alias("verdict")
    )


def _with_neighbours(order: OrderedGroups, points: DataFrame) -> DataFrame:
    position_cols = ["lat", "lon"]
    return order.apart(
        located(points),
        lambda groups, df: groups.with_next(
            groups.with_previous(df, position_cols), position_cols
        ),
    )


def _neighbour_distances_km() -> tuple[Column, Column, Column]:
    """Return the previous-to-current, current-to-next and previous-to-next distances."""
    prev_cols = ("prev_lat", "prev_lon")
    current_cols = ("lat", "lon")
    next_cols = ("next_lat", "next_lon")
    return (
        geo.distance_km(*prev_cols, *current_cols),
        geo.distance_km(*current_cols, *next_cols),
        geo.distance_km(*prev_cols, *next_cols),
    )


def resample(
    points: DataFrame, tick_seconds: int = TICK_SECONDS, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Resample each recording to epoch-aligned ticks, interpolating linearly but never across a gap.

    Points are ordered by timestamp here. For duplicate timestamps, the first recorded point is kept.
    """
    fixes = filter_timed_points(points).select(
        "activity_id", "id", "lat", "lon", epoch_seconds("date_time").alias("second")
    )

    def deduplicate_and_lag(order: OrderedGroups, df: DataFrame) -> DataFrame:
        first_coords = (F.min_by(axis, "id").alias(axis) for axis in ("lat", "lon"))
        distinct_fixes = (
            order.colocate(df).groupBy("activity_id", "second").agg(*first_coords)
        )
        return order.with_previous(distinct_fixes, ["second", "lat", "lon"])

    second = F.col("second")
    prev_second = F.col("prev_second")
    # Each fix emits the ticks in (prev_second, second]. After a gap, it emits only a tick at its own timestamp, if any.
    first_tick = (
        floor_div(
            F.when(second - prev_second < gap_seconds, prev_second).otherwise(
                second - 1
            ),
            tick_seconds,
        )
        + 1
    )
    last_tick = floor_div(second, tick_seconds)
    tick_time = F.col("tick_no") * tick_seconds
    fraction = (tick_time - prev_second) / (second - prev_second)
    lat = F.col("prev_lat") + (F.col("lat") - F.col("prev_lat")) * fraction
    lon = geo.wrap_longitude(
        F.col("prev_lon")
        + geo.wrap_longitude(F.col("lon") - F.col("prev_lon")) * fraction
    )
    return (
        OrderedGroups.measure(fixes, ["activity_id"], "second")
        .apart(fixes, deduplicate_and_lag)
        .withColumn(
            "tick_no",
            F.explode(
                F.when(first_tick <= last_tick, F.sequence(first_tick, last_tick))
            ),
        )
        .select(
            "activity_id",
            from_epoch_seconds(tick_time).alias("tick"),
            F.when(tick_time == second, F.col("lat")).otherwise(lat).alias("lat"),
            F.when(tick_time == second, F.col("lon")).otherwise(lon).alias("lon"),
            (tick_time != second).alias("interpolated"),
        )
    )


def estimate_altitudes(points: DataFrame) -> DataFrame:
    """Impute an altitude for each valid point missing one, using the median of the finest cell with readings.

    ``digits`` is the resolution of that cell. Both it and the estimate are null if no enclosing cell has a reading.
    """
    cells = (
        F.struct(F.lit(digits).alias("digits"), position_key(digits).alias("cell"))
        for digits in TERRAIN_DIGITS
    )
    point_cells = points.filter(geo.is_valid_position()).select(
        F.col("id").alias("point_id"),
        "activity_id",
        altitude_or_null().alias("feet"),
        F.inline(F.array(*cells)),
    )
    # An exact median needs one counter per distinct altitude, regardless of the number of points in a cell.
    altitude_counts = (
        point_cells.dropna(subset="feet").groupBy("digits", "cell", "feet").count()
    )
    cell_medians = altitude_counts.groupBy("digits", "cell").agg(
        F.percentile("feet", 0.5, F.col("count")).alias("median")
    )
    resolution = F.when(F.col("median").isNotNull(), F.col("digits"))
    return (
        point_cells.filter(F.col("feet").isNull())
        .join(prepare_for_skew_join(cell_medians), ["digits", "cell"], "left")
        .groupBy("point_id", "activity_id")
        .agg(
            F.max_by("median", resolution).alias("estimated_feet"),
            F.max(resolution).alias("digits"),
        )
    )


def smoothed_gain(points: DataFrame, alpha: float = SMOOTHING_ALPHA) -> DataFrame:
    """Compute each recording's elevation gain in metres from raw altitudes and their exponential moving average.

    The average resets after a missing altitude. Beyond a fixed lookback, the weight of earlier points
    falls below double precision. Each chunk of a very long recording can therefore warm up on that many
    preceding points instead of depending on the previous chunk's result.
    """
    if not 0 < alpha <= 1:
        raise ValueError(f"alpha must be above 0 and at most 1, not {alpha}")
    lookback = 1 if alpha == 1 else math.ceil(math.log(2.0**-80) / math.log(1 - alpha))
    altitudes = filter_recorded_points(points).select(
        "activity_id", "id", altitude_or_null().cast("double").alias("feet")
    )

    def make_state(
        feet: Column, ema: Column, raw_gain: Column, ema_gain: Column
    ) -> Column:
        return F.struct(
            feet.alias("feet"),
            ema.alias("level"),
            raw_gain.alias("raw"),
            ema_gain.alias("smoothed"),
        )

    def update_state(acc: Column, point: Column) -> Column:
        def to_gain(delta: Column) -> Column:
            return F.when(point.is_own & (delta > 0), delta).otherwise(0.0)

        ema_delta = alpha * (point.feet - acc.level)
        ema = F.coalesce(acc.level + ema_delta, point.feet)
        return make_state(
            point.feet,
            ema,
            acc.raw + to_gain(point.feet - acc.feet),
            acc.smoothed + to_gain(ema_delta),
        )

    def compute_chunk_gains(order: OrderedGroups, df: DataFrame) -> DataFrame:
        null_double = F.lit(None).cast("double")
        zero = F.lit(0.0)
        series = F.sort_array(F.collect_list(F.struct("id", "feet", "is_own")))
        chunks = order.pieces(order.colocate(df), before=lookback).groupBy(
            *order.piece_keys
        )
        return chunks.agg(
            F.count(F.when(F.col("is_own"), F.col("feet"))).alias("known_points"),
            F.aggregate(
                series, make_state(null_double, null_double, zero, zero), update_state
            ).alias("gain"),
        ).drop("piece")

    return (
        recording_order(points)
        .apart(altitudes, compute_chunk_gains)
        .groupBy("activity_id")
        .agg(
            F.sum("known_points").alias("known_points"),
            (F.sum("gain.raw") * METERS_PER_FOOT).alias("raw_meters"),
            (
                F.least(F.sum("gain.smoothed"), F.sum("gain.raw")) * METERS_PER_FOOT
            ).alias("smoothed_meters"),
        )
        .filter(F.col("known_points") > 0)
    )
