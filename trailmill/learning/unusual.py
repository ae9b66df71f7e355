"""Anomaly scoring of trips against each user's baseline.

Four signals describe a trip:

* ``route``: how rarely the user's other trips pass through its cells;
* ``time``: how rarely their other trips start within an hour of it;
* ``speed``: its median speed, which may be anomalous in either direction;
* ``detour``: how much longer it is than the straight line between its endpoints.

Each signal is converted to a robust z-score against the user's trips with the same mode or, for
detours, the same origin and destination. Baselines with few trips are unreliable, so they are
shrunk toward the global baseline for the mode.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions import geo
from trailmill.functions.columns import sum_or_zero
from trailmill.functions.grid import position_key
from trailmill.functions.tracks import normalize_mode, step_km, step_kmh
from trailmill.operators.cells import BLOCK_DIGITS, DISTRICT_DIGITS, cell_entries
from trailmill.operators.cleaning import remove_spikes
from trailmill.operators.steps import rename_to_activity_id, owners, recording_order
from trailmill.scaling.joins import prepare_for_skew_join
from trailmill.scaling.scratch import materialize
from trailmill.scaling.sequences import OrderedGroups


class _BaselineSpec(NamedTuple):
    """The grouping column for a signal's per-user baseline, and a minimum spread that suppresses trivial changes."""

    peers: str
    least_spread: float


ANOMALY_THRESHOLD = 4.0
_BASELINE_SPECS = {
    "route": _BaselineSpec("mode", 0.15),
    "time": _BaselineSpec("mode", 0.5),
    "speed": _BaselineSpec("mode", 0.25),
    "detour": _BaselineSpec("ends", 0.06),
}
# Weight of the global baseline, as an equivalent number of the user's own trips.
_PRIOR_TRIPS = 3
# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349
# Added to both distances in the detour ratio, so that short round trips don't count as detours.
_DETOUR_ALLOWANCE_KM = 0.5


def score_trips(
    activities: DataFrame, points: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Return per-signal deviations, the combined ``score`` and the ``main_reason`` for each trip of a known user."""
    signals = materialize(_compute_signals(activities, points))
    mode_stats = signals.groupBy("mode").agg(
        F.struct(*(_quartiles(name).alias(name) for name in _BASELINE_SPECS)).alias(
            "common"
        )
    )
    scored = signals.join(prepare_for_skew_join(mode_stats), "mode")
    for name in _BASELINE_SPECS:
        scored = _with_deviation(scored, signals, name)
    deviation_cols = [f"{name}_deviation" for name in _BASELINE_SPECS]
    reasons = (
        F.struct(F.col(f"{name}_deviation").alias("size"), F.lit(name).alias("name"))
        for name in _BASELINE_SPECS
    )
    return (
        scored.select(
            "activity_id",
            "user_id",
            *deviation_cols,
            reduce(F.hypot, deviation_cols).alias("score"),
        )
        .withColumn("is_unusual", F.col("score") >= threshold)
        .withColumn(
            "main_reason", F.when(F.col("is_unusual"), F.greatest(*reasons)["name"])
        )
    )


def _with_deviation(trips: DataFrame, signals: DataFrame, name: str) -> DataFrame:
    """Add a signal's robust z-score: absolute for speed, floored at 0 otherwise, and 0 if the signal is null."""
    spec = _BASELINE_SPECS[name]
    user_stats = signals.groupBy("user_id", spec.peers).agg(
        F.count(name).alias("peers"), _quartiles(name).alias("own")
    )
    user_weight = F.col("peers") / (F.col("peers") + _PRIOR_TRIPS)
    q1, median, q3 = (
        user_weight * F.col("own")[q] + (1 - user_weight) * F.col("common")[name][q]
        for q in range(3)
    )
    z_score = (F.col(name) - median) / F.greatest(
        (q3 - q1) / _IQR_PER_STDDEV, F.lit(spec.least_spread)
    )
    return (
        trips.join(prepare_for_skew_join(user_stats), ["user_id", spec.peers])
        .withColumn(
            f"{name}_deviation",
            F.greatest(F.abs(z_score) if name == "speed" else z_score, F.lit(0.0)),
        )
        .drop("peers", "own")
    )


def _quartiles(name: str) -> Column:
    return F.percentile_approx(name, [0.25, 0.5, 0.75])


def _compute_signals(activities: DataFrame, points: DataFrame) -> DataFrame:
    order = recording_order(points)
    # Remove spikes and keep one point per block entry, so that GPS errors and stationary jitter don't count as detours.
    entries = cell_entries(order, remove_spikes(order, points), BLOCK_DIGITS)
    waypoints = materialize(
        entries.select("activity_id", "id", "lat", "lon", "date_time")
    )
    trips = (
        rename_to_activity_id(activities)
        .dropna(subset="user_id")
        .withColumn("hour", F.hour("start_date_time"))
    )
    return (
        _shape_signals(order, waypoints)
        .join(_route_signal(waypoints, activities), "activity_id")
        .join(trips, "activity_id")
        .join(_time_signal(trips), ["user_id", "hour"], "left")
        # Wrap the mode in a struct to make it a null-safe join key.
        .select(
            "activity_id",
            "user_id",
            F.struct(normalize_mode()).alias("mode"),
            "ends",
            *_BASELINE_SPECS,
        )
    )


def _shape_signals(order: OrderedGroups, waypoints: DataFrame) -> DataFrame:
    start, end = (
        [agg_fn(axis, "id") for axis in ("lat", "lon")]
        for agg_fn in (F.min_by, F.max_by)
    )
    straight_line_km = geo.distance_km(*start, *end)
    detour_ratio = (sum_or_zero(step_km()) + _DETOUR_ALLOWANCE_KM) / (
        straight_line_km + _DETOUR_ALLOWANCE_KM
    )
    return (
        order.with_previous(waypoints, ["lat", "lon", "date_time"])
        .groupBy("activity_id")
        .agg(
            F.log1p(F.percentile_approx(step_kmh(), 0.5)).alias("speed"),
            F.log(detour_ratio).alias("detour"),
            F.array(
                position_key(DISTRICT_DIGITS, *start),
                position_key(DISTRICT_DIGITS, *end),
            ).alias("ends"),
        )
    )


def _route_signal(waypoints: DataFrame, activities: DataFrame) -> DataFrame:
    """Average the user's inverse trip count over each trip's cells: 1 if all are new, near 0 if all are frequent."""
    cells = waypoints.select(
        "activity_id", position_key(DISTRICT_DIGITS).alias("cell")
    ).distinct()
    visits = cells.join(owners(activities), "activity_id")
    return (
        visits.join(
            prepare_for_skew_join(visits.groupBy("user_id", "cell").count()),
            ["user_id", "cell"],
        )
        .groupBy("activity_id")
        .agg(F.avg(1 / F.col("count")).alias("route"))
    )


def _time_signal(trips: DataFrame) -> DataFrame:
    """Compute surprisal per user and hour: the negative log of the fraction of their trips starting within an hour."""
    hourly_counts = trips.dropna(subset="hour").groupBy("user_id", "hour").count()
    window_hours = F.array(
        *(F.pmod(F.col("hour") + offset, F.lit(24)) for offset in (-1, 0, 1))
    )
    return (
        hourly_counts.withColumn("hour", F.explode(window_hours))
        .groupBy("user_id", "hour")
        .agg(F.sum("count").alias("around"))
        .join(
            hourly_counts.groupBy("user_id").agg(F.sum("count").alias("in_all")),
            "user_id",
        )
        .select(
            "user_id", "hour", F.log(F.col("in_all") / F.col("around")).alias("time")
        )
    )
