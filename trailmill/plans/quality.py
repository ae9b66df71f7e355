"""Data quality jobs that audit and clean stored recordings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.functions.tracks import GAP_SECONDS
from trailmill.operators import cleaning, quality, simplify, smoothing
from trailmill.scaling.scratch import materialize
from trailmill.schemas import TRACKPOINTS
from trailmill.sources.store import Store
from trailmill.sources.warehouse import Warehouse


def point_quality_audit(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Count invalid positions, altitudes, timestamps and steps per user to identify faulty GPS loggers."""
    store = Store(spark, data_dir)
    return quality.audit_point_quality(store.activities, store.points, gap_seconds)


def upload_quality_audit(
    spark: SparkSession, data_dir: str, *, late_seconds: int = quality.LATE_SECONDS
) -> DataFrame:
    """Count duplicate, late and out-of-order uploads per user to identify connectivity and clock problems."""
    return quality.audit_upload_quality(Store(spark, data_dir).feed, late_seconds)


def activity_bounds_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the activity ids with mismatches between the activity and trackpoint tables."""
    store = Store(spark, data_dir)
    return quality.audit_activity_bounds(store.activities, store.points)


def duplicate_trajectories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recordings that are stored under more than one activity id."""
    return quality.find_duplicate_recordings(Store(spark, data_dir).points)


def overlapping_activities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find activities of the same user that overlap in time, causing hours to be double-counted."""
    return quality.overlapping_activities(Store(spark, data_dir).activities)


def split_at_gaps(
    spark: SparkSession, data_dir: str, *, gap_seconds: int = GAP_SECONDS
) -> DataFrame:
    """Split recordings into continuous segments at time gaps."""
    return cleaning.split_at_gaps(Store(spark, data_dir).points, gap_seconds)


def remove_position_spikes(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    jump_km: float = cleaning.SPIKE_JUMP_KM,
) -> DataFrame:
    """Write a point table without impossible positions and lone jumps, which go to ``quarantined_points``.

    The result gives every point's verdict as read back from the two tables.
    """
    classified = materialize(
        cleaning.with_position_status(Store(spark, data_dir).points, jump_km)
    )
    is_valid = F.col("verdict") == "kept"
    tables = {
        TRACKPOINTS.name: classified.filter(is_valid).drop("verdict"),
        "quarantined_points": classified.filter(~is_valid),
    }
    valid_points, quarantined_points = (
        Warehouse(spark, target).replace_all(tables).values()
    )
    all_points = valid_points.withColumn("verdict", F.lit("kept")).unionByName(
        quarantined_points
    )
    return all_points.select(F.col("id").alias("point_id"), "activity_id", "verdict")


def resample_trajectories(
    spark: SparkSession,
    data_dir: str,
    *,
    tick_seconds: int = cleaning.TICK_SECONDS,
    gap_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Resample recordings to a fixed interval, so that loggers with different sampling rates can be compared."""
    return cleaning.resample(Store(spark, data_dir).points, tick_seconds, gap_seconds)


def simplify_trajectories(
    spark: SparkSession, data_dir: str, *, tolerance_m: float = simplify.TOLERANCE_M
) -> DataFrame:
    """Keep only the points needed to preserve each trajectory's shape within ``tolerance_m``."""
    return simplify.simplify(Store(spark, data_dir).points, tolerance_m)


def estimate_unknown_altitudes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing altitudes from those recorded at the same location."""
    return cleaning.estimate_altitudes(Store(spark, data_dir).points)


def smooth_altitude_gain(
    spark: SparkSession, data_dir: str, *, alpha: float = cleaning.SMOOTHING_ALPHA
) -> DataFrame:
    """Compare each recording's altitude gain before and after smoothing out sensor noise."""
    return cleaning.smoothed_gain(Store(spark, data_dir).points, alpha)


def smooth_positions(
    spark: SparkSession,
    data_dir: str,
    *,
    noise_m: float = smoothing.MotionModel.noise_m,
    drift: float = smoothing.MotionModel.drift,
    gap_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Estimate each noisy point's true position and its uncertainty from the preceding and following points.

    ``noise_m`` is the standard deviation of a GPS fix, and ``drift`` is the velocity process noise, in m^2/s^3.
    """
    return smoothing.smooth_positions(
        Store(spark, data_dir).points,
        smoothing.MotionModel(noise_m, drift),
        gap_seconds,
    )
