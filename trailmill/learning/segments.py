"""Cluster users into segments by activity count, total duration and total distance."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.clock import SECONDS_PER_HOUR
from trailmill.functions.columns import sum_or_zero
from trailmill.functions.tracks import duration_seconds
from trailmill.learning.forests import assemble_features, repartition_deterministically
from trailmill.operators.steps import with_activity_metrics
from trailmill.scaling.scratch import materialize

SEGMENTS = 5
MEASURES = ("activity_count", "total_hours", "total_km")


def segment_users(
    activities: DataFrame, points: DataFrame, num_segments: int = SEGMENTS
) -> DataFrame:
    """Return totals and a zero-based k-means ``segment`` for every user who has activities.

    Totals span orders of magnitude, so they are log-transformed and standardised before clustering.
    """
    user_totals = materialize(
        with_activity_metrics(activities.dropna(subset="user_id"), points)
        .groupBy("user_id")
        .agg(
            F.count("*").alias("activity_count"),
            (F.sum(F.greatest(duration_seconds(), F.lit(0))) / SECONDS_PER_HOUR).alias(
                "total_hours"
            ),
            sum_or_zero("distance_km").alias("total_km"),
        )
    )
    stat_exprs = (
        F.struct(F.avg(F.log1p(measure)), F.stddev_pop(F.log1p(measure)))
        for measure in MEASURES
    )
    num_users, *log_stats = user_totals.agg(F.count("*"), *stat_exprs).first()
    if num_users < 2:
        return user_totals.withColumn("segment", F.lit(0))
    z_scores = {
        f"{measure}_score": (
            F.round((F.log1p(measure) - mean) / stddev, 9)
            if stddev > 1e-12
            else F.lit(0.0)
        )
        for measure, (mean, stddev) in zip(MEASURES, log_stats)
    }
    features_df = assemble_features(user_totals.withColumns(z_scores), z_scores)
    model = KMeans(k=num_segments, seed=7, maxIter=60, tol=0.01).fit(
        repartition_deterministically(features_df, "user_id", num_users)
    )
    return model.transform(features_df).select(
        *user_totals.columns, F.col("prediction").alias("segment")
    )


def segment_profiles(user_segments: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, computed in log space and converted back to the original units."""
    centroid_exprs = (
        F.expm1(F.avg(F.log1p(measure))).alias(measure) for measure in MEASURES
    )
    return user_segments.groupBy("segment").agg(
        F.count("*").alias("users"), *centroid_exprs
    )
