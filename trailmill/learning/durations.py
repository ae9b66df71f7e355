"""Predict trip duration from the trip's endpoints, start time, user and transportation mode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions import geo
from trailmill.functions.grid import position_key
from trailmill.functions.tracks import duration_seconds, normalize_mode
from trailmill.learning.forests import (
    HOLDOUT_FOLDS,
    holdout_fold,
    is_held_out,
    with_prediction,
)
from trailmill.operators.cells import DISTRICT_DIGITS
from trailmill.operators.steps import rename_to_activity_id, get_trip_endpoints
from trailmill.scaling.joins import prepare_for_skew_join
from trailmill.scaling.scratch import materialize

# Maps each target encoding's feature prefix to the columns that mean pace is grouped by.
_TARGET_ENCODING_KEYS = {
    "mode": ["mode"],
    "habit": ["user_id", "mode"],
    "route": ["origin", "destination"],
}
# Store logarithms as fixed-point integers (thousandths) so that sums do not depend on row order.
_LOG_UNITS = 1000


def predict_durations(
    activities: DataFrame, points: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return predictions for held-out trips, and the mean absolute error of the model and a median-duration baseline.

    The random forest is trained on log duration so that a few day-long recordings do not dominate the fit.
    """
    straight_line_km = geo.distance_km("start_lat", "start_lon", "end_lat", "end_lon")
    trips = materialize(
        get_trip_endpoints(points)
        .join(rename_to_activity_id(activities), "activity_id")
        .filter(
            (F.col("valid_points") >= 2)
            & (F.col("start_date_time") < F.col("end_date_time"))
        )
        .select(
            "activity_id",
            "user_id",
            normalize_mode().alias("mode"),
            position_key(DISTRICT_DIGITS, "start_lat", "start_lon").alias("origin"),
            position_key(DISTRICT_DIGITS, "end_lat", "end_lon").alias("destination"),
            F.hour("start_date_time").alias("hour"),
            F.weekday("start_date_time").alias("weekday"),
            F.floor(F.log(straight_line_km + 0.1) * _LOG_UNITS).alias("log_km"),
            F.floor(F.log(F.greatest(duration_seconds(), F.lit(1))) * _LOG_UNITS).alias(
                "log_seconds"
            ),
            duration_seconds().alias("actual_seconds"),
        )
    )
    features_df = trips
    feature_cols = ["log_km", "hour", "weekday"]
    for prefix, key_cols in _TARGET_ENCODING_KEYS.items():
        features_df = _with_target_encoding(
            features_df, trips.filter(~is_held_out()), prefix, key_cols
        )
        feature_cols += [f"{prefix}_trips", f"{prefix}_log_seconds"]
    features_df = materialize(features_df)
    train_df = features_df.filter(~is_held_out())
    scored = with_prediction(
        features_df.filter(is_held_out()),
        train_df,
        feature_cols,
        "log_seconds",
        "activity_id",
    )
    predicted_seconds = F.exp(F.col("prediction") / _LOG_UNITS)
    predictions = materialize(
        scored.select(
            "activity_id",
            "actual_seconds",
            predicted_seconds.alias("predicted_seconds"),
        )
    )
    median_seconds = train_df.agg(F.percentile_approx("actual_seconds", 0.5)).scalar()
    metrics = predictions.withColumn("median_seconds", median_seconds).agg(
        F.count("*").alias("held_out"),
        F.avg(F.abs(F.col("predicted_seconds") - F.col("actual_seconds"))).alias(
            "mean_error_seconds"
        ),
        F.avg(F.abs(F.col("median_seconds") - F.col("actual_seconds"))).alias(
            "baseline_error_seconds"
        ),
    )
    return predictions, metrics


def _with_target_encoding(
    trips: DataFrame, train_df: DataFrame, prefix: str, key_cols: list[str]
) -> DataFrame:
    """Add the count of training trips with the same key, and the log duration implied by their mean pace (0 if none).

    Training trips are encoded with out-of-fold statistics to prevent target leakage.
    """
    group_key = F.struct(*key_cols).alias("kind")
    log_pace = F.col("log_seconds") - F.col("log_km")

    def aggregate_out_of_fold(fold: int) -> Column:
        out_of_fold_pace = F.when(holdout_fold() != fold, log_pace)
        return F.struct(
            F.count(out_of_fold_pace).alias("trips"),
            F.avg(out_of_fold_pace).alias("pace"),
        )

    encodings = train_df.groupBy(group_key).agg(
        F.array(*map(aggregate_out_of_fold, range(HOLDOUT_FOLDS))).alias("by_fold")
    )
    fold_encoding = F.col("by_fold")[holdout_fold()]
    return (
        trips.select("*", group_key)
        .join(prepare_for_skew_join(encodings), "kind", "left")
        .select(
            *trips.columns,
            F.coalesce(fold_encoding["trips"], F.lit(0)).alias(f"{prefix}_trips"),
            F.coalesce(fold_encoding["pace"] + F.col("log_km"), F.lit(0.0)).alias(
                f"{prefix}_log_seconds"
            ),
        )
    )
