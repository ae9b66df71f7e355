"""Classify the transportation mode of a recording from its motion features.

The features follow Zheng et al. (2008): speeds, stops, acceleration and changes of heading.
They are derived only from positions, altitudes and timestamps. Percentiles are used instead of
means because a single GPS outlier can be off by thousands of kilometres.
"""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmill.functions import geo
from trailmill.functions.clock import SECONDS_PER_HOUR, epoch_seconds
from trailmill.functions.tracks import (
    IMPOSSIBLE_KMH,
    STANDING_KMH,
    normalize_mode,
    altitude_or_null,
    step_kmh,
    step_seconds,
)
from trailmill.learning.forests import is_held_out, with_predicted_mode
from trailmill.operators.label_intervals import with_covering_label
from trailmill.operators.steps import (
    POINT_VALUE_COLUMNS,
    rename_to_activity_id,
    recording_order,
    filter_timed_points,
)
from trailmill.scaling.concurrent import run_concurrently
from trailmill.scaling.numbering import with_offset
from trailmill.scaling.scratch import materialize
from trailmill.scaling.sequences import OrderedGroups

# Minimum number of valid, timestamped points needed to classify a recording reliably.
MIN_POINTS = 10
USER_FOLDS = 5
_SPEED_PERCENTILES = (10, 25, 50, 75, 90)
# Rolling windows for point features extend up to this many points before and after the current one.
_NEAR_POINTS, _WIDE_POINTS = 2, 6


def predict_activity_modes(
    activities: DataFrame, points: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return mode predictions for unlabelled and held-out activities, and the holdout accuracy."""
    trips, feature_cols = _build_activity_features(activities, points)
    is_train = F.col("known_mode").isNotNull() & ~is_held_out()
    scored = with_predicted_mode(
        trips.filter(~is_train), trips.filter(is_train), feature_cols, "activity_id"
    )
    predictions = materialize(
        scored.select("activity_id", "known_mode", "predicted_mode", "confidence")
    )
    return predictions, _evaluate_accuracy(predictions, trips.filter(is_train))


def cross_validate(
    activities: DataFrame, points: DataFrame, num_folds: int = USER_FOLDS
) -> DataFrame:
    """Return out-of-fold predictions for labelled activities, using k-fold cross-validation grouped by user.

    Users are assigned to folds round-robin in id order.
    """
    trips, feature_cols = _build_activity_features(
        activities.dropna(subset=["user_id", "transportation_mode"]), points
    )
    users = with_offset(trips.select("user_id").distinct(), "user_no", ["user_id"])
    trips = materialize(
        trips.join(users, "user_id").withColumn(
            "fold", (F.col("user_no") % num_folds).cast("int")
        )
    )

    def predict_fold(fold: int) -> DataFrame:
        is_validation = F.col("fold") == fold
        scored = with_predicted_mode(
            trips.filter(is_validation),
            trips.filter(~is_validation),
            feature_cols,
            "activity_id",
        )
        return scored.select("activity_id", "fold", "known_mode", "predicted_mode")

    return reduce(
        DataFrame.unionByName,
        run_concurrently(*(partial(predict_fold, fold) for fold in range(num_folds))),
    )


def fold_accuracy(predictions: DataFrame) -> DataFrame:
    accuracy = _accuracy_expr("predicted_mode").alias("accuracy")
    return predictions.groupBy("fold").agg(F.count("*").alias("activities"), accuracy)


def confusion_matrix(predictions: DataFrame) -> DataFrame:
    return predictions.groupBy("known_mode", "predicted_mode").agg(
        F.count("*").alias("activities")
    )


def predict_point_modes(
    activities: DataFrame, points: DataFrame, labels: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a mode prediction for every valid, timestamped point of a known activity, and the holdout accuracy."""
    order = recording_order(points)
    fixes = (
        with_covering_label(filter_timed_points(points), activities, labels)
        .withColumn("known_mode", normalize_mode("label_mode"))
        .join(rename_to_activity_id(activities), "activity_id", "left_semi")
    )
    features_df = materialize(order.apart(order.settle(fixes), _build_point_features))
    train_df = features_df.filter(F.col("known_mode").isNotNull() & ~is_held_out())
    scored = with_predicted_mode(
        features_df, train_df, list(_point_feature_exprs(order)), "point_id"
    )
    predictions = materialize(
        scored.select("point_id", "activity_id", "known_mode", "predicted_mode")
    )
    return predictions, _evaluate_accuracy(predictions, train_df)


def _build_activity_features(
    activities: DataFrame, points: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return features and ``known_mode`` for activities with enough points, and the feature column names."""
    feature_exprs = _activity_feature_exprs()
    trips = (
        recording_order(points)
        .apart(filter_timed_points(points), _with_motion)
        .groupBy("activity_id")
        .agg(*_impute_and_round(feature_exprs))
        .filter(F.col("points") >= MIN_POINTS)
        .join(rename_to_activity_id(activities), "activity_id")
        .select(
            "activity_id",
            "user_id",
            normalize_mode().alias("known_mode"),
            *feature_exprs,
        )
    )
    return materialize(trips), list(feature_exprs)


def _build_point_features(order: OrderedGroups, fixes: DataFrame) -> DataFrame:
    """Compute features for each point. Trip-level features cover the whole recording, regardless of its length."""
    trip_aggs = {
        # Round to 0.1 km/h to limit the number of distinct values that the exact percentile has to track.
        "trip_quartiles": F.percentile(
            F.rint(F.col("kmh") * 10) / 10, [0.25, 0.5, 0.75]
        ),
        "trip_standing": _fraction_true(F.col("kmh") < STANDING_KMH),
        "trip_jolt": F.avg("jolt"),
    }
    motion = order.with_totals(order.settle(_with_motion(order, fixes)), trip_aggs)
    return (
        order.pieces(motion, before=_WIDE_POINTS, after=_WIDE_POINTS)
        .select(
            "id",
            "activity_id",
            "known_mode",
            "is_own",
            *_impute_and_round(_point_feature_exprs(order)),
        )
        .filter("is_own")
        .withColumnRenamed("id", "point_id")
    )


def _with_motion(order: OrderedGroups, fixes: DataFrame) -> DataFrame:
    """Add the speed, heading change (``turn``) and relative speed change (``jolt``) since the previous point."""
    steps = order.with_previous(fixes, POINT_VALUE_COLUMNS).withColumns(
        {
            "second": epoch_seconds("date_time"),
            "seconds": step_seconds(),
            "kmh": step_kmh(),
            "heading": geo.bearing("prev_lat", "prev_lon", "lat", "lon"),
            "feet": altitude_or_null(),
            "feet_changed": F.abs(
                altitude_or_null() - altitude_or_null("prev_altitude")
            ),
        }
    )
    cleaned_steps = steps.withColumn(
        "kmh", F.when(F.col("kmh") < IMPOSSIBLE_KMH, F.col("kmh"))
    )
    is_moving = (F.col("kmh") >= STANDING_KMH) & (F.col("prev_kmh") >= STANDING_KMH)
    return order.with_previous(
        order.settle(cleaned_steps), ["kmh", "heading"]
    ).withColumns(
        {
            "turn": F.when(
                is_moving, 1 - F.cos(F.col("heading") - F.col("prev_heading"))
            ),
            "jolt": F.abs(F.col("kmh") - F.col("prev_kmh"))
            / (F.col("kmh") + F.col("prev_kmh") + 1),
        }
    )


def _activity_feature_exprs() -> dict[str, Column]:
    def approx_median(column: Column | str) -> Column:
        return F.percentile_approx(column, 0.5)

    speed_percentiles = F.percentile_approx(
        "kmh", [percentile / 100 for percentile in _SPEED_PERCENTILES]
    )
    endpoint_coords = [
        agg_fn(axis, "id") for agg_fn in (F.min_by, F.max_by) for axis in ("lat", "lon")
    ]
    return {
        **{
            f"kmh_{percentile}": speed_percentiles[index]
            for index, percentile in enumerate(_SPEED_PERCENTILES)
        },
        "moving_kmh": approx_median(F.when(F.col("kmh") >= STANDING_KMH, F.col("kmh"))),
        "standing": _fraction_true(F.col("kmh") < STANDING_KMH),
        "turn": approx_median("turn"),
        "jolt": F.avg("jolt"),
        "feet_changed": approx_median("feet_changed"),
        "no_altitude": _fraction_true(F.col("feet").isNull()),
        "sampling_seconds": approx_median("seconds"),
        "beeline_km": geo.distance_km(*endpoint_coords),
        "points": F.count("*"),
    }


def _point_feature_exprs(order: OrderedGroups) -> dict[str, Column]:
    window = Window.partitionBy(*order.piece_keys).orderBy("id")
    near_window = window.rowsBetween(-_NEAR_POINTS, _NEAR_POINTS)
    wide_window = window.rowsBetween(-_WIDE_POINTS, _WIDE_POINTS)
    endpoint_coords = [
        offset_fn(axis, _NEAR_POINTS).over(window)
        for offset_fn in (F.lag, F.lead)
        for axis in ("lat", "lon")
    ]
    elapsed_seconds = F.lead("second", _NEAR_POINTS).over(window) - F.lag(
        "second", _NEAR_POINTS
    ).over(window)
    return {
        "kmh_in": F.col("kmh"),
        "kmh_out": F.lead("kmh").over(window),
        # Use displacement over several points so that GPS jitter at high sampling rates does not inflate the speed.
        "net_kmh": F.when(
            elapsed_seconds > 0,
            geo.distance_km(*endpoint_coords) / elapsed_seconds * SECONDS_PER_HOUR,
        ),
        "near_kmh": F.avg("kmh").over(near_window),
        "near_top_kmh": F.max("kmh").over(near_window),
        "wide_kmh": F.avg("kmh").over(wide_window),
        "wide_top_kmh": F.max("kmh").over(wide_window),
        "wide_jolt": F.avg("jolt").over(wide_window),
        "no_altitude": _fraction_true(F.col("feet").isNull()).over(near_window),
        "sampling_seconds": F.col("seconds"),
        **{f"trip_kmh_{index}": F.get("trip_quartiles", index) for index in range(3)},
        "trip_standing": F.col("trip_standing"),
        "trip_jolt": F.col("trip_jolt"),
    }


def _impute_and_round(feature_exprs: dict[str, Column]) -> list[Column]:
    """Impute null features with -1, and round so that results do not depend on floating-point summation order."""
    return [
        F.coalesce(F.rint(expr * 1e4) / 1e4, F.lit(-1.0)).alias(name)
        for name, expr in feature_exprs.items()
    ]


def _fraction_true(condition: Column) -> Column:
    return F.avg(condition.cast("double"))


def _accuracy_expr(prediction_col: str) -> Column:
    return _fraction_true(F.col("known_mode") == F.col(prediction_col))


def _evaluate_accuracy(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return one row with the holdout accuracy of the model and of a majority-class baseline."""
    modes_by_frequency = (
        train_df.groupBy("known_mode")
        .count()
        .orderBy(F.desc("count"), "known_mode")
        .select("known_mode")
    )
    return (
        predictions.filter(F.col("known_mode").isNotNull() & is_held_out())
        .withColumn("commonest_mode", modes_by_frequency.limit(1).scalar())
        .agg(
            F.count("*").alias("held_out"),
            _accuracy_expr("predicted_mode").alias("accuracy"),
            _accuracy_expr("commonest_mode").alias("baseline_accuracy"),
        )
    )
