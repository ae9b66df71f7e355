"""Predict which user recorded a trip from its location features.

A trip's features are the grid cells of its endpoints at several resolutions, and the cells along its route. Training
computes a weight for each observed (feature, user) pair, and the prediction is a weighted vote over all of a trip's
features. The model is a lookup table applied with a join, so it scales to any number of users.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmill.functions.grid import cell_key
from trailmill.learning.forests import is_held_out
from trailmill.operators.steps import rename_to_activity_id, located, get_trip_endpoints
from trailmill.scaling.joins import prepare_for_skew_join
from trailmill.scaling.scratch import materialize

# Grid resolutions in cells per degree, for trip endpoints (about 110 metres to 7 kilometres) and for the route.
_END_SCALES = (1000, 500, 250, 125, 60, 15)
_WAY_SCALE = 400
_FEATURE_KEY = ["scale", "cell"]
# Votes are fixed-point integers so that sums do not depend on row order. They are rounded up so none becomes zero.
_VOTE_SCALE = 10**15


def predict_owners(
    activities: DataFrame, points: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return owner predictions for unlabelled and held-out trips, and model and baseline holdout accuracy."""
    trips = materialize(
        get_trip_endpoints(points).join(
            rename_to_activity_id(activities.select("id", "user_id")), "activity_id"
        )
    )
    is_train = F.col("user_id").isNotNull() & ~is_held_out()
    endpoint_features = (
        _location_feature(scale, f"{endpoint}_lat", f"{endpoint}_lon")
        for scale in _END_SCALES
        for endpoint in ("start", "end")
    )
    features_df = trips.select("activity_id", F.inline(F.array(*endpoint_features)))
    features_df = features_df.union(
        located(points).select(
            "activity_id",
            F.inline(F.array(_location_feature(_WAY_SCALE, "lat", "lon"))),
        )
    )
    features_df = materialize(
        features_df.distinct().join(
            trips.select("activity_id", "user_id"), "activity_id"
        )
    )
    top_candidates = _select_top_candidates(
        features_df.filter(~is_train).drop("user_id"),
        _compute_feature_weights(features_df.filter(is_train)),
    )

    (most_frequent_user,) = (
        trips.filter(is_train)
        .groupBy("user_id")
        .count()
        .agg(_top_user_by("count"))
        .first()
    )
    predicted_user = F.coalesce("winner", F.lit(most_frequent_user))
    predictions = trips.filter(~is_train).join(top_candidates, "activity_id", "left")
    predictions = materialize(
        predictions.select(
            "activity_id",
            F.col("user_id").alias("known_user_id"),
            predicted_user.alias("predicted_user_id"),
            F.when(predicted_user.isNotNull(), F.coalesce("lead", F.lit(0.0))).alias(
                "confidence"
            ),
        )
    )
    metrics = predictions.dropna(subset="known_user_id").agg(
        F.count("*").alias("held_out"),
        F.avg(
            (F.col("known_user_id") == F.col("predicted_user_id")).cast("double")
        ).alias("accuracy"),
        F.avg((F.col("known_user_id") == most_frequent_user).cast("double")).alias(
            "baseline_accuracy"
        ),
    )
    return predictions, metrics


def _compute_feature_weights(train_features: DataFrame) -> DataFrame:
    """Compute a ``weight`` per (feature, user) pair: the square of the user's smoothed share of the feature's trips."""
    counts = train_features.groupBy(*_FEATURE_KEY, "user_id").count()
    totals = prepare_for_skew_join(
        counts.groupBy(*_FEATURE_KEY).agg(F.sum("count").alias("total"))
    )
    weight = F.ceil(_VOTE_SCALE * F.pow(F.col("count") / (F.col("total") + 1), 2.0))
    return materialize(
        counts.join(totals, _FEATURE_KEY).select(
            *_FEATURE_KEY, "user_id", weight.alias("weight")
        )
    )


def _select_top_candidates(query_features: DataFrame, weights: DataFrame) -> DataFrame:
    """Return each trip's top-scoring user (``winner``) and that user's smoothed share of the votes (``lead``).

    Candidates are generated from a trip's selective features, those shared by few users. Common features are then
    joined only for candidates who can still rank first, which gives the same result as scoring every user.
    """
    feature_stats = weights.groupBy(*_FEATURE_KEY).agg(
        F.count("*").alias("users"),
        _top_user_by("weight").alias("leader"),
        F.max("weight").alias("top_weight"),
        F.sum("weight").alias("all_weight"),
    )
    counts_by_scale = query_features.groupBy("activity_id", "scale").agg(
        F.count("*").alias("sharers")
    )
    query_features = materialize(
        query_features.join(
            prepare_for_skew_join(counts_by_scale), ["activity_id", "scale"]
        ).join(prepare_for_skew_join(feature_stats), _FEATURE_KEY)
    )
    query_features = materialize(
        query_features.join(
            prepare_for_skew_join(_bounds(query_features)), "activity_id"
        )
    )
    is_selective = F.col("users") <= F.col("most_quiet_users")

    candidates = (
        query_features.filter(is_selective)
        .join(weights, _FEATURE_KEY)
        .groupBy("activity_id", "user_id", "needed")
    )
    candidates = candidates.agg(
        F.sum(_normalized_vote("weight")).alias("votes")
    ).filter(F.col("votes") >= F.col("needed"))
    candidates = materialize(candidates.drop("needed"))
    common_matches = candidates.join(
        query_features.filter(~is_selective), "activity_id"
    ).join(weights, [*_FEATURE_KEY, "user_id"])
    votes = candidates.unionByName(
        common_matches.select(
            "activity_id", "user_id", _normalized_vote("weight").alias("votes")
        )
    )
    votes_by_user = votes.groupBy("activity_id", "user_id").agg(
        F.sum("votes").alias("votes")
    )
    top_candidates = votes_by_user.groupBy("activity_id").agg(
        _top_user_by("votes").alias("winner"), F.max("votes").alias("votes")
    )
    total_votes = query_features.groupBy("activity_id").agg(
        F.sum(_normalized_vote("all_weight")).alias("turnout")
    )
    vote_share = F.col("votes") / (F.col("turnout") + _VOTE_SCALE)
    return top_candidates.join(total_votes, "activity_id").select(
        "activity_id", "winner", vote_share.alias("lead")
    )


def _bounds(query_features: DataFrame) -> DataFrame:
    """Compute the candidate pruning thresholds for each trip.

    A candidate must get at least ``needed`` votes from features with at most ``most_quiet_users`` users.

    The votes that any user gets from the features where they rank first are a lower bound on the top score. The most
    common features are excluded from candidate generation while the sum of their maximum votes stays below that bound.
    """
    top_user_votes = query_features.groupBy("activity_id", "leader").agg(
        F.sum(_normalized_vote("top_weight")).alias("votes")
    )
    lower_bounds = top_user_votes.groupBy("activity_id").agg(
        F.max("votes").alias("assured")
    )
    votes_by_user_count = query_features.groupBy("activity_id", "users").agg(
        F.sum(_normalized_vote("top_weight")).alias("votes")
    )
    upper_bound = F.sum("votes").over(
        Window.partitionBy("activity_id").orderBy(F.desc("users"))
    )
    bounds = votes_by_user_count.withColumn("reach", upper_bound).join(
        lower_bounds, "activity_id"
    )
    is_below_lower_bound = F.col("reach") < F.col("assured")
    return bounds.groupBy("activity_id").agg(
        F.max(F.when(~is_below_lower_bound, F.col("users"))).alias("most_quiet_users"),
        F.min(
            F.col("assured") - F.when(is_below_lower_bound, F.col("reach")).otherwise(0)
        ).alias("needed"),
    )


def _normalized_vote(weight_col: str) -> Column:
    """Divide a weight by the number of features that the trip has at the same scale, rounding up."""
    return F.ceil(F.col(weight_col) / F.col("sharers"))


def _location_feature(scale: int, lat_col: str, lon_col: str) -> Column:
    cell = cell_key(
        *(
            F.rint(F.col(coord_col) * scale).cast("int")
            for coord_col in (lat_col, lon_col)
        )
    )
    return F.struct(F.lit(scale).alias("scale"), cell.alias("cell"))


def _top_user_by(metric_col: str) -> Column:
    """Return an aggregate expression for the user with the highest ``metric_col``, breaking ties by lowest id."""
    return F.min(F.struct(-F.col(metric_col), "user_id"))["user_id"]
