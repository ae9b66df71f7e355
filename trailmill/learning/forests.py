"""MLlib random forests with deterministic training: the same training rows always produce the same model."""

import math
from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.scaling.scratch import cached, materialize

HOLDOUT_FOLDS = 5
# Modes are free text, so their cardinality is unbounded. Each forest classifies this many of the most frequent modes
# and groups the rest into an "other" class, which the next forest in the cascade resolves.
MODES_PER_FOREST = 64
_FOREST_PARAMS = {"numTrees": 20, "maxDepth": 8, "minInstancesPerNode": 2, "seed": 7}
_FEWEST_BINS, _MOST_BINS = 32, 256
# Use up to 16 small partitions for training data, and add more only when they would exceed _LARGE_ROWS rows each.
_SMALL_PARTITIONS = 16
_SMALL_ROWS = 10_000
_LARGE_ROWS = 1_000_000


def holdout_fold() -> Column:
    return F.pmod("activity_id", F.lit(HOLDOUT_FOLDS))


def is_held_out() -> Column:
    """Return a predicate for the holdout set: the one in five activities reserved for evaluation."""
    return holdout_fold() == 0


def with_predicted_mode(
    df: DataFrame, train_df: DataFrame, feature_cols: Sequence[str], key_col: str
) -> DataFrame:
    """Train on ``known_mode`` and add ``predicted_mode`` and ``confidence``; both are null if ``train_df`` is empty.

    Every mode in the training set can be predicted, regardless of the number of distinct modes.
    """
    mode_counts = (
        train_df.groupBy("known_mode")
        .count()
        .orderBy(F.desc("count"), "known_mode")
        .take(MODES_PER_FOREST + 1)
    )
    top_modes = [row["known_mode"] for row in mode_counts[:MODES_PER_FOREST]]
    num_classes = len(mode_counts)
    if num_classes < 2:
        mode, confidence = (top_modes[0], 1.0) if top_modes else (None, None)
        return df.withColumns(
            {
                "predicted_mode": F.lit(mode).cast("string"),
                "confidence": F.lit(confidence).cast("double"),
            }
        )
    has_rare_modes = num_classes > len(top_modes)
    label_index = F.pmod(
        F.array_position(F.lit(top_modes), F.col("known_mode")) - 1, F.lit(num_classes)
    )
    label = label_index.cast("double").alias(
        "label", metadata={"ml_attr": {"type": "nominal", "num_vals": num_classes}}
    )
    num_top_mode_rows = sum(row["count"] for row in mode_counts[:MODES_PER_FOREST])
    num_rows = train_df.count() if has_rare_modes else num_top_mode_rows
    # Features are binned by quantile. Allow about two bins per top mode, regardless of the share of rare-mode rows.
    max_bins = min(
        max(2 * num_classes * num_rows // num_top_mode_rows, _FEWEST_BINS), _MOST_BINS
    )
    forest = RandomForestClassifier(
        **_FOREST_PARAMS, impurity="entropy", maxBins=max_bins
    )
    # Disable the raw prediction column so that only the prediction is computed if the caller drops the confidence.
    model = _fit(
        forest, train_df, feature_cols, label, key_col, num_rows
    ).setRawPredictionCol("")
    scored = model.transform(assemble_features(df, feature_cols)).select(
        *df.columns,
        F.get(F.lit(top_modes), F.col("prediction").cast("int")).alias(
            "predicted_mode"
        ),
        F.least(F.array_max(vector_to_array(F.col("probability"))), F.lit(1.0)).alias(
            "confidence"
        ),
    )
    if not has_rare_modes:
        return scored
    scored = materialize(scored)
    parent_confidence_col = f"confidence_{len(df.columns)}"
    unclassified = scored.filter("predicted_mode IS NULL").select(
        *df.columns, F.col("confidence").alias(parent_confidence_col)
    )
    rare_train_df = materialize(train_df.filter(~F.col("known_mode").isin(top_modes)))
    rare_scored = with_predicted_mode(
        unclassified, rare_train_df, feature_cols, key_col
    )
    rare_scored = rare_scored.withColumn(
        "confidence", F.col("confidence") * F.col(parent_confidence_col)
    ).drop(parent_confidence_col)
    return scored.filter("predicted_mode IS NOT NULL").unionByName(rare_scored)


def with_prediction(
    df: DataFrame,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    target_col: str,
    key_col: str,
) -> DataFrame:
    """Train a regressor on ``target_col`` and add ``prediction``, which is null if ``train_df`` is empty."""
    num_rows = train_df.count()
    if not num_rows:
        return df.withColumn("prediction", F.lit(None).cast("double"))
    forest = RandomForestRegressor(**{**_FOREST_PARAMS, "minInstancesPerNode": 8})
    model = _fit(
        forest,
        train_df,
        feature_cols,
        F.col(target_col).cast("double").alias("label"),
        key_col,
        num_rows,
    )
    return model.transform(assemble_features(df, feature_cols)).drop("features")


def assemble_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return df.withColumn(
        "features", array_to_vector(F.array(*feature_cols).cast("array<double>"))
    )


def repartition_deterministically(
    df: DataFrame, key_col: str, num_rows: int
) -> DataFrame:
    """Repartition and sort by key, because MLlib's random sampling depends on partitioning and row order."""
    num_partitions = math.ceil(
        max(min(num_rows / _SMALL_ROWS, _SMALL_PARTITIONS), num_rows / _LARGE_ROWS)
    )
    return df.repartition(num_partitions, key_col).sortWithinPartitions(key_col)


def _fit(
    forest: Estimator,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label: Column,
    key_col: str,
    num_rows: int,
) -> Model:
    examples = assemble_features(
        repartition_deterministically(
            train_df.select(key_col, label, *feature_cols), key_col, num_rows
        ),
        feature_cols,
    )
    with cached(examples.select("label", "features")) as examples:
        return forest.fit(examples)
