"""Recommend landmarks using item-based collaborative filtering.

For each place a user has visited (an anchor), a candidate place scores the fraction of the anchor's visitors who also
visited the candidate. These scores are summed over the user's anchors.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmill.learning.forests import is_held_out
from trailmill.operators.places import build_place_index, filter_valid_places
from trailmill.operators.steps import located, owners
from trailmill.scaling.numbering import with_offset
from trailmill.scaling.scratch import materialize
from trailmill.session import get_partition_count
from trailmill.settings import MAX_BROADCAST_ROWS, MAX_TASK_SCORES

RECOMMENDATIONS = 10
_PAIR = ["user_id", "place_id"]


def recommend(
    activities: DataFrame,
    points: DataFrame,
    places: DataFrame,
    n: int = RECOMMENDATIONS,
) -> tuple[DataFrame, DataFrame]:
    """Return each user's top ``n`` unvisited places, and holdout hit counts for the model and a popularity baseline."""
    activity_places = (
        build_place_index(places)
        .containing(located(points))
        .select("activity_id", "place_id")
        .distinct()
    )
    visits = activity_places.join(owners(activities), "activity_id").groupBy(*_PAIR)
    visits = materialize(visits.agg(F.bool_and(is_held_out()).alias("is_hit")))
    train_visits = visits.filter("NOT is_hit").select(*_PAIR)
    visitor_counts = (
        filter_valid_places(places)
        .select("place_id")
        .join(train_visits.groupBy("place_id").count(), "place_id", "left")
    )
    popularity = with_offset(
        visitor_counts.fillna(0), "popularity", [F.desc("count"), "place_id"]
    )

    anchors = train_visits.withColumnRenamed("place_id", "anchor")
    cooccurrences = (
        anchors.join(train_visits, "user_id")
        .groupBy("anchor", "place_id")
        .agg(F.count("*").alias("both"))
    )
    cooccurrences = cooccurrences.join(
        popularity.select(F.col("place_id").alias("anchor"), "count"), "anchor"
    )
    # Store scores as fixed-point integers (millionths) so that sums do not depend on row order.
    similarities = cooccurrences.select(
        "anchor", "place_id", F.expr("1000000 * both div (count + 1)").alias("score")
    )
    related_places = _top_related_places(
        anchors, similarities.join(popularity.drop("count"), "place_id"), n
    )
    # For a user who has visited k places, the n + k most popular places include at least n unvisited ones.
    popularity_ranks = F.explode(F.sequence(F.lit(0), F.col("count") + n - 1)).alias(
        "popularity"
    )
    popular_places = (
        train_visits.groupBy("user_id")
        .count()
        .select("user_id", popularity_ranks)
        .join(popularity, "popularity")
    )
    scores = (
        related_places.union(popular_places.select(*_PAIR, F.lit(0)))
        .groupBy(*_PAIR)
        .agg(F.sum("score").alias("score"))
    )

    ranked = materialize(
        scores.join(visits, _PAIR, "left")
        .filter("is_hit IS NOT FALSE")
        .fillna({"is_hit": False})
        .join(popularity, "place_id")
        .withColumns(
            {
                "place_rank": _rank_within_user(F.desc("score"), "popularity"),
                "baseline_rank": _rank_within_user("popularity"),
            }
        )
        .filter(F.least("place_rank", "baseline_rank") <= n)
    )
    metrics = ranked.agg(
        F.count_if(F.col("is_hit") & (F.col("place_rank") <= n)).alias("hits"),
        F.count_if(F.col("is_hit") & (F.col("baseline_rank") <= n)).alias(
            "baseline_hits"
        ),
    )
    return (
        ranked.filter(F.col("place_rank") <= n).select(
            "user_id", "place_rank", "place_id", "is_hit"
        ),
        metrics,
    )


def _top_related_places(
    anchors: DataFrame, similarities: DataFrame, n: int
) -> DataFrame:
    """Return each user's top ``n`` places by total score, excluding the user's anchors.

    The join has a large fan-out that Spark cannot estimate, so its output size is computed first and used to choose
    the partition count. Rows are partitioned by user, so each task sums and ranks locally and emits only the top ``n``
    per user.
    """
    spark = anchors.sparkSession
    similarities = materialize(similarities)
    (num_join_rows,) = (
        anchors.join(similarities.groupBy("anchor").count(), "anchor")
        .agg(F.sum("count"))
        .first()
    )
    num_partitions = max(
        math.ceil((num_join_rows or 0) / MAX_TASK_SCORES.of(spark)),
        get_partition_count(spark),
    )
    if similarities.count() <= MAX_BROADCAST_ROWS.of(spark):
        candidates = anchors.repartition(num_partitions, "user_id").join(
            F.broadcast(similarities), "anchor"
        )
    else:
        candidates = anchors.join(similarities, "anchor").repartition(
            num_partitions, "user_id"
        )
    return (
        candidates.groupBy(*_PAIR, "popularity")
        .agg(
            F.sum("score").alias("score"),
            F.bool_or(F.col("anchor") == F.col("place_id")).alias("is_known"),
        )
        .filter("NOT is_known")
        .withColumn("place_rank", _rank_within_user(F.desc("score"), "popularity"))
        .filter(F.col("place_rank") <= n)
        .select(*_PAIR, "score")
    )


def _rank_within_user(*order: Column | str) -> Column:
    return F.row_number().over(Window.partitionBy("user_id").orderBy(*order))
