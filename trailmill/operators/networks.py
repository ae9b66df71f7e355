"""Movement graphs: the bipartite user-cell visit graph and the cell-to-cell travel graph."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmill.functions.clock import epoch_seconds
from trailmill.functions.columns import sum_or_zero
from trailmill.functions.grid import cell_key, unpack_cell_key, position_key
from trailmill.operators.cells import DISTRICT_DIGITS, cell_entries
from trailmill.operators.steps import (
    located,
    owners,
    recording_order,
    filter_timed_points,
)
from trailmill.scaling.joins import prepare_for_skew_join
from trailmill.scaling.paths import shortest_path_costs
from trailmill.scaling.scratch import cached, materialize
from trailmill.session import get_partition_count
from trailmill.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS

RANK_ITERATIONS = 20
SOURCE_CELL_LAT, SOURCE_CELL_LON = 3991, 11640
# Scores are normalized and checkpointed at this interval. Each iteration multiplies their sum by
# at most the number of links, so there is no risk of overflow between checkpoints.
_ITERATIONS_PER_CHECKPOINT = 3
# Cells are partitioned into square regions of 2**5 cells per side, each with at most a million internal edges.
_REGION_BITS = 5


def compute_hits_scores(
    activities: DataFrame,
    points: DataFrame,
    iterations: int = RANK_ITERATIONS,
    digits: int = DISTRICT_DIGITS,
) -> DataFrame:
    """Compute HITS scores (Kleinberg, 1999), with users as hubs and the cells they visit as authorities.

    User scores and cell scores are each normalized to sum to 1.
    """
    if iterations < 1:
        raise ValueError(f"iterations must be at least 1, not {iterations}")
    visits = (
        located(points)
        .select("activity_id", position_key(digits).alias("cell"))
        .distinct()
    )
    links = materialize(
        visits.join(owners(activities), "activity_id")
        .select("user_id", "cell")
        .distinct()
    )
    cells = materialize(
        links.groupBy("cell").agg(F.count("*").cast("double").alias("score"))
    )
    cell_count, link_count = cells.agg(F.count("*"), sum_or_zero("score")).first()
    spark = links.sparkSession
    if cell_count <= MAX_BROADCAST_ROWS.of(spark):
        num_partitions = min(
            int(link_count) // MAX_GROUP_ROWS.of(spark) + 1, get_partition_count(spark)
        )
        with cached(
            links.repartition(num_partitions, "user_id").sortWithinPartitions("user_id")
        ) as cached_links:
            cells = _run_power_iteration(
                partial(_update_scores_by_broadcast, cached_links),
                cells,
                iterations - 1,
            )
    else:
        cells = _run_power_iteration(
            partial(_update_scores_by_joins, links), cells, iterations - 1
        )
    users = _normalize_scores(_propagate_scores(links, cells, "cell", "user_id"))
    return (
        users.withColumn("kind", F.lit("user"))
        .unionByName(
            cells.select(
                F.lit("cell").alias("kind"), *unpack_cell_key("cell"), "score"
            ),
            allowMissingColumns=True,
        )
        .select("kind", "user_id", "cell_lat", "cell_lon", "score")
    )


def _run_power_iteration(
    update_scores: Callable[[DataFrame], DataFrame], cells: DataFrame, iterations: int
) -> DataFrame:
    for iteration in range(iterations):
        cells = update_scores(
            _normalize_scores(cells)
            if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0
            else cells
        )
    return _normalize_scores(cells)


def _update_scores_by_broadcast(
    links_by_user: DataFrame, cells: DataFrame
) -> DataFrame:
    """Run one HITS iteration, broadcasting the small cell table to avoid shuffling the links.

    A user has at most one link per cell, which bounds the size of each window partition.
    """
    user_score = F.sum("score").over(Window.partitionBy("user_id"))
    scored_links = links_by_user.join(F.broadcast(cells), "cell").withColumn(
        "score", user_score
    )
    return scored_links.groupBy("cell").agg(F.sum("score").alias("score"))


def _update_scores_by_joins(links: DataFrame, cells: DataFrame) -> DataFrame:
    return _propagate_scores(
        links, _propagate_scores(links, cells, "cell", "user_id"), "user_id", "cell"
    )


def _propagate_scores(
    links: DataFrame, scores: DataFrame, source_col: str, target_col: str
) -> DataFrame:
    return (
        links.join(prepare_for_skew_join(scores), source_col)
        .groupBy(target_col)
        .agg(F.sum("score").alias("score"))
    )


def _normalize_scores(scores: DataFrame) -> DataFrame:
    scores = materialize(scores)
    return scores.withColumn(
        "score", F.col("score") / scores.agg(F.sum("score")).scalar()
    )


def build_travel_edges(points: DataFrame, digits: int = DISTRICT_DIGITS) -> DataFrame:
    """Build ``(tail, head, cost)`` edges, where cost is the median seconds from entering one cell to entering the next.

    Transitions are pre-aggregated by duration, so the exact median needs few rows even for high-traffic edges.
    """
    timed_points = filter_timed_points(points).withColumn(
        "second", epoch_seconds("date_time")
    )
    edge_window = Window.partitionBy("tail", "head")
    return (
        recording_order(points)
        .apart(
            timed_points,
            lambda order, df: order.with_previous(
                cell_entries(order, df, digits), ["second"]
            ),
        )
        .groupBy(
            F.col("prev_cell").alias("tail"),
            F.col("cell").alias("head"),
            (F.col("second") - F.col("prev_second")).alias("cost"),
        )
        .count()
        .filter(F.col("cost") > 0)
        .withColumn(
            "is_past_half",
            2 * F.sum("count").over(edge_window.orderBy("cost"))
            >= F.sum("count").over(edge_window),
        )
        .filter("is_past_half")
        .groupBy("tail", "head")
        .agg(F.min("cost").alias("cost"))
    )


def compute_travel_times(
    points: DataFrame,
    cell_lat: int = SOURCE_CELL_LAT,
    cell_lon: int = SOURCE_CELL_LON,
    digits: int = DISTRICT_DIGITS,
) -> DataFrame:
    """Compute the shortest travel time in seconds from a source cell to each cell reachable via observed transitions."""

    def get_region_key(cell_col: str) -> Column:
        return F.struct(
            *(F.shiftright(index, _REGION_BITS) for index in unpack_cell_key(cell_col))
        )

    costs = shortest_path_costs(
        build_travel_edges(points, digits),
        cell_key(F.lit(cell_lat), F.lit(cell_lon)),
        get_region_key,
    )
    return costs.select(*unpack_cell_key("node"), F.col("cost").alias("travel_seconds"))
