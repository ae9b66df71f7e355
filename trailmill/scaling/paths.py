"""Single-source shortest paths over a graph sharded by region."""

import heapq
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.scaling.scratch import materialize
from trailmill.settings import MAX_TASK_EDGES


def shortest_path_costs(
    edges: DataFrame, source: Column, region_fn: Callable[[str], Column]
) -> DataFrame:
    """Return ``(node, cost)`` for the source and every node reachable over positive-cost edges ``(tail, head, cost)``.

    Relaxing one edge per Spark job would take as many jobs as the longest path has edges. Instead,
    each iteration solves whole shards from the costs known at their boundaries, so the iteration count
    is the number of times a path changes shard. ``region_fn`` maps a node column to a value shared by
    nearby nodes, which keeps that count low. Cross-shard edges are relaxed with a join, so region
    size bounds the data per task even if all traffic originates in one region.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    num_shards = max(math.ceil(edges.count() / MAX_TASK_EDGES.of(spark)), 1)

    def get_shard(node_col: str) -> Column:
        return F.pmod(F.xxhash64(region_fn(node_col)), F.lit(num_shards))

    edges = edges.withColumn("shard", get_shard("tail"))
    intra_shard_edges, cross_shard_edges = (
        edges.filter((F.col("shard") == get_shard("head")) == same_shard)
        for same_shard in (True, False)
    )
    known_costs = spark.range(0, 1, numPartitions=1).select(
        source.alias("node"),
        F.lit(0).cast("bigint").alias("total"),
        F.lit(True).alias("is_pending"),
    )
    while True:
        frontier = known_costs.filter("is_pending").select(
            get_shard("node").alias("at_shard"), "node", "total"
        )
        active_edges = intra_shard_edges.join(
            frontier.select(F.col("at_shard").alias("shard")).distinct(),
            "shard",
            "left_semi",
        )
        cogrouped = frontier.groupBy("at_shard").cogroup(active_edges.groupBy("shard"))
        settled = materialize(
            cogrouped.applyInPandas(_run_dijkstra, "node bigint, total bigint")
        )
        outgoing_edges = settled.join(cross_shard_edges, F.col("node") == F.col("tail"))
        candidate_costs = (
            known_costs.drop("is_pending")
            .union(settled)
            .withColumn("is_pending", F.lit(False))
            .union(
                outgoing_edges.select(
                    "head", F.col("total") + F.col("cost"), F.lit(True)
                )
            )
        )
        min_costs = candidate_costs.groupBy("node").agg(
            F.min(F.struct("total", "is_pending")).alias("best")
        )
        known_costs = materialize(min_costs.select("node", "best.*"))
        if known_costs.filter("is_pending").isEmpty():
            return known_costs.select("node", F.col("total").alias("cost"))


def _run_dijkstra(frontier: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """Run multi-source Dijkstra over one shard's edges, starting from its frontier nodes."""
    outgoing_edges = edges.groupby("tail").indices
    heads = edges["head"].tolist()
    costs = edges["cost"].tolist()
    queue = sorted(zip(frontier["total"].tolist(), frontier["node"].tolist()))
    settled = {}
    while queue:
        cost, node = heapq.heappop(queue)
        if node not in settled:
            settled[node] = cost
            for edge in outgoing_edges.get(node, ()):
                heapq.heappush(queue, (cost + costs[edge], heads[edge]))
    nodes = np.fromiter(settled, np.int64)
    totals = np.fromiter(settled.values(), np.int64)
    return pd.DataFrame({"node": nodes, "total": totals})
