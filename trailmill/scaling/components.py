"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.scaling.joins import prepare_for_skew_join
from trailmill.scaling.scratch import materialize
from trailmill.settings import MAX_TASK_EDGES


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for each node in the undirected edge list ``(a, b)``.

    The component id is its minimum node id. Each iteration merges every node into its lowest-hash neighbour,
    shrinking any graph by a constant factor, so even a long chain needs only a logarithmic number of iterations.
    Contraction stops once the remaining edges fit in a single task. Self-loops are ignored.
    """
    max_edges = MAX_TASK_EDGES.of(edges.sparkSession)
    node_type = edges.schema["a"].dataType.simpleString()
    edges = materialize(_normalize_edges(edges))
    leader_mappings = []
    while edges.count() > max_edges:
        leaders = materialize(_select_leaders(edges, seed=len(leader_mappings)))
        for endpoint in ("a", "b"):
            edges = (
                edges.join(leaders.toDF(endpoint, "leader"), endpoint)
                .withColumn(endpoint, F.col("leader"))
                .drop("leader")
            )
        edges = materialize(_normalize_edges(edges))
        leader_mappings.append(leaders)

    labels = edges.coalesce(1).mapInPandas(
        _label_components_locally, f"node {node_type}, component {node_type}"
    )
    if not leader_mappings:
        return labels
    for leaders in reversed(leader_mappings):
        propagated = leaders.join(
            labels.withColumnRenamed("node", "leader"), "leader", "left"
        )
        labels = materialize(
            propagated.select(
                "node", F.coalesce("component", "leader").alias("component")
            )
        )
    min_nodes = labels.groupBy("component").agg(F.min("node").alias("lowest"))
    return labels.join(prepare_for_skew_join(min_nodes), "component").select(
        "node", F.col("lowest").alias("component")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") != F.col("b")).distinct()


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Return ``(node, leader)``, where the leader has the lowest hash among the node and its neighbours."""
    min_endpoint = F.least(
        *(
            F.struct(
                F.xxhash64(F.lit(seed), endpoint).alias("hash"),
                F.col(endpoint).alias("node"),
            )
            for endpoint in "ab"
        )
    )
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("leader"))


def _label_components_locally(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    endpoints = [frame[["a", "b"]].to_numpy().ravel() for frame in frames]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
    root = np.arange(len(nodes))
    a = node_indices[0::2]
    b = node_indices[1::2]
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    yield pd.DataFrame({"node": nodes, "component": nodes[root]})
