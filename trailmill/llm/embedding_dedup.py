"""Near-duplicate detection for embeddings, using one small-world graph per shard.

Identical vectors are deduplicated first. The rest are hash-partitioned into shards, which spreads large clusters of
near duplicates evenly. Each shard's graph is built once and stored. Every vector then queries every shard: each task
searches a pair of shards in both directions, so a link is missed only if the searches from both endpoints miss it.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.columns import is_finite, sum_or_zero
from trailmill.llm.links import (
    LINK_SUMMARY_SCHEMA,
    deduplicate_values,
    assign_components,
    summarise_links,
    with_components,
)
from trailmill.llm.small_world import SmallWorld
from trailmill.scaling.scratch import materialize, scratch_tables
from trailmill.session import get_partition_count

_GRAPH = "width int, shard int, slot int, node bigint, copies bigint, value array<double>, edges array<array<int>>"
# Graphs are searched in float32 with the threshold lowered by this margin; candidates are then verified in float64.
_ROUNDING_MARGIN = 1e-4


@dataclass(frozen=True)
class RecallAudit:
    """Settings for tuning the beam width before a shard is queried.

    The width is doubled until recall against brute force reaches ``target`` on two samples: real queries, and synthetic
    queries at the threshold around indexed vectors. The latter keep the audit meaningful when near duplicates are rare.
    """

    target: float = 0.97
    probes: int = 256
    first_beam: int = 16


def embedding_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.95,
    shard_rows: int = 40_000,
    min_shards: int = 3,
    audit: RecallAudit = RecallAudit(),
    shard_bytes: int = 32 << 20,
) -> DataFrame:
    """Return ``(vec_id, n_links, component_id, kept, audit_recall)`` for each input ``(vec_id, embedding)``.

    Two vectors are linked if a search finds the pair and their double-precision cosine similarity is at least
    ``threshold``. Identical vectors are always linked. ``component_id`` is the lowest id in the connected component,
    and that vector is marked ``kept``. ``audit_recall`` is the lowest recall that any audit accepted. Each task holds
    up to four copies of two shards. A shard has about ``shard_rows`` vectors, or fewer if needed to fit their float64
    values within ``shard_bytes``.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links. Vectors of different
    dimensions are never linked. Rows with the same id count as one vector with one result row; if their values differ,
    one is chosen deterministically. Rows with a null id produce one row without links or a component. Other columns
    are ignored. Empty input gives an empty result.
    """
    spark = embeddings.sparkSession
    rows = embeddings.selectExpr(
        "cast(vec_id as bigint) as id", "cast(embedding as array<double>) as value"
    )
    is_valid = (
        F.col("id").isNotNull()
        & F.forall("value", is_finite)
        & F.exists("value", lambda value: value != 0)
    )
    with scratch_tables(spark, "embeddings") as checkpoint:
        members, vectors = deduplicate_values(rows.filter(is_valid), checkpoint)
        n_vectors, n_elements = vectors.agg(
            F.count("*"), sum_or_zero(F.size("value"))
        ).first()
        n_shards = max(
            math.ceil(n_vectors / shard_rows),
            math.ceil(8 * n_elements / shard_bytes),
            min_shards,
        )
        shard = F.pmod(F.xxhash64("node"), F.lit(n_shards)).cast("int")
        sharded = vectors.withColumns(
            {
                "width": F.size("value"),
                "shard": shard,
                "draw": F.xxhash64("node", F.lit(1)),
            }
        )
        # This stage is CPU-heavy for its data size, so set the partition count explicitly to prevent coalescing.
        n_partitions = 4 * get_partition_count(spark)
        by_shard = sharded.repartition(n_partitions, "width", "shard").groupBy(
            "width", "shard"
        )
        graphs = checkpoint(by_shard.applyInArrow(_build_graph, _GRAPH))

        paired = graphs.withColumn(
            "other", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
        )
        paired = paired.withColumns(
            {"low": F.least("shard", "other"), "high": F.greatest("shard", "other")}
        )
        by_pair = paired.repartition(n_partitions, "width", "low", "high").groupBy(
            "width", "low", "high"
        )
        schema = f"{LINK_SUMMARY_SCHEMA}, recall double"
        summaries = checkpoint(
            by_pair.applyInArrow(
                lambda pair: _link_shards(pair, threshold, audit), schema
            )
        )

        (recall,) = summaries.agg(F.coalesce(F.min("recall"), F.lit(1.0))).first()
        result = with_components(
            rows.select("id").distinct(),
            assign_components(members, summaries.dropna(subset="node")),
        )
        return materialize(
            result.withColumnRenamed("id", "vec_id").withColumn(
                "audit_recall", F.lit(recall)
            )
        )


def _build_graph(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by([("draw", "ascending"), ("node", "ascending")])
    layers = SmallWorld.build(_l2_normalize(_to_scaled_matrix(shard))).layers
    edges = [
        [layer[slot] for layer in reversed(layers) if slot < len(layer)]
        for slot in range(len(shard))
    ]
    shard = shard.drop_columns("draw").append_column(
        "slot", pa.array(range(len(shard)), pa.int32())
    )
    return shard.append_column("edges", pa.array(edges, pa.list_(pa.list_(pa.int32()))))


def _read_graph(shard: pa.Table) -> SmallWorld:
    layer_counts = pc.list_value_length(shard["edges"]).to_numpy()
    layers = []
    for level in range(layer_counts[0]):
        n_nodes = np.count_nonzero(layer_counts > level)
        edges = pc.list_flatten(
            pc.list_element(shard["edges"][:n_nodes], level)
        ).to_numpy()
        layers.insert(0, edges.astype(np.intp).reshape(n_nodes, -1))
    return SmallWorld(_l2_normalize(_to_scaled_matrix(shard)), layers)


def _link_shards(pair: pa.Table, threshold: float, audit: RecallAudit) -> pa.Table:
    """Summarise the links between two shards, or within one, and append a null-node row with the audited recall."""
    pair = pair.sort_by([("shard", "ascending"), ("slot", "ascending")])
    n_low = pc.sum(pc.equal(pair["shard"], pair["low"])).as_py()
    is_self_join = pair["low"][0] == pair["high"][0]
    if not is_self_join and n_low in (0, len(pair)):
        return summarise_links(pair, []).append_column(
            "recall", pa.array([], pa.float64())
        )
    high_start = 0 if is_self_join else n_low
    low = _read_graph(pair[:n_low])
    high = _read_graph(pair[high_start:])
    vectors = _to_scaled_matrix(pair)
    norms = np.linalg.norm(vectors, axis=1)

    # A bitmap with one bit per pair merges both search directions in bounded memory, regardless of the link count.
    link_bitmap = np.zeros((n_low, math.ceil(len(high.vectors) / 8)), np.uint8)
    recalls = []
    search_threshold = threshold - _ROUNDING_MARGIN
    for query_graph, index_graph in (
        [(low, high)] if is_self_join else [(low, high), (high, low)]
    ):
        beam_width, recall = _tune_beam_width(
            index_graph, query_graph.vectors, threshold, audit
        )
        recalls.append(recall)
        for query, node in index_graph.within(
            query_graph.vectors, search_threshold, beam_width
        ):
            a, b = (query, node) if query_graph is low else (node, query)
            if is_self_join:
                a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
            cosines = np.einsum("ij,ij->i", vectors[a], vectors[high_start + b]) / (
                norms[a] * norms[high_start + b]
            )
            a, b = a[cosines >= threshold], b[cosines >= threshold]
            np.bitwise_or.at(link_bitmap, (a, b // 8), (128 >> b % 8).astype(np.uint8))

    summary = summarise_links(
        pair, ((a, high_start + b) for a, b in _iter_set_bits(link_bitmap))
    )
    return pa.concat_tables(
        [summary, pa.table({"recall": [min(recalls)]})], promote_options="default"
    )


def _tune_beam_width(
    graph: SmallWorld, queries: np.ndarray, threshold: float, audit: RecallAudit
) -> tuple[int, float]:
    """Double the beam width until it passes the audit or covers the graph; return it with its mean per-probe recall."""
    synthetic = _perturb_vectors(
        graph.vectors[:: math.ceil(len(graph.vectors) / audit.probes)], threshold
    )
    samples = [
        (probes, probes @ graph.vectors.T >= threshold)
        for probes in (synthetic, queries[-audit.probes :])
    ]
    beam_width = audit.first_beam
    while True:
        recall = 1.0
        for probes, ground_truth in samples:
            probes, ground_truth = (
                probes[ground_truth.any(axis=1)],
                ground_truth[ground_truth.any(axis=1)],
            )
            true_positives = np.zeros(len(probes))
            for query, node in graph.within(
                probes, threshold - _ROUNDING_MARGIN, beam_width
            ):
                true_positives += np.bincount(
                    query, ground_truth[query, node], len(probes)
                )
            if len(probes):
                recall = min(
                    recall, float(np.mean(true_positives / ground_truth.sum(axis=1)))
                )
        if recall >= audit.target or beam_width >= len(graph.vectors):
            return beam_width, recall
        beam_width *= 2


def _perturb_vectors(vectors: np.ndarray, threshold: float) -> np.ndarray:
    """Randomly rotate unit vectors so that their cosine similarity to the originals is just above the threshold."""
    cosine = min(threshold + _ROUNDING_MARGIN, 1.0)
    orthogonal = np.random.default_rng(0).standard_normal(vectors.shape)
    orthogonal -= np.einsum("ij,ij->i", orthogonal, vectors)[:, None] * vectors
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True).clip(1e-9)
    return _l2_normalize(cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal)


def _iter_set_bits(bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    nonzero_rows = np.flatnonzero(bits.any(axis=1))
    for rows in np.split(nonzero_rows, range(32, len(nonzero_rows), 32)):
        row, position = np.nonzero(np.unpackbits(bits[rows], axis=1))
        yield rows[row], position


def _to_scaled_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as a matrix, each scaled losslessly by a power of two so squares don't over- or underflow."""
    vectors = pc.list_flatten(table["value"]).to_numpy().reshape(len(table), -1)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
