"""Shared helpers for both near-duplicate operators: exact deduplication and connected component assignment.

Tasks never emit the full list of linked pairs. Each task emits a link count and one spanning forest edge per row, so
the output for a cluster of near-duplicates is linear in the cluster size rather than quadratic.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.scaling.components import connected_components
from trailmill.scaling.joins import prepare_for_skew_join
from trailmill.scaling.scratch import Materializer, scratch_tables

LINK_SUMMARY_SCHEMA = "node bigint, links bigint, root bigint"


def deduplicate_values(
    df: DataFrame, materializer: Materializer
) -> tuple[DataFrame, DataFrame]:
    """Split ``(id, value)`` into members ``(id, node, copies)`` and distinct values ``(node, copies, value)``.

    ``node`` is the minimum id for a value. Values are compared by a 128-bit digest. If an id has multiple values, one
    is selected deterministically.
    """
    hashes = (F.hex(F.xxhash64(F.lit(seed), "value")) for seed in (1, 2))
    with scratch_tables(df.sparkSession, "copies") as materialize_temp:
        hashed = materialize_temp(
            df.select("id", "value", F.concat_ws("-", *hashes).alias("digest"))
        )
        id_digests = hashed.groupBy("id").agg(F.max("digest").alias("digest"))
        groups = materialize_temp(
            id_digests.groupBy("digest").agg(
                F.min("id").alias("node"), F.count("*").alias("copies")
            )
        )
        values = (
            hashed.select("digest", "value")
            .dropDuplicates(["digest"])
            .join(groups, "digest")
        )
        return materializer(
            id_digests.join(groups, "digest").drop("digest")
        ), materializer(values.select("node", "copies", "value"))


def summarise_links(
    table: pa.Table, links: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Compute link counts and union-find roots (``LINK_SUMMARY_SCHEMA``) for a ``(node, copies)`` table.

    ``links`` yields batches as pairs of row index arrays. Each link must appear exactly once.
    """
    nodes = table["node"].to_numpy()
    copies = table["copies"].to_numpy()
    counts = np.zeros(len(nodes), np.int64)
    root = np.arange(len(nodes))
    for a, b in links:
        np.add.at(counts, a, copies[b])
        np.add.at(counts, b, copies[a])
        while (roots_differ := root[a] != root[b]).any():
            a = root[a[roots_differ]]
            b = root[b[roots_differ]]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (root[root] != root).any():
                root = root[root]
    has_links = counts > 0
    return pa.table(
        {
            "node": nodes[has_links],
            "links": counts[has_links],
            "root": nodes[root[has_links]],
        }
    )


def linked_components(summaries: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for nodes with at least one link."""
    return connected_components(
        summaries.select(F.col("node").alias("a"), F.col("root").alias("b"))
    )


def assign_components(members: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return ``(id, n_links, component_id)`` for each member. Exact duplicates count as linked to each other."""
    linked_nodes = (
        summaries.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(linked_components(summaries), "node")
    )
    return members.join(prepare_for_skew_join(linked_nodes), "node", "left").select(
        "id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )


def with_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``n_links``, ``component_id`` and ``kept``, joining on ``id``. Unmatched ids become singleton components."""
    component_id = F.coalesce("component_id", "id")
    return df.join(components, "id", "left").withColumns(
        {
            "n_links": F.zeroifnull("n_links"),
            "component_id": component_id,
            "kept": component_id.eqNullSafe(F.col("id")),
        }
    )
