"""Build a trie of conversation prefixes to measure how much of a training set prefix caching would save.

Each turn is encoded as a fixed-width *step*, and each conversation as a *path* of steps. Paths are range-partitioned on
sampled boundaries (*splitters*). A node's members are contiguous in sort order, so only nodes on a splitter's path can
span shards. Those nodes form the *skeleton*, which is broadcast. Each shard computes its other nodes locally and emits
partial sums for its skeleton nodes, which are merged in a single aggregation.

Very long conversations are split by depth into *bands* to bound the row size. Each band is a separate path whose first
step is an *anchor*, a digest of all preceding bands.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256
from itertools import batched, groupby
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmill.functions.columns import floor_div
from trailmill.llm.texts import flatten_bytes, concat_ranges
from trailmill.scaling.joins import broadcast_if_small
from trailmill.scaling.numbering import with_offset
from trailmill.scaling.scratch import materialize
from trailmill.session import get_partition_count
from trailmill.settings import MAX_GROUP_ROWS

# A step is three 64-bit words: two from the digest of a turn, and the turn's size.
_STEP_WORDS, _STEP_BYTES = 3, 24
_SAMPLES_PER_SHARD = 16
# Metrics that a path propagates to its nodes from deeper bands.
_DESCENDANT_COLUMNS = ("n_children", "n_leaves", "saved_tokens")
_SUM_COLUMNS = ("n_convs", *_DESCENDANT_COLUMNS)
_PARTIAL_NODE_SCHEMA = """conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint,
    saved_tokens bigint, node bigint, parent_node bigint, members array<bigint>"""


class PrefixTrie(NamedTuple):
    """A trie whose nodes are keyed by minimum member ``conv_id`` and ``depth``. The key also locates the node's text.

    ``nodes`` adds ``parent_conv_id``, counts of members, children and descendant leaves, and ``saved_tokens``: the last
    turn's size times ``n_convs - 1``, summed over the node and its descendants.

    ``endings`` lists the ``members`` that end at a node, in ascending order. A node spanning shards has a row per shard.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    size: Column | None = None,
    band_turns: int = 512,
    shard_turns: int = 500_000,
) -> PrefixTrie:
    """Build a prefix trie from ``(conv_id, turn, role, text)``. ``conv_ids`` can add conversations with no turns.

    ``size`` is an expression over a turn's role and text, and defaults to the text length in code points. Turns are
    compared by 128 bits of their SHA-256, so text is never shuffled. Each task holds about ``shard_turns`` steps, and
    the skeleton holds one path of at most ``band_turns`` steps per shard. Neither setting affects the result.

    Null turns sort first, with ties broken by role and then digest. A null role or text is treated as empty, and rows
    with a null ``conv_id`` are ignored. Duplicate rows count as separate turns. Other columns are ignored. If there are
    no conversations, the trie has no nodes, not even a root.
    """
    turns = turns.filter(F.col("conv_id").isNotNull()).fillna("", ["role", "text"])
    digest = F.sha2(F.concat_ws(":", F.length("role"), "role", "text"), 256)
    step = F.unhex(
        F.concat(
            F.substring(digest, 1, 32),
            _to_hex(F.length("text") if size is None else size),
        )
    )
    steps = turns.select(
        F.col("conv_id").cast("bigint"), "turn", "role", step.alias("step")
    )
    steps = with_depth(steps, "role", "step")
    if conv_ids is not None:
        steps = steps.unionByName(
            conv_ids.select("conv_id").dropna(), allowMissingColumns=True
        )
    bands = materialize(_split_into_bands(steps, band_turns))
    bands = bands.withColumns(
        {
            "top": F.col("band") * band_turns,
            **dict.fromkeys(_DESCENDANT_COLUMNS, F.lit(0)),
        }
    )
    if bands.filter("band > 0").isEmpty():
        path_cols = {
            "path": F.concat(F.lit(bytes(_STEP_BYTES)), "steps"),
            "goes_on": F.lit(False),
        }
        return _build_forest(bands.withColumns(path_cols), shard_turns)

    paths = materialize(_with_anchors(bands))
    anchors = _build_forest(paths.filter("band > 0"), shard_turns).nodes.filter(
        F.col("parent_conv_id").isNull()
    )
    nodes, endings = _build_forest(
        materialize(_with_descendant_sums(paths, anchors, band_turns)), shard_turns
    )
    return PrefixTrie(nodes.filter("depth = 0 OR parent_conv_id IS NOT NULL"), endings)


def with_depth(turns: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add ``depth``, the 1-based row number per ``conv_id`` by ``turn``, nulls first. Turns are sorted per block."""
    block = F.coalesce(
        floor_div("turn", MAX_GROUP_ROWS.of(turns.sparkSession)), F.lit(-(2**63))
    )
    blocked = turns.withColumn("block", block)
    block_offset = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy("block")
    ) - F.col("count")
    offsets = (
        blocked.groupBy("conv_id", "block")
        .count()
        .select("conv_id", "block", block_offset.alias("earlier"))
    )
    row_in_block = F.row_number().over(
        Window.partitionBy("conv_id", "block").orderBy("turn", *tie_breakers)
    )
    numbered = blocked.withColumn("inside", row_in_block).join(
        offsets.filter("earlier > 0"), ["conv_id", "block"], "left"
    )
    return numbered.select(
        *turns.columns,
        (F.col("inside") + F.coalesce("earlier", F.lit(0))).alias("depth"),
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a hash of the ascending, comma-separated decimal ids that end at each.

    Partial SHA-256 hashes cannot be merged, so each node's member lists are streamed through the hasher in order.
    """
    node_key = ["conv_id", "depth"]
    member_lists = trie.endings.select(
        *node_key,
        F.col("members")[0].alias("first"),
        F.array_join(_to_decimal_strings("members"), ","),
    )
    ranked = member_lists.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*node_key).orderBy("first"))
    )
    digests = ranked.sortWithinPartitions(*node_key, "rank").mapInArrow(
        _compute_digests, "conv_id long, depth long, hash string"
    )
    with_hash = trie.nodes.join(digests, node_key, "left")
    return with_hash.select(
        *trie.nodes.columns,
        F.coalesce("hash", F.lit(sha256().hexdigest())).alias("ends_sha256"),
    )


@dataclass(frozen=True)
class Skeleton:
    """The trie of the sorted ``(path, conv_id)`` shard boundaries, stored as the node ids along each path.

    ``splitters[i]`` is the last row of shard ``i``.
    """

    splitters: list[tuple[bytes, int]]
    nodes: list[np.ndarray]

    @classmethod
    def of(cls, splitters: list[tuple[bytes, int]]) -> "Skeleton":
        nodes = []
        prev_path = b""
        node_ids = np.zeros(0, np.int64)
        next_id = 0
        for path, _ in splitters:
            n_shared = len(commonprefix([prev_path, path])) // _STEP_BYTES
            n_new = len(path) // _STEP_BYTES - n_shared
            prev_path = path
            node_ids = np.append(
                node_ids[:n_shared], np.arange(next_id, next_id + n_new)
            )
            next_id = next_id + n_new
            nodes.append(node_ids)
        return cls(splitters, nodes)

    def border(self, index: int) -> tuple[bytes, np.ndarray]:
        """Return a splitter's path and node ids, or empty values if ``index`` is out of range."""
        if 0 <= index < len(self.splitters):
            return self.splitters[index][0], self.nodes[index]
        return b"", np.zeros(0, np.int64)


def _split_into_bands(steps: DataFrame, band_turns: int) -> DataFrame:
    """Group steps into ``(conv_id, band, steps)`` rows.

    A full band is always followed by another, possibly empty, so that each anchor includes all of its members.
    """
    depth = F.coalesce("depth", F.lit(0))
    step_band = floor_div(F.greatest(depth - 1, F.lit(0)), band_turns)
    next_step_band = floor_div(depth, band_turns)
    banded = steps.withColumn("band", F.explode(F.sequence(step_band, next_step_band)))
    banded = banded.withColumn(
        "step", F.when(F.col("band") == step_band, F.col("step"))
    )
    ordered_steps = F.coalesce(
        F.expr("listagg(step) WITHIN GROUP (ORDER BY depth)"), F.lit(b"")
    )
    return banded.groupBy("conv_id", "band").agg(ordered_steps.alias("steps"))


def _with_anchors(bands: DataFrame) -> DataFrame:
    """Add ``path``, prefixed with the combined digest of preceding bands, and ``goes_on``, true if a band follows."""
    band_window = Window.partitionBy("conv_id").orderBy("band")
    digest = F.sha2(F.concat(F.unhex(_to_hex(F.col("band"))), "steps"), 256)
    words = (
        F.conv(F.substring(digest, start, 16), 16, -10).cast("bigint")
        for start in (1, 17)
    )
    anchor_words = (
        _to_hex(
            F.bit_xor(word).over(band_window.rowsBetween(Window.unboundedPreceding, -1))
        )
        for word in words
    )
    path = F.concat(F.unhex(F.concat(*anchor_words, _to_hex(F.lit(0)))), "steps")
    return bands.withColumns(
        {"path": path, "goes_on": F.lead("band").over(band_window).isNotNull()}
    ).drop("steps")


def _with_descendant_sums(
    paths: DataFrame, anchors: DataFrame, band_turns: int
) -> DataFrame:
    """Propagate each anchor's subtree totals up through the preceding bands of its minimum ``conv_id``."""
    subtree_totals = anchors.select(
        "conv_id", (F.col("depth") - band_turns).alias("top"), *_DESCENDANT_COLUMNS
    )
    subtree_totals = subtree_totals.withColumn("n_leaves", F.col("n_leaves") - 1)
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("top"))
    joined = (
        paths.drop(*_DESCENDANT_COLUMNS)
        .join(subtree_totals, ["conv_id", "top"], "left")
        .fillna(0, list(_DESCENDANT_COLUMNS))
    )
    return joined.withColumns(
        {
            name: F.sum(name).over(bottom_up_window)
            for name in ("n_leaves", "saved_tokens")
        }
    )


def _build_forest(paths: DataFrame, shard_turns: int) -> PrefixTrie:
    """Build one trie per distinct first step. Root nodes have a null parent."""
    skeleton = paths.sparkSession.sparkContext.broadcast(
        Skeleton.of(_compute_shard_boundaries(paths, shard_turns))
    )

    @F.arrow_udf("int")
    def assign_shard(path: pa.Array, conv_id: pa.Array) -> pa.Array:
        splitters = skeleton.value.splitters
        return pa.array(
            (
                bisect_left(splitters, row)
                for row in zip(path.to_pylist(), conv_id.to_pylist())
            ),
            pa.int32(),
        )

    sharded = paths.select(
        assign_shard("path", "conv_id").alias("shard"),
        "path",
        "conv_id",
        "top",
        "goes_on",
        *_DESCENDANT_COLUMNS,
    )
    shard_nodes = materialize(
        sharded.groupBy("shard").applyInArrow(
            lambda table: _build_shard_nodes(table, skeleton.value),
            _PARTIAL_NODE_SCHEMA,
        )
    )
    skeleton_nodes = (
        shard_nodes.filter(F.col("node").isNotNull())
        .groupBy("node", "parent_node", "depth")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        )
    )
    id_lookup = broadcast_if_small(skeleton_nodes.select("node", "conv_id"))

    def resolve_conv_id(df: DataFrame, node_col: str, id_col: str) -> DataFrame:
        return df.join(
            id_lookup.toDF(node_col, "smallest"), node_col, "left"
        ).withColumn(id_col, F.coalesce("smallest", id_col))

    nodes = shard_nodes.filter(F.col("node").isNull()).unionByName(
        skeleton_nodes, allowMissingColumns=True
    )
    return PrefixTrie(
        resolve_conv_id(nodes, "parent_node", "parent_conv_id").select(
            "conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS
        ),
        resolve_conv_id(
            shard_nodes.filter(F.size("members") > 0), "node", "conv_id"
        ).select("conv_id", "depth", "members"),
    )


def _compute_shard_boundaries(
    paths: DataFrame, shard_turns: int
) -> list[tuple[bytes, int]]:
    """Sample ``(path, conv_id)`` boundaries that split the sorted paths into shards with similar step counts.

    Including ``conv_id`` lets duplicate conversations be split across shards.
    """
    (total_bytes,) = paths.agg(F.sum(F.length("path"))).first()
    if total_bytes is None:
        return []
    n_shards = max(
        get_partition_count(paths.sparkSession),
        math.ceil(total_bytes / _STEP_BYTES / shard_turns),
    )
    sample_hash = F.pmod(F.xxhash64("conv_id", "top"), F.lit(total_bytes))
    sample = paths.filter(
        sample_hash < F.length("path") * float(_SAMPLES_PER_SHARD * n_shards)
    ).select("path", "conv_id")
    boundaries = with_offset(sample, "rank", sample.columns).filter(
        (F.col("rank") + 1) % _SAMPLES_PER_SHARD == 0
    )
    return sorted((bytes(path), conv_id) for path, conv_id, _ in boundaries.collect())


def _build_shard_nodes(table: pa.Table, skeleton: Skeleton) -> pa.Table:
    """Build the trie nodes for one shard.

    A path's contribution to each of its nodes is derived from its longest common prefix with the previous path (the
    lower splitter for the first path). This makes every metric a sum over members, both within and across shards.
    """
    table = table.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    columns = {
        name: table[name].to_numpy()
        for name in ("conv_id", "top", "goes_on", *_DESCENDANT_COLUMNS)
    }
    (lower, lower_nodes), (upper, upper_nodes) = (
        skeleton.border(table["shard"][0].as_py() - lag) for lag in (1, 0)
    )
    data, offsets = flatten_bytes(
        pa.array([lower, *table["path"].to_pylist(), upper], pa.large_binary())
    )
    steps, offsets = data.view(">i8").reshape(-1, _STEP_WORDS), offsets // _STEP_BYTES
    lengths = np.diff(offsets)
    path_idx = np.arange(1, len(table) + 1)

    def common_prefix_lengths(other_idx: np.ndarray) -> np.ndarray:
        common = np.minimum(lengths[path_idx], lengths[other_idx])
        differs = (
            steps[concat_ranges(offsets[path_idx], common)]
            != steps[concat_ranges(offsets[other_idx], common)]
        ).any(axis=1)
        np.minimum.at(
            common,
            np.repeat(path_idx - 1, common)[differs],
            concat_ranges(0 * common, common)[differs],
        )
        return common

    # One entry per (path, node) pair.
    row = np.repeat(path_idx - 1, lengths[path_idx])
    level = concat_ranges(0 * path_idx, lengths[path_idx])
    prefix_length = common_prefix_lengths(path_idx - 1)[row]
    is_last = level == lengths[path_idx][row] - 1
    is_new = level >= prefix_length
    savings = np.where(is_new, 0, steps[offsets[1] : offsets[-2], -1])
    cumulative_savings = np.cumsum(savings)
    contributions = {
        "n_convs": np.ones_like(row),
        "n_children": np.where(
            is_last, columns["n_children"][row], level + 1 >= prefix_length
        ),
        "n_leaves": (is_new | (prefix_length < lengths[row]))
        + columns["n_leaves"][row],
        "saved_tokens": cumulative_savings[is_last][row]
        - cumulative_savings
        + savings
        + columns["saved_tokens"][row],
    }
    skeleton_ids = np.full(len(row), -1)
    for boundary_idx, nodes in ((0, lower_nodes), (len(table) + 1, upper_nodes)):
        on_boundary = (
            level < common_prefix_lengths(np.full_like(path_idx, boundary_idx))[row]
        )
        skeleton_ids[on_boundary] = nodes[level[on_boundary]]

    level_order = np.argsort(level, kind="stable")
    is_node_start = (is_new | (row == 0))[level_order]
    node_starts = np.flatnonzero(is_node_start)
    first_entry = level_order[is_node_start]
    node_idx = np.empty_like(row)
    node_idx[level_order] = np.cumsum(is_node_start) - 1
    min_conv_ids = np.minimum.reduceat(
        columns["conv_id"][row[level_order]], node_starts
    )
    ending_entries = level_order[(is_last & ~columns["goes_on"][row])[level_order]]
    ending_offsets = np.searchsorted(
        node_idx[ending_entries], np.arange(len(first_entry) + 1)
    ).astype(np.int32)
    is_root = level[first_entry] == 0
    return pa.table(
        {
            "conv_id": min_conv_ids,
            "depth": columns["top"][row[first_entry]] + level[first_entry],
            "parent_conv_id": pa.array(
                min_conv_ids[node_idx[first_entry - 1]], mask=is_root
            ),
            **{
                name: np.add.reduceat(values[level_order], node_starts, dtype=np.int64)
                for name, values in contributions.items()
            },
            "node": pa.array(
                skeleton_ids[first_entry], mask=skeleton_ids[first_entry] < 0
            ),
            "parent_node": pa.array(
                skeleton_ids[first_entry - 1],
                mask=is_root | (skeleton_ids[first_entry - 1] < 0),
            ),
            "members": pa.ListArray.from_arrays(
                ending_offsets, columns["conv_id"][row[ending_entries]]
            ),
        }
    )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_members(node_key: tuple[int, int], node_rows: Iterator[tuple]) -> dict:
        hasher = sha256()
        for *_, members, rank in node_rows:
            hasher.update(("," * (rank > 1) + members).encode())
        return {
            "conv_id": node_key[0],
            "depth": node_key[1],
            "hash": hasher.hexdigest(),
        }

    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    for results in batched(
        (hash_members(*group) for group in groupby(rows, lambda row: row[:2])), 10_000
    ):
        yield pa.RecordBatch.from_pylist(results)


def _to_hex(value: Column) -> Column:
    """Format a 64-bit integer as 16 hex digits, treating null as 0."""
    return F.lpad(F.hex(F.coalesce(value.cast("bigint"), F.lit(0))), 16, "0")


def _to_decimal_strings(col_name: str) -> Column:
    return F.col(col_name).cast("array<string>")
