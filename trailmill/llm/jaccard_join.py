"""An exact self-join of documents on the Jaccard similarity of their word shingles.

A count-vector R-tree (``count_tree``) generates candidate pairs, which are then verified against the full sets. Each
tree must fit in one task, and probing every tree with every document would take quadratic time. Documents are
therefore filtered and partitioned first, in steps that never separate two similar sets:

1. Prefix filtering: exclude documents with too many shingles that occur in no other document.
2. Deduplication: collapse identical sets into one.
3. Blocking: group sets that share one of their rarest shingles into a block (the ``neighbourhood`` column).
4. Tiling: pack blocks into tiles of bounded size. Small blocks share a tile; a large block spans several, which are
   joined pairwise wherever their set sizes are close enough.

Counting every link in a cluster of near-duplicates is quadratic in the cluster size, though the work is spread over
many tasks. If only connected components are needed, adjacent tiles are joined first, and further comparisons within
each block's largest component (its core) are skipped.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmill.functions.columns import floor_div
from trailmill.llm.count_tree import (
    CountTree,
    build_count_vectors,
    meets_jaccard_threshold,
)
from trailmill.llm.links import (
    LINK_SUMMARY_SCHEMA,
    deduplicate_values,
    assign_components,
    linked_components,
    summarise_links,
    with_components,
)
from trailmill.llm.shingles import shingle_sets
from trailmill.llm.texts import (
    temp_column_name,
    concat_ranges,
    sanitize_text,
    with_batch_columns,
)
from trailmill.scaling.components import connected_components
from trailmill.scaling.joins import broadcast_if_few_rows, prepare_for_skew_join
from trailmill.scaling.numbering import with_offset
from trailmill.scaling.scratch import Materializer, materialize, scratch_tables

# Extra weight per set, in shingles, when filling tiles. This bounds the number of pairs that two tiles can form.
_SET_OVERHEAD = 1_000
_PREFIX_SCHEMA = "size bigint, prefix array<bigint>, most_own bigint"


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    count_links: bool = True,
    tile_shingles: int = 250_000,
) -> DataFrame:
    """Return ``(doc_id, n_shingles, n_links, component_id, kept)`` for each document in ``(doc_id, text)``.

    Each document becomes a set of ``width``-word shingles, after splitting on ASCII whitespace and lowercasing A to Z;
    a shorter text forms one shingle. Two documents are linked if their Jaccard similarity is greater than or equal to
    ``threshold``. ``n_links`` counts directly linked documents and is omitted if ``count_links`` is false.
    ``component_id`` is the lowest id in the connected component, and ``kept`` flags that document. ``tile_shingles``
    bounds memory per task and does not affect the result.

    A null text or one without words has an empty set and no links. Long texts are not truncated. Rows with the same
    id are treated as one document with one result row; if their texts differ, it reports the largest set size and the
    links of one deterministically chosen text. Rows with a null id produce one row without links or a component.
    Other columns are ignored. Empty input returns an empty result.
    """
    if width < 1 or not 0 < threshold <= 1:
        raise ValueError(
            f"width must be positive and threshold in (0, 1], not {width} and {threshold}"
        )
    min_similarity = Fraction(threshold).limit_denominator(10_000)
    texts = docs.select(F.col("doc_id").cast("bigint").alias("id"), sanitize_text())
    with scratch_tables(docs.sparkSession, "jaccard") as keep:
        flagged = _flag_candidates(texts, width, min_similarity, keep)
        candidates = texts.join(
            broadcast_if_few_rows(flagged.filter("is_hopeful").select("id")),
            "id",
            "left_semi",
        )
        candidates = with_batch_columns(
            candidates,
            partial(_compute_shingle_sets, width=width),
            "value array<bigint>",
            F.col("text"),
        )
        members, sets = deduplicate_values(candidates, keep)

        def compute_links(placed: DataFrame, pairs: DataFrame) -> DataFrame:
            by_pair = sets.join(_seats(placed, pairs), "node").groupBy(
                "indexed_tile", "probing_tile"
            )
            return keep(
                by_pair.applyInArrow(
                    lambda rows: _join_tiles(rows, min_similarity), LINK_SUMMARY_SCHEMA
                )
            )

        blocks = _assign_blocks(sets, min_similarity, keep)
        placed = keep(
            _assign_tiles(blocks.withColumn("is_core", F.lit(False)), tile_shingles)
        )
        if count_links:
            summaries = compute_links(
                placed, _candidate_tile_pairs(placed, min_similarity)
            )
        else:
            summaries = compute_links(placed, _adjacent_tile_pairs(placed))
            if not (large_blocks := _filter_large_blocks(placed)).isEmpty():
                placed = keep(
                    _assign_tiles(
                        _flag_largest_components(large_blocks, summaries, keep),
                        tile_shingles,
                    )
                )
                summaries = summaries.union(
                    compute_links(placed, _candidate_tile_pairs(placed, min_similarity))
                )

        all_docs = flagged.select("id", "n_shingles")
        result = with_components(
            all_docs, assign_components(members, summaries)
        ).withColumnRenamed("id", "doc_id")
        return materialize(result if count_links else result.drop("n_links"))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Return one row for each document that ``jaccard_join`` keeps, plus all rows with a null id.

    If several rows share an id, one is chosen deterministically.
    """
    join_key = temp_column_name()
    components = jaccard_join(docs, width, threshold, count_links=False)
    dropped_ids = broadcast_if_few_rows(
        components.filter("NOT kept").select(F.col("doc_id").alias(join_key))
    )
    retained_docs = docs.join(
        dropped_ids, F.col("doc_id") == F.col(join_key), "left_anti"
    )
    duplicate_ids = (
        docs.groupBy("doc_id").count().filter("count > 1 AND doc_id IS NOT NULL")
    )
    return _deduplicate_by_id(
        retained_docs, materialize(duplicate_ids.select("doc_id"))
    )


def _deduplicate_by_id(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep the row with the lowest hash for each id in ``ids``. Other rows pass through without aggregation."""
    if not (n_ids := ids.count()):
        return docs
    join_key = temp_column_name()
    ids = broadcast_if_few_rows(ids.toDF(join_key), n_ids)
    join_condition = F.col("doc_id") == F.col(join_key)
    duplicates = docs.join(ids, join_condition, "left_semi").select(
        F.struct("*").alias("row")
    )
    deduplicated = duplicates.groupBy("row.doc_id").agg(
        F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
    )
    return docs.join(ids, join_condition, "left_anti").union(
        deduplicated.select("row.*")
    )


def _compute_prefixes(batch: pa.RecordBatch, width: int, threshold: Fraction) -> dict:
    """Compute each set's size, its prefix, and the maximum number of unshared prefix shingles that allows a match.

    A matching set lacks at most ``size - min_overlap`` of a set's shingles. If both prefixes are extended by
    ``margin``, they overlap by at least the smaller margin (Wang, Li and Feng, 2012), and a matching set has at least
    ``min_overlap`` shingles.
    """

    def margin(size: np.ndarray) -> np.ndarray:
        return 1 + size // 10

    sets = shingle_sets(batch["text"], width)
    sizes = pc.list_value_length(sets).to_numpy().astype(np.int64)
    min_overlap = -(-sizes * threshold.numerator // threshold.denominator)
    prefix_lengths = np.minimum(sizes - min_overlap + margin(sizes), sizes)
    shingles = sets.values.to_numpy()[
        concat_ranges(sets.offsets.to_numpy()[:-1], prefix_lengths)
    ]
    prefix = pa.ListArray.from_arrays(
        np.concatenate([[0], np.cumsum(prefix_lengths)]), shingles
    )
    return {
        "size": sizes,
        "prefix": prefix,
        "most_own": prefix_lengths - margin(min_overlap),
    }


def _compute_shingle_sets(batch: pa.RecordBatch, width: int) -> dict:
    return {"value": shingle_sets(batch["text"], width)}


def _flag_candidates(
    texts: DataFrame, width: int, threshold: Fraction, keep: Materializer
) -> DataFrame:
    """Return ``(id, n_shingles, is_hopeful)``, flagging documents that share enough of their prefix to have a match."""
    prefix_fn = partial(_compute_prefixes, width=width, threshold=threshold)
    with scratch_tables(texts.sparkSession, "prefixes") as materialize_temp:
        prefixes = materialize_temp(
            with_batch_columns(texts, prefix_fn, _PREFIX_SCHEMA, F.col("text")).drop(
                "text"
            )
        )
        by_shingle = prefixes.select(
            "id", F.explode("prefix").alias("shingle")
        ).groupBy("shingle")
        unshared = by_shingle.agg(
            F.min("id").alias("id"), F.count("*").alias("holders")
        ).filter("holders = 1")
        unshared_counts = unshared.groupBy("id").agg(F.count("*").alias("own"))
        limits = prefixes.groupBy("id").agg(
            F.max("size").alias("n_shingles"), F.max("most_own").alias("most_own")
        )
        is_candidate = (F.zeroifnull("own") <= F.col("most_own")).alias("is_hopeful")
        return keep(
            limits.join(unshared_counts, "id", "left").select(
                "id", "n_shingles", is_candidate
            )
        )


def _assign_blocks(
    sets: DataFrame, threshold: Fraction, keep: Materializer
) -> DataFrame:
    """Return ``(node, size, neighbourhood)`` for sets that may have a match. Matching sets always share a block.

    Each set's shared shingles are ranked by descending frequency. In both sets of a matching pair, the rank of their
    rarest common shingle is at least the size of their overlap. Shingles ranked before the minimum overlap can
    therefore be skipped, which drops boilerplate however frequent it is. The overlap is a larger fraction of the
    smaller set, and both sets are expanded to the size class of the larger.
    """
    postings = sets.select(
        "node",
        F.size("value").cast("bigint").alias("size"),
        F.explode("value").alias("shingle"),
    )
    shingle_counts = (
        postings.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), F.desc("shingle"))
    )
    rare_postings = postings.join(
        prepare_for_skew_join(shingle_counts), "shingle"
    ).withColumn("rank", rank)
    max_match_size = floor_div(
        F.col("size") * threshold.denominator, threshold.numerator
    )
    rare_postings = keep(
        rare_postings.filter(_meets_ratio("rank", "size", threshold)).select(
            "node",
            "size",
            "shingle",
            F.explode(
                F.sequence(F.length(F.bin("size")), F.length(F.bin(max_match_size)))
            ).alias("size_class"),
            _meets_ratio("rank", "size", 2 * threshold / (1 + threshold)).alias(
                "may_be_smaller"
            ),
        )
    )
    min_nodes = (
        rare_postings.filter("may_be_smaller")
        .groupBy("shingle", "size_class")
        .agg(F.min("node").alias("b"))
    )
    edges = rare_postings.join(
        prepare_for_skew_join(min_nodes), ["shingle", "size_class"]
    ).select(F.col("node").alias("a"), "b")
    blocks = connected_components(edges).withColumnRenamed("component", "neighbourhood")
    return keep(rare_postings.select("node", "size").distinct().join(blocks, "node"))


def _meets_ratio(part: str, total: str, share: Fraction) -> Column:
    return (
        F.col(part).cast("bigint") * share.denominator >= F.col(total) * share.numerator
    )


def _assign_tiles(sets: DataFrame, tile_shingles: int) -> DataFrame:
    """Add a ``tile`` column to ``(node, size, neighbourhood, is_core)``, ordering core sets last within each block."""
    sort_columns = ["neighbourhood", "is_core", "size", "node"]
    offsets = with_offset(
        sets.withColumn("room", F.col("size") + _SET_OVERHEAD),
        "offset",
        sort_columns,
        "room",
    )
    return offsets.select(
        *sort_columns, floor_div("offset", tile_shingles).alias("tile")
    )


def _candidate_tile_pairs(placed: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each block's tile pairs whose set sizes allow a link, excluding pairs that contain only core sets."""
    tile_stats = placed.groupBy("neighbourhood", "tile").agg(
        F.min("size"), F.max("size"), F.bool_and("is_core")
    )
    indexed = tile_stats.toDF(
        "neighbourhood", "indexed_tile", "least", "most", "is_core"
    ).filter("NOT is_core")
    probing = tile_stats.toDF(
        "neighbourhood", "probing_tile", "other_least", "other_most", "other_is_core"
    )
    size_filter = _meets_ratio("most", "other_least", threshold) & _meets_ratio(
        "other_most", "least", threshold
    )
    return (
        indexed.join(probing, "neighbourhood")
        .filter("indexed_tile <= probing_tile")
        .filter(size_filter)
    )


def _adjacent_tile_pairs(placed: DataFrame) -> DataFrame:
    """Pair each tile with itself and with the next tile in the same block."""
    tiles = placed.select(
        "neighbourhood", F.col("tile").alias("probing_tile")
    ).distinct()
    pairs = tiles.withColumn(
        "indexed_tile", F.explode(F.sequence(F.col("probing_tile") - 1, "probing_tile"))
    )
    return pairs.join(
        tiles.toDF("neighbourhood", "indexed_tile"), ["neighbourhood", "indexed_tile"]
    )


def _seats(placed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Replicate each set's block and tile assignment once for every tile pair that needs it."""
    pair_tiles = pairs.withColumn(
        "tile", F.explode(F.array_distinct(F.array("indexed_tile", "probing_tile")))
    )
    assignments = placed.join(pair_tiles, ["neighbourhood", "tile"])
    return assignments.select(
        "node", "neighbourhood", "tile", "indexed_tile", "probing_tile"
    )


def _filter_large_blocks(placed: DataFrame) -> DataFrame:
    """Return the sets in blocks that span non-adjacent tiles."""
    tile_spans = placed.groupBy("neighbourhood").agg(
        (F.max("tile") - F.min("tile")).alias("reach")
    )
    return placed.join(
        prepare_for_skew_join(tile_spans.filter("reach > 1")),
        "neighbourhood",
        "left_semi",
    )


def _flag_largest_components(
    large_blocks: DataFrame, summaries: DataFrame, keep: Materializer
) -> DataFrame:
    """Set ``is_core`` for the largest connected component found so far in each block."""
    labelled = large_blocks.join(linked_components(summaries), "node", "left")
    labelled = keep(labelled.withColumn("component", F.coalesce("component", "node")))
    cores = (
        labelled.groupBy("neighbourhood", "component").count().groupBy("neighbourhood")
    )
    cores = prepare_for_skew_join(
        cores.agg(F.max(F.struct("count", "component"))["component"].alias("core"))
    )
    return labelled.join(cores, "neighbourhood").withColumn(
        "is_core", F.col("component") == F.col("core")
    )


def _join_tiles(rows: pa.Table, threshold: Fraction) -> pa.Table:
    return summarise_links(rows, _verify_candidate_pairs(rows, threshold))


def _verify_candidate_pairs(
    rows: pa.Table, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index one tile, probe it with the other, and yield candidate pairs whose exact similarity meets the threshold."""
    shingles = pc.list_flatten(rows["value"]).combine_chunks()
    sizes = pc.list_value_length(rows["value"]).to_numpy().astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    vectors = build_count_vectors(
        shingles.to_numpy(), sizes, rows["neighbourhood"].to_numpy()
    )
    tiles = rows["tile"].to_numpy()
    indexed, probing = (
        np.flatnonzero(tiles == rows[side][0].as_py())
        for side in ("indexed_tile", "probing_tile")
    )

    encoded = shingles.dictionary_encode()
    codes = encoded.indices.to_numpy()
    in_probe = np.zeros(len(encoded.dictionary), bool)
    for probes, hits in CountTree.load(vectors[indexed]).candidates(
        vectors[probing], threshold
    ):
        a, b = probing[probes], indexed[hits]
        is_unique_pair = (tiles[a] != tiles[b]) | (a < b)
        a, b = a[is_unique_pair], b[is_unique_pair]
        overlaps = np.zeros(len(a), np.int64)
        for probe in np.unique(a):
            probe_codes = codes[starts[probe] : starts[probe] + sizes[probe]]
            candidates = b[a == probe]
            in_probe[probe_codes] = True
            shared = in_probe[
                codes[concat_ranges(starts[candidates], sizes[candidates])]
            ]
            overlaps[a == probe] = np.add.reduceat(
                shared, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
            )
            in_probe[probe_codes] = False
        is_similar = meets_jaccard_threshold(overlaps, sizes[a] + sizes[b], threshold)
        yield a[is_similar], b[is_similar]
