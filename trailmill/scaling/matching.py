"""Link rows into the minimum number of chains using a maximum bipartite matching of rows to successors.

Valid successors are defined by a predicate, since there may be far too many pairs to materialize. Each task evaluates
the predicate for one pair of blocks and returns at most one link per row.

Large groups are hash-partitioned into blocks that are matched independently, which is already close to optimal. The
remaining links are found by searching for augmenting paths from all unmatched rows at once (Azad, Buluç and Pothen,
2017). The matching is maximum once no augmenting path is found.
"""

from collections.abc import Callable
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.scaling.crowds import repartition_for_compute
from trailmill.scaling.joins import broadcast_if_small
from trailmill.scaling.scratch import Materializer, materialize, scratch_tables

# Takes two blocks of rows and returns a boolean matrix: [i, j] is true if row j of the second may follow row i of the first.
SuccessorPredicate = Callable[[pd.DataFrame, pd.DataFrame], np.ndarray]
_LINKS_SCHEMA = "id bigint, next_id bigint"
_BATCH_SIZE = 128


def maximum_matching(
    df: DataFrame, group_col: str, may_follow: SuccessorPredicate, block_rows: int
) -> DataFrame:
    """Return a maximum set of links ``(id, next_id)`` within each group, using each id at most once per side."""
    block_counts = df.groupBy(group_col).agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    blocked = df.join(broadcast_if_small(block_counts), group_col).withColumn(
        "block", F.pmod(F.xxhash64("id"), "blocks")
    )
    with scratch_tables(df.sparkSession, "matching") as checkpoint:
        by_block = repartition_for_compute(blocked, group_col, "block").groupBy(
            group_col, "block"
        )
        links = checkpoint(
            by_block.applyInPandas(
                lambda block: _match_block(block, may_follow), _LINKS_SCHEMA
            )
        )
        pending = checkpoint(blocked.filter(F.col("blocks") > 1))
        while not pending.isEmpty():
            new_links = checkpoint(
                _augmenting_links(pending, links, group_col, may_follow, checkpoint)
            )
            links = checkpoint(
                links.join(new_links, "id", "left_anti").unionByName(
                    new_links.drop(group_col)
                )
            )
            pending = checkpoint(
                pending.join(
                    broadcast_if_small(new_links.select(group_col).distinct()),
                    group_col,
                )
            )
        return materialize(links)


def _augmenting_links(
    df: DataFrame,
    links: DataFrame,
    group_col: str,
    may_follow: SuccessorPredicate,
    checkpoint: Materializer,
) -> DataFrame:
    """Return the new links along vertex-disjoint augmenting paths.

    A breadth-first search starts from each row without a successor. It visits candidate successors and continues from
    their current predecessors until it reaches a row that has none.
    """
    empty_path = F.array().cast(f"array<struct<{_LINKS_SCHEMA}>>")
    frontier = checkpoint(
        df.join(links, "id", "left_anti").withColumns(
            {"root": F.col("id"), "path": empty_path}
        )
    )
    unvisited = checkpoint(df.join(links.toDF("held_by", "id"), "id", "left"))
    completed_paths = []
    while not completed_paths or not frontier.isEmpty():
        assignments = checkpoint(
            _assign_predecessors(
                frontier.drop("path"), unvisited.drop("held_by"), group_col, may_follow
            )
            .join(frontier.select("id", group_col, "root", "path"), "id")
            .join(unvisited.select(F.col("id").alias("next_id"), "held_by"), "next_id")
            .withColumn("path", F.array_append("path", F.struct("id", "next_id")))
        )
        completed_paths.append(
            assignments.filter("held_by IS NULL")
            .groupBy(group_col, "root")
            .agg(F.min("path").alias("path"))
        )
        open_paths = assignments.join(completed_paths[-1], "root", "left_anti").select(
            F.col("held_by").alias("id"), "root", "path"
        )
        frontier = checkpoint(df.join(open_paths, "id"))
        unvisited = checkpoint(
            unvisited.join(
                assignments.select(F.col("next_id").alias("id")), "id", "left_anti"
            )
        )
    return reduce(DataFrame.union, completed_paths).select(group_col, F.inline("path"))


def _assign_predecessors(
    frontier: DataFrame,
    unvisited: DataFrame,
    group_col: str,
    may_follow: SuccessorPredicate,
) -> DataFrame:
    """Assign each reachable unvisited row one frontier predecessor, chosen pseudo-randomly to balance the search trees."""
    all_blocks = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pair_keys = [group_col, "from_block", "to_block"]
    earlier = frontier.withColumn("from_block", F.col("block")).withColumn(
        "to_block", all_blocks
    )
    later = unvisited.withColumn("from_block", all_blocks).withColumn(
        "to_block", F.col("block")
    )
    cogrouped = (
        repartition_for_compute(earlier, *pair_keys)
        .groupBy(*pair_keys)
        .cogroup(repartition_for_compute(later, *pair_keys).groupBy(*pair_keys))
    )
    candidates = cogrouped.applyInPandas(
        partial(_propose_links, may_follow=may_follow), _LINKS_SCHEMA
    )
    return candidates.groupBy("next_id").agg(
        F.min_by("id", F.xxhash64("id", "next_id")).alias("id")
    )


def _propose_links(
    earlier: pd.DataFrame, later: pd.DataFrame, *, may_follow: SuccessorPredicate
) -> pd.DataFrame:
    earlier = earlier.sort_values("id")
    later = later.sort_values("id")
    rng = np.random.default_rng(0)
    best_scores = np.zeros(len(later))
    best_ids = np.zeros(len(later), np.int64)
    for batch in _split_into_batches(earlier):
        scores = may_follow(batch, later) * (1 + rng.random((len(batch), len(later))))
        improved = scores.max(axis=0) > best_scores
        best_scores[improved], best_ids[improved] = (
            scores.max(axis=0)[improved],
            batch["id"].to_numpy()[scores.argmax(axis=0)[improved]],
        )
    return pd.DataFrame({"id": best_ids, "next_id": later["id"].to_numpy()})[
        best_scores > 0
    ]


def _match_block(pdf: pd.DataFrame, may_follow: SuccessorPredicate) -> pd.DataFrame:
    """Compute a maximum matching over bitsets using depth-first search with lookahead (Pothen and Fan, 1990)."""
    pdf = pdf.sort_values("id")
    packed = (
        bits
        for batch in _split_into_batches(pdf)
        for bits in np.packbits(may_follow(batch, pdf), axis=1, bitorder="little")
    )
    successors = [int.from_bytes(bits.tobytes(), "little") for bits in packed]
    predecessors = {}
    unmatched = -1
    match_count = None
    while match_count != len(predecessors):
        match_count, unvisited = len(predecessors), -1
        for root in sorted(set(range(len(pdf))).difference(predecessors.values())):
            path, path_successors = [root], []
            while len(path) > len(path_successors):
                if (
                    candidates := successors[path[-1]] & unmatched
                    or successors[path[-1]] & unvisited
                ):
                    path_successors.append(row := candidates.bit_length() - 1)
                    unmatched = unmatched & ~(1 << row)
                    unvisited = unvisited & ~(1 << row)
                    path += [predecessors[row]] if row in predecessors else []
                else:
                    del path[-1], path_successors[-1:]
            predecessors.update(zip(path_successors, path))
    ids = pdf["id"].to_numpy()
    return pd.DataFrame(
        {"id": ids[list(predecessors.values())], "next_id": ids[list(predecessors)]}
    )


def _split_into_batches(pdf: pd.DataFrame) -> list[pd.DataFrame]:
    return [
        pdf.iloc[start : start + _BATCH_SIZE]
        for start in range(0, len(pdf), _BATCH_SIZE)
    ]
