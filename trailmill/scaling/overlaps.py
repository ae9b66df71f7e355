"""Match each query interval ``[start, end)`` to the candidate interval with the longest overlap.

A query usually overlaps only a few candidates, so all overlapping pairs are compared. For keys with
many overlapping intervals, such as an account shared by many loggers, that would be quadratic. For
those keys, a sweep selects a few dozen candidates per query that are guaranteed to include the best.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmill.scaling.intervals import join_point_in_interval, find_high_overlap_keys
from trailmill.scaling.scratch import materialize


def find_longest_overlaps(
    queries: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return each query that overlaps a candidate with equal keys, with its best match and ``overlap`` in seconds.

    Both inputs must have ``start < end``. The ``offer`` struct holds the non-key columns of the
    matched candidate. Ties are broken by the lowest struct value.
    """
    candidate_struct = F.struct(
        *(name for name in candidates.columns if name not in keys)
    )
    candidates = candidates.select(
        *keys, candidate_struct.alias("offer"), "start", "end"
    )
    high_overlap_keys = materialize(
        find_high_overlap_keys(
            queries.unionByName(candidates, allowMissingColumns=True), keys
        )
    )

    def filter_inputs(how: str) -> list[DataFrame]:
        return [
            df.join(high_overlap_keys, list(keys), how) for df in (queries, candidates)
        ]

    if high_overlap_keys.isEmpty():
        pairs = _all_overlaps(queries, candidates, keys)
    else:
        pairs = _all_overlaps(*filter_inputs("left_anti"), keys).unionByName(
            _overlap_candidates(*filter_inputs("left_semi"), keys)
        )
    overlap = F.least("end", "offer.end") - F.greatest("start", "offer.start")
    best_matches = pairs.groupBy(*queries.columns).agg(
        F.min(F.struct(-overlap, "offer"))["offer"].alias("offer")
    )
    return best_matches.withColumn("overlap", overlap)


def _all_overlaps(
    queries: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    query_starts = queries.select(
        *keys, F.col("start").alias("at"), F.struct(*queries.columns).alias("seeker")
    )
    candidate_starts = candidates.select(*keys, F.col("start").alias("at"), "offer")
    candidate_first_pairs = join_point_in_interval(
        query_starts, "at", candidates, keys
    ).select("seeker.*", "offer")
    return candidate_first_pairs.unionByName(
        join_point_in_interval(candidate_starts, "at", queries, keys).drop("at")
    )


def _overlap_candidates(
    queries: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Pair each query with the two best candidates from every block in which it has overlaps.

    When two intervals overlap, the later one starts inside one of the blocks that tile the earlier one.
    Among a block's candidates that end after the query, the earliest start is best; among those that
    end before it, the longest is best. Candidates that come first all start before the query, so
    their starts are treated as equal.
    """
    block_keys = [*keys, "is_offer_first", "bits", "block"]
    earlier_candidates = _tiling_blocks(candidates).withColumns(
        {"is_offer_first": F.lit(True), "start": F.lit(0)}
    )
    later_candidates = _start_blocks(candidates, queries).withColumn(
        "is_offer_first", F.lit(False)
    )
    query_blocks = _start_blocks(queries, candidates).withColumn(
        "is_offer_first", F.lit(True)
    )
    query_blocks = query_blocks.unionByName(
        _tiling_blocks(queries).withColumn("is_offer_first", F.lit(False))
    )

    def min_candidate_by(sort_key: Column) -> Column:
        return F.min(
            F.when(
                F.col("offer").isNotNull(), F.struct(sort_key.alias("measure"), "offer")
            )
        )

    # There is one row per distinct end second, so the time range bounds the size of these windows.
    asc_window, desc_window = (
        Window.partitionBy(*block_keys).orderBy(order("end"))
        for order in (F.asc, F.desc)
    )
    best_candidates = F.array(
        F.min("longest").over(asc_window)["offer"],
        F.min("earliest").over(desc_window)["offer"],
    )
    candidates_by_end = (
        earlier_candidates.unionByName(later_candidates)
        .unionByName(query_blocks.select(*block_keys, "end"), allowMissingColumns=True)
        .groupBy(*block_keys, "end")
        .agg(
            min_candidate_by(F.col("start") - F.col("end")).alias("longest"),
            min_candidate_by(F.col("start")).alias("earliest"),
        )
        .withColumn("proposed", best_candidates)
        .select(
            *block_keys, "end", F.explode(F.array_compact("proposed")).alias("offer")
        )
    )
    return query_blocks.join(candidates_by_end, [*block_keys, "end"]).select(
        *queries.columns, "offer"
    )


def _tiling_blocks(intervals: DataFrame) -> DataFrame:
    """Explode each interval into the aligned blocks of ``2**bits`` seconds that tile it, at most two of each size."""
    start_block = -_block_index(-F.col("start"))
    end_block = _block_index(F.col("end"))
    boundary_blocks = F.array(
        F.when(start_block % 2 != 0, start_block),
        F.when(end_block % 2 != 0, end_block - 1),
    )
    return (
        intervals.withColumn("bits", F.explode(F.sequence(F.lit(0), _length_bits())))
        .filter(start_block < end_block)
        .withColumn("block", F.explode(boundary_blocks))
        .dropna(subset="block")
    )


def _start_blocks(intervals: DataFrame, tiled_intervals: DataFrame) -> DataFrame:
    """Explode each interval into the blocks containing its start, one per size that can tile the other side."""
    return (
        intervals.withColumn(
            "bits", tiled_intervals.agg(F.max(_length_bits())).scalar()
        )
        .withColumn("bits", F.explode(F.sequence(F.lit(0), "bits")))
        .withColumn("block", _block_index(F.col("start")))
    )


def _length_bits() -> Column:
    return F.ceil(F.log2(F.col("end") - F.col("start"))).cast("int")


def _block_index(seconds: Column) -> Column:
    return F.call_function("shiftright", seconds, F.col("bits"))
