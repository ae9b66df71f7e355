"""Time range joins implemented as equi-joins on time buckets.

Each interval is exploded into at most 17 buckets whose width scales with its duration, so a multi-year
interval costs no more than a one-hour interval. Each timestamp probes one bucket per width in use.
Bucketing also distributes the rows of a hot key by time.
Intervals have ``start`` and ``end`` columns, and all times are integer seconds.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trailmill.scaling.crowds import find_hot_keys

# The minimum bucket width is 2**10 seconds, and each level is 2**4 times wider than the previous one.
MIN_BUCKET_BITS = 10
BUCKET_BITS_STEP = 4
# Makes epoch seconds positive for every date since year 1 while preserving their low bits.
_EPOCH_OFFSET = 2**38
_BUCKET_KEYS = ("bucket_bits", "bucket")

JoinFunction = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


def plain_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    return left.join(right, keys)


def join_by_bucket(
    points: DataFrame,
    time_col: str,
    intervals: DataFrame,
    keys: Sequence[str],
    join_fn: JoinFunction = plain_join,
) -> DataFrame:
    """Return each candidate pair once, including every interval that overlaps the narrowest bucket of ``time_col``."""
    probes = (
        points.withColumn(
            "bucket_bits", intervals.agg(F.collect_set(_bucket_bits())).scalar()
        )
        .withColumn("bucket_bits", F.explode("bucket_bits"))
        .withColumn("bucket", _bucket(time_col))
    )
    return join_fn(probes, _explode_buckets(intervals), [*keys, *_BUCKET_KEYS]).drop(
        *_BUCKET_KEYS
    )


def join_point_in_interval(
    points: DataFrame,
    time_col: str,
    intervals: DataFrame,
    keys: Sequence[str],
    join_fn: JoinFunction = plain_join,
) -> DataFrame:
    """Join points to intervals where ``time_col`` is in ``[start, end)``.

    This also supports overlap joins: if two intervals overlap, one starts within the other.
    """
    candidates = join_by_bucket(points, time_col, intervals, keys, join_fn)
    return candidates.filter(
        (F.col("start") <= F.col(time_col)) & (F.col(time_col) < F.col("end"))
    )


def find_high_overlap_keys(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with more than ``MAX_ROWS_PER_KEY`` intervals in any single time bucket."""
    return (
        find_hot_keys(_explode_buckets(intervals), [*keys, *_BUCKET_KEYS])
        .select(*keys)
        .distinct()
    )


def prune_intervals_by_rank(
    intervals: DataFrame, keys: Sequence[str], rank_col: str
) -> DataFrame:
    """Prune closed intervals, preserving the lowest ``rank_col`` value that covers each timestamp.

    At most a few dozen output intervals cover any timestamp, however heavily the input overlaps. Each
    interval is split at its pivot, the timestamp within it with the most trailing zero bits, and a
    timestamp has at most one pivot per bit on either side. Halves with the same pivot and side are nested,
    so each is trimmed to the range where it has the lowest rank.
    """
    shifted_start = F.col("start") + _EPOCH_OFFSET
    shifted_end = F.col("end") + _EPOCH_OFFSET
    alignment = F.pow(
        2.0,
        F.floor(F.log2(F.greatest(shifted_start.bitwiseXOR(shifted_end), F.lit(1)))),
    ).cast("bigint")
    sides = F.array(
        F.struct(
            F.lit(-1).alias("side"), (F.col("pivot") - F.col("start")).alias("reach")
        ),
        F.struct(
            F.lit(1).alias("side"), (F.col("end") - F.col("pivot")).alias("reach")
        ),
    )
    pivot_window = Window.partitionBy(*keys, "pivot", "side").orderBy(F.desc("reach"))
    bounds = [
        F.col("pivot") + F.col("side") * F.col(offset_col)
        for offset_col in ("inner_reach", "reach")
    ]
    return (
        intervals.withColumn("pivot", F.col("end") - shifted_end % alignment)
        .select(*keys, rank_col, "pivot", F.inline(sides))
        .groupBy(*keys, "pivot", "side", "reach")
        .agg(F.min(rank_col).alias(rank_col))
        .withColumn("best_so_far", F.min(rank_col).over(pivot_window))
        .filter(F.col(rank_col) == F.col("best_so_far"))
        .withColumn("inner_reach", F.lead("reach", default=-1).over(pivot_window) + 1)
        .select(
            *keys,
            rank_col,
            F.least(*bounds).alias("start"),
            F.greatest(*bounds).alias("end")
        )
    )


def _explode_buckets(intervals: DataFrame) -> DataFrame:
    buckets = F.sequence(_bucket("start"), _bucket("end"))
    return intervals.withColumn("bucket_bits", _bucket_bits()).withColumn(
        "bucket", F.explode(buckets)
    )


def _bucket_bits() -> Column:
    extra_bits = F.greatest(
        F.log2(F.col("end") - F.col("start") + 1) - MIN_BUCKET_BITS, F.lit(0.0)
    )
    return MIN_BUCKET_BITS + BUCKET_BITS_STEP * F.floor(
        extra_bits / BUCKET_BITS_STEP
    ).cast("int")


def _bucket(time_col: str) -> Column:
    return F.call_function("shiftright", F.col(time_col), F.col("bucket_bits"))
