"""Skew-aware pairwise joins on a blocking key (``slot``), such as a spatiotemporal bucket."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.scaling.joins import broadcast_if_few_rows, broadcast_if_small
from trailmill.scaling.scratch import materialize
from trailmill.session import get_partition_count
from trailmill.settings import MAX_ROWS_PER_KEY


def in_shared_slots(rows: DataFrame, slot: Sequence[str], member: str) -> DataFrame:
    """Keep rows whose ``slot`` key has multiple distinct ``member`` values. Most keys have one, so few rows remain."""
    member_bounds = rows.groupBy(*slot).agg(
        F.min(member).alias("lowest"), F.max(member).alias("highest")
    )
    shared_keys = member_bounds.filter(F.col("lowest") < F.col("highest")).select(*slot)
    return rows.join(broadcast_if_small(shared_keys), list(slot), "left_semi")


def find_hot_keys(rows: DataFrame, slot: Sequence[str]) -> DataFrame:
    return (
        rows.groupBy(*slot)
        .count()
        .filter(F.col("count") > MAX_ROWS_PER_KEY.of(rows.sparkSession))
        .drop("count")
    )


def pack_into_bundles(
    rows: DataFrame, keys: Sequence[str], value_columns: Sequence[str]
) -> DataFrame:
    """Hash-shard each group's rows into ``items`` arrays numbered by ``bundle``.

    Each array holds about ``MAX_ROWS_PER_KEY`` elements, provided the rows are distinct.
    """
    return (
        _with_shard_counts(rows, _shard_counts(rows, keys), "shards")
        .groupBy(*keys, _shard_id(value_columns, "shards").alias("bundle"))
        .agg(F.sort_array(F.collect_list(F.struct(*value_columns))).alias("items"))
    )


def meetings(
    rows: DataFrame, slot: Sequence[str], member: str, weight: Column | None = None
) -> DataFrame:
    """Self-join on ``slot`` and return row pairs as structs ``a`` and ``b``, where ``a[member] < b[member]``."""
    row_struct = F.struct(*(name for name in rows.columns if name not in slot))
    shard_counts = _shard_counts(rows, slot, weight)
    pairs = _join_shards(
        rows.select(*slot, row_struct.alias("a")),
        rows.select(*slot, row_struct.alias("b")),
        slot,
        shard_counts,
        shard_counts,
    )
    return pairs.filter(F.col("a")[member] < F.col("b")[member])


def crowd_join(left: DataFrame, right: DataFrame, slot: Sequence[str]) -> DataFrame:
    """Inner join on ``slot``, sharding hot keys if the right side has any.

    Spark detects skew by size in bytes, so it misses keys with small inputs but a large many-to-many fan-out.
    """
    if find_hot_keys(right, slot).isEmpty():
        return left.join(right, list(slot))
    return _join_shards(
        left, right, slot, _shard_counts(left, slot), _shard_counts(right, slot)
    )


def repartition_for_compute(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data so that Spark does not coalesce its partitions by size."""
    return rows.repartition(get_partition_count(rows.sparkSession), *keys)


def _shard_counts(
    rows: DataFrame, slot: Sequence[str], weight: Column | None = None
) -> DataFrame | None:
    """Return the number of ``shards`` for each key that needs more than one, or None if no key does."""
    size = F.count("*") if weight is None else F.sum(weight)
    shard_counts = rows.groupBy(*slot).agg(
        F.ceil(size / MAX_ROWS_PER_KEY.of(rows.sparkSession)).alias("shards")
    )
    hot_keys = materialize(shard_counts.filter(F.col("shards") > 1))
    return (
        broadcast_if_few_rows(hot_keys, count) if (count := hot_keys.count()) else None
    )


def _with_shard_counts(
    rows: DataFrame, shard_counts: DataFrame | None, output_col: str
) -> DataFrame:
    if shard_counts is None:
        return rows.withColumn(output_col, F.lit(1))
    return rows.join(
        shard_counts.withColumnRenamed("shards", output_col),
        shard_counts.columns[:-1],
        "left",
    )


def _shard_id(columns: Sequence[str], count: str) -> Column:
    return F.coalesce(F.pmod(F.xxhash64(*columns), F.col(count)), F.lit(0))


def _join_shards(
    left: DataFrame,
    right: DataFrame,
    slot: Sequence[str],
    left_counts: DataFrame | None,
    right_counts: DataFrame | None,
) -> DataFrame:
    """Shard and replicate hot keys on both sides so that each left/right shard pair has its own join key."""
    if left_counts is None and right_counts is None:
        return repartition_for_compute(left, *slot).join(right, list(slot))

    def shard_and_replicate(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        max_other_shard = F.coalesce(F.col(f"{other_side}_shards") - 1, F.lit(0))
        return _with_shard_counts(
            _with_shard_counts(rows, left_counts, "left_shards"),
            right_counts,
            "right_shards",
        ).select(
            *rows.columns,
            _shard_id(rows.columns, f"{side}_shards").alias(f"{side}_shard"),
            F.explode(F.sequence(F.lit(0), max_other_shard)).alias(
                f"{other_side}_shard"
            ),
        )

    shard_keys = ["left_shard", "right_shard"]
    sharded_left = repartition_for_compute(
        shard_and_replicate(left, "left", "right"), *slot, *shard_keys
    )
    return sharded_left.join(
        shard_and_replicate(right, "right", "left"), [*slot, *shard_keys]
    ).drop(*shard_keys)
