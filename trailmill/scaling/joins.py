"""Skew and broadcast helpers for joining a large DataFrame to a derived one with one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.scaling.scratch import materialize
from trailmill.session import get_partition_count
from trailmill.settings import MAX_BROADCAST_ROWS, MAX_ROWS_PER_KEY


def prepare_for_skew_join(df: DataFrame) -> DataFrame:
    """Rebalance an aggregated DataFrame before joining it back on a potentially skewed key.

    Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate on the
    join key needs no further shuffle, which would leave all rows of a hot key in a single task.
    """
    return df.hint("rebalance")


def join_salted(
    df: DataFrame, groups: DataFrame, key: str, size_col: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``groups``, salting hot keys. ``groups`` has one row per key, with its row count in ``size_col``.

    Rows of the largest groups are salted across tasks, and the group row is replicated for each salt. Only those keys
    are broadcast, at most ten per partition, so any other group fills at most a tenth of a partition.
    """
    spark = df.sparkSession
    num_partitions = get_partition_count(spark)
    max_rows_per_key = MAX_ROWS_PER_KEY.of(spark)
    hot_groups = groups.filter(F.col(size_col) > max_rows_per_key).orderBy(
        F.desc(size_col), key
    )
    hot_groups = hot_groups.limit(
        min(10 * num_partitions, MAX_BROADCAST_ROWS.of(spark))
    )
    salt_counts = F.broadcast(
        hot_groups.select(
            key,
            F.least(
                F.ceil(F.col(size_col) / max_rows_per_key), F.lit(num_partitions)
            ).alias("salts"),
        )
    )
    num_salts = F.coalesce("salts", F.lit(1))
    salted_df = df.join(salt_counts, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(*df.columns), num_salts)
    )
    replicated_groups = groups.join(salt_counts, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("salts")
        .join(replicated_groups.drop("salts"), [key, "salt"], how)
        .drop("salt")
    )


def left_join_skewed(parents: DataFrame, children: DataFrame, key: str) -> DataFrame:
    """Left join ``parents`` to ``children`` when ``children`` may be skewed on the join key.

    Spark cannot split the right side of a left join, but it can split either side of an inner join.
    """
    unmatched_parents = parents.join(children.select(key).distinct(), key, "left_anti")
    return parents.join(children, key).unionByName(
        unmatched_parents, allowMissingColumns=True
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame and mark it for broadcast if it has at most ``MAX_BROADCAST_ROWS`` rows.

    Otherwise Spark would only learn its size after starting to shuffle the other side of the join.
    """
    return broadcast_if_few_rows(materialize(df))


def broadcast_if_few_rows(df: DataFrame, row_count: int | None = None) -> DataFrame:
    """Mark a narrow DataFrame for broadcast if it is within the row limit. Counts it unless ``row_count`` is given."""
    row_count = df.count() if row_count is None else row_count
    return (
        F.broadcast(df) if row_count <= MAX_BROADCAST_ROWS.of(df.sparkSession) else df
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key appears in ``keys_df``. The key range is pushed down to the scan to allow file skipping."""
    key_count, min_key, max_key = keys_df.agg(
        F.count(key), F.min(key), F.max(key)
    ).first()
    in_range_df = df.filter(F.col(key).between(min_key, max_key))
    return in_range_df.join(
        broadcast_if_few_rows(keys_df.select(key), key_count), key, "left_semi"
    )
