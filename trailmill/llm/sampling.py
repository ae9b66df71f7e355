"""Deterministic, size-bounded sampling of training data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmill.scaling.joins import broadcast_if_small

_HASH_RANGE = 1 << 62


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` distinct rows, selected and ordered by hash for reproducibility.

    A hash prefilter keeps only about twice the limit before the shuffle, regardless of table size.
    """
    row_hash = F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE))
    threshold = _HASH_RANGE * 2 * limit // max(df.count(), 2 * limit)
    return df.filter(row_hash < threshold).distinct().orderBy(row_hash).limit(limit)


def sample_per_label(df: DataFrame, label_col: str, limit: int) -> DataFrame:
    """Keep the ``limit`` lowest-hash distinct rows per non-null label, plus duplicates. Only hashes are shuffled."""
    hashed = df.withColumn("draw", F.pmod(F.xxhash64(*df.columns), F.lit(_HASH_RANGE)))
    distinct_hashes = hashed.select(label_col, "draw").distinct()
    label_counts = broadcast_if_small(
        hashed.groupBy(label_col).agg(F.approx_count_distinct("draw").alias("size"))
    )
    prefiltered = distinct_hashes.join(label_counts, label_col).filter(
        F.col("draw") / _HASH_RANGE * F.col("size") < 2 * limit + 100
    )
    ranked = prefiltered.withColumn(
        "rank", F.row_number().over(Window.partitionBy(label_col).orderBy("draw"))
    )
    thresholds = (
        ranked.filter(F.col("rank") <= limit)
        .groupBy(label_col)
        .agg(F.max("draw").alias("cut"))
    )
    return (
        hashed.join(broadcast_if_small(thresholds), label_col)
        .filter(F.col("draw") <= F.col("cut"))
        .select(*df.columns)
    )
