"""Primary and foreign key checks. Parquet does not enforce constraints, so they are validated with queries."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions.columns import sum_or_zero
from trailmill.scaling.joins import broadcast_if_small
from trailmill.scaling.scratch import materialize


class IntegrityError(Exception):
    """Raised when a job's output tables violate key constraints and are therefore not published."""


def check_keys(users: DataFrame, activities: DataFrame, points: DataFrame) -> DataFrame:
    """Return ``(constraint_name, rows_checked, violations)`` for the three primary and two foreign keys."""
    primary_key_checks = [
        check_primary_key("pk_users", users),
        check_primary_key("pk_activities", activities),
        check_serial_primary_key("pk_trackpoints", points),
    ]
    return reduce(
        DataFrame.unionByName,
        [*primary_key_checks, check_foreign_keys(users, activities, points)],
    )


def check_foreign_keys(
    users: DataFrame, activities: DataFrame, points: DataFrame
) -> DataFrame:
    return check_foreign_key(
        "fk_activities_user", activities, "user_id", users
    ).unionByName(
        check_foreign_key("fk_trackpoints_activity", points, "activity_id", activities)
    )


def check_primary_key(name: str, df: DataFrame) -> DataFrame:
    """Count the rows whose ``id`` is null or duplicated."""
    return _summarise_constraint(
        name, df.groupBy("id").count(), F.col("id").isNull() | (F.col("count") > 1)
    )


def check_serial_primary_key(name: str, df: DataFrame) -> DataFrame:
    """Check generated, mostly sequential ids like ``check_primary_key``, shuffling up to 64 times less data.

    Each block of 64 ids is aggregated into a bitmap. Only blocks with more rows than set bits are
    searched for duplicates.
    """
    id_blocks = df.select("id", F.shiftright("id", 6).alias("run"))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("id").bitwiseAND(63).cast("int")
    )
    block_flags = id_blocks.groupBy("run").agg(
        (F.count("id") > F.bit_count(F.bit_or(bit_mask))).alias("has_repeats")
    )
    candidates = id_blocks.join(
        broadcast_if_small(block_flags.filter("has_repeats").select("run")),
        "run",
        "left_semi",
    )
    duplicate_count = (
        candidates.groupBy("id")
        .count()
        .filter(F.col("count") > 1)
        .agg(sum_or_zero("count"))
    )
    return df.agg(
        F.count("*").alias("rows_checked"),
        F.count_if(F.col("id").isNull()).alias("missing"),
    ).select(
        F.lit(name).alias("constraint_name"),
        "rows_checked",
        (F.col("missing") + duplicate_count.scalar()).alias("violations"),
    )


def check_foreign_key(
    name: str, children: DataFrame, foreign_key: str, parents: DataFrame
) -> DataFrame:
    """Count the child rows that reference a missing parent. Null foreign keys are allowed."""
    key_counts = children.groupBy(F.col(foreign_key).alias("parent")).count()
    joined = key_counts.join(
        parents.select("id").distinct(), F.col("parent") == F.col("id"), "left"
    )
    return _summarise_constraint(
        name, joined, F.col("parent").isNotNull() & F.col("id").isNull()
    )


def with_orphan_status(
    users: DataFrame, activities: DataFrame, points: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a ``verdict`` to activities and points: null, ``no_user``, ``no_activity`` or ``activity_quarantined``.

    Orphans are usually few enough to broadcast, which avoids shuffling the points.
    """
    joined = activities.join(
        users.select(F.col("id").alias("owner")),
        F.col("user_id") == F.col("owner"),
        "left",
    )
    activity_status = F.when(
        F.col("user_id").isNotNull() & F.col("owner").isNull(), "no_user"
    )
    checked_activities = materialize(
        joined.select(*activities.columns, activity_status.alias("verdict"))
    )
    parents = (
        points.select("activity_id")
        .dropna()
        .distinct()
        .join(checked_activities, F.col("activity_id") == F.col("id"), "left")
    )
    point_status = F.when(F.col("id").isNull(), "no_activity").when(
        F.col("verdict").isNotNull(), "activity_quarantined"
    )
    orphan_keys = broadcast_if_small(
        parents.select("activity_id", point_status.alias("verdict")).dropna().distinct()
    )
    return checked_activities, points.join(orphan_keys, "activity_id", "left").select(
        *points.columns, "verdict"
    )


def violation_counts(checks: DataFrame) -> dict[str, int]:
    """Collect the small result of a key check into a mapping of constraint name to violation count."""
    return {row.constraint_name: row.violations for row in checks.collect()}


def enforce_key_constraints(
    checks: DataFrame, max_violations: dict[str, int] | None = None
) -> None:
    """Raise ``IntegrityError`` if a constraint exceeds its limit in ``max_violations`` (zero by default)."""
    counts = violation_counts(checks)
    failures = {
        name: count
        for name, count in counts.items()
        if count > (max_violations or {}).get(name, 0)
    }
    if failures:
        raise IntegrityError(f"Key violations: {failures}")


def _summarise_constraint(
    name: str, key_counts: DataFrame, is_violation: Column
) -> DataFrame:
    return key_counts.agg(
        F.lit(name).alias("constraint_name"),
        sum_or_zero("count").alias("rows_checked"),
        sum_or_zero(F.when(is_violation, F.col("count"))).alias("violations"),
    )
