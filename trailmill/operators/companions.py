"""Groups of users who travel together.

Two users are *companions* if they were in the same cell in enough distinct minutes. Users in a
sparse (minute, cell) slot are paired directly. That would be quadratic in hot slots, so users with
exactly the same set of hot slots, such as the owners of a duplicated recording, form a *hot-slot
group*, and only one representative of each (its ``leader``) is paired.

Both paths produce edges ``(user_id, other, companions)``: the two users are in the same connected
component, and ``companions`` is added to the first user's companion count.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.clock import epoch_seconds
from trailmill.functions.columns import floor_div, set_digest
from trailmill.functions.grid import position_key
from trailmill.operators.cells import BLOCK_DIGITS
from trailmill.operators.steps import owners, filter_timed_points
from trailmill.scaling import crowds
from trailmill.scaling.components import connected_components
from trailmill.scaling.joins import prepare_for_skew_join
from trailmill.scaling.scratch import materialize

MIN_COMPANION_MINUTES = 3
_SLOT_KEYS = ["minute", "cell"]


def companion_groups(
    activities: DataFrame,
    points: DataFrame,
    min_minutes: int = MIN_COMPANION_MINUTES,
    digits: int = BLOCK_DIGITS,
) -> DataFrame:
    """Return each user's companion count and connected component in the companion graph."""
    point_slots = filter_timed_points(points).select(
        "activity_id",
        floor_div(epoch_seconds("date_time"), 60).alias("minute"),
        position_key(digits).alias("cell"),
    )
    shared_slot_points = crowds.in_shared_slots(
        point_slots, _SLOT_KEYS, "activity_id"
    ).join(owners(activities), "activity_id")
    edges = materialize(
        _build_edges(
            materialize(shared_slot_points.select("user_id", *_SLOT_KEYS).distinct()),
            min_minutes,
        )
    )

    companion_counts = edges.groupBy("user_id").agg(
        F.sum("companions").alias("companion_count")
    )
    components = connected_components(edges.select("user_id", "other").toDF("a", "b"))
    groups = materialize(components.toDF("user_id", "group_id"))
    group_sizes = groups.groupBy("group_id").agg(F.count("*").alias("group_size"))
    return (
        owners(activities)
        .select("user_id")
        .distinct()
        .join(companion_counts, "user_id", "left")
        .join(
            groups.join(prepare_for_skew_join(group_sizes), "group_id"),
            "user_id",
            "left",
        )
        .select(
            "user_id",
            "companion_count",
            F.coalesce("group_id", "user_id").alias("group_id"),
            "group_size",
        )
        .fillna({"companion_count": 0, "group_size": 1})
    )


def _build_edges(user_slots: DataFrame, min_minutes: int) -> DataFrame:
    hot_slots = materialize(crowds.find_hot_keys(user_slots, _SLOT_KEYS))
    if hot_slots.isEmpty():
        return _build_user_edges(
            _find_companion_pairs(_shared_minutes(user_slots), min_minutes)
        )

    hot_user_slots = materialize(user_slots.join(hot_slots, _SLOT_KEYS, "left_semi"))
    members = materialize(_assign_groups(hot_user_slots))
    leader_slots = hot_user_slots.join(
        members.filter(F.col("user_id") == F.col("leader")), "user_id", "left_semi"
    )
    self_pairs = leader_slots.select("user_id", "user_id", "minute")
    group_minutes = materialize(
        _shared_minutes(leader_slots).union(self_pairs).distinct()
    )
    group_pairs = materialize(_find_companion_pairs(group_minutes, min_minutes))

    sparse_minutes = _shared_minutes(
        user_slots.join(hot_slots, _SLOT_KEYS, "left_anti")
    )
    additional_pairs = _find_companion_pairs(
        _shared_minutes_outside_groups(
            sparse_minutes, members, group_minutes, group_pairs
        ),
        min_minutes,
    )
    return _build_group_edges(members, group_pairs).union(
        _build_user_edges(additional_pairs)
    )


def _shared_minutes(user_slots: DataFrame) -> DataFrame:
    """Return ``(a, b, minute)`` for each pair of users in the same cell and minute, with ``a < b``."""
    pairs = crowds.meetings(user_slots, _SLOT_KEYS, "user_id")
    return pairs.select("a.user_id", "b.user_id", "minute").toDF("a", "b", "minute")


def _find_companion_pairs(shared_minutes: DataFrame, min_minutes: int) -> DataFrame:
    counts = shared_minutes.groupBy("a", "b").agg(
        F.count_distinct("minute").alias("minutes")
    )
    return counts.filter(F.col("minutes") >= min_minutes).drop("minutes")


def _build_user_edges(companion_pairs: DataFrame) -> DataFrame:
    return (
        _symmetrize_pairs(companion_pairs)
        .toDF("user_id", "other")
        .withColumn("companions", F.lit(1))
    )


def _assign_groups(hot_user_slots: DataFrame) -> DataFrame:
    """Group users by their set of hot slots and return ``(user_id, leader)``."""
    signatures = hot_user_slots.groupBy("user_id").agg(
        set_digest(*_SLOT_KEYS).alias("pattern")
    )
    leaders = signatures.groupBy("pattern").agg(F.min("user_id").alias("leader"))
    return signatures.join(prepare_for_skew_join(leaders), "pattern").drop("pattern")


def _build_group_edges(members: DataFrame, group_pairs: DataFrame) -> DataFrame:
    """Build edges for hot-slot groups, counting every other member of the linked groups as a user's companion."""
    edges = _symmetrize_pairs(group_pairs).distinct().toDF("leader", "other")
    companion_count = F.sum(
        F.col("count") - (F.col("leader") == F.col("other")).cast("int")
    ).alias("companions")
    group_sizes = members.groupBy(F.col("leader").alias("other")).count()
    totals = edges.join(group_sizes, "other").groupBy("leader").agg(companion_count)
    member_edges = members.join(prepare_for_skew_join(totals), "leader").select(
        "user_id", "leader", "companions"
    )
    return member_edges.union(
        edges.withColumn("companions", F.lit(0))
    ).withColumnRenamed("leader", "other")


def _shared_minutes_outside_groups(
    sparse_minutes: DataFrame,
    members: DataFrame,
    group_minutes: DataFrame,
    group_pairs: DataFrame,
) -> DataFrame:
    """Return all shared minutes, sparse or hot, for users who share a sparse slot and whose groups are not linked."""
    group_cols = ["party_a", "party_b"]
    both_have_group = F.col("leader_a").isNotNull() & F.col("leader_b").isNotNull()
    ordered_leaders = (
        F.when(both_have_group, func("leader_a", "leader_b"))
        for func in (F.least, F.greatest)
    )
    unlinked = materialize(
        sparse_minutes.join(members.toDF("a", "leader_a"), "a", "left")
        .join(members.toDF("b", "leader_b"), "b", "left")
        .withColumns(dict(zip(group_cols, ordered_leaders)))
        .join(group_pairs.toDF(*group_cols), group_cols, "left_anti")
    )
    hot_minutes = (
        unlinked.select("a", "b", *group_cols)
        .distinct()
        .join(group_minutes.toDF(*group_cols, "minute"), group_cols)
    )
    return unlinked.select("a", "b", "minute").union(
        hot_minutes.select("a", "b", "minute")
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select("a", "b").union(pairs.select("b", "a"))
