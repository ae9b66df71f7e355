"""Spatiotemporal proximity join: users who came close to each other in both space and time.

Each point is replicated to the space-time slots within half the distance and time thresholds (``reach``).
Two close points then both appear in the slot containing their midpoint, and are counted only there.
"""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions import geo
from trailmill.functions.clock import epoch_seconds, from_epoch_seconds
from trailmill.functions.columns import floor_div, set_digest
from trailmill.functions.grid import (
    CUBE_COLUMNS,
    cube_id,
    pack_cube_indexes,
    bins_within,
    with_cubes_within,
)
from trailmill.operators.steps import owners, filter_timed_points
from trailmill.scaling import crowds
from trailmill.scaling.joins import broadcast_if_few_rows, broadcast_if_small
from trailmill.scaling.scratch import materialize

ENCOUNTER_METERS = 50.0
ENCOUNTER_SECONDS = 60
# Slot width as a multiple of the thresholds. Wider slots replicate fewer points but need more comparisons.
_SLOT_WIDTHS = 4
_SLOT_KEYS = ["cube", "time_slot"]
_FIX_COLUMNS = [*_SLOT_KEYS, "second", "lat", "lon"]
# Zone width in slots. A power of two ensures that rounding cannot misalign zone and slot boundaries.
_ZONE_SLOTS = 4
_ZONE_KEYS = ["zone_cube", "zone_time"]


@dataclass(frozen=True)
class _ProximityGrid:
    meters: float
    seconds: int
    widths: int = _SLOT_WIDTHS

    @property
    def slot_meters(self) -> float:
        """Spatial slot width, with a lower bound so that cube indexes fit in ``pack_cube_indexes``."""
        return self.widths * max(self.meters, 2.0)

    @property
    def slot_seconds(self) -> int:
        return self.widths * max(self.seconds, 1)

    def slotted(self, fixes: DataFrame) -> DataFrame:
        """Replicate each fix ``(lat, lon, second, ...)`` to every slot within half the thresholds."""
        with_cubes = with_cubes_within(
            fixes.withColumns(geo.cartesian()), self.meters / 2, self.slot_meters
        )
        time_slots = bins_within("second", self.seconds / 2, self.slot_seconds)
        return with_cubes.withColumn(
            "cube", pack_cube_indexes(CUBE_COLUMNS)
        ).withColumn("time_slot", F.explode(time_slots))

    def counts_here(self) -> Column:
        """Check that fixes ``p`` and ``q`` are within the time threshold and their midpoint is in the row's slot."""
        *mid_position, mid_second = (
            (F.col(f"p.{name}") + F.col(f"q.{name}")) / 2
            for name in (*geo.AXES, "second")
        )
        return (
            (F.abs(F.col("p.second") - F.col("q.second")) <= self.seconds)
            & (F.floor(mid_second / self.slot_seconds) == F.col("time_slot"))
            & (cube_id(mid_position, self.slot_meters) == F.col("cube"))
        )


def user_encounters(
    activities: DataFrame,
    points: DataFrame,
    meters: float = ENCOUNTER_METERS,
    seconds: int = ENCOUNTER_SECONDS,
) -> DataFrame:
    """Return the number of close point pairs, first and last time, and minimum distance per pair of users who met."""
    reach = _ProximityGrid(meters, seconds)
    fixes = filter_timed_points(points).select(
        "activity_id", "lat", "lon", epoch_seconds("date_time").alias("second")
    )
    shared_slot_fixes = materialize(
        crowds.in_shared_slots(
            _assign_candidate_slots(fixes, reach), _SLOT_KEYS, "activity_id"
        )
        .join(owners(activities), "activity_id")
        .select(*_FIX_COLUMNS, F.col("user_id").alias("holder"))
    )
    hot_slots = broadcast_if_small(crowds.find_hot_keys(shared_slot_fixes, _SLOT_KEYS))
    sparse_pairs = _sparse_slot_pairs(
        shared_slot_fixes.join(hot_slots, _SLOT_KEYS, "left_anti"), reach
    )
    dense_pairs = _dense_slot_pairs(
        shared_slot_fixes.join(hot_slots, _SLOT_KEYS, "left_semi"), reach
    )
    return _aggregate_pairs(sparse_pairs.unionByName(dense_pairs)).select(
        F.col("a").alias("user_a"),
        F.col("b").alias("user_b"),
        "close_pairs",
        from_epoch_seconds("first_second").alias("first_time"),
        from_epoch_seconds("last_second").alias("last_time"),
        "min_distance_m",
    )


def live_contacts(
    points: DataFrame, meters: float, seconds: int, num_shards: int
) -> DataFrame:
    """Return ``(user_a, user_b, date_time)`` for each pair of close points ``(point_id, user_id, lat, lon, date_time)``.

    ``date_time`` is the later timestamp. No counts are computed up front, so the input may be a stream. To handle skew,
    each slot's points are hashed into ``num_shards`` shards, and each pair of shards is joined once under its own
    join key, with the lower shard as ``p``.
    """
    reach = _ProximityGrid(meters, seconds)
    join_keys = [*_SLOT_KEYS, "p_shard", "q_shard"]
    value_cols = ["user_id", "second", "lat", "lon"]
    point_slots = reach.slotted(points.withColumn("second", epoch_seconds("date_time")))
    shard = F.pmod(F.hash("point_id"), F.lit(num_shards))

    def build_join_side(side: str, other_side: str, other_shards: Column) -> DataFrame:
        shard_cols = shard.alias(f"{side}_shard"), F.explode(other_shards).alias(
            f"{other_side}_shard"
        )
        return point_slots.select(*_SLOT_KEYS, *shard_cols, *value_cols).alias(side)

    def build_fix_struct(side: str) -> Column:
        """Build one side's point struct. Recomputing ``x``, ``y`` and ``z`` is cheaper than shuffling and storing them."""
        axes = (
            value.alias(axis)
            for axis, value in geo.cartesian(f"{side}.lat", f"{side}.lon").items()
        )
        return F.struct(*(f"{side}.{name}" for name in value_cols), *axes).alias(side)

    p_user = F.col("p.user_id")
    q_user = F.col("q.user_id")
    # Only pairs within the same shard appear in both orders and need deduplicating.
    is_pair = F.when(F.col("p_shard") == F.col("q_shard"), p_user < q_user).otherwise(
        p_user != q_user
    )
    contact_time = from_epoch_seconds(F.greatest("p.second", "q.second"))
    return (
        build_join_side("p", "q", F.sequence(shard, F.lit(num_shards - 1)))
        .join(build_join_side("q", "p", F.sequence(F.lit(0), shard)), join_keys)
        .select(*join_keys, build_fix_struct("p"), build_fix_struct("q"))
        .filter(is_pair & reach.counts_here())
        .filter(geo.distance_m("p.lat", "p.lon", "q.lat", "q.lon") <= meters)
        .select(F.least(p_user, q_user), F.greatest(p_user, q_user), contact_time)
        .toDF("user_a", "user_b", "date_time")
    )


def _assign_candidate_slots(fixes: DataFrame, reach: _ProximityGrid) -> DataFrame:
    """Assign fixes to slots, first pruning single-recording zones if they contain most of the fixes.

    A recording spans far fewer zones than slots, so pruning at zone level needs a much smaller shuffle.
    """
    zone_grid = replace(reach, widths=_ZONE_SLOTS * reach.widths)
    zone_fixes = (
        zone_grid.slotted(fixes)
        .withColumnsRenamed(dict(zip(_SLOT_KEYS, _ZONE_KEYS)))
        .select(*_ZONE_KEYS, *fixes.columns)
    )
    is_shared = F.min("activity_id") < F.max("activity_id")
    zones = materialize(
        zone_fixes.groupBy(*_ZONE_KEYS).agg(
            is_shared.alias("is_shared"), F.count("*").alias("fixes")
        )
    )
    fix_counts = dict(zones.groupBy("is_shared").sum("fixes").collect())
    if fix_counts.get(True, 0) >= fix_counts.get(False, 0):
        return reach.slotted(fixes)

    candidates = materialize(
        zone_fixes.join(
            broadcast_if_few_rows(zones.filter("is_shared").select(*_ZONE_KEYS)),
            _ZONE_KEYS,
            "left_semi",
        )
    )
    *zone_cube, zone_time = (
        floor_div(index, _ZONE_SLOTS) for index in (*CUBE_COLUMNS, "time_slot")
    )
    # A fix can be replicated to several zones. Keep only the slots inside each zone to avoid duplicates.
    return reach.slotted(candidates).filter(
        (pack_cube_indexes(zone_cube) == F.col("zone_cube"))
        & (zone_time == F.col("zone_time"))
    )


def _sparse_slot_pairs(fixes: DataFrame, reach: _ProximityGrid) -> DataFrame:
    """Find close pairs in sparse slots with a plain self-join whose sides reuse one shuffle."""
    by_slot = crowds.repartition_for_compute(fixes, *_SLOT_KEYS).withColumns(
        geo.cartesian()
    )
    pairs = (
        by_slot.alias("p")
        .join(by_slot.alias("q"), _SLOT_KEYS)
        .filter(F.col("p.holder") < F.col("q.holder"))
    )
    return _filter_close_pairs(pairs, "p.holder", "q.holder", F.lit(1), reach)


def _dense_slot_pairs(fixes: DataFrame, reach: _ProximityGrid) -> DataFrame:
    """Find close pairs in dense slots, deduplicating identical fixes so they are compared only once."""
    fix_counts = materialize(
        fixes.groupBy(*_FIX_COLUMNS, "holder").agg(F.count("*").alias("copies"))
    )
    hot_fixes = materialize(crowds.find_hot_keys(fix_counts, _FIX_COLUMNS))
    return (
        _close_pairs(fix_counts, reach)
        if hot_fixes.isEmpty()
        else _close_pairs_by_group(fix_counts, hot_fixes, reach)
    )


def _close_pairs(fixes: DataFrame, reach: _ProximityGrid) -> DataFrame:
    """Return one row per pair of close fixes, with owners ``a`` and ``b``, as input to ``_aggregate_pairs``."""
    value_cols = ["second", "lat", "lon", *geo.AXES, "copies"]
    bundles = materialize(
        crowds.pack_into_bundles(
            fixes.withColumns(geo.cartesian()), [*_SLOT_KEYS, "holder"], value_cols
        )
    )
    pairs = (
        crowds.meetings(bundles, _SLOT_KEYS, "holder", weight=F.size("items"))
        .withColumn("p", F.explode("a.items"))
        .withColumn("q", F.explode("b.items"))
    )
    return _filter_close_pairs(
        pairs, "a.holder", "b.holder", F.col("p.copies") * F.col("q.copies"), reach
    )


def _filter_close_pairs(
    pairs: DataFrame,
    owner_a_col: str,
    owner_b_col: str,
    pair_count: Column,
    reach: _ProximityGrid,
) -> DataFrame:
    """Keep close ``(p, q)`` pairs whose midpoint is in the row's slot, and select the ``_aggregate_pairs`` columns."""
    return (
        pairs.filter(reach.counts_here())
        .select(
            F.col(owner_a_col).alias("a"),
            F.col(owner_b_col).alias("b"),
            pair_count.alias("close_pairs"),
            F.least("p.second", "q.second").alias("first_second"),
            F.greatest("p.second", "q.second").alias("last_second"),
            geo.distance_m("p.lat", "p.lon", "q.lat", "q.lon").alias("min_distance_m"),
        )
        .filter(F.col("min_distance_m") <= reach.meters)
    )


def _aggregate_pairs(pairs: DataFrame) -> DataFrame:
    """Aggregate encounter statistics for each pair of owners ``a`` and ``b``."""
    return pairs.groupBy("a", "b").agg(
        F.sum("close_pairs").alias("close_pairs"),
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
        F.min("min_distance_m").alias("min_distance_m"),
    )


def _close_pairs_by_group(
    fixes: DataFrame, hot_fixes: DataFrame, reach: _ProximityGrid
) -> DataFrame:
    """Find close pairs when a recording is duplicated across many users.

    Users who share the same hot fixes form a group (``party``), whose points are compared once for all members.
    Each group is included twice, so pairing it with its replica (``is_twin``) gives the within-group statistics.
    """
    shared_fixes = fixes.join(hot_fixes, _FIX_COLUMNS, "left_semi")
    group_fixes = materialize(
        shared_fixes.groupBy(*_FIX_COLUMNS).agg(
            set_digest("holder", "copies").alias("party")
        )
    )
    members = materialize(
        shared_fixes.join(group_fixes, _FIX_COLUMNS)
        .select("party", "holder", "copies")
        .distinct()
    )

    replicated_fixes = group_fixes.withColumn(
        "is_twin", F.explode(F.lit([False, True]))
    ).withColumn("copies", F.lit(1))
    all_fixes = fixes.join(hot_fixes, _FIX_COLUMNS, "left_anti").unionByName(
        replicated_fixes, allowMissingColumns=True
    )
    owner = F.struct(
        F.col("holder").alias("user_id"),
        "party",
        F.coalesce("is_twin", F.lit(False)).alias("is_twin"),
    )
    pairs = (
        _aggregate_pairs(_close_pairs(all_fixes.withColumn("holder", owner), reach))
        .withColumn(
            "is_within", F.coalesce(F.col("a.party") == F.col("b.party"), F.lit(False))
        )
        .filter(F.col("is_within") | ~(F.col("a.is_twin") | F.col("b.is_twin")))
    )
    return _expand_to_members(
        pairs,
        materialize(crowds.pack_into_bundles(members, ["party"], ["holder", "copies"])),
    )


def _expand_to_members(pairs: DataFrame, member_bundles: DataFrame) -> DataFrame:
    """Expand group-level aggregates into pairs of individual users."""
    for side in "ab":
        side_bundles = member_bundles.toDF(
            f"{side}_party", f"{side}_bundle", f"{side}_members"
        )
        pairs = pairs.withColumn(f"{side}_party", F.col(f"{side}.party")).join(
            side_bundles, f"{side}_party", "left"
        )
    pairs = crowds.repartition_for_compute(pairs, "a", "b", "a_bundle", "b_bundle")
    for side in "ab":
        pairs = pairs.withColumn(
            "member", F.explode_outer(f"{side}_members")
        ).withColumns(
            {
                side: F.coalesce(f"{side}.user_id", "member.holder"),
                "close_pairs": F.col("close_pairs")
                * F.coalesce("member.copies", F.lit(1)),
            }
        )
    pairs = pairs.filter(
        F.when(F.col("is_within"), F.col("a") < F.col("b")).otherwise(
            F.col("a") != F.col("b")
        )
    )
    ordered_users = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    return pairs.select(
        *ordered_users, "close_pairs", "first_second", "last_second", "min_distance_m"
    )
