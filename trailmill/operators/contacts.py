"""Contact tracing: temporal reachability from a source user."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.clock import epoch_seconds, from_epoch_seconds
from trailmill.functions.columns import floor_div
from trailmill.functions.grid import position_key
from trailmill.operators.cells import BLOCK_DIGITS
from trailmill.operators.steps import owners, filter_timed_points
from trailmill.scaling.joins import prepare_for_skew_join
from trailmill.scaling.scratch import cached, materialize, scratch_tables
from trailmill.schemas import literal_table

SOURCE_USER = "112"
_MEETING = ["cell", "minute"]
_BEFORE_ALL, _AFTER_ALL = -(2**62), 2**62
_REACHED = "user_id string, since bigint, via string, until bigint"
_ROWS_PER_TASK = 500_000
# Maximum number of salt buckets, and therefore tasks, for one user's meetings.
_USER_SHARES = 16


def trace(
    activities: DataFrame, points: DataFrame, source: str = SOURCE_USER
) -> DataFrame:
    """Return each reachable user's earliest exposure minute, the user who exposed them and hops from the source.

    Users meet if they have points in the same grid cell and minute, and can expose others only after the minute
    of their own exposure. Exposure propagates over the bipartite user-meeting graph, so large meetings are never
    expanded into pairs. Each iteration advances one hop, only from users whose earliest exposure improved.
    """
    spark = points.sparkSession
    minute = floor_div(epoch_seconds("date_time"), 60)
    fixes = filter_timed_points(points).select(
        "activity_id", position_key(BLOCK_DIGITS).alias("cell"), minute.alias("minute")
    )
    with scratch_tables(spark, "contacts") as write_scratch:
        user_slots = write_scratch(
            fixes.distinct()
            .join(owners(activities), "activity_id")
            .drop("activity_id")
            .distinct()
        )
        meetings = user_slots.groupBy(*_MEETING).count().filter("count > 1")
        reached = _propagate_from_source(
            write_scratch(
                user_slots.join(
                    prepare_for_skew_join(meetings).hint("merge"), _MEETING, "left_semi"
                )
            ),
            source,
        )
    reached_at = from_epoch_seconds(
        F.when(F.col("via").isNotNull(), F.col("since")) * 60
    )
    with_hops = reached.join(_compute_depths(reached).hint("merge"), "user_id")
    return with_hops.select(
        "user_id",
        reached_at.alias("reached_at"),
        F.col("via").alias("via_user_id"),
        "hops",
    )


def _propagate_from_source(user_meetings: DataFrame, source: str) -> DataFrame:
    """Return each user reachable from the source, with the exposure minute (``since``) and predecessor (``via``).

    Meetings are cached twice, partitioned by user and by meeting, so each iteration shuffles only the updates to them.
    Every join has a strategy hint; otherwise Spark would broadcast one side through the driver on every iteration.
    """
    spark = user_meetings.sparkSession
    num_partitions = max(math.ceil(user_meetings.count() / _ROWS_PER_TASK), 2)
    num_salts = min(num_partitions, _USER_SHARES)
    salted_keys = ["user_id", "share"]
    with (
        cached(
            user_meetings.withColumn(
                "share", F.pmod(F.hash("minute"), num_salts)
            ).repartition(num_partitions, *salted_keys)
        ) as by_user,
        cached(user_meetings.repartition(num_partitions, *_MEETING)) as by_meeting,
    ):
        # Spark only knows a cached DataFrame's partitioning once it has been materialized.
        by_user.count()
        by_meeting.count()
        reached = literal_table(
            spark, [(source, _BEFORE_ALL, None, _AFTER_ALL)], _REACHED
        )
        # A user's meetings after minute ``until`` were already processed in earlier iterations.
        while not (frontier := reached.filter("since < until")).isEmpty():
            frontier = frontier.withColumn(
                "share", F.explode(F.lit(list(range(num_salts))))
            ).repartition(num_partitions, *salted_keys)
            exposed = by_user.join(frontier.hint("shuffle_hash"), salted_keys).filter(
                "minute > since AND minute <= until"
            )
            exposed = (
                exposed.repartition(num_partitions, *_MEETING)
                .groupBy(*_MEETING)
                .agg(F.min("user_id").alias("via"))
            )
            candidates = by_meeting.join(exposed.hint("shuffle_hash"), _MEETING)
            candidates = candidates.select(
                "user_id", "minute", "via", F.lit(_AFTER_ALL)
            )
            candidates_by_user = (
                reached.withColumn("until", F.col("since"))
                .union(candidates)
                .groupBy("user_id")
            )
            earliest = candidates_by_user.agg(
                F.min(F.struct("since", "via")).alias("first"),
                F.min("until").alias("until"),
            )
            reached = materialize(earliest.select("user_id", "first.*", "until"))
    return reached


def _compute_depths(tree: DataFrame) -> DataFrame:
    """Compute each user's depth in the tree by pointer jumping and return ``(user_id, hops)``."""
    paths = tree.select(
        "user_id", "via", F.col("via").isNotNull().cast("int").alias("hops")
    )
    while not paths.filter("via IS NOT NULL").isEmpty():
        extended_paths = paths.join(
            paths.toDF("via", "further", "more").hint("merge"), "via"
        )
        extended_paths = extended_paths.select(
            "user_id", "further", F.col("hops") + F.col("more")
        )
        paths = materialize(paths.filter("via IS NULL").union(extended_paths))
    return paths.drop("via")
