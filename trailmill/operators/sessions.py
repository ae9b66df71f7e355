"""Incremental sessionization of points into ``(user_id, session_start, session_end, point_count)`` rows.

Spark's ``session_window`` is unsuitable: it merges points exactly one gap apart, and requires a
watermark when streaming. Pass ``keys`` to group by other columns, such as the user pair of a meeting.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.clock import epoch_seconds, from_epoch_seconds, seconds_between
from trailmill.functions.columns import floor_div
from trailmill.scaling.sequences import OrderedGroups

USER = ("user_id",)
_GAPS_PER_BUCKET = 8


def build_partial_sessions(
    points: DataFrame, gap_seconds: int, keys: Sequence[str] = USER
) -> DataFrame:
    """Pre-aggregate each user's points into tumbling windows of ``gap_seconds``, which never span two sessions."""
    return (
        points.groupBy(
            *keys, floor_div(epoch_seconds("date_time"), gap_seconds).alias("slot")
        )
        .agg(
            F.min("date_time").alias("session_start"),
            F.max("date_time").alias("session_end"),
            F.count("*").alias("point_count"),
        )
        .drop("slot")
    )


def find_mergeable_sessions(
    sessions: DataFrame,
    new_sessions: DataFrame,
    gap_seconds: int,
    keys: Sequence[str] = USER,
) -> DataFrame:
    """Return the existing sessions less than ``gap_seconds`` from a new partial session of the same user.

    The join key includes a time bucket, which spreads a skewed user across many tasks.
    """

    def explode_time_buckets(intervals: DataFrame, margin_seconds: int) -> DataFrame:
        bounds = (
            epoch_seconds("session_start") - margin_seconds,
            epoch_seconds("session_end") + margin_seconds,
        )
        buckets = F.sequence(
            *(floor_div(bound, _GAPS_PER_BUCKET * gap_seconds) for bound in bounds)
        )
        return intervals.withColumn("stretch", F.explode(buckets))

    new_buckets = explode_time_buckets(new_sessions, gap_seconds).withColumnsRenamed(
        {"session_start": "since", "session_end": "until"}
    )
    idle_seconds = F.greatest(
        seconds_between("session_end", "since"),
        seconds_between("until", "session_start"),
    )
    candidate_pairs = explode_time_buckets(sessions, 0).join(
        new_buckets.drop("point_count"), [*keys, "stretch"]
    )
    return (
        candidate_pairs.filter(idle_seconds < gap_seconds)
        .select(*sessions.columns)
        .distinct()
    )


def merge(
    sessions: DataFrame, gap_seconds: int, keys: Sequence[str] = USER
) -> DataFrame:
    """Merge each user's sessions that overlap or are less than ``gap_seconds`` apart.

    Uses a sweep line: each session emits an open event at its start and a close event one gap after
    its end, and a merged session lasts while any is open. Event times are in half seconds, so that
    close events sort before open events within the same second.
    """
    open_event = F.struct(
        (2 * epoch_seconds("session_start") + 1).alias("moment"),
        F.lit(1).alias("change"),
        F.col("point_count"),
    )
    close_event = F.struct(
        (2 * (epoch_seconds("session_end") + gap_seconds)).alias("moment"),
        F.lit(-1).alias("change"),
        F.lit(0).alias("point_count"),
    )
    events = sessions.select(*keys, F.inline(F.array(open_event, close_event)))

    def assign_session_numbers(order: OrderedGroups, df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("change", "point_count"))
        event_totals = order.colocate(df).groupBy(*keys, "moment").agg(*sums)
        open_counts = order.settle(
            order.with_running_sum(event_totals, "open_now", F.col("change"))
        )
        return order.with_running_sum(
            open_counts,
            "session_no",
            (F.col("open_now") == F.col("change")).cast("int"),
        )

    return (
        OrderedGroups.measure(events, keys, "moment")
        .apart(events, assign_session_numbers)
        .groupBy(*keys, "session_no")
        .agg(
            from_epoch_seconds(floor_div(F.min("moment"), 2)).alias("session_start"),
            from_epoch_seconds(floor_div(F.max("moment"), 2) - gap_seconds).alias(
                "session_end"
            ),
            F.sum("point_count").alias("point_count"),
        )
        .drop("session_no")
    )
