"""Streaming jobs that aggregate each activity's steps (pairs of consecutive points) and handle out-of-order data.

A late point affects only its adjacent steps, so state groups an activity's points into blocks
by id range, and each micro-batch recomputes only the affected blocks. A summary table stores
one row per block. Steps that cross block boundaries are computed from the summary rows alone.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.functions.columns import floor_div, sum_or_zero
from trailmill.functions.tracks import (
    GAP_SECONDS,
    METERS_PER_FOOT,
    step_km,
    step_altitude_gain_feet,
    step_seconds,
)
from trailmill.operators.steps import filter_recorded_points
from trailmill.scaling.scratch import materialize
from trailmill.scaling.sequences import OrderedGroups
from trailmill.schemas import Table
from trailmill.settings import MAX_STATE_POINTS
from trailmill.streaming.runner import StreamRun

TOTALS = Table(
    "activity_totals",
    "activity_id bigint, point_count bigint, distance_km double, meters_gained double",
    key=("activity_id",),
)
ALERTS = Table(
    "gap_alerts",
    "point_id bigint, activity_id bigint, user_id string, prev_point_id bigint, gap_start timestamp_ntz,"
    " gap_seconds bigint",
    key=("activity_id", "point_id"),
)
_BLOCK = ["activity_id", "block"]


def stream_activity_totals(
    spark: SparkSession, data_dir: str, **stream_options
) -> DataFrame:
    """Maintain the point count, distance (km) and altitude gain (m) of each live activity."""
    run = StreamRun(spark, "activity_totals", **stream_options)
    totals = run.upsert_table(TOTALS)

    def upsert_totals(batch_id: int, blocks: DataFrame) -> None:
        gain_feet = sum_or_zero("inner_feet") + sum_or_zero(step_altitude_gain_feet())
        updated_totals = blocks.groupBy("activity_id").agg(
            F.sum("points").alias("point_count"),
            (sum_or_zero("inner_km") + sum_or_zero(step_km())).alias("distance_km"),
            (gain_feet * METERS_PER_FOOT).alias("meters_gained"),
        )
        totals.write(batch_id, updated_totals)

    aggregations = {
        "points": F.count("*"),
        "inner_km": F.sum(step_km()),
        "inner_feet": F.sum(step_altitude_gain_feet()),
    }
    _stream_block_aggregates(
        run, run.feed(data_dir), ["lat", "lon", "altitude"], aggregations, upsert_totals
    )
    return totals.read()


def stream_gap_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_seconds: int = GAP_SECONDS,
    **stream_options,
) -> DataFrame:
    """Maintain alerts for open recording gaps, retracting an alert when a late point closes its gap."""
    run = StreamRun(spark, "gap_alerts", **stream_options)
    alerts = run.upsert_table(ALERTS)
    gap = F.struct(
        "point_id",
        "user_id",
        "prev_point_id",
        F.col("prev_date_time").alias("gap_start"),
        step_seconds().alias("gap_seconds"),
    )
    alert = F.when(step_seconds() >= gap_seconds, gap)

    def update_alerts(batch_id: int, blocks: DataFrame) -> None:
        open_alerts = blocks.select(
            "activity_id",
            F.inline(F.array_compact(F.array_append("inner_alerts", alert))),
        )
        alerts.write(
            batch_id,
            open_alerts,
            replacing=alerts.read(before=batch_id, among=blocks.select("activity_id")),
        )

    _stream_block_aggregates(
        run,
        run.feed(data_dir),
        ["user_id", "date_time"],
        {"inner_alerts": F.collect_list(alert)},
        update_alerts,
    )
    return alerts.read()


def _stream_block_aggregates(
    run: StreamRun,
    feed: DataFrame,
    columns: Sequence[str],
    aggregations: dict[str, Column],
    on_change: Callable[[int, DataFrame], None],
) -> None:
    """Call ``on_change`` with all block summaries of the activities affected by each micro-batch.

    Each row holds the ``aggregations`` over the steps within a block, plus the boundary step into that block:
    the ``columns`` of its first point and, as ``prev_*``, those of the previous block's last point.
    """
    columns = ["point_id", *columns]

    def get_prev_columns(struct_name: str) -> list[Column]:
        return [F.col(struct_name)[name].alias(f"prev_{name}") for name in columns]

    def summarize_blocks(updated_blocks: DataFrame) -> DataFrame:
        prev_points = F.slice(F.array_prepend("point", None), 1, F.size("point")).alias(
            "before"
        )
        first, last = (
            agg_func("point", "point_id") for agg_func in (F.min_by, F.max_by)
        )
        return (
            updated_blocks.select(*_BLOCK, F.inline(F.arrays_zip("point", prev_points)))
            .select(*_BLOCK, "point", "point.*", *get_prev_columns("before"))
            .groupBy(*_BLOCK)
            .agg(
                first.alias("first"),
                last.alias("last"),
                *(expr.alias(name) for name, expr in aggregations.items()),
            )
        )

    # collect_set deduplicates resent points. The block's id range bounds the state size per key.
    block_state = (
        filter_recorded_points(feed)
        .groupBy(
            "activity_id",
            floor_div("point_id", MAX_STATE_POINTS.of(run.spark)).alias("block"),
        )
        .agg(F.sort_array(F.collect_set(F.struct(*columns))).alias("point"))
    )
    summaries = run.upsert_table(
        Table.like(f"{run.name}_blocks", summarize_blocks(block_state), _BLOCK)
    )

    def process_batch(batch_id: int, updated_blocks: DataFrame) -> None:
        summaries.write(batch_id, summarize_blocks(updated_blocks))
        updated_activity_ids = summaries.changes.read(batch_id).select("activity_id")
        blocks = materialize(
            summaries.read(before=batch_id + 1, among=updated_activity_ids)
        )
        blocks_with_prev = OrderedGroups.measure(
            blocks, ["activity_id"], "block"
        ).with_previous(blocks, ["last"])
        on_change(
            batch_id,
            blocks_with_prev.select(
                "activity_id", *aggregations, "first.*", *get_prev_columns("prev_last")
            ),
        )

    run.drain(block_state, process_batch)
