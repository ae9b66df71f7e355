"""Stay point detection (Li et al., 2008).

A *run* consists of an anchor point and the consecutive points after it that lie within its radius.
A run that lasts the minimum duration is a candidate. Stays are selected greedily in recording order:
the first candidate, then the first that starts after it ends, and so on.
"""

from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmill.functions import arrays, geo
from trailmill.functions.clock import epoch_seconds, from_epoch_seconds
from trailmill.functions.grid import bounding_box
from trailmill.operators.steps import recording_order, filter_timed_points
from trailmill.scaling.scratch import materialize
from trailmill.scaling.sequences import OrderedGroups

STAY_RADIUS_M = 200.0
STAY_SECONDS = 1200

# A run is open if it includes the last point processed so far, so it may continue in the next chunk.
_RUNS_SCHEMA = (
    "activity_id bigint, piece bigint, id bigint, second bigint, lat double, lon double,"
    " last_id bigint, last_second bigint, point_count bigint, is_open boolean, next_piece bigint"
)
_ANCHOR_COLUMNS = ["activity_id", "piece", "id", "second", "lat", "lon"]
_BBOX_COLUMNS = [f"{side}_{axis}" for side in ("min", "max") for axis in geo.AXES]


def stay_points(
    points: DataFrame, radius_m: float = STAY_RADIUS_M, min_seconds: int = STAY_SECONDS
) -> DataFrame:
    """Return one row per stay, with its first and last point. Stays never share points."""
    timed_points = filter_timed_points(points).select(
        "activity_id", "id", "lat", "lon", epoch_seconds("date_time").alias("second")
    )

    def summarize_stays(order: OrderedGroups, rows: DataFrame) -> DataFrame:
        return _find_stays(order, rows, arrays.chord_m(radius_m), min_seconds).select(
            "activity_id",
            F.col("id").alias("first_point_id"),
            F.col("last_id").alias("last_point_id"),
            "point_count",
            from_epoch_seconds("second").alias("arrived_at"),
            from_epoch_seconds("last_second").alias("left_at"),
        )

    return recording_order(points).apart(timed_points, summarize_stays)


def _find_stays(
    order: OrderedGroups, points: DataFrame, reach: float, min_seconds: int
) -> DataFrame:
    chunks = order.pieces(points)
    if order.is_split:
        return _select_stays_across_chunks(
            order,
            _find_candidates_across_chunks(
                order, materialize(chunks), reach, min_seconds
            ),
        )

    def find_stays_within_chunks(
        rows: pd.DataFrame, starts: np.ndarray
    ) -> pd.DataFrame:
        runs = _find_runs(rows, starts, reach, order.block_rows)
        candidates = np.flatnonzero(runs["last_second"] - runs["second"] >= min_seconds)
        return runs.iloc[
            candidates[
                _select_non_overlapping(
                    candidates,
                    candidates + runs["point_count"].to_numpy()[candidates] - 1,
                )
            ]
        ]

    return order.map_pieces(chunks, find_stays_within_chunks, _RUNS_SCHEMA)


def _find_candidates_across_chunks(
    order: OrderedGroups, chunks: DataFrame, reach: float, min_seconds: int
) -> DataFrame:
    """Find runs within each chunk in parallel, then iteratively extend open runs through later chunks."""
    keys = list(order.piece_keys)
    meets_min_duration = F.col("last_second") - F.col("second") >= min_seconds
    chunk_boxes = materialize(_bounding_boxes(chunks.filter(F.col("piece") > 0), *keys))
    runs = order.map_pieces(
        chunks,
        partial(_find_runs, reach=reach, full_size=order.block_rows),
        _RUNS_SCHEMA,
    )

    def extend_open_runs(open_runs: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        return _extend_runs(open_runs, rows.sort_values("id"), reach)

    closed_runs = []
    while True:
        runs = materialize(runs.filter(F.col("is_open") | meets_min_duration))
        closed_runs.append(runs.filter(~F.col("is_open")))
        if runs.filter("is_open").isEmpty():
            return materialize(reduce(DataFrame.unionByName, closed_runs))
        skip_targets = materialize(
            _find_skip_targets(runs.filter("is_open"), chunk_boxes, reach)
        )
        skipped_points = (F.col("landing") - F.col("next_piece")) * order.block_rows
        advanced_runs = (
            runs.filter("is_open")
            .join(skip_targets, keys)
            .withColumns(
                {
                    "point_count": F.col("point_count") + skipped_points,
                    "next_piece": F.col("landing"),
                }
            )
            .drop("landing")
        )
        target_points = chunks.withColumnRenamed("piece", "landing").join(
            skip_targets, ["activity_id", "landing"]
        )
        runs = (
            advanced_runs.groupBy(*keys)
            .cogroup(target_points.groupBy(*keys))
            .applyInPandas(extend_open_runs, _RUNS_SCHEMA)
        )


def _find_skip_targets(
    open_runs: DataFrame, chunk_boxes: DataFrame, reach: float
) -> DataFrame:
    """Find the target chunk (``landing``) that each chunk's open runs can skip to.

    The target is the last consecutive chunk guaranteed to lie within ``reach``, or the next chunk if there is none.
    This advances the runs of a stationary GPS logger to its last chunk in one pass.
    """

    def find_activity_targets(
        sources: pd.DataFrame, later_chunks: pd.DataFrame
    ) -> pd.DataFrame:
        # The first chunk is never a target and has no bounding box, so box i belongs to chunk i + 1.
        begin = sources["next_piece"].to_numpy() - 1
        limit = np.full(len(sources), len(later_chunks))
        boxes = (
            pdf[_BBOX_COLUMNS].to_numpy()
            for pdf in (sources, later_chunks.sort_values("piece"))
        )
        target_chunks = np.maximum(
            arrays.first_out_of_reach(*boxes, begin, limit, reach), begin + 1
        )
        return sources[["activity_id", "piece"]].assign(landing=target_chunks)

    anchor_boxes = _bounding_boxes(
        open_runs, "activity_id", "piece", "next_piece"
    ).groupBy("activity_id")
    cogrouped = anchor_boxes.cogroup(chunk_boxes.groupBy("activity_id"))
    return cogrouped.applyInPandas(
        find_activity_targets, "activity_id bigint, piece bigint, landing bigint"
    )


def _bounding_boxes(positions: DataFrame, *keys: str) -> DataFrame:
    boxes = (
        positions.withColumns(geo.cartesian())
        .groupBy(*keys)
        .agg(bounding_box().alias("box"))
    )
    return boxes.select(*keys, "box.*")


def _select_stays_across_chunks(
    order: OrderedGroups, candidates: DataFrame
) -> DataFrame:
    """Select stays per chunk, repeating without candidates that overlap earlier chunks' stays until convergence."""
    keys = list(order.piece_keys)
    preceding_window = (
        Window.partitionBy("activity_id")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    coverage = materialize(
        candidates.select(*keys)
        .distinct()
        .withColumn("covered_to", F.lit(None).cast("bigint"))
    )
    while True:
        is_uncovered = F.col("covered_to").isNull() | (
            F.col("id") > F.col("covered_to")
        )
        uncovered_candidates = (
            candidates.join(coverage, keys).filter(is_uncovered).drop("covered_to")
        )
        stays = materialize(
            order.map_pieces(uncovered_candidates, _select_stays, _RUNS_SCHEMA)
        )
        stay_ends = stays.groupBy(*keys).agg(F.max("last_id").alias("last_id"))
        updated_coverage = materialize(
            coverage.withColumnRenamed("covered_to", "assumed")
            .join(stay_ends, keys, "left")
            .withColumn("covered_to", F.max("last_id").over(preceding_window))
        )
        if updated_coverage.filter(
            ~F.col("covered_to").eqNullSafe(F.col("assumed"))
        ).isEmpty():
            return stays
        coverage = updated_coverage.select(*keys, "covered_to")


def _find_runs(
    rows: pd.DataFrame, starts: np.ndarray, reach: float, full_size: int
) -> pd.DataFrame:
    """Find each point's run within its own chunk. Only a full chunk can be followed by another."""
    point_boxes = _points_to_boxes(rows)
    index = np.arange(len(rows))
    chunk_sizes = np.diff(starts, append=len(rows))
    limit = np.repeat(starts + chunk_sizes, chunk_sizes)
    run_ends = arrays.first_out_of_reach(
        point_boxes, point_boxes, index + 1, limit, reach
    )
    return rows[_ANCHOR_COLUMNS].assign(
        last_id=rows["id"].to_numpy()[run_ends - 1],
        last_second=rows["second"].to_numpy()[run_ends - 1],
        point_count=run_ends - index,
        is_open=(run_ends == limit) & np.repeat(chunk_sizes == full_size, chunk_sizes),
        next_piece=rows["piece"] + 1,
    )


def _extend_runs(runs: pd.DataFrame, rows: pd.DataFrame, reach: float) -> pd.DataFrame:
    """Extend open runs through the next chunk, or close them if the recording has no more chunks."""
    if rows.empty:
        return runs.assign(is_open=False)
    begin = np.zeros(len(runs), dtype=np.int64)
    limit = np.full(len(runs), len(rows))
    added_counts = arrays.first_out_of_reach(
        _points_to_boxes(runs), _points_to_boxes(rows), begin, limit, reach
    )
    return runs.assign(
        last_id=np.where(
            added_counts > 0, rows["id"].to_numpy()[added_counts - 1], runs["last_id"]
        ),
        last_second=np.where(
            added_counts > 0,
            rows["second"].to_numpy()[added_counts - 1],
            runs["last_second"],
        ),
        point_count=runs["point_count"] + added_counts,
        is_open=added_counts == len(rows),
        next_piece=runs["next_piece"] + 1,
    )


def _select_stays(candidates: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    first_ids = candidates["id"].to_numpy()
    last_ids = candidates["last_id"].to_numpy()
    chunk_bounds = zip(starts, [*starts[1:], len(candidates)])
    selected = [
        start + _select_non_overlapping(first_ids[start:end], last_ids[start:end])
        for start, end in chunk_bounds
    ]
    return candidates.iloc[np.concatenate(selected)]


def _select_non_overlapping(
    interval_starts: np.ndarray, interval_ends: np.ndarray
) -> np.ndarray:
    """Greedily select non-overlapping intervals in start order and return their indices."""
    next_indices = np.searchsorted(interval_starts, interval_ends, side="right")
    selected, index = [], 0
    while index < len(interval_starts):
        selected.append(index)
        index = next_indices[index]
    return np.array(selected, dtype=np.int64)


def _points_to_boxes(rows: pd.DataFrame) -> np.ndarray:
    """Convert positions to zero-size bounding boxes."""
    return np.tile(arrays.cartesian(rows["lat"].to_numpy(), rows["lon"].to_numpy()), 2)
