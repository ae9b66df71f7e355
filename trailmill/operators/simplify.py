"""Trajectory simplification using the Douglas-Peucker algorithm on the sphere."""

from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions import arrays
from trailmill.operators.steps import located, recording_order
from trailmill.scaling.joins import broadcast_if_small
from trailmill.scaling.scratch import materialize
from trailmill.scaling.sequences import OrderedGroups

TOLERANCE_M = 20.0
_POINT_COLUMNS = ("id", "lat", "lon")
_SEGMENT_KEYS = ["activity_id", "first", "last"]
_SPLIT_BOUNDS = (("first", "cut"), ("cut", "last"))


def simplify(points: DataFrame, tolerance_m: float = TOLERANCE_M) -> DataFrame:
    """Simplify each recording's valid points so that every dropped point is within ``tolerance_m`` of the resulting line.

    Endpoints are always retained. Very long recordings give the same result as they would in a single task.
    """
    tolerance = arrays.chord_m(tolerance_m)
    simplify_batch = partial(_douglas_peucker, tolerance=tolerance)
    schema = "id bigint, activity_id bigint, lat double, lon double"

    def simplify_recordings(order: OrderedGroups, df: DataFrame) -> DataFrame:
        if not order.is_split:
            return order.map_pieces(df, simplify_batch, schema)
        return order.map_pieces(
            _split_long_recordings(df, tolerance, order.block_rows),
            simplify_batch,
            schema,
        ).distinct()

    valid_points = located(points).select("activity_id", *_POINT_COLUMNS)
    return (
        recording_order(points)
        .apart(valid_points, simplify_recordings)
        .withColumnRenamed("id", "point_id")
    )


def _split_long_recordings(
    points: DataFrame, tolerance: float, max_rows: int
) -> DataFrame:
    """Split long recordings at their farthest points, found by aggregation, until each segment fits in one task.

    Each segment becomes a ``piece`` that includes both endpoints. Segments within tolerance keep only their endpoints.
    """

    @F.pandas_udf("double")
    def compute_deviation(
        point: pd.DataFrame, first: pd.DataFrame, last: pd.DataFrame
    ) -> pd.Series:
        positions = (
            arrays.cartesian(rows["lat"].to_numpy(), rows["lon"].to_numpy())
            for rows in (point, first, last)
        )
        return pd.Series(_distance_to_arc(*positions))

    rows = points.select("activity_id", F.struct(*_POINT_COLUMNS).alias("fix"))
    endpoints = rows.groupBy("activity_id").agg(
        F.min("fix").alias("first"), F.max("fix").alias("last")
    )
    rows, final_segments = rows.join(broadcast_if_small(endpoints), "activity_id"), []
    is_interior = (F.col("fix.id") > F.col("first.id")) & (
        F.col("fix.id") < F.col("last.id")
    )
    midpoint_offset = F.abs(
        F.shiftright("fix.id", 2)
        - F.shiftright("first.id", 3)
        - F.shiftright("last.id", 3)
    )
    farthest = F.min(
        F.when(
            is_interior & (F.col("stray") > tolerance),
            F.struct(-F.col("stray"), midpoint_offset, "fix"),
        )
    )
    subsegments = F.array(
        *(
            F.struct(F.col(a).alias("first"), F.col(b).alias("last"))
            for a, b in _SPLIT_BOUNDS
        )
    )
    while True:
        rows = materialize(
            rows.withColumn("stray", compute_deviation("fix", "first", "last"))
        )
        segment_stats = rows.groupBy(*_SEGMENT_KEYS).agg(
            farthest["fix"].alias("cut"), (F.count("*") > max_rows).alias("long")
        )
        segment_stats = broadcast_if_small(segment_stats)
        needs_split = F.col("cut").isNotNull() & F.col("long")
        rows_with_stats = rows.join(segment_stats, _SEGMENT_KEYS)
        final_rows = rows_with_stats.filter(
            ~needs_split & (F.col("cut").isNotNull() | ~is_interior)
        )
        final_segments.append(
            final_rows.select("activity_id", F.col("first.id").alias("piece"), "fix.*")
        )
        if segment_stats.filter(needs_split).isEmpty():
            return reduce(DataFrame.unionByName, final_segments)
        rows = rows_with_stats.filter(needs_split).select(
            "activity_id", "fix", F.inline(subsegments)
        )
        rows = rows.filter(F.col("fix.id").between(F.col("first.id"), F.col("last.id")))


def _douglas_peucker(
    rows: pd.DataFrame, starts: np.ndarray, tolerance: float
) -> pd.DataFrame:
    """Split each segment at its farthest point until all are within tolerance, vectorized across recordings."""
    track = arrays.cartesian(rows["lat"].to_numpy(), rows["lon"].to_numpy())
    ids = rows["id"].to_numpy()
    keep_mask = np.zeros(len(rows), dtype=bool)
    keep_mask[starts] = keep_mask[starts - 1] = True
    pending = np.flatnonzero(~keep_mask)
    while pending.size:
        vertex_indices = np.flatnonzero(keep_mask)
        next_vertex = np.searchsorted(vertex_indices, pending)
        first = vertex_indices[next_vertex - 1]
        last = vertex_indices[next_vertex]
        deviation = _distance_to_arc(track[pending], track[first], track[last])
        is_segment_start = np.r_[True, next_vertex[1:] != next_vertex[:-1]]
        segment_ids = np.cumsum(is_segment_start) - 1
        max_deviation = np.maximum.reduceat(
            deviation, np.flatnonzero(is_segment_start)
        )[segment_ids]
        farthest = np.flatnonzero(
            (deviation == max_deviation) & (max_deviation > tolerance)
        )
        # Break ties by the most central point, so that a track oscillating between two positions splits in half.
        midpoint_offset = np.abs(
            (ids[pending[farthest]] >> 2)
            - (ids[first[farthest]] >> 3)
            - (ids[last[farthest]] >> 3)
        )
        farthest = farthest[np.argsort(midpoint_offset, kind="stable")]
        keep_mask[
            pending[farthest[np.unique(segment_ids[farthest], return_index=True)[1]]]
        ] = True
        pending = pending[(max_deviation > tolerance) & ~keep_mask[pending]]
    return rows.loc[keep_mask, ["id", "activity_id", "lat", "lon"]]


def _distance_to_arc(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Return the straight-line distance in metres from each point to the shortest arc between ``start`` and ``end``."""
    from_start, from_end = point - start, point - end
    normal = np.cross(start, end - start)
    normal_length = arrays.length(normal)
    is_past_start = arrays.dot(np.cross(start, from_start), normal) > 0
    projects_onto_arc = is_past_start & (
        arrays.dot(np.cross(from_end, end), normal) > 0
    )
    plane_distance = np.abs(arrays.dot(from_start, normal)) / np.where(
        projects_onto_arc, normal_length, 1.0
    )
    return np.where(
        projects_onto_arc,
        plane_distance,
        np.minimum(arrays.length(from_start), arrays.length(from_end)),
    )
