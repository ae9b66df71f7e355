"""Estimate true positions from noisy GPS points with a Kalman filter and a backward smoothing pass.

Both passes are prefix scans with one associative operator (Särkkä and García-Fernández, 2021). A task can therefore
smooth many recordings in a few vectorized operations, and a very long recording can be split into chunks with no loss
of accuracy: each chunk is reduced to one element, then receives the combined elements of the chunks before and after it.

A scan *element* is five 2 x 2 matrices that summarize a sequence of points. ``transition``, ``mean`` and ``cov`` give
the final state conditional on the state before the sequence, and ``info_vector`` and ``precision`` give the likelihood
of that earlier state in information form. A state is a velocity and a position relative to the observed point, so
longitudes need no unwrapping. The columns of ``mean`` and ``info_vector`` are north and east.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.geo import wrap_longitude
from trailmill.functions.tracks import GAP_SECONDS, step_seconds
from trailmill.operators.steps import recording_order, filter_timed_points
from trailmill.scaling.sequences import OrderedGroups

METERS_PER_DEGREE = 111_195.0
_ELEMENT_SHAPE = (5, 2, 2)
_CHUNK_KEY_SCHEMA = "activity_id bigint, id bigint"
_CORRECTIONS_SCHEMA = "id bigint, activity_id bigint, lat double, lon double, north double, east double, sigma_m double"


@dataclass(frozen=True)
class MotionModel:
    """Constant-velocity model with process noise ``drift`` (m^2/s^3) and measurement noise ``noise_m`` (metres).

    Each segment starts with a flat prior on position and a velocity standard deviation of ``start_speed`` m/s.
    """

    noise_m: float = 5.0
    drift: float = 1.0
    start_speed: float = 30.0

    def __post_init__(self) -> None:
        if not (self.noise_m > 0 and self.drift >= 0):
            raise ValueError(
                f"The noise must be positive and the drift not negative: {self}"
            )

    def elements(self, steps: pd.DataFrame) -> np.ndarray:
        """Build one scan element per step ``(seconds, north, east)``. A step with null ``seconds`` starts a segment."""
        dt, north, east = (
            steps[["seconds", "north", "east"]].fillna(0).to_numpy(float).T
        )
        transition = np.moveaxis([[dt**0, dt], [0 * dt, dt**0]], -1, 0)
        process_cov = self.drift * np.moveaxis(
            [[dt**3 / 3, dt**2 / 2], [dt**2 / 2, dt]], -1, 0
        )
        displacement = np.moveaxis([[north, east]], -1, 0)
        observation_matrix = transition[:, :1]
        innovation_var = process_cov[:, :1, :1] + self.noise_m**2
        gain = process_cov[:, :, :1] / innovation_var
        weight = observation_matrix.mT / innovation_var
        parts = [
            transition - gain @ observation_matrix,
            (gain - [[1], [0]]) @ displacement,
            process_cov - gain @ process_cov[:, :1],
        ]
        elements = np.stack(
            [*parts, weight @ displacement, weight @ observation_matrix], axis=1
        )
        initial_element = np.zeros(_ELEMENT_SHAPE)
        initial_element[2] = np.diag([self.noise_m**2, self.start_speed**2])
        elements[steps["seconds"].isna()] = initial_element
        return elements


def smooth_positions(
    points: DataFrame,
    motion: MotionModel = MotionModel(),
    gap_seconds: int = GAP_SECONDS,
) -> DataFrame:
    """Return the smoothed position and its standard deviation ``sigma_m`` for each valid, timestamped recorded point.

    Each estimate uses the point's whole segment. A segment ends at a recording gap or where time goes backward.
    """

    def compute_offsets(order: OrderedGroups, rows: DataFrame) -> DataFrame:
        steps = order.with_previous(rows, ["lat", "lon", "date_time"]).select(
            *rows.drop("date_time").columns,
            F.when(step_seconds().between(0, gap_seconds - 1), step_seconds())
            .cast("double")
            .alias("seconds"),
            ((F.col("lat") - F.col("prev_lat")) * METERS_PER_DEGREE).alias("north"),
            (
                wrap_longitude(F.col("lon") - F.col("prev_lon")) * METERS_PER_DEGREE
            ).alias("east"),
        )
        chunks = order.settle(order.pieces(order.settle(steps)))
        if order.is_split:
            totals = order.map_pieces(
                chunks,
                partial(_reduce_chunks, motion),
                f"{_CHUNK_KEY_SCHEMA}, total array<double>",
            )
            schema = f"{_CHUNK_KEY_SCHEMA}, before array<double>, after array<double>"
            prefix_suffix = totals.groupBy("activity_id").applyInPandas(
                _compute_prefix_suffix, schema
            )
            chunks = chunks.join(prefix_suffix, ["activity_id", "id"], "left")
        return order.map_pieces(
            chunks, partial(_compute_corrections, motion), _CORRECTIONS_SCHEMA
        )

    timed_points = filter_timed_points(points).select(
        "id", "activity_id", "lat", "lon", "date_time"
    )
    return (
        recording_order(points)
        .apart(timed_points, compute_offsets)
        .select(
            F.col("id").alias("point_id"),
            "activity_id",
            (F.col("lat") + F.col("north") / METERS_PER_DEGREE).alias("smooth_lat"),
            wrap_longitude(
                (F.col("lon") + F.col("east") / METERS_PER_DEGREE) % 360
            ).alias("smooth_lon"),
            "sigma_m",
        )
    )


def _compute_corrections(
    motion: MotionModel, steps: pd.DataFrame, starts: np.ndarray
) -> pd.DataFrame:
    """Compute each point's position correction in metres by combining the forward and backward passes."""
    elements = motion.elements(steps)
    last_indices = np.append(starts[1:], len(steps)) - 1
    next_elements = np.roll(elements, -1, axis=0)
    next_elements[last_indices] = 0
    if "before" in steps:
        elements[starts] = _combine(
            _unpack_elements(steps["before"].iloc[starts]), elements[starts]
        )
        next_elements[last_indices, 3:] = _unpack_elements(steps["after"].iloc[starts])[
            :, 3:
        ]
    _, mean, cov, _, _ = _scan(elements, _combine).swapaxes(0, 1)
    _, _, _, info_vector, precision = _scan_backward(next_elements).swapaxes(0, 1)
    update_factor = np.linalg.inv(np.eye(2) + cov @ precision)
    north, east = (update_factor @ (mean + cov @ info_vector))[:, 0].T
    sigma_m = np.sqrt((update_factor @ cov)[:, 0, 0])
    return steps[["id", "activity_id", "lat", "lon"]].assign(
        north=north, east=east, sigma_m=sigma_m
    )


def _reduce_chunks(
    motion: MotionModel, steps: pd.DataFrame, starts: np.ndarray
) -> pd.DataFrame:
    """Reduce each chunk to one element, keyed by the id of its first point."""
    elements = motion.elements(steps)
    totals = [
        _scan(elements[start:stop], _combine)[-1].ravel()
        for start, stop in pairwise([*starts, len(steps)])
    ]
    return steps.iloc[starts][["activity_id", "id"]].assign(total=totals)


def _compute_prefix_suffix(totals: pd.DataFrame) -> pd.DataFrame:
    totals = totals.sort_values("id")
    elements = _unpack_elements(totals["total"])
    zero_element = np.zeros(_ELEMENT_SHAPE)
    return totals[["activity_id", "id"]].assign(
        before=[
            element.ravel()
            for element in [zero_element, *_scan(elements, _combine)[:-1]]
        ],
        after=[
            element.ravel() for element in [*_scan_backward(elements)[1:], zero_element]
        ],
    )


def _unpack_elements(elements: pd.Series) -> np.ndarray:
    return np.stack(elements.tolist()).reshape(-1, *_ELEMENT_SHAPE)


def _combine(earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Combine the elements of adjacent sequences pairwise. This is the scan's associative operator."""
    transition, mean, cov, info_vector, precision = earlier.swapaxes(0, 1)
    next_transition, next_mean, next_cov, next_info_vector, next_precision = (
        later.swapaxes(0, 1)
    )
    update_factor = np.linalg.inv(np.eye(2) + cov @ next_precision)
    forward_gain = next_transition @ update_factor
    backward_gain = (update_factor @ transition).mT
    parts = [
        forward_gain @ transition,
        forward_gain @ (mean + cov @ next_info_vector) + next_mean,
        forward_gain @ cov @ next_transition.mT + next_cov,
        backward_gain @ (next_info_vector - next_precision @ mean) + info_vector,
        backward_gain @ next_precision @ transition + precision,
    ]
    return np.stack(parts, axis=1)


def _scan(
    elements: np.ndarray, combine: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Compute an inclusive prefix scan with O(n) work and O(log n) array operations."""
    scanned = elements.copy()
    if len(elements) > 1:
        scanned[1::2] = _scan(combine(elements[:-1:2], elements[1::2]), combine)
        scanned[2::2] = combine(scanned[1:-1:2], elements[2::2])
    return scanned


def _scan_backward(elements: np.ndarray) -> np.ndarray:
    return _scan(elements[::-1], lambda later, earlier: _combine(earlier, later))[::-1]
