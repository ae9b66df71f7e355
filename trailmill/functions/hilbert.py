"""Hilbert curve spatial indexing, which usually maps nearby positions to nearby indexes."""

import math
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Bits per coordinate, giving a resolution of a few metres.
ORDER = 24
_BITS_PER_LOOKUP = 3
_SWAPPED, _MIRRORED = 1, 2


def with_curve_index(df: DataFrame, output_col: str) -> DataFrame:
    """Add the Hilbert index of each row's ``lat`` and ``lon``. Invalid positions get an arbitrary index."""
    width = 1 << _BITS_PER_LOOKUP
    transitions = (
        _descend(*key, _BITS_PER_LOOKUP)
        for key in product(range(4), range(width), range(width))
    )
    lookup = F.expr(
        f"array({', '.join(str(4 * index + orientation) for index, orientation in transitions)})"
    )
    x, y = (
        F.least(
            F.greatest(F.floor((F.col(axis) / span + 0.5) * 2**ORDER), F.lit(0)),
            F.lit(2**ORDER - 1),
        )
        for axis, span in (("lon", 360), ("lat", 180))
    )
    # Until the final select, the output column holds 4 * partial index + orientation.
    indexed_df = df.withColumns(
        {output_col: F.lit(0).cast("bigint"), "curve_x": x, "curve_y": y}
    )
    for shift in reversed(range(0, ORDER, _BITS_PER_LOOKUP)):
        x, y = (F.shiftright(axis, shift) % width for axis in ("curve_x", "curve_y"))
        key = ((F.col(output_col) % 4 * width + x) * width + y).cast("int")
        indexed_df = indexed_df.withColumn(
            output_col, F.shiftright(output_col, 2) * (4 * width * width) + lookup[key]
        )
    return indexed_df.select(*df.columns, F.shiftright(output_col, 2).alias(output_col))


def curve_ranges(
    south: float, north: float, west: float, east: float, split_limit: int = 16
) -> list[tuple[int, int]]:
    """Return sorted, inclusive Hilbert index ranges that cover a bounding box.

    Cells on the box's boundary are split into quadrants until their count exceeds ``split_limit``.
    """
    min_x, max_x, min_y, max_y = (
        min(max(math.floor((degrees / span + 0.5) * 2**ORDER), 0), 2**ORDER - 1)
        for degrees, span in ((west, 360), (east, 360), (south, 180), (north, 180))
    )
    cells, boundary, side = [], [(0, 0)], 2**ORDER
    while 0 < len(boundary) <= split_limit and side > 1:
        side //= 2
        quadrants = (
            (x + dx, y + dy)
            for x, y in boundary
            for dx, dy in product((0, side), repeat=2)
        )
        overlaps = {
            (x, y)
            for x, y in quadrants
            if min_x - side < x <= max_x and min_y - side < y <= max_y
        }
        interior = {
            (x, y)
            for x, y in overlaps
            if min_x <= x <= max_x + 1 - side and min_y <= y <= max_y + 1 - side
        }
        cells += [(x, y, side) for x, y in interior]
        boundary = overlaps - interior
    cells += [(x, y, side) for x, y in boundary]

    ranges = []
    for start, size in sorted(
        (_descend(0, x, y, ORDER)[0] // side**2 * side**2, side**2)
        for x, y, side in cells
    ):
        is_contiguous = ranges and ranges[-1][1] + 1 == start
        ranges.append((ranges.pop()[0] if is_contiguous else start, start + size - 1))
    return ranges


def _descend(state: int, x: int, y: int, num_bits: int) -> tuple[int, int]:
    """Return the Hilbert index and orientation of a cell within a square whose orientation is ``state``."""
    index = 0
    for bit in reversed(range(num_bits)):
        rx, ry = (
            (coord >> bit & 1) ^ bool(state & _MIRRORED)
            for coord in ((y, x) if state & _SWAPPED else (x, y))
        )
        index = 4 * index + (3 * rx ^ ry)
        state ^= 0 if ry else _SWAPPED | _MIRRORED * rx
    return index, state
