"""Spatial grids: latitude/longitude cells for reporting and 3D cubes for proximity search."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions.columns import ColumnOrName, to_column
from trailmill.functions.geo import AXES, length

CELL_COLUMNS = ("cell_lat", "cell_lon")
CUBE_COLUMNS = ("cube_x", "cube_y", "cube_z")
# Added to every search radius so that neighbours are not missed due to floating-point error.
DISTANCE_TOLERANCE_M = 0.001


def cell_index(degrees: ColumnOrName, digits: int) -> Column:
    """Scale a coordinate by ``10**digits`` and round half to even to get an integer cell index."""
    return F.rint(to_column(degrees) * 10.0**digits).try_cast("int")


def position_to_cell(
    digits: int, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> dict[str, Column]:
    """Return the ``cell_lat`` and ``cell_lon`` indexes of a position."""
    return {"cell_lat": cell_index(lat, digits), "cell_lon": cell_index(lon, digits)}


def cell_key(
    cell_lat: ColumnOrName = "cell_lat", cell_lon: ColumnOrName = "cell_lon"
) -> Column:
    """Pack both cell indexes into a bigint key that sorts south to north, then west to east."""
    return (
        F.shiftleft(to_column(cell_lat).cast("bigint"), 32)
        + to_column(cell_lon)
        + 2**31
    )


def position_key(
    digits: int, lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> Column:
    """Return the ``cell_key`` of the cell containing a position."""
    return cell_key(cell_index(lat, digits), cell_index(lon, digits))


def unpack_cell_key(
    key: ColumnOrName, output_cols: Sequence[str] = CELL_COLUMNS
) -> list[Column]:
    """Unpack a ``cell_key`` into its two cell indexes."""
    return [
        F.shiftright(key, 32).cast("int").alias(output_cols[0]),
        (to_column(key).bitwiseAND(2**32 - 1) - 2**31)
        .cast("int")
        .alias(output_cols[1]),
    ]


def containing_cube(side_m: Column | float) -> dict[str, Column]:
    """Return the ``cube_x``, ``cube_y`` and ``cube_z`` indexes for a row's ``x``, ``y`` and ``z``."""
    return {
        name: F.floor(F.col(axis) / side_m) for name, axis in zip(CUBE_COLUMNS, AXES)
    }


def cube_id(position: Sequence[ColumnOrName], side_m: float) -> Column:
    """Return the ``pack_cube_indexes`` key of the cube containing a Cartesian position."""
    return pack_cube_indexes([F.floor(to_column(coord) / side_m) for coord in position])


def pack_cube_indexes(indexes: Sequence[ColumnOrName]) -> Column:
    """Pack three cube indexes into a bigint using 21 bits each, enough for cube sides of at least 6.1 metres."""
    x, y, z = (to_column(index) + 2**20 for index in indexes)
    return F.shiftleft(x, 42) + F.shiftleft(y, 21) + z


def bins_within(
    value: ColumnOrName, reach: Column | float, width: Column | float
) -> Column:
    """Return an array of indexes of the bins of size ``width`` that overlap ``[value - reach, value + reach]``."""
    return F.sequence(
        F.floor((to_column(value) - reach) / width),
        F.floor((to_column(value) + reach) / width),
    )


def with_cubes_within(
    df: DataFrame, radius_m: Column | float, side_m: Column | float
) -> DataFrame:
    """Explode each row into one row per cube within ``radius_m`` of its ``x``, ``y`` and ``z`` along each axis."""
    for name, axis in zip(CUBE_COLUMNS, AXES):
        df = df.withColumn(
            name, F.explode(bins_within(axis, radius_m + DISTANCE_TOLERANCE_M, side_m))
        )
    return df


def bounding_box() -> Column:
    """Aggregate ``x``, ``y`` and ``z`` into an axis-aligned bounding box."""
    return F.struct(
        *(F.min(axis).alias(f"min_{axis}") for axis in AXES),
        *(F.max(a).alias(f"max_{a}") for a in AXES),
    )


def min_box_distance(left_col: str, right_col: str) -> Column:
    """Return the minimum Euclidean distance between points in two bounding boxes."""
    lhs, rhs = F.col(left_col), F.col(right_col)
    return length(
        [
            F.greatest(
                lhs[f"min_{a}"] - rhs[f"max_{a}"],
                rhs[f"min_{a}"] - lhs[f"max_{a}"],
                F.lit(0.0),
            )
            for a in AXES
        ]
    )


def max_box_distance(left_col: str, right_col: str) -> Column:
    """Return the maximum Euclidean distance between points in two bounding boxes."""
    lhs, rhs = F.col(left_col), F.col(right_col)
    return length(
        [
            F.greatest(
                lhs[f"max_{a}"] - rhs[f"min_{a}"], rhs[f"max_{a}"] - lhs[f"min_{a}"]
            )
            for a in AXES
        ]
    )
