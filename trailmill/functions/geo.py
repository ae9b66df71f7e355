"""Positions and distances on a spherical Earth."""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmill.functions.columns import ColumnOrName, to_column

# Mean radius of the Earth.
EARTH_RADIUS_KM = 6371.0088
EARTH_RADIUS_M = EARTH_RADIUS_KM * 1000
AXES = ("x", "y", "z")


def is_valid_position(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Return whether both coordinates are in range and not NaN. May return null if a coordinate is null."""
    return to_column(lat).between(-90.0, 90.0) & to_column(lon).between(-180.0, 180.0)


def bad_position(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Return the null-safe negation of ``is_valid_position``, treating null coordinates as invalid."""
    return ~F.coalesce(is_valid_position(lat, lon), F.lit(False))


def distance_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the haversine great-circle distance, or null if any coordinate is null."""
    lat_term = F.sin(F.radians(to_column(lat2) - to_column(lat1)) / 2)
    lon_term = F.sin(F.radians(to_column(lon2) - to_column(lon1)) / 2)
    haversine = F.pow(lat_term, 2.0) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(lon_term, 2.0)
    # least() ignores nulls, so the upper bound must be null whenever the haversine is null.
    upper_bound = F.when(
        (
            to_column(lat1) + to_column(lon1) + to_column(lat2) + to_column(lon2)
        ).isNotNull(),
        1.0,
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(haversine, upper_bound)))


def distance_m(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    return distance_km(lat1, lon1, lat2, lon2) * 1000


def bearing(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the initial bearing from the first position to the second, in radians clockwise from north."""
    phi1 = F.radians(lat1)
    phi2 = F.radians(lat2)
    dlon = F.radians(to_column(lon2) - to_column(lon1))
    return F.atan2(
        F.sin(dlon) * F.cos(phi2),
        F.cos(phi1) * F.sin(phi2) - F.sin(phi1) * F.cos(phi2) * F.cos(dlon),
    )


def wrap_longitude(degrees: Column) -> Column:
    """Wrap a longitude or longitude difference to the range [-180, 180]."""
    return (
        F.when(degrees > 180, degrees - 360)
        .when(degrees < -180, degrees + 360)
        .otherwise(degrees)
    )


def cartesian(
    lat: ColumnOrName = "lat", lon: ColumnOrName = "lon"
) -> dict[str, Column]:
    """Convert a position to Earth-centred Cartesian coordinates ``x``, ``y`` and ``z``, in metres.

    These coordinates need no special handling at the poles or the antimeridian.
    """
    lat_rad, lon_rad = F.radians(lat), F.radians(lon)
    xy_radius = F.cos(lat_rad) * EARTH_RADIUS_M
    return {
        "x": xy_radius * F.cos(lon_rad),
        "y": xy_radius * F.sin(lon_rad),
        "z": F.sin(lat_rad) * EARTH_RADIUS_M,
    }


def cartesian_struct(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Return the ``cartesian`` coordinates as a single struct column."""
    return F.struct(*(value.alias(axis) for axis, value in cartesian(lat, lon).items()))


def offset(start_col: str, end_col: str) -> list[Column]:
    """Return the components of the displacement vector from one ``cartesian_struct`` column to another."""
    return [F.col(end_col)[axis] - F.col(start_col)[axis] for axis in AXES]


def vector_to_lat_lon(
    components: Sequence[ColumnOrName], prefix: str = ""
) -> list[Column]:
    """Convert a Cartesian vector of any magnitude to ``<prefix>lat`` and ``<prefix>lon`` columns."""
    x, y, z = components
    return [
        F.degrees(F.atan2(z, F.hypot(x, y))).alias(f"{prefix}lat"),
        F.degrees(F.atan2(y, x)).alias(f"{prefix}lon"),
    ]


def dot(left: Sequence[Column], right: Sequence[Column]) -> Column:
    return left[0] * right[0] + left[1] * right[1] + left[2] * right[2]


def length(components: Sequence[Column]) -> Column:
    x, y, z = (F.pow(component, 2.0) for component in components)
    return F.sqrt(x + y + z)


def chord_m(arc_length_m: Column) -> Column:
    """Convert a great-circle distance to its chord length."""
    return (
        2
        * EARTH_RADIUS_M
        * F.sin(F.least(arc_length_m / (2 * EARTH_RADIUS_M), F.lit(math.pi / 2)))
    )
