"""Point-in-circle and nearest-neighbour spatial joins."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions import arrays, geo
from trailmill.functions.grid import (
    CUBE_COLUMNS,
    DISTANCE_TOLERANCE_M,
    bounding_box,
    min_box_distance,
    max_box_distance,
    containing_cube,
    with_cubes_within,
)
from trailmill.scaling.scratch import materialize
from trailmill.settings import MAX_BROADCAST_SITES

# Circles are indexed by cubes of 512 metres, or 8, 64, ... times that if their radius exceeds 6 cube sides.
_MIN_CUBE_SIDE_M = 512.0
_SIDE_FACTOR = 8.0
_RADIUS_IN_SIDES = 6
# The nearest-site search refines one cube of 2**24 metres, which contains the globe, down to cubes of 2**6 metres.
_GLOBE_BITS = 24
_LEAF_BITS = 6
_NARROWING_BITS = 2


class CircleIndex:
    """Spatial index of circles ``(centre_lat, centre_lon, radius_m, ...)``, keyed by the cubes they intersect.

    Lookups use an equi-join, so they also work on streaming DataFrames, and Spark broadcasts the
    index only if it is small.
    """

    def __init__(self, circles: DataFrame):
        chord_radius = geo.chord_m(F.col("radius_m"))
        grid_level = F.ceil(
            F.log(
                _SIDE_FACTOR,
                F.greatest(
                    chord_radius / (_RADIUS_IN_SIDES * _MIN_CUBE_SIDE_M), F.lit(1.0)
                ),
            )
        )
        sized_circles = circles.filter(F.col("radius_m") >= 0).withColumns(
            {
                "side_m": _MIN_CUBE_SIDE_M * F.pow(_SIDE_FACTOR, grid_level),
                **geo.cartesian("centre_lat", "centre_lon"),
            }
        )
        # Safe to collect: there are at most six cube sizes between the minimum and the size of the globe.
        self.sides = [
            row.side_m for row in sized_circles.select("side_m").distinct().collect()
        ] or [_MIN_CUBE_SIDE_M]
        side = F.col("side_m")
        # Prune cubes far above or below the Earth's surface, since they cannot contain a position.
        height = (
            geo.length([(F.col(index) + 0.5) * side for index in CUBE_COLUMNS])
            - geo.EARTH_RADIUS_M
        )
        self.filed = (
            with_cubes_within(sized_circles, chord_radius, side)
            .filter(F.abs(height) < side)
            .drop(*geo.AXES)
        )

    def containing(self, positions: DataFrame) -> DataFrame:
        """Join each valid position ``(lat, lon, ...)`` to every circle that contains it."""
        position_cubes = (
            positions.withColumns(geo.cartesian())
            .withColumn("side_m", F.explode(F.lit(self.sides)))
            .withColumns(containing_cube(F.col("side_m")))
            .drop(*geo.AXES)
        )
        is_inside = geo.distance_m("lat", "lon", "centre_lat", "centre_lon") <= F.col(
            "radius_m"
        )
        return (
            position_cubes.join(self.filed, ["side_m", *CUBE_COLUMNS])
            .filter(is_inside)
            .drop("side_m", *CUBE_COLUMNS)
        )


def find_nearest_sites(positions: DataFrame, sites: DataFrame) -> DataFrame:
    """Find the nearest site ``(site_id, lat, lon)`` for each valid position ``(id, lat, lon)``.

    Returns ``(id, site_id, distance_m)``, breaking ties by the lowest ``site_id``. A small site table
    is broadcast to avoid a shuffle; a large one is searched with joins.
    """
    sites = sites.groupBy("lat", "lon").agg(F.min("site_id").alias("site_id"))
    broadcast_limit = MAX_BROADCAST_SITES.of(sites.sparkSession)
    collected_sites = sites.orderBy("site_id").limit(broadcast_limit + 1).collect()
    if not collected_sites:
        return positions.selectExpr(
            "id", "bigint(NULL) AS site_id", "double(NULL) AS distance_m"
        )
    if len(collected_sites) > broadcast_limit:
        return _nearest_by_joins(positions, sites)
    return _nearest_by_broadcast(
        positions, pd.DataFrame(collected_sites, columns=sites.columns)
    )


def _nearest_by_broadcast(positions: DataFrame, sites: pd.DataFrame) -> DataFrame:
    site_ids, site_lat, site_lon = (
        sites[name].to_numpy() for name in ("site_id", "lat", "lon")
    )

    @F.pandas_udf("site_id bigint, distance_m double")
    def find_nearest(lat: pd.Series, lon: pd.Series) -> pd.DataFrame:
        indices, distances_m = arrays.nearest(
            lat.to_numpy(), lon.to_numpy(), site_lat, site_lon
        )
        return pd.DataFrame({"site_id": site_ids[indices], "distance_m": distances_m})

    return positions.select("id", find_nearest("lat", "lon").alias("nearest")).select(
        "id", "nearest.*"
    )


def _nearest_by_joins(positions: DataFrame, sites: DataFrame) -> DataFrame:
    """Refine position and site cubes level by level, pruning site cubes that cannot contain a nearest site."""
    positions = _with_leaf(positions)
    sites = materialize(_with_leaf(sites))
    # Represent each leaf by its bounding box corners so that the positions are scanned only twice.
    corners = F.array(
        *(
            F.struct(*(F.col(f"box.{bound}_{axis}").alias(axis) for axis in geo.AXES))
            for bound in ("min", "max")
        )
    )
    leaf_corners = materialize(
        positions.groupBy("leaf")
        .agg(bounding_box().alias("box"))
        .select("leaf", F.inline(corners))
    )

    pairs = positions.sparkSession.range(1).select(
        F.col("id").alias("cube"), F.col("id").alias("site_cube")
    )
    for bits in range(_GLOBE_BITS - _NARROWING_BITS, _LEAF_BITS - 1, -_NARROWING_BITS):
        child_pairs = (
            pairs.toDF("parent", "site_parent")
            .join(
                _occupied_cubes(leaf_corners, bits).toDF("parent", "cube", "box"),
                "parent",
            )
            .join(
                _occupied_cubes(sites, bits).toDF(
                    "site_parent", "site_cube", "site_box"
                ),
                "site_parent",
            )
        )
        upper_bounds = child_pairs.groupBy("cube").agg(
            F.min(max_box_distance("box", "site_box")).alias("certain_m")
        )
        is_candidate = (
            min_box_distance("box", "site_box")
            <= F.col("certain_m") + DISTANCE_TOLERANCE_M
        )
        pairs = materialize(
            child_pairs.join(upper_bounds, "cube")
            .filter(is_candidate)
            .select("cube", "site_cube")
        )

    candidates = pairs.toDF("leaf", "site_leaf").join(
        sites.select("leaf", "site_id", "lat", "lon").toDF(
            "site_leaf", "site_id", "site_lat", "site_lon"
        ),
        "site_leaf",
    )
    sort_key = F.struct(
        geo.distance_m("lat", "lon", "site_lat", "site_lon").alias("distance_m"),
        "site_id",
    )
    nearest = (
        positions.join(candidates, "leaf")
        .groupBy("id")
        .agg(F.min(sort_key).alias("best"))
    )
    return nearest.select("id", "best.site_id", "best.distance_m")


def _with_leaf(df: DataFrame) -> DataFrame:
    """Add ``leaf``: the three indexes of the smallest cube containing each position, packed into one bigint."""
    x, y, z = (
        F.floor((F.col(axis) + 2.0 ** (_GLOBE_BITS - 1)) / 2.0**_LEAF_BITS)
        for axis in geo.AXES
    )
    return df.withColumns(geo.cartesian()).withColumn("leaf", _pack_cube_key(x, y, z))


def _occupied_cubes(df: DataFrame, bits: int) -> DataFrame:
    """Return the parent key, cube key and bounding box of each occupied cube with a side of ``2**bits`` metres."""

    def get_cube_key(side_bits: int) -> Column:
        mask = 2 ** (_GLOBE_BITS - _LEAF_BITS) - 2 ** (side_bits - _LEAF_BITS)
        return F.col("leaf").bitwiseAND(_pack_cube_key(mask, mask, mask))

    return df.groupBy(get_cube_key(bits + _NARROWING_BITS), get_cube_key(bits)).agg(
        bounding_box()
    )


def _pack_cube_key(x: Column | int, y: Column | int, z: Column | int) -> Column | int:
    cubes_per_axis = 2 ** (_GLOBE_BITS - _LEAF_BITS)
    return (x * cubes_per_axis + y) * cubes_per_axis + z
