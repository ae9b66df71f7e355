"""Density-based clustering of trip endpoints: exact grid-based DBSCAN (Gunawan, 2013; Gan and Tao, 2015).

Space is divided into cubes small enough that all endpoints in a cube are neighbours. The endpoints of a
dense cube (``is_full``) are therefore core points of one cluster without any distance checks, which keeps
popular destinations cheap. Individual neighbour searches run only for endpoints in sparse cubes.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions import arrays, geo
from trailmill.functions.grid import (
    CUBE_COLUMNS,
    DISTANCE_TOLERANCE_M,
    bounding_box,
    min_box_distance,
    containing_cube,
    bins_within,
)
from trailmill.operators.steps import get_trip_endpoints
from trailmill.scaling.components import connected_components
from trailmill.scaling.joins import prepare_for_skew_join
from trailmill.scaling.scratch import materialize
from trailmill.settings import MAX_ROWS_PER_KEY

CLUSTER_RADIUS_M = 100.0
CLUSTER_MIN_ENDPOINTS = 5
# Neighbouring endpoints are at most two cubes apart on any axis. Cubes are joined on blocks four cubes wide.
_REACH_IN_CUBES, _BLOCK_IN_CUBES = 2, 4


def destination_clusters(
    points: DataFrame,
    radius_m: float = CLUSTER_RADIUS_M,
    min_endpoints: int = CLUSTER_MIN_ENDPOINTS,
) -> DataFrame:
    """Return ``is_core`` and ``cluster_id`` (lowest core activity id, or null) for each recording's destination."""
    side_m = (arrays.chord_m(radius_m) - DISTANCE_TOLERANCE_M) / math.sqrt(3)
    if side_m <= 0:
        raise ValueError(f"radius_m must exceed {DISTANCE_TOLERANCE_M}, not {radius_m}")
    endpoints = materialize(
        get_trip_endpoints(points)
        .select("activity_id", "end_lat", "end_lon")
        .toDF("activity_id", "lat", "lon")
    )
    locations, cubes = _build_locations_and_cubes(endpoints, side_m, min_endpoints)
    adjacent_cubes = materialize(_find_adjacent_cubes(cubes, radius_m))

    neighbours = materialize(
        _find_sparse_neighbours(locations, adjacent_cubes, radius_m)
    )
    sparse_cores = (
        neighbours.groupBy("spot", "cube")
        .agg(F.sum("other_ends").alias("ends"))
        .filter(F.col("ends") >= min_endpoints)
    )
    cores = materialize(
        locations.filter("is_full")
        .select("spot", "cube")
        .unionByName(sparse_cores.drop("ends"))
    )
    core_neighbours = neighbours.join(
        _other(cores.select("spot")), "other_spot", "left_semi"
    )

    sparse_edges = core_neighbours.join(cores, "spot", "left_semi").select(
        "cube", "other_cube"
    )
    dense_edges = _link_dense_cubes(
        locations.filter("is_full"), adjacent_cubes.filter("are_full"), side_m, radius_m
    )
    cluster_labels = _with_border_locations(
        _core_clusters(cores, sparse_edges.unionByName(dense_edges)), core_neighbours
    )
    return (
        endpoints.join(locations.join(cluster_labels, "spot"), ["lat", "lon"], "left")
        .select("activity_id", "is_core", "cluster_id")
        .fillna({"is_core": False})
    )


def _build_locations_and_cubes(
    endpoints: DataFrame, side_m: float, min_endpoints: int
) -> tuple[DataFrame, DataFrame]:
    """Aggregate endpoints into distinct locations (``spot``) and cubes, each keyed by its lowest activity id."""
    locations = (
        endpoints.groupBy("lat", "lon")
        .agg(F.min("activity_id").alias("spot"), F.count("*").alias("ends"))
        .withColumns(geo.cartesian())
        .withColumns(containing_cube(side_m))
    )
    cubes = materialize(
        locations.groupBy(*CUBE_COLUMNS).agg(
            F.min("spot").alias("cube"),
            (F.sum("ends") >= min_endpoints).alias("is_full"),
            bounding_box().alias("box"),
        )
    )
    return (
        materialize(
            locations.join(cubes.drop("box"), list(CUBE_COLUMNS)).drop(*CUBE_COLUMNS)
        ),
        cubes,
    )


def _find_sparse_neighbours(
    locations: DataFrame, adjacent_cubes: DataFrame, radius_m: float
) -> DataFrame:
    """Pair each location in a sparse cube with every location within the radius, including itself."""
    return (
        locations.filter(~F.col("is_full"))
        .join(adjacent_cubes.select("cube", "other_cube"), "cube")
        .join(_other(locations), "other_cube")
        .filter(_is_within_radius(radius_m))
        .select("spot", "cube", "other_spot", "other_cube", "other_ends")
    )


def _core_clusters(cores: DataFrame, cube_edges: DataFrame) -> DataFrame:
    """Return ``(spot, cluster_id)`` for core locations, using the connected components of their cubes."""
    components = connected_components(cube_edges.toDF("a", "b")).toDF(
        "cube", "component"
    )
    core_components = materialize(
        cores.join(components, "cube", "left").select(
            "spot", F.coalesce("component", "cube").alias("component")
        )
    )
    cluster_ids = core_components.groupBy("component").agg(
        F.min("spot").alias("cluster_id")
    )
    return core_components.join(prepare_for_skew_join(cluster_ids), "component").select(
        "spot", "cluster_id"
    )


def _with_border_locations(
    core_clusters: DataFrame, core_neighbours: DataFrame
) -> DataFrame:
    """Add border locations, assigning each the lowest cluster id among its core neighbours."""
    borders = core_neighbours.join(_other(core_clusters), "other_spot").select(
        "spot", "other_cluster_id", F.lit(False)
    )
    return (
        core_clusters.withColumn("is_core", F.lit(True))
        .union(borders)
        .groupBy("spot")
        .agg(
            F.bool_or("is_core").alias("is_core"),
            F.min("cluster_id").alias("cluster_id"),
        )
    )


def _find_adjacent_cubes(cubes: DataFrame, radius_m: float) -> DataFrame:
    """Return ``(cube, other_cube, are_full)`` for cube pairs that may contain neighbours, including self-pairs."""
    left, right = cubes, _other(cubes)
    for name in CUBE_COLUMNS:
        left = left.withColumn(
            f"block_{name}",
            F.explode(bins_within(name, _REACH_IN_CUBES, _BLOCK_IN_CUBES)),
        )
        right = right.withColumn(
            f"block_{name}", F.floor(F.col(f"other_{name}") / _BLOCK_IN_CUBES)
        )
    return (
        left.join(right, [f"block_{name}" for name in CUBE_COLUMNS])
        .filter(min_box_distance("box", "other_box") <= radius_m + DISTANCE_TOLERANCE_M)
        .select(
            "cube",
            "other_cube",
            (F.col("is_full") & F.col("other_is_full")).alias("are_full"),
        )
    )


def _link_dense_cubes(
    locations: DataFrame, adjacent_cubes: DataFrame, side_m: float, radius_m: float
) -> DataFrame:
    """Return edges between adjacent dense cubes that have at least one pair of endpoints within the radius.

    Testing one location from each side resolves most pairs. The rest are compared exhaustively if either side
    is small. If both are large, both are subdivided and the check is repeated on the subcubes.
    """
    pair_cols = ["cube", "other_cube"]
    max_rows = MAX_ROWS_PER_KEY.of(locations.sparkSession)
    pending_pairs = adjacent_cubes.filter(F.col("cube") < F.col("other_cube")).select(
        *pair_cols
    )
    join_keys, edge_dfs = ["cube"], []
    while not pending_pairs.isEmpty():
        subcube_locations = locations.withColumns(
            {"parent": _subcube_key(side_m * 4), "part": _subcube_key(side_m)}
        )
        subcubes = subcube_locations.groupBy("cube", "parent", "part").agg(
            F.count("*").alias("spots"),
            bounding_box().alias("box"),
            *(F.min_by(axis, "spot").alias(axis) for axis in ("lat", "lon")),
        )
        tested_pairs = materialize(
            pending_pairs.join(subcubes, join_keys)
            .join(_other(subcubes), [f"other_{key}" for key in join_keys])
            .filter(
                min_box_distance("box", "other_box") <= radius_m + DISTANCE_TOLERANCE_M
            )
            .select(
                *pair_cols,
                "part",
                "other_part",
                _is_within_radius(radius_m).alias("is_linked"),
                (
                    (F.least("spots", "other_spots") <= max_rows)
                    | F.lit(side_m < DISTANCE_TOLERANCE_M)
                ).alias("is_small"),
            )
        )
        linked_pairs = tested_pairs.filter("is_linked").select(*pair_cols)
        unresolved_pairs = tested_pairs.join(linked_pairs, pair_cols, "left_anti")
        location_pairs = (
            unresolved_pairs.filter("is_small")
            .join(subcube_locations, ["cube", "part"])
            .join(_other(subcube_locations), ["other_cube", "other_part"])
        )
        edge_dfs += [
            linked_pairs,
            location_pairs.filter(_is_within_radius(radius_m)).select(*pair_cols),
        ]
        pending_pairs = unresolved_pairs.filter(~F.col("is_small")).select(
            *pair_cols,
            F.col("part").alias("parent"),
            F.col("other_part").alias("other_parent"),
        )
        join_keys, side_m = ["cube", "parent"], side_m / 4
    return reduce(
        DataFrame.unionByName, edge_dfs, adjacent_cubes.select(*pair_cols).limit(0)
    )


def _subcube_key(side_m: float) -> Column:
    return F.struct(
        *(index.alias(name) for name, index in containing_cube(side_m).items())
    )


def _other(df: DataFrame) -> DataFrame:
    return df.toDF(*(f"other_{name}" for name in df.columns))


def _is_within_radius(radius_m: float) -> Column:
    return geo.distance_m("lat", "lon", "other_lat", "other_lon") <= radius_m
