"""Similarity search over recordings without an all-pairs comparison."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions import arrays, geo
from trailmill.functions.grid import (
    CELL_COLUMNS,
    DISTANCE_TOLERANCE_M,
    bounding_box,
    cell_key,
    position_to_cell,
)
from trailmill.operators.cells import BLOCK_DIGITS
from trailmill.operators.steps import located
from trailmill.scaling import crowds
from trailmill.scaling.joins import filter_by_keys, prepare_for_skew_join
from trailmill.scaling.scratch import materialize
from trailmill.schemas import literal_table

NEAREST_COUNT = 20
PROBE_MIN_POINTS = 20
ROUTE_MIN_CELLS = 10
ROUTE_MIN_SIMILARITY = 0.5
# Routes with a Jaccard similarity of 0.7 collide in at least one band with 98% probability.
_BANDS, _HASHES_PER_BAND = 14, 4
# A route's cells are stored in one array per tile of 2**8 by 2**8 cells, to bound the array size.
_TILE_BITS = 8
# Number of candidates per requested result evaluated in the first pass of the nearest-neighbour search.
_FIRST_PASS_FACTOR = 5


def nearest_trajectories(
    points: DataFrame, k: int = NEAREST_COUNT, probe_id: int | None = None
) -> DataFrame:
    """Return the ``k`` recordings with the smallest Hausdorff distance to a probe recording.

    The default probe is the lowest activity id with enough valid points. The offset between any two
    corresponding bounding box faces is a lower bound on the distance. Candidates with the smallest
    bounds are evaluated first, and the rest are pruned if their bound exceeds the ``k``-th distance.
    """
    positions = located(points).select("activity_id", "lat", "lon")
    boxes = materialize(
        positions.withColumns(geo.cartesian())
        .groupBy("activity_id")
        .agg(F.count("*").alias("size"), bounding_box().alias("box"))
    )
    is_probe = (
        F.col("size") >= PROBE_MIN_POINTS
        if probe_id is None
        else F.col("activity_id") == probe_id
    )
    probe = boxes.filter(is_probe).orderBy("activity_id").first()
    if probe is None:
        return literal_table(
            points.sparkSession,
            [],
            "probe_id bigint, activity_id bigint, distance_km double",
        )

    def bundle_positions(df: DataFrame) -> DataFrame:
        return crowds.pack_into_bundles(df.distinct(), ["activity_id"], ["lat", "lon"])

    probe_bundles = materialize(
        bundle_positions(positions.filter(F.col("activity_id") == probe.activity_id))
    )

    def compute_distances(activity_ids: DataFrame) -> DataFrame:
        return _hausdorff_m(
            bundle_positions(filter_by_keys(positions, activity_ids, "activity_id")),
            probe_bundles,
        )

    lower_bound = F.greatest(
        *(
            F.abs(F.col("box")[face] - value)
            for face, value in probe.box.asDict().items()
        )
    )
    candidates = boxes.filter(F.col("activity_id") != probe.activity_id).select(
        "activity_id", lower_bound.alias("at_least_m")
    )
    first_pass = materialize(
        compute_distances(
            candidates.orderBy("at_least_m", "activity_id").limit(
                _FIRST_PASS_FACTOR * k
            )
        )
    )
    kth_distance = (
        first_pass.orderBy("distance_m").limit(k).agg(F.max("distance_m")).scalar()
    )
    remaining = candidates.filter(
        F.col("at_least_m") <= kth_distance + DISTANCE_TOLERANCE_M
    ).join(first_pass, "activity_id", "left_anti")
    results = (
        first_pass
        if remaining.isEmpty()
        else first_pass.unionByName(compute_distances(remaining))
    )
    return (
        results.orderBy("distance_m", "activity_id")
        .limit(k)
        .select(
            F.lit(probe.activity_id).cast("bigint").alias("probe_id"),
            "activity_id",
            (F.col("distance_m") / 1000).alias("distance_km"),
        )
    )


def _hausdorff_m(bundles: DataFrame, probe_bundles: DataFrame) -> DataFrame:
    """Compute Hausdorff distances to the probe one bundle pair at a time, so either recording can be of any size."""
    probe = probe_bundles.select("bundle", "items.lat", "items.lon").toDF(
        "probe_bundle", "probe_lat", "probe_lon"
    )
    bundle_pairs = (
        bundles.select("activity_id", "bundle", "items.lat", "items.lon")
        .withColumn("probe_bundle", probe.agg(F.collect_list("probe_bundle")).scalar())
        .withColumn("probe_bundle", F.explode("probe_bundle"))
        .join(probe, "probe_bundle")
    )
    return (
        crowds.repartition_for_compute(
            bundle_pairs, "activity_id", "bundle", "probe_bundle"
        )
        .mapInPandas(
            _bidirectional_nearest_distances,
            "activity_id bigint, of_probe boolean, bundle bigint, metres array<double>",
        )
        .select(
            "activity_id",
            "of_probe",
            "bundle",
            F.posexplode("metres").alias("item", "metres"),
        )
        .groupBy("activity_id", "of_probe", "bundle", "item")
        .agg(F.min("metres").alias("metres"))
        .groupBy("activity_id")
        .agg(F.max("metres").alias("distance_m"))
    )


def _bidirectional_nearest_distances(
    frames: Iterator[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    for frame in frames:
        records = []
        for row in frame.itertuples():
            candidate = np.array([row.lat, row.lon])
            probe = np.array([row.probe_lat, row.probe_lon])
            records.append(
                (
                    row.activity_id,
                    False,
                    row.bundle,
                    arrays.nearest(*candidate, *probe)[1],
                )
            )
            records.append(
                (
                    row.activity_id,
                    True,
                    row.probe_bundle,
                    arrays.nearest(*probe, *candidate)[1],
                )
            )
        yield pd.DataFrame(
            records, columns=["activity_id", "of_probe", "bundle", "metres"]
        )


def find_similar_routes(
    points: DataFrame,
    min_similarity: float = ROUTE_MIN_SIMILARITY,
    min_cells: int = ROUTE_MIN_CELLS,
    digits: int = BLOCK_DIGITS,
) -> DataFrame:
    """Match each recording to another with a similar set of cells, and return their exact Jaccard similarity.

    MinHash LSH (Broder, 1997) puts likely matches in the same bucket. Each route is first compared only with
    the minimum and maximum ids of its buckets, which resolves a bucket of near-duplicates in linear time.
    Only routes that are still unmatched are then compared with all others in their buckets.
    """
    tile = cell_key(*(F.shiftright(index, _TILE_BITS) for index in CELL_COLUMNS))
    tiles = materialize(
        located(points)
        .withColumns(position_to_cell(digits))
        .groupBy("activity_id", tile.alias("tile"))
        .agg(F.collect_set(cell_key()).alias("cells"))
    )
    routes = materialize(_minhash_signatures(tiles).filter(F.col("size") >= min_cells))
    sized_tiles = tiles.join(routes.select("activity_id", "size"), "activity_id")
    initial_matches = materialize(
        _select_best_matches(
            _min_max_bucket_candidates(routes), sized_tiles, min_similarity
        )
    )
    fallback_candidates = _all_bucket_candidates(
        routes.join(initial_matches, "activity_id", "left_anti"), routes
    )
    return initial_matches.unionByName(
        _select_best_matches(fallback_candidates, sized_tiles, min_similarity)
    )


def _minhash_signatures(tiles: DataFrame) -> DataFrame:
    """Compute each route's cell count, cell checksum and MinHash bucket for every band."""

    def hash_band(band: int) -> Column:
        seeds = range(band * _HASHES_PER_BAND, (band + 1) * _HASHES_PER_BAND)
        return F.xxhash64(*(F.min(F.xxhash64("cell", F.lit(seed))) for seed in seeds))

    return (
        tiles.select("activity_id", F.explode("cells").alias("cell"))
        .groupBy("activity_id")
        .agg(
            F.count("*").alias("size"),
            F.bit_xor(F.xxhash64("cell")).alias("checksum"),
            F.array(*map(hash_band, range(_BANDS))).alias("buckets"),
        )
    )


def _min_max_bucket_candidates(routes: DataFrame) -> DataFrame:
    id_bounds = (
        _explode_buckets(routes)
        .groupBy("bucket")
        .agg(
            F.min("activity_id").alias("lowest"), F.max("activity_id").alias("highest")
        )
        .filter(F.col("lowest") < F.col("highest"))
    )
    bucketed_routes = _explode_buckets(routes).join(
        prepare_for_skew_join(id_bounds), "bucket"
    )
    return bucketed_routes.withColumn(
        "similar_id", F.explode(F.array("lowest", "highest"))
    )


def _all_bucket_candidates(unmatched: DataFrame, routes: DataFrame) -> DataFrame:
    """Pair each unmatched route with every route in its buckets, deduplicating identical candidate routes."""
    distinct_routes = routes.groupBy("checksum", "buckets").agg(
        F.min("activity_id").alias("activity_id")
    )
    return crowds.crowd_join(
        _explode_buckets(unmatched),
        _explode_buckets(distinct_routes).toDF("similar_id", "bucket"),
        ["bucket"],
    )


def _explode_buckets(routes: DataFrame) -> DataFrame:
    return routes.select("activity_id", F.explode("buckets").alias("bucket"))


def _select_best_matches(
    candidates: DataFrame, tiles: DataFrame, min_similarity: float
) -> DataFrame:
    """Return each activity's most similar candidate with a Jaccard similarity of at least ``min_similarity``."""
    candidate_tiles = tiles.withColumnsRenamed(
        {"activity_id": "similar_id", "cells": "their_cells", "size": "their_size"}
    )
    intersection_size = F.sum(F.size(F.array_intersect("cells", "their_cells")))
    return (
        candidates.filter(F.col("activity_id") != F.col("similar_id"))
        .select("activity_id", "similar_id")
        .distinct()
        .join(tiles, "activity_id")
        .join(candidate_tiles, ["similar_id", "tile"])
        .groupBy("activity_id", "similar_id", "size", "their_size")
        .agg(
            (
                intersection_size
                / (F.col("size") + F.col("their_size") - intersection_size)
            ).alias("similarity")
        )
        .filter(F.col("similarity") >= min_similarity)
        .groupBy("activity_id")
        .agg(F.max(F.struct("similarity", "similar_id")).alias("best"))
        .select("activity_id", "best.similar_id", "best.similarity")
    )
