"""Geospatial jobs that analyze grid cells, landmarks, stay points and destinations."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trailmill.operators import (
    cells,
    destinations,
    districts,
    estimates,
    networks,
    places,
    regions,
    stays,
)
from trailmill.operators.cells import BLOCK_DIGITS, DISTRICT_DIGITS
from trailmill.schemas import DISTRICT_OUTLINES
from trailmill.sources.point_index import (
    LOOKUP_COSTS,
    ROWS_PER_FILE,
    Lookup,
    PointIndex,
    write_index,
)
from trailmill.sources.store import Store
from trailmill.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# A few streets for a year, a strip across the antimeridian for five years, and the whole world for a week.
STANDARD_LOOKUPS = (
    Lookup(39.905, 39.92, 116.39, 116.405, "2008-01-01", "2009-01-01"),
    Lookup(-17, -16, 179.99, -179.99, "2007-01-01", "2012-01-01"),
    Lookup(-90, 90, -180, 180, "2008-12-25", "2009-01-01"),
)


def cell_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count points, activities and users per grid cell at resolutions of about 10 km, 1 km and 100 m."""
    store = Store(spark, data_dir)
    return cells.build_heatmap(store.activities, store.points)


def approx_cell_visitors(
    spark: SparkSession, data_dir: str, *, digits: int = DISTRICT_DIGITS
) -> DataFrame:
    """Estimate distinct users and activities per grid cell, avoiding the shuffle that an exact count requires."""
    store = Store(spark, data_dir)
    return estimates.cell_visitors(store.activities, store.points, digits)


def origin_destination_flows(
    spark: SparkSession, data_dir: str, *, digits: int = DISTRICT_DIGITS
) -> DataFrame:
    """Build the origin-destination matrix: trips from cell to cell by mode."""
    store = Store(spark, data_dir)
    return cells.origin_destination_flows(store.activities, store.points, digits)


def top_user_destinations(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = cells.TOP_DESTINATIONS,
    digits: int = BLOCK_DIGITS,
) -> DataFrame:
    """Find the cells in which each user's trips most often end, such as home and work."""
    store = Store(spark, data_dir)
    return cells.top_destinations(store.activities, store.points, k, digits)


def road_speed_by_cell_hour(
    spark: SparkSession, data_dir: str, *, digits: int = DISTRICT_DIGITS
) -> DataFrame:
    """Compute the average speed of buses, cars and taxis per cell and hour of day."""
    store = Store(spark, data_dir)
    return cells.road_speeds(store.activities, store.points, digits=digits)


def cell_transitions(
    spark: SparkSession, data_dir: str, *, digits: int = DISTRICT_DIGITS
) -> DataFrame:
    """Compute cell-to-cell transition counts and probabilities."""
    return cells.transitions(Store(spark, data_dir).points, digits)


def frequent_corridors(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = cells.CORRIDOR_SHARE,
    digits: int = DISTRICT_DIGITS,
) -> DataFrame:
    """Find the three-cell corridors that account for at least ``min_share`` of all traversals."""
    return cells.frequent_corridors(Store(spark, data_dir).points, min_share, digits)


def travel_times_from_cell(
    spark: SparkSession,
    data_dir: str,
    *,
    cell_lat: int = networks.SOURCE_CELL_LAT,
    cell_lon: int = networks.SOURCE_CELL_LON,
    digits: int = DISTRICT_DIGITS,
) -> DataFrame:
    """Compute the shortest travel time from a source cell to every other cell, using observed transitions."""
    return networks.compute_travel_times(
        Store(spark, data_dir).points, cell_lat, cell_lon, digits
    )


def rank_cells_and_users(
    spark: SparkSession,
    data_dir: str,
    *,
    iterations: int = networks.RANK_ITERATIONS,
    digits: int = DISTRICT_DIGITS,
) -> DataFrame:
    """Compute HITS scores, with users as hubs and the cells they visit as authorities."""
    store = Store(spark, data_dir)
    return networks.compute_hits_scores(
        store.activities, store.points, iterations, digits
    )


def place_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every visit within a landmark's radius, with the user and the entry and exit times."""
    store = Store(spark, data_dir)
    return places.place_visits(store.activities, store.points, store.places)


def nearest_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest landmark to each valid point and its distance in metres."""
    store = Store(spark, data_dir)
    return places.nearest_place(store.points, store.places)


def stay_points(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_m: float = stays.STAY_RADIUS_M,
    min_seconds: int = stays.STAY_SECONDS,
) -> DataFrame:
    """Find where recordings stay within ``radius_m`` of a point for at least ``min_seconds``."""
    return stays.stay_points(Store(spark, data_dir).points, radius_m, min_seconds)


def destination_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    radius_m: float = destinations.CLUSTER_RADIUS_M,
    min_ends: int = destinations.CLUSTER_MIN_ENDPOINTS,
) -> DataFrame:
    """Find popular destinations of any shape by density-based clustering of trip endpoints."""
    return destinations.destination_clusters(
        Store(spark, data_dir).points, radius_m, min_ends
    )


def mobility_regions(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    digits: int = DISTRICT_DIGITS,
) -> DataFrame:
    """Group grid cells into connected regions so that most movement stays within a region.

    Writes each region's size and modularity contribution to ``region_profiles`` and logs the total modularity.
    """
    cell_regions, profiles = regions.find_regions(Store(spark, data_dir).points, digits)
    profiles = Warehouse(spark, target).replace("region_profiles", profiles)
    log.info(
        "Modularity of the regions: %s", profiles.groupBy().sum("modularity").first()[0]
    )
    return cell_regions


def points_in_districts(
    spark: SparkSession,
    data_dir: str,
    outlines: DataFrame | None = None,
    *,
    target: str | None = None,
) -> DataFrame:
    """Count the points, activities and users within each district's polygon.

    ``outlines`` defaults to the store's ``district_outlines``. Writes one row per point and containing district
    to ``point_districts``.
    """
    store = Store(spark, data_dir)
    outlines = store.read(DISTRICT_OUTLINES) if outlines is None else outlines
    point_districts = Warehouse(spark, target).replace(
        "point_districts", districts.point_districts(store.points, outlines)
    )
    return districts.district_counts(store.activities, point_districts, outlines)


def arrange_points(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Write or refresh the point index for bounding box and time range lookups, and return each file's bounds."""
    return write_index(
        Warehouse(spark, target), Store(spark, data_dir).points, rows_per_file
    )


def lookup_box_and_period(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    lookups: str | Sequence = STANDARD_LOOKUPS,
) -> DataFrame:
    """Find the points in the given bounding boxes and time ranges, using the point index for data skipping.

    The index in ``target`` is built if missing, but never refreshed. As a string, ``lookups`` is a semicolon-separated
    list of "south,north,west,east,since,until". Writes each lookup's scan statistics to ``lookup_costs``.
    """
    warehouse = Warehouse(spark, target)
    if not PointIndex(Store(spark, warehouse.folder)).exists():
        arrange_points(spark, data_dir, target=warehouse.folder)
    parsed_lookups = (
        map(Lookup.parse, lookups.split(";"))
        if isinstance(lookups, str)
        else map(Lookup._make, lookups)
    )
    matched_points, costs = PointIndex(Store(spark, warehouse.folder)).search(
        list(parsed_lookups)
    )
    for cost in warehouse.replace(LOOKUP_COSTS.name, costs).collect():
        log.info("Lookup %d reads %d of %d files and %d points, a share of %.3f", *cost)
    return matched_points
