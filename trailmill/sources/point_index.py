"""A copy of the points, clustered for bounding box and time range queries.

Points are range-partitioned by time into buckets of equal row count (slabs). Each slab is sorted along a Hilbert curve
and split into files. With as many files per slab as there are slabs, a query that is selective in either space or time
reads about the square root of the total file count. Zone maps store each file's min/max bounds for file skipping.
"""

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions.clock import epoch_seconds, moment
from trailmill.functions.columns import sum_or_zero
from trailmill.functions.geo import is_valid_position
from trailmill.functions.hilbert import curve_ranges, with_curve_index
from trailmill.schemas import TRACKPOINTS, Table, literal_table
from trailmill.sources import folders
from trailmill.sources.store import Store
from trailmill.sources.warehouse import Warehouse

ROWS_PER_FILE = 4_000_000
CLUSTERED_POINTS = Table(
    "arranged_points", f"{TRACKPOINTS.ddl}, curve bigint, slab int"
)
ZONE_MAPS = Table(
    "point_zones",
    "file string, slab int, point_count bigint, min_lat double, max_lat double, min_lon double, max_lon double,"
    " min_date_time timestamp_ntz, max_date_time timestamp_ntz, min_curve bigint, max_curve bigint",
)
LOOKUP_COSTS = Table(
    "lookup_costs",
    "lookup_no int, files_read bigint, file_count bigint, points_read bigint, share_read double",
)
_ZONE_MAP_COLUMNS = ("lat", "lon", "date_time", "curve")
_MIN_SLABS = 8


class Lookup(NamedTuple):
    """An inclusive bounding box and an end-exclusive time range. If west > east, the box crosses the antimeridian."""

    south: float
    north: float
    west: float
    east: float
    since: str
    until: str

    @classmethod
    def parse(cls, text: str) -> "Lookup":
        """Parse a lookup from six comma-separated values."""
        *bbox, since, until = map(str.strip, text.split(","))
        return cls(*map(float, bbox), since, until)

    def meets(self, min_prefix: str = "", max_prefix: str = "") -> Column:
        """Build a predicate for matching points or, given min/max column prefixes, for zones that may contain a match."""

        def overlaps(col_name: str, lower: float, upper: float) -> Column:
            return (F.col(max_prefix + col_name) >= lower) & (
                F.col(min_prefix + col_name) <= upper
            )

        lon_ranges = (
            [(self.west, self.east)]
            if self.west <= self.east
            else [(self.west, 180), (-180, self.east)]
        )
        hilbert_ranges = (
            hilbert_range
            for lon_range in lon_ranges
            for hilbert_range in curve_ranges(self.south, self.north, *lon_range)
        )
        return (
            F.col("slab").isNotNull()
            & (F.col(f"{max_prefix}date_time") >= moment(str(self.since)))
            & (F.col(f"{min_prefix}date_time") < moment(str(self.until)))
            & overlaps("lat", self.south, self.north)
            & _any_of(overlaps("lon", *lon_range) for lon_range in lon_ranges)
            & _any_of(
                overlaps("curve", *hilbert_range) for hilbert_range in hilbert_ranges
            )
        )


def write_index(
    warehouse: Warehouse, points: DataFrame, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Publish the clustered points and zone maps, and return the zone maps. Unsearchable points are kept with a null slab."""
    timestamp_seconds = F.when(is_valid_position(), epoch_seconds("date_time")).cast(
        "double"
    )
    indexed_df = with_curve_index(
        points.select(*TRACKPOINTS.columns), "curve"
    ).withColumn("second", timestamp_seconds)
    num_slabs = max(_MIN_SLABS, math.ceil(math.sqrt(points.count() / rows_per_file)))
    boundaries = indexed_df.approxQuantile(
        "second", [slab / num_slabs for slab in range(1, num_slabs)], 0.01 / num_slabs
    )
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(boundaries) or {0.0}), math.inf],
        inputCol="second",
        outputCol="slab",
    )
    bucketed_df = (
        bucketizer.setHandleInvalid("keep")
        .transform(indexed_df)
        .withColumn("slab", F.col("slab").cast("int"))
    )
    # Including id lets a hotspot with too many points for one file be split across files.
    sort_cols = ["slab", "curve", "id"]
    clustered_df = (
        bucketed_df.select(*CLUSTERED_POINTS.columns)
        .repartitionByRange(num_slabs**2, *sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    with warehouse.draft() as draft:
        file_groups = draft.replace(CLUSTERED_POINTS.name, clustered_df).groupBy(
            F.col("_metadata.file_name"), "slab"
        )
        zone_maps = file_groups.agg(
            F.count("*"),
            *(
                agg_fn(col_name)
                for col_name in _ZONE_MAP_COLUMNS
                for agg_fn in (F.min, F.max)
            ),
        )
        return draft.replace(ZONE_MAPS.name, zone_maps.toDF(*ZONE_MAPS.columns))


@dataclass(frozen=True)
class PointIndex:
    """Query interface for the clustered points in a store."""

    store: Store

    def exists(self) -> bool:
        return self.store.version(ZONE_MAPS.name) is not None

    def search(self, lookups: Sequence[Lookup]) -> tuple[DataFrame, DataFrame]:
        """Return the matching points with a 1-based ``lookup_no``, and the ``LOOKUP_COSTS`` scan metrics.

        Only the list of files to read is collected to the driver. Within each file, predicate pushdown skips Parquet pages.
        """
        spark = self.store.spark
        zone_maps = self.store.read(ZONE_MAPS)
        version_path = self.store.version(CLUSTERED_POINTS.name)
        file_count, point_count = zone_maps.agg(
            F.count_distinct("file"), sum_or_zero("point_count")
        ).first()
        result_df = literal_table(spark, [], f"lookup_no int, {TRACKPOINTS.ddl}")
        costs = []
        for lookup_no, lookup in enumerate(lookups, start=1):
            file_stats = zone_maps.groupBy("file").agg(
                F.sum("point_count"), F.max(lookup.meets("min_", "max_")).alias("met")
            )
            candidate_files = dict(file_stats.filter("met").drop("met").collect())
            points_read = sum(candidate_files.values())
            costs.append(
                (
                    lookup_no,
                    len(candidate_files),
                    file_count,
                    points_read,
                    points_read / max(point_count, 1),
                )
            )
            if candidate_files:
                paths = (
                    folders.glob_escape(folders.join_path(version_path, name))
                    for name in candidate_files
                )
                matched_df = (
                    spark.read.schema(CLUSTERED_POINTS.ddl)
                    .parquet(*paths)
                    .filter(lookup.meets())
                )
                result_df = result_df.union(
                    matched_df.select(F.lit(lookup_no), *TRACKPOINTS.columns)
                )
        return result_df.withColumnRenamed("id", "point_id"), literal_table(
            spark, costs, LOOKUP_COSTS.ddl
        )


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))
