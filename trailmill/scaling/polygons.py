"""Point-in-polygon spatial join that treats latitude and longitude as planar coordinates.

Each polygon is covered by a grid sized to its extent and edge count. A position in a cell that no edge touches inherits
that cell's classification, so most positions need only one equi-join. The rest are tested exactly, against only the
edges in their grid row. Each record holds at most one edge, so a polygon can have any number of edges.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.scaling.joins import broadcast_if_small, prepare_for_skew_join
from trailmill.scaling.scratch import materialize
from trailmill.scaling.sequences import OrderedGroups

OUTLINE_TOLERANCE_DEGREES = 1e-9
# Cell sides are powers of four starting from this value, so a position is looked up in at most a dozen grids.
_MIN_CELL_SIDE = 4.0**-8
_CELL_KEYS = ["side", "row", "col"]


class PolygonIndex:
    """Grid index of polygons given as vertices ``(*keys, ring_no, vertex_no, lat, lon)``.

    Rings may be concave, self-intersecting or overlapping. Containment follows the even-odd rule, so a nested
    ring is a hole. Positions on an edge count as inside.
    """

    def __init__(self, vertices: DataFrame, keys: Sequence[str]):
        self.keys = list(keys)
        edges = materialize(_build_edges(vertices, [*keys, "ring_no"]))
        extent = F.greatest(F.max("y1") - F.min("y1"), F.max("x1") - F.min("x1"))
        target_side = F.greatest(
            extent / (4 + 2 * F.sqrt(F.count("*"))), F.lit(_MIN_CELL_SIDE)
        )
        cell_sides = edges.groupBy(*keys).agg(
            F.pow(4.0, F.floor(F.log(4.0, target_side))).alias("side")
        )
        self.sides = [
            side for (side,) in cell_sides.select("side").distinct().collect()
        ] or [_MIN_CELL_SIDE]
        edges_by_row = edges.join(
            prepare_for_skew_join(cell_sides), self.keys
        ).withColumn("row", _explode_cell_range(F.col("y1"), F.col("y2")))
        self.edges = broadcast_if_small(edges_by_row)
        self.cover = broadcast_if_small(self._cover(edges_by_row))

    def containing(self, positions: DataFrame) -> DataFrame:
        """Join distinct, valid positions ``(lat, lon, ...)`` to the keys of every polygon that contains them."""
        cell_matches = (
            positions.withColumn("side", F.explode(F.lit(self.sides)))
            .withColumns(
                {
                    "row": F.floor(F.col("lat") / F.col("side")),
                    "col": F.floor(F.col("lon") / F.col("side")),
                }
            )
            .join(self.cover, _CELL_KEYS)
        )
        interior_matches = cell_matches.filter("is_inner")
        boundary_candidates = cell_matches.filter("NOT is_inner")
        return interior_matches.unionByName(self._inside(boundary_candidates)).select(
            *self.keys, *positions.columns
        )

    def _cover(self, edges: DataFrame) -> DataFrame:
        """Return each polygon's boundary and interior cells, distinguished by ``is_inner``."""

        def interpolate_lon(lat: Column, fraction_if_horizontal: float) -> Column:
            fraction = F.coalesce(
                F.try_divide(lat - F.col("y1"), F.col("y2") - F.col("y1")),
                F.lit(fraction_if_horizontal),
            )
            return F.col("x1") + _clamp_to_unit_interval(fraction) * (
                F.col("x2") - F.col("x1")
            )

        south = F.col("row") * F.col("side")
        margin = 2 * OUTLINE_TOLERANCE_DEGREES
        grid_cols = _explode_cell_range(
            interpolate_lon(south - margin, 0.0),
            interpolate_lon(south + F.col("side") + margin, 1.0),
        )
        boundary_cells = materialize(
            edges.withColumn("col", grid_cols)
            .select(*self.keys, *_CELL_KEYS)
            .distinct()
        )
        spans = boundary_cells.groupBy(*self.keys, "side", "row").agg(
            F.sequence(F.min("col"), F.max("col")).alias("col")
        )
        non_boundary_cells = spans.withColumn("col", F.explode("col")).join(
            boundary_cells, boundary_cells.columns, "left_anti"
        )
        centres = {
            "lat": (F.col("row") + 0.5) * F.col("side"),
            "lon": (F.col("col") + 0.5) * F.col("side"),
        }
        interior_cells = self._inside(non_boundary_cells.withColumns(centres)).select(
            *boundary_cells.columns, F.lit(True).alias("is_inner")
        )
        return interior_cells.unionByName(
            boundary_cells.withColumn("is_inner", F.lit(False))
        )

    def _inside(self, points: DataFrame) -> DataFrame:
        """Filter by ray casting: keep points whose eastward ray crosses an odd number of edges, or that lie on an edge."""
        lat, lon, y1, x1, y2, x2 = map(F.col, ("lat", "lon", "y1", "x1", "y2", "x2"))
        dy, dx = y2 - y1, x2 - x1
        crosses_edge = ((y1 > lat) != (y2 > lat)) & (
            lon < x1 + F.try_divide((lat - y1) * dx, dy)
        )
        projection = _clamp_to_unit_interval(
            F.try_divide((lat - y1) * dy + (lon - x1) * dx, dy * dy + dx * dx)
        )
        is_on_edge = (
            F.hypot(lat - y1 - projection * dy, lon - x1 - projection * dx)
            <= OUTLINE_TOLERANCE_DEGREES
        )
        is_inside = (F.count_if(crosses_edge) % 2 == 1) | F.bool_or(is_on_edge)
        edges_by_point = points.join(
            self.edges.drop("side"), [*self.keys, "row"]
        ).groupBy(*points.columns)
        return (
            edges_by_point.agg(is_inside.alias("is_inside"))
            .filter("is_inside")
            .drop("is_inside")
        )


def _build_edges(vertices: DataFrame, ring_keys: list[str]) -> DataFrame:
    """Build an edge from each vertex ``(y1, x1)`` to the next ``(y2, x2)``, closing each ring at its first vertex."""
    rings = OrderedGroups.measure(vertices, ring_keys, "vertex_no")
    coord_cols = ["lat", "lon"]
    first_coords = {f"first_{axis}": F.min_by(axis, "vertex_no") for axis in coord_cols}
    end_coords = (F.coalesce(f"next_{axis}", f"first_{axis}") for axis in coord_cols)
    closed_rings = rings.with_totals(
        rings.with_next(vertices, coord_cols), first_coords
    )
    return closed_rings.select(*ring_keys[:-1], *coord_cols, *end_coords).toDF(
        *ring_keys[:-1], "y1", "x1", "y2", "x2"
    )


def _explode_cell_range(coord_a: Column, coord_b: Column) -> Column:
    """Generate one row per cell index between two coordinates, padded to include points on a polygon boundary."""
    low = F.least(coord_a, coord_b)
    high = F.greatest(coord_a, coord_b)
    bounds = low - 2 * OUTLINE_TOLERANCE_DEGREES, high + 2 * OUTLINE_TOLERANCE_DEGREES
    return F.explode(F.sequence(*(F.floor(bound / F.col("side")) for bound in bounds)))


def _clamp_to_unit_interval(fraction: Column) -> Column:
    return F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))
