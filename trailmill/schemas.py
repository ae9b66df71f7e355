"""Table names and explicit schemas. Schemas are never inferred from data."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Table:
    """A table's name and schema. Targets of streaming upserts also define a ``key``."""

    name: str
    ddl: str
    key: tuple[str, ...] = ()

    @classmethod
    def like(cls, name: str, df: DataFrame, key: Sequence[str] = ()) -> "Table":
        """Create a table definition from a DataFrame's schema."""
        return cls(
            name,
            ", ".join(f"`{column}` {dtype}" for column, dtype in df.dtypes),
            tuple(key),
        )

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.ddl).names


# Core tables: a user has activities, and an activity has track points.
USERS = Table("gps_users", "id string, has_labels boolean")
ACTIVITIES = Table(
    "activities",
    "id bigint, user_id string, transportation_mode string, start_date_time timestamp_ntz, end_date_time timestamp_ntz",
    key=("id",),
)
TRACKPOINTS = Table(
    "trackpoints",
    "id bigint, activity_id bigint, lat double, lon double, altitude int, date_days double, date_time timestamp_ntz",
)
# The load also writes ``seq``, each point's position in its source file. Readers of TRACKPOINTS ignore this column.
LOADED_TRACKPOINTS = Table(
    "trackpoints",
    "id bigint, activity_id bigint, seq int, lat double, lon double, altitude int, date_days double,"
    " date_time timestamp_ntz",
)
REJECTS = Table(
    "rejects", "user_id string, file_name string, line_no bigint, reason string"
)

# Raw input files, with one row per folder or line of text.
USER_DIRS = Table("user_dirs", "user_id string")
LABELED_IDS = Table("labeled_ids", "line string")
TRACK_LINES = Table(
    "track_lines", "user_id string, file_name string, line_no bigint, line string"
)
LABEL_LINES = Table("label_lines", "user_id string, line_no bigint, line string")

POINT_FEED = Table(
    "point_feed",
    "point_id bigint, user_id string, activity_id bigint, lat double, lon double, altitude int,"
    " date_time timestamp_ntz, received_at timestamp_ntz",
)
PLACES = Table(
    "places",
    "place_id bigint, place_name string, lat double, lon double, radius_m double",
)
# Vertices of district boundary polygons. A layer is one way of dividing the map, such as into wards or postcodes.
DISTRICT_OUTLINES = Table(
    "district_outlines",
    "layer int, district_id bigint, ring_no int, vertex_no int, lat double, lon double",
)


def literal_table(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a small DataFrame from literal rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
