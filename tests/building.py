"""Helpers for building and writing small synthetic test inputs."""

from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailmill import schemas

TABLES = (
    schemas.USERS,
    schemas.ACTIVITIES,
    schemas.TRACKPOINTS,
    schemas.USER_DIRS,
    schemas.LABELED_IDS,
    schemas.TRACK_LINES,
    schemas.LABEL_LINES,
    schemas.POINT_FEED,
    schemas.PLACES,
    schemas.DISTRICT_OUTLINES,
)
HEADER = [f"header line {line_no}" for line_no in range(1, 7)]
METERS_PER_DEGREE = 111_195.08


def at(seconds, start="2008-06-01 08:00:00"):
    return datetime.fromisoformat(start) + timedelta(seconds=seconds)


def write_table(path, table, rows):
    schema = to_arrow_schema(StructType.fromDDL(table.ddl))
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(output_dir, **rows_by_table):
    """Write every table to ``output_dir`` as Parquet. Tables with no rows provided are written empty."""
    for table in TABLES:
        write_table(
            Path(output_dir) / f"{table.name}.parquet",
            table,
            rows_by_table.get(table.name, []),
        )
    return str(output_dir)


def write_text(root, relative_path, lines, line_end="\r\n"):
    """Write a raw input text file under ``root/dataset``."""
    path = Path(root) / "dataset" / relative_path
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())
    return path


def write_track(root, user, stem, lines, line_end="\r\n"):
    return write_text(
        root, f"Data/{user}/Trajectory/{stem}.plt", HEADER + lines, line_end
    )


def format_track_line(lat, lon, altitude, time):
    return f"{lat},{lon},0,{altitude},39000.5,{str(time).replace(' ', ',')}"


def label(start, end, mode):
    return f"{start}\t{end}".replace("-", "/") + f"\t{mode}"


class TrackDataBuilder:
    """Accumulates activities and their trackpoints, assigning sequential point ids."""

    def __init__(self):
        self.activities, self.points = [], []

    def add(self, activity_id, user, points, mode=None):
        """Add an activity from ``(lat, lon, time)`` points."""
        self.activities.append((activity_id, user, mode, points[0][2], points[-1][2]))
        for lat, lon, time in points:
            self.points.append(
                (len(self.points) + 1, activity_id, lat, lon, 100, None, time)
            )

    def write(self, output_dir, **extra_tables):
        return write_tables(
            output_dir,
            activities=self.activities,
            trackpoints=self.points,
            **extra_tables,
        )


def offset(north_m, east_m):
    """Return the ``(lat, lon)`` at the given offset in metres from (0, 180), on the antimeridian."""
    return north_m / METERS_PER_DEGREE, (east_m / METERS_PER_DEGREE) % 360 - 180
