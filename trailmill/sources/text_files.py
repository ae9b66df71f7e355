"""List and read text files on executors.

Spark's file sources list every file in one process, skip empty files and names that start with ``_`` or ``.``,
and fail on some other names. Tasks therefore use Arrow file systems, which treat file names literally.
"""

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trailmill.scaling.crowds import repartition_for_compute
from trailmill.settings import MAX_WHOLE_FILE_BYTES
from trailmill.sources import folders

# Map Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_LINE_END = re.compile(rb"\r\n|\r|\n")
_READ_BYTES = 1 << 18


@dataclass(frozen=True)
class SharedFolder:
    """A serializable reference to a directory on a mounted disk, HDFS or an object store, for use in tasks."""

    location: str

    @classmethod
    def of(cls, spark: SparkSession, folder: str) -> "SharedFolder":
        return cls(folders.qualify_path(spark, folder))

    def connect(self) -> fs.FileSystem:
        """Return an Arrow file system rooted at this directory."""
        scheme, authority, path = re.fullmatch(
            r"(\w+):(?://([^/]*))?(.*)", self.location, re.DOTALL
        ).groups()
        if scheme == "file":
            return fs.SubTreeFileSystem(path, fs.LocalFileSystem())
        base_fs, root = fs.FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
        )
        return fs.SubTreeFileSystem(root.rstrip("/") + path, base_fs)

    def flat_map(
        self,
        df: DataFrame,
        map_fn: Callable[..., Iterable],
        ddl: str,
        at_once: int = 1024,
    ) -> DataFrame:
        """Flat-map each row with ``map_fn(file_system, *row)``. Each task buffers at most ``at_once`` output rows."""
        schema = to_arrow_schema(StructType.fromDDL(ddl))

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            file_system = self.connect()
            input_rows = (
                row for batch in batches for row in zip(*batch.to_pydict().values())
            )
            for results in batched(
                (result for row in input_rows for result in map_fn(file_system, *row)),
                at_once,
            ):
                yield pa.record_batch(
                    [list(values) for values in zip(*results)], schema=schema
                )

        return df.mapInArrow(process_partition, ddl)


def read_small_file(
    file_system: fs.FileSystem, path: str, max_lines: int
) -> bytes | None:
    """Return a file's contents, or stop reading and return None if it has more than ``max_lines`` lines."""
    chunks, min_line_count = [], 0
    with file_system.open_input_stream(path, compression=None) as file:
        while min_line_count <= max_lines and (chunk := file.read(_READ_BYTES)):
            chunks.append(chunk)
            min_line_count += count_lines(chunk) - 1
    text = b"".join(chunks)
    return text if count_lines(text) <= max_lines else None


def count_lines(text: bytes) -> int:
    """Count lines delimited by LF, CRLF or CR. A trailing line terminator does not add a line."""
    return (
        text.count(b"\n")
        + text.count(b"\r")
        - text.count(b"\r\n")
        + (text[-1:] not in (b"", b"\n", b"\r"))
    )


def compute_splits(files: DataFrame) -> DataFrame:
    """Replace each file's ``size`` with one row per byte range ``(start, stop)``, for parallel reads."""
    split_size = MAX_WHOLE_FILE_BYTES.of(files.sparkSession)
    start_offsets = F.sequence(
        F.lit(0), F.greatest(F.col("size") - 1, F.lit(0)), F.lit(split_size)
    )
    splits = (
        files.withColumn("start", F.explode(start_offsets))
        .withColumn("stop", F.col("start") + split_size)
        .drop("size")
    )
    return repartition_for_compute(splits, *splits.columns)


def read_split(file_system: fs.FileSystem, path: str, start: int, stop: int) -> bytes:
    """Read the complete lines that start in the byte range ``[start, stop)``."""
    with file_system.open_input_file(path) as file:
        start, stop = _find_next_line_start(file, start), _find_next_line_start(
            file, stop
        )
        return file.read_at(stop - start, start)


def _find_next_line_start(file: pa.NativeFile, offset: int) -> int:
    if offset == 0:
        return 0
    for chunk_start in range(offset - 1, file.size(), _READ_BYTES):
        match = _LINE_END.search(file.read_at(_READ_BYTES + 1, chunk_start))
        if match and match.start() < _READ_BYTES:
            return chunk_start + match.end()
    return file.size()
