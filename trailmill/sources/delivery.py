"""Read a delivery of raw GPS logs as DataFrames of directory names, file names and text lines.

Loggers deliver a directory tree::

    dataset/labeled_ids.txt                       users who have labels, one per line
    dataset/Data/<user>/labels.txt                transportation labels, optional
    dataset/Data/<user>/Trajectory/<start>.plt    one recording
    dataset/manifest/                             paths of all the above, optional (see ``listing``)

A delivery may also be packed as four Parquet tables containing the same lines. Every batch job accepts both formats.

Both list their ``track_files`` first, so that a load can reject files by name. ``track_data`` then returns the data
lines of the accepted files as ``(user_id, file_name, refusal, line_no, seq, line)``, where ``seq`` numbers each file's
records from 1 and is null for lines that are not records. A file that is rejected, is too long or has no data produces
one row with a null ``line``.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmill import schemas
from trailmill.functions import parsing
from trailmill.functions.parsing import LABEL_FILE, TRACK_FOLDER, TRACK_HEADER_LINES
from trailmill.scaling.crowds import repartition_for_compute
from trailmill.scaling.joins import broadcast_if_few_rows
from trailmill.scaling.scratch import materialize
from trailmill.sources import folders, text_files
from trailmill.sources.listing import (
    FILE_NAMES_SCHEMA,
    USERS_FOLDER,
    Listing,
    open_listing,
)
from trailmill.sources.store import Store
from trailmill.sources.text_files import SharedFolder

LABELED_IDS_FILE = "dataset/labeled_ids.txt"
FILE_KEYS = ["user_id", "file_name"]


@dataclass(frozen=True)
class FolderDelivery:
    """A delivery stored as a directory tree of text files, listed and read on executors to support any file name."""

    spark: SparkSession
    folder: str

    @property
    def user_dirs(self) -> DataFrame:
        return self._listing.user_dirs

    @property
    def labeled_ids(self) -> DataFrame:
        return self.spark.read.text(
            folders.join_path(folders.glob_escape(self.folder), LABELED_IDS_FILE)
        ).toDF("line")

    @property
    def track_files(self) -> DataFrame:
        return self._listing.track_files

    @property
    def track_lengths(self) -> DataFrame:
        """The data line count (``n_lines``) of each track file, or null if it is unreadable. No text is shuffled."""
        files = self._root.flat_map(
            repartition_for_compute(self.track_files, *FILE_KEYS),
            _track_file_size,
            f"{FILE_NAMES_SCHEMA}, size bigint",
        )
        counts = self._root.flat_map(
            text_files.compute_splits(files),
            _count_lines,
            f"{FILE_NAMES_SCHEMA}, lines bigint",
        )
        n_lines = F.when(
            F.count("lines") == F.count("*"),
            F.greatest(F.sum("lines") - TRACK_HEADER_LINES, F.lit(0)),
        )
        return counts.groupBy(*FILE_KEYS).agg(n_lines.alias("n_lines"))

    def track_data(self, files: DataFrame, max_lines: int) -> DataFrame:
        """Read data lines without shuffling any text. A file is rejected as soon as it exceeds ``max_lines``."""
        partitioned_files = repartition_for_compute(
            files.select(*FILE_KEYS, "refusal"), *FILE_KEYS
        )
        read_fn = partial(_read_track, max_lines=max_lines)
        file_contents = self._root.flat_map(
            partitioned_files,
            read_fn,
            f"{FILE_NAMES_SCHEMA}, refusal string, text binary",
            at_once=32,
        )

        def build_line_struct(line: Column, index: Column) -> Column:
            line_no = (index + 1).cast("bigint").alias("line_no")
            return F.struct(
                (~parsing.is_record(line)).alias("is_short"),
                line_no,
                line.alias("line"),
            )

        lines = F.transform(
            parsing.split_lines(F.col("text").cast("string")), build_line_struct
        )
        sorted_lines = F.sort_array(
            F.filter(lines, lambda line: line["line_no"] > TRACK_HEADER_LINES)
        )
        seq = F.when(~F.col("data.is_short"), F.col("index") + 1).alias("seq")
        exploded_df = file_contents.select(
            *FILE_KEYS,
            "refusal",
            F.posexplode_outer(sorted_lines).alias("index", "data"),
        )
        return exploded_df.select(
            *FILE_KEYS, "refusal", "data.line_no", seq, "data.line"
        )

    @property
    def label_lines(self) -> DataFrame:
        files = self._root.flat_map(
            self.user_dirs, _label_file_size, "user_id string, size bigint"
        )
        ddl = "user_id string, start bigint, lines bigint, text binary"
        splits = materialize(
            self._root.flat_map(
                text_files.compute_splits(files), _read_labels, ddl, at_once=8
            )
        )
        line_offset = F.sum("lines").over(
            Window.partitionBy("user_id").orderBy("start")
        ) - F.col("lines")
        return (
            splits.join(
                splits.select("user_id", "start", line_offset.alias("earlier")),
                ["user_id", "start"],
            )
            .select(
                "user_id",
                "earlier",
                F.posexplode(parsing.split_lines(F.col("text").cast("string"))),
            )
            .select(
                "user_id",
                (F.col("earlier") + F.col("pos") + 1).alias("line_no"),
                F.col("col").alias("line"),
            )
        )

    @cached_property
    def _listing(self) -> Listing:
        return open_listing(self.spark, self.folder)

    @cached_property
    def _root(self) -> SharedFolder:
        return SharedFolder.of(self.spark, self.folder)


@dataclass(frozen=True)
class PackedDelivery:
    """A delivery stored as Parquet tables with one row per directory or line."""

    store: Store

    @property
    def user_dirs(self) -> DataFrame:
        return self.store.read(schemas.USER_DIRS)

    @property
    def labeled_ids(self) -> DataFrame:
        return self.store.read(schemas.LABELED_IDS)

    @property
    def track_files(self) -> DataFrame:
        return self.track_lengths

    @property
    def track_lengths(self) -> DataFrame:
        """The data line count (``n_lines``) of each track file, computed without reading the text."""
        return self._track_lines.groupBy(*FILE_KEYS).agg(
            F.count_if(F.col("line_no") > TRACK_HEADER_LINES).alias("n_lines")
        )

    def track_data(self, files: DataFrame, max_lines: int) -> DataFrame:
        """Read data lines, dropping rejected files before the sort so that ``max_lines`` bounds each window partition."""
        length_rejection = F.when(F.col("n_lines") > max_lines, "too_many_lines")
        files = files.withColumn("refusal", F.coalesce("refusal", length_rejection))
        skipped_files = materialize(
            files.filter("refusal IS NOT NULL OR n_lines = 0").select(
                *FILE_KEYS, "refusal"
            )
        )
        lines = self._track_lines.filter(F.col("line_no") > TRACK_HEADER_LINES)
        num_cores = self.store.spark.sparkContext.defaultParallelism
        num_partitions = lines.rdd.getNumPartitions()
        lines = lines.join(
            broadcast_if_few_rows(skipped_files.select(*FILE_KEYS)),
            FILE_KEYS,
            "left_anti",
        )
        if 2 * num_partitions <= num_cores:
            # Text compresses well but is slow to parse, so a small delivery would leave most cores idle.
            lines = lines.repartition(num_cores, *FILE_KEYS)
        cumulative_window = (
            Window.partitionBy(*FILE_KEYS)
            .orderBy("line_no")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        lines = lines.withColumn("is_record", parsing.is_record("line"))
        lines = lines.withColumn(
            "seq",
            F.when(
                F.col("is_record"),
                F.count_if("is_record").over(cumulative_window).cast("int"),
            ),
        )
        return lines.drop("is_record").unionByName(
            skipped_files, allowMissingColumns=True
        )

    @property
    def label_lines(self) -> DataFrame:
        return self.store.read(schemas.LABEL_LINES)

    @property
    def _track_lines(self) -> DataFrame:
        return self.store.read(schemas.TRACK_LINES).filter(parsing.is_track_file())


Delivery = FolderDelivery | PackedDelivery


def open_delivery(spark: SparkSession, folder: str) -> Delivery:
    """Open the delivery in ``folder``, using its raw files if present and its packed tables otherwise."""
    if folders.exists(spark, folders.join_path(folder, USERS_FOLDER)):
        return FolderDelivery(spark, str(folder))
    return PackedDelivery(Store(spark, folder))


def _track_file_size(tree: fs.FileSystem, user_id: str, name: str) -> Iterator[tuple]:
    """Yield a track file's size. An inaccessible file gets size 0 and is flagged as unreadable during line counting."""
    try:
        size = tree.get_file_info(
            folders.join_path(USERS_FOLDER, user_id, TRACK_FOLDER, name)
        ).size
    except OSError:
        size = None
    yield user_id, name, size or 0


def _count_lines(
    tree: fs.FileSystem, user_id: str, name: str, start: int, stop: int
) -> Iterator[tuple]:
    try:
        text = text_files.read_split(
            tree,
            folders.join_path(USERS_FOLDER, user_id, TRACK_FOLDER, name),
            start,
            stop,
        )
    except OSError:
        yield user_id, name, None
    else:
        yield user_id, name, text_files.count_lines(text)


def _read_track(
    tree: fs.FileSystem, user_id: str, name: str, refusal: str | None, max_lines: int
) -> Iterator[tuple]:
    path = folders.join_path(USERS_FOLDER, user_id, TRACK_FOLDER, name)
    text = None
    if refusal is None:
        try:
            text = text_files.read_small_file(
                tree, path, TRACK_HEADER_LINES + max_lines
            )
            refusal = "too_many_lines" if text is None else None
        except OSError:
            refusal = "unreadable"
    yield user_id, name, refusal, text


def _label_file_size(tree: fs.FileSystem, user_id: str) -> Iterator[tuple]:
    file_info = tree.get_file_info(folders.join_path(USERS_FOLDER, user_id, LABEL_FILE))
    if file_info.is_file:
        yield user_id, file_info.size


def _read_labels(
    tree: fs.FileSystem, user_id: str, start: int, stop: int
) -> Iterator[tuple]:
    if text := text_files.read_split(
        tree, folders.join_path(USERS_FOLDER, user_id, LABEL_FILE), start, stop
    ):
        yield user_id, start, text_files.count_lines(text), text
