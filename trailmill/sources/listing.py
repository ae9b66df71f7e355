"""File discovery for deliveries, designed to scale to very large directories.

``FileSystemListing`` lists the file system one page of names at a time. ``ManifestListing`` reads the paths from
splittable text files and avoids directory listing altogether. Both return names only. Sizes and contents are fetched
after the names have been repartitioned, so a user with many files does not cause task skew.
"""

import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill import schemas
from trailmill.functions.parsing import TRACK_FOLDER, TRACK_SUFFIX, is_track_file
from trailmill.scaling.crowds import repartition_for_compute
from trailmill.scaling.scratch import materialize
from trailmill.settings import MAX_PAGE_NAMES
from trailmill.sources import folders
from trailmill.sources.text_files import SharedFolder

USERS_FOLDER = "dataset/Data"
MANIFEST_FOLDER = "dataset/manifest"
FILE_NAMES_SCHEMA = "user_id string, file_name string"


@dataclass(frozen=True)
class FileSystemListing:
    """A listing read from the file system. Tasks emit each page of names before fetching the next."""

    spark: SparkSession
    folder: str

    @cached_property
    def user_dirs(self) -> DataFrame:
        root_df = self.spark.range(1, numPartitions=1).select(F.lit(USERS_FOLDER))
        return materialize(
            repartition_for_compute(
                self._in_pages(root_df, _list_subfolders, schemas.USER_DIRS.ddl),
                "user_id",
            )
        )

    @property
    def track_files(self) -> DataFrame:
        return self._in_pages(self.user_dirs, _list_track_files, FILE_NAMES_SCHEMA)

    def _in_pages(
        self, parent_dirs: DataFrame, list_fn: Callable[..., Iterator], ddl: str
    ) -> DataFrame:
        return SharedFolder.of(self.spark, self.folder).flat_map(
            parent_dirs, list_fn, ddl, MAX_PAGE_NAMES.of(self.spark)
        )


@dataclass(frozen=True)
class ManifestListing:
    """A listing read from the text files in ``dataset/manifest``, valid once that directory has a ``_SUCCESS`` marker.

    Each line is a path relative to the delivery root, with a trailing slash for directories. Paths containing line
    breaks are encoded as JSON strings. Duplicate paths are allowed, and paths of unrelated files are ignored.
    """

    spark: SparkSession
    folder: str

    def exists(self) -> bool:
        return folders.exists(self.spark, folders.join_path(self._location, "_SUCCESS"))

    @cached_property
    def user_dirs(self) -> DataFrame:
        return materialize(
            repartition_for_compute(
                _parse_manifest_lines(self._lines).select("user_id"), "user_id"
            ).distinct()
        )

    @property
    def track_files(self) -> DataFrame:
        return _extract_track_files(self._lines).distinct()

    def track_file_stream(self, **source_options) -> DataFrame:
        """Stream track file names from manifest part files as they arrive, without deduplicating."""
        return _extract_track_files(
            self.spark.readStream.options(**source_options).text(
                folders.glob_escape(self._location)
            )
        )

    def extend(self, paths: DataFrame) -> None:
        """Append each ``path`` to the manifest."""
        quoted_path = F.regexp_replace(F.to_json(F.array("path")), r"\A\[|\]\z", "")
        lines = paths.select(
            F.when(F.col("path").rlike(r"[\r\n]"), quoted_path).otherwise(F.col("path"))
        )
        lines.write.option(folders.SUCCESS_MARKER_SETTING, True).mode("append").text(
            self._location
        )

    @property
    def _location(self) -> str:
        return folders.join_path(self.folder, MANIFEST_FOLDER)

    @property
    def _lines(self) -> DataFrame:
        return self.spark.read.text(folders.glob_escape(self._location))


Listing = FileSystemListing | ManifestListing


def open_listing(spark: SparkSession, folder: str) -> Listing:
    """Return the delivery's manifest listing if it exists, falling back to a file system listing."""
    manifest = ManifestListing(spark, folder)
    return manifest if manifest.exists() else FileSystemListing(spark, folder)


def list_paths(listing: Listing) -> DataFrame:
    """Return the ``path`` of every user directory and track file, in manifest format."""
    dir_paths = listing.user_dirs.select(
        F.concat_ws("/", F.lit(USERS_FOLDER), "user_id", F.lit("")).alias("path")
    )
    track_path = F.concat_ws(
        "/", F.lit(USERS_FOLDER), "user_id", F.lit(TRACK_FOLDER), "file_name"
    )
    return dir_paths.union(listing.track_files.select(track_path))


def compare_listings(tree: FileSystemListing, manifest: ManifestListing) -> DataFrame:
    """Return each ``path`` with a ``status``: ``listed`` (both), ``unlisted`` (file system only) or ``missing`` (manifest only)."""
    existing_paths = list_paths(tree).withColumn("status", F.lit("unlisted"))
    if not manifest.exists():
        return existing_paths
    all_paths = existing_paths.union(
        list_paths(manifest).withColumn("status", F.lit("missing"))
    )
    return all_paths.groupBy("path").agg(
        F.when(F.count("*") > 1, "listed").otherwise(F.min("status")).alias("status")
    )


def list_entries(tree: fs.SubTreeFileSystem, folder: str) -> Iterator[tuple[str, bool]]:
    """Yield ``(name, is_dir)`` for each file and directory directly under ``folder``, or nothing if it does not exist.

    Locally mounted directories are listed lazily. Arrow loads any other listing in full, so a very large delivery on
    HDFS or an object store should include a manifest.
    """
    if tree.get_file_info(folder).type != fs.FileType.Directory:
        return
    if isinstance(tree.base_fs, fs.LocalFileSystem):
        with os.scandir((tree.base_path + folder).encode()) as entries:
            for entry in entries:
                if entry.is_file() or entry.is_dir():
                    yield _decode_name(entry.name), entry.is_dir()
    else:
        for entry in tree.get_file_info(fs.FileSelector(folder)):
            try:
                name = entry.base_name
            except UnicodeDecodeError as error:
                name = _decode_name(error.object)
            yield name, not entry.is_file


def _decode_name(name: bytes) -> str:
    return name.decode(errors="backslashreplace")


def _list_subfolders(tree: fs.SubTreeFileSystem, folder: str) -> Iterator[tuple]:
    return ((name,) for name, is_dir in list_entries(tree, folder) if is_dir)


def _list_track_files(tree: fs.SubTreeFileSystem, user_id: str) -> Iterator[tuple]:
    for name, is_dir in list_entries(
        tree, folders.join_path(USERS_FOLDER, user_id, TRACK_FOLDER)
    ):
        if not is_dir and name.endswith(TRACK_SUFFIX):
            yield user_id, name


def _parse_manifest_lines(lines: DataFrame) -> DataFrame:
    """Parse paths under a user directory into ``user_id`` and the remaining path segments (``below``)."""
    unquoted_path = F.get(
        F.from_json(F.format_string("[%s]", "value"), "array<string>"), 0
    )
    path = F.when(F.col("value").startswith('"'), unquoted_path).otherwise(
        F.col("value")
    )
    user_id, relative_path = (
        F.regexp_extract(path, rf"(?s)\A{USERS_FOLDER}/([^/]+)/(.*)", group)
        for group in (1, 2)
    )
    parsed_df = lines.select(
        user_id.alias("user_id"), F.split(relative_path, "/").alias("below")
    )
    return parsed_df.filter(~F.col("user_id").isin("", ".", ".."))


def _extract_track_files(lines: DataFrame) -> DataFrame:
    track_entries = _parse_manifest_lines(lines).filter(
        (F.size("below") == 2) & (F.get("below", 0) == TRACK_FOLDER)
    )
    return track_entries.select("user_id", F.get("below", 1).alias("file_name")).filter(
        is_track_file()
    )
