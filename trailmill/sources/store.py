"""Read access to a directory of Parquet tables.

A table resolves to its latest committed version under ``<folder>/<name>/``. If there is none, reads fall
back to the upsert table written by a stream, then to ``<folder>/<name>.parquet``: the complete batches
at that path if there are any, otherwise a plain Parquet file or directory.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from trailmill import schemas
from trailmill.sources import folders, layout
from trailmill.sources.batches import UpsertTable


@dataclass(frozen=True)
class Store:
    """The tables in a directory, read lazily with their fixed schemas.

    Publish markers are cached on the first read, so an instance sees all or none of the tables published together.
    """

    spark: SparkSession
    folder: str

    def read(self, table: schemas.Table) -> DataFrame:
        version_path = self.version(table.name)
        table_path = layout.table_path(self.folder, table.name)
        if (
            not version_path
            and table.key
            and (upsert_table := UpsertTable(self.spark, self.folder, table)).exists()
        ):
            return upsert_table.read()
        paths = (
            [version_path]
            if version_path
            else layout.find_complete_batches(self.spark, table_path).values()
            or [table_path]
        )
        return (
            self.spark.read.schema(table.ddl)
            .parquet(*map(folders.glob_escape, paths))
            .select(*table.columns)
        )

    def version(self, table_name: str) -> str | None:
        """Return the path of the table's latest committed version, or None if there is none."""
        return layout.find_latest_version_path(
            self.spark, self.folder, table_name, self._published
        )

    @cached_property
    def _published(self) -> set[str]:
        return layout.published(self.spark, self.folder)

    @property
    def users(self) -> DataFrame:
        return self.read(schemas.USERS)

    @property
    def activities(self) -> DataFrame:
        return self.read(schemas.ACTIVITIES)

    @property
    def points(self) -> DataFrame:
        return self.read(schemas.TRACKPOINTS)

    @property
    def feed(self) -> DataFrame:
        return self.read(schemas.POINT_FEED)

    @property
    def places(self) -> DataFrame:
        return self.read(schemas.PLACES)
