"""Parquet output tables, laid out so that the target of one job can be the ``data_dir`` of the next.

A table is overwritten by writing a new version alongside the old one. Readers switch once the write completes,
so a job can overwrite its own input table, and a failed write leaves the previous version active.
Related tables are staged in a draft and published atomically.
Files are never deleted: cleanup of superseded versions is left to the owner's retention policy.
"""

import hashlib
import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from trailmill.scaling.concurrent import run_concurrently
from trailmill.scaling.scratch import scratch_folder
from trailmill.schemas import Table
from trailmill.sources import folders, layout
from trailmill.sources.store import Store

log = logging.getLogger(__name__)


def resolve_target_folder(spark: SparkSession, target: str | None) -> str:
    """Return the job's output folder: ``target`` if set, otherwise a new scratch folder."""
    folder = str(target) if target else scratch_folder(spark, "tables")
    log.info("Writing tables to %s", folder)
    return folder


class Warehouse:
    """Manages the versioned tables in a target folder."""

    def __init__(
        self,
        spark: SparkSession,
        target: str | None = None,
        joint_suffix: str | None = None,
    ):
        self.spark = spark
        self.folder = resolve_target_folder(spark, target)
        self.joint_suffix = joint_suffix

    @contextmanager
    def draft(self) -> Iterator["Warehouse"]:
        """Yield a staging warehouse whose new table versions are published atomically if the block succeeds."""
        staging = Warehouse(
            self.spark, self.folder, layout.generate_version_suffix(joint=True)
        )
        yield staging
        layout.publish_versions(self.spark, self.folder, staging.joint_suffix)

    def replace(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Overwrite a table by writing ``df`` as a new version, and read it back."""
        location = layout.get_next_version_path(
            self.spark,
            self.folder,
            name,
            self.joint_suffix or layout.generate_version_suffix(),
        )
        df.write.option(folders.SUCCESS_MARKER_SETTING, True).save(
            location, file_format
        )
        return self._read(location, df, file_format)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite multiple tables concurrently."""
        return dict(
            zip(
                tables,
                run_concurrently(
                    *(partial(self.replace, name, df) for name, df in tables.items())
                ),
            )
        )

    def adopt(self, store: Store, table: Table) -> DataFrame:
        """Copy a table from ``store``, skipping the copy if this warehouse already points to the same version."""
        current_version = Store(self.spark, self.folder).version(table.name)
        if current_version and current_version == store.version(table.name):
            return store.read(table)
        return self.replace(table.name, store.read(table))

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Append rows to an existing table, and read it back."""
        location = Store(self.spark, self.folder).version(name)
        if location is None:
            raise FileNotFoundError(f"{self.folder} has no table {name} to append to")
        df.write.parquet(location, mode="append")
        return self._read(location, df)

    def _read(
        self, location: str, reference_df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        return self.spark.read.load(
            folders.glob_escape(location), file_format, reference_df.schema
        )


class CatalogTables:
    """Manages fixed-schema warehouse tables registered in the Spark catalog for SQL access."""

    def __init__(self, warehouse: Warehouse):
        self.spark = warehouse.spark
        self.folder = folders.qualify_path(warehouse.spark, warehouse.folder)
        self.database = (
            f"trailmill_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"
        )
        # Dropping a database deletes its location, so keep it separate from the table data.
        location = folders.join_path(self.folder, "_database")
        self.spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(?) LOCATION ?",
            [self.database, location],
        )

    def create(self, table: Table) -> None:
        """Create an empty table if it is not in the catalog. Its version becomes active on the first insert."""
        if table.name not in self.names():
            location = layout.get_next_version_path(
                self.spark, self.folder, table.name, layout.generate_version_suffix()
            )
            folders.make_folder(self.spark, location)
            self._create_at(table, location)

    def recreate(self, *tables: Table) -> None:
        """Drop and recreate tables so that they point to their current versions."""
        store = Store(self.spark, self.folder)
        for table in tables:
            self.drop(table)
            self._create_at(table, store.version(table.name))

    def drop(self, table: Table, if_exists: bool = True) -> None:
        """Drop a table from the catalog. The table is external, so its data files are preserved."""
        self.spark.sql(
            f"DROP TABLE {'IF EXISTS' if if_exists else ''} IDENTIFIER(?)",
            [self._qualified(table)],
        )

    def reset(self, *tables: Table) -> None:
        """Drop tables and recreate them empty. Pass parent tables first; tables are dropped in reverse order."""
        for table in reversed(tables):
            self.drop(table)
        for table in tables:
            self.create(table)

    def insert(self, table: Table, df: DataFrame) -> None:
        """Append rows, matching columns by name."""
        df.select(*table.columns).write.insertInto(self._qualified(table))

    def read(self, table: Table) -> DataFrame:
        return self.spark.table(self._qualified(table))

    def names(self) -> list[str]:
        table_rows = self.spark.sql(
            "SHOW TABLES IN IDENTIFIER(?)", [self.database]
        ).collect()
        return sorted(row.tableName for row in table_rows if not row.isTemporary)

    def _create_at(self, table: Table, location: str) -> None:
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(?) ({table.ddl})"
            f" USING parquet OPTIONS ('{folders.SUCCESS_MARKER_SETTING}' = 'true') LOCATION ?",
            [self._qualified(table), location],
        )

    def _qualified(self, table: Table) -> str:
        return f"{self.database}.{table.name}"
