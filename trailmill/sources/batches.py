"""Parquet tables written incrementally in numbered batches, for restartable jobs.

Each batch has its own directory and becomes visible only once Spark has written its ``_SUCCESS`` marker.
Writes are idempotent: a complete batch is never rewritten, so a replay after a crash creates no duplicates.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmill.scaling.joins import broadcast_if_few_rows
from trailmill.scaling.scratch import materialize
from trailmill.schemas import Table, literal_table
from trailmill.sources import folders
from trailmill.sources.layout import (
    find_complete_batches,
    new_batch_attempt_path,
    table_path,
)

_SEED_BATCH_ID = -1


class AppendTable:
    """An append-only table. Other tools can read it as Parquet partitioned by ``batch``."""

    def __init__(self, spark: SparkSession, folder: str, table: Table):
        self.spark = spark
        self.table = table
        self.path = table_path(folder, table.name)

    def write(self, batch_id: int, df: DataFrame) -> None:
        writer = df.select(*self.table.columns).write
        if self.has(batch_id):
            # A replayed batch must still be computed for the streaming state to advance.
            writer.save(format="noop", mode="append")
        else:
            writer.option(folders.SUCCESS_MARKER_SETTING, True).parquet(
                new_batch_attempt_path(self.path, batch_id)
            )

    def has(self, batch_id: int) -> bool:
        return bool(self.batches(range(batch_id, batch_id + 1)))

    def batches(self, among: range | None = None) -> dict[int, str]:
        """Return the paths of complete batches, keyed by batch ID."""
        return find_complete_batches(self.spark, self.path, among)

    def read(self, batch_id: int | None = None) -> DataFrame:
        """Read all complete batches, or only the given batch."""
        batch_range = None if batch_id is None else range(batch_id, batch_id + 1)
        return self.read_locations(self.batches(batch_range).values()).drop("batch")

    def read_locations(self, paths: Collection[str]) -> DataFrame:
        """Read paths returned by ``batches``, including the ``batch`` partition column."""
        ddl = f"{self.table.ddl}, batch bigint"
        if not paths:
            return literal_table(self.spark, [], ddl)
        reader = self.spark.read.schema(f"{ddl}, attempt string").option(
            "basePath", self.path
        )
        return reader.parquet(*map(folders.glob_escape, paths)).drop("attempt")


class UpsertTable:
    """A merge-on-read table. Batches, numbered from 0, write only changed rows; reads return each key's latest version.

    Rows are hash-bucketed by the first key column. Once the batch ID reaches the bucket count, each batch also
    snapshots one bucket, round-robin. As a result, no batch rewrites the whole table, a lookup opens only the snapshots
    of its own buckets, and no read goes back more than two snapshot cycles. Older batches, except the seed, can be
    expired by a retention policy. The bucket count must not change between runs.
    """

    def __init__(
        self, spark: SparkSession, folder: str, table: Table, buckets: int = 32
    ):
        self.table = table
        self.buckets = buckets
        self.changes = AppendTable(
            spark,
            folder,
            Table(f"{table.name}_changes", f"{table.ddl}, is_deleted boolean"),
        )
        self.snapshots = AppendTable(
            spark, folder, Table(f"{table.name}_snapshots", table.ddl)
        )

    def exists(self) -> bool:
        return any(
            folders.exists(table.spark, table.path) and table.batches()
            for table in (self.snapshots, self.changes)
        )

    def seed(self, df: DataFrame) -> DataFrame:
        """Write the initial snapshot unless it already exists, and return its stored rows."""
        if not self.snapshots.has(_SEED_BATCH_ID):
            self.snapshots.write(_SEED_BATCH_ID, df)
        return self.snapshots.read(_SEED_BATCH_ID)

    def write(
        self, batch_id: int, df: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the stored rows in ``replacing`` whose keys are not in ``df``."""
        changes = df.select(*self.table.columns, F.lit(False).alias("is_deleted"))
        if replacing is not None:
            deletions = replacing.select(
                *self.table.columns, F.lit(True).alias("is_deleted")
            )
            changes = self._first(changes.union(deletions), F.asc("is_deleted"))
        self.changes.write(batch_id, changes)
        if batch_id >= self.buckets and not self.snapshots.has(batch_id):
            self.snapshots.write(
                batch_id, self._merged(batch_id + 1, [batch_id % self.buckets])
            )

    def read(
        self, before: int | None = None, among: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table as it was before a given batch.

        ``among`` holds the values of the first key column to look up. This filter is applied before versions
        are merged, so a small lookup shuffles only the matching rows.
        """
        before = (
            max(self.changes.batches(), default=_SEED_BATCH_ID) + 1
            if before is None
            else before
        )
        if among is None:
            return self._merged(before, list(range(self.buckets)))
        lookup_keys = materialize(among.distinct())
        buckets, key_count = lookup_keys.agg(
            F.collect_set(self._bucket), F.count("*")
        ).first()
        return self._merged(
            before, buckets, broadcast_if_few_rows(lookup_keys, key_count)
        )

    def _merged(
        self, before: int, buckets: list[int], lookup_keys: DataFrame | None = None
    ) -> DataFrame:
        recent_batch_ids = range(max(before - 2 * self.buckets, self.buckets), before)
        snapshot_paths = self.snapshots.batches(
            range(_SEED_BATCH_ID, 0)
        ) | self.snapshots.batches(recent_batch_ids)
        snapshot_id_by_bucket = [_SEED_BATCH_ID] * self.buckets
        for batch_id in sorted(snapshot_paths.keys() - {_SEED_BATCH_ID}):
            snapshot_id_by_bucket[batch_id % self.buckets] = batch_id
        snapshot_ids = {snapshot_id_by_bucket[bucket] for bucket in buckets}
        change_paths = self.changes.batches(
            range(min(snapshot_ids, default=before) + 1, before)
        )

        batches_since_snapshot = (
            F.col("batch") - F.lit(snapshot_id_by_bucket)[self._bucket]
        )
        in_buckets = self._bucket.isin(buckets)
        snapshot_df = self.snapshots.read_locations(
            [
                snapshot_paths[batch_id]
                for batch_id in snapshot_ids & snapshot_paths.keys()
            ]
        )
        snapshot_df = snapshot_df.filter(
            in_buckets & (batches_since_snapshot == 0)
        ).drop("batch")
        changes_df = self.changes.read_locations(change_paths.values()).filter(
            in_buckets & (batches_since_snapshot > 0)
        )
        if lookup_keys is not None:
            snapshot_df, changes_df = (
                df.join(lookup_keys, self.table.key[0], "left_semi")
                for df in (snapshot_df, changes_df)
            )
        if len(change_paths) > 1:
            changes_df = self._first(changes_df, F.desc("batch"))
        unchanged_df = snapshot_df.join(changes_df, list(self.table.key), "left_anti")
        return (
            changes_df.filter(~F.col("is_deleted"))
            .select(*self.table.columns)
            .unionByName(unchanged_df)
        )

    @property
    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(self.table.key[0]), F.lit(self.buckets)).cast("int")

    def _first(self, versions: DataFrame, order: Column) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy(*self.table.key).orderBy(order))
        return (
            versions.withColumn("version_rank", rank)
            .filter(F.col("version_rank") == 1)
            .drop("version_rank")
        )
