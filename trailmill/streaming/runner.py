"""Shared source, checkpoint and trigger setup for streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trailmill.schemas import POINT_FEED, Table
from trailmill.session import session_defaults
from trailmill.sources import folders
from trailmill.sources.batches import AppendTable, UpsertTable
from trailmill.sources.warehouse import resolve_target_folder

FILES_PER_BATCH = 100_000

_STATE_STORE_CONF_PREFIX = "spark.sql.streaming.stateStore"
# Without a watermark, state outgrows the heap, so use RocksDB unless the session config overrides it.
_STATE_STORE_DEFAULTS = {
    f"{_STATE_STORE_CONF_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_CONF_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamRun:
    """A single run of a streaming job, with its output tables and checkpoint stored under ``target``."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        *,
        target: str | None = None,
        files_per_batch: int = FILES_PER_BATCH,
        every_seconds: int | None = None,
    ):
        self.spark = spark
        self.name = name
        self.folder = resolve_target_folder(spark, target)
        self.trigger = (
            {"processingTime": f"{every_seconds} seconds"}
            if every_seconds
            else {"availableNow": True}
        )
        # With the default maxFileAge, Spark ignores files more than a week older than the newest file.
        self.source_options = {
            "maxFilesPerTrigger": files_per_batch,
            "maxFileAge": "36500d",
        }

    def feed(self, data_dir: str) -> DataFrame:
        """Read the point feed as a streaming DataFrame."""
        # A glob pattern lets the path match either a single file or a directory.
        pattern = folders.join_path(
            folders.glob_escape(str(data_dir)), f"{{{POINT_FEED.name}.parquet}}"
        )
        return (
            self.spark.readStream.schema(POINT_FEED.ddl)
            .options(**self.source_options)
            .parquet(pattern)
        )

    def ticks(self) -> DataFrame:
        """Return a stream that emits one row per trigger, for jobs that poll for their own input."""
        return (
            self.spark.readStream.format("rate-micro-batch")
            .options(rowsPerBatch=1, numPartitions=1)
            .load()
        )

    def append_table(self, table: Table) -> AppendTable:
        return AppendTable(self.spark, self.folder, table)

    def upsert_table(self, table: Table) -> UpsertTable:
        return UpsertTable(self.spark, self.folder, table)

    def drain(
        self,
        stream_df: DataFrame,
        write_batch: Callable[[int, DataFrame], None],
        mode: str = "update",
    ) -> None:
        """Run the stream, calling ``write_batch`` per micro-batch. It must be idempotent, as batches can be replayed."""
        with session_defaults(self.spark, _STATE_STORE_DEFAULTS):
            query = (
                stream_df.writeStream.outputMode(mode)
                .foreachBatch(
                    lambda batch_df, batch_id: write_batch(batch_id, batch_df)
                )
                .option(
                    "checkpointLocation",
                    folders.join_path(self.folder, "_checkpoints", self.name),
                )
                .trigger(**self.trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep_current(self, stream_df: DataFrame, table: Table) -> DataFrame:
        """Upsert a stream's changes into a table and read that table back."""
        sink = self.upsert_table(table)
        self.drain(stream_df, sink.write)
        return sink.read()
