"""Intermediate results that outlive an executor, kept under ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from trailmill.session import session_defaults
from trailmill.sources.folders import join_path, glob_escape, locate

CHECKPOINT_SETTING = "spark.checkpoint.dir"
# Upstream shuffle files are no longer needed after a write, so remove them to free disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_ENCLOSING_FOLDER_KEY = "trailmill.enclosingFolder"

Materializer = Callable[[DataFrame], DataFrame]


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. It must be configured unless the session is local."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="trailmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared folder."""
    parent = spark.sparkContext.getLocalProperty(
        _ENCLOSING_FOLDER_KEY
    ) or shared_folder(spark)
    return join_path(parent, f"trailmill-{purpose}-{uuid.uuid4().hex}")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage with a reliable checkpoint."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame as a Parquet table so that downstream reads benefit from column pruning."""
    return write_and_read_back(rows, scratch_folder(rows.sparkSession, purpose))


@contextmanager
def scratch_tables(spark: SparkSession, purpose: str) -> Iterator[Materializer]:
    """Yield a function like ``materialize_to_parquet`` whose tables are deleted on exit.

    Call ``materialize`` on any result that must outlive the context.
    """
    with passing_folder(spark, purpose) as folder:
        yield lambda rows: write_and_read_back(
            rows, join_path(folder, uuid.uuid4().hex)
        )


@contextmanager
def passing_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary scratch folder that is deleted on exit."""
    folder = scratch_folder(spark, purpose)
    try:
        yield folder
    finally:
        file_system, path = locate(spark, folder)
        file_system.delete(path, True)


@contextmanager
def leaving_no_tables(spark: SparkSession, purpose: str) -> Iterator[str]:
    """On exit, delete all scratch folders this thread created in the context, including via ``materialize_to_parquet``."""
    with passing_folder(spark, purpose) as folder:
        previous_folder = spark.sparkContext.getLocalProperty(_ENCLOSING_FOLDER_KEY)
        spark.sparkContext.setLocalProperty(_ENCLOSING_FOLDER_KEY, folder)
        try:
            yield folder
        finally:
            spark.sparkContext.setLocalProperty(_ENCLOSING_FOLDER_KEY, previous_folder)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the context. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    """Write rows to a new Parquet table and read them back."""
    spark = rows.sparkSession
    with session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(glob_escape(path))
