"""Storage layout and commit markers for table versions and batches.

A version is stored at ``<folder>/<name>/v<number>-<suffix>`` and is committed by its ``_SUCCESS`` marker. Versions that
must be published atomically share a suffix starting with ``with_``. They are committed once
``<folder>/_published/<suffix>`` exists.
"""

import re
import uuid

from pyspark.sql import SparkSession

from trailmill.sources import folders

_JOINT_SUFFIX_PREFIX = "with_"
_PUBLISHED_FOLDER = "_published"


def table_path(folder: str, table_name: str) -> str:
    return folders.join_path(folder, f"{table_name}.parquet")


def generate_version_suffix(joint: bool = False) -> str:
    """Generate a random version suffix to avoid collisions with output left by failed jobs."""
    return _JOINT_SUFFIX_PREFIX * joint + uuid.uuid4().hex[:12]


def get_next_version_path(
    spark: SparkSession, folder: str, table_name: str, suffix: str
) -> str:
    """Return the path for a new version, numbered after all existing versions, committed or not."""
    next_version = (
        max(
            (version for version, _ in _list_versions(spark, folder, table_name)),
            default=0,
        )
        + 1
    )
    return folders.join_path(folder, table_name, f"v{next_version}-{suffix}")


def publish_versions(spark: SparkSession, folder: str, suffix: str) -> None:
    """Atomically commit all versions that share a joint suffix by creating a single marker file."""
    file_system, marker = folders.locate(
        spark, folders.join_path(folder, _PUBLISHED_FOLDER, suffix)
    )
    file_system.create(marker, False).close()


def published(spark: SparkSession, folder: str) -> set[str]:
    return set(
        folders.list_matching_names(
            spark,
            folders.join_path(folder, _PUBLISHED_FOLDER),
            f"{_JOINT_SUFFIX_PREFIX}*",
        )
    )


def find_latest_version_path(
    spark: SparkSession, folder: str, table_name: str, published_suffixes: set[str]
) -> str | None:
    """Return the path of the table's latest committed version, given the ``published`` suffixes, or None."""
    for version, suffix in sorted(
        _list_versions(spark, folder, table_name), reverse=True
    ):
        path = folders.join_path(folder, table_name, f"v{version}-{suffix}")
        if (
            suffix in published_suffixes
            if suffix.startswith(_JOINT_SUFFIX_PREFIX)
            else folders.exists(spark, f"{path}/_SUCCESS")
        ):
            return folders.qualify_path(spark, path)
    return None


def find_complete_batches(
    spark: SparkSession, path: str, batch_range: range | None = None
) -> dict[int, str]:
    """Return the paths of complete batches by ID. With ``batch_range``, check only those IDs instead of listing all."""
    batch_paths = {}
    for batch_id in ["*"] if batch_range is None else batch_range:
        batch_paths |= folders.list_completed_writes(
            spark, path, f"batch={batch_id}/attempt=*", r"/batch=(-?\d+)/attempt=\w+$"
        )
    return batch_paths


def new_batch_attempt_path(path: str, batch_id: int) -> str:
    """Return a unique path for a new attempt to write a batch."""
    return folders.join_path(path, f"batch={batch_id}", f"attempt={uuid.uuid4().hex}")


def _list_versions(
    spark: SparkSession, folder: str, table_name: str
) -> list[tuple[int, str]]:
    dir_names = folders.list_matching_names(
        spark, folders.join_path(folder, table_name), "v*"
    )
    return [
        (int(match[1]), match[2])
        for dir_name in dir_names
        if (match := re.fullmatch(r"v(\d+)-(\w+)", dir_name))
    ]
