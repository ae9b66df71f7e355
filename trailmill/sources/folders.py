"""Path and directory utilities for any Hadoop file system that Spark is configured to use."""

import re

from pyspark.sql import SparkSession

# The _SUCCESS marker identifies complete writes, so writers enable it even if the cluster disables it by default.
SUCCESS_MARKER_SETTING = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def join_path(folder: str, *parts: str) -> str:
    return "/".join([str(folder).rstrip("/"), *parts])


def glob_escape(path: str) -> str:
    """Escape glob metacharacters, since Spark treats every input path as a glob pattern."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = locate(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = locate(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_completed_writes(
    spark: SparkSession, folder: str, pattern: str, number_regex: str
) -> dict[int, str]:
    """Return the matching subdirectories that have a ``_SUCCESS`` marker, keyed by the number in their path."""
    file_system, marker_glob = locate(
        spark, join_path(glob_escape(folder), pattern, "_SUCCESS")
    )
    paths = (
        status.getPath().getParent().toString()
        for status in file_system.globStatus(marker_glob) or []
    )
    return {
        int(match.group(1)): path
        for path in paths
        if (match := re.search(number_regex, path))
    }


def list_matching_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names directly under ``folder`` that match a glob. Return an empty list if it does not exist."""
    file_system, glob_path = locate(spark, join_path(glob_escape(folder), pattern))
    return [
        status.getPath().getName() for status in file_system.globStatus(glob_path) or []
    ]


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, hadoop_path = locate(spark, folder)
    file_system.mkdirs(hadoop_path)


def locate(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
