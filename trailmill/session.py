"""SparkSession helpers and recommended configuration. The jobs also run on any other session."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Loads and iterative jobs generate more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression costs more than building the plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session unchanged, or create one. If ``master`` is omitted, spark-submit sets it."""
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("trailmill").config(
        map={**RECOMMENDED_CONF, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_partition_count(spark: SparkSession) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


@contextmanager
def session_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def session_defaults(
    spark: SparkSession, values: Mapping[str, object]
) -> AbstractContextManager[None]:
    """Like ``session_settings``, but only apply settings that are not already set."""
    return session_settings(
        spark,
        {
            key: value
            for key, value in values.items()
            if spark.conf.get(key, None) is None
        },
    )
