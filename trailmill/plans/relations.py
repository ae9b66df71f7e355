"""Jobs for user co-location, contact tracing and trajectory similarity."""

from pyspark.sql import DataFrame, SparkSession

from trailmill.operators import companions, contacts, encounters, similarity
from trailmill.sources.store import Store


def user_encounters(
    spark: SparkSession,
    data_dir: str,
    *,
    meters: float = encounters.ENCOUNTER_METERS,
    seconds: int = encounters.ENCOUNTER_SECONDS,
) -> DataFrame:
    """Find pairs of users with track points within the given distance and time thresholds."""
    store = Store(spark, data_dir)
    return encounters.user_encounters(store.activities, store.points, meters, seconds)


def companion_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    min_minutes: int = companions.MIN_COMPANION_MINUTES,
) -> DataFrame:
    """Group users into connected components, where an edge links two users who travelled together."""
    store = Store(spark, data_dir)
    return companions.companion_groups(store.activities, store.points, min_minutes)


def nearest_trajectories(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = similarity.NEAREST_COUNT,
    probe_id: int | None = None,
) -> DataFrame:
    """Find the ``k`` trajectories nearest to the probe trajectory by Hausdorff distance."""
    return similarity.nearest_trajectories(Store(spark, data_dir).points, k, probe_id)


def approx_similar_routes(
    spark: SparkSession,
    data_dir: str,
    *,
    min_similarity: float = similarity.ROUTE_MIN_SIMILARITY,
) -> DataFrame:
    """Match each trajectory to one with a similar route, such as a repeated commute or a shared ride."""
    return similarity.find_similar_routes(Store(spark, data_dir).points, min_similarity)


def trace_contacts(
    spark: SparkSession, data_dir: str, *, source: str = contacts.SOURCE_USER
) -> DataFrame:
    """Trace contacts from ``source``, returning each reachable user's earliest exposure and who exposed them."""
    store = Store(spark, data_dir)
    return contacts.trace(store.activities, store.points, source)
