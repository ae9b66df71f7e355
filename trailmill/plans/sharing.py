"""Jobs that export and mask trajectories for external use."""

import secrets

from pyspark.sql import DataFrame, SparkSession

from trailmill.operators import sharing
from trailmill.sources.store import Store
from trailmill.sources.warehouse import Warehouse


def export_geojson(
    spark: SparkSession, data_dir: str, *, target: str | None = None
) -> DataFrame:
    """Export trajectories as newline-delimited GeoJSON features and return all positions parsed from the output.

    The text files are written as a new version of ``geojson`` in the target warehouse.
    """
    store = Store(spark, data_dir)
    features = sharing.build_geojson_features(store.activities, store.points)
    return sharing.parse_geojson_positions(
        Warehouse(spark, target).replace("geojson", features, file_format="text")
    )


def release_masked_tracks(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    secret: str | None = None,
    radius_m: float = sharing.TRIP_END_RADIUS_M,
    k: int = sharing.MIN_USERS_PER_CELL,
) -> DataFrame:
    """Write reduced-precision trajectories for sharing, suppressing trip endpoints, rarely visited cells and ids.

    Share only ``released_tracks``. The returned ``private_release_verdicts`` table links it to the source points.
    Trip tokens are deterministic for a given ``secret``, which defaults to a random value that is not stored.
    Query plans contain a key derived from the secret, so keep Spark's event logs private too.
    """
    store = Store(spark, data_dir)
    secret = secret or secrets.token_hex()
    verdicts = sharing.apply_masking_rules(
        store.activities, store.points, secret, radius_m, k
    )
    with Warehouse(spark, target).draft() as transaction:
        verdicts = transaction.replace("private_release_verdicts", verdicts)
        released = verdicts.filter("verdict = 'released'").select(
            *sharing.RELEASED_COLUMNS
        )
        # Sort by token so that the output files do not leak the activity id order.
        transaction.replace("released_tracks", released.orderBy("trip_token", "seq"))
    return verdicts
