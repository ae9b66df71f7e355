"""Streaming jobs that detect user meetings and inactive accounts."""

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from trailmill.functions.clock import SECONDS_PER_DAY, epoch_seconds, from_epoch_seconds
from trailmill.functions.geo import is_valid_position
from trailmill.functions.tracks import GAP_SECONDS
from trailmill.operators import encounters, sessions
from trailmill.scaling.scratch import materialize
from trailmill.schemas import Table
from trailmill.session import session_defaults
from trailmill.streaming.runner import StreamRun

PAIR = ("user_a", "user_b")
MEETINGS = Table(
    "meetings",
    "user_a string, user_b string, meeting_start timestamp_ntz, meeting_end timestamp_ntz, contact_count bigint",
    key=(*PAIR, "meeting_start"),
)
SILENCES = Table(
    "account_silences",
    "user_id string, last_heard timestamp_ntz, is_silent boolean",
    key=("user_id",),
)
# The streaming self-join uses six state stores per partition, and RocksDB would preallocate disk space for each.
_NO_RESERVED_DISK = {"spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false"}


def stream_meetings(
    spark: SparkSession,
    data_dir: str,
    *,
    meters: float = encounters.ENCOUNTER_METERS,
    seconds: int = encounters.ENCOUNTER_SECONDS,
    gap_seconds: int = GAP_SECONDS,
    crowd_shards: int = 2,
    **stream_options,
) -> DataFrame:
    """Sessionize each user pair's contacts into meetings. A late point may create, extend or merge meetings.

    A stream-stream self-join emits each contact once, when its second point arrives, and each micro-batch reads
    only the state near its own points. To reduce skew, hotspots are split into ``crowd_shards`` shards, and each
    shard pair can be joined in a separate task. ``meters``, ``seconds``, ``gap_seconds`` and ``crowd_shards`` must
    not change between runs.
    """
    run = StreamRun(spark, "meetings", **stream_options)
    table = run.upsert_table(MEETINGS)

    def upsert_meetings(batch_id: int, new_contacts: DataFrame) -> None:
        partial_sessions = materialize(
            sessions.build_partial_sessions(new_contacts, gap_seconds, PAIR)
        )
        existing = table.read(
            before=batch_id, among=partial_sessions.select("user_a")
        ).toDF(*partial_sessions.columns)
        mergeable = materialize(
            sessions.find_mergeable_sessions(
                existing, partial_sessions, gap_seconds, PAIR
            )
        )
        merged = sessions.merge(
            mergeable.unionByName(partial_sessions), gap_seconds, PAIR
        )
        table.write(
            batch_id,
            merged.toDF(*MEETINGS.columns),
            replacing=mergeable.toDF(*MEETINGS.columns),
        )

    points = (
        run.feed(data_dir)
        .filter(is_valid_position())
        .select("point_id", "user_id", "lat", "lon", "date_time")
    )
    contacts = encounters.live_contacts(
        points.dropna().dropDuplicates(["point_id"]), meters, seconds, crowd_shards
    )
    with session_defaults(spark, _NO_RESERVED_DISK):
        run.drain(contacts, upsert_meetings, mode="append")
    return table.read()


def stream_silent_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    silence_seconds: int = SECONDS_PER_DAY,
    **stream_options,
) -> DataFrame:
    """Flag accounts that have stopped uploading, and clear the flag when uploads resume.

    Each account has an event-time timeout that fires once any upload is received more than ``silence_seconds`` after
    that account's latest upload. Time advances with the feed, so catching up after downtime raises no false alerts.
    """
    run = StreamRun(spark, "silent_accounts", **stream_options)

    def update_account_state(
        key: tuple, uploads: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        last_seen = max(
            [
                *(state.getOption or ()),
                *(int(pdf["second"].max()) for pdf in uploads if not state.hasTimedOut),
            ]
        )
        deadline_ms = max(1000 * (last_seen + silence_seconds), 1)
        is_silent = deadline_ms < state.getCurrentWatermarkMs()
        state.update((last_seen,))
        if not is_silent:
            state.setTimeoutTimestamp(deadline_ms)
        yield pd.DataFrame(
            {"user_id": key, "second": last_seen, "is_silent": is_silent}
        )

    # Spark drops late rows, so emit each row twice: one copy advances the watermark, and one with a null event time
    # reaches the stateful operator.
    event_time = F.explode(F.array(F.timestamp_seconds("second"), F.lit(None)))
    upload_schema = "user_id string, second bigint"
    status_updates = (
        run.feed(data_dir)
        .select("user_id", epoch_seconds("received_at").alias("second"))
        .mapInArrow(_get_latest_upload_per_user, upload_schema)
        .withColumn("clock", event_time)
        .withWatermark("clock", "0 seconds")
        .filter(F.col("clock").isNull())
        .groupBy("user_id")
        .applyInPandasWithState(
            update_account_state,
            f"{upload_schema}, is_silent boolean",
            "second bigint",
            "update",
            GroupStateTimeout.EventTimeTimeout,
        )
    )
    return run.keep_current(
        status_updates.withColumn("last_heard", from_epoch_seconds("second")), SILENCES
    )


def _get_latest_upload_per_user(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each Arrow batch to the latest upload per user, reducing shuffle volume for hot keys."""
    for batch in batches:
        latest = (
            pa.table(batch)
            .group_by("user_id", use_threads=False)
            .aggregate([("second", "max")])
        )
        yield from latest.rename_columns(batch.schema.names).to_batches()
