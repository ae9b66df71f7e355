"""Streaming jobs for user sessions, grid cell traffic, place visits and last known positions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.functions.clock import epoch_seconds, from_epoch_seconds
from trailmill.functions.columns import floor_div
from trailmill.functions.geo import is_valid_position
from trailmill.functions.grid import CELL_COLUMNS, position_to_cell
from trailmill.functions.tracks import GAP_SECONDS
from trailmill.operators import sessions
from trailmill.operators.cells import DISTRICT_DIGITS
from trailmill.operators.places import build_place_index
from trailmill.scaling.scratch import materialize
from trailmill.schemas import Table
from trailmill.sources.store import Store
from trailmill.streaming.runner import StreamRun

SESSIONS = Table(
    "user_sessions",
    "user_id string, session_start timestamp_ntz, session_end timestamp_ntz, point_count bigint",
    key=("user_id", "session_start"),
)
TRAFFIC = Table(
    "cell_traffic",
    "window_start timestamp_ntz, cell_lat int, cell_lon int, point_count bigint, user_count bigint",
    key=("window_start", *CELL_COLUMNS),
)
PRESENCE = Table(
    "place_presence",
    "place_id bigint, user_id string, visit_date date, first_seen timestamp_ntz, last_seen timestamp_ntz,"
    " point_count bigint",
    key=("place_id", "user_id", "visit_date"),
)
LAST_POSITIONS = Table(
    "last_positions",
    "user_id string, point_id bigint, activity_id bigint, lat double, lon double, date_time timestamp_ntz",
    key=("user_id",),
)
# Traffic uses one-hour sliding windows with a 15-minute slide interval.
SLIDE_SECONDS, SLIDES_PER_WINDOW = 900, 4


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap_seconds: int = GAP_SECONDS,
    **stream_options
) -> DataFrame:
    """Sessionize each user's points by inactivity gap. A late point may merge two sessions."""
    run = StreamRun(spark, "user_sessions", **stream_options)
    table = run.upsert_table(SESSIONS)

    def upsert_sessions(batch_id: int, new_points: DataFrame) -> None:
        partial_sessions = materialize(
            sessions.build_partial_sessions(new_points, gap_seconds)
        )
        existing = table.read(before=batch_id, among=partial_sessions.select("user_id"))
        mergeable = materialize(
            sessions.find_mergeable_sessions(existing, partial_sessions, gap_seconds)
        )
        table.write(
            batch_id,
            sessions.merge(mergeable.unionByName(partial_sessions), gap_seconds),
            replacing=mergeable,
        )

    timestamped_points = (
        run.feed(data_dir).select("point_id", "user_id", "date_time").dropna()
    )
    run.drain(timestamped_points.dropDuplicates(["point_id"]), upsert_sessions)
    return table.read()


def stream_cell_traffic(
    spark: SparkSession,
    data_dir: str,
    *,
    digits: int = DISTRICT_DIGITS,
    **stream_options
) -> DataFrame:
    """Maintain exact distinct point and user counts per grid cell in one-hour windows sliding every 15 minutes.

    Structured Streaming does not support exact distinct counts. Instead, each point is exploded into one
    point record plus one user record per window, and these records are deduplicated before counting.
    """
    run = StreamRun(spark, "cell_traffic", **stream_options)

    def build_record(point_id: Column, user_id: Column, slide_offset: int) -> Column:
        return F.struct(
            point_id.alias("point_id"),
            user_id.alias("user_id"),
            (F.col("slide") - slide_offset).alias("slide"),
        )

    user_records = (
        build_record(F.lit(None), F.col("user_id"), offset)
        for offset in range(SLIDES_PER_WINDOW)
    )
    lookback_slides = F.when(F.col("point_id").isNull(), 0).otherwise(
        SLIDES_PER_WINDOW - 1
    )
    counts = (
        _read_valid_points(run, data_dir)
        .withColumns(
            {
                **position_to_cell(digits),
                "slide": floor_div(epoch_seconds("date_time"), SLIDE_SECONDS),
            }
        )
        .select(
            *CELL_COLUMNS,
            F.inline(
                F.array(build_record(F.col("point_id"), F.lit(None), 0), *user_records)
            )
        )
        .dropDuplicates()
        .withColumn(
            "window", F.explode(F.sequence(F.col("slide") - lookback_slides, "slide"))
        )
        .groupBy(
            from_epoch_seconds(F.col("window") * SLIDE_SECONDS).alias("window_start"),
            *CELL_COLUMNS
        )
        .agg(
            F.count("point_id").alias("point_count"),
            F.count("user_id").alias("user_count"),
        )
    )
    return run.keep_current(counts, TRAFFIC)


def stream_place_presence(
    spark: SparkSession, data_dir: str, **stream_options
) -> DataFrame:
    """Maintain a daily record of the users seen within each place's radius.

    The places table is read once at the start of each run.
    """
    run = StreamRun(spark, "place_presence", **stream_options)
    presence = (
        build_place_index(materialize(Store(spark, data_dir).places))
        .containing(_read_valid_points(run, data_dir))
        # Deduplicate after the spatial join so that unmatched points never enter the state store.
        .dropDuplicates(["point_id", "place_id"])
        .groupBy(
            "place_id", "user_id", F.col("date_time").cast("date").alias("visit_date")
        )
        .agg(
            F.min("date_time").alias("first_seen"),
            F.max("date_time").alias("last_seen"),
            F.count("*").alias("point_count"),
        )
    )
    return run.keep_current(presence, PRESENCE)


def stream_last_position(
    spark: SparkSession, data_dir: str, **stream_options
) -> DataFrame:
    """Maintain each user's latest position by event time, so that late data cannot overwrite a newer position."""
    run = StreamRun(spark, "last_position", **stream_options)
    latest = F.max(F.struct("date_time", "point_id", "activity_id", "lat", "lon"))
    positions = (
        _read_valid_points(run, data_dir)
        .groupBy("user_id")
        .agg(latest.alias("latest"))
        .select("user_id", "latest.*")
    )
    return run.keep_current(positions, LAST_POSITIONS)


def _read_valid_points(run: StreamRun, data_dir: str) -> DataFrame:
    return run.feed(data_dir).filter(
        is_valid_position() & F.col("date_time").isNotNull()
    )
