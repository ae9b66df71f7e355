"""Streaming ingestion of track files and live points into the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmill.functions.geo import bad_position
from trailmill.operators import changes, ingest
from trailmill.scaling.concurrent import run_concurrently
from trailmill.scaling.joins import filter_by_keys
from trailmill.scaling.scratch import cached, materialize, scratch_tables
from trailmill.schemas import ACTIVITIES, LOADED_TRACKPOINTS, POINT_FEED, REJECTS, Table
from trailmill.sources.batches import AppendTable
from trailmill.sources.delivery import FolderDelivery
from trailmill.sources.listing import (
    FILE_NAMES_SCHEMA,
    ManifestListing,
    FileSystemListing,
)
from trailmill.sources.store import Store
from trailmill.streaming.runner import StreamRun

# A stream cannot check ids against future files, so two files may share an id and rows include their source file.
FILED_ACTIVITIES = Table(ACTIVITIES.name, f"{ACTIVITIES.ddl}, file_name string")
FILED_TRACKPOINTS = Table(
    LOADED_TRACKPOINTS.name,
    f"{LOADED_TRACKPOINTS.ddl}, user_id string, file_name string",
)
ARRIVED_FILES = Table("arrived_files", FILE_NAMES_SCHEMA, key=("file_name", "user_id"))
LIVE_POINTS = Table("live_points", POINT_FEED.ddl)
QUARANTINED_POINTS = Table(
    "quarantined_live_points", f"{POINT_FEED.ddl}, reason string"
)


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    *,
    max_lines: int = ingest.MAX_DATA_LINES,
    **stream_options,
) -> DataFrame:
    """Ingest each new track file in a delivery directory exactly once, validating files independently.

    Files must appear atomically, e.g. via a rename. If the delivery has a manifest, files are discovered from new
    manifest parts without listing directories; otherwise each trigger lists the directory recursively. Each load first
    records its files in ``arrived_files``, so crash recovery replays the same files. Rejected files and lines are
    written to ``rejects``. Return the loaded files with their point counts.
    """
    delivery, manifest = FolderDelivery(spark, str(data_dir)), ManifestListing(
        spark, str(data_dir)
    )
    has_manifest = manifest.exists()
    run = StreamRun(
        spark, "announced_files" if has_manifest else "walked_files", **stream_options
    )
    arrived_files = run.upsert_table(ARRIVED_FILES)
    activities, points, rejects = map(
        run.append_table, (FILED_ACTIVITIES, FILED_TRACKPOINTS, REJECTS)
    )
    # Load ids are separate from micro-batch ids because most triggers find no new files.
    latest_load_id = max(arrived_files.changes.batches(), default=-1)

    def load_files(load_id: int) -> None:
        files = ingest.validate_file_names(
            arrived_files.changes.read(load_id), allow_shared_ids=True
        )
        with ingest.scan_tracks(ingest.parse_lines(delivery, max_lines, files)) as scan:
            run_concurrently(
                lambda: points.write(
                    load_id,
                    scan.trackpoints(
                        *ingest.FILE_KEYS, after_id=_get_max_point_id(points, load_id)
                    ),
                ),
                lambda: rejects.write(load_id, scan.rejects()),
            )
            activities.write(load_id, scan.activities("file_name"))

    def ingest_new_files(_: int, batch_df: DataFrame) -> None:
        nonlocal latest_load_id
        with scratch_tables(spark, "arrivals") as write_scratch:
            new_files = write_scratch(
                batch_df.distinct()
                if has_manifest
                else FileSystemListing(spark, str(data_dir)).track_files
            )
            if latest_load_id >= 0:
                seen_files = arrived_files.read(
                    before=latest_load_id + 1,
                    among=new_files.select("file_name") if has_manifest else None,
                )
                new_files = write_scratch(
                    new_files.join(seen_files, ingest.FILE_KEYS, "left_anti")
                )
            if not new_files.isEmpty():
                latest_load_id += 1
                arrived_files.write(latest_load_id, new_files)
                load_files(latest_load_id)

    if latest_load_id >= 0 and not activities.has(latest_load_id):
        load_files(latest_load_id)
    run.drain(
        (
            manifest.track_file_stream(**run.source_options)
            if has_manifest
            else run.ticks()
        ),
        ingest_new_files,
    )
    point_counts = (
        points.read().groupBy(*ingest.FILE_KEYS).agg(F.count("*").alias("point_count"))
    )
    return (
        activities.read()
        .join(point_counts, ingest.FILE_KEYS, "left")
        .select(
            "user_id",
            "file_name",
            "id",
            "start_date_time",
            "end_date_time",
            "point_count",
        )
        .withColumnRenamed("id", "activity_id")
        .fillna({"point_count": 0})
    )


def stream_append_points(
    spark: SparkSession, data_dir: str, **stream_options
) -> DataFrame:
    """Append valid live points to ``live_points``, dropping duplicates regardless of how late they arrive.

    Points missing an activity id, a timestamp or a valid position are written to ``quarantined_live_points``.
    """
    run = StreamRun(spark, "append_points", **stream_options)
    valid_table = run.append_table(LIVE_POINTS)
    quarantine_table = run.append_table(QUARANTINED_POINTS)
    quarantine_reason = (
        F.when(F.col("activity_id").isNull(), "no_activity")
        .when(F.col("date_time").isNull(), "no_time")
        .when(bad_position(), "bad_position")
    )

    def route_points(batch_id: int, new_points: DataFrame) -> None:
        with cached(new_points):
            valid_table.write(batch_id, new_points.filter(F.col("reason").isNull()))
            quarantine_table.write(
                batch_id, new_points.filter(F.col("reason").isNotNull())
            )

    run.drain(
        run.feed(data_dir)
        .dropDuplicates(["point_id"])
        .withColumn("reason", quarantine_reason),
        route_points,
    )
    return valid_table.read()


def stream_upsert_activities(
    spark: SparkSession, data_dir: str, **stream_options
) -> DataFrame:
    """Upsert live activities into a copy of the activity table, inserting new ones and updating existing end times."""
    run = StreamRun(spark, "upsert_activities", **stream_options)
    activities = run.upsert_table(ACTIVITIES)
    stored_activities = activities.seed(Store(spark, data_dir).activities)
    # Duplicates do not affect the first and last point, so no deduplication is needed.
    live_activities = (
        run.feed(data_dir)
        .dropna(subset=["activity_id", "date_time"])
        .groupBy(F.col("activity_id").alias("id"))
        .agg(
            F.min_by("user_id", "point_id").alias("live_user_id"),
            F.min_by("date_time", "point_id").alias("live_start"),
            F.max_by("date_time", "point_id").alias("live_end"),
        )
    )

    def upsert_activities(batch_id: int, updates: DataFrame) -> None:
        updates = materialize(updates)
        matched_activities = filter_by_keys(
            stored_activities, updates, "id"
        ).withColumn("is_stored", F.lit(True))
        is_new = F.col("is_stored").isNull()
        merged = updates.join(matched_activities, "id", "left").withColumns(
            {
                "user_id": F.when(is_new, F.col("live_user_id")).otherwise(
                    F.col("user_id")
                ),
                "start_date_time": F.when(is_new, F.col("live_start")).otherwise(
                    F.col("start_date_time")
                ),
                "end_date_time": F.col("live_end"),
            }
        )
        activities.write(batch_id, merged)

    run.drain(live_activities, upsert_activities)
    return activities.read()


def _get_max_point_id(points: AppendTable, load_id: int) -> int:
    """Return the max point id before ``load_id``, or 0. Ids increase, so only the latest non-empty load is needed."""
    max_ids = (
        changes.last_id(points.read(prev_load_id))
        for prev_load_id in reversed(range(load_id))
    )
    return next(filter(None, max_ids), 0)
