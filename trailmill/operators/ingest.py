"""Transform the raw lines of a delivery into users, activities, track points and rejects.

Terminology:

* A *track file* has a name ending in ``.plt``. All lines after its header are *data lines*.
* A *record* is a data line with at least seven fields.
* A record is *valid* (``is_sound``) if its timestamp is valid, its numeric fields are finite
  decimals and its altitude fits in a 32-bit integer.

A file becomes an activity if it has a usable id, is within the line limit and contains at least one
valid timestamp. A single invalid record suggests an unreliable logger, so all points in that file
are discarded.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmill.functions import parsing
from trailmill.functions.columns import first_non_null, is_finite, last_non_null
from trailmill.scaling.numbering import with_offset
from trailmill.scaling.scratch import materialize, scratch_tables
from trailmill.schemas import ACTIVITIES, LOADED_TRACKPOINTS
from trailmill.sources.delivery import FILE_KEYS, Delivery

# Track files with more data lines than this are skipped entirely. Blank and malformed lines count.
MAX_DATA_LINES = 2500
RECORD_VALUES = ["lat", "lon", "altitude", "date_days", "date_time"]


def folder_users(user_dirs: DataFrame) -> DataFrame:
    """Return the ``id`` of every user folder, ignoring a track folder misplaced at the user level."""
    return user_dirs.filter(F.col("user_id") != parsing.TRACK_FOLDER).select(
        F.col("user_id").alias("id")
    )


def listed_users(labeled_ids: DataFrame) -> DataFrame:
    """Return each distinct ``user_id`` that the delivery lists as having labels, without normalization."""
    return labeled_ids.select(F.col("line").alias("user_id")).distinct()


def build_users(user_dirs: DataFrame, labeled_ids: DataFrame) -> DataFrame:
    """Build the users table. Listed ids without a user folder are ignored."""
    return (
        folder_users(user_dirs)
        .join(listed_users(labeled_ids), F.col("id") == F.col("user_id"), "left")
        .select("id", F.col("user_id").isNotNull().alias("has_labels"))
    )


def build_file_inventory(
    track_lengths: DataFrame, max_lines: int = MAX_DATA_LINES
) -> DataFrame:
    """Return one row per track file with its ``activity_id``, ``n_lines`` and ``oversized`` flag."""
    oversized = (F.col("n_lines") > max_lines).alias("oversized")
    return track_lengths.select(
        *FILE_KEYS, parsing.activity_id().alias("activity_id"), "n_lines", oversized
    )


def validate_file_names(
    track_files: DataFrame, allow_shared_ids: bool = False
) -> DataFrame:
    """Add each file's ``activity_id``, and a rejection reason in ``refusal`` if the id is not usable."""
    is_invalid_id = F.col("activity_id").isNull()
    if not allow_shared_ids:
        # Hash the file keys when the id is null, to avoid skewing all such files into one partition.
        is_invalid_id |= (
            F.count("activity_id").over(
                Window.partitionBy(F.coalesce("activity_id", F.xxhash64(*FILE_KEYS)))
            )
            > 1
        )
    files_with_ids = track_files.withColumn("activity_id", parsing.activity_id())
    return files_with_ids.withColumn(
        "refusal", F.when(is_invalid_id, "bad_activity_id")
    )


def reject_loaded_files(named_files: DataFrame, activities: DataFrame) -> DataFrame:
    """Mark files already loaded as activities as rejected, so that they are not read again."""
    loaded = activities.select(
        F.col("id").alias("activity_id"), F.lit("already_loaded").alias("verdict")
    )
    flagged_files = named_files.join(loaded, "activity_id", "left")
    return flagged_files.withColumn("refusal", F.coalesce("refusal", "verdict")).drop(
        "verdict"
    )


def parse_lines(
    delivery: Delivery,
    max_lines: int = MAX_DATA_LINES,
    named_files: DataFrame | None = None,
) -> DataFrame:
    """Parse a delivery's ``track_data`` into typed columns and an ``is_sound`` validity flag.

    ``named_files`` is the output of ``validate_file_names`` and defaults to all track files.
    Headers and rejected files are never parsed.
    """
    named_files = (
        validate_file_names(delivery.track_files)
        if named_files is None
        else named_files
    )
    parsed = (
        delivery.track_data(named_files, max_lines)
        .withColumns(
            {
                "fields": parsing.split_record_fields("line"),
                "is_well_formed": parsing.is_well_formed("line"),
            }
        )
        .select(
            *FILE_KEYS,
            "refusal",
            "line_no",
            "seq",
            "is_well_formed",
            parsing.parse_record_number("fields", "lat").alias("lat"),
            parsing.parse_record_number("fields", "lon").alias("lon"),
            parsing.parse_record_number("fields", "altitude")
            .try_cast("int")
            .alias("altitude"),
            parsing.parse_record_number("fields", "date_days").alias("date_days"),
            parsing.parse_record_time("line", "fields", "is_well_formed").alias(
                "date_time"
            ),
        )
    )
    is_valid = (
        F.col("is_well_formed")
        & is_finite("lat")
        & is_finite("lon")
        & is_finite("date_days")
        & F.col("altitude").isNotNull()
        & F.col("date_time").isNotNull()
    )
    return parsed.withColumn("is_sound", is_valid).drop("is_well_formed")


def filter_records(lines: DataFrame) -> DataFrame:
    """Return the parsed lines that are records."""
    return lines.filter(F.col("seq").isNotNull())


def filter_valid_file_records(lines: DataFrame) -> DataFrame:
    """Return the records of files in which every record is valid."""
    is_valid_file = F.bool_and("is_sound").over(Window.partitionBy(*FILE_KEYS))
    return (
        filter_records(lines).withColumn("is_sound", is_valid_file).filter("is_sound")
    )


def judge_files(lines: DataFrame) -> DataFrame:
    """Aggregate the output of ``parse_lines`` into one validation summary row per file.

    ``refusal`` holds the reason a file was skipped without being read. Start and end are the first
    and last valid timestamps in line order, which are not necessarily the earliest and latest.
    """
    is_malformed = F.count_if(F.col("seq").isNotNull() & ~F.col("is_sound")) > 0
    return lines.groupBy(*FILE_KEYS, "refusal").agg(
        parsing.activity_id().alias("activity_id"),
        is_malformed.alias("is_malformed"),
        F.when(is_malformed, 0).otherwise(F.count("seq")).alias("point_count"),
        first_non_null("date_time", "line_no").alias("start_date_time"),
        last_non_null("date_time", "line_no").alias("end_date_time"),
    )


def filter_accepted_files(files: DataFrame) -> DataFrame:
    """Return the files from ``judge_files`` that are loaded as activities."""
    return files.filter(F.col("start_date_time").isNotNull())


def filter_valid_files(files: DataFrame) -> DataFrame:
    """Return the files from ``judge_files`` whose records are loaded as track points."""
    return files.filter(F.col("point_count") > 0)


def pending_files(files: DataFrame, points: DataFrame) -> DataFrame:
    """Return the accepted files, with ``point_count`` set to 0 for those that already have rows in ``points``."""
    loaded = points.select("activity_id", F.lit(0).alias("points_left")).distinct()
    pending = filter_accepted_files(files).join(loaded, "activity_id", "left")
    return pending.withColumn(
        "point_count", F.coalesce("points_left", "point_count")
    ).drop("points_left")


def build_activities(files: DataFrame, *extra_cols: str) -> DataFrame:
    """Build unlabeled rows of the activities table, including any ``extra_cols`` from ``files``."""
    activity_cols = {
        "id": F.col("activity_id"),
        "transportation_mode": F.lit(None).cast("string"),
    }
    return (
        filter_accepted_files(files)
        .withColumns(activity_cols)
        .select(*ACTIVITIES.columns, *extra_cols)
    )


def with_point_ids(files: DataFrame, after_id: int = 0) -> DataFrame:
    """Reserve a contiguous range of point ids above ``after_id`` for each file, starting at ``id_base + 1``."""
    files_with_offsets = with_offset(
        files, "id_base", ["activity_id", *FILE_KEYS], weight="point_count"
    )
    return files_with_offsets.withColumn("id_base", F.col("id_base") + after_id)


def build_trackpoints(
    lines: DataFrame, files_with_ids: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build track point rows for the files returned by ``with_point_ids``, including any of their ``extra_cols``."""
    points = filter_records(lines).join(filter_valid_files(files_with_ids), FILE_KEYS)
    return points.withColumn("id", F.col("id_base") + F.col("seq")).select(
        *LOADED_TRACKPOINTS.columns, *extra_cols
    )


def file_rejects(files: DataFrame) -> DataFrame:
    """Build reject rows for files that are skipped or whose points are discarded; ``line_no`` is null."""
    content_errors = F.array(
        F.when(F.col("start_date_time").isNull(), "no_valid_time"),
        F.when(F.col("is_malformed"), "points_discarded"),
    )
    reasons = F.when(F.col("refusal").isNotNull(), F.array("refusal")).otherwise(
        F.array_compact(content_errors)
    )
    return files.select(
        "user_id",
        "file_name",
        F.lit(None).cast("bigint").alias("line_no"),
        F.explode(reasons).alias("reason"),
    )


def line_rejects(lines: DataFrame) -> DataFrame:
    """Build reject rows for data lines without a valid timestamp."""
    reason = F.when(F.col("seq").isNotNull(), "bad_timestamp").otherwise("short_line")
    return lines.filter("line_no IS NOT NULL AND date_time IS NULL").select(
        *FILE_KEYS, "line_no", reason.alias("reason")
    )


@dataclass(frozen=True)
class TrackScan:
    """The parsed lines and per-file validation summaries from one scan of a delivery."""

    lines: DataFrame
    files: DataFrame

    def activities(self, *extra_cols: str) -> DataFrame:
        return build_activities(self.files, *extra_cols)

    def trackpoints(self, *extra_cols: str, after_id: int = 0) -> DataFrame:
        return build_trackpoints(
            self.lines,
            with_point_ids(filter_valid_files(self.files), after_id),
            *extra_cols,
        )

    def rejects(self) -> DataFrame:
        return file_rejects(self.files).unionByName(line_rejects(self.lines))


@contextmanager
def scan_tracks(lines: DataFrame) -> Iterator[TrackScan]:
    """Persist the output of ``parse_lines`` for the duration of the context, so all tables in a load can reuse it."""
    with scratch_tables(lines.sparkSession, "lines") as persist:
        lines = persist(lines)
        yield TrackScan(lines, materialize(judge_files(lines)))
