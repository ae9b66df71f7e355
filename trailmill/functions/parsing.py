"""Parsing expressions for track and label files. Malformed input yields null instead of failing the job."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmill.functions.columns import ColumnOrName, to_column

# Track file layout: directory, extension, header length and the index of each comma-separated field.
TRACK_FOLDER = "Trajectory"
TRACK_SUFFIX = ".plt"
TRACK_HEADER_LINES = 6
RECORD_FIELDS = {
    "lat": 0,
    "lon": 1,
    "unused": 2,
    "altitude": 3,
    "date_days": 4,
    "date": 5,
    "time": 6,
}
# Label file layout: file name, header length and the index of each tab-separated field.
LABEL_FILE = "labels.txt"
LABEL_HEADER_LINES = 1
LABEL_FIELDS = {"start": 0, "end": 1, "mode": 2}

ASCII_SPACE = " \t\n\x0b\f\r"

# Spark's casts accept more than the formats allow ("1.5d", "10:11"), so validate with regexes
# first. Possessive quantifiers keep matching time linear on very long lines.
_NUMBER = r"\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+"
_YEAR = r"(?!0000)\d{4}"
_TIME_OF_DAY = r"\d\d?:\d\d?:\d\d?"
_DATE_AND_TIME = rf"{_YEAR}-\d\d?-\d\d?\s*+,\s*+{_TIME_OF_DAY}(?:,|\s*+\z)"
_VALID_RECORD = rf"^{_NUMBER},{_NUMBER},[^,]*+,{_NUMBER},{_NUMBER},{_DATE_AND_TIME}"
_RECORD_WITH_VALID_TIME = rf"^(?:[^,]*+,){{5}}{_DATE_AND_TIME}"
_LABEL_TIME = rf"^{_YEAR}/\d\d?/\d\d?\s++{_TIME_OF_DAY}\z"


def strip(text: ColumnOrName) -> Column:
    return F.btrim(text, F.lit(ASCII_SPACE))


def split_lines(text: Column) -> Column:
    """Split text on LF, CRLF or CR. A trailing line ending does not produce an extra empty line."""
    normalized = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    lines = F.split(normalized, "\n")
    return F.slice(lines, 1, F.size(lines) - normalized.endswith("\n").cast("int"))


def is_track_file(file_name: ColumnOrName = "file_name") -> Column:
    return to_column(file_name).endswith(TRACK_SUFFIX)


def activity_id(
    user_id: ColumnOrName = "user_id", file_name: ColumnOrName = "file_name"
) -> Column:
    """Concatenate the user id and file stem into a bigint. Return null on non-digit characters or overflow."""
    digits = F.concat(
        user_id, F.left(file_name, F.length(file_name) - len(TRACK_SUFFIX))
    )
    return F.when(digits.rlike(r"^\d++\z"), digits.try_cast("bigint"))


def is_record(line: ColumnOrName) -> Column:
    """Return whether a track line has all fields, without validating their values."""
    return to_column(line).rlike(rf"^(?:[^,]*+,){{{len(RECORD_FIELDS) - 1}}}")


def split_record_fields(line: ColumnOrName) -> Column:
    """Split a track line into fields, leaving any text after the last expected field unsplit."""
    return F.split(line, ",", len(RECORD_FIELDS) + 1)


def parse_record_number(fields: ColumnOrName, field_name: str) -> Column:
    return F.get(fields, RECORD_FIELDS[field_name]).try_cast("double")


def is_well_formed(line: ColumnOrName) -> Column:
    """Return whether a track line has four decimal numbers and a timestamp in the expected format."""
    return to_column(line).rlike(_VALID_RECORD)


def parse_record_time(
    line: ColumnOrName, fields: ColumnOrName, well_formed: ColumnOrName
) -> Column:
    """Parse a track line's ``year-month-day,hour:minute:second`` timestamp.

    Nearly all lines are well formed and unpadded, so they skip the fallback regex and whitespace trimming.
    """
    date, time = (F.get(fields, RECORD_FIELDS[name]) for name in ("date", "time"))
    timestamp = _coalesce_timestamps(
        F.concat_ws(" ", date, time), F.concat_ws(" ", strip(date), strip(time))
    )
    return F.when(
        to_column(well_formed) | to_column(line).rlike(_RECORD_WITH_VALID_TIME),
        timestamp,
    )


def parse_label_time(text: Column) -> Column:
    """Parse a label field's ``year/month/day hour:minute:second`` timestamp."""
    normalized = F.replace(text, F.lit("/"), F.lit("-"))
    return F.when(
        text.rlike(_LABEL_TIME),
        _coalesce_timestamps(normalized, F.regexp_replace(normalized, r"\s+", " ")),
    )


def _coalesce_timestamps(*candidates: Column) -> Column:
    return F.coalesce(*(text.try_cast("timestamp_ntz") for text in candidates))
