"""Column expressions for activity and step metrics.

A step is a row containing a track point and the preceding point's values in ``prev_*`` columns.
A metric is null when either endpoint lacks a valid input, so it never spans an invalid point.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmill.functions.clock import SECONDS_PER_HOUR, seconds_between
from trailmill.functions.columns import ColumnOrName, to_column
from trailmill.functions.geo import distance_km, is_valid_position

# GPS loggers record altitude in feet and use this sentinel when it is missing.
UNKNOWN_ALTITUDE = -777
METERS_PER_FOOT = 0.3048
# An interval of at least this many seconds between points is a recording gap.
GAP_SECONDS = 300
# Speeds below the first threshold count as stationary; speeds above the second indicate a position error.
STANDING_KMH, IMPOSSIBLE_KMH = 2.0, 1_200.0


def normalize_mode(mode: ColumnOrName = "transportation_mode") -> Column:
    """Lowercase a transportation mode for comparison in reports, preserving whitespace and accents."""
    return F.lower(mode)


def duration_seconds() -> Column:
    """Return an activity's signed duration in seconds."""
    return seconds_between("start_date_time", "end_date_time")


def altitude_or_null(altitude: ColumnOrName = "altitude") -> Column:
    """Return the altitude in feet, or null if unknown. Casts to bigint to avoid overflow on subtraction."""
    return F.when(
        to_column(altitude) != UNKNOWN_ALTITUDE, to_column(altitude).cast("bigint")
    )


def step_km() -> Column:
    both_valid = is_valid_position("prev_lat", "prev_lon") & is_valid_position()
    return F.when(both_valid, distance_km("prev_lat", "prev_lon", "lat", "lon"))


def step_seconds() -> Column:
    return seconds_between("prev_date_time", "date_time")


def step_altitude_gain_feet() -> Column:
    """Return a step's altitude gain in feet, or 0 for a descent."""
    delta = altitude_or_null() - altitude_or_null("prev_altitude")
    return F.when(delta < 0, 0).otherwise(delta)


def has_speed() -> Column:
    """Return whether a step has two valid positions and a positive duration below the recording gap threshold."""
    return (
        is_valid_position("prev_lat", "prev_lon")
        & is_valid_position()
        & step_seconds().between(1, GAP_SECONDS - 1)
    )


def step_kmh() -> Column:
    return F.when(
        has_speed(),
        distance_km("prev_lat", "prev_lon", "lat", "lon")
        / step_seconds()
        * SECONDS_PER_HOUR,
    )
