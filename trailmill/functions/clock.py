"""Arithmetic on GPS logger timestamps, which are timezone-naive and independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trailmill.functions.columns import ColumnOrName, to_column

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
UNIX_EPOCH = "1970-01-01"
# Epoch of the fractional day numbers written by GPS loggers.
DAY_COUNT_EPOCH = "1899-12-30"


def moment(text: str) -> Column:
    return F.lit(text).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of whole seconds from ``start`` to ``end``."""
    return (to_column(end) - to_column(start)).cast("bigint")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    return seconds_between(moment(UNIX_EPOCH), timestamp)


def from_epoch_seconds(seconds: ColumnOrName) -> Column:
    return moment(UNIX_EPOCH) + to_column(seconds).cast("interval second")


def day_number(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to the fractional day number used by GPS loggers."""
    return seconds_between(moment(DAY_COUNT_EPOCH), timestamp) / SECONDS_PER_DAY


def in_year(ts: ColumnOrName, year: int) -> Column:
    """Return a range predicate for the year. Unlike ``year(ts)``, it can be pushed down to the Parquet scan."""
    return (to_column(ts) >= moment(f"{year:04d}-01-01")) & (
        to_column(ts) < moment(f"{year + 1:04d}-01-01")
    )
