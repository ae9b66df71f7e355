"""General-purpose column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def floor_div(value: ColumnOrName, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. The result is exact for every 64-bit value."""
    value = to_column(value)
    return F.call_function("div", value, F.lit(divisor)) - (value % divisor < 0).cast(
        "bigint"
    )


def rounded_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """Return the ratio of two integers rounded half away from zero, or null if the denominator is zero.

    Uses decimal arithmetic because floating-point error can cause ties to round the wrong way.
    """
    ratio = F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    )
    return F.round(ratio, digits).cast("double")


def is_finite(value: ColumnOrName) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    return F.abs(value) < float("inf")


def sum_or_zero(value: ColumnOrName) -> Column:
    return F.coalesce(F.sum(value), F.lit(0))


def first_non_null(value: ColumnOrName, order: ColumnOrName) -> Column:
    """Return the first non-null value in a group, ordered by ``order``."""
    return F.min_by(value, F.when(to_column(value).isNotNull(), to_column(order)))


def last_non_null(value: ColumnOrName, order: ColumnOrName) -> Column:
    """Return the last non-null value in a group, ordered by ``order``."""
    return F.max_by(value, F.when(to_column(value).isNotNull(), to_column(order)))


def set_digest(*cols: ColumnOrName) -> Column:
    """Aggregate a set of distinct rows into an order-independent 240-bit fingerprint.

    Combines the rows' SHA-256 hashes with XOR, so sets of any size can be compared without
    collecting them on one node.
    """
    row_hash = F.sha2(F.to_json(F.struct(*cols)), 256)
    words = (
        F.conv(F.substring(row_hash, 1 + 15 * index, 15), 16, 10).cast("bigint")
        for index in range(4)
    )
    return F.array(*(F.bit_xor(word) for word in words))
