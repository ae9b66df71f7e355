"""Periodicity detection using a periodogram of each user's irregularly spaced trip start times."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmill.functions.clock import SECONDS_PER_HOUR, moment, seconds_between

HOURS_PER_WEEK = 168
# Periods of one week, half a week and so on down to six hours, including the 24-hour and 12-hour cycles.
HARMONICS = 28
_REFERENCE_MONDAY = "1970-01-05"


def find_dominant_periods(
    activities: DataFrame, harmonics: int = HARMONICS
) -> DataFrame:
    """Find each user's strongest period among the harmonics of one week, breaking ties by longest period.

    ``strength`` is 1 if all trips start at the same phase and near 0 if they are dispersed. ``peak_hour`` is the mean
    phase in hours from Monday 00:00. ``chance`` is the Rayleigh test p-value against uniformly random start times,
    corrected for the number of harmonics tested. Trips with a null user or start time are excluded.
    """
    week_s = HOURS_PER_WEEK * SECONDS_PER_HOUR
    phase = F.pmod(
        seconds_between(moment(_REFERENCE_MONDAY), "start_date_time")
        * F.col("harmonic"),
        week_s,
    ) * (math.tau / week_s)
    period = HOURS_PER_WEEK / F.col("harmonic")
    n_trips = F.col("trip_count")
    cycle = F.struct(
        F.round(F.hypot("cos", "sin"), 9).alias("strength"),
        period.alias("period_hours"),
        (F.pmod(F.round(F.atan2("sin", "cos") / math.tau, 9), 1) * period).alias(
            "peak_hour"
        ),
    )
    resultant = n_trips * F.col("strength")
    p_value = F.exp(
        F.sqrt(1 + 4 * n_trips + 4 * (n_trips - resultant) * (n_trips + resultant))
        - (1 + 2 * n_trips)
    )
    return (
        activities.dropna(subset=["user_id", "start_date_time"])
        .withColumn("harmonic", F.explode(F.sequence(F.lit(1), F.lit(harmonics))))
        .groupBy("user_id", "harmonic")
        .agg(
            F.count("*").alias("trip_count"),
            F.avg(F.cos(phase)).alias("cos"),
            F.avg(F.sin(phase)).alias("sin"),
        )
        .groupBy("user_id", "trip_count")
        .agg(F.max(cycle).alias("cycle"))
        .select(
            "user_id",
            "trip_count",
            "cycle.period_hours",
            "cycle.peak_hour",
            "cycle.strength",
        )
        .withColumn("chance", 1 - F.pow(1 - p_value, harmonics))
    )
