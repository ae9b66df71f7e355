"""Forecast the number of trips that start in each area and hour.

The forecast is a product of three factors: the overall trip rate, weighted toward recent trips by exponential decay;
the area's share of all trips; and hour-of-week seasonality, smoothed toward the daily profile where data is sparse.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trailmill.functions.clock import SECONDS_PER_HOUR, moment, seconds_between
from trailmill.functions.columns import sum_or_zero
from trailmill.functions.grid import CELL_COLUMNS, position_to_cell
from trailmill.operators.steps import rename_to_activity_id, get_trip_endpoints
from trailmill.scaling.scratch import materialize

CUTOFF = "2011-10-01 00:00:00"
HORIZON_DAYS = 92
AREA_DIGITS = 1
_DAY, _WEEK = 24, 168
# Decay time constant: a trip this many hours before the cutoff has weight 1 / e in the overall rate.
_DECAY_HOURS = 365 * _DAY
# Prior strength: an hour of the week needs about this many trips to carry the same weight as its hour-of-day prior.
_PRIOR_TRIPS = 10


def forecast_demand(
    activities: DataFrame,
    points: DataFrame,
    cutoff: str = CUTOFF,
    horizon_days: int = HORIZON_DAYS,
) -> tuple[DataFrame, DataFrame]:
    """Return actual and predicted trips by area and hour from the cutoff on, and evaluation metrics.

    The metrics compare the Poisson deviance of the forecast with that of a constant-rate baseline.
    """
    starts = get_trip_endpoints(points).join(
        rename_to_activity_id(activities).dropna(subset="start_date_time"),
        "activity_id",
    )
    hours_since_cutoff = (
        seconds_between(moment(cutoff), "start_date_time") / SECONDS_PER_HOUR
    )
    starts = starts.withColumns(position_to_cell(AREA_DIGITS, "start_lat", "start_lon"))
    trips = materialize(
        starts.select(
            *CELL_COLUMNS,
            hours_since_cutoff.alias("hours"),
            F.floor(hours_since_cutoff).alias("hour"),
        )
    )
    train_df = trips.filter("hours < 0")
    total_trips, span_hours, decayed_count = train_df.agg(
        F.count("*"), -F.min("hours"), F.sum(F.exp(trips.hours / _DECAY_HOURS))
    ).first()
    hourly_rate = (
        (decayed_count + 0.5) / (_DECAY_HOURS * -math.expm1(-span_hours / _DECAY_HOURS))
        if total_trips
        else 0.0
    )

    seasonal_factor = F.lit(_weekly_profile(train_df))[
        (F.col("hour") % _WEEK).cast("int")
    ]
    actual_counts = (
        trips.filter("hours >= 0")
        .groupBy(*CELL_COLUMNS, "hour")
        .agg(F.count("*").alias("actual"))
    )
    forecasts = materialize(
        train_df.groupBy(*CELL_COLUMNS)
        .count()
        .withColumn(
            "hour",
            F.explode(
                F.sequence(F.lit(0).cast("bigint"), F.lit(horizon_days * _DAY - 1))
            ),
        )
        .join(actual_counts, [*CELL_COLUMNS, "hour"], "left")
        .select(
            *CELL_COLUMNS,
            (moment(cutoff) + F.col("hour").cast("interval hour")).alias("hour_start"),
            F.zeroifnull("actual").alias("actual_trips"),
            (hourly_rate * F.col("count") / total_trips * seasonal_factor).alias(
                "predicted_trips"
            ),
            (F.col("count") / span_hours).alias("flat_trips"),
        )
    )
    metrics = forecasts.agg(
        sum_or_zero("actual_trips").alias("actual_trips"),
        _poisson_deviance("predicted_trips").alias("deviance"),
        _poisson_deviance("flat_trips").alias("baseline_deviance"),
    )
    return forecasts.drop("flat_trips"), metrics


def _weekly_profile(train_df: DataFrame) -> list[float]:
    """Return a positive seasonal factor for each hour of the week, starting at the cutoff and normalised to mean 1."""
    counts_by_hour = dict(
        train_df.groupBy(F.pmod("hour", F.lit(_WEEK))).count().collect()
    )
    hour_of_week_counts = np.array(
        [counts_by_hour.get(hour, 0) for hour in range(_WEEK)]
    )
    hour_of_day_counts = hour_of_week_counts.reshape(-1, _DAY).sum(axis=0) + 1
    smoothed_counts = hour_of_week_counts + _PRIOR_TRIPS * np.resize(
        hour_of_day_counts / hour_of_day_counts.mean(), _WEEK
    )
    return (smoothed_counts / smoothed_counts.mean()).tolist()


def _poisson_deviance(prediction_col: str) -> Column:
    actual = F.col("actual_trips")
    log_term = F.when(
        actual > 0, actual * F.log(actual / F.col(prediction_col))
    ).otherwise(0)
    return 2 * F.sum(log_term - actual + F.col(prediction_col))
