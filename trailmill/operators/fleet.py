"""Minimum taxi fleet needed to serve all of a day's trips (Vazifeh et al., 2018)."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmill.functions import arrays
from trailmill.functions.clock import SECONDS_PER_HOUR, epoch_seconds
from trailmill.operators.steps import rename_to_activity_id, get_trip_endpoints
from trailmill.scaling.components import connected_components
from trailmill.scaling.matching import maximum_matching
from trailmill.scaling.scratch import materialize
from trailmill.scaling.sequences import OrderedGroups

DEADHEAD_KMH = 30.0
TRIPS_PER_TASK = 8_000


def plan_fleet(
    activities: DataFrame,
    points: DataFrame,
    kmh: float = DEADHEAD_KMH,
    trips_per_task: int = TRIPS_PER_TASK,
) -> DataFrame:
    """Assign a taxi to each activity with a positive duration and a valid point.

    Returns ``(activity_id, service_date, fleet_size, taxi_no, trip_no)``.

    Two trips on the same date can be chained if a taxi driving in a straight line gets from the end of one to the
    start of the other in time. Each link saves a taxi, so a maximum matching gives the minimum fleet. The fleet size
    is exact; ``trips_per_task`` may affect which optimal schedule is returned.
    """
    if not kmh > 0:
        raise ValueError(f"The speed must be positive, not {kmh}")
    trip_times = rename_to_activity_id(activities).filter(
        F.col("end_date_time") > F.col("start_date_time")
    )
    trip_times = trip_times.select(
        "activity_id",
        F.col("start_date_time").cast("date").alias("service_date"),
        *(
            epoch_seconds(f"{prefix}_date_time").alias(f"{prefix}_second")
            for prefix in ("start", "end")
        ),
    )
    trips = materialize(
        trip_times.join(get_trip_endpoints(points), "activity_id").withColumnRenamed(
            "activity_id", "id"
        )
    )
    matching = maximum_matching(
        trips, "service_date", partial(_can_chain_trips, kmh=kmh), trips_per_task
    )

    assignments = trips.join(
        connected_components(matching.toDF("a", "b")).toDF("id", "taxi"), "id", "left"
    )
    assignments = materialize(
        assignments.select(
            "id", "service_date", "start_second", F.coalesce("taxi", "id").alias("taxi")
        )
    )
    taxis = assignments.filter(F.col("id") == F.col("taxi")).select(
        "service_date", "taxi"
    )
    # Number taxis by a dense key rather than the sparse ids, so that a busy day's fleet can be split into blocks.
    taxis = materialize(
        taxis.orderBy("taxi").withColumn("place", F.monotonically_increasing_id())
    )
    fleets = OrderedGroups.measure(taxis, ["service_date"], "place")
    taxis = fleets.with_totals(
        fleets.with_position(taxis, "taxi_no"), {"fleet_size": F.count("*")}
    )
    # Each trip lasts at least one second, which bounds the size of a taxi's window partition.
    trip_no = F.row_number().over(Window.partitionBy("taxi").orderBy("start_second"))
    return assignments.join(taxis.drop("service_date"), "taxi").select(
        F.col("id").alias("activity_id"),
        "service_date",
        *(F.col(name).cast("int") for name in ("fleet_size", "taxi_no")),
        trip_no.alias("trip_no"),
    )


def _can_chain_trips(
    earlier: pd.DataFrame, later: pd.DataFrame, kmh: float
) -> np.ndarray:
    end_lat, end_lon, end_second = (
        earlier[f"end_{name}"].to_numpy()[:, None] for name in ("lat", "lon", "second")
    )
    start_lat, start_lon, start_second = (
        later[f"start_{name}"].to_numpy() for name in ("lat", "lon", "second")
    )
    travel_hours = (
        arrays.distance_m(end_lat, end_lon, start_lat, start_lon) / 1000 / kmh
    )
    return start_second - end_second >= travel_hours * SECONDS_PER_HOUR
