"""Check that models beat their baselines on held-out data, avoid data leakage and handle insufficient data."""

import itertools
import math
import random
import statistics
from collections import Counter, defaultdict
from operator import attrgetter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.building import at, offset
from tests.comparing import assert_same_rows, fetch_rows
from trailmill.learning import (
    demand,
    durations,
    modes,
    owners,
    recommendations,
    trip_ends,
)
from trailmill.plans.shared_sql import VALID_POINTS_CTE, USER_POINTS_CTE, cell, km
from trailmill.sources.store import Store

TRIPS_SQL = f"""WITH {VALID_POINTS_CTE}, trips AS (
    SELECT t.*, lower(transportation_mode) AS mode, count(*) AS points, count(date_time) AS timed_points
    FROM activities t JOIN located ON activity_id = t.id GROUP BY ALL
)"""


def accuracy(rows):
    return statistics.mean(row.known_mode == row.predicted_mode for row in rows)


def majority_class_share(rows):
    return max(Counter(row.known_mode for row in rows).values()) / len(rows)


def replaced(df, column, condition, value):
    return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))


def test_held_out_modes_do_not_influence_predictions(spark, sample_dir):
    store = Store(spark, sample_dir)
    perturbed_df = replaced(
        store.activities, "transportation_mode", F.col("id") % 5 == 0, "rocket"
    ).repartition(2)
    predictions_df, rerun_df = (
        modes.predict_activity_modes(df, store.points)[0]
        for df in (store.activities, perturbed_df)
    )
    assert_same_rows(
        predictions_df.drop("known_mode").collect(),
        rerun_df.drop("known_mode").collect(),
    )


def test_duration_model_beats_median_baseline_and_ignores_held_out_end_times(
    spark, large_dir
):
    store = Store(spark, large_dir)
    predictions_df, metrics_df = durations.predict_durations(
        store.activities, store.points
    )
    _, mae, baseline_mae = metrics_df.first()
    rows = predictions_df.collect()
    assert mae == pytest.approx(
        statistics.mean(abs(row.actual_seconds - row.predicted_seconds) for row in rows)
    )
    assert mae <= 0.93 * baseline_mae

    is_held_out = (F.col("id") % 5 == 0) & (
        F.col("start_date_time") < F.col("end_date_time")
    )
    perturbed_df = replaced(
        store.activities,
        "end_date_time",
        is_held_out,
        F.expr("end_date_time + INTERVAL 9 HOURS"),
    )
    rerun_df = durations.predict_durations(perturbed_df, store.points)[0]
    assert_same_rows(
        rerun_df.drop("actual_seconds").collect(),
        predictions_df.drop("actual_seconds").collect(),
    )


def test_destination_model_beats_last_point_baseline_and_ignores_unseen_points(
    spark, sample_dir
):
    store = Store(spark, sample_dir)
    tracks = brute_force.read_tracks(sample_dir)
    rows = trip_ends.predict_destinations(store.activities, store.points)[0].collect()
    held_out = [tracks[row.activity_id] for row in rows]
    baseline_m = statistics.median(
        brute_force.metres(track[len(track) // 2 - 1], track[-1]) for track in held_out
    )
    assert statistics.median(row.error_km for row in rows) * 1000 <= 0.25 * baseline_m

    unseen_ids = ",".join(
        str(point.id) for track in held_out for point in track[len(track) // 2 :]
    )
    perturbed_df = replaced(store.points, "lat", F.expr(f"id IN ({unseen_ids})"), 1.0)
    rerun_rows = trip_ends.predict_destinations(store.activities, perturbed_df)[
        0
    ].collect()
    get_prediction = attrgetter("activity_id", "predicted_lat", "predicted_lon")
    assert_same_rows(map(get_prediction, rerun_rows), map(get_prediction, rows))


def test_owner_model_beats_majority_baseline_and_ignores_held_out_owners(
    spark, sample_dir
):
    store = Store(spark, sample_dir)
    predictions_df, metrics_df = owners.predict_owners(store.activities, store.points)
    held_out = predictions_df.dropna(subset="known_user_id").collect()
    hit_rate = statistics.mean(
        row.known_user_id == row.predicted_user_id for row in held_out
    )
    assert metrics_df.first()[:2] == (len(held_out), pytest.approx(hit_rate))
    assert hit_rate >= metrics_df.first().baseline_accuracy + 0.4 and all(
        0 <= row.confidence <= 1 for row in held_out
    )

    perturbed_df = replaced(
        store.activities, "user_id", F.col("id") % 5 == 0, "somebody else"
    )
    rerun_df = owners.predict_owners(perturbed_df, store.points.repartition(2))[0]
    assert_same_rows(
        rerun_df.drop("known_user_id").collect(),
        predictions_df.drop("known_user_id").collect(),
    )


def test_recommendations_exclude_visited_places_and_beat_popularity_baseline(
    spark, large_dir
):
    store = Store(spark, large_dir)
    train_places = defaultdict(set)
    held_out_visits = set()
    visits_sql = f"""WITH {USER_POINTS_CTE} SELECT DISTINCT user_id, place_id, activity_id % 5 = 0 FROM owned p JOIN places c
        ON c.lat BETWEEN p.lat - 0.03 AND p.lat + 0.03 WHERE isfinite(radius_m) AND 1000 * {km("p", "c")} <= radius_m"""
    for user, place, is_held_out in fetch_rows(large_dir, visits_sql):
        if is_held_out:
            held_out_visits.add((user, place))
        else:
            train_places[user].add(place)
    recommendations_df, metrics_df = recommendations.recommend(
        store.activities, store.points, store.places
    )
    rows = recommendations_df.collect()
    assert sorted(row[:2] for row in rows) == sorted(
        itertools.product(train_places, range(1, 11))
    )
    assert all(
        row.place_id not in train_places[row.user_id]
        and row.is_hit == (row[0:3:2] in held_out_visits)
        for row in rows
    )

    visitor_counts = Counter(
        place for visited in train_places.values() for place in visited
    )
    popular_places = sorted(
        visitor_counts, key=lambda place: (-visitor_counts[place], place)
    )
    baseline = [
        (user, place)
        for user, visited in train_places.items()
        for place in [p for p in popular_places if p not in visited][:10]
    ]
    hits = sum(row.is_hit for row in rows)
    baseline_hits = len(held_out_visits.intersection(baseline))
    assert metrics_df.first() == (hits, baseline_hits) and hits >= 1.3 * baseline_hits


def test_demand_model_beats_constant_rate_baseline_and_ignores_trips_after_cutoff(
    spark, large_dir
):
    store = Store(spark, large_dir)
    forecasts_df, metrics_df = demand.forecast_demand(store.activities, store.points)
    trip_starts_sql = f"""WITH {VALID_POINTS_CTE} SELECT {cell("arg_min(lat, p.id)", 10)}, {cell("arg_min(lon, p.id)", 10)},
        date_trunc('hour', min(start_date_time)) FROM activities t JOIN located p ON activity_id = t.id
        WHERE start_date_time IS NOT NULL GROUP BY t.id"""
    trip_counts = Counter(fetch_rows(large_dir, trip_starts_sql))
    hours = [at(3600 * hour, demand.CUTOFF) for hour in range(92 * 24)]
    areas = {start[:2] for start in trip_counts if start[2] < hours[0]}
    rows = forecasts_df.collect()
    assert {row[:3]: row.actual_trips for row in rows} == {
        (*area, hour): trip_counts[*area, hour] for area in areas for hour in hours
    }
    assert all(0 < row.predicted_trips < math.inf for row in rows)
    assert metrics_df.first().deviance <= 0.94 * metrics_df.first().baseline_deviance

    train_df = store.activities.filter(F.col("start_date_time") < demand.CUTOFF)
    rerun_df = demand.forecast_demand(train_df, store.points)[0]
    assert_same_rows(
        rerun_df.drop("actual_trips").collect(),
        forecasts_df.drop("actual_trips").collect(),
    )


def simulate_drive(rng, waypoints, start_seconds, metres_per_second=10.0):
    """Generate GPS points about every 40 metres along straight legs, with a few metres of noise."""
    points, seconds = [], start_seconds
    for a, b in itertools.pairwise(np.array(waypoints, dtype=float)):
        point_count = round(np.linalg.norm(b - a) / 40)
        for fraction in (np.arange(point_count) + rng.random()) / point_count:
            north, east = a + (b - a) * fraction
            seconds += 40 / metres_per_second
            points.append(
                (
                    *offset(north + rng.gauss(0, 3), east + rng.gauss(0, 3)),
                    at(round(seconds)),
                )
            )
    return points


def count_components(edges):
    neighbours = defaultdict(list)
    for a, b, _ in edges:
        neighbours[a].append(b)
        neighbours[b].append(a)
    return len(set(brute_force.components(list(neighbours), neighbours).values()))
