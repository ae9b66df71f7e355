"""Tests that recommendations match a pure Python reference regardless of how users are partitioned."""

import random
import re
from collections import Counter

import pytest

from tests.building import TrackDataBuilder, at
from trailmill.learning import recommendations
from trailmill.session import session_settings
from trailmill.sources.store import Store


@pytest.mark.parametrize("broadcast_rows", [0, 500_000])
def test_partitions_scale_with_score_count_without_changing_results(
    spark, tmp_path, checkpoint_plans, broadcast_rows
):
    rng = random.Random(1)
    builder = TrackDataBuilder()
    places = range(30)
    places_by_user = {
        str(user): rng.sample(places, rng.randint(1, 6)) for user in range(40)
    }
    for i, (user, visited) in enumerate(places_by_user.items()):
        builder.add(5 * i + 1, user, [(float(place), 0.0, at(0)) for place in visited])
    store = Store(
        spark,
        builder.write(
            tmp_path, places=[(place, "", float(place), 0.0, 100.0) for place in places]
        ),
    )
    cooccurrences = Counter(
        (a, b) for visited in places_by_user.values() for a in visited for b in visited
    )
    expected = []
    for user, visited in places_by_user.items():
        scores = {
            b: sum(
                10**6 * cooccurrences[a, b] // (cooccurrences[a, a] + 1)
                for a in visited
            )
            for b in places
            if b not in visited
        }
        top_places = sorted(
            scores,
            key=lambda place: (-scores[place], -cooccurrences[place, place], place),
        )[:10]
        expected += [
            (user, rank, place, False) for rank, place in enumerate(top_places, 1)
        ]

    plans = checkpoint_plans(recommendations)
    limits = {
        "spark.trailmill.maxTaskScores": 200,
        "spark.trailmill.maxBroadcastRows": broadcast_rows,
    }
    with session_settings(spark, limits):
        recommendations_df, _ = recommendations.recommend(
            store.activities, store.points, store.places
        )
    assert sorted(recommendations_df.collect()) == sorted(expected)
    score_count = sum(
        cooccurrences[a, b] > 0
        for visited in places_by_user.values()
        for a in visited
        for b in places
    )
    assert (
        max(map(int, re.findall(r"hashpartitioning\(user_id#\d+, (\d+)\)", plans[-1])))
        >= score_count / 200
        > 8
    )
