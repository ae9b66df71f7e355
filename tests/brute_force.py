"""Brute-force reference implementations of jobs that cannot be expressed in SQL."""

import itertools
import math
from collections import Counter, defaultdict, namedtuple

import numpy as np

from tests.comparing import query

RADIUS_M = 6_371_008.8
Point = namedtuple("Point", "id lat lon time")


def read_tracks(data_dir, timed=False):
    """Return the valid points of each activity, ordered by id."""
    rows = query(
        data_dir,
        "SELECT activity_id, id, lat, lon, date_time FROM trackpoints WHERE activity_id IS NOT NULL"
        " AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 ORDER BY id",
    ).fetchall()
    tracks = defaultdict(list)
    for activity_id, *point in rows:
        if point[-1] or not timed:
            tracks[activity_id].append(Point(*point))
    return tracks


def metres(a, b):
    dlat = math.radians(b.lat - a.lat)
    dlon = math.radians(b.lon - a.lon)
    cos_product = math.cos(math.radians(a.lat)) * math.cos(math.radians(b.lat))
    return (
        2
        * RADIUS_M
        * math.asin(
            math.sqrt(
                min(math.sin(dlat / 2) ** 2 + cos_product * math.sin(dlon / 2) ** 2, 1)
            )
        )
    )


def cell(point, scale):
    return round(point.lat * scale), round(point.lon * scale)


def find_stay_points(data_dir, radius_m, min_seconds):
    for activity_id, track in read_tracks(data_dir, timed=True).items():
        while track:
            run = list(
                itertools.takewhile(
                    lambda point: metres(track[0], point) <= radius_m, track
                )
            )
            if (run[-1].time - run[0].time).total_seconds() >= min_seconds:
                yield activity_id, run[0].id, run[-1].id, len(run), run[0].time, run[
                    -1
                ].time
                track = track[len(run) :]
            else:
                track = track[1:]


def _to_unit_vector(point):
    lat = math.radians(point.lat)
    lon = math.radians(point.lon)
    return np.array(
        [math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)]
    )


def metres_to_arc(point, start, end):
    p, a, b = map(_to_unit_vector, (point, start, end))
    if metres(start, end) > 1e-3:
        tangent = (b - a) - ((b - a) @ a) * a
        tangent /= np.linalg.norm(tangent)
        if 0 <= math.atan2(p @ tangent, p @ a) * RADIUS_M <= metres(start, end):
            return abs(math.asin(p @ np.cross(a, tangent))) * RADIUS_M
    return min(metres(point, start), metres(point, end))


def douglas_peucker_size(track, tolerance_m):
    size = min(len(track), 2)
    segments = [(0, len(track) - 1)]
    while segments:
        first, last = segments.pop()
        deviations = [
            (metres_to_arc(track[i], track[first], track[last]), i)
            for i in range(first + 1, last)
        ]
        if deviations and max(deviations)[0] > tolerance_m:
            size += 1
            segments += [(first, max(deviations)[1]), (max(deviations)[1], last)]
    return size


def components(nodes, neighbours):
    """Map each node to the minimum node id in its connected component."""
    component_ids = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            node = stack.pop()
            if node in nodes and node not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids


def density_clusters(data_dir, radius_m, min_points):
    endpoints = {
        activity_id: track[-1] for activity_id, track in read_tracks(data_dir).items()
    }
    neighbours = {
        a: [b for b in endpoints if metres(endpoints[a], endpoints[b]) <= radius_m]
        for a in endpoints
    }
    clusters = components(
        {a for a in endpoints if len(neighbours[a]) >= min_points}, neighbours
    )
    return [
        (
            a,
            a in clusters,
            min((clusters[b] for b in neighbours[a] if b in clusters), default=None),
        )
        for a in endpoints
    ]


def hits_scores(data_dir, iterations):
    owners = dict(
        query(
            data_dir, "SELECT id, user_id FROM activities WHERE user_id IS NOT NULL"
        ).fetchall()
    )
    edges = {
        (owners[a], cell(point, 100))
        for a, track in read_tracks(data_dir).items()
        if a in owners
        for point in track
    }

    def propagate_scores(scores, directed_edges):
        sums = Counter()
        for src, dst in directed_edges:
            sums[dst] += scores[src]
        total = sums.total()
        return {dst: score / total for dst, score in sums.items()}

    user_scores, cell_scores = {user: 1.0 for user, _ in edges}, {}
    for _ in range(iterations):
        cell_scores = propagate_scores(user_scores, edges)
        user_scores = propagate_scores(cell_scores, map(reversed, edges))
    return [
        ("user", user, None, None, score) for user, score in user_scores.items()
    ] + [("cell", None, *grid_cell, score) for grid_cell, score in cell_scores.items()]


def travel_times(data_dir, source, scale=100):
    edge_durations = defaultdict(list)
    for track in read_tracks(data_dir, timed=True).values():
        visits = [
            (grid_cell, next(run).time)
            for grid_cell, run in itertools.groupby(
                track, lambda point: cell(point, scale)
            )
        ]
        for (src, src_time), (dst, dst_time) in itertools.pairwise(visits):
            if dst_time > src_time:
                edge_durations[src, dst].append(
                    int((dst_time - src_time).total_seconds())
                )
    edge_costs = {
        edge: sorted(seconds)[(len(seconds) - 1) // 2]
        for edge, seconds in edge_durations.items()
    }
    shortest_times, improved = {source: 0}, True
    while improved:
        improved = False
        for (src, dst), cost in edge_costs.items():
            if shortest_times.get(src, math.inf) + cost < shortest_times.get(
                dst, math.inf
            ):
                shortest_times[dst], improved = shortest_times[src] + cost, True
    return [(*grid_cell, seconds) for grid_cell, seconds in shortest_times.items()]


def route_similarities(data_dir, min_cells=10):
    """Return the Jaccard similarity of each pair of routes that share a grid cell."""
    routes = {
        a: {cell(point, 1000) for point in track}
        for a, track in read_tracks(data_dir).items()
    }
    activities_by_cell = defaultdict(list)
    for activity_id, route in routes.items():
        for grid_cell in route if len(route) >= min_cells else ():
            activities_by_cell[grid_cell].append(activity_id)
    overlap_counts = Counter(
        pair
        for ids in activities_by_cell.values()
        for pair in itertools.permutations(ids, 2)
    )
    return {
        (a, b): count / (len(routes[a]) + len(routes[b]) - count)
        for (a, b), count in overlap_counts.items()
    }
