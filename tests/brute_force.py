"""Brute-force reference implementations of the geometric operators, and edge-case point sets for testing them."""

import itertools
import math
from fractions import Fraction

import numpy as np


def haversine_km(a, b) -> float:
    dlat = math.radians(b[0] - a[0])
    dlon = math.radians(b[1] - a[1])
    cos_lat_product = math.cos(math.radians(a[0])) * math.cos(math.radians(b[0]))
    haversine = math.sin(dlat / 2) ** 2 + cos_lat_product * math.sin(dlon / 2) ** 2
    return 2 * 6371.0088 * math.asin(math.sqrt(min(haversine, 1)))


def distance_matrix_km(points) -> np.ndarray:
    return np.array([[haversine_km(a, b) for b in points] for a in points])


def merges(points: dict) -> list[tuple]:
    """Return complete-linkage merge steps as (low ID, high ID, height, low members, high members) tuples."""
    ids = sorted(points)
    distances = distance_matrix_km([points[point_id] for point_id in ids])
    np.fill_diagonal(distances, np.inf)
    members = [[point_id] for point_id in ids]
    steps = []
    for _ in ids[1:]:
        low, high = divmod(int(distances.argmin()), len(ids))
        steps.append(
            (
                ids[low],
                ids[high],
                float(distances[low, high]),
                members[low],
                members[high],
            )
        )
        members[low] = members[low] + members[high]
        distances[low] = distances[:, low] = np.maximum(distances[low], distances[high])
        distances[high] = distances[:, high] = np.inf
    return steps


def hubs(points: dict, threshold_km: float) -> dict:
    """Map each point ID to its hub ID by cutting the complete-linkage dendrogram at ``threshold_km``."""
    hub_by_id = {point_id: point_id for point_id in points}
    for low_id, _, height, _, high_members in merges(points) if points else ():
        if height <= threshold_km:
            hub_by_id.update(dict.fromkeys(high_members, low_id))
    return hub_by_id


def cophenetic_correlation(points: dict) -> float | None:
    pairs = [
        (haversine_km(points[a], points[b]), height)
        for _, _, height, low, high in merges(points)
        for a in low
        for b in high
    ]
    if len(points) < 3 or any(len(set(distances)) == 1 for distances in zip(*pairs)):
        return None
    return float(np.corrcoef(np.array(pairs).T)[0, 1])


def connected_zones(points: dict, threshold_km: float) -> dict:
    """Map each point ID to the smallest ID in its connected component, linking points within ``threshold_km``."""
    ids, zone_by_id = sorted(points), {}
    adjacency = (
        distance_matrix_km([points[point_id] for point_id in ids]) <= threshold_km
    )
    for start, zone_id in enumerate(ids):
        stack = [start]
        while stack:
            node = stack.pop()
            if ids[node] not in zone_by_id:
                zone_by_id[ids[node]] = zone_id
                stack.extend(np.flatnonzero(adjacency[node]))
    return zone_by_id


def outline(points: list[tuple]) -> list[dict]:
    """Return the convex hull using gift wrapping in exact arithmetic, or all points if they enclose no area."""
    exact_points = {
        tuple(Fraction(repr(value)) for value in point): point for point in points
    }
    hull = [min(exact_points)]
    while len(exact_points) > 1:
        x, y = hull[-1]
        best = None
        for point in exact_points.keys() - {hull[-1]}:
            cross = best and (best[0] - x) * (point[1] - y) - (best[1] - y) * (
                point[0] - x
            )
            if (
                best is None
                or cross < 0
                or (cross == 0 and math.dist(point, (x, y)) > math.dist(best, (x, y)))
            ):
                best = point
        if best == hull[0]:
            break
        hull.append(best)
    vertices = [exact_points[vertex] for vertex in hull] if len(hull) >= 3 else points
    return [{"lat": lat, "lon": lon} for lat, lon in vertices]


def silhouette_samples(points, labels) -> np.ndarray:
    points, labels = np.array(points), np.array(labels)
    scores = np.zeros(len(points))
    for i, point in enumerate(points):
        distances, same_cluster = np.hypot(*(points - point).T), labels == labels[i]
        if same_cluster.sum() > 1:
            a = distances[same_cluster].sum() / (same_cluster.sum() - 1)
            b = min(
                distances[labels == other_label].mean()
                for other_label in set(labels) - {labels[i]}
            )
            scores[i] = (b - a) / max(a, b) if max(a, b) else 0
    return scores


def kmeans_cost(points, weights, k: int, n_init: int = 10) -> float:
    """Return the lowest weighted cost across ``n_init`` k-means++ initializations, each run to convergence."""
    points = np.array(points)
    weights = np.array(weights)
    rng = np.random.default_rng(7)
    costs = []
    points = points - points[0]
    for _ in range(n_init):
        centroids = np.empty((0, 2))
        sampling_weights = weights
        for _ in range(k):
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(points, centroids).min(
                axis=1
            )
        labels = None
        while not np.array_equal(
            labels, labels := squared_distances(points, centroids).argmin(axis=1)
        ):
            for label in set(labels):
                centroids[label] = np.average(
                    points[labels == label], axis=0, weights=weights[labels == label]
                )
        costs.append(weights @ squared_distances(points, centroids).min(axis=1))
    return min(costs)


def squared_distances(points, centroids) -> np.ndarray:
    return np.square(np.array(points)[:, None] - np.array(centroids)).sum(axis=2)


def town(
    num_points: int,
    seed: int,
    lat: float = 30.0,
    lon: float = 160.0,
    width: float = 0.06,
) -> list[tuple]:
    """Generate clustered points with outliers; about a sixth of the points are duplicates."""
    rng = np.random.default_rng(seed)
    centroids = rng.uniform(-width / 2, width / 2, (6, 2))
    offsets = rng.choice(centroids, num_points) + rng.normal(
        0, width / 30, (num_points, 2)
    )
    offsets[::10] = rng.uniform(-width, width, offsets[::10].shape)
    offsets[1::6] = rng.choice(offsets[:8], len(offsets[1::6]))
    return [
        (round(lat + dlat, 7), round((lon + dlon + 180) % 360 - 180, 7))
        for dlat, dlon in offsets.tolist()
    ]


def edge_case_points() -> dict[str, dict[int, tuple]]:
    """Return named groups of points keyed by ID. IDs are unique across groups and independent of position."""
    rng = np.random.default_rng(1)
    point_groups = {
        "town": town(260, 1),
        "antimeridian": town(120, 2, lat=-45.0, lon=180.0),
        "pole": [
            (90 - 0.02 * a, 360 * b - 180) for a, b in rng.random((70, 2)).tolist()
        ],
        "lattice": [
            (row / 512, 20 + col / 512)
            for row, col in itertools.product(range(-4, 5), range(9))
        ],
        "line": [
            (round(10 + i * i * 1e-5, 7), round(50 + i * i * 3e-5, 7))
            for i in range(45)
        ],
        "globe": [
            (160 * a - 80, 360 * b - 180) for a, b in rng.random((50, 2)).tolist()
        ],
        "antipodes": town(50, 3, lat=12.0, lon=-100.0, width=0.5)
        + town(50, 4, lat=-12.0, lon=80.0, width=0.5),
        "one_point": [(33.5, 161.25)] * 40,
        "single": [(-3.0, 7.0)],
        "pair": [(5.0, 5.0), (5.001, 5.0)],
        "two_points": [(6.0, 6.0), (6.0, 6.0), (6.0, 6.02)],
    }
    ids = iter((rng.permutation(sum(map(len, point_groups.values()))) - 5).tolist())
    return {
        name: {next(ids): point for point in points}
        for name, points in point_groups.items()
    }
