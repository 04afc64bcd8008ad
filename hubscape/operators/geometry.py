"""Geometry helpers for point sets that fit in a single task. Points are rows of (lat, lon) in degrees."""

from collections.abc import Callable
from fractions import Fraction

import numpy as np

from hubscape.functions.geo import EARTH_RADIUS_KM

POINT = ("lat", "lon")

# Number of points compared pairwise in one task: about four million distances.
TASK_POINTS = 2048

# Coordinate transform that determines the distance metric: :func:`flat` or :func:`globe`.
Space = Callable[[np.ndarray], np.ndarray]


def flat(points: np.ndarray) -> np.ndarray:
    """Return the points unchanged, so that distances are Euclidean in degrees."""
    return points


def globe(points: np.ndarray) -> np.ndarray:
    """Convert to Earth-centred Cartesian kilometres, where chord length preserves great-circle distance order."""
    lat, lon = np.radians(points).T
    return EARTH_RADIUS_KM * np.column_stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def euclidean_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the pairwise Euclidean distances between the rows of ``left`` and ``right``."""
    sq_distances = np.zeros((len(left), len(right)))
    for left_axis, right_axis in zip(left.T, np.ascontiguousarray(right.T)):
        delta = left_axis[:, None] - right_axis
        sq_distances += np.square(delta, out=delta)
    return np.sqrt(sq_distances, out=sq_distances)


def distances_in_space(left: np.ndarray, right: np.ndarray, space: Space) -> np.ndarray:
    """Return pairwise distances between rows already transformed by ``space``; great-circle for :func:`globe`."""
    euclidean = euclidean_distances(left, right)
    return arc_km(euclidean * (0.5 / EARTH_RADIUS_KM)) if space is globe else euclidean


def haversines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the haversine of the central angle for each left-right pair. Equal offsets give identical values."""
    hav_lat, hav_lon = (
        np.square(np.sin((left[:, [axis]] - right[:, axis]) * (np.pi / 360)))
        for axis in (0, 1)
    )
    return (
        hav_lat
        + np.outer(np.cos(np.radians(left[:, 0])), np.cos(np.radians(right[:, 0])))
        * hav_lon
    )


def arc_km(half_chord: np.ndarray) -> np.ndarray:
    """Convert half-chord lengths on the unit sphere (square roots of haversines) to great-circle kilometres."""
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.minimum(half_chord, 1))


def row_slices(num_rows: int, num_columns: int) -> list[slice]:
    """Split a distance matrix into row slices that fit in the CPU cache."""
    batch_size = max(1, 2**15 // max(num_columns, 1))
    return [
        slice(start, min(start + batch_size, num_rows))
        for start in range(0, num_rows, batch_size)
    ]


def hull_corners(points: np.ndarray) -> list[int]:
    """Return the row indices of the convex hull's vertices, using the monotone chain algorithm.

    Vertices are ordered counter-clockwise from the lexicographically smallest point. Points in the interior of
    an edge are excluded, so collinear input returns only its two endpoints.
    """
    unique_points = sorted(
        {tuple(point): index for index, point in enumerate(points.tolist())}.items()
    )
    if len(unique_points) < 3:
        return [index for _, index in unique_points]
    vertices = []
    for sweep in (unique_points, reversed(unique_points)):
        chain = []
        for point, index in sweep:
            while len(chain) > 1 and not _turns_left(chain[-2][0], chain[-1][0], point):
                chain.pop()
            chain.append((point, index))
        vertices += [index for _, index in chain[:-1]]
    return vertices


def spherical_hull_corners(points: np.ndarray) -> list[int]:
    """Return the row indices of the spherical convex hull's vertices. Points must be less than 90 degrees apart."""
    (lat, lon), (centre_lat, centre_lon) = np.radians(points).T, np.radians(points[0])
    meridian_component = np.cos(lat) * np.cos(lon - centre_lon)
    # The gnomonic projection maps great circles to straight lines.
    cos_angle = (
        np.sin(centre_lat) * np.sin(lat) + np.cos(centre_lat) * meridian_component
    )
    north = np.cos(centre_lat) * np.sin(lat) - np.sin(centre_lat) * meridian_component
    return hull_corners(
        np.column_stack([north, np.cos(lat) * np.sin(lon - centre_lon)])
        / cos_angle[:, None]
    )


def _turns_left(*points: tuple[float, float]) -> bool:
    (ax, ay), (bx, by), (cx, cy) = points
    cross_product = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    if abs(cross_product) <= 1e-12 * (
        abs(bx - ax) + abs(by - ay) + abs(cx - ax) + abs(cy - ay)
    ):
        # Floating-point error could flip the sign, so recompute exactly from the decimal representations.
        (ax, ay), (bx, by), (cx, cy) = (
            [Fraction(repr(value)) for value in point] for point in points
        )
        cross_product = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
    return cross_product > 0
