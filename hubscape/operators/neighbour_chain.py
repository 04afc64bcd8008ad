"""Single-task complete linkage using the nearest-neighbour chain algorithm, with memory linear in cluster count."""

from collections.abc import Iterator

import numpy as np

from hubscape.operators import geometry

_TOLERANCE_KM = 1e-9
_LOOSE_OUTLINE_POINTS = 32


class OpenClusters:
    """Clusters stored as outlines, ordered by id. ``clearance`` is each cluster's distance to the region boundary."""

    def __init__(self, outlines: list[np.ndarray], clearance: np.ndarray) -> None:
        self.outlines = list(outlines)
        self.clearance = clearance.copy()
        self.anchors = geometry.globe(np.array([outline[0] for outline in outlines]))
        self.radii = np.array(
            [
                self._radius(row) if len(outline) > 1 else 0.0
                for row, outline in enumerate(outlines)
            ]
        )
        self.alive = np.ones(len(outlines), bool)
        self.still_open = np.zeros(len(outlines), bool)
        self.axis = np.ptp(self.anchors, axis=0).argmax()
        self._index(np.argsort(self.anchors[:, self.axis]))

    def merges(self, ceiling_km: float) -> Iterator[tuple[int, int, float]]:
        """Yield each safe merge as (lower row, higher row, height) and populate ``still_open``.

        A chain follows nearest neighbours until it reaches a mutual pair. If its last cluster cannot merge in this
        region, the whole chain is blocked, because each cluster depends on the next.
        """
        blocked = np.zeros(len(self.alive), bool)
        for start_row in range(len(self.alive)):
            chain = []
            while self.alive[start_row] and not blocked[start_row]:
                chain = chain or [start_row]
                (neighbour, distance_km), clearance = (
                    self._nearest(chain[-1]),
                    self.clearance[chain[-1]],
                )
                if (
                    distance_km > ceiling_km
                    or distance_km >= clearance
                    or blocked[neighbour]
                ):
                    blocked[chain] = self.still_open[chain] = True
                    self.still_open[chain[-1]] = (
                        np.isfinite(clearance)
                        and min(distance_km, clearance) <= ceiling_km
                    )
                elif chain[-2:-1] == [neighbour]:
                    low, high = sorted((chain.pop(), chain.pop()))
                    self._merge(low, high)
                    yield low, high, distance_km
                else:
                    chain.append(neighbour)

    def _nearest(self, row: int) -> tuple[int, float]:
        """Return the nearest cluster's row and distance.

        Candidates are pruned by anchor distance, which is a lower bound; adding both radii gives an upper bound.
        """
        coordinate = self.anchors[row, self.axis]
        position = self.along.searchsorted(coordinate)
        width = 2
        bound = np.inf
        while bound == np.inf:
            if width > 4 * len(self.order):
                return row, np.inf
            width *= 4
            bound = self._bounds(row, max(position - width, 0), position + width)[2]
        candidates, chords, bound = self._bounds(
            row, *self.along.searchsorted([coordinate - bound, coordinate + bound])
        )
        candidates = np.sort(candidates[chords <= bound]).tolist()
        outline = self.outlines[row]
        candidate_outlines = [self.outlines[candidate] for candidate in candidates]
        points = np.concatenate(candidate_outlines)
        max_haversines = 0.0
        for chunk in geometry.row_slices(len(outline), len(points)):
            max_haversines = np.maximum(
                max_haversines, geometry.haversines(outline[chunk], points).max(axis=0)
            )
        distances = geometry.arc_km(
            np.sqrt(
                np.maximum.reduceat(
                    max_haversines, np.cumsum([0, *map(len, candidate_outlines[:-1])])
                )
            )
        )
        return candidates[distances.argmin()], distances.min()

    def _bounds(
        self, row: int, start: int, end: int
    ) -> tuple[np.ndarray, np.ndarray, float]:
        candidates = self.order[start:end]
        candidates = candidates[self.alive[candidates] & (candidates != row)]
        chords = np.sqrt(
            np.square(self.anchors[candidates] - self.anchors[row]).sum(axis=1)
        )
        return (
            candidates,
            chords,
            (chords + self.radii[candidates]).min(initial=np.inf)
            + self.radii[row]
            + _TOLERANCE_KM,
        )

    def _merge(self, low: int, high: int) -> None:
        points = np.concatenate([self.outlines[low], self.outlines[high]])
        skip_hull = len(points) <= _LOOSE_OUTLINE_POINTS
        self.outlines[low] = (
            points if skip_hull else points[geometry.spherical_hull_corners(points)]
        )
        self.radii[low], self.clearance[low] = self._radius(low), max(
            self.clearance[low], self.clearance[high]
        )
        self.alive[high], self.merged = False, self.merged + 1
        if 2 * self.merged > len(self.order):
            self._index(self.order[self.alive[self.order]])

    def _radius(self, row: int) -> float:
        return np.linalg.norm(
            geometry.globe(self.outlines[row]) - self.anchors[row], axis=1
        ).max()

    def _index(self, order: np.ndarray) -> None:
        self.order, self.along, self.merged = order, self.anchors[order, self.axis], 0
