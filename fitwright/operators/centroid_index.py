"""Exact nearest-centroid search that prunes most distance computations.

Each point's initial guess is the nearest centroid in the group with the nearest pivot. By the triangle inequality, a
centroid can only match or beat the current best if it lies within ``d(point, guess) + d(point, best)`` of the guess.
The guess's neighbours are therefore scanned in order of distance, up to that search radius (Orchard, 1991). Points
whose radius extends beyond the neighbour list fall back to brute-force search.
"""

from math import isqrt
from typing import NamedTuple

import numpy as np

# Use brute-force search for up to this many centroids.
MAX_UNINDEXED = 96
# Broadcast size limit. Neighbour lists are truncated to fit, which slows the search but does not affect results.
MAX_INDEX_BYTES = 2**28

_MAX_NEIGHBOURS = 512
_NEIGHBOUR_BYTES = 12
# Scanning this many neighbours first usually corrects a wrong initial guess and shrinks the search radius.
_INITIAL_NEIGHBOURS = 16
_DISTANCES_PER_CHUNK = 2**18
# Allows for rounding error in square roots and sums, so that an exact tie is never pruned.
_TOLERANCE_FACTOR = 1 + 1e-9


class NearestCentroids(NamedTuple):
    """Each point's cluster (lowest ID on ties) and squared distance. ``measured`` counts the distances computed."""

    clusters: np.ndarray
    squared: np.ndarray
    measured: int


class CentroidIndex(NamedTuple):
    """Centroids with their groups and distance-sorted neighbour lists. Can be broadcast as a plain tuple."""

    centroids: np.ndarray
    groups: np.ndarray | None = (
        None  # one row per group, pivot first, padded with repeated members
    )
    neighbours: np.ndarray | None = None
    gaps: np.ndarray | None = None

    @classmethod
    def of(cls, centroids: np.ndarray) -> "CentroidIndex":
        """Build an index of one or more centroids. Raise ``ValueError`` if they alone are too large to broadcast."""
        centroids, num_centroids = np.asfortranarray(centroids, float), len(centroids)
        capacity = (MAX_INDEX_BYTES - centroids.nbytes) // (
            num_centroids * _NEIGHBOUR_BYTES
        ) - 1
        if capacity < 1:
            raise ValueError(
                f"{num_centroids} centroids of {centroids.shape[1]} features exceed {MAX_INDEX_BYTES} bytes."
            )
        if num_centroids <= MAX_UNINDEXED:
            return cls(centroids)
        num_neighbours = min(capacity, _MAX_NEIGHBOURS, num_centroids // 4)
        neighbours = np.empty((num_centroids, num_neighbours), np.int32)
        neighbour_dists = np.empty((num_centroids, num_neighbours))
        for chunk in _chunk_slices(num_centroids, num_centroids):
            dists = np.sqrt(
                _squared_distances(centroids[chunk], centroids, slice(None))
            )
            neighbours[chunk] = np.argsort(dists, axis=1)[:, :num_neighbours]
            neighbour_dists[chunk] = np.take_along_axis(
                dists, neighbours[chunk], axis=1
            )
        return cls(
            centroids, _partition_centroids(centroids), neighbours, neighbour_dists
        )

    def nearest(self, points: np.ndarray) -> NearestCentroids:
        """Find the nearest centroid for each row of ``points``, which must be non-empty and finite."""
        max_width = (
            len(self.centroids) if self.groups is None else max(self.groups.shape)
        )
        results = [
            self._nearest(np.asfortranarray(points[chunk]))
            for chunk in _chunk_slices(len(points), max_width)
        ]
        clusters, sq_dists, eval_counts = zip(*results)
        return NearestCentroids(
            np.concatenate(clusters), np.concatenate(sq_dists), sum(eval_counts)
        )

    def _nearest(self, points: np.ndarray) -> NearestCentroids:
        if self.groups is None:
            sq_dists = _squared_distances(points, self.centroids, slice(None))
            return NearestCentroids(
                sq_dists.argmin(axis=1), sq_dists.min(axis=1), sq_dists.size
            )
        pivot_sq_dists = _squared_distances(points, self.centroids, self.groups[:, 0])
        members = self.groups[pivot_sq_dists.argmin(axis=1)]
        guesses, best_sq_dists = self._best_of(points, members)
        clusters = guesses.copy()
        guess_dists = np.sqrt(best_sq_dists)
        num_evals = pivot_sq_dists.size + members.size

        def filter_by_radius(rows: np.ndarray, rank: int) -> np.ndarray:
            return rows[
                self.gaps[guesses[rows], rank]
                <= _TOLERANCE_FACTOR
                * (guess_dists[rows] + np.sqrt(best_sq_dists[rows]))
            ]

        def scan_neighbours(rows: np.ndarray, rank: int, end: int) -> int:
            count = 0
            while rank < end and len(rows := filter_by_radius(rows, rank)):
                candidates = self.neighbours[
                    guesses[rows], rank : min(rank + rank // 2 + 1, rank + 32, end)
                ]
                closest, sq_dists = self._best_of(points[rows], candidates)
                improved = (sq_dists < best_sq_dists[rows]) | (
                    sq_dists == best_sq_dists[rows]
                ) & (closest < clusters[rows])
                clusters[rows[improved]], best_sq_dists[rows[improved]] = (
                    closest[improved],
                    sq_dists[improved],
                )
                rank = rank + candidates.shape[1]
                count = count + candidates.size
            return count

        all_rows = np.arange(len(points))
        num_neighbours = self.gaps.shape[1]
        num_evals += scan_neighbours(
            all_rows, 0, min(_INITIAL_NEIGHBOURS, num_neighbours)
        )
        fallback_rows = filter_by_radius(all_rows, num_neighbours - 1)
        num_evals += scan_neighbours(
            np.delete(all_rows, fallback_rows), _INITIAL_NEIGHBOURS, num_neighbours
        )
        if len(fallback_rows):
            clusters[fallback_rows], best_sq_dists[fallback_rows], fallback_evals = (
                CentroidIndex(self.centroids).nearest(points[fallback_rows])
            )
            num_evals += fallback_evals
        return NearestCentroids(clusters, best_sq_dists, num_evals)

    def _best_of(
        self, points: np.ndarray, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sq_dists = _squared_distances(points, self.centroids, candidates)
        min_sq_dists = sq_dists.min(axis=1)
        return (
            np.where(
                sq_dists == min_sq_dists[:, None], candidates, len(self.centroids)
            ).min(axis=1),
            min_sq_dists,
        )


def _chunk_slices(rows: int, width: int) -> list[slice]:
    chunk_size = max(_DISTANCES_PER_CHUNK // width, 1)
    return [slice(start, start + chunk_size) for start in range(0, rows, chunk_size)]


def _squared_distances(
    points: np.ndarray, centroids: np.ndarray, candidates: np.ndarray | slice
) -> np.ndarray:
    """Compute squared distances to ``candidates``, which may vary by point. Terms are summed in order, as in SQL."""
    total = 0.0
    with np.errstate(over="ignore"):
        for point_coords, centroid_coords in zip(points.T, centroids.T):
            diffs = point_coords[:, None] - centroid_coords[candidates]
            total += np.square(diffs, out=diffs)
    return total


def _partition_centroids(centroids: np.ndarray) -> np.ndarray:
    """Bisect the centroids on the feature with the largest range until group count and size are roughly equal."""
    groups, max_group_size = [np.arange(len(centroids))], isqrt(2 * len(centroids))
    while len(groups[0]) > max_group_size:
        sorted_groups = (
            group[
                np.argsort(centroids[group, np.ptp(centroids[group], axis=0).argmax()])
            ]
            for group in groups
        )
        groups = [half for group in sorted_groups for half in np.array_split(group, 2)]
    rows = np.empty((len(groups), len(groups[0])), np.int64)
    for row, group in zip(rows, groups):
        sorted_members = group[
            np.argsort(
                _squared_distances(
                    centroids[group].mean(axis=0)[None], centroids, group
                )[0]
            )
        ]
        row[:] = np.pad(sorted_members, (0, len(row) - len(group)), "wrap")
    return rows
