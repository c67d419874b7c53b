"""k-means on dense vectors. Each Lloyd iteration is one pass that collects only per-cluster sums to the driver.

With many clusters, a ``CentroidIndex`` limits each point's distance computations to a few centroids.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, col, lit, when, xxhash64

from fitwright.functions.numeric import is_finite_vector, seeded_hash, squared_distance
from fitwright.operators.blocks import Blocks, add_up, to_matrix
from fitwright.operators.centroid_index import MAX_UNINDEXED, CentroidIndex
from fitwright.operators.seeding import choose_seeds, draw_candidates

MAX_ITERATIONS = 300
# A seeded fit converges when an iteration's relative cost improvement falls below this value.
TOLERANCE = 3e-4
_CENTROID_SHIFT_TOLERANCE = 1e-14
# Maximum boundary points collected per pass of exact refinement. Affects the number of passes, never the result.
BORDER_POINTS = 2_048
# Up to this many total coordinates, centroids are inlined in the query plan and assignment needs no Python UDF.
MAX_INLINED_COORDINATES = 256
_INIT_ATTEMPTS = 8
_EXTRA_CANDIDATES = 16


@dataclass(frozen=True)
class Clustering:
    """A k-means result: centroids, cluster sizes and the within-cluster sum of squared distances."""

    centroids: list[list[float]]
    members: list[int]
    cost: float

    def ordered_by(self, order: Sequence[int]) -> "Clustering":
        """Return a copy with the clusters renumbered in the given order."""
        return Clustering(
            [self.centroids[i] for i in order],
            [self.members[i] for i in order],
            self.cost,
        )

    def assign(self, points: DataFrame, features: str) -> DataFrame:
        """Add the nearest ``cluster`` (lowest index on ties) and ``sq_distance``; both are null for invalid vectors."""
        if not self.centroids:
            return points.selectExpr(
                "*", "int(NULL) AS cluster", "double(NULL) AS sq_distance"
            )
        is_valid = is_finite_vector(features, len(self.centroids[0]))
        if np.size(self.centroids) > MAX_INLINED_COORDINATES:
            return self._assign_by_index(points, when(is_valid, col(features)))
        distances = array(
            *(squared_distance(features, centroid) for centroid in self.centroids)
        )
        return (
            points.withColumn("_distances", when(is_valid, distances))
            .selectExpr(
                "*",
                "int(array_position(_distances, array_min(_distances)) - 1) AS cluster",
                "array_min(_distances) AS sq_distance",
            )
            .drop("_distances")
        )

    def _assign_by_index(self, points: DataFrame, vector: Column) -> DataFrame:
        broadcast_index = points.sparkSession.sparkContext.broadcast(
            _build_centroid_index(self.centroids)
        )

        def find_nearest_centroids(vectors: pa.Array) -> pa.Array:
            labels = np.zeros(len(vectors), np.int32)
            sq_distances = np.zeros(len(vectors))
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            if is_valid.any():
                labels[is_valid], sq_distances[is_valid], _ = CentroidIndex(
                    *broadcast_index.value
                ).nearest(to_matrix(vectors.drop_null()))
            return pa.StructArray.from_arrays(
                [labels, sq_distances],
                ["cluster", "sq_distance"],
                mask=vectors.is_null(),
            )

        assignment = arrow_udf(
            find_nearest_centroids, "cluster int, sq_distance double"
        )(vector)
        return (
            points.withColumn("_found", assignment)
            .select("*", "_found.*")
            .drop("_found")
        )


EMPTY_CLUSTERING = Clustering([], [], 0.0)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances, one row per centroid. Differencing preserves ties and precision far from the origin."""
    diffs = (points - centroid for centroid in centroids)
    return np.array([np.einsum("ij,ij->i", diff, diff) for diff in diffs])


def _build_centroid_index(centroids: Sequence) -> tuple:
    """Build a ``CentroidIndex`` and return it as a plain tuple for broadcasting."""
    return tuple(CentroidIndex.of(np.array(centroids)))


def _cluster_sums(
    points: np.ndarray,
    labels: np.ndarray,
    count: int,
    weights: np.ndarray | None = None,
) -> tuple:
    weighted = points if weights is None else points * weights[:, None]
    sums = np.column_stack(
        [np.bincount(labels, column, count) for column in weighted.T]
    )
    return np.bincount(labels, weights, count), sums


def _update_centroids(
    sizes: np.ndarray, sums: np.ndarray, centroids: np.ndarray
) -> np.ndarray:
    """Recompute each centroid as its cluster mean. Empty clusters keep their previous centroid."""
    return np.divide(
        sums, sizes[:, None], out=centroids.copy(), where=sizes[:, None] > 0
    )


def _build_point_blocks(points: DataFrame, features: str, point_hash: Column) -> Blocks:
    def to_block(batch: pa.RecordBatch) -> tuple:
        return np.asfortranarray(to_matrix(batch[0])), 1, batch[1].to_numpy()

    return Blocks(points.select(features, point_hash.alias("draw")), to_block)


def fit_weighted_kmeans(
    points: np.ndarray, weights: np.ndarray, count: int, seed: int, tries: int
) -> tuple:
    """Run weighted k-means++ in memory; return up to ``count`` centroids and their weights from the lowest-cost try."""
    rng = np.random.default_rng(seed)
    points = np.asfortranarray(points)
    fits = []
    for _ in range(tries):
        seed_indices = choose_seeds(
            lambda indices: _distances(points, points[indices]), weights, count, rng
        )
        centroids, cost = points[seed_indices], np.inf
        for _ in range(MAX_ITERATIONS):
            (labels, sq_distances, _), previous_cost = (
                CentroidIndex.of(centroids).nearest(points),
                cost,
            )
            sizes, sums = _cluster_sums(points, labels, len(centroids), weights)
            centroids = _update_centroids(sizes, sums, centroids)
            cost = weights @ sq_distances
            if previous_cost - cost <= TOLERANCE / 10 * cost:
                break
        fits.append((cost, centroids[sizes > 0], sizes[sizes > 0]))
    return min(fits, key=lambda fit: fit[0])[1:]


def _offset_sums(
    points: np.ndarray, labels: np.ndarray, centroids: np.ndarray
) -> tuple:
    """Return cluster sizes and summed offsets from each centroid, which have less rounding error than raw sums."""
    return _cluster_sums(points - centroids[labels], labels, len(centroids))


def _compute_iteration_stats(block: tuple, candidates: dict) -> dict:
    """Compute each candidate clustering's sizes, offset sums and cost, and the point farthest from its centroid."""
    points = block[0]
    stats = {}
    for key, parts in candidates.items():
        index = CentroidIndex(*parts)
        labels, sq_distances, _ = index.nearest(points)
        farthest = float(sq_distances.max()), points[sq_distances.argmax()].tolist()
        stats[key] = (
            *_offset_sums(points, labels, index.centroids),
            sq_distances.sum(),
        ), farthest
    return stats


def _merge_iteration_stats(first: dict, second: dict) -> dict:
    merged = {}
    for key, (sums, farthest) in first.items():
        other_sums, other_farthest = second[key]
        merged[key] = add_up(sums, other_sums), max(farthest, other_farthest)
    return merged


def _take_lowest_priority(
    priorities: np.ndarray, *columns: np.ndarray, count: int
) -> tuple:
    """Return the ``count`` lowest priorities in ascending order, with the corresponding rows of ``columns``."""
    indices = np.argsort(priorities, kind="stable")[:count]
    return priorities[indices], *(column[indices] for column in columns)


def _summarise_points(
    blocks: Blocks, samples_per_round: int, count: int
) -> tuple | None:
    """Assign points to their nearest candidate seed and return cluster means and sizes, or None for empty input."""
    candidates = draw_candidates(
        blocks,
        lambda points, parts: CentroidIndex(*parts).nearest(points).squared,
        lambda points, row: tuple(points[row].tolist()),
        samples_per_round,
        count,
        _build_centroid_index,
    )
    if not candidates:
        return None
    seeds = np.array(candidates)
    (sizes, offsets, _), _ = blocks.fold(
        _compute_iteration_stats,
        {count: _build_centroid_index(seeds)},
        _merge_iteration_stats,
    )[count]
    non_empty = sizes > 0
    return (
        seeds[non_empty] + offsets[non_empty] / sizes[non_empty, None],
        sizes[non_empty],
    )


def fit_kmeans(
    points: DataFrame,
    features: str,
    keys: Sequence[str],
    counts: Sequence[int],
    seed: int = 42,
) -> dict[int, Clustering]:
    """Fit k-means to finite, equal-length vectors for each k in ``counts``; ``keys`` identify a point.

    Centroids are initialized from the best of several fits to a summary of all points, so few iterations are needed.
    All values of k share each pass. No cluster is empty: with too few distinct vectors, fewer clusters are returned.
    """
    if min(counts) < 1:
        raise ValueError("The number of clusters must be at least 1.")
    with _build_point_blocks(points, features, seeded_hash(seed, *keys)) as blocks:
        summary = _summarise_points(
            blocks, 2 * max(counts) + _EXTRA_CANDIDATES, max(counts)
        )
        if summary is None:
            return dict.fromkeys(counts, EMPTY_CLUSTERING)
        # With many clusters, initialization variance averages out, so one attempt is enough.
        tries = {k: _INIT_ATTEMPTS if k <= MAX_UNINDEXED else 1 for k in counts}
        fits = _run_lloyd(
            blocks,
            {k: fit_weighted_kmeans(*summary, k, seed, tries[k])[0] for k in counts},
        )
    return {
        k: fit.ordered_by(np.lexsort(np.array(fit.centroids).T[::-1]))
        for k, fit in fits.items()
    }


def _run_lloyd(
    blocks: Blocks, active_centroids: dict[int, np.ndarray]
) -> dict[int, Clustering]:
    """Run Lloyd iterations for each k until the centroid shift or the cost improvement is within tolerance."""
    fits: dict[int, Clustering] = {}
    for iteration in range(MAX_ITERATIONS):
        stats = blocks.fold(
            _compute_iteration_stats,
            {
                k: _build_centroid_index(current)
                for k, current in active_centroids.items()
            },
            _merge_iteration_stats,
        )
        for k, (
            (sizes, offsets, cost),
            (max_sq_distance, farthest_point),
        ) in stats.items():
            non_empty = sizes > 0
            centroids = active_centroids.pop(k)[non_empty]
            shifts = offsets[non_empty] / sizes[non_empty, None]
            previous_fit = fits.get(k)
            fits[k] = Clustering(
                centroids.tolist(), sizes[non_empty].tolist(), float(cost)
            )
            if len(centroids) < k and max_sq_distance > 0:
                active_centroids[k] = np.vstack([centroids + shifts, farthest_point])
            elif (
                np.sum(shifts * offsets[non_empty]) <= _CENTROID_SHIFT_TOLERANCE * cost
            ):
                continue
            elif (
                iteration > 1
                and len(previous_fit.members) == len(centroids)
                and previous_fit.cost - cost <= TOLERANCE * cost
            ):
                fits[k] = previous_fit
            else:
                active_centroids[k] = centroids + shifts
        if not active_centroids:
            break
    return fits


def compute_micro_clusters(
    points: DataFrame, features: str, keys: Sequence[str], count: int, seed: int = 42
) -> tuple | None:
    """Return at most ``count`` micro-cluster means and their exact point counts, or None for empty input."""
    with _build_point_blocks(points, features, seeded_hash(seed, *keys)) as blocks:
        summary = _summarise_points(blocks, count // 2 + 1, count)
    return summary and fit_weighted_kmeans(*summary, count, seed, tries=1)


def _compute_sums_and_boundary(block: tuple, centroids: np.ndarray) -> tuple:
    """Compute sizes, offset sums and cost, plus margins, labels and coordinates of the points nearest a boundary."""
    points = block[0]
    sq_distances = _distances(points, centroids)
    labels = sq_distances.argmin(axis=0)
    min_sq_distances = sq_distances.min(axis=0)
    sq_distances[labels, np.arange(len(points))] = np.inf
    margins = np.sqrt(sq_distances.min(axis=0)) - np.sqrt(min_sq_distances)
    sums = *_offset_sums(points, labels, centroids), min_sq_distances.sum()
    return sums, _take_lowest_priority(margins, labels, points, count=BORDER_POINTS)


def _merge_sums_and_boundaries(first: tuple, second: tuple) -> tuple:
    sums, boundaries = zip(first, second)
    return add_up(*sums), _take_lowest_priority(
        *map(np.concatenate, zip(*boundaries)), count=BORDER_POINTS
    )


def refine_kmeans(
    points: DataFrame,
    features: str,
    start: Sequence[Sequence[float]],
    max_iterations: int = MAX_ITERATIONS,
) -> Clustering:
    """Run exact Lloyd iterations from ``start`` until no assignment changes. ``cost`` is from the last full pass.

    Late iterations reassign few points, so they do not each need a full pass. As long as every centroid has moved
    less than half the largest margin among the boundary points, no other point can have changed cluster, and the
    next iteration is computed exactly from the boundary points alone. With many clusters there are too many
    boundary points for this, so a centroid index is used to reduce the work instead.
    """
    centroids, iteration = np.array(start, float), 0
    if len(centroids) > MAX_UNINDEXED:
        return _refine_by_index(points, features, centroids, max_iterations)
    with _build_point_blocks(points, features, lit(0.0)) as blocks:
        while True:
            stats = blocks.fold(
                _compute_sums_and_boundary, centroids, _merge_sums_and_boundaries
            )
            if stats is None:
                return Clustering(centroids.tolist(), [0] * len(centroids), 0.0)
            (base_sizes, base_offsets, cost), (
                margins,
                base_labels,
                boundary_points,
            ) = stats
            base_centroids = centroids
            while True:
                labels = _distances(boundary_points, centroids).argmin(axis=0)
                reassigned = labels != base_labels
                removed_counts, removed_offsets = _offset_sums(
                    boundary_points[reassigned], base_labels[reassigned], base_centroids
                )
                added_counts, added_offsets = _offset_sums(
                    boundary_points[reassigned], labels[reassigned], base_centroids
                )
                sizes = base_sizes - removed_counts + added_counts
                means = (
                    base_centroids
                    + (base_offsets - removed_offsets + added_offsets)
                    / np.maximum(sizes, 1)[:, None]
                )
                previous_centroids = centroids
                centroids = np.where(sizes[:, None] > 0, means, previous_centroids)
                iteration += 1
                if iteration >= max_iterations or np.array_equal(
                    previous_centroids, centroids
                ):
                    return Clustering(centroids.tolist(), sizes.tolist(), float(cost))
                if (
                    2 * np.linalg.norm(centroids - base_centroids, axis=1).max()
                    >= margins[-1]
                ):
                    break


def _compute_indexed_stats(block: tuple, parts: tuple) -> tuple:
    """Compute one iteration's cluster sizes, offset sums and cost, plus a checksum of the cluster assignments."""
    (points, _, hashes), index = block, CentroidIndex(*parts)
    labels, sq_distances, _ = index.nearest(points)
    return (
        *_offset_sums(points, labels, index.centroids),
        sq_distances.sum(),
        np.array([hashes @ labels]),
    )


def _refine_by_index(
    points: DataFrame, features: str, centroids: np.ndarray, max_iterations: int
) -> Clustering:
    sizes = np.zeros(len(centroids), int)
    cost = 0.0
    checksum = None
    with _build_point_blocks(points, features, xxhash64(features)) as blocks:
        for _ in range(max_iterations):
            if (
                stats := blocks.fold(
                    _compute_indexed_stats, _build_centroid_index(centroids)
                )
            ) is None:
                break
            previous_checksum, (sizes, offsets, cost, checksum) = checksum, stats
            if checksum == previous_checksum:
                break
            centroids = centroids + offsets / np.maximum(sizes, 1)[:, None]
    return Clustering(centroids.tolist(), sizes.tolist(), float(cost))
