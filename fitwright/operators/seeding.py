"""K-means centroid initialization over the full dataset, for dense or sparse rows."""

from collections.abc import Callable, Hashable
from heapq import nsmallest
from itertools import count

import numpy as np

from fitwright.operators.blocks import Blocks

_ROUNDS = 3
_DRAWS_PER_SEED = 8


def _draw_exponentials(hashes: np.ndarray, round_number: int) -> np.ndarray:
    """Return one exponential variate per row, determined only by the row's hash and the round number."""
    bits = hashes.view(np.uint64)
    for _ in range(2 * round_number):
        bits = (bits ^ (bits >> 31)) * np.uint64(0x9E3779B97F4A7C15)
    return -np.log(((bits >> 12) + 0.5) / 2**52)


def draw_candidates(
    blocks: Blocks,
    min_distances: Callable,
    get_point: Callable[..., Hashable],
    samples_per_round: int,
    min_candidates: int,
    prepare: Callable = list,
) -> list:
    """Sample candidate centroids with k-means|| (Bahmani et al., 2012).

    Each round samples from all rows, weighted by squared distance to the nearest existing candidate. A block holds
    points, their duplicate counts and their seeded hashes. ``min_distances(points, prepare(candidates))`` returns each
    point's minimum squared distance, and ``get_point(points, row)`` returns one point as a hashable value. The result
    has fewer than ``min_candidates`` entries only if there are not enough distinct points.
    """

    def sample_block(block: tuple, state: tuple) -> list:
        (points, counts, hashes), (prepared_candidates, round_index) = block, state
        sampling_weights = counts * (
            min_distances(points, prepared_candidates)
            if prepared_candidates
            else np.ones(len(hashes))
        )
        rows = np.flatnonzero(sampling_weights)
        sort_keys = (
            _draw_exponentials(hashes[rows], round_index) / sampling_weights[rows]
        )
        return [
            (sort_keys[index], get_point(points, rows[index]))
            for index in np.argsort(sort_keys)[:samples_per_round]
        ]

    candidates = []
    for round_number in count():
        state = candidates and prepare(candidates), round_number
        samples = (
            blocks.fold(
                sample_block, state, lambda a, b: nsmallest(samples_per_round, a + b)
            )
            or []
        )
        merged = list(dict.fromkeys([*candidates, *(point for _, point in samples)]))
        if (
            len(merged) == len(candidates)
            or round_number + 1 >= _ROUNDS
            and len(merged) >= min_candidates
        ):
            return merged
        candidates = merged


def choose_seeds(
    distances_from: Callable,
    weights: np.ndarray,
    num_seeds: int,
    rng: np.random.Generator,
) -> list[int]:
    """Select seed indices with greedy k-means++ (Arthur and Vassilvitskii, 2007).

    Each seed is the best of a few candidates sampled by squared distance. ``distances_from`` returns the squared
    distances from the given points to all points. The result has fewer than ``num_seeds`` entries only if there are
    not enough distinct points.
    """
    seeds = []
    sampling_weights = weights
    min_distances = np.inf
    while len(seeds) < num_seeds and sampling_weights.sum() > 0:
        candidates = rng.choice(
            len(weights),
            _DRAWS_PER_SEED if seeds else 1,
            p=sampling_weights / sampling_weights.sum(),
        )
        candidate_distances = np.minimum(min_distances, distances_from(candidates))
        best = np.argmin(candidate_distances @ weights)
        seeds.append(candidates[best])
        min_distances = candidate_distances[best]
        sampling_weights = weights * candidate_distances[best]
    return seeds
