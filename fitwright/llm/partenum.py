"""PartEnum signatures for set similarity joins (Arasu, Ganti and Kaushik, 2006).

Sets that meet the Jaccard threshold are guaranteed to share a signature. Set sizes are bucketed into bands, within
which the threshold gives an upper bound k on the Hamming distance. Elements are hash-partitioned into more than k / 2
groups, so two similar sets differ by at most one element in some group. Each group has three parts, and each pair of
parts forms a signature, so one signature excludes that element.

Using more groups than strictly required makes similar sets share many signatures, so each set can prune its most
frequent ones. These are the empty and boilerplate signatures, which would also match unrelated sets.
"""

from fractions import Fraction
from itertools import combinations

import numpy as np

from fitwright.llm.words import (
    combine_hashes,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
)

_PARTS = 3
_SUBSETS = np.array(list(combinations(range(_PARTS), _PARTS - 1)))
_GROUPS_PER_DIFFERENCE = 0.75


def _band_upper_bounds(max_size: int, threshold: Fraction) -> np.ndarray:
    """Return the maximum set size of each band. Similar sets fall in the same band or in adjacent bands."""
    upper_bounds = [int(1 / threshold)]
    while upper_bounds[-1] < max_size:
        upper_bounds.append(int((upper_bounds[-1] + 1) / threshold))
    return np.array(upper_bounds)


def _max_hamming_distance(max_overlap: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum Hamming distance between similar sets that share at most ``max_overlap`` elements."""
    return (
        max_overlap
        * (threshold.denominator - threshold.numerator)
        // threshold.numerator
    )


def compute_signatures(
    elements: np.ndarray,
    frequencies: np.ndarray,
    sizes: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the signatures and per-set signature counts for concatenated non-empty sets of hashed ``elements``.

    ``frequencies`` must rank an element consistently across sets, and may be 0 only for elements unique to one set.
    """
    upper_bounds = _band_upper_bounds(sizes.max(initial=0), threshold)
    max_overlap = np.bincount(
        counts_to_group_ids(sizes)[frequencies > 0], minlength=len(sizes)
    )

    # Pairs are matched in the smaller set's band, so emit signatures for every band from that of a set's smallest
    # possible match up to its own.
    min_band = np.searchsorted(
        upper_bounds, -(-sizes * threshold.numerator // threshold.denominator)
    )
    n_bands = np.searchsorted(upper_bounds, sizes) - min_band + 1
    set_ids = counts_to_group_ids(n_bands)
    band_ids = concat_ranges(min_band, n_bands)
    n_groups = np.ceil(
        (_max_hamming_distance(upper_bounds[band_ids], threshold) + 1)
        * _GROUPS_PER_DIFFERENCE
    ).astype(np.int64)
    n_parts = n_groups * _PARTS
    part_offsets = counts_to_offsets(n_parts)

    element_indices = concat_ranges(counts_to_offsets(sizes)[set_ids], sizes[set_ids])
    set_band_ids = counts_to_group_ids(sizes[set_ids])
    part_ids = part_offsets[set_band_ids] + (
        (elements[element_indices] >> 32).astype(np.int64) * n_parts[set_band_ids] >> 32
    )
    content_hashes = np.zeros(part_offsets[-1], np.uint64)
    min_freqs = np.full(part_offsets[-1], np.iinfo(np.int64).max)
    np.add.at(content_hashes, part_ids, elements[element_indices])
    np.minimum.at(min_freqs, part_ids, frequencies[element_indices])

    set_band_ids = counts_to_group_ids(n_parts)
    slots = concat_ranges(0, n_parts)
    content_hashes = content_hashes.reshape(-1, _PARTS)[:, _SUBSETS].sum(axis=2).ravel()
    min_freqs = min_freqs.reshape(-1, _PARTS)[:, _SUBSETS].min(axis=2).ravel()

    # The first differing element in a group changes two signatures, and the second can change the third. Keep one
    # more signature than the maximum number of mismatches.
    max_distance = _max_hamming_distance(
        np.minimum(max_overlap[set_ids], upper_bounds[band_ids]), threshold
    )
    max_mismatches = np.minimum(2 * max_distance, n_groups + max_distance)
    selected = np.lexsort((min_freqs, set_band_ids))[
        slots <= max_mismatches[set_band_ids]
    ]
    selected = selected[min_freqs[selected] > 0]
    position_hashes = mix64(
        ((band_ids[set_band_ids[selected]] << 32) + slots[selected]).astype(np.uint64)
    )
    return combine_hashes(position_hashes, content_hashes[selected]).view(
        np.int64
    ), np.bincount(set_ids[set_band_ids[selected]], minlength=len(sizes))
