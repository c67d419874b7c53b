"""Vectorised Gini split computations, shared by in-task training and the histogram-based split search.

Thresholds are observed values, and ``<=`` goes left. Node 1 is the root, and node n has children 2n and 2n + 1.
"""

import numpy as np

# Gains within this tolerance are ties, broken by lowest feature index and then lowest threshold.
# A node is only split if its gain exceeds this value.
TIE_TOLERANCE = 1e-12
# Node IDs double with each level and must fit in a bigint.
MAX_DEPTH = 62


def purity(counts: np.ndarray) -> np.ndarray:
    """Compute ``sample count * (1 - Gini impurity)`` from class counts along the last axis."""
    return np.einsum("...k,...k->...", counts, counts) / counts.sum(axis=-1)


def gain(left: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Compute the weighted impurity decrease from splitting the class counts ``left`` off from ``total``."""
    return (purity(left) + purity(total - left) - purity(total)) / total.sum(axis=-1)


def select_candidate_features(
    seeds: np.ndarray, node_ids: np.ndarray, width: int, count: int | None
) -> np.ndarray:
    """Return a mask of each node's candidate features: all of them, or ``count`` chosen by tree seed and node ID."""
    if count is None:
        return np.ones((len(node_ids), width), bool)
    state = (seeds[:, None] + node_ids[:, None] * width + np.arange(width)).astype(
        np.uint64
    )
    for shift, factor in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
    ):  # the SplitMix64 finaliser
        state = (state ^ (state >> np.uint64(shift))) * np.uint64(factor)
    return state.argsort(axis=1).argsort(axis=1) < count


def _best_splits(
    nodes: np.ndarray,
    values: np.ndarray,
    counts: np.ndarray,
    totals: np.ndarray,
    feature_mask: np.ndarray,
):
    """Return each node's best split feature and threshold, or -1 and NaN if no split reduces impurity."""
    candidates = []
    for feature, column in enumerate(values.T):
        rows = np.flatnonzero(feature_mask[nodes, feature])
        rows = rows[np.lexsort((column[rows], nodes[rows]))]
        node, value = nodes[rows], column[rows]
        split_points = np.flatnonzero(
            (node[:-1] == node[1:]) & (value[:-1] < value[1:])
        )
        masked_totals = totals * feature_mask[:, [feature]]
        left = (
            counts[rows].cumsum(axis=0)[split_points]
            - (masked_totals.cumsum(axis=0) - masked_totals)[node[split_points]]
        )
        candidates.append(
            (
                node[split_points],
                np.full(len(split_points), feature),
                value[split_points],
                gain(left, totals[node[split_points]]),
            )
        )
    node, feature, threshold, gains = map(np.concatenate, zip(*candidates))

    best_gains = np.zeros(len(totals))
    np.maximum.at(best_gains, node, gains)
    tied = np.flatnonzero(
        (best_gains[node] > TIE_TOLERANCE) & (gains >= best_gains[node] - TIE_TOLERANCE)
    )
    split_nodes, first_indices = np.unique(node[tied], return_index=True)
    features = np.full(len(totals), -1)
    thresholds = np.full(len(totals), np.nan)
    features[split_nodes] = feature[tied[first_indices]]
    thresholds[split_nodes] = threshold[tied[first_indices]]
    return features, thresholds


def grow(
    tree_ids: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    max_depth: int,
    seeds: np.ndarray,
    features_per_node: int | None = None,
) -> dict[str, np.ndarray]:
    """Grow several small trees at once, level by level. ``tree_ids`` holds each row's zero-based tree index."""
    classes, class_indices = np.unique(labels, return_inverse=True)
    counts = np.zeros((len(labels), len(classes)))
    counts[np.arange(len(labels)), class_indices] = weights
    nodes = tree_ids
    node_tree_ids = np.arange(len(seeds))
    node_ids = np.ones(len(seeds), np.int64)
    levels = []
    for depth in range(max_depth + 1):
        totals = np.column_stack(
            [np.bincount(nodes, column, len(node_ids)) for column in counts.T]
        )
        can_split = ((totals > 0).sum(axis=1) > 1) & (depth < max_depth)
        feature_mask = select_candidate_features(
            seeds[node_tree_ids], node_ids, values.shape[1], features_per_node
        )
        features, thresholds = _best_splits(
            nodes, values, counts, totals, feature_mask & can_split[:, None]
        )
        samples = totals.sum(axis=1).astype(np.int64)
        majority = classes[totals.argmax(axis=1)]
        levels.append(
            (
                node_tree_ids,
                node_ids,
                np.full(len(node_ids), depth),
                samples,
                features,
                thresholds,
                majority,
            )
        )

        is_internal = features >= 0
        if not is_internal.any():
            break
        active_rows = is_internal[nodes]
        nodes = nodes[active_rows]
        values = values[active_rows]
        counts = counts[active_rows]
        goes_right = values[np.arange(len(nodes)), features[nodes]] > thresholds[nodes]
        nodes = 2 * (is_internal.cumsum() - 1)[nodes] + goes_right
        node_tree_ids = node_tree_ids[is_internal].repeat(2)
        node_ids = (2 * node_ids[is_internal, None] + [0, 1]).ravel()
    names = (
        "tree",
        "node_id",
        "depth",
        "samples",
        "feature_index",
        "threshold",
        "label",
    )
    return dict(zip(names, map(np.concatenate, zip(*levels))))


def link_nodes(
    node_ids: np.ndarray, features: np.ndarray, thresholds: np.ndarray
) -> tuple:
    """Build the arrays for ``find_leaf_indices`` from nodes sorted by tree and node ID. Leaves have feature -1."""
    is_internal = features >= 0
    is_root = node_ids == 1
    # In this order, a left child is preceded by two children per earlier internal node and one root per tree so far.
    left_child = np.where(
        is_internal,
        2 * (is_internal.cumsum() - 1) + is_root.cumsum(),
        np.arange(len(node_ids)),
    )
    depth = int(node_ids.max()).bit_length() - 1
    return (
        np.flatnonzero(is_root),
        left_child,
        np.maximum(features, 0),
        np.where(is_internal, thresholds, np.inf),
        depth,
    )


def find_leaf_indices(
    linked_nodes: tuple, tree_ids: np.ndarray | int, values: np.ndarray
) -> np.ndarray:
    """Traverse each row's tree and return the index of its leaf in the linked node arrays."""
    roots, left_child, features, thresholds, depth = linked_nodes
    flat_values = values.ravel()
    row_offsets = np.arange(len(values)) * values.shape[1]
    node_indices = np.broadcast_to(roots[tree_ids], len(values))
    for _ in range(depth):
        goes_right = flat_values.take(
            row_offsets + features.take(node_indices)
        ) > thresholds.take(node_indices)
        node_indices = left_child.take(node_indices) + goes_right
    return node_indices
