"""Reference implementations of the numeric algorithms on in-memory arrays."""

import math
from collections import Counter, defaultdict

import numpy as np


def all_finite(*values) -> bool:
    return all(value is not None and math.isfinite(value) for value in values)


def is_valid_vector(vector, width: int = 8) -> bool:
    return vector is not None and len(vector) == width and all_finite(*vector)


def columns(rows: list[dict], *names: str) -> np.ndarray:
    return np.array([[row[name] for name in names] for row in rows], float).reshape(
        len(rows), len(names)
    )


def group_rows(rows, key_col: str) -> dict:
    groups = defaultdict(list)
    for row in rows:
        if row[key_col] is not None:
            groups[row[key_col]].append(row)
    return groups


def reference_linear_fit(
    x: np.ndarray, y: np.ndarray, rate: float = 0.01, steps: int = 1000
) -> list[dict]:
    design_matrix = np.column_stack([x, np.ones(len(x))])
    parameters = np.zeros(2)
    history = []
    with np.errstate(all="ignore"):
        for step in range(steps):
            errors = design_matrix @ parameters - y
            gradient = 2 * errors @ design_matrix / len(x)
            parameters = parameters - rate * gradient
            values = step, *parameters, errors @ errors / len(x), *gradient
            history.append(
                dict(
                    zip(
                        ("step", "slope", "intercept", "loss", "grad_m", "grad_b"),
                        values,
                    )
                )
            )
    return history


def logistic_probabilities(features: np.ndarray, parameters: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((features @ parameters[:-1] + parameters[-1]) / 2)) / 2


def logistic_gradient(
    features: np.ndarray, labels: np.ndarray, parameters: np.ndarray
) -> np.ndarray:
    errors = logistic_probabilities(features, parameters) - labels
    return np.append(errors @ features, errors.sum()) / len(labels)


def reference_logistic_fit(
    features: np.ndarray, labels: np.ndarray, rate: float = 0.01, steps: int = 10_000
) -> tuple:
    """Run gradient descent and return the final parameters (weights, then bias) and the first and last gradients."""
    parameters = np.zeros(features.shape[1] + 1)
    gradients = []
    for _ in range(steps):
        gradients.append(logistic_gradient(features, labels, parameters))
        parameters = parameters - rate * gradients[-1]
    return parameters, gradients[0], gradients[-1]


def _weighted_gini(counts: Counter) -> float:
    """Return the Gini impurity multiplied by the sample count."""
    n_samples = counts.total()
    return n_samples - sum(count * count for count in counts.values()) / n_samples


def all_splits(features: np.ndarray, labels: np.ndarray) -> list[tuple]:
    """Return (feature index, threshold, gain, left row count) for every split, ordered by feature and threshold."""
    total_counts = Counter(labels.tolist())
    splits = []
    for feature_index, column in enumerate(features.T):
        sorted_pairs = sorted(zip(column.tolist(), labels.tolist()))
        left_counts = Counter()
        for (value, label), (next_value, _) in zip(sorted_pairs, sorted_pairs[1:]):
            left_counts[label] += 1
            if value < next_value:
                gain = (
                    _weighted_gini(total_counts)
                    - _weighted_gini(left_counts)
                    - _weighted_gini(total_counts - left_counts)
                ) / len(labels)
                splits.append((feature_index, value, gain, left_counts.total()))
    return splits


def best_split(features: np.ndarray, labels: np.ndarray) -> tuple | None:
    splits = all_splits(features, labels)
    max_gain = max((split[2] for split in splits), default=0)
    return next((split for split in splits if split[2] >= max_gain - 1e-12), None)


def tree_nodes(
    features: np.ndarray, labels: np.ndarray, max_depth: int
) -> dict[int, dict]:
    nodes = {}
    stack = [(1, 0, np.arange(len(labels)))]
    while stack:
        node_id, depth, indices = stack.pop()
        split = (
            best_split(features[indices], labels[indices])
            if depth < max_depth
            else None
        )
        node = nodes[node_id] = {
            "node_id": node_id,
            "depth": depth,
            "samples": len(indices),
        }
        if split and split[2] > 1e-12:
            node.update(feature_index=split[0], threshold=split[1], prediction=None)
            left_mask = features[indices, split[0]] <= split[1]
            stack += [
                (2 * node_id, depth + 1, indices[left_mask]),
                (2 * node_id + 1, depth + 1, indices[~left_mask]),
            ]
        else:
            counts = Counter(labels[indices].tolist())
            node.update(
                feature_index=None,
                threshold=None,
                prediction=int(max(sorted(counts), key=counts.get)),
            )
    return nodes


def find_leaf(nodes: dict[int, dict], vector, node_id: int = 1) -> dict:
    node = nodes[node_id]
    if node["feature_index"] is None:
        return node
    return find_leaf(
        nodes,
        vector,
        2 * node_id + int(vector[node["feature_index"]] > node["threshold"]),
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centroids.T
        + (centroids**2).sum(axis=1),
        0,
    )


def lloyd(
    points: np.ndarray, centroids: np.ndarray, max_iterations: int = 300
) -> tuple[np.ndarray, np.ndarray]:
    assignments = None
    for _ in range(max_iterations):
        previous_assignments = assignments
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == k].mean(axis=0) if k in assignments else c
                for k, c in enumerate(centroids)
            ]
        )
        if np.array_equal(previous_assignments, assignments):
            break
    return centroids, assignments


def median_kmeans_cost(points: np.ndarray, count: int, fits: int = 9) -> float:
    """Return the median cost of repeated greedy k-means++ fits."""
    rng, costs = np.random.default_rng(0), []
    for _ in range(fits):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < count:
            min_sq_distances = squared_distances(points, centroids).min(axis=1)
            candidates = points[
                rng.choice(len(points), 4, p=min_sq_distances / min_sq_distances.sum())
            ]
            candidate_costs = np.minimum(
                min_sq_distances[:, None], squared_distances(points, candidates)
            ).sum(axis=0)
            centroids = np.vstack([centroids, candidates[candidate_costs.argmin()]])
        costs.append(
            squared_distances(points, lloyd(points, centroids)[0]).min(axis=1).sum()
        )
    return float(np.median(costs))


def assert_good_clustering(
    points: np.ndarray, rows: list[dict], count: int, fits: int = 9
) -> np.ndarray:
    """Assert that the clustering has converged at an acceptable cost, and return its centroids."""
    assignments, sq_distances = columns(rows, "cluster", "sq_distance").T
    assert set(assignments) == set(range(count))
    centroids = np.array([points[assignments == k].mean(axis=0) for k in range(count)])
    next_cost = squared_distances(points, centroids).min(axis=1).sum()
    assert 0.999 * sq_distances.sum() <= next_cost <= sq_distances.sum() * (1 + 1e-9)
    assert sq_distances.sum() <= 1.05 * median_kmeans_cost(points, count, fits)
    return centroids


def principal_axes(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute all sign-normalized principal axes and their variances using SVD."""
    _, singular_values, axes = np.linalg.svd(
        points - points.mean(axis=0), full_matrices=False
    )
    return np.array(
        [axis * np.sign(max(axis, key=abs)) for axis in axes]
    ), singular_values**2 / (len(points) - 1)


def count_best_stump_correct(features: np.ndarray, labels: np.ndarray) -> int:
    """Return the number of samples that the best decision stump classifies correctly."""
    correct_counts = labels.sum() + np.cumsum(
        1 - 2 * labels[features.argsort(axis=0)], axis=0
    )
    return max(correct_counts.max(), len(labels) - correct_counts.min())
