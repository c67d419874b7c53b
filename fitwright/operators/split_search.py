"""Exact, histogram-based search for the best split of decision tree nodes of any size.

Sorting every feature at every tree level would shuffle the data repeatedly. Instead, each pass computes class counts
over value ranges of each feature. A range's maximum is an observed value whose gain is known exactly, and because the
gain is convex in the class counts, the same counts give an upper bound for every threshold inside the range. The next
pass subdivides only the ranges whose bound reaches the best gain, until none remain. A level converges in a few
passes. Only counts are shuffled, and each pass collects a bounded number of ranges to the driver, once. The interval
bounding technique is from Alsabti, Ranka and Singh, "CLOUDS" (1998).
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitwright.operators.blocks import Blocks, to_matrix
from fitwright.operators.gini import (
    TIE_TOLERANCE,
    gain,
    link_nodes,
    select_candidate_features,
    find_leaf_indices,
)

# Maximum number of ranges returned per pass, and the maximum and minimum number of bins per range.
RANGES_PER_PASS = 2**18
MOST_PARTS = 512
_MIN_BINS = 16
# Returning this many ranges is cheaper than an extra pass, so a pass that needs fewer uses finer bins.
_CHEAP_RANGES = 2**13
_HISTOGRAM_SCHEMA = "part bigint, label int, weight bigint, low double, high double"


class NodeSearch:
    """Split search state for one node: class counts over sorted ranges that cover each candidate feature."""

    def __init__(
        self,
        tree: int,
        node_id: int,
        total: np.ndarray,
        features: np.ndarray,
        extent: tuple,
        slack: float,
    ):
        self.tree = tree
        self.node_id = node_id
        self.total = total
        self._slack = slack
        self._features = features
        self._lows = extent[0][features]
        self._highs = extent[1][features]
        self._counts = np.tile(total, (len(features), 1))
        self._assess()

    def open_ranges(self) -> tuple:
        """Return the feature, min, max and suggested bin count of the ranges to subdivide, highest gain bound first.

        Most bounds drop below the best gain once a bin has fewer rows than the square root of the node size, which is
        the scale of random variation in class counts. Finer bins only help an approximate search (nonzero slack),
        which stops at the best bin edge.
        """
        sizes = self._counts[self._open].sum(axis=1)
        num_bins = (
            np.full(len(sizes), MOST_PARTS)
            if self._slack
            else np.int64(np.ceil(4 * sizes / self.total.sum() ** 0.5))
        )
        return (
            self._features[self._open],
            self._lows[self._open],
            self._highs[self._open],
            num_bins,
        )

    def subdivide(
        self,
        features: np.ndarray,
        lows: np.ndarray,
        highs: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        """Replace the open ranges with their bins."""
        old = (self._features, self._lows, self._highs, self._counts)
        new = (features, lows, highs, counts)
        merged = [
            np.concatenate([np.delete(existing, self._open, axis=0), bins])
            for existing, bins in zip(old, new)
        ]
        order = np.lexsort((merged[1], merged[0]))
        self._features, self._lows, self._highs, self._counts = (
            column[order] for column in merged
        )
        self._assess()

    @property
    def settled(self) -> bool:
        """Whether the search has converged on the best split."""
        return not len(self._open)

    def best(self) -> tuple[int, float, np.ndarray, float] | None:
        """Return the best split's feature, threshold, left class counts and gain, or None if no split is possible."""
        best_gain = self._gains.max(initial=-np.inf)
        if best_gain == -np.inf:
            return None
        index = np.argmax(self._gains >= best_gain - TIE_TOLERANCE)
        return (
            int(self._features[index]),
            float(self._highs[index]),
            self._left[index],
            float(best_gain),
        )

    def _assess(self) -> None:
        feature_ranks = np.unique(self._features, return_inverse=True)[1]
        self._left = self._counts.cumsum(axis=0) - feature_ranks[:, None] * self.total
        is_valid_split = self._left.sum(axis=1) < self.total.sum()
        self._gains = np.full(len(is_valid_split), -np.inf)
        self._gains[is_valid_split] = gain(self._left[is_valid_split], self.total)

        divisible = np.flatnonzero(self._lows < self._highs)
        bounds = self._bounds(divisible)
        best_gain = self._gains.max(initial=-np.inf)
        is_candidate = (bounds >= best_gain - TIE_TOLERANCE + self._slack) & (
            (bounds > TIE_TOLERANCE) | (best_gain == -np.inf)
        )
        self._open = divisible[is_candidate][np.argsort(-bounds[is_candidate])][
            : RANGES_PER_PASS // _MIN_BINS
        ]

    def _bounds(self, range_indices: np.ndarray) -> np.ndarray:
        """Return an upper bound on the gain of any split inside each range.

        A split inside a range of m rows sends 1 to m - 1 of them left. In the best case, they all belong to a single
        class present in the range.
        """
        counts = self._counts[range_indices]
        preceding_counts = self._left[range_indices] - counts
        bounds = np.full(len(range_indices), -np.inf)
        for label in np.flatnonzero(self.total):
            for num_left in (1, counts.sum(axis=1) - 1):
                left = preceding_counts.copy()
                left[:, label] += num_left
                bounds = np.where(
                    counts[:, label] > 0,
                    np.maximum(bounds, gain(left, self.total)),
                    bounds,
                )
        return bounds


def _aggregate_bins(bins: pa.Table) -> pa.Table:
    grouped = bins.group_by(["part", "label"], use_threads=False)
    aggregated = grouped.aggregate([("weight", "sum"), ("low", "min"), ("high", "max")])
    return aggregated.rename_columns(
        {"weight_sum": "weight", "low_min": "low", "high_max": "high"}
    )


def _merge_histograms(first: pa.Table, second: pa.Table) -> pa.Table:
    return _aggregate_bins(pa.concat_tables([first, second]))


def _rows_to_histogram(
    bin_ids: np.ndarray, labels: np.ndarray, weights: np.ndarray, values: np.ndarray
) -> pa.Table:
    return _aggregate_bins(
        pa.table(
            {
                "part": bin_ids,
                "label": labels,
                "weight": weights,
                "low": values,
                "high": values,
            }
        )
    )


def _compute_block_histogram(block: tuple, request: tuple) -> pa.Table:
    """Count a block's rows in equal-width bins of the requested ranges, which are sorted by leaf and lower bound."""
    trees, values, labels, weights = block
    links, leaves, features, lows, highs, num_bins = request
    leaf_of_row = find_leaf_indices(links, trees, values)
    binned = []
    for feature in np.unique(features):
        ranges = np.flatnonzero(features == feature)
        column = values[:, feature]
        # Complex numbers sort by real and then imaginary part, so this is a binary search on the key (leaf, value).
        range_ids = ranges[
            np.searchsorted(
                leaves[ranges] + 1j * lows[ranges], leaf_of_row + 1j * column, "right"
            )
            - 1
        ]
        rows = np.flatnonzero(
            (leaves[range_ids] == leaf_of_row)
            & (lows[range_ids] <= column)
            & (column <= highs[range_ids])
        )
        range_ids, column = range_ids[rows], column[rows]
        scale = np.maximum(np.abs(lows), np.abs(highs))[
            range_ids
        ]  # Avoids overflow and underflow in the differences
        low = lows[range_ids] / scale
        high = highs[range_ids] / scale
        bins = np.minimum(
            (column / scale - low) / (high - low) * num_bins[range_ids],
            num_bins[range_ids] - 1,
        ).astype(np.int64)
        binned.append(
            (range_ids * num_bins.max() + bins, labels[rows], weights[rows], column)
        )
    return _rows_to_histogram(*map(np.concatenate, zip(*binned)))


def _compute_block_stats(block: tuple, _) -> tuple:
    trees, values, labels, weights = block
    return (
        _rows_to_histogram(trees, labels, weights, np.zeros(len(trees))),
        values.min(axis=0),
        values.max(axis=0),
    )


def _merge_block_stats(first: tuple, second: tuple) -> tuple:
    return (
        _merge_histograms(first[0], second[0]),
        np.minimum(first[1], second[1]),
        np.maximum(first[2], second[2]),
    )


class SplitSearch:
    """Split search over cached training rows, which may belong to multiple trees indexed from 0."""

    def __init__(self, blocks: Blocks, stats: tuple):
        histogram, *self._extent = stats
        self._blocks, self._width = blocks, len(self._extent[0])
        self._classes = np.unique(histogram["label"].to_numpy())
        self._totals = self._by_part(histogram)[3]

    def best_per_feature(self, slack: float) -> list[tuple[int, float, int, float]]:
        """Return (feature, threshold, left row count, gain) for a split within ``slack`` of each feature's best gain."""
        searches = [
            NodeSearch(0, 1, self._totals[0], np.array([f]), self._extent, slack)
            for f in range(self._width)
        ]
        root = link_nodes(np.array([1]), np.array([-1]), np.array([np.nan]))
        while pending := [search for search in searches if not search.settled]:
            self._narrow(pending, root, {(0, 1): 0})
        best_splits = filter(None, (search.best() for search in searches))
        return [
            (feature, threshold, int(left.sum()), score)
            for feature, threshold, left, score in best_splits
        ]

    def grow(
        self, max_depth: int, seeds: np.ndarray, features_per_node: int | None = None
    ) -> dict[str, np.ndarray]:
        """Grow all trees, with the same result as ``gini.grow``. Pending nodes are batched into shared passes."""
        nodes: dict[tuple[int, int], dict] = {}
        searches = []

        def add_node(tree: int, node_id: int, total: np.ndarray) -> None:
            depth = node_id.bit_length() - 1
            nodes[tree, node_id] = {
                "tree": tree,
                "node_id": node_id,
                "depth": depth,
                "samples": int(total.sum()),
                "feature_index": -1,
                "threshold": np.nan,
                "label": self._classes[total.argmax()],
            }
            if depth < max_depth and np.count_nonzero(total) > 1:
                [feature_mask] = select_candidate_features(
                    seeds[[tree]], np.array([node_id]), self._width, features_per_node
                )
                searches.append(
                    NodeSearch(
                        tree,
                        node_id,
                        total,
                        np.flatnonzero(feature_mask),
                        self._extent,
                        0.0,
                    )
                )

        for tree, total in enumerate(self._totals):
            add_node(tree, 1, total)
        while True:
            pending = []
            while searches:
                search = searches.pop()
                if not search.settled:
                    pending.append(search)
                elif (best := search.best()) and best[3] > TIE_TOLERANCE:
                    feature, threshold, left, _ = best
                    nodes[search.tree, search.node_id].update(
                        feature_index=feature, threshold=threshold
                    )
                    add_node(search.tree, 2 * search.node_id, left)
                    add_node(search.tree, 2 * search.node_id + 1, search.total - left)
            keys = sorted(nodes)
            node_arrays = {
                name: np.array([nodes[key][name] for key in keys])
                for name in nodes[keys[0]]
            }
            if not pending:
                return node_arrays
            links = link_nodes(
                node_arrays["node_id"],
                node_arrays["feature_index"],
                node_arrays["threshold"],
            )
            self._narrow(
                pending, links, {key: position for position, key in enumerate(keys)}
            )
            searches.extend(reversed(pending))

    def _narrow(
        self, searches: Sequence[NodeSearch], links: tuple, node_positions: dict
    ) -> None:
        """Run one histogram pass, refining as many searches as fit within the per-pass range limit."""
        requested = [search.open_ranges() for search in searches]
        range_counts = np.array([len(features) for features, *_ in requested])
        range_counts = range_counts[
            range_counts.cumsum() <= RANGES_PER_PASS // _MIN_BINS
        ]
        search_ids = np.repeat(np.arange(len(range_counts)), range_counts)
        features, lows, highs, suggested_bins = map(
            np.concatenate, zip(*requested[: len(range_counts)])
        )
        leaves = np.array(
            [node_positions[search.tree, search.node_id] for search in searches]
        )[search_ids]
        order = np.lexsort((lows, leaves))
        min_bins = max(_MIN_BINS, _CHEAP_RANGES // len(order))
        max_bins = min(MOST_PARTS, RANGES_PER_PASS // len(order))
        num_bins = np.clip(suggested_bins[order], min(min_bins, max_bins), max_bins)

        request = (
            links,
            leaves[order],
            features[order],
            lows[order],
            highs[order],
            num_bins,
        )
        aggregations = (
            F.sum("weight").alias("weight"),
            F.min("low").alias("low"),
            F.max("high").alias("high"),
        )
        with self._blocks.table(
            _compute_block_histogram, request, _HISTOGRAM_SCHEMA
        ) as block_histograms:
            histogram = (
                block_histograms.groupBy("part", "label").agg(*aggregations).toArrow()
            )
        bin_ids, bin_lows, bin_highs, counts = self._by_part(histogram)
        parent_ranges = order[bin_ids // num_bins.max()]
        bin_order = np.argsort(parent_ranges, kind="stable")
        for search, bins in zip(
            searches,
            np.split(bin_order, np.bincount(search_ids[parent_ranges]).cumsum()[:-1]),
        ):
            search.subdivide(
                features[parent_ranges[bins]],
                bin_lows[bins],
                bin_highs[bins],
                counts[bins],
            )

    def _by_part(self, histogram: pa.Table) -> tuple:
        """Return a histogram's distinct bin IDs with each bin's minimum, maximum and class counts."""
        bin_ids, index = np.unique(histogram["part"].to_numpy(), return_inverse=True)
        lows = np.full(len(bin_ids), np.inf)
        highs = np.full(len(bin_ids), -np.inf)
        np.minimum.at(lows, index, histogram["low"].to_numpy())
        np.maximum.at(highs, index, histogram["high"].to_numpy())
        counts = np.zeros((len(bin_ids), len(self._classes)))
        counts[index, np.searchsorted(self._classes, histogram["label"].to_numpy())] = (
            histogram["weight"].to_numpy()
        )
        return bin_ids, lows, highs, counts


@contextmanager
def split_search(rows: DataFrame) -> Iterator[SplitSearch | None]:
    """Cache the training rows and yield a ``SplitSearch`` over them, or None if there are no rows.

    Rows must have ``tree``, finite ``features``, an integer ``label`` and a positive integer ``weight``.
    """

    def pack_batch(batch: pa.RecordBatch) -> tuple:
        return (
            batch[0].to_numpy(),
            to_matrix(batch[1]),
            batch[2].to_numpy(),
            batch[3].to_numpy(),
        )

    with Blocks(
        rows.selectExpr("bigint(tree)", "features", "int(label)", "bigint(weight)"),
        pack_batch,
    ) as blocks:
        stats = blocks.fold(_compute_block_stats, merge=_merge_block_stats)
        yield stats and SplitSearch(blocks, stats)
