"""Binary logistic regression, fitted with a fixed number of gradient descent steps or to convergence.

To avoid scanning the data for each of ten thousand steps, gradient descent runs on a summary that is built the same
way at any data size. The feature space is binned, and the rows of a bin with more rows than Chebyshev nodes are
interpolated onto those nodes. The summary's *cells* are the nodes and the remaining feature vectors, with their row and
positive counts, so its size is bounded by the feature ranges rather than the row count. Bins are narrow enough that no
feature changes the score by more than 1 within a bin, which keeps every mean gradient accurate to about 1e-11.

The nodes per bin grow tenfold with each feature, so with more than two features each row is its own cell. Summaries
too large for one task stay distributed, and ``descent_path`` runs all their steps in about ten passes.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expr,
    floor,
    inline,
    isnull,
    lit,
    try_divide,
    when,
)

from fitwright.functions.numeric import is_finite, sigmoid, sql_double
from fitwright.operators.blocks import Blocks, add_up, map_small_groups, to_matrix
from fitwright.operators.descent_path import DescentPath, anchor_sums, moment_sums
from fitwright.operators.joins import Sized, balanced_join, materialize_with_stats
from fitwright.operators.pca import merge_scatters, compute_block_scatter
from fitwright.parallelism import task_count
from fitwright.workspace import checkpoint_and_measure, local_table, write_interim

log = logging.getLogger(__name__)

# Groups with more cells than this are fitted in shared distributed passes. So is a smaller group that holds a large
# enough fraction of all cells to make its task a straggler. The results are the same either way.
MAX_TASK_CELLS = 2_000_000
_MIN_DISTRIBUTED_CELLS = 20_000
_GROUPS_PER_PASS = 32
_MAX_COMPRESSED_FEATURES = 2
_CELLS_PER_TASK = 500, 200_000
_CHEBYSHEV_NODES = np.cos((np.arange(10) + 0.5) * np.pi / 10)
_INITIAL_BIN_WIDTH = 1 / 4
_MAX_NEWTON_PASSES = 200
_VECTOR_COLUMNS = "parameters", "first_gradient", "last_gradient", "peaks"
_FIT_SCHEMA = ", ".join(
    ["rows bigint", *(f"{name} array<double>" for name in _VECTOR_COLUMNS)]
)


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model with one weight per named feature and a bias."""

    features: list[str]
    weights: list[float]
    bias: float

    def score(self) -> Column:
        """Return the log-odds of class 1, or null unless every feature is finite."""
        terms = (
            f"{sql_double(weight)} * `{feature}`"
            for feature, weight in zip(self.features, self.weights)
        )
        return when(
            is_finite(*self.features), expr(" + ".join([*terms, sql_double(self.bias)]))
        )

    def probability(self) -> Column:
        """Return the probability of class 1."""
        return sigmoid(self.score())

    def prediction(self) -> Column:
        """Return class 1 if its probability is at least 0.5, otherwise class 0."""
        return (self.probability() >= 0.5).cast("int")

    def gradient(self, label: str) -> list[Column]:
        """Return aggregate expressions for the gradient of the mean log loss (weights first, then bias)."""
        error = self.probability() - col(label)
        return [*(avg(col(feature) * error) for feature in self.features), avg(error)]


@dataclass(frozen=True)
class GradientDescentFit:
    """A gradient descent result, with the gradients of the first and last steps (weights first, then bias)."""

    model: LogisticModel
    rows: int
    first_gradient: list[float]
    last_gradient: list[float]


def fit_gradient_descent(
    rows: DataFrame,
    features: Sequence[str],
    label: str,
    rate: float = 0.01,
    steps: int = 10_000,
) -> GradientDescentFit | None:
    """Fit by full-batch gradient descent, initialised at zero, without regularisation or early stopping.

    Only rows with finite features and a label of 0 or 1 are used. Return None if there are no such rows.
    """
    fit = _fit_with_adaptive_bins(
        rows.withColumn("_group", lit(0)),
        ["_group"],
        list(features),
        label,
        rate,
        steps,
        _collect_single_fit,
    )
    if fit is None:
        return None
    *weights, bias = fit["parameters"]
    model = LogisticModel(list(features), weights, bias)
    return GradientDescentFit(
        model, fit["rows"], fit["first_gradient"], fit["last_gradient"]
    )


def descend_per_group(
    rows: DataFrame,
    groups: Sequence[str],
    features: Sequence[str],
    label: str,
    rate: float = 0.01,
    steps: int = 10_000,
) -> DataFrame:
    """Fit a separate model per group, as in ``fit_gradient_descent``, skipping groups with null keys.

    Return each group's row count (``rows``) and ``parameters`` (weights first, then bias).
    """
    fits = _fit_with_adaptive_bins(
        rows.dropna(subset=list(groups)),
        list(groups),
        list(features),
        label,
        rate,
        steps,
        _materialize_fits,
    )
    return fits.select(*groups, "rows", "parameters")


def _collect_single_fit(fits: DataFrame, width: int) -> tuple[Row | None, list[float]]:
    fit = next(iter(fits.collect()), None)
    return fit, fit["peaks"][:width] if fit else [0.0] * width


def _materialize_fits(fits: DataFrame, width: int) -> tuple[DataFrame, list[float]]:
    max_peaks = array(*(expr(f"coalesce(max(peaks[{i}]), 0D)") for i in range(width)))
    checkpointed_df, metrics = checkpoint_and_measure(fits, peaks=max_peaks)
    return checkpointed_df, metrics["peaks"]


def _fit_with_adaptive_bins(
    rows: DataFrame,
    groups: list[str],
    features: list[str],
    label: str,
    rate: float,
    steps: int,
    evaluate: Callable,
) -> DataFrame | Row | None:
    """Aggregate the rows into cells and fit them, retrying with narrower bins if a weight grows too large.

    ``evaluate`` computes the DataFrame of fits and returns the result with each weight's peak absolute value.
    """
    if steps < 1:
        raise ValueError("A descent takes at least one step.")
    valid_df = rows.filter(is_finite(*features) & col(label).isin(0, 1))
    feature_cols = (col(feature).cast("double").alias(feature) for feature in features)
    valid_df = valid_df.select(
        *groups, *feature_cols, col(label).cast("double").alias("_label")
    )
    bin_widths = np.full(len(features), _INITIAL_BIN_WIDTH)
    while True:
        fits = _fit_cells(
            _aggregate_cells(valid_df, groups, features, bin_widths),
            groups,
            features,
            rate,
            steps,
        )
        fits, peaks = evaluate(fits, len(features))
        score_ranges = bin_widths * peaks
        if not (score_ranges > 1).any():
            return fits
        bin_widths = bin_widths / np.where(score_ranges > 1, 2 * score_ranges, 1)


def _aggregate_cells(
    rows: DataFrame, groups: list[str], features: list[str], bin_widths: np.ndarray
) -> Sized:
    """Aggregate the rows into cells. A feature that is constant within a dense bin is not interpolated there."""
    if len(features) == 1:
        return _aggregate_cells_1d(rows, groups, features[0], bin_widths[0])
    if len(features) > _MAX_COMPRESSED_FEATURES:
        cells = rows.selectExpr(
            "*", "1D AS _rows", "_label AS _positives", "false AS _condensed"
        )
        return materialize_with_stats(cells.drop("_label"), write_interim)
    bin_cols = [f"_corner{i}" for i in range(len(features))]
    # Leave a row unbinned if its values are too large for double precision to distinguish the nodes.
    scaled = [
        try_divide(feature, lit(bin_width))
        for feature, bin_width in zip(features, bin_widths)
    ]
    binned_df = rows.withColumns(
        {
            name: when(F.abs(value) < 1e9, floor(value))
            for name, value in zip(bin_cols, scaled)
        }
    )
    varies = array(*(F.min(feature) < F.max(feature) for feature in features)).alias(
        "_varies"
    )
    bin_stats_df = (
        binned_df.dropna(subset=bin_cols)
        .groupBy(*groups, *bin_cols)
        .agg(count("*").alias("_size"), varies)
    )
    dense_bins_df = bin_stats_df.filter(
        f"_size > pow({len(_CHEBYSHEV_NODES)}, size(array_remove(_varies, false)))"
    )
    dense_bins_df = dense_bins_df.filter("array_contains(_varies, true)").drop("_size")

    weighted_df = balanced_join(
        binned_df, dense_bins_df, [*groups, *bin_cols], "left"
    ).withColumn("_weight", lit(1.0))
    for i, (feature, bin_col, bin_width) in enumerate(
        zip(features, bin_cols, bin_widths)
    ):
        passthrough_sql = f"array(struct(`{feature}` AS _position, 1D AS _share))"
        weighted_df = (
            weighted_df.withColumn("_offset", 2 * (scaled[i] - col(bin_col)) - 1)
            .selectExpr(
                "*",
                f"inline(if(_varies[{i}], {_node_weights_sql(bin_col, bin_width)}, {passthrough_sql}))",
            )
            .withColumns(
                {feature: col("_position"), "_weight": expr("_weight * _share")}
            )
            .drop("_position", "_share")
        )
    agg_exprs = (
        "sum(_weight) AS _rows",
        "sum(_weight * _label) AS _positives",
        "bool_or(_varies IS NOT NULL) AS _condensed",
    )
    return materialize_with_stats(
        weighted_df.groupBy(*groups, *features).agg(*map(expr, agg_exprs))
    )


def _aggregate_cells_1d(
    rows: DataFrame, groups: list[str], feature: str, side: float
) -> Sized:
    """Aggregate a single feature into cells in one scan. With so few nodes, sparse bins are aggregated too."""
    scaled = try_divide(feature, lit(side))
    binned_df = rows.withColumn("_corner", when(F.abs(scaled) < 1e9, floor(scaled)))
    binned_df = binned_df.withColumn("_offset", 2 * (scaled - col("_corner")) - 1)
    format_cell = "struct({} AS _position, sum({}) AS _rows, sum({} * _label) AS _positives, {} AS _condensed)".format
    nodes_sql = ", ".join(
        format_cell(position, weight, weight, "true")
        for position, weight in _interpolation_nodes_sql("_corner", side)
    )
    min_sql = f"min(`{feature}`)"
    max_sql = f"max(`{feature}`)"
    cells = expr(
        f"if({min_sql} < {max_sql}, array({nodes_sql}), array({format_cell(min_sql, '1D', '1D', 'false')})) AS _cells"
    )
    bins_df = binned_df.groupBy(
        *groups, "_corner", when(isnull("_corner"), col(feature))
    ).agg(cells)
    return materialize_with_stats(
        bins_df.select(*groups, inline("_cells")).withColumnRenamed(
            "_position", feature
        )
    )


def _interpolation_nodes_sql(bin_col: str, side: float) -> Iterator[tuple[str, str]]:
    """Yield SQL for each node's position along one bin axis and its Lagrange weight at ``_offset`` (-1 to 1)."""
    for index, node in enumerate(_CHEBYSHEV_NODES):
        other_nodes = np.delete(_CHEBYSHEV_NODES, index)
        numerator = " * ".join(
            f"(_offset - {sql_double(other)})" for other in other_nodes
        )
        position = f"({bin_col} + {sql_double((node + 1) / 2)}) * {sql_double(side)}"
        yield position, f"{numerator} / {sql_double(np.prod(node - other_nodes))}"


def _node_weights_sql(bin_col: str, side: float) -> str:
    nodes = (
        f"struct({position} AS _position, {weight} AS _share)"
        for position, weight in _interpolation_nodes_sql(bin_col, side)
    )
    return f"array({', '.join(nodes)})"


def _fit_cells(
    cells: Sized, groups: list[str], features: list[str], rate: float, steps: int
) -> DataFrame:
    spark = cells.table.sparkSession
    small_groups_df = cells.table
    distributed_fits = []
    schema = f"{cells.table.select(*groups).schema.toDDL()}, {_FIT_SCHEMA}"
    max_cells = min(
        MAX_TASK_CELLS, max(_MIN_DISTRIBUTED_CELLS, cells.rows // _GROUPS_PER_PASS)
    )
    if cells.rows > max_cells:
        oversized = materialize_with_stats(
            cells.table.groupBy(*groups)
            .count()
            .filter(col("count") > max_cells)
            .select(*groups)
        )
        if oversized.rows:
            distributed_fits = _descend_by_passes(
                cells.table, oversized.table, features, rate, steps
            )
            small_groups_df = balanced_join(cells.table, oversized, groups, "left_anti")
    fit_batch = partial(
        _fit_group_batch, groups=groups, features=features, rate=rate, steps=steps
    )
    fits = map_small_groups(
        small_groups_df,
        groups,
        fit_batch,
        schema,
        task_count(spark, cells.rows, *_CELLS_PER_TASK),
    )
    return (
        fits.union(local_table(spark, distributed_fits, schema))
        if distributed_fits
        else fits
    )


def _run_gradient_descent(
    compute_gradient: Callable, shape: tuple, rate: float, steps: int
) -> tuple:
    """Return the final parameters, the first and last gradients, and each parameter's peak absolute value."""
    parameters, peak = np.zeros(shape), 0.0
    with np.errstate(over="ignore"):
        first_gradient = compute_gradient(parameters)
        for _ in range(steps):
            last_gradient = compute_gradient(parameters)
            parameters = parameters - rate * last_gradient
            peak = np.maximum(peak, np.abs(parameters))
    return parameters, first_gradient, last_gradient, peak


def _cells_to_arrays(
    cells: pa.Table | pa.RecordBatch, features: Sequence[str]
) -> tuple:
    """Return the cells' input matrix (one row per parameter), row counts and positive counts."""
    inputs = np.array(
        [*(cells[feature].to_numpy() for feature in features), np.ones(cells.num_rows)]
    )
    return inputs, cells["_rows"].to_numpy(), cells["_positives"].to_numpy()


def _fit_group_batch(
    cells: pa.Table,
    starts: np.ndarray,
    groups: list[str],
    features: Sequence[str],
    rate: float,
    steps: int,
) -> pa.Table:
    """Run gradient descent vectorised over a batch of groups."""
    inputs, row_counts, positive_counts = _cells_to_arrays(cells, features)
    group_sizes = np.diff(starts, append=cells.num_rows)
    totals = np.rint(np.add.reduceat(row_counts, starts))

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        neg_logits = np.einsum(
            "pc,pc->c", np.repeat(-parameters, group_sizes, axis=1), inputs
        )
        return (
            np.add.reduceat(
                inputs * (row_counts / (1 + np.exp(neg_logits)) - positive_counts),
                starts,
                axis=1,
            )
            / totals
        )

    parameters, first_gradient, last_gradient, peak = _run_gradient_descent(
        compute_gradient, (len(inputs), len(starts)), rate, steps
    )
    is_condensed = np.logical_or.reduceat(cells["_condensed"].to_numpy(), starts)
    return pa.table(
        {
            **{group: cells[group].take(starts) for group in groups},
            "rows": totals.astype(np.int64),
            "parameters": parameters.T.tolist(),
            "first_gradient": first_gradient.T.tolist(),
            "last_gradient": last_gradient.T.tolist(),
            "peaks": np.where(is_condensed, peak, 0.0).T.tolist(),
        }
    )


def _descend_by_passes(
    cells: DataFrame, keys: DataFrame, features: list[str], rate: float, steps: int
) -> list[tuple]:
    """Fit the groups in ``keys`` using distributed passes.

    The keys are collected to the driver: a few dozen, plus at most one per ``MAX_TASK_CELLS`` cells.
    """
    group_keys = keys.collect()
    group_lookup = [(*key, group_id) for group_id, key in enumerate(group_keys)]
    group_lookup = local_table(
        cells.sparkSession, group_lookup, f"{keys.schema.toDDL()}, _number int"
    )

    def split_by_group(batch: pa.RecordBatch) -> dict[int, tuple]:
        group_ids = batch["_number"].to_numpy()
        group_batches = {
            group_id: batch.filter(group_ids == group_id)
            for group_id in np.unique(group_ids).tolist()
        }
        return {
            group_id: (
                *_cells_to_arrays(group, features),
                group["_condensed"].true_count,
            )
            for group_id, group in group_batches.items()
        }

    def compute_moments(block: dict, _: None) -> dict:
        return {
            group_id: (*moment_sums(inputs, row_counts), num_nodes)
            for group_id, (inputs, row_counts, _, num_nodes) in block.items()
        }

    def compute_anchor_sums(block: dict, anchors: dict) -> dict:
        return {
            group_id: (anchor_sums(*block[group_id][:3], anchors[group_id]),)
            for group_id in block.keys() & anchors.keys()
        }

    fits, paths = [], {}
    with Blocks(
        balanced_join(cells, group_lookup, keys.columns), split_by_group
    ) as blocks:
        moments = blocks.fold(compute_moments, merge=_merge_sums_by_group)
        pending_paths = (
            (group_id, DescentPath(group_moments[:-1], rate, steps))
            for group_id, group_moments in sorted(moments.items())
        )
        while paths := paths | dict(
            islice(pending_paths, _GROUPS_PER_PASS - len(paths))
        ):
            anchors = {group_id: path.anchors for group_id, path in paths.items()}
            for group_id, (sums,) in blocks.fold(
                compute_anchor_sums, anchors, _merge_sums_by_group
            ).items():
                paths[group_id].advance(sums)
                if paths[group_id].finished:
                    path, is_condensed = paths.pop(group_id), moments[group_id][-1] > 0
                    vectors = (
                        path.parameters,
                        path.first_gradient,
                        path.last_gradient,
                        path.peak * is_condensed,
                    )
                    fits.append(
                        (
                            *group_keys[group_id],
                            round(path.rows),
                            *(vector.tolist() for vector in vectors),
                        )
                    )
    return fits


def _merge_sums_by_group(
    first: dict[int, tuple], second: dict[int, tuple]
) -> dict[int, tuple]:
    return (
        first
        | second
        | {
            group_id: add_up(first[group_id], second[group_id])
            for group_id in first.keys() & second.keys()
        }
    )


@dataclass(frozen=True)
class NewtonFit:
    """The weights and bias that minimise the mean log loss."""

    weights: list[float]
    bias: float
    rows: int
    log_loss: float


def _newton_sums(block: tuple, model: tuple) -> tuple:
    (vectors, labels), (mean, scale, parameters) = block, model
    inputs = np.column_stack([(vectors - mean) / scale, np.ones(len(labels))])
    signs = 2.0 * labels - 1
    margins = signs * (inputs @ parameters)
    error_probs = np.exp(-np.logaddexp(0, margins))
    return (
        np.logaddexp(0, -margins).sum(),
        -(signs * error_probs) @ inputs,
        (inputs.T * (error_probs * (1 - error_probs))) @ inputs,
    )


def fit_newton(rows: DataFrame, features: str, label: str) -> NewtonFit | None:
    """Minimise the unregularised log loss with Newton's method, in about ten passes regardless of the row count.

    ``features`` must hold finite arrays of equal length and ``label`` must be 0 or 1.
    Return None unless both classes are present.
    """
    with Blocks(
        rows.select(features, label),
        lambda batch: (to_matrix(batch[0]), batch[1].to_numpy()),
    ) as blocks:
        summary = blocks.fold(
            lambda block, _: compute_block_scatter(np.column_stack(block)),
            merge=merge_scatters,
        )
        if summary is None or summary[2][-1, -1] == 0:
            return None
        num_rows, means, scatter = summary
        mean = means[:-1]
        scale = np.sqrt(np.diag(scatter)[:-1] / num_rows)
        scale[scale == 0] = 1

        best_params = np.append(
            np.zeros(len(mean)), np.log(means[-1] / (1 - means[-1]))
        )
        loss = np.inf
        step = np.zeros_like(best_params)
        for _ in range(_MAX_NEWTON_PASSES):
            trial_loss, gradient, hessian = blocks.fold(
                _newton_sums, (mean, scale, best_params + step)
            )
            if trial_loss > loss:
                step /= 2
                continue
            best_params, loss = best_params + step, trial_loss
            step = -np.linalg.lstsq(hessian, gradient)[0]
            # With separable classes the loss has no minimum and only approaches 0.
            if -step @ gradient <= 1e-11 * loss or loss <= 1e-7 * num_rows:
                break
        else:
            log.warning(
                "Logistic regression has not converged after %d passes.",
                _MAX_NEWTON_PASSES,
            )
    weights = best_params[:-1] / scale
    return NewtonFit(
        weights.tolist(),
        float(best_params[-1] - weights @ mean),
        num_rows,
        float(loss / num_rows),
    )
