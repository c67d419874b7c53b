"""Principal component analysis.

Low-dimensional vectors take one pass: tasks aggregate their rows, and only a small covariance matrix is decomposed.
For high-dimensional vectors that matrix is never materialised. Instead, each pass multiplies it by a few randomly
initialised directions, so memory use in the tasks and the session is O(width * components).
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_repeat, expr, zip_with

from fitwright.functions.numeric import projection, sql_double, sql_doubles
from fitwright.operators.blocks import Blocks, tree_aggregate, to_matrix

log = logging.getLogger(__name__)

# A covariance matrix of this width takes 8 MB. The threshold only selects the solver; both give the same axes.
MAX_COVARIANCE_WIDTH = 1_024
# An axis has converged when its residual norm is below this fraction of its variance.
TOLERANCE = 1e-9
MAX_PASSES = 300
_OVERSAMPLING_DIRECTIONS = 10
_RETAINED_BLOCKS = 4
_UNROLLED_WIDTH = 64


class Scatter(NamedTuple):
    """The row count, mean and scatter matrix (summed outer products of the centred rows) of a set of vectors."""

    rows: int
    mean: np.ndarray
    products: np.ndarray


def merge_scatters(first: tuple, second: tuple) -> tuple:
    """Merge two scatter summaries (Chan, Golub and LeVeque, 1979). Numerically stable for data far from the origin."""
    n_a, mean_a, scatter_a = first
    n_b, mean_b, scatter_b = second
    n_rows, delta = n_a + n_b, mean_b - mean_a
    return (
        n_rows,
        mean_a + delta * (n_b / n_rows),
        scatter_a + scatter_b + np.outer(delta, delta) * (n_a * n_b / n_rows),
    )


def compute_block_scatter(vectors: np.ndarray) -> tuple:
    """Return a block's row count, mean and scatter matrix. The scatter is exactly zero if all rows are equal."""
    mean = vectors[0] + (vectors - vectors[0]).mean(axis=0)
    centred = vectors - mean
    return len(vectors), mean, centred.T @ centred


def scatter(points: DataFrame, features: str) -> Scatter | None:
    """Return the scatter summary of a column of finite, equal-length arrays, or None if there are no rows."""

    def summarise_batch(batch: pa.RecordBatch) -> tuple:
        return compute_block_scatter(to_matrix(batch[0]))

    total = tree_aggregate(points.select(features), summarise_batch, merge_scatters)
    return total and Scatter(*total)


@dataclass(frozen=True)
class PrincipalAxes:
    """Unit-length principal axes in descending order of variance, each signed so its largest loading is positive."""

    mean: list[float]
    axes: list[list[float]]
    variances: list[float]
    total_variance: float

    @classmethod
    def of(cls, summary: Scatter, components: int) -> "PrincipalAxes":
        """Compute the leading axes of centred, unscaled vectors from their scatter summary."""
        if not 1 <= components <= len(summary.mean):
            raise ValueError(
                f"Vectors of {len(summary.mean)} features cannot have {components} components."
            )
        covariance = summary.products / max(summary.rows - 1, 1)
        variances, eigenvectors = np.linalg.eigh(covariance)
        leading = eigenvectors.T[::-1][:components], variances[::-1][:components]
        return cls.signed(summary.mean, *leading, np.trace(covariance))

    @classmethod
    def signed(
        cls, mean: np.ndarray, axes: np.ndarray, variances: np.ndarray, total: float
    ) -> "PrincipalAxes":
        """Build an instance from unit axes, one per row, normalising their signs."""
        axes = axes * np.sign(
            np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
        )
        return cls(
            mean.tolist(),
            axes.tolist(),
            np.maximum(variances, 0).tolist(),
            float(total),
        )

    def scores(self, features: str) -> list[Column]:
        """Return one column per axis with the centred vector's projection onto it."""
        return [projection(features, axis, self.mean) for axis in self.axes]

    def with_rebuilt(self, points: DataFrame, features: str, name: str) -> DataFrame:
        """Add the column ``name`` with each vector reconstructed from its principal component scores."""
        if len(self.mean) > _UNROLLED_WIDTH:
            reconstruction = expr(sql_doubles(self.mean))
            for score, axis in zip(self.scores(features), self.axes):
                contribution = zip_with(
                    array_repeat(score, len(axis)),
                    expr(sql_doubles(axis)),
                    lambda a, b: a * b,
                )
                reconstruction = zip_with(
                    reconstruction, contribution, lambda a, b: a + b
                )
            return points.withColumn(name, reconstruction)
        scores = {
            f"_score{index}": score for index, score in enumerate(self.scores(features))
        }
        elements = (
            " + ".join(
                [
                    sql_double(mean),
                    *(
                        f"{score} * {sql_double(loading)}"
                        for score, loading in zip(scores, loadings)
                    ),
                ]
            )
            for mean, *loadings in zip(self.mean, *self.axes)
        )
        return (
            points.withColumns(scores)
            .withColumn(name, expr(f"array({', '.join(elements)})"))
            .drop(*scores)
        )


def fit_axes(
    points: DataFrame, features: str, width: int, components: int, seed: int = 42
) -> tuple[PrincipalAxes | None, int]:
    """Fit the leading principal axes of a column of finite arrays of length ``width``.

    Returns the axes (None if there are no rows) and the row count.
    """
    n_directions = components + _OVERSAMPLING_DIRECTIONS
    if (
        width <= max(MAX_COVARIANCE_WIDTH, (_RETAINED_BLOCKS + 1) * n_directions)
        or components < 1
    ):
        summary = scatter(points, features)
        return (
            (PrincipalAxes.of(summary, components), summary.rows)
            if summary
            else (None, 0)
        )

    with Blocks(points.select(features), lambda batch: to_matrix(batch[0])) as blocks:
        if (
            trace_summary := blocks.fold(
                _compute_block_scatter_trace, merge=_merge_scatter_traces
            )
        ) is None:
            return None, 0
        (n_rows, mean, trace), summary_bytes = trace_summary, 8 * width * n_directions

        def multiply_by_covariance(basis: np.ndarray) -> np.ndarray:
            return blocks.fold(
                _multiply_by_scatter, (mean, basis), summary_bytes=summary_bytes
            )[0] / max(n_rows - 1, 1)

        initial_directions = np.random.default_rng(seed).standard_normal(
            (width, n_directions)
        )
        axes, variances = _find_leading_subspace(
            multiply_by_covariance, initial_directions, components
        )
    return (
        PrincipalAxes.signed(mean, axes, variances, trace / max(n_rows - 1, 1)),
        n_rows,
    )


def _compute_block_scatter_trace(vectors: np.ndarray, _: None) -> tuple:
    """Like ``compute_block_scatter``, but with the trace in place of the full scatter matrix."""
    mean = vectors[0] + (vectors - vectors[0]).mean(axis=0)
    return len(vectors), mean, np.linalg.norm(vectors - mean) ** 2


def _merge_scatter_traces(first: tuple, second: tuple) -> tuple:
    (n_a, mean_a, trace_a), (n_b, mean_b, trace_b) = first, second
    n_rows, delta = n_a + n_b, mean_b - mean_a
    return (
        n_rows,
        mean_a + delta * (n_b / n_rows),
        trace_a + trace_b + delta @ delta * (n_a * n_b / n_rows),
    )


def _multiply_by_scatter(vectors: np.ndarray, model: tuple) -> tuple:
    mean, basis = model
    centred = vectors - mean
    return (centred.T @ (centred @ basis),)


def _find_leading_subspace(
    multiply: Callable, start: np.ndarray, components: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the leading eigenvectors and eigenvalues by randomised block Krylov iteration (Musco and Musco, 2015).

    Each pass keeps the best directions found so far and extends the basis with the residuals of the leading ones. When
    the variances are close together, this takes about the square root of the passes of plain subspace iteration.
    """
    n_directions = start.shape[1]
    basis = np.linalg.qr(start).Q
    products = multiply(basis)
    for _ in range(MAX_PASSES):
        variances, rotation = (
            result[..., ::-1] for result in np.linalg.eigh(basis.T @ products)
        )
        basis, products = (
            matrix @ rotation[:, : _RETAINED_BLOCKS * n_directions]
            for matrix in (basis, products)
        )
        residuals = (
            products[:, :n_directions]
            - basis[:, :n_directions] * variances[:n_directions]
        )
        thresholds = TOLERANCE * (variances[:components] + 1e-4 * variances[0])
        if (np.linalg.norm(residuals[:, :components], axis=0) <= thresholds).all():
            break
        new_directions = np.linalg.qr(np.hstack([basis, residuals])).Q[
            :, -n_directions:
        ]
        basis, products = np.hstack([basis, new_directions]), np.hstack(
            [products, multiply(new_directions)]
        )
    else:
        log.warning(
            "The principal axes have not converged after %d passes.", MAX_PASSES
        )
    return basis.T[:components], variances[:components]
