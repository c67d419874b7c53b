"""Linear regression.

The squared-error gradient depends on the data only through means and covariances. A single aggregation is therefore
enough for any number of gradient descent steps at any learning rate, as well as for the least-squares solution.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import count, islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    covar_pop,
    expr,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from fitwright.functions.numeric import is_finite

# Gradient descent has diverged if the magnitude of a final parameter exceeds this value.
DIVERGENCE_THRESHOLD = 1e12
_COLLINEARITY_THRESHOLD = 1e-12


class LineMoments(NamedTuple):
    """Sufficient statistics for simple linear regression. Fields are scalars, or columns when fitting per group."""

    rows: int
    mean_x: float
    mean_y: float
    var_x: float
    var_y: float
    covariance: float

    def gradient(self, slope, intercept):
        """Return the gradient of the mean squared error with respect to the slope and intercept."""
        mean_residual = self.mean_y - slope * self.mean_x - intercept
        return (
            -2 * (self.covariance - slope * self.var_x + self.mean_x * mean_residual),
            -2 * mean_residual,
        )

    def loss(self, slope: float, intercept: float) -> float:
        """Return the mean squared error for the given slope and intercept."""
        mean_residual = self.mean_y - slope * self.mean_x - intercept
        residual_variance = (
            self.var_y - 2 * slope * self.covariance + slope * slope * self.var_x
        )
        return max(residual_variance, 0.0) + mean_residual * mean_residual


@dataclass(frozen=True)
class Line:
    """A fitted regression line."""

    slope: float
    intercept: float

    @property
    def diverged(self) -> bool:
        """Whether either parameter is NaN or exceeds ``DIVERGENCE_THRESHOLD`` in magnitude."""
        return not (
            abs(self.slope) <= DIVERGENCE_THRESHOLD
            and abs(self.intercept) <= DIVERGENCE_THRESHOLD
        )

    def predict(self, x: str) -> Column:
        """Return the predicted value, or null if ``x`` is not finite."""
        return when(is_finite(x), self.slope * col(x) + self.intercept)


class DescentStep(NamedTuple):
    """One gradient descent step: the updated parameters, and the loss and gradient before the update."""

    step: int
    slope: float
    intercept: float
    loss: float
    grad_m: float
    grad_b: float

    @property
    def line(self) -> Line:
        """The regression line after this step."""
        return Line(self.slope, self.intercept)


def _aggregate_moments(
    df: DataFrame, x: str, y: str, groups: Sequence[str]
) -> DataFrame:
    aggregates = F.count("*"), avg(x), avg(y), var_pop(x), var_pop(y), covar_pop(x, y)
    moment_cols = (
        aggregate.alias(name)
        for aggregate, name in zip(aggregates, LineMoments._fields)
    )
    return df.filter(is_finite(x, y)).groupBy(*groups).agg(*moment_cols)


def compute_line_moments(df: DataFrame, x: str, y: str) -> LineMoments | None:
    """Compute the moments of rows with finite ``x`` and ``y`` in one pass. Return None if there are no such rows."""
    moments = LineMoments(*_aggregate_moments(df, x, y, []).first())
    return moments if moments.rows else None


def iter_descent_steps(moments: LineMoments, rate: float) -> Iterator[DescentStep]:
    """Yield full-batch gradient descent steps indefinitely, starting from zero slope and intercept."""
    slope = intercept = 0.0
    for step in count():
        loss = moments.loss(slope, intercept)
        grad_m, grad_b = moments.gradient(slope, intercept)
        slope = slope - rate * grad_m
        intercept = intercept - rate * grad_b
        yield DescentStep(step, slope, intercept, loss, grad_m, grad_b)


def trace_descent(
    moments: LineMoments, rate: float, steps: int, interval: int = 100
) -> list[DescentStep]:
    """Run gradient descent and return every ``interval``-th step plus the last, which holds the fitted line."""
    if steps < 1:
        raise ValueError("A descent takes at least one step.")
    return [
        step
        for step in islice(iter_descent_steps(moments, rate), steps)
        if step.step % interval == 0 or step.step == steps - 1
    ]


def fit_gradient_descent_per_group(
    df: DataFrame, groups: Sequence[str], x: str, y: str, rate: float, steps: int
) -> DataFrame:
    """Run gradient descent per group; return ``rows``, ``diverged``, and ``slope``/``intercept`` (null if diverged)."""
    moments = LineMoments(*map(col, LineMoments._fields))

    def apply_gradient_step(line: Column, _: Column) -> Column:
        grad_m, grad_b = moments.gradient(line["slope"], line["intercept"])
        return struct(
            (line["slope"] - rate * grad_m).alias("slope"),
            (line["intercept"] - rate * grad_b).alias("intercept"),
        )

    initial_line = expr("named_struct('slope', 0D, 'intercept', 0D)")
    final_line = F.aggregate(
        array_repeat(lit(True), steps), initial_line, apply_gradient_step
    )
    fitted_df = _aggregate_moments(df, x, y, groups).withColumn("line", final_line)
    is_bounded_sql = f"abs(line.slope) <= {DIVERGENCE_THRESHOLD} AND abs(line.intercept) <= {DIVERGENCE_THRESHOLD}"
    return fitted_df.selectExpr(
        *groups,
        "rows",
        f"NOT ({is_bounded_sql}) AS diverged",
        f"if({is_bounded_sql}, line.slope, NULL) AS slope",
        f"if({is_bounded_sql}, line.intercept, NULL) AS intercept",
    )


def fit_least_squares_per_group(
    df: DataFrame, groups: Sequence[str], x: str, y: str
) -> DataFrame:
    """Return each group's row count and least-squares line (null if ``x`` is constant). Supports streaming input."""
    has_variance = F.min(x) < F.max(x)
    slope = when(has_variance, try_divide(covar_pop(x, y), var_pop(x)))
    return (
        df.filter(is_finite(x, y))
        .groupBy(*groups)
        .agg(
            F.count("*").alias("rows"),
            slope.alias("slope"),
            (avg(y) - slope * avg(x)).alias("intercept"),
        )
    )


@dataclass(frozen=True)
class LeastSquaresFit:
    """An ordinary least-squares fit. Only ``rows`` is set if there is no unique solution."""

    rows: int
    weights: list[float] | None = None
    intercept: float | None = None
    mse: float | None = None


def fit_least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> LeastSquaresFit:
    """Solve the normal equations using one pass over the rows whose features and target are all finite."""
    columns = [*features, target]
    pairs = list(zip(*np.triu_indices(len(columns))))
    num_rows, means, has_variance, pair_covariances = (
        df.filter(is_finite(*columns))
        .agg(
            F.count("*"),
            array(*map(avg, columns)),
            array(*(F.min(feature) < F.max(feature) for feature in features)),
            array(*(covar_pop(columns[i], columns[j]) for i, j in pairs)),
        )
        .first()
    )
    if not num_rows or not all(has_variance):
        return LeastSquaresFit(num_rows)
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, pair_covariances):
        covariance[i, j] = covariance[j, i] = value
    scale = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(scale, scale)
    if np.linalg.eigvalsh(correlation)[0] < _COLLINEARITY_THRESHOLD:
        return LeastSquaresFit(num_rows)
    weights = np.linalg.solve(correlation, covariance[:-1, -1] / scale) / scale
    residual_variance = covariance[-1, -1] - weights @ covariance[:-1, -1]
    return LeastSquaresFit(
        num_rows,
        weights.tolist(),
        float(means[-1] - weights @ means[:-1]),
        max(float(residual_variance), 0.0),
    )
