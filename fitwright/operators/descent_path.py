"""Compute thousands of exact logistic gradient descent steps per pass over the data.

Each step depends on the previous one, but the whole path can be *forecast* and then corrected, which amounts to
Newton's method applied to all steps at once. Each pass evaluates the gradient and Hessian at a few dozen anchor points
along the forecast. Interpolating both between anchors gives a linear model of the gradient around every forecast step.
Rerunning gradient descent on these models produces the next forecast.

A step is *accepted* once its gradient error is within ``TOLERANCE``: the linear model's remainder is bounded by the
step's deviation from its forecast, and the interpolation is validated at additional anchors. The first pending step is
always an anchor, so every pass accepts at least one step. A smooth path of 10,000 steps takes about ten passes for any
number of features. So does an oscillating path, whose odd and even steps are interpolated separately.
"""

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np

# Maximum error per gradient component, relative to the scale of its input.
TOLERANCE = 1e-11
MAX_ANCHORS = 384

_INTERPOLATION_NODES = 14
_FORECAST_STEPS = 2**14
_MAX_SUMS = 2**21
_CELLS_PER_CHUNK = 2**16
# Half the largest second derivative of the logistic function.
_HALF_CURVATURE = 3**0.5 / 36
# Trust region: forecasts whose scores are further than this from the linearisation point are not worth evaluating.
_TRUSTED_SCORE_CHANGE = 2.0
_FITTING_SCORE_CHANGE = 1e-8


def moment_sums(inputs: np.ndarray, counts: np.ndarray) -> tuple:
    """Return the total count and weighted sums of products and absolute cubes. ``inputs`` has one row per parameter."""
    return counts.sum(), (inputs * counts) @ inputs.T, np.abs(inputs) ** 3 @ counts


def anchor_sums(
    inputs: np.ndarray, counts: np.ndarray, positives: np.ndarray, anchors: np.ndarray
) -> np.ndarray:
    """Return one row per anchor: the summed gradient followed by the upper triangle of the summed Hessian."""
    triu_rows, triu_cols = np.triu_indices(len(inputs))
    gradients = hessians = 0.0
    chunk_size = max(_CELLS_PER_CHUNK // max(len(anchors), len(triu_rows)), 16)
    for start in range(0, len(counts), chunk_size):
        chunk = slice(start, start + chunk_size)
        chunk_inputs = inputs[:, chunk]
        with np.errstate(over="ignore"):
            probs = 1 / (1 + np.exp(-anchors @ chunk_inputs))
        expected = probs * counts[chunk]
        gradients = gradients + (expected - positives[chunk]) @ chunk_inputs.T
        hessians = (
            hessians
            + (expected * (1 - probs))
            @ (chunk_inputs[triu_rows] * chunk_inputs[triu_cols]).T
        )
    return np.hstack([gradients, hessians])


class _Stencil(NamedTuple):
    """Interpolation nodes, validation points (``probes``) and per-step weights for a range of evenly spaced steps."""

    nodes: np.ndarray
    probes: np.ndarray
    weights: np.ndarray


@lru_cache(maxsize=64)
def _build_stencil(count: int) -> _Stencil:
    if count <= 2 * _INTERPOLATION_NODES:
        return _Stencil(np.arange(count), np.arange(0), np.eye(count))
    chebyshev = (1 - np.cos(np.linspace(0, np.pi, _INTERPOLATION_NODES))) / 2
    nodes = np.rint(chebyshev * (count - _INTERPOLATION_NODES)).astype(int) + np.arange(
        _INTERPOLATION_NODES
    )
    weights = np.ones((count, _INTERPOLATION_NODES))
    for i, node in enumerate(nodes):
        other_nodes = np.delete(nodes, i)
        weights[:, i] = np.prod(
            (np.arange(count)[:, None] - other_nodes) / (node - other_nodes), axis=1
        )
    midpoints = ((nodes[1:] + nodes[:-1]) // 2)[np.diff(nodes) > 1]
    return _Stencil(nodes, midpoints[[0, len(midpoints) // 2, -1]], weights)


class _PathSegment(NamedTuple):
    """Forecast steps interpolated by a single polynomial, and the row index of their first anchor."""

    steps: np.ndarray
    stencil: _Stencil
    first_anchor: int

    @property
    def nodes(self) -> slice:
        return slice(self.first_anchor, self.first_anchor + len(self.stencil.nodes))

    @property
    def probes(self) -> slice:
        return slice(self.nodes.stop, self.nodes.stop + len(self.stencil.probes))


class DescentPath:
    """Gradient descent starting from zero. Call ``advance`` with the ``anchor_sums`` at ``anchors`` until ``finished``.

    The results are ``parameters``, ``first_gradient``, ``last_gradient`` and each parameter's ``peak`` magnitude.
    """

    def __init__(self, moments: tuple, rate: float, steps: int):
        self.rows, products, cubes = moments
        self.parameters, self.peak = np.zeros((2, len(cubes)))
        self.first_gradient = self.last_gradient = None
        self._products, self._scales = products / self.rows, np.cbrt(cubes / self.rows)
        self._rate, self._remaining = rate, steps
        self._most_anchors = min(MAX_ANCHORS, max(_MAX_SUMS // len(cubes) ** 2, 1))
        # Maximum segment length for each upcoming step, reduced when the interpolation error is too high.
        self._longest = np.full(_FORECAST_STEPS, _FORECAST_STEPS)
        self._place_anchors(self.parameters[None])

    @property
    def finished(self) -> bool:
        """Whether all steps have been accepted."""
        return not self._remaining

    def advance(self, sums: np.ndarray) -> None:
        """Accept the steps that are within tolerance and place new anchors along the remaining forecast."""
        num_params = len(self.parameters)
        gradients, triu_values = np.hsplit(sums / self.rows, [num_params])
        hessians, (triu_rows, triu_cols) = np.empty(
            (len(sums), num_params, num_params)
        ), np.triu_indices(num_params)
        hessians[:, triu_rows, triu_cols] = hessians[:, triu_cols, triu_rows] = (
            triu_values
        )

        with np.errstate(over="ignore", invalid="ignore"):
            path, step_gradients, deltas = self._descend_on_models(gradients, hessians)
            num_accepted = 1 + _count_leading_true(
                self._errors(gradients, hessians, deltas)[1:] <= TOLERANCE
            )
            num_trusted = _count_leading_true(
                self._score_changes(deltas) <= _TRUSTED_SCORE_CHANGE
            )
        self.first_gradient = (
            step_gradients[0] if self.first_gradient is None else self.first_gradient
        )
        self.parameters, self.last_gradient = (
            path[num_accepted],
            step_gradients[num_accepted - 1],
        )
        self.peak = np.maximum(self.peak, np.abs(path[: num_accepted + 1]).max(axis=0))
        self._remaining -= num_accepted
        self._longest = np.append(
            self._longest[num_accepted:], np.full(num_accepted, _FORECAST_STEPS)
        )
        if not self.finished:
            self._place_anchors(
                path[num_accepted : max(num_trusted, num_accepted) + 1][
                    : self._remaining
                ]
            )

    def _score_changes(self, deltas: np.ndarray) -> np.ndarray:
        """Return the root mean square change in row scores caused by the given parameter deltas."""
        return np.sqrt(np.abs(np.sum(deltas @ self._products * deltas, axis=-1)))

    def _place_anchors(self, forecast: np.ndarray) -> None:
        self._stretches, self._curve, anchors = [], forecast.copy(), []
        for subsequences in self._smooth_stretches(forecast, np.arange(len(forecast))):
            for steps in subsequences:
                stencil = _build_stencil(len(steps))
                self._stretches.append(_PathSegment(steps, stencil, len(anchors)))
                self._curve[steps] = stencil.weights @ forecast[steps[stencil.nodes]]
                anchors.extend(
                    self._curve[steps[np.append(stencil.nodes, stencil.probes)]]
                )
            if len(anchors) >= self._most_anchors:
                break
        self._curve = self._curve[
            : sum(len(segment.steps) for segment in self._stretches)
        ]
        self.anchors = np.array(anchors)

    def _smooth_stretches(
        self, forecast: np.ndarray, steps: np.ndarray
    ) -> Iterator[list[np.ndarray]]:
        """Bisect ``steps`` until a polynomial fits at stride 1, 2 or 4, and yield the strided subsequences."""

        def fits_polynomial(subsequence: np.ndarray) -> bool:
            stencil = _build_stencil(len(subsequence))
            residuals = (
                stencil.weights @ forecast[subsequence[stencil.nodes]]
                - forecast[subsequence]
            )
            return (np.abs(residuals) @ self._scales).max() <= _FITTING_SCORE_CHANGE

        if len(steps) <= min(2 * _INTERPOLATION_NODES, self._most_anchors):
            yield [steps]
            return
        for stride in (1, 2, 4) if len(steps) <= self._longest[steps].min() else ():
            subsequences = [steps[start::stride] for start in range(stride)]
            if 2 * _INTERPOLATION_NODES * stride <= self._most_anchors and all(
                map(fits_polynomial, subsequences)
            ):
                yield subsequences
                return
        for half in np.array_split(steps, 2):
            yield from self._smooth_stretches(forecast, half)

    def _descend_on_models(
        self, gradients: np.ndarray, hessians: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Run gradient descent on the linear models, reusing the last ones past the end of the forecast.

        Return the path, each step's gradient, and each step's offset from its linearisation point.
        """
        models = [None] * len(self._curve)
        for segment in self._stretches:
            derivatives = gradients[segment.nodes], hessians[segment.nodes]
            for step, weights in zip(segment.steps.tolist(), segment.stencil.weights):
                models[step] = self._curve[step], weights, *derivatives
        path = [self.parameters]
        step_gradients = []
        deltas = []
        for step in range(min(self._remaining, _FORECAST_STEPS)):
            if step == len(models):
                models.append(models[max(step - 2, 0)])
            centre, weights, node_gradients, node_hessians = models[step]
            deltas.append(path[-1] - centre)
            step_gradients.append(
                weights @ (node_gradients + node_hessians @ deltas[-1])
            )
            path.append(path[-1] - self._rate * step_gradients[-1])
            if (
                step % 64 == 0
                and not self._score_changes(deltas[-1]) <= _TRUSTED_SCORE_CHANGE
            ):
                break
        return np.array(path), np.array(step_gradients), np.array(deltas)

    def _errors(
        self, gradients: np.ndarray, hessians: np.ndarray, deltas: np.ndarray
    ) -> np.ndarray:
        """Bound each modelled step's gradient error, and mark segments with high interpolation error for bisection."""
        scaled_gradients = gradients / np.where(self._scales > 0, self._scales, 1)
        scaled_hessians = hessians / np.maximum(
            np.outer(self._scales, self._scales), np.finfo(float).tiny
        )
        interpolation_errors = np.zeros((2, len(self._curve)))
        for segment in self._stretches:
            weights = segment.stencil.weights[segment.stencil.probes]
            for errors, actual in zip(
                interpolation_errors, (scaled_gradients, scaled_hessians)
            ):
                interpolated = np.tensordot(weights, actual[segment.nodes], 1)
                errors[segment.steps] = 2 * np.abs(
                    interpolated - actual[segment.probes]
                ).max(initial=0)
            if interpolation_errors[0, segment.steps[0]] > TOLERANCE / 2:
                self._longest[segment.steps] = np.ptp(segment.steps) // 2 + 1
        # By Hölder's inequality, this bounds the remainder in terms of the inputs' cubic means.
        delta_norms = np.abs(deltas[: len(self._curve)]) @ self._scales
        gradient_errors, hessian_errors = interpolation_errors[:, : len(delta_norms)]
        return (
            gradient_errors
            + hessian_errors * delta_norms
            + _HALF_CURVATURE * delta_norms**2
        )


def _count_leading_true(mask: np.ndarray) -> int:
    """Count the True values before the first False."""
    return int(np.argmin(np.append(mask, False)))
