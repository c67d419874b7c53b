"""One-versus-rest logistic regression on sparse vectors, training all classes in each pass over the documents.

Each class minimises its total log loss plus an L2 penalty of half its squared weight norm, including the intercept.
The solver is L-BFGS in the compact form of Byrd, Nocedal and Schnabel (1994). A step needs only a few inner products
from each term range, so the weights can stay distributed.

Passes over the data dominate the cost, and plain L-BFGS needs more of them as the data grow. To precondition the
problem, every term is centred and scaled by the current curvature, and the most frequent terms, which co-occur in
common phrases, are also decorrelated.
"""

import logging
from functools import partial

import numpy as np

from fitwright.operators.blocks import add_up
from fitwright.operators.term_weights import SparseRows, TermWeights

log = logging.getLogger(__name__)

_HISTORY_SIZE = 6
_MAX_PASSES = 2_000
# Fraction of a weight's absolute gradient added to its curvature, to limit the step where the loss is nearly linear.
_DAMPING = 0.2
_INITIAL_STEP_SIZE = 0.3
# Number of passes between correlation estimates, and limits on the terms and matrix cells they cover.
_CORRELATION_INTERVAL = 5
_MAX_CORRELATED_TERMS = 384
_MAX_CORRELATION_CELLS = 2**22
# Longer documents are excluded from the correlation estimate. This affects the number of passes but not the solution.
_MAX_PHRASE_TERMS = 32


def _hessian_sums(vectors: SparseRows, curvatures: np.ndarray, head: int) -> np.ndarray:
    """Return the lower triangle of each class's Hessian over the first ``head`` terms followed by the intercept."""
    terms = vectors.terms[vectors.columns]
    is_short = (
        np.bincount(vectors.rows[terms < head], minlength=vectors.size)
        <= _MAX_PHRASE_TERMS
    )
    mask = (terms < head) & is_short[vectors.rows]
    short_rows = np.flatnonzero(is_short)
    rows = np.append(vectors.rows[mask], short_rows)
    order = np.argsort(rows, kind="stable")
    terms = np.append(terms[mask], np.full(len(short_rows), head))[order]
    values = np.append(vectors.values[mask], np.ones(len(short_rows)))[order]
    rows = rows[order]

    pair_counts = np.arange(len(rows)) - np.searchsorted(rows, rows) + 1
    right_idx = np.repeat(np.arange(len(rows)), pair_counts)
    left_idx = right_idx - (
        np.arange(len(right_idx))
        - np.repeat(pair_counts.cumsum() - pair_counts, pair_counts)
    )
    tril_cols = np.minimum(terms[left_idx], terms[right_idx])
    tril_rows = np.maximum(terms[left_idx], terms[right_idx])
    cells = tril_rows * (tril_rows + 1) // 2 + tril_cols
    products = values[left_idx] * values[right_idx]
    doc_idx = rows[right_idx]
    return np.array(
        [
            np.bincount(
                cells, curvature[doc_idx] * products, (head + 1) * (head + 2) // 2
            )
            for curvature in curvatures
        ]
    )


def _loss_sums(
    vectors: SparseRows,
    weights: np.ndarray,
    labels: np.ndarray,
    copies: np.ndarray,
    intercepts: np.ndarray,
    head: int,
) -> tuple:
    """Compute one block's contribution to the loss and its derivatives.

    Returns the per-class totals (loss, intercept gradient and intercept curvature) and the per-term sums (gradient,
    curvature and mixed second derivative with the intercept). If ``head`` is positive, the Hessian sums are appended.
    """
    totals = np.empty((3, len(weights)))
    sums = np.empty((3, *weights.shape))
    curvatures = np.empty((len(weights), vectors.size))
    for classes in vectors.output_slices(len(weights)):
        signs = np.where(labels == np.arange(len(weights))[classes, None], 1.0, -1.0)
        margins = signs * (vectors.dot(weights[classes]) + intercepts[classes, None])
        losses = np.maximum(-margins, 0) + np.log1p(np.exp(-np.abs(margins)))
        error_probs = np.exp(-margins - losses)
        gradients = -copies * signs * error_probs
        curvatures[classes] = copies * error_probs * (1 - error_probs)
        cross_curvatures = (
            curvatures[classes].take(vectors.rows, axis=1) * vectors.values
        )
        totals[:, classes] = (
            (losses * copies).sum(axis=1),
            gradients.sum(axis=1),
            curvatures[classes].sum(axis=1),
        )
        entries = (
            gradients.take(vectors.rows, axis=1) * vectors.values,
            cross_curvatures * vectors.values,
            cross_curvatures,
        )
        sums[:, classes] = [vectors.column_sums(entry) for entry in entries]
    return (
        totals.ravel(),
        np.concatenate(sums),
        *([_hessian_sums(vectors, curvatures, head)] if head else []),
    )


def _compute_inverse_correlation(
    pair_sums: np.ndarray, head: int, variances: np.ndarray
) -> np.ndarray:
    """Return each class's inverse correlation matrix for the leading terms, given their centred curvatures."""
    moments = np.zeros((len(variances), head + 1, head + 1))
    tril_rows, tril_cols = np.tril_indices(head + 1)
    moments[:, tril_rows, tril_cols] = moments[:, tril_cols, tril_rows] = (
        pair_sums.reshape(len(variances), -1)
    )
    n_terms = variances.shape[1]
    std_devs = np.sqrt(variances)
    covariances = moments[:, :n_terms, :n_terms] - moments[:, :n_terms, -1:] * moments[
        :, -1:, :n_terms
    ] / (1 + moments[:, -1:, -1:])
    correlations = covariances / std_devs[:, :, None] / std_devs[:, None]
    correlations[:, range(n_terms), range(n_terms)] = 1 + 1e-9
    return np.linalg.inv(correlations)


def _precondition(
    state: dict, vectors: np.ndarray, intercept_components: np.ndarray
) -> np.ndarray:
    """Apply the approximate inverse Hessian to one term range of ``vectors``, shaped (class, vector, term)."""
    std_devs = np.sqrt(state["curvature"])[:, None]
    standardised = (vectors - state["mean"][:, None] * intercept_components) / std_devs
    if "decorrelation" in state:
        leading = slice(state["decorrelation"].shape[1])
        standardised[..., leading] = standardised[..., leading] @ state["decorrelation"]
    return standardised / std_devs


def _build_basis(state: dict) -> np.ndarray:
    """Stack the stored gradient differences and then the current gradient, shaped (class, vector, term)."""
    return np.stack([*state["changes"], state["gradient"]], axis=1)


def _update_history(
    state: dict,
    better: np.ndarray,
    gradient: np.ndarray,
    mean: np.ndarray,
    curvature: np.ndarray,
) -> None:
    """Add the trial step to the L-BFGS history, and accept the trial weights for the classes that improved."""
    damped = curvature + _DAMPING * np.abs(gradient)
    trial = {
        "base": state["weights"],
        "gradient": gradient,
        "mean": mean,
        "curvature": damped,
    }
    if "base" not in state:
        state.update(trial, steps=[], changes=[])
        return
    state["steps"] = [*state["steps"], trial["base"] - state["base"]][-_HISTORY_SIZE:]
    state["changes"] = [*state["changes"], gradient - state["gradient"]][
        -_HISTORY_SIZE:
    ]
    state.update(
        {
            name: np.where(better[:, None], value, state[name])
            for name, value in trial.items()
        }
    )


def _inner_products(state: dict, intercept_basis: np.ndarray) -> tuple:
    """Return one term range's partial inner products.

    These are the products of the basis with the steps, with itself and with the means, and the squared gradient norm.
    """
    basis = _build_basis(state)
    preconditioned = _precondition(state, basis, intercept_basis)
    step_products = np.array(
        [np.einsum("ct,cvt->cv", step, basis) for step in state["steps"]]
    )
    mean_products = np.einsum("ct,cvt->cv", state["mean"], preconditioned)
    return (
        step_products.reshape(-1, *basis.shape[:2]).swapaxes(0, 1),
        preconditioned @ basis.swapaxes(1, 2)
        - mean_products[..., None] * intercept_basis.swapaxes(1, 2),
        mean_products,
        np.square(state["gradient"]).sum(axis=1),
    )


def _apply_pass_sums(
    state: dict,
    sums: np.ndarray,
    pair_sums: np.ndarray | None = None,
    *,
    better: np.ndarray,
    intercept_curvature: np.ndarray,
    intercept_basis: np.ndarray,
    head: int,
) -> tuple:
    """Update a term range's state with the sums from one pass, and return its inner products."""
    gradient, curvature, cross_curvature = np.split(sums, 3)
    mean = cross_curvature / intercept_curvature
    centred_curvature = 1 + curvature - mean * cross_curvature
    if pair_sums is not None:
        state["decorrelation"] = _compute_inverse_correlation(
            pair_sums, head, centred_curvature[:, :head]
        )
    _update_history(state, better, gradient + state["weights"], mean, centred_curvature)
    return _inner_products(state, intercept_basis)


def _compute_search_direction(
    step_products: np.ndarray, gram: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the quasi-Newton step as coefficients of the stored steps and of the preconditioned basis vectors."""
    n_classes, history_size, _ = step_products.shape
    if not history_size:
        return np.empty((n_classes, 0)), np.full((n_classes, 1), -_INITIAL_STEP_SIZE)
    curvatures = np.diagonal(step_products, axis1=1, axis2=2)
    # A converged class has all-zero steps, so pad the diagonal to keep its system non-singular.
    upper = (
        np.triu(step_products[:, :, :-1])
        + np.eye(history_size) * (curvatures <= 0)[:, None]
    )
    scale = np.divide(
        curvatures[:, -1],
        gram[:, -2, -2],
        out=np.ones(n_classes),
        where=curvatures[:, -1] > 0,
    )[:, None]
    backward = np.linalg.solve(upper, step_products[:, :, -1:])[..., 0]
    basis_coefs = scale * np.column_stack([backward, -np.ones(n_classes)])
    forward = curvatures * backward + np.einsum("cuv,cv->cu", gram[:, :-1], basis_coefs)
    return (
        -np.linalg.solve(upper.swapaxes(1, 2), forward[..., None])[..., 0],
        basis_coefs,
    )


def _set_trial_weights(
    state: dict,
    _,
    of_steps: np.ndarray,
    of_basis: np.ndarray,
    intercept_basis: np.ndarray,
) -> tuple:
    """Set the next trial weights from the step and basis coefficients, and return their squared norm per class."""
    basis_update = _precondition(
        state,
        of_basis[:, None] @ _build_basis(state),
        of_basis[:, None] @ intercept_basis,
    )[:, 0]
    step_update = sum(
        coef[:, None] * step for coef, step in zip(of_steps.T, state["steps"])
    )
    state["weights"] = state["base"] + basis_update + step_update
    return (np.square(state["weights"]).sum(axis=1),)


def count_terms_to_decorrelate(n_terms: int, class_sizes: np.ndarray) -> int:
    """Return how many of the most frequent terms to decorrelate. The benefit grows with the number of examples."""
    term_budget = (
        min(class_sizes.sum(), _MAX_CORRELATION_CELLS / len(class_sizes)) ** 0.5
    )
    return min(n_terms, _MAX_CORRELATED_TERMS, int(term_budget))


def fit_one_vs_rest(
    model: TermWeights, class_sizes: np.ndarray, tolerance: float, n_frequent: int = 0
) -> np.ndarray:
    """Fit zero-initialised weights to documents with a zero-based ``label`` and ``copies``, and return the intercepts.

    The first ``n_frequent`` terms are decorrelated. The penalty makes the objective strongly convex, so a gradient
    norm of at most ``tolerance`` guarantees that the weights are within that distance of the optimum.
    """
    n_classes = len(class_sizes)
    intercept_state = {
        "weights": np.log(class_sizes / np.maximum(class_sizes.sum() - class_sizes, 1))[
            :, None
        ]
    }
    best_objective, weight_sq_norms, step_size = np.full(n_classes, np.inf), 0.0, 1.0
    for n_passes in range(1, _MAX_PASSES + 1):
        trial_intercepts = intercept_state["weights"]
        head = n_frequent if n_passes % _CORRELATION_INTERVAL == 1 else 0
        totals = model.sweep(
            partial(_loss_sums, intercepts=trial_intercepts[:, 0], head=head)
        )
        loss, gradient, curvature = totals.reshape(3, n_classes, 1)
        objective = loss[:, 0] + (weight_sq_norms + trial_intercepts[:, 0] ** 2) / 2
        improved = objective <= best_objective * (
            1 + 1e-13
        )  # allow for rounding error near the optimum
        best_objective = np.where(improved, objective, best_objective)
        step_size = np.where(improved[:, None], 1.0, step_size / 2)

        _update_history(
            intercept_state,
            improved,
            gradient + trial_intercepts,
            np.zeros_like(gradient),
            1 + curvature,
        )
        basis = _build_basis(intercept_state)
        apply_sums = partial(
            _apply_pass_sums,
            better=improved,
            intercept_curvature=1 + curvature,
            intercept_basis=basis,
        )
        term_products = model.update(partial(apply_sums, head=head))
        step_products, gram, mean_products, gradient_sq_norms = add_up(
            term_products, _inner_products(intercept_state, basis)
        )

        is_active = (gradient_sq_norms > tolerance**2) & (n_passes < _MAX_PASSES)
        step_coefs, basis_coefs = (
            step_size * is_active[:, None] * coefs
            for coefs in _compute_search_direction(step_products, gram)
        )
        apply_step = partial(
            _set_trial_weights,
            of_steps=step_coefs,
            of_basis=basis_coefs,
            intercept_basis=basis,
        )
        (weight_sq_norms,) = model.update(apply_step)
        apply_step(intercept_state, None)
        intercept_state["weights"] -= (mean_products * basis_coefs).sum(
            axis=1, keepdims=True
        )
        if not is_active.any():
            break
    level = logging.WARNING if gradient_sq_norms.max() > tolerance**2 else logging.DEBUG
    log.log(
        level,
        "After %d passes the weights are within %.3g of the optimum.",
        n_passes,
        gradient_sq_norms.max() ** 0.5,
    )
    return intercept_state["weights"][:, 0]
