"""Symmetric eigensolver using QDWH-based spectral divide and conquer (Nakatsukasa and Higham, 2013).

The orthogonal polar factor of ``A - shift * I`` maps eigenvalues above the shift to +1 and those below it to -1, which
gives a projector onto each invariant subspace. Each subspace is then solved as a smaller symmetric eigenproblem.
"""

import numpy as np

_EPSILON = np.finfo(float).eps
# Singular values at or above this bound converge to 1 within six weighted Halley iterations.
_MIN_SINGULAR_VALUE = _EPSILON
_MAX_SHIFTS = 12


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """Compute the orthogonal polar factor of a non-singular symmetric matrix.

    Uses the QR-based dynamically weighted Halley (QDWH) iteration.
    """
    size = len(matrix)
    factor = matrix / np.linalg.norm(matrix)
    lower_bound = _MIN_SINGULAR_VALUE
    while lower_bound < 1 - 8 * _EPSILON:
        gamma = np.cbrt(4 * (1 - lower_bound**2) / lower_bound**4)
        root = np.sqrt(1 + gamma)
        a = root + np.sqrt(
            2 - gamma + 2 * (2 - lower_bound**2) / (lower_bound**2 * root)
        )
        b = (a - 1) ** 2 / 4
        c = a + b - 1
        q = np.linalg.qr(np.vstack([np.sqrt(c) * factor, np.eye(size)])).Q
        factor = b / c * factor + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        factor = (factor + factor.T) / 2
        lower_bound = lower_bound * (a + b * lower_bound**2) / (1 + c * lower_bound**2)
    return factor


def split_spectrum(
    block: np.ndarray, tolerance: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Return orthonormal bases for the invariant subspaces above and below a shift within the block's spectrum.

    The first shift is the median of the diagonal, which tends to bisect the spectrum. A shift that coincides with an
    eigenvalue leaves an off-diagonal residual above ``tolerance``. In that case, retry with random shifts around the
    mean eigenvalue, which lies strictly inside the spectrum.
    """
    size, identity = len(block), np.eye(len(block))
    centered = block - np.trace(block) / size * identity
    shift, splits = np.median(np.diag(centered)), []
    for _ in range(_MAX_SHIFTS):
        projector = (polar_factor(centered - shift * identity) + identity) / 2
        rank = round(np.trace(projector))
        if 0 < rank < size:
            sketch = np.linalg.qr(projector @ rng.standard_normal((size, rank))).Q
            upper_basis, lower_basis = np.hsplit(
                np.linalg.qr(projector @ sketch, "complete").Q, [rank]
            )
            splits.append(
                (
                    np.linalg.norm(lower_basis.T @ centered @ upper_basis),
                    upper_basis,
                    lower_basis,
                )
            )
            if splits[-1][0] <= tolerance:
                break
        shift = rng.uniform(-1, 1) * np.linalg.norm(centered) / size
    return min(splits, key=lambda split: split[0])[1:]


def leading_eigenpairs(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` largest eigenvalues of a symmetric matrix and their unit eigenvectors as columns.

    Results are in descending order. Subspaces containing only smaller eigenvalues are not split further. Repeated
    eigenvalues get an arbitrary but deterministic orthonormal basis.
    """
    size = len(matrix)
    scale = np.abs(matrix).max() or 1.0
    scaled = matrix / scale
    tolerance = 4 * np.sqrt(size) * _EPSILON * np.linalg.norm(scaled)
    rng = np.random.default_rng(0)
    eigenvalues = []
    eigenvectors = []
    stack = [(scaled, np.eye(size))]
    while stack and len(eigenvalues) < count:
        block, basis = stack.pop()
        if np.linalg.norm(block - np.diag(np.diag(block))) <= tolerance:
            eigenvalues.extend(np.diag(block))
            eigenvectors.extend(basis.T)
            continue
        for subspace in reversed(split_spectrum(block, tolerance, rng)):
            subblock = subspace.T @ block @ subspace
            stack.append(((subblock + subblock.T) / 2, basis @ subspace))
    order = np.argsort(-np.array(eigenvalues), kind="stable")[:count]
    return np.array(eigenvalues)[order] * scale, np.array(eigenvectors)[order].T
