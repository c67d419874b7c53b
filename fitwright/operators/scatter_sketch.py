"""Single-pass PCA of high-dimensional vectors, using a matrix sketch to approximate their covariance.

The sketch holds a few weighted directions (Frequent Directions: Liberty, 2013). When it exceeds its size, the smallest
directions are dropped and the smaller half of the rest shrink by the largest dropped weight (Ghashami, Desai and
Phillips, 2014). Shrinking makes room for directions that accumulate weight slowly, while preserving the larger half
leaves the leading variances nearly unchanged.

Sketches can be merged in any order, so each task or micro-batch builds its own. Each sketch tracks its error bound.
"""

from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitwright.operators.blocks import tree_aggregate, to_matrix
from fitwright.operators.pca import PrincipalAxes


class Sketch(NamedTuple):
    """The exact row count, mean and sum of squared deviations of a set of vectors, with an approximate scatter matrix.

    Along any unit vector, ``directions.T @ directions`` underestimates the true scatter by between 0 and ``lost``.
    """

    rows: int
    mean: np.ndarray
    squares: float
    directions: np.ndarray
    lost: float

    @property
    def variance_error(self) -> float:
        """Upper bound on how much ``axes`` underestimates any variance. Near 0 if the sketch fits every direction."""
        return self.lost / max(self.rows - 1, 1)

    def axes(self, num_components: int) -> PrincipalAxes | None:
        """Return the leading principal axes, or None if there are fewer than two distinct vectors."""
        if not 1 <= num_components <= len(self.mean):
            raise ValueError(
                f"Vectors of {len(self.mean)} features cannot have {num_components} components."
            )
        if not self.squares:
            return None
        padded = np.pad(
            self.directions,
            [(0, max(num_components - len(self.directions), 0)), (0, 0)],
        )
        _, singular_values, axes = np.linalg.svd(padded, full_matrices=False)
        variances = singular_values[:num_components] ** 2 / (self.rows - 1)
        return PrincipalAxes.signed(
            self.mean, axes[:num_components], variances, self.squares / (self.rows - 1)
        )

    def to_json(self) -> list:
        """Convert the sketch to JSON-serializable lists and numbers."""
        return [np.asarray(field).tolist() for field in self]

    @classmethod
    def from_json(cls, fields: list) -> "Sketch":
        """Deserialize a sketch from the output of ``to_json``."""
        return cls(
            *(np.array(field) if isinstance(field, list) else field for field in fields)
        )


def merge_sketches(first: Sketch, second: Sketch, size: int) -> Sketch:
    """Merge two sketches, adding a direction for the difference in means, and shrink to at most ``size`` directions."""
    num_rows = first.rows + second.rows
    mean_diff = second.mean - first.mean
    correction = mean_diff * np.sqrt(first.rows * second.rows / num_rows)
    directions, shrinkage = _shrink_directions(
        np.vstack([first.directions, second.directions, correction]), size
    )
    sum_squares = first.squares + second.squares + correction @ correction
    return Sketch(
        num_rows,
        first.mean + mean_diff * (second.rows / num_rows),
        sum_squares,
        directions,
        first.lost + second.lost + shrinkage,
    )


def _shrink_directions(directions: np.ndarray, size: int) -> tuple[np.ndarray, float]:
    if len(directions) <= size:
        return directions, 0.0
    eigenvalues, eigenvectors = (
        array[..., ::-1] for array in np.linalg.eigh(directions @ directions.T)
    )
    shrinkage = max(eigenvalues[size], 0.0)
    retained_fraction = np.ones(size)
    if shrinkage:
        retained_fraction[size // 2 :] -= shrinkage / eigenvalues[size // 2 : size]
    return (
        eigenvectors[:, :size] * np.sqrt(retained_fraction)
    ).T @ directions, shrinkage


def compute_block_sketch(vectors: np.ndarray, size: int) -> Sketch:
    """Sketch the rows of a matrix in chunks of ``size`` rows."""

    def sketch_chunk(chunk: np.ndarray) -> Sketch:
        mean = chunk[0] + (chunk - chunk[0]).mean(axis=0)
        return Sketch(
            len(chunk), mean, np.linalg.norm(chunk - mean) ** 2, chunk - mean, 0.0
        )

    sketches = (
        sketch_chunk(vectors[offset : offset + size])
        for offset in range(0, len(vectors), size)
    )
    return reduce(partial(merge_sketches, size=size), sketches)


def compute_sketch(points: DataFrame, features: str, size: int) -> Sketch | None:
    """Sketch a column of finite, equal-length arrays in a single pass. Return None if there are no rows."""
    if size < 2:
        raise ValueError("A sketch needs at least two directions.")

    # Use plain tuples so that executors without this package can deserialize the sketches.
    def sketch_batch(batch: pa.RecordBatch) -> tuple:
        return tuple(compute_block_sketch(to_matrix(batch[0]), size))

    def merge(first: tuple, second: tuple) -> tuple:
        return tuple(merge_sketches(Sketch(*first), Sketch(*second), size))

    merged = tree_aggregate(points.select(features), sketch_batch, merge)
    return merged and Sketch(*merged)
