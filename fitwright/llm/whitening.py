"""PCA whitening: center embeddings and scale their principal components to unit variance.

Spark aggregates the covariance, ``qdwh`` decomposes it by spectral divide and conquer, and the resulting matrix is
broadcast to transform the rows without a shuffle. Only matrices sized by the vector width leave the executors,
regardless of the row count.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    forall,
    lit,
    size,
    struct,
    when,
)

from fitwright.llm.qdwh import leading_eigenpairs
from fitwright.llm.words import counts_to_offsets
from fitwright.operators.blocks import to_matrix

# A covariance or whitening matrix of this width takes 128 MB. Wider vectors are rejected.
MAX_WIDTH = 4_096


def is_finite_embedding(vector: str) -> Column:
    """Return a boolean column that is false if the vector is null or contains a null, NaN or infinite entry."""
    return coalesce(
        forall(vector, lambda entry: F.abs(entry.cast("double")) < float("inf")),
        lit(False),
    )


@dataclass(frozen=True)
class Whitening:
    """A PCA whitening model fitted to ``rows`` vectors.

    Holds their mean and unit-length ``components`` (columns), ordered by descending population variance.
    """

    rows: int
    mean: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def whitened(self, vector: str) -> Column:
        """Project a vector onto each component, in standard deviations. Requires no shuffle and supports streaming.

        Returns null for vectors that are non-finite or not of the fitted width, and for all vectors if the model was
        fitted on no rows.
        """
        n_components = len(self.variances)
        broadcast_params = SparkSession.active().sparkContext.broadcast(
            (self.mean, self.components / np.sqrt(self.variances))
        )

        def project(vectors: pa.Array) -> pa.Array:
            (mean, weights), valid_vectors = broadcast_params.value, vectors.drop_null()
            values = (
                (to_matrix(valid_vectors) - mean) @ weights
                if len(valid_vectors)
                else np.empty(0)
            )
            offsets = counts_to_offsets(
                vectors.is_valid().to_numpy(zero_copy_only=False) * n_components
            )
            return pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), values.ravel(), mask=vectors.is_null()
            )

        is_valid = (
            lit(self.rows > 0)
            & is_finite_embedding(vector)
            & (array_size(vector) == len(self.mean))
        )
        return arrow_udf(project, "array<double>")(when(is_valid, col(vector)))


def fit_whitening(
    rows: DataFrame, vector: str = "embedding", components: int | None = None
) -> Whitening:
    """Fit a whitening model to a numeric array column, keeping the leading ``components`` (all by default).

    The width is the most common vector length, with ties broken by the largest. Vectors that are null, empty,
    non-finite or of another length are excluded. Duplicate rows are each counted, and other columns are ignored.
    Zero-variance directions cannot be whitened and are dropped, so an empty input or a single distinct vector yields no
    components. Each component's largest-magnitude entry is positive, and components with equal variances form an
    arbitrary orthonormal basis.
    """
    if components is not None and components < 1:
        raise ValueError("components must be at least 1.")
    finite_df = rows.select(col(vector).alias("vector")).filter(
        is_finite_embedding("vector") & (size("vector") > 0)
    )
    width_counts = finite_df.groupBy(size("vector").alias("width")).count()
    count, width = width_counts.agg(F.max(struct("count", "width"))).first()[0] or (
        0,
        0,
    )
    if not count:
        return Whitening(0, np.empty(0), np.empty((0, 0)), np.empty(0), 0.0)
    if width > MAX_WIDTH:
        raise ValueError(
            f"Vectors of {width} entries are wider than the {MAX_WIDTH} that can be whitened."
        )

    mean, covariance = _compute_moments(
        finite_df.filter(size("vector") == width), count, width
    )
    if not np.isfinite(covariance).all():
        raise ValueError("The vectors are so large that their products overflow.")
    variances, eigenvectors = leading_eigenpairs(covariance, components or width)
    has_variance = variances > 16 * width * np.finfo(float).eps * variances[0]
    eigenvectors = eigenvectors * np.sign(
        eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(len(variances))]
    )
    return Whitening(
        count,
        mean,
        eigenvectors[:, has_variance],
        variances[has_variance],
        float(np.trace(covariance)),
    )


def identity_error(
    rows: DataFrame, model: Whitening, vector: str = "embedding"
) -> float:
    """Whiten a model's training rows and return their covariance's maximum absolute deviation from the identity."""
    n_components = len(model.variances)
    if not n_components:
        return 0.0
    _, covariance = _compute_moments(
        rows.select(model.whitened(vector)), model.rows, n_components
    )
    return float(np.abs(covariance - np.eye(n_components)).max())


def _compute_moments(
    vectors: DataFrame, count: int, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and covariance, centering before multiplying and correcting for rounding error in the mean."""
    approx_mean = _sum_block_summaries(vectors, lambda block: block.sum(axis=0)) / count

    def compute_centered_sums(block: np.ndarray) -> np.ndarray:
        centered = block - approx_mean
        return np.append(
            centered.sum(axis=0), (centered.T @ centered)[np.tri(width, dtype=bool)]
        )

    mean_correction, lower_triangle = np.split(
        _sum_block_summaries(vectors, compute_centered_sums) / count, [width]
    )
    products = np.zeros((width, width))
    products[np.tri(width, dtype=bool)] = lower_triangle
    return approx_mean + mean_correction, products + np.tril(products, -1).T - np.outer(
        mean_correction, mean_correction
    )


def _sum_block_summaries(
    vectors: DataFrame, summarize: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the 1-D summaries of all blocks of non-null vectors, first within each partition and then across them."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (batch[0].drop_null() for batch in batches)
        total = sum(summarize(to_matrix(block)) for block in blocks if len(block))
        if np.ndim(total):
            yield pa.record_batch(
                {"cell": np.arange(len(total), dtype=np.int32), "value": total}
            )

    cell_sums = (
        vectors.mapInArrow(sum_partition, "cell int, value double")
        .groupBy("cell")
        .sum("value")
    )
    return cell_sums.toArrow().sort_by("cell")[1].to_numpy()
