from functools import partial, reduce
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.operators.pca import PrincipalAxes, Scatter, compute_block_scatter
from fitwright.operators.scatter_sketch import (
    Sketch,
    merge_sketches,
    compute_block_sketch,
)
from fitwright.sources.releases import get_latest_release
from fitwright.streaming.points import pca_fit_stream


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.integers(0, 2**32), st.integers(2, 12), st.integers(1, 6), st.integers(6, 120)
)
def test_error_bound_holds_for_merged_sketches(seed, sketch_size, num_blocks, num_rows):
    rng = np.random.default_rng(seed)
    vectors = rng.standard_normal((num_rows, 20)) * rng.exponential(size=20) + 1_000
    sketches = (
        compute_block_sketch(block, sketch_size)
        for block in np.array_split(vectors, num_blocks)
    )
    merged = reduce(partial(merge_sketches, size=sketch_size), sketches)
    exact = Scatter(*compute_block_scatter(vectors))
    error_eigenvalues = np.linalg.eigvalsh(
        exact.products - merged.directions.T @ merged.directions
    )
    assert merged.rows == num_rows and len(merged.directions) <= sketch_size
    assert np.allclose(merged.mean, exact.mean) and merged.squares == pytest.approx(
        np.trace(exact.products)
    )
    assert (
        -1e-6 <= error_eigenvalues[0]
        and error_eigenvalues[-1] <= merged.lost + 1e-6
        and merged.lost <= merged.squares / (sketch_size // 2 + 1)
    )


def test_low_rank_input_yields_exact_principal_axes():
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((500, 6)) @ rng.standard_normal((6, 80)) + 7
    sketch = compute_block_sketch(vectors, 8)
    exact = PrincipalAxes.of(Scatter(*compute_block_scatter(vectors)), 3)
    assert np.allclose(sketch.axes(3).axes, exact.axes) and np.allclose(
        sketch.axes(3).variances, exact.variances
    )
    assert sketch.variance_error < 1e-9


def test_many_small_late_vectors_determine_first_principal_axis():
    early = 10 * np.eye(9)[:8]
    late = np.tile(np.eye(9)[8], (4_000, 1)) * np.resize([1, -1], (4_000, 1))
    assert np.allclose(
        compute_block_sketch(np.vstack([early, -early, late]), 8).axes(1).axes,
        np.eye(9)[8:],
    )


def test_identical_vectors_yield_no_axes_and_two_distinct_vectors_yield_all_requested_axes():
    assert compute_block_sketch(np.full((50, 5), 0.1), 4).axes(2) is None
    assert compute_block_sketch(np.eye(5)[:2], 8).axes(4).variances == pytest.approx(
        [1, 0, 0, 0]
    )


def test_high_dimensional_stream_stores_only_a_sketch_across_replay(
    spark, own_tables, output
):
    rng, width = np.random.default_rng(1), 5_000
    vectors = rng.standard_normal((200, 2)) * [3, 1] @ rng.standard_normal((2, width))
    vectors += 0.1 * rng.standard_normal(vectors.shape)
    rows = [
        (point_id, vector, None) for point_id, vector in enumerate(vectors.tolist())
    ]
    run = partial(
        pca_fit_stream, spark, own_tables, output, width=width, sketch_size=12
    )
    own_tables.add("feature_points", [*rows[:120], (-1, None, None), (-2, [1.0], 0)])
    run()
    for commit in Path(output).glob("*/_progress/commits/*"):
        commit.unlink()
    own_tables.add("feature_points", rows[120:])
    actual = run().toPandas().sort_values(["component", "feature_index"])

    _, singular_values, axes = np.linalg.svd(
        vectors - vectors.mean(axis=0), full_matrices=False
    )
    sketch = Sketch.from_json(
        get_latest_release(spark, f"{output}/axes").read_json("sketch")
    )
    variance_errors = (
        singular_values[:2] ** 2 / 199 - actual["variance"].to_numpy()[::width]
    )
    assert sketch.rows == len(rows) and sketch.directions.shape == (12, width)
    assert np.allclose(
        np.abs(actual["loading"].to_numpy().reshape(2, width) @ axes[:2].T),
        np.eye(2),
        atol=1e-5,
    )
    assert (
        -1e-6 <= variance_errors.min()
        and variance_errors.max()
        <= sketch.variance_error
        < actual["variance"].min() / 100
    )
