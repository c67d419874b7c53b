import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.llm import whitening
from fitwright.llm.jobs import whitened_embeddings, whitening_report
from fitwright.llm.qdwh import leading_eigenpairs, polar_factor
from fitwright.llm.whitening import fit_whitening, identity_error
from tests.llm.corpus import table

SCHEMA = "vec_id bigint, embedding array<double>"
INVALID_EMBEDDINGS = [None, [1.0, None, 2.0], [1.0, np.nan, 2.0], [-np.inf, 0.0, 0.0]]


def make_symmetric_matrix(eigenvalues, seed=0) -> np.ndarray:
    basis = np.linalg.qr(
        np.random.default_rng(seed).standard_normal((len(eigenvalues),) * 2)
    ).Q
    rotated = basis * eigenvalues @ basis.T
    return (rotated + rotated.T) / 2


def assert_eigendecomposition(symmetric):
    eigenvalues, eigenvectors = leading_eigenpairs(symmetric, len(symmetric))
    tolerances = {"rtol": 0, "atol": 1e-13 * np.abs(eigenvalues).max()}
    np.testing.assert_allclose(
        eigenvalues, np.linalg.eigvalsh(symmetric)[::-1], **tolerances
    )
    np.testing.assert_allclose(
        symmetric @ eigenvectors, eigenvectors * eigenvalues, **tolerances
    )
    np.testing.assert_allclose(
        eigenvectors.T @ eigenvectors, np.eye(len(eigenvalues)), atol=1e-13
    )


def test_polar_factor_equals_matrix_sign():
    eigenvalues = np.array([5.0, 1.0, 1e-6, -1e-3, -40.0])
    np.testing.assert_allclose(
        polar_factor(make_symmetric_matrix(eigenvalues)),
        make_symmetric_matrix(np.sign(eigenvalues)),
        atol=1e-10,
    )


@pytest.mark.parametrize(
    "symmetric",
    [
        make_symmetric_matrix(np.linspace(900, 1100, 96)),
        make_symmetric_matrix(10.0 ** -np.arange(24)),
        make_symmetric_matrix(1 + 1e-14 * np.arange(12)),
        make_symmetric_matrix(np.array([1e200, 1e199, 0])),
        np.diag([1.0, 3, 2, 2]),
        np.array([[2.0, 1, 0], [1, 2, 1], [0, 1, 2]]),
        np.ones((7, 7)),
        np.zeros((3, 3)),
        np.array([[4.0]]),
    ],
)
def test_edge_case_spectra_are_solved_to_double_precision(symmetric):
    assert_eigendecomposition(symmetric)


@settings(deadline=None, max_examples=200)
@given(st.lists(st.integers(0, 4), min_size=1, max_size=12), st.integers(0, 2**32))
def test_handles_repeated_eigenvalues_and_small_integer_matrices(eigenvalues, seed):
    assert_eigendecomposition(make_symmetric_matrix(np.array(eigenvalues, float), seed))
    matrix = (
        np.random.default_rng(seed)
        .integers(-1, 2, (eigenvalues[0] + 1, len(eigenvalues)))
        .astype(float)
    )
    assert_eigendecomposition(matrix.T @ matrix)


def test_whitening_handles_large_mean_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((300, 3)) @ rng.standard_normal((3, 3)) + 1e7
    vectors = np.vstack([vectors, vectors[:40]])
    invalid_vectors = [*INVALID_EMBEDDINGS, [], [1.0], [0.5] * 50_000]
    df = table(
        spark,
        [*enumerate(vectors.tolist()), *((None, vector) for vector in invalid_vectors)],
        SCHEMA,
    )
    model = fit_whitening(df)
    actual = df.select("vec_id", model.whitened("embedding")).collect()
    assert [vector for vec_id, vector in actual if vec_id is None] == [None] * len(
        invalid_vectors
    )

    variances, axes = np.linalg.eigh(np.cov(vectors.T, bias=True))
    axes *= np.sign(axes[np.abs(axes).argmax(axis=0), range(3)])
    expected = ((vectors - vectors.mean(axis=0)) @ axes / np.sqrt(variances))[:, ::-1]
    np.testing.assert_allclose(
        [row[1] for row in sorted(row for row in actual if row[1])], expected, atol=1e-6
    )
    assert model.rows == len(vectors) and identity_error(df, model) < 1e-10


@pytest.mark.parametrize(
    "vectors, components",
    [
        ([], 0),
        (INVALID_EMBEDDINGS, 0),
        ([[0.1, 0.7]] * 7, 0),
        ([[x, 2.0 * x, 0.1] for x in (0.1, 0.4, 0.9)], 1),
    ],
)
def test_drops_zero_variance_components(spark, tmp_path, vectors, components):
    df = table(spark, enumerate(vectors), SCHEMA)
    model = fit_whitening(df)
    assert len(model.variances) == components and identity_error(df, model) < 1e-12
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert len(whitened_embeddings(spark, str(tmp_path)).collect()) == len(vectors)
    assert (
        len(whitening_report(spark, str(tmp_path), 1).collect())
        == len(vectors) * components
    )


def test_rejects_vectors_exceeding_max_width(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_WIDTH", 2)
    with pytest.raises(ValueError, match="wider"):
        fit_whitening(table(spark, [(1, [1.0, 2.0, 3.0])], SCHEMA))


def test_report_returns_null_on_dimension_mismatch_and_deviation_overflow(
    spark, tmp_path
):
    rows = [(1, [1e9, 0.0]), (2, [-1e9, 0.0]), (3, [0.0, 0.0]), (4, [1.0])]
    table(spark, rows, SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    actual = sorted(
        whitening_report(spark, str(tmp_path))
        .select("vec_id", "deviation", "whitened")
        .collect()
    )
    expected_whitened = pytest.approx(1.5**0.5)
    assert [tuple(row) for row in actual] == [
        (1, None, expected_whitened),
        (2, None, -actual[0][2]),
        (3, 0, 0),
        (4, None, None),
    ]


def test_report_matches_numpy_eigendecomposition(spark, corpus, tmp_path):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in pq.read_table(f"{corpus}/embeddings.parquet").to_pylist()
    ]
    valid_rows = [
        (vec_id, vector)
        for vec_id, vector in rows
        if vector and np.isfinite(np.array(vector, float)).all()
    ]
    duplicate_rows = [(-i, valid_rows[0][1]) for i in range(1, 200)]
    invalid_rows = [(10**9 + i, vector) for i, vector in enumerate(INVALID_EMBEDDINGS)]
    table(spark, rows + duplicate_rows + invalid_rows, SCHEMA).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    report = (
        whitening_report(spark, str(tmp_path))
        .toPandas()
        .sort_values(["vec_id", "component"])
    )

    ids, vectors = zip(*sorted(valid_rows + duplicate_rows))
    points = np.floor(256 * np.array(vectors)).astype(np.int64)
    unique_points = np.unique(points, axis=0)
    variances, axes = (
        result[..., ::-1]
        for result in np.linalg.eigh(np.cov(unique_points.T, bias=True))
    )
    expected = (
        (points - unique_points.mean(axis=0)) @ axes[:, :4] / np.sqrt(variances[:4])
    )
    whitened = report["whitened"].to_numpy().reshape(-1, 4)
    np.testing.assert_allclose(
        whitened, expected * np.sign(np.sum(whitened * expected, axis=0)), atol=1e-10
    )
    np.testing.assert_allclose(
        report["explained"], np.tile(variances[:4] / variances.sum(), len(ids))
    )
    assert list(zip(report["vec_id"], report["component"])) == [
        (vec_id, component) for vec_id in ids for component in (1, 2, 3, 4)
    ]
    assert list(report["deviation"][::4]) == list(
        np.square(len(unique_points) * points - unique_points.sum(axis=0)).sum(axis=1)
    )
    assert (
        set(report["n"]) == {len(unique_points)}
        and report["identity_error"].max() < 1e-12
    )
