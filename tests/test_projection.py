import pickle

import numpy as np
import pytest

from fitwright.errors import NotEnoughData
from fitwright.operators import blocks, pca
from fitwright.operators.pca import PrincipalAxes, fit_axes, scatter
from fitwright.plans import projection
from fitwright.sources.releases import get_latest_release
from fitwright.workspace import local_table
from tests.support.compare import assert_same, index_by_key
from tests.support.numbers import (
    assert_good_clustering,
    columns,
    principal_axes,
    is_valid_vector,
)


def test_pca_loadings_scores_and_reconstruction_match_reference(
    spark, tables, tmp_path
):
    rows = tables.rows("feature_points")
    points = np.array(
        [row["features"] for row in rows if is_valid_vector(row["features"])]
    )
    axes, variances = principal_axes(points)
    mean = points.mean(axis=0)
    names = (
        "component",
        "feature_index",
        "loading",
        "feature_mean",
        "variance",
        "variance_share",
    )
    loadings = [
        dict(
            zip(
                names,
                (
                    axis + 1,
                    index,
                    loading,
                    mean[index],
                    variances[axis],
                    variances[axis] / variances.sum(),
                ),
            )
        )
        for (axis, index), loading in np.ndenumerate(axes[:2])
    ]
    reduced, denoised = [], []
    for row in rows:
        scores = (
            axes[:2] @ (row["features"] - mean)
            if is_valid_vector(row["features"])
            else (None, None)
        )
        reduced.append(
            {
                "point_id": row["point_id"],
                "label": row["label"],
                "pc1": scores[0],
                "pc2": scores[1],
            }
        )
        for index, value in enumerate(
            mean + scores @ axes[:2] if is_valid_vector(row["features"]) else ()
        ):
            key = {"point_id": row["point_id"], "feature_index": index}
            denoised.append(
                key | {"denoised": value, "residual": row["features"][index] - value}
            )

    model_path = str(tmp_path / "model")
    output = str(tmp_path / "reduced")
    assert_same(
        projection.pca_fit(spark, tables, model_path),
        loadings,
        "component",
        "feature_index",
    )
    assert_same(
        projection.pca_transform(spark, tables, model_path),
        reduced,
        "point_id",
        tolerance=1e-9,
    )
    assert_same(
        projection.pca_reduce(spark, tables, output),
        reduced,
        "point_id",
        tolerance=1e-9,
    )
    assert_same(
        projection.pca_denoise(spark, tables),
        denoised,
        "point_id",
        "feature_index",
        tolerance=1e-9,
    )
    shape = get_latest_release(spark, output).read_json("shape")
    assert shape["after"] == {"rows": len(rows), "usable_rows": len(points), "width": 2}


def test_embedding_variance_spectrum_and_kmeans_projection(spark, tables):
    rows = [
        row
        for row in tables.rows("embeddings")
        if is_valid_vector(row["embedding"], 64)
    ]
    vectors = np.array([row["embedding"] for row in rows])
    axes, variances = principal_axes(vectors)
    names = ("component", "variance", "variance_share", "cumulative_share")
    ratios = variances / variances.sum()
    spectrum = [
        dict(zip(names, values))
        for values in zip(range(1, 65), variances, ratios, ratios.cumsum())
    ]
    assert_same(projection.pca_variance_spectrum(spark, tables), spectrum, "component")

    actual = index_by_key(projection.pca_kmeans(spark, tables), "vec_id")
    scores = (vectors - vectors.mean(axis=0)) @ axes[:2].T
    projected_rows = [actual.pop(row["vec_id"]) for row in rows]
    assert not actual and columns(projected_rows, "pc1", "pc2") == pytest.approx(
        scores, abs=1e-9
    )
    assert_good_clustering(scores, projected_rows, 3)


def test_tree_aggregation_is_numerically_stable_for_wide_vectors_with_large_mean(
    spark, monkeypatch
):
    monkeypatch.setattr(blocks, "FAN_IN", 2)
    vectors = (
        np.random.default_rng(4).normal(size=(300, 70)) * np.arange(1, 71) * 64
    ).round() / 64
    points_df = local_table(
        spark, enumerate((vectors + 1e9).tolist()), "id int, f array<double>"
    ).repartition(7)
    model = PrincipalAxes.of(scatter(points_df, "f"), 1)
    axes, variances = principal_axes(vectors)
    assert model.variances == pytest.approx(variances[:1])
    actual = [
        score
        for _, score in sorted(points_df.select("id", *model.scores("f")).collect())
    ]
    assert actual == pytest.approx((vectors - vectors.mean(axis=0)) @ axes[0], abs=1e-4)


def test_high_dimensional_pca_avoids_covariance_matrix(
    spark, own_tables, output, monkeypatch
):
    original_fold = blocks.Blocks.fold
    payload_sizes = []

    def fold_spy(self, summarise, model=None, **options):
        summary = original_fold(self, summarise, model, **options)
        payload_sizes.extend(len(pickle.dumps(payload)) for payload in (model, summary))
        return summary

    monkeypatch.setattr(blocks.Blocks, "fold", fold_spy)
    monkeypatch.delattr(pca, "scatter")
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(150, 4)) @ rng.normal(size=(4, 5_000)) + rng.normal(
        1e4, 1, (150, 5_000)
    )
    own_tables.add(
        "feature_points",
        [(point, vector, None) for point, vector in enumerate([*vectors, [1.0], None])],
    )
    actual = sorted(
        projection.pca_reduce(spark, own_tables, output, width=5_000).collect()
    )

    axes, variances = principal_axes(vectors)
    scores = (vectors - vectors.mean(axis=0)) @ axes[:2].T
    assert np.array([row[2:] for row in actual[:-2]]) == pytest.approx(scores, abs=1e-6)
    assert [row[2:] for row in actual[-2:]] == [(None, None)] * 2
    saved = get_latest_release(spark, output).read_json("axes")
    assert [*saved["variances"], saved["total_variance"]] == pytest.approx(
        [*variances[:2], variances.sum()]
    )
    assert max(payload_sizes) < 8 * 5_000 * 14 and len(payload_sizes) < 2 * 10


@pytest.mark.parametrize(
    "rank",
    [0, 2, 90],
    ids=["equal vectors", "fewer directions than axes", "close variances"],
)
def test_iterative_solver_matches_covariance_solver(spark, monkeypatch, rank):
    vectors = (
        np.random.default_rng(2).normal(size=(400, 90)) * (np.arange(90) < rank) + 0.1
    )
    points_df = local_table(
        spark, enumerate(vectors.tolist()), "id int, f array<double>"
    )
    direct, _ = fit_axes(points_df, "f", 90, 3)
    monkeypatch.setattr(pca, "MAX_COVARIANCE_WIDTH", 0)
    monkeypatch.delattr(pca, "scatter")
    iterative, row_count = fit_axes(points_df, "f", 90, 3)
    assert row_count == 400 and fit_axes(points_df.limit(0), "f", 90, 3) == (None, 0)
    assert [*iterative.variances, iterative.total_variance] == pytest.approx(
        [*direct.variances, direct.total_variance]
    )
    assert np.array(iterative.axes[:rank]) == pytest.approx(
        np.array(direct.axes[:rank]), abs=1e-7
    )

    axes = np.array(direct.axes)
    mean = vectors.mean(axis=0)
    reconstructed = [
        row.again
        for row in sorted(iterative.with_rebuilt(points_df, "f", "again").collect())
    ]
    assert np.array(reconstructed) == pytest.approx(
        mean + (vectors - mean) @ axes.T @ axes, abs=1e-6
    )


def test_too_few_distinct_points(spark, own_tables):
    own_tables.add("feature_points", [(1, [0.1] * 8, 0), (2, None, 0)]).add(
        "embeddings", []
    )
    with pytest.raises(NotEnoughData):
        projection.pca_reduce(spark, own_tables)
    own_tables.add("feature_points", [(point, [0.1] * 8, 0) for point in range(3, 30)])
    for job in (
        projection.pca_fit,
        projection.pca_variance_spectrum,
        projection.pca_kmeans,
    ):
        assert job(spark, own_tables).isEmpty()
    assert {row.pc1 for row in projection.pca_reduce(spark, own_tables).collect()} == {
        0.0,
        None,
    }
