from collections import Counter

import numpy as np
import pytest

from fitwright.errors import NotEnoughData
from fitwright.operators import centroid_index, kmeans
from fitwright.operators.centroid_index import CentroidIndex
from fitwright.plans import clustering
from fitwright.sources.releases import get_latest_release
from fitwright.workspace import local_table
from tests.support.compare import assert_same, index_by_key, get_physical_plan
from tests.support.numbers import (
    assert_good_clustering,
    columns,
    group_rows,
    lloyd,
    squared_distances,
    median_kmeans_cost,
    is_valid_vector,
)


@pytest.fixture(scope="module")
def points(tables) -> dict[int, list[float]]:
    rows = sorted(tables.rows("feature_points"), key=lambda row: row["point_id"])
    return {
        row["point_id"]: row["features"]
        for row in rows
        if is_valid_vector(row["features"])
    }


def reference_assignments(centroids, rows) -> list[dict]:
    assignments = []
    for row in rows:
        sq_distances = (
            ((np.array(centroids) - row["features"]) ** 2).sum(axis=1)
            if is_valid_vector(row["features"])
            else None
        )
        nearest = (
            (None, None)
            if sq_distances is None
            else (sq_distances.argmin(), sq_distances.min())
        )
        assignments.append(
            dict(
                zip(("point_id", "cluster", "sq_distance"), (row["point_id"], *nearest))
            )
        )
    return assignments


def make_vectors_df(spark, vectors):
    return local_table(
        spark,
        enumerate(np.asarray(vectors, float).tolist()),
        "id bigint, f array<double>",
    )


def test_kmeans_converges_publishes_centroids_and_is_deterministic(
    spark, tables, points, output
):
    actual = index_by_key(clustering.kmeans_cluster(spark, tables, output), "point_id")
    assert_good_clustering(
        np.array(list(points.values())), [actual[point_id] for point_id in points], 3
    )
    centroids = get_latest_release(spark, output).read_json("clustering")["centroids"]
    assert_same(
        actual.values(),
        reference_assignments(centroids, tables.rows("feature_points")),
        "point_id",
    )
    assert_same(clustering.kmeans_cluster(spark, tables), actual.values(), "point_id")


def test_kmeans_fit_matches_reference_lloyd_and_model_round_trips(
    spark, tables, points, output
):
    vectors = np.array(list(points.values()))
    centroids, clusters = lloyd(vectors, vectors[:3])
    expected = [
        {
            "cluster": cluster,
            "feature_index": index,
            "coordinate": value,
            "members": (clusters == cluster).sum(),
        }
        for (cluster, index), value in np.ndenumerate(centroids)
    ]
    assert_same(
        clustering.kmeans_fit(spark, tables, output),
        expected,
        "cluster",
        "feature_index",
    )
    assignments_df = clustering.kmeans_assign(spark, tables, output)
    assert_same(
        assignments_df,
        reference_assignments(centroids, tables.rows("feature_points")),
        "point_id",
    )


@pytest.mark.parametrize("rounds", [5, 300])
def test_refinement_with_few_border_points_matches_reference_lloyd(
    spark, monkeypatch, rounds
):
    monkeypatch.setattr(kmeans, "BORDER_POINTS", 150)
    vectors = np.random.default_rng(9).normal(size=(1500, 2))
    initial_centroids = [*vectors[:3].tolist(), [50.0, 50.0]]
    centroids, clusters = lloyd(vectors, np.array(initial_centroids), rounds)
    model = kmeans.refine_kmeans(
        make_vectors_df(spark, vectors), "f", initial_centroids, rounds
    )
    assert np.array(model.centroids) == pytest.approx(centroids)
    assert model.members == np.bincount(clusters, minlength=4).tolist()


def test_identical_points_are_assigned_to_first_cluster(spark):
    model = kmeans.refine_kmeans(
        make_vectors_df(spark, [[0.1, 0.7]] * 30), "f", [[0.1, 0.7]] * 3
    )
    assert (model.centroids, model.members) == ([[0.1, 0.7]] * 3, [30, 0, 0])


def test_k_sweep_cost_is_within_tolerance_of_median_reference_cost(
    spark, tables, points
):
    vectors = np.array(list(points.values()))
    actual = index_by_key(clustering.kmeans_k_sweep(spark, tables), "k")
    assert actual.keys() == set(range(1, 9))
    assert actual[1]["cost"] == pytest.approx(
        squared_distances(vectors, vectors.mean(axis=0)[None]).sum(), rel=1e-9
    )
    for k, row in actual.items():
        assert (
            row["points"] == len(points)
            and 1 <= row["smallest"] <= len(points) / k <= row["largest"]
        )
        assert row["cost"] <= 1.05 * median_kmeans_cost(vectors, k)


def test_outlier_and_rare_vector_form_singleton_clusters(spark):
    vectors_df = make_vectors_df(spark, [[0.1, 0.7]] * 2000 + [[1e9, 0.0], [0.1, 0.8]])
    models = kmeans.fit_kmeans(vectors_df, "f", ["id"], [2, 3, 4])
    assert [sorted(model.members) for model in models.values()] == [
        [1, 2001],
        [1, 1, 2000],
        [1, 1, 2000],
    ]


def test_micro_clusters_preserve_rare_vectors_among_duplicates(spark):
    vectors_df = make_vectors_df(
        spark,
        [[i % 3, 0.0] for i in range(60_000)] + [[1.0, i / 100] for i in range(1, 18)],
    )
    means, sizes = kmeans.compute_micro_clusters(vectors_df, "f", ["id"], 20)
    assert len(means) == 20 and sorted(sizes) == [1] * 17 + [20_000] * 3
    assert kmeans.fit_kmeans(vectors_df, "f", ["id"], [20])[20].cost == 0


@pytest.fixture(scope="module")
def thousand_blobs() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(3)
    centres = rng.uniform(-50, 50, (1_000, 4))
    return centres, centres[rng.integers(0, 1_000, 5_000)] + rng.normal(size=(5_000, 4))


@pytest.mark.parametrize(("width", "spread"), [(1, 40), (3, 6), (12, 2), (2, 1)])
def test_centroid_index_breaks_ties_by_lowest_cluster_id(width, spread):
    rng = np.random.default_rng(width)
    centroids = rng.integers(0, spread, (700, width))
    points = rng.integers(-4, 2 * spread, (900, width)) / 2
    sq_distances = squared_distances(points, centroids)
    nearest = CentroidIndex.of(centroids).nearest(points)
    assert np.array_equal(nearest.clusters, sq_distances.argmin(axis=1))
    assert np.array_equal(nearest.squared, sq_distances.min(axis=1))


def test_centroid_index_prunes_distance_computations_and_respects_size_limit(
    thousand_blobs, monkeypatch
):
    centres, points = thousand_blobs
    nearest = CentroidIndex.of(centres).nearest(points)
    assert nearest.measured < 100 * len(points)
    monkeypatch.setattr(centroid_index, "MAX_INDEX_BYTES", 80_000)
    small_index = CentroidIndex.of(centres)
    assert sum(array.nbytes for array in small_index) <= 80_000
    assert np.array_equal(small_index.nearest(points).clusters, nearest.clusters)
    with pytest.raises(ValueError, match="exceed"):
        CentroidIndex.of(np.tile(centres, 3))


def test_refinement_with_large_k_matches_reference_lloyd(spark, thousand_blobs):
    _, points = thousand_blobs
    initial_centroids = np.vstack([points[:999], [[1e3] * 4]])
    centroids, clusters = lloyd(points, initial_centroids)
    model = kmeans.refine_kmeans(make_vectors_df(spark, points), "f", initial_centroids)
    assert np.array(model.centroids) == pytest.approx(centroids, abs=1e-12)
    assert model.members == np.bincount(clusters, minlength=1_000).tolist()


def test_fit_with_large_k_has_lower_cost_than_true_centres(spark, thousand_blobs):
    centres, points = thousand_blobs
    model = kmeans.fit_kmeans(make_vectors_df(spark, points), "f", ["id"], [1_000])[
        1_000
    ]
    assert (
        len(model.members) == 1_000
        and min(model.members) > 0
        and sum(model.members) == len(points)
    )
    assert model.cost == pytest.approx(
        squared_distances(points, np.array(model.centroids)).min(axis=1).sum()
    )
    assert model.cost < squared_distances(points, centres).min(axis=1).sum()


def test_indexed_assignment_has_bounded_plan_size_and_matches_inlined_assignment(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    centroids = rng.integers(0, 3, (1_000, 8)).astype(float).tolist()
    vectors = [
        *(rng.integers(0, 5, (500, 8)) / 2).tolist(),
        None,
        [1.0],
        [np.nan] * 8,
        [None] * 8,
    ]
    rows = [
        {"point_id": point_id, "features": vector}
        for point_id, vector in enumerate(vectors)
    ]
    points_df = local_table(
        spark, enumerate(vectors), "point_id bigint, features array<double>"
    ).repartition(2)

    def assign_clusters(k: int):
        return clustering.label_points(
            points_df, kmeans.Clustering(centroids[:k], [1] * k, 0.0)
        )

    assert (
        abs(
            len(get_physical_plan(assign_clusters(1_000)))
            - len(get_physical_plan(assign_clusters(40)))
        )
        < 30
    )
    assert get_physical_plan(assign_clusters(1_000)).count("search(") == 1
    assert_same(
        assign_clusters(1_000), reference_assignments(centroids, rows), "point_id"
    )
    inlined_assignments = index_by_key(assign_clusters(20), "point_id")
    monkeypatch.setattr(kmeans, "MAX_INLINED_COORDINATES", 0)
    assert index_by_key(assign_clusters(20), "point_id") == inlined_assignments


def test_too_few_points(spark, own_tables):
    own_tables.add(
        "feature_points", [(1, [1.0] * 8, None), (2, [1.0] * 8, None), (3, [1.0], None)]
    )
    with pytest.raises(NotEnoughData):
        clustering.kmeans_cluster(spark, own_tables)
    assert clustering.kmeans_fit(spark, own_tables).isEmpty()
    assert {
        row.cluster for row in clustering.kmeans_assign(spark, own_tables).collect()
    } == {None}
    assert clustering.kmeans_k_sweep(spark, own_tables).collect() == [(1, 2, 0.0, 2, 2)]


def test_blobs_are_balanced_gaussian_and_independent_of_row_order(
    spark, tables, own_tables
):
    actual = index_by_key(clustering.blobs_table(spark, tables), "point_id")
    sizes = Counter(row["label"] for row in actual.values())
    assert sizes.keys() == {0, 1, 2} and max(sizes.values()) - min(sizes.values()) <= 1
    for rows in group_rows(actual.values(), "label").values():
        values = columns(rows, "x1", "x2", "x3")
        std_error = len(rows) ** -0.5
        assert np.abs(values.mean(axis=0)).max() < 10 + 5 * std_error
        assert values.std(axis=0, ddof=1) == pytest.approx(1, abs=4 * std_error)
        assert np.corrcoef(values.T) == pytest.approx(np.eye(3), abs=5 * std_error)
    own_tables.add("feature_points", tables.rows("feature_points")[::-1])
    assert_same(clustering.blobs_table(spark, own_tables), actual.values(), "point_id")
