import numpy as np
import pytest

from fitwright.errors import NotEnoughData
from fitwright.operators import split_search
from fitwright.operators import tree as tree_operator
from fitwright.operators.splits import find_approximate_thresholds
from fitwright.operators.tree import fit_tree, fit_trees_per_group
from fitwright.plans import trees
from fitwright.workspace import local_table
from tests.support.compare import assert_same, index_by_key, scores
from tests.support.numbers import (
    all_splits,
    best_split,
    logistic_probabilities,
    columns,
    all_finite,
    group_rows,
    find_leaf,
    reference_logistic_fit,
    tree_nodes,
    is_valid_vector,
)
from tests.support.tables import CUTOFF

FEATURE_COLUMNS = "hours_studied", "attended_review"


def to_features_and_labels(students):
    return columns(students, *FEATURE_COLUMNS), columns(students, "passed")[
        :, 0
    ].astype(int)


def reference_predictions(nodes, features):
    return np.array([find_leaf(nodes, vector)["prediction"] for vector in features])


def format_output_node(node: dict) -> dict:
    label = node.pop("label")
    return node | {"prediction": label if node["feature_index"] is None else None}


@pytest.fixture(scope="module")
def graded(tables):
    return [
        row
        for row in tables.rows("exam_results")
        if all_finite(*map(row.get, FEATURE_COLUMNS)) and row["passed"] in (0, 1)
    ]


@pytest.fixture(scope="module")
def periods(graded):
    return [
        to_features_and_labels(
            [row for row in graded if (row["recorded_at"] < CUTOFF) == is_train]
        )
        for is_train in (True, False)
    ]


@pytest.fixture(scope="module")
def labelled(tables):
    rows = [
        row
        for row in tables.rows("feature_points")
        if is_valid_vector(row["features"]) and row["label"] is not None
    ]
    rows = [row for row in rows if row["label"] >= 0]
    return np.array([row["features"] for row in rows]), np.array(
        [row["label"] for row in rows]
    )


def test_tree_splits_on_observed_values_and_breaks_ties_by_lowest_threshold(spark):
    failed = [(2, 0), (3, 1), (4, 0), (1, 0), (2, 0), (3, 1), (5, 0)]
    passed = [(5, 1), (6, 0), (7, 1), (8, 0), (9, 1), (10, 0), (4, 1)]
    rows = [
        (list(features), label)
        for label, samples in enumerate((failed, passed))
        for features in samples
    ]
    tree = fit_tree(local_table(spark, rows, "f array<double>, y int"), "f", "y", 3)
    splits = {
        node.node_id: (node.feature_index, node.threshold)
        for node in tree.nodes
        if node.threshold is not None
    }
    assert splits == {1: (0, 3.0), 3: (0, 5.0), 6: (1, 0.0)}
    test_df = local_table(
        spark, [([5, 1],), ([3.2, 1],), ([3, 1],), ([9],), (None,)], "f array<double>"
    )
    assert [row[0] for row in test_df.select(tree.prediction("f")).collect()] == [
        1,
        1,
        0,
        None,
        None,
    ]


def test_exam_tree_predictions_match_reference(spark, tables, graded):
    nodes = tree_nodes(*to_features_and_labels(graded), 3)
    expected = []
    for row in tables.rows("exam_results"):
        features = [row[name] for name in FEATURE_COLUMNS]
        label = (
            find_leaf(nodes, features)["prediction"] if all_finite(*features) else None
        )
        expected.append(
            {
                "student_id": row["student_id"],
                "prediction": label,
                "outcome": {1: "Pass", 0: "Fail"}.get(label),
            }
        )
    assert_same(trees.exam_tree_classify(spark, tables), expected, "student_id")


def test_tree_on_continuous_features_matches_reference_after_fit_and_reload(
    spark, tables, labelled, output
):
    nodes, expected = tree_nodes(*labelled, 5), []
    assert_same(trees.tree_fit(spark, tables, output), nodes.values(), "node_id")
    for row in tables.rows("feature_points"):
        leaf = (
            find_leaf(nodes, row["features"])
            if is_valid_vector(row["features"])
            else {}
        )
        expected.append(
            {
                "point_id": row["point_id"],
                "leaf_id": leaf.get("node_id"),
                "prediction": leaf.get("prediction"),
            }
        )
    assert_same(trees.tree_predict(spark, tables, model=output), expected, "point_id")


def test_coarse_histograms_yield_exact_tree_with_ties_and_extreme_values(
    spark, monkeypatch
):
    monkeypatch.setattr(split_search, "MOST_PARTS", 16)
    monkeypatch.setattr(split_search, "RANGES_PER_PASS", 512)
    rng = np.random.default_rng(7)
    noise = rng.normal(size=600)
    features = np.column_stack(
        [
            noise.round(1),
            noise.round(1),
            np.full(600, 2.5),
            1 + rng.integers(0, 9, 600) * 2**-52,
            rng.normal(size=600),
        ]
    )
    features[:4, 4] = 1.7e308, -1.7e308, 5e-324, 0.0
    labels = (noise + rng.normal(size=600) > 0) * 3 + (
        features[:, 3] > 1 + 2**-50
    ) * (features[:, 4] > 0)
    tree = fit_tree(
        local_table(spark, zip(features.tolist(), labels), "f array<double>, y int"),
        "f",
        "y",
        3,
    )
    assert_same(
        [format_output_node(node._asdict()) for node in tree.nodes],
        tree_nodes(features, labels, 3).values(),
        "node_id",
    )
    assert {node.threshold for node in tree.nodes} <= {None, *features.ravel()}


def make_noisy_points(spark, count, num_partitions):
    df = spark.range(0, count, 1, num_partitions).selectExpr(
        "id", "array(hash(id) / 2e9, hash(id, 1) / 2e9) AS f"
    )
    return df.selectExpr("f", "int(f[0] + hash(id, 2) / 2e9 > 0) AS y")


def test_histograms_are_merged_before_collecting_to_driver(spark, fetched_bytes):
    single_partition_tree = fit_tree(make_noisy_points(spark, 50_000, 1), "f", "y", 1)
    single_partition_bytes = sum(fetched_bytes)
    fetched_bytes.clear()
    assert (
        fit_tree(make_noisy_points(spark, 50_000, 8), "f", "y", 1)
        == single_partition_tree
    )
    assert sum(fetched_bytes) < 1.2 * single_partition_bytes


def test_approximate_search_collected_bytes_do_not_scale_with_partitions(
    spark, fetched_bytes
):
    single_partition_rows = find_approximate_thresholds(
        make_noisy_points(spark, 50_000, 1), "f", "y", 0.002
    ).collect()
    single_partition_bytes = sum(fetched_bytes)
    fetched_bytes.clear()
    assert (
        find_approximate_thresholds(
            make_noisy_points(spark, 50_000, 8), "f", "y", 0.002
        ).collect()
        == single_partition_rows
    )
    assert sum(fetched_bytes) < 1.2 * single_partition_bytes


def test_no_split_is_made_without_gain(spark):
    xor_df = local_table(
        spark,
        [([a, b], a ^ b) for a in (0, 1) for b in (0, 1)],
        "f array<double>, y int",
    )
    assert fit_tree(xor_df, "f", "y", 3).nodes == [(1, 0, 4, None, None, 0)]


def test_per_course_best_split_and_tree_match_reference(spark, tables, graded):
    splits, nodes = [], []
    for course, rows in group_rows(graded, "course_id").items():
        split = best_split(*to_features_and_labels(rows))
        stats = (*split, len(rows) - split[3]) if split else [None] * 5
        splits.append(
            dict(
                zip(
                    (
                        "course_id",
                        "feature_index",
                        "threshold",
                        "gain",
                        "left_rows",
                        "right_rows",
                    ),
                    (course, *stats),
                )
            )
        )
        for node in tree_nodes(*to_features_and_labels(rows), 3).values():
            nodes.append(
                {"course_id": course}
                | {name: value for name, value in node.items() if name != "depth"}
            )
    assert_same(trees.best_split(spark, tables), splits, "course_id")
    assert_same(trees.tree_fit_per_course(spark, tables), nodes, "course_id", "node_id")


@pytest.mark.parametrize("features_per_node", [None, 2])
def test_distributed_fit_of_large_groups_matches_single_task_fit(
    spark, monkeypatch, features_per_node
):
    rng = np.random.default_rng(8)
    features = rng.normal(size=(900, 3)).round(2)
    groups = rng.choice(6, 900, p=[0.4, 0.25, 0.25, 0.05, 0.04, 0.01])
    labels = features.sum(axis=1) + rng.normal(size=900) > groups / 3
    weights = rng.integers(1, 4, 900)
    df = local_table(
        spark,
        zip(groups, features.tolist(), labels.astype(int), weights),
        "g int, f array<double>, y int, w int",
    )
    single_task_nodes = index_by_key(
        fit_trees_per_group(df, ["g"], "f", "y", 2, "w", features_per_node),
        "g",
        "node_id",
    )
    monkeypatch.setattr(tree_operator, "MAX_TASK_ROWS", 100)
    monkeypatch.setattr(tree_operator, "_LARGE_GROUPS_AT_ONCE", 2)
    assert_same(
        fit_trees_per_group(df, ["g"], "f", "y", 2, "w", features_per_node),
        single_task_nodes.values(),
        "g",
        "node_id",
    )


def test_approximate_splits_report_exact_stats_and_gain_within_tolerance(
    spark, tables, labelled
):
    splits = all_splits(*labelled)
    actual = index_by_key(trees.best_split_approx(spark, tables), "feature_index")
    assert actual.keys() == set(range(8))
    for feature, row in actual.items():
        stats_by_threshold = {
            threshold: (gain, n_left)
            for index, threshold, gain, n_left in splits
            if index == feature
        }
        assert (row["gain"], row["left_rows"]) == pytest.approx(
            stats_by_threshold[row["threshold"]], abs=1e-12
        )
        assert row["gain"] >= max(stats_by_threshold.values())[0] - 0.002


def test_depth_sweep_matches_independently_fitted_trees(spark, tables, periods):
    expected = []
    for depth in range(1, 9):
        nodes = tree_nodes(*periods[0], depth)
        train_acc, test_acc = (
            (reference_predictions(nodes, features) == labels).mean()
            for features, labels in periods
        )
        expected.append(
            {
                "max_depth": depth,
                "leaves": (len(nodes) + 1) // 2,
                "train_accuracy": train_acc,
                "test_accuracy": test_acc,
            }
        )
    assert_same(trees.tree_depth_sweep(spark, tables), expected, "max_depth")


def test_compares_tree_and_logistic_models_on_temporal_holdout(spark, tables, periods):
    train_data, (test_features, test_labels) = periods
    predictions = {
        "tree": reference_predictions(tree_nodes(*train_data, 3), test_features),
        "logistic": logistic_probabilities(
            test_features, reference_logistic_fit(*train_data)[0]
        )
        >= 0.5,
    }
    expected = [
        {"model": model} | scores(zip(test_labels, predicted))
        for model, predicted in predictions.items()
    ]
    assert_same(trees.exam_model_compare(spark, tables), expected, "model")


def test_jobs_raise_or_return_empty_without_training_rows(spark, own_tables):
    own_tables.add("exam_results", [(1, 1, 2.0, None, 50.0, 1, CUTOFF)]).add(
        "feature_points", [(1, [1.0] * 8, -1)]
    )
    with pytest.raises(NotEnoughData):
        trees.exam_tree_classify(spark, own_tables)
    for job in (
        trees.tree_fit,
        trees.split_candidates,
        trees.best_split,
        trees.best_split_approx,
        trees.tree_fit_per_course,
        trees.tree_depth_sweep,
        trees.exam_model_compare,
    ):
        assert job(spark, own_tables).isEmpty()
    assert trees.tree_predict(spark, own_tables).collect() == [(1, None, None)]
