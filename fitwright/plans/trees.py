"""Decision tree jobs for exam results and feature points, using exact Gini splits."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from fitwright.errors import NotEnoughData
from fitwright.operators.logistic import fit_gradient_descent
from fitwright.operators.metrics import confusion_counts, compute_impurity, with_scores
from fitwright.operators.splits import (
    find_best_thresholds,
    find_approximate_thresholds,
    score_thresholds,
)
from fitwright.operators.tree import NODE_SCHEMA, Tree, fit_tree, fit_trees_per_group
from fitwright.plans.inputs import (
    EXAM_FEATURES,
    POINT_WIDTH,
    outcome_name,
    read_graded_students,
    read_labelled_points,
    with_exam_features,
)
from fitwright.plans.periods import DEFAULT_CUTOFF, is_before
from fitwright.sources.releases import get_latest_release, publish_table, publishing
from fitwright.sources.tables import read_table
from fitwright.workspace import local_table, new_folder_path

# Default maximum tree depths for the exam and feature point datasets.
EXAM_MAX_DEPTH = 3
POINT_MAX_DEPTH = 5


def fit_exam_tree(spark: SparkSession, tables: str, max_depth: int) -> Tree:
    """Fit a decision tree that classifies students as pass or fail."""
    tree = fit_tree(
        read_graded_students(spark, tables), "features", "passed", max_depth
    )
    if not tree.nodes:
        raise NotEnoughData(
            "No student has finite hours_studied and attended_review and a passed value of 0 or 1."
        )
    return tree


def _read_enrolled_students(spark: SparkSession, tables: str) -> DataFrame:
    return read_graded_students(spark, tables).dropna(subset="course_id")


def _format_output_nodes(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn(
        "prediction", expr("if(feature_index IS NULL, label, NULL)")
    ).drop("label")


def exam_tree_classify(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    max_depth: int = EXAM_MAX_DEPTH,
) -> DataFrame:
    """Fit a decision tree on exam outcomes and predict pass or fail for every student."""
    tree = fit_exam_tree(spark, tables, max_depth)
    students = with_exam_features(read_table(spark, tables, "exam_results"))
    predictions = students.select(
        "student_id", tree.prediction("features").alias("prediction")
    )
    with publishing(spark, output) as release:
        release.write_json("tree", asdict(tree))
        return release.write_table(
            "predictions",
            predictions.withColumn("outcome", outcome_name(col("prediction"))),
        )


def feature_assemble(spark: SparkSession, tables: str) -> DataFrame:
    """Build a training table with an ordered feature vector and a label for each graded student."""
    return read_graded_students(spark, tables).selectExpr(
        "student_id", "features", "passed AS label"
    )


def gini_impurity(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the Gini impurity and majority class per course, as a baseline for evaluating trees."""
    graded_students = read_table(spark, tables, "exam_results").filter(
        "course_id IS NOT NULL AND passed IN (0, 1)"
    )
    return compute_impurity(graded_students, ["course_id"], "passed").withColumnRenamed(
        "members", "students"
    )


def majority_label(spark: SparkSession, tables: str) -> DataFrame:
    """Return the majority class per feature combination, whose share is an upper bound on training accuracy."""
    outcomes = compute_impurity(
        read_graded_students(spark, tables), EXAM_FEATURES, "passed"
    )
    return outcomes.selectExpr(
        *EXAM_FEATURES, "members AS students", "majority_label", "majority_share"
    )


def split_gain(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the Gini gain of splitting on ``attended_review`` for each course."""
    students = _read_enrolled_students(spark, tables)
    child_impurity = compute_impurity(
        students, ["course_id", "attended_review"], "passed"
    )
    split_impurity = child_impurity.groupBy("course_id").agg(
        expr("sum(members * gini) / sum(members) AS weighted_gini")
    )
    course_impurity = compute_impurity(students, ["course_id"], "passed").join(
        split_impurity, "course_id"
    )
    return course_impurity.selectExpr(
        "course_id", "gini", "weighted_gini", "gini - weighted_gini AS gain"
    )


def split_candidates(
    spark: SparkSession, tables: str, width: int = POINT_WIDTH
) -> DataFrame:
    """Score every observed feature value in the labelled points as a candidate split threshold."""
    return score_thresholds(
        read_labelled_points(spark, tables, width), "features", "label"
    ).filter("right_rows > 0")


def best_split(spark: SparkSession, tables: str) -> DataFrame:
    """Find the threshold that best separates passing from failing students in each course."""
    return find_best_thresholds(
        _read_enrolled_students(spark, tables), "features", "passed", ["course_id"]
    )


def best_split_approx(
    spark: SparkSession, tables: str, slack: float = 0.002, width: int = POINT_WIDTH
) -> DataFrame:
    """Find a threshold with gain within ``slack`` of the optimum for each feature of the labelled points."""
    return find_approximate_thresholds(
        read_labelled_points(spark, tables, width), "features", "label", slack
    )


def tree_fit(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    max_depth: int = POINT_MAX_DEPTH,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Fit and save an exact multi-class tree on the labelled points, and return its nodes."""
    tree = fit_tree(
        read_labelled_points(spark, tables, width), "features", "label", max_depth
    )
    with publishing(spark, output) as release:
        release.write_json("tree", asdict(tree))
    return _format_output_nodes(local_table(spark, tree.nodes, NODE_SCHEMA))


def tree_predict(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Classify every point with the tree saved at ``model``, running ``tree_fit`` first if no model is given."""
    if model is None:
        tree_fit(spark, tables, model := new_folder_path(spark))
    tree = Tree.from_json(get_latest_release(spark, model).read_json("tree"))
    predictions = read_table(spark, tables, "feature_points").select(
        "point_id",
        tree.leaf_id("features").alias("leaf_id"),
        tree.prediction("features").alias("prediction"),
    )
    return publish_table(predictions, output, "predictions")


def tree_fit_per_course(
    spark: SparkSession, tables: str, max_depth: int = EXAM_MAX_DEPTH
) -> DataFrame:
    """Fit a separate exact tree for each course. Handles skewed course sizes."""
    nodes = fit_trees_per_group(
        _read_enrolled_students(spark, tables),
        ["course_id"],
        "features",
        "passed",
        max_depth,
    )
    return _format_output_nodes(nodes).drop("depth")


def tree_depth_sweep(
    spark: SparkSession, tables: str, deepest: int = 8, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Compute train and test accuracy for each maximum depth up to ``deepest``.

    Students recorded before ``cutoff`` form the training set and the rest form the test set. Only the deepest tree is
    fitted and applied. Shallower trees are derived by truncating it and are scored from its leaf counts.
    """
    students = read_graded_students(spark, tables).withColumn(
        "is_train", is_before("recorded_at", cutoff)
    )
    tree = fit_tree(students.filter("is_train"), "features", "passed", deepest)
    leaf_counts = (
        students.groupBy(tree.leaf_id("features"), "is_train", "passed")
        .count()
        .collect()
    )

    def compute_accuracy(pruned: Tree, depth: int, on_train: bool) -> float | None:
        leaf_labels = {leaf.node_id: leaf.label for leaf in pruned.leaves}
        correct = total = 0
        for leaf_id, is_train, passed, count in leaf_counts:
            if is_train == on_train:
                ancestor_id = leaf_id >> max(leaf_id.bit_length() - 1 - depth, 0)
                correct = correct + count * (leaf_labels[ancestor_id] == passed)
                total = total + count
        return correct / total if total else None

    pruned_trees = {
        depth: tree.cut(depth) for depth in range(1, deepest + 1) if tree.nodes
    }
    rows = [
        (d, len(t.leaves), compute_accuracy(t, d, True), compute_accuracy(t, d, False))
        for d, t in pruned_trees.items()
    ]
    return local_table(
        spark,
        rows,
        "max_depth int, leaves int, train_accuracy double, test_accuracy double",
    )


def exam_model_compare(
    spark: SparkSession, tables: str, cutoff: str = DEFAULT_CUTOFF
) -> DataFrame:
    """Train the tree and the logistic model on students recorded before ``cutoff``, and compare them on the rest."""
    students = read_graded_students(spark, tables)
    is_train = is_before("recorded_at", cutoff)
    logistic_fit = fit_gradient_descent(
        students.filter(is_train), EXAM_FEATURES, "passed"
    )
    if logistic_fit is None:
        return with_scores(
            local_table(
                spark, [], "model string, tp bigint, fp bigint, fn bigint, tn bigint"
            )
        )
    tree = fit_tree(students.filter(is_train), "features", "passed", EXAM_MAX_DEPTH)
    # Keep training rows with a null label so that both models get an output row even if the test set is empty.
    predictions = students.select(
        when(~is_train, col("passed")).alias("label"),
        tree.prediction("features").alias("tree"),
        logistic_fit.model.prediction().alias("logistic"),
    )
    return with_scores(
        confusion_counts(
            predictions.unpivot("label", None, "model", "prediction"), ["model"]
        )
    )


JOBS = (
    exam_tree_classify,
    feature_assemble,
    gini_impurity,
    majority_label,
    split_gain,
    split_candidates,
    best_split,
    best_split_approx,
    tree_fit,
    tree_predict,
    tree_fit_per_course,
    tree_depth_sweep,
    exam_model_compare,
)
