import numpy as np
import pytest

from fitwright.errors import NotEnoughData
from fitwright.operators import linear, logistic
from fitwright.operators.descent_path import DescentPath, anchor_sums, moment_sums
from fitwright.plans import regression
from fitwright.sources.releases import get_latest_release
from fitwright.workspace import local_table
from tests.support.compare import assert_same, counting_jobs, index_by_key, scores
from tests.support.numbers import (
    logistic_probabilities,
    columns,
    all_finite,
    group_rows,
    reference_linear_fit,
    logistic_gradient,
    reference_logistic_fit,
    is_valid_vector,
)
from tests.support.tables import EARLY

FEATURE_COLUMNS = "hours_studied", "attended_review"


@pytest.fixture(scope="module")
def students(tables):
    return tables.rows("exam_results")


@pytest.fixture(scope="module")
def scored(students):
    return [row for row in students if all_finite(row["hours_studied"], row["score"])]


def fit_reference_score_model(rows, **options):
    return reference_linear_fit(*columns(rows, "hours_studied", "score").T, **options)


def filter_graded_rows(rows, features):
    return [
        row
        for row in rows
        if all_finite(*(row[name] for name in features)) and row["passed"] in (0, 1)
    ]


def fit_reference_pass_model(rows, features):
    rows = filter_graded_rows(rows, features)
    return reference_logistic_fit(
        columns(rows, *features), columns(rows, "passed")[:, 0]
    )


def diverged(step):
    return not (abs(step["slope"]) <= 1e12 and abs(step["intercept"]) <= 1e12)


def test_first_step_and_optimum_match_hand_computed_values(spark):
    points_df = local_table(
        spark, zip(range(1, 6), (3, 5, 7, 8, 11)), "x double, y double"
    )
    steps = linear.trace_descent(
        linear.compute_line_moments(points_df, "x", "y"), 0.01, 1000
    )
    assert steps[0] == pytest.approx((0, 0.484, 0.136, 53.6, -48.4, -13.6))
    assert (steps[-1].slope, steps[-1].intercept) == pytest.approx(
        (1.905, 1.082), abs=1e-3
    )
    ols_fit = linear.fit_least_squares(points_df, ["x"], "y")
    assert (*ols_fit.weights, ols_fit.intercept, ols_fit.mse) == pytest.approx(
        (1.9, 1.1, 0.14)
    )


def test_linear_trace_fit_and_predictions_match_reference(
    spark, tables, students, scored, output
):
    steps = fit_reference_score_model(scored)
    assert_same(
        regression.linreg_trace(spark, tables),
        [*steps[::100], steps[-1]],
        "step",
        tolerance=1e-10,
    )
    model = {name: steps[-1][name] for name in ("slope", "intercept")}

    def predict(row):
        return (
            model["slope"] * row["hours_studied"] + model["intercept"]
            if all_finite(row["hours_studied"])
            else None
        )

    expected = [
        {"student_id": row["student_id"], "predicted_score": predict(row)}
        for row in students
    ]
    assert_same(
        regression.score_line_predict(spark, tables, output),
        [row | model for row in expected],
        "student_id",
    )
    assert len(get_latest_release(spark, output).read_json("progress")) == 11
    unscored = [
        pred | {"course_id": row["course_id"]}
        for pred, row in zip(expected, students)
        if row["score"] is None
    ]
    assert_same(regression.linreg_predict(spark, tables), unscored, "student_id")

    errors, gradients = [], []
    for course_id, rows in group_rows(scored, "course_id").items():
        residuals = np.array([row["score"] - predict(row) for row in rows])
        course_stats = {"course_id": course_id, "students": len(rows)}
        errors.append(
            course_stats
            | {"mse": (residuals**2).mean(), "mean_residual": residuals.mean()}
        )
        hours = columns(rows, "hours_studied")[:, 0]
        gradients.append(
            course_stats
            | {
                "grad_m": -2 * (hours * residuals).mean(),
                "grad_b": -2 * residuals.mean(),
            }
        )
    assert_same(
        regression.regression_mse(spark, tables), errors, "course_id", tolerance=1e-10
    )
    assert_same(
        regression.linreg_gradient(spark, tables),
        gradients,
        "course_id",
        tolerance=1e-10,
    )
    mse = np.mean([(row["score"] - predict(row)) ** 2 for row in scored])
    assert_same(
        regression.linreg_fit(spark, tables),
        [{"students": len(scored), **model, "mse": mse}],
    )


def test_per_course_linear_fit_flags_divergence(spark, tables, scored):
    expected = []
    for course_id, rows in group_rows(scored, "course_id").items():
        last_step = fit_reference_score_model(rows)[-1]
        model = {
            name: None if diverged(last_step) else last_step[name]
            for name in ("slope", "intercept")
        }
        expected.append(
            {
                "course_id": course_id,
                "students": len(rows),
                "diverged": diverged(last_step),
                **model,
            }
        )
    assert {row["diverged"] for row in expected} == {True, False}
    assert_same(regression.linreg_fit_per_course(spark, tables), expected, "course_id")


def test_learning_rate_sweep_matches_reference(spark, tables, scored):
    expected = []
    for rate in (0.0001, 0.001, 0.01, 0.03, 0.1):
        steps = fit_reference_score_model(scored, rate=rate, steps=10_001)
        for iterations in (100, 1_000, 10_000):
            last_step = steps[iterations - 1]
            fit = {
                "slope": last_step["slope"],
                "intercept": last_step["intercept"],
                "mse": steps[iterations]["loss"],
            }
            trial = {
                "rate": rate,
                "iterations": iterations,
                "diverged": diverged(last_step),
            }
            expected.append(
                trial | (dict.fromkeys(fit) if diverged(last_step) else fit)
            )
    assert_same(
        regression.linreg_rate_sweep(spark, tables), expected, "rate", "iterations"
    )


def test_two_feature_least_squares_matches_numpy(spark, tables, scored):
    rows = [row | {"one": 1} for row in scored if row["attended_review"] is not None]
    solution, [loss], *_ = np.linalg.lstsq(
        columns(rows, *FEATURE_COLUMNS, "one"), columns(rows, "score")[:, 0]
    )
    expected = {
        "students": len(rows),
        **dict(zip(("hours_weight", "review_weight", "intercept"), solution)),
    }
    assert_same(
        regression.linreg_least_squares(spark, tables),
        [expected | {"mse": loss / len(rows)}],
    )


@pytest.mark.parametrize(
    "second", [lambda x: 0.1, lambda x: 0.3 * x + 7], ids=["constant", "collinear"]
)
def test_rank_deficient_least_squares_returns_no_coefficients(spark, second):
    df = local_table(
        spark,
        [(x / 7, second(x / 7), x * x) for x in range(50)],
        "a double, b double, y double",
    )
    assert linear.fit_least_squares(df, ["a", "b"], "y") == linear.LeastSquaresFit(50)


def test_logistic_predictions_and_probability_curve_match_reference(
    spark, tables, students
):
    parameters = fit_reference_pass_model(students, FEATURE_COLUMNS[:1])[0]

    def classify(hours):
        probability = (
            logistic_probabilities(np.array([hours]), parameters)
            if all_finite(hours)
            else None
        )
        return {
            "probability": probability,
            "prediction": probability and int(probability >= 0.5),
        }

    expected = [
        {"student_id": row["student_id"], **classify(row["hours_studied"])}
        for row in students
    ]
    for row in expected:
        row.update(
            outcome={1: "Pass", 0: "Fail"}.get(row["prediction"]),
            weight=parameters[0],
            bias=parameters[1],
        )
    assert_same(
        regression.pass_logistic_classify(spark, tables), expected, "student_id"
    )
    curve = [
        {"grid_index": index, "hours": hours, **classify(hours)}
        for index, hours in enumerate(np.linspace(0, 6, 100))
    ]
    assert_same(regression.logreg_curve(spark, tables), curve, "grid_index")


def test_two_feature_logistic_fit_and_downstream_jobs_match_reference(
    spark, tables, students, output
):
    parameters, first_grad, last_grad = fit_reference_pass_model(
        students, FEATURE_COLUMNS
    )
    names = "parameter", "weight", "first_gradient", "last_gradient"
    expected = [
        dict(zip(names, values))
        for values in zip((*FEATURE_COLUMNS, "bias"), parameters, first_grad, last_grad)
    ]
    assert_same(regression.logreg_fit(spark, tables, output), expected, "parameter")
    saved_model = logistic.LogisticModel(
        **get_latest_release(spark, output).read_json("logistic")
    )
    assert saved_model.bias == pytest.approx(parameters[-1])

    valid_rows = [
        row for row in students if all_finite(*(row[name] for name in FEATURE_COLUMNS))
    ]
    probs = dict(
        zip(
            (row["student_id"] for row in valid_rows),
            logistic_probabilities(columns(valid_rows, *FEATURE_COLUMNS), parameters),
        )
    )
    expected_scores = [
        {
            "student_id": row["student_id"],
            "probability": (p := probs.get(row["student_id"])),
            "log_odds": p and np.log(p / (1 - p)),
        }
        for row in students
    ]
    assert_same(
        regression.sigmoid_score(spark, tables),
        expected_scores,
        "student_id",
        tolerance=1e-6,
    )
    forecasts = [
        {
            "course_id": course_id,
            "waiting": len(rows),
            "expected_passes": sum(probs[row["student_id"]] for row in rows),
        }
        for course_id, rows in group_rows(
            (row for row in valid_rows if row["passed"] is None), "course_id"
        ).items()
    ]
    assert_same(regression.logreg_probability(spark, tables), forecasts, "course_id")

    metrics, gradients = [], []
    for course_id, rows in group_rows(
        filter_graded_rows(students, FEATURE_COLUMNS), "course_id"
    ).items():
        metrics.append(
            {"course_id": course_id}
            | scores((row["passed"], probs[row["student_id"]] >= 0.5) for row in rows)
        )
        gradient = logistic_gradient(
            columns(rows, *FEATURE_COLUMNS), columns(rows, "passed")[:, 0], parameters
        )
        gradients.append(
            {
                "course_id": course_id,
                "students": len(rows),
                **dict(zip(("grad_hours", "grad_review", "grad_bias"), gradient)),
            }
        )
    assert_same(regression.logreg_classify(spark, tables), metrics, "course_id")
    assert_same(regression.logreg_gradient(spark, tables), gradients, "course_id")


def test_probability_at_threshold_predicts_positive_class(spark):
    model = logistic.LogisticModel(["id"], [0.0], 0.0)
    assert spark.range(1).select(model.probability(), model.prediction()).first() == (
        0.5,
        1,
    )


def test_per_course_logistic_fit_matches_reference(spark, tables, students):
    expected = [
        {
            "course_id": course_id,
            "students": len(rows),
            **dict(
                zip(
                    ("weight", "bias"),
                    fit_reference_pass_model(rows, FEATURE_COLUMNS[:1])[0],
                )
            ),
        }
        for course_id, rows in group_rows(
            filter_graded_rows(students, FEATURE_COLUMNS[:1]), "course_id"
        ).items()
    ]
    assert_same(
        regression.logreg_fit_per_course(spark, tables),
        expected,
        "course_id",
        tolerance=1e-9,
    )


@pytest.fixture(scope="module")
def continuous():
    rng = np.random.default_rng(5)
    inputs = np.column_stack([rng.normal(0, 1, 3000), rng.integers(0, 2, 3000)])
    return inputs, (
        inputs[:, 0] + rng.normal(0, 0.05, 3000) > 0.3 * inputs[:, 1]
    ).astype(int)


@pytest.mark.parametrize(
    "rate", [0.01, 5.0], ids=["gentle", "steep enough to need finer nodes"]
)
def test_gradient_descent_on_summarised_continuous_feature_matches_reference(
    spark, continuous, rate
):
    inputs, labels = continuous
    df = local_table(spark, zip(*inputs.T, labels), "a double, b double, y int")
    fit = logistic.fit_gradient_descent(df, ["a", "b"], "y", rate, 2_000)
    parameters, first_grad, last_grad = reference_logistic_fit(
        inputs, labels, rate, 2_000
    )
    assert fit.rows == len(labels)
    assert [*fit.model.weights, fit.model.bias] == pytest.approx(parameters, rel=1e-9)
    assert fit.first_gradient + fit.last_gradient == pytest.approx(
        [*first_grad, *last_grad], abs=1e-11
    )


def test_summary_size_is_bounded_for_two_continuous_features(spark, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_TASK_CELLS", 1_600)
    monkeypatch.delattr(logistic, "_descend_by_passes")
    rng = np.random.default_rng(6)
    inputs = rng.random((12_000, 2))
    labels = (inputs @ [1, -0.5] + rng.normal(0, 0.3, len(inputs)) > 0.2).astype(int)
    fit = logistic.fit_gradient_descent(
        local_table(spark, zip(*inputs.T, labels), "a double, b double, y int"),
        ["a", "b"],
        "y",
    )
    assert [*fit.model.weights, fit.model.bias] == pytest.approx(
        reference_logistic_fit(inputs, labels, 0.01, 10_000)[0], 1e-9
    )


def test_groups_exceeding_task_limit_are_fitted_in_shared_passes(
    spark, monkeypatch, continuous
):
    monkeypatch.setattr(logistic, "MAX_TASK_CELLS", 100)
    inputs, labels = continuous
    groups = np.digitize(np.arange(len(labels)), [50, 1000])
    df = local_table(
        spark, zip(groups, *inputs.T, labels), "g int, a double, b double, y int"
    )
    fits = index_by_key(
        logistic.descend_per_group(df, ["g"], ["a", "b"], "y", 0.5, 4), "g"
    )
    for group in (0, 1, 2):
        expected = reference_logistic_fit(
            inputs[groups == group], labels[groups == group], 0.5, 4
        )[0]
        assert fits[group]["parameters"] == pytest.approx(expected, rel=1e-12)


def make_noisy_classes(
    num_rows: int, width: int, noise: float = 1.0
) -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(width)
    inputs = rng.normal(size=(num_rows, width))
    return inputs, (
        inputs @ rng.normal(size=width) + noise * rng.logistic(size=num_rows) > 0
    ).astype(int)


@pytest.mark.parametrize(
    ("width", "noise", "scale", "shift", "rate", "steps"),
    [
        (40, 1, 1, 0, 0.01, 10_000),
        (5, 0, 1, 0, 5.0, 10_000),
        (5, 1, 5, 25, 0.01, 10_000),
        (4, 1, [0, 1e-6, 1, 10], [0, 7, 0, 0], 0.01, 20_000),
        (3, 1, 1, 0, 0.1, 1),
    ],
    ids=["many features", "separable", "swinging", "uneven scales", "one step"],
)
def test_descent_path_matches_plain_gradient_descent(
    width, noise, scale, shift, rate, steps
):
    features, labels = make_noisy_classes(400, width, noise)
    features = features * scale + shift
    inputs = np.vstack([features.T, np.ones(len(labels))])
    row_counts = np.ones(len(labels))
    path = DescentPath(moment_sums(inputs, row_counts), rate, steps)
    num_passes = 0
    while not path.finished:
        path.advance(anchor_sums(inputs, row_counts, labels, path.anchors))
        assert (num_passes := num_passes + 1) < 40
    actual = np.array([path.parameters, path.first_gradient, path.last_gradient])
    assert actual == pytest.approx(
        np.array(reference_logistic_fit(features, labels, rate, steps)),
        rel=1e-9,
        abs=1e-10,
    )


def test_five_feature_gradient_descent_runs_in_few_spark_jobs(spark):
    inputs, labels = make_noisy_classes(24_000, 5)
    inputs = inputs * [1, 2, 5, 0.1, 3] + 3
    names = list("abcde")
    df = local_table(
        spark,
        zip(*inputs.T, labels),
        ", ".join([*(f"{name} double" for name in names), "y int"]),
    )
    with counting_jobs(spark) as jobs:
        fit = logistic.fit_gradient_descent(df, names, "y")
    parameters, first_grad, last_grad = reference_logistic_fit(inputs, labels)
    assert 0 < len(jobs) < 40 and fit.rows == len(labels)
    assert [*fit.model.weights, fit.model.bias] == pytest.approx(parameters, rel=1e-9)
    assert fit.first_gradient + fit.last_gradient == pytest.approx(
        [*first_grad, *last_grad], abs=1e-11
    )


def test_large_groups_exceeding_per_pass_limit_are_fitted_in_batches(
    spark, monkeypatch
):
    monkeypatch.setattr(logistic, "MAX_TASK_CELLS", 100)
    monkeypatch.setattr(logistic, "_GROUPS_PER_PASS", 2)
    inputs, labels = make_noisy_classes(900, 3)
    groups = np.digitize(np.arange(len(labels)), [30, 200, 500])
    df = local_table(
        spark,
        zip(groups, *inputs.T, labels),
        "g int, a double, b double, c double, y int",
    )
    fits = index_by_key(
        logistic.descend_per_group(df, ["g"], list("abc"), "y", 0.05, 300), "g"
    )
    for group in range(4):
        expected = reference_logistic_fit(
            inputs[groups == group], labels[groups == group], 0.05, 300
        )[0]
        assert fits[group]["parameters"] == pytest.approx(expected, rel=1e-9)


def test_single_feature_fit_with_duplicates_and_outliers_matches_reference(
    spark, continuous
):
    inputs = np.append(continuous[0][:, 0], [7.0] * 50 + [3e9, 3e9, 4e9])[:, None]
    labels = np.append(continuous[1], [1] * 53)
    fit = logistic.fit_gradient_descent(
        local_table(spark, zip(inputs[:, 0], labels), "a double, y int"),
        ["a"],
        "y",
        1e-6,
        50,
    )
    assert [*fit.model.weights, fit.model.bias] == pytest.approx(
        reference_logistic_fit(inputs, labels, 1e-6, 50)[0], rel=1e-9
    )


def test_converged_fit_has_near_zero_gradient(spark, tables):
    points = [
        row
        for row in tables.rows("feature_points")
        if is_valid_vector(row["features"]) and (row["label"] or 0) >= 0
    ]
    points = [row for row in points if row["label"] is not None]
    inputs = np.array([row["features"] for row in points])
    labels = np.array([row["label"] == 1 for row in points])
    fit = index_by_key(regression.logreg_converged(spark, tables), "feature_index")
    parameters = np.array([fit[index]["weight"] for index in (*range(8), -1)])
    probs = logistic_probabilities(inputs, parameters)
    assert np.abs(logistic_gradient(inputs, labels, parameters)).max() < 1e-4
    assert fit[-1]["samples"] == len(points)
    assert fit[-1]["log_loss"] == pytest.approx(
        -np.log(np.where(labels, probs, 1 - probs)).mean(), rel=1e-9
    )


def test_newton_fit_handles_separable_and_single_class_data(spark):
    df = local_table(
        spark,
        [([1e6 + x, 3.0, 2.0 * x], int(x > 20)) for x in range(40)],
        "f array<double>, y int",
    )
    assert logistic.fit_newton(df, "f", "y").log_loss < 1e-6
    assert logistic.fit_newton(df.filter("y = 1"), "f", "y") is None


def test_jobs_raise_or_return_empty_results_without_valid_rows(spark, own_tables):
    own_tables.add("exam_results", [(1, 1, float("nan"), 1, 50.0, 1, EARLY)])
    for job in (regression.score_line_predict, regression.pass_logistic_classify):
        with pytest.raises(NotEnoughData):
            job(spark, own_tables)
    for job in (
        regression.linreg_trace,
        regression.linreg_rate_sweep,
        regression.regression_mse,
        regression.logreg_fit,
        regression.logreg_curve,
        regression.logreg_fit_per_course,
    ):
        assert job(spark, own_tables).isEmpty()
    assert regression.linreg_least_squares(spark, own_tables).collect() == [
        (0, None, None, None, None)
    ]
