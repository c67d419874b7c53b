"""Linear and logistic regression of exam results on study habits."""

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from fitwright.errors import NotEnoughData
from fitwright.functions.numeric import is_finite, sigmoid
from fitwright.operators import linear, logistic
from fitwright.operators.metrics import (
    confusion_counts,
    compute_regression_errors,
    with_scores,
)
from fitwright.plans.inputs import (
    EXAM_FEATURES,
    POINT_WIDTH,
    outcome_name,
    read_graded_students,
    read_labelled_points,
)
from fitwright.sources.releases import publishing
from fitwright.sources.tables import read_table
from fitwright.workspace import local_table

# Default learning rate and iteration counts for linear and logistic gradient descent.
LEARNING_RATE = 0.01
LINEAR_STEPS = 1_000
LOGISTIC_STEPS = 10_000


def compute_score_fit_history(
    students: DataFrame, rate: float = LEARNING_RATE, steps: int = LINEAR_STEPS
) -> list[linear.DescentStep]:
    """Regress score on hours studied and return every 100th gradient descent step plus the final step.

    Returns an empty list if there are no valid rows.
    """
    moments = linear.compute_line_moments(students, "hours_studied", "score")
    return linear.trace_descent(moments, rate, steps) if moments else []


def fit_score_model(
    students: DataFrame, rate: float = LEARNING_RATE, steps: int = LINEAR_STEPS
) -> list[linear.DescentStep]:
    """Like ``compute_score_fit_history``, but raise ``NotEnoughData`` if there are no valid rows."""
    history = compute_score_fit_history(students, rate, steps)
    if not history:
        raise NotEnoughData(
            "No student has both finite hours_studied and a finite score."
        )
    return history


def fit_pass_model(
    students: DataFrame,
    features: Sequence[str] = ("hours_studied",),
    rate: float = LEARNING_RATE,
    steps: int = LOGISTIC_STEPS,
) -> logistic.LogisticModel:
    """Fit a logistic regression model of pass probability by gradient descent."""
    fit = logistic.fit_gradient_descent(students, features, "passed", rate, steps)
    if fit is None:
        raise NotEnoughData(
            f"No student has finite {' and '.join(features)} and a passed value of 0 or 1."
        )
    return fit.model


def score_line_predict(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    rate: float = LEARNING_RATE,
    steps: int = LINEAR_STEPS,
) -> DataFrame:
    """Regress score on hours studied by gradient descent, report the training history, and predict all scores."""
    students = read_table(spark, tables, "exam_results")
    history = fit_score_model(students, rate, steps)
    model = history[-1].line
    predictions = students.select(
        "student_id",
        model.predict("hours_studied").alias("predicted_score"),
        lit(model.slope).alias("slope"),
        lit(model.intercept).alias("intercept"),
    )
    with publishing(spark, output) as release:
        release.report("progress", [step._asdict() for step in history])
        release.report("line", asdict(model))
        return release.write_table("predictions", predictions)


def linreg_trace(
    spark: SparkSession,
    tables: str,
    rate: float = LEARNING_RATE,
    steps: int = LINEAR_STEPS,
) -> DataFrame:
    """Return the training history: post-update coefficients and pre-update loss and gradient for every 100th step."""
    history = compute_score_fit_history(
        read_table(spark, tables, "exam_results"), rate, steps
    )
    schema = "step int, slope double, intercept double, loss double, grad_m double, grad_b double"
    return local_table(spark, history, schema)


def linreg_fit(
    spark: SparkSession,
    tables: str,
    rate: float = LEARNING_RATE,
    steps: int = LINEAR_STEPS,
) -> DataFrame:
    """Fit a linear regression by gradient descent and return its final coefficients and mean squared error."""
    moments = linear.compute_line_moments(
        read_table(spark, tables, "exam_results"), "hours_studied", "score"
    )
    models = [linear.trace_descent(moments, rate, steps)[-1].line] if moments else []
    rows = [
        (
            moments.rows,
            model.slope,
            model.intercept,
            moments.loss(model.slope, model.intercept),
        )
        for model in models
    ]
    return local_table(
        spark, rows, "students bigint, slope double, intercept double, mse double"
    )


def _with_predicted_scores(spark: SparkSession, tables: str) -> DataFrame:
    students = read_table(spark, tables, "exam_results")
    history = compute_score_fit_history(students)
    predicted_score = (
        history[-1].line.predict("hours_studied")
        if history
        else lit(None).cast("double")
    )
    return students.withColumn("predicted_score", predicted_score)


def _predict_enrolled_student_scores(spark: SparkSession, tables: str) -> DataFrame:
    return (
        _with_predicted_scores(spark, tables)
        .filter(is_finite("hours_studied", "score"))
        .dropna(subset="course_id")
    )


def linreg_predict(spark: SparkSession, tables: str) -> DataFrame:
    """Predict scores for students who have no exam score yet."""
    ungraded_students = _with_predicted_scores(spark, tables).filter("score IS NULL")
    return ungraded_students.select("student_id", "course_id", "predicted_score")


def regression_mse(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-course error metrics for the linear model fitted on all students."""
    errors = compute_regression_errors(
        _predict_enrolled_student_scores(spark, tables),
        ["course_id"],
        "score",
        "predicted_score",
    )
    return errors.withColumnRenamed("members", "students")


def linreg_gradient(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the per-course loss gradient of the linear model fitted on all students."""
    return (
        _predict_enrolled_student_scores(spark, tables)
        .groupBy("course_id")
        .agg(
            expr("count(*) AS students"),
            expr("-2 * avg(hours_studied * (score - predicted_score)) AS grad_m"),
            expr("-2 * avg(score - predicted_score) AS grad_b"),
        )
    )


def linreg_fit_per_course(
    spark: SparkSession,
    tables: str,
    rate: float = LEARNING_RATE,
    steps: int = LINEAR_STEPS,
) -> DataFrame:
    """Fit one linear regression per course by gradient descent, flagging fits that diverge."""
    students = read_table(spark, tables, "exam_results").dropna(subset="course_id")
    course_models = linear.fit_gradient_descent_per_group(
        students, ["course_id"], "hours_studied", "score", rate, steps
    )
    return course_models.withColumnRenamed("rows", "students")


def linreg_rate_sweep(
    spark: SparkSession,
    tables: str,
    rates: Sequence[float] = (0.0001, 0.001, 0.01, 0.03, 0.1),
    step_counts: Sequence[int] = (100, 1_000, 10_000),
) -> DataFrame:
    """Run a grid search over learning rates and iteration counts for the linear model, in one pass over the data."""
    moments = linear.compute_line_moments(
        read_table(spark, tables, "exam_results"), "hours_studied", "score"
    )
    trials = []
    for rate in rates if moments else ():
        for steps in step_counts:
            model = linear.trace_descent(moments, rate, steps)[-1].line
            fit = (
                model.slope,
                model.intercept,
                moments.loss(model.slope, model.intercept),
            )
            trials.append(
                (
                    rate,
                    steps,
                    model.diverged,
                    *((None, None, None) if model.diverged else fit),
                )
            )
    schema = "rate double, iterations int, diverged boolean, slope double, intercept double, mse double"
    return local_table(spark, trials, schema)


def linreg_least_squares(spark: SparkSession, tables: str) -> DataFrame:
    """Fit an ordinary least squares regression of score on hours studied and review attendance."""
    fit = linear.fit_least_squares(
        read_table(spark, tables, "exam_results"), EXAM_FEATURES, "score"
    )
    schema = "students bigint, hours_weight double, review_weight double, intercept double, mse double"
    return local_table(
        spark,
        [(fit.rows, *(fit.weights or (None, None)), fit.intercept, fit.mse)],
        schema,
    )


def pass_logistic_classify(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    rate: float = LEARNING_RATE,
    steps: int = LOGISTIC_STEPS,
) -> DataFrame:
    """Fit a pass/fail logistic regression on hours studied by gradient descent, and classify every student."""
    students = read_table(spark, tables, "exam_results")
    model = fit_pass_model(students, rate=rate, steps=steps)
    predictions = students.select(
        "student_id",
        model.probability().alias("probability"),
        model.prediction().alias("prediction"),
    ).withColumns(
        {
            "outcome": outcome_name(col("prediction")),
            "weight": lit(model.weights[0]),
            "bias": lit(model.bias),
        }
    )
    with publishing(spark, output) as release:
        release.report("logistic", asdict(model))
        return release.write_table("predictions", predictions)


def logreg_curve(
    spark: SparkSession, tables: str, max_hours: float = 6.0, points: int = 100
) -> DataFrame:
    """Evaluate the fitted pass probability at evenly spaced study hours from 0 to ``max_hours`` inclusive."""
    fit = logistic.fit_gradient_descent(
        read_table(spark, tables, "exam_results"), ["hours_studied"], "passed"
    )
    if fit is None:
        return local_table(
            spark,
            [],
            "grid_index int, hours double, probability double, prediction int",
        )
    grid = spark.range(points).withColumn(
        "hours_studied", max_hours * col("id") / max(points - 1, 1)
    )
    return grid.select(
        expr("int(id) AS grid_index"),
        expr("hours_studied AS hours"),
        fit.model.probability().alias("probability"),
        fit.model.prediction().alias("prediction"),
    )


def logreg_fit(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    rate: float = LEARNING_RATE,
    steps: int = LOGISTIC_STEPS,
) -> DataFrame:
    """Fit and save a pass/fail model on ``EXAM_FEATURES``, returning its parameters and first and last gradients."""
    fit = logistic.fit_gradient_descent(
        read_table(spark, tables, "exam_results"), EXAM_FEATURES, "passed", rate, steps
    )
    parameter_rows = []
    if fit:
        model = fit.model
        with publishing(spark, output) as release:
            release.report("logistic", asdict(model))
        names = [*model.features, "bias"]
        values = [*model.weights, model.bias]
        parameter_rows = zip(names, values, fit.first_gradient, fit.last_gradient)
    schema = (
        "parameter string, weight double, first_gradient double, last_gradient double"
    )
    return local_table(spark, parameter_rows, schema)


def _fit_exam_pass_model(spark: SparkSession, tables: str) -> logistic.LogisticModel:
    return fit_pass_model(read_table(spark, tables, "exam_results"), EXAM_FEATURES)


def sigmoid_score(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each student's log-odds and probability of passing from ``EXAM_FEATURES``."""
    students = read_table(spark, tables, "exam_results")
    scored_students = students.select(
        "student_id", _fit_exam_pass_model(spark, tables).score().alias("log_odds")
    )
    return scored_students.withColumn("probability", sigmoid(col("log_odds")))


def logreg_probability(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate how many ungraded students will pass in each course by summing their predicted probabilities."""
    ungraded_students = read_table(spark, tables, "exam_results").filter(
        "passed IS NULL AND course_id IS NOT NULL"
    )
    expected_passes = F.sum(_fit_exam_pass_model(spark, tables).probability()).alias(
        "expected_passes"
    )
    return (
        ungraded_students.filter(is_finite(*EXAM_FEATURES))
        .groupBy("course_id")
        .agg(count("*").alias("waiting"), expected_passes)
    )


def logreg_classify(spark: SparkSession, tables: str) -> DataFrame:
    """Compute per-course classification metrics for the pass/fail model fitted on ``EXAM_FEATURES``."""
    graded_students = read_graded_students(spark, tables).dropna(subset="course_id")
    predictions = graded_students.withColumn(
        "prediction", _fit_exam_pass_model(spark, tables).prediction()
    )
    return with_scores(confusion_counts(predictions, ["course_id"], "passed"))


def logreg_gradient(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the per-course loss gradient of the global pass/fail model fitted on ``EXAM_FEATURES``."""
    graded_students = read_graded_students(spark, tables).dropna(subset="course_id")
    gradients = graded_students.groupBy("course_id").agg(
        count("*"), *_fit_exam_pass_model(spark, tables).gradient("passed")
    )
    return gradients.toDF(
        "course_id", "students", "grad_hours", "grad_review", "grad_bias"
    )


def logreg_fit_per_course(
    spark: SparkSession,
    tables: str,
    rate: float = LEARNING_RATE,
    steps: int = LOGISTIC_STEPS,
) -> DataFrame:
    """Fit a separate pass/fail logistic regression on hours studied for each course."""
    students = read_table(spark, tables, "exam_results")
    course_models = logistic.descend_per_group(
        students, ["course_id"], ["hours_studied"], "passed", rate, steps
    )
    return course_models.selectExpr(
        "course_id",
        "rows AS students",
        "parameters[0] AS weight",
        "parameters[1] AS bias",
    )


def logreg_converged(
    spark: SparkSession, tables: str, positive: int = 1, width: int = POINT_WIDTH
) -> DataFrame:
    """Fit a one-vs-rest logistic regression for the ``positive`` label to convergence using Newton's method.

    The bias is returned as feature index -1.
    """
    points = read_labelled_points(spark, tables, width).selectExpr(
        "features", f"int(label = {positive}) AS label"
    )
    fit = logistic.fit_newton(points, "features", "label")
    weights = [*enumerate(fit.weights), (-1, fit.bias)] if fit else []
    rows = [(index, weight, fit.rows, fit.log_loss) for index, weight in weights]
    return local_table(
        spark, rows, "feature_index int, weight double, samples bigint, log_loss double"
    )


JOBS = (
    score_line_predict,
    linreg_trace,
    linreg_fit,
    linreg_predict,
    regression_mse,
    linreg_gradient,
    linreg_fit_per_course,
    linreg_rate_sweep,
    linreg_least_squares,
    pass_logistic_classify,
    logreg_curve,
    logreg_fit,
    sigmoid_score,
    logreg_probability,
    logreg_classify,
    logreg_gradient,
    logreg_fit_per_course,
    logreg_converged,
)
