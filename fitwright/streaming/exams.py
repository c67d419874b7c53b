"""Streaming jobs for exam results."""

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fitwright.operators.linear import Line, fit_least_squares_per_group
from fitwright.operators.logistic import LogisticModel
from fitwright.operators.tree import Tree
from fitwright.plans.inputs import outcome_name, with_exam_features
from fitwright.plans.regression import fit_pass_model, fit_score_model
from fitwright.plans.trees import EXAM_MAX_DEPTH, fit_exam_tree
from fitwright.sources.keyed_table import KeyedTable
from fitwright.sources.releases import get_latest_release, publishing
from fitwright.sources.tables import read_table, stream_table
from fitwright.streaming.runner import append_rows, ensure_stream_model, run_batches
from fitwright.workspace import new_folder_path

COURSE_MODELS_SCHEMA = (
    "course_id bigint, students bigint, slope double, intercept double"
)


def save_exam_models(spark: SparkSession, tables: str, output: str) -> None:
    """Fit the linear, logistic and decision tree models on the full table and publish them in one release."""
    students = read_table(spark, tables, "exam_results")
    with publishing(spark, output) as release:
        release.write_json("line", asdict(fit_score_model(students)[-1].line))
        release.write_json("logistic", asdict(fit_pass_model(students)))
        release.write_json("tree", asdict(fit_exam_tree(spark, tables, EXAM_MAX_DEPTH)))


def exam_score_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Score incoming student records with the three models that ``save_exam_models`` saved at ``model``."""
    output = output or new_folder_path(spark)
    release = get_latest_release(
        spark,
        model
        or ensure_stream_model(spark, output, partial(save_exam_models, spark, tables)),
    )
    linear_model = Line(**release.read_json("line"))
    logistic_model = LogisticModel(**release.read_json("logistic"))
    tree_model = Tree.from_json(release.read_json("tree"))
    predictions = with_exam_features(
        stream_table(spark, tables, "exam_results")
    ).select(
        "student_id",
        linear_model.predict("hours_studied").alias("predicted_score"),
        logistic_model.probability().alias("pass_probability"),
        outcome_name(logistic_model.prediction()).alias("logistic_outcome"),
        outcome_name(tree_model.prediction("features")).alias("tree_outcome"),
    )
    return append_rows(predictions, f"{output}/predictions", poll_seconds)


def linreg_fit_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update each course's least-squares fit. The state holds a few running moments per course."""
    models_table = KeyedTable(
        spark,
        f"{output or new_folder_path(spark)}/lines",
        COURSE_MODELS_SCHEMA,
        ["course_id"],
    )
    students = stream_table(spark, tables, "exam_results").filter(
        "course_id IS NOT NULL"
    )
    updates = fit_least_squares_per_group(
        students, ["course_id"], "hours_studied", "score"
    ).withColumnRenamed("rows", "students")
    run_batches(updates, models_table.location, models_table.upsert, poll_seconds)
    return models_table.read()


JOBS = (save_exam_models, exam_score_stream, linreg_fit_stream)
