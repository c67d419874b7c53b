"""Evaluation metrics and label statistics. Each uses partial aggregation to combine rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr

from fitwright.functions.numeric import is_finite_vector

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")


def confusion_aggregates(
    label: str = "label",
    among: str = "true",
    prefix: str = "",
    prediction: str = "prediction",
) -> list[Column]:
    """Return confusion matrix aggregates over rows matching the predicate ``among``. 1 is positive and 0 negative."""
    outcomes = zip(CONFUSION_COLUMNS, ((1, 1), (0, 1), (1, 0), (0, 0)))
    return [
        expr(
            f"count_if({among} AND `{label}` = {actual} AND `{prediction}` = {predicted}) AS {prefix}{name}"
        )
        for name, (actual, predicted) in outcomes
    ]


def confusion_counts(
    df: DataFrame, groups: Sequence[str], label: str = "label"
) -> DataFrame:
    """Compute the confusion matrix counts for each group."""
    return df.groupBy(*groups).agg(*confusion_aggregates(label))


def roll_up_confusion_counts(counts_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Roll up confusion counts into coarser groups."""
    return counts_df.groupBy(*groups).agg(
        *(expr(f"coalesce(sum({name}), 0) AS {name}") for name in CONFUSION_COLUMNS)
    )


def with_scores(counts_df: DataFrame) -> DataFrame:
    """Add accuracy, F1 and intersection over union to confusion counts. Each is null if its denominator is zero."""
    return counts_df.selectExpr(
        "*",
        "try_divide(tp + tn, tp + fp + fn + tn) AS accuracy",
        "try_divide(2 * tp, 2 * tp + fp + fn) AS f1",
        "try_divide(tp, tp + fp + fn) AS iou",
    )


def with_class_shares(counts_df: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Add each class's ``share`` of its group's ``members`` and the number of ``classes`` in the group."""
    group_window = Window.partitionBy(*groups)
    return counts_df.withColumns(
        {
            "share": col("members") / F.sum("members").over(group_window),
            "classes": count("*").over(group_window).cast("int"),
        }
    )


def compute_impurity(df: DataFrame, groups: Sequence[str], label: str) -> DataFrame:
    """Compute each group's row count, Gini impurity, majority label (the lowest on ties) and that label's share."""
    counts_df = df.groupBy(*groups, label).agg(count("*").alias("size"))
    return counts_df.groupBy(*groups).agg(
        expr("sum(size) AS members"),
        expr("1 - sum(pow(size, 2)) / pow(sum(size), 2) AS gini"),
        expr(f"min_by(`{label}`, struct(-size, `{label}`)) AS majority_label"),
        expr("max(size) / sum(size) AS majority_share"),
    )


def compute_regression_errors(
    df: DataFrame, groups: Sequence[str], target: str, prediction: str
) -> DataFrame:
    """Compute each group's row count, mean squared error and mean residual (target minus prediction)."""
    residual = col(target) - col(prediction)
    return df.groupBy(*groups).agg(
        count("*").alias("members"),
        avg(residual * residual).alias("mse"),
        avg(residual).alias("mean_residual"),
    )


def profile_vector_lengths(df: DataFrame, features: str, label: str) -> DataFrame:
    """Count the total, finite and labelled rows for each length of an array column (-1 for null)."""
    return df.groupBy(expr(f"coalesce(array_size(`{features}`), -1) AS width")).agg(
        count("*").alias("points"),
        count_if(is_finite_vector(features)).alias("finite_points"),
        count_if(col(label) >= 0).alias("labelled_points"),
    )
