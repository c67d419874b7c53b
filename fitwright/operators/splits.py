"""Split threshold scoring on DataFrames: all thresholds, the best per group, or an approximate best per feature."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from fitwright.operators.gini import TIE_TOLERANCE
from fitwright.operators.joins import balanced_join
from fitwright.operators.ranking import with_running_totals
from fitwright.operators.split_search import split_search
from fitwright.workspace import local_table, write_interim

# Capped because each class needs its own count column.
MAX_CLASSES = 1_000


def score_thresholds(
    df: DataFrame, features: str, label: str, groups: Sequence[str] = ()
) -> DataFrame:
    """Score every observed value of every feature, per group, as a threshold where ``<=`` goes left.

    Returns ``feature_index``, ``threshold``, ``left_rows``, ``right_rows``, ``weighted_gini`` and ``gain``. The last
    two are null for a feature's maximum value, which leaves the right side empty. The left class counts are running
    totals over the distinct values, so a feature is never sorted in a single task.
    """
    classes = [
        row[0]
        for row in df.select(label).distinct().orderBy(label).take(MAX_CLASSES + 1)
    ] or [0]
    if len(classes) > MAX_CLASSES:
        raise ValueError(
            f"With more than {MAX_CLASSES} different values, {label} is not a class label."
        )
    class_counts = [
        expr(f"count_if(`{label}` = {value}) AS count{index}")
        for index, value in enumerate(classes)
    ]
    keys = [*groups, "feature_index"]
    indexes = range(len(classes))
    exploded = df.selectExpr(
        *groups, f"`{label}`", f"posexplode(`{features}`) AS (feature_index, threshold)"
    )

    totals = (
        exploded.groupBy(*keys)
        .agg(*class_counts)
        .toDF(*keys, *(f"total{index}" for index in indexes))
    )
    value_counts = exploded.groupBy(*keys, "threshold").agg(*class_counts)
    left_counts = with_running_totals(
        value_counts,
        keys,
        ["threshold"],
        {f"left{i}": col(f"count{i}") for i in indexes},
    )

    def sum_over_classes(template: str) -> str:
        return " + ".join(template.format(index) for index in indexes)

    split_stats = balanced_join(left_counts, totals, keys, costly_left=True).selectExpr(
        *keys,
        "threshold",
        f"{sum_over_classes('left{0}')} AS left_rows",
        f"{sum_over_classes('(total{0} - left{0})')} AS right_rows",
        f"{sum_over_classes('pow(left{0}, 2)')} AS left_squares",
        f"{sum_over_classes('pow(total{0} - left{0}, 2)')} AS right_squares",
        f"{sum_over_classes('pow(total{0}, 2)')} AS squares",
    )
    purity = "(left_squares / left_rows + try_divide(right_squares, right_rows)) / (left_rows + right_rows)"
    return split_stats.selectExpr(
        *keys,
        "threshold",
        "left_rows",
        "right_rows",
        f"1 - {purity} AS weighted_gini",
        f"{purity} - squares / pow(left_rows + right_rows, 2) AS gain",
    )


def find_best_thresholds(
    df: DataFrame, features: str, label: str, groups: Sequence[str]
) -> DataFrame:
    """Return the highest-gain threshold for each group, or nulls if the group has no valid split.

    Ties are broken by lowest feature index, then lowest threshold.
    """
    scored = write_interim(
        score_thresholds(df, features, label, groups).drop("weighted_gini")
    )
    candidates = balanced_join(
        scored, scored.groupBy(*groups).agg(F.max("gain").alias("top")), groups
    )
    split = f"struct(feature_index, threshold, if(gain < {TIE_TOLERANCE}, 0D, gain) AS gain, left_rows, right_rows)"
    best = expr(f"min(if(gain IS NULL, NULL, {split})) AS best")
    return (
        candidates.filter(f"top IS NULL OR gain >= top - {TIE_TOLERANCE}")
        .groupBy(*groups)
        .agg(best)
        .select(*groups, "best.*")
    )


def find_approximate_thresholds(
    df: DataFrame, features: str, label: str, slack: float
) -> DataFrame:
    """Use histograms to find a threshold per non-constant feature, guaranteed within ``slack`` of its best gain."""
    training_df = df.selectExpr(
        "0 AS tree", f"`{features}` AS features", f"`{label}` AS label", "1 AS weight"
    )
    with split_search(training_df) as search:
        splits = search.best_per_feature(slack) if search else []
    return local_table(
        df.sparkSession,
        splits,
        "feature_index int, threshold double, left_rows bigint, gain double",
    )
