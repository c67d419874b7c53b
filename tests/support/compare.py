"""Helpers for comparing results regardless of row order."""

import math
import uuid
from contextlib import contextmanager

from pyspark.sql import DataFrame


def collect_rows(result) -> list[dict]:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def index_by_key(result, *key_cols: str) -> dict:
    """Index rows by the given columns, asserting that each key is unique."""
    rows = collect_rows(result)
    rows_by_key = {
        (
            row[key_cols[0]]
            if len(key_cols) == 1
            else tuple(row[column] for column in key_cols)
        ): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key_cols} is not unique"
    return rows_by_key


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=tolerance)
    return actual == expected


def assert_same(actual, expected, *key_cols: str, tolerance: float = 1e-12) -> None:
    actual = index_by_key(actual, *key_cols)
    expected = index_by_key(expected, *key_cols)
    missing = expected.keys() - actual.keys()
    extra = actual.keys() - expected.keys()
    assert (
        not missing and not extra
    ), f"missing {list(missing)[:5]}, extra {list(extra)[:5]}"
    for key, expected_row in expected.items():
        row = actual[key]
        assert row.keys() == expected_row.keys()
        assert all(
            _is_close(row[column], expected_row[column], tolerance) for column in row
        ), f"{row} != {expected_row}"


def scores(pairs) -> dict:
    """Compute confusion matrix counts, accuracy, F1 and IoU from (label, prediction) pairs."""
    pairs = [(int(label), int(prediction)) for label, prediction in pairs]
    tp, fp, fn, tn = (
        pairs.count(outcome) for outcome in ((1, 1), (0, 1), (1, 0), (0, 0))
    )
    ratios = {
        "accuracy": (tp + tn, len(pairs)),
        "f1": (2 * tp, 2 * tp + fp + fn),
        "iou": (tp, tp + fp + fn),
    }
    return {"tp": tp, "fp": fp, "fn": fn, "tn": tn} | {
        name: a / b if b else None for name, (a, b) in ratios.items()
    }


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def counting_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)
