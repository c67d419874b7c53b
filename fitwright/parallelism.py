"""Task and Arrow batch sizing for workloads where Spark's byte-based defaults are a poor fit."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType

_SLICE_BYTES = 2**22


def task_count(
    spark: SparkSession, total_size: int, min_per_task: int, max_per_task: int
) -> int:
    """Return a task count: one per core if each gets ``min_per_task``, and more if they would exceed ``max_per_task``."""
    return max(
        min(spark.sparkContext.defaultParallelism, -(-total_size // min_per_task)),
        -(-total_size // max_per_task),
        1,
    )


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a shuffle whose rows are far more expensive than their size suggests.

    An explicit count stops adaptive query execution from coalescing these partitions by size.
    """
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def split_batch(batch: pa.Array | pa.RecordBatch) -> Iterator:
    """Recursively halve a batch until each slice is at most ``_SLICE_BYTES`` or a single row."""
    if batch.nbytes <= _SLICE_BYTES or len(batch) < 2:
        yield batch
    else:
        yield from split_batch(batch[: len(batch) // 2])
        yield from split_batch(batch[len(batch) // 2 :])


def sliced_udf(
    func: Callable[[pa.Array], pa.Array], return_type: DataType | str
) -> Callable[..., Column]:
    """Create an Arrow UDF that slices its input with ``split_batch``, for work needing far more memory than its input."""

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, split_batch(batch))

    return arrow_udf(apply_to_slices, return_type)


@contextmanager
def narrow_arrow_rows(spark: SparkSession) -> Iterator[None]:
    """Temporarily lift the Arrow batch byte limit for actions that send only small, fixed-size rows to Python.

    Spark measures an Arrow batch after every row to enforce this limit, which for such rows takes five times as
    long as copying them. The limit on rows per batch still bounds the batch size.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, str(2**31 - 1))
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)
