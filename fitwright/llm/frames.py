"""DataFrame utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fitwright.sources.filesystem import hadoop_path
from fitwright.workspace import create_temp_folder

# These columns form a 96-bit hash that distinguishes documents even when their ids are duplicated or null.
ROW_KEY = ["row_id", "row_hash"]

# Applied only while a table is being materialized. Other threads using the session also see them during that time.
STORING_SETTINGS = {
    # Shuffle files are never reread after materialization and would otherwise fill the disks.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Executors hold several off-heap copies of each Arrow batch.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}
_ARROW_BATCH_BYTES = 2**22


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a folder for temporary tables under the shared folder, and delete it on exit."""
    folder = create_temp_folder(spark)
    try:
        yield folder
    finally:
        filesystem, path = hadoop_path(spark, folder)
        filesystem.delete(path, True)


def materialize(
    rows: DataFrame,
    scratch: str | None = None,
    location: str | None = None,
    settings: dict[str, str] | None = None,
) -> DataFrame:
    """Write a DataFrame to Parquet in the shared folder and read it back.

    The files last until the application ends, or until the ``scratch_folder`` passed as ``scratch`` is deleted. Pass
    ``location`` for a permanent table. A materialized table survives executor loss and has no partitioning for a join
    to preserve, so adaptive query execution can split skewed join keys. Additional Spark ``settings`` apply while the
    rows are computed.
    """
    spark = rows.sparkSession
    conf = rows.sparkSession.conf
    location = location or f"{scratch or create_temp_folder(spark)}/{uuid.uuid4().hex}"
    settings = STORING_SETTINGS | (settings or {})
    original_settings = {
        name: current
        for name, value in settings.items()
        if (current := conf.get(name)) != value
    }
    try:
        for name in original_settings:
            conf.set(name, settings[name])
        rows.write.parquet(location)
    finally:
        for name, value in original_settings.items():
            conf.set(name, value)
    return spark.read.schema(rows.schema).parquet(location)


def materialize_with_ids(
    rows: DataFrame, name: str, scratch: str | None = None
) -> DataFrame:
    """Add a unique id column and materialize the result, so the ids are stable across reads and retries."""
    return materialize(rows.withColumn(name, monotonically_increasing_id()), scratch)


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and any extra columns, replacing null text with an empty string."""
    text = coalesce(col("text").cast("string"), lit(""))
    return docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text.alias("text"), *extra_cols
    )


def row_key() -> list[Column]:
    """Return the hash expressions for the ``ROW_KEY`` columns."""
    doc_id = col("doc_id").cast("bigint")
    return [
        xxhash64(doc_id, "text").alias("row_id"),
        F.hash(doc_id, "text").alias("row_hash"),
    ]


def carried(keep: Sequence[str]) -> Column:
    """Pack ``doc_id`` and the ``keep`` columns into a struct to avoid name collisions with an operator's columns."""
    names = dict.fromkeys(["doc_id", *keep])
    return struct(*(col(f"`{name.replace('`', '``')}`") for name in names)).alias(
        "carried"
    )


def unpack_passthrough_columns(rows: DataFrame) -> DataFrame:
    """Unpack the ``carried`` struct ahead of the result columns, which take precedence on a name collision."""
    result_cols = [name for name in rows.columns if name != "carried"]
    passthrough_cols = [
        name
        for name in rows.schema["carried"].dataType.names
        if name.lower() not in result_cols
    ]
    return rows.select(
        *(col("carried")[name].alias(name) for name in passthrough_cols), *result_cols
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Spark would recompute it for each use in an array lambda."""
    return transform(array(value), lambda bound: func(bound))[0]


def map_rows(
    rows: DataFrame, work: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition through ``work`` as tuples, transferred in Arrow batches of a few megabytes."""
    output_schema = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(output_schema)

    def estimate_bytes(value: object) -> int:
        if isinstance(value, (tuple, list)):
            return sum(map(estimate_bytes, value))
        return 8 + (len(value) if isinstance(value, (str, bytes)) else 0)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for row in work(
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        ):
            buffer.append(row)
            if (
                buffer_bytes := buffer_bytes + estimate_bytes(row)
            ) >= _ARROW_BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))
                buffer, buffer_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_struct_array(pa.array(buffer, arrow_type))

    return rows.mapInArrow(process_partition, output_schema)
