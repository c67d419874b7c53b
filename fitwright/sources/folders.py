"""List and read the files in a folder as DataFrames with one row per file."""

from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from fitwright.operators.blocks import coalesce_batches
from fitwright.operators.joins import materialize_with_stats
from fitwright.parallelism import task_count
from fitwright.sources.filesystem import (
    content_size,
    prepare_task_folder,
    list_from_task,
    modified_millis,
    read_from_task,
    tasks_can_open,
)
from fitwright.workspace import checkpoint, local_table

# Spark's default file open cost of 4 MB would limit each task to a few dozen small files.
_FILE_OPEN_COST_BYTES = 2**16
_BYTES_PER_TASK = 2**21, 2**27
_FILES_PER_BATCH = 256
_NAMES_PER_BATCH = 2**14


def _estimate_read_tasks(spark: SparkSession, folder: str) -> int:
    num_files, total_bytes = content_size(spark, folder)
    return task_count(
        spark, total_bytes + num_files * _FILE_OPEN_COST_BYTES, *_BYTES_PER_TASK
    )


def scan_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return ``(file_name, modified_at, content)`` for a folder's non-empty files. Content is read only if used."""
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder)
    )
    files = files.coalesce(_estimate_read_tasks(spark, folder))
    return files.selectExpr(
        "substring_index(path, '/', -1) AS file_name",
        "modificationTime AS modified_at",
        "content",
    )


def list_files(spark: SparkSession, folder: str, *endings: str) -> DataFrame:
    """Return ``(file_name, modified_at)`` for files with any of the given suffixes, including empty files.

    The listing runs on an executor to keep file names off the driver, unless only Spark readers can access the folder.
    """
    if tasks_can_open(spark, folder):
        folder_uri = prepare_task_folder(spark, folder)

        def list_file_batches(_):
            files = [
                file for file in list_from_task(folder_uri) if file[0].endswith(endings)
            ]
            for start in range(0, len(files), _NAMES_PER_BATCH):
                yield pa.record_batch(
                    list(zip(*files[start : start + _NAMES_PER_BATCH])),
                    ["file_name", "at"],
                )

        listing = spark.range(0, 1, 1, 1).mapInArrow(
            list_file_batches, "file_name string, at bigint"
        )
        return checkpoint(
            listing.selectExpr("file_name", "timestamp_millis(at) AS modified_at")
        )

    # Spark includes empty files in inputFiles() but skips them when scanning.
    scanned_files = scan_folder(spark, folder, f"*{{{','.join(endings)}}}").drop(
        "content"
    )
    all_files = local_table(
        spark,
        ([unquote(uri.rpartition("/")[2])] for uri in scanned_files.inputFiles()),
        "file_name string",
    )
    empty_files = all_files.join(
        scanned_files, "file_name", "left_anti"
    ).toLocalIterator()
    mtimes = (
        (name, modified_millis(spark, f"{folder}/{name}")) for (name,) in empty_files
    )
    return scanned_files.union(
        local_table(spark, mtimes, "name string, at bigint").selectExpr(
            "name", "timestamp_millis(at)"
        )
    )


def read_listed_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Add ``content`` for each ``file_name`` in a manifest, with null for missing or empty files.

    File contents are never shuffled. A manifest too large to broadcast is repartitioned, and each task reads its own
    files directly.
    """
    spark = manifest.sparkSession
    materialized = materialize_with_stats(manifest)
    if materialized.fits_broadcast:
        files = scan_folder(spark, folder).drop("modified_at")
        unmatched = materialized.table.join(
            files.select("file_name"), "file_name", "left_anti"
        )
        return files.join(broadcast(materialized.table), "file_name").unionByName(
            unmatched, allowMissingColumns=True
        )
    num_tasks = _estimate_read_tasks(spark, folder)
    folder_uri = prepare_task_folder(spark, folder)

    def append_content(batches):
        for batch in batches:
            for row_index, content in enumerate(
                read_from_task(folder_uri, batch["file_name"].to_pylist())
            ):
                yield batch.take([row_index]).append_column(
                    "content", pa.array([content], pa.binary())
                )

    def read_partition(batches):
        for table in coalesce_batches(append_content(batches), _FILES_PER_BATCH):
            yield from table.combine_chunks().to_batches()

    return materialized.table.repartition(num_tasks, "file_name").mapInArrow(
        read_partition, f"{manifest.schema.toDDL()}, content binary"
    )
