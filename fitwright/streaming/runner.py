"""Helpers for running streaming queries with exactly-once micro-batch semantics."""

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from fitwright.errors import LostProgress
from fitwright.sources.appended_table import AppendOnlyTable
from fitwright.sources.filesystem import list_names
from fitwright.sources.releases import iter_releases_newest_first, releases
from fitwright.workspace import checkpoint, local_table

_BATCH_LABEL_PREFIX = "batch-"


def ensure_stream_model(
    spark: SparkSession, output: str, train: Callable[[str], object]
) -> str:
    """Return the location of a stream's default model, which is trained on first start and reused across restarts."""
    location = f"{output}/model"
    if not releases(spark, location):
        train(location)
    return location


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on a non-null key, regardless of how late duplicates arrive.

    Keys are never evicted from state, so use the RocksDB state store for long runs. ``dropDuplicates`` alone would
    shuffle every duplicate of a row to one task, so each Arrow batch is deduplicated map-side first.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


def detach_batch(spark: SparkSession, batch: DataFrame) -> DataFrame:
    """Checkpoint a micro-batch and rebind it to the session that started the stream.

    A stateful stream's own session disables adaptive query execution, which the batch operators benefit from.
    """
    return local_table(spark, [], batch.schema.toDDL()).union(checkpoint(batch))


def _check_progress(spark: SparkSession, location: str, last_committed_id: int) -> None:
    """Raise ``LostProgress`` if the streaming checkpoint has no record of the last committed batch.

    Spark would restart batch IDs from 0, so new rows would be skipped as a replay or old ones counted twice.
    """
    planned_ids = map(
        int, filter(str.isdigit, list_names(spark, f"{location}/_progress/offsets"))
    )
    if max(planned_ids, default=-1) < last_committed_id:
        raise LostProgress(
            f"{location} holds batch {last_committed_id}, which its _progress folder does not know."
            " Restore that folder, or start again with a new output location."
        )


def _run_query(
    writer: DataStreamWriter,
    location: str,
    poll_seconds: int | None,
    settings: AbstractContextManager,
) -> None:
    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{poll_seconds} seconds"}
    )
    with settings:
        query = (
            writer.option("checkpointLocation", f"{location}/_progress")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_batches(
    stream: DataFrame,
    location: str,
    process_batch: Callable[[DataFrame, str], object],
    poll_seconds: int | None = None,
    settings: AbstractContextManager | None = None,
) -> None:
    """Call ``process_batch(batch, label)`` with the new or changed rows of each micro-batch.

    As its last step, ``process_batch`` must publish a release with that label at ``location``. If Spark replays a batch
    after a failure, the latest label shows whether it was already committed. The ``settings`` context is active only
    while the query starts and clones the session, so it applies to this stream alone.
    """
    labels = (
        release.label
        for release in iter_releases_newest_first(stream.sparkSession, location)
    )
    last_committed_id = next(
        (
            int(label.removeprefix(_BATCH_LABEL_PREFIX))
            for label in labels
            if label.startswith(_BATCH_LABEL_PREFIX)
        ),
        -1,
    )
    _check_progress(stream.sparkSession, location, last_committed_id)

    def process_batch_once(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= last_committed_id:
            # Stateful operators commit their state only when the batch is consumed.
            batch.write.format("noop").mode("append").save()
        else:
            process_batch(batch, f"{_BATCH_LABEL_PREFIX}{batch_id}")

    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch_once)
    _run_query(writer, location, poll_seconds, settings or nullcontext())


def append_rows(
    stream: DataFrame, location: str, poll_seconds: int | None = None
) -> DataFrame:
    """Append a stream to a Parquet table, and return the table."""
    spark = stream.sparkSession
    sink_log_names = (
        name.removesuffix(".compact")
        for name in list_names(spark, f"{location}/_spark_metadata")
    )
    _check_progress(
        spark, location, max(map(int, filter(str.isdigit, sink_log_names)), default=-1)
    )
    _run_query(
        stream.writeStream.format("parquet").option("path", location),
        location,
        poll_seconds,
        nullcontext(),
    )
    return spark.read.schema(stream.schema).parquet(location)


def append_batch_results(
    stream: DataFrame,
    location: str,
    transform: Callable[[DataFrame], DataFrame],
    schema: str,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Apply a batch-only ``transform`` to each micro-batch, append the results to a table, and return the table."""
    spark = stream.sparkSession
    results_table = AppendOnlyTable(spark, location, schema)

    def append_batch(batch: DataFrame, label: str) -> None:
        results_table.append(transform(detach_batch(spark, batch)), label)

    run_batches(stream, location, append_batch, poll_seconds)
    return results_table.read()
