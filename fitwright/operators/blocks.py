"""Run NumPy on the executors: aggregations over cached row blocks, and batched processing of small groups."""

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from fitwright.workspace import checkpoint

# Limits on the number and total size of the partial results merged by one task or by the driver.
FAN_IN = 32
_MAX_MERGE_BYTES = 2**28
_BUNDLE_ROWS = 10_000
_BUNDLE_BYTES = 2**24
_PARTIAL_SCHEMA = "slot int, value binary"


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix with one row per array."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False)
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def add_up(first: Sequence, second: Sequence) -> tuple:
    """Add two tuples of partial sums element-wise."""
    return tuple(a + b for a, b in zip(first, second, strict=True))


def _serialize_partial(slot: int, value: Any) -> pa.RecordBatch:
    return pa.record_batch(
        {"slot": pa.array([slot], pa.int32()), "value": [pickle.dumps(value)]}
    )


def _tree_reduce(
    rows: DataFrame,
    num_partitions: int,
    map_batch: Callable,
    merge: Callable,
    fan_in: int,
) -> Any:
    def reduce_partition(batches):
        values = (value for batch in batches for value in map_batch(batch))
        first = next(values, None)
        if first is not None:
            yield _serialize_partial(
                TaskContext.get().partitionId(), reduce(merge, values, first)
            )

    def merge_partials(partials: pa.Table):
        return reduce(
            merge,
            (
                pickle.loads(value.as_buffer())
                for value in partials.sort_by("slot")["value"]
            ),
        )

    def reduce_branch(key, partials):
        return pa.Table.from_batches(
            [_serialize_partial(key[0].as_py(), merge_partials(partials))]
        )

    partials = rows.mapInArrow(reduce_partition, _PARTIAL_SCHEMA)
    while num_partitions > fan_in:
        branches = partials.selectExpr("*", f"slot div {fan_in} AS branch").groupBy(
            "branch"
        )
        partials = branches.applyInArrow(reduce_branch, _PARTIAL_SCHEMA)
        num_partitions = -(-num_partitions // fan_in)
    collected = partials.toArrow()
    return merge_partials(collected) if collected.num_rows else None


def tree_aggregate(
    rows: DataFrame,
    aggregate: Callable[[pa.RecordBatch], Any],
    merge: Callable = add_up,
) -> Any:
    """Aggregate each batch and tree-reduce the fixed-size partial results. Return None if there are no rows."""
    return _tree_reduce(
        rows,
        rows.rdd.getNumPartitions(),
        lambda batch: [aggregate(batch)],
        merge,
        FAN_IN,
    )


class Blocks:
    """Rows packed into NumPy blocks and cached on the executors for iterative training.

    Use as a context manager. After an executor failure, lost blocks are recomputed from ``rows``. Set ``costly`` if
    that is expensive, and they are restored from a checkpoint instead.
    """

    def __init__(
        self,
        rows: DataFrame,
        pack: Callable[[pa.RecordBatch], Any],
        costly: bool = False,
    ):
        def pack_partition(batches):
            for batch in batches:
                yield pa.record_batch({"block": [pickle.dumps(pack(batch))]})

        blocks = rows.mapInArrow(pack_partition, "block binary")
        self._blocks = checkpoint(blocks) if costly else blocks

    def __enter__(self) -> "Blocks":
        self._partitions = self._blocks.persist().rdd.getNumPartitions()
        return self

    def __exit__(self, *error) -> None:
        self._blocks.unpersist()

    def fold(
        self,
        aggregate: Callable,
        model: Any = None,
        merge: Callable = add_up,
        summary_bytes: int = 1,
    ) -> Any:
        """Merge ``aggregate(block, model)`` over all blocks in one pass, or return None if there are no blocks.

        The merge order is deterministic. Blocks, the model and partial results must consist of NumPy, Arrow and
        built-in values. For large partial results, pass their size as ``summary_bytes`` to reduce the fan-in.
        """
        fan_in = min(FAN_IN, max(2, _MAX_MERGE_BYTES // summary_bytes))
        broadcast_model = self._blocks.sparkSession.sparkContext.broadcast(model)

        def aggregate_blocks(batch):
            return (
                aggregate(pickle.loads(block.as_buffer()), broadcast_model.value)
                for block in batch["block"]
            )

        try:
            return _tree_reduce(
                self._blocks, self._partitions, aggregate_blocks, merge, fan_in
            )
        finally:
            broadcast_model.destroy()

    @contextmanager
    def table(
        self, aggregate: Callable[[Any, Any], pa.Table], model: Any, schema: str
    ) -> Iterator[DataFrame]:
        """Yield per-block partial results as a DataFrame for Spark to aggregate. Only valid inside the context."""
        broadcast_model = self._blocks.sparkSession.sparkContext.broadcast(model)

        def aggregate_blocks(batches):
            for block in (block for batch in batches for block in batch["block"]):
                yield from aggregate(
                    pickle.loads(block.as_buffer()), broadcast_model.value
                ).to_batches()

        try:
            yield self._blocks.mapInArrow(aggregate_blocks, schema)
        finally:
            broadcast_model.destroy()


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], rows: int
) -> Iterator[pa.Table]:
    """Combine batches into tables of roughly ``rows`` rows, or fewer if the byte limit is reached first."""
    buffered, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffered.append(batch)
        num_rows = num_rows + batch.num_rows
        num_bytes = num_bytes + batch.get_total_buffer_size()
        if num_rows >= rows or num_bytes >= _BUNDLE_BYTES:
            yield pa.Table.from_batches(buffered)
            buffered, num_rows, num_bytes = [], 0, 0
    if num_rows:
        yield pa.Table.from_batches(buffered)


def group_starts(keys: Sequence[np.ndarray]) -> np.ndarray:
    """Return the start offset of each run of equal keys. The key columns must be non-empty."""
    return np.flatnonzero(
        np.append(True, reduce(np.logical_or, (key[1:] != key[:-1] for key in keys)))
    )


def split_into_lists(
    values: np.ndarray | pa.Array, offsets: Sequence[int]
) -> pa.ListArray:
    """Split values into consecutive lists that start at ``offsets``."""
    return pa.ListArray.from_arrays(
        np.append(offsets, len(values)).astype(np.int32), values
    )


def map_small_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: StructType | str,
    num_partitions: int | None,
) -> DataFrame:
    """Apply ``work(table, offsets)`` to batches of complete groups, where ``offsets`` marks each group's first row.

    Vectorising across groups is much cheaper than one call per group. The caller must ensure that every group fits
    in a single task and that no key is null. If ``num_partitions`` is None, the shuffle is skipped and each group
    must already be in a single partition.
    """

    def process_partition(batches):
        pending = None
        for table in coalesce_batches(batches, _BUNDLE_ROWS):
            if pending is not None:
                *offsets, last_offset = group_starts(
                    [pending[key].to_numpy() for key in keys]
                )
                if offsets:
                    yield from work(
                        pending.slice(0, last_offset), np.array(offsets)
                    ).to_batches()
                table = pa.concat_tables([pending.slice(last_offset), table])
            pending = table
        if pending is not None:
            yield from work(
                pending, group_starts([pending[key].to_numpy() for key in keys])
            ).to_batches()

    return (
        (rows.repartition(num_partitions, *keys) if num_partitions else rows)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )
