"""Fit a weight matrix, with one row per output and one column per term, to sparse TF-IDF vectors.

Training alternates two steps: ``sweep`` sums a function of the vectors and the current weights over all texts, and
``update`` adjusts the weights using the per-term sums. For a small matrix and corpus, the matrix is held in memory and
broadcast, and every task returns its sums to the driver on every sweep. Otherwise it is sharded across the cluster,
and each text partition receives only the columns it uses, so the vocabulary and corpus can be of any size.
"""

import pickle
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from functools import reduce
from itertools import groupby
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fitwright.operators.blocks import FAN_IN, Blocks, add_up, split_into_lists
from fitwright.operators.joins import Sized, select_with_aliases
from fitwright.operators.tfidf import compute_tfidf_weights
from fitwright.parallelism import task_count
from fitwright.workspace import checkpoint, checkpoint_and_measure

# Maximum number of weights (2 MB) and texts for an in-memory fit, and maximum weights per shard for larger fits.
MAX_BROADCAST_CELLS = 2**18
MAX_IN_MEMORY_TEXTS = 2**15
SHARD_CELLS = 2**19
_MIN_SHARD_CELLS = 2**16
# Approximate maximum number of weights sent to one text partition.
_READER_CELLS = 2**22
_UPDATES_PER_CHECKPOINT = 16
_TOTALS_KEY = -1, 0
_TEXTS_PER_TASK = 8_000, 250_000
_CELLS_PER_BATCH = 2**15
_WEIGHTS_SCHEMA = "term_index bigint, weights array<double>"


class SparseRows(NamedTuple):
    """Sparse vectors in COO format. Entry i has ``values[i]`` in row ``rows[i]`` for term ``terms[columns[i]]``."""

    size: int
    terms: np.ndarray
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, vectors: pa.Array | pa.ChunkedArray) -> "SparseRows":
        """Build a block from an ``array<struct<term_index, weight>>`` column."""
        entries = pc.list_flatten(vectors)
        terms, columns = np.unique(
            pc.struct_field(entries, "term_index").to_numpy(), return_inverse=True
        )
        rows = np.repeat(
            np.arange(len(vectors)),
            pc.list_value_length(vectors).fill_null(0).to_numpy(),
        )
        return cls(
            len(vectors),
            terms,
            rows,
            columns,
            pc.struct_field(entries, "weight").to_numpy(),
        )

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of every vector with each row of ``weights``, whose columns are this block's terms."""
        return _sum_by_index(
            self.rows, weights.take(self.columns, axis=1) * self.values, self.size
        )

    def column_sums(self, entries: np.ndarray) -> np.ndarray:
        """Sum each row of per-entry values by term."""
        return _sum_by_index(self.columns, entries, len(self.terms))

    def output_slices(self, outputs: int) -> list[slice]:
        """Split the outputs into batches whose arrays fit in the CPU cache."""
        step = max(_CELLS_PER_BATCH // (len(self.values) + self.size), 1)
        return [slice(first, first + step) for first in range(0, outputs, step)]


def _sum_by_index(index: np.ndarray, entries: np.ndarray, size: int) -> np.ndarray:
    flat_index = (
        index
        if len(entries) == 1
        else (index + size * np.arange(len(entries))[:, None]).ravel()
    )
    return np.bincount(flat_index, entries.ravel(), len(entries) * size).reshape(
        len(entries), size
    )


def build_sparse_vectors(
    texts: DataFrame, size: int, vocabulary: Sized, *extra_cols: str
) -> DataFrame:
    """Convert ``size`` rows of ``text_id`` and ``terms`` to a TF-IDF ``vector`` column, followed by ``extra_cols``."""
    keys = ["text_id", *extra_cols]
    num_partitions = task_count(texts.sparkSession, size, *_TEXTS_PER_TASK)
    partitioned = texts.select(*keys, "terms").repartition(num_partitions, "text_id")
    weights = compute_tfidf_weights(
        partitioned,
        keys,
        select_with_aliases(vocabulary, "term", "term_index", "idf"),
        keep_empty=True,
    )
    vector = expr(
        "collect_list(struct(term_index, weight)) FILTER (WHERE weight IS NOT NULL) AS vector"
    )
    return weights.groupBy(*keys).agg(vector).select("vector", *extra_cols)


class TermWeights(Protocol):
    """Interface to a weight matrix during training.

    Each term range has a state dict with its ``first_term``, its ``weights`` and any entries the optimizer adds.
    """

    def sweep(self, summary_fn: Callable) -> np.ndarray:
        """Sum ``summary_fn(vectors, weights, *extra_cols)`` over all text blocks.

        ``summary_fn`` returns a flat array of totals and a matrix with one column per term in the block. The summed
        totals are returned, and the summed matrix is stored for the next ``update``. Any additional arrays are summed
        and passed as extra arguments to that update's ``update_fn``, for the first term range only.
        """

    def update(self, update_fn: Callable[[dict, np.ndarray], tuple]) -> tuple:
        """Update each term range's state in place with ``update_fn(state, sums)``, and sum the returned tuples."""

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the current weights as a ``(term_index, weights)`` DataFrame."""


def _pack_batch(batch: pa.RecordBatch) -> tuple:
    return tuple(SparseRows.of(batch[0])), [
        column.to_numpy() for column in batch.columns[1:]
    ]


def _weights_to_record_batch(state: dict) -> pa.RecordBatch:
    num_outputs, num_terms = state["weights"].shape
    weight_lists = split_into_lists(
        state["weights"].T.ravel(), np.arange(num_terms) * num_outputs
    )
    return pa.record_batch(
        {
            "term_index": state["first_term"] + np.arange(num_terms),
            "weights": weight_lists,
        }
    )


def _merge_sums(first: tuple, second: tuple) -> tuple:
    terms = np.union1d(first[0], second[0])
    sums = np.zeros((len(terms), len(first[2])))
    for partial_terms, _, partial_sums, *_ in (first, second):
        sums[np.searchsorted(terms, partial_terms)] += partial_sums.T
    return terms, first[1] + second[1], sums.T, *add_up(first[3:], second[3:])


class InMemoryWeights:
    """Weights held in local memory, fitted to cached ``Blocks`` or, inside a task, to a single block."""

    def __init__(self, weights: np.ndarray, texts: Blocks | tuple):
        self.state = {"first_term": 0, "weights": weights}
        self._texts = texts
        self._sums, self._further = None, []

    def sweep(self, summary_fn: Callable) -> np.ndarray:
        """See ``TermWeights``."""

        def summarise_block(block: tuple, weights: np.ndarray) -> tuple:
            vectors = SparseRows(*block[0])
            return vectors.terms, *summary_fn(
                vectors, weights.take(vectors.terms, axis=1), *block[1]
            )

        current_weights = self.state["weights"]
        if isinstance(self._texts, Blocks):
            summary = self._texts.fold(
                summarise_block,
                current_weights,
                _merge_sums,
                3 * current_weights.nbytes + 1,
            )
        else:
            summary = summarise_block(self._texts, current_weights)
        terms, totals, sums, *self._further = summary
        self._sums = np.zeros((len(sums), current_weights.shape[1]))
        self._sums[:, terms] = sums
        return totals

    def update(self, update_fn: Callable[[dict, np.ndarray], tuple]) -> tuple:
        """See ``TermWeights``."""
        extra_sums, self._further = self._further, []
        return update_fn(self.state, self._sums, *extra_sums)

    def table(self, spark: SparkSession) -> DataFrame:
        """See ``TermWeights``."""
        return spark.createDataFrame(
            pa.Table.from_batches([_weights_to_record_batch(self.state)]),
            _WEIGHTS_SCHEMA,
        )


def _get_target_partition(key: tuple[int, int]) -> int:
    return key[0]


def _partition_by_receiver(rows: RDD, num_partitions: int) -> RDD:
    """Shuffle rows keyed by ``(receiver, sender)`` into one partition per receiver, sorted by key.

    A union of co-partitioned RDDs merges matching partitions, so a cached RDD can be combined with the result without
    being shuffled.
    """
    return rows.repartitionAndSortWithinPartitions(
        num_partitions, _get_target_partition
    )


def _tree_sum(partials: RDD) -> tuple:
    """Sum one tuple per partition in a deterministic order, tree-reducing until only a few are left to collect."""

    def key_by_receiver(sender, records):
        return (((sender // FAN_IN, sender), record) for record in records)

    while (num_partitions := partials.getNumPartitions()) > FAN_IN:
        shuffled = _partition_by_receiver(
            partials.mapPartitionsWithIndex(key_by_receiver),
            -(-num_partitions // FAN_IN),
        )
        partials = shuffled.values().mapPartitions(
            lambda records: [reduce(add_up, records)]
        )
    return partials.reduce(add_up)


def _shard_slices(
    terms: np.ndarray, terms_per_shard: int
) -> Iterator[tuple[int, slice]]:
    """Yield each shard's index and its slice of the sorted ``terms``. Shard 0 is included even if its slice is empty."""
    for shard in np.union1d([0], terms // terms_per_shard).tolist():
        yield shard, slice(
            *np.searchsorted(
                terms, [shard * terms_per_shard, (shard + 1) * terms_per_shard]
            )
        )


class ShardedWeights:
    """Weights cached on the cluster with one partition per term range, alongside cached text partitions (*readers*).

    The training state is many times larger than the weights. A DataFrame cogroup would shuffle both the state and the
    texts at every step. With RDDs they stay in place, and only the weights in use and their sums are shuffled.
    """

    def __init__(
        self,
        vectors: DataFrame,
        terms: int,
        outputs: int,
        start: Callable[[np.ndarray], np.ndarray],
    ):
        def serialize_blocks(batches):
            for block in map(_pack_batch, batches):
                yield pa.record_batch(
                    {
                        "block": [pickle.dumps(block)],
                        "terms": [len(SparseRows(*block[0]).terms)],
                    }
                )

        def request_terms(reader, rows):
            block_terms = (
                SparseRows(*pickle.loads(block)[0]).terms for _, block in rows
            )
            term_ids = reduce(np.union1d, block_terms, np.empty(0, np.int64))
            return (
                ((shard, reader), term_ids[span])
                for shard, span in _shard_slices(term_ids, terms_per_shard)
            )

        def init_shard(shard, requests):
            first = shard * terms_per_shard
            state = {
                "first_term": first,
                "weights": start(np.arange(first, min(first + terms_per_shard, terms))),
            }
            yield (shard, 0), (
                {reader: term_ids for (_, reader), term_ids in requests},
                state,
                None,
            )

        spark = vectors.sparkSession
        terms_per_shard = max(
            -(
                -terms
                // task_count(spark, terms * outputs, _MIN_SHARD_CELLS, SHARD_CELLS)
            ),
            1,
        )
        blocks = vectors.mapInArrow(serialize_blocks, "block binary, terms bigint")
        blocks, metrics = checkpoint_and_measure(blocks, terms=F.sum("terms"))
        num_readers = min(
            metrics["rows"],
            task_count(spark, metrics["terms"] * outputs, 1, _READER_CELLS),
        )
        keyed_blocks = blocks.rdd.zipWithIndex().map(
            lambda row: (
                (row[1] * num_readers // metrics["rows"], row[1]),
                row[0].block,
            )
        )
        self._texts = _partition_by_receiver(keyed_blocks, num_readers).persist(
            StorageLevel.MEMORY_AND_DISK
        )
        requests = _partition_by_receiver(
            self._texts.mapPartitionsWithIndex(request_terms),
            max(-(-terms // terms_per_shard), 1),
        )
        self._shards = requests.mapPartitionsWithIndex(
            init_shard, preservesPartitioning=True
        )
        self._shard_terms = terms_per_shard
        self._sums, self._updates = None, 0

    def sweep(self, summary_fn: Callable) -> np.ndarray:
        """See ``TermWeights``. The totals are shuffled along with the sums, under a dedicated key."""
        terms_per_shard = self._shard_terms

        def emit_requested_weights(row):
            (shard, _), (requests, state, _) = row
            for reader, term_ids in requests.items():
                yield (reader, shard), (
                    term_ids,
                    state["weights"].take(term_ids - state["first_term"], axis=1),
                )

        def summarise_partition(reader, rows):
            # Each partition holds the weight columns from the shards first, followed by the text blocks.
            groups_by_type = groupby((value for _, value in rows), type)
            terms, weights = map(np.hstack, zip(*next(groups_by_type)[1]))
            sums = aggregates = None
            for vectors, extra_cols in map(pickle.loads, next(groups_by_type)[1]):
                vectors = SparseRows(*vectors)
                positions = np.searchsorted(terms, vectors.terms)
                totals, block_sums, *extra_sums = summary_fn(
                    vectors, weights.take(positions, axis=1), *extra_cols
                )
                sums = np.zeros((len(terms), len(block_sums))) if sums is None else sums
                sums[positions] += block_sums.T
                aggregates = (
                    add_up(aggregates, (totals, *extra_sums))
                    if aggregates
                    else (totals, *extra_sums)
                )
            yield _TOTALS_KEY, (reader, aggregates[0])
            for shard, span in _shard_slices(terms, terms_per_shard):
                yield (shard, reader), (
                    terms[span],
                    sums[span],
                    () if shard else aggregates[1:],
                )

        reader_weights = _partition_by_receiver(
            self._shards.flatMap(emit_requested_weights), self._texts.getNumPartitions()
        )
        partials = reader_weights.union(self._texts).mapPartitionsWithIndex(
            summarise_partition
        )
        self._sums = _partition_by_receiver(partials, self._shards.getNumPartitions())
        return sum(totals for _, totals in sorted(self._sums.lookup(_TOTALS_KEY)))

    def update(self, update_fn: Callable[[dict, np.ndarray], tuple]) -> tuple:
        """See ``TermWeights``."""

        def update_shard(rows):
            rows = iter(rows)
            shard_key, (requests, state, _) = next(rows)
            sums, extra_sums = None, ()
            for terms, partial_sums, partial_extras in (
                value for key, value in rows if key != _TOTALS_KEY
            ):
                sums = (
                    np.zeros((partial_sums.shape[1], state["weights"].shape[1]))
                    if sums is None
                    else sums
                )
                sums[:, terms - state["first_term"]] += partial_sums.T
                extra_sums = (
                    add_up(extra_sums, partial_extras) if extra_sums else partial_extras
                )
            yield shard_key, (requests, state, update_fn(state, sums, *extra_sums))

        previous_shards = self._shards
        combined = (
            previous_shards if self._sums is None else previous_shards.union(self._sums)
        )
        updated_shards = combined.mapPartitions(
            update_shard, preservesPartitioning=True
        )
        self._shards = updated_shards.persist(StorageLevel.MEMORY_AND_DISK)
        self._sums, self._updates = None, self._updates + 1
        if self._updates % _UPDATES_PER_CHECKPOINT == 0:
            self._shards.checkpoint()
        result = _tree_sum(self._shards.map(lambda row: row[1][2]))
        previous_shards.unpersist()
        return result

    def table(self, spark: SparkSession) -> DataFrame:
        """See ``TermWeights``."""

        def serialize_state(shard):
            return (
                pickle.dumps(
                    {name: shard[1][name] for name in ("first_term", "weights")}
                ),
            )

        def deserialize_states(batches):
            return (
                _weights_to_record_batch(pickle.loads(state.as_buffer()))
                for batch in batches
                for state in batch["state"]
            )

        states = spark.createDataFrame(
            self._shards.values().map(serialize_state), "state binary"
        )
        return checkpoint(states.mapInArrow(deserialize_states, _WEIGHTS_SCHEMA))

    def close(self) -> None:
        """Unpersist the cached texts and shards."""
        self._texts.unpersist()
        self._shards.unpersist()


@contextmanager
def fitting_weights(
    vectors: DataFrame,
    texts: int,
    terms: int,
    outputs: int,
    start: Callable[[np.ndarray], np.ndarray],
) -> Iterator[TermWeights]:
    """Yield in-memory or sharded weights, depending on size, to fit to the output of ``build_sparse_vectors``.

    ``texts`` is the number of texts, and ``start`` returns the initial weights for the given term indices.

    For a regularized fit, ``texts`` must include duplicates. They add no vectors, but they outweigh the penalty, so
    the fit needs more sweeps, and each in-memory sweep collects the sums from every task.
    """
    if terms * outputs <= MAX_BROADCAST_CELLS and texts <= MAX_IN_MEMORY_TEXTS:
        with Blocks(vectors, _pack_batch, costly=True) as blocks:
            yield InMemoryWeights(start(np.arange(terms)), blocks)
    else:
        with closing(ShardedWeights(vectors, terms, outputs, start)) as sharded:
            yield sharded
