"""Count hashed n-grams across a corpus and join the counts back to the documents.

A corpus has about as many distinct n-grams as words, so shuffling a row for each would move several times the size of
the text. Documents are therefore processed in bundles of a few megabytes. Each bundle sends its distinct keys, as one
sorted array per hash range, to the shards of the count table, and receives their counts in the same order. No document
id or position is shuffled with a key, and even a hot key reaches its shard only once per bundle.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fitwright.llm.frames import materialize, materialize_with_ids
from fitwright.llm.words import to_list_array, find_runs, slice_batches
from fitwright.parallelism import shuffle_partition_count

BUNDLE_BYTES = 4 * 2**20
TEXT_BYTES_PER_SHARD = 8 * 2**20
KEYS_PER_ROW = 2**15
_MERGE_AT_BYTES = 32 * 2**20
_COUNT_TABLE_SCHEMA = "shard int, keys array<bigint>, counts array<bigint>"

# Takes texts; returns each n-gram's key and the index of its source text, in text order.
NgramExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


class Bundles(NamedTuple):
    """Materialized documents: rows of a ``bundle`` id and its ``documents`` as a compressed Arrow IPC stream."""

    rows: DataFrame
    n_bytes: int


class CountTable(NamedTuple):
    """Rows of ``shard``, ascending ``keys`` and their ``counts``. A shard is one of ``shards`` equal hash ranges."""

    rows: DataFrame
    shards: int


class NgramCounts(NamedTuple):
    """Counts for each n-gram in a bundle, in the order returned by the ``NgramExtractor``."""

    total: np.ndarray  # count in the count table, or 0 if absent
    own: np.ndarray  # count within the source text
    is_first: np.ndarray  # whether this is the first occurrence in the source text


def bundle_documents(docs: DataFrame, scratch: str | None = None) -> Bundles:
    """Materialize a DataFrame with a ``text`` column as bundles, so they are stable across later passes and retries."""
    bundle_bytes = BUNDLE_BYTES

    def serialize_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, bundle_bytes):
            yield pa.record_batch(
                {"documents": [serialize_bundle(batch)], "n_bytes": [batch.nbytes]}
            )

    bundles_df = materialize_with_ids(
        docs.mapInArrow(serialize_batches, "documents binary, n_bytes bigint"),
        "bundle",
        scratch,
    )
    return Bundles(
        bundles_df.select("bundle", "documents"),
        bundles_df.agg(F.sum("n_bytes")).first()[0] or 0,
    )


def serialize_bundle(batch: pa.RecordBatch) -> bytes:
    """Serialize a record batch as a compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def deserialize_bundle(serialized: pa.BinaryScalar) -> pa.RecordBatch:
    """Deserialize a record batch written by ``serialize_bundle``."""
    return pa.ipc.open_stream(
        serialized.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()


def _values(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(column).to_numpy()


def _count_bundle_keys(
    bundles: Bundles, extract_ngrams: NgramExtractor, n_shards: int
) -> DataFrame:
    """Count the occurrences of each key within each bundle, returning one row per bundle and shard."""

    def count_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bundle_id, serialized in zip(batch["bundle"], batch["documents"]):
                keys, counts = np.unique(
                    extract_ngrams(deserialize_bundle(serialized)["text"])[0].view(
                        np.int64
                    ),
                    return_counts=True,
                )
                shard_ids = ((keys >> 32) + 2**31) * n_shards >> 32
                starts, sizes = find_runs(shard_ids)
                columns = {
                    "shard": shard_ids[starts].astype(np.int32),
                    "keys": to_list_array(sizes, keys),
                }
                columns |= {
                    "counts": to_list_array(sizes, counts),
                    "bundle": pa.repeat(bundle_id, len(sizes)),
                }
                yield pa.record_batch(columns)

    return bundles.rows.mapInArrow(count_keys, f"{_COUNT_TABLE_SCHEMA}, bundle bigint")


def _group_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Lazily group rows that are sorted by shard, without holding a whole shard in memory."""
    chunks = (
        batch.slice(*run)
        for batch in batches
        for run in zip(*find_runs(batch["shard"].to_numpy()))
    )
    return groupby(chunks, lambda chunk: chunk["shard"][0].as_py())


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable argsort of hashes. Presorting with their positions in the low bits makes this much faster."""
    index_mask = 2 ** len(keys).bit_length() - 1
    approx_order = np.sort(keys & ~index_mask | np.arange(len(keys))) & index_mask
    return approx_order[np.argsort(keys[approx_order], kind="stable")]


def _sum_counts_by_key(
    partial_counts: list[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    keys, counts = (np.concatenate(column) for column in zip(*partial_counts))
    order = _stable_argsort(keys)
    starts, _ = find_runs(keys := keys[order])
    return keys[starts], np.add.reduceat(counts[order], starts)


def count_table(
    bundles: Bundles,
    extract_ngrams: NgramExtractor,
    min_count: int = 1,
    scratch: str | None = None,
) -> CountTable:
    """Count n-grams across all bundles and materialize those that occur at least ``min_count`` times."""
    n_shards = max(
        shuffle_partition_count(bundles.rows.sparkSession),
        bundles.n_bytes // TEXT_BYTES_PER_SHARD,
    )
    keys_per_row = KEYS_PER_ROW

    def aggregate_counts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, chunks in _group_by_shard(batches):
            partial_counts, buffered_bytes = [], 0
            for chunk in chunks:
                if buffered_bytes > _MERGE_AT_BYTES:
                    partial_counts = [_sum_counts_by_key(partial_counts)]
                    buffered_bytes = 0
                partial_counts.append(
                    (_values(chunk["keys"]), _values(chunk["counts"]))
                )
                buffered_bytes += chunk.nbytes
            keys, counts = _sum_counts_by_key(partial_counts)
            keys = keys[counts >= min_count]
            counts = counts[counts >= min_count]
            _, sizes = find_runs(np.arange(len(keys)) // keys_per_row)
            columns = (
                np.full(len(sizes), shard, np.int32),
                to_list_array(sizes, keys),
                to_list_array(sizes, counts),
            )
            yield pa.record_batch(list(columns), ["shard", "keys", "counts"])

    bundle_counts = (
        _count_bundle_keys(bundles, extract_ngrams, n_shards)
        .drop("bundle")
        .repartition("shard")
        .sortWithinPartitions("shard")
    )
    return CountTable(
        materialize(
            bundle_counts.mapInArrow(aggregate_counts, _COUNT_TABLE_SCHEMA), scratch
        ),
        n_shards,
    )


def join_counts(
    bundles: Bundles,
    extract_ngrams: NgramExtractor,
    table: CountTable,
    scratch: str | None = None,
) -> DataFrame:
    """Left-join the n-grams of all bundles to a count table, shard by shard. Pass the result to ``map_with_counts``."""

    def probe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunks in _group_by_shard(batches):
            # Count table rows come first, in key order. A trailing sentinel with count 0 handles larger lookup keys.
            keys = np.array([np.iinfo(np.int64).max])
            counts = np.array([0])
            for chunk in chunks:
                table_rows = chunk.slice(0, chunk["bundle"].null_count)
                lookup_rows = chunk.slice(chunk["bundle"].null_count)
                if len(table_rows):
                    keys = np.concatenate(
                        [keys[:-1], _values(table_rows["keys"]), keys[-1:]]
                    )
                    counts = np.concatenate(
                        [counts[:-1], _values(table_rows["counts"]), counts[-1:]]
                    )
                lookup_keys = _values(lookup_rows["keys"])
                positions = np.searchsorted(keys, lookup_keys)
                lookup_counts = to_list_array(
                    lookup_rows["keys"].value_lengths().to_numpy(),
                    np.where(keys[positions] == lookup_keys, counts[positions], 0),
                )
                yield pa.record_batch(
                    {
                        "bundle": lookup_rows["bundle"],
                        "shard": lookup_rows["shard"],
                        "counts": lookup_counts,
                    }
                )

    lookups_df = _count_bundle_keys(bundles, extract_ngrams, table.shards).drop(
        "counts"
    )
    combined_df = table.rows.unionByName(
        lookups_df, allowMissingColumns=True
    ).repartition("shard")
    sorted_df = combined_df.sortWithinPartitions(
        "shard", col("bundle").asc_nulls_first(), col("keys")[0]
    )
    return materialize(
        sorted_df.mapInArrow(probe, "bundle bigint, shard int, counts array<bigint>"),
        scratch,
    )


def map_with_counts(
    bundles: Bundles,
    joined_counts: Sequence[DataFrame],
    func: Callable[[pa.RecordBatch, list[np.ndarray]], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each bundle's documents and, per join, the counts of its distinct keys in ascending key order."""

    def apply_to_bundle(bundle: pa.Table, bundle_counts: pa.Table) -> pa.Table:
        bundle_counts = bundle_counts.sort_by("shard")
        counts = [
            _values(bundle_counts.filter(pc.field("join") == join_index)["counts"])
            for join_index in range(n_joins)
        ]
        return func(deserialize_bundle(bundle["documents"][0]), counts)

    n_joins = len(joined_counts)
    counts_df, *other_dfs = (
        df.withColumn("join", lit(join_index))
        for join_index, df in enumerate(joined_counts)
    )
    for other_df in other_dfs:
        counts_df = counts_df.union(other_df)
    return (
        bundles.rows.groupBy("bundle")
        .cogroup(counts_df.groupBy("bundle"))
        .applyInArrow(apply_to_bundle, schema)
    )


def expand_counts(
    keys: np.ndarray,
    doc_indices: np.ndarray,
    counts: np.ndarray,
    add_local: bool = False,
) -> NgramCounts:
    """Expand the counts of a bundle's distinct keys to one entry per occurrence.

    ``add_local`` adds the bundle's own counts to the totals. Keys beyond the end of ``counts`` have a count of 0.
    """
    order = _stable_argsort(keys.view(np.int64))
    keys = keys[order]
    doc_indices = doc_indices[order]
    starts, sizes = find_runs(keys, doc_indices)
    result = NgramCounts(
        np.empty(len(keys), np.int64),
        np.empty(len(keys), np.int64),
        np.zeros(len(keys), bool),
    )
    _, local_counts = find_runs(keys)
    counts = np.pad(counts, (0, len(local_counts) - len(counts)))
    result.total[order] = np.repeat(
        counts + local_counts if add_local else counts, local_counts
    )
    result.own[order] = np.repeat(sizes, sizes)
    result.is_first[order[starts]] = True
    return result
