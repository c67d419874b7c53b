"""Substring deduplication: remove every long passage that occurs more than once in a corpus.

Recompression anchors each window of words at a high-level symbol, which is shared by a *span* of consecutive windows.
Equal windows have equal anchors, so each round shuffles one row per span and compares spans with the same symbol:

- if a span is the only one with its symbol, all its windows are unique;
- if it also matches another span on both sides of the symbol, all its windows are duplicates;
- otherwise it is *unresolved*: a duplicate passage may end inside it. It is split into shorter spans, whose symbols
  cover more of the words on either side, and these are processed in the next round.

Identical spans are aggregated map-side, and only unique spans are joined back to the documents, so even a passage in a
third of all documents does not create a hot key. No task ever holds all the spans of a symbol.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, count, struct

from fitwright.llm.frames import (
    ROW_KEY,
    carried,
    materialize,
    row_key,
    scratch_folder,
    select_texts,
    unpack_passthrough_columns,
)
from fitwright.llm.recompression import anchors
from fitwright.llm.words import (
    Words,
    combine_hashes,
    interval_mask,
    to_list_array,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    slice_batches,
    split_words,
    make_ngram_hasher,
    from_utf8_buffers,
)

# ``name`` and ``second_name`` hash all words of a span. ``lead`` is the number of words before its anchor's context,
# and ``first`` is the span's word offset in the document containing one of its ``copies``.
_SPAN_SCHEMA = (
    "symbol bigint, name bigint, second_name int, windows int, lead int, first int, copies bigint,"
    " row_id bigint, row_hash int"
)
_LOCATION_COLUMNS = (*ROW_KEY, "first")
_UNRESOLVED_COLUMNS = "symbol", "windows", "lead", "first", "copies"
_RESULT_SCHEMA = "text string, n_words bigint, n_removed bigint, removed array<struct<first_word: bigint, n_words: bigint>>"
# Tuning parameter; does not affect results.
_SPLITS_PER_ROUND = 8


def remove_repeats(
    docs: DataFrame, window: int = 50, keep: Sequence[str] = ()
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs elsewhere, in any document.

    Words are split on ASCII whitespace, and passages are compared by 96-bit hashes. Duplicates are detected on the
    input, and all occurrences are removed. For every row, returns ``doc_id``, the ``keep`` columns, the remaining
    ``text``, ``n_words``, ``n_removed`` and the ``removed`` passages as word ranges.

    A passage is removed with its trailing whitespace; the rest of the text is unchanged. Null texts become empty, texts
    shorter than a window are never modified, and very long texts are processed whole. Duplicate rows are treated like
    any other duplicate text. An empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    docs = select_texts(docs, *row_key(), carried(keep))
    with scratch_folder(docs.sparkSession) as scratch:
        unique_spans = reduce(
            DataFrame.union,
            _find_unique_spans(docs.select(*ROW_KEY, "text"), window, scratch),
        )
        unique_by_doc = materialize(
            _collect_per_document(unique_spans, "unique", "first", "windows")
        )
    docs_with_spans = docs.join(unique_by_doc, ROW_KEY, "left").select(
        "carried", "text", "unique"
    )
    schema = f"{docs.select('carried').schema.toDDL()}, {_RESULT_SCHEMA}"
    return unpack_passthrough_columns(
        docs_with_spans.mapInArrow(
            partial(_remove_repeated_words, window=window), schema
        )
    )


def _find_unique_spans(
    texts: DataFrame, window: int, scratch: str
) -> Iterator[DataFrame]:
    """Yield, for each round, the spans whose windows occur nowhere else."""
    spans = texts.mapInArrow(partial(_anchor_windows, window=window), _SPAN_SCHEMA)
    for max_span_size in _span_size_limits(window):
        distinct_spans = materialize(_deduplicate_spans(spans), scratch)
        symbol_stats = distinct_spans.groupBy("symbol").agg(
            count("*").alias("variants"), F.min("copies").alias("fewest")
        )
        unresolved_symbols = materialize(
            symbol_stats.filter("variants > 1 AND fewest = 1").select("symbol"), scratch
        )
        yield distinct_spans.filter("copies = 1").join(
            unresolved_symbols, "symbol", "left_anti"
        ).select(*_LOCATION_COLUMNS, "windows")
        # A duplicated span is already resolved, but one copy is retained because other spans may match part of it.
        unresolved_spans = distinct_spans.join(
            unresolved_symbols, "symbol", "left_semi"
        )
        # Materializing each step frees its shuffle files before the join with the texts.
        unresolved_docs = texts.join(
            materialize(
                _collect_per_document(
                    unresolved_spans, "contested", *_UNRESOLVED_COLUMNS
                ),
                scratch,
            ),
            ROW_KEY,
        )
        spans = unresolved_docs.mapInArrow(
            partial(_grow_symbols, window=window, longest=max_span_size), _SPAN_SCHEMA
        )
    yield materialize(
        _deduplicate_spans(spans)
        .filter("copies = 1")
        .select(*_LOCATION_COLUMNS, "windows"),
        scratch,
    )


def _span_size_limits(window: int) -> list[int]:
    """Return the maximum number of windows per span after each split.

    After the last split, each symbol covers a whole window, so no span is unresolved.
    """
    powers = (
        _SPLITS_PER_ROUND**exponent
        for exponent in reversed(range(int(window).bit_length()))
    )
    return [limit for limit in powers if limit < window]


def _deduplicate_spans(spans: DataFrame) -> DataFrame:
    """Return one row per distinct span, with its occurrence count and the location of an arbitrary occurrence."""
    group_columns = [
        name for name in spans.columns if name not in ("copies", *_LOCATION_COLUMNS)
    ]
    location_aggs = (F.first(name).alias(name) for name in _LOCATION_COLUMNS)
    return spans.groupBy(*group_columns).agg(
        F.sum("copies").alias("copies"), *location_aggs
    )


def _collect_per_document(
    spans: DataFrame, output_column: str, *fields: str
) -> DataFrame:
    return spans.groupBy(*ROW_KEY).agg(
        collect_list(struct(*fields)).alias(output_column)
    )


def _stretches(
    keys: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    symbols: np.ndarray,
    window: int,
) -> dict:
    primary_hash, secondary_hash = (
        make_ngram_hasher(hashes)(starts, sizes + window - 1)
        for hashes in (keys, mix64(keys))
    )
    hash_columns = {
        "symbol": symbols.view(np.int64),
        "name": primary_hash.view(np.int64),
        "second_name": secondary_hash.astype(np.int32),
    }
    return hash_columns | {"windows": sizes.astype(np.int32)}


def _build_location_columns(
    batch: pa.RecordBatch,
    doc_indices: np.ndarray,
    lead: np.ndarray,
    first: np.ndarray,
    copies: np.ndarray,
) -> dict:
    columns = {
        "lead": lead.astype(np.int32),
        "first": first.astype(np.int32),
        "copies": copies,
    }
    return columns | {name: batch[name].take(doc_indices) for name in ROW_KEY}


def _anchor_windows(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        keys, (starts, doc_indices) = words.keys(), words.ngram_starts(window)
        anchor_indices, symbols = anchors(keys, window)
        run_starts, sizes = find_runs(anchor_indices[starts], doc_indices)
        starts, doc_indices = starts[run_starts], doc_indices[run_starts]
        symbol_hashes, _, context_starts, context_ends = (
            column[anchor_indices[starts]] for column in symbols
        )
        # The context that determines a symbol is part of every window anchored at it. Including it in the hash makes
        # coincidental matches far rarer.
        contextual_symbols = combine_hashes(
            symbol_hashes,
            make_ngram_hasher(keys)(context_starts, context_ends - context_starts),
        )
        locations = _build_location_columns(
            batch,
            doc_indices,
            context_starts - starts,
            starts - words.first[doc_indices],
            np.ones(len(starts), np.int64),
        )
        yield pa.record_batch(
            _stretches(keys, starts, sizes, contextual_symbols, window) | locations
        )


def _grow_symbols(
    batches: Iterable[pa.RecordBatch], window: int, longest: int
) -> Iterator[pa.RecordBatch]:
    """Split spans wherever a window's lead crosses a multiple of ``longest``, so that equal windows stay together.

    All windows that can fall between two split points have some words in common, which are hashed into the symbol.
    """
    for batch in slice_batches(batches):
        words, unresolved_spans = (
            split_words(batch["text"]),
            batch["contested"].flatten(),
        )
        symbols, windows, lead, first, copies = (
            unresolved_spans.field(name).to_numpy() for name in _UNRESOLVED_COLUMNS
        )
        parents = counts_to_group_ids(windows)
        window_offsets = concat_ranges(0, windows)
        run_starts, sizes = find_runs(
            parents, (lead[parents] - window_offsets) // longest
        )
        parents = parents[run_starts]
        window_offsets = window_offsets[run_starts]
        lead = lead[parents] - window_offsets
        first = first[parents] + window_offsets
        doc_indices = counts_to_group_ids(
            batch["contested"].value_lengths().to_numpy()
        )[parents]
        keys = words.keys()
        starts = words.first[doc_indices] + first
        overlap_hashes = make_ngram_hasher(keys)(
            starts + lead % longest, window - longest + 1
        )
        extended_symbols = combine_hashes(
            combine_hashes(symbols.view(np.uint64)[parents], lead // longest),
            overlap_hashes,
        )
        locations = _build_location_columns(
            batch, doc_indices, lead, first, copies[parents]
        )
        yield pa.record_batch(
            _stretches(keys, starts, sizes, extended_symbols, window) | locations
        )


def _find_repeated_windows(
    words: Words, unique_spans: pa.ListArray, window: int
) -> np.ndarray:
    """Return the index of the first word of each window that is not in any unique span."""
    spans = unique_spans.flatten()
    span_starts = (
        words.first[
            counts_to_group_ids(unique_spans.value_lengths().fill_null(0).to_numpy())
        ]
        + spans.field("first").to_numpy()
    )
    is_unique = interval_mask(
        len(words.starts), span_starts, span_starts + spans.field("windows").to_numpy()
    )
    starts, _ = words.ngram_starts(window)
    return starts[~is_unique[starts]]


def _remove_repeated_words(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        words = split_words(batch["text"])
        repeated_starts = _find_repeated_windows(words, batch["unique"], window)
        is_removed = interval_mask(
            len(words.starts), repeated_starts, repeated_starts + window
        )
        word_to_doc = counts_to_group_ids(words.counts)
        run_starts, sizes = find_runs(is_removed, word_to_doc)
        run_starts, sizes = (
            run_starts[is_removed[run_starts]],
            sizes[is_removed[run_starts]],
        )
        doc_indices = word_to_doc[run_starts]

        byte_starts = words.starts[run_starts]
        byte_ends = np.minimum(
            np.append(words.starts, len(words.data))[run_starts + sizes],
            words.text_offsets[doc_indices + 1],
        )
        segments = np.split(
            words.data, np.column_stack([byte_starts, byte_ends]).ravel()
        )
        removed_bytes = np.bincount(
            doc_indices, byte_ends - byte_starts, len(batch)
        ).astype(np.int64)
        passages = pa.StructArray.from_arrays(
            [run_starts - words.first[doc_indices], sizes], ["first_word", "n_words"]
        )
        yield pa.record_batch(
            {
                "carried": batch["carried"],
                "text": from_utf8_buffers(
                    np.concatenate(segments[::2]),
                    words.text_offsets - counts_to_offsets(removed_bytes),
                ),
                "n_words": words.counts,
                "n_removed": np.bincount(word_to_doc[is_removed], minlength=len(batch)),
                "removed": to_list_array(
                    np.bincount(doc_indices, minlength=len(batch)), passages
                ),
            }
        )
