"""Split batches of texts into words and hash them, using vectorized operations on their UTF-8 bytes."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITE_SPACE = b" \t\n\v\f\r"
ROWS_PER_SLICE = 2**16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Mix 64-bit keys with the bijective SplitMix64 finalizer."""
    keys = (keys ^ (keys >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> 27)) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> 31)


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Hash ordered pairs element-wise. ``left`` must already contain hashes."""
    return mix64(left * _HASH_MULTIPLIER + right.astype(np.uint64, copy=False))


def ngram_keys(keys: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of every ``width`` consecutive keys, indexed by start position."""
    n_ngrams = max(len(keys) - width + 1, 0)
    hashes = keys[:n_ngrams].copy()
    for shift in range(1, width):
        hashes *= _HASH_MULTIPLIER
        hashes += keys[shift : shift + n_ngrams]
    return mix64(hashes)


def make_ngram_hasher(
    keys: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray | int], np.ndarray]:
    """Return a function that computes ``ngram_keys`` at given start positions, in constant time for any width."""
    powers, inverse_powers = (
        np.cumprod(np.full(len(keys) + 1, base, np.uint64))
        for base in (_HASH_MULTIPLIER, pow(int(_HASH_MULTIPLIER), -1, 2**64))
    )
    prefix_sums = np.cumsum(np.append(np.uint64(0), keys) * inverse_powers)
    return lambda starts, widths: mix64(
        (prefix_sums[starts + widths] - prefix_sums[starts]) * powers[starts + widths]
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Convert consecutive group sizes to the group index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of ``counts[i]`` consecutive integers starting at ``starts[i]``."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run over which all columns are constant."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions in any interval ``[starts[i], ends[i])``."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def to_list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists with the lengths in ``counts``."""
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts and the offsets that delimit them. Null texts are treated as empty."""
    texts = texts.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from UTF-8 bytes and offsets. The inverse of ``to_utf8_buffers``."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def hash_byte_spans(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    lengths = ends - starts
    keys = mix64(
        (uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * _HASH_MULTIPLIER
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    chunk_indices = concat_ranges(1, n_tail_chunks)
    chunk_starts = np.repeat(starts[long_spans], n_tail_chunks) + 8 * chunk_indices
    chunks = (
        uint64_view[chunk_starts]
        & _LOW_BYTE_MASKS[
            np.minimum(np.repeat(ends[long_spans], n_tail_chunks) - chunk_starts, 8)
        ]
    )
    tail_hashes = np.add.reduceat(
        mix64(chunks + chunk_indices.astype(np.uint64) * _HASH_MULTIPLIER),
        counts_to_offsets(n_tail_chunks)[:-1],
    )
    keys[long_spans] = combine_hashes(keys[long_spans], tail_hashes)
    return keys


class Words(NamedTuple):
    """The words of a batch of texts, stored in order as flat arrays."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray  # byte offset of each word in ``data``
    ends: np.ndarray
    first: np.ndarray  # index of each text's first word
    counts: np.ndarray  # words per text

    def keys(self) -> np.ndarray:
        """Return the hash of each word."""
        return hash_byte_spans(self.data, self.starts, self.ends)

    def ngram_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first word index and the text index of every n-gram of ``width`` words within a single text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.first, counts), counts_to_group_ids(counts)


def split_words(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Words:
    """Split texts into words on the ASCII ``separators``."""
    data, offsets = to_utf8_buffers(texts)
    lookup_table = bytes(byte not in separators for byte in range(256))
    is_word_byte = np.frombuffer(data.tobytes().translate(lookup_table), bool)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    word_offsets = np.searchsorted(starts, offsets)
    return Words(data, offsets, starts, ends, word_offsets[:-1], np.diff(word_offsets))


def slice_batches(
    batches: Iterable[pa.RecordBatch], text_bytes: int = 2**20
) -> Iterator[pa.RecordBatch]:
    """Split batches evenly into slices of about ``text_bytes`` of ``text``, to bound the size of derived arrays."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            + text_bytes // ROWS_PER_SLICE
            + 1
        )
        offsets = counts_to_offsets(sizes)
        for start, count in zip(
            *find_runs(offsets[:-1] * round(offsets[-1] / text_bytes) // offsets[-1])
        ):
            yield batch.slice(start, count)
