"""Recompression (Jeż, 2015): rounds of run and pair compression that parse identical passages consistently.

A symbol's name is a hash of its content, and its bits determine whether it is a left or right symbol in each pairing
step. Every task therefore assigns the same names without sharing a dictionary. Whether a symbol is created depends only
on a short context around it. Two identical windows thus contain the same symbols at the same offsets, regardless of the
surrounding text, provided that the contexts of those symbols lie inside the windows.
"""

from collections.abc import Iterator
from itertools import count
from typing import NamedTuple

import numpy as np

from fitwright.llm.words import combine_hashes, find_runs

_PAIRINGS_PER_ROUND = 3
_OUT_OF_BOUNDS = 2**40


class Symbols(NamedTuple):
    """Symbols that each span ``lengths`` words and are determined by the context words in [``low``, ``high``)."""

    names: np.ndarray
    lengths: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _words_to_symbols(keys: np.ndarray) -> Symbols:
    positions = np.arange(len(keys))
    return Symbols(keys, np.ones(len(keys), np.int64), positions, positions + 1)


def _compress_runs(symbols: Symbols) -> tuple[Symbols, np.ndarray]:
    """Replace each run of equal symbols with a new symbol. Its context includes both neighbours, which delimit it."""
    starts, repeats = find_runs(symbols.names)
    names = symbols.names[starts]
    new_indices = np.flatnonzero(repeats > 1)
    names[new_indices] = combine_hashes(names[new_indices], repeats[new_indices])
    low = np.append(-_OUT_OF_BOUNDS, symbols.low)[starts]
    high = np.append(symbols.high, _OUT_OF_BOUNDS)[starts + repeats]
    return Symbols(names, symbols.lengths[starts] * repeats, low, high), new_indices


def _compress_pairs(symbols: Symbols, bit: int) -> tuple[Symbols, np.ndarray]:
    """Replace each adjacent left-right pair with a new symbol. A symbol's context grows only on its pairing side."""
    is_left = (symbols.names >> np.uint64(bit % 64) & np.uint64(1)).astype(bool)
    is_pair_end = np.zeros(len(is_left) + 1, bool)
    is_pair_end[1:-1] = is_left[:-1] & ~is_left[1:]
    starts = np.flatnonzero(~is_pair_end[:-1])
    names = symbols.names[starts]
    lengths = symbols.lengths[starts]
    new_indices = np.flatnonzero(is_pair_end[starts + 1])
    right_indices = starts[new_indices] + 1
    names[new_indices] = combine_hashes(
        names[new_indices], symbols.names[right_indices]
    )
    lengths[new_indices] += symbols.lengths[right_indices]
    context_ends = starts + is_left[starts]
    low = np.append(-_OUT_OF_BOUNDS, symbols.low)[context_ends]
    high = np.append(symbols.high, _OUT_OF_BOUNDS)[context_ends]
    return Symbols(names, lengths, low, high), new_indices


def interior_symbols(keys: np.ndarray, window: int) -> Iterator[Symbols]:
    """Recompress a sequence of word keys, and yield each step's new symbols whose context fits in a window."""
    symbols = _words_to_symbols(keys)
    for step in count():
        symbols, new_indices = (
            _compress_pairs(symbols, step)
            if step % (_PAIRINGS_PER_ROUND + 1)
            else _compress_runs(symbols)
        )
        fits_window = symbols.high - symbols.low <= window
        yield Symbols(
            *(column[new_indices[fits_window[new_indices]]] for column in symbols)
        )
        if not fits_window.any():
            return


def anchors(keys: np.ndarray, window: int) -> tuple[np.ndarray, Symbols]:
    """Return the anchor index for the window starting at each word, and the symbols those indices refer to.

    The anchor is the longest symbol whose context lies in the window, falling back to the window's first word.
    Identical windows at different positions have distinct anchors with the same name, context and relative offset.
    """
    symbols = Symbols(*map(np.concatenate, zip(*interior_symbols(keys, window))))
    # Cap the length: beyond a few words, longer symbols are no rarer. Ties go to the rightmost symbol, which covers
    # the most subsequent windows.
    order = np.argsort(
        np.minimum(symbols.lengths, max(window // 5, 2)) * len(keys) + symbols.low,
        kind="stable",
    )
    first_window = np.maximum(symbols.high[order] - window, 0)
    last_window = symbols.low[order]

    # Reverse sparse table: cover each symbol's windows with two overlapping power-of-two blocks, then propagate the
    # maximum down to single windows.
    levels = np.log2(last_window - first_window + 1).astype(np.int64)
    max_rank = np.full((int(window).bit_length(), len(keys)), -1)
    for start in first_window, last_window + 1 - (1 << levels):
        np.maximum.at(
            max_rank.ravel(), levels * len(keys) + start, np.arange(len(order))
        )
    for level in range(len(max_rank) - 1, 0, -1):
        half = 1 << (level - 1)
        np.maximum(max_rank[level - 1], max_rank[level], out=max_rank[level - 1])
        np.maximum(
            max_rank[level - 1, half:],
            max_rank[level, :-half],
            out=max_rank[level - 1, half:],
        )
    anchor_indices = np.where(
        max_rank[0] < 0, len(order) + np.arange(len(keys)), max_rank[0]
    )
    return anchor_indices, Symbols(
        *(
            np.concatenate([compressed[order], raw])
            for compressed, raw in zip(symbols, _words_to_symbols(keys))
        )
    )
