"""Tokenize texts with a byte-level BPE vocabulary in the ``.tiktoken`` format."""

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitwright.llm.frames import select_texts
from fitwright.llm.words import (
    to_list_array,
    counts_to_offsets,
    concat_ranges,
    slice_batches,
    from_utf8_buffers,
    to_utf8_buffers,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"
MAX_VOCABULARY_BYTES = 64 * 2**20
# The vocabulary's pre-tokenization pattern, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pre-token that SPLIT_PATTERN produces for a very long whitespace run. Matching it in tiktoken would overflow the
# stack.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_SPACE = re.compile(f"(?<![{_SPACE}])([{_SPACE}]{{10000,}})(?![^{_SPACE}])")


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return ``doc_id`` and ``n_tokens`` for each row. Null or empty texts have 0 tokens; long texts are encoded whole.

    ``vocabulary`` is a file path on the driver; the default is ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``.
    """
    return _tokenize(docs, vocabulary, with_ids=False)


def tokenize(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return the same columns as ``count_tokens``, plus the token ids as ``tokens``."""
    return _tokenize(docs, vocabulary, with_ids=True)


def read_vocabulary(vocabulary: str | None = None) -> bytes:
    """Read a vocabulary file after checking that it is small enough to broadcast."""
    path = Path(vocabulary or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    if path.stat().st_size > MAX_VOCABULARY_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary.")
    return path.read_bytes()


def padding_id(vocabulary: str | None = None) -> int:
    """Return the padding token id: the largest id in the vocabulary plus one."""
    return max(map(int, read_vocabulary(vocabulary).split()[1::2])) + 1


def _build_encoder(vocabulary_bytes: bytes) -> Callable[[str], list[int]]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, vocabulary_bytes.splitlines())
    }

    @cache
    def get_encoder(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding(
            "own", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    default_encoder = get_encoder(SPLIT_PATTERN)

    def encode(text: str) -> list[int]:
        if len(text) < 10_000:
            return default_encoder(text)
        parts = enumerate(_LONG_SPACE.split(text))
        return list(
            chain.from_iterable(
                (get_encoder("(?s).+") if index % 2 else default_encoder)(part)
                for index, part in parts
            )
        )

    return encode


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts before each space adjacent to a visible ASCII character, where ``SPLIT_PATTERN`` always splits too.

    Returns the distinct words, the dictionary index of each word, and the offsets of each text's words.
    """
    data, offsets = to_utf8_buffers(texts)
    is_visible = (data > ord(" ")) & (data < 0x7F)
    boundaries = np.zeros(len(data) + 1, bool)
    boundaries[1:-2] = (data[1:-1] == ord(" ")) & (is_visible[:-2] | is_visible[2:])
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    words = from_utf8_buffers(data, boundaries).dictionary_encode()
    return (
        words.dictionary.to_numpy(zero_copy_only=False),
        words.indices.to_numpy(),
        np.searchsorted(boundaries, offsets),
    )


def _tokenize(docs: DataFrame, vocabulary: str | None, with_ids: bool) -> DataFrame:
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(
        read_vocabulary(vocabulary)
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _build_encoder(broadcast_vocabulary.value)
        for batch in slice_batches(batches, 4 * 2**20):
            distinct_words, word_indices, word_offsets = _distinct_words(batch["text"])
            encoded = (
                list(map(encode, distinct_words))
                if with_ids
                else map(encode, distinct_words)
            )
            sizes = np.fromiter(map(len, encoded), np.int64)
            result = {
                "doc_id": batch["doc_id"],
                "n_tokens": np.diff(
                    counts_to_offsets(sizes[word_indices])[word_offsets]
                ),
            }
            if with_ids:
                token_ids = np.fromiter(chain.from_iterable(encoded), np.int32)
                result["tokens"] = to_list_array(
                    result["n_tokens"],
                    token_ids[
                        concat_ranges(
                            counts_to_offsets(sizes)[word_indices], sizes[word_indices]
                        )
                    ],
                )
            yield pa.record_batch(result)

    schema = "doc_id bigint, n_tokens bigint"
    return select_texts(docs).mapInArrow(
        encode_batches, f"{schema}, tokens array<int>" if with_ids else schema
    )
