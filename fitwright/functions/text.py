"""Text analysis as column expressions.

Tokenising and lower-casing run in the JVM. Only stemming runs in Python, on slices of Arrow batches, and each distinct
word is stemmed once per slice. None of these expressions shuffles, so they also work on streaming DataFrames.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from fitwright.functions.porter import stem
from fitwright.parallelism import sliced_udf

# Sentence punctuation, which does not contribute to a message's meaning.
IGNORED_TOKENS = ("?", "!", ".", ",")
# English contraction suffixes, split into separate tokens at the end of a word.
CONTRACTIONS = ("n't", "'s", "'re", "'ve", "'ll", "'d", "'m")

_WORD = r"[\p{L}\p{N}_]"
# Java regex lookbehind counts UTF-16 code units, and a letter outside the Basic Multilingual Plane takes two.
_WORD_LOOKBEHIND = _WORD + "{1,2}"
_TOKEN = "|".join(
    [
        rf"(?<={_WORD_LOOKBEHIND})(?i:{'|'.join(CONTRACTIONS)})(?!{_WORD})",
        rf"{_WORD}+?(?=(?i:n't)?(?!{_WORD}))",
        r"\P{IsWhite_Space}",
    ]
)
_NEGATION = rf"n't(?<={_WORD_LOOKBEHIND}n't)(?!{_WORD})"

# Common words recur in every slice. Only short words are cached, to bound the cache's memory use.
_STEM_CACHE: dict[str, str] = {}
_MAX_STEM_CACHE_SIZE = 2**17
_MAX_CACHED_WORD_LENGTH = 32


def _null_to_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def tokens(text: Column | str) -> Column:
    """Split text into words, contraction suffixes and other single non-whitespace characters, in order and verbatim."""
    return regexp_extract_all(_null_to_empty(text), lit(_TOKEN), 0)


def clean_tokens(text: Column | str) -> Column:
    """Return lower-cased tokens, excluding sentence punctuation."""
    return transform(
        F.filter(tokens(text), lambda token: ~token.isin(*IGNORED_TOKENS)), lower
    )


def words(text: Column | str) -> Column:
    """Extract runs of letters, numbers and underscores from the lower-cased text."""
    return regexp_extract_all(lower(_null_to_empty(text)), lit(f"{_WORD}+"), 0)


def _cached_stem(word: str) -> str:
    if (stemmed := _STEM_CACHE.get(word)) is None:
        stemmed = stem(word)
        if (
            len(word) <= _MAX_CACHED_WORD_LENGTH
            and len(_STEM_CACHE) < _MAX_STEM_CACHE_SIZE
        ):
            _STEM_CACHE[word] = stemmed
    return stemmed


def _dictionary_encode_stems(lists: pa.ListArray) -> tuple[np.ndarray, pa.Array]:
    """Stem all words in a batch and return their dictionary indices and the dictionary of distinct stems."""
    encoded = lists.flatten().dictionary_encode()
    stemmed = pa.array(
        map(_cached_stem, encoded.dictionary.to_pylist()), pa.string()
    ).dictionary_encode()
    return stemmed.indices.to_numpy()[encoded.indices.to_numpy()], stemmed.dictionary


def _offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())


def _stem_lists(lists: pa.Array) -> pa.Array:
    stem_ids, vocab = _dictionary_encode_stems(lists)
    return pa.ListArray.from_arrays(
        _offsets(lists.value_lengths().fill_null(0).to_numpy()), vocab.take(stem_ids)
    )


def _count_terms(lists: pa.Array) -> pa.Array:
    stem_ids, vocab = _dictionary_encode_stems(lists)
    row_ids = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
    is_term = (pc.utf8_length(vocab).to_numpy() > 1)[stem_ids]
    packed_keys, counts = np.unique(
        (row_ids[is_term] << 32) + stem_ids[is_term], return_counts=True
    )
    entries = pa.StructArray.from_arrays(
        [vocab.take(packed_keys & 0xFFFFFFFF), counts], ["term", "occurrences"]
    )
    return pa.ListArray.from_arrays(
        _offsets(np.bincount(packed_keys >> 32, minlength=len(lists))), entries
    )


def stems(word_array: Column | str) -> Column:
    """Return the Porter stem of every lower-case word in an array."""
    return sliced_udf(_stem_lists, "array<string>")(word_array)


def term_counts(text: Column | str) -> Column:
    """Return the distinct terms of a text with their counts, as ``array<struct<term, occurrences>>``.

    Terms are the stems of the lower-cased words, excluding the n't suffix and single-character stems.
    """
    normalized_text = regexp_replace(lower(_null_to_empty(text)), _NEGATION, "")
    count_udf = sliced_udf(
        _count_terms, "array<struct<term: string, occurrences: bigint>>"
    )
    # Mark the UDF nondeterministic, or Spark copies it into the filter it infers before an explode and runs it twice.
    return count_udf.asNondeterministic()(
        regexp_extract_all(normalized_text, lit(f"{_WORD}+"), 0)
    )
