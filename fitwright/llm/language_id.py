"""Language identification for documents and for spans within mixed-language documents.

A word is a run of letters in a single script, and its candidate languages are limited to those that use that script.
Each word is scored per language from its hashed character n-grams. Viterbi decoding then labels all words of a text
jointly, with a penalty for each language switch.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from fitwright.llm.frames import carried, select_texts, unpack_passthrough_columns
from fitwright.llm.words import (
    to_list_array,
    mix64,
    counts_to_offsets,
    counts_to_group_ids,
    concat_ranges,
    find_runs,
    slice_batches,
    hash_byte_spans,
)

UNDETERMINED = "und"
# With the fixed number of hashed features, this caps the model size at 128 MB.
MAX_LANGUAGES = 256
FEATURE_BITS = 17

# Unicode blocks for each script. Letters outside these blocks share one catch-all script.
SCRIPTS = {
    "Latin": (
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0xA720, 0xA7FF),
        (0xFB00, 0xFB06),
        (0xFF21, 0xFF5A),
    ),
    "Greek": ((0x0370, 0x03FF), (0x1F00, 0x1FFF)),
    "Cyrillic": ((0x0400, 0x052F), (0xA640, 0xA69F)),
    "Armenian": ((0x0530, 0x058F),),
    "Hebrew": ((0x0590, 0x05FF),),
    "Arabic": ((0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)),
    "Devanagari": ((0x0900, 0x097F),),
    "Bengali": ((0x0980, 0x09FF),),
    "Gurmukhi": ((0x0A00, 0x0A7F),),
    "Gujarati": ((0x0A80, 0x0AFF),),
    "Oriya": ((0x0B00, 0x0B7F),),
    "Tamil": ((0x0B80, 0x0BFF),),
    "Telugu": ((0x0C00, 0x0C7F),),
    "Kannada": ((0x0C80, 0x0CFF),),
    "Malayalam": ((0x0D00, 0x0D7F),),
    "Sinhala": ((0x0D80, 0x0DFF),),
    "Thai": ((0x0E00, 0x0E7F),),
    "Lao": ((0x0E80, 0x0EFF),),
    "Tibetan": ((0x0F00, 0x0FFF),),
    "Myanmar": ((0x1000, 0x109F),),
    "Georgian": ((0x10A0, 0x10FF),),
    "Hangul": ((0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)),
    "Ethiopic": ((0x1200, 0x139F),),
    "Khmer": ((0x1780, 0x17FF),),
    "Kana": ((0x3040, 0x30FF), (0xFF66, 0xFF9F)),
    "Han": ((0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)),
}

_N_CODE_POINTS = 0x110000
_N_SCRIPTS = len(SCRIPTS) + 2
_MAX_NGRAM_LENGTH = 4
_MIN_SCRIPT_FRACTION = 0.05
_SMOOTHING = 0.01
# Clip word scores so that a single word cannot outweigh the switch penalty, unless its script excludes the language.
_WORST_SCORE, _RULED_OUT = -6.0, -1e4
_SLICE_BYTES = 2 * 2**20
_SPAN_SCHEMA = "struct<start: bigint, end: bigint, lang: string, confidence: double>"
_RESULT_SCHEMA = f"lang_pred string, score double, spans array<{_SPAN_SCHEMA}>"


class LanguageModel(NamedTuple):
    """Fitted language ID model. Languages are sorted by descending frequency, and ties go to the most frequent."""

    languages: tuple[str, ...]
    weights: np.ndarray  # log probabilities, indexed by feature and language
    writes_in: np.ndarray  # script usage mask, indexed by script and language


class _WordFeatures(NamedTuple):
    starts: np.ndarray  # code point offset of each word within its text
    sizes: np.ndarray
    owners: np.ndarray
    types: np.ndarray  # index of each word among the distinct words
    scripts: np.ndarray  # script ID of each distinct word
    features: np.ndarray  # concatenated feature IDs of the distinct words
    n_features: np.ndarray


def fit_language_model(examples: DataFrame) -> LanguageModel:
    """Fit a model on the ``text`` of rows with a non-null ``lang``. If there are none, the model has no languages."""
    examples = examples.selectExpr(
        "string(lang) lang", "coalesce(string(text), '') text"
    ).filter("lang IS NOT NULL")
    lang_counts = (
        examples.groupBy("lang")
        .count()
        .orderBy(desc("count"), "lang")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    languages = tuple(row.lang for row in lang_counts)
    n_features = 2**FEATURE_BITS

    def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        script_lookup, totals = _script_table(), {}
        for batch in slice_batches(batches, _SLICE_BYTES):
            for lang in batch["lang"].unique():
                words = _extract_word_features(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), script_lookup
                )
                occurrences = np.repeat(np.bincount(words.types), words.n_features)
                letter_counts = np.bincount(
                    words.scripts[words.types], words.sizes, _N_SCRIPTS
                )
                feature_counts = np.concatenate(
                    [
                        np.bincount(words.features, occurrences, n_features),
                        letter_counts,
                    ]
                )
                totals[lang.as_py()] = totals.get(lang.as_py(), 0) + feature_counts
        for lang, feature_counts in totals.items():
            indices = np.flatnonzero(feature_counts)
            yield pa.record_batch(
                {
                    "cell": indices * len(languages) + languages.index(lang),
                    "count": feature_counts[indices],
                }
            )

    cells = examples.mapInArrow(count_features, "cell bigint, count double").groupBy(
        "cell"
    )
    cells = cells.agg(F.sum("count").cast("float").alias("count")).toArrow()
    counts = np.zeros((n_features + _N_SCRIPTS, len(languages)), np.float32)
    counts.ravel()[cells["cell"].to_numpy()] = cells["count"].to_numpy()
    feature_probs, script_fractions = (
        part / np.maximum(part.sum(axis=0), 1)
        for part in np.split(counts, [n_features])
    )
    background_probs = (
        feature_probs.sum(axis=1, keepdims=True) / max(len(languages), 1)
        + 1 / n_features
    )
    return LanguageModel(
        languages,
        np.log(feature_probs + _SMOOTHING * background_probs),
        script_fractions >= _MIN_SCRIPT_FRACTION,
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    switch_penalty: float = 12.0,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Predict the language and language spans of each document without a shuffle.

    Returns ``doc_id``, the ``keep`` columns, ``lang_pred``, ``score`` and ``spans``. Each span has code point offsets
    ``start`` and ``end`` (exclusive), a ``lang`` and a ``confidence``. ``lang_pred`` is the language with the highest
    confidence-weighted letter count, and ``score`` is that count as a fraction of all letters.

    Null texts and texts without letters are labeled ``und`` with score 0, as are all texts if the model has no
    languages. Letters in a script unknown to the model count toward no language, so a text with only such letters gets
    the most frequent language and score 0. Duplicate rows are preserved, and empty input returns no rows.
    """
    # Broadcast a plain tuple so that executors without this package can unpickle the model.
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def predict_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        script_lookup = _script_table()
        local_model = LanguageModel(*broadcast_model.value)
        for batch in slice_batches(batches, _SLICE_BYTES):
            predictions = _label(
                _extract_word_features(batch["text"], script_lookup),
                len(batch),
                local_model,
                switch_penalty,
            )
            yield pa.record_batch({"carried": batch["carried"]} | predictions)

    texts = select_texts(docs, carried(keep)).drop("doc_id")
    return unpack_passthrough_columns(
        texts.mapInArrow(
            predict_batches,
            f"{texts.select('carried').schema.toDDL()}, {_RESULT_SCHEMA}",
        )
    )


def viterbi(
    scores: np.ndarray, word_ids: np.ndarray, counts: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the language index of each word along the highest-scoring path through its text.

    Texts are concatenated, with their word counts in ``counts``. Word i has emission scores ``scores[word_ids[i]]``.
    Decoding is vectorized across texts, one word per step. Texts are sorted longest first, so the active ones always
    form a prefix.
    """
    longest_first = np.argsort(-counts, kind="stable")
    n_active = np.searchsorted(
        -counts[longest_first], -np.arange(counts.max(initial=0))
    )
    step_order = counts_to_offsets(counts)[longest_first][
        concat_ranges(0, n_active)
    ] + counts_to_group_ids(n_active)
    offsets = counts_to_offsets(n_active).tolist()
    steps = [
        (slice(start, end), end - start) for start, end in zip(offsets, offsets[1:])
    ]

    word_ids = word_ids[step_order]
    text_indices = np.arange(len(counts))
    path_scores = np.zeros((len(counts), scores.shape[1]))
    best_prev_state = np.empty(len(word_ids), np.intp)
    same_state = np.empty((len(word_ids), scores.shape[1]), bool)
    for step, size in steps:
        active_scores = path_scores[:size]
        switch_scores = (
            active_scores[
                text_indices[:size],
                active_scores.argmax(axis=1, out=best_prev_state[step]),
                None,
            ]
            - penalty
        )
        np.greater_equal(active_scores, switch_scores, out=same_state[step])
        np.maximum(active_scores, switch_scores, out=active_scores)
        active_scores += scores.take(word_ids[step], axis=0)

    current_states = path_scores.argmax(axis=1)
    labels = np.empty(len(word_ids), np.intp)
    for step, size in reversed(steps):
        labels[step_order[step]] = state = current_states[:size]
        current_states[:size] = np.where(
            same_state[step][text_indices[:size], state], state, best_prev_state[step]
        )
    return labels


def _script_table() -> np.ndarray:
    """Build a lookup table from code point to script ID. IDs start at 1, and non-letters map to 0."""
    table = np.full(_N_CODE_POINTS, _N_SCRIPTS - 1, np.uint8)
    for script_id, blocks in enumerate(SCRIPTS.values(), 1):
        for first, last in blocks:
            table[first : last + 1] = script_id
    return table * np.strings.isalpha(
        np.arange(_N_CODE_POINTS, dtype=np.uint32).view("U1")
    )


def _extract_word_features(texts: pa.Array, script_lookup: np.ndarray) -> _WordFeatures:
    """Tokenize texts and hash the character n-grams of each distinct word, padded with a space on each side."""
    lowercased = pc.utf8_lower(texts).to_pylist()
    text_offsets = counts_to_offsets(np.array([len(text) + 1 for text in lowercased]))
    code_points = np.frombuffer(
        (" ".join(lowercased) + " ").encode("utf-32-le"), np.uint32
    )
    scripts = script_lookup[code_points]
    starts, sizes = find_runs(scripts)
    starts, sizes = starts[scripts[starts] > 0], sizes[scripts[starts] > 0]
    text_indices = counts_to_group_ids(np.diff(np.searchsorted(starts, text_offsets)))

    encoded = pa.array(
        hash_byte_spans(code_points.view(np.uint8), 4 * starts, 4 * (starts + sizes))
    ).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    representatives = np.empty(len(encoded.dictionary), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))

    padded_sizes = sizes[representatives] + 2
    chars = code_points[
        concat_ranges(starts[representatives] - 1, padded_sizes)
    ].astype(np.uint64)
    word_offsets = counts_to_offsets(padded_sizes)
    chars[word_offsets[:-1]] = chars[word_offsets[1:] - 1] = ord(" ")
    hashes = np.zeros(len(chars), np.uint64)
    features = np.empty((len(chars), _MAX_NGRAM_LENGTH), np.int32)
    for shift in range(_MAX_NGRAM_LENGTH):
        hashes = mix64(hashes + np.roll(chars, -shift))
        features[:, shift] = hashes >> np.uint64(64 - FEATURE_BITS)
    in_bounds = (np.repeat(word_offsets[1:], padded_sizes) - np.arange(len(chars)))[
        :, None
    ] > np.arange(_MAX_NGRAM_LENGTH)
    n_features = np.maximum(
        padded_sizes[:, None] - np.arange(_MAX_NGRAM_LENGTH), 0
    ).sum(axis=1)
    return _WordFeatures(
        starts - text_offsets[text_indices],
        sizes,
        text_indices,
        word_ids,
        scripts[starts[representatives]],
        features[in_bounds],
        n_features,
    )


def _score_words(words: _WordFeatures, model: LanguageModel) -> np.ndarray:
    """Score each distinct word per language, normalized so that the best candidate scores 0."""
    feature_starts = counts_to_offsets(words.n_features)[:-1]
    scores = np.column_stack(
        [
            np.add.reduceat(weights[words.features], feature_starts)
            for weights in model.weights.T
        ]
    )
    is_candidate = (model.writes_in | ~model.writes_in.any(axis=1, keepdims=True))[
        words.scripts
    ]
    scores -= np.where(is_candidate, scores, -np.inf).max(axis=1, keepdims=True)
    # Scale the scores down because overlapping n-grams of each length count the same letters repeatedly.
    return np.where(
        is_candidate, np.maximum(scores / _MAX_NGRAM_LENGTH, _WORST_SCORE), _RULED_OUT
    ).astype(float)


def _label(
    words: _WordFeatures, n_texts: int, model: LanguageModel, penalty: float
) -> dict[str, pa.Array]:
    if not model.languages:
        model = LanguageModel(
            (UNDETERMINED,),
            np.zeros((2**FEATURE_BITS, 1)),
            np.zeros((_N_SCRIPTS, 1), bool),
        )
    scores = _score_words(words, model)
    word_counts = np.bincount(words.owners, minlength=n_texts)
    labels = viterbi(scores, words.types, word_counts, penalty)

    first_word, span_sizes = find_runs(labels, words.owners)
    langs = labels[first_word]
    text_indices = words.owners[first_word]
    last_word = first_word + span_sizes - 1
    span_scores = np.column_stack(
        [np.add.reduceat(column[words.types], first_word) for column in scores.T]
    )
    exp_scores = np.exp(span_scores - span_scores.max(axis=1, keepdims=True))
    confidence = exp_scores[np.arange(len(first_word)), langs] / exp_scores.sum(axis=1)

    known_letter_counts = (
        words.sizes * model.writes_in.any(axis=1)[words.scripts][words.types]
    )
    lang_fractions = np.zeros((n_texts, len(model.languages)))
    np.add.at(
        lang_fractions,
        (text_indices, langs),
        confidence * np.add.reduceat(known_letter_counts, first_word),
    )
    lang_fractions /= np.maximum(np.bincount(words.owners, words.sizes, n_texts), 1)[
        :, None
    ]

    lang_names = pa.array([*model.languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [
            words.starts[first_word],
            words.starts[last_word] + words.sizes[last_word],
            lang_names.take(langs),
            confidence,
        ],
        ["start", "end", "lang", "confidence"],
    )
    return {
        "lang_pred": lang_names.take(
            np.where(
                word_counts > 0, lang_fractions.argmax(axis=1), len(model.languages)
            )
        ),
        "score": np.minimum(lang_fractions.max(axis=1), 1.0),
        "spans": to_list_array(np.bincount(text_indices, minlength=n_texts), spans),
    }
