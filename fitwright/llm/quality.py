"""A quality classifier: gradient-boosted trees over character, word, line and repetition statistics of a text."""

import string
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, xxhash64

from fitwright.llm.boosting import BoostedTrees, fit_boosted_trees
from fitwright.llm.frames import select_texts
from fitwright.llm.words import (
    ROWS_PER_SLICE,
    ngram_keys,
    counts_to_group_ids,
    find_runs,
    slice_batches,
    split_words,
)

_CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "white_space": string.whitespace,
    "full_stops": ".",
    "commas": ",;:",
    "exclamations": "!?",
    "markup": "<>{}[]=/\\_",
    "symbols": "#$%&*+@^`|~",
}
STATISTICS = (
    "n_words",
    "word_bytes",
    "line_words",
    *_CHARACTER_CLASSES,
    "short_words",
    "long_words",
    "letterless_starts",
    "stuttered_words",
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
    "commonest_trigram",
    "repeated_lines",
    "finished_lines",
)


def document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the ``STATISTICS`` columns for every row, without a shuffle.

    All statistics except the first three are ratios, and all are 0 for a null or empty text. Duplicate rows are
    preserved, and empty input returns no rows.
    """

    def compute_batch_statistics(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            stats = _compute_statistics(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"]}
                | {name: stats[name].astype("f4") for name in STATISTICS}
            )

    return select_texts(docs).mapInArrow(
        compute_batch_statistics,
        ", ".join(["doc_id bigint", *(f"{name} float" for name in STATISTICS)]),
    )


def fit_quality_model(
    statistics: DataFrame,
    labels: DataFrame,
    max_training_rows: int = 100_000,
    n_trees: int = 60,
    depth: int = 4,
    rate: float = 0.15,
) -> BoostedTrees:
    """Fit a model to ``labels`` (``doc_id``, ``quality``: 0 or 1), sampling at most ``max_training_rows`` documents.

    Sampling is hash-based and deterministic. Other label values and null ids are ignored, and multiple labels for one
    document are averaged. With no labelled documents, the model always predicts 0.5.
    """
    labels = labels.select("doc_id", col("quality").cast("double")).filter(
        "quality IN (0, 1)"
    )
    labels = labels.groupBy("doc_id").agg(avg("quality").alias("quality"))
    labelled = statistics.select("doc_id", *STATISTICS).join(labels, "doc_id")
    hashed = labelled.withColumn("draw", xxhash64("doc_id", *STATISTICS))
    # Downsample first so that each task does not send a full-size sample to the global limit.
    fraction = min(2 * max_training_rows / max(labelled.count(), 1), 1.0)
    sample = (
        hashed.filter(col("draw") / 2.0**64 + 0.5 <= fraction)
        .orderBy("draw")
        .limit(max_training_rows)
        .toArrow()
    )
    return fit_boosted_trees(
        _to_feature_matrix(sample), sample["quality"].to_numpy(), n_trees, depth, rate
    )


def score_quality(statistics: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of label 1, for every row of ``document_statistics``.

    Null and empty texts are also scored, duplicate rows get the same score, and empty input returns no rows.
    """

    def score_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": model.probability(_to_feature_matrix(batch)),
                }
            )

    return statistics.select("doc_id", *STATISTICS).mapInArrow(
        score_batches, "doc_id bigint, score double"
    )


def _to_feature_matrix(statistics: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.column_stack([statistics[name].to_numpy() for name in STATISTICS]).astype(
        float
    )


def _repetition_ratios(
    keys: np.ndarray, text_ids: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of keys that repeat an earlier key and the relative frequency of the top key."""
    key_bits = 64 - ROWS_PER_SLICE.bit_length()
    packed_keys = np.sort(
        text_ids.astype(np.uint64) << np.uint64(key_bits)
        | keys >> np.uint64(64 - key_bits)
    )
    run_starts, run_lengths = find_runs(packed_keys)
    max_counts = np.zeros(n_texts, np.int64)
    totals = np.maximum(np.bincount(text_ids, minlength=n_texts), 1)
    np.maximum.at(max_counts, text_ids[run_starts], run_lengths)
    return (
        np.bincount(text_ids[run_starts], run_lengths - 1, n_texts) / totals,
        max_counts / totals,
    )


def _compute_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    lines = split_words(texts, b"\r\n")
    n_texts = len(texts)
    keys = words.keys()
    word_lengths = words.ends - words.starts
    text_ids = counts_to_group_ids(words.counts)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, n_texts) / np.maximum(words.counts, 1)

    n_bytes = np.diff(words.text_offsets)
    n_classes = len(_CHARACTER_CLASSES) + 1
    byte_to_class = np.full(256, n_classes - 1, np.uint8)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values()):
        byte_to_class[list(characters.encode())] = class_id
    bins = (
        np.repeat(np.arange(n_texts) * n_classes, n_bytes) + byte_to_class[words.data]
    )
    class_ratios = np.bincount(bins, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    ).T / np.maximum(n_bytes, 1)

    is_letter = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])
    repeats_previous = np.ones(len(keys), bool)
    repeats_previous[find_runs(keys, text_ids)[0]] = False
    line_text_ids = counts_to_group_ids(lines.counts)
    ends_sentence = np.isin(lines.data[lines.ends - 1], list(b'.!?"'))
    stats = dict(zip(_CHARACTER_CLASSES, class_ratios)) | {
        "n_words": words.counts,
        "word_bytes": mean_over_words(word_lengths),
        "line_words": words.counts / np.maximum(lines.counts, 1),
        "short_words": mean_over_words(word_lengths <= 3),
        "long_words": mean_over_words(word_lengths > 20),
        "letterless_starts": mean_over_words(~is_letter[words.data[words.starts]]),
        "stuttered_words": mean_over_words(repeats_previous),
        "repeated_lines": _repetition_ratios(lines.keys(), line_text_ids, n_texts)[0],
        "finished_lines": np.bincount(line_text_ids, ends_sentence, n_texts)
        / np.maximum(lines.counts, 1),
    }
    stats["repeated_words"], stats["commonest_word"] = _repetition_ratios(
        keys, text_ids, n_texts
    )
    starts, trigram_text_ids = words.ngram_starts(3)
    trigrams = ngram_keys(keys, 3)[starts]
    stats["repeated_trigrams"], stats["commonest_trigram"] = _repetition_ratios(
        trigrams, trigram_text_ids, n_texts
    )
    return stats
