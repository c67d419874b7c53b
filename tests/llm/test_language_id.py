import zlib
from functools import cache
from itertools import groupby, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.llm import language_id
from fitwright.llm.jobs import language_predictions
from fitwright.llm.language_id import fit_language_model, identify_languages, viterbi
from fitwright.llm.words import mix64
from tests.llm.corpus import EDGE_CASE_ROWS, random_words, table, vocabulary

EXAMPLES_SCHEMA = "lang string, text string"
# Synthetic languages: two in Latin script and one in Cyrillic.
LETTERS = {"aa": "aeiklmnpst", "bb": "eouüchrstwz", "cc": "абвгдежзик"}
LANGUAGES = {lang: vocabulary(letters, 300) for lang, letters in LETTERS.items()}


def generate_text(lang, seed, n_words) -> str:
    return " ".join(random_words(seed, n_words, LANGUAGES[lang]))


@pytest.fixture(scope="module")
def model(spark):
    examples = [
        (lang, generate_text(lang, seed, 200))
        for lang in LANGUAGES
        for seed in range(10)
    ]
    examples += [("bb", ""), ("bb", "42"), ("cc", None), (None, "unlabelled")]
    return fit_language_model(table(spark, examples, EXAMPLES_SCHEMA))


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 5), max_size=4), st.integers(0, 6), st.integers(0, 2**32)
)
def test_viterbi_finds_optimal_path(counts, penalty, seed):
    rng = np.random.default_rng(seed)
    counts = np.array(counts, np.int64)
    scores = -rng.integers(0, 6, (5, 3)).astype(float)
    word_ids = rng.integers(0, 5, counts.sum())

    def score_path(words, path):
        return scores[words, path].sum() - penalty * np.count_nonzero(np.diff(path))

    labels = viterbi(scores, word_ids, counts, penalty)
    for words, path in zip(
        np.split(word_ids, counts.cumsum()), np.split(labels, counts.cumsum())
    ):
        all_paths = product(range(3), repeat=len(words))
        assert score_path(words, path) == max(
            score_path(words, np.array(candidate, int)) for candidate in all_paths
        )


def test_splits_mixed_language_text_into_spans(spark, model):
    parts = [
        generate_text("aa", 1, 30),
        generate_text("bb", 2, 90).upper(),
        generate_text("cc", 3, 1),
    ]
    loanword_text = f"{generate_text('aa', 4, 20)} {generate_text('bb', 5, 1)} {generate_text('aa', 6, 20)}"
    text = "😀 " + " — ".join(parts)
    mixed_row, loanword_row = sorted(
        identify_languages(
            table(spark, [(1, text), (2, loanword_text)]), model
        ).collect()
    )
    assert [
        (span.lang, text[span.start : span.end]) for span in mixed_row.spans
    ] == list(zip(LANGUAGES, parts))
    assert (mixed_row.lang_pred, mixed_row.score) == (
        "bb",
        pytest.approx(0.75, abs=0.05),
    )
    assert [span.lang for span in loanword_row.spans] == ["aa"]


def test_handles_edge_case_rows(spark, model):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "123 …!"),
        (2, "ελληνικά"),
        (3, generate_text("aa", 1, 30_000)),
        (4, "б" * 100_000),
    ]
    result_df = identify_languages(table(spark, rows), model, keep=["a.b", "score"])
    assert result_df.columns == ["doc_id", "a.b", "lang_pred", "score", "spans"]
    results = result_df.collect()
    predictions = {row.doc_id: (row.lang_pred, round(row.score, 2)) for row in results}
    assert len(results) == len(rows) and all(0 <= row.score <= 1 for row in results)
    assert [predictions[doc_id] for doc_id in (9001, 9002, 9003, 1)] == [("und", 0)] * 4
    assert [predictions[doc_id] for doc_id in (2, 3, 4)] == [
        ("bb", 0),
        ("aa", 1),
        ("cc", 1),
    ]
    assert (
        identify_languages(table(spark, [(1, None)]), model).first().lang_pred == "und"
    )


def test_handles_empty_tables_and_rejects_too_many_languages(spark, model, monkeypatch):
    assert identify_languages(table(spark, []), model).count() == 0
    empty_model = fit_language_model(table(spark, [], EXAMPLES_SCHEMA))
    assert {
        row[1:3]
        for row in identify_languages(
            table(spark, EDGE_CASE_ROWS), empty_model
        ).collect()
    } == {("und", 0)}
    monkeypatch.setattr(language_id, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError):
        fit_language_model(table(spark, [("aa", "x"), ("bb", "y")], EXAMPLES_SCHEMA))


def test_job_is_accurate_on_held_out_documents(spark, corpus, documents):
    predictions = {
        row.doc_id: row for row in language_predictions(spark, corpus).collect()
    }
    assert all(
        predictions[doc["doc_id"]].held_out
        == (zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2)
        for doc in documents
    )
    held_out = [
        doc
        for doc in documents
        if predictions[doc["doc_id"]].held_out and doc["lang"] and doc["text"]
    ]
    assert (
        np.mean(
            [predictions[doc["doc_id"]].lang_pred == doc["lang"] for doc in held_out]
        )
        > 0.95
    )


@cache
def plain_features(word) -> list[int]:
    """Return the hashed character n-grams (n = 1 to 4) of the space-padded word."""
    features, padded = [], f" {word} "
    for start in range(len(padded)):
        ngram_hash = np.zeros(1, np.uint64)
        for char in padded[start : start + 4]:
            ngram_hash = mix64(ngram_hash + np.uint64(ord(char)))
            features.append(int(ngram_hash[0]) >> 64 - language_id.FEATURE_BITS)
    return features


def test_weights_spans_and_scores_match_brute_force_reference(spark):
    languages, penalty = ("aa", "bb"), 4.7
    examples = [(lang, generate_text(lang, "example", 300)) for lang in languages]
    counts = np.zeros((2**language_id.FEATURE_BITS, 2))
    for lang_index, (_, text) in enumerate(examples):
        for feature in (
            feature for word in text.split() for feature in plain_features(word)
        ):
            counts[feature, lang_index] += 1
    frequencies = counts / counts.sum(axis=0)
    weights = np.log(
        frequencies
        + 0.01 * (frequencies.mean(axis=1, keepdims=True) + 1 / len(frequencies))
    )
    fitted_model = fit_language_model(table(spark, examples, EXAMPLES_SCHEMA))
    assert fitted_model.languages == languages and np.allclose(
        fitted_model.weights, weights, atol=1e-4
    )

    texts = [
        f"{generate_text('aa', seed, n_prefix)} {generate_text('bb', seed, n_middle)} {generate_text('aa', seed + 50, n_suffix)}".strip()
        for seed, (n_prefix, n_middle, n_suffix) in enumerate(
            product((0, 2, 3), (1, 4), (0, 3))
        )
    ]
    for row in identify_languages(
        table(spark, list(enumerate(texts))), fitted_model, penalty
    ).collect():
        words = texts[row.doc_id].split()
        scores = np.array([weights[plain_features(word)].sum(axis=0) for word in words])
        scores = np.maximum((scores - scores.max(axis=1, keepdims=True)) / 4, -6)
        paths = np.array(list(product((0, 1), repeat=len(words))))
        path_scores = scores[np.arange(len(words)), paths].sum(
            axis=1
        ) - penalty * np.abs(np.diff(paths)).sum(axis=1)
        spans, weighted_chars, start = [], np.zeros(2), 0
        for label, indices in groupby(
            range(len(words)), paths[path_scores.argmax()].__getitem__
        ):
            indices = list(indices)
            likelihoods = np.exp(scores[indices].sum(axis=0))
            n_chars = sum(len(words[i]) for i in indices)
            spans.append(
                (
                    start,
                    start + n_chars + len(indices) - 1,
                    languages[label],
                    likelihoods[label] / likelihoods.sum(),
                )
            )
            weighted_chars[label] += n_chars * likelihoods[label] / likelihoods.sum()
            start += n_chars + len(indices)
        assert [tuple(span) for span in row.spans] == [
            pytest.approx(span, abs=1e-4) for span in spans
        ]
        assert row.lang_pred == languages[weighted_chars.argmax()]
        assert row.score == pytest.approx(
            weighted_chars.max() / sum(map(len, words)), abs=1e-4
        )
