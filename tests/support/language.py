"""Reference implementations of text analysis and the intent classifier."""

import json
import math
from collections import Counter

import numpy as np
import regex

from fitwright.functions.porter import stem

_WORD = r"[\p{L}\p{N}_]"


def tokens(text: str | None) -> list[str]:
    segments = regex.split(
        rf"(?<={_WORD})([nN]'[tT]|'(?:[sSdDmM]|[rRvV][eE]|[lL][lL]))(?!{_WORD})",
        text or "",
    )
    token_groups = (
        (
            [segment]
            if index % 2
            else regex.findall(rf"{_WORD}+|\P{{White_Space}}", segment)
        )
        for index, segment in enumerate(segments)
    )
    return [token for group in token_groups for token in group]


def clean_tokens(text: str | None) -> list[str]:
    return [
        token.lower() for token in tokens(text) if token not in ("?", "!", ".", ",")
    ]


def split_words(text: str | None) -> list[str]:
    return regex.findall(f"{_WORD}+", (text or "").lower())


def terms(text: str | None) -> Counter:
    normalized_text = regex.sub(
        rf"(?<={_WORD})n't(?!{_WORD})", "", (text or "").lower()
    )
    return Counter(
        term for term in map(stem, split_words(normalized_text)) if len(term) > 1
    )


def compute_document_frequencies(texts: list) -> dict[str, dict]:
    """Return each term's document frequency and smoothed IDF, with terms in code point order."""
    counts = Counter(term for text in texts for term in terms(text))
    return {
        term: {"df": doc_freq, "idf": math.log((1 + len(texts)) / (1 + doc_freq)) + 1}
        for term, doc_freq in sorted(counts.items())
    }


def tfidf_vector(text: str | None, vocabulary: dict) -> dict[str, float]:
    weights = {
        term: count * vocabulary[term]["idf"]
        for term, count in terms(text).items()
        if term in vocabulary
    }
    l2_norm = math.hypot(*weights.values())
    return {term: value / l2_norm for term, value in weights.items()}


def parse_catalog(body: str | None) -> tuple[str, list[dict]]:
    """Parse a JSON catalog and return its status and intents (empty if malformed)."""
    try:
        document = json.loads(body, parse_constant=int)
    except (TypeError, ValueError):
        return "not_json", []
    try:
        intents = document["intents"]
        lists = [
            intents,
            *(intent[key] for intent in intents for key in ("patterns", "responses")),
        ]
        strings = [
            text
            for intent in intents
            for text in (intent["tag"], *intent["patterns"], *intent["responses"])
        ]
    except (TypeError, KeyError):
        return "bad_shape", []
    is_valid = all(type(value) is list for value in lists) and all(
        type(text) is str for text in strings
    )
    return ("ok", intents) if is_valid else ("bad_shape", [])


def examples(catalogs: list[dict]) -> list[tuple[str, str]]:
    return [
        (intent["tag"], text)
        for row in catalogs
        for intent in parse_catalog(row["body"])[1]
        for text in intent["patterns"]
    ]


def distinct_messages(tables) -> list[dict]:
    return list(
        {row["message_id"]: row for row in tables.rows("chat_messages")}.values()
    )


class ExactClassifier:
    """One-vs-rest logistic regression, solved to optimality by Newton's method with conjugate gradients."""

    def __init__(self, labelled: list[tuple[str, str]]):
        self.vocabulary = compute_document_frequencies([text for _, text in labelled])
        self.tags = sorted({tag for tag, _ in labelled})
        self.columns = {
            term: index for index, term in enumerate([*self.vocabulary, "(intercept)"])
        }
        entries = [
            (row, *entry)
            for row, (_, text) in enumerate(labelled)
            for entry in self._features(text)
        ]
        self._rows, self._columns, self._values = map(np.array, zip(*entries))
        self._labels = np.array([self.tags.index(tag) for tag, _ in labelled])
        self.weights = np.array(
            [self._solve(self._labels == index) for index in range(len(self.tags))]
        )

    def scores(self, text: str | None) -> dict[str, float]:
        return dict(
            zip(
                self.tags,
                sum(
                    self.weights[:, column] * value
                    for column, value in self._features(text)
                ),
            )
        )

    def acceptable(self, text: str | None, margin: float = 0.1) -> set[str]:
        """Return the tags within ``margin`` of the top score, since a converged fit may predict any of them."""
        scores = self.scores(text)
        return {
            tag
            for tag, score in scores.items()
            if score >= max(scores.values()) - margin
        }

    def objective(self, tag: str, weights: np.ndarray) -> float:
        signs = np.where(self._labels == self.tags.index(tag), 1, -1)
        return (
            np.logaddexp(0, -signs * self._forward(weights)).sum()
            + weights @ weights / 2
        )

    def _features(self, text):
        return [
            (self.columns[term], value)
            for term, value in (
                tfidf_vector(text, self.vocabulary) | {"(intercept)": 1.0}
            ).items()
        ]

    def _forward(self, weights):
        return np.bincount(self._rows, weights[self._columns] * self._values)

    def _backward(self, errors):
        return np.bincount(self._columns, errors[self._rows] * self._values)

    def _solve(self, is_positive):
        weights = np.zeros(len(self.columns))
        for _ in range(100):
            probabilities = 1 / (1 + np.exp(-self._forward(weights)))
            residual = direction = self._backward(is_positive - probabilities) - weights
            initial_sq_norm = residual @ residual
            if initial_sq_norm < 1e-12:
                return weights
            while (sq_norm := residual @ residual) > 1e-4 * initial_sq_norm:
                hessian_product = (
                    self._backward(
                        probabilities * (1 - probabilities) * self._forward(direction)
                    )
                    + direction
                )
                step_size = sq_norm / (direction @ hessian_product)
                weights = weights + step_size * direction
                residual = residual - step_size * hessian_product
                direction = residual + direction * (residual @ residual) / sq_norm
        raise AssertionError("the exact classifier did not converge")
