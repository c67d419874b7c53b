import random
import re
from collections import Counter
from itertools import combinations, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.llm import spelling
from fitwright.llm.automata import (
    accepted_pairs,
    compose_with_one_edit,
    minimal_acceptor,
)
from fitwright.llm.jobs import spelling_variants
from fitwright.llm.spelling import group_spellings, letter_runs
from fitwright.workspace import local_table
from tests.llm.corpus import EDGE_CASE_ROWS, ascii_lower, sort_rows, table

VOCABULARIES = st.sets(st.text("abé", max_size=5), max_size=40)


def is_within_one_edit(word: str, other: str) -> bool:
    shorter, longer = sorted((word, other), key=len)
    if len(longer) - len(shorter) > 1 or word == other:
        return False
    prefix_len = next(
        (i for i, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return (
        shorter[prefix_len + (len(shorter) == len(longer)) :]
        == longer[prefix_len + 1 :]
    )


def reference_groups(words, min_length=6, min_count=5) -> list[tuple]:
    counts = {
        word: n
        for word, n in Counter(words).items()
        if len(word or "") >= min_length and n >= min_count
    }
    neighbors = {word: [] for word in counts}
    for word, other in combinations(counts, 2):
        if is_within_one_edit(word, other):
            neighbors[word].append(other)
            neighbors[other].append(word)
    top_neighbors = {
        word: min(
            neighbors[word], key=lambda other: (-counts[other], other), default=None
        )
        for word in counts
    }
    corrections = {
        word: neighbor
        for word, neighbor in top_neighbors.items()
        if neighbor and counts[neighbor] >= 5 * counts[word]
    }

    def find_root(word):
        return find_root(corrections[word]) if word in corrections else word

    return sort_rows(
        (
            word,
            corrections.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(corrections.get(word)),
        )
        for word, n in counts.items()
    )


def reference_letter_runs(text) -> list[str]:
    return re.findall("[a-zÀ-ÿ]+", ascii_lower(text))


def collect_spelling_groups(spark, words, *args) -> list[tuple]:
    return sort_rows(
        group_spellings(table(spark, zip(words), "word string"), *args).collect()
    )


@settings(deadline=None, max_examples=300)
@given(VOCABULARIES.filter(bool))
def test_acceptor_has_one_state_per_distinct_suffix_set(words):
    prefixes = {word[:end] for word in words for end in range(len(word) + 1)}
    suffix_sets = {
        frozenset(word[len(prefix) :] for word in words if word.startswith(prefix))
        for prefix in prefixes
    }
    assert len(minimal_acceptor(words).arcs) == len(suffix_sets)


@settings(deadline=None, max_examples=300)
@given(VOCABULARIES)
def test_composition_accepts_each_single_edit_pair_once(words):
    actual = sorted(
        map(sorted, accepted_pairs(compose_with_one_edit(minimal_acceptor(words))))
    )
    assert actual == sorted(
        sorted(pair) for pair in combinations(words, 2) if is_within_one_edit(*pair)
    )


@pytest.mark.parametrize("most_words", [3, 10_000])
def test_groups_match_brute_force_regardless_of_partition_size(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(spelling, "MAX_PARTITION_WORDS", most_words)
    rng = random.Random(0)
    vocabulary = {
        "".join(rng.choices("aaab😀", k=rng.randint(1, 9))) for _ in range(900)
    }
    words = [
        word
        for word in sorted(vocabulary)
        for _ in range(rng.choice([1, 2, 2, 2, 10, 10, 50]))
    ]
    assert collect_spelling_groups(
        spark, [*words, None, None, "", ""], 1, 2
    ) == reference_groups(words, 1, 2)


def test_correction_chains_ties_and_frequency_ratio_boundary(spark):
    counts = {
        "colour": 625,
        "colours": 125,
        "coloures": 25,
        "colouress": 5,
        "rarely": 4,
        "short": 9,
    }
    counts |= {"bakers": 30, "makers": 30, "takers": 6, "fakers": 7}
    assert collect_spelling_groups(spark, Counter(counts).elements()) == [
        ("bakers", None, "bakers", 30, 3, None),
        ("colour", None, "colour", 625, 1, None),
        ("coloures", "colours", "colour", 25, 2, 125),
        ("colouress", "coloures", "colour", 5, 1, 25),
        ("colours", "colour", "colour", 125, 2, 625),
        ("fakers", None, "fakers", 7, 3, None),
        ("makers", None, "makers", 30, 3, None),
        ("takers", "bakers", "bakers", 6, 3, 30),
    ]


def test_long_words_are_compared_without_truncation(spark):
    long_word = "ab" * 20_000
    words = [long_word] * 5 + [
        long_word + "c",
        long_word[:30_000] + long_word[30_001:],
        "c" + long_word + "c",
    ]
    assert collect_spelling_groups(spark, words, 6, 1) == reference_groups(words, 6, 1)


def test_words_with_common_prefix_and_suffix_respect_partition_limit(
    spark, monkeypatch
):
    monkeypatch.setattr(spelling, "MAX_PARTITION_WORDS", 100)
    words = [
        (f"{'pre' * 5}{''.join(middle)}{'fix' * 5}", 1)
        for middle in product("abcdefg", repeat=4)
    ]
    partitions = spelling._partition_vocabulary(
        local_table(spark, words, "word string, n bigint")
    ).groupBy(spelling._PARTITION_KEYS)
    assert partitions.count().selectExpr("max(count)").first()[0] <= 100


def test_letter_runs_handles_edge_cases(spark):
    rows = [*EDGE_CASE_ROWS, (1, "ÉCOLE naïve×Z Straße-42 ĀBC"), (2, "Long" * 100_000)]
    expected = [
        (doc_id, run) for doc_id, text in rows for run in reference_letter_runs(text)
    ]
    assert sort_rows(letter_runs(table(spark, rows)).collect()) == sort_rows(expected)


def test_empty_table_produces_no_words(spark):
    assert group_spellings(letter_runs(table(spark, []))).collect() == []


def test_job_matches_brute_force(spark, corpus, documents):
    words = [run for doc in documents for run in reference_letter_runs(doc["text"])]
    assert sort_rows(
        spelling_variants(spark, corpus, min_count=12).collect()
    ) == reference_groups(words, min_count=12)
