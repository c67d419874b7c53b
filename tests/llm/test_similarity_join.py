import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.llm import partenum
from fitwright.llm import similarity_join as join
from fitwright.llm.jobs import similar_document_groups
from fitwright.llm.similarity_join import similarity_join
from fitwright.operators.components import connected_components
from fitwright.workspace import local_table
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORDS,
    ascii_lower,
    apply_random_edits,
    sort_rows,
    random_words,
    table,
    words_of,
)


def shingles(text, width) -> set:
    words = tuple(words_of(ascii_lower(text)))
    return {words[i : i + width] for i in range(max(len(words) - width + 1, 1))} - {()}


def reference_components(n_nodes, edges) -> list[set]:
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        merged = components[a] | components[b]
        for node in merged:
            components[node] = merged
    return components


def reference_membership(rows, width, threshold) -> list[tuple]:
    shingle_sets = [shingles(text, width) for _, text in rows]
    min_jaccard = Fraction(str(threshold))

    def is_similar(a, b):
        return (
            a
            and min(len(a), len(b)) >= min_jaccard * max(len(a), len(b))
            and len(a & b) >= min_jaccard * len(a | b)
        )

    components = reference_components(
        len(rows),
        (
            (i, j)
            for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
            if is_similar(a, b)
        ),
    )
    member_ids = (
        [rows[node][0] for node in component if rows[node][0] is not None]
        for component in components
    )
    min_ids = (min(doc_ids, default=None) for doc_ids in member_ids)
    return sort_rows(
        zip(
            (doc_id for doc_id, _ in rows),
            map(len, shingle_sets),
            min_ids,
            map(len, components),
        )
    )


@settings(max_examples=300, deadline=None)
@given(
    st.integers(1, 400),
    st.sampled_from(["1/2", "4/5", "17/20", "1"]),
    st.integers(0, 2**32),
)
def test_sets_at_threshold_share_a_signature(n_shared, threshold, seed):
    threshold = Fraction(threshold)
    rng = np.random.default_rng(seed)
    n_differing = int(n_shared / threshold) - n_shared
    elements = rng.integers(0, 2**64, n_shared + n_differing, np.uint64)
    # Give the differing elements the lowest frequencies so that all non-matching signatures sort first.
    frequencies = np.concatenate(
        [rng.integers(3, 9, n_shared), rng.integers(0, 3, n_differing)]
    )
    split_index = n_shared + rng.integers(0, n_differing + 1)
    members = np.concatenate(
        [
            np.arange(split_index),
            np.arange(n_shared),
            np.arange(split_index, len(elements)),
        ]
    )
    sizes = np.array([split_index, len(members) - split_index])
    signatures, counts = partenum.compute_signatures(
        elements[members], frequencies[members], sizes, threshold
    )
    assert set(signatures[: counts[0]]) & set(signatures[counts[0] :])


def test_connected_components_of_long_shuffled_chain_and_star(spark):
    chain = random.Random(1).sample(range(70), 70)
    edges = [
        *zip(chain, chain[1:]),
        *((199, leaf) for leaf in range(100, 199)),
        (80, 80),
        (91, 90),
        (90, 91),
    ]
    expected = [
        (node, min(component))
        for node, component in enumerate(reference_components(200, edges))
        if node != min(component)
    ]
    assert (
        sort_rows(
            connected_components(
                local_table(spark, edges, "a bigint, b bigint")
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize(
    "width, threshold, crowd", [(5, 0.8, 1), (1, 0.7, 4), (2, 0.8, 1000)]
)
def test_groups_match_brute_force(
    spark, small_bundles, monkeypatch, width, threshold, crowd
):
    monkeypatch.setattr(join, "_CROWD", crowd)
    monkeypatch.setattr(join, "_PIVOT_GROWTH", 6)
    texts = [
        apply_random_edits(random_words(size, size), seed, seed % 5)
        for size in (8, 30, 60, 110, 200)
        for seed in range(15)
    ]
    texts += [
        random_words("chain", 400)[start : start + 100] for start in range(0, 90, 9)
    ]
    texts += [random_words("cut", 300)[:size] for size in (150, 186, 187, 232, 300)]
    texts += [
        random_words("template", 80) + random_words(suffix_len, suffix_len)
        for suffix_len in range(1, 30)
    ]
    texts += [random_words(seed, 9, WORDS[:14]) for seed in range(60)]
    texts += [
        random_words("long", 30_000),
        apply_random_edits(random_words("long", 30_000), 1, 100),
    ]
    rows = [
        (1000 - i, " ".join(words)) for i, words in enumerate(texts)
    ] + EDGE_CASE_ROWS
    result = similarity_join(table(spark, rows), width, threshold)
    assert sort_rows(result.membership.collect()) == reference_membership(
        rows, width, threshold
    )
    for link in result.links.collect():
        a, b = (shingles(dict(rows)[doc_id], width) for doc_id in link[:2])
        assert link.jaccard == len(a & b) / len(a | b) >= threshold


def test_later_stages_find_all_links_missed_by_initial_pivots(spark, monkeypatch):
    first_pairs = join._first_pairs
    monkeypatch.setattr(
        join,
        "_first_pairs",
        lambda candidates: first_pairs(candidates).filter("node % 4 = 0"),
    )
    monkeypatch.setattr(join, "_CROWD", 1)
    rows = [
        (
            i,
            " ".join(
                apply_random_edits(random_words("base", 60), i, i % 5)[
                    i % 7 : 60 - i % 11
                ]
            ),
        )
        for i in range(200)
    ]
    assert sort_rows(
        similarity_join(table(spark, rows), 3).membership.collect()
    ) == reference_membership(rows, 3, 0.8)


def test_large_near_duplicate_group_needs_few_comparisons(
    spark, monkeypatch, no_broadcast
):
    original_compare = join._compare
    comparisons = Counter()

    def compare_spy(*args, **kwargs):
        comparisons["all"] += (compared_df := original_compare(*args, **kwargs)).count()
        return compared_df

    monkeypatch.setattr(join, "_compare", compare_spy)
    rows = [
        (i, " ".join(apply_random_edits(random_words("hot", 150), i, 1)))
        for i in range(600)
    ]
    rows += [
        (600 + i, " ".join(random_words("boilerplate", 100) + random_words(i, 18)))
        for i in range(300)
    ]
    for i in range(100):
        below_threshold_words = (
            word if (position + i) % 30 else f"edit{i}"
            for position, word in enumerate(random_words("hot", 150))
        )
        rows.append((900 + i, " ".join(below_threshold_words)))
    sizes = Counter(
        row.component_size
        for row in similarity_join(table(spark, rows)).membership.collect()
    )
    assert sizes == {600: 600, 1: 400}
    assert comparisons["all"] < 10 * len(rows)


def test_templated_pages_need_few_comparisons_with_no_duplicate_pairs(
    spark, monkeypatch
):
    original_compare, pairs = join._compare, []

    def compare_spy(*args):
        compared_df = original_compare(*args)
        pairs.extend(frozenset(row[:2]) for row in compared_df.collect())
        return compared_df

    monkeypatch.setattr(join, "_compare", compare_spy)
    rng = random.Random(0)
    template = random_words("template", 200)
    pages = (
        [word if i % 7 else word + rng.choice("ab") for i, word in enumerate(template)]
        for _ in range(600)
    )
    rows = list(enumerate(map(" ".join, pages)))
    assert sort_rows(
        similarity_join(table(spark, rows)).membership.collect()
    ) == reference_membership(rows, 5, 0.8)
    assert len(set(pairs)) == len(pairs) < 3 * len(rows)


def test_empty_table_produces_no_groups(spark):
    assert [df.count() for df in similarity_join(table(spark, []))] == [0, 0]


def test_job_matches_brute_force(spark, corpus, documents):
    rows = [(doc["doc_id"], doc["text"]) for doc in documents]
    assert sort_rows(
        similar_document_groups(spark, corpus).collect()
    ) == reference_membership(rows, 4, 0.85)
