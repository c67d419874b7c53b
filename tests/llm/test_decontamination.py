import re
from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fitwright.llm import decontamination
from fitwright.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    drop_contaminated,
    find_contamination,
    smith_waterman,
)
from fitwright.llm.jobs import benchmark_contamination
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    apply_random_edits,
    sort_rows,
    random_words,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def reference_score(item, passage) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, j in np.ndindex(len(item), len(passage)):
        diagonal = scores[i, j] + (MATCH if item[i] == passage[j] else MISMATCH)
        scores[i + 1, j + 1] = max(
            0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
        )
    return scores.max()


@given(*[st.lists(st.integers(0, 3), min_size=1, max_size=20)] * 2)
def test_smith_waterman_matches_reference(item, passage):
    score, first, last = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[first : last + 1])
    )


@pytest.mark.parametrize("sieve_bits", [24, 3])
def test_detects_exact_and_edited_copies_even_with_saturated_sieve(
    spark, monkeypatch, sieve_bits
):
    monkeypatch.setattr(decontamination, "MAX_SIEVE_BITS", sieve_bits)
    item = random_words("item", 40)
    other_item = random_words("other", 30)
    reworded = [word if i % 4 else "instead" for i, word in enumerate(item, 1)]
    uppercased = [f"“{word.upper()}”," for word in item]
    # Synthetic leaks: verbatim, reworded, with insertions and deletions, uppercased, a long prefix and a short prefix.
    leaks = [
        item,
        reworded,
        item[:10] + ["well", "now"] + item[12:],
        uppercased,
        item[:14],
        item[:5],
    ]
    rows = [
        (i, " ".join(random_words(i, 100) + leak + random_words(-i, 50)))
        for i, leak in enumerate(leaks, 1)
    ]
    rows += [
        (7, " ".join(random_words(7, 60_000) + other_item)),
        (8, " ".join(random_words(8, 500))),
        rows[0],
        (None, " ".join(item)),
    ]
    rows += [(9, "前文，光合作用发生在叶绿体中。后文")]
    items = [
        (1, " ".join(item)),
        (1, " ".join(item)),
        (None, " ".join(other_item)),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    docs_df = table(spark, rows + EDGE_CASE_ROWS)
    matches_df = find_contamination(
        docs_df, table(spark, [*items, (6, "光合作用发生在叶绿体中")], ITEMS_SCHEMA)
    ).cache()
    assert sort_rows(matches_df.drop("similarity").collect()) == [
        (None, 1, 80, 0, 39),
        (1, 1, 80, 100, 139),
        (2, 1, 51, 100, 138),
        (3, 1, 74, 100, 139),
        (4, 1, 80, 100, 139),
        (5, 1, 28, 100, 113),
        (7, None, 60, 60_000, 60_029),
        (9, 6, 22, 2, 12),
    ]
    clean_df = drop_contaminated(docs_df, matches_df)
    assert clean_df.columns == docs_df.columns
    assert {row.doc_id for row in clean_df.collect()} == {6, 8} | {
        doc_id for doc_id, _ in EDGE_CASE_ROWS if doc_id
    }
    matches_df.unpersist()


def test_keeps_seeds_of_item_present_in_every_document(spark):
    text = " ".join(random_words("item", 12))
    matches_df = find_contamination(
        table(spark, [(i, text) for i in range(300)]),
        table(spark, [(1, text)], ITEMS_SCHEMA),
    )
    assert matches_df.filter("similarity = 1").count() == 300


def test_short_items_require_full_match_unlikely_by_chance(spark):
    # Each synthetic item appears in full in the document with the same ID.
    items = [
        "Who wrote Quiet Harbours? Okafor",
        "xylem phloem",
        "zinc oxide salve",
        "of the",
        "the",
    ]
    filler = [
        " ".join(random_words(i, 200, ["of", "the", "the", "a"] + random_words(0, 4)))
        for i in range(8)
    ]
    leaks = [*items, "who wrote quiet harbours", "phloem xylem", "zinc oxide"]
    rows = [
        (i, f"{text} {leak.upper()}")
        for i, (text, leak) in enumerate(zip(filler, leaks))
    ] + [(8, "salve")]
    matches_df = find_contamination(
        table(spark, rows).coalesce(1), table(spark, enumerate(items), ITEMS_SCHEMA)
    )
    assert sorted(matches_df.collect()) == [
        (0, 0, 10, 1, 200, 204),
        (1, 1, 4, 1, 200, 201),
        (2, 2, 6, 1, 200, 202),
    ]


@pytest.mark.parametrize("own_words", [12, 1])
def test_shared_item_boilerplate_is_not_aligned_or_flagged(
    spark, monkeypatch, own_words
):
    original_align = decontamination._align_pairs
    alignment_count = spark.sparkContext.accumulator(0)

    def align_spy(batches):
        for aligned in original_align(batches):
            alignment_count.add(len(aligned))
            yield aligned

    monkeypatch.setattr(decontamination, "_align_pairs", align_spy)
    instruction = random_words("instruction", 15)
    items = [
        instruction + [f"item{i}word{j}" for j in range(own_words)]
        for i in range(1_000)
    ]
    texts = [
        random_words(i, 30)
        + (items[i] if i % 50 == 0 else instruction)
        + random_words(-i, 30)
        for i in range(1_000)
    ]
    docs, benchmark = (
        [(i, " ".join(words)) for i, words in enumerate(dataset)]
        for dataset in (texts, items)
    )
    duplicates = [(2_000 + i, benchmark[0][1].upper()) for i in range(20)]
    matches = find_contamination(
        table(spark, docs), table(spark, benchmark + duplicates, ITEMS_SCHEMA)
    ).collect()
    expected = [(i, i, 1) for i in range(0, 1_000, 50)] + [
        (0, item_id, 1) for item_id, _ in duplicates
    ]
    assert sorted(
        (row.doc_id, row.item_id, row.similarity) for row in matches
    ) == sorted(expected)
    assert alignment_count.value == 20


def test_seeding_has_high_recall_against_all_pairs_alignment(spark):
    items = [random_words(f"item {i}", 12 + i) for i in range(30)]
    leaks = (
        apply_random_edits(items[i % 30], i, len(items[i % 30]) * (i // 30) // 12)
        for i in range(180)
    )
    texts = [
        random_words(i, 20) + leak + random_words(-i, 20)
        for i, leak in enumerate(leaks)
    ]
    expected = set()
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        score, _, _ = smith_waterman(np.array(item), np.array(text))
        expected |= (
            {(doc_id, item_id, score)}
            if score >= MATCH * min(len(item) / 2, 13)
            else set()
        )
    docs, benchmark = (
        [(i, " ".join(words)) for i, words in enumerate(dataset)]
        for dataset in (texts, items)
    )
    actual = {
        row[:3]
        for row in find_contamination(
            table(spark, docs), table(spark, benchmark, ITEMS_SCHEMA)
        ).collect()
    }
    assert actual <= expected and len(actual) >= 0.97 * len(expected) > 140


@pytest.mark.parametrize(
    "rows, items", [([], [(1, "a b c d e f g")]), (EDGE_CASE_ROWS, [])]
)
def test_empty_corpus_or_benchmark_returns_no_matches(spark, rows, items):
    assert (
        find_contamination(
            table(spark, rows), table(spark, items, ITEMS_SCHEMA)
        ).count()
        == 0
    )


def test_job_finds_all_verbatim_items_with_few_extra_matches(spark, corpus, documents):
    def normalize_text(text):
        return f" {' '.join(re.findall(r'[^\W_]+', (text or '').lower()))} "

    benchmark = pq.read_table(f"{corpus}/benchmark.parquet").to_pylist()
    items = [(item["item_id"], normalize_text(item["text"])) for item in benchmark]
    texts = [(doc["doc_id"], normalize_text(doc["text"])) for doc in documents]
    verbatim = {
        (doc_id, item_id)
        for doc_id, text in texts
        for item_id, item in items
        if item.strip() and item in text
    }
    matches = benchmark_contamination(spark, corpus).collect()
    assert verbatim and verbatim == {
        (row.doc_id, row.item_id) for row in matches if row.similarity == 1
    }
    assert len(matches) <= 1.1 * len(verbatim)
