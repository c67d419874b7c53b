from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fitwright.llm.jobs import length_bucket_batches
from fitwright.llm.packing import (
    batch_by_length,
    fill_batches,
    optimal_buckets,
    pack_tokens,
)
from fitwright.llm.tokens import count_tokens, tokenize
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, random_words, table, vocabulary

SIZES_SCHEMA = "doc_id bigint, n_tokens bigint"


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 50), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_optimal_buckets_minimize_padding(histogram, n_buckets):
    lengths, counts = np.array(sorted(histogram.items())).T

    def count_padded_tokens(buckets):
        return np.array(buckets)[np.searchsorted(buckets, lengths)] @ counts

    actual = optimal_buckets(lengths, counts, n_buckets)
    candidates = combinations(lengths[:-1], min(n_buckets, len(lengths)) - 1)
    assert len(actual) <= n_buckets and count_padded_tokens(actual) == min(
        count_padded_tokens([*bounds, lengths[-1]]) for bounds in candidates
    )


def assert_well_formed(plan, batch_tokens):
    batches = defaultdict(list)
    for row in plan:
        batches[row.batch_id].append(row)
    buckets = sorted({row.padded_length for row in plan})
    assert sorted(batches) == list(range(len(batches)))
    assert all(
        row.padded_length == buckets[np.searchsorted(buckets, row.n_tokens)]
        for row in plan
    )
    partial_batch_buckets = []
    for rows in batches.values():
        (length,) = {row.padded_length for row in rows}
        assert (
            sorted(row.slot for row in rows) == list(range(len(rows)))
            and len(rows) * length <= batch_tokens
        )
        partial_batch_buckets += [length] * (len(rows) < batch_tokens // length)
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))


def test_assigns_each_token_once_regardless_of_partitioning(spark):
    rows = [(i, 7 if i % 3 else i % 150) for i in range(2000)]
    rows += [(5, 7), (5, 9), (None, 3), (-1, None), (-2, -4), (-3, 10_000)]
    plan, repartitioned_plan = (
        batch_by_length(
            table(spark, rows, SIZES_SCHEMA).repartition(n), 64, 4, 500
        ).collect()
        for n in (1, 5)
    )
    expected = [
        (doc_id, offset, min(64, size - offset))
        for doc_id, size in rows
        for offset in range(0, size or 0, 64)
    ]
    assert sort_rows(row[:3] for row in plan) == sort_rows(expected)
    assert sort_rows(plan) == sort_rows(repartitioned_plan)
    assert_well_formed(plan, 500)


def test_handles_empty_table_and_rejects_invalid_limits(spark):
    assert batch_by_length(count_tokens(table(spark, []))).count() == 0
    with pytest.raises(ValueError):
        batch_by_length(table(spark, [], SIZES_SCHEMA), max_length=100, batch_tokens=99)


def test_per_word_token_counts_match_full_text_encoding(spark, tokenizer):
    fragments = [
        " ",
        " ",
        "\n",
        " ",
        " ",
        "é",
        "a",
        "'s",
        "1",
        "!",
        "中",
        "<|endoftext|>",
    ]
    rows = [
        (seed, "".join(random_words(seed, seed % 40, fragments))) for seed in range(500)
    ] + EDGE_CASE_ROWS
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert sort_rows(count_tokens(table(spark, rows)).collect()) == sort_rows(expected)


def test_long_texts_without_spaces_between_ascii_match_full_text_encoding(
    spark, tokenizer
):
    texts = [
        "\n".join(random_words(1, 20_000)),
        " ".join(random_words(2, 9_000, vocabulary("абвгдежзик", 300))),
        "unbroken" * 9_000,
    ]
    texts += ["é" + "\n" * 1_100_001 + "é\t" + "\n \xa0" * 5_000]
    results = sorted(tokenize(table(spark, enumerate(texts))).collect())
    assert [row.tokens for row in results] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_preserves_tokens_for_rows_with_null_or_duplicate_ids(spark, tokenizer):
    packed = pack_tokens(
        tokenize(table(spark, EDGE_CASE_ROWS)), -1, n_buckets=2
    ).collect()
    assert_well_formed(packed, 2**16)
    decoded = [
        (row.doc_id, tokenizer.decode([token for token in row.input_ids if token >= 0]))
        for row in packed
    ]
    assert sort_rows(decoded) == sort_rows(row for row in EDGE_CASE_ROWS if row[1])


def test_batches_decode_to_original_documents(spark, tokenizer):
    rows = [(size, " ".join(random_words(size, size))) for size in range(1, 90, 7)] + [
        (100, "unbroken" * 5000)
    ]
    tokens_df = tokenize(table(spark, rows))
    tokens_by_doc = defaultdict(list)
    for row in sorted(
        fill_batches(
            batch_by_length(tokens_df, 128, 3, 512), tokens_df, pad_id=-1
        ).collect()
    ):
        assert row.input_ids[row.n_tokens :] == [-1] * (
            row.padded_length - row.n_tokens
        )
        tokens_by_doc[row.doc_id] += row.input_ids[: row.n_tokens]
    assert [
        (doc_id, tokenizer.decode(token_ids))
        for doc_id, token_ids in tokens_by_doc.items()
    ] == rows


def test_job_batches_entire_corpus_with_low_padding_overhead(
    spark, corpus, documents, tokenizer
):
    plan = length_bucket_batches(spark, corpus).collect()
    assert_well_formed(plan, 2**16)
    assert all(
        row.input_ids[row.n_tokens :] == [50_256] * (row.padded_length - row.n_tokens)
        for row in plan
    )
    n_tokens = sum(
        map(
            len,
            tokenizer.encode_batch(
                [doc["text"] or "" for doc in documents], add_special_tokens=False
            ),
        )
    )
    assert (
        sum(row.n_tokens for row in plan)
        == n_tokens
        > 0.85 * sum(row.padded_length for row in plan)
    )
