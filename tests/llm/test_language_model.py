import math
import re
from collections import Counter

import pytest

from fitwright.llm import language_model
from fitwright.llm.frames import materialize, select_texts
from fitwright.llm.jobs import backoff_scores
from fitwright.llm.language_model import (
    count_in_other_bundles,
    fit_backoff_model,
    score_corpus,
    score_documents,
)
from fitwright.llm.tallies import bundle_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    WORDS,
    sort_rows,
    random_words,
    table,
    words_of,
)


def lowercase_tokens(text) -> tuple:
    return tuple(words_of((text or "").lower()))


def count_ngrams(text, order) -> Counter:
    words = lowercase_tokens(text)
    counts = Counter(
        words[i : i + n] for n in range(1, order + 1) for i in range(len(words) - n + 1)
    )
    return counts + Counter({(): len(words)})


def reference_scores(rows, corpus, order, leave_one_out, backoff=0.4):
    counts = Counter()
    for _, text in corpus:
        counts.update(count_ngrams(text, order))
    for doc_id, text in rows:
        words = lowercase_tokens(text)
        held_out_counts = count_ngrams(text if leave_one_out else "", order)
        log_score, n_backoffs, n_unseen = 0.0, 0, 0
        for end in range(1, len(words) + 1):
            ngram = words[max(end - order, 0) : end]
            factor = 1.0
            while ngram and counts[ngram] == held_out_counts[ngram]:
                ngram, factor = ngram[1:], factor * backoff
            ngram_count = counts[ngram] - held_out_counts[ngram] if ngram else 1
            log_score += math.log10(
                factor
                * ngram_count
                / max(counts[ngram[:-1]] - held_out_counts[ngram[:-1]], 1)
            )
            n_backoffs = n_backoffs + (factor < 1)
            n_unseen = n_unseen + (not ngram)
        yield doc_id, len(words), n_backoffs, n_unseen, log_score, (
            10 ** (-log_score / len(words)) if words else None
        )


def assert_scores(actual_df, expected):
    assert sort_rows(actual_df.collect()) == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


ROWS = [
    (i, " ".join(random_words(i, 5 * i, WORDS[:12] * 20 + WORDS[:200])))
    for i in range(60)
] + EDGE_CASE_ROWS


def test_score_corpus_uses_leave_one_out_counts(spark, small_bundles):
    rows = [*ROWS, (100, "again and " * 30_000)]
    assert_scores(
        score_corpus(table(spark, rows)),
        reference_scores(rows, rows, 3, leave_one_out=True),
    )


def test_fitted_model_scores_another_corpus(spark):
    model = fit_backoff_model(table(spark, ROWS[::2]), order=2)
    assert_scores(
        score_documents(table(spark, ROWS), model, 0.25),
        reference_scores(ROWS, ROWS[::2], 2, False, 0.25),
    )


@pytest.mark.parametrize("order", [1, 4])
def test_non_default_ngram_orders_match_reference(spark, small_bundles, order):
    assert_scores(
        score_corpus(table(spark, ROWS), order),
        reference_scores(ROWS, ROWS, order, leave_one_out=True),
    )


def test_aggregation_and_join_share_one_shuffle(spark, capsys):
    joined_df = count_in_other_bundles(
        bundle_documents(select_texts(table(spark, ROWS))), 2
    )
    joined_df.collect()
    joined_df.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert [
        plan.count(operator)
        for operator in ("ShuffledHashJoin", "- Exchange", "ReusedExchange")
    ] == [1, 1, 1], plan


def test_scoring_shards_collect_list_and_avoids_per_word_rows(
    spark, monkeypatch, capsys
):
    materialized_dfs = []

    def materialize_spy(df, **kwargs):
        df.explain()
        materialized_dfs.append(materialize(df, **kwargs))
        return materialized_dfs[-1]

    monkeypatch.setattr(language_model, "materialize", materialize_spy)
    rows = [(1, "again and " * 5_000), (2, "and again")]
    assert_scores(
        score_corpus(table(spark, rows), 2),
        reference_scores(rows, rows, 2, leave_one_out=True),
    )
    grouping_keys = re.findall(
        r"keys=\[(.*?)\], functions=.*collect_list", capsys.readouterr().out
    )
    assert grouping_keys and all("shard" in keys for keys in grouping_keys)
    assert materialized_dfs[-1].count() == 5


def test_count_tables_have_one_row_per_frequent_ngram(spark, small_bundles):
    counts = sum((count_ngrams(text, 2) for _, text in ROWS), Counter())
    model = fit_backoff_model(table(spark, ROWS), order=2, min_count=3)
    actual = [
        (order, row["count"])
        for order, counts_df in enumerate(model.tables, 1)
        for row in counts_df.collect()
    ]
    assert model.n_words == counts.pop(())
    assert sorted(actual) == sorted(
        (len(ngram), n) for ngram, n in counts.items() if len(ngram) == 1 or n >= 3
    )


def test_handles_empty_tables(spark):
    model = fit_backoff_model(table(spark, []), order=1)
    assert score_documents(table(spark, []), model).count() == 0
    assert_scores(
        score_documents(table(spark, EDGE_CASE_ROWS), model),
        reference_scores(EDGE_CASE_ROWS, [], 1, False),
    )


def test_job_matches_reference(spark, corpus, documents):
    rows = [(doc["doc_id"], doc["text"]) for doc in documents]
    assert_scores(
        backoff_scores(spark, corpus),
        reference_scores(rows, rows, 3, leave_one_out=True),
    )
