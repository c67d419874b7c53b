import numpy as np
import pyarrow.parquet as pq
import pytest

from fitwright.llm import quality
from fitwright.llm.boosting import fit_boosted_trees
from fitwright.llm.jobs import quality_predictions
from fitwright.llm.quality import (
    STATISTICS,
    document_statistics,
    fit_quality_model,
    score_quality,
)
from tests.llm.corpus import EDGE_CASE_ROWS, random_words, table

LABELS_SCHEMA = "doc_id bigint, quality int"


def test_model_learns_interaction_and_predictions_match_tree_traversal():
    rows = np.random.default_rng(0).normal(size=(3000, 3))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 1] > -0.3)
    model = fit_boosted_trees(
        rows[:2000], labels[:2000].astype(float), n_trees=30, depth=3, rate=0.3
    )
    assert np.mean((model.probability(rows[2000:]) > 0.5) == labels[2000:]) > 0.97

    def traverse_tree(row, features, thresholds, leaves, node=0):
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        return leaves[node - len(features)]

    margins = np.array(
        [
            model.base + sum(traverse_tree(row, *tree) for tree in zip(*model[1:]))
            for row in rows[:50]
        ]
    )
    assert model.probability(rows[:50]) == pytest.approx(1 / (1 + np.exp(-margins)))


@pytest.mark.parametrize("seed", range(5))
def test_histogram_splits_match_exhaustive_search(seed):
    rng = np.random.default_rng(seed)
    rows = rng.integers(0, 8, (600, 4)).astype(float)
    labels = ((rows - 3.5) @ rng.normal(size=4) + rng.normal(0, 4, 600) > 0).astype(
        float
    )
    model = fit_boosted_trees(rows, labels, n_trees=1, depth=2, rate=1.0)
    base_prob = 1 / (1 + np.exp(-model.base))

    def score_node(mask):
        return (base_prob - labels[mask]).sum() ** 2 / (
            mask.sum() * base_prob * (1 - base_prob) + 1
        )

    def score_split(mask, feature, threshold):
        return score_node(mask & (rows[:, feature] <= threshold)) + score_node(
            mask & (rows[:, feature] > threshold)
        )

    right_mask = rows[:, model.features[0, 0]] > model.thresholds[0, 0]
    for mask, feature, threshold in zip(
        (right_mask | ~right_mask, ~right_mask, right_mask),
        model.features[0],
        model.thresholds[0],
    ):
        best_score = max(score_split(mask, *split) for split in np.ndindex(4, 8))
        assert score_split(mask, feature, threshold) == pytest.approx(best_score)


def test_statistics_match_hand_computed_values(spark):
    stats_df = document_statistics(
        table(spark, [(1, "GO GO GO GO\n#1.\n#1."), *EDGE_CASE_ROWS])
    )
    stats_by_id = {row.doc_id: row.asDict() for row in stats_df.collect()}
    expected = dict.fromkeys(STATISTICS, 0) | {
        "n_words": 6,
        "word_bytes": 14 / 6,
        "line_words": 2,
        "capitals": 8 / 19,
        "digits": 2 / 19,
        "white_space": 5 / 19,
        "full_stops": 2 / 19,
        "symbols": 2 / 19,
        "short_words": 1,
        "letterless_starts": 2 / 6,
        "stuttered_words": 4 / 6,
        "repeated_words": 4 / 6,
        "commonest_word": 4 / 6,
        "repeated_trigrams": 1 / 4,
        "commonest_trigram": 2 / 4,
        "repeated_lines": 1 / 3,
        "finished_lines": 2 / 3,
    }
    assert stats_by_id[1] == pytest.approx(expected | {"doc_id": 1})
    assert not any(
        stats_by_id[doc_id][name] for doc_id in (9001, 9002) for name in STATISTICS
    )


def test_model_fit_on_capped_sample_with_edge_case_labels_detects_corrupted_text(
    spark, monkeypatch
):
    sample_sizes = []

    def fit_spy(rows, *args):
        sample_sizes.append(len(rows))
        return fit_boosted_trees(rows, *args)

    monkeypatch.setattr(quality, "fit_boosted_trees", fit_spy)
    # Every other text is deliberately corrupted.
    rows = [
        (
            i,
            (" " if i % 2 else "$$$ ").join(
                random_words(i, 50 if i <= 600 else 200_000)
            ),
        )
        for i in range(602)
    ]
    labels = [(i, i % 2) for i in range(500)]
    labels += [(0, 0), (1, None), (2, 7), (None, 1), (9006, 0), (9006, 1), (-99, 1)]
    stats_df = document_statistics(table(spark, rows + EDGE_CASE_ROWS))
    predictions = score_quality(
        stats_df, fit_quality_model(stats_df, table(spark, labels, LABELS_SCHEMA), 100)
    ).collect()
    assert sample_sizes == [100] and len(predictions) == len(rows + EDGE_CASE_ROWS)
    assert all(0 < score < 1 for _, score in predictions)
    assert (
        np.mean(
            [
                (score > 0.7) == doc_id % 2
                for doc_id, score in predictions
                if doc_id in range(500, 600)
            ]
        )
        > 0.95
    )


def test_handles_empty_tables(spark):
    stats_df = document_statistics(table(spark, [(1, None)]))
    model = fit_quality_model(stats_df, table(spark, [], LABELS_SCHEMA))
    assert score_quality(stats_df, model).collect() == [(1, 0.5)]
    assert score_quality(document_statistics(table(spark, [])), model).count() == 0


def test_job_is_accurate_on_held_out_documents(spark, corpus, documents):
    predictions = {
        row.doc_id: row for row in quality_predictions(spark, corpus).collect()
    }
    labels = [
        row
        for row in pq.read_table(f"{corpus}/labels.parquet").to_pylist()
        if row["quality"] is not None
    ]
    is_correct = [
        predictions[row["doc_id"]].predicted == row["quality"]
        for row in labels
        if predictions[row["doc_id"]].held_out
    ]
    assert len(predictions) == len(documents) and np.mean(is_correct) > 0.93
