import logging

import numpy as np
import pytest

from fitwright.operators import neighbour_index
from fitwright.operators.neighbours import find_nearest_neighbours
from fitwright.operators.ratings import RatingMatrix
from fitwright.workspace import local_table
from tests.support.compare import collect_rows


def generate_ratings(num_users: int, tastes: int | None = None) -> np.ndarray:
    """Generate ratings for 16 of 32 movies per user, at random or from `tastes` noisy clusters. Zero means unrated."""
    rng = np.random.default_rng(num_users)
    ratings = rng.integers(1, 6, (num_users, 32))
    if tastes:
        noise = rng.choice([-1, 0, 1], ratings.shape, p=[0.05, 0.9, 0.05])
        ratings = np.clip(ratings[np.arange(num_users) % tastes] + noise, 1, 5)
    return ratings * (rng.random(ratings.shape).argsort(axis=1) < 16)


def run_neighbour_search(spark, ratings: np.ndarray, **thresholds) -> list[dict]:
    rows = (
        (user, item, ratings[user, item])
        for user, item in np.argwhere(ratings).tolist()
    )
    matrix = RatingMatrix(
        local_table(spark, rows, "user_id bigint, movie_id int, rating int"),
        **thresholds,
    )
    return collect_rows(
        find_nearest_neighbours(matrix, 2, miss_share=0.04).orderBy(
            "user_id", "neighbour_rank"
        )
    )


def nearest_neighbour_recall(ratings: np.ndarray, neighbours: list[dict]) -> float:
    """Compute recall, also asserting that each user has two other users as neighbours, sorted, with exact distances."""
    values = ratings.astype(float)
    rated = np.sign(ratings).astype(float)
    sq_distances = values**2 @ rated.T + rated @ (values**2).T - 2 * values @ values.T
    sq_distances[(rated @ rated.T == 0) | np.eye(len(ratings), dtype=bool)] = np.inf
    assert [(row["user_id"], row["neighbour_rank"] - 1) for row in neighbours] == list(
        np.ndindex(len(ratings), 2)
    )
    assert all(
        row["distance"] == sq_distances[row["user_id"], row["neighbour_id"]] ** 0.5
        for row in neighbours
    )
    sort_keys = [(row["distance"], row["neighbour_id"]) for row in neighbours]
    assert all(first < second for first, second in zip(sort_keys[::2], sort_keys[1::2]))
    nearest_distances = np.sqrt(np.partition(sq_distances, [0, 1], axis=1)[:, :2])
    return np.mean(
        (
            np.reshape([row["distance"] for row in neighbours], (-1, 2))
            == nearest_distances
        ).all(axis=1)
    )


def test_index_alone_finds_clustered_neighbours_with_few_comparisons(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(neighbour_index, "BUCKET_USERS", 24)
    monkeypatch.setattr(neighbour_index, "AUDITED_USERS", 400)
    ratings = generate_ratings(4_000, tastes=25)
    with caplog.at_level(logging.INFO, neighbour_index.__name__):
        assert (
            nearest_neighbour_recall(ratings, run_neighbour_search(spark, ratings))
            >= 0.95
        )
    comparison_counts = [
        np.prod(record.args)
        for record in caplog.records
        if record.name == neighbour_index.__name__
    ]
    assert 0 < sum(comparison_counts) < len(ratings) ** 2 / 15


def test_search_on_random_ratings_reaches_target_recall_and_is_deterministic(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbour_index, "TILE_USERS", 400)
    ratings = generate_ratings(2_000)
    neighbours = run_neighbour_search(spark, ratings)
    assert nearest_neighbour_recall(
        ratings, neighbours
    ) >= 0.95 and neighbours == run_neighbour_search(spark, ratings)


def test_users_unresolved_after_queue_scan_fall_back_to_index(
    spark, monkeypatch, caplog
):
    monkeypatch.setattr(neighbour_index, "AUDITED_USERS", 150)
    monkeypatch.setattr("fitwright.operators.neighbours._MOST_QUEUED_ITEMS", 16)
    ratings = generate_ratings(500)
    with caplog.at_level(logging.INFO, neighbour_index.__name__):
        assert (
            nearest_neighbour_recall(
                ratings, run_neighbour_search(spark, ratings, popular_above=10)
            )
            >= 0.95
        )
    assert "comparing" in caplog.text


@pytest.mark.parametrize(
    "admirers", [0, 150], ids=["as askers only", "as everyone's nearest"]
)
def test_prolific_users_work_as_queries_and_neighbours_without_profile(
    spark, monkeypatch, admirers
):
    monkeypatch.setattr(neighbour_index, "AUDITED_USERS", 150)
    ratings = generate_ratings(500)
    ratings[0] = np.random.default_rng(0).integers(1, 6, 32)
    ratings[1 : admirers + 1] = np.sign(ratings[1 : admirers + 1]) * ratings[0]
    ratings[range(1, admirers + 1), ratings[1 : admirers + 1].argmax(axis=1)] -= 1
    assert (
        nearest_neighbour_recall(
            ratings,
            run_neighbour_search(spark, ratings, popular_above=50, prolific_above=20),
        )
        >= 0.95
    )
