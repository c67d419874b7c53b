import math
import random
from collections import Counter

import pytest

from fitwright.operators.neighbours import (
    _best_partners,
    find_nearest_neighbours,
    skip_nearest,
)
from fitwright.operators.ratings import RatingMatrix
from fitwright.operators.shelves import find_shelf_neighbours
from fitwright.operators.votes import rank_items, top_items
from fitwright.plans import recommender
from fitwright.sources.releases import get_latest_release
from fitwright.workspace import local_table
from tests.support.compare import assert_same, index_by_key, get_physical_plan
from tests.support.numbers import group_rows
from tests.support.tables import CUTOFF, EARLY


def make_rating_matrix(
    spark, ratings: dict[int, dict[int, int]], **thresholds
) -> RatingMatrix:
    rows = [
        (user, item, rating)
        for user, user_ratings in ratings.items()
        for item, rating in user_ratings.items()
    ]
    return RatingMatrix(
        local_table(spark, rows, "user_id bigint, movie_id bigint, rating int"),
        **thresholds,
    )


def distance(first: dict, second: dict) -> float:
    return math.sqrt(
        sum((first[item] - second[item]) ** 2 for item in first.keys() & second.keys())
    )


def all_pairs_neighbours(
    ratings: dict, count: int, must_overlap: bool = True
) -> list[dict]:
    rows = []
    for user, rated in ratings.items():
        candidates = (
            other
            for other in ratings
            if other != user
            and (rated.keys() & ratings[other].keys() or not must_overlap)
        )
        for rank, (dist, other) in enumerate(
            sorted((distance(rated, ratings[c]), c) for c in candidates)[:count], 1
        ):
            shared = (
                {"shared": len(rated.keys() & ratings[other].keys())}
                if must_overlap
                else {}
            )
            rows.append(
                {
                    "user_id": user,
                    "neighbour_rank": rank,
                    "neighbour_id": other,
                    "distance": dist,
                }
                | shared
            )
    return rows


def reference_votes(ratings: dict, neighbours: list[dict]) -> list[dict]:
    rows = []
    for user, user_neighbours in group_rows(neighbours, "user_id").items():
        votes, first_rank = Counter(), {}
        for neighbour in user_neighbours:
            liked = {
                item
                for item, rating in ratings[neighbour["neighbour_id"]].items()
                if rating > 3
            }
            for item in liked - set(ratings[user]):
                votes[item] += 1
                first_rank.setdefault(item, neighbour["neighbour_rank"])
        for rank, item in enumerate(
            sorted(votes, key=lambda item: (-votes[item], first_rank[item], item)), 1
        ):
            rows.append(
                {
                    "user_id": user,
                    "item_id": item,
                    "votes": votes[item],
                    "first_rank": first_rank[item],
                    "place": rank,
                }
            )
    return rows


@pytest.fixture(scope="module")
def lopsided() -> dict[int, dict[int, int]]:
    """Return skewed ratings: nearly all users rate item 0, a few more items are popular, and three users rate most."""
    rng = random.Random(1)
    probabilities = [0.95, 0.6, 0.5, 0.4] + [0.015] * 80
    ratings = {
        user: {
            item: rng.randint(1, 5)
            for item, probability in enumerate(probabilities)
            if rng.random() < probability
        }
        for user in range(-5, 240)
    }
    ratings |= {
        user: {item: rng.randint(1, 5) for item in rng.sample(range(84), 70)}
        for user in (-5, 3, 100)
    }
    return {user: rated for user, rated in ratings.items() if rated} | {999: {500: 5}}


@pytest.mark.parametrize(
    ("must_overlap", "skip", "winner"),
    [
        (True, False, (1, 2)),
        (False, False, (1, 1)),
        (True, True, (1, 1)),
        (False, True, (2, 2)),
    ],
)
def test_each_neighbour_strategy_returns_expected_top_item(
    spark, must_overlap, skip, winner
):
    ratings = {
        1: {0: 5, 1: 4},
        2: {0: 4, 1: 5},
        3: {2: 5, 3: 4},
        4: {2: 4, 3: 5},
        5: {0: 5},
    }
    matrix = make_rating_matrix(spark, ratings)
    members = local_table(
        spark, [(user, 0) for user in ratings], "user_id bigint, shelf_id bigint"
    )
    nearest = (
        find_nearest_neighbours(matrix, 2 + skip)
        if must_overlap
        else find_shelf_neighbours(members, matrix, 2 + skip)
    )
    top_item = index_by_key(
        top_items(matrix, skip_nearest(nearest) if skip else nearest), "user_id"
    )[5]
    assert (top_item["item_id"], top_item["votes"]) == winner


@pytest.mark.parametrize(
    "count", [1, 3, 30], ids=["one", "three", "so many that everyone is compared"]
)
def test_popular_item_queue_search_finds_exact_neighbours(spark, lopsided, count):
    matrix = make_rating_matrix(spark, lopsided, popular_above=20)
    assert matrix.popular_items.rows == 4
    assert_same(
        find_nearest_neighbours(matrix, count),
        all_pairs_neighbours(lopsided, count),
        "user_id",
        "neighbour_rank",
    )


def test_iterative_deepening_finds_exact_neighbours(spark, lopsided, monkeypatch):
    monkeypatch.setattr("fitwright.operators.neighbours._BREAK_EVEN_DEPTH", 100)
    nearest = find_nearest_neighbours(
        make_rating_matrix(spark, lopsided, popular_above=20), 2
    )
    assert_same(nearest, all_pairs_neighbours(lopsided, 2), "user_id", "neighbour_rank")


def test_exhaustive_search_deduplicates_users_with_identical_ratings(
    spark, lopsided, monkeypatch
):
    duplicates = {1000 + n: lopsided[3] for n in range(120)} | {
        -10 - n: lopsided[n] for n in (3, 4, 5, 100)
    }
    ratings = lopsided | duplicates
    matrix = make_rating_matrix(spark, ratings, popular_above=20)
    compared = []

    def best_partners_spy(matrix, df, audiences, count):
        if audiences is matrix.sharded_audiences:
            compared.extend(
                frozenset(ratings[user].items())
                for (user,) in df.select("user_id").distinct().collect()
            )
        return _best_partners(matrix, df, audiences, count)

    monkeypatch.setattr("fitwright.operators.neighbours._BREAK_EVEN_DEPTH", 0)
    monkeypatch.setattr(
        "fitwright.operators.neighbours._best_partners", best_partners_spy
    )
    assert_same(
        find_nearest_neighbours(matrix, 2),
        all_pairs_neighbours(ratings, 2),
        "user_id",
        "neighbour_rank",
    )
    assert compared and len(compared) == len(set(compared))


def test_no_shuffle_after_audience_broadcast_join(spark, lopsided):
    plan = get_physical_plan(
        find_nearest_neighbours(make_rating_matrix(spark, lopsided), 2)
    )
    downstream_plan, join_node, _ = plan.partition("BroadcastHashJoin")
    assert join_node and "Exchange" not in downstream_plan


def test_finds_exact_neighbours_without_broadcast(spark, lopsided, no_broadcast):
    nearest = find_nearest_neighbours(make_rating_matrix(spark, lopsided), 2)
    assert_same(nearest, all_pairs_neighbours(lopsided, 2), "user_id", "neighbour_rank")


@pytest.mark.parametrize("raters", [3_000, 6_000])
def test_approximate_search_finds_neighbours_for_outlier_user(spark, raters):
    matrix = make_rating_matrix(
        spark, {user: {0: 5 if user else 1} for user in range(raters + 1)}
    )
    actual = find_nearest_neighbours(matrix, 2, miss_share=0.04).filter("user_id = 0")
    assert sorted((row.neighbour_id, row.distance) for row in actual.collect()) == [
        (1, 4),
        (2, 4),
    ]


def test_returns_all_co_raters_when_fewer_than_k(spark):
    ratings = {1: {0: 1}, 2: {0: 5, 1: 3}, 3: {0: 3, 1: 3}, 4: {2: 4}}
    nearest = find_nearest_neighbours(
        make_rating_matrix(spark, ratings, popular_above=0), 5
    )
    assert_same(nearest, all_pairs_neighbours(ratings, 5), "user_id", "neighbour_rank")


def test_approximate_search_reports_true_distances_within_allowed_miss_rate(
    spark, lopsided
):
    actual = index_by_key(
        find_nearest_neighbours(
            make_rating_matrix(spark, lopsided, popular_above=20), 2, miss_share=0.1
        ),
        "user_id",
        "neighbour_rank",
    )
    exact = index_by_key(all_pairs_neighbours(lopsided, 2), "user_id", "neighbour_rank")
    assert all(
        row["distance"]
        == distance(lopsided[row["user_id"]], lopsided[row["neighbour_id"]])
        for row in actual.values()
    )
    missed_users = {
        key[0]
        for key, row in exact.items()
        if actual.get(key, {}).get("distance") != row["distance"]
    }
    assert len(missed_users) <= 0.1 * len({user for user, _ in exact})


def test_approximate_job_matches_exact_distances_for_most_users(spark, tables):
    actual = index_by_key(
        recommender.nearest_users_approx(spark, tables), "user_id", "neighbour_rank"
    )
    exact = index_by_key(tables.query("two_nearest_users"), "user_id", "neighbour_rank")
    missed_users = {
        key[0]
        for key, row in exact.items()
        if actual.get(key, {}).get("distance") != row["distance"]
    }
    assert len(missed_users) <= 0.05 * len({user for user, _ in exact})


def test_votes_of_prolific_neighbours_are_counted_exactly_without_broadcasts(
    spark, lopsided, no_broadcast
):
    rng = random.Random(2)
    neighbours = [
        {"user_id": user, "neighbour_rank": rank, "neighbour_id": other}
        for user in lopsided
        for rank, other in enumerate(
            rng.sample(
                sorted({-5, 3, 100, *rng.sample(list(lopsided), 3)} - {user}), 3
            ),
            1,
        )
    ]
    knn_df = local_table(
        spark,
        map(dict.values, neighbours),
        "user_id bigint, neighbour_rank int, neighbour_id bigint",
    )
    matrix = make_rating_matrix(spark, lopsided, prolific_above=30)
    expected = reference_votes(lopsided, neighbours)
    assert matrix.prolific_users.rows == 3
    assert_same(rank_items(matrix, knn_df), expected, "user_id", "item_id")
    top_rows = [
        {name: row[name] for name in ("user_id", "item_id", "votes")}
        for row in expected
        if row["place"] == 1
    ]
    assert_same(top_items(matrix, knn_df), top_rows, "user_id")


def test_finds_exact_neighbours_when_shelf_exceeds_tile_size(spark):
    rng = random.Random(3)
    shelves = {
        shelf: {
            shelf * 1000
            - 7
            * n: {item: rng.randint(1, 5) for item in range(9) if rng.random() < 0.5}
            for n in range(size)
        }
        for shelf, size in enumerate((130, 13, 2, 1))
    }
    members = [(user, shelf) for shelf, users in shelves.items() for user in users]
    matrix = make_rating_matrix(
        spark,
        {user: rated for users in shelves.values() for user, rated in users.items()},
    )
    actual = find_shelf_neighbours(
        local_table(spark, members, "user_id bigint, shelf_id bigint"),
        matrix,
        3,
        tile_users=12,
    )
    expected = [
        row
        for users in shelves.values()
        for row in all_pairs_neighbours(users, 3, must_overlap=False)
    ]
    assert_same(actual, expected, "user_id", "neighbour_rank")


def test_holdout_metrics_match_hand_computed_values(spark, own_tables):
    # Users 1 and 2 are at distance 0, and user 3 is farther away. User 1 is recommended movie 20 at k=1, and at k=2
    # via the rank tie-break. User 2 is recommended movie 30, and user 3 movie 20, only at k >= 2.
    train = [(1, 10, 5), (2, 10, 5), (2, 20, 5), (3, 10, 3), (3, 30, 4)]
    holdout = [(1, 20, 4), (2, 30, 2), (4, 10, 5)]
    events = [(*rating, EARLY) for rating in train] + [
        (*rating, CUTOFF) for rating in holdout
    ]
    own_tables.add(
        "movie_ratings", [(event_id, *event) for event_id, event in enumerate(events)]
    )
    expected = [(1, 3, 1, 1, 1, 1.0)] + [(k, 3, 3, 2, 1, 1 / 3) for k in (2, 5, 10)]
    assert (
        sorted(recommender.recommend_holdout_eval(spark, own_tables).collect())
        == expected
    )


def test_ratings_merge_is_idempotent(spark, own_tables, output):
    log = [
        (1, 1, 1, 5, EARLY),
        (2, 1, 1, 0, CUTOFF),
        (3, 1, 2, 2, EARLY),
        (4, 1, 2, 4, CUTOFF),
        (5, 2, 1, 3, CUTOFF),
    ]
    own_tables.add("movie_ratings", log * 2)
    for _ in range(2):
        changes = index_by_key(
            recommender.ratings_merge(spark, own_tables, output), "user_id", "movie_id"
        )
        change_types = {key: row["change"] for key, row in changes.items()}
        assert change_types == {
            (1, 1): "deleted",
            (1, 2): "updated",
            (2, 1): "inserted",
        }


def test_requests_are_answered_and_stored_even_without_any_ratings(
    spark, own_tables, output
):
    own_tables.add("movie_ratings", []).add("movies", []).add(
        "recommend_requests", [(1, 7, EARLY)]
    )
    recommender.movie_recommend(spark, own_tables, output)
    stored = get_latest_release(spark, output).read_table("recommendations").collect()
    assert stored == [(1, 7, None, 0, recommender.NO_RECOMMENDATION)]
