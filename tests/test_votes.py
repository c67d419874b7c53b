import numpy as np
import pytest

from fitwright.operators.ratings import RatingMatrix
from fitwright.operators.votes import top_items_per_count
from fitwright.workspace import local_table


@pytest.mark.parametrize("prolific_above", [100, 10])
def test_top_items_match_reference_for_each_neighbour_count(spark, prolific_above):
    rng = np.random.default_rng(5)
    ratings = {
        user: {
            int(item): int(rng.integers(1, 6))
            for item in rng.choice(20, 5 if user else 15, replace=False)
        }
        for user in range(20)
    }
    neighbours = {
        user: [(user + offset) % 20 for offset in (1, 3, 7)] for user in ratings
    }
    expected = []
    for k, user in ((k, user) for k in (1, 3) for user in ratings):
        voter_ranks = {
            item: [
                rank
                for rank, neighbour in enumerate(neighbours[user][:k])
                if ratings[neighbour].get(item, 0) > 3
            ]
            for item in range(20) - ratings[user].keys()
        }
        if candidates := [
            (-len(ranks), ranks[0], item)
            for item, ranks in voter_ranks.items()
            if ranks
        ]:
            expected.append((k, user, min(candidates)[2], -min(candidates)[0]))

    rows = [
        (user, *item_rating)
        for user in ratings
        for item_rating in ratings[user].items()
    ]
    ratings_df = local_table(spark, rows, "user_id bigint, movie_id bigint, rating int")
    rows = [
        (user, *ranked_neighbour)
        for user in neighbours
        for ranked_neighbour in enumerate(neighbours[user], 1)
    ]
    neighbours_df = local_table(
        spark, rows, "user_id bigint, neighbour_rank int, neighbour_id bigint"
    )
    top_items_df = top_items_per_count(
        RatingMatrix(ratings_df, prolific_above=prolific_above), neighbours_df, [1, 3]
    )
    assert sorted(top_items_df.collect()) == expected
