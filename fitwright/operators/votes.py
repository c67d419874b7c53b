"""Vote-based recommendations: each neighbour votes for every item that they liked and the user has not rated.

Items are ranked by vote count, with ties broken by nearest neighbour, then lowest item ID. ``neighbours`` is a table of
``(user_id, neighbour_rank, neighbour_id)``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, explode, expr, lit, row_number

from fitwright.operators.joins import (
    Sized,
    balanced_join,
    select_with_aliases,
    materialize_with_stats,
)
from fitwright.operators.ranking import with_running_totals
from fitwright.operators.ratings import RatingMatrix
from fitwright.parallelism import shuffle_partition_count
from fitwright.workspace import checkpoint

# Ratings above this threshold count as likes.
LIKE_THRESHOLD = 3


def _ranking_order() -> list[Column]:
    return [desc("votes"), asc("first_rank"), asc("item_id")]


def _join_neighbour_likes(matrix: RatingMatrix, neighbours: DataFrame) -> DataFrame:
    likes = matrix.ratings.subset(
        lambda ratings_df: ratings_df.filter(col("rating") > LIKE_THRESHOLD)
    )
    likes = select_with_aliases(likes, "item_id", "rating", neighbour_id="user_id")
    return balanced_join(neighbours, likes, ["neighbour_id"], costly_left=True)


def _count_votes(votes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return votes_df.groupBy(*keys, "item_id").agg(
        expr("int(count(*)) AS votes"), expr("min(neighbour_rank) AS first_rank")
    )


def _exclude_rated_items(matrix: RatingMatrix, candidates_df: DataFrame) -> DataFrame:
    return balanced_join(
        candidates_df,
        matrix.ratings,
        ["user_id", "item_id"],
        "left_anti",
        costly_left=True,
    )


def get_unrated_item_votes(matrix: RatingMatrix, neighbours: DataFrame) -> DataFrame:
    """Return one row per vote for an unrated item: the neighbour's columns, the ``item_id`` and their ``rating``."""
    return _exclude_rated_items(matrix, _join_neighbour_likes(matrix, neighbours))


def rank_items(matrix: RatingMatrix, neighbours: DataFrame) -> DataFrame:
    """Return ``(user_id, item_id, votes, first_rank, place)`` for every item with at least one vote."""
    partitioned_df = neighbours.repartition(
        shuffle_partition_count(neighbours.sparkSession), "user_id"
    )
    vote_counts_df = _count_votes(
        get_unrated_item_votes(matrix, partitioned_df), ["user_id"]
    )
    if not matrix.prolific_users.rows:
        return vote_counts_df.withColumn(
            "place",
            row_number().over(Window.partitionBy("user_id").orderBy(*_ranking_order())),
        )
    ranked_df = with_running_totals(
        vote_counts_df, ["user_id"], _ranking_order(), {"place": lit(1)}
    )
    return ranked_df.withColumn("place", col("place").cast("int"))


def top_items(
    matrix: RatingMatrix, neighbours: DataFrame, keys: Sequence[str] = ("user_id",)
) -> DataFrame:
    """Return the top-ranked ``item_id`` and its ``votes`` for each user who has a candidate.

    ``keys`` may include columns besides ``user_id`` to compute several independent rankings per user.
    """
    if matrix.prolific_users.rows:
        vote_counts_df = _exclude_rated_items(
            matrix, _count_candidate_votes(matrix, checkpoint(neighbours), keys)
        )
    else:
        vote_counts_df = _count_votes(get_unrated_item_votes(matrix, neighbours), keys)
    return _select_top_items(vote_counts_df, keys)


def top_items_per_count(
    matrix: RatingMatrix, neighbours: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """Compute ``top_items`` from the ``k`` nearest neighbours, for each ``k`` in ``k_values``.

    Votes are shuffled once for all ``k``. A user's own ratings are unioned in at rank 0 to exclude rated items. This
    puts each user in one task, so prolific users and users with a prolific neighbour run separately to avoid skew.
    """

    def explode_by_k(df: DataFrame) -> DataFrame:
        return df.withColumn("k", explode(lit(list(k_values)))).filter(
            "neighbour_rank <= k"
        )

    keys = ["k", "user_id"]
    ratings_df = matrix.ratings.table
    skewed_top_items_df = None
    if (prolific := matrix.prolific_users).rows:
        neighbours = checkpoint(neighbours)
        prolific_neighbours_df = balanced_join(
            neighbours,
            select_with_aliases(prolific, neighbour_id="user_id"),
            ["neighbour_id"],
            "left_semi",
        )
        skewed_users = materialize_with_stats(
            prolific_neighbours_df.select("user_id").union(prolific.table).distinct()
        )
        skewed_top_items_df = top_items(
            matrix,
            explode_by_k(
                balanced_join(neighbours, skewed_users, ["user_id"], "left_semi")
            ),
            keys,
        )
        neighbours = balanced_join(neighbours, skewed_users, ["user_id"], "left_anti")
        ratings_df = balanced_join(ratings_df, prolific, ["user_id"], "left_anti")
    votes_df = _join_neighbour_likes(matrix, neighbours).select(
        "user_id", "item_id", "neighbour_rank"
    )
    combined_df = votes_df.union(ratings_df.selectExpr("user_id", "item_id", "0"))
    vote_counts_df = _count_votes(
        explode_by_k(
            combined_df.repartition(
                shuffle_partition_count(combined_df.sparkSession), "user_id"
            )
        ),
        keys,
    )
    top_items_df = _select_top_items(vote_counts_df.filter("first_rank > 0"), keys)
    return (
        top_items_df
        if skewed_top_items_df is None
        else top_items_df.unionByName(skewed_top_items_df)
    )


def _select_top_items(vote_counts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    top_item = expr("min(struct(-votes AS deficit, first_rank, item_id)) AS winner")
    return (
        vote_counts_df.groupBy(*keys)
        .agg(top_item)
        .selectExpr(*keys, "winner.item_id", "-winner.deficit AS votes")
    )


def _count_candidate_votes(
    matrix: RatingMatrix, neighbours: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute exact vote counts for every item that could rank first, avoiding join fan-out on prolific neighbours.

    Items are ranked once per distinct set of prolific neighbours (the ``panel`` column). A user's top item either has
    a vote from a non-prolific neighbour, or is the first item in that ranking which the user has not rated.
    """
    prolific = select_with_aliases(matrix.prolific_users, neighbour_id="user_id")
    neighbour_sets = materialize_with_stats(
        balanced_join(neighbours, prolific, ["neighbour_id"], "left_semi")
        .groupBy(*keys)
        .agg(
            expr(
                "sort_array(collect_list(struct(neighbour_rank, string(neighbour_id) AS id))) AS seats"
            )
        )
        .selectExpr(
            *keys,
            "array_join(seats.id, ' ') AS panel",
            "seats.neighbour_rank AS seat_ranks",
        )
    )
    if neighbour_sets.rows * prolific.figures["largest"] <= matrix.prolific_above**2:
        return _count_votes(
            _join_neighbour_likes(matrix, neighbours), keys
        )  # A direct join is cheaper at low fan-out

    regular_counts_df = _count_votes(
        _join_neighbour_likes(
            matrix, balanced_join(neighbours, prolific, ["neighbour_id"], "left_anti")
        ),
        keys,
    )
    ranking = _rank_per_neighbour_set(matrix, neighbour_sets)
    set_candidates_df = _find_first_unrated_candidates(
        matrix, neighbour_sets, ranking, keys
    ).selectExpr("*", "0 AS votes", "int(NULL) AS first_rank")
    candidates_df = (
        regular_counts_df.unionByName(set_candidates_df)
        .groupBy(*keys, "item_id")
        .agg(F.max("votes").alias("votes"), F.min("first_rank").alias("first_rank"))
    )
    set_vote_counts = select_with_aliases(
        ranking, "panel", "item_id", panel_votes="votes", first_seat="first_rank"
    )
    candidates_df = balanced_join(
        candidates_df, neighbour_sets, keys, "left", costly_left=True
    )
    return balanced_join(
        candidates_df, set_vote_counts, ["panel", "item_id"], "left", costly_left=True
    ).selectExpr(
        *keys,
        "item_id",
        "votes + coalesce(panel_votes, 0) AS votes",
        "least(first_rank, get(seat_ranks, first_seat)) AS first_rank",
    )


def _rank_per_neighbour_set(matrix: RatingMatrix, neighbour_sets: Sized) -> Sized:
    explode_expr = "posexplode(CAST(split(panel, ' ') AS array<bigint>)) AS (neighbour_rank, neighbour_id)"
    vote_counts_df = _count_votes(
        _join_neighbour_likes(
            matrix,
            neighbour_sets.table.select("panel")
            .distinct()
            .selectExpr("panel", explode_expr),
        ),
        ["panel"],
    )
    return materialize_with_stats(
        with_running_totals(
            vote_counts_df, ["panel"], _ranking_order(), {"place": lit(1)}
        )
    )


def _find_first_unrated_candidates(
    matrix: RatingMatrix, neighbour_sets: Sized, ranking: Sized, keys: Sequence[str]
) -> DataFrame:
    """Return candidates for each user's top unrated item, which either ranks first or directly follows a rated item."""
    item_ranks = select_with_aliases(ranking, "panel", "item_id", "place")
    rated_df = balanced_join(
        neighbour_sets.table.drop("seat_ranks"), matrix.ratings, ["user_id"]
    )
    rated_ranks_df = balanced_join(
        rated_df, item_ranks, ["panel", "item_id"], costly_left=True
    )
    next_ranks_df = rated_ranks_df.selectExpr(*keys, "panel", "place + 1 AS place")
    candidate_ranks_df = next_ranks_df.union(
        neighbour_sets.table.selectExpr(*keys, "panel", "1L")
    )
    return balanced_join(
        candidate_ranks_df, item_ranks, ["panel", "place"], costly_left=True
    ).select(*keys, "item_id")
