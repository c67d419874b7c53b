"""Movie recommendation jobs using user-based k-nearest-neighbour collaborative filtering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, try_divide, when

from fitwright.operators.joins import balanced_join, materialize_with_stats
from fitwright.operators.neighbours import (
    find_nearest_neighbours,
    get_shared_ratings,
    skip_nearest,
    compute_user_distances,
)
from fitwright.operators.ratings import (
    RatingMatrix,
    get_current_ratings,
    get_latest_log_entries,
    is_rated,
    deduplicate_shelf_slots,
    unpivot_lists,
)
from fitwright.operators.shelves import find_shelf_neighbours
from fitwright.operators.votes import (
    LIKE_THRESHOLD,
    rank_items,
    top_items,
    top_items_per_count,
    get_unrated_item_votes,
)
from fitwright.plans.periods import DEFAULT_CUTOFF, is_before
from fitwright.sources.keyed_table import KeyedTable
from fitwright.sources.releases import publish_table
from fitwright.sources.tables import SCHEMAS, read_table
from fitwright.workspace import local_table, new_folder_path

# Fallback message when a user's neighbours yield no unrated candidate movies.
NO_RECOMMENDATION = "No new recommendations found."


def read_rating_matrix(spark: SparkSession, tables: str) -> RatingMatrix:
    """Build the rating matrix from the current ratings in the rating log."""
    return RatingMatrix(get_current_ratings(read_table(spark, tables, "movie_ratings")))


def read_titles(spark: SparkSession, tables: str) -> DataFrame:
    """Read ``(movie_id, title)`` pairs from the movie catalogue."""
    return read_table(spark, tables, "movies").select("movie_id", "title")


def open_rating_store(spark: SparkSession, location: str) -> KeyedTable:
    """Open the persisted rating matrix. Tombstones are retained so late-arriving older ratings cannot undo a delete."""
    return KeyedTable(
        spark,
        location,
        SCHEMAS["movie_ratings"],
        ["user_id", "movie_id"],
        ["rated_at", "rating_id"],
    )


def _recommend_movies(
    matrix: RatingMatrix, neighbours: int, users: DataFrame | None = None
) -> DataFrame:
    return top_items(
        matrix, find_nearest_neighbours(matrix, neighbours, users)
    ).withColumnRenamed("item_id", "movie_id")


def _with_titles(top_movies: DataFrame, titles: DataFrame) -> DataFrame:
    """Left-join movie titles. AQE broadcasts a small catalogue, or else splits partitions skewed by popular movies."""
    return top_movies.join(titles, "movie_id", "left")


def _format_recommendations(answers: DataFrame, *keys: str) -> DataFrame:
    recommendation = when(col("movie_id").isNull(), NO_RECOMMENDATION).otherwise(
        col("title")
    )
    votes = expr("coalesce(votes, 0) AS votes")
    return answers.select(
        *keys, "movie_id", votes, recommendation.alias("recommendation")
    )


def answer_requests(
    requests: DataFrame, matrix: RatingMatrix, titles: DataFrame, neighbours: int
) -> DataFrame:
    """Return recommendations for distinct ``(request_id, user_id)`` rows. The neighbour search runs once per user."""
    top_movies = _with_titles(_recommend_movies(matrix, neighbours, requests), titles)
    return _format_recommendations(
        balanced_join(requests, top_movies, ["user_id"], "left"),
        "request_id",
        "user_id",
    )


def movie_recommend(
    spark: SparkSession, tables: str, output: str | None = None, neighbours: int = 2
) -> DataFrame:
    """For each request, recommend the unrated movie with the most likes from the user's nearest neighbours."""
    requests = (
        read_table(spark, tables, "recommend_requests")
        .select("request_id", "user_id")
        .distinct()
    )
    recommendations = answer_requests(
        requests,
        read_rating_matrix(spark, tables),
        read_titles(spark, tables),
        neighbours,
    )
    return publish_table(recommendations, output, "recommendations")


def movie_recommend_all_users(
    spark: SparkSession, tables: str, output: str | None = None, neighbours: int = 2
) -> DataFrame:
    """Precompute one recommendation per user in the rating log, replacing the previous run's output."""
    users = read_table(spark, tables, "movie_ratings").select("user_id").distinct()
    top_movies = _with_titles(
        _recommend_movies(read_rating_matrix(spark, tables), neighbours),
        read_titles(spark, tables),
    )
    recommendations = users.join(top_movies, "user_id", "left")
    recommendations = recommendations.selectExpr(
        "user_id", "movie_id", "coalesce(votes, 0) AS votes", "title"
    )
    return publish_table(recommendations, output, "recommendations")


def movie_recommend_lists(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    neighbours: int = 2,
    skip_closest: bool = True,
) -> DataFrame:
    """Recommend one movie per positional rating list, using the other lists with the same ``shelf_id``.

    In this job, users with no co-rated movies have distance 0, and the nearest neighbour is skipped by default.
    """
    rating_lists = read_table(spark, tables, "rating_lists")
    slot_lookup = materialize_with_stats(
        deduplicate_shelf_slots(read_table(spark, tables, "movies"))
    )
    matrix = RatingMatrix(
        unpivot_lists(rating_lists, slot_lookup).filter("movie_id IS NOT NULL"),
        item="slot",
    )
    nearest_neighbours = find_shelf_neighbours(
        rating_lists, matrix, neighbours + skip_closest
    )
    top_slots = top_items(
        matrix, skip_nearest(nearest_neighbours) if skip_closest else nearest_neighbours
    )
    recommendations = rating_lists.select("user_id", "shelf_id").join(
        top_slots.withColumnRenamed("item_id", "slot"), "user_id", "left"
    )
    recommendations = balanced_join(
        recommendations, slot_lookup, ["shelf_id", "slot"], "left", costly_left=True
    )
    return publish_table(
        _format_recommendations(recommendations, "user_id", "shelf_id"),
        output,
        "recommendations",
    )


def recommend(
    spark: SparkSession, tables: str, neighbours: int = 2, skip_closest: bool = False
) -> DataFrame:
    """Recommend one movie per rating list, considering only neighbours with at least one co-rated movie."""
    rating_lists = read_table(spark, tables, "rating_lists")
    ratings = unpivot_lists(
        rating_lists,
        deduplicate_shelf_slots(read_table(spark, tables, "movies").drop("title")),
    )
    matrix = RatingMatrix(ratings.filter("movie_id IS NOT NULL"))
    nearest_neighbours = find_nearest_neighbours(matrix, neighbours + skip_closest)
    top_movies = top_items(
        matrix, skip_nearest(nearest_neighbours) if skip_closest else nearest_neighbours
    )
    recommendations = _with_titles(
        top_movies.withColumnRenamed("item_id", "movie_id"), read_titles(spark, tables)
    )
    return _format_recommendations(
        rating_lists.select("user_id").join(recommendations, "user_id", "left"),
        "user_id",
    )


def ratings_unpivot(spark: SparkSession, tables: str) -> DataFrame:
    """Unpivot positional rating lists into one row per submitted rating, with the movie ID and title."""
    slot_lookup = deduplicate_shelf_slots(read_table(spark, tables, "movies"))
    ratings = unpivot_lists(read_table(spark, tables, "rating_lists"), slot_lookup)
    return ratings.select("user_id", "slot", "shelf_id", "movie_id", "title", "rating")


def ratings_merge(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Persist the rating matrix as of ``cutoff``, upsert later log entries, and return each rating's change type.

    Entries are merged by event time, so the job is idempotent and safe to rerun after a failure.
    """
    rating_log = read_table(spark, tables, "movie_ratings")
    before_cutoff = is_before("rated_at", cutoff)
    store = open_rating_store(spark, f"{output or new_folder_path(spark)}/matrix")
    initial_snapshot = store.upsert(
        get_latest_log_entries(rating_log.filter(before_cutoff))
    )
    store.upsert(get_latest_log_entries(rating_log.filter(~before_cutoff)))

    old_ratings = initial_snapshot.filter(is_rated()).selectExpr(
        "user_id", "movie_id", "rating AS old_rating"
    )
    new_ratings = (
        store.read()
        .filter(is_rated())
        .selectExpr("user_id", "movie_id", "rating AS new_rating")
    )
    change_type_sql = """CASE WHEN old_rating IS NULL THEN 'inserted' WHEN new_rating IS NULL THEN 'deleted'
                     WHEN old_rating != new_rating THEN 'updated' ELSE 'unchanged' END"""
    return old_ratings.join(new_ratings, ["user_id", "movie_id"], "full").withColumn(
        "change", expr(change_type_sql)
    )


def user_distance(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the rating distance between each requesting user and every user with a co-rated movie."""
    distances = compute_user_distances(
        read_rating_matrix(spark, tables),
        read_table(spark, tables, "recommend_requests"),
    )
    return distances.withColumnRenamed("shared", "shared_movies")


def nearest_users(spark: SparkSession, tables: str, neighbours: int = 2) -> DataFrame:
    """Find every user's exact nearest neighbours by rating distance."""
    return find_nearest_neighbours(
        read_rating_matrix(spark, tables), neighbours
    ).withColumnRenamed("shared", "shared_movies")


def nearest_users_approx(
    spark: SparkSession, tables: str, neighbours: int = 2, miss_share: float = 0.04
) -> DataFrame:
    """Find approximate nearest neighbours, stopping once results are exact for all but ``miss_share`` of users."""
    return find_nearest_neighbours(
        read_rating_matrix(spark, tables), neighbours, miss_share=miss_share
    ).drop("shared")


def _find_requester_neighbours(
    spark: SparkSession, tables: str, neighbours: int
) -> tuple[RatingMatrix, DataFrame]:
    matrix = read_rating_matrix(spark, tables)
    nearest_neighbours = find_nearest_neighbours(
        matrix, neighbours, read_table(spark, tables, "recommend_requests")
    )
    return matrix, nearest_neighbours.select(
        "user_id", "neighbour_rank", "neighbour_id"
    )


def corated_pairs(spark: SparkSession, tables: str, neighbours: int = 2) -> DataFrame:
    """Return the movies co-rated by each requesting user and each of their neighbours, with both ratings."""
    shared_ratings = get_shared_ratings(
        *_find_requester_neighbours(spark, tables, neighbours),
        "user_id",
        "neighbour_id",
    )
    return shared_ratings.selectExpr(
        "user_id",
        "neighbour_id",
        "item_id AS movie_id",
        "rating",
        "other_rating AS neighbour_rating",
    )


def unseen_liked_items(
    spark: SparkSession, tables: str, neighbours: int = 2
) -> DataFrame:
    """Return the movies each neighbour liked that the requesting user has not rated."""
    votes = get_unrated_item_votes(
        *_find_requester_neighbours(spark, tables, neighbours)
    )
    return votes.selectExpr(
        "user_id", "neighbour_rank", "neighbour_id", "item_id AS movie_id", "rating"
    )


def item_votes(spark: SparkSession, tables: str, neighbours: int = 2) -> DataFrame:
    """For each requesting user, rank all unrated movies that their neighbours liked."""
    ranked_items = rank_items(*_find_requester_neighbours(spark, tables, neighbours))
    return ranked_items.selectExpr(
        "user_id", "item_id AS movie_id", "votes", "first_rank", "place"
    )


def top_item(spark: SparkSession, tables: str, neighbours: int = 2) -> DataFrame:
    """Return the top-ranked movie for each requesting user, omitting users with no candidates."""
    return _recommend_movies(
        read_rating_matrix(spark, tables),
        neighbours,
        read_table(spark, tables, "recommend_requests"),
    )


def recommend_holdout_eval(
    spark: SparkSession,
    tables: str,
    counts: Sequence[int] = (1, 2, 5, 10),
    cutoff: str = DEFAULT_CUTOFF,
) -> DataFrame:
    """Compute the holdout hit rate per neighbour count, scoring recommendations as of ``cutoff`` on later ratings.

    The neighbour search runs once for the largest count and is reused for the others.
    """
    rating_log = read_table(spark, tables, "movie_ratings")
    matrix = RatingMatrix(
        get_current_ratings(rating_log.filter(is_before("rated_at", cutoff)))
    )
    counts = sorted(set(counts))
    top_movies = top_items_per_count(
        matrix, find_nearest_neighbours(matrix, counts[-1]), counts
    )
    actual_ratings = get_current_ratings(rating_log).selectExpr(
        "user_id", "movie_id AS item_id", "rating"
    )
    outcomes = top_movies.join(actual_ratings, ["user_id", "item_id"], "left").select(
        "k", "item_id", "rating"
    )
    placeholder_rows = local_table(
        spark, [(k, None, None) for k in counts], "k int, item_id bigint, rating int"
    )
    user_count = matrix.ratings.table.select("user_id").distinct().count()
    return (
        outcomes.union(placeholder_rows)
        .groupBy("k")
        .agg(
            expr(f"{user_count}L AS users"),
            expr("count(item_id) AS recommended"),
            expr("count(rating) AS rated_later"),
            expr(f"count_if(rating > {LIKE_THRESHOLD}) AS hits"),
        )
        .withColumn("hit_rate", try_divide("hits", "recommended"))
    )


JOBS = (
    movie_recommend,
    movie_recommend_all_users,
    movie_recommend_lists,
    recommend,
    ratings_unpivot,
    ratings_merge,
    user_distance,
    nearest_users,
    nearest_users_approx,
    corated_pairs,
    unseen_liked_items,
    item_votes,
    top_item,
    recommend_holdout_eval,
)
