"""Build the rating matrix from a rating event log or from positional rating lists."""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from fitwright.operators.joins import Sized, balanced_join, materialize_with_stats
from fitwright.operators.ranking import with_running_totals
from fitwright.workspace import write_interim

STARS = (1, 2, 3, 4, 5)


def is_rated(rating_col: str = "rating") -> Column:
    """Return true for ratings of 1 to 5 stars. Any other value means the movie is unrated."""
    return col(rating_col).between(STARS[0], STARS[-1])


def get_latest_log_entries(rating_log: DataFrame) -> DataFrame:
    """Return the latest entry per user and movie, including withdrawals. Ties go to the highest ``rating_id``."""
    latest_entry = expr("max(struct(rated_at, rating_id, rating)) AS last")
    return (
        rating_log.groupBy("user_id", "movie_id")
        .agg(latest_entry)
        .select("user_id", "movie_id", "last.*")
    )


def get_current_ratings(rating_log: DataFrame) -> DataFrame:
    """Return the latest rating per user and movie, excluding withdrawn ratings."""
    return get_latest_log_entries(rating_log).filter(is_rated())


def deduplicate_shelf_slots(movies: DataFrame) -> DataFrame:
    """Deduplicate movies by shelf and slot, keeping the lowest ``movie_id``."""
    detail_cols = [
        column
        for column in movies.columns
        if column not in ("shelf_id", "slot", "movie_id")
    ]
    first_movie = F.min(struct("movie_id", *detail_cols)).alias("holder")
    return (
        movies.groupBy("shelf_id", "slot")
        .agg(first_movie)
        .select("shelf_id", "slot", "holder.*")
    )


def unpivot_lists(rating_lists: DataFrame, slot_movies: DataFrame | Sized) -> DataFrame:
    """Explode positional lists into one row per rating and left join the output of ``deduplicate_shelf_slots``."""
    ratings = rating_lists.selectExpr(
        "user_id", "shelf_id", "posexplode(ratings) AS (slot, rating)"
    ).filter(is_rated())
    return balanced_join(ratings, slot_movies, ["shelf_id", "slot"], "left")


def _group_raters_by_item(ratings: DataFrame, num_shards: int) -> Sized:
    shard = expr(f"int(pmod(xxhash64(user_id), {num_shards})) AS shard")
    entries = expr("collect_list(struct(user_id, tinyint(rating) AS stars)) AS entries")
    grouped = ratings.groupBy("item_id", shard).agg(entries)
    comparisons = expr(f"sum(pow(size(raters), 2)) * {num_shards}")
    return materialize_with_stats(
        grouped.selectExpr(
            "item_id", "shard", "entries.user_id AS raters", "entries.stars"
        ),
        work=comparisons,
    )


class RatingMatrix:
    """Materialized ``(user_id, item_id, rating)`` rows, unique per user and item, with skewed keys identified.

    An item with more than ``popular_above`` raters is popular, and a user with more than ``prolific_above``
    ratings is prolific. Neighbour search and voting handle these skewed keys separately to avoid quadratic
    work. The thresholds never affect exact results. Derived tables are computed lazily and cached.
    """

    def __init__(
        self,
        ratings: DataFrame,
        item: str = "movie_id",
        popular_above: int = 256,
        prolific_above: int = 2048,
    ):
        self.ratings = materialize_with_stats(
            ratings.selectExpr("user_id", f"`{item}` AS item_id", "rating"),
            write_interim,
        )
        self.popular_above = popular_above
        self.prolific_above = prolific_above

    def ratings_of(self, users: DataFrame | None) -> DataFrame:
        """Return the ratings for each ``user_id`` in ``users``, or all ratings if ``users`` is None."""
        if users is None:
            return self.ratings.table
        return balanced_join(
            self.ratings.table,
            users.select("user_id").distinct(),
            ["user_id"],
            "left_semi",
        )

    @cached_property
    def popular_items(self) -> Sized:
        """The ``item_id`` of every popular item."""
        return self._crowded("item_id")

    @cached_property
    def prolific_users(self) -> Sized:
        """The ``user_id`` of every prolific user."""
        return self._crowded("user_id")

    @cached_property
    def niche_audiences(self) -> Sized:
        """Parallel ``raters`` and ``stars`` arrays for each non-popular item, all in ``shard`` 0."""
        niche_ratings = self.ratings.table
        if self.popular_items.rows:
            niche_ratings = balanced_join(
                niche_ratings, self.popular_items, ["item_id"], "left_anti"
            )
        return _group_raters_by_item(niche_ratings, 1)

    @cached_property
    def sharded_audiences(self) -> Sized:
        """Parallel ``raters`` and ``stars`` arrays for every item, sharded by user hash to keep the arrays short."""
        return _group_raters_by_item(
            self.ratings.table,
            -(-self.popular_items.figures["largest"] // self.popular_above),
        )

    @cached_property
    def popular_ratings(self) -> Sized:
        """The ratings of popular items. ``place`` is the row number per item and rating, ordered by ``user_id``."""
        ratings = balanced_join(
            self.ratings.table, self.popular_items, ["item_id"], "left_semi"
        )
        return materialize_with_stats(
            with_running_totals(
                ratings, ["item_id", "rating"], ["user_id"], {"place": lit(1)}
            )
        )

    @cached_property
    def rating_counts(self) -> Sized:
        """The number of ratings per user, in the ``rated`` column."""
        return materialize_with_stats(
            self.ratings.table.groupBy("user_id").agg(count("*").alias("rated"))
        )

    @cached_property
    def _crowded_keys(self) -> Sized:
        """The skewed keys (popular items and prolific users), computed in a single pass."""
        thresholds = {"item_id": self.popular_above, "user_id": self.prolific_above}
        stack_args = ", ".join(
            f"'{key}', bigint({key}), {threshold}"
            for key, threshold in thresholds.items()
        )
        grouped = self.ratings.table.selectExpr(
            f"stack(2, {stack_args}) AS (kind, id, most)"
        ).groupBy("kind", "id", "most")
        stats = {
            key: expr(
                f"array(count_if(kind = '{key}'), max(if(kind = '{key}', count, 0)))"
            )
            for key in thresholds
        }
        return materialize_with_stats(grouped.count().filter("count > most"), **stats)

    def _crowded(self, key: str) -> Sized:
        skewed_keys = self._crowded_keys
        num_keys, max_count = skewed_keys.figures[key]
        skewed_ids = skewed_keys.table.filter(col("kind") == key).selectExpr(
            f"id AS {key}"
        )
        return Sized(skewed_ids, num_keys, skewed_keys.size, {"largest": max_count})
