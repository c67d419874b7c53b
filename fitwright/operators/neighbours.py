"""Exact nearest neighbours in a sparse rating matrix.

The distance between two users is the Euclidean distance between their ratings of co-rated items. Users with no item
in common are not neighbours, and ties are broken by the lower id.

Comparing all raters of an item is quadratic, so it is done only for niche items, whose audience (list of raters) is
bounded: each audience is joined once per block of users, and only the top candidates per user are kept.

The raters of a popular item are instead sorted into queues by rating and then by id. An entry whose rating differs
from the user's by ``diff`` has the lower bound ``(diff ** 2, id)``, which only increases along a queue. The niche
candidates, sorted by partial distance, form one more such queue. Each user's queues are scanned from the head, and
only while an unread entry could still outrank the user's k-th neighbour (the threshold algorithm of Fagin, Lotem and
Naor, 2003). When a deeper scan would cost more than comparing with all users, the search falls back to brute force,
run per shard and once per distinct set of ratings. An approximate search never scans that deep: it uses
``neighbour_index`` immediately for users with many queues, and for the rest as soon as the next scan would cost more
than the previous one.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, expr, lit, pmod, xxhash64

from fitwright.operators import neighbour_index
from fitwright.operators.blocks import group_starts, map_small_groups
from fitwright.operators.joins import (
    Sized,
    balanced_join,
    select_with_aliases,
    materialize_with_stats,
)
from fitwright.operators.ranking import top_n_per_group
from fitwright.operators.ratings import STARS, RatingMatrix
from fitwright.parallelism import shuffle_partition_count, task_count
from fitwright.workspace import checkpoint

_DEPTH_PER_NEIGHBOUR = 4
_DEPTH_GROWTH = 8
# Scanning a queue to this depth costs about as much as a full comparison with the largest niche audience.
_BREAK_EVEN_DEPTH = 2
# Scan cost is quadratic in a user's popular item count. Above this limit, the index is cheaper than even the first scan.
_MOST_QUEUED_ITEMS = 7
_RATINGS_PER_BLOCK = 4_096
_COMPARISONS_PER_TASK = 200_000, 20_000_000
_MAX_TASKS_PER_PARTITION = 4
_GAP_BITS = len(STARS).bit_length()
_MAX_LONG_SQL = f"{2**63 - 1}L"
_NEIGHBOURS_SCHEMA = (
    "user_id bigint, other_id bigint, squared bigint, shared bigint, neighbour_rank int"
)


def _rank_key_sql(squared_sql: str, other_id_sql: str) -> str:
    """Return the SQL for the sort key that ranks candidates."""
    return f"named_struct('squared', bigint({squared_sql}), 'other_id', {other_id_sql})"


def _aggregate_pair_distances(ratings: DataFrame) -> DataFrame:
    """Aggregate ``rating`` and ``other_rating`` into a ``squared`` distance and ``shared`` item count per user pair."""
    agg_exprs = (
        "sum((rating - other_rating) * (rating - other_rating)) AS squared",
        "count(*) AS shared",
    )
    return (
        ratings.filter("user_id != other_id")
        .groupBy("user_id", "other_id")
        .agg(*map(expr, agg_exprs))
    )


def _rank_neighbours(pairs: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(
        pairs, ["user_id"], ["squared", "other_id"], count, "neighbour_rank"
    )


def compute_user_distances(matrix: RatingMatrix, users: DataFrame) -> DataFrame:
    """Return ``(user_id, other_id, shared, distance)`` from the given users to every user with a co-rated item."""
    user_ratings = matrix.ratings_of(users)
    if matrix.ratings.fits_broadcast:
        # Partition by user so that the pairs are aggregated locally, without a shuffle.
        user_ratings = user_ratings.repartition(
            shuffle_partition_count(user_ratings.sparkSession), "user_id"
        )
    other_ratings = select_with_aliases(
        matrix.ratings, "item_id", other_id="user_id", other_rating="rating"
    )
    pairs = _aggregate_pair_distances(
        balanced_join(user_ratings, other_ratings, ["item_id"])
    )
    return pairs.selectExpr(
        "user_id", "other_id", "shared", "sqrt(squared) AS distance"
    )


def get_shared_ratings(
    matrix: RatingMatrix, pairs: DataFrame, left_id_col: str, right_id_col: str
) -> DataFrame:
    """Return each pair's co-rated items, with the left user's ``rating`` and the right user's ``other_rating``."""
    left_ratings = select_with_aliases(
        matrix.ratings, "item_id", "rating", **{left_id_col: "user_id"}
    )
    right_ratings = select_with_aliases(
        matrix.ratings, "item_id", other_rating="rating", **{right_id_col: "user_id"}
    )
    items = balanced_join(pairs, left_ratings, [left_id_col], costly_left=True)
    return balanced_join(
        items, right_ratings, [right_id_col, "item_id"], costly_left=True
    )


def find_nearest_neighbours(
    matrix: RatingMatrix,
    count: int,
    users: DataFrame | None = None,
    miss_share: float = 0.0,
) -> DataFrame:
    """Return ``(user_id, neighbour_rank, neighbour_id, distance, shared)`` for the given users, or for all users.

    The result is exact by default. A positive ``miss_share`` allows early stopping: equidistant users are treated as
    interchangeable, and up to that fraction of users may get neighbours that are not the nearest. This limit is
    guaranteed for queue scans and validated on a sample for index searches. Distances are always exact, and every
    user still gets as many neighbours as the exact search would return.
    """
    if count < 1:
        raise ValueError("The number of neighbours must be at least 1.")
    user_ratings = matrix.ratings_of(users)
    if matrix.popular_items.rows:
        nearest = _search_queues(matrix, user_ratings, count, miss_share)
    else:
        nearest = _best_partners(matrix, user_ratings, matrix.niche_audiences, count)
    return nearest.selectExpr(
        "user_id",
        "neighbour_rank",
        "other_id AS neighbour_id",
        "sqrt(squared) AS distance",
        "shared",
    )


def skip_nearest(neighbours: DataFrame) -> DataFrame:
    """Drop each user's nearest neighbour and decrement the remaining ranks."""
    return neighbours.filter("neighbour_rank > 1").withColumn(
        "neighbour_rank", col("neighbour_rank") - 1
    )


def _best_partners(
    matrix: RatingMatrix, user_ratings: DataFrame, audiences: Sized, count: int
) -> DataFrame:
    """Return each user's ``count`` nearest candidates per shard, using only the items in ``audiences``."""
    spark = user_ratings.sparkSession
    n_tasks = task_count(
        spark, int(audiences.figures["work"] or 0), *_COMPARISONS_PER_TASK
    )
    n_tasks = min(n_tasks, _MAX_TASKS_PER_PARTITION * shuffle_partition_count(spark))
    prolific = matrix.prolific_users
    regular_ratings = (
        balanced_join(user_ratings, prolific, ["user_id"], "left_anti")
        if prolific.rows
        else user_ratings
    )

    # Repartition users before the join so that broadcast audiences are never shuffled.
    n_blocks = max(
        matrix.ratings.rows // _RATINGS_PER_BLOCK, _MAX_TASKS_PER_PARTITION * n_tasks
    )
    partitioned = regular_ratings.withColumn(
        "block", pmod(xxhash64("user_id"), lit(n_blocks))
    ).repartition(n_tasks, "block")
    queries = partitioned.groupBy("block", "item_id").agg(
        expr("collect_list(struct(user_id, rating)) AS askers")
    )
    joined = balanced_join(queries, audiences, ["item_id"], costly_left=True).drop(
        "item_id"
    )
    find_nearest = partial(_find_nearest_in_blocks, count=count)
    nearest = map_small_groups(
        joined,
        ["block", "shard"],
        find_nearest,
        _NEIGHBOURS_SCHEMA,
        None if audiences.fits_broadcast else n_tasks,
    )
    if not prolific.rows:
        return nearest
    # A prolific user's audiences would not fit in one task, so their distances use a distributed aggregation.
    prolific_ratings = balanced_join(
        user_ratings, prolific, ["user_id"], "left_semi"
    ).repartition(n_tasks, "user_id", "item_id")
    pairs = balanced_join(prolific_ratings, audiences, ["item_id"]).selectExpr(
        "user_id",
        "rating",
        "inline(arrays_zip(raters, stars)) AS (other_id, other_rating)",
    )
    return nearest.union(_rank_neighbours(_aggregate_pair_distances(pairs), count))


def _find_nearest_in_blocks(
    items: pa.Table, starts: np.ndarray, count: int
) -> pa.Table:
    lengths = np.diff(starts, append=items.num_rows)
    return pa.concat_tables(
        _find_nearest_in_block(items.slice(*block), count)
        for block in zip(starts, lengths)
    )


def _find_nearest_in_block(items: pa.Table, count: int) -> pa.Table:
    """Compare each item's query users (``askers``) with its raters, and keep the ``count`` nearest per query user."""
    n_queries, n_raters = (
        pc.list_value_length(items[name]).to_numpy() for name in ("askers", "raters")
    )
    query_ids, ratings = (
        field.to_numpy() for field in pc.list_flatten(items["askers"]).flatten()
    )
    user_ids, query_idx = np.unique(query_ids, return_inverse=True)
    other_ids, rater_idx = np.unique(
        pc.list_flatten(items["raters"]).to_numpy(), return_inverse=True
    )
    sizes = np.repeat(n_raters, n_queries)
    rater_offsets = np.arange(sizes.sum()) + np.repeat(
        np.repeat(n_raters.cumsum(), n_queries) - sizes.cumsum(), sizes
    )
    diffs = np.abs(
        np.repeat(ratings, sizes)
        - pc.list_flatten(items["stars"]).to_numpy()[rater_offsets]
    )

    # Pack user, candidate and rating difference into one integer, which sorts much faster than multiple keys.
    packed = (
        np.repeat(query_idx * len(other_ids), sizes) + rater_idx[rater_offsets]
    ) << _GAP_BITS | diffs
    packed = np.sort(packed.astype(np.min_scalar_type(packed.max()))).astype(np.int64)
    pair_keys = packed >> _GAP_BITS
    diffs = packed & (2**_GAP_BITS - 1)
    pair_starts = group_starts([pair_keys])
    user_idx, other_idx = np.divmod(pair_keys[pair_starts], len(other_ids))
    squared = np.add.reduceat(diffs * diffs, pair_starts)
    n_shared = np.diff(pair_starts, append=len(pair_keys))

    order = np.argsort(user_idx * (squared.max() + 1) + squared, kind="stable")
    order = order[user_ids[user_idx[order]] != other_ids[other_idx[order]]]
    ranks = (
        np.arange(1, len(order) + 1)
        - np.searchsorted(user_idx[order], np.arange(len(user_ids)))[user_idx[order]]
    )
    top_idx = order[ranks <= count]
    ranks = np.int32(ranks[ranks <= count])
    columns = (
        user_ids[user_idx[top_idx]],
        other_ids[other_idx[top_idx]],
        squared[top_idx],
        n_shared[top_idx],
        ranks,
    )
    return pa.table(
        list(columns), ["user_id", "other_id", "squared", "shared", "neighbour_rank"]
    )


def _search_queues(
    matrix: RatingMatrix, user_ratings: DataFrame, count: int, miss_share: float
) -> DataFrame:
    """Scan the queues with iterative deepening, repeating only for users whose neighbours are still unresolved."""

    def search_exact(users: DataFrame) -> DataFrame:
        return _search_brute_force(
            matrix, balanced_join(user_ratings, users, ["user_id"], "left_semi"), count
        )

    def should_use_index(n_users: int) -> bool:
        return miss_share > 0 and n_users > 2 * neighbour_index.AUDITED_USERS

    popular_counts = (
        balanced_join(user_ratings, matrix.popular_items, ["item_id"], "left_semi")
        .groupBy("user_id")
        .count()
    )
    is_dense = col("count") > _MOST_QUEUED_ITEMS
    # Most users have neighbours at distance 0, so the first scan is limited to that distance.
    queue_users = materialize_with_stats(
        popular_counts.withColumn("bound", expr(_rank_key_sql("0", _MAX_LONG_SQL))),
        dense=count_if(is_dense),
    )
    niche_only = balanced_join(user_ratings, queue_users, ["user_id"], "left_anti")
    results = [_best_partners(matrix, niche_only, matrix.niche_audiences, count)]
    if should_use_index(queue_users.figures["dense"]):
        dense_users, queue_users = (
            materialize_with_stats(queue_users.table.filter(condition))
            for condition in (is_dense, ~is_dense)
        )
        results.append(
            neighbour_index.search_index(
                matrix, dense_users, count, miss_share * dense_users.rows, search_exact
            )
        )

    unresolved = select_with_aliases(queue_users, "user_id", "bound")
    depth = _DEPTH_PER_NEIGHBOUR * count
    miss_budget = miss_share * unresolved.rows
    prev_user_count = math.inf
    while unresolved.rows:
        user_ratings = checkpoint(
            balanced_join(user_ratings.drop("bound"), unresolved, ["user_id"])
        )
        too_deep = (
            depth * matrix.popular_above
            >= _BREAK_EVEN_DEPTH * matrix.popular_items.figures["largest"]
        )
        if should_use_index(unresolved.rows) and (
            too_deep or unresolved.rows * _DEPTH_GROWTH > prev_user_count
        ):
            results.append(
                neighbour_index.search_index(
                    matrix, unresolved, count, miss_budget, search_exact
                )
            )
            break
        if too_deep:
            results.append(_search_brute_force(matrix, user_ratings, count))
            break
        prev_user_count = unresolved.rows
        candidates = checkpoint(_read_queue_heads(matrix, user_ratings, depth))
        nearest = checkpoint(
            _rank_neighbours(
                _compute_exact_distances(
                    matrix, candidates.filter("user_id != other_id")
                ),
                count,
            )
        )
        unresolved = materialize_with_stats(
            _find_unresolved_users(
                unresolved.table, candidates, nearest, count, exact_ties=not miss_share
            )
        )
        if 0 < unresolved.rows <= miss_budget:
            # The remaining users fit the miss budget, so stop early except for those with too few neighbours.
            incomplete = materialize_with_stats(
                unresolved.table.filter(f"bound.squared = {_MAX_LONG_SQL}")
            )
            unresolved, miss_budget = incomplete, miss_budget - (
                unresolved.rows - incomplete.rows
            )
        results.append(balanced_join(nearest, unresolved, ["user_id"], "left_anti"))
        depth *= _DEPTH_GROWTH
    return reduce(DataFrame.unionByName, results)


def _search_brute_force(
    matrix: RatingMatrix, user_ratings: DataFrame, count: int
) -> DataFrame:
    """Run a brute-force search, deduplicating users by a 128-bit hash of their ratings.

    Each user's neighbours are selected from their group's representative and its nearest neighbours.
    """
    hash_exprs = (
        "bit_xor(xxhash64(item_id, rating)) AS high",
        "bit_xor(xxhash64(rating, item_id)) AS low",
    )
    dedup_key = ["high", "low", "rated"]
    users = checkpoint(
        user_ratings.groupBy("user_id").agg(
            *map(expr, hash_exprs), F.count("*").alias("rated")
        )
    )
    representatives = materialize_with_stats(
        users.groupBy(*dedup_key).agg(F.min("user_id").alias("deputy_id"))
    )
    query_ratings = balanced_join(
        user_ratings,
        select_with_aliases(representatives, user_id="deputy_id"),
        ["user_id"],
        "left_semi",
    )
    # Fetch one extra neighbour, because a user may be among their own representative's neighbours.
    nearest = _rank_neighbours(
        _best_partners(matrix, query_ratings, matrix.sharded_audiences, count + 1),
        count + 1,
    )
    self_pairs = representatives.table.selectExpr(
        "deputy_id", "deputy_id AS other_id", "0L AS squared", "rated AS shared"
    )
    group_candidates = self_pairs.union(
        nearest.select("user_id", "other_id", "squared", "shared")
    )
    members = balanced_join(users, representatives, dedup_key).select(
        "user_id", "deputy_id"
    )
    candidates = balanced_join(
        members, group_candidates, ["deputy_id"], costly_left=True
    ).drop("deputy_id")
    return _rank_neighbours(candidates.filter("user_id != other_id"), count)


def _read_queue_heads(
    matrix: RatingMatrix, user_ratings: DataFrame, depth: int
) -> DataFrame:
    """Return the distinct candidates in the first ``depth`` entries of each user's queues, up to the user's ``bound``.

    ``edge`` is set on the entry at which a scan reached the depth limit, and is a lower bound on its squared distance.
    """
    queues = (
        balanced_join(user_ratings, matrix.popular_items, ["item_id"], "left_semi")
        .withColumn("other_rating", explode(lit(list(STARS))))
        .withColumn(
            "squared", expr("bigint((rating - other_rating) * (rating - other_rating))")
        )
        .filter("squared <= bound.squared")
    )
    entries = select_with_aliases(
        matrix.popular_ratings,
        "item_id",
        "place",
        other_id="user_id",
        other_rating="rating",
    ).table
    popular = balanced_join(
        queues, entries.filter(col("place") <= depth), ["item_id", "other_rating"]
    )
    popular = popular.filter(f"{_rank_key_sql('squared', 'other_id')} <= bound")
    niche = _best_partners(
        matrix, user_ratings, matrix.niche_audiences, depth
    ).withColumnRenamed("neighbour_rank", "place")
    columns = "user_id", "other_id", f"if(place = {depth}, squared, NULL) AS edge"
    candidates = popular.selectExpr(*columns).union(niche.selectExpr(*columns))
    return candidates.groupBy("user_id", "other_id").agg(F.min("edge").alias("edge"))


def _compute_exact_distances(matrix: RatingMatrix, pairs: DataFrame) -> DataFrame:
    """Compute each pair's exact squared distance, joining from the user with fewer ratings."""
    counts = matrix.rating_counts
    with_counts = balanced_join(
        pairs.select("user_id", "other_id"), counts, ["user_id"]
    )
    with_counts = balanced_join(
        with_counts,
        select_with_aliases(counts, other_id="user_id", other_rated="rated"),
        ["other_id"],
        costly_left=True,
    )
    ordered_pairs = with_counts.selectExpr(
        "user_id",
        "other_id",
        "if(rated <= other_rated, user_id, other_id) AS light_id",
        "if(rated <= other_rated, other_id, user_id) AS heavy_id",
    )
    return _aggregate_pair_distances(
        get_shared_ratings(matrix, ordered_pairs, "light_id", "heavy_id")
    )


def _find_unresolved_users(
    users: DataFrame,
    candidates: DataFrame,
    nearest: DataFrame,
    count: int,
    exact_ties: bool,
) -> DataFrame:
    """Return users whose k-th neighbour an unread entry could outrank, with that neighbour as their new ``bound``."""
    kth_neighbours = nearest.filter(col("neighbour_rank") == count)
    bounds = (
        kth_neighbours.selectExpr(
            "user_id",
            "NULL AS read_up_to",
            f"{_rank_key_sql('squared', 'other_id')} AS bound",
        )
        .union(users.selectExpr("user_id", "bound", "NULL"))
        .union(
            candidates.filter("edge IS NOT NULL").selectExpr(
                "user_id", _rank_key_sql("edge", "other_id"), "NULL"
            )
        )
    )
    progress = bounds.groupBy("user_id").agg(
        expr("min(read_up_to) AS read_up_to"),
        expr(
            f"coalesce(min(bound), {_rank_key_sql(_MAX_LONG_SQL, _MAX_LONG_SQL)}) AS bound"
        ),
    )
    could_improve = (
        "bound > read_up_to" if exact_ties else "bound.squared > read_up_to.squared"
    )
    return progress.filter(could_improve).select("user_id", "bound")
