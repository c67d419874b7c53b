"""Approximate nearest neighbour search for users who rate too many popular items to search by per-item rater lists.

Users are hashed by the signs of random projections of their ratings (Charikar, 2002), so similar users share buckets
of bounded size and each hash table has a constant cost per user, regardless of the user count. Tables are added while
they improve recall enough. If the ratings have no structure for the index to exploit, the remaining users are compared
by brute force with increasing fractions of all users. A user whose neighbours are all at distance 0 is excluded from
further search.

The index's recall is measured rather than assumed. An exact search on a sample of users provides the ground truth, and
the search stops once this audit shows with confidence that few enough users are missing their nearest neighbours.
"""

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, explode, expr, lit, pmod, xxhash64

from fitwright.operators.blocks import split_into_lists, map_small_groups
from fitwright.operators.joins import (
    Sized,
    balanced_join,
    cogroup_in_tiles,
    select_with_aliases,
    materialize_with_stats,
)
from fitwright.operators.ranking import top_n_per_group
from fitwright.operators.ratings import RatingMatrix
from fitwright.parallelism import shuffle_partition_count
from fitwright.workspace import checkpoint, write_interim

log = logging.getLogger(__name__)

AUDITED_USERS = 800
BUCKET_USERS = 192
TILE_USERS = 2_048

_SKETCH_WORDS = 4
_INITIAL_HASH_TABLES = 4
# An index that compares a user with more than this fraction of all users is no cheaper than a brute-force scan.
_MAX_INDEXED_FRACTION = 1 / 4
_MIN_GAIN = 1 / 4
_SCAN_GROWTH_FACTOR = 3
_ITEMS_PER_BATCH = 512
_PAIRS_SCHEMA = "user_id bigint, other_id bigint, squared bigint, shared bigint"
_PAIR_COLUMNS = [column.split()[0] for column in _PAIRS_SCHEMA.split(", ")]


def search_index(
    matrix: RatingMatrix,
    users: Sized,
    count: int,
    max_misses: float,
    exact_search: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return ``count`` ranked neighbours per user, matching the exact distances for all but ``max_misses`` users.

    ``exact_search`` runs an exhaustive search for a DataFrame of users. It is the fallback for users with too few
    neighbours, and provides the audit's ground truth if there are prolific users, since they have no profile.
    """
    users = select_with_aliases(users, "user_id")
    sample_df = checkpoint(
        users.table.orderBy(xxhash64("user_id"), "user_id").limit(AUDITED_USERS)
    )
    profiles = _build_profiles(matrix)
    ground_truth_df = (
        exact_search(sample_df)
        if matrix.prolific_users.rows
        else _rank_neighbours(_scan_candidates(profiles, sample_df, count), count)
    )
    state = _SearchState(
        profiles, users, count, materialize_with_stats(ground_truth_df)
    )
    max_miss_rate = max_misses / users.rows
    num_profiles = state.profiles.rows

    tables = range(_INITIAL_HASH_TABLES)
    while (
        state.likely_misses > max_miss_rate
        and tables.stop * BUCKET_USERS <= _MAX_INDEXED_FRACTION * num_profiles
    ):
        previous_miss_rate = state.likely_misses
        state.absorb(state.bucket_partners(tables), len(tables) * BUCKET_USERS)
        if state.likely_misses > (1 - _MIN_GAIN) * previous_miss_rate:
            break
        tables = range(tables.stop, 2 * tables.stop)

    shards = range(-(-num_profiles // TILE_USERS))
    scan_shards = shards[:_SCAN_GROWTH_FACTOR]
    while state.likely_misses > max_miss_rate and scan_shards:
        shard_filter = pmod(F.hash("user_id"), lit(len(shards))).between(
            scan_shards[0], scan_shards[-1]
        )
        state.absorb(
            _scan_candidates(profiles, state.pending, count, shard_filter),
            num_profiles * len(scan_shards) // len(shards),
        )
        scan_shards = shards[scan_shards.stop : _SCAN_GROWTH_FACTOR * scan_shards.stop]

    # If the audit still fails after a full scan, the missing neighbours are prolific users.
    needs_exact_search = (
        state.likely_misses > max_miss_rate and matrix.prolific_users.rows
    )
    complete_users_df = state.best.filter(col("neighbour_rank") == count).select(
        "user_id"
    )
    fallback_users = (
        state.pending
        if needs_exact_search
        else materialize_with_stats(
            users.table.join(complete_users_df, "user_id", "left_anti")
        )
    )
    neighbours_df = balanced_join(state.best, fallback_users, ["user_id"], "left_anti")
    return (
        neighbours_df.unionByName(exact_search(fallback_users.table))
        if fallback_users.rows
        else neighbours_df
    )


class _SearchState:
    """Track the ``best`` neighbours so far, the ``pending`` users and an upper confidence bound on the miss rate."""

    def __init__(self, profiles: Sized, users: Sized, count: int, ground_truth: Sized):
        self.profiles = profiles
        self.pending = users
        self.likely_misses = 1.0
        self.best = ground_truth.table.limit(0)
        self._count = count
        self._truth = ground_truth
        self._audited = min(users.rows, AUDITED_USERS)

    def absorb(self, pairs_df: DataFrame, comparisons_per_user: int) -> None:
        """Merge new candidate pairs into the best neighbours, then update the pending users and miss rate."""
        log.info(
            "comparing %d users with at most about %d others each",
            self.pending.rows,
            comparisons_per_user,
        )
        self.best = checkpoint(
            _rank_neighbours(
                pairs_df.union(self.best.select(*_PAIR_COLUMNS)), self._count
            )
        )
        resolved_df = self.best.filter(
            f"neighbour_rank = {self._count} AND squared = 0"
        )
        self.pending = materialize_with_stats(
            self.pending.table.join(resolved_df, "user_id", "left_anti")
        )

        join_keys = ["user_id", "neighbour_rank", "squared"]
        matched_df = balanced_join(
            self.best,
            select_with_aliases(self._truth, *join_keys),
            join_keys,
            "left_semi",
        ).select(*join_keys)
        misses = len(
            {
                row.user_id
                for row in set(self._truth.table.select(*join_keys).collect())
                - set(matched_df.collect())
            }
        )
        # Upper bound of the score interval for a Poisson mean, at two standard errors.
        self.likely_misses = min(
            (misses + 2 + 2 * math.sqrt(misses + 1)) / self._audited, 1.0
        )

    def bucket_partners(self, tables: range) -> DataFrame:
        """Find the pending users' nearest candidates per hash table, salting oversized buckets into even parts."""
        num_bits = max(math.ceil(math.log2(self.profiles.rows / BUCKET_USERS)), 1)
        buckets = array(*(expr(_bucket_sql(table, num_bits)) for table in tables))
        query_users = self.pending.subset(lambda df: df.withColumn("asks", lit(True)))
        flagged_df = balanced_join(
            self.profiles.table, query_users, ["user_id"], "left"
        ).fillna(False, ["asks"])
        bucket_sizes_df = (
            self.profiles.table.select(explode(buckets).alias("bucket"))
            .groupBy("bucket")
            .count()
        )
        oversized_df = bucket_sizes_df.filter(col("count") > BUCKET_USERS).selectExpr(
            "bucket", f"ceil(count / {BUCKET_USERS}) parts"
        )

        members_df = balanced_join(
            flagged_df.withColumn("bucket", explode(buckets)),
            oversized_df,
            ["bucket"],
            "left",
        )
        salted_df = members_df.withColumn(
            "part", expr("pmod(xxhash64(user_id, bucket), coalesce(parts, 1))")
        )
        find_nearest = partial(_find_nearest_in_buckets, count=self._count)
        num_partitions = shuffle_partition_count(salted_df.sparkSession)
        return map_small_groups(
            salted_df.drop("sketch", "parts"),
            ["bucket", "part"],
            find_nearest,
            _PAIRS_SCHEMA,
            num_partitions,
        )


def _rank_neighbours(pairs_df: DataFrame, count: int) -> DataFrame:
    distinct_df = pairs_df.repartition("user_id").distinct()
    return top_n_per_group(
        distinct_df, ["user_id"], ["squared", "other_id"], count, "neighbour_rank"
    )


def _scan_candidates(
    profiles: Sized, users: DataFrame | Sized, count: int, among: Column | str = "true"
) -> DataFrame:
    """Find the users' nearest neighbours with a tiled scan of the profiles matching the predicate ``among``."""
    keyed_df = profiles.table.drop("sketch").withColumn("everyone", lit(0))
    queries_df = checkpoint(balanced_join(keyed_df, users, ["user_id"], "left_semi"))
    find_nearest = partial(closest_among, count=count)
    pairs_df = cogroup_in_tiles(
        queries_df,
        keyed_df.filter(among),
        ["everyone"],
        find_nearest,
        _PAIRS_SCHEMA,
        TILE_USERS,
        TILE_USERS,
    )
    return top_n_per_group(
        pairs_df, ["user_id"], ["squared", "other_id"], count, "rank"
    ).drop("rank")


def _build_profiles(matrix: RatingMatrix) -> Sized:
    """Build each non-prolific user's profile: ``items``, ``stars`` and a ``sketch`` of their mean-centred ratings."""
    ratings_df = balanced_join(
        matrix.ratings.table, matrix.prolific_users, ["user_id"], "left_anti"
    )
    item_means_df = ratings_df.groupBy("item_id").agg(avg("rating").alias("mean"))
    entry_sql = "struct(bigint(item_id) AS item, tinyint(rating) AS stars, int(256 * (rating - mean)) AS leaning)"
    user_ratings_df = (
        balanced_join(ratings_df, item_means_df, ["item_id"])
        .groupBy("user_id")
        .agg(expr(f"collect_list({entry_sql}) AS rated"))
    )
    profiles_df = user_ratings_df.selectExpr(
        "bigint(user_id) AS user_id",
        "rated.item AS items",
        "rated.stars",
        "rated.leaning",
    )

    def add_sketches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BUCKET_USERS):
                chunk = batch.slice(start, BUCKET_USERS)
                yield chunk.drop_columns("leaning").append_column(
                    "sketch", _compute_sketches(chunk["items"], chunk["leaning"])
                )

    schema = "user_id bigint, items array<bigint>, stars array<tinyint>, sketch array<bigint>"
    return materialize_with_stats(
        profiles_df.mapInArrow(add_sketches, schema), write_interim
    )


def _compute_sketches(
    items: pa.ListArray, centred_ratings: pa.ListArray
) -> pa.ListArray:
    """Compute SimHash sketches: each bit is the sign of a user's centred ratings summed with hashed per-item signs."""
    hashes = items.flatten().to_numpy().view(np.uint64)
    weights = centred_ratings.flatten().to_numpy()[:, None]
    starts = items.offsets.to_numpy()[:-1] - items.offsets[0].as_py()
    words = []
    for _ in range(_SKETCH_WORDS):
        for _ in range(3):
            hashes = (hashes + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(29)
        signs = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        projections = np.add.reduceat(np.where(signs, weights, -weights), starts)
        words.append(np.packbits(projections > 0, axis=1).view(np.int64))
    return split_into_lists(
        np.hstack(words).ravel(), _SKETCH_WORDS * np.arange(len(items))
    )


def _bucket_sql(table: int, num_bits: int) -> str:
    """Return SQL for a user's bucket in one hash table, using a random subset of sketch bits sampled per table."""
    selected_bits = (
        np.random.default_rng(table).permutation(64 * _SKETCH_WORDS) < num_bits
    )
    masks = np.packbits(selected_bits).view(np.int64)
    return f"xxhash64({table}, {', '.join(f'sketch[{word}] & {mask}L' for word, mask in enumerate(masks))})"


def _find_nearest_in_buckets(
    members: pa.Table, starts: np.ndarray, count: int
) -> pa.Table:
    buckets = (
        members.slice(*span)
        for span in zip(starts, np.diff(starts, append=len(members)))
    )
    return pa.concat_tables(
        closest_among(bucket.filter(bucket["asks"]), bucket, count)
        for bucket in buckets
    ).combine_chunks()


def closest_among(askers: pa.Table, others: pa.Table, count: int) -> pa.Table:
    """Find each query user's ``count`` nearest co-raters in a bounded set of profiles, using matrix products.

    With ``a`` and ``b`` zero where unrated, a squared distance sums ``a * a * sign(b) + sign(a) * b * b - 2 * a * b``.
    These values are small integers, so float32 represents them exactly.
    """
    sides = askers, others.sort_by("user_id")
    user_ids, other_ids = (side["user_id"].to_numpy() for side in sides)
    ratings = [_flatten_ratings(side) for side in sides]
    common_items = np.intersect1d(ratings[0][1], ratings[1][1])
    squared_distances, shared_counts = np.zeros(
        (2, len(user_ids), len(other_ids)), np.float32
    )
    for start in range(0, len(common_items), _ITEMS_PER_BATCH):
        a, b = (
            _to_dense_matrix(
                *side_ratings, len(side), common_items[start : start + _ITEMS_PER_BATCH]
            )
            for side_ratings, side in zip(ratings, sides)
        )
        squared_distances += (
            np.hstack([a * a, np.sign(a), -2 * a]) @ np.hstack([np.sign(b), b * b, b]).T
        )
        shared_counts += np.sign(a) @ np.sign(b).T
    squared_distances[(shared_counts == 0) | (user_ids[:, None] == other_ids)] = np.inf

    results = [np.empty((len(_PAIR_COLUMNS), 0), np.int64)]
    for _ in range(min(count, len(other_ids))):
        nearest = squared_distances.argmin(axis=1)
        matched_rows = np.flatnonzero(
            np.isfinite(squared_distances[np.arange(len(nearest)), nearest])
        )
        pair_indices = matched_rows, nearest[matched_rows]
        results.append(
            np.array(
                [
                    user_ids[matched_rows],
                    other_ids[nearest[matched_rows]],
                    np.int64(squared_distances[pair_indices]),
                    np.int64(shared_counts[pair_indices]),
                ]
            )
        )
        squared_distances[pair_indices] = np.inf
    return pa.table(list(np.hstack(results)), _PAIR_COLUMNS)


def _flatten_ratings(profiles: pa.Table) -> tuple[np.ndarray, ...]:
    row_indices = np.repeat(
        np.arange(len(profiles)), pc.list_value_length(profiles["items"]).to_numpy()
    )
    return row_indices, *(
        pc.list_flatten(profiles[name]).to_numpy() for name in ("items", "stars")
    )


def _to_dense_matrix(
    row_indices: np.ndarray,
    items: np.ndarray,
    ratings: np.ndarray,
    num_users: int,
    columns: np.ndarray,
) -> np.ndarray:
    col_indices = np.searchsorted(columns, items).clip(max=len(columns) - 1)
    is_present = columns[col_indices] == items
    dense = np.zeros((num_users, len(columns)), np.float32)
    dense[row_indices[is_present], col_indices[is_present]] = ratings[is_present]
    return dense
