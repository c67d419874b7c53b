"""Exact nearest neighbours within dense rating matrices, where users with no co-rated items are at distance 0.

Every user on a shelf is a candidate, and ties go to the lowest id. Candidates are therefore scanned in id order,
in batches of increasing size, and a user's search stops once all their neighbours are at distance 0, which happens
early on a large shelf. Distances are computed as matrix products over tiles of bounded size, and each task emits
only the top candidates per user.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from fitwright.operators.joins import balanced_join, cogroup_in_tiles
from fitwright.operators.ranking import top_n_per_group, with_running_totals
from fitwright.operators.ratings import RatingMatrix
from fitwright.workspace import checkpoint, checkpoint_and_measure

_SCAN_GROWTH_FACTOR = 8
_ITEMS_PER_PRODUCT = 2048
_PAIRS_SCHEMA = "user_id bigint, neighbour_id bigint, squared bigint"


def find_shelf_neighbours(
    members: DataFrame, matrix: RatingMatrix, count: int, tile_users: int = 1024
) -> DataFrame:
    """Return ``(user_id, neighbour_rank, neighbour_id, distance)`` for each ``(user_id, shelf_id)`` in ``members``."""
    user_ratings = matrix.ratings.table.groupBy("user_id").agg(
        expr("collect_list(struct(item_id, rating)) AS rated")
    )
    ranked_members = with_running_totals(
        members.select("user_id", "shelf_id"),
        ["shelf_id"],
        ["user_id"],
        {"place": lit(1)},
    )
    profiles, shelf_stats = checkpoint_and_measure(
        ranked_members.join(user_ratings, "user_id", "left"), longest=F.max("place")
    )

    find_nearest = partial(_find_nearest_in_tile, count=count)
    pending = profiles
    neighbours = None
    start = 1
    end = tile_users
    while True:
        candidates = profiles.filter(col("place").between(start, end))
        pairs = cogroup_in_tiles(
            pending,
            candidates,
            ["shelf_id"],
            find_nearest,
            _PAIRS_SCHEMA,
            tile_users,
            tile_users,
        )
        if neighbours is not None:
            pairs = pairs.unionByName(neighbours.drop("neighbour_rank"))
        neighbours = checkpoint(
            top_n_per_group(
                pairs, ["user_id"], ["squared", "neighbour_id"], count, "neighbour_rank"
            )
        )
        if end >= (shelf_stats["longest"] or 0):
            break
        remaining_shelves = profiles.filter(col("place") == end + 1).select("shelf_id")
        finished = neighbours.filter(f"neighbour_rank = {count} AND squared = 0")
        pending, pending_stats = checkpoint_and_measure(
            balanced_join(pending, remaining_shelves, ["shelf_id"], "left_semi").join(
                finished, "user_id", "left_anti"
            )
        )
        if not pending_stats["rows"]:
            break
        start, end = end + 1, end * _SCAN_GROWTH_FACTOR
    return neighbours.selectExpr(
        "user_id", "neighbour_rank", "neighbour_id", "sqrt(squared) AS distance"
    )


def _to_dense_matrix(profiles: pa.Table, items: np.ndarray) -> np.ndarray:
    """Build a dense user-item rating matrix, with 0 for unrated items. ``items`` must be sorted."""
    entries = pc.list_flatten(profiles["rated"])
    user_indices = pc.list_parent_indices(profiles["rated"]).to_numpy()
    rated_items, ratings = (
        pc.struct_field(entries, name).to_numpy() for name in ("item_id", "rating")
    )
    mask = np.isin(rated_items, items)
    dense = np.zeros((profiles.num_rows, len(items)), np.float32)
    dense[user_indices[mask], np.searchsorted(items, rated_items[mask])] = ratings[mask]
    return dense


def _find_nearest_in_tile(
    users: pa.Table, candidates: pa.Table, count: int
) -> pa.Table:
    candidates = candidates.sort_by("user_id")
    user_ids = users["user_id"].to_numpy()
    candidate_ids = candidates["user_id"].to_numpy()
    items = np.intersect1d(
        *(
            pc.struct_field(pc.list_flatten(table["rated"]), "item_id").to_numpy()
            for table in (users, candidates)
        )
    )
    squared_distances = np.zeros((len(user_ids), len(candidate_ids)), np.int64)
    for offset in range(0, len(items), _ITEMS_PER_PRODUCT):
        a, b = (
            _to_dense_matrix(table, items[offset : offset + _ITEMS_PER_PRODUCT])
            for table in (users, candidates)
        )
        # (a - b)^2 = a^2 + b^2 - 2ab, with the squared terms masked to items that both users rated.
        product = np.hstack([a**2, a > 0, -2 * a]) @ np.hstack([b > 0, b**2, b]).T
        squared_distances += product.astype(np.int64)

    top_k = min(
        count + 1, len(candidate_ids)
    )  # Keep one extra to allow for the self-match
    sort_keys = squared_distances * len(candidate_ids) + np.arange(len(candidate_ids))
    columns = (
        np.argpartition(sort_keys, top_k - 1, axis=1)[:, :top_k].ravel()
        if top_k
        else np.empty(0, int)
    )
    rows = np.repeat(np.arange(len(user_ids)), top_k)
    pairs = {
        "user_id": user_ids[rows],
        "neighbour_id": candidate_ids[columns],
        "squared": squared_distances[rows, columns],
    }
    return pa.table(pairs).filter(pa.array(pairs["user_id"] != pairs["neighbour_id"]))
