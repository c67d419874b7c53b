"""Exact Gini decision trees: one for a whole table, or one per group."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, when

from fitwright.functions.numeric import is_finite_vector, seeded_hash, sql_double
from fitwright.operators.blocks import map_small_groups, to_matrix
from fitwright.operators.gini import MAX_DEPTH, grow
from fitwright.operators.joins import Sized, balanced_join, materialize_with_stats
from fitwright.operators.ranking import with_row_index
from fitwright.operators.split_search import split_search
from fitwright.parallelism import task_count
from fitwright.workspace import checkpoint_and_measure, create_temp_folder

# Maximum number of distinct rows for fitting a tree on the driver from aggregated counts.
MAX_COUNTED_ROWS = 16_384
# Groups with more distinct rows than this are too large to fit in a single task.
MAX_TASK_ROWS = 250_000
_MIN_ROWS_PER_TASK = 1_000
_LARGE_GROUPS_AT_ONCE = 256

NODE_SCHEMA = "node_id bigint, depth int, samples bigint, feature_index int, threshold double, label int"


class Node(NamedTuple):
    """A tree node. Leaves have no feature or threshold. ``label`` is the majority class, also on internal nodes."""

    node_id: int
    depth: int
    samples: int
    feature_index: int | None
    threshold: float | None
    label: int


@dataclass(frozen=True)
class Tree:
    """A tree over vectors of ``width`` features. Node 1 is the root, and node n has children 2n and 2n + 1."""

    width: int
    nodes: list[Node]

    @classmethod
    def from_json(cls, data: dict) -> "Tree":
        """Deserialize a tree that was saved with ``dataclasses.asdict``."""
        return cls(data["width"], [Node(*node) for node in data["nodes"]])

    def cut(self, max_depth: int) -> "Tree":
        """Return the tree pruned to ``max_depth``. Splits are greedy, so this matches refitting with that limit."""
        retained_nodes = (node for node in self.nodes if node.depth <= max_depth)
        leaf_fields = {"feature_index": None, "threshold": None}
        return Tree(
            self.width,
            [
                node._replace(**leaf_fields) if node.depth == max_depth else node
                for node in retained_nodes
            ],
        )

    @property
    def leaves(self) -> list[Node]:
        """The nodes that are not split."""
        return [node for node in self.nodes if node.feature_index is None]

    def leaf_id(self, features: str) -> Column:
        """Return the leaf ID for a feature array column, or null unless the array is complete and finite."""
        return self._walk(features, lambda leaf: f"{leaf.node_id}L").cast("bigint")

    def prediction(self, features: str) -> Column:
        """Return the predicted label for a feature array column, or null unless the array is complete and finite."""
        return self._walk(features, lambda leaf: str(leaf.label)).cast("int")

    def _walk(self, features: str, leaf_sql) -> Column:
        nodes_by_id = {node.node_id: node for node in self.nodes}

        def build_subtree_sql(node_id: int) -> str:
            node = nodes_by_id[node_id]
            if node.feature_index is None:
                return leaf_sql(node)
            left_condition = f"get(`{features}`, {node.feature_index}) <= {sql_double(node.threshold)}"
            return f"if({left_condition}, {build_subtree_sql(2 * node_id)}, {build_subtree_sql(2 * node_id + 1)})"

        return when(
            is_finite_vector(features, self.width),
            expr(build_subtree_sql(1) if nodes_by_id else "NULL"),
        )


def _node_columns(node_arrays: dict[str, np.ndarray]) -> dict[str, pa.Array]:
    is_leaf = node_arrays["feature_index"] < 0
    return {
        "node_id": pa.array(node_arrays["node_id"], pa.int64()),
        "depth": pa.array(node_arrays["depth"], pa.int32()),
        "samples": pa.array(node_arrays["samples"], pa.int64()),
        "feature_index": pa.array(
            node_arrays["feature_index"], pa.int32(), mask=is_leaf
        ),
        "threshold": pa.array(node_arrays["threshold"], pa.float64(), mask=is_leaf),
        "label": pa.array(node_arrays["label"], pa.int32()),
    }


def _check_depth(max_depth: int) -> None:
    if not 0 <= max_depth <= MAX_DEPTH:
        raise ValueError(f"The depth limit must lie between 0 and {MAX_DEPTH}.")


def fit_tree(rows: DataFrame, features: str, label: str, max_depth: int) -> Tree:
    """Fit a tree on finite, equal-length feature arrays and non-null integer labels. Empty input gives an empty tree.

    Low-cardinality input with many duplicates is aggregated to counts. Other input uses a histogram-based split search.
    """
    _check_depth(max_depth)
    rows = rows.selectExpr(f"`{features}` AS features", f"`{label}` AS label")
    row_count, distinct_count, num_features = rows.selectExpr(
        "count(*)",
        "approx_count_distinct(xxhash64(features, label), 0.15)",
        "max(size(features))",
    ).first()
    if not row_count:
        return Tree(0, [])
    seeds = np.zeros(1, np.int64)
    if distinct_count <= min(MAX_COUNTED_ROWS, row_count / 2):
        counts = rows.groupBy("features", "label").count().toArrow()
        labels = counts["label"].to_numpy()
        weights = counts["count"].to_numpy()
        node_arrays = grow(
            np.zeros(len(labels), int),
            to_matrix(counts["features"]),
            labels,
            weights,
            max_depth,
            seeds,
        )
    else:
        with split_search(rows.selectExpr("*", "0 AS tree", "1 AS weight")) as search:
            node_arrays = search.grow(max_depth, seeds)
    return Tree(
        num_features,
        [Node(**node) for node in pa.table(_node_columns(node_arrays)).to_pylist()],
    )


def fit_trees_per_group(
    rows: DataFrame,
    groups: Sequence[str],
    features: str,
    label: str,
    max_depth: int,
    weight: str | None = None,
    features_per_node: int | None = None,
    seed: int = 42,
) -> DataFrame:
    """Fit one tree per group, skipping groups with null keys, and return the nodes of all trees.

    Small groups are batched into tasks. Large groups use a distributed histogram-based split search, with the same
    result. ``weight`` names a frequency weight column. ``features_per_node`` limits each node to a random feature subset.
    """
    _check_depth(max_depth)
    groups = list(groups)
    weighted_df, stats = checkpoint_and_measure(
        rows.dropna(subset=groups)
        .groupBy(*groups, col(features).alias("features"), col(label).alias("label"))
        .agg((F.sum(weight) if weight else count("*")).alias("weight"))
    )
    schema = f"{weighted_df.select(*groups).schema.toDDL()}, {NODE_SCHEMA}"
    options = {
        "groups": groups,
        "max_depth": max_depth,
        "features_per_node": features_per_node,
    }
    seeds = seeded_hash(seed, *groups)
    large_trees_df = None
    if stats["rows"] > MAX_TASK_ROWS:
        large_groups = materialize_with_stats(
            weighted_df.groupBy(*groups)
            .count()
            .filter(col("count") > MAX_TASK_ROWS)
            .select(*groups)
        )
        if large_groups.rows:
            large_trees_df = _grow_large_groups(
                weighted_df, large_groups, seeds, schema, **options
            )
            weighted_df = balanced_join(weighted_df, large_groups, groups, "left_anti")
    num_tasks = task_count(
        rows.sparkSession, stats["rows"], _MIN_ROWS_PER_TASK, MAX_TASK_ROWS
    )
    trees_df = map_small_groups(
        weighted_df.withColumn("seed", seeds),
        groups,
        partial(_grow_group_batch, **options),
        schema,
        num_tasks,
    )
    return trees_df if large_trees_df is None else trees_df.union(large_trees_df)


def _grow_group_batch(
    rows: pa.Table,
    starts: np.ndarray,
    groups: list[str],
    max_depth: int,
    features_per_node: int | None,
) -> pa.Table:
    tree_ids = np.repeat(np.arange(len(starts)), np.diff(starts, append=rows.num_rows))
    labels = rows["label"].to_numpy()
    weights = rows["weight"].to_numpy()
    seeds = rows["seed"].to_numpy()[starts]
    node_arrays = grow(
        tree_ids,
        to_matrix(rows["features"]),
        labels,
        weights,
        max_depth,
        seeds,
        features_per_node,
    )
    return pa.table(
        {
            **{
                group: rows[group].take(starts[node_arrays["tree"]]) for group in groups
            },
            **_node_columns(node_arrays),
        }
    )


def _grow_large_groups(
    weighted_df: DataFrame,
    large_groups: Sized,
    seeds: Column,
    schema: str,
    groups: list[str],
    max_depth: int,
    features_per_node: int | None,
) -> DataFrame:
    """Fit trees for large groups in batches. Input is staged partitioned by batch, so each reads only its own rows."""
    spark = weighted_df.sparkSession
    temp_dir = create_temp_folder(spark)
    assignments_df = with_row_index(large_groups.table, groups, "slot").selectExpr(
        *groups,
        f"int(slot div {_LARGE_GROUPS_AT_ONCE}) AS batch",
        f"slot % {_LARGE_GROUPS_AT_ONCE} AS tree",
    )
    batched_df = balanced_join(weighted_df, assignments_df, groups).select(
        "batch", "tree", "features", "label", "weight"
    )
    batched_df.write.partitionBy("batch").parquet(f"{temp_dir}/rows")
    for batch in range(-(-large_groups.rows // _LARGE_GROUPS_AT_ONCE)):
        keys = (
            assignments_df.filter(col("batch") == batch)
            .withColumn("seed", seeds)
            .toArrow()
            .sort_by("tree")
        )
        with split_search(
            spark.read.parquet(f"{temp_dir}/rows/batch={batch}")
        ) as search:
            node_arrays = search.grow(
                max_depth, keys["seed"].to_numpy(), features_per_node
            )
        nodes = pa.table(
            {
                **{group: keys[group].take(node_arrays["tree"]) for group in groups},
                **_node_columns(node_arrays),
            }
        )
        spark.createDataFrame(nodes, schema).write.mode("append").parquet(
            f"{temp_dir}/nodes"
        )
    return spark.read.schema(schema).parquet(f"{temp_dir}/nodes")
