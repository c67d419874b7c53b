"""Binary random forest classifiers: a single MLlib model for a whole table, or one model per group.

A forest is stored as a node table and predicts by majority vote (0 on ties), so the published model is exactly the
one used for scoring.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array, arrow_udf, explode, expr, lit

from fitwright.functions.numeric import seeded_uniform
from fitwright.operators.gini import link_nodes, find_leaf_indices
from fitwright.operators.joins import cogroup_in_tiles
from fitwright.operators.tree import fit_trees_per_group
from fitwright.parallelism import task_count
from fitwright.workspace import checkpoint, checkpoint_and_measure, create_temp_folder

log = logging.getLogger(__name__)

ROWS_PER_TILE = 200_000
_TRAINING_ROWS_PER_TASK = 10_000, 1_000_000
_THRESHOLDS_PER_FEATURE = 64
# Larger Poisson counts have a probability below the resolution of a 52-bit uniform draw, so truncating loses nothing.
_POISSON_TERMS = 18
_MLLIB_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, leftChild: int, rightChild: int,"
    " split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"
)


def _majority_vote(
    linked_nodes: tuple, labels: np.ndarray, columns: Sequence[pa.Array]
) -> pa.Array:
    values = np.column_stack(
        [column.to_numpy(zero_copy_only=False) for column in columns]
    )
    num_trees = len(linked_nodes[0])
    positive_votes = sum(
        labels.take(find_leaf_indices(linked_nodes, tree, values))
        for tree in range(num_trees)
    )
    return pa.array((2 * positive_votes > num_trees).astype(np.int32))


@dataclass(frozen=True)
class Forest:
    """Sorted ``(tree_id, node_id, feature_index, threshold, prediction)`` rows. Node n has children 2n and 2n + 1."""

    features: list[str]
    nodes: list[Sequence]

    def prediction(self) -> Column:
        """Return the majority-vote prediction as a column. Feature values must be finite."""
        if not self.nodes:
            return lit(0)
        _, node_ids, split_features, thresholds, labels = np.array(self.nodes, float).T
        linked_nodes = link_nodes(
            node_ids.astype(np.int64),
            np.nan_to_num(split_features, nan=-1).astype(np.int64),
            thresholds,
        )

        def vote(*columns: pa.Array) -> pa.Array:
            return _majority_vote(linked_nodes, labels, columns)

        # Mark the UDF as nondeterministic so that Spark evaluates it once rather than once per reference.
        return arrow_udf(vote, "int").asNondeterministic()(*self.features)


def _renumber_subtree(
    mllib_nodes: dict[tuple[int, int], Row],
    tree: int,
    mllib_id: int = 0,
    node_id: int = 1,
) -> Iterator[tuple]:
    """Yield an MLlib subtree's nodes with binary heap numbering. MLlib marks leaves with a negative child ID."""
    node = mllib_nodes[tree, mllib_id]
    if node.leftChild < 0:
        yield tree, node_id, None, None, int(node.prediction)
    else:
        yield tree, node_id, node.split.featureIndex, node.split.leftCategoriesOrThreshold[
            0
        ], None
        yield from _renumber_subtree(mllib_nodes, tree, node.leftChild, 2 * node_id)
        yield from _renumber_subtree(
            mllib_nodes, tree, node.rightChild, 2 * node_id + 1
        )


def fit_forest(
    rows: DataFrame,
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    trees: int,
    max_depth: int,
    seed: int = 42,
) -> Forest:
    """Train a random forest with bootstrap sampling and square-root feature subsets.

    Features must be finite, labels must be 0 or 1, and ``keys`` must uniquely identify a row.
    """
    train_df, stats = checkpoint_and_measure(rows.select(*keys, *features, label))
    if not stats["rows"]:
        log.warning(
            "There are no rows to train a forest on, so it has no trees and predicts 0 everywhere."
        )
        return Forest(list(features), [])
    # MLlib samples by position within a partition, so fix the partitioning and order for repeatable reruns and retries.
    num_partitions = task_count(
        rows.sparkSession, stats["rows"], *_TRAINING_ROWS_PER_TASK
    )
    sorted_df = train_df.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
    vectors = checkpoint(
        sorted_df.select(array_to_vector(array(*features)).alias("features"), label)
    )
    estimator = RandomForestClassifier(
        labelCol=label,
        numTrees=trees,
        maxDepth=max_depth,
        maxBins=_THRESHOLDS_PER_FEATURE,
        seed=seed,
    )
    model_path = f"{create_temp_folder(rows.sparkSession)}/forest"
    estimator.fit(vectors).write().save(model_path)
    nodes_df = rows.sparkSession.read.schema(_MLLIB_NODE_SCHEMA).parquet(
        f"{model_path}/data"
    )
    mllib_nodes = {(tree, node.id): node for tree, node in nodes_df.collect()}
    return Forest(
        list(features),
        sorted(
            node
            for tree in range(trees)
            for node in _renumber_subtree(mllib_nodes, tree)
        ),
    )


def fit_forests_per_group(
    rows: DataFrame,
    groups: Sequence[str],
    keys: Sequence[str],
    features: Sequence[str],
    label: str,
    trees: int,
    max_depth: int,
    seed: int = 42,
) -> DataFrame:
    """Train one forest per group and return all nodes. ``keys`` must uniquely identify a row.

    Trees are trained on Poisson bootstrap samples. The first tree instead uses every row exactly once, so that even
    a single-row group gets a forest.
    """
    draw = seeded_uniform(seed, "tree_id", *keys)
    poisson_cdf = accumulate(
        1 / math.e / math.factorial(k) for k in range(_POISSON_TERMS)
    )
    weight_sql = " + ".join(f"int(draw > {cutoff}D)" for cutoff in poisson_cdf)
    bagged = (
        rows.withColumn("tree_id", explode(lit(list(range(trees)))))
        .select(
            *groups,
            "tree_id",
            array(*features).alias("features"),
            label,
            draw.alias("draw"),
        )
        .withColumn("copies", expr(f"if(tree_id = 0, 1, {weight_sql})"))
        .filter(f"tree_id = 0 OR draw > {1 / math.e}D")
    )
    features_per_node = math.ceil(math.sqrt(len(features)))
    return fit_trees_per_group(
        bagged,
        [*groups, "tree_id"],
        "features",
        label,
        max_depth,
        "copies",
        features_per_node,
        seed,
    )


def predict_per_group(
    rows: DataFrame, nodes: DataFrame, groups: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Replace the feature columns with a ``prediction`` from each group's forest, or null if the group has none."""
    schema = f"{rows.drop(*features).schema.toDDL()}, prediction int"
    return cogroup_in_tiles(
        rows,
        nodes,
        groups,
        partial(_predict_tile, features=list(features)),
        schema,
        ROWS_PER_TILE,
    )


def _predict_tile(rows: pa.Table, nodes: pa.Table, features: list[str]) -> pa.Table:
    predictions = pa.nulls(rows.num_rows, pa.int32())
    if rows.num_rows and nodes.num_rows:
        nodes = nodes.sort_by([("tree_id", "ascending"), ("node_id", "ascending")])
        split_features = nodes["feature_index"].fill_null(-1).to_numpy()
        linked_nodes = link_nodes(
            nodes["node_id"].to_numpy(), split_features, nodes["threshold"].to_numpy()
        )
        predictions = _majority_vote(
            linked_nodes,
            nodes["label"].to_numpy(),
            [rows[feature] for feature in features],
        )
    return rows.drop_columns(features).append_column("prediction", predictions)
