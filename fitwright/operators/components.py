"""Distributed connected components."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from fitwright.workspace import write_interim


def connected_components(
    edges: DataFrame, materialize: Callable[[DataFrame], DataFrame] = write_interim
) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Each iteration makes every node's smallest neighbour its parent, shortcuts the resulting paths by one link, and
    moves the remaining edges to their endpoints' parents (Liu and Tarjan, 2019). The edge count never grows and path
    lengths halve. Edges are grouped only by their larger endpoint, which avoids skew on root nodes.
    """
    links = edges.select(
        greatest(*edges.columns).alias("node"), least(*edges.columns).alias("root")
    )
    while True:
        links = links.filter("node != root")
        parents = materialize(links.groupBy("node").agg(F.min("root").alias("hook")))
        with_parents = links.join(parents, "node").join(
            parents.toDF("root", "onward"), "root", "left"
        )
        src = when(col("root") == col("hook"), col("node")).otherwise(col("hook"))
        dst = coalesce("onward", "root")
        updated_links = with_parents.select(
            greatest(src, dst).alias("node"),
            least(src, dst).alias("root"),
            expr("root != hook OR onward IS NOT NULL").alias("changed"),
        )
        links = materialize(updated_links)
        if links.filter("changed").isEmpty():
            return parents.toDF("node", "root")
