"""Row indices and running totals over groups too large for a window function.

A window function sorts each group in a single task. Here the rows are instead range-partitioned evenly, regardless
of group boundaries. Each partition is processed independently and then offset by the totals of the preceding
partitions, which requires collecting only one row per partition.
"""

from collections.abc import Sequence
from dataclasses import replace
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    spark_partition_id,
    struct,
)

from fitwright.operators.joins import Sized, materialize_with_stats
from fitwright.workspace import local_table, write_interim


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> DataFrame:
    """Add a consecutive, zero-based row index. ``order_by`` must uniquely identify each row."""
    return materialize_with_row_index(df, order_by, index_col).table


def materialize_with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], index_col: str
) -> Sized:
    """Like ``with_row_index``, but also return the size statistics collected during materialisation."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    materialized = materialize_with_stats(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _slice",
            "monotonically_increasing_id() _serial",
        )
    )
    partitioned = materialized.table
    partition_stats = sorted(
        partitioned.groupBy("_slice").agg(F.min("_serial"), F.count("*")).collect()
    )
    starts = accumulate((n_rows for _, _, n_rows in partition_stats), initial=0)
    offsets = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partition_stats, starts)
    ]
    with_offsets = partitioned.join(
        broadcast(local_table(df.sparkSession, offsets, "_slice int, _shift bigint")),
        "_slice",
    )
    return replace(
        materialized,
        table=with_offsets.select(
            *df.columns, expr("_serial + _shift").alias(index_col)
        ),
    )


def with_running_totals(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    amounts: dict[str, Column],
) -> DataFrame:
    """Add running totals per group, including the current row. ``amounts`` maps output names to integer columns."""
    partitioned = write_interim(
        df.repartitionByRange(*groups, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    window = (
        Window.partitionBy("_slice", *groups)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumns(
        {name: F.sum(amount).over(window) for name, amount in amounts.items()}
    )
    with_offsets = local_totals.join(
        broadcast(_compute_partition_offsets(partitioned, groups, amounts)),
        ["_slice", *groups],
        "left",
    )
    total_exprs = (
        f"`{name}` + coalesce(_carried[{index}], 0) AS `{name}`"
        for index, name in enumerate(amounts)
    )
    return with_offsets.selectExpr(
        *(f"`{column}`" for column in df.columns), *total_exprs
    )


def _compute_partition_offsets(
    partitioned: DataFrame, groups: Sequence[str], amounts: dict[str, Column]
) -> DataFrame:
    """Return, per partition, the running totals of the only group that can continue from the previous partition."""
    group_totals = partitioned.groupBy("_slice", *groups).agg(
        array(*map(F.sum, amounts.values())).alias("_carried")
    )
    last_groups = group_totals.groupBy("_slice").agg(F.max(struct(*groups, "_carried")))
    boundaries = sorted(last_groups.collect(), key=lambda row: row[0])
    offsets, prev_group, running_totals = [], None, None
    for (_, (*group, totals)), (next_partition_id, _) in zip(
        boundaries, boundaries[1:]
    ):
        running_totals = (
            [a + b for a, b in zip(running_totals, totals)]
            if group == prev_group
            else totals
        )
        prev_group = group
        offsets.append((next_partition_id, *group, running_totals))
    return local_table(partitioned.sparkSession, offsets, group_totals.schema.toDDL())


def top_n_per_group(
    df: DataFrame,
    groups: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``count`` rows per group, ranked from 1. Spark limits each partition before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*groups).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= count)
