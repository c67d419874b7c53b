from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, desc, lit, spark_partition_id

from fitwright.operators.joins import (
    balanced_join,
    cogroup_in_tiles,
    materialize_with_stats,
)
from fitwright.operators.ranking import with_row_index, with_running_totals
from tests.support.compare import get_physical_plan


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame where half of the rows have key 0 and a quarter have a null key."""
    return spark.range(4000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN int(id % 300) END AS k"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_balanced_join_matches_standard_join_and_distributes_hot_keys(
    spark, lopsided, no_broadcast, how
):
    right_df = spark.range(230).selectExpr("if(id < 200, id, 0) AS k", "id AS other")
    joined = (
        balanced_join(lopsided, right_df, ["k"], how)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert Counter(row[:-1] for row in joined) == Counter(
        map(tuple, lopsided.join(right_df, "k", how).collect())
    )
    assert max(Counter(row.task for row in joined).values()) < 0.3 * len(joined)


def test_broadcast_depends_on_measured_bytes_not_row_count(spark, lopsided):
    narrow, wide = (
        materialize_with_stats(
            spark.range(20).selectExpr("id AS k", f"array(repeat('x', {n})) AS v")
        )
        for n in (5, 10**6)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        balanced_join(lopsided, narrow, ["k"])
    )
    assert wide.rows == 20 and "BroadcastHashJoin" not in get_physical_plan(
        balanced_join(lopsided, wide, ["k"])
    )


def test_cogroup_processes_each_pair_once_in_bounded_tiles(
    spark, lopsided, no_broadcast
):
    right_df = spark.range(250).selectExpr("id AS other", "0 AS k")

    def count_tile_rows(left_tile, right_tile):
        return pa.table({"left": [left_tile.num_rows], "right": [right_tile.num_rows]})

    tiles = cogroup_in_tiles(
        lopsided,
        right_df,
        ["k"],
        count_tile_rows,
        "left bigint, right bigint",
        200,
        100,
    ).collect()
    assert sum(left * right for left, right in tiles) == 2000 * 250
    assert (
        max(left for left, _ in tiles) < 300 and max(right for _, right in tiles) < 150
    )


@pytest.fixture
def many_slices(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_index_is_global_without_single_partition_shuffle(spark, many_slices):
    indexed_df = with_row_index(
        spark.range(1000).selectExpr("string(id) AS name"), ["name"], "position"
    )
    assert "SinglePartition" not in get_physical_plan(indexed_df)
    assert sorted(indexed_df.collect()) == [
        (name, index) for index, name in enumerate(sorted(map(str, range(1000))))
    ]


def test_running_totals_accumulate_across_partitions_for_hot_key(lopsided, many_slices):
    amounts = {"place": lit(1), "total": col("id")}
    rows = with_running_totals(
        lopsided.dropna(), ["k"], [desc("id")], amounts
    ).collect()
    assert len(rows) == 3000
    for key in {row.k for row in rows}:
        group = sorted((row for row in rows if row.k == key), reverse=True)
        assert [(row.place, row.total) for row in group] == list(
            enumerate(accumulate(row.id for row in group), 1)
        )
