"""Joins that handle data skew by broadcasting the right side or salting hot keys."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, xxhash64
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from fitwright.parallelism import shuffle_partition_count
from fitwright.workspace import checkpoint, checkpoint_and_measure

# A key that would produce more joined rows than this is split across multiple tasks.
JOINED_ROWS_PER_TILE = 200_000
# Salting this many keys is enough: any remaining key accounts for less than 1/10,000 of the joined rows.
_MAX_SKEWED_KEYS = 10_000


@dataclass(frozen=True)
class Sized:
    """A materialized table with measured upper bounds on its row count and size in bytes."""

    table: DataFrame
    rows: int
    size: int
    figures: dict[str, Any]

    def subset(self, transform: Callable[[DataFrame], DataFrame]) -> "Sized":
        """Apply a filter or projection. The bounds are not recomputed, so ``transform`` must not add data."""
        return replace(self, table=transform(self.table))

    @property
    def fits_broadcast(self) -> bool:
        """Whether the table is within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
        threshold = self.table.sparkSession.conf.get(
            "spark.sql.autoBroadcastJoinThreshold"
        )
        number, unit = re.fullmatch(
            r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
        ).groups()
        return self.size <= int(number) * 1024 ** "bkmgtp".index(unit or "b")


def _bytes_sql(expr: str, data_type: DataType) -> str:
    if isinstance(data_type, (StringType, BinaryType)):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"24L + 8L * coalesce(array_size({expr}), 0)"
    if isinstance(data_type, ArrayType):
        element_size_sql = _bytes_sql("element", data_type.elementType)
        return f"24L + coalesce(aggregate({expr}, 0L, (total, element) -> total + {element_size_sql}), 0)"
    if isinstance(data_type, StructType):
        prefix = f"{expr}." if expr else ""
        return " + ".join(
            [
                "8L",
                *(
                    _bytes_sql(f"{prefix}`{field.name}`", field.dataType)
                    for field in data_type
                ),
            ]
        )
    if isinstance(data_type, MapType):
        return _bytes_sql(f"to_json({expr})", StringType())
    return "8L"


def materialize_with_stats(
    table: DataFrame,
    materialize: Callable[[DataFrame], DataFrame] = checkpoint,
    **aggregates: Column,
) -> Sized:
    """Materialize a table while computing its size and any additional aggregates (returned in ``figures``)."""
    size = F.expr(f"sum({_bytes_sql('', table.schema)})")
    materialized_df, stats = checkpoint_and_measure(
        table, materialize, size=size, **aggregates
    )
    return Sized(materialized_df, stats.pop("rows"), stats.pop("size") or 0, stats)


def select_with_aliases(table: Sized, *columns: Column | str, **aliases: str) -> Sized:
    """Select columns from a ``Sized`` table. Pass ``new_name="old_name"`` to alias a column."""
    return table.subset(
        lambda df: df.select(
            *columns, *(col(old).alias(new) for new, old in aliases.items())
        )
    )


def balanced_join(
    left: DataFrame,
    right: DataFrame | Sized,
    keys: Sequence[str],
    how: str = "inner",
    costly_left: bool = False,
) -> DataFrame:
    """Perform a skew-resistant inner, left, semi or anti equi-join.

    The right side is broadcast if its measured size allows. Otherwise both sides are shuffled, with the most
    skewed keys salted. Detecting those keys takes a pass over the left side; set ``costly_left`` to checkpoint it
    first rather than compute it twice.
    """
    right = right if isinstance(right, Sized) else materialize_with_stats(right)
    if right.fits_broadcast:
        return _broadcast_join(left, right, keys, how)
    return _tiled_join(
        checkpoint(left) if costly_left else left, right.table, keys, how
    )


def cogroup_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType | str,
    left_bucket_size: int,
    right_bucket_size: int | None = None,
) -> DataFrame:
    """Cogroup two tables, salting large groups to limit the input size of each ``func`` call.

    Each key is split into buckets of about ``left_bucket_size`` and ``right_bucket_size`` rows, and ``func`` is
    called on every pair of left and right buckets. Omit ``right_bucket_size`` if the right side is bounded per key,
    such as one model per key. Both inputs are read twice.
    """
    grid = _TileGrid(left, right, keys, "_cogroup")
    right_buckets_sql = (
        f"ceil(right_rows / {right_bucket_size})" if right_bucket_size else "1"
    )
    skewed_keys_df = grid.sizes().filter(
        f"left_rows > {left_bucket_size} OR {right_buckets_sql} > 1"
    )
    sides, salt_cols = grid.cut(
        skewed_keys_df,
        f"ceil(left_rows / {left_bucket_size})",
        right_buckets_sql,
        balanced_join,
    )

    def process_tile(left_bucket, right_bucket):
        return func(
            left_bucket.drop_columns(salt_cols), right_bucket.drop_columns(salt_cols)
        )

    # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
    left_groups, right_groups = (
        side.toDF(*side.columns).groupBy(*keys, *salt_cols) for side in sides
    )
    return left_groups.cogroup(right_groups).applyInArrow(process_tile, schema)


def _tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    grid = _TileGrid(left, right, keys, "_join")
    key_stats_df = grid.sizes().withColumn("work", F.expr("left_rows * right_rows"))
    skewed_keys_df = (
        key_stats_df.filter(col("work") > JOINED_ROWS_PER_TILE)
        .orderBy(desc("work"))
        .limit(_MAX_SKEWED_KEYS)
    )
    num_tiles_sql = f"least(ceil(work / {JOINED_ROWS_PER_TILE}), {4 * shuffle_partition_count(left.sparkSession)})"
    # Square tiles minimize row replication. Only inner joins can split the right side, since other join types
    # need all of a left row's matches in the same tile.
    left_buckets_sql = (
        f"least({num_tiles_sql}, ceil(sqrt({num_tiles_sql} * left_rows / right_rows)))"
        if how == "inner"
        else num_tiles_sql
    )
    (left, right), salt_cols = grid.cut(
        skewed_keys_df,
        left_buckets_sql,
        f"ceil({num_tiles_sql} / {left_buckets_sql})",
        _broadcast_join,
    )
    return left.join(right.hint("merge"), [*keys, *salt_cols], how).drop(*salt_cols)


def _broadcast_join(
    left: DataFrame, right: Sized, keys: Sequence[str], how: str
) -> DataFrame:
    return left.join(broadcast(right.table), list(keys), how)


class _TileGrid:
    """Splits skewed keys of two tables into salt buckets. A tile pairs one left bucket with one right bucket."""

    def __init__(
        self, left: DataFrame, right: DataFrame, keys: Sequence[str], prefix: str
    ):
        self._sides, self._keys = (left, right), keys
        self._both = left.selectExpr(*keys, "true AS is_left").union(
            right.selectExpr(*keys, "false")
        )
        self._hash_name = f"{prefix}_key"
        self._tiles = [f"{prefix}_left", f"{prefix}_right"]
        # Match on a hash of the keys so that null keys can be salted too.
        self._hash = xxhash64(
            *(col(key).cast(self._both.schema[key].dataType) for key in keys)
        )

    def sizes(self) -> DataFrame:
        """Return the ``left_rows`` and ``right_rows`` counts per key, each clamped to a minimum of 1."""
        count_exprs = (
            "greatest(count_if(is_left), 1D) AS left_rows",
            "greatest(count_if(NOT is_left), 1D) AS right_rows",
        )
        return self._both.groupBy(self._hash.alias(self._hash_name)).agg(
            *map(F.expr, count_exprs)
        )

    def cut(
        self,
        skewed_keys_df: DataFrame,
        left_buckets_sql: str,
        right_buckets_sql: str,
        join_func: Callable,
    ) -> tuple[list, list[str]]:
        """Return both sides repartitioned by key and salt, and the salt column names (empty if no key is skewed).

        ``skewed_keys_df`` is a subset of ``sizes()``. The bucket counts are SQL expressions evaluated against it,
        and ``join_func`` joins them to each side.
        """
        count_exprs = (
            f"int({sql}) AS {salt_col}_parts"
            for sql, salt_col in zip((left_buckets_sql, right_buckets_sql), self._tiles)
        )
        bucket_counts = materialize_with_stats(
            skewed_keys_df.selectExpr(self._hash_name, *count_exprs)
        )
        sides, salt_cols = self._sides, self._tiles if bucket_counts.rows else []
        if salt_cols:
            left, right = (
                join_func(
                    side.withColumn(self._hash_name, self._hash),
                    bucket_counts,
                    [self._hash_name],
                    "left",
                )
                for side in sides
            )
            sides = self._place(left, *salt_cols), self._place(
                right, *reversed(salt_cols)
            )
        return [
            side.repartition(
                shuffle_partition_count(side.sparkSession), *self._keys, *salt_cols
            )
            for side in sides
        ], salt_cols

    def _place(self, df: DataFrame, salt_col: str, other_salt_col: str) -> DataFrame:
        """Assign each row to a salt bucket and replicate it for every bucket on the other side."""
        # Exclude floating-point columns from the salt hash because their values can differ between task attempts.
        deterministic_cols = (
            field.name
            for field in df.schema
            if isinstance(field.dataType, (IntegralType, StringType))
        )
        return df.selectExpr(
            "*",
            f"int(pmod(xxhash64(`{'`, `'.join(deterministic_cols)}`), coalesce({salt_col}_parts, 1))) AS {salt_col}",
            f"explode(sequence(0, coalesce({other_salt_col}_parts, 1) - 1)) AS {other_salt_col}",
        ).drop(self._hash_name, f"{salt_col}_parts", f"{other_salt_col}_parts")
