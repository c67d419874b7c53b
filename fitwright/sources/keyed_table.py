"""A Parquet table that supports upserts."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr, lit, max_by, struct

from fitwright.operators.joins import balanced_join, materialize_with_stats
from fitwright.sources.releases import (
    SNAPSHOT,
    Release,
    iter_releases_newest_first,
    publishing,
)
from fitwright.workspace import local_table

# Bucket by ID range, since nearby IDs are usually active at the same time.
IDS_PER_BUCKET, BUCKETS = 4_096, 1_024


def read_from_releases(
    spark: SparkSession, releases: Sequence[Release], table_name: str, schema: str
) -> DataFrame:
    """Read the named table from multiple releases into a single DataFrame."""
    if not releases:
        return local_table(spark, [], schema)
    return spark.read.schema(schema).parquet(
        *(release.path(table_name) for release in releases)
    )


def list_releases_since_snapshot(spark: SparkSession, location: str) -> list[Release]:
    """List the latest snapshot and all later releases, oldest first. Without a snapshot, list every release."""
    releases = []
    for release in iter_releases_newest_first(spark, location):
        releases.append(release)
        if release.label == SNAPSHOT:
            break
    return releases[::-1]


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent changes.

    An upsert writes only the changed rows, so its cost is independent of table size. Reads deduplicate by key, keeping
    the row with the highest ``order`` values and breaking ties by latest write. A new snapshot is written after
    ``max_changes`` upserts. Supports one writer at a time. If ``bucket_by`` names an integer key column, the table is
    partitioned by ranges of that column, which lets ``read_for`` prune partitions.
    """

    spark: SparkSession
    location: str
    schema: str
    keys: Sequence[str]
    order: Sequence[str] = ()
    max_changes: int = 32
    bucket_by: str | None = None

    def upsert(self, changes: DataFrame, label: str = "changes") -> DataFrame:
        """Atomically insert or replace rows and return them as stored. Keys must be unique within ``changes``."""
        written_rows = self._write(changes, label)
        if (
            len(list_releases_since_snapshot(self.spark, self.location))
            > self.max_changes
        ):
            self._write(self.read(), SNAPSHOT)
        return written_rows

    def read(self) -> DataFrame:
        """Read the current table state. Later upserts do not affect the returned DataFrame."""
        releases = list_releases_since_snapshot(self.spark, self.location)
        return self._newest(self._versions(releases), len(releases))

    def read_for(self, lookup_keys: DataFrame) -> DataFrame:
        """Like ``read``, but return only rows whose ``bucket_by`` value appears in ``lookup_keys``."""
        ids = materialize_with_stats(
            lookup_keys.select(self.bucket_by).distinct(),
            buckets=collect_set(self._bucket()),
        )
        releases = list_releases_since_snapshot(self.spark, self.location)
        candidate_rows = self._versions(releases).filter(
            col("_bucket").isin(*ids.figures["buckets"])
        )
        return self._newest(
            balanced_join(candidate_rows, ids, [self.bucket_by], "left_semi"),
            len(releases),
        )

    def _bucket(self) -> Column:
        return expr(f"int(pmod(`{self.bucket_by}` div {IDS_PER_BUCKET}, {BUCKETS}))")

    def _versions(self, releases: Sequence[Release]) -> DataFrame:
        schema = f"{self.schema}, _release int, _bucket int"
        if self.bucket_by and releases:
            # Read each release separately because partition discovery supports only one root path at a time.
            return reduce(
                DataFrame.union,
                (release.read_table("rows", schema) for release in releases),
            )
        return read_from_releases(self.spark, releases, "rows", schema)

    def _newest(self, df: DataFrame, num_releases: int) -> DataFrame:
        columns = df.drop("_release", "_bucket").columns
        if num_releases > 1:
            values = struct(*(column for column in columns if column not in self.keys))
            latest_values = max_by(values, struct(*self.order, "_release")).alias(
                "newest"
            )
            df = (
                df.groupBy(*self.keys).agg(latest_values).select(*self.keys, "newest.*")
            )
        return df.select(*columns)

    def _write(self, df: DataFrame, label: str) -> DataFrame:
        with publishing(self.spark, self.location, label) as release:
            versioned_rows = df.withColumn("_release", lit(release.number))
            if self.bucket_by:
                bucketed_rows = versioned_rows.withColumn(
                    "_bucket", self._bucket()
                ).hint("rebalance", "_bucket")
                bucketed_rows.write.partitionBy("_bucket").parquet(release.path("rows"))
            else:
                versioned_rows.write.parquet(release.path("rows"))
        return self._newest(self._versions([release]), 1)
