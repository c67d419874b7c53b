"""A persistent table of decoded raster cells, updated by merging batches of files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from fitwright.operators.joins import balanced_join, materialize_with_stats
from fitwright.operators.scenes import get_latest_files
from fitwright.sources.keyed_table import (
    read_from_releases,
    list_releases_since_snapshot,
)
from fitwright.sources.rasters import CELLS_SCHEMA, decode_files, drop_error_rows
from fitwright.sources.releases import SNAPSHOT, publishing

_SOURCES_SCHEMA = "scene_id bigint, layer string, produced_at timestamp, file_id bigint"
_QUARANTINE_SCHEMA = f"{_SOURCES_SCHEMA}, error string"


@dataclass(frozen=True)
class PixelStore:
    """Stores the cells of the latest readable file for each scene and layer.

    Each merge publishes one release containing cells only from files newer than the stored ones, so merges are
    atomic, idempotent and order-independent. Superseded cells are filtered out on read and dropped by compaction,
    which runs once the number of live releases exceeds ``max_deliveries``.
    """

    spark: SparkSession
    location: str
    max_deliveries: int = 32

    def merge(self, files: DataFrame) -> None:
        """Upsert a batch of files. Unreadable files are quarantined and do not affect the stored cells."""
        metadata = files.select("scene_id", "layer", "produced_at", "file_id")
        stored = self.sources().selectExpr(
            "scene_id", "layer", "struct(produced_at, file_id) AS stored"
        )
        stale = metadata.join(stored, ["scene_id", "layer"]).filter(
            "struct(produced_at, file_id) <= stored"
        )
        stale = materialize_with_stats(stale.selectExpr("file_id", "true AS is_stale"))
        decoded = decode_files(
            balanced_join(files, stale, ["file_id"], "left"), wanted=isnull("is_stale")
        )
        with publishing(self.spark, self.location, "delivery") as release:
            errors = (
                release.write_table("cells", decoded)
                .select("file_id", "error")
                .filter("error IS NOT NULL")
            )
            release.write_table("quarantine", metadata.join(errors, "file_id"))
            updates = metadata.join(
                stale.table.select("file_id").union(errors.select("file_id")),
                "file_id",
                "left_anti",
            )
            release.write_table("sources", get_latest_files(updates))
        if (
            len(list_releases_since_snapshot(self.spark, self.location))
            > self.max_deliveries
        ):
            self.compact()

    def compact(self) -> None:
        """Rewrite the store as a single snapshot that supersedes all earlier releases."""
        sources = self.sources()
        cells = self.cells()
        quarantine = self.quarantine()
        with publishing(self.spark, self.location, SNAPSHOT) as release:
            release.write_table("sources", sources)
            release.write_table("cells", cells)
            release.write_table("quarantine", quarantine)

    def sources(self) -> DataFrame:
        """Return the current source file for each scene and layer."""
        return get_latest_files(self._table("sources", _SOURCES_SCHEMA))

    def cells(self) -> DataFrame:
        """Return the current cells, with schema ``rasters.CELLS_SCHEMA``."""
        cells = drop_error_rows(self._table("cells", CELLS_SCHEMA))
        return balanced_join(
            cells, self.sources().select("file_id"), ["file_id"], "left_semi"
        )

    def quarantine(self) -> DataFrame:
        """Return all quarantined files with their error messages."""
        return self._table("quarantine", _QUARANTINE_SCHEMA).distinct()

    def _table(self, name: str, schema: str) -> DataFrame:
        return read_from_releases(
            self.spark,
            list_releases_since_snapshot(self.spark, self.location),
            name,
            schema,
        )
