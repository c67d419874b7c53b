"""An append-only Parquet table with automatic compaction of small batches."""

from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from fitwright.sources.filesystem import content_size
from fitwright.sources.keyed_table import read_from_releases
from fitwright.sources.releases import (
    MERGED,
    Release,
    list_live_releases,
    iter_releases_newest_first,
    publishing,
)


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table with atomic batch appends and size-tiered compaction. Supports one writer at a time.

    Every ``max_batches`` appends, the new batches are compacted into one release, along with earlier releases that are
    at most twice the accumulated size. Release sizes therefore decrease geometrically from oldest to newest, and each
    row is rewritten a logarithmic number of times. Releases that reach ``full_bytes`` are not compacted again.
    Compaction is published as a regular release, so it is atomic for readers and a failure leaves the table unchanged.
    """

    spark: SparkSession
    location: str
    schema: str
    max_batches: int = 8
    full_bytes: int = 2**33
    file_bytes: int = 2**27

    def append(self, df: DataFrame, label: str = "rows") -> None:
        """Append a batch. Any compaction runs first, so the latest release always identifies the last batch."""
        if len(self._recent()) >= self.max_batches:
            self.compact()
        with publishing(self.spark, self.location, label) as release:
            release.write_table("rows", df)

    def read(self) -> DataFrame:
        """Read the current table state. Later appends and compactions do not affect the returned DataFrame."""
        return read_from_releases(
            self.spark,
            list_live_releases(self.spark, self.location),
            "rows",
            self.schema,
        )

    def compact(self) -> None:
        """Compact the batches appended since the last compaction, plus earlier releases that are small enough."""
        live_releases = list_live_releases(self.spark, self.location)
        uncompacted = self._recent()
        to_compact = []
        total_bytes = 0
        for candidate in reversed(live_releases):
            _, size_bytes = content_size(self.spark, candidate.path("rows"))
            if candidate not in uncompacted and (
                size_bytes > 2 * total_bytes or size_bytes >= self.full_bytes
            ):
                break
            if size_bytes < self.full_bytes:
                to_compact.append(candidate)
                total_bytes += size_bytes
        with publishing(self.spark, self.location, MERGED) as release:
            df = read_from_releases(self.spark, to_compact, "rows", self.schema)
            release.write_table("rows", df.coalesce(total_bytes // self.file_bytes + 1))
            release.write_json(
                "kept",
                [
                    candidate.name
                    for candidate in live_releases
                    if candidate not in to_compact
                ],
            )

    def _recent(self) -> list[Release]:
        return list(
            takewhile(
                lambda release: release.label != MERGED,
                iter_releases_newest_first(self.spark, self.location),
            )
        )
