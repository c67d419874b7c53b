"""Atomic publishing of versioned output.

A run writes its tables, models and reports to a new numbered folder under the output location, then commits by
creating an empty marker file. Readers follow the latest marker, so a release replaces the previous one atomically,
and a failed run leaves the previous release in use. No atomic rename is required, so this also works on object
stores. Nothing is deleted automatically: the location's owner may remove what ``list_superseded_releases`` returns.
"""

import json
import logging
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fitwright.sources.filesystem import list_names, read_text, write_text
from fitwright.workspace import new_folder_path

log = logging.getLogger(__name__)

# Release labels. RUN replaces the previous release, SNAPSHOT compacts all earlier changes, and MERGED compacts
# all earlier releases except those it lists as ``kept``.
RUN = "run"
SNAPSHOT = "snapshot"
MERGED = "merged"
# Markers beyond the first page go into numbered folders, so finding the latest does not list the full history.
MARKERS_PER_PAGE = 512
_MARKER_FOLDER = "_published"
_RELEASE_NAME_PATTERN = re.compile(r"(\d+)-([\w-]+)-[0-9a-f]{8}")


@dataclass(frozen=True)
class Release:
    """The output of one run. ``label`` identifies what produced it, such as a micro-batch."""

    spark: SparkSession
    folder: str
    number: int
    label: str

    @property
    def name(self) -> str:
        """The base name of the release folder."""
        return self.folder.rpartition("/")[2]

    def path(self, name: str) -> str:
        """Return the path of a table or file in this release."""
        return f"{self.folder}/{name}"

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a Parquet table and return a DataFrame that reads it back."""
        df.write.parquet(self.path(name))
        return self.read_table(name, df.schema)

    def read_table(
        self, name: str, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a Parquet table."""
        return self.spark.read.load(self.path(name), "parquet", schema)

    def write_json(self, name: str, value: Any) -> None:
        """Write a value as JSON. Intended for values that do not grow with the data, such as model parameters."""
        write_text(self.spark, self.path(f"{name}.json"), json.dumps(value))

    def read_json(self, name: str) -> Any:
        """Read a value written by ``write_json`` or ``report``."""
        return json.loads(read_text(self.spark, self.path(f"{name}.json")))

    def report(self, name: str, value: Any) -> None:
        """Log summary metrics and save them as JSON in the release."""
        log.info("%s: %s", name, value)
        self.write_json(name, value)


def _parse_release_names(
    spark: SparkSession, location: str, names: list[str]
) -> list[Release]:
    matches = filter(None, map(_RELEASE_NAME_PATTERN.fullmatch, names))
    return [
        Release(spark, f"{location}/{match[0]}", int(match[1]), match[2])
        for match in matches
    ]


def iter_releases_newest_first(spark: SparkSession, location: str) -> Iterator[Release]:
    """Yield the published releases at a location, newest first. Older marker pages are listed lazily."""
    root_listing = list_names(spark, f"{location}/{_MARKER_FOLDER}")
    pages = sorted(filter(str.isdigit, root_listing), key=int, reverse=True)
    for listing in chain(
        (list_names(spark, f"{location}/{_MARKER_FOLDER}/{page}") for page in pages),
        [root_listing],
    ):
        page_releases = _parse_release_names(spark, location, listing)
        yield from sorted(
            page_releases,
            key=lambda release: (release.number, release.folder),
            reverse=True,
        )


def releases(spark: SparkSession, location: str) -> list[Release]:
    """Return all published releases at a location, oldest first."""
    return list(iter_releases_newest_first(spark, location))[::-1]


def get_latest_release(spark: SparkSession, location: str) -> Release:
    """Return the latest published release, or raise ``FileNotFoundError`` if there is none."""
    for release in iter_releases_newest_first(spark, location):
        return release
    raise FileNotFoundError(f"Nothing has been published at {location}.")


def list_live_releases(spark: SparkSession, location: str) -> list[Release]:
    """Return the latest run, snapshot or merge, any releases it retained, and all later releases, oldest first."""
    live_releases = []
    for release in iter_releases_newest_first(spark, location):
        live_releases.append(release)
        if release.label == MERGED:
            live_releases += reversed(
                _parse_release_names(spark, location, release.read_json("kept"))
            )
        if release.label in (RUN, SNAPSHOT, MERGED):
            break
    return live_releases[::-1]


def list_superseded_releases(spark: SparkSession, location: str) -> list[Release]:
    """Return the releases that new readers no longer need."""
    # List all releases before the live ones, so a concurrently published release is not reported as superseded.
    all_releases = releases(spark, location)
    live_releases = set(list_live_releases(spark, location))
    return [release for release in all_releases if release not in live_releases]


@contextmanager
def publishing(
    spark: SparkSession, location: str | None, label: str = RUN
) -> Iterator[Release]:
    """Yield a new release and publish it if the block exits without an exception."""
    location = location or new_folder_path(spark)
    number = (
        next(
            (release.number for release in iter_releases_newest_first(spark, location)),
            0,
        )
        + 1
    )
    name = f"{number:06d}-{label}-{uuid.uuid4().hex[:8]}"
    if not _RELEASE_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"A release label consists of letters, digits, '_' and '-', unlike {label!r}."
        )
    yield Release(spark, f"{location}/{name}", number, label)
    page = number // MARKERS_PER_PAGE
    write_text(
        spark,
        (
            f"{location}/{_MARKER_FOLDER}/{page}/{name}"
            if page
            else f"{location}/{_MARKER_FOLDER}/{name}"
        ),
        "",
    )
    log.info("published %s/%s", location, name)


def publish_table(df: DataFrame, location: str | None, name: str) -> DataFrame:
    """Publish a single-table release and return a DataFrame that reads the table back."""
    with publishing(df.sparkSession, location) as release:
        return release.write_table(name, df)
