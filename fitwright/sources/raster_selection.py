"""Band and bounding-box filters for raster scans.

Spark cannot push a filter down through a decoder, so a selection prunes the table of strip and tile offsets before
work is distributed. Scan cost therefore scales with the number of selected cells rather than with file size.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from fitwright.sources.geotiff import Window


@dataclass(frozen=True)
class RasterSelection:
    """A filter on ``bands`` (1-based) and ``bounds`` (west, south, east, north). Leave either empty to select all.

    Bounds use each file's own coordinate system and select cells whose centres lie inside them or on the west or north
    edge, so adjacent areas never overlap. A file without georeferencing matches no bounds.
    """

    bands: Sequence[int] = ()
    bounds: Sequence[float] = ()

    def __post_init__(self):
        if any(band < 1 for band in self.bands):
            raise ValueError("Bands count from 1.")
        if self.bounds:
            is_finite = len(self.bounds) == 4 and all(map(math.isfinite, self.bounds))
            if not (
                is_finite
                and self.bounds[0] < self.bounds[2]
                and self.bounds[1] < self.bounds[3]
            ):
                raise ValueError(
                    "Bounds are four finite numbers that enclose an area: west, south, east and north."
                )

    def touches(self) -> Column:
        """Return a predicate on header or index rows that tests whether a file's extent intersects the bounds."""
        if not self.bounds:
            return lit(True)
        west, south, east, north = self.bounds
        right = expr("origin_x + width * pixel_width")
        bottom = expr("origin_y - height * pixel_height")
        return (
            (col("origin_x") <= east)
            & (right >= west)
            & (col("origin_y") >= south)
            & (bottom <= north)
        )

    def box(self, header: dict) -> tuple[int, int, int, int]:
        """Return the selected pixel range as (first row, first column, end row, end column), with exclusive ends."""
        height, width = header["height"], header["width"]
        if not self.bounds:
            return 0, 0, height, width
        geotransform = [
            header.get(name)
            for name in ("origin_x", "origin_y", "pixel_width", "pixel_height")
        ]
        if (
            None in geotransform
            or not all(map(math.isfinite, geotransform))
            or 0 in geotransform[2:]
        ):
            return 0, 0, 0, 0
        x, y, pixel_width, pixel_height = map(Fraction, geotransform)
        west, south, east, north = map(Fraction, self.bounds)
        edges = (
            (y - north) / pixel_height,
            (west - x) / pixel_width,
            (y - south) / pixel_height,
            (east - x) / pixel_width,
        )
        indices = (math.ceil(edge - Fraction(1, 2)) for edge in edges)
        return tuple(
            min(max(index, 0), size)
            for index, size in zip(indices, 2 * (height, width))
        )

    def among(
        self, blocks: np.ndarray, header: dict, bands_per_block: int
    ) -> np.ndarray:
        """Filter a file's blocks to those containing at least one selected cell."""
        first_row, first_column, end_row, end_column = self.box(header)
        band, top, left, rows, columns, *_ = blocks.T
        mask = np.maximum(top, first_row) < np.minimum(top + rows, end_row)
        mask &= np.maximum(left, first_column) < np.minimum(left + columns, end_column)
        if self.bands:
            mask &= np.any(
                [
                    (band < number) & (number <= band + bands_per_block)
                    for number in self.bands
                ],
                axis=0,
            )
        return blocks[mask]

    def crop(self, windows: Iterable[Window], header: dict) -> Iterator[Window]:
        """Crop a file's decoded windows to the selected bounds and bands."""
        first_row, first_column, end_row, end_column = self.box(header)
        for band, top, left, pixels in windows:
            rows = slice(max(first_row - top, 0), max(end_row - top, 0))
            columns = slice(max(first_column - left, 0), max(end_column - left, 0))
            cropped = pixels[:, rows, columns]
            top_left = (top + rows.start, left + columns.start)
            if not cropped.size:
                continue
            if not self.bands:
                yield Window(band, *top_left, cropped)
            for i in range(len(cropped)):
                if band + i + 1 in self.bands:
                    yield Window(band + i, *top_left, cropped[i : i + 1])


SELECT_ALL = RasterSelection()
