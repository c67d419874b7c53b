"""Group raster cells into tiles.

Shuffling or joining one row per cell costs far more than any arithmetic on the cell. Cells are therefore packed
map-side into *fragments*, rows that hold up to 128 cells of one tile, and Spark shuffles those by scene and tile.
That single shuffle deduplicates cells, aligns all layers, and gives the radar filter its neighbourhood. Tiles have a
fixed size, so a larger scene only produces more tiles.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitwright.operators.blocks import coalesce_batches, group_starts, split_into_lists

# Channel names, indexed by channel number.
CHANNELS = ("radar", "band1", "band2", "band3", "band4", "flooded", "other")
TILE_KEY = ("scene_id", "tile_y", "tile_x")
_TILE_KEY_SCHEMA = "scene_id bigint, tile_y int, tile_x int"
FRAGMENTS_SCHEMA = f"{_TILE_KEY_SCHEMA}, slots array<int>, values array<double>"

_RADAR = CHANNELS.index("radar")
_CELLS_PER_BUNDLE = 2**17
# Arrow batches may be limited only by row count (10,000), so this caps a batch of fragments at about 15 MB.
_CELLS_PER_FRAGMENT = 128
_TILES_PER_BATCH = 16


@dataclass(frozen=True)
class Tiling:
    """Square tiles of ``side`` pixels, with a halo (``rim``) of radar cells for a median filter of size ``window``."""

    window: int = 3
    side: int = 128

    def __post_init__(self):
        if self.window % 2 == 0 or not 0 < self.window <= self.side:
            raise ValueError(f"The window must be an odd number from 1 to {self.side}.")

    @property
    def rim(self) -> int:
        """Halo width in pixels, equal to the filter window's radius."""
        return self.window // 2

    @property
    def span(self) -> int:
        """Tile width including the halo. A cell's slot is its flat index in a (channel, span, span) array."""
        return self.side + 2 * self.rim

    def fragments(self, cells: DataFrame) -> DataFrame:
        """Pack ``(scene_id, y, x, channel, value)`` rows into ``FRAGMENTS_SCHEMA`` rows without a shuffle.

        Also supports streaming DataFrames.
        """
        typed = cells.selectExpr(
            "scene_id",
            "y",
            "x",
            "tinyint(channel) AS channel",
            "double(value) AS value",
        )
        return typed.mapInArrow(self.pack, FRAGMENTS_SCHEMA)

    def pack(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Pack one partition's cells into fragments. Sources that produce cells inside a task can call this directly."""
        for cells in coalesce_batches(batches, _CELLS_PER_BUNDLE):
            scene, y, x, channel, value = (
                column.to_numpy() for column in cells.columns
            )
            rows, tile_y, tile_x = self._destinations(
                y, x, np.flatnonzero(channel == _RADAR)
            )
            grid_rows = (
                channel[rows] * np.int32(self.span)
                + y[rows]
                - tile_y * self.side
                + self.rim
            )
            keys = (
                scene[rows],
                tile_y,
                tile_x,
                grid_rows * self.span + x[rows] - tile_x * self.side + self.rim,
            )
            order = np.lexsort(keys[::-1])
            order = order[group_starts([key[order] for key in keys])]
            *tile_keys, slots = (key[order] for key in keys)
            starts = np.union1d(
                group_starts(tile_keys), np.arange(0, len(slots), _CELLS_PER_FRAGMENT)
            )
            values = value[rows[order]]
            finite = np.where(np.isfinite(values), values, np.nan)
            columns = [
                *(key[starts] for key in tile_keys),
                split_into_lists(slots, starts),
                split_into_lists(finite, starts),
            ]
            yield pa.record_batch(columns, [*TILE_KEY, "slots", "values"])

    def assemble(self, fragments: DataFrame, channels: Sequence[str]) -> DataFrame:
        """Return one row per tile, with a ``pixels`` array of ``y``, ``x`` and channels for each pixel that has a cell.

        Missing, null and non-finite cells become null. ``radar`` is median-filtered over the values present in the
        window, so the effective window shrinks at edges and gaps.
        """
        return group_by_tile(fragments).mapInArrow(
            partial(self.pour, channels=channels), tile_schema(channels)
        )

    def pour(
        self, batches: Iterable[pa.RecordBatch], channels: Sequence[str]
    ) -> Iterator[pa.RecordBatch]:
        """Assemble one partition's fragments into tiles. Input must be partitioned and sorted by ``group_by_tile``."""
        interior = (slice(self.rim, self.rim + self.side),) * 2
        # Skip tiles that contain only halo cells, such as those beyond a scene's edge.
        tiles = (
            self._pixels(tile, grid, interior_mask, channels)
            for tile, grid, mask in self._filled_tiles(batches)
            if (interior_mask := mask.reshape(self.span, self.span)[interior]).any()
        )
        for tile_table in coalesce_batches(tiles, _TILES_PER_BATCH):
            yield from tile_table.combine_chunks().to_batches()

    def _destinations(
        self, y: np.ndarray, x: np.ndarray, radar_rows: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Return row indices and target tiles: each cell's own tile and, for radar, any whose halo contains it."""
        tile_y, local_y = np.divmod(y, self.side)
        tile_x, local_x = np.divmod(x, self.side)
        targets = [(np.arange(len(y)), tile_y, tile_x)]
        steps = [
            np.int32(pos[radar_rows] >= self.side - self.rim)
            - (pos[radar_rows] < self.rim)
            for pos in (local_y, local_x)
        ]
        for vertical, horizontal in ((1, 0), (0, 1), (1, 1)):
            dy = steps[0] * vertical
            dx = steps[1] * horizontal
            halo = np.flatnonzero(np.abs(dy) + np.abs(dx) == vertical + horizontal)
            targets.append(
                (
                    radar_rows[halo],
                    tile_y[radar_rows[halo]] + dy[halo],
                    tile_x[radar_rows[halo]] + dx[halo],
                )
            )
        return map(np.concatenate, zip(*targets))

    def _filled_tiles(self, batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield each tile's key, grid and pixel mask from sorted fragments.

        One grid buffer is overwritten in place and reused across tiles, so duplicate cells take no extra memory.
        """
        tile = None
        grid = np.full(len(CHANNELS) * self.span**2, np.nan)
        mask = np.zeros(self.span**2, bool)
        for batch in batches:
            keys = [batch[name].to_numpy() for name in TILE_KEY]
            starts = group_starts(keys)
            split_offsets = (
                batch["slots"].value_lengths().to_numpy().cumsum()[starts[1:] - 1]
            )
            tile_chunks = (
                np.split(batch[name].flatten().to_numpy(), split_offsets)
                for name in ("slots", "values")
            )
            for key, slots, values in zip(
                zip(*(key[starts].tolist() for key in keys)), *tile_chunks
            ):
                if key != tile:
                    if tile:
                        yield tile, grid, mask
                    tile = key
                    grid.reshape(len(CHANNELS), -1)[:, np.flatnonzero(mask)] = np.nan
                    mask[:] = False
                grid[slots], mask[slots % self.span**2] = values, True
        if tile:
            yield tile, grid, mask

    def _pixels(
        self, tile: tuple, grid: np.ndarray, mask: np.ndarray, channels: Sequence[str]
    ) -> pa.RecordBatch:
        scene, tile_y, tile_x = tile
        y, x = np.nonzero(mask)
        indices = (y + self.rim) * self.span + x + self.rim
        layers = dict(zip(CHANNELS, grid.reshape(len(CHANNELS), -1)))
        columns = [np.int32(y + tile_y * self.side), np.int32(x + tile_x * self.side)]
        for name in channels:
            values = (
                self._medians(layers[name], indices)
                if name == "radar" and self.rim
                else layers[name][indices]
            )
            columns.append(pa.array(values, from_pandas=True))
        pixels = pa.StructArray.from_arrays(columns, ["y", "x", *channels])
        key = np.int64([scene]), np.int32([tile_y]), np.int32([tile_x])
        return pa.record_batch(
            [*key, split_into_lists(pixels, [0])], [*TILE_KEY, "pixels"]
        )

    def _medians(self, layer: np.ndarray, indices: np.ndarray) -> np.ndarray:
        offsets = [
            dy * self.span + dx
            for dy, dx in product(range(-self.rim, self.rim + 1), repeat=2)
        ]
        windows = np.sort(layer[indices[:, None] + offsets])  # NaN sorts last
        valid_counts = np.count_nonzero(~np.isnan(windows), axis=1)
        rows = np.arange(len(indices))
        medians = (
            windows[rows, (valid_counts - 1) // 2] + windows[rows, valid_counts // 2]
        ) / 2
        return np.where(np.isnan(layer[indices]), np.nan, medians)


def group_by_tile(fragments: DataFrame) -> DataFrame:
    """Repartition and sort by tile key so that each tile's fragments are contiguous."""
    return fragments.repartition(*TILE_KEY).sortWithinPartitions(*TILE_KEY)


def tile_schema(channels: Sequence[str]) -> str:
    """Return the DDL schema of assembled tiles."""
    return f"{_TILE_KEY_SCHEMA}, pixels array<struct<y: int, x: int, {', '.join(f'{name}: double' for name in channels)}>>"


def explode_tiles(tiles: DataFrame) -> DataFrame:
    """Explode assembled tiles into one row per pixel. Tiles are several times cheaper to checkpoint than pixel rows."""
    return tiles.selectExpr(
        *(column for column in tiles.columns if column != "pixels"), "inline(pixels)"
    )
