"""Write pixel DataFrames as GeoTIFF files.

Strips and tiles are rendered and compressed in parallel, so the task that writes a file only streams encoded blocks.
A scene is written as one file or split into square *sheets*, each with its own georeferencing. Sheets can be written
in parallel and avoid TIFF's 4 GB file size limit. An index table records the position of each file.
"""

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    format_string,
    length,
    lit,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitwright.operators.tiles import Tiling
from fitwright.parallelism import shuffle_partition_count
from fitwright.sources.filesystem import prepare_task_folder, write_from_task
from fitwright.sources.geotiff import (
    ROWS_PER_STRIP,
    crop_georeferencing,
    encode,
    encode_block,
    encode_strip,
    parse_georeferencing,
)
from fitwright.sources.raster_pieces import read_rasters
from fitwright.sources.raster_selection import SELECT_ALL, RasterSelection
from fitwright.sources.rasters import LAYER_CHANNELS, scan_files
from fitwright.sources.releases import Release

# Nodata value for unclassified map cells.
UNMAPPED = 255
# One row per file. ``top`` and ``left`` are its pixel offsets in the scene; the later columns give its map extent.
INDEX_SCHEMA = (
    "scene_id bigint, layer string, file_name string, top int, left int, height int, width int, epsg int,"
    " origin_x double, origin_y double, pixel_width double, pixel_height double"
)
_TILE_SIDE = Tiling.side
_WHOLE_SCENE = 2**31


@dataclass(frozen=True)
class RasterFolder:
    """A raster output folder, with an optional index table path and an optional sheet size for splitting scenes."""

    folder: str
    index: str | None = None
    sheet_side: int | None = None

    def __post_init__(self):
        if self.sheet_side is not None and (
            self.sheet_side < 1 or self.sheet_side % _TILE_SIDE
        ):
            raise ValueError(
                f"The side of a sheet must be a multiple of {_TILE_SIDE} pixels."
            )

    @classmethod
    def of(
        cls, release: Release, name: str, sheet_side: int | None = None
    ) -> "RasterFolder":
        """Return the folder ``name`` in a release, indexed by the sibling table ``<name>_index``."""
        return cls(release.path(name), release.path(f"{name}_index"), sheet_side)

    def read(
        self,
        spark: SparkSession,
        predicate: Column | None = None,
        selection: RasterSelection = SELECT_ALL,
    ) -> DataFrame:
        """Read the files whose index rows match ``predicate``. Their cells decode to scene coordinates."""
        index = (
            spark.read.schema(INDEX_SCHEMA)
            .parquet(self.index)
            .where(lit(True) if predicate is None else predicate)
        )
        manifest = index.selectExpr(
            "xxhash64(file_name) AS file_id",
            "scene_id",
            "layer",
            "file_name",
            "top",
            "left",
        )
        return read_rasters(manifest, self.folder, selection)

    def scan(
        self, spark: SparkSession, selection: RasterSelection = SELECT_ALL
    ) -> tuple[DataFrame, DataFrame]:
        """Return the selected cells and the errors from ``scan_files``, using the index to prune files."""
        return scan_files(self.read(spark, selection.touches(), selection), selection)


def pack_runs(pixels: DataFrame, value_col: str, *aggregates: Column) -> DataFrame:
    """Pack pixels whose ``value_col`` is 0 or 1 into horizontal runs of 64, as the bitmaps ``known`` and ``ones``.

    Runs are aggregated before the shuffle and are the input to ``write_maps``. ``aggregates`` are evaluated per run.
    """
    bitmaps = (
        "bit_or(shiftleft(1L, x)) AS known",
        f"bit_or(shiftleft(bigint(`{value_col}`), x)) AS ones",
    )
    runs = pixels.where(col(value_col).isin(0, 1)).groupBy(
        "scene_id", "y", expr("shiftright(x, 6) AS run")
    )
    return runs.agg(*map(expr, bitmaps), *aggregates)


def _render_strip(rows: int, width: int, runs: pa.StructArray | None) -> bytes:
    bitmaps = np.zeros((2, rows, -(-width // 64)), "<i8")
    if runs is not None:
        y, run, known, ones = (field.to_numpy() for field in runs.flatten())
        bitmaps[:, y % ROWS_PER_STRIP, run] = known, ones
    known, ones = np.unpackbits(
        bitmaps.view(np.uint8), axis=2, count=width, bitorder="little"
    )
    return encode_strip(np.where(known, ones, np.uint8(UNMAPPED)))


def write_maps(scenes: DataFrame, runs: DataFrame, target: RasterFolder) -> None:
    """Write a single-band uint8 raster per scene. ``scenes`` must include dimensions and ``georeferencing``.

    Files are named like ``scene_7.tif`` or ``scene_7_y0_x256.tif``. Pixels missing from ``runs`` become ``UNMAPPED``.
    """
    sheet_side = target.sheet_side or _WHOLE_SCENE

    def render_strips(
        heights: pa.Array, widths: pa.Array, run_lists: pa.Array
    ) -> pa.Array:
        encoded = map(
            _render_strip,
            heights.to_pylist(),
            widths.to_pylist(),
            (run_list.values for run_list in run_lists),
        )
        return pa.array(encoded, pa.binary())

    strip_keys = ["scene_id", "y", "x"]
    keyed_runs = runs.selectExpr(
        "scene_id",
        f"y - y % {ROWS_PER_STRIP}L AS y",
        f"(run div {sheet_side // 64}) * {sheet_side} AS x",
        f"struct(y, int(run % {sheet_side // 64}) AS run, known, ones) AS packed",
    )
    strip_grid = scenes.selectExpr(
        "*", f"explode(sequence(0L, height - 1, {ROWS_PER_STRIP})) AS y"
    )
    strip_grid = strip_grid.selectExpr(
        "*", f"explode(sequence(0L, width - 1, {sheet_side}L)) AS x"
    )
    strips = strip_grid.repartition(
        shuffle_partition_count(scenes.sparkSession), *strip_keys
    ).join(
        keyed_runs.groupBy(*strip_keys).agg(collect_list("packed").alias("runs")),
        strip_keys,
        "left",
    )
    strip_shape = expr(f"least({ROWS_PER_STRIP}, height - y)"), expr(
        f"least({sheet_side}, width - x)"
    )
    blocks = strips.withColumn(
        "data", arrow_udf(render_strips, "binary")(*strip_shape, "runs")
    ).drop("runs")
    blocks = blocks.selectExpr("*", "'mask' AS layer", "'uint8' AS dtype", "1 AS bands")
    _write_files(blocks, concat(lit("scene_"), "scene_id"), target, nodata=UNMAPPED)


def write_layers(tiles: DataFrame, target: RasterFolder) -> None:
    """Write radar, optical and mask files, such as ``scene_7_radar.tif``, from the assembled tiles of complete scenes.

    Each tile must include its scene's ``height``, ``width`` and ``georeferencing``, and the source ``<layer>_dtype``.
    Samples are written as float32 where that is lossless and as float64 otherwise. Nulls become NaN.
    """
    scene_cols = "scene_id", "height", "width", "georeferencing"
    spark_schema = StructType.fromDDL(
        f"{tiles.select(*scene_cols).schema.toDDL()}, y int, x int, layer string, dtype string, bands int, data binary"
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def render_tiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch_tiles = zip(batch.drop_columns("pixels").to_pylist(), batch["pixels"])
            yield pa.RecordBatch.from_pylist(
                [row for tile in batch_tiles for row in _render_layers(*tile)],
                arrow_schema,
            )

    stem = concat_ws("_", lit("scene"), "scene_id", "layer")
    _write_files(
        tiles.mapInArrow(render_tiles, spark_schema),
        stem,
        target,
        nodata=np.nan,
        tile_side=_TILE_SIDE,
    )


def _render_layers(tile: dict, pixel_list: pa.ListScalar) -> Iterator[dict]:
    pixels = pa.RecordBatch.from_struct_array(pixel_list.values)
    y, x = (pixels[axis].to_numpy() % _TILE_SIDE for axis in "yx")
    metadata = tile | {
        "y": tile["tile_y"] * _TILE_SIDE,
        "x": tile["tile_x"] * _TILE_SIDE,
    }
    for layer, channels in LAYER_CHANNELS.items():
        dtype = (
            "float32"
            if np.can_cast(tile[f"{layer}_dtype"] or "uint8", "float32")
            else "float64"
        )
        cells = np.full((_TILE_SIDE, _TILE_SIDE, len(channels)), np.nan, dtype)
        cells[y, x] = np.column_stack(
            [pixels[name].to_numpy(zero_copy_only=False) for name in channels]
        )
        yield metadata | {
            "layer": layer,
            "dtype": dtype,
            "bands": len(channels),
            "data": encode_block(cells, dtype),
        }


def _write_files(
    blocks: DataFrame, stem: Column, target: RasterFolder, **encode_options
) -> None:
    """Stream compressed blocks into files and write the index, if any. ``y`` and ``x`` are offsets in the scene."""
    spark = blocks.sparkSession
    sheet_side = target.sheet_side or _WHOLE_SCENE
    folder = prepare_task_folder(spark, target.folder)
    arrow_schema = to_arrow_schema(StructType.fromDDL(INDEX_SCHEMA))

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index_rows = []
        for name, block_rows in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("file_name"),
        ):
            file = next(block_rows)
            fields = {
                int(tag): field
                for tag, field in json.loads(file["georeferencing"]).items()
            }
            fields = crop_georeferencing(fields, file["top"], file["left"])
            shape = (file["height"], file["width"])
            data = chain([file.pop("data")], map(itemgetter("data"), block_rows))
            chunks = encode(
                data,
                file["size"],
                shape,
                fields,
                dtype=file["dtype"],
                bands=file["bands"],
                **encode_options,
            )
            write_from_task(folder, name, chunks)
            index_rows.append(file | parse_georeferencing(fields))
        yield pa.RecordBatch.from_pylist(index_rows, arrow_schema)

    sheets = blocks.selectExpr(
        "*", f"int(y - y % {sheet_side}) AS top", f"int(x - x % {sheet_side}) AS left"
    ).withColumns(
        {
            "height": expr(f"int(least({sheet_side}, height - top))"),
            "width": expr(f"int(least({sheet_side}, width - left))"),
        }
    )
    suffix = (
        format_string("_y%d_x%d.tif", "top", "left")
        if target.sheet_side
        else lit(".tif")
    )
    by_file = sheets.withColumn("file_name", concat(stem, suffix)).repartition(
        shuffle_partition_count(spark), "file_name"
    )
    with_size = by_file.withColumn(
        "size", F.sum(length("data")).over(Window.partitionBy("file_name"))
    )
    writer = (
        with_size.sortWithinPartitions("file_name", "y", "x")
        .mapInArrow(write_partition, INDEX_SCHEMA)
        .write
    )
    if target.index:
        writer.parquet(target.index)
    else:
        writer.format("noop").mode("append").save()
