"""Nearest-neighbour resampling of a scene's layers onto its radar grid.

Grids are axis-aligned, so along either axis the centre of radar cell ``i`` falls in layer cell
``floor((start + (i + 0.5) * step) / size)``. These parameters are joined to the files, and each decoded window is
resampled to the radar cells it covers before any shuffle. This avoids a cell-level join.
"""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr

from fitwright.operators.joins import balanced_join, materialize_with_stats
from fitwright.operators.scenes import LAYERS, REQUIRED_BAND_COUNT, validate_deliveries
from fitwright.parallelism import shuffle_partition_count
from fitwright.sources.geotiff import Window

# A coarse layer that covers more radar cells than this is resampled across multiple tasks.
CELLS_PER_SHARE = 2**22
_CELLS_PER_WINDOW = 2**14
_GEOREFERENCE_COLUMNS = ("epsg", "origin_x", "origin_y", "pixel_width", "pixel_height")


def validate_scenes(headers: DataFrame) -> DataFrame:
    """Return each scene's ``status`` and latest file metadata per layer. Sizes may differ; the mask is optional."""
    status = f"""CASE WHEN radar_file_id IS NULL OR optical_file_id IS NULL THEN 'missing_layer'
                      WHEN NOT (radar_readable AND optical_readable) THEN 'unreadable'
                      WHEN optical_bands < {REQUIRED_BAND_COUNT} THEN 'too_few_bands'
                      ELSE 'ok' END"""
    scenes = validate_deliveries(
        headers, LAYERS, [*_GEOREFERENCE_COLUMNS, "dtype", "georeferencing"]
    )
    return scenes.withColumn("status", expr(status))


def _both_georeferenced_sql(layer: str) -> str:
    """Build a SQL predicate that checks both ``layer`` and the radar are georeferenced. Zero pixel size is invalid."""
    conditions = [
        f"abs({prefix}_{column}) < double('inf')"
        for prefix in ("radar", layer)
        for column in _GEOREFERENCE_COLUMNS
    ]
    conditions += [
        f"{prefix}_pixel_{dim} > 0"
        for prefix in ("radar", layer)
        for dim in ("width", "height")
    ]
    return f"coalesce({' AND '.join(conditions)}, false)"


def _grid_mapping_sql(layer: str) -> str:
    """Build SQL that maps radar rows and columns to a layer's by georeference, else by position. Null if unmappable."""

    def axis_sql(dim: str, start: str | None = None) -> str:
        step, size = (
            f"{prefix}_pixel_{dim}" if start else "1D" for prefix in ("radar", layer)
        )
        counts = f"radar_{dim} AS cells, {layer}_{dim} AS layer_cells"
        return f"struct({counts}, {start or '0D'} AS start, {step} AS step, {size} AS size)"

    y_offset = f"{layer}_origin_y - radar_origin_y"
    x_offset = f"radar_origin_x - {layer}_origin_x"
    return f"""CASE WHEN {_both_georeferenced_sql(layer)}
                    THEN if({layer}_epsg = radar_epsg, array({axis_sql("height", y_offset)}, {axis_sql("width", x_offset)}), NULL)
                    WHEN {layer}_height = radar_height AND {layer}_width = radar_width
                    THEN array({axis_sql("height")}, {axis_sql("width")}) END"""


def with_radar_grids(files: DataFrame, headers: DataFrame) -> DataFrame:
    """Join the grid mappings for ``onto_radar_grid`` to ``files``, exploding each row by work split (``share``)."""

    def layer_struct_sql(layer: str) -> str:
        return f"struct({layer}_file_id AS file_id, {_grid_mapping_sql(layer)} AS grid)"

    scenes = validate_scenes(headers).filter("status = 'ok'")
    mappings = scenes.selectExpr(
        f"inline(array({', '.join(map(layer_struct_sql, LAYERS))}))"
    ).filter("grid IS NOT NULL")
    scale_factor = "grid[0].size / grid[0].step * grid[1].size / grid[1].step"
    num_cells = "1D * grid[0].cells * grid[1].cells"
    num_splits = expr(
        f"int(greatest(ceil(least({scale_factor}, {num_cells} / {CELLS_PER_SHARE})), 1))"
    )
    grids = materialize_with_stats(
        mappings.withColumn("shares", num_splits), shares=F.max("shares")
    )

    files_with_grids = balanced_join(files, grids, ["file_id"], "left")
    splits = files_with_grids.withColumn(
        "share", explode(expr("sequence(0, coalesce(shares, 1) - 1)"))
    )
    if (grids.figures["shares"] or 1) == 1 and grids.fits_broadcast:
        return splits
    piece_keys = ["piece.number"] if "piece" in files.columns else []
    return splits.repartition(
        shuffle_partition_count(files.sparkSession), "file_id", "share", *piece_keys
    )


def onto_radar_grid(file: dict, windows: Iterator[Window]) -> Iterator[Window]:
    """Resample a layer's windows onto the radar cells whose centres fall inside them."""
    if file["grid"] is None:
        return
    with np.errstate(over="ignore"):
        row_map, col_map = (
            np.floor(
                (axis["start"] + (np.arange(axis["cells"]) + 0.5) * axis["step"])
                / axis["size"]
            )
            for axis in file["grid"]
        )
    chunk_number = 0
    for band, top, left, pixels in windows:
        row_start, row_end = np.searchsorted(row_map, [top, top + pixels.shape[1]])
        dst_cols = slice(*np.searchsorted(col_map, [left, left + pixels.shape[2]]))
        src_cols = col_map[dst_cols].astype(np.int64) - left
        if not len(src_cols):
            continue
        rows_per_chunk = -(-_CELLS_PER_WINDOW // len(src_cols))
        for start in range(row_start, row_end, rows_per_chunk):
            chunk_number += 1
            if chunk_number % file["shares"] == file["share"]:
                src_rows = (
                    row_map[start : min(start + rows_per_chunk, row_end)].astype(
                        np.int64
                    )
                    - top
                )
                yield Window(
                    band, start, dst_cols.start, pixels[:, src_rows[:, None], src_cols]
                )


def find_unmatched_layers(scenes: DataFrame) -> DataFrame:
    """Given valid scenes, return each ``layer`` that maps to no radar cell, with its ``file_id`` and ``reason``."""
    in_bounds = "floor((axis.start + (i + 0.5D) * axis.step) / axis.size) BETWEEN 0 AND axis.layer_cells - 1"

    def layer_struct_sql(layer: str) -> str:
        reason = f"""CASE WHEN {layer}_file_id IS NULL THEN 'missing'
                          WHEN NOT {layer}_readable THEN 'unreadable'
                          WHEN {_grid_mapping_sql(layer)} IS NULL THEN if({_both_georeferenced_sql(layer)}, 'other_system', 'size_mismatch')
                          WHEN exists({_grid_mapping_sql(layer)}, axis -> NOT exists(sequence(0, axis.cells - 1), i -> {in_bounds}))
                          THEN 'no_overlap' END"""
        return f"struct('{layer}' AS layer, {layer}_file_id AS file_id, {reason} AS reason)"

    return scenes.selectExpr(
        "scene_id",
        f"inline(array({layer_struct_sql('optical')}, {layer_struct_sql('mask')}))",
    ).dropna(subset="reason")
