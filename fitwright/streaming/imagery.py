"""Streaming jobs for satellite raster files and pixels."""

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from fitwright.operators.forest import Forest
from fitwright.operators.metrics import (
    CONFUSION_COLUMNS,
    roll_up_confusion_counts,
    with_scores,
)
from fitwright.operators.pixels import (
    GREEN,
    NEAR_INFRARED,
    TILING,
    WATER_BANDS,
    build_fragments,
    mask_cells,
    optical_cells,
    stack_features,
)
from fitwright.operators.scenes import (
    IMAGERY_LAYERS,
    LAYERS,
    select_scene_files,
    select_radar_footprints,
    validate_deliveries,
)
from fitwright.operators.tiles import CHANNELS, TILE_KEY
from fitwright.parallelism import narrow_arrow_rows
from fitwright.plans.flood import classify_into_runs, load_forest, save_forest_of_files
from fitwright.sources.keyed_table import KeyedTable
from fitwright.sources.raster_output import RasterFolder, write_maps
from fitwright.sources.rasters import read_declared_headers, inspect_files, read_tiles
from fitwright.sources.releases import publishing
from fitwright.sources.tables import (
    read_table_files,
    read_repartitioned,
    read_table,
    stream_table,
)
from fitwright.streaming.runner import detach_batch, ensure_stream_model, run_batches
from fitwright.workspace import checkpoint, new_folder_path

ARRIVALS_SCHEMA = "scene_id bigint, radar_file_id bigint, optical_file_id bigint, mask_file_id bigint, status string"
MAPS_SCHEMA = "scene_id bigint, radar_file_id bigint, optical_file_id bigint, mapped bigint, flooded bigint, path string"
_CONFUSION_COUNTS_SCHEMA = "scene_id bigint, tp bigint, fp bigint, fn bigint, tn bigint"
METRICS_SCHEMA = f"{_CONFUSION_COUNTS_SCHEMA}, accuracy double, f1 double, iou double"
MAX_NAMED_DELIVERIES = 10_000
_REQUIRED_CHANNEL_INDICES = [
    CHANNELS.index(name) for name in (GREEN, NEAR_INFRARED, "flooded")
]


def scene_arrival_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track which scenes are complete and consistent as their files arrive. The state holds headers only."""
    scenes_table = KeyedTable(
        spark,
        f"{output or new_folder_path(spark)}/scenes",
        ARRIVALS_SCHEMA,
        ["scene_id"],
    )
    validated_scenes = validate_deliveries(
        inspect_files(stream_table(spark, tables, "raster_files"))
    )
    updates = validated_scenes.select(
        "scene_id", *(f"{layer}_file_id" for layer in LAYERS), "status"
    )
    run_batches(updates, scenes_table.location, scenes_table.upsert, poll_seconds)
    return scenes_table.read()


def open_map_index(spark: SparkSession, output: str) -> KeyedTable:
    """Open the table where ``flood_map_stream`` records each scene's current map. ``path`` is null if there is none."""
    return KeyedTable(spark, f"{output}/index", MAPS_SCHEMA, ["scene_id"])


def _read_scene_deliveries(scenes: DataFrame, tables: str) -> DataFrame:
    """Read the source files containing the scenes' rasters. Fall back to a full scan if there are too many to list."""
    distinct_sources = scenes.selectExpr(
        "explode(array(radar_source, optical_source))"
    ).distinct()
    sources = distinct_sources.take(MAX_NAMED_DELIVERIES + 1)
    if len(sources) > MAX_NAMED_DELIVERIES:
        return read_table(scenes.sparkSession, tables, "raster_files")
    return read_table_files(
        scenes.sparkSession, "raster_files", [source for (source,) in sources]
    )


def _map_changed_scenes(
    spark: SparkSession,
    tables: str,
    forest: Forest,
    output: str,
    batch: DataFrame,
    label: str,
) -> None:
    scenes = detach_batch(spark, batch)
    ready_scenes = scenes.where("status = 'ok'")
    tiles, headers = read_tiles(
        select_scene_files(
            ready_scenes, _read_scene_deliveries(ready_scenes, tables), IMAGERY_LAYERS
        )
    )
    # The stream has read only the TIFF directories. Corrupt pixel data is not detected until it is decoded here.
    readable_scenes = checkpoint(
        ready_scenes.join(headers.where("NOT readable"), "scene_id", "left_anti")
    )
    runs, _ = classify_into_runs(
        stack_features(tiles, readable_scenes.select("scene_id")), forest
    )
    with publishing(spark, f"{output}/maps", label) as release:
        write_maps(
            select_radar_footprints(readable_scenes), runs, RasterFolder(release.folder)
        )

    pixel_counts = runs.groupBy("scene_id").agg(
        expr("sum(bit_count(known)) AS mapped"), expr("sum(bit_count(ones)) AS flooded")
    )
    path = concat(lit(release.path("scene_")), "scene_id", lit(".tif"))
    maps = readable_scenes.select("scene_id", path.alias("path")).join(
        pixel_counts, "scene_id", "left"
    )
    index_entries = scenes.select("scene_id", "radar_file_id", "optical_file_id").join(
        maps, "scene_id", "left"
    )
    open_map_index(spark, output).upsert(
        index_entries.fillna(0, ["mapped", "flooded"]), label
    )


def flood_map_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Generate a scene's flood map with the forest saved at ``model`` once its radar and optical files have arrived.

    A newer file replaces the scene's map index entry (see ``open_map_index``), or clears it if the scene is no longer
    valid. The state stores only the source path of each latest raster, so source files must not be moved. Only the TIFF
    directory is read on arrival. Pixels are decoded when the scene is mapped, so a raster superseded before then is
    never decoded.
    """
    output = output or new_folder_path(spark)
    model = model or ensure_stream_model(
        spark,
        output,
        partial(
            save_forest_of_files, read_repartitioned(spark, tables, "raster_files")
        ),
    )
    files = stream_table(spark, tables, "raster_files").withColumn(
        "source", col("_metadata.file_path")
    )
    headers = read_declared_headers(files.where(col("layer").isin(*IMAGERY_LAYERS)))
    updates = validate_deliveries(headers, IMAGERY_LAYERS, ["source", "georeferencing"])
    index_table = open_map_index(spark, output)
    process_batch = partial(
        _map_changed_scenes, spark, tables, load_forest(spark, model), output
    )
    run_batches(updates, index_table.location, process_batch, poll_seconds)
    return index_table.read().where("path IS NOT NULL").drop("path")


def _count_completed_pixels(
    key: tuple, arrivals: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge new values into a tile's state and yield confusion counts for its newly complete pixels.

    A pixel is complete once it has green, near-infrared and label values. Missing values are NaN. Counted pixels are
    set to infinity, so a finished tile compresses to almost nothing while duplicate rows can still be detected.
    """
    cells = np.full((len(_REQUIRED_CHANNEL_INDICES), TILING.span**2), np.nan)
    if state.exists:
        cells[:] = np.frombuffer(zlib.decompress(state.get[0])).reshape(cells.shape)
    already_counted = np.isinf(cells[0])
    for fragments in arrivals:
        channels, pixel_indices = np.divmod(
            np.concatenate(fragments["slots"].tolist()), TILING.span**2
        )
        cells[np.searchsorted(_REQUIRED_CHANNEL_INDICES, channels), pixel_indices] = (
            np.concatenate(fragments["values"].tolist())
        )
    is_complete = ~np.isnan(cells).any(axis=0)
    green, near_infrared, flooded = cells[:, is_complete & ~already_counted]
    tn, fn, fp, tp = np.bincount(
        2 * (green > near_infrared) + (flooded == 1), minlength=4
    )
    cells[:, is_complete] = np.inf
    state.update((zlib.compress(cells, 1),))
    yield pd.DataFrame(
        [(key[0], tp, fp, fn, tn)], columns=["scene_id", *CONFUSION_COLUMNS]
    )


def flood_metrics_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Incrementally update per-scene metrics for the 'green > near infrared' rule as bands and labels arrive.

    The delay between them is unbounded, so a watermarked join would drop data. The state holds one compressed row
    per tile instead of one per pixel, so a large scene is spread across many state keys.
    """
    metrics_table = KeyedTable(
        spark,
        f"{output or new_folder_path(spark)}/figures",
        METRICS_SCHEMA,
        ["scene_id"],
        bucket_by="scene_id",
    )

    def upsert_metrics(batch: DataFrame, label: str) -> None:
        deltas = detach_batch(
            spark,
            roll_up_confusion_counts(batch, ["scene_id"]).where(
                "tp + fp + fn + tn > 0"
            ),
        )
        totals = roll_up_confusion_counts(
            deltas.union(
                metrics_table.read_for(deltas).select("scene_id", *CONFUSION_COLUMNS)
            ),
            ["scene_id"],
        )
        metrics_table.upsert(with_scores(totals), label)

    optical, mask = (
        stream_table(spark, tables, name) for name in ("optical_pixels", "mask_pixels")
    )
    tiles = build_fragments(
        optical_cells(optical, WATER_BANDS), mask_cells(mask)
    ).groupBy(*TILE_KEY)
    confusion_counts = tiles.applyInPandasWithState(
        _count_completed_pixels,
        _CONFUSION_COUNTS_SCHEMA,
        "cells binary",
        "update",
        GroupStateTimeout.NoTimeout,
    )
    run_batches(
        confusion_counts,
        metrics_table.location,
        upsert_metrics,
        poll_seconds,
        settings=narrow_arrow_rows(spark),
    )
    return metrics_table.read()


JOBS = (scene_arrival_stream, flood_map_stream, flood_metrics_stream)
