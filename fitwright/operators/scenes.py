"""Validate that each scene has all required layers, matching dimensions and enough optical bands."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, expr, lit, struct

from fitwright.operators.joins import balanced_join

LAYERS = ("radar", "optical", "mask")
IMAGERY_LAYERS = ("radar", "optical")
# Blue, green, red and near infrared.
REQUIRED_BAND_COUNT = 4


def _build_status_column(
    layers: Sequence[str], missing_sql: str, unreadable_sql: str, too_few_bands_sql: str
) -> Column:
    """Return the first failed check, or 'ok'. ``missing_sql`` and ``unreadable_sql`` use ``{0}`` for the layer name."""

    def any_layer(predicate: str) -> str:
        return " OR ".join(predicate.format(layer) for layer in layers)

    return expr(f"""CASE WHEN {any_layer(missing_sql)} THEN 'missing_layer'
                 WHEN {any_layer(unreadable_sql)} THEN 'unreadable'
                 WHEN {any_layer("{0}_height != radar_height OR {0}_width != radar_width")} THEN 'size_mismatch'
                 WHEN {too_few_bands_sql} THEN 'too_few_bands'
                 ELSE 'ok' END""")


def _compute_extents(pixels: DataFrame, layer: str) -> DataFrame:
    band = col("band") if layer == "optical" else expr("int(NULL) AS band")
    extents = pixels.groupBy("scene_id", band).agg(
        expr("max(y) + 1 AS height"), expr("max(x) + 1 AS width")
    )
    return extents.withColumn("layer", lit(layer))


def validate_archive(
    radar: DataFrame, optical: DataFrame, mask: DataFrame | None = None
) -> DataFrame:
    """Return the layer dimensions, ``optical_bands`` and validation ``status`` of each scene in the pixel tables."""
    tables = {"radar": radar, "optical": optical} | (
        {} if mask is None else {"mask": mask}
    )
    extents = reduce(
        DataFrame.union,
        (_compute_extents(table, layer) for layer, table in tables.items()),
    )
    size_cols = (
        expr(f"max(if(layer = '{layer}', {dimension}, NULL)) AS {layer}_{dimension}")
        for layer in tables
        for dimension in ("height", "width")
    )
    scenes = extents.groupBy("scene_id").agg(
        *size_cols,
        expr("int(count(band)) AS optical_bands"),
        expr(f"count_if(band BETWEEN 1 AND {REQUIRED_BAND_COUNT}) AS needed_bands"),
    )
    status = _build_status_column(
        list(tables),
        "{0}_height IS NULL",
        "false",
        f"needed_bands < {REQUIRED_BAND_COUNT}",
    )
    return scenes.withColumn("status", status).drop("needed_bands")


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file per scene and layer, breaking ties by highest id. Intended for metadata-only tables."""
    other_cols = [
        column
        for column in files.columns
        if column not in ("scene_id", "layer", "produced_at", "file_id")
    ]
    latest = files.groupBy("scene_id", "layer").agg(
        F.max(struct("produced_at", "file_id", *other_cols)).alias("latest")
    )
    return latest.select("scene_id", "layer", "latest.*")


def drop_superseded_files(files: DataFrame) -> DataFrame:
    """Keep the latest file per scene and layer, like ``get_latest_files``, for tables that include file contents.

    Uses an anti join on the superseded ids, which are usually few enough to broadcast.
    """
    metadata = files.select("scene_id", "layer", "produced_at", "file_id")
    superseded = metadata.join(
        get_latest_files(metadata), "file_id", "left_anti"
    ).select("file_id")
    return balanced_join(files, superseded, ["file_id"], "left_anti")


def validate_deliveries(
    headers: DataFrame, layers: Sequence[str] = LAYERS, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a validation ``status`` per scene, based on the header of each layer's latest file. Supports streaming.

    That file's id, dimensions and ``extra_cols`` are returned as ``<layer>_file_id``, ``<layer>_height`` and so on.
    """
    fields = ["file_id", "readable", "height", "width", "bands", *extra_cols]
    latest = (
        expr(
            f"max(if(layer = '{layer}', struct(produced_at, {', '.join(fields)}), NULL)) AS {layer}"
        )
        for layer in layers
    )
    flat_cols = (
        f"{layer}.{field} AS {layer}_{field}" for layer in layers for field in fields
    )
    status = _build_status_column(
        layers,
        "{0}_file_id IS NULL",
        "NOT {0}_readable",
        f"optical_bands < {REQUIRED_BAND_COUNT}",
    )
    return (
        headers.groupBy("scene_id")
        .agg(*latest)
        .selectExpr("scene_id", *flat_cols)
        .withColumn("status", status)
    )


def select_scene_files(
    scenes: DataFrame, files: DataFrame, layers: Sequence[str]
) -> DataFrame:
    """Return the files selected by ``validate_deliveries`` for the given scenes and layers."""
    selected_ids = scenes.select(
        "scene_id",
        explode(array(*(f"{layer}_file_id" for layer in layers))).alias("file_id"),
    )
    return balanced_join(
        files.filter(col("layer").isin(*layers)),
        selected_ids,
        ["scene_id", "file_id"],
        "left_semi",
    )


def select_radar_footprints(scenes: DataFrame) -> DataFrame:
    """Select the dimensions and georeferencing that each scene's map inherits from its radar file."""
    return scenes.selectExpr(
        "scene_id",
        *(
            f"radar_{field} AS {field}"
            for field in ("height", "width", "georeferencing")
        ),
    )
