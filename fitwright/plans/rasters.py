"""Jobs for reading, validating, preprocessing and writing satellite rasters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, shiftright, transform, when

from fitwright.operators.coregistration import (
    validate_scenes,
    onto_radar_grid,
    find_unmatched_layers,
    with_radar_grids,
)
from fitwright.operators.joins import balanced_join, materialize_with_stats
from fitwright.operators.metrics import confusion_counts, with_class_shares, with_scores
from fitwright.operators.pixels import (
    COLOURS,
    COLOUR_BANDS,
    GREEN,
    NEAR_INFRARED,
    PIXEL_KEY,
    WATER_BANDS,
    WATER_INDEX_SQL,
    WATER_RULE_SQL,
    align_layers,
    mask_cells,
    optical_cells,
    radar_cells,
    min_max_scale_pixels,
    stack_features,
)
from fitwright.operators.sampling import stratified_split as split_by_class
from fitwright.operators.scenes import (
    IMAGERY_LAYERS,
    LAYERS,
    get_latest_files,
    select_radar_footprints,
    validate_archive,
    validate_deliveries,
    drop_superseded_files,
)
from fitwright.operators.tiles import Tiling, explode_tiles
from fitwright.plans.inputs import read_pixel_tables
from fitwright.plans.periods import in_month, utc_month
from fitwright.sources.pixel_store import PixelStore
from fitwright.sources.raster_output import (
    RasterFolder,
    pack_runs,
    write_layers,
    write_maps,
)
from fitwright.sources.raster_pieces import read_rasters
from fitwright.sources.raster_selection import RasterSelection
from fitwright.sources.rasters import (
    read_declared_headers,
    decode_files,
    inspect_files,
    drop_error_rows,
    build_raster_manifest,
    read_tiles,
    scan_files,
)
from fitwright.sources.releases import publishing
from fitwright.sources.tables import read_repartitioned, read_table
from fitwright.workspace import checkpoint, new_folder_path


def raster_header_scan(
    spark: SparkSession, folder: str, manifest: DataFrame | None = None
) -> DataFrame:
    """List the GeoTIFF files in a folder with their size, data type and georeferencing, flagging unreadable files."""
    files = read_rasters(
        build_raster_manifest(spark, folder, manifest).select("file_id", "file_name"),
        folder,
    )
    return inspect_files(files).drop("file_name", "georeferencing", "error")


def raster_scan(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    manifest: DataFrame | None = None,
    bands: Sequence[int] = (),
    bounds: Sequence[float] = (),
) -> DataFrame:
    """Decode a folder of GeoTIFF files into a table of cells, and record unreadable files in an ``errors`` table.

    A ``files`` table records each file's ID. Scene and layer are null if they cannot be parsed from the file name.
    Large files are read by byte range across multiple tasks. If any task detects corruption, the file yields no cells.

    With ``bands`` (1-based) or ``bounds`` (west, south, east, north in map coordinates), only the strips and tiles
    containing matching cells are read. Band, row and column indices remain relative to the full file.
    """
    selection = RasterSelection(bands, bounds)
    with publishing(spark, output) as release:
        file_manifest = release.write_table(
            "files", build_raster_manifest(spark, folder, manifest)
        )
        cells, errors = scan_files(
            read_rasters(file_manifest, folder, selection), selection
        )
        release.write_table(
            "errors", file_manifest.drop("produced_at").join(errors, "file_id")
        )
    return cells


def raster_sink(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    sheet_side: int | None = None,
) -> DataFrame:
    """Write each scene's water map as a GeoTIFF with the radar georeferencing, then read it back and summarise it.

    If ``sheet_side`` is set, each map is split into files of that many pixels per side. Output files are always listed
    in ``maps_index``.
    """
    with publishing(spark, output) as release:
        maps_folder = RasterFolder.of(release, "maps", sheet_side)
        files = read_repartitioned(spark, tables, "raster_files").filter(
            col("layer").isin(*IMAGERY_LAYERS)
        )
        tiles, headers = read_tiles(
            drop_superseded_files(files), [GREEN, NEAR_INFRARED]
        )
        valid_scenes = validate_deliveries(
            headers, IMAGERY_LAYERS, ["georeferencing"]
        ).filter("status = 'ok'")
        water_runs = pack_runs(
            explode_tiles(tiles).withColumn("water", expr(WATER_RULE_SQL)), "water"
        )
        write_maps(select_radar_footprints(valid_scenes), water_runs, maps_folder)
    return _describe_maps(maps_folder.read(spark))


def _describe_maps(files: DataFrame) -> DataFrame:
    pixel_aggs = (
        "count_if(value = 1) AS water",
        "count_if(value = 0) AS dry",
        "count_if(value IS NULL) AS missing",
        "sum(if(value = 1, y, 0)) AS y_sum",
        "sum(if(value = 1, x, 0)) AS x_sum",
    )
    footprint_aggs = (
        "max(top + height) AS height",
        "max(left + width) AS width",
        "min_by(struct(epsg, origin_x, origin_y, pixel_width), struct(top, left)) AS corner",
    )
    pixel_stats = (
        drop_error_rows(decode_files(files))
        .groupBy("scene_id")
        .agg(*map(expr, pixel_aggs))
    )
    summary = (
        read_declared_headers(files)
        .groupBy("scene_id")
        .agg(*map(expr, footprint_aggs))
        .join(pixel_stats, "scene_id")
    )
    columns = "scene_id", "height", "width", "corner.*", "water", "dry", "missing"
    return summary.selectExpr(*columns, "y_sum * width + x_sum AS water_position_sum")


def raster_coregister(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    manifest: DataFrame | None = None,
    sheet_side: int | None = None,
) -> DataFrame:
    """Resample each scene's optical and mask layers onto its radar grid, as required by ``flood_map``.

    Uses nearest-neighbour resampling: each radar cell takes the values of the source cells containing its centre, or
    null if there are none. Scenes without both a readable radar file and a readable four-band optical file are written
    to ``rejected``, and layers that match no cell to ``unmatched``. The three layers of each valid scene are written as
    GeoTIFF files to the release's ``scenes`` folder, split into map sheets if ``sheet_side`` is set.
    """
    with publishing(spark, output) as release:
        scenes_folder = RasterFolder.of(release, "scenes", sheet_side)
        file_manifest = build_raster_manifest(spark, folder, manifest)
        release.write_table(
            "unplaced",
            file_manifest.filter("scene_id IS NULL").select("file_id", "file_name"),
        )
        files = read_rasters(
            get_latest_files(file_manifest.filter("scene_id IS NOT NULL")), folder
        )
        files_with_grids = with_radar_grids(files, read_declared_headers(files))
        tiles, headers = read_tiles(
            files_with_grids, tiling=Tiling(window=1), resample=onto_radar_grid
        )

        scenes = checkpoint(validate_scenes(headers))
        valid_scenes = scenes.filter("status = 'ok'")
        release.write_table(
            "rejected", scenes.filter("status != 'ok'").select("scene_id", "status")
        )
        release.write_table("unmatched", find_unmatched_layers(valid_scenes))
        grid_exprs = (
            f"radar_{name} AS {name}" for name in ("height", "width", "georeferencing")
        )
        scene_metadata = materialize_with_stats(
            valid_scenes.selectExpr(
                "scene_id", *grid_exprs, *(f"{layer}_dtype" for layer in LAYERS)
            )
        )
        # mask_dtype is null unless the entire mask was readable.
        null_mask_pixels = transform(
            "pixels", lambda pixel: pixel.withField("flooded", expr("double(NULL)"))
        )
        pixels = when(isnull("mask_dtype"), null_mask_pixels).otherwise(col("pixels"))
        aligned_tiles = balanced_join(tiles, scene_metadata, ["scene_id"]).withColumn(
            "pixels", pixels
        )
        write_layers(aligned_tiles, scenes_folder)
    return explode_tiles(aligned_tiles.select("scene_id", "pixels")).withColumnRenamed(
        "flooded", "mask"
    )


def raster_store_upsert(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Upsert raster files into the pixel store at ``output`` in monthly batches, and summarise the stored cells."""
    store = PixelStore(spark, output or new_folder_path(spark))
    files = read_repartitioned(spark, tables, "raster_files")
    month_col = utc_month("produced_at")
    for (batch_month,) in sorted(
        read_table(spark, tables, "raster_files").select(month_col).distinct().collect()
    ):
        store.merge(files.filter(in_month("produced_at", batch_month)))
    return (
        store.cells()
        .groupBy("scene_id", "layer", "band", "file_id")
        .agg(
            count("*").alias("cells"),
            count("value").alias("valid_cells"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def raster_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Validate that each archived scene has radar, optical and mask layers with matching dimensions."""
    return validate_archive(*read_pixel_tables(spark, tables))


def speckle_filter(spark: SparkSession, tables: str, window: int = 3) -> DataFrame:
    """Reduce radar speckle with a median filter over a square window."""
    tiles = align_layers(
        [radar_cells(read_table(spark, tables, "radar_pixels"))],
        ["radar"],
        Tiling(window),
    )
    return explode_tiles(tiles).selectExpr(*PIXEL_KEY, "radar AS filtered")


def ndwi(
    spark: SparkSession, tables: str, green: int = 2, near_infrared: int = 4
) -> DataFrame:
    """Compute the normalised difference water index of every optical pixel, both raw and min-max scaled per scene."""
    bands = {GREEN: green, NEAR_INFRARED: near_infrared}
    cells = optical_cells(
        read_table(spark, tables, "optical_pixels"), bands, all_pixels=True
    )
    tiles = align_layers([cells], [GREEN, NEAR_INFRARED])
    ndwi_pixels = min_max_scale_pixels(
        tiles, [{"ndwi_scaled": WATER_INDEX_SQL}], f"{WATER_INDEX_SQL} AS ndwi"
    )
    return ndwi_pixels.select(*PIXEL_KEY, "ndwi", "ndwi_scaled")


def _read_colour_tiles(spark: SparkSession, tables: str) -> DataFrame:
    return align_layers(
        [optical_cells(read_table(spark, tables, "optical_pixels"), COLOUR_BANDS)],
        COLOURS,
    )


def band_select(spark: SparkSession, tables: str) -> DataFrame:
    """Pivot the three colour bands into raw reflectance columns, with one row per pixel."""
    return explode_tiles(_read_colour_tiles(spark, tables)).select(*PIXEL_KEY, *COLOURS)


def raster_normalize(
    spark: SparkSession, tables: str, per_band: bool = False
) -> DataFrame:
    """Pivot the three colour bands into columns and min-max scale them per scene.

    Bands are scaled jointly to preserve hue, or independently if ``per_band`` is set.
    """
    scaling_groups = (
        [{band: band} for band in COLOURS]
        if per_band
        else [{band: band for band in COLOURS}]
    )
    return min_max_scale_pixels(_read_colour_tiles(spark, tables), scaling_groups)


def feature_stack(spark: SparkSession, tables: str) -> DataFrame:
    """Stack radar and optical layers into five aligned features per pixel: radar, NDWI and three colour bands."""
    radar, optical, _ = read_pixel_tables(spark, tables)
    return stack_features(
        align_layers([radar_cells(radar), optical_cells(optical)])
    ).drop("label")


def class_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the count and proportion of each mask label per scene, to detect class imbalance and invalid labels."""
    cells = (
        read_table(spark, tables, "mask_pixels")
        .filter("flooded IS NOT NULL")
        .withColumnRenamed("flooded", "label")
    )
    # A bitmap with one bit per pixel deduplicates rows and shuffles one row per 64 pixels instead of one per pixel.
    bitmaps = cells.groupBy("scene_id", "label", "y", shiftright("x", 6)).agg(
        expr("bit_or(shiftleft(1L, x)) AS bits")
    )
    counts = bitmaps.groupBy("scene_id", "label").agg(
        expr("sum(bit_count(bits)) AS members")
    )
    return with_class_shares(counts, ["scene_id"]).withColumnRenamed(
        "members", "pixels"
    )


def stratified_split(
    spark: SparkSession, tables: str, train_share: float = 0.1, seed: int = 42
) -> DataFrame:
    """Create a seeded, stratified train/test split of the labelled pixels with exact class proportions."""
    tiles = align_layers(
        [mask_cells(read_table(spark, tables, "mask_pixels"))], ["flooded"]
    )
    labelled_pixels = explode_tiles(tiles).selectExpr(
        *PIXEL_KEY, "int(flooded) AS label"
    )
    split = split_by_class(labelled_pixels, PIXEL_KEY, "label", train_share, seed)
    return split.selectExpr(
        *PIXEL_KEY, "label", "if(is_train, 'train', 'test') AS split"
    )


def classification_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Evaluate the water detection rule (green > near infrared) against each scene's ground-truth mask."""
    optical, mask = (
        read_table(spark, tables, name) for name in ("optical_pixels", "mask_pixels")
    )
    tiles = align_layers(
        [optical_cells(optical, WATER_BANDS), mask_cells(mask)],
        [GREEN, NEAR_INFRARED, "flooded"],
    )
    predictions = (
        explode_tiles(tiles).dropna().withColumn("prediction", expr(WATER_RULE_SQL))
    )
    return with_scores(confusion_counts(predictions, ["scene_id"], "flooded"))


JOBS = (
    raster_header_scan,
    raster_scan,
    raster_sink,
    raster_coregister,
    raster_store_upsert,
    raster_validate,
    speckle_filter,
    ndwi,
    band_select,
    raster_normalize,
    feature_stack,
    class_distribution,
    stratified_split,
    classification_metrics,
)
