"""Flood mapping jobs that apply a random forest or a U-Net to radar and optical features."""

from dataclasses import asdict

import numpy as np
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, count_if, expr, lit

from fitwright.operators.forest import (
    Forest,
    fit_forest,
    fit_forests_per_group,
    predict_per_group,
)
from fitwright.operators.joins import Sized, balanced_join, materialize_with_stats
from fitwright.operators.kmeans import fit_kmeans
from fitwright.operators.logistic import LogisticModel, fit_newton
from fitwright.operators.metrics import (
    CONFUSION_COLUMNS,
    confusion_aggregates,
    confusion_counts,
    with_scores,
)
from fitwright.operators.pixels import (
    FEATURES,
    PIXEL_KEY,
    align_layers,
    mask_cells,
    optical_cells,
    radar_cells,
    stack_features,
)
from fitwright.operators.regions import label_regions
from fitwright.operators.sampling import stratified_split
from fitwright.operators.scenes import (
    LAYERS,
    get_latest_files,
    select_radar_footprints,
    validate_archive,
    validate_deliveries,
    drop_superseded_files,
)
from fitwright.operators.segmentation import extract_patches, fit_unet
from fitwright.operators.tree import fit_tree
from fitwright.parallelism import narrow_arrow_rows
from fitwright.plans.inputs import read_pixel_tables
from fitwright.plans.rasters import feature_stack
from fitwright.sources.raster_output import RasterFolder, pack_runs, write_maps
from fitwright.sources.raster_pieces import read_rasters
from fitwright.sources.rasters import build_raster_manifest, read_tiles
from fitwright.sources.releases import (
    Release,
    get_latest_release,
    publish_table,
    publishing,
)
from fitwright.workspace import (
    checkpoint,
    checkpoint_and_measure,
    local_table,
    new_folder_path,
    write_interim,
)

# Fraction of labelled pixels used for training, the sampling seed, and the default forest hyperparameters.
TRAIN_SHARE = 0.1
SEED = 42
NUM_TREES = 15
MAX_TREE_DEPTH = 8


def _split(samples: DataFrame, *groups: str) -> DataFrame:
    return stratified_split(samples, PIXEL_KEY, "label", TRAIN_SHARE, SEED, groups)


def _train(split_df: DataFrame, trees: int, max_depth: int) -> Forest:
    return fit_forest(
        split_df.filter("is_train"),
        PIXEL_KEY,
        FEATURES,
        "label",
        trees,
        max_depth,
        SEED,
    )


def _train_and_save(
    split_df: DataFrame,
    output: str | None,
    trees: int = NUM_TREES,
    max_depth: int = MAX_TREE_DEPTH,
) -> Forest:
    forest = _train(split_df, trees, max_depth)
    with publishing(split_df.sparkSession, output) as release:
        release.write_json("forest", asdict(forest))
    return forest


def _materialize_with_rejected_count(scenes: DataFrame) -> Sized:
    return materialize_with_stats(scenes, rejected=expr("count_if(status != 'ok')"))


def _load_archive_tiles(
    spark: SparkSession, tables: str
) -> tuple[DataFrame, DataFrame]:
    """Return the archive's aligned tiles and each scene's dimensions and validation status."""
    radar, optical, mask = read_pixel_tables(spark, tables)
    return align_layers(
        [radar_cells(radar), optical_cells(optical), mask_cells(mask)]
    ), validate_archive(radar, optical, mask)


def _build_labelled_samples(tiles: DataFrame, scenes: DataFrame) -> DataFrame:
    return stack_features(
        tiles, scenes.filter("status = 'ok'").select("scene_id")
    ).filter("label IS NOT NULL")


def _build_mappable_pixels(tiles: DataFrame, scenes: DataFrame) -> DataFrame:
    """Return pixels of scenes with matching radar and optical dimensions. ``is_valid`` means the mask matches too."""
    same_size_scenes = scenes.filter(
        "radar_height = optical_height AND radar_width = optical_width"
    )
    return stack_features(
        tiles, same_size_scenes.selectExpr("scene_id", "status = 'ok' AS is_valid")
    )


def _report_rejected(release: Release, scenes: Sized) -> None:
    release.report(
        "validation", {"checked": scenes.rows, "rejected": scenes.figures["rejected"]}
    )
    release.write_table(
        "rejected", scenes.table.filter("status != 'ok'").select("scene_id", "status")
    )


def _load_delivered_pixels(files: DataFrame) -> tuple[DataFrame, Sized]:
    """Given the latest files, return the valid scenes' pixels with a train/test split, and every scene's status."""
    tiles, headers = read_tiles(files)
    validated_scenes = validate_deliveries(headers, LAYERS, ["georeferencing"])
    scenes = _materialize_with_rejected_count(
        validated_scenes.drop("optical_georeferencing", "mask_georeferencing")
    )
    return (
        _split(
            stack_features(
                tiles, scenes.table.filter("status = 'ok'").select("scene_id")
            )
        ),
        scenes,
    )


def save_forest_of_files(
    files: DataFrame,
    output: str,
    trees: int = NUM_TREES,
    max_depth: int = MAX_TREE_DEPTH,
) -> None:
    """Train and save the same forest as ``flood_map`` from a DataFrame of files, without writing maps."""
    split_df, _ = _load_delivered_pixels(drop_superseded_files(files))
    _train_and_save(split_df, output, trees, max_depth)


def load_forest(spark: SparkSession, model: str) -> Forest:
    """Load a forest saved by ``flood_map`` or ``forest_fit``."""
    return Forest(**get_latest_release(spark, model).read_json("forest"))


def classify_into_runs(
    pixels: DataFrame, forest: Forest, *run_aggs: Column, **global_aggs: Column
) -> tuple[DataFrame, dict]:
    """Classify pixels with a forest and checkpoint the predictions as packed runs for writing maps.

    ``run_aggs`` are evaluated per run, and ``global_aggs`` across all runs.
    """
    runs = pack_runs(
        pixels.withColumn("prediction", forest.prediction()), "prediction", *run_aggs
    )
    with narrow_arrow_rows(pixels.sparkSession):
        return checkpoint_and_measure(runs, **global_aggs)


def flood_map(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    manifest: DataFrame | None = None,
    trees: int = NUM_TREES,
    max_depth: int = MAX_TREE_DEPTH,
    sheet_side: int | None = None,
) -> DataFrame:
    """Train a forest on a folder of radar, optical and mask GeoTIFFs, then write and evaluate a flood map per scene.

    Scenes that fail validation are reported as ``rejected``, and files that match no scene as ``unplaced``. The release
    also contains the maps, the forest, per-scene metrics, and overall metrics for both all labelled pixels and the
    held-out set. If ``sheet_side`` is set, maps are tiled into files of that many pixels per side.
    """
    raster_manifest = build_raster_manifest(spark, folder, manifest)
    pixels, scenes = _load_delivered_pixels(
        read_rasters(
            get_latest_files(raster_manifest.filter("scene_id IS NOT NULL")), folder
        )
    )
    forest = _train(pixels, trees, max_depth)
    count_aggs = [
        count("*").alias("mapped"),
        count("label").alias("labelled"),
        *confusion_aggregates(),
    ]
    held_out_aggs = confusion_aggregates(among="NOT is_train", prefix="held_")
    runs, sums = classify_into_runs(
        pixels,
        forest,
        *count_aggs,
        *held_out_aggs,
        all=_sum_confusion_counts(""),
        held_out=_sum_confusion_counts("held_"),
    )
    with publishing(spark, output) as release:
        _report_rejected(release, scenes)
        release.write_table(
            "unplaced",
            raster_manifest.filter("scene_id IS NULL").select("file_id", "file_name"),
        )
        release.write_json("forest", asdict(forest))
        maps_folder = RasterFolder.of(release, "maps", sheet_side)
        write_maps(
            select_radar_footprints(scenes.table.filter("status = 'ok'")),
            runs,
            maps_folder,
        )
        release.report(
            "quality", _compute_overall_metrics(spark, sums, "all", "held_out")
        )
        return release.write_table("scenes", _compute_scene_metrics(scenes.table, runs))


def _sum_confusion_counts(prefix: str) -> Column:
    return array(
        *(expr(f"coalesce(sum({prefix}{name}), 0)") for name in CONFUSION_COLUMNS)
    )


def _compute_overall_metrics(spark: SparkSession, sums: dict, *kinds: str) -> dict:
    schema = ", ".join(
        ["kind string", *(f"{name} bigint" for name in CONFUSION_COLUMNS)]
    )
    rows = with_scores(
        local_table(spark, [(kind, *sums[kind]) for kind in kinds], schema)
    ).collect()
    return {scores.pop("kind"): scores for scores in map(Row.asDict, rows)}


def _compute_scene_metrics(scenes: DataFrame, runs: DataFrame) -> DataFrame:
    count_cols = "mapped", "labelled", *CONFUSION_COLUMNS
    totals = runs.groupBy("scene_id").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    count_exprs = (
        f"if(status = 'ok', coalesce({name}, 0), NULL) AS {name}" for name in count_cols
    )
    return with_scores(
        scenes.join(totals, "scene_id", "left").selectExpr(
            "scene_id", "status", *count_exprs
        )
    )


def pixel_samples(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Build the flood training table: the features and label of every labelled pixel in the valid scenes."""
    tiles, scenes = _load_archive_tiles(spark, tables)
    validated_scenes = _materialize_with_rejected_count(scenes)
    with publishing(spark, output) as release:
        _report_rejected(release, validated_scenes)
        return release.write_table(
            "samples", _build_labelled_samples(tiles, validated_scenes.table)
        )


def forest_fit(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    trees: int = NUM_TREES,
    max_depth: int = MAX_TREE_DEPTH,
) -> DataFrame:
    """Train the flood forest on the pixel archive, save it, and return one row per tree node."""
    forest = _train_and_save(
        _split(_build_labelled_samples(*_load_archive_tiles(spark, tables))),
        output,
        trees,
        max_depth,
    )
    schema = "tree_id int, node_id bigint, feature_index int, threshold double, prediction int"
    return local_table(spark, forest.nodes, schema).selectExpr(
        "tree_id",
        "node_id",
        "length(bin(node_id)) - 1 AS depth",
        "feature_index",
        "threshold",
        "if(prediction IS NULL, 2 * node_id, NULL) AS left_id",
        "if(prediction IS NULL, 2 * node_id + 1, NULL) AS right_id",
        "prediction",
    )


def forest_predict(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Classify labelled and unlabelled archive pixels with the forest saved at ``model``, training one if omitted.

    Scenes whose radar and optical dimensions differ are skipped. The output is sorted by pixel key so that reading
    one scene touches few files, while a large scene is still written by many tasks in parallel.
    """
    pixels = _build_mappable_pixels(*_load_archive_tiles(spark, tables))
    if model is None:
        _train_and_save(
            _split(pixels.filter("is_valid")), model := new_folder_path(spark)
        )
    forest = load_forest(spark, model)
    with narrow_arrow_rows(spark):
        predictions = write_interim(
            pixels.select(*PIXEL_KEY, forest.prediction().alias("prediction"))
        )
    return publish_table(predictions.orderBy(*PIXEL_KEY), output, "predictions")


def flood_regions(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Group the pixels that ``forest_predict`` classifies as flooded into 4-connected regions.

    Each region is keyed by its first pixel. The release contains all ``pixels``, plus ``regions`` with size and extent.
    """
    predictions = forest_predict(spark, tables, model=model).select(
        *PIXEL_KEY, "prediction"
    )
    flooded = write_interim(label_regions(predictions.filter("prediction = 1")))
    region_key = ["scene_id", "region_y", "region_x"]
    region_aggs = [
        "count(*) AS region_pixels",
        *(
            f"{bound}({axis}) {bound}_{axis}"
            for axis in "yx"
            for bound in ("min", "max")
        ),
    ]
    with publishing(spark, output) as release:
        regions = release.write_table(
            "regions", flooded.groupBy(*region_key).agg(*map(expr, region_aggs))
        )
        region_sizes = regions.select(*region_key, "region_pixels")
        flooded_with_sizes = balanced_join(
            flooded, region_sizes, region_key
        ).withColumn("prediction", lit(1))
        pixels = flooded_with_sizes.unionByName(
            predictions.filter("prediction = 0"), allowMissingColumns=True
        )
        return release.write_table(
            "pixels",
            pixels.select(
                *predictions.columns, "region_y", "region_x", "region_pixels"
            ),
        )


def flood_unet_segment(
    spark: SparkSession, tables: str, output: str | None = None, passes: int = 20
) -> DataFrame:
    """Segment the same pixels as ``forest_predict`` with a U-Net and compare it with a forest on the held-out set.

    Both models train on the same 10% of labelled pixels; ``NotEnoughData`` is raised if there are none. The
    release contains both models, ``quality`` metrics, ``predictions`` sorted by pixel key, and the ``rejected`` scenes.
    Rejected scenes contribute no labels, but are still mapped if only their mask is invalid.
    """
    tiles, scenes = _load_archive_tiles(spark, tables)
    validated_scenes = _materialize_with_rejected_count(scenes)
    samples = _build_mappable_pixels(tiles, validated_scenes.table).selectExpr(
        *PIXEL_KEY, *FEATURES, "if(is_valid, label, NULL) AS label"
    )
    pixels = _split(samples)
    patches = extract_patches(
        pixels.withColumn("taught", expr("if(is_train, label, NULL)"))
    )
    unet = fit_unet(patches, FEATURES, "taught", passes, SEED)
    forest = _train(pixels, NUM_TREES, MAX_TREE_DEPTH)
    scored_pixels = unet.segment(patches).select(
        *PIXEL_KEY,
        "label",
        expr(
            "CASE WHEN is_train THEN 'train' WHEN label IS NOT NULL THEN 'test' END AS split"
        ),
        "probability",
        expr("int(probability >= 0.5) AS unet_prediction"),
        forest.prediction().alias("forest_prediction"),
    )
    models = {"unet": unet, "forest": forest}
    confusion_aggs = {
        name: array(
            *confusion_aggregates(
                among="split = 'test'", prediction=f"{name}_prediction"
            )
        )
        for name in models
    }
    predictions, sums = checkpoint_and_measure(
        scored_pixels, write_interim, **confusion_aggs
    )
    with publishing(spark, output) as release:
        _report_rejected(release, validated_scenes)
        for name, model in models.items():
            release.write_json(name, asdict(model))
        release.report("quality", _compute_overall_metrics(spark, sums, *models))
        return release.write_table(
            "predictions", predictions.drop("label").orderBy(*PIXEL_KEY)
        )


def flood_forest_per_scene(
    spark: SparkSession, tables: str, trees: int = 9, max_depth: int = 6
) -> DataFrame:
    """Train one forest per scene on 10% of its labelled pixels and evaluate it on the rest."""
    split_df = write_interim(
        _split(_build_labelled_samples(*_load_archive_tiles(spark, tables)), "scene_id")
    )
    train_df = split_df.filter("is_train")
    nodes = fit_forests_per_group(
        train_df, ["scene_id"], PIXEL_KEY, FEATURES, "label", trees, max_depth, SEED
    )
    predictions = predict_per_group(split_df, checkpoint(nodes), ["scene_id"], FEATURES)
    counts = predictions.groupBy("scene_id").agg(
        count("*").alias("samples"),
        count_if("is_train").alias("train_pixels"),
        *confusion_aggregates(among="NOT is_train"),
    )
    count_exprs = (
        f"if(train_pixels > 0, {name}, NULL) AS {name}" for name in CONFUSION_COLUMNS
    )
    return with_scores(
        counts.selectExpr("scene_id", "samples", "train_pixels", *count_exprs)
    )


def _logistic_prediction(train_df: DataFrame, fallback: Column) -> Column:
    fit = fit_newton(train_df, "features", "label")
    return (
        LogisticModel(list(FEATURES), fit.weights, fit.bias).prediction()
        if fit
        else fallback
    )


def flood_model_compare(
    spark: SparkSession, tables: str, tree_depth: int = 5
) -> DataFrame:
    """Compare a random forest, a decision tree and logistic regression on the same held-out pixels."""
    split_df = _split(
        _build_labelled_samples(*_load_archive_tiles(spark, tables))
    ).withColumn("features", array(*FEATURES))
    train_df, train_stats = checkpoint_and_measure(
        split_df.filter("is_train"), only_class=F.max("label")
    )
    # With fewer than two training classes, every model predicts a constant.
    fallback = lit(train_stats["only_class"] or 0)
    tree = fit_tree(train_df, "features", "label", tree_depth)
    predictions = split_df.filter("NOT is_train").select(
        "label",
        _train(train_df, NUM_TREES, MAX_TREE_DEPTH).prediction().alias("forest"),
        coalesce(tree.prediction("features"), fallback).alias("tree"),
        _logistic_prediction(train_df, fallback).alias("logistic"),
    )
    # Add an all-null row so every model gets a result even if the test set is empty. It does not affect the counts.
    predictions = predictions.union(
        local_table(spark, [[None] * 4], predictions.schema.toNullable().toDDL())
    )
    with narrow_arrow_rows(spark):
        counts = checkpoint(
            confusion_counts(
                predictions.unpivot("label", None, "model", "prediction"), ["model"]
            )
        )
    size_exprs = (
        f"{train_stats['rows']}L AS train_pixels",
        f"{' + '.join(CONFUSION_COLUMNS)} AS test_pixels",
    )
    return with_scores(counts.selectExpr("model", *size_exprs, *CONFUSION_COLUMNS))


def flood_pixel_clusters(
    spark: SparkSession, tables: str, clusters: int = 3
) -> DataFrame:
    """Cluster all pixels into surface types with k-means for unsupervised mapping. Cluster 0 is the most water-like."""
    pixels = feature_stack(spark, tables).withColumn("features", array(*FEATURES))
    kmeans_model = fit_kmeans(pixels, "features", PIXEL_KEY, [clusters], SEED)[clusters]
    ndwi_desc_order = np.argsort(
        [-centroid[FEATURES.index("ndwi")] for centroid in kmeans_model.centroids],
        kind="stable",
    )
    return (
        kmeans_model.ordered_by(ndwi_desc_order)
        .assign(pixels, "features")
        .select(*PIXEL_KEY, "cluster", "sq_distance")
    )


JOBS = (
    flood_map,
    pixel_samples,
    forest_fit,
    forest_predict,
    flood_regions,
    flood_unet_segment,
    flood_forest_per_scene,
    flood_model_compare,
    flood_pixel_clusters,
)
