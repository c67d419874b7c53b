import os
import random
from collections import Counter
from datetime import timedelta
from itertools import product
from pathlib import Path
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import expr, spark_partition_id

from fitwright.operators import sampling
from fitwright.operators.pixels import (
    FEATURE_CHANNELS,
    align_layers,
    build_fragments,
    mask_cells,
    optical_cells,
    radar_cells,
    min_max_scale_pixels,
)
from fitwright.operators.tiles import Tiling, explode_tiles
from fitwright.plans import flood, rasters
from fitwright.plans.inputs import read_pixel_tables
from fitwright.sources.folders import read_listed_files
from fitwright.sources.pixel_store import PixelStore
from fitwright.sources.releases import get_latest_release
from fitwright.sources.tables import SCHEMAS
from fitwright.workspace import local_table
from tests.support import imagery
from tests.support.compare import assert_same, index_by_key, get_physical_plan
from tests.support.folders import export_to_folder
from tests.support.numbers import group_rows
from tests.support.tables import EARLY
from tests.support.tiff import make_tiff, read_byte_map

NULL_GEOREFERENCING = dict.fromkeys(
    ("epsg", "origin_x", "origin_y", "pixel_width", "pixel_height")
)


@pytest.fixture(scope="module")
def files(tables):
    return [imagery.decode_file_row(file) for file in tables.rows("raster_files")]


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory):
    return export_to_folder(
        spark,
        tables,
        "raster_files",
        "file_id",
        "content",
        tmp_path_factory.mktemp("rasters"),
    )


def test_header_scan_returns_metadata_for_each_file(spark, folder, files):
    expected = []
    for file in files:
        row = {
            "file_id": file["file_id"],
            "readable": False,
            **dict.fromkeys(("bands", "height", "width", "dtype", "nodata")),
            **NULL_GEOREFERENCING,
        }
        if image := file["image"]:
            row |= (
                dict(zip(("bands", "height", "width"), image.pixels.shape))
                | image.placement()
            )
            row |= {
                "readable": True,
                "dtype": image.pixels.dtype.name,
                "nodata": image.nodata,
            }
        expected.append(row)
    assert_same(rasters.raster_header_scan(spark, **folder), expected, "file_id")


def test_scan_returns_cells_and_reports_unreadable_files(spark, folder, files, output):
    expected = [
        {name: file[name] for name in ("file_id", "scene_id", "layer")}
        | {
            "band": band + 1,
            "y": y,
            "x": x,
            "value": None if np.isnan(value) else value,
        }
        for file in files
        if file["image"]
        for (band, y, x), value in np.ndenumerate(file["values"])
    ]
    assert_same(
        rasters.raster_scan(spark, output=output, **folder),
        expected,
        "file_id",
        "band",
        "y",
        "x",
    )
    errors = index_by_key(
        get_latest_release(spark, output).read_table("errors"), "file_id"
    )
    assert errors.keys() == {file["file_id"] for file in files if not file["image"]}


def test_every_file_is_accounted_for_without_manifest(spark, tmp_path, output):
    (folder := tmp_path / "scenes").mkdir()
    image = make_tiff(np.ones((4, 2, 2), np.uint8))
    contents = {
        f"scene_{scene}_{layer}.tif": image
        for scene in (1, 2)
        for layer in ("radar", "optical", "mask")
    }
    # Scene 1's latest radar file is empty. Scene 2's empty mask is superseded by a higher version with the same mtime.
    contents |= {
        "scene_1_radar_v2.tif": b"",
        "scene_2_mask_v999.tif": b"",
        "scene_2_mask_v1000.tif": image,
    }
    for name, content in (contents | {"some other.tif": image}).items():
        (folder / name).write_bytes(content)
        os.utime(folder / name, (1e9, 1e9))

    headers = index_by_key(rasters.raster_header_scan(spark, str(folder)), "file_id")
    assert Counter(row["readable"] for row in headers.values()) == {True: 8, False: 2}
    assert (
        rasters.raster_scan(spark, str(folder), output)
        .filter("scene_id IS NULL")
        .count()
        == 16
    )
    errors = get_latest_release(spark, output).read_table("errors").collect()
    assert {row.file_name for row in errors} == {
        "scene_1_radar_v2.tif",
        "scene_2_mask_v999.tif",
    }
    assert {
        row[:2] for row in flood.flood_map(spark, str(folder), output).collect()
    } == {(1, "unreadable"), (2, "ok")}
    [unmatched_file] = (
        get_latest_release(spark, output).read_table("unplaced").collect()
    )
    assert unmatched_file.file_name == "some other.tif"


def test_contents_are_not_shuffled_when_the_manifest_cannot_be_broadcast(
    folder, files, no_broadcast
):
    contents_df = read_listed_files(**folder).select("file_id", "content")
    assert "Exchange" not in get_physical_plan(contents_df).partition("MapInArrow")[0]
    assert dict(contents_df.collect()) == {
        file["file_id"]: file["content"] or None for file in files
    }


def test_sink_writes_water_maps_and_returns_summaries(spark, tables, files, output):
    summaries = index_by_key(rasters.raster_sink(spark, tables, output), "scene_id")
    expected = []
    maps_dir = Path(get_latest_release(spark, output).path("maps"))
    for scene_id, scene in imagery.latest_files(files).items():
        if imagery.status(scene, ("radar", "optical")) == "ok":
            _, green, _, infrared, *_ = scene["optical"]["values"]
            cells = np.where(np.isnan(green + infrared), 255, green > infrared)
            assert np.array_equal(
                read_byte_map((maps_dir / f"scene_{scene_id}.tif").read_bytes())[0],
                cells,
            )
            row = {"scene_id": scene_id, "height": len(cells), "width": len(cells.T)}
            row |= NULL_GEOREFERENCING | scene["radar"]["image"].placement()
            row |= {
                name: (cells == value).sum()
                for name, value in (("water", 1), ("dry", 0), ("missing", 255))
            }
            del row["pixel_height"]
            expected.append(
                row | {"water_position_sum": np.flatnonzero(cells == 1).sum()}
            )
    assert_same(summaries.values(), expected, "scene_id")
    assert len(list(maps_dir.iterdir())) == len(expected)


def test_upsert_stores_latest_readable_files(spark, tables, files, output):
    expected = []
    for scene in imagery.latest_files(
        [file for file in files if file["image"]]
    ).values():
        for file in scene.values():
            for band, cells in enumerate(file["values"], 1):
                valid = cells[~np.isnan(cells)].tolist()
                row = {name: file[name] for name in ("file_id", "scene_id", "layer")}
                row |= {"band": band, "cells": cells.size, "valid_cells": len(valid)}
                expected.append(
                    row
                    | {
                        "min_value": min(valid, default=None),
                        "max_value": max(valid, default=None),
                    }
                )
    assert_same(
        rasters.raster_store_upsert(spark, tables, output),
        expected,
        "scene_id",
        "layer",
        "band",
    )
    assert PixelStore(spark, output).quarantine().count() == sum(
        not file["image"] for file in files
    )


def test_merge_handles_duplicate_and_out_of_order_batches_across_snapshot(
    spark, output
):
    old_df, new_df, corrupt_df = (
        local_table(
            spark,
            [(day, 1, "mask", "m.tif", EARLY + timedelta(day), content)],
            SCHEMAS["raster_files"],
        )
        for day, content in enumerate(
            [
                make_tiff(np.zeros((1, 3, 3), np.uint8)),
                make_tiff(np.ones((1, 1, 1), np.uint8)),
                b"?",
            ]
        )
    )
    store = PixelStore(spark, output, max_deliveries=2)
    for batch_df in (new_df, corrupt_df, old_df, new_df):
        store.merge(batch_df)
    assert [(row.file_id, row.value) for row in store.cells().collect()] == [(1, 1.0)]
    assert [row.file_id for row in store.quarantine().collect()] == [2]


@pytest.mark.parametrize(
    ("window", "centre", "corner"), [(1, 5, 1), (3, 5, 3), (5, 5, 5)]
)
def test_median_window_shrinks_at_the_edges(spark, own_tables, window, centre, corner):
    own_tables.add(
        "radar_pixels", [(1, cell // 3, cell % 3, cell + 1.0) for cell in range(9)]
    )
    actual = index_by_key(rasters.speckle_filter(spark, own_tables, window), "y", "x")
    assert (len(actual), actual[1, 1]["filtered"], actual[0, 0]["filtered"]) == (
        9,
        centre,
        corner,
    )


def test_filtering_and_aligning_all_layers_takes_one_shuffle(spark, tables):
    radar, optical, mask = read_pixel_tables(spark, tables)
    fragments = build_fragments(
        radar_cells(radar), optical_cells(optical), mask_cells(mask)
    )
    assert (
        get_physical_plan(Tiling().assemble(fragments, FEATURE_CHANNELS)).count(
            "Exchange"
        )
        == 1
    )


@pytest.mark.parametrize(("window", "side"), [(3, 3), (3, 4), (5, 7)])
def test_median_filter_spans_tile_boundaries(spark, window, side):
    rng = random.Random(side)
    values = {
        coords: rng.random()
        for coords in product(range(-9, 14), repeat=2)
        if rng.random() < 0.8
    }
    rows = [(1, *coords, value) for coords, value in values.items()] * 2
    cells = radar_cells(
        local_table(spark, rng.sample(rows, len(rows)), SCHEMAS["radar_pixels"])
    )
    actual = index_by_key(
        explode_tiles(align_layers([cells], ["radar"], Tiling(window, side))), "y", "x"
    )
    offsets = list(product(range(-(window // 2), window // 2 + 1), repeat=2))
    assert actual.keys() == values.keys()
    for (y, x), row in actual.items():
        assert row["radar"] == median(
            filter(None, (values.get((y + dy, x + dx)) for dy, dx in offsets))
        )


def test_scaling_large_scene_avoids_partition_skew_without_broadcast(
    spark, broadcasts_off
):
    radar = spark.range(1024**2).selectExpr(
        "1L scene_id", "int(id div 1024) y", "int(id % 1024) x", "id backscatter"
    )
    tiles = align_layers([radar_cells(radar)], ["radar"], Tiling(window=1))
    pixels = min_max_scale_pixels(tiles, [{"radar": "radar"}]).withColumn(
        "task", spark_partition_id()
    )
    correct_count = expr("count_if(radar = (y * 1024 + x) / 1048575D)")
    partition_counts = [
        count for _, count in pixels.groupBy("task").agg(correct_count).collect()
    ]
    assert sum(partition_counts) == 1024**2 and max(partition_counts) < 1024**2 / 3


def test_no_tiles_are_created_outside_scene_bounds(spark):
    corners = [(1, y, x, 1.0) for y, x in product((0, 127), repeat=2)]
    assert (
        align_layers(
            [radar_cells(local_table(spark, corners, SCHEMAS["radar_pixels"]))],
            ["radar"],
        ).count()
        == 1
    )


def test_validation_reports_expected_scene_statuses(spark, own_tables):
    bands = {1: (1, 2, 3, 4), 2: (1, 2, 3), 3: (1, 2, 3, 5)}
    own_tables.add("radar_pixels", [(scene, 1, 2, None) for scene in (1, 1, 2, 3, 4)])
    own_tables.add(
        "optical_pixels",
        [
            (scene, band, 1, 2, 7)
            for scene, band_ids in bands.items()
            for band in band_ids
        ],
    )
    own_tables.add(
        "mask_pixels",
        [(1, 1, 0, 0), (1, 0, 2, 255), (2, 1, 3, 1), (3, 1, 2, 1), (4, 5, 5, 1)],
    )
    assert sorted(rasters.raster_validate(spark, own_tables).collect()) == [
        (1, 2, 3, 2, 3, 2, 3, 4, "ok"),
        (2, 2, 3, 2, 3, 2, 4, 3, "size_mismatch"),
        (3, 2, 3, 2, 3, 2, 3, 4, "too_few_bands"),
        (4, 2, 3, None, None, 6, 6, 0, "missing_layer"),
    ]


def test_water_classification_metrics_match_hand_computed_values(spark, own_tables):
    # Pixels are (green, near infrared, mask). Equal bands classify as dry; the last two pixels of scene 1 are excluded.
    scenes = {
        1: [
            (9, 1, 1),
            (9, 1, 1),
            (9, 1, 0),
            (5, 5, 1),
            (1, 9, 0),
            (None, 1, 1),
            (9, 1, 255),
        ],
        2: [(1, 9, 0)],
    }
    pixels = [
        (scene, x, *values)
        for scene, row in scenes.items()
        for x, values in enumerate(row)
    ] * 2
    own_tables.add(
        "optical_pixels",
        [(p[0], band, 0, p[1], p[i]) for p in pixels for band, i in ((2, 2), (4, 3))],
    )
    own_tables.add(
        "mask_pixels", [(scene, 0, x, flooded) for scene, x, _, _, flooded in pixels]
    )
    expected = [(1, 2, 1, 1, 1, 3 / 5, 4 / 6, 2 / 4), (2, 0, 0, 0, 1, 1.0, None, None)]
    assert (
        sorted(rasters.classification_metrics(spark, own_tables).collect()) == expected
    )


def test_custom_ndwi_bands_and_per_band_normalization(spark, own_tables):
    reflectances = {1: (0, 2), 2: (4, 8), 3: (3, 0), 8: (1, 0)}
    own_tables.add(
        "optical_pixels",
        [
            (1, band, 0, x, pair[x])
            for band, pair in reflectances.items()
            for x in (0, 1)
        ],
    )
    ndwi_rows = sorted(
        rasters.ndwi(spark, own_tables, green=3, near_infrared=8).collect()
    )
    assert [(row.ndwi, row.ndwi_scaled) for row in ndwi_rows] == [(0.5, 1), (0, 0)]
    normalized_rows = sorted(
        rasters.raster_normalize(spark, own_tables, per_band=True).collect()
    )
    assert [row[3:] for row in normalized_rows] == [(0, 0, 1), (1, 1, 0)]


def assert_exact_quotas(rows: list[dict], is_train) -> None:
    class_sizes = Counter(row["label"] for row in rows)
    train_size = len(rows) // 10
    quotas = Counter(
        {label: train_size * size // len(rows) for label, size in class_sizes.items()}
    )
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(train_size * class_sizes[label] % len(rows)), label),
    )
    quotas.update(by_remainder[: train_size - quotas.total()])
    assert Counter(row["label"] for row in rows if is_train(row)) == +quotas


def test_split_has_exact_class_proportions_and_ignores_order_and_duplicates(
    spark, tables, own_tables, monkeypatch
):
    actual = index_by_key(
        rasters.stratified_split(spark, tables), "scene_id", "y", "x", "label"
    )
    cells = tables.rows("mask_pixels")
    assert actual.keys() == {
        tuple(row.values()) for row in cells if row["flooded"] in (0, 1)
    }
    assert_exact_quotas(list(actual.values()), lambda row: row["split"] == "train")
    for rows in group_rows(actual.values(), "scene_id").values():
        assert sum(row["split"] == "train" for row in rows) == pytest.approx(
            len(rows) / 10, abs=2 * len(rows) ** 0.5
        )

    monkeypatch.setattr(sampling, "MAX_RANKED_ROWS", 2)
    own_tables.add("mask_pixels", cells[::-1]).add("mask_pixels", cells[::3])
    assert_same(
        rasters.stratified_split(spark, own_tables),
        actual.values(),
        "scene_id",
        "y",
        "x",
    )


def test_split_per_group_with_many_classes(spark):
    df = spark.range(2000).selectExpr(
        "id", "int(sqrt(id)) AS g", "int(id * id % 7) AS label"
    )
    split = index_by_key(
        sampling.stratified_split(df, ["id"], "label", groups=["g"]), "id"
    )
    assert len(split) == 2000
    for rows in group_rows(split.values(), "g").values():
        assert_exact_quotas(rows, lambda row: row["is_train"])
