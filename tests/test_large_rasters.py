"""Tests for reading and writing rasters across multiple tasks and resampling layers to another grid."""

import io
from datetime import timedelta
from fractions import Fraction
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, input_file_name, spark_partition_id

from fitwright.operators import coregistration
from fitwright.plans import flood, rasters
from fitwright.sources import folders, geotiff, raster_pieces
from fitwright.sources.raster_output import RasterFolder
from fitwright.sources.raster_pieces import locate_pieces, read_rasters
from fitwright.sources.rasters import decode_files, build_raster_manifest
from fitwright.sources.releases import get_latest_release
from tests.support import imagery
from tests.support.compare import index_by_key
from tests.support.folders import export_to_folder
from tests.support.tables import EARLY
from tests.support.tiff import make_tiff, read_byte_map

PIXELS = np.random.default_rng(0).integers(0, 50, (3, 61, 47)).astype(np.uint16)
LAYER_COLUMNS = {
    "radar": ["radar"],
    "optical": ["band1", "band2", "band3", "band4"],
    "mask": ["mask"],
}


@pytest.fixture
def small_pieces(monkeypatch):
    monkeypatch.setattr(raster_pieces, "PIECE_CELLS", 700)
    monkeypatch.setattr(coregistration, "CELLS_PER_SHARE", 5_000)


def write_folder(path: Path, files: dict[str, bytes]) -> str:
    (folder := path / "new scenes").mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def corrupt_last_block(content: bytes) -> bytes:
    """Deliberately corrupt a test file so that only its last compressed block fails to decode."""
    return content[:-4] + b"oops"


def make_geo_tags(x=0.0, y=0.0, width=10.0, height=10.0, epsg=32633) -> dict:
    return {
        33550: ("d", [width, height, 0.0]),
        33922: ("d", [0.0, 0.0, 0.0, 500_000 + x, 4_000_000 + y, 0.0]),
        **({34735: ("H", [1, 1, 0, 1, 3072, 0, 1, epsg])} if epsg else {}),
    }


def cells_to_arrays(cells_df, *key_cols: str) -> dict:
    """Convert a DataFrame of cells to one (band, y, x) array per key. Each cell must occur exactly once."""
    arrays = {}
    for key, group in (
        cells_df.toPandas().sort_values(["band", "y", "x"]).groupby(list(key_cols))
    ):
        shape = group["band"].max(), group["y"].max() + 1, group["x"].max() + 1
        assert not group.duplicated(["band", "y", "x"]).any()
        arrays[key if len(key_cols) > 1 else key[0]] = (
            group["value"].to_numpy().reshape(shape)
        )
    return arrays


def test_split_reads_match_whole_file_cells_headers_and_errors(
    spark, tmp_path, output, small_pieces, monkeypatch
):
    layouts = product(
        [{}, {"strip_rows": 61}, {"tile": (16, 32), "order": ">"}],
        (False, True),
        (False, True),
    )
    valid = [
        make_tiff(PIXELS, separate=planar, deflate=deflate, nodata="7", **opts)
        for opts, planar, deflate in layouts
    ]
    corrupt = [
        corrupt_last_block(valid[1]),
        corrupt_last_block(valid[7]),
        valid[0][:-1],
        valid[0][:40],
        b"",
        b"no TIFF",
    ]
    folder = write_folder(
        tmp_path,
        {
            f"scene_{i}_optical.tif": content
            for i, content in enumerate(valid + corrupt)
        },
    )

    def scan_and_verify() -> tuple:
        arrays = cells_to_arrays(rasters.raster_scan(spark, folder, output), "scene_id")
        assert arrays.keys() == set(range(len(valid)))
        assert all(
            np.array_equal(array, np.where(PIXELS == 7, np.nan, PIXELS), True)
            for array in arrays.values()
        )
        errors = index_by_key(
            get_latest_release(spark, output).read_table("errors"), "scene_id"
        )
        return errors, index_by_key(
            rasters.raster_header_scan(spark, folder), "file_id"
        )

    errors, headers = scan_and_verify()
    assert (
        len(errors)
        == len(corrupt)
        == sum(not header["readable"] for header in headers.values())
    )
    for module in (raster_pieces, folders):
        monkeypatch.setattr(module, "tasks_can_open", lambda *_: False)
    assert scan_and_verify() == (errors, headers)


@pytest.mark.parametrize(
    "layout",
    [{"tile": (16, 16), "deflate": True}, {"strip_rows": 61}],
    ids=["tiles", "strip"],
)
def test_single_file_is_decoded_by_multiple_tasks(
    spark, tmp_path, small_pieces, layout
):
    folder = write_folder(
        tmp_path, {"scene_1_optical.tif": make_tiff(PIXELS, **layout)}
    )
    cells_df = decode_files(read_rasters(build_raster_manifest(spark, folder), folder))
    partition_sizes = [
        count for _, count in cells_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == PIXELS.size and len(partition_sizes) > 1


def test_three_gigabyte_file_is_split_without_full_read(spark, tmp_path):
    side = 56_000
    size_tags = {
        256: ("I", [side]),
        257: ("I", [side]),
        278: ("I", [side]),
        279: ("I", [side**2]),
    }
    header = make_tiff(np.zeros((1, 1, 1), np.uint8), tags=size_tags)[:-1]
    folder = write_folder(tmp_path, {"scene_1_mask.tif": header})
    with open(f"{folder}/scene_1_mask.tif", "r+b") as sparse_file:
        sparse_file.seek(len(header) + side**2 - 1)
        sparse_file.write(b"\x09")
    pieces_df = locate_pieces(build_raster_manifest(spark, folder), folder)
    total_cells, max_cells, last_piece = pieces_df.selectExpr(
        "sum(piece.cells)", "max(piece.cells)", "max(piece.number)"
    ).first()
    assert total_cells == side**2 and max_cells <= 2 * raster_pieces.PIECE_CELLS
    nonzero_df = decode_files(pieces_df.where(col("piece.number") == last_piece)).where(
        "value > 0"
    )
    assert nonzero_df.select("y", "x", "value").collect() == [(side - 1, side - 1, 9)]


def test_large_compressed_strip_is_decoded_incrementally():
    file = io.BytesIO(
        make_tiff(np.ones((1, 4_000, 4_000), np.uint8), strip_rows=4_000, deflate=True)
    )
    directory = geotiff.read_directory(file)
    sizes = [
        window.pixels.sum()
        for window in geotiff.read_windows(
            file, directory.coding, directory.blocks.tolist()
        )
    ]
    assert sum(sizes) == 4_000**2 and max(sizes) < 2**18


def test_scene_with_one_corrupt_block_is_not_mapped(spark, tmp_path, small_pieces):
    layers = {
        "radar": PIXELS[:1].astype(np.float32),
        "optical": PIXELS[[0, 1, 2, 0]],
        "mask": PIXELS[:1] % 2,
    }
    files = {
        f"scene_{n}_{layer}.tif": make_tiff(data, deflate=True)
        for n in (1, 2)
        for layer, data in layers.items()
    }
    files["scene_2_optical.tif"] = corrupt_last_block(files["scene_2_optical.tif"])
    result_df = flood.flood_map(
        spark, write_folder(tmp_path, files), trees=1, max_depth=1
    )
    assert sorted(row[:3] for row in result_df.collect()) == [
        (1, "ok", 61 * 47),
        (2, "unreadable", None),
    ]


def test_sheets_are_georeferenced_and_read_back_as_full_mosaic(
    spark, own_tables, output
):
    optical = np.random.default_rng(1).integers(0, 9, (4, 300, 257)).astype(np.uint16)
    tiffs = {
        "radar": make_tiff(optical[:1].astype(np.float32)),
        "optical": make_tiff(optical, nodata="0"),
    }
    own_tables.add(
        "raster_files",
        [
            (n, -7, layer, "f", EARLY, tiff)
            for n, (layer, tiff) in enumerate(tiffs.items())
        ],
    )
    expected = np.where(optical[[1, 3]].min(axis=0) == 0, 255, optical[1] > optical[3])
    summary_df = rasters.raster_sink(spark, own_tables, output, sheet_side=128)
    assert summary_df.collect() == rasters.raster_sink(spark, own_tables).collect()

    release = get_latest_release(spark, output)
    index = index_by_key(
        release.read_table("maps_index").withColumn("task", input_file_name()),
        "top",
        "left",
    )
    assert (
        index.keys() == set(product((0, 128, 256), repeat=2))
        and len({row["task"] for row in index.values()}) > 2
    )
    for (top, left), row in index.items():
        cells, tags = read_byte_map(
            Path(release.path("maps"), row["file_name"]).read_bytes()
        )
        assert np.array_equal(cells, expected[top : top + 128, left : left + 128])
        assert tags[33922] == [0, 0, 0, 500_000 + 10 * left, 4_000_000 - 20 * top, 0]
        assert (row["origin_x"], row["origin_y"], row["height"], row["width"]) == (
            *tags[33922][3:5],
            *cells.shape,
        )
    maps = RasterFolder.of(release, "maps")
    [mosaic] = cells_to_arrays(decode_files(maps.read(spark)), "scene_id")[-7]
    assert np.array_equal(np.nan_to_num(mosaic, nan=255), expected)
    assert (
        decode_files(maps.read(spark, expr("top = 256 AND left = 256"))).count() == 44
    )


def test_sheets_shift_tiepoints_and_transforms_and_reject_invalid_sizes():
    tiepoint_tags = {33922: (12, (5, 6, 0, 1, 2, 0) * 2)}
    transform_tags = {34264: (12, (0, 2, 0, 100, 3, 0, 0, 200, 0, 0, 0, 0, 0, 0, 0, 1))}
    assert (
        list(geotiff.crop_georeferencing(tiepoint_tags, 10, 20)[33922][1])
        == [-15, -4, 0, 1, 2, 0] * 2
    )
    assert list(
        geotiff.crop_georeferencing(transform_tags, 10, 20)[34264][1][3:8:4]
    ) == [120, 260]
    with pytest.raises(ValueError, match="in sheets"):
        next(geotiff.encode([], 2**32, (1, 1), {}, 255))
    with pytest.raises(ValueError, match="multiple"):
        RasterFolder("anywhere", sheet_side=100)


def resample_to_radar_grid(
    radar: dict, layer: dict | None, num_bands: int
) -> np.ndarray:
    """Compute the reference nearest-neighbour resampling, cell by cell in exact arithmetic."""
    resampled = np.full((num_bands, *radar["values"].shape[1:]), np.nan)
    if not layer or not layer["image"]:
        return resampled
    dst, src = (
        {k: Fraction(v) for k, v in file["image"].placement().items()}
        for file in (radar, layer)
    )
    if min(len(dst), len(src)) < 5:
        return (
            layer["values"][:num_bands]
            if layer["values"].shape[1:] == resampled.shape[1:]
            else resampled
        )
    half, (_, height, width) = Fraction(1, 2), resampled.shape
    y_offsets = [
        src["origin_y"] - dst["origin_y"] + (y + half) * dst["pixel_height"]
        for y in range(height)
    ]
    x_offsets = [
        dst["origin_x"] - src["origin_x"] + (x + half) * dst["pixel_width"]
        for x in range(width)
    ]
    rows = [dy // src["pixel_height"] for dy in y_offsets]
    columns = [dx // src["pixel_width"] for dx in x_offsets]
    for (y, row), (x, column) in (
        product(enumerate(rows), enumerate(columns))
        if dst["epsg"] == src["epsg"]
        else ()
    ):
        if (
            0 <= row < layer["values"].shape[1]
            and 0 <= column < layer["values"].shape[2]
        ):
            resampled[:, y, x] = layer["values"][:num_bands, row, column]
    return resampled


def assert_coregistered(spark, tables, tmp_path, output, sheet_side=None):
    (tmp_path / "files").mkdir()
    folder = export_to_folder(
        spark, tables, "raster_files", "file_id", "content", tmp_path / "files"
    )
    result_pdf = rasters.raster_coregister(
        spark, output=output, sheet_side=sheet_side, **folder
    ).toPandas()
    actual = dict(iter(result_pdf.sort_values(["y", "x"]).groupby("scene_id")))
    release = get_latest_release(spark, output)
    written = cells_to_arrays(
        decode_files(RasterFolder.of(release, "scenes").read(spark)),
        "scene_id",
        "layer",
    )
    sheet_index = index_by_key(
        release.read_table("scenes_index"), "scene_id", "layer", "top", "left"
    )

    scenes = imagery.latest_files(tables.rows("raster_files"))
    valid_scenes = {
        scene_id: scene
        for scene_id, scene in scenes.items()
        if imagery.status(scene, ("radar", "optical")) in ("ok", "size_mismatch")
        and len(scene["optical"]["values"]) > 3
    }
    assert actual.keys() == valid_scenes.keys() and len(written) == 3 * len(
        valid_scenes
    )
    assert (
        index_by_key(release.read_table("rejected"), "scene_id").keys()
        == scenes.keys() - valid_scenes.keys()
    )
    for (scene_id, scene), (layer, columns) in product(
        valid_scenes.items(), LAYER_COLUMNS.items()
    ):
        expected = resample_to_radar_grid(
            scene["radar"], scene.get(layer), len(columns)
        )
        assert np.array_equal(
            actual[scene_id][["y", "x"]], list(np.ndindex(expected.shape[1:]))
        )
        assert np.array_equal(
            actual[scene_id][columns].to_numpy().T.reshape(expected.shape),
            expected,
            True,
        )
        assert np.array_equal(written[scene_id, layer], expected, True)
        content = Path(
            release.path("scenes"), sheet_index[scene_id, layer, 0, 0]["file_name"]
        ).read_bytes()
        assert (
            geotiff.decode(content).georeferencing
            == scene["radar"]["image"].georeferencing
        )
    return release


def test_coregistered_layers_have_matching_dimensions(spark, tables, tmp_path, output):
    release = assert_coregistered(spark, tables, tmp_path, output)
    result_df = flood.flood_map(spark, release.path("scenes"), trees=1, max_depth=1)
    assert {row.status for row in result_df.collect()} == {"ok"}


def test_coregistration_handles_mismatched_grids_and_invalid_layers(
    spark, own_tables, tmp_path, output, small_pieces
):
    rng = np.random.default_rng(2)

    def make_raster(num_bands, height, width, tags, dtype=np.uint16):
        cells = rng.integers(0, 200, (num_bands, height, width)) / (
            3 if dtype == np.float64 else 1
        )
        return make_tiff(cells.astype(dtype), deflate=True, nodata="0", tags=tags)

    radar = make_raster(1, 150, 140, make_geo_tags(), np.float32)
    optical = make_raster(4, 150, 140, make_geo_tags())
    scenes = {
        "coarser, on edges": (
            radar,
            make_raster(6, 9, 8, make_geo_tags(-35, 15, 170, 160)),
            make_raster(1, 9, 9, make_geo_tags(5, -5)),
        ),
        "finer, and in doubles": (
            radar,
            make_raster(4, 90, 99, make_geo_tags(20, -20, 2.5, 4), np.float64),
            None,
        ),
        "unplaced": (
            radar,
            make_raster(4, 150, 140, make_geo_tags(70, 70, epsg=None)),
            make_raster(1, 150, 141, {}),
        ),
        "elsewhere": (
            radar,
            make_raster(4, 150, 140, make_geo_tags(epsg=32634)),
            make_raster(1, 5, 5, make_geo_tags(1_396, 0)),
        ),
        "mask damaged at its end": (
            radar,
            optical,
            corrupt_last_block(make_raster(1, 150, 140, make_geo_tags())),
        ),
        "optical damaged at its end": (radar, corrupt_last_block(optical), None),
        "three bands": (radar, make_raster(3, 5, 5, make_geo_tags()), None),
        "no radar": (None, optical, None),
    }
    rows = [(-1, 0, "optical", "superseded", EARLY - timedelta(1), optical)]
    for (scene_id, contents), (i, layer) in product(
        enumerate(scenes.values()), enumerate(LAYER_COLUMNS)
    ):
        rows += (
            [(3 * scene_id + i, scene_id, layer, "f", EARLY, contents[i])]
            if contents[i]
            else []
        )
    release = assert_coregistered(
        spark, own_tables.add("raster_files", rows), tmp_path, output, sheet_side=128
    )
    rejected = sorted(release.read_table("rejected").collect())
    assert rejected == [(5, "unreadable"), (6, "too_few_bands"), (7, "missing_layer")]
    assert sorted(release.read_table("unmatched").drop("file_id").collect()) == [
        (1, "mask", "missing"),
        (2, "mask", "size_mismatch"),
        (3, "mask", "no_overlap"),
        (3, "optical", "other_system"),
        (4, "mask", "unreadable"),
    ]
