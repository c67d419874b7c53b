"""Tests for raster scans filtered by band and bounding box."""

from itertools import product
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitwright.cli import main
from fitwright.plans.rasters import raster_scan, raster_sink
from fitwright.sources import folders, raster_pieces
from fitwright.sources.raster_output import RasterFolder
from fitwright.sources.raster_pieces import locate_pieces, make_reader_factory
from fitwright.sources.raster_selection import RasterSelection
from fitwright.sources.rasters import build_raster_manifest
from fitwright.sources.releases import get_latest_release
from tests.support.tables import EARLY
from tests.support.tiff import make_tiff

PIXELS = np.random.default_rng(0).integers(0, 50, (3, 40, 37)).astype(np.uint16)
# The top-left origin and cell size used by ``make_tiff``.
WEST = 500_000
NORTH = 4_000_000
ACROSS = 10
DOWN = 20
LAYOUTS = [
    make_tiff(PIXELS, separate=separate, deflate=deflate, **layout)
    for layout, separate, deflate in product(
        [{}, {"strip_rows": 40}, {"tile": (16, 16)}], (False, True), (False, True)
    )
]
AREA = WEST + 125, NORTH - 390, WEST + 201, NORTH - 50


def reference_cells(bands, bounds) -> list[tuple]:
    west, south, east, north = bounds
    return [
        (band + 1, y, x, value)
        for (band, y, x), value in np.ndenumerate(PIXELS)
        if not bands or band + 1 in bands
        if west <= WEST + (x + 0.5) * ACROSS < east
        and south < NORTH - (y + 0.5) * DOWN <= north
    ]


def write_folder(path, contents) -> str:
    (folder := path / "scenes").mkdir()
    for scene_id, content in enumerate(contents):
        (folder / f"scene_{scene_id}_optical.tif").write_bytes(content)
    return str(folder)


def half_cell_intervals():
    return st.lists(st.integers(-6, 90), min_size=2, max_size=2, unique=True).map(
        sorted
    )


@settings(database=None, deadline=None, max_examples=200)
@given(
    st.sampled_from(LAYOUTS),
    st.lists(st.integers(1, 4), max_size=3),
    half_cell_intervals(),
    half_cell_intervals(),
)
def test_selection_returns_cells_with_centres_in_bounds(
    content, bands, x_range, y_range
):
    (west, east), (north, south) = [WEST + i * ACROSS / 2 for i in x_range], [
        NORTH - i * DOWN / 2 for i in y_range
    ]
    bounds = west, south, east, north
    actual = [
        (band + band_offset + 1, top + y, left + x, value)
        for band, top, left, pixels in make_reader_factory(
            RasterSelection(bands, bounds)
        )(content).windows()
        for (band_offset, y, x), value in np.ndenumerate(pixels)
    ]
    assert sorted(actual) == reference_cells(bands, bounds)


@pytest.mark.parametrize("by_range", [True, False])
def test_scan_reads_and_validates_only_selected_data(
    spark, tmp_path, output, monkeypatch, by_range
):
    monkeypatch.setattr(raster_pieces, "PIECE_CELLS", 300)
    for module in (raster_pieces, folders):
        monkeypatch.setattr(module, "tasks_can_open", lambda *_: by_range)
    # Deliberately corrupt two files: one in its last tile, which is not selected, and one in its TIFF directory.
    readable = [*LAYOUTS, LAYOUTS[-1][:-4] + b"oops"]
    folder = write_folder(
        tmp_path, [*readable, LAYOUTS[0][:40], make_tiff(PIXELS, tags={})]
    )
    cells = raster_scan(spark, folder, output, bands=[3, 1], bounds=AREA).select(
        "scene_id", "band", "y", "x", "value"
    )
    expected = [
        (scene, *cell)
        for scene in range(len(readable))
        for cell in reference_cells([1, 3], AREA)
    ]
    assert sorted(map(tuple, cells.collect())) == expected
    assert [
        row["scene_id"]
        for row in get_latest_release(spark, output).read_table("errors").collect()
    ] == [len(readable)]


def test_blocks_outside_selection_are_pruned(spark, tmp_path):
    folder = write_folder(tmp_path, LAYOUTS[-1:])
    pieces = locate_pieces(
        build_raster_manifest(spark, folder), folder, RasterSelection([2], AREA)
    )
    blocks = pieces.selectExpr("inline(piece.blocks)").select("band", "top", "left")
    assert sorted(map(tuple, blocks.collect())) == [
        (1, top, left) for top in (0, 16) for left in (0, 16)
    ]


def test_bounded_scan_reads_only_intersecting_map_sheets(spark, own_tables, output):
    optical = np.random.default_rng(1).integers(1, 9, (4, 300, 257)).astype(np.uint16)
    tiffs = {
        "radar": make_tiff(optical[:1].astype(np.float32)),
        "optical": make_tiff(optical),
    }
    own_tables.add(
        "raster_files",
        [
            (n, 7, layer, "f", EARLY, tiff)
            for n, (layer, tiff) in enumerate(tiffs.items())
        ],
    )
    raster_sink(spark, own_tables, output, sheet_side=128)
    maps = RasterFolder.of(get_latest_release(spark, output), "maps")
    for unselected_sheet in Path(maps.folder).glob("*256*.tif"):
        unselected_sheet.write_bytes(b"corrupted on purpose for the test")
    corner_bounds = (
        WEST + 120 * ACROSS,
        NORTH - 135 * DOWN,
        WEST + 140 * ACROSS,
        NORTH - 125 * DOWN,
    )
    cells, errors = maps.scan(spark, RasterSelection(bounds=corner_bounds))
    expected = [
        (y, x, optical[1, y, x] > optical[3, y, x])
        for y in range(125, 135)
        for x in range(120, 140)
    ]
    assert (
        sorted(map(tuple, cells.select("y", "x", "value").collect())) == expected
        and errors.isEmpty()
    )
    assert maps.scan(spark)[1].count() == 5


def test_cli_accepts_bands_and_bounds(spark, tmp_path, output):
    folder = write_folder(tmp_path, LAYOUTS[:1])
    main(
        [
            "raster_scan",
            folder,
            "--bands",
            "2",
            "--bounds",
            *map(str, AREA),
            "--result",
            output,
        ]
    )
    cells = (
        get_latest_release(spark, output)
        .read_table("result")
        .select("band", "y", "x", "value")
    )
    assert sorted(map(tuple, cells.collect())) == reference_cells([2], AREA)


@pytest.mark.parametrize(
    "wrong",
    [([0], ()), ((), (0, 0, 1)), ((), (1, 0, 0, 1)), ((), (0, 0, 1, float("nan")))],
)
def test_invalid_selections_are_rejected(wrong):
    with pytest.raises(ValueError):
        RasterSelection(*wrong)
