import random
from itertools import product

from fitwright.operators.regions import label_regions
from fitwright.plans import flood
from fitwright.sources.releases import get_latest_release
from fitwright.workspace import local_table


def flood_fill_regions(pixels) -> list[list[tuple]]:
    """Return the 4-connected regions found by flood fill, each starting with its smallest (scene, y, x) pixel."""
    unvisited, regions = set(pixels), []
    for seed in filter(unvisited.__contains__, sorted(unvisited)):
        unvisited.remove(seed)
        regions.append(region := [seed])
        for scene, y, x in region:
            neighbours = unvisited & {
                (scene, y - 1, x),
                (scene, y + 1, x),
                (scene, y, x - 1),
                (scene, y, x + 1),
            }
            unvisited -= neighbours
            region += neighbours
    return regions


def test_regions_span_tiles_but_not_scenes(spark):
    rng = random.Random(0)
    pixels = [
        pixel
        for pixel in product((1, 2), range(-9, 21), range(-9, 21))
        if rng.random() < 0.6
    ]
    actual = label_regions(
        local_table(spark, pixels, "scene_id bigint, y int, x int"), side=4
    ).collect()
    assert sorted(actual) == sorted(
        (*pixel, *region[0][1:])
        for region in flood_fill_regions(pixels)
        for pixel in region
    )


def test_job_stores_every_region_with_size_and_extent(spark, tables, output):
    rows = flood.flood_regions(spark, tables, output).collect()
    regions = flood_fill_regions(row[:3] for row in rows if row.prediction)
    region_by_pixel = {
        pixel: (*region[0][1:], len(region)) for region in regions for pixel in region
    }
    assert region_by_pixel and all(
        row[4:] == region_by_pixel.get(row[:3], (None,) * 3) for row in rows
    )
    extents = (
        [agg(pixel[axis] for pixel in region) for axis in (1, 2) for agg in (min, max)]
        for region in regions
    )
    expected = [
        (*region[0], len(region), *extent) for region, extent in zip(regions, extents)
    ]
    assert (
        sorted(get_latest_release(spark, output).read_table("regions").collect())
        == expected
    )
