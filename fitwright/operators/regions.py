"""Connected-component labelling of pixels. Tiles are labelled independently, then merged at their borders."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from fitwright.operators.components import connected_components
from fitwright.workspace import write_interim

_COMPONENTS_SCHEMA = "scene_id bigint, y int, x int, first_y int, first_x int"


def _label_tile(pixels: pa.Table) -> pa.Table:
    """Label each pixel with the first pixel of its component, using union-find with pointer jumping."""
    pixels = pixels.sort_by([("y", "ascending"), ("x", "ascending")])
    y = pixels["y"].to_numpy()
    x = pixels["x"].to_numpy()
    roots = np.arange(len(y))
    grid = np.full((np.ptp(y) + 2, np.ptp(x) + 2), -1)
    local_y, local_x = y - y.min(), x - x.min()
    grid[local_y, local_x] = roots
    edges = np.array(
        [
            np.tile(roots, 2),
            np.append(grid[local_y + 1, local_x], grid[local_y, local_x + 1]),
        ]
    )
    edges = edges[:, edges[1] >= 0]
    while np.ptp(edge_roots := roots[edges], axis=0).any():
        np.minimum.at(roots, edge_roots.max(axis=0), edge_roots.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return pa.table(
        {
            "scene_id": pixels["scene_id"],
            "y": y,
            "x": x,
            "first_y": y[roots],
            "first_x": x[roots],
        }
    )


def label_regions(pixels: DataFrame, side: int = 256) -> DataFrame:
    """Label distinct pixels with ``region_y`` and ``region_x``, the first pixel of their 4-connected region."""
    tiled = pixels.selectExpr(
        "scene_id",
        "y",
        "x",
        f"floor(y / {side}) AS tile_y",
        f"floor(x / {side}) AS tile_x",
    )
    labelled = write_interim(
        tiled.groupBy("scene_id", "tile_y", "tile_x").applyInArrow(
            _label_tile, _COMPONENTS_SCHEMA
        )
    )
    components = labelled.selectExpr(
        "scene_id", "y", "x", "struct(scene_id, first_y, first_x) AS node"
    )
    shifted_down = components.filter(f"pmod(y + 1, {side}) = 0").selectExpr(
        "scene_id", "y + 1 AS y", "x", "node AS other"
    )
    shifted_right = components.filter(f"pmod(x + 1, {side}) = 0").selectExpr(
        "scene_id", "y", "x + 1", "node"
    )
    border_edges = components.filter(f"y % {side} = 0 OR x % {side} = 0").join(
        shifted_down.union(shifted_right), ["scene_id", "y", "x"]
    )
    merged = components.join(
        connected_components(border_edges.select("node", "other").distinct()),
        "node",
        "left",
    )
    root = coalesce("root", "node")
    return merged.select(
        "scene_id",
        "y",
        "x",
        root["first_y"].alias("region_y"),
        root["first_x"].alias("region_x"),
    )
