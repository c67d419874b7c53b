"""Per-pixel features of radar and optical imagery."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from fitwright.operators.joins import Sized, balanced_join, materialize_with_stats
from fitwright.operators.tiles import CHANNELS, TILE_KEY, Tiling, explode_tiles
from fitwright.parallelism import narrow_arrow_rows, shuffle_partition_count
from fitwright.workspace import checkpoint

PIXEL_KEY = ("scene_id", "y", "x")
COLOURS = ("band1", "band2", "band3")
FEATURES = ("radar", "ndwi", *COLOURS)
GREEN, NEAR_INFRARED = "band2", "band4"
# Default mapping from channel to optical band: blue, green, red and near infrared.
BANDS = {"band1": 1, "band2": 2, "band3": 3, "band4": 4}
COLOUR_BANDS = {name: BANDS[name] for name in COLOURS}
WATER_BANDS = {name: BANDS[name] for name in (GREEN, NEAR_INFRARED)}
FEATURE_CHANNELS = ("radar", *COLOURS, NEAR_INFRARED, "flooded")
TILING = Tiling()

# The normalised difference water index (NDWI; McFeeters, 1996). A pixel is classified as water if it is positive.
WATER_INDEX_SQL = f"if({GREEN} + {NEAR_INFRARED} = 0, 0D, ({GREEN} - {NEAR_INFRARED}) / ({GREEN} + {NEAR_INFRARED}))"
WATER_RULE_SQL = f"int({GREEN} > {NEAR_INFRARED})"


def radar_cells(radar: DataFrame) -> DataFrame:
    """Convert a table of ``backscatter`` values to cells for ``Tiling``."""
    return radar.selectExpr(
        *PIXEL_KEY, f"{CHANNELS.index('radar')} AS channel", "backscatter AS value"
    )


def optical_cells(
    optical: DataFrame, bands: Mapping[str, int] = BANDS, all_pixels: bool = False
) -> DataFrame:
    """Convert optical rows to cells using the channel-to-band mapping ``bands``.

    With ``all_pixels``, rows of unmapped bands go to the ``other`` channel so that their pixels are retained.
    """
    cases = " ".join(
        f"WHEN {int(band)} THEN {CHANNELS.index(name)}" for name, band in bands.items()
    )
    selected = (
        optical if all_pixels else optical.filter(col("band").isin(*bands.values()))
    )
    channel_expr = f"CASE band {cases} ELSE {CHANNELS.index('other')} END AS channel"
    return selected.selectExpr(*PIXEL_KEY, channel_expr, "reflectance AS value")


def mask_cells(mask: DataFrame) -> DataFrame:
    """Convert the mask's dry (0) and flooded (1) pixels to cells."""
    labelled = mask.filter("flooded IN (0, 1)")
    return labelled.selectExpr(
        *PIXEL_KEY, f"{CHANNELS.index('flooded')} AS channel", "flooded AS value"
    )


def build_fragments(*layers: DataFrame, tiling: Tiling = TILING) -> DataFrame:
    """Convert each layer's cells to tile fragments and union the results."""
    return reduce(DataFrame.union, map(tiling.fragments, layers))


def align_layers(
    layers: Sequence[DataFrame],
    channels: Sequence[str] = FEATURE_CHANNELS,
    tiling: Tiling = TILING,
) -> DataFrame:
    """Assemble the layers' cells into tiles and checkpoint them. Radar is median-filtered during assembly."""
    with narrow_arrow_rows(layers[0].sparkSession):
        return checkpoint(
            tiling.assemble(build_fragments(*layers, tiling=tiling), channels)
        )


def min_max_scale_pixels(
    tiles: DataFrame,
    layers: Sequence[dict[str, str]],
    *extra_exprs: str,
    scenes: DataFrame | None = None,
) -> DataFrame:
    """Return one row per pixel, with each layer min-max scaled to [0, 1] per scene, or 0 if constant in that scene.

    A layer maps column names to SQL expressions over the channels, and its columns share one range. ``extra_exprs``
    are SQL expressions for additional columns. ``scenes`` filters the result to those scenes and adds their columns.
    """
    agg_exprs, scaled_exprs = [], []
    for index, layer in enumerate(layers):
        min_col, max_col = f"low{index}", f"high{index}"
        values = ", ".join(layer.values())
        agg_exprs += [
            f"min(least({values}, NULL)) AS {min_col}",
            f"max(greatest({values}, NULL)) AS {max_col}",
        ]
        range_expr = f"if({max_col} > {min_col}, {max_col} - {min_col}, 1)"
        scaled_exprs += [
            f"({value} - {min_col}) / {range_expr} AS {name}"
            for name, value in layer.items()
        ]
    scene_stats = explode_tiles(tiles).groupBy("scene_id").agg(*map(expr, agg_exprs))
    if scenes is not None:
        scene_stats = scene_stats.join(scenes, "scene_id")
        extra_exprs = *extra_exprs, *scenes.drop("scene_id").columns
    return explode_tiles(
        _join_scene_stats(tiles, materialize_with_stats(scene_stats))
    ).selectExpr(*PIXEL_KEY, *scaled_exprs, *extra_exprs)


def _join_scene_stats(tiles: DataFrame, scene_stats: Sized) -> DataFrame:
    """Join per-scene statistics to the tiles, broadcasting the statistics if they are small enough.

    Otherwise they are joined to the tile keys first, and the tiles are shuffled once, by tile key. Tiles are never
    shuffled by scene, which avoids skew from large scenes.
    """
    if scene_stats.fits_broadcast:
        return balanced_join(tiles, scene_stats, ["scene_id"])
    stats_by_tile = balanced_join(
        tiles.select(*TILE_KEY), scene_stats, ["scene_id"], costly_left=True
    )
    partitioned = tiles.repartition(
        shuffle_partition_count(tiles.sparkSession), *TILE_KEY
    )
    return checkpoint(
        partitioned.join(stats_by_tile.hint("shuffle_hash"), list(TILE_KEY))
    )


def stack_features(tiles: DataFrame, scenes: DataFrame | None = None) -> DataFrame:
    """Return the five scaled ``FEATURES`` and the ``label`` (0, 1 or null) of every pixel with no missing feature.

    Each layer is scaled by its own range in the scene, before pixels that lack another layer are dropped.
    """
    layers = {"radar": "radar"}, {"ndwi": WATER_INDEX_SQL}, dict(zip(COLOURS, COLOURS))
    pixels = min_max_scale_pixels(
        tiles,
        layers,
        "if(flooded IN (0, 1), int(flooded), NULL) AS label",
        scenes=scenes,
    )
    return pixels.filter(" AND ".join(f"{feature} IS NOT NULL" for feature in FEATURES))
