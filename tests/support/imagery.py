"""Reference implementation of scene processing, one image at a time."""

import warnings

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fitwright.sources.geotiff import UnreadableTiffError, decode
from tests.support.numbers import find_leaf


def decode_file_row(file_row: dict) -> dict:
    """Return the row with its decoded ``image`` and pixel ``values`` (NaN for nodata); both are None if unreadable."""
    try:
        image = decode(file_row["content"])
    except UnreadableTiffError:
        return file_row | {"image": None, "values": None}
    values = image.pixels.astype(float)
    values[~np.isfinite(values) | (values == float(image.nodata or "nan"))] = np.nan
    return file_row | {"image": image, "values": values}


def latest_files(file_rows: list[dict]) -> dict[int, dict[str, dict]]:
    scenes = {}
    for file_row in sorted(
        file_rows, key=lambda row: (row["produced_at"], row["file_id"])
    ):
        scenes.setdefault(file_row["scene_id"], {})[file_row["layer"]] = (
            decode_file_row(file_row)
        )
    return scenes


def status(scene: dict[str, dict], layers=("radar", "optical", "mask")) -> str:
    if any(layer not in scene for layer in layers):
        return "missing_layer"
    if any(scene[layer]["image"] is None for layer in layers):
        return "unreadable"
    if len({scene[layer]["values"].shape[1:] for layer in layers}) > 1:
        return "size_mismatch"
    return "too_few_bands" if len(scene["optical"]["values"]) < 4 else "ok"


def features(scene: dict[str, dict]) -> np.ndarray:
    """Compute the five per-pixel features as an array of shape (y, x, feature)."""

    def min_max_scale(layer):
        return (layer - np.nanmin(layer)) / (np.nanmax(layer) - np.nanmin(layer) or 1)

    radar = scene["radar"]["values"][0]
    optical = scene["optical"]["values"]
    with warnings.catch_warnings(action="ignore"):
        medians = np.nanmedian(
            sliding_window_view(np.pad(radar, 1, constant_values=np.nan), (3, 3)),
            axis=(2, 3),
        )
        ndwi = np.where(
            optical[1] + optical[3] == 0,
            0,
            (optical[1] - optical[3]) / (optical[1] + optical[3]),
        )
        return np.stack(
            [
                min_max_scale(medians + 0 * radar),
                min_max_scale(ndwi),
                *min_max_scale(optical[:3]),
            ],
            axis=-1,
        )


def make_forest_predictor(nodes: list):
    """Build a function from saved forest nodes that classifies one feature vector by majority vote."""
    trees = {}
    for tree_id, node_id, feature_index, threshold, prediction in nodes:
        trees.setdefault(tree_id, {})[node_id] = {
            "feature_index": feature_index,
            "threshold": threshold,
            "prediction": prediction,
        }
    return lambda vector: int(
        2 * sum(find_leaf(tree, vector)["prediction"] for tree in trees.values())
        > len(trees)
    )


def reference_flood_map(scene: dict[str, dict], predict) -> np.ndarray:
    return np.array(
        [
            [255 if np.isnan(pixel).any() else predict(pixel) for pixel in row]
            for row in features(scene).tolist()
        ]
    )
