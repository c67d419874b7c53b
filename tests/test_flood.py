from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from fitwright.operators import forest
from fitwright.operators.pixels import FEATURES
from fitwright.plans import flood
from fitwright.sources.geotiff import decode
from fitwright.sources.releases import get_latest_release
from fitwright.workspace import local_table
from tests.support import imagery
from tests.support.compare import assert_same, index_by_key, scores
from tests.support.folders import export_to_folder
from tests.support.numbers import (
    assert_good_clustering,
    count_best_stump_correct,
    columns,
    group_rows,
)
from tests.support.tiff import read_byte_map


@pytest.fixture(scope="module")
def labelled_pixels(tables):
    return tables.query("labelled_pixels")


def test_flood_maps_match_reported_metrics_and_outperform_baselines(
    spark, tables, tmp_path, output
):
    input_kwargs = export_to_folder(
        spark, tables, "raster_files", "file_id", "content", tmp_path
    )
    actual = index_by_key(
        flood.flood_map(spark, output=output, **input_kwargs), "scene_id"
    )
    release = get_latest_release(spark, output)
    predict = imagery.make_forest_predictor(flood.load_forest(spark, output).nodes)
    expected, all_pairs, ndwi_correct = [], [], 0
    for scene_id, scene in imagery.latest_files(tables.rows("raster_files")).items():
        row = {
            "scene_id": scene_id,
            "status": imagery.status(scene),
            **dict.fromkeys(("mapped", "labelled", *scores([]))),
        }
        if row["status"] == "ok":
            map_bytes = Path(release.path(f"maps/scene_{scene_id}.tif")).read_bytes()
            expected_map = imagery.reference_flood_map(scene, predict)
            assert np.array_equal(read_byte_map(map_bytes)[0], expected_map)
            assert (
                decode(map_bytes).georeferencing
                == scene["radar"]["image"].georeferencing
            )
            mask = scene["mask"]["values"][0]
            optical = scene["optical"]["values"]
            is_labelled = (expected_map != 255) & np.isin(mask, (0, 1))
            pairs = list(zip(mask[is_labelled], expected_map[is_labelled]))
            row |= {
                "mapped": (expected_map != 255).sum(),
                "labelled": len(pairs),
                **scores(pairs),
            }
            all_pairs += pairs
            ndwi_correct += ((optical[1] > optical[3]) == mask)[is_labelled].sum()
        expected.append(row)
    assert_same(actual.values(), expected, "scene_id")

    quality = release.read_json("quality")
    validity_counts = Counter(row["status"] == "ok" for row in expected)
    assert quality["all"] == pytest.approx(scores(all_pairs))
    holdout_count = sum(quality["held_out"][name] for name in ("tp", "fp", "fn", "tn"))
    assert holdout_count == len(all_pairs) - len(all_pairs) // 10
    majority_correct = max(Counter(label for label, _ in all_pairs).values())
    assert quality["held_out"]["accuracy"] > max(ndwi_correct, majority_correct) / len(
        all_pairs
    )
    assert len(list(Path(release.path("maps")).iterdir())) == validity_counts[True]
    assert release.read_table("rejected").count() == validity_counts[False]


def test_published_forest_is_valid_outperforms_stump_and_matches_predictions(
    spark, tables, labelled_pixels, output
):
    nodes = index_by_key(flood.forest_fit(spark, tables, output), "tree_id", "node_id")
    children = Counter()
    for (tree_id, _), node in nodes.items():
        split_fields = [
            node[name] for name in ("left_id", "right_id", "feature_index", "threshold")
        ]
        assert split_fields.count(None) == (0 if node["prediction"] is None else 4)
        children.update(
            (tree_id, child_id, node["depth"] + 1)
            for child_id in split_fields[:2]
            if child_id
        )
    assert children == Counter(
        (*key, node["depth"]) for key, node in nodes.items() if node["depth"]
    )
    assert sorted(
        tree_id for (tree_id, _), node in nodes.items() if not node["depth"]
    ) == list(range(flood.NUM_TREES))
    trees = group_rows(nodes.values(), "tree_id").values()
    assert len({frozenset(node["threshold"] for node in tree) for tree in trees}) > 1

    predict = imagery.make_forest_predictor(
        [
            (*key, n["feature_index"], n["threshold"], n["prediction"])
            for key, n in nodes.items()
        ]
    )
    features = columns(labelled_pixels, *FEATURES)
    labels = columns(labelled_pixels, "label")[:, 0]
    predictions = np.array([predict(vector) for vector in features.tolist()])
    assert (predictions == labels).sum() > count_best_stump_correct(features, labels)

    scene_statuses = tables.query("scene_statuses")
    same_shape_scene_ids = {
        s["scene_id"]
        for s in scene_statuses
        if (s["radar_height"], s["radar_width"])
        == (s["optical_height"], s["optical_width"])
    }
    expected = [
        {name: row[name] for name in ("scene_id", "y", "x")}
        | {"prediction": predict([row[name] for name in FEATURES])}
        for row in tables.query("pixel_features")
        if row["scene_id"] in same_shape_scene_ids
    ]
    assert_same(
        flood.forest_predict(spark, tables, model=output),
        expected,
        "scene_id",
        "y",
        "x",
    )
    assert_same(flood.forest_predict(spark, tables), expected, "scene_id", "y", "x")


def test_per_scene_forests_outperform_majority_baseline_on_holdout(
    spark, tables, labelled_pixels, monkeypatch
):
    monkeypatch.setattr(forest, "ROWS_PER_TILE", 1000)
    actual = index_by_key(flood.flood_forest_per_scene(spark, tables), "scene_id")
    pixels_by_scene = group_rows(labelled_pixels, "scene_id")
    assert actual.keys() == pixels_by_scene.keys()
    forest_correct = majority_correct = 0
    for scene_id, rows in pixels_by_scene.items():
        row = actual[scene_id]
        assert (row["samples"], row["train_pixels"]) == (len(rows), len(rows) // 10)
        if row["train_pixels"]:
            assert (
                row["tp"] + row["fp"] + row["fn"] + row["tn"]
                == len(rows) - row["train_pixels"]
            )
            forest_correct = forest_correct + row["tp"] + row["tn"]
            majority_correct = majority_correct + max(
                row["tp"] + row["fn"], row["tn"] + row["fp"]
            )
        else:
            assert all(row[name] is None for name in scores([]))
    assert forest_correct > 1.1 * majority_correct


def test_per_group_forests_train_only_on_their_own_rows(spark):
    train_rows = [
        (0, 0, 0.5, 1),
        *(
            (g, n, n / 100, int((n < 50) == (g == 1)))
            for g in (1, 2)
            for n in range(100)
        ),
    ]
    train_df = local_table(spark, train_rows, "g int, id int, f double, y int")
    nodes_df = forest.fit_forests_per_group(
        train_df, ["g"], ["id"], ["f"], "y", trees=5, max_depth=3
    )
    test_df = local_table(
        spark,
        [(g, n, n / 100) for g in range(4) for n in (10, 90)],
        "g int, id int, f double",
    )
    predictions = [
        row.prediction
        for row in sorted(
            forest.predict_per_group(test_df, nodes_df, ["g"], ["f"]).collect()
        )
    ]
    assert predictions == [1, 1, 1, 0, 0, 1, None, None]


def test_all_models_halve_majority_baseline_error(spark, tables, labelled_pixels):
    actual = index_by_key(flood.flood_model_compare(spark, tables), "model")
    assert actual.keys() == {"forest", "tree", "logistic"}
    assert len({row["tp"] + row["fn"] for row in actual.values()}) == 1
    total = len(labelled_pixels)
    for row in actual.values():
        assert (row["train_pixels"], row["test_pixels"]) == (
            total // 10,
            total - total // 10,
        )
        assert (
            row["fp"] + row["fn"]
            <= min(row["tp"] + row["fn"], row["tn"] + row["fp"]) / 2
        )


def test_pixel_clusters_converge_and_are_ordered_by_descending_ndwi(spark, tables):
    actual = index_by_key(
        flood.flood_pixel_clusters(spark, tables), "scene_id", "y", "x"
    )
    pixels = tables.query("pixel_features")
    rows = [actual.pop((row["scene_id"], row["y"], row["x"])) for row in pixels]
    centroid_ndwi = assert_good_clustering(columns(pixels, *FEATURES), rows, 3, fits=5)[
        :, 1
    ].tolist()
    assert not actual and centroid_ndwi == sorted(centroid_ndwi, reverse=True)
