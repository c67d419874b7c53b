"""Test streaming jobs on shuffled input in two batches, deleting the first run's commit log to force a replay."""

import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import numpy as np
import pytest

from fitwright.errors import LostProgress
from fitwright.plans import clustering, flood, intents, projection, regression, trees
from fitwright.sources.releases import list_live_releases, publishing
from fitwright.sources.tables import SCHEMAS, stream_table
from fitwright.streaming import chat, exams, imagery, points, ratings
from fitwright.streaming.runner import append_batch_results, append_rows
from tests.support import language
from tests.support import imagery as scenes
from tests.support.compare import assert_same, index_by_key, collect_rows
from tests.support.numbers import squared_distances, median_kmeans_cost, is_valid_vector
from tests.support.tables import EARLY, Tables
from tests.support.tiff import make_tiff, read_byte_map


@pytest.fixture
def run_stream(spark, tables, own_tables, output):
    def run(job, *streamed: str, static=(), sort_key=None, **options) -> list[dict]:
        for name in static:
            own_tables.add(name, tables.rows(name))
        rng = random.Random(0)
        shuffled = {
            name: sorted(tables.rows(name), key=sort_key or (lambda _: rng.random()))
            for name in streamed
        }
        for name, rows in shuffled.items():
            own_tables.add(name, rows[: len(rows) // 2])
        job(spark, own_tables, output, **options)
        for commit in Path(output).glob("*/_progress/commits/*"):
            commit.unlink()
        for name, rows in shuffled.items():
            own_tables.add(name, rows[len(rows) // 2 :])
        return collect_rows(job(spark, own_tables, output, **options))

    return run


@pytest.mark.parametrize(
    ("job", "streamed", "static", "sql", "key"),
    [
        (
            ratings.ratings_upsert_stream,
            "movie_ratings",
            "",
            "standing_ratings",
            "user_id movie_id",
        ),
        (
            ratings.movie_recommend_stream,
            "recommend_requests",
            "movie_ratings movies",
            "request_answers",
            "request_id",
        ),
        (chat.chat_session_stream, "chat_messages", "", "chat_sessions", "conv_id"),
        (exams.linreg_fit_stream, "exam_results", "", "course_lines", "course_id"),
        (
            imagery.flood_metrics_stream,
            "optical_pixels mask_pixels",
            "",
            "water_rule_scores",
            "scene_id",
        ),
    ],
    ids=["ratings", "requests", "sessions", "lines", "flood figures"],
)
def test_stream_output_matches_reference_sql(
    run_stream, tables, job, streamed, static, sql, key
):
    assert_same(
        run_stream(job, *streamed.split(), static=static.split()),
        tables.query(sql),
        *key.split(),
        tolerance=1e-9,
    )


def append_ratings(spark, tables, output):
    return append_rows(stream_table(spark, tables, "movie_ratings"), f"{output}/log")


@pytest.mark.parametrize("job", [ratings.ratings_upsert_stream, append_ratings])
def test_stream_fails_to_start_until_missing_checkpoint_is_restored(
    spark, own_tables, output, job
):
    job(spark, own_tables.add("movie_ratings", [(1, 1, 1, 5, EARLY)]), output)
    [checkpoint_dir] = Path(output).glob("*/_progress")
    backup_dir = checkpoint_dir.rename(Path(output, "mislaid"))
    own_tables.add("movie_ratings", [(2, 2, 1, 4, EARLY)])
    with pytest.raises(LostProgress):
        job(spark, own_tables, output)
    backup_dir.rename(checkpoint_dir)
    assert sorted(
        row.rating_id for row in job(spark, own_tables, output).collect()
    ) == [1, 2]


def test_results_are_written_exactly_once_across_replay_and_compaction(
    spark, own_tables, output
):
    reader = spark.readStream.schema(SCHEMAS["recommend_requests"]).option(
        "maxFilesPerTrigger", 1
    )
    for request_ids in (range(9), range(9, 16), range(16, 19)):
        for request_id in request_ids:
            own_tables.add("recommend_requests", [(request_id, 1, EARLY)])
        stream_df = reader.parquet(f"{own_tables}/recommend_requests.parquet")
        results_df = append_batch_results(
            stream_df, output, lambda df: df.select("request_id"), "request_id bigint"
        )
        for name in (str(request_ids[-1]), f".{request_ids[-1]}.crc"):
            Path(output, "_progress", "commits", name).unlink()
    assert sorted(row.request_id for row in results_df.collect()) == list(range(19))
    assert [part.label for part in list_live_releases(spark, output)] == [
        "merged",
        "batch-16",
        "batch-17",
        "batch-18",
    ]


def test_replies_match_batch_job(spark, tables, run_stream, output):
    replies = run_stream(
        chat.intent_respond_stream, "chat_messages", static=["intent_catalogs"]
    )
    assert_same(
        replies,
        intents.intent_respond(spark, tables, model=f"{output}/model"),
        "message_id",
    )


def test_document_frequencies_match_reference(tables, run_stream):
    frequencies = language.compute_document_frequencies(
        [text for _, text in language.examples(tables.rows("intent_catalogs"))]
    )
    assert_same(
        run_stream(chat.tfidf_fit_stream, "intent_catalogs"),
        [{"term": term} | row for term, row in frequencies.items()],
        "term",
    )


def test_exam_scores_match_batch_jobs(spark, tables, run_stream, tmp_path):
    exams.save_exam_models(spark, tables, model_path := str(tmp_path / "model"))
    batch_jobs = (
        regression.score_line_predict,
        regression.pass_logistic_classify,
        trees.exam_tree_classify,
    )
    linear_preds, logistic_preds, tree_preds = (
        index_by_key(job(spark, tables), "student_id") for job in batch_jobs
    )
    expected = [
        {
            "student_id": student_id,
            "predicted_score": linear_preds[student_id]["predicted_score"],
            "pass_probability": logistic_preds[student_id]["probability"],
            "logistic_outcome": logistic_preds[student_id]["outcome"],
            "tree_outcome": tree_preds[student_id]["outcome"],
        }
        for student_id in linear_preds
    ]
    assert_same(
        run_stream(exams.exam_score_stream, "exam_results", model=model_path),
        expected,
        "student_id",
    )


def test_cluster_assignments_match_batch_job(spark, tables, run_stream, tmp_path):
    clustering.kmeans_fit(spark, tables, model_path := str(tmp_path / "model"))
    assignments = run_stream(
        points.kmeans_assign_stream, "feature_points", model=model_path
    )
    assert_same(
        assignments, clustering.kmeans_assign(spark, tables, model_path), "point_id"
    )


def test_principal_axes_match_batch_job(spark, tables, run_stream):
    axes = run_stream(points.pca_fit_stream, "feature_points")
    assert_same(axes, projection.pca_fit(spark, tables), "component", "feature_index")


def test_kmeans_cost_stays_near_reference_when_clusters_arrive_sequentially(
    tables, run_stream
):
    rows = run_stream(
        points.kmeans_fit_stream,
        "feature_points",
        sort_key=lambda row: is_valid_vector(row["features"]) and row["features"][0],
    )
    vectors = np.array(
        [
            row["features"]
            for row in tables.rows("feature_points")
            if is_valid_vector(row["features"])
        ]
    )
    rows_by_key = index_by_key(rows, "cluster", "feature_index")
    centroids = np.array(
        [rows_by_key[key]["coordinate"] for key in np.ndindex(3, 8)]
    ).reshape(3, 8)
    assert {row["points_seen"] for row in rows} == {len(vectors)}
    assert squared_distances(vectors, centroids).min(
        axis=1
    ).sum() <= 1.1 * median_kmeans_cost(vectors, 3)


def test_scene_statuses_match_reference(tables, run_stream):
    expected = [
        {"scene_id": scene_id, "status": scenes.status(scene)}
        | {
            f"{layer}_file_id": scene.get(layer, {}).get("file_id")
            for layer in ("radar", "optical", "mask")
        }
        for scene_id, scene in scenes.latest_files(tables.rows("raster_files")).items()
    ]
    assert_same(
        run_stream(imagery.scene_arrival_stream, "raster_files"), expected, "scene_id"
    )


def test_streamed_maps_match_forest_predictions_on_latest_files(
    spark, tables, run_stream, output
):
    actual = run_stream(imagery.flood_map_stream, "raster_files")
    expected = []
    predict = scenes.make_forest_predictor(
        flood.load_forest(spark, f"{output}/model").nodes
    )
    map_index = index_by_key(imagery.open_map_index(spark, output).read(), "scene_id")
    for scene_id, scene in scenes.latest_files(tables.rows("raster_files")).items():
        if scenes.status(scene, ("radar", "optical")) == "ok":
            pixels = scenes.reference_flood_map(scene, predict)
            assert np.array_equal(
                read_byte_map(Path(map_index[scene_id]["path"]).read_bytes())[0], pixels
            )
            counts = Counter(pixels.ravel())
            file_ids = {
                f"{layer}_file_id": scene[layer]["file_id"]
                for layer in ("radar", "optical")
            }
            expected.append(
                {
                    "scene_id": scene_id,
                    **file_ids,
                    "mapped": counts[0] + counts[1],
                    "flooded": counts[1],
                }
            )
    assert_same(actual, expected, "scene_id")


@pytest.mark.parametrize(
    "most_named", [0, 10], ids=["all deliveries read", "only those touched"]
)
def test_newer_unreadable_file_invalidates_map(
    spark, tmp_path, output, monkeypatch, most_named
):
    monkeypatch.setattr(imagery, "MAX_NAMED_DELIVERIES", most_named)
    with publishing(spark, model_path := str(tmp_path / "model")) as release:
        release.write_json(
            "forest", {"features": ["radar"], "nodes": [(0, 1, None, None, 1)]}
        )
    layers = {
        "radar": np.ones((1, 2, 2), np.float32),
        "optical": np.ones((4, 2, 2), np.uint16),
    }
    source_tables = Tables(tmp_path / "100% new")
    source_tables.add(
        "raster_files",
        [
            (n, 7, layer, "f.tif", EARLY, make_tiff(pixels))
            for n, (layer, pixels) in enumerate(layers.items())
        ],
    )
    assert imagery.flood_map_stream(
        spark, source_tables, output, model_path
    ).collect() == [(7, 0, 1, 4, 4)]
    source_tables.add(
        "raster_files", [(2, 7, "radar", "f.tif", EARLY + timedelta(1), b"")]
    )
    assert imagery.flood_map_stream(spark, source_tables, output, model_path).isEmpty()


def test_decode_failure_invalidates_map_until_file_is_replaced(
    spark, own_tables, output
):
    with publishing(spark, model_path := f"{output}/given model") as release:
        release.write_json(
            "forest", {"features": ["radar"], "nodes": [(0, 1, None, None, 1)]}
        )
    radar, optical = (
        make_tiff(np.ones((bands, 5, 2), np.uint16), deflate=True) for bands in (1, 4)
    )
    corrupted = (
        optical[:-4] + b"oops"
    )  # Deliberately corrupted; the TIFF directory and first strip remain valid.

    def ingest_files(*files: tuple) -> list:
        own_tables.add(
            "raster_files",
            [(*metadata, "f.tif", EARLY, content) for *metadata, content in files],
        )
        return sorted(
            imagery.flood_map_stream(spark, own_tables, output, model_path).collect()
        )

    first_batch = (
        (0, 7, "radar", radar),
        (1, 7, "optical", optical),
        (2, 8, "radar", radar),
        (3, 8, "optical", corrupted),
    )
    assert ingest_files(*first_batch) == [(7, 0, 1, 10, 10)]
    assert not list(Path(output).rglob("scene_8.tif"))
    assert ingest_files((4, 7, "optical", corrupted), (5, 8, "optical", optical)) == [
        (8, 2, 5, 10, 10)
    ]
