"""Streaming jobs for feature points. Models are fitted in a single pass using a fixed-size summary."""

from dataclasses import asdict
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from fitwright.functions.numeric import is_finite_vector
from fitwright.operators.kmeans import fit_weighted_kmeans, compute_micro_clusters
from fitwright.operators.pca import PrincipalAxes, Scatter, merge_scatters, scatter
from fitwright.operators.scatter_sketch import Sketch, merge_sketches, compute_sketch
from fitwright.plans.clustering import kmeans_fit, label_points, load_or_fit_clustering
from fitwright.plans.inputs import POINT_WIDTH
from fitwright.plans.projection import build_loadings_table, fit_principal_axes
from fitwright.sources.releases import iter_releases_newest_first, publishing
from fitwright.sources.tables import stream_table
from fitwright.streaming.runner import append_rows, ensure_stream_model, run_batches
from fitwright.workspace import local_table, new_folder_path

_MICRO_CLUSTERS_PER_CLUSTER = 16
_NUM_RESTARTS = 10


def _stream_valid_points(spark: SparkSession, tables: str, width: int) -> DataFrame:
    return stream_table(spark, tables, "feature_points").filter(
        is_finite_vector("features", width)
    )


def _read_latest_published(spark: SparkSession, location: str, name: str):
    return next(
        (
            release.read_json(name)
            for release in iter_releases_newest_first(spark, location)
        ),
        None,
    )


def kmeans_assign_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    model: str | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Assign each incoming point to the nearest of the centroids that ``kmeans_fit`` saved at ``model``."""
    output = output or new_folder_path(spark)
    clustering = load_or_fit_clustering(
        spark,
        tables,
        model or ensure_stream_model(spark, output, partial(kmeans_fit, spark, tables)),
    )
    labelled_points = label_points(
        stream_table(spark, tables, "feature_points"), clustering
    )
    return append_rows(labelled_points, f"{output}/points", poll_seconds)


def kmeans_fit_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    clusters: int = 3,
    seed: int = 42,
    width: int = POINT_WIDTH,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Fit k-means incrementally on incoming points, publishing the centroids after every micro-batch.

    The summary is a few dozen weighted micro-cluster means. The centroids are refitted to it from scratch on each
    batch, so they recover even if the early points all came from one cluster.
    """
    location = f"{output or new_folder_path(spark)}/centroids"
    n_micro_clusters = _MICRO_CLUSTERS_PER_CLUSTER * clusters

    def update_centroids(batch: DataFrame, label: str) -> None:
        batch_summary = compute_micro_clusters(
            batch, "features", ["point_id"], n_micro_clusters, seed
        )
        summaries = [_read_latest_published(spark, location, "summary"), batch_summary]
        summary, centroids, points_seen = None, [], 0
        if any(summaries):
            means, weights = map(np.concatenate, zip(*filter(None, summaries)))
            means, weights = fit_weighted_kmeans(
                means, weights, n_micro_clusters, seed, tries=1
            )
            summary = (means.tolist(), weights.tolist())
            points_seen = round(weights.sum())
            fitted_centroids = fit_weighted_kmeans(
                means, weights, clusters, seed, _NUM_RESTARTS
            )[0]
            # With fewer distinct points than clusters, centroids repeat.
            centroids = (
                np.resize(fitted_centroids, (clusters, width)).tolist()
                if points_seen >= clusters
                else []
            )
        with publishing(spark, location, label) as release:
            release.write_json("summary", summary)
            release.report(
                "centroids", {"centroids": centroids, "points_seen": points_seen}
            )

    run_batches(
        _stream_valid_points(spark, tables, width),
        location,
        update_centroids,
        poll_seconds,
    )
    latest_model = _read_latest_published(spark, location, "centroids") or {
        "centroids": []
    }
    rows = [
        (cluster, feature_index, coordinate, latest_model["points_seen"])
        for cluster, centroid in enumerate(latest_model["centroids"])
        for feature_index, coordinate in enumerate(centroid)
    ]
    return local_table(
        spark,
        rows,
        "cluster int, feature_index int, coordinate double, points_seen bigint",
    )


def pca_fit_stream(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    components: int = 2,
    width: int = POINT_WIDTH,
    poll_seconds: int | None = None,
    sketch_size: int | None = None,
) -> DataFrame:
    """Fit PCA incrementally by merging each micro-batch's mean and scatter matrix into the stored ones.

    This is exact but needs space quadratic in ``width``. For thousands of features, set ``sketch_size`` to at least
    twice ``components`` and keep it constant across restarts. Only that many vectors are then stored, and each
    release's ``accuracy`` report gives an upper bound on how much a variance is underestimated.
    """
    if sketch_size is not None and sketch_size < 2 * components:
        raise ValueError("sketch_size must be at least twice the components.")
    location = f"{output or new_folder_path(spark)}/axes"

    def update_sketch(batch: DataFrame, label: str) -> None:
        summary = compute_sketch(batch, "features", sketch_size)
        if saved := _read_latest_published(spark, location, "sketch"):
            previous_summary = Sketch.from_json(saved)
            summary = (
                merge_sketches(previous_summary, summary, sketch_size)
                if summary
                else previous_summary
            )
        model = summary and summary.axes(components)
        with publishing(spark, location, label) as release:
            release.write_json("sketch", summary and summary.to_json())
            release.write_json("axes", model and asdict(model))
            release.report(
                "accuracy",
                {"variance_error": float(summary.variance_error) if summary else 0.0},
            )

    def update_scatter(batch: DataFrame, label: str) -> None:
        summary = scatter(batch, "features")
        if saved := _read_latest_published(spark, location, "scatter"):
            previous_summary = Scatter(saved[0], np.array(saved[1]), np.array(saved[2]))
            summary = (
                Scatter(*merge_scatters(previous_summary, summary))
                if summary
                else previous_summary
            )
        model = fit_principal_axes(summary, components)
        with publishing(spark, location, label) as release:
            release.write_json(
                "scatter",
                summary
                and (summary.rows, summary.mean.tolist(), summary.products.tolist()),
            )
            release.write_json("axes", model and asdict(model))

    process_batch = update_sketch if sketch_size else update_scatter
    run_batches(
        _stream_valid_points(spark, tables, width),
        location,
        process_batch,
        poll_seconds,
    )
    axes = _read_latest_published(spark, location, "axes")
    return build_loadings_table(spark, axes and PrincipalAxes(**axes))


JOBS = (kmeans_assign_stream, kmeans_fit_stream, pca_fit_stream)
