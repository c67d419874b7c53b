"""Principal component analysis (PCA) jobs for feature points and embeddings."""

from dataclasses import asdict
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, when

from fitwright.errors import NotEnoughData
from fitwright.functions.numeric import is_finite_vector
from fitwright.operators.kmeans import fit_kmeans
from fitwright.operators.pca import PrincipalAxes, Scatter, fit_axes, scatter
from fitwright.plans.inputs import (
    EMBEDDING_WIDTH,
    POINT_WIDTH,
    read_valid_embeddings,
    read_valid_points,
)
from fitwright.sources.releases import get_latest_release, publishing
from fitwright.sources.tables import read_table
from fitwright.workspace import checkpoint, local_table, new_folder_path


def fit_principal_axes(
    scatter_stats: Scatter | None, components: int
) -> PrincipalAxes | None:
    """Return the leading principal axes, or None if there are fewer than two distinct vectors."""
    return (
        PrincipalAxes.of(scatter_stats, components)
        if scatter_stats and scatter_stats.products.any()
        else None
    )


def build_loadings_table(spark: SparkSession, model: PrincipalAxes | None) -> DataFrame:
    """Return the PCA loadings with one row per component and feature."""
    rows = [
        (
            component,
            feature_index,
            loading,
            model.mean[feature_index],
            variance,
            variance / model.total_variance,
        )
        for component, (axis, variance) in enumerate(
            zip(model.axes, model.variances) if model else (), start=1
        )
        for feature_index, loading in enumerate(axis)
    ]
    schema = "component int, feature_index int, loading double, feature_mean double, variance double, variance_share double"
    return local_table(spark, rows, schema)


def _project_points(
    points: DataFrame, model: PrincipalAxes, *passthrough_cols: str
) -> DataFrame:
    is_valid = is_finite_vector("features", len(model.mean))
    scores = enumerate(model.scores("features"), start=1)
    return points.select(
        *passthrough_cols,
        *(when(is_valid, score).alias(f"pc{component}") for component, score in scores),
    )


def pca_reduce(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    components: int = 2,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Project every point onto the principal components, keeping its ID and label."""
    model, valid_count = fit_axes(
        read_valid_points(spark, tables, width), "features", width, components
    )
    if valid_count < 2:
        raise NotEnoughData("Principal components need at least two usable points.")
    points = read_table(spark, tables, "feature_points")
    with publishing(spark, output) as release:
        release.write_json("axes", asdict(model))
        projected = release.write_table(
            "points", _project_points(points, model, "point_id", "label")
        )
        row_counts = {"rows": projected.count(), "usable_rows": valid_count}
        release.report(
            "shape",
            {
                "before": {**row_counts, "width": width},
                "after": {**row_counts, "width": components},
            },
        )
    return projected


def pca_fit(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    components: int = 2,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Fit and save a PCA model for projecting other data, and return its loadings, means and explained variance."""
    model, _ = fit_axes(
        read_valid_points(spark, tables, width), "features", width, components
    )
    model = model if model and model.total_variance else None
    with publishing(spark, output) as release:
        release.write_json("axes", model and asdict(model))
    return build_loadings_table(spark, model)


def pca_transform(
    spark: SparkSession, tables: str, model: str | None = None
) -> DataFrame:
    """Project every point onto the axes saved at ``model``, running ``pca_fit`` first if ``model`` is None."""
    if model is None:
        pca_fit(spark, tables, model := new_folder_path(spark))
    saved_axes = get_latest_release(spark, model).read_json("axes")
    if saved_axes is None:
        raise NotEnoughData(
            "There are no axes to project on: the fit saw fewer than two distinct usable points."
        )
    return _project_points(
        read_table(spark, tables, "feature_points"),
        PrincipalAxes(**saved_axes),
        "point_id",
        "label",
    )


def pca_denoise(
    spark: SparkSession, tables: str, components: int = 2, width: int = POINT_WIDTH
) -> DataFrame:
    """Reconstruct valid points from their principal components and return per-feature denoised values and residuals."""
    points = read_valid_points(spark, tables, width)
    model, _ = fit_axes(points, "features", width, components)
    if model is None:
        return local_table(
            spark,
            [],
            "point_id bigint, feature_index int, denoised double, residual double",
        )
    reconstructed = model.with_rebuilt(points, "features", "rebuilt")
    exploded = reconstructed.selectExpr(
        "point_id", "features", "posexplode_outer(rebuilt) AS (feature_index, denoised)"
    )
    return exploded.selectExpr(
        "point_id",
        "feature_index",
        "denoised",
        "features[feature_index] - denoised AS residual",
    )


def pca_variance_spectrum(
    spark: SparkSession, tables: str, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Return the explained variance of each principal component of the embeddings, to help choose how many to keep."""
    model = fit_principal_axes(
        scatter(read_valid_embeddings(spark, tables, width), "features"), width
    )
    variances = model.variances if model else []
    cumulative_variances = list(accumulate(variances))
    rows = [
        (
            component,
            variance,
            variance / cumulative_variances[-1],
            cumulative_variance / cumulative_variances[-1],
        )
        for component, (variance, cumulative_variance) in enumerate(
            zip(variances, cumulative_variances), start=1
        )
    ]
    return local_table(
        spark,
        rows,
        "component int, variance double, variance_share double, cumulative_share double",
    )


def pca_kmeans(
    spark: SparkSession,
    tables: str,
    clusters: int = 3,
    seed: int = 42,
    width: int = EMBEDDING_WIDTH,
) -> DataFrame:
    """Project the embeddings onto two principal components and cluster the result with k-means for visualization."""
    embeddings = read_valid_embeddings(spark, tables, width)
    model, _ = fit_axes(embeddings, "features", width, 2)
    if model is None:
        return local_table(
            spark,
            [],
            "vec_id bigint, pc1 double, pc2 double, cluster int, sq_distance double",
        )
    projected = checkpoint(_project_points(embeddings, model, "vec_id"))
    projected = projected.withColumn("position", array("pc1", "pc2"))
    kmeans_model = fit_kmeans(projected, "position", ["vec_id"], [clusters], seed)[
        clusters
    ]
    return kmeans_model.assign(projected, "position").drop("position")


JOBS = (
    pca_reduce,
    pca_fit,
    pca_transform,
    pca_denoise,
    pca_variance_spectrum,
    pca_kmeans,
)
