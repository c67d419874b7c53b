"""k-means clustering jobs for the ``feature_points`` table."""

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from fitwright.errors import NotEnoughData
from fitwright.operators.kmeans import (
    EMPTY_CLUSTERING,
    Clustering,
    fit_kmeans,
    refine_kmeans,
)
from fitwright.operators.metrics import profile_vector_lengths
from fitwright.operators.sampling import generate_gaussian_blobs
from fitwright.plans.inputs import POINT_WIDTH, read_valid_points
from fitwright.sources.releases import get_latest_release, publishing
from fitwright.sources.tables import read_table
from fitwright.workspace import local_table, new_folder_path


def feature_shape(spark: SparkSession, tables: str) -> DataFrame:
    """Profile feature vector lengths to detect ragged and incomplete rows before fitting."""
    return profile_vector_lengths(
        read_table(spark, tables, "feature_points"), "features", "label"
    )


def blobs_table(
    spark: SparkSession, tables: str, centres: int = 3, width: int = 3, seed: int = 42
) -> DataFrame:
    """Generate one synthetic point per input point from known Gaussian clusters, to validate clustering and projection."""
    return generate_gaussian_blobs(
        read_table(spark, tables, "feature_points"),
        "point_id",
        centres,
        width,
        seed=seed,
    )


def label_points(points_df: DataFrame, clustering: Clustering) -> DataFrame:
    """Return each point's nearest cluster and its squared distance to the centroid."""
    return clustering.assign(points_df, "features").select(
        "point_id", "cluster", "sq_distance"
    )


def kmeans_cluster(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    clusters: int = 3,
    seed: int = 42,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Fit k-means, report the centroids and label every point."""
    points_df = read_valid_points(spark, tables, width)
    clustering = fit_kmeans(points_df, "features", ["point_id"], [clusters], seed)[
        clusters
    ]
    if sum(clustering.members) < clusters:
        raise NotEnoughData(
            f"{clusters} clusters need as many usable points, but there are {sum(clustering.members)}."
        )
    with publishing(spark, output) as release:
        release.report("clustering", asdict(clustering))
        return release.write_table(
            "points",
            label_points(read_table(spark, tables, "feature_points"), clustering),
        )


def kmeans_fit(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    clusters: int = 3,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Fit and save k-means centroids, initialized from the points with the lowest IDs for reproducibility."""
    points_df = read_valid_points(spark, tables, width)
    initial_centroids = [
        row.features for row in points_df.orderBy("point_id").take(clusters)
    ]
    clustering = (
        refine_kmeans(points_df, "features", initial_centroids)
        if len(initial_centroids) == clusters
        else EMPTY_CLUSTERING
    )
    with publishing(spark, output) as release:
        release.report("clustering", asdict(clustering))
    rows = [
        (cluster, feature_index, coordinate, clustering.members[cluster])
        for cluster, centroid in enumerate(clustering.centroids)
        for feature_index, coordinate in enumerate(centroid)
    ]
    return local_table(
        spark, rows, "cluster int, feature_index int, coordinate double, members bigint"
    )


def load_or_fit_clustering(
    spark: SparkSession, tables: str, model: str | None
) -> Clustering:
    """Load the centroids saved at ``model``, running ``kmeans_fit`` first if ``model`` is None."""
    if model is None:
        kmeans_fit(spark, tables, model := new_folder_path(spark))
    return Clustering(**get_latest_release(spark, model).read_json("clustering"))


def kmeans_assign(
    spark: SparkSession, tables: str, model: str | None = None
) -> DataFrame:
    """Label every point with the nearest of the centroids saved at ``model``."""
    return label_points(
        read_table(spark, tables, "feature_points"),
        load_or_fit_clustering(spark, tables, model),
    )


def kmeans_k_sweep(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    most_clusters: int = 8,
    seed: int = 42,
    width: int = POINT_WIDTH,
) -> DataFrame:
    """Report the cost for each k up to ``most_clusters`` to help choose k. All fits share the same passes over the data."""
    k_values = range(1, most_clusters + 1)
    fits = fit_kmeans(
        read_valid_points(spark, tables, width),
        "features",
        ["point_id"],
        k_values,
        seed,
    )
    valid_fits = {k: fit for k, fit in fits.items() if len(fit.centroids) == k}
    with publishing(spark, output) as release:
        release.report("clusterings", {k: asdict(fit) for k, fit in valid_fits.items()})
    rows = [
        (k, sum(fit.members), fit.cost, min(fit.members), max(fit.members))
        for k, fit in valid_fits.items()
    ]
    return local_table(
        spark,
        rows,
        "k int, points bigint, cost double, smallest bigint, largest bigint",
    )


JOBS = (
    feature_shape,
    blobs_table,
    kmeans_cluster,
    kmeans_fit,
    kmeans_assign,
    kmeans_k_sweep,
)
